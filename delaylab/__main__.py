"""Entry point for ``python -m delaylab`` and ``spark-submit``."""

from delaylab.cli import main

if __name__ == "__main__":
    main()
