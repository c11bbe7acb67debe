"""Operators that prepare a text corpus for training language models.

Every operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column, and follows these
rules unless its docstring says otherwise:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Invalid UTF-8 bytes are decoded as U+FFFD. Sharding, exact deduplication and the language model operate on
  the raw bytes, and no filter modifies the text.
- ``doc_id`` is passed through and may be null or duplicated. Each input row has its own output row.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect the result, regardless of their names. Reports omit them, and the
  ``drop_*`` filters pass them through unchanged.

Nothing else in ``delaylab`` depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this subpackage installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
