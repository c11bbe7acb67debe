"""Reference queries in plain, unoptimized DuckDB SQL. The tests compare each job's output with its query.

``<job>.sql`` refers to the tables in the data folder by name. A ``$name`` placeholder expands to an
entry of ``COLUMN_LISTS`` or to the contents of ``shared/<name>.sql``.
"""

import re
from importlib.resources import files

from delaylab import schema

COLUMN_LISTS = {
    "fields": schema.FIELD_NAMES,
    "allowed": schema.ALLOWED_COLUMNS,
    "known_at_take_off": schema.KNOWN_AT_TAKE_OFF,
    "numeric_predictors": schema.NUMERIC_PREDICTORS,
    "codes": schema.CATEGORICAL_PREDICTORS,
}


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def load_sql(job: str) -> str:
    """Return a job's SQL with all placeholders expanded."""
    template = (
        files(__name__).joinpath(f"{job}.sql").read_text(encoding="utf-8").strip()
    )
    return re.sub(r"\$(\w+)", lambda match: _expand_placeholder(match[1]), template)


def _expand_placeholder(name: str) -> str:
    return (
        ", ".join(COLUMN_LISTS[name])
        if name in COLUMN_LISTS
        else load_sql(f"shared/{name}")
    )
