"""Helpers for building small result tables and for writing and logging job reports."""

import logging
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from delaylab.workspace import create_run_folder, materialize_parquet

log = logging.getLogger("delaylab")

MAX_LOGGED_ROWS = 60
PREVIEW_ROWS = 20


def result_table(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from mappings. Keys not in ``schema`` are ignored and missing keys become null."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


def resolve_output_folder(spark: SparkSession, output: str | None, job: str) -> str:
    """Return the folder for a job's reports and models. If ``output`` is None, create one and log a warning with its path."""
    if output is None:
        output = create_run_folder(spark, job)
        log.warning("%s was given no output folder and delivers to %s", job, output)
    return output


def write_report(output: str, name: str, df: DataFrame) -> None:
    """Write the full DataFrame as Parquet to ``<output>/reports/<name>`` and log it with ``log_table``."""
    log_table(name, materialize_parquet(df, f"{output}/reports/{name}"))


def log_table(title: str, df: DataFrame) -> None:
    """Log up to ``MAX_LOGGED_ROWS`` rows of a DataFrame, with a note if the output is truncated."""
    if not log.isEnabledFor(logging.INFO):
        return
    rows = df.take(MAX_LOGGED_ROWS + 1)
    cells = [
        df.columns,
        *([_format_cell(value) for value in row] for row in rows[:MAX_LOGGED_ROWS]),
    ]
    widths = [max(map(len, column)) for column in zip(*cells)]
    lines = ["  ".join(map(str.rjust, row, widths)) for row in cells]
    if len(rows) > MAX_LOGGED_ROWS:
        lines.append(f"(first {MAX_LOGGED_ROWS} rows)")
    log.info("%s\n%s", title, "\n".join(lines))


def _format_cell(value: object) -> str:
    if value is None:
        return "null"
    return f"{value:.6g}" if isinstance(value, float) else str(value)
