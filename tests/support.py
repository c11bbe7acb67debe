"""Test helpers for building small inputs and comparing results."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from uuid import uuid4

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from delaylab.reporting import result_table

SPARK_TYPES = {"integer": "int", "varchar": "string", "double[]": "array<double>"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    column_names = StructType.fromDDL(schema).names
    return result_table(
        spark, (dict(zip(column_names, row, strict=True)) for row in rows), schema
    )


@contextmanager
def settings(spark: SparkSession, values: dict) -> Iterator[None]:
    """Override Spark session configuration for the duration of a ``with`` block."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def collect_rows(df: DataFrame) -> list[tuple]:
    table = df.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that the rows match, ignoring order. Doubles are compared with a tolerance, and NaN equals NaN."""
    left, right = (
        sorted(
            map(
                _normalize_value,
                collect_rows(data) if isinstance(data, DataFrame) else data,
            ),
            key=_row_sort_key,
        )
        for data in (actual, expected)
    )
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"
    for actual_row, expected_row in zip(left, right):
        assert _values_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    expected = connect_duckdb(data_dir).sql(query)
    duckdb_types = (str(dtype).lower() for dtype in expected.types)
    expected_dtypes = [
        (name, SPARK_TYPES.get(dtype, dtype))
        for name, dtype in zip(expected.columns, duckdb_types)
    ]
    assert df.dtypes == expected_dtypes, f"{df.dtypes} instead of {expected_dtypes}"
    assert_rows_equal(df, expected.fetchall())


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def max_task_shuffle_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the maximum number of shuffle records read by a single task."""
    sc, job_tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    scala_sc = sc._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    quantiles = sc._gateway.new_array(sc._jvm.double, 1)
    quantiles[0] = 1.0
    jobs = map(
        sc.statusTracker().getJobInfo, scala_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    summaries = [
        scala_sc.statusStore().taskSummary(stage_id, 0, quantiles)
        for job in jobs
        for stage_id in job.stageIds
    ]
    return max(
        int(summary.get().shuffleReadMetrics().readRecords().head())
        for summary in summaries
        if summary.isDefined()
    )


def _normalize_value(value):
    if isinstance(value, (tuple, list)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _row_sort_key(row: tuple) -> list[str]:
    return [
        (
            f"{round(value, 6) + 0.0:.9e}"
            if isinstance(value, (int, float))
            else repr(value)
        )
        for value in row
    ]


def _values_close(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_close, left, right))
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
