"""Helpers for aggregating many columns in a single scan."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def column_names(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    """Return one ``column_name`` row per column, so that reports can include columns with no data."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns))).alias("column_name")
    )


def fill_missing_column_stats(stats_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Ensure one row per ``column_name``. Missing columns get 0 for counts and null for other statistics."""
    count_columns = [name for name, dtype in stats_df.dtypes if dtype == "bigint"]
    return (
        column_names(stats_df.sparkSession, columns)
        .join(stats_df, "column_name", "left")
        .fillna(0, count_columns)
    )


def aggregate(
    df: DataFrame, by: Sequence[str], agg_exprs: Sequence[Column]
) -> DataFrame:
    """Group and aggregate, avoiding slow hash collisions on double-typed grouping keys.

    Spark's first-level aggregation hash map buckets a double by its low bits, which are zero for whole
    numbers. Adding a hash of those keys as an extra key spreads them out without changing the groups.
    """
    double_keys = [
        name for name, dtype in df.dtypes if name in by and dtype == "double"
    ]
    hash_keys = [F.hash(*double_keys).alias("_spread")] if double_keys else []
    return df.groupBy(*by, *hash_keys).agg(*agg_exprs).drop("_spread")


def aggregate_stacked(
    df: DataFrame,
    columns: Sequence[str],
    agg_exprs: Sequence[Column],
    by: Sequence[str] = (),
    data_type: str = "double",
) -> DataFrame:
    """Unpivot ``columns`` into a single ``value`` column, then aggregate by ``column_name`` and ``by``.

    ``by`` may include ``value``. The unpivoted rows are never shuffled: they feed the partial
    aggregate directly, keyed by column index, which is cheaper than the column name.
    """
    values_sql = ", ".join(f"CAST({quoted(name)} AS {data_type})" for name in columns)
    stacked_df = df.selectExpr(
        "*", f"posexplode(array({values_sql})) AS (_column_no, _value)"
    )
    aggregated_df = aggregate(
        stacked_df.withColumn("value", F.col("_value")), ["_column_no", *by], agg_exprs
    )
    return _resolve_column_names(aggregated_df, columns)


def aggregate_wide(
    df: DataFrame,
    columns: Sequence[str],
    build_aggregates: Callable[[str], Mapping[str, str]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Run a single wide aggregation and unpivot the result to one row per group and column.

    ``build_aggregates`` takes a column name and returns its SQL aggregates keyed by output name. Use this
    form when the columns differ in type or the aggregates are simple counts.
    """
    struct_exprs = (
        "struct("
        + ", ".join(
            f"{sql} AS {alias}" for alias, sql in build_aggregates(name).items()
        )
        + ")"
        for name in columns
    )
    wide_df = df.groupBy(*by).agg(
        F.expr(f"array({', '.join(struct_exprs)})").alias("_measures")
    )
    long_df = wide_df.select(
        *by, F.posexplode("_measures").alias("_column_no", "_measure")
    )
    return _resolve_column_names(
        long_df.select("_column_no", *by, "_measure.*"), columns
    )


def _resolve_column_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(
        F.get(F.lit(list(columns)), "_column_no").alias("column_name"), "*"
    ).drop("_column_no")
