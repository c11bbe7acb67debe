"""Exact counts per column: missing values, distinct values and frequencies."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylab.operators.cleaning import get_float_columns
from delaylab.operators.lookup import join_on
from delaylab.operators.ranking import top_per_group
from delaylab.operators.reshape import (
    aggregate_wide,
    aggregate_stacked,
    column_names,
    quoted,
)
from delaylab.workspace import checkpoint


def null_counts(
    df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows``, ``n_null`` and ``n_nan`` per column and group. NaN and empty strings do not count as null."""
    float_columns = get_float_columns(df)

    def build_aggregates(name: str) -> dict[str, str]:
        return {
            "n_rows": "count(*)",
            "n_null": f"count(*) - count({quoted(name)})",
            "n_nan": (
                f"count_if(isnan({quoted(name)}))" if name in float_columns else "0L"
            ),
        }

    return aggregate_wide(df, columns or df.columns, build_aggregates, by)


def columns_with_nulls(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return ``n_null`` for the columns that contain at least one null."""
    return (
        null_counts(df, columns)
        .filter(F.col("n_null") > 0)
        .select("column_name", "n_null")
    )


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact ``n_distinct`` of each column. Null and NaN count as two separate values."""
    zero_counts_df = column_names(df.sparkSession, columns).withColumn(
        "n_rows", F.lit(0)
    )
    counts_df = _count_by_value(df, columns).unionByName(zero_counts_df)
    return counts_df.groupBy("column_name").agg(
        F.count_if(F.col("n_rows") > 0).alias("n_distinct")
    )


def constant_columns_per_group(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return each group's ``n_rows`` and ``constant_columns``: the ``columns`` with one distinct value, in order."""
    grouped = _count_by_value(df, columns, by).groupBy(*by, "column_name")
    flags_df = grouped.agg(
        F.sum("n_rows").alias("n_rows"), (F.count("*") == 1).alias("is_constant")
    )
    constant_names = F.collect_list(F.when(F.col("is_constant"), F.col("column_name")))
    return flags_df.groupBy(*by).agg(
        F.max("n_rows").alias("n_rows"),
        F.array_intersect(F.lit(list(columns)), constant_names).alias(
            "constant_columns"
        ),
    )


def frequency_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows`` per column, group and category (``code``). Null counts as its own category."""
    counts_df = aggregate_stacked(
        df, columns, [F.count("*").alias("n_rows")], [*by, "value"], "string"
    )
    return counts_df.withColumnRenamed("value", "code")


def top_categories(
    df: DataFrame, columns: Sequence[str], k: int = 20, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` most frequent categories per column and group, breaking ties in code-point order.

    ``share`` is relative to all rows in the group, including those with a null category.
    """
    keys = [*by, "column_name"]
    counts_df = checkpoint(frequency_counts(df, columns, by))
    totals_df = counts_df.groupBy(*keys).agg(F.sum("n_rows").alias("n_total"))
    top_df = top_per_group(
        counts_df.filter(F.col("code").isNotNull()), keys, [F.desc("n_rows"), "code"], k
    )
    share = F.col("n_rows") / F.col("n_total")
    return join_on(top_df, totals_df, keys).select(
        *keys, "place", "code", "n_rows", share.alias("share")
    )


def _count_by_value(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows`` per column, group and distinct value. Columns of the same data type share a scan."""
    columns_by_type = defaultdict(list)
    for name, dtype in df.select(*columns).dtypes:
        columns_by_type[dtype].append(name)
    count_dfs = (
        aggregate_stacked(
            df, names, [F.count("*").alias("n_rows")], [*by, "value"], dtype
        ).drop("value")
        for dtype, names in columns_by_type.items()
    )
    return reduce(DataFrame.unionByName, count_dfs)
