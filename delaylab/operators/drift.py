"""Measure data drift between a model's training data and new data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylab.operators.counting import frequency_counts
from delaylab.operators.distribution import column_histograms
from delaylab.operators.lookup import join_lookup
from delaylab.operators.ranking import running_total
from delaylab.workspace import checkpoint


def frequency_drift(
    history_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each non-null category's count and share in both datasets, and its ``status``: unseen, gone or known."""
    count_dfs = (
        frequency_counts(df, columns).filter("code IS NOT NULL")
        for df in (history_df, new_df)
    )
    status = (
        F.when(F.col("n_history") == 0, "unseen")
        .when(F.col("n_new") == 0, "gone")
        .otherwise("known")
    )
    return _join_frequencies(*count_dfs, "code", "n_rows").withColumn("status", status)


def distribution_drift(
    history_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each numeric column's count and mean in both datasets, and the exact Kolmogorov-Smirnov distance.

    ``ks_distance`` is the maximum absolute difference between the two empirical CDFs: 0 for identical
    distributions, 1 for non-overlapping ranges, and null if either dataset has no values.
    """
    shares_df = _join_frequencies(
        column_histograms(history_df, columns),
        column_histograms(new_df, columns),
        "value",
        "n_values",
    )
    share_diff_df = shares_df.withColumn(
        "step", F.col("share_history") - F.col("share_new")
    )
    cdf_diff_df = running_total(share_diff_df, ["column_name"], ["value"], "step")
    return cdf_diff_df.groupBy("column_name").agg(
        F.sum("n_history").alias("n_history"),
        F.sum("n_new").alias("n_new"),
        F.expr("sum(value * share_history) AS mean_history"),
        F.expr("sum(value * share_new) AS mean_new"),
        F.expr("max(abs(n_before + step)) AS ks_distance"),
    )


def _join_frequencies(
    history_df: DataFrame, new_df: DataFrame, key: str, count_column: str
) -> DataFrame:
    """Merge two frequency tables on ``column_name`` and ``key``, returning each dataset's count and share."""
    history_counts_df = history_df.selectExpr(
        "column_name", key, f"{count_column} AS n_history", "0L AS n_new"
    )
    new_counts_df = new_df.selectExpr(
        "column_name", key, "0L AS n_history", f"{count_column} AS n_new"
    )
    grouped = history_counts_df.unionByName(new_counts_df).groupBy("column_name", key)
    counts_df = checkpoint(
        grouped.agg(
            F.sum("n_history").alias("n_history"), F.sum("n_new").alias("n_new")
        )
    )
    totals_df = counts_df.groupBy("column_name").agg(
        F.sum("n_history").alias("all_history"), F.sum("n_new").alias("all_new")
    )
    return join_lookup(counts_df, totals_df, ["column_name"]).select(
        *counts_df.columns,
        F.try_divide("n_history", "all_history").alias("share_history"),
        F.try_divide("n_new", "all_new").alias("share_new"),
    )
