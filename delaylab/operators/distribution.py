"""Exact order statistics from histograms.

Rows are counted by value in one scan with map-side aggregation, and all statistics are derived
from those counts. Skewed groups and values therefore add no extra cost, and no task has to hold
all values of a column.

A histogram has one row per group and distinct ``value``, with its count in ``n_values``. Missing values
are represented by a null ``value`` with a count of zero, so that their group still appears in reports.
Quantiles are never interpolated: quantile p of n values is the value at rank ceil(p * n).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylab.functions.numbers import nan_to_null
from delaylab.functions.statistics import shape
from delaylab.operators.lookup import join_lookup
from delaylab.operators.ranking import running_total
from delaylab.operators.reshape import aggregate, aggregate_stacked, column_names

IQR_MULTIPLIER = 1.5
FENCE_COLUMNS = ("lower_fence", "upper_fence")


def counts_to_histogram(counts_df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Convert ``n_rows`` per raw ``value`` into a histogram, with the null count in ``n_null``.

    Each of ``columns`` appears as a ``column_name`` even if it has no counts.
    """
    if columns:
        zero_counts_df = column_names(counts_df.sparkSession, columns).withColumn(
            "n_rows", F.lit(0)
        )
        counts_df = counts_df.unionByName(zero_counts_df, allowMissingColumns=True)
    value = nan_to_null("value")
    return counts_df.withColumns(
        {
            "value": value,
            "n_values": F.nvl2(value, F.col("n_rows"), F.lit(0)),
            "n_null": F.nvl2(F.col("value"), F.lit(0), F.col("n_rows")),
        }
    ).drop("n_rows")


def histogram(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Compute the histogram of one column per group."""
    values_df = df.select(*by, F.col(column).cast("double").alias("value"))
    return counts_to_histogram(
        aggregate(values_df, values_df.columns, [F.count("*").alias("n_rows")])
    )


def histograms_by_category(
    df: DataFrame, column: str, categorical_columns: Sequence[str]
) -> DataFrame:
    """Compute the histogram of one column for each ``code`` of each categorical ``column_name``."""
    counts_df = aggregate_stacked(
        df,
        categorical_columns,
        [F.count("*").alias("n_rows")],
        ["value", column],
        "string",
    )
    value = F.col(column).cast("double").alias("value")
    return counts_to_histogram(
        counts_df.select("column_name", F.col("value").alias("code"), value, "n_rows")
    )


def column_histograms(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the histograms of several columns, keyed by ``column_name``."""
    counts_df = aggregate_stacked(
        df, columns, [F.count("*").alias("n_rows")], [*by, "value"]
    )
    return counts_to_histogram(counts_df, () if by else columns)


def with_cumulative_counts(histogram_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the count of smaller values (``n_before``) and of all values (``n_total``) in each histogram group."""
    return running_total(histogram_df, by, ["value"], "n_values")


def quantile(numerator: int, denominator: int) -> Column:
    """Return an aggregate expression for a quantile of a cumulative histogram, using integer arithmetic."""
    return F.expr(
        f"min(value) FILTER (WHERE (n_before + n_values) * {denominator} >= n_total * {numerator})"
    )


def fences_from_quartiles(
    q1: Column, q3: Column, k: float = IQR_MULTIPLIER
) -> dict[str, Column]:
    """Return the outlier fences, ``k`` interquartile ranges below ``q1`` and above ``q3``."""
    margin = (q3 - q1) * k
    return {"lower_fence": q1 - margin, "upper_fence": q3 + margin}


def compute_quartile_stats(
    cumulative_df: DataFrame, by: Sequence[str], k: float = IQR_MULTIPLIER
) -> DataFrame:
    """Compute ``n``, ``mean``, the quartiles and the outlier fences per group of a cumulative histogram."""
    stats_df = cumulative_df.groupBy(*by).agg(
        F.sum("n_values").alias("n"),
        F.expr("try_divide(sum(value * n_values), sum(n_values))").alias("mean"),
        quantile(1, 4).alias("q1"),
        quantile(1, 2).alias("median"),
        quantile(3, 4).alias("q3"),
    )
    return stats_df.withColumns(fences_from_quartiles(F.col("q1"), F.col("q3"), k))


def describe_histogram(
    cumulative_df: DataFrame,
    by: Sequence[str],
    k: float = IQR_MULTIPLIER,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Extend ``compute_quartile_stats`` with null and outlier counts, min, max, deviation, shape and ``extra`` aggregates."""
    stats_df = compute_quartile_stats(cumulative_df, by, k)
    moment_sums = {
        f"_sum{power}": f"sum(n_values * pow(value - mean, {power}))"
        for power in (2, 3, 4)
    }
    aggregates = {
        "n_null": "sum(n_null)",
        "min_value": "min(value)",
        "max_value": "max(value)",
        "n_outliers": "sum(IF(value < lower_fence OR value > upper_fence, n_values, 0))",
        **{name: f"any_value({name})" for name in stats_df.columns if name not in by},
        **moment_sums,
    }
    grouped = join_lookup(cumulative_df, stats_df, by).groupBy(*by)
    summary_df = grouped.agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()), *extra
    )
    has_spread = F.col("min_value") < F.col("max_value")
    return summary_df.withColumns(
        shape(F.col("n"), *map(F.col, moment_sums), has_spread)
    ).drop(*moment_sums)


def describe_columns(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    k: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Apply ``describe_histogram`` to each column and group in a single scan."""
    keys = [*by, "column_name"]
    return describe_histogram(
        with_cumulative_counts(column_histograms(df, columns, by), keys), keys, k
    )


def column_quartile_stats(
    df: DataFrame, columns: Sequence[str], k: float = IQR_MULTIPLIER
) -> DataFrame:
    """Apply ``compute_quartile_stats`` to each column in a single scan."""
    return compute_quartile_stats(
        with_cumulative_counts(column_histograms(df, columns), ["column_name"]),
        ["column_name"],
        k,
    )


def quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact ``q1``, ``median`` and ``q3`` of each column."""
    return column_quartile_stats(df, columns).select(
        "column_name", "q1", "median", "q3"
    )


def target_by_decile(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Return ``n_rows``, the minimum and maximum value, and ``mean_target`` for each decile of each column.

    Tied values fall in the same decile, so a decile can be empty. ``target`` must have no missing values.
    """
    aggregates = [F.count("*").alias("n_rows"), F.sum(target).alias("target_sum")]
    histogram_df = counts_to_histogram(
        aggregate_stacked(df, columns, aggregates, ["value"])
    ).filter(F.col("n_values") > 0)
    # Cut point i has rank ceil(i * n / 10), so it is below a value if i <= 10 * n_before / n.
    decile = F.expr("CAST(1 + (10 * n_before) DIV n_total AS int)")
    return (
        with_cumulative_counts(histogram_df, ["column_name"])
        .groupBy("column_name", decile.alias("decile"))
        .agg(
            F.sum("n_values").alias("n_rows"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            (F.sum("target_sum") / F.sum("n_values")).alias("mean_target"),
        )
    )
