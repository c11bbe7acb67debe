"""Column moments: mean, standard deviation, skewness and kurtosis."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylab.functions.statistics import moments, shape
from delaylab.operators.reshape import aggregate_stacked, fill_missing_column_stats

SUMMARY_COLUMNS = ("n", "n_missing", "mean", "stddev", "min_value", "max_value")
MOMENT_COLUMNS = (*SUMMARY_COLUMNS, "skewness", "kurtosis")


def column_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``MOMENT_COLUMNS`` per column and group, ignoring null and NaN. Supports streaming if ``by`` is set."""
    moments_df = aggregate_stacked(df, columns, moments("value"), by)
    return moments_df if by else fill_missing_column_stats(moments_df, columns)


def summary_stats(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute counts, mean, sample standard deviation, min and max per column and group."""
    return column_moments(df, columns, by).select(*by, "column_name", *SUMMARY_COLUMNS)


def column_skewness(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the population skewness of each column; null for a constant column."""
    return column_moments(df, columns).select("column_name", "skewness")


def column_kurtosis(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the population excess kurtosis of each column; null for a constant column."""
    return column_moments(df, columns).select("column_name", "kurtosis")


def cumulative_moments(period_moments_df: DataFrame, period_col: str) -> DataFrame:
    """Combine per-period ``column_moments`` into the moments of all rows up to and including each period.

    Power sums about a common pivot are additive. Each period's sums are shifted to the mean of the
    column's first period to keep them small, then accumulated and re-centered on the cumulative mean.
    """
    cumulative_window = (
        Window.partitionBy("column_name")
        .orderBy(period_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sum_names = [f"_sum{power}" for power in range(5)]
    power_sums = [F.col(name) for name in sum_names]

    n = F.col("n")
    variance = F.try_divide(F.col("stddev") ** 2 * (n - 1), n)
    third_moment = F.col("skewness") * variance**1.5
    fourth_moment = (F.col("kurtosis") + 3) * variance**2
    central_moments = [F.lit(1.0), F.lit(0.0), variance, third_moment, fourth_moment]
    period_sums_df = period_moments_df.withColumns(
        {
            name: F.zeroifnull(n * moment)
            for name, moment in zip(sum_names, central_moments)
        }
    )
    period_sums_df = period_sums_df.withColumn(
        "_pivot", F.first("mean", ignorenulls=True).over(cumulative_window)
    )

    shifted_sums = _shift_power_sums(
        power_sums, F.zeroifnull(F.col("mean") - F.col("_pivot"))
    )
    cumulative_df = period_sums_df.withColumns(
        {
            "n": F.sum("n").over(cumulative_window),
            "n_missing": F.sum("n_missing").over(cumulative_window),
            "min_value": F.min("min_value").over(cumulative_window),
            "max_value": F.max("max_value").over(cumulative_window),
            **{
                name: F.sum(term).over(cumulative_window)
                for name, term in zip(sum_names, shifted_sums)
            },
        }
    )

    mean_offset = F.try_divide(power_sums[1], n)
    shape_stats = shape(
        n,
        *_shift_power_sums(power_sums, -mean_offset)[2:],
        F.col("min_value") < F.col("max_value"),
    )
    return cumulative_df.withColumns(
        {"mean": F.col("_pivot") + mean_offset, **shape_stats}
    ).select(period_col, "column_name", *MOMENT_COLUMNS)


def _shift_power_sums(power_sums: Sequence[Column], offset: Column) -> list[Column]:
    """Convert the power sums of x (powers 0, 1, 2, ...) to those of x + offset by binomial expansion."""
    return [
        sum(
            (
                math.comb(power, k) * power_sums[k] * offset ** (power - k)
                for k in range(power)
            ),
            power_sums[power],
        )
        for power in range(len(power_sums))
    ]
