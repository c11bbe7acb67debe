"""The Yeo-Johnson power transformation, a monotonic transform that reduces skewness."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylab.operators.distribution import column_histograms
from delaylab.workspace import checkpoint

MAX_POWER = 2.0
# Each grid extends N_STEPS steps to either side of the current best power, covering one step of the previous grid.
STEP_SIZES = (0.1, 0.005, 0.00025)
N_STEPS = 20


def yeo_johnson(value: Column, power: Column) -> Column:
    """Apply the Yeo-Johnson transformation, preserving null and NaN."""
    exponent = F.when(value >= 0, power).otherwise(2 - power)
    log_value = F.log1p(F.abs(value))
    return F.signum(value) * F.when(exponent == 0, log_value).otherwise(
        F.expm1(exponent * log_value) / exponent
    )


def apply_powers(df: DataFrame, powers: Mapping[str, float]) -> DataFrame:
    return df.withColumns(
        {
            name: yeo_johnson(df[name].cast("double"), F.lit(power))
            for name, power in powers.items()
        }
    )


def fit_yeo_johnson(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Estimate the maximum-likelihood power in [-2, 2] for each column with at least two distinct values.

    The input is scanned once to build histograms. The likelihood is unimodal, so a coarse-to-fine grid search converges.
    """
    value = F.col("value")
    weight = F.col("n_values")
    column_name = F.col("column_name")
    histograms_df = checkpoint(column_histograms(df, columns).filter(weight > 0))

    def weighted_mean(expr: Column) -> Column:
        return F.sum(weight * expr) / F.sum(weight)

    def lookup_by_column(mapping: Mapping[str, float]) -> Column:
        return F.coalesce(
            *(F.when(column_name == name, literal) for name, literal in mapping.items())
        )

    means_df = (
        histograms_df.groupBy(column_name)
        .agg(F.when(F.count("*") > 1, weighted_mean(value)))
        .dropna()
    )
    means = dict(means_df.collect())
    powers = dict.fromkeys(means, 0.0)
    offsets = F.sequence(F.lit(-N_STEPS), F.lit(N_STEPS))
    for step_size in STEP_SIZES if means else ():
        steps_df = histograms_df.filter(column_name.isin(list(means))).withColumn(
            "step", F.explode(offsets)
        )
        power = F.col("power")
        grid_df = steps_df.withColumn(
            "power", F.round(lookup_by_column(powers) + F.col("step") * step_size, 5)
        )
        # Center on the transformed mean to avoid catastrophic cancellation in the variance.
        deviation = yeo_johnson(value, power) - yeo_johnson(
            lookup_by_column(means), power
        )
        variance = weighted_mean(F.col("gap") ** 2) - weighted_mean(F.col("gap")) ** 2
        log_likelihood = (power - 1) * weighted_mean(
            F.signum(value) * F.log1p(F.abs(value))
        ) - F.log(variance) / 2
        candidates_df = grid_df.filter(F.abs(power) <= MAX_POWER).withColumn(
            "gap", deviation
        )
        scores_df = candidates_df.groupBy(column_name, power).agg(
            F.nanvl(log_likelihood, F.lit(float("-inf"))).alias("likelihood")
        )
        powers = dict(
            scores_df.groupBy(column_name)
            .agg(F.max_by(power, F.struct("likelihood", power)))
            .collect()
        )
    return powers
