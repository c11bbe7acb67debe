"""Aggregate expressions shared by the batch and streaming jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from delaylab.functions.numbers import nan_to_null

METRICS = ("rmse", "mae", "mse", "r2")


def has_multiple_values(value: Column) -> Column:
    """Return whether a group has at least two distinct values.

    Checking the variance is unreliable: merging partial aggregates can leave floating-point error instead of zero.
    """
    return F.min(value) < F.max(value)


def moments(column: Column | str) -> list[Column]:
    """Return counts, mean, min, max, sample stddev, and population skewness and excess kurtosis. NaN counts as missing."""
    value = nan_to_null(column)
    return [
        F.count(value).alias("n"),
        F.count_if(value.isNull()).alias("n_missing"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("stddev"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.when(has_multiple_values(value), F.skewness(value)).alias("skewness"),
        F.when(has_multiple_values(value), F.kurtosis(value)).alias("kurtosis"),
    ]


def shape(
    n: Column, sum2: Column, sum3: Column, sum4: Column, has_variance: Column
) -> dict[str, Column]:
    """Compute standard deviation, skewness and excess kurtosis from sums of powers of deviations from the mean."""
    variance = sum2 / n
    return {
        "stddev": F.when(has_variance, F.sqrt(sum2 / (n - 1))).when(n > 1, 0.0),
        "skewness": F.when(has_variance, F.try_divide(sum3 / n, variance**1.5)),
        "kurtosis": F.when(has_variance, F.try_divide(sum4 / n, variance**2) - 3),
    }


def error_metric_aggregates(
    label: str = "label", prediction: str = "prediction"
) -> list[Column]:
    """Return aggregates for row count, mean error, RMSE, MAE, MSE and R2. R2 is null if all labels are equal."""
    actual = F.col(label)
    error = actual - F.col(prediction)
    mse = F.avg(error * error)
    return [
        F.count("*").alias("n_rows"),
        F.avg(error).alias("mean_error"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        mse.alias("mse"),
        F.when(
            has_multiple_values(actual), 1 - F.try_divide(mse, F.var_pop(actual))
        ).alias("r2"),
    ]
