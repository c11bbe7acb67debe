"""Outlier detection using the interquartile range (IQR) rule.

Fences are inclusive. A missing value is neither an inlier nor an outlier.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylab.functions.numbers import nan_to_null
from delaylab.operators.distribution import (
    IQR_MULTIPLIER,
    FENCE_COLUMNS,
    column_histograms,
    describe_columns,
    fences_from_quartiles,
    compute_quartile_stats,
    column_quartile_stats,
    quantile,
    with_cumulative_counts,
)
from delaylab.reporting import result_table
from delaylab.workspace import checkpoint


class Fences(NamedTuple):
    """Outlier bounds for one column. Both are None if it has no values, in which case neither predicate matches."""

    lower: float | None
    upper: float | None

    def include(self, value: Column) -> Column:
        return value.between(F.lit(self.lower), F.lit(self.upper))

    def exclude(self, value: Column) -> Column:
        return ~self.include(nan_to_null(value))


def iqr_fences(
    df: DataFrame, columns: Sequence[str], k: float = IQR_MULTIPLIER
) -> DataFrame:
    """Compute each column's ``lower_fence`` and ``upper_fence`` from its exact quartiles."""
    return column_quartile_stats(df, columns, k).select("column_name", *FENCE_COLUMNS)


def collect_fences(fences: DataFrame) -> dict[str, Fences]:
    """Collect the per-column fences to the driver, for use as literals in filters."""
    return {
        row.column_name: Fences(row.lower_fence, row.upper_fence)
        for row in fences.collect()
    }


def pooled_fences(histogram_df: DataFrame) -> Fences:
    """Compute the fences of a histogram pooled across all its groups."""
    pooled_df = histogram_df.groupBy(F.lit("all").alias("column_name"), "value").agg(
        F.sum("n_values").alias("n_values")
    )
    fences = collect_fences(
        compute_quartile_stats(
            with_cumulative_counts(pooled_df, ["column_name"]), ["column_name"]
        )
    )
    return fences.get("all", Fences(None, None))


def outlier_counts(
    df: DataFrame, columns: Sequence[str], k: float = IQR_MULTIPLIER
) -> DataFrame:
    """Compute ``n_outliers`` for each column independently."""
    return describe_columns(df, columns, k=k).select("column_name", "n_outliers")


def is_inlier(fences: Mapping[str, Fences]) -> Column:
    """Return a predicate matching rows that lie within the fences of every column."""
    return reduce(
        and_, (bounds.include(F.col(name)) for name, bounds in fences.items())
    )


def filter_inliers(
    df: DataFrame, columns: Sequence[str], k: float = IQR_MULTIPLIER
) -> DataFrame:
    """Keep the rows within the fences of all ``columns``. Fences are computed on the unfiltered input."""
    return df.filter(is_inlier(collect_fences(iqr_fences(df, columns, k))))


@dataclass
class _TrimState:
    """Trimming state of one column: ``n_kept`` consecutive sorted values remain after the ``n_below`` smallest."""

    column_name: str
    n_start: int
    n_kept: int
    lower_fence: float | None
    upper_fence: float | None
    n_below: int = 0
    n_rounds: int = 0


def trim_until_stable(
    df: DataFrame, columns: Sequence[str], k: float = IQR_MULTIPLIER
) -> DataFrame:
    """Iteratively remove each column's outliers and recompute its fences until no outliers remain.

    Returns ``n_start``, ``n_kept``, the number of iterations that removed values (``n_rounds``) and
    the final fences per column. The input is scanned once. The remaining values always form a contiguous
    range of the histogram, so each iteration aggregates the checkpointed histograms of the columns that
    have not converged and collects one row for each.
    """
    cumulative_df = checkpoint(
        with_cumulative_counts(column_histograms(df, columns), ["column_name"])
    )
    states = [
        _TrimState(row.column_name, row.n, row.n, row.lower_fence, row.upper_fence)
        for row in compute_quartile_stats(cumulative_df, ["column_name"], k).collect()
    ]
    active_states = {state.column_name: state for state in states if state.n_start}
    while active_states := _remove_outliers(cumulative_df, active_states):
        _update_fences(cumulative_df, active_states, k)
    schema = "column_name string, n_start bigint, n_kept bigint, n_rounds int, lower_fence double, upper_fence double"
    return result_table(df.sparkSession, map(asdict, states), schema)


def _remove_outliers(
    cumulative_df: DataFrame, states: Mapping[str, _TrimState]
) -> dict[str, _TrimState]:
    """Trim each column to its fences, updating its state in place, and return the states that changed."""
    states = {
        name: state
        for name, state in states.items()
        if math.isfinite(state.upper_fence - state.lower_fence)
    }
    if not states:
        return {}
    value = F.col("value")
    n_values = F.col("n_values")
    outlier_counts_df = (
        _trimmed_histograms(cumulative_df, states)
        .groupBy("column_name")
        .agg(
            F.sum(
                F.when(
                    value < _get_state_field(states, "lower_fence"), n_values
                ).otherwise(0)
            ),
            F.sum(
                F.when(
                    value > _get_state_field(states, "upper_fence"), n_values
                ).otherwise(0)
            ),
        )
    )
    changed_states = {}
    for name, n_low, n_high in outlier_counts_df.collect():
        if n_low or n_high:
            state = changed_states[name] = states[name]
            state.n_below += n_low
            state.n_kept -= n_low + n_high
            state.n_rounds += 1
    return changed_states


def _update_fences(
    cumulative_df: DataFrame, states: Mapping[str, _TrimState], k: float
) -> None:
    fence_exprs = fences_from_quartiles(quantile(1, 4), quantile(3, 4), k).values()
    for name, lower, upper in (
        _trimmed_histograms(cumulative_df, states)
        .groupBy("column_name")
        .agg(*fence_exprs)
        .collect()
    ):
        states[name].lower_fence, states[name].upper_fence = lower, upper


def _trimmed_histograms(
    cumulative_df: DataFrame, states: Mapping[str, _TrimState]
) -> DataFrame:
    """Filter each histogram to its remaining values, with cumulative counts relative to that range."""
    shifted_df = cumulative_df.withColumns(
        {
            "n_before": F.col("n_before") - _get_state_field(states, "n_below"),
            "n_total": _get_state_field(states, "n_kept"),
        }
    )
    return shifted_df.filter("n_before >= 0 AND n_before < n_total")


def _get_state_field(states: Mapping[str, _TrimState], field: str) -> Column:
    """Look up ``field`` in the state for each row's ``column_name``; null for columns not in ``states``."""
    data_type = "double" if field in FENCE_COLUMNS else "bigint"
    values = F.lit([getattr(state, field) for state in states.values()]).cast(
        f"array<{data_type}>"
    )
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(states)), values), "column_name"
    )
