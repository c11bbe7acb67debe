"""Ordered window operations: running totals, top-k per group and previews."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylab.operators.lookup import join_on
from delaylab.workspace import checkpoint

MAX_WINDOW_ROWS = 250_000


def running_total(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], weight: str
) -> DataFrame:
    """Add ``n_before``, the sum of ``weight`` over the group's preceding rows, and ``n_total``, the group total.

    ``order_by`` must have no ties within a group. ``df`` is checkpointed and its group sizes are checked.
    If a group is too large for a single task, the rows are range-partitioned: each partition is summed
    independently and offset by the total weight of the preceding partitions.
    """
    checkpointed_df = checkpoint(df)
    n_rows = checkpointed_df.count()
    if (
        n_rows <= MAX_WINDOW_ROWS
        or _max_group_size(checkpointed_df, by) <= MAX_WINDOW_ROWS
    ):
        return _window_running_total(checkpointed_df, by, order_by, weight)

    partitioned_df = checkpointed_df.repartitionByRange(
        math.ceil(n_rows / MAX_WINDOW_ROWS), *by, *order_by
    )
    partitioned_df = checkpoint(
        partitioned_df.withColumn("_range", F.spark_partition_id())
    )
    keys = [*by, "_range"]
    subtotals_df = partitioned_df.groupBy(*keys).agg(F.sum(weight).alias(weight))
    offsets_df = _window_running_total(subtotals_df, by, ["_range"], weight).select(
        *keys, F.col("n_before").alias("_offset"), "n_total"
    )
    local_totals_df = _window_running_total(
        partitioned_df, keys, order_by, weight
    ).drop("n_total")
    totals_df = join_on(local_totals_df, offsets_df, keys).withColumn(
        "n_before", F.col("n_before") + F.col("_offset")
    )
    return totals_df.drop("_range", "_offset")


def top_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based row number in ``place``.

    Spark limits each partition to ``k`` rows per group before the shuffle, so large groups are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def preview(
    df: DataFrame,
    order_by: Sequence[str],
    columns: Sequence[str] | None = None,
    n: int = 20,
) -> DataFrame:
    """Return the first ``n`` rows in ascending order, nulls last, with a 1-based row number in ``place``."""
    sort_exprs = [F.asc_nulls_last(name) for name in order_by]
    row_number = F.row_number().over(Window.orderBy(*sort_exprs))
    return (
        df.orderBy(*sort_exprs)
        .limit(n)
        .select(row_number.alias("place"), *(columns or df.columns))
    )


def _max_group_size(df: DataFrame, by: Sequence[str]) -> int:
    return (
        df.groupBy(*by).agg(F.count("*").alias("_size")).agg(F.max("_size")).first()[0]
    )


def _window_running_total(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], weight: str
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(*order_by)
    cumulative_sum = F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return df.withColumns(
        {"n_before": cumulative_sum - F.col(weight), "n_total": total}
    )
