"""Approximate statistics from mergeable sketches, whose memory use does not grow with cardinality.

Each scan task builds its own sketches, and a large table produces too many for a single task to
merge. They are merged in two stages: first in batches of ``TASKS_PER_MERGE`` tasks, then across batches.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylab.operators.cleaning import get_float_columns
from delaylab.operators.distribution import (
    IQR_MULTIPLIER,
    FENCE_COLUMNS,
    fences_from_quartiles,
)
from delaylab.operators.outliers import Fences
from delaylab.operators.reshape import aggregate_wide, column_names, quoted
from delaylab.reporting import result_table

TASKS_PER_MERGE = 512

# 2**15 registers give a standard error of 0.6%.
HLL_LOG_REGISTERS = 15

# A frequent-items sketch of this size overcounts by at most 0.022% of the rows, and never undercounts.
MAX_TRACKED_ITEMS = 10_000

# A KLL sketch of size k has a rank error of about n / k. It is sized so that the allowed error is eight times that.
KLL_SIZE_PER_ERROR = 8

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def distinct_sketches(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Build partial aggregates per column and group, each with an exact ``n_values`` and a HyperLogLog ``sketch``."""
    # Hash the values first, because the sketch does not support doubles and ignores empty strings.
    hash_template = "IF({value} IS NULL, NULL, xxhash64({value}))"
    return _partial_sketches(
        df, columns, hash_template, f"hll_sketch_agg({{item}}, {HLL_LOG_REGISTERS})", by
    )


def merged_distinct_count() -> Column:
    """Return an aggregate expression that merges ``distinct_sketches`` into an approximate distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg("sketch"))


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find each ``item`` that makes up at least ``min_share`` of a column's ``n_values``, with its ``n_estimate``.

    There are no false negatives. Items below the threshold by less than the sketch's error may be included.
    """
    if min_share * MAX_TRACKED_ITEMS < 5:
        raise ValueError(
            f"a share of {min_share} is too close to the error of the sketch"
        )
    sketch = f"approx_top_k_accumulate({{item}}, {MAX_TRACKED_ITEMS}) FILTER (WHERE {{item}} IS NOT NULL)"
    top_items = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {MAX_TRACKED_ITEMS}), {MAX_TRACKED_ITEMS})"
    )
    return (
        _partial_sketches(df, columns, "string({value})", sketch)
        .groupBy("column_name")
        .agg(F.sum("n_values").alias("n_values"), top_items.alias("top"))
        .select("*", F.inline("top").alias("item", "n_estimate"))
        .filter(F.col("n_estimate") / F.col("n_values") >= min_share)
        .select("column_name", "item", "n_values", "n_estimate")
    )


def approx_quartiles(
    df: DataFrame, columns: Sequence[str], error: float, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ``n`` and approximate quartiles per column and group, within a rank error of ``error * n``."""
    sketch_size = math.ceil(KLL_SIZE_PER_ERROR / error)
    partial_df = _partial_sketches(
        df,
        columns,
        "double({value})",
        f"kll_sketch_agg_double({{item}}, {sketch_size})",
        by,
    )
    if not by:
        partial_df = partial_df.unionByName(
            column_names(df.sparkSession, columns), allowMissingColumns=True
        )
    merged_df = partial_df.groupBy(*by, "column_name").agg(
        F.zeroifnull(F.sum("n_values")).alias("n"),
        F.expr(f"kll_merge_agg_double(sketch, {sketch_size})").alias("sketch"),
    )
    quartile_exprs = {
        name: F.expr(
            f"IF(n > 0, kll_sketch_get_quantile_double(sketch, {fraction}D), NULL)"
        )
        for name, fraction in QUARTILES.items()
    }
    return merged_df.withColumns(quartile_exprs).drop("sketch")


def approx_outliers(
    df: DataFrame,
    columns: Sequence[str],
    error: float = 0.001,
    k: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Estimate each column's quartiles and fences, then count the exact ``n_outliers`` outside those fences."""
    estimates_df = approx_quartiles(df, columns, error).withColumns(
        fences_from_quartiles(F.col("q1"), F.col("q3"), k)
    )
    rows = [row.asDict() for row in estimates_df.collect()]
    outlier_conditions = (
        Fences(*map(row.get, FENCE_COLUMNS)).exclude(F.col(row["column_name"]))
        for row in rows
    )
    counts = df.agg(*map(F.count_if, outlier_conditions)).first()
    return result_table(
        df.sparkSession,
        ({**row, "n_outliers": count} for row, count in zip(rows, counts)),
        "column_name string, n bigint, q1 double, q3 double, lower_fence double, upper_fence double, n_outliers bigint",
    )


def _partial_sketches(
    df: DataFrame,
    columns: Sequence[str],
    item: str,
    sketch: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Run the first merge stage. The SQL template ``item`` converts ``{value}``, and ``sketch`` aggregates ``{item}``.

    Sketch aggregates run outside whole-stage codegen, so their inputs are computed in a preceding projection.
    """
    float_columns = get_float_columns(df)
    value_exprs = {
        name: f"nanvl({quoted(name)}, NULL)" if name in float_columns else quoted(name)
        for name in columns
    }
    item_aliases = {name: f"_item{i}" for i, name in enumerate(columns)}
    projected_df = df.selectExpr(
        *map(quoted, by),
        *(
            f"{item.format(value=value_exprs[name])} AS {item_aliases[name]}"
            for name in columns
        ),
        f"spark_partition_id() DIV {TASKS_PER_MERGE} AS _merge",
    )

    def build_aggregates(name: str) -> dict[str, str]:
        return {
            "n_values": f"count({item_aliases[name]})",
            "sketch": sketch.format(item=item_aliases[name]),
        }

    return aggregate_wide(
        projected_df, columns, build_aggregates, [*by, "_merge"]
    ).drop("_merge")
