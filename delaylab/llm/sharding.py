"""Split a corpus into contiguous shards of roughly equal byte size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylab.llm.corpus import text_or_empty
from delaylab.operators.lookup import join_lookup
from delaylab.operators.ranking import running_total
from delaylab.operators.reshape import quoted
from delaylab.workspace import checkpoint

# A serialized record is a 64-bit length prefix followed by the text.
LENGTH_PREFIX_BYTES = 8
ADDED_COLUMNS = ("size", "shard", "slot")


def record_size() -> Column:
    """Return a document's serialized size in bytes. For null text, only the length prefix counts."""
    return F.octet_length(text_or_empty()).cast("bigint") + LENGTH_PREFIX_BYTES


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    order_by: Sequence[str] = ("doc_id",),
    size: Column | None = None,
) -> DataFrame:
    """Add ``size``, a zero-based ``shard`` and ``slot``, the row's consecutive zero-based index in its shard.

    Rows are sorted by ``order_by`` and the total byte range is split evenly. Each row goes to the shard
    containing its midpoint, so no shard deviates from the mean size by more than the size of the largest row.

    Rows are shuffled once, into sorted range partitions. A row's global byte offset is the running sum within
    its partition plus the totals of the preceding partitions, so no task processes more than one range.

    ``size`` defaults to ``record_size``; nulls and values below 1 count as 1. Null keys sort first, ties are
    broken by content hash, and duplicate rows each get their own slot. Shards may be empty if there are too
    few rows or a text is larger than a shard. Input columns named like the added columns are overwritten.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    sorted_df = _range_partition_and_sort(
        docs, order_by, record_size() if size is None else size
    )
    segments_df = _compute_shard_segments(sorted_df.drop("row"), n_shards)
    offset = F.col("position") - F.col("first_position")
    sharded_df = join_lookup(sorted_df, segments_df, ["range"], "inner").filter(
        offset.between(0, F.col("n_rows") - 1)
    )
    return sharded_df.select(
        "row.*", "size", "shard", (F.col("first_slot") + offset).alias("slot")
    )


def write_shards(
    docs: DataFrame, path: str, n_shards: int, order_by: Sequence[str] = ("doc_id",)
) -> None:
    """Write Parquet to the new directory ``path``, with one ``shard=<n>`` partition per shard.

    Each task writes its own portion of a shard in slot order, so shards can be arbitrarily large.
    """
    assign_shards(docs, n_shards, order_by).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def _range_partition_and_sort(
    docs: DataFrame, order_by: Sequence[str], size: Column
) -> DataFrame:
    """Range-partition and sort the rows, adding the partition ID ``range`` and a consecutive ``position`` within it.

    Range bounds are sampled, so the result is checkpointed to give all downstream steps the same partitioning.
    """
    payload_cols = [
        F.col(quoted(name))
        for name in docs.columns
        if name.lower() not in ADDED_COLUMNS
    ]
    keyed_df = docs.select(
        F.struct(*order_by).alias("key"),
        F.greatest(size.cast("bigint"), F.lit(1)).alias("size"),
        F.xxhash64(F.struct(*payload_cols).cast("string")).alias("content"),
        # Salt with the source partition ID so that many identical rows can be split across ranges.
        F.spark_partition_id().alias("origin"),
        F.struct(*payload_cols).alias("row"),
    )
    sort_keys = ["key", "size", "content", "origin"]
    sorted_df = keyed_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    position_cols = {
        "range": F.spark_partition_id(),
        "position": F.monotonically_increasing_id(),
    }
    return checkpoint(sorted_df.select("row", "size").withColumns(position_cols))


def _compute_shard_segments(sizes_df: DataFrame, n_shards: int) -> DataFrame:
    """Locate each shard's rows within each range. The result has fewer rows than ranges plus shards."""
    totals_df = sizes_df.groupBy("range").agg(F.sum("size").alias("n_bytes"))
    offsets_df = running_total(totals_df, [], ["range"], "n_bytes").drop("n_bytes")
    window = (
        Window.partitionBy("range")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_df = join_lookup(
        sizes_df.withColumn("end", F.sum("size").over(window)),
        offsets_df,
        ["range"],
        "inner",
    )
    # Double the offsets to keep the midpoint an integer. Use DECIMAL because bytes * shards can overflow 64 bits.
    shard = F.expr(
        f"int(CAST(2 * (n_before + end) - size AS DECIMAL(20)) * {n_shards} div (2 * n_total))"
    )
    segments_df = cumulative_df.groupBy("range", shard.alias("shard")).agg(
        F.min("position").alias("first_position"), F.count("*").alias("n_rows")
    )
    return running_total(segments_df, ["shard"], ["range"], "n_rows").withColumnRenamed(
        "n_before", "first_slot"
    )
