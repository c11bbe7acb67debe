"""Read feeds as streams, deduplicate them, and replay stored feeds."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from delaylab.sources.lines import FILE_STREAM_OPTIONS
from delaylab.streaming.sinks import Sink
from delaylab.workspace import scratch_folder

N_REPLAY_BATCHES = 2


def read_feed(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Stream Parquet files as they arrive in ``folder``."""
    return (
        spark.readStream.schema(schema).options(**FILE_STREAM_OPTIONS).parquet(folder)
    )


def deduplicate_feed(feed: DataFrame, key: str) -> DataFrame:
    """Deduplicate a feed in which rows with the same ``key`` are exact duplicates.

    Spark shuffles all rows of a stream before dropping duplicates. Deduplicating each Arrow batch first
    prevents a heavily duplicated key from causing skew in a single task.

    Late data is always accepted, so every key is kept in state. To bound the state, set a watermark
    on the feed's ``event_at``: keys then expire, and records older than the watermark are dropped.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch.column(key).to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return feed.mapInArrow(deduplicate_batches, feed.schema).dropDuplicates(
        [key, "event_at"]
    )


def split_into_batches(
    feeds: Sequence[DataFrame], n_batches: int = N_REPLAY_BATCHES
) -> list[list[DataFrame]]:
    """Split stored feeds into consecutive ``sent_at`` ranges. Each batch has one DataFrame per feed."""
    sent_seconds = F.unix_seconds("sent_at")
    start, end = feeds[0].agg(F.min(sent_seconds), F.max(sent_seconds)).first()
    start, span = start or 0, (end or 0) - (start or 0) + 1
    batch_index = F.least(
        F.greatest(F.floor((sent_seconds - start) * n_batches / span), F.lit(0)),
        F.lit(n_batches - 1),
    )
    return [[feed.filter(batch_index == i) for feed in feeds] for i in range(n_batches)]


def replay(
    transform: Callable[..., DataFrame],
    batches: Sequence[Sequence[DataFrame]],
    sink: Sink,
) -> DataFrame:
    """Backfill ``sink`` from stored feeds and return its table.

    ``transform`` takes one stream per feed and returns the output stream. The query runs like a scheduled
    job: for each batch, it resumes from its checkpoint, processes the new data and stops.
    """
    spark = batches[0][0].sparkSession
    with scratch_folder(spark, "inbox") as input_dir:
        for batch in batches:
            streams = []
            for feed_index, feed_df in enumerate(batch):
                feed_df.write.mode("append").parquet(f"{input_dir}/feed{feed_index}")
                streams.append(
                    read_feed(spark, f"{input_dir}/feed{feed_index}", feed_df.schema)
                )
            sink.start(transform(*streams)).awaitTermination()
    return sink.read()
