"""Streaming sinks that maintain a table and can resume from a checkpoint."""

import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from delaylab.sources.batches import KeyedTable
from delaylab.workspace import is_local

# The jobs accept arbitrarily late data, so their state outgrows the heap. Use RocksDB to keep it on disk.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SETTINGS_LOCK = threading.Lock()


class Sink(Protocol):
    """A streaming sink that stores its output table and checkpoint in one folder."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Trigger every ``interval``, or if unset, process the available data and stop."""

    def read(self) -> DataFrame:
        """Return the current contents of the output table."""


class AppendSink:
    """A ``Sink`` that appends each row of a stream exactly once."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._reader = spark.read

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        self._reader = self._spark.read.schema(stream.schema)
        writer = stream.writeStream.format("parquet").option(
            "path", f"{self._folder}/table"
        )
        return start_query(self._spark, writer, self._folder, interval)

    def read(self) -> DataFrame:
        return self._reader.parquet(f"{self._folder}/table")


class UpsertSink:
    """A ``Sink`` that upserts the latest row for each key of a streaming aggregation."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        partition_expr: Column | None = None,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._table = KeyedTable(spark, f"{folder}/table", keys, partition_expr)

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        writer = stream.writeStream.outputMode("update").foreachBatch(
            lambda updates, _: self.store(updates)
        )
        return start_query(self._spark, writer, self._folder, interval)

    def read(self) -> DataFrame:
        return self._table.read()

    def store(self, updates: DataFrame) -> None:
        """Upsert the rows updated by a micro-batch. Replaying a batch rewrites the same rows."""
        self._table.upsert(updates)


def start_query(
    spark: SparkSession, writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a query checkpointed in ``folder``. The query retains the session config in effect at startup."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _SETTINGS_LOCK, _apply_state_store_defaults(spark):
        return (
            writer.option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any ``STATE_STORE_DEFAULTS`` that are not already set on the session."""
    defaults = dict(STATE_STORE_DEFAULTS)
    if is_local(spark):
        # Each shuffle partition opens a state store, so Spark's default of 200 is excessive in local mode.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    missing_conf = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_conf:
            spark.conf.unset(key)
