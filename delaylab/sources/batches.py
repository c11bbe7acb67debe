"""Parquet tables with atomic batch commits, so an interrupted write never exposes partial data.

Each batch is written to a hidden staging folder and then renamed to ``batch=<n>``. Nothing is ever overwritten.
Like Spark's streaming checkpoints, this requires a single writer and an atomic rename.
"""

import json
from bisect import bisect_left
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylab.folder import Folder
from delaylab.operators.lookup import join_lookup, join_on
from delaylab.operators.ranking import top_per_group

BATCHES_PER_SNAPSHOT = 32
# Partition values are taken modulo this limit, which bounds the index size regardless of the keys.
MAX_PARTITIONS = 4096
_INDEX_FILE = "_partitions.json"


class BatchTable:
    """An append-only table, which any Parquet reader can open."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def batches(self) -> range:
        return range(self.next_batch())

    def next_batch(self) -> int:
        """Return the first unused batch ID. IDs are contiguous, so an exponential search finds it in a few probes."""

        def is_unused(batch_id: int) -> bool:
            return not self._folder(batch_id).exists()

        upper_bound = 0
        while not is_unused(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(
            range(upper_bound), True, lo=(upper_bound + 1) // 2, key=is_unused
        )

    def append(self, df: DataFrame, partition_by: Sequence[str] = ()) -> int:
        """Atomically append ``df`` as the next batch and return its batch ID."""
        batch_id = self.next_batch()
        with self._folder(batch_id).draft() as staging_path:
            df.write.partitionBy(*partition_by).parquet(staging_path)
        return batch_id

    def read(
        self, batch_ids: Sequence[int] | None = None, schema: str | None = None
    ) -> DataFrame:
        """Read the given batches (all by default) with a ``batch`` column. An empty table requires a ``schema``."""
        paths = [
            f"{self.path}/batch={batch_id}"
            for batch_id in (self.batches() if batch_ids is None else batch_ids)
        ]
        reader = (
            self.spark.read.schema(f"{schema}, batch int")
            if schema
            else self.spark.read
        )
        return (
            reader.option("basePath", self.path).parquet(*paths)
            if paths
            else reader.parquet()
        )

    def _folder(self, batch_id: int) -> Folder:
        return Folder(self.spark, f"{self.path}/batch={batch_id}")


class PartitionedTable(BatchTable):
    """A batch table partitioned by an integer expression, such as the week, to allow partition pruning.

    Each batch also stores the table's index as of that batch, mapping each partition to the batches that hold its rows.
    """

    def add(
        self, df: DataFrame, partition: Column, replaces: Collection[int] = ()
    ) -> int:
        """Append ``df`` as the next batch, superseding the existing rows of the partitions in ``replaces``."""
        batch_id, index = self.next_batch(), self.index()
        index = {
            part: batch_ids for part, batch_ids in index.items() if part not in replaces
        }
        with self._folder(batch_id).draft() as staging_path:
            df.withColumn("part", _partition_bucket(partition)).write.partitionBy(
                "part"
            ).parquet(staging_path)
            staging_folder = Folder(self.spark, staging_path)
            for name in staging_folder.names("part=*"):
                index.setdefault(int(name.removeprefix("part=")), []).append(batch_id)
            staging_folder.write_text(
                _INDEX_FILE,
                json.dumps({"schema": df.schema.toDDL(), "index": list(index.items())}),
            )
        return batch_id

    def index(self) -> dict[int, list[int]]:
        """Return the IDs of the batches that hold each partition's rows, oldest first."""
        return dict(self._latest()["index"]) if self.batches() else {}

    def index_of(self, df: DataFrame, *partition_exprs: Column) -> dict[int, list[int]]:
        """Return the ``index`` entries for the partitions found by evaluating ``partition_exprs`` on ``df``."""
        referenced_parts = (
            df.select(F.explode(F.array(*map(_partition_bucket, partition_exprs))))
            .distinct()
            .collect()
        )
        index = self.index()
        return {part: index[part] for (part,) in referenced_parts if part in index}

    def read_indexed(self, index: Mapping[int, Sequence[int]]) -> DataFrame:
        """Read the partitions and batches listed in ``index``, with a ``batch`` column."""
        paths = [
            f"{self.path}/batch={batch_id}/part={part}"
            for part, batch_ids in index.items()
            for batch_id in batch_ids
        ]
        reader = self.spark.read.schema(
            f"{self._latest()['schema']}, batch int, part int"
        )
        return (
            reader.option("basePath", self.path).parquet(*paths)
            if paths
            else reader.parquet()
        ).drop("part")

    def read_batch(self, batch_id: int) -> DataFrame:
        return self.read([batch_id], self._latest()["schema"]).drop("batch", "part")

    def _latest(self) -> dict:
        if (next_batch_id := self.next_batch()) == 0:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return json.loads(self._folder(next_batch_id - 1).read_text(_INDEX_FILE))


class KeyedTable:
    """A merge-on-read table with one row per key. ``partition`` is an integer expression derived from the key.

    An upsert writes only the changed rows, and reads merge them with their partition's snapshot. A partition
    that reaches ``BATCHES_PER_SNAPSHOT`` batches is compacted into a new snapshot; the others are not rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partition: Column | None = None,
    ) -> None:
        self._log = PartitionedTable(spark, path)
        self._partition = F.lit(0) if partition is None else partition
        self.keys = keys

    def exists(self) -> bool:
        return bool(self._log.batches())

    def upsert(self, changes: DataFrame) -> DataFrame:
        """Upsert ``changes``, which must have at most one row per key. The rows are computed once and returned from storage."""
        parts_to_compact = {
            part: batch_ids
            for part, batch_ids in self._log.index().items()
            if len(batch_ids) >= BATCHES_PER_SNAPSHOT
        }
        if parts_to_compact:
            self._log.add(
                self._current(parts_to_compact),
                self._partition,
                replaces=parts_to_compact,
            )
        return self._log.read_batch(self._log.add(changes, self._partition))

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._current(self._log.index())

    def matching(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the latest rows that match ``lookup_keys``, which must include the key columns that determine the partition."""
        candidates = self._current(self._log.index_of(lookup_keys, self._partition))
        return join_lookup(
            candidates, lookup_keys.distinct(), lookup_keys.columns, "left_semi"
        )

    def _current(self, index: Mapping[int, Sequence[int]]) -> DataFrame:
        snapshots = self._log.read_indexed(
            {part: batch_ids[:1] for part, batch_ids in index.items()}
        ).drop("batch")
        delta_index = {
            part: batch_ids[1:]
            for part, batch_ids in index.items()
            if len(batch_ids) > 1
        }
        if not delta_index:
            return snapshots
        latest_changes = top_per_group(
            self._log.read_indexed(delta_index), self.keys, [F.desc("batch")], 1
        )
        unchanged = join_on(
            snapshots, latest_changes.select(*self.keys), self.keys, "left_anti"
        )
        return unchanged.unionByName(latest_changes.select(*snapshots.columns))


def _partition_bucket(partition: Column) -> Column:
    return F.coalesce(F.pmod(partition, F.lit(MAX_PARTITIONS)), F.lit(0)).cast("int")
