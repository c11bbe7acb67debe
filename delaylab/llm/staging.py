"""Staging tables for operators that span multiple Spark jobs."""

import threading
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from delaylab.operators.lookup import skew_aware_join, broadcast_if_small
from delaylab.workspace import scratch_table

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SETTINGS_LOCK = threading.Lock()


class StagingArea(ExitStack):
    """Context manager that stages a run's intermediate results as Parquet on shared storage and deletes them on exit.

    If an executor is lost, only its part of the current step is recomputed. Any result needed after the
    ``with`` block must be checkpointed inside it.
    """

    def __init__(self, purpose: str) -> None:
        super().__init__()
        self._purpose = purpose

    def table(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialize ``df`` and clean up its shuffle files immediately, since they will not be read again."""
        with _enable_shuffle_cleanup(df.sparkSession):
            return self.enter_context(scratch_table(df, self._purpose, partition_by))

    def lookup(self, df: DataFrame) -> DataFrame:
        """Stage ``df`` for the right side of a join without hot keys, broadcasting it if it is small enough."""
        return broadcast_if_small(self.table(df))

    def join(
        self,
        left_df: DataFrame,
        right_df: DataFrame,
        join_keys: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Stage ``right_df`` and join it to ``left_df``, whose join keys may be arbitrarily skewed."""
        return skew_aware_join(left_df, self.table(right_df), join_keys, how)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable ``SHUFFLE_CLEANUP_KEY``, unless the session or another thread has already set it."""
    with _SETTINGS_LOCK:
        if was_unset := spark.conf.get(SHUFFLE_CLEANUP_KEY, None) is None:
            spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(SHUFFLE_CLEANUP_KEY)
