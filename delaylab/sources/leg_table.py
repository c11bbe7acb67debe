"""Flight leg table for retraining, updated incrementally from the departure and arrival feeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylab.schema import KNOWN_AT_TAKE_OFF, TARGET
from delaylab.sources.batches import KeyedTable

# Sequential IDs keep each batch within a few partitions. Non-sequential IDs are still stored correctly.
LEGS_PER_PARTITION = 2**24


def union_leg_updates(
    departures: DataFrame, arrivals: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union both feeds into rows of ``leg_id`` and either a ``departure`` struct of ``columns`` or an arrival ``report``."""
    departure_updates = departures.select(
        "leg_id", F.struct(*columns).alias("departure")
    )
    arrival_updates = arrivals.select(
        "leg_id", F.struct("sent_at", "report_id", TARGET).alias("report")
    )
    return departure_updates.unionByName(arrival_updates, allowMissingColumns=True)


def merge_leg_updates(updates: DataFrame) -> DataFrame:
    """Return one row per leg with its departure and latest report, breaking ties by highest report ID.

    The result is independent of ordering, batching and duplicates, and can be merged again with further
    updates. Also supports streaming DataFrames.
    """
    return updates.groupBy("leg_id").agg(
        F.first("departure", ignorenulls=True).alias("departure"),
        F.max("report").alias("report"),
    )


class LegTable:
    """Stores each leg's columns known at takeoff and its latest arrival delay, excluding leakage columns."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(
            spark, path, ["leg_id"], F.expr(f"leg_id DIV {LEGS_PER_PARTITION}")
        )

    def merge(self, departures: DataFrame, arrivals: DataFrame) -> None:
        """Idempotently upsert one batch from both feeds, writing only the affected legs."""
        updates = union_leg_updates(departures, arrivals, KNOWN_AT_TAKE_OFF)
        if self._table.exists():
            updates = updates.unionByName(
                self._table.matching(updates.select("leg_id"))
            )
        self._table.upsert(merge_leg_updates(updates))

    def read(self) -> DataFrame:
        """Return one row per leg seen in either feed, with nulls for a feed that has not reported it."""
        has_departure = F.col("departure").isNotNull().alias("has_departure")
        return self._table.read().select(
            "leg_id",
            has_departure,
            "departure.*",
            "report.report_id",
            f"report.{TARGET}",
        )
