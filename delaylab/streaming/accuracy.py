"""Daily baseline accuracy on the live feeds, recomputed when delays are corrected or retracted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylab.flights import BASELINE_COLUMN, filter_departed_flights
from delaylab.functions.calendar import to_utc_date
from delaylab.functions.statistics import METRICS, error_metric_aggregates
from delaylab.operators.cleaning import drop_missing
from delaylab.schema import TARGET
from delaylab.sources.batches import KeyedTable
from delaylab.sources.leg_table import union_leg_updates, merge_leg_updates
from delaylab.streaming.sinks import UpsertSink


def baseline_outcomes(departures: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Emit each leg's ``event_date``, baseline prediction and latest arrival delay whenever the leg is updated."""
    departed = filter_departed_flights(
        departures, complete_in=[BASELINE_COLUMN]
    ).withColumn("event_date", to_utc_date("event_at"))
    legs = merge_leg_updates(
        union_leg_updates(departed, arrivals, ["event_date", BASELINE_COLUMN])
    )
    matched_legs = legs.filter("departure IS NOT NULL AND report IS NOT NULL")
    return matched_legs.select("leg_id", "departure.*", f"report.{TARGET}")


class DailyAccuracySink(UpsertSink):
    """Upserts ``baseline_outcomes`` and maintains daily accuracy metrics.

    A correction must replace a leg's error rather than add to it, which a streaming aggregation cannot do.
    Metrics for the dates affected by a batch are instead recomputed from the stored legs, partitioned by week.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(
            spark,
            folder,
            ["event_date", "leg_id"],
            F.floor(F.unix_date("event_date") / 7),
        )
        self._days = KeyedTable(spark, f"{folder}/days", ["event_date"])

    def store(self, updates: DataFrame) -> None:
        affected_dates = self._table.upsert(updates).select("event_date")
        legs = drop_missing(self._table.matching(affected_dates), [TARGET])
        daily_metrics = legs.groupBy("event_date").agg(
            *error_metric_aggregates(TARGET, BASELINE_COLUMN)
        )
        # A date whose delays were all retracted gets null metrics, which act as a tombstone for its previous row.
        self._days.upsert(
            affected_dates.distinct().join(daily_metrics, "event_date", "left")
        )

    def read(self) -> DataFrame:
        daily_metrics = self._days.read().filter(F.col("n_rows").isNotNull())
        return daily_metrics.select(
            "event_date", F.col("n_rows").alias("n_legs"), *METRICS
        )
