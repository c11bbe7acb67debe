"""Join the live feeds into labeled examples. Either side may arrive first, and arbitrarily late.

Spark's stream-stream join would keep both feeds in the state store indefinitely and could not handle skew
from a leg with many reports. Instead, each micro-batch is stored as Parquet, partitioned by week, and joined
to earlier events in the relevant weeks. This is a batch join, so it can broadcast a small side or salt hot keys.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from delaylab.flights import filter_departed_flights
from delaylab.functions.calendar import SECONDS_PER_DAY
from delaylab.operators.cleaning import drop_missing
from delaylab.operators.lookup import fits_broadcast, skew_aware_join
from delaylab.schema import PREDICTORS, TARGET
from delaylab.sources.batches import BatchTable, PartitionedTable
from delaylab.streaming.feeds import deduplicate_feed
from delaylab.streaming.sinks import start_query

MAX_FLIGHT_DURATION_MICROS = SECONDS_PER_DAY * 1_000_000


def flight_events(departures: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Union departed flights and arrival reports with a non-null delay into one deduplicated stream.

    Event time is stored as an integer, ``event_micros``, so that Parquet scans can use it for data skipping.
    """
    departed = deduplicate_feed(
        filter_departed_flights(departures).select("leg_id", "event_at", *PREDICTORS),
        "leg_id",
    )
    reports = drop_missing(arrivals, [TARGET]).select(
        "report_id", "leg_id", "event_at", "sent_at", TARGET
    )
    events = departed.unionByName(
        deduplicate_feed(reports, "report_id"), allowMissingColumns=True
    )
    return events.withColumn("event_micros", F.unix_micros("event_at")).drop("event_at")


def join_departures_to_reports(
    left_events: DataFrame, right_events: DataFrame
) -> DataFrame:
    """Join the departures in ``left_events`` to the arrival reports in ``right_events``.

    Both inputs are stored ``flight_events``. A report matches its leg's departure if the gate arrival is within
    24 hours after it. Each example has the predictors known at takeoff and the reported delay as ``label``.
    """
    departures = left_events.filter("report_id IS NULL").selectExpr(
        "leg_id", "event_micros AS left_at", *PREDICTORS
    )
    reports = right_events.filter("report_id IS NOT NULL").drop(*PREDICTORS)
    within_max_duration = (F.col("event_micros") - F.col("left_at")).between(
        0, MAX_FLIGHT_DURATION_MICROS
    )
    # Either side may be small enough to broadcast: the batch's new reports or its new departures.
    if fits_broadcast(reports):
        matched = departures.join(F.broadcast(reports), "leg_id").filter(
            within_max_duration
        )
    else:
        matched = skew_aware_join(reports, departures, ["leg_id"]).filter(
            within_max_duration
        )
    return matched.selectExpr(
        "report_id",
        "leg_id",
        *PREDICTORS,
        f"{TARGET} AS label",
        "sent_at AS label_sent_at",
    )


class LabelingSink:
    """A ``Sink`` for ``flight_events`` that appends each example from ``join_departures_to_reports`` exactly once."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._events = PartitionedTable(spark, f"{folder}/events")
        self._examples = BatchTable(spark, f"{folder}/table")

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        return start_query(
            self._spark,
            stream.writeStream.foreachBatch(self.store),
            self._folder,
            interval,
        )

    def read(self) -> DataFrame:
        return self._examples.read().drop("batch")

    def store(self, events: DataFrame, batch_id: int) -> None:
        """Write a micro-batch and its newly matched examples. Replaying a batch is idempotent."""
        if batch_id in self._events.batches():
            # Force evaluation: the deduplication state is only updated once the batch's rows are computed.
            events.write.format("noop").mode("append").save()
        else:
            self._events.add(events, _week_partition())
        if batch_id not in self._examples.batches():
            self._examples.append(self._completed_by(batch_id))

    def _completed_by(self, batch_id: int) -> DataFrame:
        new_events = self._events.read_batch(batch_id)
        batches_by_week = self._events.index_of(
            new_events,
            _week_partition(-MAX_FLIGHT_DURATION_MICROS),
            _week_partition(MAX_FLIGHT_DURATION_MICROS),
        )
        prior_batches = {
            week: [stored_id for stored_id in batch_ids if stored_id < batch_id]
            for week, batch_ids in batches_by_week.items()
        }
        prior_events = self._events.read_indexed(prior_batches).drop("batch")
        return join_departures_to_reports(
            new_events.unionByName(prior_events), new_events
        ).unionByName(join_departures_to_reports(new_events, prior_events))


def _week_partition(offset_micros: int = 0) -> Column:
    return F.expr(
        f"(event_micros + {offset_micros}) DIV {7 * SECONDS_PER_DAY * 1_000_000}"
    )
