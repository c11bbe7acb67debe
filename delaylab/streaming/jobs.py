"""Streaming job definitions, each pairing a transform with a sink. A job persists everything under its ``folder``."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from delaylab.schema import SCHEDULED_DATE
from delaylab.sources.tables import SCHEMAS, read_table
from delaylab.streaming import accuracy, departures, labeling
from delaylab.streaming.feeds import split_into_batches, read_feed, replay
from delaylab.streaming.sinks import AppendSink, Sink, UpsertSink

ALL_FEEDS = ("departures", "arrivals")


@dataclass(frozen=True)
class LiveJob:
    """A job that applies ``transform`` to one input stream per entry in ``feeds`` and writes the result to ``sink``."""

    transform: Callable[..., DataFrame]
    sink: Sink
    feeds: tuple[str, ...] = ("departures",)
    can_forget: bool = True

    def follow(
        self,
        spark: SparkSession,
        input_dir: str,
        interval: str | None = None,
        forget_after: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the query on Parquet files arriving in ``<input_dir>/<feed>``.

        By default, state is unbounded and late data is always accepted. ``forget_after``, such as "30 days", sets
        an event-time watermark instead: older state is evicted, and records behind the watermark are dropped.
        """
        if forget_after and not self.can_forget:
            raise ValueError(
                "this job keeps its state by leg and not by time, so it cannot forget"
            )
        streams = [
            read_feed(spark, f"{input_dir}/{feed}", SCHEMAS[feed])
            for feed in self.feeds
        ]
        if forget_after:
            streams = [
                stream.withWatermark("event_at", forget_after) for stream in streams
            ]
        return self.sink.start(self.transform(*streams), interval)

    def backfill(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Replay the feeds stored in ``data_dir`` and return the output table."""
        feed_dfs = [read_table(spark, data_dir, feed) for feed in self.feeds]
        return replay(self.transform, split_into_batches(feed_dfs), self.sink)


def departure_features(spark: SparkSession, folder: str) -> LiveJob:
    """Build a job that appends each flight's calendar features."""
    return LiveJob(departures.departure_features, AppendSink(spark, folder))


def daily_volume(spark: SparkSession, folder: str) -> LiveJob:
    """Build a job that upserts daily flight and cancellation counts."""
    return LiveJob(departures.volume_by_day, UpsertSink(spark, folder, SCHEDULED_DATE))


def column_profile(spark: SparkSession, folder: str) -> LiveJob:
    """Build a job that upserts statistics for the monitored columns over 7-day sliding windows."""
    return LiveJob(
        departures.sliding_profile, UpsertSink(spark, folder, departures.PROFILE_KEYS)
    )


def labels(spark: SparkSession, folder: str) -> LiveJob:
    """Build a job that appends a labeled example for each arrival report."""
    return LiveJob(
        labeling.flight_events, labeling.LabelingSink(spark, folder), ALL_FEEDS
    )


def daily_accuracy(spark: SparkSession, folder: str) -> LiveJob:
    """Build a job that upserts the baseline's daily accuracy metrics."""
    return LiveJob(
        accuracy.baseline_outcomes,
        accuracy.DailyAccuracySink(spark, folder),
        ALL_FEEDS,
        can_forget=False,
    )


def outlier_alerts(history: DataFrame, folder: str) -> LiveJob:
    """Build a job that appends an alert per outlier, using fences computed from ``history`` on the first run."""
    fences = departures.load_or_compute_fences(history, f"{folder}/fences")
    return LiveJob(
        partial(departures.outlier_alerts, fences=fences),
        AppendSink(history.sparkSession, folder),
    )


def predictions(history: DataFrame, folder: str) -> LiveJob:
    """Build a job that appends delay predictions, using a random forest trained on ``history`` on the first run."""
    model = departures.load_or_train_model(history, "flight_id", f"{folder}/model")
    return LiveJob(
        partial(departures.scored_departures, model=model),
        AppendSink(history.sparkSession, folder),
    )


FEED_JOBS = {
    job.__name__: job
    for job in (
        departure_features,
        daily_volume,
        column_profile,
        labels,
        daily_accuracy,
    )
}
HISTORY_DEPENDENT_JOBS = {job.__name__: job for job in (outlier_alerts, predictions)}
