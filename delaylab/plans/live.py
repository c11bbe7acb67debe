"""Streaming jobs run as backfills: each replays the stored feeds and returns the final output table.

Each job stops after an input batch and resumes from its checkpoint for the next. Late events are never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylab.sources.lines import write_files
from delaylab.sources.tables import read_table
from delaylab.streaming import jobs
from delaylab.streaming.files import cleaned_flight_stream
from delaylab.streaming.sinks import AppendSink
from delaylab.workspace import create_run_folder, scratch_folder


def stream_load_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch a folder for raw files and append their cleaned rows to a table, processing each file exactly once."""
    lines = read_table(spark, data_dir, "flight_lines")
    sink = AppendSink(spark, create_run_folder(spark, "cleaned-flights"))
    in_first_batch = F.hash("file_name") < 0
    with scratch_folder(spark, "inbox") as landing_folder:
        for batch in (lines.filter(in_first_batch), lines.filter(~in_first_batch)):
            write_files(batch, landing_folder)
            sink.start(cleaned_flight_stream(spark, landing_folder)).awaitTermination()
    return sink.read()


def stream_departure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each flight's calendar features to a table as it departs."""
    return jobs.departure_features(
        spark, create_run_folder(spark, "departure-features")
    ).backfill(spark, data_dir)


def stream_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily flight counts, upserting a day's row when late events arrive."""
    return jobs.daily_volume(spark, create_run_folder(spark, "daily-volume")).backfill(
        spark, data_dir
    )


def stream_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's delay, distance and scheduled duration over sliding seven-day windows."""
    return jobs.column_profile(
        spark, create_run_folder(spark, "sliding-profile")
    ).backfill(spark, data_dir)


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each departure whose delay, distance or duration is outside the historical IQR fences."""
    history = read_table(spark, data_dir, "flights")
    return jobs.outlier_alerts(
        history, create_run_folder(spark, "outlier-alerts")
    ).backfill(spark, data_dir)


def stream_score_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest, then predict the arrival delay of each flight in the departure stream."""
    history = read_table(spark, data_dir, "flights")
    return jobs.predictions(
        history, create_run_folder(spark, "live-predictions")
    ).backfill(spark, data_dir)


def stream_label_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join both feeds into labeled examples: the features known at departure and the reported arrival delay."""
    return jobs.labels(spark, create_run_folder(spark, "labeled-departures")).backfill(
        spark, data_dir
    )


def stream_daily_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the baseline's daily error metrics as delays are reported, corrected or retracted."""
    return jobs.daily_accuracy(
        spark, create_run_folder(spark, "daily-accuracy")
    ).backfill(spark, data_dir)
