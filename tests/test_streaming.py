"""Tests that streaming output is unaffected by out-of-order input, restarts and failures."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.errors import StreamingQueryException

from delaylab.plans import sql
from delaylab.schema import PREDICTORS, SCHEDULED_DATE
from delaylab.sources.tables import SCHEMAS, read_table
from delaylab.streaming import accuracy, departures, jobs, labeling
from delaylab.streaming.feeds import read_feed, replay
from delaylab.streaming.files import cleaned_flight_stream
from delaylab.streaming.sinks import STATE_STORE_DEFAULTS, AppendSink, UpsertSink
from tests.odd_tables import make_valid_flights, make_table, write_csv
from tests.support import assert_matches_sql, assert_rows_equal, collect_rows

NOON = datetime(2008, 1, 1, 12, tzinfo=timezone.utc)


def out_of_order_feed(spark, data_dir, *feed_names):
    """Return two batches: the newest reports, then all reports, to simulate late and duplicate data."""
    tables = [read_table(spark, data_dir, name) for name in feed_names]
    return [[table.filter("sent_at > '2008-03-04'") for table in tables], tables]


def test_features_are_appended_exactly_once(spark, odd_dir, tmp_path):
    sink = AppendSink(spark, str(tmp_path))
    result_df = replay(
        departures.departure_features,
        out_of_order_feed(spark, odd_dir, "departures"),
        sink,
    )
    assert_matches_sql(result_df, odd_dir, sql.load_sql("stream_departure_features"))
    assert [spark.conf.get(key, None) for key in STATE_STORE_DEFAULTS] == [None] * len(
        STATE_STORE_DEFAULTS
    )


def test_sliding_windows_include_late_reports(spark, odd_dir, tmp_path):
    sink = UpsertSink(spark, str(tmp_path), departures.PROFILE_KEYS)
    result_df = replay(
        departures.sliding_profile,
        out_of_order_feed(spark, odd_dir, "departures"),
        sink,
    )
    assert_matches_sql(result_df, odd_dir, sql.load_sql("stream_column_profile"))


def test_labeling_joins_arrivals_to_late_departures(spark, odd_dir, tmp_path):
    batches = out_of_order_feed(spark, odd_dir, "departures", "arrivals")
    result_df = replay(
        labeling.flight_events, batches, labeling.LabelingSink(spark, str(tmp_path))
    )
    assert_matches_sql(result_df, odd_dir, sql.load_sql("stream_label_departures"))


def test_replayed_batch_does_not_duplicate_or_lose_labels(spark, odd_dir, tmp_path):
    class CrashingSink(labeling.LabelingSink):
        def store(self, events, batch_id):
            super().store(events, batch_id)
            raise RuntimeError("power cut")

    def write_feeds_and_run(sink):
        for name in ("departures", "arrivals"):
            read_table(spark, odd_dir, name).write.mode("append").parquet(
                f"{tmp_path}/{name}"
            )
        streams = (
            read_feed(spark, f"{tmp_path}/{name}", SCHEMAS[name])
            for name in ("departures", "arrivals")
        )
        sink.start(labeling.flight_events(*streams)).awaitTermination()
        return sink.read()

    with pytest.raises(StreamingQueryException, match="power cut"):
        write_feeds_and_run(CrashingSink(spark, f"{tmp_path}/out"))
    result_df = write_feeds_and_run(labeling.LabelingSink(spark, f"{tmp_path}/out"))
    assert_matches_sql(result_df, odd_dir, sql.load_sql("stream_label_departures"))


def test_upsert_is_idempotent_when_uncommitted_batch_is_replayed(
    spark, odd_dir, tmp_path
):
    class CrashingSink(UpsertSink):
        def store(self, changes):
            super().store(changes)
            raise RuntimeError("power cut")

    departures_df = read_table(spark, odd_dir, "departures")
    departures_df.write.parquet(f"{tmp_path}/inbox")
    volume_stream = departures.volume_by_day(
        read_feed(spark, f"{tmp_path}/inbox", departures_df.schema)
    )
    with pytest.raises(StreamingQueryException, match="power cut"):
        CrashingSink(spark, f"{tmp_path}/out", SCHEDULED_DATE).start(
            volume_stream
        ).awaitTermination()

    sink = UpsertSink(spark, f"{tmp_path}/out", SCHEDULED_DATE)
    sink.start(volume_stream).awaitTermination()
    assert_matches_sql(sink.read(), odd_dir, sql.load_sql("stream_daily_volume"))


def test_accuracy_reflects_corrections_and_retractions(spark, tmp_path):
    leg = {"leg_id": 1, "event_at": NOON, "sent_at": NOON}
    departures_df = make_table(
        spark, "departures", [leg | {"cancelled": 0, "dep_delay": 10.0}]
    )
    departures_df.write.parquet(f"{tmp_path}/departures")
    sink = accuracy.DailyAccuracySink(spark, f"{tmp_path}/out")

    def process_arrival(hours_later, delay):
        report = {
            "report_id": hours_later,
            "sent_at": NOON + timedelta(hours=hours_later),
            "arr_delay": delay,
        }
        arrivals_df = make_table(spark, "arrivals", [leg | report])
        arrivals_df.write.mode("append").parquet(f"{tmp_path}/arrivals")
        streams = (
            read_feed(spark, f"{tmp_path}/{name}", SCHEMAS[name])
            for name in ("departures", "arrivals")
        )
        sink.start(accuracy.baseline_outcomes(*streams)).awaitTermination()
        return collect_rows(sink.read().select("event_date", "n_legs", "mae"))

    assert process_arrival(2, 13.0) == [(date(2008, 1, 1), 1, 3.0)]
    assert process_arrival(5, 17.0) == [(date(2008, 1, 1), 1, 7.0)]
    assert process_arrival(3, 99.0) == [(date(2008, 1, 1), 1, 7.0)]
    assert process_arrival(6, None) == []


def test_running_job_processes_new_files(spark, odd_dir, tmp_path):
    job = jobs.daily_volume(spark, f"{tmp_path}/out")
    (tmp_path / "departures").mkdir()
    query = job.follow(spark, str(tmp_path), interval="200 milliseconds")
    try:
        for (batch_df,) in out_of_order_feed(spark, odd_dir, "departures"):
            batch_df.write.mode("append").parquet(f"{tmp_path}/departures")
            query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(job.sink.read(), odd_dir, sql.load_sql("stream_daily_volume"))


@pytest.mark.parametrize(
    "make_job",
    [jobs.departure_features, jobs.daily_volume, jobs.column_profile, jobs.labels],
)
def test_watermark_evicts_old_deduplication_state(spark, tmp_path, make_job):
    daily_events = [
        {"leg_id": n, "report_id": n, "event_at": NOON + timedelta(days=n)}
        for n in range(50)
    ]
    job = make_job(spark, f"{tmp_path}/out")
    for feed in job.feeds:
        reports = [
            event | {"sent_at": NOON, "cancelled": 0, "arr_delay": 1.0}
            for event in daily_events
        ]
        make_table(spark, feed, reports).write.parquet(f"{tmp_path}/{feed}")

    query = job.follow(spark, str(tmp_path), forget_after="10 days")
    query.awaitTermination()
    assert not job.sink.read().isEmpty()
    evicted_counts = [
        op.numRowsRemoved
        for op in query.lastProgress.stateOperators
        if op.operatorName == "dedupe"
    ]
    assert evicted_counts == [40] * len(job.feeds)


def test_labeling_reads_only_adjacent_week_partitions(spark, tmp_path):
    sink = labeling.LabelingSink(spark, str(tmp_path))
    value_exprs = ", ".join(
        f"1 AS {name}" for name in (*PREDICTORS, "arr_delay", "sent_at")
    )

    def make_event(leg_id, hour, report_id="NULL"):
        key_exprs = f"{leg_id} AS leg_id, bigint({report_id}) AS report_id, {hour}L * 3600000000 AS event_micros"
        return spark.sql(f"SELECT {key_exprs}, {value_exprs}")

    # Each leg departs in the last hour of its week, and the final leg arrives in the following week.
    for week in range(4):
        sink.store(make_event(week, 168 * week + 167), week)
    for file in tmp_path.glob("events/batch=[012]/*/*.parquet"):
        file.write_bytes(b"no longer readable")
    sink.store(make_event(3, 168 * 4 + 1, report_id=9), 4)
    assert collect_rows(sink.read().select("leg_id", "report_id")) == [(3, 9)]


def test_most_duplicates_are_dropped_before_shuffle(spark, tmp_path):
    df = make_table(
        spark,
        "departures",
        [{"leg_id": 1, "event_at": NOON, "sent_at": NOON, "cancelled": 0}] * 50_000,
    )
    df.write.parquet(f"{tmp_path}/inbox")

    sink = AppendSink(spark, f"{tmp_path}/out")
    query = sink.start(
        departures.departure_features(read_feed(spark, f"{tmp_path}/inbox", df.schema))
    )
    query.awaitTermination()
    assert sink.read().count() == 1
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 100
    )


def test_saved_outlier_fences_are_reused_when_history_changes(spark, odd_dir, tmp_path):
    history_df = read_table(spark, odd_dir, "flights")
    saved_fences = departures.load_or_compute_fences(history_df, f"{tmp_path}/fences")
    assert (
        departures.load_or_compute_fences(
            history_df.filter("dep_delay > 50"), f"{tmp_path}/fences"
        )
        == saved_fences
    )


def test_restart_ingests_only_new_files(spark, tmp_path):
    for name, n_flights in (("2007.csv", 3), ("1987.csv", 2)):
        write_csv(tmp_path / "inbox" / name, make_valid_flights(n_flights))
        sink = AppendSink(spark, f"{tmp_path}/out")
        sink.start(cleaned_flight_stream(spark, f"{tmp_path}/inbox")).awaitTermination()
    assert_rows_equal(
        sink.read().groupBy("file_name").count(), [("2007.csv", 3), ("1987.csv", 2)]
    )
