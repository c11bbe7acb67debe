"""End-to-end CLI tests, from raw files to saved models and predictions."""

import logging

import pytest

from delaylab.cli import main
from delaylab.plans import sql
from delaylab.plans.catalog import JOBS
from delaylab.sources.tables import read_table
from delaylab.streaming import jobs
from tests.odd_tables import make_valid_flights, write_csv
from tests.support import assert_matches_sql, assert_rows_equal


@pytest.fixture(autouse=True)
def capture_reports(caplog):
    caplog.set_level(logging.INFO, logger="delaylab")


def test_train_on_catalog_table_with_string_columns(spark, tmp_path):
    spark.read.csv(
        write_csv(tmp_path / "a.csv", make_valid_flights(100)), header=True
    ).createOrReplaceTempView("downloaded")
    main(
        [
            "train",
            "--table",
            "downloaded",
            "--models",
            "random_forest",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out/reports/accuracy").first().n_rows == 100
    assert (
        spark.read.parquet(f"{tmp_path}/out/reports/variables")
        .filter("column_name = 'taxi_out'")
        .first()
        .mean
        > 5
    )


def test_train_exits_with_error_when_no_rows_are_usable(spark, tmp_path):
    with pytest.raises(SystemExit, match="no usable rows"):
        main(["train", write_csv(tmp_path / "empty.csv", [])])


def test_train_fails_fast_when_output_dir_exists(spark, tmp_path):
    with pytest.raises(SystemExit, match="exists already"):
        main(["train", "never-read.csv", "--output", str(tmp_path)])


def test_load_and_watch_write_output_tables(spark, tmp_path):
    write_csv(tmp_path / "files" / "a.csv", make_valid_flights(4))
    main(["load", f"{tmp_path}/files", "--output", f"{tmp_path}/loaded"])
    main(["watch", f"{tmp_path}/files", "--output", f"{tmp_path}/watched"])
    assert [
        spark.read.parquet(f"{tmp_path}/{table}").count()
        for table in ("loaded", "watched/table")
    ] == [4, 4]


def test_follow_resumes_with_same_model(spark, odd_dir, empty_dir, tmp_path):
    legs_df = read_table(spark, odd_dir, "departures").filter("leg_id >= 0")
    rekeyed_df = legs_df.withColumn("leg_id", legs_df.leg_id + 1_000)
    for batch_df, history_dir in (
        (legs_df, odd_dir),
        (legs_df.union(rekeyed_df), empty_dir),
    ):
        batch_df.write.mode("append").parquet(f"{tmp_path}/departures")
        main(
            [
                "follow",
                "predictions",
                str(tmp_path),
                "--history",
                history_dir,
                "--output",
                f"{tmp_path}/out",
            ]
        )

    scored_df = spark.read.parquet(f"{tmp_path}/out/table")
    first_run_df = scored_df.filter("leg_id < 1000")
    second_run_df = scored_df.filter("leg_id >= 1000")
    assert_rows_equal(
        first_run_df.select("leg_id"),
        legs_df.filter("cancelled = 0").select("leg_id").distinct(),
    )
    assert_rows_equal(
        second_run_df.withColumn("leg_id", second_run_df.leg_id - 1_000), first_run_df
    )


def test_follow_consumes_both_feeds(spark, odd_dir, tmp_path):
    for feed in jobs.ALL_FEEDS:
        read_table(spark, odd_dir, feed).write.parquet(f"{tmp_path}/{feed}")
    main(["follow", "daily_accuracy", str(tmp_path), "--output", f"{tmp_path}/out"])
    accuracy_df = jobs.daily_accuracy(spark, f"{tmp_path}/out").sink.read()
    assert_matches_sql(accuracy_df, odd_dir, sql.load_sql("stream_daily_accuracy"))


def test_follow_rejects_forget_after_for_unsupported_job(spark, tmp_path):
    with pytest.raises(SystemExit, match="cannot forget"):
        main(
            [
                "follow",
                "daily_accuracy",
                str(tmp_path),
                "--forget-after",
                "1 day",
                "--output",
                f"{tmp_path}/out",
            ]
        )


def test_run_writes_reports_to_given_output_dir(spark, odd_dir, tmp_path):
    main(["run", "drop_missing_rows", odd_dir, "--deliver-to", str(tmp_path)])
    assert spark.read.parquet(f"{tmp_path}/reports/rows_lost").count() == 1


def test_jobs_can_be_listed_and_run(spark, small_dir, capsys, caplog):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    main(["run", "regression_metrics", small_dir])
    assert "rmse" in caplog.text
