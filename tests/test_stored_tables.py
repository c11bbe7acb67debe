"""Tests for tables that are updated incrementally in batches."""

import pytest
from pyspark.sql import functions as F

from delaylab.operators.moments import MOMENT_COLUMNS, column_moments
from delaylab.plans import sql
from delaylab.sources import batches
from delaylab.sources.batches import KeyedTable
from delaylab.sources.leg_table import LegTable
from delaylab.sources.profile_table import ProfileTable
from delaylab.sources.tables import read_table
from tests.support import assert_matches_sql, assert_rows_equal, make_df, collect_rows


def test_upsert_keeps_latest_row_per_key_across_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "BATCHES_PER_SNAPSHOT", 3)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    expected = {}
    for updates in (
        {1: "a", None: "a"},
        {1: "b", 2: "b"},
        {2: "c", None: None},
        {3: "d"},
        {},
        {1: "f"},
    ):
        table.upsert(make_df(spark, "key int, value string", list(updates.items())))
        expected |= updates
        assert_rows_equal(table.read(), list(expected.items()))
    assert_rows_equal(
        table.matching(make_df(spark, "key int", [(1,), (1,), (3,), (9,)])),
        [(1, "f"), (3, "d")],
    )


def test_upsert_reads_and_rewrites_only_affected_partition_after_many_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "BATCHES_PER_SNAPSHOT", 8)
    table = KeyedTable(spark, str(tmp_path), ["day"], F.expr("day DIV 7"))

    def make_update(day, value):
        return spark.sql(f"SELECT {day} AS day, '{value}' AS value")

    for day in range(40):
        table.upsert(make_update(day, "first"))
    for value in ("second", "third"):
        table.upsert(make_update(16, value))
    assert {
        partition_dir.name for partition_dir in tmp_path.glob("batch=4?/part=*")
    } == {"part=2"}

    matched_df = table.matching(make_update(16, "").select("day"))
    assert {"/".join(file.split("/")[-3:-1]) for file in matched_df.inputFiles()} == {
        "batch=41/part=2",
        "batch=42/part=2",
    }
    assert_rows_equal(matched_df, [(16, "third")])
    assert_rows_equal(
        table.read(), [(day, "third" if day == 16 else "first") for day in range(40)]
    )


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(2).withColumn("value", F.lit("old")))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            spark.range(100).selectExpr(
                "id", "IF(id = 99, raise_error('stopped'), 'new') AS value"
            )
        )
    assert_rows_equal(table.read(), [(0, "old"), (1, "old")])


def test_leg_merge_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    departures, arrivals = (
        read_table(spark, odd_dir, name) for name in ("departures", "arrivals")
    )
    for bucket in (2, 0, 1, 2):
        table = LegTable(spark, str(tmp_path))
        table.merge(
            departures.filter(F.pmod("leg_id", 3) == bucket),
            arrivals.filter(F.pmod("report_id", 3) == bucket),
        )
    assert_matches_sql(table.read(), odd_dir, sql.load_sql("merge_reports_into_table"))


def test_incremental_profile_matches_full_recompute_and_ignores_duplicate_periods(
    spark, tmp_path
):
    df = spark.range(90).selectExpr(
        "CAST(id DIV 30 AS int) AS year",
        "1e7 + id * id % 17 AS far",
        "IF(id >= 59, id, NULL) AS late",
        "0.1D AS flat",
    )
    columns = ["far", "late", "flat"]
    for year in (0, 1, 1, 2):
        profile = ProfileTable(spark, str(tmp_path), "year", columns)
        profile.add(df.filter(F.col("year") == year))

    expected = [
        (year, *row)
        for year in profile.periods()
        for row in collect_rows(
            column_moments(df.filter(F.col("year") <= year), columns).select(
                "column_name", *MOMENT_COLUMNS
            )
        )
    ]
    assert len(expected) == 9
    assert_rows_equal(profile.cumulative(), expected)
