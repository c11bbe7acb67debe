"""Tests for job execution: scan pushdown, shuffles, and the location of intermediate data."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from delaylab import workspace
from delaylab.plans import cleaning, delays, features, ingest, profiling, quality
from delaylab.sources.tables import read_table
from tests.support import physical_plan


def test_filters_and_projections_are_pushed_down(spark, small_dir):
    plan = physical_plan(delays.regression_metrics(spark, small_dir))
    assert "EqualTo(cancelled,0)" in plan
    assert "ReadSchema: struct<arr_delay:double,dep_delay:double,cancelled:int>" in plan


@pytest.mark.parametrize(
    "job",
    [
        ingest.read_flight_files,
        cleaning.filter_inliers,
        features.derive_flight_features,
        features.train_test_split,
    ],
)
def test_row_wise_jobs_avoid_shuffles_and_python_udfs(spark, small_dir, job):
    assert not re.search(
        r"\bExchange|Python|Arrow|Cartesian|NestedLoop",
        physical_plan(job(spark, small_dir)),
    )


def test_approx_quartiles_read_only_required_columns(spark, small_dir):
    plan = physical_plan(profiling.approx_route_delay_quartiles(spark, small_dir))
    assert (
        "ReadSchema: struct<arr_delay:double,origin:string,dest:string,cancelled:int>"
        in plan
    )


def test_labeled_set_is_built_without_shuffling_flights(spark, small_dir):
    plan_above_scan = physical_plan(features.build_labeled_set(spark, small_dir)).split(
        "FileScan"
    )[0]
    assert "Exchange" not in plan_above_scan


@pytest.mark.parametrize(
    "job",
    [delays.variable_correlations, quality.null_counts_by_year, quality.row_loss_audit],
)
def test_multi_column_aggregations_use_single_scan_without_sort(spark, small_dir, job):
    plan = physical_plan(job(spark, small_dir))
    assert plan.count("FileScan") == 1
    assert "SortAggregate" not in plan


def test_partitioned_table_preserves_column_order_and_prunes_partitions(
    spark, small_dir, tmp_path
):
    flights = read_table(spark, small_dir, "flights")
    flights.write.partitionBy("flight_year").parquet(f"{tmp_path}/flights.parquet")
    partitioned = read_table(spark, str(tmp_path), "flights")

    assert partitioned.columns == flights.columns
    assert "PartitionFilters: [isnotnull(flight_year" in physical_plan(
        partitioned.filter("flight_year = 1987")
    )


def test_scratch_table_uses_shared_dir_and_removes_only_its_own_files(spark):
    shared_dir = Path(spark.conf.get(workspace.CHECKPOINT_DIR_KEY))
    (shared_dir / "theirs").touch()
    paths_before = set(shared_dir.iterdir())
    with workspace.scratch_table(spark.range(3), "ids") as table:
        assert all(str(shared_dir) in file for file in table.inputFiles())
        assert table.count() == 3
    assert set(shared_dir.iterdir()) == paths_before


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=workspace.CHECKPOINT_DIR_KEY):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
