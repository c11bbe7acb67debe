"""Tests that training on large tables avoids redundant work without changing its results."""

from datetime import datetime
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest
from delaylab.ml import blocks, registry, trees
from delaylab.ml.evaluation import accuracy
from delaylab.ml.features import Examples
from delaylab.plans import experiments
from tests.odd_tables import make_valid_flights, make_table
from tests.test_large_tables import use_blocks


@pytest.fixture
def binnings(monkeypatch):
    """Force block-based training and return a list that records each binning pass over the data."""
    calls, original_fn = [], blocks.scratch_table
    use_blocks(monkeypatch)
    monkeypatch.setattr(
        blocks, "scratch_table", lambda *args: calls.append(args) or original_fn(*args)
    )
    return calls


@pytest.fixture
def small_models(monkeypatch):
    """Train small models, since the number of binning passes does not depend on model size."""
    for name, learner in trees.LEARNERS.items():
        monkeypatch.setitem(
            trees.LEARNERS, name, partial(learner, n_trees=2, max_depth=2)
        )


@pytest.mark.parametrize("scale", [1, 0.25, 1e298])
def test_bin_encoding_matches_searchsorted(scale):
    values = np.arange(5_000.0) % 700 * scale - 50
    thresholds = np.arange(-20, 280) * float(scale)
    (bin_indices,) = blocks.Bins([len(thresholds) + 1], {0: thresholds}).encode(
        values[:, None]
    )
    assert bin_indices.tolist() == np.searchsorted(thresholds, values).tolist()


def test_bin_encoding_looks_up_each_integer_value_once(monkeypatch):
    lookups = []
    monkeypatch.setattr(
        np,
        "searchsorted",
        lambda edges, values: lookups.extend(values) or edges.searchsorted(values),
    )
    blocks.Bins([3], {0: np.array([0.5, 4.0])}).encode(
        np.arange(5_000.0)[:, None] % 10 - 3
    )
    assert lookups == list(range(-3, 7))


@pytest.mark.parametrize(
    ("n_legs", "n_test"), [(0, 0), (1, 1), (5, 1), (6, 2), (41, 9)]
)
def test_time_split_holds_out_latest_legs_using_only_key_columns(spark, n_legs, n_test):
    legs = [
        (leg_id, datetime(2008, 1, 1 + leg_id % 3) if leg_id > 4 else None)
        for leg_id in range(n_legs)
    ]
    sorted_ids = [
        leg_id for leg_id, _ in sorted(legs, key=lambda leg: leg[1] or datetime.min)
    ]
    splits = registry._split_train_test_by_time(
        spark.createDataFrame(legs, "leg_id bigint, event_at timestamp")
    )
    actual = [{row.leg_id for row in split_df.collect()} for split_df in splits]
    assert actual == [
        set(sorted_ids[: n_legs - n_test]),
        set(sorted_ids[n_legs - n_test :]),
    ]


def test_latest_year_validation_bins_once_for_both_models(
    spark, small_dir, binnings, small_models
):
    assert (
        experiments.validate_on_latest_year(spark, small_dir).filter("rmse > 0").count()
        == 2
    )
    assert len(binnings) == 1


def test_examples_are_stored_without_dictionary_encoding(spark):
    with Examples.prepare(
        make_table(spark, "flights", make_valid_flights(2_000)), "flight_id"
    ).stored() as df:
        row_groups = [
            group
            for file in df.inputFiles()
            for group in pq.read_metadata(file).to_dict()["row_groups"]
        ]
    encodings = {
        name
        for group in row_groups
        for column in group["columns"]
        for name in column["encodings"]
    }
    assert "PLAIN" in encodings and not any("DICTIONARY" in name for name in encodings)


def test_feature_importances_bin_once_for_both_models(
    spark, small_dir, binnings, small_models
):
    importances_df = experiments.feature_importances(spark, small_dir)
    assert sum(row.importance for row in importances_df.collect()) == pytest.approx(2)
    assert len(binnings) == 1


@pytest.mark.parametrize(
    ("rows_per_core", "n_side_by_side"), [(3_000_000, 1), (200_000, 3)]
)
def test_blocks_are_partitioned_for_one_task_per_core(
    spark, rows_per_core, n_side_by_side
):
    df = spark.range(1_000).selectExpr(
        "array(0D) AS values", "double(id) AS label", "xxhash64(id) AS lot"
    )
    n_cores = spark.sparkContext.defaultParallelism
    blocks_rdd = blocks.build_binned_blocks(
        df, rows_per_core * n_cores, blocks.Bins([2], {}), n_side_by_side
    )
    assert blocks_rdd.getNumPartitions() == np.ceil(n_cores / n_side_by_side)
    assert sorted(
        label for _, block in blocks_rdd.collect() for label in block.labels
    ) == list(range(1_000))


def test_carrier_comparison_bins_once_for_both_models(
    spark, small_dir, binnings, small_models
):
    metrics_df = experiments.compare_models_by_carrier(spark, small_dir).filter(
        "rmse > 0"
    )
    assert {row.model for row in metrics_df.collect()} == {*trees.LEARNERS, "baseline"}
    assert len(binnings) == 1


def test_delay_band_comparison_bins_once_for_both_models(
    spark, small_dir, binnings, small_models
):
    metrics_df = experiments.model_errors_by_delay_band(spark, small_dir).filter(
        "rmse > 0"
    )
    assert {row.model for row in metrics_df.collect()} == {*trees.LEARNERS, "baseline"}
    assert len(binnings) == 1
