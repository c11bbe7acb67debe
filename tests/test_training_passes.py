"""Tests that training minimizes scans and data movement while producing the same trees."""

from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from delaylab.ml import boosting, bundles, features, trees
from delaylab.ml.blocks import Bins, Block
from delaylab.ml.histograms import ROOT_NODE, Split, Tree, group_rows_by_node
from delaylab.ml.packing import NodeFinder, PackingLayout
from delaylab.operators.splitting import train_test_split
from delaylab.plans import experiments
from delaylab.sources.tables import read_table
from tests.odd_tables import make_valid_flights
from tests.test_large_tables import predictions, use_blocks
from tests.test_training import create_training_df


@pytest.mark.parametrize(("step_size", "n_full_sums"), [(0.1, 2), (0.5, 5)])
def test_boosting_recomputes_root_histogram_only_after_full_step(
    spark, monkeypatch, step_size, n_full_sums
):
    df = create_training_df(spark, 3_000)
    requested_nodes = []
    original_fn = boosting._histograms
    expected_model = trees.fit_gbt(df, n_trees=5, max_depth=3, step_size=step_size)
    use_blocks(monkeypatch)
    monkeypatch.setattr(
        boosting,
        "_histograms",
        lambda *args: requested_nodes.append(args[-1]) or original_fn(*args),
    )
    actual_model = trees.fit_gbt(df, n_trees=5, max_depth=3, step_size=step_size)
    assert predictions(actual_model, df) == pytest.approx(
        predictions(expected_model, df)
    )
    assert requested_nodes.count([ROOT_NODE]) == n_full_sums


@pytest.mark.parametrize(("depth", "every"), [(0, 1), (3, 2), (6, 1), (8, 1), (8, 3)])
def test_packed_node_lookup_matches_tree_traversal(depth, every):
    rng = np.random.default_rng(0)
    bin_counts = [1, 2, 7, *[256] * 16, 300, 70_000]
    bins, tree = Bins(bin_counts, {}), Tree()
    block = Block(
        bins.pack([rng.integers(n_bins, size=2_000) for n_bins in bin_counts], 2_000),
        np.zeros(2_000),
    )
    for node, feature in enumerate(
        rng.integers(len(bin_counts), size=2**depth - 1).tolist(), start=ROOT_NODE
    ):
        tree.splits[node] = Split(
            feature, (rng.random(bin_counts[feature]) < 0.5).tobytes(), (0j, 0j)
        )
    nodes, (chunk,) = tree.leaves()[::every], PackingLayout(bins).pieces(block)
    actual = zip(*NodeFinder(bins, tree, nodes).find(chunk.words))
    expected = group_rows_by_node(bins, tree, nodes, block, np.ones(2_000))
    assert [(row, nodes[i]) for row, i in actual] == sorted(
        (row, node) for node, rows in expected for row in rows
    )


def test_bundles_preserve_values_and_sampled_rows(spark):
    values_expr = "array(id - 50D, id / 7, id * 1000D, 1e300D, -32768D) AS values"
    df = spark.range(100, numPartitions=3).selectExpr(
        "id AS lot", values_expr, "id / 3 AS label"
    )
    with bundles.bundled(df) as bundled_df:
        batches = bundles.batches_to_numpy(bundled_df.toArrow().to_batches())
        decoded_rows = [
            row
            for batch in batches
            for row in zip(*(array.tolist() for array in batch))
        ]
        sampled_rows = bundles.drawn_rows(
            bundled_df, lambda sample_key: sample_key % 90 == 1
        ).collect()
    assert sorted(decoded_rows) == df.collect()
    assert (
        sorted(sampled_rows)
        == df.filter(F.col("lot") % 90 == 1).drop("label").collect()
    )


def test_bundles_are_written_without_dictionary_encoding_or_statistics(spark):
    df = spark.range(100, numPartitions=1).selectExpr(
        "id % 2 AS lot", "array(1D) AS values", "0D AS label"
    )
    with bundles.bundled(df) as bundled_df:
        (row_group,) = pq.read_metadata(bundled_df.inputFiles()[0]).to_dict()[
            "row_groups"
        ]
    assert not any(
        column["has_dictionary_page"] or column["is_stats_set"]
        for column in row_group["columns"]
    )


@pytest.fixture
def history(spark, small_dir, monkeypatch):
    """Return the usable flights, forcing small block-based models and disabling the row-level examples table."""
    use_blocks(monkeypatch)
    monkeypatch.setattr(features, "scratch_table", None)
    for name, learner in trees.LEARNERS.items():
        monkeypatch.setitem(
            trees.LEARNERS, name, partial(learner, n_trees=2, max_depth=2)
        )
    return features.Examples.prepare(
        read_table(spark, small_dir, "flights"), "flight_id"
    ).flights


def test_carrier_comparison_does_not_materialize_row_level_examples(
    spark, small_dir, history
):
    metrics = experiments.compare_models_by_carrier(spark, small_dir).collect()
    dfs = history, train_test_split(history, "flight_id")[1]
    total_counts, test_counts = (
        dict(df.groupBy("unique_carrier").count().collect()) for df in dfs
    )
    assert {
        row[:2]: (row.n_rows, row.n_test, row.rmse is not None) for row in metrics
    } == {
        (model, carrier): (n_rows, test_counts.get(carrier, 0), carrier in test_counts)
        for model in (*trees.LEARNERS, "baseline")
        for carrier, n_rows in total_counts.items()
    }


def test_delay_band_comparison_does_not_materialize_row_level_examples(
    spark, small_dir, history
):
    metrics_df = experiments.model_errors_by_delay_band(spark, small_dir).filter(
        "rmse > 0"
    )
    expected = dict.fromkeys(
        [*trees.LEARNERS, "baseline"], train_test_split(history, "flight_id")[1].count()
    )
    assert dict(metrics_df.groupBy("model").sum("n_test").collect()) == expected
