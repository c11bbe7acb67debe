"""Tests that batched counting, tree node assignment and scoring of large tables match row-by-row results."""

import math
from functools import partial

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from delaylab.ml import blocks, boosting, histograms, packing, trees
from delaylab.ml.blocks import Bins, Block
from delaylab.ml.forest import grow_forest
from delaylab.ml.histograms import ROOT_NODE, Tree
from delaylab.ml.training_set import TrainingSet, stored_training_set
from delaylab.operators.vectors import vector_and_array
from delaylab.plans import experiments
from delaylab.workspace import get_shared_folder
from tests.test_large_tables import predictions, use_blocks
from tests.test_training import create_training_df


def with_feature_array(df):
    return df.select("id", "label", *vector_and_array(df, ["code", "wave", "noise"]))


@pytest.mark.parametrize(
    ("name", "depth"),
    [("random_forest", 0), ("random_forest", 7), ("boosted_trees", 3)],
)
def test_batch_predictions_match_mllib(spark, monkeypatch, name, depth):
    use_blocks(monkeypatch)
    df = create_training_df(spark, 2_000)
    model = trees.LEARNERS[name](with_feature_array(df), n_trees=3, max_depth=depth)
    edge_values = [-1.0, 0.5, 1.0, 7.0, 1e300, math.inf, -math.inf, math.nan]
    edge_case_df = df.filter("id < 64").withColumns(
        {
            "id": -1 - F.col("id"),
            "code": F.lit(edge_values)[F.col("id") % 8],
            "wave": F.lit(edge_values)[F.expr("id DIV 8")],
        }
    )
    scoring_df = with_feature_array(df.unionByName(edge_case_df))
    expected = np.array(
        model.transform(scoring_df).orderBy("id").select("prediction").collect()
    )
    monkeypatch.setattr(type(model), "transform", None)
    assert predictions(model, scoring_df) == pytest.approx(expected, rel=1e-12)
    assert trees.predict(model, scoring_df.filter("label > 1000")).collect() == []


def test_predict_uses_configured_prediction_column(spark, monkeypatch):
    use_blocks(monkeypatch)
    df = with_feature_array(create_training_df(spark))
    model = trees.fit_random_forest(df, n_trees=1, max_depth=1).setPredictionCol(
        "minutes"
    )
    assert trees.predict(model, df).columns == [*df.columns, "minutes"]


def test_carrier_comparison_uses_batch_scoring(spark, small_dir, monkeypatch):
    use_blocks(monkeypatch)
    for name, learner in trees.LEARNERS.items():
        monkeypatch.setitem(
            trees.LEARNERS, name, partial(learner, n_trees=2, max_depth=2)
        )
    for model_class in (trees.RandomForestRegressionModel, trees.GBTRegressionModel):
        monkeypatch.setattr(model_class, "transform", None)
    metrics_df = experiments.compare_models_by_carrier(spark, small_dir).filter(
        "rmse > 0"
    )
    assert {row.model for row in metrics_df.collect()} == {*trees.LEARNERS, "baseline"}


def test_stored_training_set_counts_groups_without_extra_scan(spark):
    udf_calls = spark.sparkContext.accumulator(0)
    carrier_udf = F.udf(
        lambda row_id: udf_calls.add(1)
        or ["AA", "AA", "aa", "AA ", "", None][row_id % 6]
    )
    with stored_training_set(
        create_training_df(spark).withColumn("carrier", carrier_udf("id")),
        count_by="carrier",
    ) as train_df:
        calls_after_storing = udf_calls.value
        group_sizes = dict(TrainingSet.of(train_df).sizes("carrier").collect())
    assert group_sizes == {"AA": 200, "aa": 100, "AA ": 100, "": 100, None: 100}
    assert udf_calls.value == calls_after_storing > 0


@pytest.mark.parametrize(
    ("max_bins", "seed", "scans"), [(10, 42, False), (30, 42, True), (10, 7, True)]
)
def test_small_sample_yields_same_bins_without_full_scan(
    spark, monkeypatch, max_bins, seed, scans
):
    df = with_feature_array(create_training_df(spark, 20_000))
    sampled_sources = []
    original_drawn_rows = blocks.drawn_rows
    monkeypatch.setattr(blocks, "MIN_QUANTILE_ROWS", 100)
    expected, _ = TrainingSet(df).binned(max_bins, seed)
    monkeypatch.setattr(
        blocks,
        "drawn_rows",
        lambda source, predicate: sampled_sources.append(source)
        or original_drawn_rows(source, predicate),
    )
    with stored_training_set(df) as train_df:
        actual, _ = TrainingSet.of(train_df).binned(max_bins, seed)
    np.testing.assert_equal(actual.thresholds, expected.thresholds)
    assert ["lots" in source.columns for source in sampled_sources] == [scans]


@pytest.mark.parametrize(("rounds_per_checkpoint", "n_caches"), [(25, 3), (2, 4)])
def test_boosting_persists_rows_only_every_few_rounds(
    spark, monkeypatch, rounds_per_checkpoint, n_caches
):
    df = create_training_df(spark, 3_000)
    persisted_rdds = []
    original_persist = RDD.persist
    expected = trees.fit_gbt(df, n_trees=8, max_depth=2)
    use_blocks(monkeypatch)
    get_shared_folder(spark)
    monkeypatch.setattr(boosting, "ROUNDS_PER_CHECKPOINT", rounds_per_checkpoint)
    monkeypatch.setattr(
        RDD,
        "persist",
        lambda rdd, level: persisted_rdds.append(rdd) or original_persist(rdd, level),
    )
    actual = trees.fit_gbt(df, n_trees=8, max_depth=2)
    assert predictions(actual, df) == pytest.approx(predictions(expected, df))
    assert [rdd.is_cached for rdd in persisted_rdds] == [False] * n_caches


def test_bootstrap_weights_match_poisson_inverse_cdf():
    scaled_cdf = np.cumsum([2**16 / math.e / math.factorial(n) for n in range(12)])
    draws = np.random.PCG64([5, 3]).random_raw(250_001).view(np.uint16)[:1_000_001]
    assert np.array_equal(
        Tree(5).weights(3, Block([], np.zeros(len(draws)))),
        np.searchsorted(scaled_cdf, draws + 0.5),
    )


@pytest.mark.parametrize("depth", [5, 8])
def test_forest_leaf_statistics_match_bootstrap_sample(spark, depth):
    rng = np.random.default_rng(0)
    bin_counts = [2, 3, 40, 300]
    n_rows = packing.CHUNK_ROWS + histograms.ROW_BATCH_SIZE
    bins = Bins(bin_counts, {3: np.arange(299.0)})
    binned_features = [rng.integers(n_bins, size=n_rows) for n_bins in bin_counts]
    block = Block(
        bins.pack(binned_features, n_rows),
        sum(binned_features) + rng.normal(size=n_rows),
    )
    for tree in grow_forest(
        spark.sparkContext.parallelize([(0, block)], 1), bins, n_rows, 2, depth, seed=1
    ):
        node_ids = np.full(n_rows, ROOT_NODE)
        weights = tree.weights(0, block)
        for node, (feature, goes_left, _) in sorted(tree.splits.items()):
            child_ids = (
                2 * node + ~np.frombuffer(goes_left, bool)[binned_features[feature]]
            )
            node_ids = np.where(node_ids == node, child_ids, node_ids)
        for leaf in tree.leaves():
            leaf_weights = weights[node_ids == leaf].astype(float)
            labels = block.labels[node_ids == leaf]
            expected = [
                np.count_nonzero(leaf_weights),
                leaf_weights.sum(),
                leaf_weights @ labels,
                leaf_weights @ labels**2,
            ]
            assert list(tree.moments[leaf]) == pytest.approx(expected)
            assert tree.sum_of(leaf) == pytest.approx(complex(*expected[1:3]))
