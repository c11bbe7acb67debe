"""Tests for training on blocks of binned rows. Large tables use this path; here it is also forced on small ones."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from delaylab.ml import blocks, trees
from delaylab.ml.evaluation import accuracy
from delaylab.operators.vectors import get_feature_array, vector_and_array
from tests.test_training import create_training_df


def use_blocks(monkeypatch):
    monkeypatch.setattr(trees, "MIN_ROWS_FOR_BLOCKS", 1)
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 1_000)


def predictions(model, df):
    return np.array(
        trees.predict(model, df).orderBy("id").select("prediction").collect()
    )


def test_large_table_bypasses_row_based_mllib_fit(spark, monkeypatch):
    monkeypatch.setattr(RandomForestRegressor, "fit", None)
    train_df = create_training_df(spark, 250_000)
    model = trees.fit_random_forest(train_df, n_trees=5, max_depth=7)
    assert (model.getNumTrees, model.getMaxDepth(), model.getMaxBins()) == (5, 7, 250)
    assert accuracy(model, train_df)["r2"] > 0.7
    bootstrap_sizes = [
        tree._java_obj.rootNode().impurityStats().count() for tree in model.trees
    ]
    assert (
        bootstrap_sizes == pytest.approx([250_000] * 5, rel=0.01)
        and len(set(bootstrap_sizes)) > 1
    )


def test_get_feature_array_ignores_stale_array_after_vector_is_replaced(spark):
    original_df = spark.range(1).select(vector_and_array(spark.range(1), ["id"]))
    replaced_df = original_df.withColumn(
        "features", array_to_vector(F.array(F.lit(7.0)))
    )
    assert [
        df.select(get_feature_array(df)).first()[0] for df in (original_df, replaced_df)
    ] == [[0.0], [7.0]]


@pytest.mark.parametrize("n_rows", [1, 3_000])
def test_block_based_gbt_matches_mllib(spark, monkeypatch, n_rows):
    train_df = create_training_df(spark, n_rows)
    expected = trees.fit_gbt(train_df, n_trees=4, max_depth=4)
    use_blocks(monkeypatch)
    monkeypatch.setattr(trees.GBTRegressor, "fit", None)
    actual = trees.fit_gbt(train_df, n_trees=4, max_depth=4)
    assert actual.treeWeights == expected.treeWeights
    assert predictions(actual, train_df) == pytest.approx(
        predictions(expected, train_df)
    )
    assert actual.featureImportances.toArray() == pytest.approx(
        expected.featureImportances.toArray()
    )
