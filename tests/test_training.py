"""Tests for model training, tuning and persistence."""

import math
import threading
import time

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from delaylab.ml import trees
from delaylab.ml.evaluation import accuracy, evaluate_holdout
from delaylab.ml.features import Examples
from delaylab.ml.trees import (
    NoTrainingRows,
    fit_gbt,
    fit_random_forest,
    compute_input_importances,
    predict,
)
from delaylab.operators.splitting import train_test_split
from delaylab.operators.vectors import assemble_features
from delaylab.parallel import parallel_map
from tests.odd_tables import make_valid_flights, make_table
from tests.support import assert_rows_equal, settings


def create_training_df(spark, n_rows=600, n_codes=7, n_partitions=2):
    """Create training data whose label depends on a numeric feature and an unordered categorical feature."""
    nominal_metadata = {"ml_attr": {"type": "nominal", "num_vals": n_codes}}
    features_df = spark.range(n_rows, numPartitions=n_partitions).select(
        "id",
        (F.col("id") % n_codes).alias("code", metadata=nominal_metadata),
        F.sin("id").alias("wave"),
        F.cos(F.col("id") * 7).alias("noise"),
    )
    labeled_df = features_df.withColumn(
        "label", F.expr("20 * wave + 10 * (code % 2) + hash(id) % 3")
    )
    return assemble_features(labeled_df, ["code", "wave", "noise"])


def test_stored_examples_match_labeled_arrays(spark):
    examples = Examples.prepare(
        make_table(spark, "flights", make_valid_flights(200)), "flight_id"
    )
    with examples.stored() as df:
        assert_rows_equal(
            df.select("flight_id", vector_to_array("features"), "label"),
            examples.labeled_arrays(),
        )
        assert [
            attr["idx"]
            for attr in df.schema["features"].metadata["ml_attr"]["attrs"]["nominal"]
        ] == [10, 11, 12]


def test_max_bins_grows_with_category_count(spark):
    assert (
        fit_random_forest(
            create_training_df(spark, n_codes=300), n_trees=1
        ).getMaxBins()
        == 300
    )


def test_high_cardinality_feature_stays_categorical(spark):
    df = create_training_df(spark, 60_000, 6_000).withColumn(
        "label", F.expr("100D * (code % 2) + hash(id) % 3")
    )
    train_df, test_df = train_test_split(df, "id")
    assert accuracy(fit_gbt(train_df, n_trees=1, max_depth=1), test_df)["r2"] > 0.9


def test_random_forest_is_independent_of_input_partitioning(spark):
    rf_1, rf_13 = (
        fit_random_forest(create_training_df(spark, 20_000, n_partitions=n), n_trees=3)
        for n in (1, 13)
    )
    assert (
        rf_1.toDebugString.partition("\n")[2] == rf_13.toDebugString.partition("\n")[2]
    )


def test_training_keeps_infinite_predictors_and_drops_infinite_labels(spark):
    overrides = [
        {"distance": math.inf},
        {"dep_delay": -math.inf},
        {"arr_delay": math.inf},
        {},
    ] * 25
    flights = make_table(
        spark,
        "flights",
        [row | values for row, values in zip(make_valid_flights(100), overrides)],
    )
    with Examples.prepare(flights, "flight_id").stored() as df:
        assert df.count() == 75
        assert math.isfinite(accuracy(fit_random_forest(df, n_trees=2), df)["rmse"])


def test_random_forest_importances_sum_gains_across_trees(spark):
    # Each stump samples one feature. Stumps that sample the noise feature must carry less weight than the others.
    model = fit_random_forest(create_training_df(spark, 3_000), n_trees=12, max_depth=1)
    input_cols = ["code", "wave", "noise"]
    importances = compute_input_importances(model, input_cols, input_cols)
    assert importances["noise"] < 0.02 < model.featureImportances[2]
    assert sum(importances.values()) == pytest.approx(1)


def test_concurrent_fits_block_when_cache_budget_is_exceeded(spark):
    budget = trees._CacheBudget()
    active_row_counts = []
    observed_totals = []
    lock = threading.Lock()

    def simulate_fit(n_rows):
        with budget.reserve(n_rows, limit=100):
            with lock:
                active_row_counts.append(n_rows)
                observed_totals.append(sum(active_row_counts))
            time.sleep(0.2)
            with lock:
                active_row_counts.remove(n_rows)

    parallel_map(spark, simulate_fit, [40, 40, 500, 40, 40])
    assert set(observed_totals) == {40, 80, 500}


def test_empty_training_set_raises_on_fit_and_yields_null_metrics(spark):
    df = create_training_df(spark)
    with pytest.raises(NoTrainingRows):
        fit_random_forest(df.limit(0))
    assert evaluate_holdout(fit_gbt, df.limit(0), df)["rmse"] is None
