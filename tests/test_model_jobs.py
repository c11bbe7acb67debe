"""Tests that the model jobs are consistent with their input tables and accurate on held-out flights."""

import math
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from delaylab.ml.evaluation import regression_metrics
from delaylab.ml.features import INPUTS
from delaylab.plans import experiments, live, models, sql, study_steps
from delaylab.schema import NUMERIC_PREDICTORS
from tests import odd_tables
from tests.support import assert_rows_equal, connect_duckdb

MODEL_NAMES = ["random_forest", "boosted_trees"]
DERIVED_FEATURES_SQL = sql.load_sql("derive_flight_features")
MIN_R2 = 0.5
DATA_DIR_FIXTURES = ["medium_dir", "learnable_odd_dir"]


@pytest.fixture
def data_dir(request, tables):
    return request.getfixturevalue(tables)


@pytest.fixture
def query(data_dir):
    """Return a SQL runner for the tables and the views of their usable rows: ``history``, ``year`` and ``files``."""
    connection = connect_duckdb(data_dir)
    is_usable = sql.load_sql("shared/is_usable")
    sources = {
        "year": sql.load_sql("typed_year"),
        "files": sql.load_sql("read_flight_files"),
    }
    for name, source in {"history": "FROM flights", **sources}.items():
        connection.sql(
            f"CREATE VIEW {name} AS FROM ({source}) WHERE cancelled = 0 AND {is_usable}"
        )
    return lambda statement: connection.sql(statement).fetchall()


@pytest.fixture
def count(query):
    return lambda source: query(f"SELECT count(*) FROM {source}")[0][0]


def parametrize_jobs(*jobs):
    """Parametrize a test to check the ``result`` of each job on each dataset in ``DATA_DIR_FIXTURES``."""
    return pytest.mark.parametrize(
        ("job", "tables"), list(product(jobs, DATA_DIR_FIXTURES))
    )


def assert_test_split_size(n_test, n_rows):
    assert abs(n_test - n_rows / 5) <= 2 * math.sqrt(n_rows)


def assert_metrics(row, min_r2=MIN_R2):
    assert row.rmse**2 == pytest.approx(row.mse)
    assert 0 < row.mae <= row.rmse
    assert min_r2 < row.r2 < 1


@parametrize_jobs(models.delay_model_application)
def test_delay_model_on_raw_files(result, count):
    rows = result.collect()
    assert [row.model for row in rows] == MODEL_NAMES
    for row in rows:
        assert row.n_train + row.n_test == row.n_rows == count("files")
        assert row.n_test == rows[0].n_test
        assert_test_split_size(row.n_test, row.n_rows)
        assert_metrics(row)


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
@pytest.mark.parametrize(
    ("job", "grid", "source"),
    [
        (models.tune_forest_size, models.FOREST_SIZE_GRID, "history"),
    ],
)
def test_tuning_reports_test_metrics_only_for_best_params(result, count, grid, source):
    best, *others = result.orderBy(F.desc("is_best")).collect()
    assert len(others) == len(grid.settings()) - 1
    assert best.is_best and best.test_r2 > MIN_R2 and best.n_rows == count(source)
    for row in others:
        assert row.cv_rmse >= best.cv_rmse
        assert (row.is_best, row.test_rmse, row.test_r2) == (False, None, None)


@parametrize_jobs(models.random_forest_predictions, models.boosted_trees_predictions)
def test_every_usable_flight_has_a_prediction(result, query, count):
    assert_rows_equal(
        result.dropna().select("flight_id", "label"),
        query("SELECT flight_id, arr_delay FROM history"),
    )
    holdout_metrics = regression_metrics(result.filter("is_test")).first()
    assert_test_split_size(holdout_metrics.n_rows, count("history"))
    assert_metrics(holdout_metrics)


@parametrize_jobs(models.score_departures, live.stream_score_departures)
def test_each_complete_departure_is_scored_once(spark, data_dir, job, result, query):
    if job is models.score_departures:
        volumes_sql = f"WITH flights AS (SELECT DISTINCT leg_id AS flight_id, * FROM departures) FROM ({DERIVED_FEATURES_SQL})"
        expected = query(f"SELECT flight_id, daily_flight_volume FROM ({volumes_sql})")
        assert_rows_equal(result.select("leg_id", "daily_flight_volume"), expected)
    is_complete = " AND ".join(
        f"coalesce(isfinite({name}), false)" for name in NUMERIC_PREDICTORS
    )
    assert_rows_equal(
        result.selectExpr("leg_id", "is_scored", "prediction IS NOT NULL"),
        query(
            f"SELECT DISTINCT leg_id, {is_complete}, {is_complete} FROM departures WHERE cancelled = 0"
        ),
    )
    delays = spark.read.parquet(f"{data_dir}/departures.parquet").select(
        "leg_id", "dep_delay"
    )
    assert (
        result.filter("is_scored")
        .join(delays, "leg_id")
        .corr("prediction", "dep_delay")
        > 0.6
    )


@parametrize_jobs(models.retrain_and_promote)
def test_retraining_holds_out_latest_20_percent_of_legs(result, count, tables):
    merged_sql = sql.load_sql("merge_reports_into_table")
    is_usable = sql.load_sql("shared/is_usable")
    n_legs = count(f"({merged_sql}) WHERE cancelled = 0 AND {is_usable}")
    current, retrained = result.collect()
    assert current.n_test == retrained.n_test == math.ceil(n_legs / 5)
    assert (current.n_train, retrained.n_train) == (
        count("history"),
        count("history") + n_legs - current.n_test,
    )
    assert (current.is_serving, retrained.is_serving) == (
        retrained.rmse >= current.rmse,
        retrained.rmse < current.rmse,
    )
    for row in (current, retrained):
        # The edge-case feeds generate arrivals independently of departures, so no model can predict them.
        assert_metrics(row, MIN_R2 if tables == "medium_dir" else -math.inf)


@parametrize_jobs(experiments.feature_importances)
def test_departure_delay_is_most_important_feature_for_both_models(result):
    rows = result.collect()
    for model in MODEL_NAMES:
        importances = {
            row.input_name: row.importance for row in rows if row.model == model
        }
        assert set(importances) == set(INPUTS)
        assert min(importances.values()) >= 0 and sum(
            importances.values()
        ) == pytest.approx(1)
        assert max(importances, key=importances.get) == "dep_delay"


@parametrize_jobs(experiments.boosting_error_curve)
def test_training_error_is_non_increasing_across_boosting_rounds(result, query):
    curve = result.orderBy("round_no").collect()
    assert [row.round_no for row in curve] == list(range(1, 21))
    assert all(curr.train_rmse <= prev.train_rmse for prev, curr in pairwise(curve))
    assert [row for row in curve if row.is_best] == [
        min(curve, key=lambda row: row.test_rmse)
    ]
    assert (
        curve[-1].test_rmse < 0.7 * query("SELECT stddev(arr_delay) FROM history")[0][0]
    )


@parametrize_jobs(experiments.eliminate_weak_inputs)
def test_feature_elimination_ends_with_departure_delay(result):
    steps = result.collect()
    assert (
        [row.n_inputs for row in steps]
        == [len(row.inputs) for row in steps]
        == [17, 13, 9, 5, 1]
    )
    assert all(set(curr.inputs) < set(prev.inputs) for prev, curr in pairwise(steps))
    assert steps[-1].inputs == ["dep_delay"]
    assert all(row.r2 > 0.4 and row.inputs == sorted(row.inputs) for row in steps)


@parametrize_jobs(experiments.derived_feature_effect)
def test_schedule_only_features_have_lowest_r2(result):
    all_features, no_derived, schedule_only = result.collect()
    assert [row.n_inputs for row in (all_features, no_derived, schedule_only)] == [
        17,
        13,
        14,
    ]
    assert all_features.n_test == no_derived.n_test == schedule_only.n_test
    assert_metrics(all_features, max(MIN_R2, schedule_only.r2))
    assert_metrics(no_derived, max(MIN_R2, schedule_only.r2))


@parametrize_jobs(experiments.outlier_removal_effect)
def test_outlier_removal_lowers_r2(result, count):
    with_outliers, inliers_only = result.collect()
    assert (
        with_outliers.n_admitted
        == with_outliers.n_train + with_outliers.n_test
        == count("history")
    )
    assert inliers_only.n_admitted == count(
        f"history JOIN ({sql.load_sql('filter_inliers')}) USING (flight_id)"
    )
    assert inliers_only.n_test == with_outliers.n_test
    assert_metrics(with_outliers, max(MIN_R2, inliers_only.r2))


@parametrize_jobs(
    experiments.compare_models_by_carrier, experiments.model_errors_by_delay_band
)
def test_error_breakdowns_use_same_test_set_for_every_model(result, query):
    [(n_rows, variance)] = query("SELECT count(*), var_pop(arr_delay) FROM history")
    pooled = (
        result.groupBy("model")
        .agg(F.sum("n_test"), F.expr("sum(n_test * rmse * rmse) / sum(n_test)"))
        .collect()
    )

    assert {model for model, _, _ in pooled} == {*MODEL_NAMES, "baseline"}
    assert result.filter(
        "abs(mean_error) > mae + 1e-9 OR mae > rmse + 1e-9 OR (n_test = 0) <> isnull(mae)"
    ).isEmpty()
    for _, n_test, mse in pooled:
        assert n_test == pooled[0][1]
        assert_test_split_size(n_test, n_rows)
        assert mse < variance / 2
    if "unique_carrier" in result.columns:
        carrier_counts = query(
            "SELECT unique_carrier, count(*) FROM history GROUP BY unique_carrier"
        )
        assert_rows_equal(
            result.select("unique_carrier", "n_rows").distinct(), carrier_counts
        )


@parametrize_jobs(experiments.cross_validate_models)
def test_cross_validation_selects_model_with_lowest_rmse(result, count):
    rows = result.collect()
    folds = {
        model: [row for row in rows if row.model == model] for model in MODEL_NAMES
    }
    best_model = min(
        MODEL_NAMES, key=lambda model: sum(row.rmse for row in folds[model])
    )

    assert [row for row in rows if row.is_chosen] == folds[best_model]
    assert [sum(row.n_test for row in folds[model]) for model in MODEL_NAMES] == [
        count("history")
    ] * 2
    for row in rows:
        assert_metrics(row)


@parametrize_jobs(experiments.models_per_year)
def test_trains_one_model_per_year(result, query):
    rows = result.collect()
    year_counts = query(
        "SELECT flight_year, count(*) FROM history WHERE flight_year IS NOT NULL GROUP BY flight_year"
    )
    assert_rows_equal([row[:2] for row in rows], year_counts)
    for row in rows:
        assert_test_split_size(row.n_test, row.n_rows)
        assert (row.rmse is None) == (row.n_test in (0, row.n_rows))
        if row.flight_year not in odd_tables.EDGE_CASE_VALUES["flight_year"]:
            assert_metrics(row, MIN_R2 if row.n_rows >= 5_000 else 0)


@parametrize_jobs(experiments.validate_on_latest_year)
def test_models_generalize_to_latest_year(result, query, count):
    by_year_sql = "SELECT flight_year, count(*), sqrt(avg((arr_delay - dep_delay) ** 2)) FROM history GROUP BY 1"
    latest_year, n_test, baseline_rmse = query(f"{by_year_sql} ORDER BY 1 DESC")[0]
    assert [row.model for row in result.collect()] == MODEL_NAMES
    for row in result.collect():
        assert (row.test_year, row.n_test, row.baseline_rmse) == (
            latest_year,
            n_test,
            pytest.approx(baseline_rmse),
        )
        assert row.n_train == count(f"history WHERE flight_year < {latest_year}")
        assert_metrics(row)


def test_single_flight_returns_counts_and_null_metrics(spark, tmp_path):
    data_dir = odd_tables.write(tmp_path, {"flights": odd_tables.make_valid_flights(1)})
    assert_rows_equal(
        experiments.models_per_year(spark, data_dir).select("n_rows", "rmse"),
        [(1, None)],
    )
    validation_df = experiments.validate_on_latest_year(spark, data_dir)
    assert_rows_equal(
        validation_df.select("n_train", "n_test", "rmse"), [(0, 1, None)] * 2
    )


@parametrize_jobs(study_steps.forest_trees, study_steps.boosting_trees)
def test_ensembles_have_twenty_shallow_trees(result):
    trees = result.collect()
    assert [tree.tree_no for tree in trees] == list(range(1, 21))
    assert all(tree.depth <= 5 and tree.n_nodes < 2**6 for tree in trees)
    assert "dep_delay" in {tree.top_input for tree in trees}


@parametrize_jobs(study_steps.predicted_year)
def test_predicted_year_scores_rows_with_complete_predictors(result, count):
    assert result.count() == count("year_extract WHERE cancelled = 0")
    assert_metrics(regression_metrics(result.dropna(), "arr_delay").first())


@parametrize_jobs(models.delay_model_on_history)
def test_delay_model_on_typed_history(result, count, query):
    [cardinalities] = query(
        "SELECT count(DISTINCT origin), count(DISTINCT dest) FROM flights WHERE cancelled = 0"
    )
    assert [row.model for row in result.collect()] == MODEL_NAMES
    for row in result.collect():
        assert (row.n_rows, row.max_bins) == (
            count("history"),
            max(250, max(cardinalities) + 1),
        )
        assert_metrics(row)
