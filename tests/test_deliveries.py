"""Tests that saved reports and models are readable, complete and consistent with each job's result."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from delaylab.flights import DAILY_VOLUME_COLUMN
from delaylab.ml import linear
from delaylab.ml.evaluation import regression_metrics
from delaylab.ml.trees import fit_gbt
from delaylab.plans import cleaning, features, models, profiling, sql
from delaylab.reporting import MAX_LOGGED_ROWS
from delaylab.sources.tables import read_table
from tests import odd_tables
from tests.support import assert_matches_sql, assert_rows_equal, connect_duckdb


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: spark.read.parquet(f"{tmp_path}/reports/{name}")


def count(data_dir, from_clause):
    return (
        connect_duckdb(data_dir)
        .sql(f"SELECT count(*) FROM {from_clause}")
        .fetchall()[0][0]
    )


@pytest.mark.parametrize(
    "job", [profiling.explore_cleaned_flights, models.delay_model_on_history]
)
def test_code_frequency_report_is_not_truncated(
    spark, small_dir, tmp_path, stored, job
):
    job(spark, small_dir, str(tmp_path))
    assert stored("code_frequencies").count() > MAX_LOGGED_ROWS
    assert_matches_sql(
        stored("code_frequencies"), small_dir, sql.load_sql("category_frequencies")
    )


def test_cleaning_reports_dropped_rows_and_columns(spark, odd_dir, tmp_path, stored):
    n_flown = cleaning.clean_flights(spark, odd_dir, str(tmp_path)).count()
    n_complete = cleaning.drop_missing_rows(spark, odd_dir, str(tmp_path)).count()
    n_rows = count(odd_dir, "flights")
    n_cancelled = count(odd_dir, "flights WHERE cancelled = 1")
    assert_rows_equal(stored("cancellations"), [(n_rows, n_cancelled, n_flown, 0)])
    assert_rows_equal(stored("constant_columns"), [])
    assert_rows_equal(stored("rows_lost"), [(n_rows, n_complete, n_rows - n_complete)])


def test_warns_with_fallback_path_when_output_dir_is_omitted(spark, odd_dir, caplog):
    cleaning.drop_missing_rows(spark, odd_dir)
    [warning] = [
        record.getMessage()
        for record in caplog.records
        if record.levelname == "WARNING"
    ]
    assert spark.read.parquet(f"{warning.split()[-1]}/reports/rows_lost").count() == 1


def test_each_preprocessing_stage_writes_a_preview(spark, odd_dir, tmp_path, stored):
    features.prepare_flight_files(spark, odd_dir, str(tmp_path))
    for stage, column in {
        "encoded": "origin_encoded",
        "derived": DAILY_VOLUME_COLUMN,
        "one_hot": "season_vec",
    }.items():
        assert stored(f"{stage}_preview").select(column).count() == 20


@pytest.mark.parametrize("max_direct_terms", [linear.MAX_DIRECT_TERMS, 0])
def test_ridge_regression_solves_normal_equations(
    spark, small_dir, tmp_path, stored, monkeypatch, max_direct_terms
):
    monkeypatch.setattr(linear, "MAX_DIRECT_TERMS", max_direct_terms)
    model_df = models.linear_delay_model(spark, small_dir, str(tmp_path))
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/model"), model_df)
    intercept, *terms = model_df.orderBy(F.col("input_name") != "intercept").collect()

    steps = ("derive_flight_features", "keyed_train_test_split")
    joins = (f"JOIN ({sql.load_sql(step)}) USING (flight_id)" for step in steps)
    table = connect_duckdb(small_dir).sql(
        f"FROM flights {' '.join(joins)} WHERE {sql.load_sql('shared/is_usable')}"
    )
    columns = dict(zip(table.columns, map(np.array, zip(*table.fetchall()))))
    design_matrix = np.array(
        [
            columns[t.input_name] == t.category if t.category else columns[t.input_name]
            for t in terms
        ]
    ).T
    is_train = columns["side"] == "train"
    x = design_matrix[is_train]
    y = columns["arr_delay"][is_train]
    assert len(terms) == len(linear.NUMERIC_INPUTS) + sum(
        len(set(columns[name][is_train])) for name in linear.CATEGORICAL_INPUTS
    )

    x_scaled = (x - x.mean(axis=0)) / x.std(axis=0)
    expected_coefs = np.linalg.solve(
        x_scaled.T @ x_scaled / len(y) + 0.01 * np.eye(len(terms)),
        x_scaled.T @ y / len(y),
    )
    assert [term.spread for term in terms] == pytest.approx(x.std(axis=0))
    assert [term.spread * term.coefficient for term in terms] == pytest.approx(
        expected_coefs, abs=2e-4
    )
    residuals = (
        columns["arr_delay"]
        - intercept.coefficient
        - design_matrix @ [term.coefficient for term in terms]
    )
    assert (intercept.n_train, residuals[is_train].mean()) == (
        len(y),
        pytest.approx(0, abs=1e-4),
    )
    assert stored("accuracy").first().mse == pytest.approx(
        np.mean(residuals[~is_train] ** 2)
    )


def test_ridge_regression_gives_constant_features_zero_coefficients(spark, tmp_path):
    flights = [
        row | {"flight_month": 7, "unique_carrier": "XA"}
        for row in odd_tables.make_valid_flights(60)
    ]
    model_df = models.linear_delay_model(
        spark, odd_tables.write(tmp_path, {"flights": flights}), f"{tmp_path}/out"
    )
    constant_terms_df = model_df.filter(
        "spread = 0 AND input_name <> 'intercept'"
    ).select("input_name", "coefficient")
    assert_rows_equal(
        constant_terms_df,
        [("flight_month", 0.0), ("season", 0.0), ("unique_carrier", 0.0)],
    )
