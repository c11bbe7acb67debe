"""Tests for moments, quartiles, outliers and ranks against known values and Spark or NumPy reference results."""

import math
import random

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from delaylab.functions.statistics import METRICS
from delaylab.ml.evaluation import regression_metrics
from delaylab.operators import (
    correlation,
    distribution,
    drift,
    moments,
    outliers,
    ranking,
)
from tests.support import assert_rows_equal, make_df, collect_rows

ONE_TO_SEVEN = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0]


def create_numeric_df(spark, **columns):
    """Create a DataFrame of double columns, padding the shorter ones with nulls."""
    length = max(map(len, columns.values()))
    padded = (
        [*values, *[None] * (length - len(values))] for values in columns.values()
    )
    return make_df(
        spark, ", ".join(f"{name} double" for name in columns), list(zip(*padded))
    )


@pytest.mark.parametrize(
    "measure", [moments.column_moments, distribution.describe_columns]
)
def test_moments_match_known_values(spark, measure):
    df = create_numeric_df(
        spark, x=[*ONE_TO_SEVEN, 100.0, math.nan], flat=[0.1] * 7, lone=[3.0], none=[]
    ).repartition(3)
    shape_stats = (F.round(name, 6) for name in ("skewness", "kurtosis"))
    assert_rows_equal(
        measure(df, df.columns).select(
            "column_name", "n", "mean", "stddev", "max_value", *shape_stats
        ),
        [
            ("x", 8, 16.0, 34.0, 100.0, 2.252110, 3.103399),
            ("flat", 7, 0.1, 0.0, 0.1, None, None),
            ("lone", 1, 3.0, None, 3.0, None, None),
            ("none", 0, None, None, None, None, None),
        ],
    )


def test_quartiles_match_spark_exact_quantiles_across_sample_sizes(spark):
    rng = random.Random(3)
    df = create_numeric_df(
        spark,
        **{
            f"of_{n}": [float(rng.randint(-9, 9)) for _ in range(n)]
            for n in (*range(1, 14), 100)
        },
    )
    expected = df.approxQuantile(df.columns, [0.25, 0.5, 0.75], 0)
    assert_rows_equal(
        distribution.quartiles(df, df.columns),
        [(name, *quartiles) for name, quartiles in zip(df.columns, expected)],
    )


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    df = create_numeric_df(
        spark,
        beyond=[*ONE_TO_SEVEN, 100.0, math.nan],
        on=[12.0, *ONE_TO_SEVEN],
        none=[],
    )

    assert_rows_equal(
        outliers.iqr_fences(df, df.columns),
        [("beyond", -4.0, 12.0), ("on", -4.0, 12.0), ("none", None, None)],
    )
    assert_rows_equal(
        outliers.outlier_counts(df, df.columns), [("beyond", 1), ("on", 0), ("none", 0)]
    )
    assert outliers.filter_inliers(df, ["beyond", "on"]).count() == 7
    assert outliers.filter_inliers(df, ["none"]).isEmpty()


def test_outlier_trimming_repeats_until_convergence(spark):
    def reference_trim(values):
        remaining, n_passes = sorted(values), 0
        while True:
            q1, q3 = (
                remaining[math.ceil(len(remaining) * quantile) - 1]
                for quantile in (0.25, 0.75)
            )
            lower, upper = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
            inliers = [value for value in remaining if lower <= value <= upper]
            if inliers == remaining:
                return len(values), len(remaining), n_passes, lower, upper
            remaining, n_passes = inliers, n_passes + 1

    columns = {
        "one_sided": [2.0**n for n in range(30)],
        "two_sided": [(-1.5) ** n for n in range(30)],
        "flat": [1.0],
    }
    df = create_numeric_df(spark, **columns, none=[])
    expected = [(name, *reference_trim(values)) for name, values in columns.items()]
    assert expected[0][3] > 3
    assert_rows_equal(
        outliers.trim_until_stable(df, df.columns),
        [*expected, ("none", 0, 0, 0, None, None)],
    )


def test_running_total_is_unchanged_when_group_exceeds_max_window_rows(
    spark, monkeypatch
):
    df = spark.range(400).selectExpr(
        "IF(id % 3 = 0, NULL, id % 2) AS team", "-id AS score", "id % 5 AS weight"
    )
    expected = collect_rows(
        ranking.running_total(df, ["team"], [F.desc("score")], "weight")
    )

    monkeypatch.setattr(ranking, "MAX_WINDOW_ROWS", 60)
    assert_rows_equal(
        ranking.running_total(df, ["team"], [F.desc("score")], "weight"), expected
    )


def test_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(5)
    a = rng.normal(1e9, 1, 50)
    b = a - 1e9 + rng.normal(size=50)
    df = create_numeric_df(
        spark, a=a.tolist(), b=[*b[:40].tolist(), math.nan], c=[0.1] * 40 + [7.0], d=[]
    ).repartition(3)

    actual = {
        (left, right): (n, r)
        for left, right, n, r in collect_rows(
            correlation.compute_correlations(df, df.columns)
        )
    }
    assert len(actual) == 6
    assert actual["a", "b"] == (
        40,
        pytest.approx(np.corrcoef(a[:40], b[:40])[0, 1], abs=1e-6),
    )
    assert actual["b", "c"] == (40, None)
    assert actual["a", "d"] == (0, None)


def test_ks_distance_is_zero_for_identical_and_one_for_disjoint_distributions(spark):
    history_df = create_numeric_df(
        spark, same=[1.0, 2.0], apart=[1.0, 2.0], shifted=[1.0, 2.0], gone=[1.0]
    )
    new_df = create_numeric_df(
        spark,
        same=[1.0, 1.0, 2.0, 2.0],
        apart=[3.0],
        shifted=[2.0, 3.0],
        gone=[math.nan],
    )
    distances = drift.distribution_drift(history_df, new_df, history_df.columns).select(
        "column_name", "ks_distance"
    )
    assert_rows_equal(
        distances, [("same", 0.0), ("apart", 1.0), ("shifted", 0.5), ("gone", None)]
    )


def test_metrics_match_spark_regression_evaluator(spark):
    df = create_numeric_df(
        spark, label=[3.0, -0.5, 2.0, 7.0], prediction=[2.5, 0.0, 2.0, 8.0]
    )
    assert_rows_equal(
        regression_metrics(df),
        [(4, *(RegressionEvaluator(metricName=name).evaluate(df) for name in METRICS))],
    )


def test_r2_is_null_when_all_labels_are_equal(spark):
    df = create_numeric_df(spark, label=[0.1] * 7, prediction=[1.1] * 7).repartition(3)
    assert_rows_equal(regression_metrics(df), [(7, 1.0, 1.0, 1.0, None)])
