"""Tests for derived features, checked against hand-computed or brute-force results."""

import math

import numpy as np
import pytest

from delaylab.flights import with_airport_volume, with_previous_leg
from delaylab.operators.encoding import prior_period_target_means
from delaylab.operators.power import apply_powers, fit_yeo_johnson
from delaylab.plans import features
from tests.odd_tables import make_table
from tests.support import assert_rows_equal, connect_duckdb, make_df

DAY = {"flight_year": 2007, "flight_month": 5, "day_of_month": 1}


def flights(spark, columns, rows):
    return make_table(
        spark,
        "flights",
        [
            DAY | {"flight_id": i} | dict(zip(columns, row))
            for i, row in enumerate(rows)
        ],
    )


def reference_yeo_johnson(values, power):
    exponent = np.where(values >= 0, power, 2 - power) + 1e-13
    return np.sign(values) * np.expm1(exponent * np.log1p(np.abs(values))) / exponent


def test_previous_leg_is_last_actual_departure_of_same_aircraft(spark):
    null_leg = (None, None, None)
    cases = {
        ("N1", 600, 5.0): (1, None, None),
        # Scheduled second, but delayed so long that it departs after the next flight.
        ("N1", 900, 200.0): (3, 1100, 0.0),
        ("N1", 1100, 0.0): (2, 600, 5.0),
        ("N1", 2350, 30.0): (4, 900, 200.0),
        ("N1", 1500, None): null_leg,
        ("N2", 1200, 1.0): (1, None, None),
        **{
            (tail_num, crs_dep_time, 9.0): null_leg
            for tail_num in (None, "0", "NOTAIL", "notail ", "ØØ")
            for crs_dep_time in (700, 800)
        },
    }
    actual_df = with_previous_leg(
        flights(spark, ["tail_num", "crs_dep_time", "dep_delay"], cases)
    )
    expected = [(i, *leg) for i, leg in enumerate(cases.values())]
    assert_rows_equal(
        actual_df.select(
            "flight_id", "leg_no", "previous_crs_dep_time", "previous_dep_delay"
        ),
        expected,
    )


def test_airport_volume_is_null_for_missing_or_invalid_keys(spark):
    rows = [
        ("A", 905, 1),
        ("A", 959, 1),
        ("A", 1000, 1),
        ("A", 975, 1),
        (None, 905, 1),
        ("A", 905, None),
    ]
    actual_df = with_airport_volume(
        flights(spark, ["origin", "crs_dep_time", "day_of_month"], rows)
    )
    assert_rows_equal(
        actual_df.select("flight_id", "hourly_departures"),
        list(enumerate([2, 2, 1, None, None, None])),
    )


def test_prior_period_target_means_exclude_current_day(spark):
    rows = [
        ("a", 1, 10.0),
        ("a", 1, 20.0),
        ("a", 2, math.nan),
        ("a", 9, 99.0),
        ("a", None, 5.0),
        (None, 3, 5.0),
    ]
    actual_df = prior_period_target_means(
        make_df(spark, "key string, day int, delay double", rows),
        "delay",
        ["key"],
        ["day"],
    )
    assert_rows_equal(
        actual_df, [("a", 1, 0, None), ("a", 2, 2, 15.0), ("a", 9, 2, 15.0)]
    )


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_yeo_johnson_maximises_likelihood_and_writes_all_departed_flights(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    rows = features.transform_skewed_variables(spark, data_dir, str(tmp_path)).collect()
    tables = connect_duckdb(data_dir)
    assert sorted(row.column_name for row in rows) == sorted(features.SKEWED_COLUMNS)
    for row in rows:
        query = f"SELECT {row.column_name} FROM flights WHERE cancelled = 0 AND NOT isnan({row.column_name})"
        values = np.array(tables.sql(query).fetchall(), float)[:, 0]
        mean_signed_log = np.mean(np.sign(values) * np.log1p(np.abs(values)))
        best_power = max(
            np.linspace(-2, 2, 8001),
            key=lambda p: (p - 1) * mean_signed_log
            - np.log(reference_yeo_johnson(values, p).var()) / 2,
        )
        deviations = (
            reference_yeo_johnson(values, row.power)
            - reference_yeo_johnson(values, row.power).mean()
        )
        assert (row.n, row.power) == (
            len(values),
            pytest.approx(best_power, abs=0.0005),
        )
        assert row.skewness_after == pytest.approx(
            np.mean(deviations**3) / deviations.std() ** 3, abs=1e-6
        )
    output_df = spark.read.parquet(f"{tmp_path}/transformed").select(
        "flight_id", "arr_delay"
    )
    assert_rows_equal(
        output_df,
        tables.sql(
            "SELECT flight_id, arr_delay FROM flights WHERE cancelled = 0"
        ).fetchall(),
    )


def test_yeo_johnson_skips_constant_columns_and_preserves_missing_values(spark):
    df = make_df(
        spark,
        "x double, flat int",
        [(None, 1), (math.nan, 1), (-3.0, 1), (math.e - 1, None)],
    )
    assert list(fit_yeo_johnson(df, ["x", "flat"])) == ["x"]
    assert_rows_equal(
        apply_powers(df, {"x": 0.0}), [(None, 1), (math.nan, 1), (-7.5, 1), (1.0, None)]
    )
