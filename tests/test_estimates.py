"""Tests that approximate aggregations stay within their error bounds of the exact results."""

import bisect
import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from delaylab.operators import sketches
from delaylab.plans import profiling
from delaylab.schema import ALLOWED_COLUMNS, NUMERIC_PREDICTORS, TARGET
from tests.support import collect_rows


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def flights(data_dir):
    return pq.read_table(f"{data_dir}/flights.parquet").to_pylist()


@pytest.fixture
def departed(flights):
    return [flight for flight in flights if flight["cancelled"] == 0]


def non_missing_values(flights, column):
    values = (flight[column] for flight in flights)
    return [
        value
        for value in values
        if value is not None and not (isinstance(value, float) and math.isnan(value))
    ]


def assert_near_quantile(estimate, sorted_values, quantile, relative_error):
    min_rank = bisect.bisect_left(sorted_values, estimate) + 1
    max_rank = bisect.bisect_right(sorted_values, estimate)
    rank_tolerance = relative_error * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert (
        min_rank - rank_tolerance
        <= quantile * len(sorted_values)
        <= max_rank + rank_tolerance
    )


def test_outlier_report(spark, data_dir, departed):
    report = profiling.approx_outlier_report(spark, data_dir).collect()
    assert {row.column_name for row in report} == {*NUMERIC_PREDICTORS, TARGET}
    for row in report:
        values, fence_offset = sorted(
            non_missing_values(departed, row.column_name)
        ), 1.5 * (row.q3 - row.q1)
        assert row.n == len(values)
        assert_near_quantile(row.q1, values, 0.25, 0.001)
        assert_near_quantile(row.q3, values, 0.75, 0.001)
        assert (row.lower_fence, row.upper_fence) == (
            row.q1 - fence_offset,
            row.q3 + fence_offset,
        )
        assert row.n_outliers == sum(
            not row.lower_fence <= value <= row.upper_fence for value in values
        )


def test_route_quartiles(spark, data_dir, departed):
    delays = defaultdict(list)
    for flight in departed:
        delays[flight["origin"], flight["dest"]] += non_missing_values([flight], TARGET)

    routes = collect_rows(profiling.approx_route_delay_quartiles(spark, data_dir))
    assert sorted(row[:2] for row in routes) == sorted(
        route for route in delays if delays[route] and None not in route
    )
    for origin, dest, n, *estimates in routes:
        assert n == len(delays[origin, dest])
        for estimate, quantile in zip(estimates, (0.25, 0.5, 0.75), strict=True):
            assert_near_quantile(estimate, sorted(delays[origin, dest]), quantile, 0.01)


def test_distinct_counts(spark, data_dir, flights):
    flights_by_period = defaultdict(list)
    for flight in flights:
        if flight["flight_year"] is not None:
            flights_by_period[str(flight["flight_year"])].append(flight)
            flights_by_period["all"].append(flight)

    counts = collect_rows(profiling.approx_distinct_counts(spark, data_dir))
    assert len(counts) == len(flights_by_period) * len(ALLOWED_COLUMNS)
    for period, column, n_values, estimate in counts:
        values = non_missing_values(flights_by_period[period], column)
        assert n_values == len(values)
        assert estimate == pytest.approx(
            len(set(values)), rel=0.05, abs=2 if values else 0
        )


def test_frequent_values(spark, data_dir, departed):
    for flight in departed:
        airports = (flight["origin"], flight["dest"])
        flight["route"] = None if None in airports else ">".join(airports)

    report = profiling.approx_frequent_values(spark, data_dir).collect()
    for column in ("origin", "tail_num", "flight_num", "route"):
        counts = Counter(map(str, non_missing_values(departed, column)))
        total, reported_rows = counts.total(), [
            row for row in report if row.column_name == column
        ]
        assert {item for item, n in counts.items() if n >= 0.001 * total} <= {
            row.item for row in reported_rows
        }
        for row in reported_rows:
            assert row.n_values == total
            assert (
                abs(row.n_estimate - counts[row.item])
                <= 0.0005 * total
                <= counts[row.item]
            )


def test_error_bounds_hold_when_input_exceeds_sketch_capacity(spark, monkeypatch):
    monkeypatch.setattr(sketches, "TASKS_PER_MERGE", 3)
    n = 500_000
    code_expr = (
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 600 = 1 THEN -2 ELSE id END AS code"
    )
    df = spark.range(n, numPartitions=8).selectExpr("id", code_expr)

    quartiles = sketches.approx_quartiles(df, ["id"], error=0.001).first()
    assert_near_quantile(quartiles.q1, range(n), 0.25, 0.001)
    assert_near_quantile(quartiles.q3, range(n), 0.75, 0.001)

    frequent_counts = dict(
        sketches.frequent_values(df, ["code"], 0.001)
        .select("item", "n_estimate")
        .collect()
    )
    assert frequent_counts == pytest.approx(
        {"-1": n / 3, "-2": n / 600}, abs=0.0005 * n
    )

    estimate = (
        sketches.distinct_sketches(df, ["id"])
        .agg(sketches.merged_distinct_count())
        .first()[0]
    )
    assert estimate == pytest.approx(n, rel=0.05)
