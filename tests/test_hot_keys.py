"""Tests that shuffle joins split a hot key, which holds a third of the rows, across several tasks."""

import pytest

from delaylab.flights import with_previous_leg, with_volume
from delaylab.operators import lookup
from delaylab.operators.encoding import label_encode
from delaylab.schema import PREDICTORS
from delaylab.streaming.labeling import join_departures_to_reports
from delaylab.workspace import scratch_table
from tests.support import (
    assert_rows_equal,
    max_task_shuffle_rows,
    physical_plan,
    collect_rows,
    settings,
)

N_FLIGHTS = 60_000

# Spark's thresholds, scaled down to the size of the test data.
LARGE_TABLE_CONF = {
    "spark.sql.shuffle.partitions": 64,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}
# Disable AQE skew handling so that only the library's own salting splits hot keys.
NO_SKEW_MITIGATION_CONF = {
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.enabled": "false",
}


@pytest.fixture(scope="module")
def flights(spark):
    """Yield skewed flights, materialized so the optimizer cannot fold constant columns out of the join keys."""
    column_exprs = dict.fromkeys(PREDICTORS, "1") | {
        "dep_delay": "sin(id)",
        "distance": "cos(id)",
        "flight_year": "key",
    }
    column_exprs |= dict.fromkeys(("origin", "tail_num"), "string(key)")
    skewed_df = spark.range(N_FLIGHTS, numPartitions=4).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )
    with scratch_table(
        skewed_df.selectExpr(
            "*", *(f"{sql} AS {name}" for name, sql in column_exprs.items())
        ),
        "hot",
    ) as table:
        yield table


def labels_of_one_busy_leg(flights):
    legs = flights.selectExpr(
        "id AS leg_id",
        "CAST(NULL AS bigint) AS report_id",
        "0L AS event_micros",
        *PREDICTORS,
    )
    reports = flights.selectExpr(
        "key AS leg_id",
        "id AS report_id",
        "1L AS event_micros",
        "dep_delay AS arr_delay",
        "id AS sent_at",
    )
    return join_departures_to_reports(legs, reports)


def encoded_origins(flights):
    return label_encode(flights, ["origin"])


@pytest.mark.parametrize(
    "step", [with_volume, with_previous_leg, encoded_origins, labels_of_one_busy_leg]
)
def test_aqe_splits_hot_key_and_preserves_row_count(spark, monkeypatch, flights, step):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    with settings(spark, LARGE_TABLE_CONF):
        joined = step(flights)
        assert joined.toArrow().num_rows == N_FLIGHTS
    assert "skew=true" in physical_plan(joined)


@pytest.mark.parametrize(
    "step", [with_volume, with_previous_leg, labels_of_one_busy_leg]
)
def test_hot_key_is_split_across_tasks_without_aqe_skew_join(
    spark, monkeypatch, flights, step
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(lookup, "ROWS_PER_PART", 2000)

    def run_join():
        assert step(flights).toArrow().num_rows == N_FLIGHTS

    with settings(spark, NO_SKEW_MITIGATION_CONF):
        assert max_task_shuffle_rows(spark, run_join) < N_FLIGHTS // 4


@pytest.mark.parametrize("how", ["inner", "left", "semi", "left_anti"])
@pytest.mark.parametrize(
    "hot_key", ["0", "1", "NULL"], ids=["matched", "unmatched", "null"]
)
def test_salting_distributes_hot_key_without_changing_results(
    spark, monkeypatch, hot_key, how
):
    skewed_df = spark.range(12_000, numPartitions=8).selectExpr(
        "id", f"IF(id % 3 = 0, {hot_key}, id) AS key"
    )
    lookup_df = spark.range(0, 3000, 2).selectExpr(
        "int(nullif(id, 2)) AS key", "explode(array(id, -id)) AS value"
    )
    expected = collect_rows(lookup.join_lookup(skewed_df, lookup_df, ["key"], how))
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(lookup, "ROWS_PER_PART", 500)
    with settings(spark, NO_SKEW_MITIGATION_CONF):
        assert (
            max_task_shuffle_rows(
                spark,
                lambda: assert_rows_equal(
                    lookup.join_lookup(skewed_df, lookup_df, ["key"], how), expected
                ),
            )
            < 2500
        )


def test_rejects_join_type_that_would_duplicate_salted_rows(spark):
    with pytest.raises(ValueError, match="cannot be salted"):
        lookup.skew_aware_join(spark.range(1), spark.range(1), ["id"], "full")
