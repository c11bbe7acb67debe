"""Tests that rank and volume lookups join on a hashed key and return the same rows as a regular join."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from delaylab.ml.features import Examples
from delaylab.operators.lookup import skew_aware_join
from tests.odd_tables import make_valid_flights, make_table


def broadcast_join_key_prefixes(df):
    """Return the leading identifier of each broadcast join key in the executed plan."""
    return re.findall(
        r"BroadcastHashJoin \[(\w+)", df._jdf.queryExecution().executedPlan().toString()
    )


def test_rank_and_volume_lookups_use_hashed_join_keys(spark):
    examples = Examples.prepare(
        make_table(spark, "flights", make_valid_flights(50)), "flight_id"
    )
    assert broadcast_join_key_prefixes(examples.unstored()).count("xxhash64") == 4


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_hash_collisions_do_not_cause_false_matches(spark, how, match_nulls):
    # xxhash64 skips nulls, so (1, NULL) and (NULL, 1) collide.
    df = spark.sql(
        "VALUES (1, NULL), (NULL, 1), (NULL, 2), (NULL, NULL), (1, 2), (1, 2), (2, 1) AS t(a, b)"
    )
    lookup_df = spark.sql(
        "VALUES (1, NULL, 1), (NULL, 1, 2), (2, NULL, 3), (NULL, NULL, 4), (1, 2, 5) AS t(a, b, n)"
    )
    actual, expected = (
        skew_aware_join(
            df,
            lookup_df,
            ["a", "b"],
            how,
            match_nulls=match_nulls,
            n_bytes=0,
            by_hash=by_hash,
        )
        for by_hash in (True, False)
    )
    assert broadcast_join_key_prefixes(actual) == ["xxhash64"]
    assert (actual.columns, Counter(actual.collect())) == (
        expected.columns,
        Counter(expected.collect()),
    )


def test_equal_keys_of_different_types_still_match(spark):
    df = spark.sql("SELECT 1 AS code")
    lookup_df = spark.sql("SELECT 1L AS code, 7 AS n")
    assert skew_aware_join(df, lookup_df, ["code"], by_hash=True).collect() == [(1, 7)]
