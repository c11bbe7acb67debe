"""Tests that train/test splits and folds are disjoint, exhaustive, unbiased and deterministic."""

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from delaylab.flights import filter_departed_flights, filter_usable_flights
from delaylab.operators.splitting import k_folds, key_bucket, train_test_split
from delaylab.plans import features
from delaylab.sources.tables import read_table
from tests.support import assert_rows_equal, make_df, collect_rows


def ids(df):
    return {row[0] for row in collect_rows(df)}


def test_split_depends_on_seed_but_not_on_partitioning(spark):
    train_ids, test_ids = map(ids, train_test_split(spark.range(10_000), "id"))

    assert train_ids | test_ids == set(range(10_000))
    assert not train_ids & test_ids
    assert abs(len(test_ids) - 2_000) <= 200
    assert (
        ids(train_test_split(spark.range(10_000).repartition(7), "id")[1]) == test_ids
    )
    assert ids(train_test_split(spark.range(10_000), "id", seed=1)[1]) != test_ids


def test_k_folds_splits_training_rows_evenly(spark):
    train_df, _ = train_test_split(spark.range(10_000), "id")
    all_ids = ids(train_df)
    folds = [
        (ids(fold_train_df), ids(fold_val_df))
        for fold_train_df, fold_val_df in k_folds(train_df, "id")
    ]

    assert sum(len(val_ids) for _, val_ids in folds) == len(all_ids)
    for train_ids, val_ids in folds:
        assert train_ids == all_ids - val_ids
        assert abs(len(val_ids) - len(all_ids) / 3) <= 2.5 * math.sqrt(len(all_ids))


def test_key_bucket_is_reproducible_with_standard_md5(spark):
    df = make_df(
        spark, "year int, number int, origin string", [(1987, None, "Q\u00e9 ")]
    )
    digest = hashlib.md5("42:1987::Q\u00e9 ".encode()).hexdigest()
    assert collect_rows(df.select(key_bucket(df.columns))) == [
        (int(digest[:8], 16) % 100,)
    ]


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_split_holds_out_20_percent_of_usable_flights_per_year_and_carrier(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    flights = filter_usable_flights(
        filter_departed_flights(read_table(spark, data_dir, "flights"))
    )
    split_df = features.train_test_split(spark, data_dir)
    assert_rows_equal(split_df.drop("side"), flights.select("flight_id", "arr_delay"))

    count_exprs = (
        F.count("*").alias("n"),
        F.count_if(F.col("side") == "test").alias("n_test"),
    )
    for group_cols in ([], ["flight_year"], ["unique_carrier"]):
        for group in (
            split_df.join(flights, "flight_id")
            .groupBy(*group_cols)
            .agg(*count_exprs)
            .filter("n >= 100")
            .collect()
        ):
            assert abs(group.n_test - group.n / 5) <= 2 * math.sqrt(group.n)
