"""Tests for encoders and feature vectors, checked against the built-in Spark ML transformers."""

import math

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Window
from pyspark.sql import functions as F

from delaylab.operators import lookup
from delaylab.operators.encoding import (
    Vocabulary,
    add_group_count,
    label_encode,
    one_hot_encode,
)
from delaylab.operators.vectors import assemble_features
from tests.support import assert_rows_equal, make_df, physical_plan


def make_category_df(spark, values):
    return make_df(
        spark, "original string, k string", [(value, value) for value in values]
    )


def test_feature_vectors_match_spark_ml_pipeline(spark):
    sizes = [1.0, None, math.nan, math.inf, 0.0, -2.5, 4.0]
    df = make_df(
        spark,
        "size double, code string, kind string",
        list(zip(sizes, "baccdaa", "xyzzxyw")),
    )
    stages = [
        StringIndexer(
            inputCols=["code", "kind"], outputCols=["code_encoded", "kind_encoded"]
        ),
        OneHotEncoder(inputCol="kind_encoded", outputCol="kind_vec"),
        VectorAssembler(
            inputCols=["size", "kind_vec", "code_encoded"],
            outputCol="features",
            handleInvalid="skip",
        ),
    ]
    expected_df = Pipeline(stages=stages).fit(df).transform(df)
    assembled_df = assemble_features(
        one_hot_encode(label_encode(df, ["code"]), ["kind"]), stages[-1].getInputCols()
    )

    assert_rows_equal(
        *(
            result_df.select(vector_to_array("features"))
            for result_df in (assembled_df, expected_df)
        )
    )
    assert assembled_df.schema["features"].metadata["ml_attr"]["attrs"]["nominal"] == [
        {"idx": 4, "num_vals": 4}
    ]


def test_unseen_categories_in_keep_null_and_error_modes(spark, tmp_path):
    Vocabulary.fit(make_category_df(spark, [*"baccd", None, None, None]), ["k"]).save(
        f"{tmp_path}/codes"
    )
    vocabulary = Vocabulary.load(spark, f"{tmp_path}/codes")
    new_df = make_category_df(spark, ["c", "a", "d", "z", None])
    known_rows = [("c", 0.0), ("a", 1.0), ("d", 3.0)]

    assert_rows_equal(
        vocabulary.encode(new_df, ["k"], "keep").drop("k"),
        [*known_rows, ("z", 4.0), (None, 4.0)],
    )
    assert_rows_equal(
        vocabulary.encode(new_df, ["k"], "null").drop("k"),
        [*known_rows, ("z", None), (None, None)],
    )
    with pytest.raises(Exception, match="null or unseen code"):
        vocabulary.encode(new_df, ["k"], "error").collect()


def test_single_category_one_hot_encodes_to_empty_vector(spark):
    assert_rows_equal(
        one_hot_encode(make_category_df(spark, ["a", None]), ["k"], unknown="null"),
        [("a", []), (None, None)],
    )


@pytest.mark.parametrize(
    ("limit", "join"),
    [(lookup.MAX_BROADCAST_BYTES, "BroadcastHashJoin"), (0, "SortMergeJoin")],
)
def test_lookups_are_broadcast_only_within_size_limit(spark, monkeypatch, limit, join):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", limit)
    df = make_df(
        spark,
        "year int, day string",
        [(1, "a"), (1, "a"), (None, "a"), (None, "a"), (0, "a"), (1, "b")],
    )
    counted_df = add_group_count(df, df.columns, "n")
    encoded_df = label_encode(df, ["day"])

    assert join in physical_plan(counted_df)
    assert join in physical_plan(encoded_df)
    assert_rows_equal(
        counted_df,
        df.withColumn("n", F.count("*").over(Window.partitionBy(*df.columns))),
    )
    assert_rows_equal(encoded_df, df.selectExpr("year", "IF(day = 'a', 0D, 1D)"))
