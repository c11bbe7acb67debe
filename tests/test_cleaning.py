"""Tests for dropping columns and rows, and for the audit reports on what was dropped."""

import math

from pyspark.sql import functions as F

from delaylab.operators import cleaning, counting
from delaylab.schema import ColumnRoles
from tests.support import assert_rows_equal, make_df, collect_rows


def test_null_and_nan_count_as_distinct_values(spark):
    schema = "all_null int, one_null int, same int, all_nan double, nan_or_null double, zeros double, text string"
    df = make_df(
        spark,
        schema,
        [
            (None, 1, 1, math.nan, math.nan, 0.0, "a"),
            (None, None, 1, math.nan, None, -0.0, "a "),
        ],
    )
    constant_columns = ["all_null", "same", "all_nan", "zeros"]

    assert cleaning.constant_columns(df, df.columns) == constant_columns
    assert cleaning.drop_constant_columns(df, protect=["same"]).columns == [
        "one_null",
        "same",
        "nan_or_null",
        "text",
    ]
    assert_rows_equal(
        counting.distinct_counts(df, df.columns),
        [(name, 1 if name in constant_columns else 2) for name in df.columns],
    )
    assert_rows_equal(
        counting.constant_columns_per_group(df, df.columns, by=["same"]),
        [(1, 2, constant_columns)],
    )


def test_column_differing_only_in_last_row_is_not_constant(spark):
    last_id = cleaning.CONSTANT_CHECK_SAMPLE_ROWS * 10
    df = spark.range(last_id + 1).select(
        (F.col("id") == last_id).alias("late"), F.lit("x").alias("never")
    )
    assert cleaning.constant_columns(df, df.columns) == ["never"]


def test_empty_table_has_no_constant_columns(spark):
    assert cleaning.constant_columns(make_df(spark, "a int", []), ["a"]) == []


def test_drop_leakage_columns_preserves_order_and_ignores_missing_columns(spark):
    assert cleaning.drop_leakage_columns(
        make_df(spark, "c int, b int, a int", []), ["b", "z"]
    ).columns == ["c", "a"]


def test_drop_cancelled_keeps_only_rows_with_zero_flag(spark):
    df = make_df(spark, "id int, flag int", [(1, 0), (2, 1), (3, None), (4, 2)])
    assert collect_rows(cleaning.drop_cancelled(df, "flag")) == [(1,)]
    assert collect_rows(cleaning.audit_cancellations(df, "flag")) == [(4, 1, 1, 0)]


def test_drop_missing_matches_spark_na_drop(spark):
    rows = [
        (1.0, "NaN", None),
        (math.nan, "a", 1),
        (None, "a", 1),
        (-math.inf, "", 1),
        (0.0, None, 1),
    ]
    df = make_df(spark, "`a number` double, text string, other int", rows)
    required_columns = ["a number", "text"]

    assert_rows_equal(
        cleaning.drop_missing(df, required_columns), df.na.drop(subset=required_columns)
    )
    assert collect_rows(cleaning.audit_dropped_rows(df, required_columns)) == [
        (5, 2, 3)
    ]
    assert_rows_equal(
        counting.columns_with_nulls(df.withColumn("full", F.lit(1))),
        [(name, 1) for name in df.columns],
    )


def test_columns_without_a_role_default_to_numerical(spark):
    df = make_df(
        spark, "late double, off int, code string, leak int, miles string, day int", []
    )
    roles = ColumnRoles(
        target="late", flag="off", categorical=("code",), forbidden=("leak",)
    )

    assert cleaning.select_by_role(df, roles, "numerical").columns == ["miles", "day"]
    assert cleaning.select_by_role(df, roles, "categorical").columns == ["code"]
    assert cleaning.select_numeric(df).columns == ["late", "off", "leak", "day"]
