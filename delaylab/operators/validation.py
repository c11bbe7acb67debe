"""Validation of a table against the rules in its data dictionary."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from delaylab.functions.numbers import nan_to_null

VIOLATION_COLUMNS = ("n_below", "n_above", "n_bad_code")
RULE_RESULT_SCHEMA = "column_name string, n_missing bigint, n_below bigint, n_above bigint, n_bad_code bigint, first_bad_id bigint"


def check_rules(
    df: DataFrame, columns: Sequence[str], rules_df: DataFrame, id_col: str
) -> DataFrame:
    """Count the missing and invalid values in each of ``columns`` that has an entry in ``rules_df``.

    ``rules_df`` has one row per ``column_name``. Numbers must be between ``min_value`` and
    ``max_value`` inclusive, and strings must be in ``allowed_codes``. A null rule allows any value, and
    missing values are not violations. ``first_bad_id`` is the smallest ``id_col`` with an invalid value.
    The rules are inlined as literals in a single aggregation, so the table is scanned once with no join.
    """
    dtypes = dict(df.dtypes)
    rules = rules_df.filter(F.col("column_name").isin(*columns)).collect()
    rule_results = F.array(
        *(
            _build_rule_result(rule, dtypes[rule.column_name], F.col(id_col))
            for rule in rules
        )
    )
    results_df = df.agg(
        rule_results.cast(f"array<struct<{RULE_RESULT_SCHEMA}>>").alias("findings")
    )
    return results_df.select(F.inline("findings"))


def _build_rule_result(rule: Row, data_type: str, row_id: Column) -> Column:
    value = (
        nan_to_null(rule.column_name)
        if data_type in ("float", "double")
        else F.col(rule.column_name)
    )
    violations = {}
    if data_type == "string":
        if rule.allowed_codes is not None:
            valid_codes = [code for code in rule.allowed_codes if code is not None]
            violations["n_bad_code"] = value.isNotNull() & ~value.isin(valid_codes)
    else:
        if rule.min_value is not None:
            violations["n_below"] = value < rule.min_value
        if rule.max_value is not None:
            violations["n_above"] = value > rule.max_value
    counts = (
        F.count_if(violations[name]) if name in violations else F.lit(0)
        for name in VIOLATION_COLUMNS
    )
    first_bad_id = (
        F.min(F.when(reduce(or_, violations.values()), row_id))
        if violations
        else F.lit(None)
    )
    fields = (
        F.lit(rule.column_name),
        F.count_if(F.isnull(value)),
        *counts,
        first_bad_id,
    )
    return F.struct(*fields).cast(f"struct<{RULE_RESULT_SCHEMA}>")
