"""Drop columns and rows that are unusable for modelling, and audit what was dropped."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from delaylab.functions.numbers import try_parse_number
from delaylab.operators.reshape import quoted
from delaylab.schema import ColumnRoles

CONSTANT_CHECK_SAMPLE_ROWS = 200


def drop_leakage_columns(df: DataFrame, leakage_columns: Sequence[str]) -> DataFrame:
    """Drop the columns that are unavailable at prediction time. Names not in ``df`` are ignored."""
    return df.drop(*leakage_columns)


def constant_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the columns with exactly one distinct value. Null and NaN each count as a value.

    Most columns are ruled out by finding two different values in a sample of the first rows.
    Only the remaining candidates need a full scan.
    """
    sample_rows = df.select(*columns).take(CONSTANT_CHECK_SAMPLE_ROWS)
    candidates = {
        name: values[0]
        for name, values in zip(columns, zip(*sample_rows))
        if all(_nan_safe_equals(value, values[0]) for value in values)
    }
    if not candidates:
        return []
    constant_flags = df.agg(
        *(
            F.bool_and(F.col(name).eqNullSafe(value))
            for name, value in candidates.items()
        )
    ).first()
    return [
        name for name, is_constant in zip(candidates, constant_flags) if is_constant
    ]


def drop_constant_columns(df: DataFrame, protect: Sequence[str] = ()) -> DataFrame:
    """Drop the constant columns, except those listed in ``protect``."""
    return df.drop(
        *constant_columns(df, [name for name in df.columns if name not in protect])
    )


def prune_columns(
    df: DataFrame, leakage_columns: Sequence[str], protect: Sequence[str] = ()
) -> DataFrame:
    """Drop leakage columns and unprotected constant columns, preserving all rows and the column order."""
    return drop_constant_columns(drop_leakage_columns(df, leakage_columns), protect)


def drop_cancelled(df: DataFrame, flag_column: str) -> DataFrame:
    """Keep the rows whose cancellation flag is exactly 0, and drop the flag column."""
    return df.filter(F.col(flag_column) == 0).drop(flag_column)


def cancellation_aggregates(flag_column: str) -> list[Column]:
    """Return aggregate expressions that count total and cancelled rows before and after ``drop_cancelled``."""
    is_retained = F.col(flag_column) == 0
    is_cancelled = F.col(flag_column) == 1
    return [
        F.count("*").alias("n_rows_before"),
        F.count_if(is_cancelled).alias("n_cancelled_before"),
        F.count_if(is_retained).alias("n_rows_after"),
        F.count_if(is_retained & is_cancelled).alias("n_cancelled_after"),
    ]


def audit_cancellations(df: DataFrame, flag_column: str) -> DataFrame:
    """Return a single row with the counts from ``cancellation_aggregates``."""
    return df.agg(*cancellation_aggregates(flag_column))


def get_float_columns(df: DataFrame) -> list[str]:
    """Return the floating-point columns, which can contain NaN."""
    return [name for name, dtype in df.dtypes if dtype in ("float", "double")]


def is_complete(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a predicate for rows with no null or NaN in ``columns``. The null checks are pushed down to the scan."""
    predicates = [f"{quoted(name)} IS NOT NULL" for name in columns]
    predicates += [
        f"NOT isnan({quoted(name)})"
        for name in get_float_columns(df)
        if name in columns
    ]
    return F.expr(" AND ".join(predicates) or "true")


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the rows with a null or NaN in any of ``columns``."""
    return df.filter(is_complete(df, columns))


def audit_dropped_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a single row with the row counts before and after ``drop_missing``, and their difference."""
    n_before = F.count("*")
    n_after = F.count_if(is_complete(df, columns))
    return df.agg(
        n_before.alias("n_before"),
        n_after.alias("n_after"),
        (n_before - n_after).alias("n_dropped"),
    )


def try_cast_columns(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Cast columns to numeric types. Unparseable strings become null instead of raising an error."""
    source_types = dict(df.dtypes)
    return df.withColumns(
        {
            name: (
                try_parse_number(name, dtype)
                if source_types[name] == "string"
                else F.col(name).try_cast(dtype)
            )
            for name, dtype in target_types.items()
        }
    )


def get_column_role(name: str, roles: ColumnRoles, constant: Sequence[str] = ()) -> str:
    """Return the first role that matches a column, defaulting to ``numerical`` regardless of its data type."""
    columns_by_role = {
        "forbidden": roles.forbidden,
        "constant": constant,
        "filter": (roles.flag,),
        "target": (roles.target,),
        "categorical": roles.categorical,
    }
    return next(
        (role for role, names in columns_by_role.items() if name in names), "numerical"
    )


def select_by_role(df: DataFrame, roles: ColumnRoles, role: str) -> DataFrame:
    """Select the columns with the given role, such as ``categorical`` or ``numerical``."""
    return df.select(
        *(name for name in df.columns if get_column_role(name, roles) == role)
    )


def select_numeric(df: DataFrame) -> DataFrame:
    """Select the columns with a numeric data type."""
    return df.select(
        *(field.name for field in df.schema if isinstance(field.dataType, NumericType))
    )


def _nan_safe_equals(left: object, right: object) -> bool:
    both_nan = left != left and right != right
    return both_nan or left == right
