"""Feature vector assembly from numeric columns and one-hot arrays."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylab.operators.cleaning import drop_missing, get_float_columns
from delaylab.operators.reshape import quoted

# Tree models depend only on value order but reject infinity, so infinite features are clamped to this magnitude.
MAX_FEATURE_MAGNITUDE = 1e300
# Name of the column holding ``features`` as a plain array, and of the metadata key that marks the two as in sync.
FEATURE_ARRAY_COLUMN = "_plain_features"


def feature_array(
    df: DataFrame, columns: Sequence[str], finite: bool = False
) -> Column:
    """Build ``features`` as an array of doubles, flattening one-hot arrays and clamping infinities if ``finite``."""
    clamped_slots = {quoted(name) for name in get_float_columns(df) if finite}
    value_exprs = (
        (
            f"IF(abs({slot}) = double('inf'), sign({slot}) * {MAX_FEATURE_MAGNITUDE}D, {slot})"
            if slot in clamped_slots
            else slot
        )
        for slot in _get_feature_slots(df, columns)
    )
    elements_sql = ", ".join(f"CAST({expr} AS double)" for expr in value_exprs)
    return F.expr(f"array({elements_sql})").alias("features")


def feature_vector(
    df: DataFrame, columns: Sequence[str], finite: bool = False
) -> Column:
    """Build ``features`` as an ML vector, with metadata marking the nominal slots for tree models."""
    return array_to_vector(feature_array(df, columns, finite)).alias(
        "features", metadata=_build_ml_metadata(df, columns)
    )


def vector_and_array(
    df: DataFrame, columns: Sequence[str], finite: bool = False
) -> list[Column]:
    """Build ``features`` and its array form, ``FEATURE_ARRAY_COLUMN``. Jobs reading only the array build no vectors."""
    values = feature_array(df, columns, finite)
    metadata = _build_ml_metadata(df, columns) | {FEATURE_ARRAY_COLUMN: True}
    return [
        array_to_vector(values).alias("features", metadata=metadata),
        values.alias(FEATURE_ARRAY_COLUMN),
    ]


def has_feature_array(df: DataFrame) -> bool:
    """Check that ``FEATURE_ARRAY_COLUMN`` exists and ``features`` has not been replaced since both were built."""
    return (
        FEATURE_ARRAY_COLUMN in df.columns
        and FEATURE_ARRAY_COLUMN in df.schema["features"].metadata
    )


def get_feature_array(df: DataFrame) -> Column:
    """Return the ``features`` vector as an array."""
    return (
        F.col(FEATURE_ARRAY_COLUMN)
        if has_feature_array(df)
        else vector_to_array("features")
    )


def assemble_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the ``features`` vector, dropping rows with a null or NaN in any of ``columns``."""
    return drop_missing(df, columns).select("*", feature_vector(df, columns))


def to_labeled_dataset(
    df: DataFrame, target_col: str, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Select ``passthrough_columns``, ``features`` and the unmodified target as ``label``."""
    return df.select(*passthrough_columns, "features", F.col(target_col).alias("label"))


def _build_ml_metadata(df: DataFrame, columns: Sequence[str]) -> dict:
    attributes = defaultdict(list)
    slots = _get_feature_slots(df, columns)
    for index, n_categories in enumerate(slots.values()):
        # Tree models reject a nominal feature with a single category, since it cannot be split.
        if n_categories > 1:
            attributes["nominal"].append({"idx": index, "num_vals": n_categories})
        else:
            attributes["numeric"].append({"idx": index})
    return {"ml_attr": {"attrs": attributes, "num_attrs": len(slots)}}


def _get_feature_slots(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Map each slot's SQL expression to its number of categories, or 0 for a numeric slot."""
    slots = {}
    for name in columns:
        metadata = df.schema[name].metadata
        if "n_slots" in metadata:
            slots |= {
                f"{quoted(name)}[{slot}]": 0 for slot in range(metadata["n_slots"])
            }
        else:
            slots[quoted(name)] = metadata.get("ml_attr", {}).get("num_vals", 0)
    return slots
