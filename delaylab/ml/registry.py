"""Versioning of the delay model, and retraining that may replace the serving version."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylab.flights import (
    filter_departed_flights,
    filter_usable_flights,
    with_calendar_features,
    with_volume,
)
from delaylab.folder import Folder
from delaylab.ml.evaluation import METRICS_SCHEMA, accuracy
from delaylab.ml.features import INPUTS, Examples, FeatureEncoder
from delaylab.ml.trees import Learner
from delaylab.operators.ranking import running_total
from delaylab.parallel import parallel_map
from delaylab.reporting import result_table
from delaylab.schema import TARGET
from delaylab.sources.batches import BatchTable
from delaylab.workspace import checkpoint

CURRENT, RETRAINED = "current", "retrained"
TEST_SPLIT_DIVISOR = 5
LEG_SORT_COLUMNS = ("event_at", "leg_id")
COMPARISON_SCHEMA = (
    f"model string, n_train bigint, n_test bigint, {METRICS_SCHEMA}, is_serving boolean"
)


def _split_train_test_by_time(legs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split legs chronologically into train and test sets. Only the keys are sorted, to find the first test leg."""
    sort_key = F.struct(*LEG_SORT_COLUMNS)
    ranked_keys = running_total(
        legs.select(*LEG_SORT_COLUMNS, F.lit(1).alias("one")),
        [],
        LEG_SORT_COLUMNS,
        "one",
    )
    is_test = (F.col("n_total") - F.col("n_before") - 1) * TEST_SPLIT_DIVISOR < F.col(
        "n_total"
    )
    legs_with_cutoff = legs.crossJoin(
        F.broadcast(
            checkpoint(
                ranked_keys.filter(is_test).agg(F.min(sort_key).alias("_first_test"))
            )
        )
    )
    return legs_with_cutoff.filter(
        sort_key < F.col("_first_test")
    ), legs_with_cutoff.filter(sort_key >= F.col("_first_test"))
