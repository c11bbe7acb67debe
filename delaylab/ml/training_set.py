"""Row counts and feature bins, computed once and shared by all models trained on the same data."""

import threading
from collections.abc import Callable, Hashable, Iterator, Sequence
from contextlib import contextmanager
from typing import ClassVar, TypeVar

from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylab.ml.blocks import (
    PRESAMPLE_FRACTION,
    Bins,
    build_binned_blocks,
    find_bins,
    is_sampled,
    select_features,
)
from delaylab.ml.bundles import bundled, read_group_sizes, read_presample
from delaylab.operators.reshape import quoted
from delaylab.operators.splitting import SEED
from delaylab.operators.vectors import (
    FEATURE_ARRAY_COLUMN,
    has_feature_array,
    get_feature_array,
)

Result = TypeVar("Result")


class TrainingSet:
    """Training data with ``features`` and ``label`` columns, counted and binned lazily.

    Within ``with TrainingSet(rows) as train``, all fits on ``train`` share the count and bins. They reuse
    the same shuffle files, so no rows stay in memory between fits. ``n_concurrent`` is the number of
    training sets that are fitted concurrently and therefore share the cores.
    """

    _shared: ClassVar[dict[DataFrame, "TrainingSet"]] = {}

    def __init__(self, rows: DataFrame, n_concurrent: int = 1) -> None:
        self.rows = rows.select("*")
        self._n_side_by_side = n_concurrent
        self._results, self._locks = {}, {}

    def __enter__(self) -> DataFrame:
        self._shared[self.rows] = self
        return self.rows

    def __exit__(self, *_: object) -> None:
        del self._shared[self.rows]

    @classmethod
    def of(cls, train: DataFrame) -> "TrainingSet":
        """Return the shared training set registered for ``train``, or create a new one."""
        return cls._shared.get(train) or cls(train)

    @property
    def n_rows(self) -> int:
        return self._once("n_rows", self.rows.count)

    def binned(self, max_bins: int, seed: int) -> tuple[Bins, RDD]:
        """Return the bins and all rows as numbered blocks. Each caller gets its own RDD to cache and unpersist."""
        bins, blocks = self._once((max_bins, seed), lambda: self._bin(max_bins, seed))
        return bins, blocks.mapPartitions(iter)

    def sizes(self, by: str) -> DataFrame:
        """Return the row count (``n_rows``) for each value of the ``by`` column."""
        return self.rows.groupBy(by).agg(F.count("*").alias("n_rows"))

    def _bin(self, max_bins: int, seed: int) -> tuple[Bins, RDD]:
        unbinned_df = self._unbinned()
        category_counts = get_category_counts(self.rows)
        n_features = _get_ml_attributes(self.rows).get("num_attrs") or len(
            _with_sample_hash(self.rows).first()["values"]
        )
        feature_arities = [
            category_counts.get(feature, 0) for feature in range(n_features)
        ]
        bins = find_bins(
            unbinned_df,
            self.n_rows,
            feature_arities,
            max_bins,
            seed,
            self._shortlist(seed),
        )
        return bins, build_binned_blocks(
            unbinned_df, self.n_rows, bins, self._n_side_by_side
        )

    def _unbinned(self) -> DataFrame:
        return _with_sample_hash(self.rows)

    def _shortlist(self, seed: int) -> DataFrame | None:
        return None

    def _once(self, key: Hashable, compute: Callable[[], Result]) -> Result:
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._results:
                self._results[key] = compute()
            return self._results[key]


class FeatureSubset(TrainingSet):
    """The rows of ``parent`` restricted to a subset of its features. Reuses the parent's binned blocks."""

    def __init__(
        self, rows: DataFrame, parent: TrainingSet, feature_indices: Sequence[int]
    ) -> None:
        super().__init__(rows)
        self._whole = parent
        self._features = feature_indices

    @property
    def n_rows(self) -> int:
        return self._whole.n_rows

    def _bin(self, max_bins: int, seed: int) -> tuple[Bins, RDD]:
        return select_features(*self._whole.binned(max_bins, seed), self._features)


class _BundledSet(TrainingSet):
    """A training set that is counted and binned from its materialized ``bundles``."""

    def __init__(
        self, rows: DataFrame, bundles: DataFrame, count_by: str | None
    ) -> None:
        super().__init__(rows)
        self._bundles, self._count_by = bundles, count_by

    @property
    def n_rows(self) -> int:
        return self._once(
            "n_rows", lambda: self._bundles.agg(F.sum("n_rows")).first()[0] or 0
        )

    def sizes(self, by: str) -> DataFrame:
        return (
            read_group_sizes(self._bundles).withColumnRenamed("group", by)
            if by == self._count_by
            else super().sizes(by)
        )

    def _unbinned(self) -> DataFrame:
        return self._bundles

    def _shortlist(self, seed: int) -> DataFrame | None:
        return read_presample(self._bundles) if seed == SEED else None


@contextmanager
def stored_training_set(
    rows: DataFrame, count_by: str | None = None
) -> Iterator[DataFrame]:
    """Share a training set like ``with TrainingSet(rows)``, for rows that are not yet materialized.

    A single scan provides the row count, bins and blocks, as well as the ``sizes`` of the ``count_by`` groups.
    """
    group_columns = [F.col(count_by).alias("group")] if count_by else []
    flagged_df = _with_sample_hash(rows, *group_columns).withColumn(
        "is_shortlisted", is_sampled(F.col("lot"), PRESAMPLE_FRACTION, SEED)
    )
    with bundled(flagged_df) as bundles, _BundledSet(rows, bundles, count_by) as train:
        yield train


def get_category_counts(rows: DataFrame) -> dict[int, int]:
    """Return the number of categories of each nominal feature, keyed by its index in the feature vector."""
    nominal_attrs = _get_ml_attributes(rows).get("attrs", {}).get("nominal", [])
    return {
        attr["idx"]: attr["num_vals"] if "num_vals" in attr else len(attr["vals"])
        for attr in nominal_attrs
    }


def _with_sample_hash(train: DataFrame, *extra_columns: Column) -> DataFrame:
    # The feature array duplicates its input columns. Hashing both generates a method too large for the JVM to compile.
    hash_input_df = (
        train.drop("features", FEATURE_ARRAY_COLUMN)
        if has_feature_array(train)
        else train
    )
    row_hash = F.xxhash64(*map(quoted, hash_input_df.columns))
    return train.select(
        get_feature_array(train).alias("values"),
        F.col("label").cast("double"),
        row_hash.alias("lot"),
        *extra_columns
    )


def _get_ml_attributes(rows: DataFrame) -> dict:
    return rows.schema["features"].metadata.get("ml_attr", {})
