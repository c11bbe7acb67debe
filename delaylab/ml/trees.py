"""Random forests and gradient-boosted trees for DataFrames with ``features`` and ``label`` columns.

Small datasets are fitted with MLlib. Large ones are binned into blocks, which train the same kind of trees in a
fraction of the time and memory (see ``forest`` and ``boosting``). Both paths return an MLlib model.
"""

import math
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from weakref import WeakKeyDictionary

import numpy as np
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylab.ml.boosting import grow_boosted_trees
from delaylab.ml.export import to_mllib_model
from delaylab.ml.forest import grow_forest
from delaylab.ml.scoring import MAX_SCORED_DEPTH, BatchScorer
from delaylab.ml.training_set import TrainingSet, get_category_counts
from delaylab.operators.splitting import SEED
from delaylab.operators.vectors import FEATURE_ARRAY_COLUMN, has_feature_array
from delaylab.reporting import result_table

Ensemble = RandomForestRegressionModel | GBTRegressionModel
Learner = Callable[..., Ensemble]

# Default hyperparameters.
N_TREES = 20
MAX_DEPTH = 5
MAX_BINS = 250
STEP_SIZE = 0.1

PASSES_PER_CHECKPOINT = 25

# Each task sends a full histogram per tree node, which costs about as much as reading this many rows.
TASK_OVERHEAD_ROWS = 8_000
# Minimum row count at which block-based training outweighs the startup cost of Python tasks.
MIN_ROWS_FOR_BLOCKS = 250_000
# Each running fit caches its own binned copy of the data. This many rows take about 1 GB.
CACHED_ROWS_PER_CORE = 4_000_000

_SCORER_CACHE: WeakKeyDictionary[Ensemble, BatchScorer] = WeakKeyDictionary()


class NoTrainingRows(ValueError):
    """Raised when the training set has no usable rows."""


def fit_random_forest(
    train: DataFrame,
    n_trees: int = N_TREES,
    max_depth: int = MAX_DEPTH,
    max_bins: int = MAX_BINS,
    seed: int = SEED,
) -> RandomForestRegressionModel:
    """Fit a random forest on bootstrap samples, considering a third of the features at each split."""
    estimator = RandomForestRegressor(
        numTrees=n_trees,
        maxDepth=max_depth,
        maxBins=bins_needed(train, max_bins),
        featureSubsetStrategy="onethird",
        seed=seed,
        # For deep trees, caching each row's node ID is cheaper than traversing from the root on every pass.
        cacheNodeIds=max_depth > MAX_DEPTH,
        checkpointInterval=PASSES_PER_CHECKPOINT,
    )
    return _fit_ensemble(estimator, train)


def fit_gbt(
    train: DataFrame,
    n_trees: int = N_TREES,
    max_depth: int = MAX_DEPTH,
    max_bins: int = MAX_BINS,
    step_size: float = STEP_SIZE,
    seed: int = SEED,
) -> GBTRegressionModel:
    """Fit gradient-boosted trees with squared-error loss."""
    n_bins = bins_needed(train, max_bins)
    return _fit_ensemble(
        GBTRegressor(
            maxIter=n_trees,
            maxDepth=max_depth,
            maxBins=n_bins,
            stepSize=step_size,
            seed=seed,
        ),
        train,
    )


LEARNERS: dict[str, Learner] = {
    "random_forest": fit_random_forest,
    "boosted_trees": fit_gbt,
}


def bins_needed(df: DataFrame, max_bins: int = MAX_BINS) -> int:
    """Return ``max_bins`` or the largest category count if that is higher, since trees need one bin per category."""
    return max([max_bins, *get_category_counts(df).values()])


def predict(model: Ensemble, df: DataFrame) -> DataFrame:
    """Add a ``prediction`` column to a DataFrame with ``features``.

    Shallow models trained on blocks score the feature array in batches where possible, without building ML vectors.
    """
    model_columns = model.getFeaturesCol(), model.getPredictionCol(), model.getLeafCol()
    is_batch_scorable = (
        "features" in df.columns
        and "prediction" not in df.columns
        and has_feature_array(df)
    )
    if (
        model in _SCORER_CACHE
        and model_columns == ("features", "prediction", "")
        and is_batch_scorable
        and not df.isStreaming
    ):
        return df.withColumn(
            "prediction", _SCORER_CACHE[model].predictions(FEATURE_ARRAY_COLUMN)
        )
    return model.transform(df)


def compute_input_importances(
    model: Ensemble, slots: Sequence[str], inputs: Sequence[str]
) -> dict[str, float]:
    """Return each input column's share of the total variance reduction. ``slots`` maps features to input columns.

    Gains are pooled across all trees, whereas MLlib would weight a forest's weak and strong trees equally.
    """
    gains = model.featureImportances.toArray()
    if isinstance(model, RandomForestRegressionModel) and gains.any():
        weights = [_total_split_gain(tree._java_obj.rootNode()) for tree in model.trees]
        gains = np.average(
            [tree.featureImportances.toArray() for tree in model.trees],
            axis=0,
            weights=weights,
        )
    importances = dict.fromkeys(inputs, 0.0)
    for name, importance in zip(slots, gains.tolist(), strict=True):
        importances[name] += importance
    return importances


def describe_trees(
    spark: SparkSession, model: Ensemble, slots: Sequence[str]
) -> DataFrame:
    """Return one row per tree with its weight, size and most important input (null if it has no splits)."""
    rows = []
    for tree, weight in zip(model.trees, model.treeWeights):
        importances = compute_input_importances(tree, slots, slots)
        top_input = max(importances, key=importances.get) if tree.depth else None
        size = {"depth": tree.depth, "n_nodes": tree.numNodes}
        rows.append(
            {"tree_no": len(rows) + 1, "weight": weight, **size, "top_input": top_input}
        )
    return result_table(
        spark,
        rows,
        "tree_no int, weight double, depth int, n_nodes int, top_input string",
    )


class _CacheBudget:
    """Limits concurrent fits so that their cached rows fit in memory. A fit that exceeds the limit runs alone."""

    def __init__(self) -> None:
        self._n_cached = 0
        self._changed = threading.Condition()

    @contextmanager
    def reserve(self, n_rows: int, limit: int) -> Iterator[None]:
        with self._changed:
            self._changed.wait_for(
                lambda: self._n_cached == 0 or self._n_cached + n_rows <= limit
            )
            self._n_cached += n_rows
        try:
            yield
        finally:
            with self._changed:
                self._n_cached -= n_rows
                self._changed.notify_all()


_CACHE_BUDGET = _CacheBudget()


def _fit_ensemble(
    estimator: RandomForestRegressor | GBTRegressor, train: DataFrame
) -> Ensemble:
    training_set = TrainingSet.of(train)
    if (n_rows := training_set.n_rows) == 0:
        raise NoTrainingRows("no usable rows to train on")
    with _CACHE_BUDGET.reserve(
        n_rows,
        train.sparkSession.sparkContext.defaultParallelism * CACHED_ROWS_PER_CORE,
    ):
        if n_rows >= MIN_ROWS_FOR_BLOCKS:
            return _fit_on_blocks(estimator, training_set)
        return _fit_with_mllib(estimator, train, n_rows)


def _fit_on_blocks(
    estimator: RandomForestRegressor | GBTRegressor, training_set: TrainingSet
) -> Ensemble:
    """Fit on the full training set, binned into blocks."""
    max_depth = estimator.getMaxDepth()
    seed = estimator.getSeed()
    bins, blocks = training_set.binned(estimator.getMaxBins(), seed)
    if isinstance(estimator, GBTRegressor):
        weights = [1.0] + [estimator.getStepSize()] * (estimator.getMaxIter() - 1)
        trees = grow_boosted_trees(blocks, bins, weights, max_depth)
    else:
        weights = [1.0] * estimator.getNumTrees()
        trees = grow_forest(
            blocks, bins, training_set.n_rows, len(weights), max_depth, seed
        )
    model = to_mllib_model(
        training_set.rows.sparkSession, estimator, bins, trees, weights
    )
    if max_depth <= MAX_SCORED_DEPTH:
        _SCORER_CACHE[model] = BatchScorer(
            bins, trees, weights, averaged=isinstance(estimator, RandomForestRegressor)
        )
    return model


def _fit_with_mllib(
    estimator: RandomForestRegressor | GBTRegressor, train: DataFrame, n_rows: int
) -> Ensemble:
    """Fit with MLlib after repartitioning deterministically, since bootstrap samples and bins depend on partitioning.

    MLlib rejects a feature with more categories than there are rows. Padding with zero-weight duplicates keeps
    categorical features nominal at any dataset size, while the trees learn only from the original rows.
    """
    n_partitions = math.ceil(math.sqrt(n_rows / TASK_OVERHEAD_ROWS))
    df = train.drop(FEATURE_ARRAY_COLUMN).select(
        "features", "label", F.xxhash64("*").alias("lot")
    )
    df = df.repartition(n_partitions, "lot").sortWithinPartitions("lot")
    if (n_copies := (bins_needed(train, 1) - 1) // n_rows) > 0:
        df = df.withColumn(
            "weight",
            F.explode(F.array_prepend(F.array_repeat(F.lit(0.0), n_copies), 1.0)),
        )
        estimator.setWeightCol("weight").setMinWeightFractionPerNode(0.25 / n_rows)
    model = estimator.fit(df)
    model.clear(model.weightCol)
    return model


def _total_split_gain(node: object) -> float:
    """Return the total reduction in squared error from all splits in the subtree rooted at a JVM node."""
    if node.numDescendants() == 0:
        return 0.0
    child_gain = _total_split_gain(node.leftChild()) + _total_split_gain(
        node.rightChild()
    )
    return node.gain() * node.impurityStats().count() + child_gain
