"""Turning grown trees into an MLlib model, by way of the files in which MLlib stores one."""

import json
import uuid
from functools import cache

import numpy as np
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import SparkSession

from delaylab.ml.blocks import Bins
from delaylab.ml.histograms import ROOT_NODE, Tree, child_nodes
from delaylab.parallel import run_concurrently
from delaylab.reporting import result_table
from delaylab.workspace import scratch_folder

NODES_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>
>"""


def to_mllib_model(
    spark: SparkSession,
    estimator: RandomForestRegressor | GBTRegressor,
    bins: Bins,
    trees: list[Tree],
    tree_weights: list[float],
) -> RandomForestRegressionModel | GBTRegressionModel:
    """The model of these trees, with the settings of ``estimator``."""
    kind = (
        GBTRegressionModel
        if isinstance(estimator, GBTRegressor)
        else RandomForestRegressionModel
    )
    settings = {
        param.name: value for param, value in estimator.extractParamMap().items()
    }
    tree_settings = {name: settings[name] for name in ("maxDepth", "maxBins", "seed")}

    def described(name: str, params: dict, **more: int) -> str:
        identity = {
            "class": f"org.apache.spark.ml.regression.{name}",
            "uid": f"{name}_{uuid.uuid4().hex[:12]}",
        }
        state = {
            "timestamp": 0,
            "sparkVersion": spark.version,
            "paramMap": params,
            "defaultParamMap": {},
        }
        return json.dumps(identity | state | more)

    whole = [
        {
            "value": described(
                kind.__name__,
                settings,
                numFeatures=len(bins.sizes),
                numTrees=len(trees),
            )
        }
    ]
    each = [
        {
            "_1": number,
            "_2": described("DecisionTreeRegressionModel", tree_settings),
            "_3": weight,
        }
        for number, weight in enumerate(tree_weights)
    ]
    numbered = spark.sparkContext.parallelize(list(enumerate(trees)))
    nodes = numbered.flatMapValues(lambda tree: _build_node_data(bins, tree))
    with scratch_folder(spark, "trees") as folder:
        run_concurrently(
            spark,
            lambda: result_table(spark, whole, "value string")
            .coalesce(1)
            .write.text(f"{folder}/metadata"),
            lambda: result_table(
                spark, each, "_1 int, _2 string, _3 double"
            ).write.parquet(f"{folder}/treesMetadata"),
            lambda: spark.createDataFrame(
                nodes, NODES_SCHEMA, verifySchema=False
            ).write.parquet(f"{folder}/data"),
        )
        return kind.read().session(spark).load(folder)


def _build_node_data(bins: Bins, tree: Tree) -> list[tuple]:
    """A tree's ``nodeData``, numbered in preorder."""

    @cache
    def moments(node: int) -> list[float]:
        if node in tree.splits:
            return [
                left + right for left, right in zip(*map(moments, child_nodes([node])))
            ]
        return list(map(float, tree.moments[node]))

    ids = {
        node: place
        for place, node in enumerate(
            sorted([ROOT_NODE, *child_nodes(tree.splits)], key=bin)
        )
    }
    rows = []
    for node, place in ids.items():
        n_rows, weight, total, squares = moments(node)
        mean = total / weight
        fork = (-1.0, -1, -1, (-1, [], -1))
        if node in tree.splits:
            feature, goes_left, (left, right) = tree.splits[node]
            left_bins = np.flatnonzero(np.frombuffer(goes_left, bool))
            if feature in bins.thresholds:
                rule = feature, [bins.thresholds[feature].item(left_bins[-1])], -1
            else:
                rule = feature, left_bins.astype(float).tolist(), bins.sizes[feature]
            gain = (
                (left.imag / left.real - right.imag / right.real) ** 2
                * left.real
                * right.real
                / weight**2
            )
            fork = gain, ids[2 * node], ids[2 * node + 1], rule
        rows.append(
            (
                place,
                mean,
                max(squares / weight - mean**2, 0.0),
                [weight, total, squares],
                int(n_rows),
                *fork,
            )
        )
    return rows
