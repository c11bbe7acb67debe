"""Ridge regression of arrival delay, with coefficients that are directly interpretable in minutes."""

import math

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylab.flights import DAILY_VOLUME_COLUMN
from delaylab.functions.statistics import has_multiple_values
from delaylab.ml.features import CATEGORICAL_INPUTS
from delaylab.operators.encoding import Vocabulary
from delaylab.operators.lookup import join_lookup
from delaylab.reporting import result_table
from delaylab.schema import NUMERIC_PREDICTORS, TARGET

INTERCEPT = "intercept"
NUMERIC_INPUTS = (*NUMERIC_PREDICTORS, "is_weekend", DAILY_VOLUME_COLUMN)
RIDGE_PENALTY = 0.01
# MLlib solves the normal equations in one pass for up to this many terms. Larger models need the iterative solver.
MAX_DIRECT_TERMS = 4096

TERMS_SCHEMA = "input_name string, category string, n_train bigint, spread double, coefficient double"


def fit_ridge(train_df: DataFrame, penalty: float = RIDGE_PENALTY) -> DataFrame:
    """Fit the model and return its terms: the intercept, ``NUMERIC_INPUTS`` and an indicator per training category.

    Minimizes the mean squared error plus ``penalty`` times the sum of squares of ``coefficient`` times ``spread``,
    the term's population standard deviation. ``train_df`` is scanned several times and should be materialized.
    """
    stddev_exprs = (
        F.when(has_multiple_values(F.col(name)), F.stddev_pop(name)).otherwise(0.0)
        for name in (TARGET, *NUMERIC_INPUTS)
    )
    n_train, target_stddev, *numeric_stddevs = train_df.agg(
        F.count("*"), *stddev_exprs
    ).first()
    if n_train == 0:
        return result_table(train_df.sparkSession, [], TERMS_SCHEMA)
    stddev_by_input = dict(zip(NUMERIC_INPUTS, numeric_stddevs))
    non_constant_cols = [name for name in NUMERIC_INPUTS if stddev_by_input[name]]
    vocabulary = Vocabulary.fit(train_df, CATEGORICAL_INPUTS)
    slots = [(name, None) for name in non_constant_cols]
    slots += [
        (name, float(rank))
        for name in CATEGORICAL_INPUTS
        for rank in range(vocabulary.size(name))
    ]

    # MLlib divides its penalty by the target's standard deviation, and L-BFGS uses sample standard deviations.
    use_normal_solver = len(slots) <= MAX_DIRECT_TERMS
    reg_param = (
        penalty
        * target_stddev
        * (1 if use_normal_solver else math.sqrt(1 - 1 / n_train))
    )
    solver = "normal" if use_normal_solver else "l-bfgs"
    ridge = LinearRegression(
        labelCol=TARGET, regParam=reg_param, solver=solver, maxIter=2000, tol=1e-14
    )
    model = ridge.fit(_with_feature_vector(train_df, non_constant_cols, vocabulary))

    coefficients = {(name, None): 0.0 for name in NUMERIC_INPUTS} | dict(
        zip(slots, model.coefficients.toArray().tolist())
    )
    terms = (
        {
            "column_name": name,
            "code_index": rank,
            "spread": stddev_by_input.get(name, 0.0),
            "coefficient": coefficient,
        }
        for (name, rank), coefficient in {
            (INTERCEPT, None): model.intercept,
            **coefficients,
        }.items()
    )
    schema = "column_name string, code_index double, spread double, coefficient double"
    terms_df = result_table(train_df.sparkSession, terms, schema)
    category_fraction = F.col("n_rows") / n_train
    stddev = F.coalesce(
        F.sqrt(category_fraction * (1 - category_fraction)), F.col("spread")
    )
    return terms_df.join(
        vocabulary.ranks, ["column_name", "code_index"], "left"
    ).select(
        F.col("column_name").alias("input_name"),
        F.col("code").alias("category"),
        F.lit(n_train).cast("bigint").alias("n_train"),
        stddev.alias("spread"),
        F.when(category_fraction == 1, 0.0)
        .otherwise(F.col("coefficient"))
        .alias("coefficient"),
    )


def predict_linear(terms_df: DataFrame, flights: DataFrame) -> DataFrame:
    """Add ``prediction`` using the materialized output of ``fit_ridge``. Unseen categories contribute zero."""
    coefficients = dict(
        terms_df.filter(F.col("category").isNull())
        .select("input_name", "coefficient")
        .collect()
    )
    prediction = sum(
        (F.col(name) * coefficients[name] for name in NUMERIC_INPUTS),
        F.lit(coefficients[INTERCEPT]),
    )
    joined_df = flights
    for name in CATEGORICAL_INPUTS:
        lookup_df = terms_df.filter(F.col("input_name") == name).selectExpr(
            f"category AS {name}", f"coefficient AS _{name}"
        )
        joined_df = join_lookup(joined_df, lookup_df, [name])
        prediction = prediction + F.zeroifnull(f"_{name}")
    return joined_df.select(*flights.columns, prediction.alias("prediction"))


def _with_feature_vector(
    train_df: DataFrame, numeric_cols: list[str], vocabulary: Vocabulary
) -> DataFrame:
    """Add the sparse ``features`` vector. The slot dropped by the one-hot encoder is the one for unknown codes."""
    encoded = vocabulary.encode(train_df, CATEGORICAL_INPUTS, unknown="keep")
    indicator_cols = [f"{name}_terms" for name in CATEGORICAL_INPUTS]
    encoder = OneHotEncoder(
        inputCols=[f"{name}_encoded" for name in CATEGORICAL_INPUTS],
        outputCols=indicator_cols,
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, *indicator_cols], outputCol="features"
    )
    return assembler.transform(encoder.fit(encoded).transform(encoded))
