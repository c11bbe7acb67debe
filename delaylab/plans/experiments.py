"""Experiments for model selection, feature selection and training data selection."""

import itertools
import math
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylab.flights import (
    BASELINE_COLUMN,
    filter_departed_flights,
    filter_usable_flights,
    with_calendar_features,
    with_volume,
)
from delaylab.functions.statistics import error_metric_aggregates
from delaylab.ml.evaluation import (
    METRICS_SCHEMA,
    accuracy,
    evaluate_holdout,
    regression_metrics,
)
from delaylab.ml.features import INPUTS, Examples, FeatureEncoder
from delaylab.ml.nested import boosting_rmse
from delaylab.ml.training_set import TrainingSet, stored_training_set
from delaylab.ml.trees import (
    LEARNERS,
    Ensemble,
    fit_gbt,
    fit_random_forest,
    compute_input_importances,
    predict,
)
from delaylab.ml.tuning import eliminate_inputs, shared_folds
from delaylab.operators.outliers import collect_fences, iqr_fences, is_inlier
from delaylab.operators.reshape import aggregate_stacked
from delaylab.operators.splitting import N_FOLDS, train_test_split
from delaylab.parallel import parallel_map, run_concurrently
from delaylab.reporting import result_table
from delaylab.schema import CANCELLED, NUMERIC_PREDICTORS, PREDICTORS, TARGET
from delaylab.sources.tables import read_table
from delaylab.workspace import checkpoint, scratch_table

ROW_ID = "flight_id"
FEATURE_SETS = {
    "all": INPUTS,
    "no_derived": PREDICTORS,
    "schedule_only": tuple(
        name for name in INPUTS if name not in ("dep_time", "dep_delay", "part_of_day")
    ),
}
INPUTS_DROPPED_PER_STEP = 4

# Exclusive upper bound of each departure delay band, in minutes.
DELAY_BANDS = {
    "early": 0,
    "on_time": 15,
    "under_1_hour": 60,
    "under_3_hours": 180,
    "3_hours_or_more": math.inf,
}

_TEST_METRICS_SCHEMA = f"n_test bigint, {METRICS_SCHEMA}"


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both models on all usable flights and return the importance of each of the 17 input features."""
    examples = _load_history_examples(spark, data_dir)
    with examples.stored() as dataset, TrainingSet(dataset) as training_set:
        n_rows = dataset.count()
        models = _fit_all_models(training_set)
    importances = (
        {
            "model": model_name,
            "input_name": input_name,
            "n_rows": n_rows,
            "importance": importance,
        }
        for model_name, ensemble in models.items()
        for input_name, importance in compute_input_importances(
            ensemble, examples.encoder.slots, INPUTS
        ).items()
    )
    return result_table(
        spark,
        importances,
        "model string, input_name string, n_rows bigint, importance double",
    )


def boosting_error_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and test RMSE after each boosting round to help choose the number of trees."""
    with _load_history_examples(spark, data_dir).stored() as dataset:
        n_rows = dataset.count()
        train, test = train_test_split(dataset, ROW_ID)
        ensemble = fit_gbt(train)
        train_rmse, test_rmse = parallel_map(
            spark, lambda split: boosting_rmse(ensemble, split), (train, test)
        )
    curve = (
        {
            "round_no": round_no,
            "n_rows": n_rows,
            "train_rmse": rmse,
            "test_rmse": test_rmse.get(round_no),
        }
        for round_no, rmse in train_rmse.items()
    )
    curve_df = result_table(
        spark, curve, "round_no int, n_rows bigint, train_rmse double, test_rmse double"
    )
    return curve_df.withColumn(
        "is_best", F.col("round_no") == min(test_rmse, key=test_rmse.get, default=1)
    )


def eliminate_weak_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run recursive feature elimination on the random forest, four inputs per step, and evaluate each step."""
    examples = _load_history_examples(spark, data_dir)
    steps = []
    with examples.stored() as dataset:
        n_rows = dataset.count()
        train, test = train_test_split(dataset, ROW_ID)
        for model in eliminate_inputs(
            train, examples.encoder, fit_random_forest, INPUTS_DROPPED_PER_STEP
        ):
            inputs = sorted(model.encoder.inputs)
            metrics = accuracy(model.trees, model.encoder.with_vector(test))
            steps.append(
                {"n_inputs": len(inputs), "inputs": inputs, "n_rows": n_rows, **metrics}
            )
    return result_table(
        spark,
        steps,
        "n_inputs int, inputs array<string>, n_rows bigint, rmse double, r2 double",
    )


def derived_feature_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ablation study on the derived features and the features only known at departure."""
    examples = _load_history_examples(spark, data_dir)

    def evaluate_feature_set(name: str) -> dict:
        inputs = FEATURE_SETS[name]
        train, test = train_test_split(
            examples.encoder.only(inputs).with_vector(dataset), ROW_ID
        )
        metrics = evaluate_holdout(fit_random_forest, train, test)
        return {
            "feature_set": name,
            "n_inputs": len(inputs),
            "n_rows": dataset.count(),
            **metrics,
        }

    with examples.stored() as dataset:
        results = parallel_map(spark, evaluate_feature_set, FEATURE_SETS)
    return result_table(
        spark,
        results,
        f"feature_set string, n_inputs int, n_rows bigint, {_TEST_METRICS_SCHEMA}",
    )


def outlier_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the random forest with and without outliers, and evaluate both on the unfiltered test set."""
    flights = read_table(spark, data_dir, "flights")
    examples, fences = run_concurrently(
        spark,
        lambda: Examples.prepare(flights, ROW_ID),
        lambda: collect_fences(
            iqr_fences(filter_departed_flights(flights), NUMERIC_PREDICTORS)
        ),
    )
    row_filters = {"all_rows": F.lit(True), "inliers_only": is_inlier(fences)}

    def evaluate_filter(name: str) -> dict:
        train, test = train_test_split(dataset, ROW_ID)
        filtered_train = train.filter(row_filters[name])
        counts = {
            "n_admitted": dataset.filter(row_filters[name]).count(),
            "n_train": filtered_train.count(),
        }
        return {
            "training_set": name,
            **counts,
            **evaluate_holdout(fit_random_forest, filtered_train, test),
        }

    with examples.stored() as dataset:
        results = parallel_map(spark, evaluate_filter, row_filters)
    return result_table(
        spark,
        results,
        f"training_set string, n_admitted bigint, n_train bigint, {_TEST_METRICS_SCHEMA}",
    )


def compare_models_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both models and the departure-delay baseline on the same held-out flights of each carrier."""
    train, test = train_test_split(
        _load_history_examples(spark, data_dir).unstored(keep=["unique_carrier"]),
        ROW_ID,
    )
    with stored_training_set(train, count_by="unique_carrier") as training_set:
        predictions = _predict_all(training_set, test)
        train_counts = checkpoint(
            TrainingSet.of(training_set).sizes("unique_carrier")
        ).withColumnRenamed("n_rows", "n_flights")
    # Union the training counts with a null label, so they add to each carrier's total but not to its error metrics.
    combined = predictions.withColumn("n_flights", F.lit(1)).unionByName(
        train_counts, allowMissingColumns=True
    )
    counts = [F.sum("n_flights").alias("n_usable"), F.count("label").alias("n_test")]
    aggregates = [*counts, *error_metric_aggregates(prediction="value")]
    errors = aggregate_stacked(
        combined, [*LEARNERS, "baseline"], aggregates, ["unique_carrier"]
    )
    columns = (
        "column_name AS model",
        "unique_carrier",
        "n_usable AS n_rows",
        "n_test",
        "mean_error",
        "mae",
        "rmse",
    )
    return checkpoint(errors.selectExpr(*columns))


def model_errors_by_delay_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both models and the baseline on held-out flights, grouped by departure delay band.

    Shallow trees underfit the long tail of delays, which the overall metrics hide.
    """
    band_exprs = (
        F.when(F.col(BASELINE_COLUMN) < upper_bound, name)
        for name, upper_bound in DELAY_BANDS.items()
    )
    train, test = train_test_split(
        _load_history_examples(spark, data_dir).unstored(), ROW_ID
    )
    with stored_training_set(train) as training_set:
        predictions = _predict_all(training_set, test).withColumn(
            "delay_band", F.coalesce(*band_exprs)
        )
    aggregates = error_metric_aggregates(prediction="value")
    errors = aggregate_stacked(
        predictions, [*LEARNERS, "baseline"], aggregates, ["delay_band"]
    )
    return checkpoint(
        errors.selectExpr(
            "column_name AS model",
            "delay_band",
            "n_rows AS n_test",
            "mean_error",
            "mae",
            "rmse",
        )
    )


def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the random forest or boosted trees by mean RMSE in 3-fold cross-validation on historical flights."""

    def evaluate_fold(model_and_fold: tuple[str, int]) -> dict:
        model_name, fold = model_and_fold
        metrics = evaluate_holdout(LEARNERS[model_name], *folds[fold])
        return {"model": model_name, "fold": fold, "n_rows": dataset.count(), **metrics}

    with _load_history_examples(spark, data_dir).stored() as dataset, shared_folds(
        dataset, ROW_ID
    ) as folds:
        results = parallel_map(
            spark, evaluate_fold, list(itertools.product(LEARNERS, range(N_FOLDS)))
        )
    best_model = min(
        LEARNERS,
        key=lambda name: fmean(
            row["rmse"] or 0.0 for row in results if row["model"] == name
        ),
    )
    results_df = result_table(
        spark, results, f"model string, fold int, n_rows bigint, {_TEST_METRICS_SCHEMA}"
    )
    return results_df.withColumn("is_chosen", F.col("model") == best_model)


def models_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate a separate random forest and encoder per year to check that results hold on subsets.

    The flights are first written partitioned by year, so each model scans only its own partition.
    """
    year_col = F.col("flight_year")
    flights = read_table(spark, data_dir, "flights").filter(
        year_col.isNotNull() & (F.col(CANCELLED) == 0)
    )
    flights = flights.select(ROW_ID, *PREDICTORS, TARGET, CANCELLED, year_col)
    with scratch_table(flights, "years", partition_by=["flight_year"]) as partitioned:
        counts_by_year = dict(
            filter_usable_flights(partitioned).groupBy(year_col).count().collect()
        )

        def evaluate_year(year: int) -> dict:
            with Examples.prepare(
                partitioned.filter(year_col == year), ROW_ID
            ).stored() as dataset:
                metrics = evaluate_holdout(
                    fit_random_forest, *train_test_split(dataset, ROW_ID)
                )
            return {"flight_year": year, "n_rows": counts_by_year[year], **metrics}

        results = parallel_map(spark, evaluate_year, sorted(counts_by_year))
    return result_table(
        spark, results, f"flight_year int, n_rows bigint, {_TEST_METRICS_SCHEMA}"
    )


def validate_on_latest_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run out-of-time validation: fit the encoder and both models on earlier years, and test on the latest."""
    year_col = F.col("flight_year")
    departed = with_calendar_features(
        filter_departed_flights(
            read_table(spark, data_dir, "flights"), complete_in=["flight_year"]
        )
    )
    schema = f"model string, test_year int, n_train bigint, n_test bigint, baseline_rmse double, {METRICS_SCHEMA}"
    test_year = filter_usable_flights(departed).agg(F.max(year_col)).first()[0]
    if test_year is None:
        return result_table(
            spark,
            ({"model": name, "n_train": 0, "n_test": 0} for name in LEARNERS),
            schema,
        )

    flights, encoder, baseline = run_concurrently(
        spark,
        lambda: filter_usable_flights(with_volume(departed)),
        lambda: FeatureEncoder.fit(
            filter_usable_flights(departed).filter(year_col < test_year)
        ),
        lambda: regression_metrics(
            filter_usable_flights(departed).filter(year_col == test_year),
            TARGET,
            BASELINE_COLUMN,
        ).first(),
    )
    test = Examples(flights.filter(year_col == test_year), ROW_ID, encoder).labeled()

    def evaluate_model(name: str) -> dict:
        metrics = evaluate_holdout(LEARNERS[name], train, test)
        return {
            "model": name,
            "test_year": test_year,
            "n_train": train.count(),
            "baseline_rmse": baseline.rmse,
            **metrics,
        }

    with Examples(
        flights.filter(year_col < test_year), ROW_ID, encoder
    ).stored() as dataset, TrainingSet(dataset) as train:
        return result_table(
            spark, parallel_map(spark, evaluate_model, LEARNERS), schema
        )


def _load_history_examples(spark: SparkSession, data_dir: str) -> Examples:
    return Examples.prepare(read_table(spark, data_dir, "flights"), ROW_ID)


def _fit_all_models(training_set: DataFrame) -> dict[str, Ensemble]:
    return dict(
        zip(
            LEARNERS,
            parallel_map(
                training_set.sparkSession,
                lambda learner: learner(training_set),
                LEARNERS.values(),
            ),
        )
    )


def _predict_all(training_set: DataFrame, test: DataFrame) -> DataFrame:
    """Train all models and add ``baseline`` and one prediction column per model (null if untrained) to ``test``."""
    test = test.withColumn("baseline", F.col(BASELINE_COLUMN))
    if TrainingSet.of(training_set).n_rows == 0:
        return test.withColumns(dict.fromkeys(LEARNERS, F.lit(None).cast("double")))
    for name, ensemble in _fit_all_models(training_set).items():
        test = predict(ensemble, test).withColumnRenamed("prediction", name)
    return test
