"""Training, tuning and scoring jobs for the delay models.

Each job writes its reports to ``<output>/reports``, and its model to ``<output>/model`` or its models to
``<output>/models``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylab.application import (
    DEFAULT_MODELS,
    TUNED_FOREST,
    delay_pipeline,
    run_on_files,
)
from delaylab.flights import (
    DAILY_VOLUME_COLUMN,
    filter_departed_flights,
    get_unique_departed_legs,
    filter_usable_flights,
    with_calendar_features,
    with_volume,
)
from delaylab.ml.delay_model import DelayModel
from delaylab.ml.evaluation import regression_metrics
from delaylab.ml.features import INPUTS, Examples
from delaylab.ml.linear import fit_ridge, predict_linear
from delaylab.ml.registry import ModelRegistry, retrain
from delaylab.ml.trees import Learner, fit_gbt, fit_random_forest, predict
from delaylab.ml.tuning import BOOSTING_GRID, FOREST_GRID, Grid, tune
from delaylab.operators.cleaning import try_cast_columns
from delaylab.operators.splitting import is_test_row, is_test_bucket, key_bucket
from delaylab.parallel import run_concurrently
from delaylab.reporting import resolve_output_folder, write_report
from delaylab.schema import (
    KNOWN_AT_TAKE_OFF,
    PREDICTORS,
    SCHEDULE_KEY,
    TARGET,
    TEXT_NUMERIC_TYPES,
)
from delaylab.sources.leg_table import union_leg_updates, merge_leg_updates
from delaylab.sources.lines import write_files
from delaylab.sources.tables import read_table
from delaylab.workspace import scratch_folder, scratch_table, materialize_parquet

FOREST_SIZE_GRID = Grid(n_trees=(1, 2, 5, 10, 20, 40))


def delay_model_application(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline on the raw files, and return the test metrics of both models."""
    with scratch_folder(spark, "files") as folder:
        write_files(read_table(spark, data_dir, "flight_lines"), folder)
        result = run_on_files(spark, folder)
    result.save(resolve_output_folder(spark, output, "delay_model_application"))
    return result.accuracy.drop("n_trees", "max_depth", "max_bins")


def delay_model_on_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline on the typed flights table, and return the test metrics of both models."""
    result = delay_pipeline(read_table(spark, data_dir, "flights"), "flight_id")
    result.save(resolve_output_folder(spark, output, "delay_model_on_history"))
    return result.accuracy


def delay_model_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile the loosely typed year extract, including cancelled flights; compare both models and a tuned forest."""
    year_extract = read_table(spark, data_dir, "year_extract")
    result = delay_pipeline(
        year_extract,
        "record_id",
        models=(*DEFAULT_MODELS, TUNED_FOREST),
        explore_cancelled=True,
    )
    result.save(resolve_output_folder(spark, output, "delay_model_study"))
    return result.accuracy.drop("n_train")


def random_forest_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a random forest, then score every usable historical flight, flagging the test rows."""
    output = resolve_output_folder(spark, output, "random_forest_predictions")
    return _train_and_predict(
        read_table(spark, data_dir, "flights"), fit_random_forest, output
    )


def boosted_trees_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save boosted trees, then score every usable historical flight, flagging the test rows."""
    output = resolve_output_folder(spark, output, "boosted_trees_predictions")
    return _train_and_predict(read_table(spark, data_dir, "flights"), fit_gbt, output)


def tune_random_forest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cross-validate 27 random forest configurations on the year extract; refit, evaluate and save the best."""
    output = resolve_output_folder(spark, output, "tune_random_forest")
    return _run_grid_search(
        read_table(spark, data_dir, "year_extract"),
        "record_id",
        fit_random_forest,
        FOREST_GRID,
        output,
    )


def tune_boosted_trees(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cross-validate boosting rounds and tree depth on the year extract; refit, evaluate and save the best."""
    output = resolve_output_folder(spark, output, "tune_boosted_trees")
    cv_results = _run_grid_search(
        read_table(spark, data_dir, "year_extract"),
        "record_id",
        fit_gbt,
        BOOSTING_GRID,
        output,
    )
    return cv_results.drop("max_bins").withColumnRenamed("n_trees", "n_rounds")


def tune_forest_size(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cross-validate random forests of 1 to 40 trees on all historical flights to weigh accuracy against cost."""
    output = resolve_output_folder(spark, output, "tune_forest_size")
    return _run_grid_search(
        read_table(spark, data_dir, "flights"),
        "flight_id",
        fit_random_forest,
        FOREST_SIZE_GRID,
        output,
    )


def score_departures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train boosted trees on historical flights, save and reload them, and write predictions for new departures."""
    output = resolve_output_folder(spark, output, "score_departures")
    DelayModel.train(read_table(spark, data_dir, "flights"), "flight_id", fit_gbt).save(
        f"{output}/model"
    )
    legs = get_unique_departed_legs(
        read_table(spark, data_dir, "departures"), ["flight_year", *PREDICTORS]
    )
    scored = DelayModel.load(spark, f"{output}/model").score(legs)
    return materialize_parquet(
        scored.select("leg_id", DAILY_VOLUME_COLUMN, "is_scored", "prediction"),
        f"{output}/predictions",
    )


def retrain_and_promote(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrain boosted trees with the feeds' labeled legs, and promote the model if it does better on the latest legs.

    ``output`` is the folder of a ``ModelRegistry``, which may contain model versions from earlier runs.
    """
    registry = ModelRegistry(
        spark, resolve_output_folder(spark, output, "retrain_and_promote")
    )
    feeds = (read_table(spark, data_dir, name) for name in ("departures", "arrivals"))
    legs = merge_leg_updates(
        union_leg_updates(*feeds, ["event_at", *KNOWN_AT_TAKE_OFF])
    )
    with scratch_table(
        legs.select("leg_id", "departure.*", f"report.{TARGET}"), "legs"
    ) as labeled_legs:
        return retrain(
            read_table(spark, data_dir, "flights"), labeled_legs, fit_gbt, registry
        )


def linear_delay_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a ridge regression as a benchmark for the tree models, and return its coefficients in minutes."""
    output = resolve_output_folder(spark, output, "linear_delay_model")
    flights = filter_usable_flights(
        with_volume(
            with_calendar_features(
                filter_departed_flights(read_table(spark, data_dir, "flights"))
            )
        )
    )
    is_test = is_test_bucket(key_bucket(SCHEDULE_KEY)).alias("is_test")
    with scratch_table(flights.select(*INPUTS, TARGET, is_test), "examples") as dataset:
        coefficients = materialize_parquet(
            fit_ridge(dataset.filter("NOT is_test")), f"{output}/model"
        )
        if not coefficients.isEmpty():
            write_report(
                output,
                "accuracy",
                regression_metrics(
                    predict_linear(coefficients, dataset.filter("is_test")), TARGET
                ),
            )
    return coefficients


def _train_and_predict(flights: DataFrame, learner: Learner, output: str) -> DataFrame:
    examples = Examples.prepare(flights, "flight_id")
    columns = ["flight_id", "label", "is_test", "prediction"]
    with examples.stored() as materialized:
        dataset = materialized.withColumn("is_test", is_test_row("flight_id"))
        path = f"{output}/predictions"
        if dataset.isEmpty():
            return materialize_parquet(
                dataset.withColumn("prediction", F.lit(None).cast("double")).select(
                    columns
                ),
                path,
            )
        ensemble = learner(dataset.filter("NOT is_test").drop("is_test"))
        predictions, _ = run_concurrently(
            flights.sparkSession,
            lambda: materialize_parquet(
                predict(ensemble, dataset).select(columns), path
            ),
            lambda: DelayModel(examples.encoder, ensemble).save(f"{output}/model"),
        )
    write_report(output, "accuracy", regression_metrics(predictions.filter("is_test")))
    return predictions


def _run_grid_search(
    flights: DataFrame, id_column: str, learner: Learner, grid: Grid, output: str
) -> DataFrame:
    best_model, cv_results = tune(
        Examples.prepare(try_cast_columns(flights, TEXT_NUMERIC_TYPES), id_column),
        learner,
        grid,
    )
    best_model.save(f"{output}/model")
    return cv_results
