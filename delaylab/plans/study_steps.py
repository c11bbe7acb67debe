"""Individual steps of the delay model study on the loosely typed year extract.

``models.delay_model_study`` returns only the final accuracy. These jobs return the intermediate
result of each step, for inspection or as the starting point of a different pipeline.
"""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from delaylab.flights import (
    DAILY_VOLUME_COLUMN,
    filter_departed_flights,
    with_calendar_features,
    with_volume,
)
from delaylab.ml.delay_model import DelayModel
from delaylab.ml.features import INPUTS, ONE_HOT_INPUTS, Examples, input_columns
from delaylab.ml.trees import Learner, describe_trees, fit_gbt, fit_random_forest
from delaylab.operators import (
    cleaning,
    counting,
    distribution,
    encoding,
    moments,
    outliers,
    ranking,
    vectors,
)
from delaylab.schema import (
    CANCELLED,
    CATEGORICAL_PREDICTORS,
    FLIGHT_ROLES,
    LEAKAGE_COLUMNS,
    NUMERIC_PREDICTORS,
    REQUIRED_COLUMNS,
    TARGET,
    TEXT_NUMERIC_TYPES,
)
from delaylab.sources.tables import read_table

ROW_ID = "record_id"
VARIABLES = (*NUMERIC_PREDICTORS, CANCELLED)


def allowed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the year extract and drop the leakage columns, which are unknown at take-off."""
    return cleaning.drop_leakage_columns(
        read_table(spark, data_dir, "year_extract"), LEAKAGE_COLUMNS
    )


def pruned_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop leakage and constant columns from the year extract, keeping all rows."""
    return cleaning.prune_columns(
        read_table(spark, data_dir, "year_extract"), LEAKAGE_COLUMNS, protect=[ROW_ID]
    )


def numerical_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the pruned extract's numerical variables, whether stored as numbers or as strings."""
    return cleaning.select_by_role(
        pruned_year(spark, data_dir), FLIGHT_ROLES, "numerical"
    )


def number_typed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the pruned extract's columns that already have a numeric type."""
    return cleaning.select_numeric(pruned_year(spark, data_dir))


def typed_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allowed columns, casting numeric model fields that are stored as strings."""
    return cleaning.try_cast_columns(
        allowed_columns(spark, data_dir), TEXT_NUMERIC_TYPES
    )


def encoded_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the typed extract's carriers and airports by frequency rank."""
    return encoding.label_encode(
        typed_year(spark, data_dir), CATEGORICAL_PREDICTORS, unknown="null"
    )


def first_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 records of the typed extract."""
    return ranking.preview(typed_year(spark, data_dir), [ROW_ID])


def variable_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, minimum and maximum of each variable."""
    return moments.summary_stats(typed_year(spark, data_dir), VARIABLES)


def variable_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skewness of each variable."""
    return moments.column_skewness(typed_year(spark, data_dir), VARIABLES)


def variable_kurtosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the kurtosis of each variable."""
    return moments.column_kurtosis(typed_year(spark, data_dir), VARIABLES)


def variable_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles of each variable."""
    return distribution.quartiles(typed_year(spark, data_dir), VARIABLES)


def variable_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the IQR outlier fences of each variable."""
    return outliers.iqr_fences(typed_year(spark, data_dir), VARIABLES)


def variable_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the outliers in each variable."""
    return outliers.outlier_counts(typed_year(spark, data_dir), VARIABLES)


def code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records for each carrier and airport."""
    return counting.frequency_counts(
        allowed_columns(spark, data_dir), CATEGORICAL_PREDICTORS
    )


def busiest_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent carriers, origins and destinations."""
    return counting.top_categories(
        allowed_columns(spark, data_dir), CATEGORICAL_PREDICTORS
    )


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and NaN values in each column of the typed extract."""
    return counting.null_counts(typed_year(spark, data_dir).drop(ROW_ID))


def departed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop cancelled flights and the cancellation flag from the typed extract."""
    return cleaning.drop_cancelled(typed_year(spark, data_dir), CANCELLED)


def delay_by_part_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival delay by part of day, to evaluate that feature."""
    return _summarize_delay_by(spark, data_dir, "part_of_day")


def delay_by_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival delay for weekends and weekdays, to evaluate that feature."""
    return _summarize_delay_by(spark, data_dir, "is_weekend")


def delay_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival delay by season, to evaluate that feature."""
    return _summarize_delay_by(spark, data_dir, "season")


def delay_by_day_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival delay by date key, to identify days with high delays."""
    return _summarize_delay_by(spark, data_dir, "flight_date")


def flight_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each departed flight's date key and the number of flights with that key."""
    return with_volume(
        with_calendar_features(departed_flights(spark, data_dir))
    ).select(ROW_ID, "flight_date", DAILY_VOLUME_COLUMN)


def calendar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each departed flight's part of day and season as arrays."""
    flights = with_calendar_features(departed_flights(spark, data_dir)).select(
        ROW_ID, *ONE_HOT_INPUTS
    )
    return encoding.one_hot_encode(flights, ONE_HOT_INPUTS, unknown="null")


def complete_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the departed flights that have an arrival delay and a distance."""
    return cleaning.drop_missing(departed_flights(spark, data_dir), REQUIRED_COLUMNS)


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each complete flight's 17 features into a vector, skipping flights with a missing feature."""
    typed_df = typed_year(spark, data_dir)
    departed_df = with_volume(
        with_calendar_features(
            filter_departed_flights(
                encoding.label_encode(typed_df, CATEGORICAL_PREDICTORS, unknown="null")
            )
        )
    )
    features_df = cleaning.drop_missing(
        encoding.one_hot_encode(departed_df, ONE_HOT_INPUTS, unknown="null"),
        REQUIRED_COLUMNS,
    )
    assembled_df = vectors.assemble_features(features_df, input_columns(INPUTS))
    return assembled_df.select(ROW_ID, vector_to_array("features").alias("features"))


def labeled_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labeled dataset used by the study's models, ranking categories before dropping cancelled flights."""
    examples = Examples.prepare(
        typed_year(spark, data_dir), ROW_ID, rank_cancelled=True
    )
    return examples.labeled().withColumn("features", vector_to_array("features"))


def forest_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on the full year and return each tree's size, weight and top feature."""
    return _train_and_describe_trees(spark, data_dir, fit_random_forest)


def boosting_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train gradient-boosted trees on the full year and return each tree's size, weight and top feature."""
    return _train_and_describe_trees(spark, data_dir, fit_gbt)


def predicted_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the year's departed flights with a random forest, including those with no reported arrival."""
    typed_df = typed_year(spark, data_dir)
    scored_df = DelayModel.train(typed_df, ROW_ID, fit_random_forest).score(
        filter_departed_flights(typed_df)
    )
    return scored_df.select(ROW_ID, TARGET, "is_scored", "prediction")


def _summarize_delay_by(spark: SparkSession, data_dir: str, feature: str) -> DataFrame:
    flights = with_calendar_features(departed_flights(spark, data_dir))
    return moments.summary_stats(flights, [TARGET], by=[feature]).drop("column_name")


def _train_and_describe_trees(
    spark: SparkSession, data_dir: str, learner: Learner
) -> DataFrame:
    model = DelayModel.train(typed_year(spark, data_dir), ROW_ID, learner)
    return describe_trees(spark, model.trees, model.encoder.slots)
