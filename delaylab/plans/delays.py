"""Exploratory analysis of arrival delay and evaluation of the departure-delay baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylab.flights import (
    BASELINE_COLUMN,
    daily_count_aggregates,
    filter_departed_flights,
    with_calendar_features,
)
from delaylab.functions.numbers import nan_to_null
from delaylab.functions.statistics import error_metric_aggregates
from delaylab.ml import evaluation
from delaylab.operators.correlation import compute_correlations
from delaylab.operators.distribution import (
    describe_histogram,
    histogram,
    histograms_by_category,
    compute_quartile_stats,
    target_by_decile,
    with_cumulative_counts,
)
from delaylab.operators.outliers import pooled_fences
from delaylab.operators.ranking import top_per_group
from delaylab.operators.reshape import aggregate_stacked
from delaylab.schema import (
    CANCELLED,
    CATEGORICAL_PREDICTORS,
    NUMERIC_PREDICTORS,
    REQUIRED_COLUMNS,
    SCHEDULED_DATE,
    TARGET,
)
from delaylab.sources.tables import read_table

MIN_FLIGHTS_PER_NUMBER = 5
LATE_NUMBERS_PER_CARRIER = 20


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline that every model should beat: predicted arrival delay equals departure delay."""
    flights = filter_departed_flights(
        read_table(spark, data_dir, "flights"), complete_in=[TARGET, BASELINE_COLUMN]
    )
    return evaluation.regression_metrics(flights, TARGET, BASELINE_COLUMN)


def baseline_errors_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's error metrics by carrier, origin, season and part of day to find weak segments."""
    flights = with_calendar_features(
        filter_departed_flights(
            read_table(spark, data_dir, "flights"),
            complete_in=[TARGET, BASELINE_COLUMN],
        )
    )
    dimensions = ("unique_carrier", "origin", "season", "part_of_day")
    errors = aggregate_stacked(
        flights,
        dimensions,
        error_metric_aggregates(TARGET, BASELINE_COLUMN),
        ["value"],
        "string",
    )
    return errors.withColumnsRenamed({"column_name": "dimension", "value": "segment"})


def flights_by_season_and_part_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate completed flight counts and mean delays by calendar features to assess those features."""
    flights = with_calendar_features(
        filter_departed_flights(
            read_table(spark, data_dir, "flights"), complete_in=REQUIRED_COLUMNS
        )
    )
    return flights.groupBy("season", "part_of_day", "is_weekend").agg(
        F.count("*").alias("n_flights"),
        F.avg(TARGET).alias("mean_arr_delay"),
        F.avg(nan_to_null("dep_delay")).alias("mean_dep_delay"),
    )


def daily_volume_and_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flight volume, cancellations and mean arrival delay by day to assess the volume feature."""
    label = F.when(F.col(CANCELLED) == 0, nan_to_null(TARGET))
    by_day = read_table(spark, data_dir, "flights").groupBy(*SCHEDULED_DATE)
    return by_day.agg(
        *daily_count_aggregates(),
        F.count(label).alias("n_labeled"),
        F.avg(label).alias("mean_arr_delay")
    )


def delay_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival delay per carrier and airport, counting outliers above the global upper IQR fence."""
    flights = filter_departed_flights(
        read_table(spark, data_dir, "flights"), complete_in=[TARGET]
    )
    keys = ["column_name", "code"]
    delay_histograms = with_cumulative_counts(
        histograms_by_category(flights, TARGET, CATEGORICAL_PREDICTORS), keys
    )
    # Including the null category, the histograms of any single column count every flight exactly once.
    global_fences = pooled_fences(
        delay_histograms.filter(F.col("column_name") == CATEGORICAL_PREDICTORS[0])
    )
    n_extreme = F.sum(
        F.when(F.col("value") > global_fences.upper, F.col("n_values")).otherwise(0)
    ).alias("n_extreme")
    stats = describe_histogram(
        delay_histograms.filter(F.col("code").isNotNull()), keys, extra=[n_extreme]
    )
    return stats.selectExpr(
        *keys,
        "n AS n_flights",
        "mean AS mean_delay",
        "stddev AS stddev_delay",
        "median AS median_delay",
        "n_extreme"
    )


def usually_late_flight_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's top 20 flight numbers by median delay, among those with at least five flights."""
    keys = ["unique_carrier", "flight_num"]
    flights = filter_departed_flights(
        read_table(spark, data_dir, "flights"), complete_in=[*keys, TARGET]
    )
    stats = compute_quartile_stats(
        with_cumulative_counts(histogram(flights, TARGET, keys), keys), keys
    )
    eligible = stats.filter(F.col("n") >= MIN_FLIGHTS_PER_NUMBER)
    order_by = [F.desc("median"), F.desc("n"), "flight_num"]
    return top_per_group(
        eligible, ["unique_carrier"], order_by, LATE_NUMBERS_PER_CARRIER
    ).selectExpr(
        "unique_carrier",
        "place",
        "flight_num",
        "n AS n_flights",
        "median AS median_delay",
        "mean AS mean_delay",
    )


def variable_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the numeric predictors and arrival delay pairwise to find uninformative or redundant features."""
    return compute_correlations(
        filter_departed_flights(read_table(spark, data_dir, "flights")),
        (*NUMERIC_PREDICTORS, TARGET),
    )


def delay_by_variable_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean arrival delay per decile of each numeric predictor to reveal nonlinear relationships."""
    flights = filter_departed_flights(
        read_table(spark, data_dir, "flights"), complete_in=[TARGET]
    )
    return target_by_decile(flights, NUMERIC_PREDICTORS, TARGET).withColumnRenamed(
        "mean_target", "mean_arr_delay"
    )
