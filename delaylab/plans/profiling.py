"""Univariate profiling jobs: exact and approximate statistics, frequencies and outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylab.flights import filter_departed_flights
from delaylab.functions.numbers import is_full_match
from delaylab.operators import sketches
from delaylab.operators.cleaning import constant_columns, try_cast_columns
from delaylab.operators.counting import frequency_counts, top_categories
from delaylab.operators.distribution import (
    FENCE_COLUMNS,
    describe_columns,
    histogram,
    compute_quartile_stats,
    with_cumulative_counts,
)
from delaylab.operators.encoding import rank_categories
from delaylab.operators.lookup import join_lookup
from delaylab.operators.outliers import pooled_fences, trim_until_stable
from delaylab.operators.profile import PROFILE, profile_texts, profile_variables
from delaylab.operators.reshape import column_names
from delaylab.reporting import resolve_output_folder, write_report
from delaylab.schema import (
    ALLOWED_COLUMNS,
    CANCELLED,
    CATEGORICAL_PREDICTORS,
    MISSING_MARKER,
    NUMERIC_PREDICTORS,
    ROUTE_KEY,
    TARGET,
    TEXT_NUMERIC_TYPES,
)
from delaylab.sources.flight_files import read_raw_flight_fields
from delaylab.sources.lines import write_files
from delaylab.sources.profile_table import ProfileTable
from delaylab.sources.tables import read_table
from delaylab.workspace import checkpoint, create_run_folder, scratch_folder

MIN_FREQUENT_SHARE = 0.001
ROUTE_QUARTILE_ERROR = 0.01


def explore_cleaned_flights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile departed flights, encoding categoricals by frequency rank, and write a category frequency report."""
    flights = filter_departed_flights(read_table(spark, data_dir, "flights"))
    profile, frequencies = profile_variables(
        flights,
        (*NUMERIC_PREDICTORS, "flight_year", "taxi_out", TARGET),
        CATEGORICAL_PREDICTORS,
    )
    write_report(
        resolve_output_folder(spark, output, "explore_cleaned_flights"),
        "code_frequencies",
        frequencies,
    )
    return profile


def explore_with_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the non-constant numeric columns of the year extract, including cancelled flights and the cancellation flag."""
    year_extract = read_table(spark, data_dir, "year_extract")
    columns = (*NUMERIC_PREDICTORS, "flight_year", CANCELLED)
    profile = (
        describe_columns(try_cast_columns(year_extract, TEXT_NUMERIC_TYPES), columns)
        .select(*PROFILE)
        .drop("q1", "q3")
    )
    return profile.filter(
        ~F.col("column_name").isin(constant_columns(year_extract, columns))
    )


def profile_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw string values of the non-constant fields, including text fields that are not model features.

    Categorical predictors and the target are reported separately. A decimal value in an integer field counts as numeric.
    """
    candidate_columns = [
        name
        for name in ALLOWED_COLUMNS
        if name not in (CANCELLED, TARGET, *CATEGORICAL_PREDICTORS)
    ]
    with scratch_folder(spark, "files") as folder:
        write_files(read_table(spark, data_dir, "flight_lines"), folder)
        raw_fields = read_raw_flight_fields(spark, folder)
        profile = profile_texts(
            raw_fields.filter(is_full_match(F.col(CANCELLED), "[+-]?0+")),
            candidate_columns,
            MISSING_MARKER,
        )
        return checkpoint(
            profile.filter(
                ~F.col("column_name").isin(
                    constant_columns(raw_fields, candidate_columns)
                )
            )
        )


def profile_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-year statistics, quartiles and outlier counts, to compare years before training."""
    flights = filter_departed_flights(
        read_table(spark, data_dir, "flights"), complete_in=["flight_year"]
    )
    profile = describe_columns(
        flights, (*NUMERIC_PREDICTORS, "taxi_out", TARGET), by=["flight_year"]
    )
    return profile.select(
        "flight_year",
        "column_name",
        "n",
        "mean",
        "stddev",
        "q1",
        "median",
        "q3",
        "n_outliers",
    )


def refresh_profile_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative predictor statistics through each year from an incrementally updated profile table.

    Earlier years are backfilled in one run. The latest year is then added incrementally, like any
    new year, using only its own rows.
    """
    flights = filter_departed_flights(read_table(spark, data_dir, "flights"))
    year = F.col("flight_year")
    latest_year = flights.agg(F.max(year)).first()[0]
    profile_table = ProfileTable(
        spark, create_run_folder(spark, "profile"), "flight_year", NUMERIC_PREDICTORS
    )
    profile_table.add(flights.filter(year < latest_year))
    profile_table.add(flights.filter(year == latest_year))
    return profile_table.cumulative().withColumnRenamed("flight_year", "through_year")


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight count and label encoding index of each carrier and airport."""
    return rank_categories(
        frequency_counts(
            filter_departed_flights(read_table(spark, data_dir, "flights")),
            CATEGORICAL_PREDICTORS,
        )
    )


def top_categories_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 most frequent carriers, origins and destinations of each year."""
    flights = filter_departed_flights(
        read_table(spark, data_dir, "flights"), complete_in=["flight_year"]
    )
    return top_categories(flights, CATEGORICAL_PREDICTORS, by=["flight_year"])


def trim_outliers_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively remove each variable's outliers until none remain, to find the range it converges to."""
    return trim_until_stable(
        filter_departed_flights(read_table(spark, data_dir, "flights")),
        (*NUMERIC_PREDICTORS, TARGET),
    )


def route_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the flights whose scheduled duration is an outlier globally, within their route, or both.

    A global-only outlier is just a long flight; a route-level outlier suggests a data error.
    """
    duration_col = "crs_elapsed_time"
    flights = filter_departed_flights(
        read_table(spark, data_dir, "flights"), complete_in=[*ROUTE_KEY, duration_col]
    )
    duration_histogram = with_cumulative_counts(
        histogram(flights, duration_col, ROUTE_KEY), ROUTE_KEY
    )
    route_fences = compute_quartile_stats(duration_histogram, ROUTE_KEY).select(
        *ROUTE_KEY, *(F.col(name).alias(f"route_{name}") for name in FENCE_COLUMNS)
    )
    flagged = join_lookup(
        flights.select("flight_id", *ROUTE_KEY, duration_col),
        route_fences,
        ROUTE_KEY,
        "inner",
    ).withColumns(
        {
            "outside_overall": pooled_fences(duration_histogram).exclude(
                F.col(duration_col)
            ),
            "outside_route": ~F.col(duration_col).between(
                F.col("route_lower_fence"), F.col("route_upper_fence")
            ),
        }
    )
    return flagged.filter("outside_overall OR outside_route")


def approx_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each variable's quartiles and IQR fences in fixed memory, and count the values outside the fences."""
    return sketches.approx_outliers(
        filter_departed_flights(read_table(spark, data_dir, "flights")),
        (*NUMERIC_PREDICTORS, TARGET),
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each allowed column's distinct count per year, and overall by merging the yearly sketches."""
    flights = read_table(spark, data_dir, "flights").filter(
        F.col("flight_year").isNotNull()
    )
    yearly_sketches = sketches.distinct_sketches(
        flights, ALLOWED_COLUMNS, by=["flight_year"]
    )
    span_sketches = yearly_sketches.withColumn(
        "span", F.explode(F.array(F.col("flight_year").cast("string"), F.lit("all")))
    )
    default_totals = column_names(spark, ALLOWED_COLUMNS).withColumns(
        {"span": F.lit("all"), "n_values": F.lit(0)}
    )
    return (
        span_sketches.unionByName(default_totals, allowMissingColumns=True)
        .groupBy("span", "column_name")
        .agg(
            F.sum("n_values").alias("n_values"),
            sketches.merged_distinct_count().alias("n_distinct_estimate"),
        )
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the origins, aircraft, flight numbers and routes that account for at least 0.1% of flights."""
    flights = filter_departed_flights(
        read_table(spark, data_dir, "flights")
    ).withColumn("route", F.concat("origin", F.lit(">"), "dest"))
    return sketches.frequent_values(
        flights, ("origin", "tail_num", "flight_num", "route"), MIN_FREQUENT_SHARE
    )


def approx_route_delay_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay quartiles per route, in bounded memory even for the busiest routes."""
    flights = filter_departed_flights(
        read_table(spark, data_dir, "flights"), complete_in=[*ROUTE_KEY, TARGET]
    )
    return sketches.approx_quartiles(
        flights, [TARGET], ROUTE_QUARTILE_ERROR, by=ROUTE_KEY
    ).drop("column_name")
