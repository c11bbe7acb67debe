"""Data quality jobs: missing and invalid values, inconsistencies, drift, and rows dropped by cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylab.flights import (
    filter_departed_flights,
    get_unique_departed_legs,
    find_inconsistencies,
    count_dropped_rows,
)
from delaylab.functions.calendar import season
from delaylab.ml.trees import MAX_BINS
from delaylab.operators import counting, drift
from delaylab.operators.cleaning import try_cast_columns
from delaylab.operators.lookup import join_on
from delaylab.operators.reshape import aggregate_wide
from delaylab.operators.validation import check_rules
from delaylab.schema import (
    ALLOWED_COLUMNS,
    CANCELLED,
    CATEGORICAL_PREDICTORS,
    FIELD_NAMES,
    NUMERIC_PREDICTORS,
    SCHEDULE_KEY,
    TARGET,
    TEXT_NUMERIC_TYPES,
)
from delaylab.sources.tables import read_table

# Maps each cancellation code to its count column in the audit output.
CANCELLATION_REASONS = {
    "A": "n_airline",
    "B": "n_weather",
    "C": "n_system",
    "D": "n_security",
}


def validate_against_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each field's missing values and violations of the data dictionary's range or allowed values."""
    flights = read_table(spark, data_dir, "flights")
    data_dictionary = read_table(spark, data_dir, "flight_fields")
    validation_results = check_rules(flights, FIELD_NAMES, data_dictionary, "flight_id")
    return validation_results.withColumnRenamed("first_bad_id", "first_bad_flight_id")


def check_flight_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the flights whose date, day of week, time fields and departure delay are inconsistent."""
    return find_inconsistencies(read_table(spark, data_dir, "flights")).select(
        "flight_id", "problem"
    )


def conflicting_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the scheduled flights that have duplicate records with conflicting arrival delays."""
    flights = filter_departed_flights(
        read_table(spark, data_dir, "flights"), complete_in=[*SCHEDULE_KEY, TARGET]
    )
    delay_ranges = flights.groupBy(*SCHEDULE_KEY).agg(
        F.count("*").alias("n_records"),
        F.min("flight_id").alias("first_flight_id"),
        F.min(TARGET).alias("min_arr_delay"),
        F.max(TARGET).alias("max_arr_delay"),
    )
    return delay_ranges.filter("min_arr_delay < max_arr_delay")


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each allowed column's exact distinct count, to find constant and high-cardinality columns."""
    counts = counting.distinct_counts(
        read_table(spark, data_dir, "flights"), ALLOWED_COLUMNS
    )
    return counts.withColumn("is_constant", F.col("n_distinct") == 1)


def null_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and NaN values per field and year, to show when each variable becomes usable."""
    counts = counting.null_counts(
        read_table(spark, data_dir, "flights"), FIELD_NAMES, by=["flight_year"]
    )
    return counts.select("flight_year", "column_name", "n_rows", "n_null", "n_nan")


def columns_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the year extract's columns that contain nulls after casting, and how many came from failed casts."""
    year_extract = filter_departed_flights(
        read_table(spark, data_dir, "year_extract")
    ).drop("record_id")
    raw_columns = {name: f"stored_{name}" for name in TEXT_NUMERIC_TYPES}
    typed_df = try_cast_columns(
        year_extract.withColumns(
            {raw_name: F.col(name) for name, raw_name in raw_columns.items()}
        ),
        TEXT_NUMERIC_TYPES,
    )

    def build_null_count_exprs(name: str) -> dict[str, str]:
        raw_name = raw_columns.get(name, name)
        return {
            "n_null": f"count(*) - count({name})",
            "n_from_text": f"count({raw_name}) - count({name})",
        }

    return aggregate_wide(
        typed_df, year_extract.columns, build_null_count_exprs
    ).filter(F.col("n_null") > 0)


def cancellation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flights removed by the cancellation filter, per carrier and reason."""
    is_departed = F.col(CANCELLED) == 0
    is_cancelled = F.col(CANCELLED) == 1
    cancellation_code = F.coalesce("cancellation_code", F.lit(""))
    by_carrier = read_table(spark, data_dir, "flights").groupBy("unique_carrier")
    return by_carrier.agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_departed).alias("n_kept"),
        F.count_if(is_cancelled).alias("n_cancelled"),
        (F.count("*") - F.count_if(is_departed | is_cancelled)).alias("n_bad_flag"),
        *(
            F.count_if(is_cancelled & (cancellation_code == reason)).alias(name)
            for reason, name in CANCELLATION_REASONS.items()
        ),
        F.count_if(is_cancelled & ~cancellation_code.isin(*CANCELLATION_REASONS)).alias(
            "n_no_reason"
        ),
    )


def row_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped between the flight history and the labeled dataset, per year."""
    return count_dropped_rows(
        read_table(spark, data_dir, "flights"), by=["flight_year"]
    )


def subset_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each year's constant columns, season coverage and category cardinality, to assess training on it alone."""
    flights = read_table(spark, data_dir, "flights")
    constant_columns = counting.constant_columns_per_group(
        flights, ALLOWED_COLUMNS, by=["flight_year"]
    )
    yearly_summary = constant_columns.withColumn(
        "constant_columns", F.array_join("constant_columns", ",")
    )

    count_columns = {
        "season": "n_seasons",
        "unique_carrier": "n_carriers",
        "origin": "n_origins",
        "dest": "n_dests",
    }
    departed = filter_departed_flights(flights).withColumn(
        "season", season(F.col("flight_month"))
    )
    frequencies = counting.frequency_counts(
        departed, list(count_columns), by=["flight_year"]
    )
    cardinalities = frequencies.groupBy("flight_year").agg(
        *(
            F.count(F.when(F.col("column_name") == name, F.col("code"))).alias(alias)
            for name, alias in count_columns.items()
        )
    )
    readiness = join_on(yearly_summary, cardinalities, ["flight_year"], "left").fillna(
        0, list(count_columns.values())
    )
    return readiness.withColumn(
        "bins_needed",
        F.greatest(
            F.lit(MAX_BINS), *(count_columns[name] for name in CATEGORICAL_PREDICTORS)
        ),
    )


def code_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare carrier and airport frequencies between historical flights and new departures."""
    history = filter_departed_flights(read_table(spark, data_dir, "flights"))
    return drift.frequency_drift(
        history,
        get_unique_departed_legs(
            read_table(spark, data_dir, "departures"), CATEGORICAL_PREDICTORS
        ),
        CATEGORICAL_PREDICTORS,
    )


def variable_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare numeric predictor distributions between historical flights and new departures, to decide when to retrain."""
    history = filter_departed_flights(read_table(spark, data_dir, "flights"))
    new_legs = get_unique_departed_legs(
        read_table(spark, data_dir, "departures"), NUMERIC_PREDICTORS
    )
    return drift.distribution_drift(history, new_legs, NUMERIC_PREDICTORS)
