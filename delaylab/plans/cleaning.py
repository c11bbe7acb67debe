"""Jobs that clean flight data for modelling by dropping rows and columns, without altering or imputing values."""

from pyspark.sql import DataFrame, SparkSession

from delaylab.flights import filter_departed_flights
from delaylab.operators import cleaning, outliers
from delaylab.operators.ranking import preview
from delaylab.parallel import run_concurrently
from delaylab.reporting import resolve_output_folder, write_report, result_table
from delaylab.schema import (
    ALLOWED_COLUMNS,
    CANCELLED,
    FIELD_NAMES,
    FLIGHT_ROLES,
    LEAKAGE_COLUMNS,
    NUMERIC_PREDICTORS,
    REQUIRED_COLUMNS,
    ROUTE_KEY,
    SCHEDULED_DATE,
    TARGET,
    TEXT_NUMERIC_TYPES,
)
from delaylab.sources.tables import read_table


def clean_flights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Drop leakage columns (unknown at take-off), cancelled flights and the cancellation flag.

    Writes reports on cancellations and constant columns. Constant columns are kept so the schema stays stable.
    """
    flights_df = read_table(spark, data_dir, "flights")
    output = resolve_output_folder(spark, output, "clean_flights")

    def report_constant_columns() -> None:
        rows = (
            {"column_name": name}
            for name in cleaning.constant_columns(flights_df, ALLOWED_COLUMNS)
        )
        write_report(
            output, "constant_columns", result_table(spark, rows, "column_name string")
        )

    cancellations_df = cleaning.audit_cancellations(flights_df, CANCELLED)
    run_concurrently(
        spark,
        report_constant_columns,
        lambda: write_report(output, "cancellations", cancellations_df),
    )
    return filter_departed_flights(flights_df)


def cast_text_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the four string-typed numeric columns of ``year_extract``; NA and other malformed values become null."""
    extract_df = read_table(spark, data_dir, "year_extract")
    return cleaning.try_cast_columns(
        extract_df.select("record_id", *TEXT_NUMERIC_TYPES), TEXT_NUMERIC_TYPES
    )


def prune_and_classify_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each ``year_extract`` column by role and flag whether it is kept after pruning.

    ``study_steps.pruned_year`` returns the pruned data. Use the ``select_by_role`` and
    ``select_numeric`` operators to select its categorical, numerical or numeric-typed columns.
    """
    extract_df = read_table(spark, data_dir, "year_extract").select(*FIELD_NAMES)
    pruned_df = cleaning.prune_columns(extract_df, LEAKAGE_COLUMNS)
    dropped_columns = [name for name in FIELD_NAMES if name not in pruned_df.columns]
    numeric_columns = cleaning.select_numeric(extract_df).columns
    rows = (
        {
            "column_name": name,
            "field_no": field_no,
            "column_role": cleaning.get_column_role(
                name, FLIGHT_ROLES, constant=dropped_columns
            ),
            "is_kept": name not in dropped_columns,
            "has_number_type": name in numeric_columns,
        }
        for field_no, name in enumerate(FIELD_NAMES, start=1)
    )
    schema = "column_name string, field_no int, column_role string, is_kept boolean, has_number_type boolean"
    return result_table(spark, rows, schema)


def drop_missing_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Drop flights with a missing arrival delay or distance, and report the number of rows dropped."""
    flights_df = cleaning.drop_leakage_columns(
        read_table(spark, data_dir, "flights"), LEAKAGE_COLUMNS
    )
    write_report(
        resolve_output_folder(spark, output, "drop_missing_rows"),
        "rows_lost",
        cleaning.audit_dropped_rows(flights_df, REQUIRED_COLUMNS),
    )
    return cleaning.drop_missing(flights_df, REQUIRED_COLUMNS)


def filter_inliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep departed flights that lie within the IQR fences of all ten numeric predictors."""
    flights_df = filter_departed_flights(read_table(spark, data_dir, "flights")).select(
        "flight_id", *NUMERIC_PREDICTORS, TARGET
    )
    return outliers.filter_inliers(flights_df, NUMERIC_PREDICTORS)


def preview_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 departed flights by scheduled departure, in a deterministic order."""
    schedule_columns = [*SCHEDULED_DATE, "crs_dep_time"]
    columns = [
        "flight_id",
        *schedule_columns,
        "unique_carrier",
        "flight_num",
        *ROUTE_KEY,
        "dep_delay",
        TARGET,
    ]
    return preview(
        filter_departed_flights(read_table(spark, data_dir, "flights")),
        [*schedule_columns, "flight_id"],
        columns,
    )
