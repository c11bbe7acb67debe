"""Ingestion jobs: validate, read and load raw files, and upsert the feeds into a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylab.schema import CANCELLED, MISSING_MARKER, TARGET
from delaylab.sources.flight_files import audit_lines, read_flights
from delaylab.sources.flight_table import FlightTable
from delaylab.sources.inference import infer_schemas, read_csv
from delaylab.sources.leg_table import LegTable
from delaylab.sources.lines import write_files
from delaylab.sources.tables import read_table
from delaylab.streaming.feeds import split_into_batches
from delaylab.workspace import checkpoint, create_run_folder, scratch_folder


def read_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw files into typed rows, one per data line, keeping the parseable fields of malformed lines."""
    return read_flights(spark, _restore_raw_files(spark, data_dir))


def read_files_without_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw files using their headers and inferred types, for initial exploration of a download."""
    return read_csv(spark, _restore_raw_files(spark, data_dir), MISSING_MARKER).drop(
        "file_name", "part"
    )


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each raw file's schema, with and without treating NA as null."""
    with scratch_folder(spark, "files") as folder:
        write_files(read_table(spark, data_dir, "flight_lines"), folder)
        return checkpoint(infer_schemas(spark, folder, MISSING_MARKER))


def audit_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw file's header against the data dictionary, and count malformed lines by error type."""
    fields = read_table(spark, data_dir, "flight_fields").select(
        "field_no", "header_name"
    )
    expected_header = ",".join(name for _, name in sorted(fields.collect()))
    return audit_lines(read_table(spark, data_dir, "flight_lines"), expected_header)


def load_flight_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw files into a table partitioned by year, and return monthly summary statistics."""
    flights = _load_flight_table(spark, data_dir).flights()
    return flights.groupBy("flight_year", "flight_month").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("file_name").alias("n_files"),
        F.count_if(F.col(CANCELLED) == 1).alias("n_cancelled"),
        F.count(TARGET).alias("n_labeled"),
        F.sum(TARGET).alias("total_arr_delay"),
    )


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw files and return the quarantined lines with their source file and rejection reason."""
    return _load_flight_table(spark, data_dir).quarantine()


def merge_reports_into_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert both feeds, batch by batch, into a table of legs with their latest arrival delay."""
    table = LegTable(spark, create_run_folder(spark, "legs"))
    feeds = [read_table(spark, data_dir, name) for name in ("departures", "arrivals")]
    for departures, arrivals in split_into_batches(feeds):
        table.merge(departures, arrivals)
    return table.read()


def _restore_raw_files(spark: SparkSession, data_dir: str) -> str:
    folder = create_run_folder(spark, "files")
    write_files(read_table(spark, data_dir, "flight_lines"), folder)
    return folder


def _load_flight_table(spark: SparkSession, data_dir: str) -> FlightTable:
    table = FlightTable(spark, create_run_folder(spark, "flight-table"))
    with scratch_folder(spark, "files") as folder:
        write_files(read_table(spark, data_dir, "flight_lines"), folder)
        table.load(folder)
    return table
