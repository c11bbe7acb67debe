"""Schemas and reader for the Parquet tables in a data folder, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from delaylab.schema import FIELD_NAMES, KNOWN_AT_TAKE_OFF, fields_to_ddl

# These columns never contain the null marker, so they are inferred as numeric even if it is not configured.
_ALWAYS_NUMERIC_COLUMNS = (
    "flight_year",
    "flight_month",
    "day_of_month",
    "day_of_week",
    "crs_dep_time",
    "crs_arr_time",
    "flight_num",
    "crs_elapsed_time",
    "cancelled",
    "diverted",
)
_FEED_SCHEMA = "leg_id bigint, event_at timestamp, sent_at timestamp"
_OUTCOME_SCHEMA = fields_to_ddl(
    name for name in FIELD_NAMES if name not in KNOWN_AT_TAKE_OFF
)
_LOOSELY_TYPED_SCHEMA = ", ".join(
    f"{name} {'int' if name in _ALWAYS_NUMERIC_COLUMNS else 'string'}"
    for name in FIELD_NAMES
)

SCHEMAS = {
    # Typed flight history. Only flight_id is unique; a record may be duplicated under a new ID.
    "flights": f"flight_id bigint, {fields_to_ddl(FIELD_NAMES)}",
    # One year of data loaded without the null marker configured, so most columns are strings.
    "year_extract": f"record_id bigint, {_LOOSELY_TYPED_SCHEMA}",
    # Archive of the raw CSV files, one row per line.
    "flight_lines": "file_name string, line_no bigint, line_text string",
    # Columns known at takeoff. Rows with the same leg_id are exact duplicates.
    "departures": f"{_FEED_SCHEMA}, {fields_to_ddl(KNOWN_AT_TAKE_OFF)}",
    # Flight outcomes; a later report may correct a leg. Rows with the same report_id are exact duplicates.
    "arrivals": f"report_id bigint, {_FEED_SCHEMA}, {_OUTCOME_SCHEMA}",
    # Data dictionary, one row per field.
    "flight_fields": (
        "column_name string, field_no bigint, header_name string, data_type string, "
        "min_value double, max_value double, allowed_codes array<string>, meaning string"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table defined in ``SCHEMAS`` from a single file or an optionally partitioned folder."""
    schema = StructType.fromDDL(SCHEMAS[name])
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet").to(schema)
