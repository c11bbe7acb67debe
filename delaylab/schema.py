"""Schema of the 29-field flight record and each field's role in predicting arrival delay."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple


class Field(NamedTuple):
    name: str
    header: str
    data_type: str


@dataclass(frozen=True)
class ColumnRoles:
    """Modeling roles of a table's columns. Unlisted columns are treated as numerical."""

    target: str
    flag: str
    categorical: tuple[str, ...]
    forbidden: tuple[str, ...]


# The fields of an on-time performance file, in file order: column name, CSV header and type.
FIELDS = (
    Field("flight_year", "Year", "int"),
    Field("flight_month", "Month", "int"),
    Field("day_of_month", "DayofMonth", "int"),
    Field("day_of_week", "DayOfWeek", "int"),
    Field("dep_time", "DepTime", "int"),
    Field("crs_dep_time", "CRSDepTime", "int"),
    Field("arr_time", "ArrTime", "int"),
    Field("crs_arr_time", "CRSArrTime", "int"),
    Field("unique_carrier", "UniqueCarrier", "string"),
    Field("flight_num", "FlightNum", "int"),
    Field("tail_num", "TailNum", "string"),
    Field("actual_elapsed_time", "ActualElapsedTime", "int"),
    Field("crs_elapsed_time", "CRSElapsedTime", "int"),
    Field("air_time", "AirTime", "int"),
    Field("arr_delay", "ArrDelay", "double"),
    Field("dep_delay", "DepDelay", "double"),
    Field("origin", "Origin", "string"),
    Field("dest", "Dest", "string"),
    Field("distance", "Distance", "double"),
    Field("taxi_in", "TaxiIn", "int"),
    Field("taxi_out", "TaxiOut", "int"),
    Field("cancelled", "Cancelled", "int"),
    Field("cancellation_code", "CancellationCode", "string"),
    Field("diverted", "Diverted", "int"),
    Field("carrier_delay", "CarrierDelay", "int"),
    Field("weather_delay", "WeatherDelay", "int"),
    Field("nas_delay", "NASDelay", "int"),
    Field("security_delay", "SecurityDelay", "int"),
    Field("late_aircraft_delay", "LateAircraftDelay", "int"),
)
FIELD_TYPES = {field.name: field.data_type for field in FIELDS}
FIELD_NAMES = tuple(FIELD_TYPES)
HEADER = ",".join(field.header for field in FIELDS)
MISSING_MARKER = "NA"

TARGET = "arr_delay"
CANCELLED = "cancelled"

# Fields that are unknown at take-off. Models must exclude them to avoid target leakage.
LEAKAGE_COLUMNS = (
    "arr_time",
    "actual_elapsed_time",
    "air_time",
    "taxi_in",
    "diverted",
    "carrier_delay",
    "weather_delay",
    "nas_delay",
    "security_delay",
    "late_aircraft_delay",
)
ALLOWED_COLUMNS = tuple(name for name in FIELD_NAMES if name not in LEAKAGE_COLUMNS)
KNOWN_AT_TAKE_OFF = tuple(name for name in ALLOWED_COLUMNS if name != TARGET)

# Model input fields, in feature order.
NUMERIC_PREDICTORS = (
    "flight_month",
    "day_of_month",
    "day_of_week",
    "dep_time",
    "crs_dep_time",
    "crs_arr_time",
    "flight_num",
    "crs_elapsed_time",
    "dep_delay",
    "distance",
)
CATEGORICAL_PREDICTORS = ("unique_carrier", "origin", "dest")
PREDICTORS = (*NUMERIC_PREDICTORS, *CATEGORICAL_PREDICTORS)
MODEL_FIELDS = (*PREDICTORS, TARGET)

# Flights missing any of these columns are dropped; nothing is imputed.
REQUIRED_COLUMNS = (TARGET, "distance")

# Numeric model fields that load as strings unless the reader treats MISSING_MARKER as null.
TEXT_NUMERIC_TYPES = {
    name: FIELD_TYPES[name] for name in ("dep_time", "dep_delay", "distance", TARGET)
}

SCHEDULED_DATE = ("flight_year", "flight_month", "day_of_month")
SCHEDULE_KEY = (
    *SCHEDULED_DATE,
    "unique_carrier",
    "flight_num",
    "origin",
    "crs_dep_time",
)
ROUTE_KEY = ("origin", "dest")

FLIGHT_ROLES = ColumnRoles(
    target=TARGET,
    flag=CANCELLED,
    categorical=CATEGORICAL_PREDICTORS,
    forbidden=LEAKAGE_COLUMNS,
)


def fields_to_ddl(names: Iterable[str]) -> str:
    """Return a DDL schema string for the given flight fields."""
    return ", ".join(f"{name} {FIELD_TYPES[name]}" for name in names)
