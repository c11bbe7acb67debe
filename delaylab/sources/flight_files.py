"""Parse and audit raw flight files: a header, then 29 unquoted fields per line, with ``NA`` for missing values.

Downloaded files contain malformed lines. Parsing is permissive: it recovers every field it can and never
fails. The audit reports the malformed lines by error type.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylab.functions.numbers import (
    DECIMAL_PATTERN,
    INT_RANGE,
    INTEGER_PATTERN,
    is_full_match,
)
from delaylab.schema import FIELDS, HEADER, MISSING_MARKER, Field
from delaylab.sources.lines import (
    NO_QUOTE,
    Location,
    is_blank,
    leading_fields,
    read_data_lines,
    stream_data_lines,
)

VALID_STATUS = "good"
# Maps each line status to its count column in the audit output.
STATUS_COUNT_COLUMNS = {
    "blank": "n_blank",
    "extra_header": "n_extra_headers",
    "wrong_width": "n_wrong_width",
    "bad_number": "n_bad_number",
    VALID_STATUS: "n_good",
}

_NUMBER_PATTERNS = {"int": INTEGER_PATTERN, "double": DECIMAL_PATTERN}
_WELL_FORMED_LINE = ",".join(
    (
        "[^,]*"
        if field.data_type == "string"
        else f"(?>{_NUMBER_PATTERNS[field.data_type]}|{MISSING_MARKER}|)"
    )
    for field in FIELDS
)

# Spark's CSV parser accepts "1d" and "NaN" as doubles, so doubles are read as strings and validated here. It
# also accepts any Unicode digit in ints, so the input bytes are decoded as Latin-1, which has only ASCII digits.
_RAW_SCHEMA = ", ".join(
    f"{field.name} {'int' if field.data_type == 'int' else 'string'}"
    for field in FIELDS
)
_RAW_ENCODING = "ISO-8859-1"


def read_flights(spark: SparkSession, location: Location) -> DataFrame:
    """Read the files at ``location``, returning ``file_name`` and the 29 typed fields of each data line."""
    return parse_lines(read_data_lines(spark, location, HEADER)).drop(
        "source", "line_text"
    )


def read_raw_flight_fields(spark: SparkSession, location: Location) -> DataFrame:
    """Read the 29 fields of each data line as raw strings. Absent fields become empty strings."""
    lines = read_data_lines(spark, location, HEADER).select(
        leading_fields("line_text", len(FIELDS)).alias("texts")
    )
    return lines.select(
        *(
            F.coalesce(F.get("texts", i), F.lit("")).alias(field.name)
            for i, field in enumerate(FIELDS)
        )
    )


def stream_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Stream flights from files as they arrive in ``folder``, parsing them like ``read_flights``."""
    return parse_lines(stream_data_lines(spark, folder, HEADER)).drop(
        "source", "line_text"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` by position and add the 29 typed fields as columns.

    Absent, empty and ``NA`` fields and unparseable numbers become null. Any extra fields are ignored,
    and string values are preserved as is.
    """
    csv_text = F.substring_index(
        F.expr(_transcode_sql("line_text", "UTF-8", _RAW_ENCODING)), ",", len(FIELDS)
    )
    record = F.from_csv(
        csv_text, _RAW_SCHEMA, {"nullValue": MISSING_MARKER, "quote": NO_QUOTE}
    )
    # The generator blocks predicate pushdown, so filters on the parsed fields do not re-parse the line.
    parsed = lines.select("*", F.inline(F.array(record)))
    return parsed.selectExpr(
        *lines.columns,
        *(f"{_decode_field_sql(field)} AS {field.name}" for field in FIELDS),
    )


def classify_line(line: Column, header: str = HEADER) -> Column:
    """Return the first status in ``STATUS_COUNT_COLUMNS`` that matches a line after the header. Value ranges are not checked."""
    n_commas = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
    return (
        F.when(is_blank(line), "blank")
        .when(line == header, "extra_header")
        .when(
            is_full_match(line, _WELL_FORMED_LINE) & ~_has_int_overflow(line),
            VALID_STATUS,
        )
        .when(n_commas != len(FIELDS) - 1, "wrong_width")
        .otherwise("bad_number")
    )


def audit_lines(lines: DataFrame, header: str = HEADER) -> DataFrame:
    """Check that each file's first line by ``line_no`` equals ``header``, and count the remaining lines by status.

    All lines are counted in one aggregation, and the first line is then subtracted from the count for its status.
    """
    by_status = lines.groupBy(
        "file_name", classify_line(F.col("line_text"), header).alias("verdict")
    )
    counts = by_status.agg(
        F.count("*").alias("n_lines"), F.min("line_no").alias("first_no")
    )
    first_line_status = F.min_by("verdict", "first_no")

    def count_after_header(status: str) -> Column:
        n_lines = F.sum(
            F.when(F.col("verdict") == status, F.col("n_lines")).otherwise(0)
        )
        return n_lines - (first_line_status == status).cast("int")

    return counts.groupBy("file_name").agg(
        (first_line_status == "extra_header").alias("header_ok"),
        (F.sum("n_lines") - 1).alias("n_lines"),
        *(
            count_after_header(status).alias(name)
            for status, name in STATUS_COUNT_COLUMNS.items()
        ),
    )


def _decode_field_sql(field: Field) -> str:
    if field.data_type == "double":
        return rf"CAST(IF({field.name} RLIKE r'\A{DECIMAL_PATTERN}\z', {field.name}, NULL) AS double)"
    return (
        _transcode_sql(field.name, _RAW_ENCODING, "UTF-8")
        if field.data_type == "string"
        else field.name
    )


def _transcode_sql(column: str, encode_charset: str, decode_charset: str) -> str:
    is_ascii = f"length({column}) = octet_length({column})"
    return f"IF({is_ascii}, {column}, decode(encode({column}, '{encode_charset}'), '{decode_charset}'))"


def _has_int_overflow(line: Column) -> Column:
    """Check whether an int field of a well-formed line overflows 32 bits, which requires at least ten consecutive digits."""
    is_int = F.lit([field.data_type == "int" for field in FIELDS])
    overflowing_values = F.filter(
        F.split(line, ","),
        lambda value, position: is_int[position]
        & ~value.try_cast("double").between(*INT_RANGE),
    )
    return line.rlike("[0-9]{10}") & (F.size(overflowing_values) > 0)
