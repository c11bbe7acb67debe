"""Read CSV files with schema inference."""

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylab.functions.numbers import (
    DECIMAL_PATTERN,
    INT_RANGE,
    INTEGER_PATTERN,
    is_full_match,
)
from delaylab.operators.lookup import join_lookup
from delaylab.reporting import PREVIEW_ROWS, log
from delaylab.sources.lines import Location, is_blank, leading_fields, read_all_lines
from delaylab.workspace import checkpoint

# Ordered from narrowest to widest: each type can hold the values of the preceding ones.
TYPES = ("int", "bigint", "double", "string")


def read_csv(
    spark: SparkSession, location: Location, null_value: str | None = None
) -> DataFrame:
    """Read unquoted CSV files into one DataFrame, inferring column types from all values.

    The header is the first line with the highest delimiter count summed over the files that share it. Files with
    a different first line, such as notes, are skipped with a warning. Blank lines and repeated headers are dropped.
    Missing fields are null, and any number of extra fields is ignored.
    """
    lines = read_all_lines(spark, location)
    headers = _extract_headers(lines)
    header = F.col("header")
    delimiter_counts = headers.groupBy("header").agg(
        F.sum(F.regexp_count(header, F.lit(","))).alias("n_commas")
    )
    dominant_row = delimiter_counts.orderBy(F.desc("n_commas"), "header").first()
    if dominant_row is None:
        return spark.range(0).drop("id")
    skipped_files = headers.filter(header != dominant_row.header)
    if sample_paths := [
        row.source for row in skipped_files.orderBy("source").take(PREVIEW_ROWS)
    ]:
        log.warning(
            "%d files with another header are left out, among them %s",
            skipped_files.count(),
            ", ".join(sample_paths),
        )

    headers = headers.filter(header == dominant_row.header)
    records = _filter_data_lines(lines, headers)
    widest_types = _widest_types(
        records.withColumn("source", F.lit("")), null_value or ""
    )
    names = _deduplicate_column_names(dominant_row.header.split(","))
    column_types = dict(
        widest_types.filter(F.col("position") < len(names))
        .select("position", _type_name("of_values"))
        .collect()
    )
    raw_columns = (F.get("texts", position) for position in range(len(names)))
    nullified_columns = (
        F.when(~text.isin("", null_value or ""), text) for text in raw_columns
    )
    typed_columns = (
        text.cast(column_types.get(position, "string"))
        for position, text in enumerate(nullified_columns)
    )
    return (
        records.select(leading_fields("line_text", len(names)).alias("texts"))
        .select(*typed_columns)
        .toDF(*names)
    )


def infer_schemas(
    spark: SparkSession, location: Location, null_value: str
) -> DataFrame:
    """Infer the schema of each unquoted CSV file separately, in two scans regardless of the file count.

    Returns one row per ``file_name`` and header ``field_no`` with the narrowest of ``TYPES`` that fits all
    values: ``plain_type`` treats ``null_value`` as data, while ``type_without_na`` treats it as null. Empty
    fields, blank lines and repeated headers are ignored. A column with no values defaults to string.
    """
    lines = read_all_lines(spark, location)
    headers = _extract_headers(lines)
    fields = headers.select(
        "*", F.posexplode(F.split("header", ",")).alias("position", "header_name")
    )
    return fields.join(
        _widest_types(_filter_data_lines(lines, headers), null_value),
        ["source", "position"],
        "left",
    ).select(
        "file_name",
        (F.col("position") + 1).alias("field_no"),
        "header_name",
        _type_name(F.greatest("of_values", "of_marker")).alias("plain_type"),
        _type_name("of_values").alias("type_without_na"),
    )


def _extract_headers(lines: DataFrame) -> DataFrame:
    first_blocks = lines.filter(F.col("line_no").isNotNull())
    return checkpoint(
        first_blocks.groupBy("source", "file_name").agg(
            F.min_by("line_text", "line_no").alias("header")
        )
    )


def _filter_data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    line = F.col("line_text")
    with_header = join_lookup(lines, headers.drop("file_name"), ["source"], "inner")
    return with_header.filter(~is_blank(line) & (line != F.col("header")))


def _widest_types(records: DataFrame, null_value: str) -> DataFrame:
    """Return the widest type index per ``source`` and ``position``: ``of_values`` for data, ``of_marker`` for the null marker."""
    line, text = F.col("line_text"), F.col("text")
    signatures = records.select(
        "source", _type_signature(line, null_value).alias("line_text")
    ).distinct()
    values = signatures.select(
        "source", F.posexplode(F.split(line, ",")).alias("position", "text")
    ).filter(text != "")
    return values.groupBy("source", "position").agg(
        F.max(F.when(text != null_value, _infer_type_index(text))).alias("of_values"),
        F.max(F.when(text == null_value, _infer_type_index(F.lit(null_value)))).alias(
            "of_marker"
        ),
    )


def _deduplicate_column_names(names: list[str]) -> list[str]:
    """Append the column index to empty or duplicate header names, as Spark's CSV reader does."""
    counts = Counter(map(str.lower, names))
    return [
        name if name and counts[name.lower()] == 1 else f"{name or '_c'}{n}"
        for n, name in enumerate(names)
    ]


def _type_signature(line: Column, null_value: str) -> Column:
    """Replace the short integers, decimals and words in a line with fixed placeholders of the same type.

    Most lines in a file share a few signatures, so only the distinct signatures need to be parsed.
    """
    field_start = rf",(?!\Q{null_value}\E(?![^,]))"
    field_end = "(?![^,])"
    signature = F.concat(F.lit(","), line)
    placeholders = {
        "[+-]?[0-9]{1,9}+": "+00",
        r"[+-]?[0-9]*+\.[0-9]++": "+0.0",
        "[A-Za-z][^,]*+": "a word",
    }
    for pattern, placeholder in placeholders.items():
        signature = F.regexp_replace(
            signature, field_start + pattern + field_end, "," + placeholder
        )
    return F.substr(signature, F.lit(2))


def _infer_type_index(text: Column) -> Column:
    integer_value = F.when(is_full_match(text, INTEGER_PATTERN), text).try_cast(
        "bigint"
    )
    return F.coalesce(
        (~integer_value.between(*INT_RANGE)).cast("int"),
        F.when(is_full_match(text, DECIMAL_PATTERN), TYPES.index("double")).otherwise(
            TYPES.index("string")
        ),
    )


def _type_name(type_index: Column | str) -> Column:
    return F.coalesce(F.get(F.lit(list(TYPES)), type_index), F.lit("string"))
