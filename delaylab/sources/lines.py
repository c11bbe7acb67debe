"""Read and write unquoted CSV files as DataFrames of raw lines.

A location is a file, a folder, a glob pattern, or a list of these. A file that is too large for one
task to write is split into parts under ``file_name=<name>/part=<n>/``, each with a copy of the header.
The readers accept both layouts and report parts under the original file name. The ``source`` column
disambiguates files with the same name: it holds the full path, or the file name in the partitioned layout.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylab.folder import Folder
from delaylab.functions.numbers import is_full_match
from delaylab.operators.lookup import join_lookup
from delaylab.operators.reshape import quoted

Location = str | Sequence[str]

LINES_PER_PART = 200_000

# Process a backlog in bounded micro-batches, and pick up new files regardless of their modification time.
FILE_STREAM_OPTIONS = {"maxBytesPerTrigger": 64 * 1024**3, "maxFileAge": "36500d"}

# These Unicode noncharacters are reserved for internal use and should not occur in text. Using them as
# the CSV quote and separator disables quoting and reads each line as a single field.
NO_QUOTE = "\ufdd1"
_LINE_END = "\ufdd0"
_WHOLE_LINE_CSV_OPTIONS = {"header": True, "quote": NO_QUOTE, "sep": _LINE_END}


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only spaces."""
    return F.trim(line) == ""


def leading_fields(line: Column | str, n_fields: int) -> Column:
    """Return the first ``n_fields`` fields as a string array, without splitting the rest of the line."""
    return F.split(F.substring_index(line, ",", n_fields), ",")


def read_data_lines(spark: SparkSession, location: Location, header: str) -> DataFrame:
    """Read ``file_name``, ``source`` and ``line_text``, skipping blank lines and each file's first line.

    Spark logs a warning for a file whose first line is not ``header``.
    """
    reader = spark.read.options(**_WHOLE_LINE_CSV_OPTIONS)
    return _read_lines_with_file_name(
        spark,
        location,
        header,
        lambda schema: reader.csv(_to_path_list(location), schema),
    )


def stream_data_lines(spark: SparkSession, folder: str, header: str) -> DataFrame:
    """Stream the data lines of files as they arrive in ``folder``. See ``read_data_lines``."""
    reader = spark.readStream.options(**_WHOLE_LINE_CSV_OPTIONS, **FILE_STREAM_OPTIONS)
    return _read_lines_with_file_name(
        spark, folder, header, lambda schema: reader.csv(folder, schema)
    )


def read_all_lines(spark: SparkSession, location: Location) -> DataFrame:
    """Read ``file_name``, ``source``, ``line_no`` and ``line_text`` for every line, including headers and blank lines.

    Exact line numbers would need another pass, so ``line_no`` is null after a file's first block. The
    only guarantee is that the header has the lowest ``line_no`` in its file.
    """
    lines = _read_lines_with_file_name(
        spark,
        location,
        "value",
        lambda schema: spark.read.schema(schema).text(_to_path_list(location)),
    )
    return lines.select(
        "file_name",
        "source",
        F.when(F.input_file_block_start() == 0, F.monotonically_increasing_id()).alias(
            "line_no"
        ),
        F.substring_index("line_text", _LINE_END, 1).alias("line_text"),
    )


def write_files(lines: DataFrame, folder: str) -> None:
    """Restore archived lines (``file_name``, ``line_no``, ``line_text``) as CSV files in ``folder``.

    A file of up to ``LINES_PER_PART`` lines is written in order as a single part. Longer files are
    hash-partitioned into several parts, so that no single task has to write the whole file.
    """
    file_stats = lines.groupBy("file_name").agg(
        _encode_folder_name("file_name").alias("folder_name"),
        F.min("line_no").alias("header_no"),
        F.ceil(F.count("*") / LINES_PER_PART).alias("n_parts"),
    )
    text = F.col("line_text")
    is_header = F.col("line_no") == F.col("header_no")
    all_parts = F.sequence(F.lit(0), F.col("n_parts") - 1)
    target_parts = F.when(is_header, all_parts).otherwise(
        F.array(F.pmod(F.xxhash64("line_no"), "n_parts"))
    )
    # The CSV reader skips lines with no visible characters. Append an end marker to those that must be kept.
    needs_end_marker = (
        (is_header | ~is_blank(text))
        & (text < "!")
        & is_full_match(text, r"[\x00-\x20]*")
    )
    (
        join_lookup(lines, file_stats, ["file_name"])
        .select(
            F.col("folder_name").alias("file_name"),
            F.explode(target_parts).alias("part"),
            "line_no",
            F.when(needs_end_marker, F.concat(text, F.lit(_LINE_END)))
            .otherwise(text)
            .alias("line_text"),
        )
        .repartition("file_name", "part")
        .sortWithinPartitions("file_name", "part", "line_no")
        .drop("line_no")
        .write.mode("append")
        .partitionBy("file_name", "part")
        .text(folder)
    )


def _encode_folder_name(column_name: str) -> Column:
    """URL-encode a file name column. Also escape ``._``, because Spark ignores paths ending in ``._COPYING_``."""
    return F.expr(
        f"replace(replace(url_encode({column_name}), '+', '%20'), '._', '.%5F')"
    )


def _to_path_list(location: Location) -> list[str]:
    return [location] if isinstance(location, str) else list(location)


def _read_lines_with_file_name(
    spark: SparkSession,
    location: Location,
    column: str,
    load: Callable[[str], DataFrame],
) -> DataFrame:
    """Read lines as ``column`` using ``load``, and add ``file_name`` and ``source`` for either storage layout."""
    schema = f"{quoted(column)} string"
    if Folder(spark, _to_path_list(location)[0]).holds("file_name=*"):
        lines = load(f"{schema}, file_name string, part int")
        file_name = F.coalesce("file_name", F.lit(""))
        source = file_name
    else:
        lines = load(schema)
        file_name = F.col("_metadata.file_name")
        source = F.col("_metadata.file_path")
    decoded_name = F.when(
        file_name.contains("%"),
        F.url_decode(F.replace(file_name, F.lit("+"), F.lit("%2B"))),
    ).otherwise(file_name)
    return lines.select(
        decoded_name.alias("file_name"),
        source.alias("source"),
        F.col(quoted(column)).alias("line_text"),
    )
