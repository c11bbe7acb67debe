"""A typed flight table that ingests each raw file exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylab.operators.lookup import join_lookup
from delaylab.schema import FIELD_NAMES, HEADER, fields_to_ddl
from delaylab.sources.batches import BatchTable
from delaylab.sources.flight_files import VALID_STATUS, classify_line, parse_lines
from delaylab.sources.lines import Location, read_data_lines

# Up to this many already loaded files are skipped without being read. Above it, an anti join drops their lines.
MAX_SKIPPED_FILES = 20_000

_SCHEMA = f"file_name string, source string, {fields_to_ddl(FIELD_NAMES)}, line_text string, verdict string"


class FlightTable:
    """Flights and quarantined lines, stored under ``batch=<n>/verdict=<verdict>/flight_year=<year>``.

    Both are stored in a single write, so the files are read once and each load commits its valid
    and rejected rows atomically.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = BatchTable(spark, path)
        self._files = BatchTable(spark, f"{path}/_files")

    def load(self, location: Location) -> None:
        """Load the files at ``location``, skipping paths that are already loaded. Rerun to resume an interrupted load."""
        line = F.col("line_text")
        is_valid = F.col("verdict") == VALID_STATUS
        new_lines = self._not_loaded(
            read_data_lines(self._table.spark, location, HEADER)
        )
        parsed = parse_lines(
            new_lines.withColumn("verdict", classify_line(line))
        ).withColumns(
            {
                "flight_year": F.when(is_valid, F.col("flight_year")),
                "line_text": F.when(~is_valid, line),
            }
        )
        self._table.append(parsed, partition_by=["verdict", "flight_year"])

    def flights(self) -> DataFrame:
        """Return ``file_name`` and the 29 fields of each valid line."""
        return (
            self._rows()
            .filter(F.col("verdict") == VALID_STATUS)
            .select("file_name", *FIELD_NAMES)
        )

    def quarantine(self) -> DataFrame:
        """Return ``file_name``, ``reason`` and ``line_text`` for each malformed line."""
        rejected = self._rows().filter(F.col("verdict") != VALID_STATUS)
        return rejected.select(
            "file_name", F.col("verdict").alias("reason"), "line_text"
        )

    def _rows(self) -> DataFrame:
        return self._table.read(schema=_SCHEMA)

    def _not_loaded(self, lines: DataFrame) -> DataFrame:
        if not self._table.batches():
            return lines
        loaded_files = self._loaded_files()
        loaded_paths = [row.source for row in loaded_files.take(MAX_SKIPPED_FILES + 1)]
        if len(loaded_paths) <= MAX_SKIPPED_FILES:
            return lines.filter(~F.col("source").isin(loaded_paths))
        return join_lookup(lines, loaded_files, ["source"], "left_anti")

    def _loaded_files(self) -> DataFrame:
        """Return the paths of the loaded files. They are recorded in a manifest table, so each batch is scanned only once."""
        for batch_id in range(self._files.next_batch(), self._table.next_batch()):
            self._files.append(
                self._table.read([batch_id], _SCHEMA).select("source").distinct()
            )
        return self._files.read().select("source")
