"""Generate surrogate keys for records that have no ID."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylab.operators.lookup import join_lookup
from delaylab.operators.ranking import running_total
from delaylab.workspace import scratch_table

# Identifies a file independently of its parent folder: by name, or by name and part number (see ``lines``).
_FILE_ID_PATTERN = "file_name=[^/]*/part=[0-9]+|[^/]*$"


@contextmanager
def with_record_ids(records: DataFrame, name: str) -> Iterator[DataFrame]:
    """Materialize ``records`` for a ``with`` block, adding an ID hashed from each row's file, position and values.

    The position is the row's index within its input split, offset by the row count of the preceding splits.
    IDs are therefore stable however the files are split, and duplicate records get distinct IDs. Records
    that are not read from a file are numbered in partition order.
    """
    split_columns = {
        "_file": F.input_file_name(),
        "_block": F.input_file_block_start(),
        "_task": F.spark_partition_id(),
    }
    numbered = records.withColumns(
        {**split_columns, "_number": F.monotonically_increasing_id()}
    )
    with scratch_table(numbered, "records") as materialized:
        split_stats = materialized.groupBy(*split_columns).agg(
            F.count("*").alias("n_records"), F.min("_number").alias("first")
        )
        offsets = running_total(
            split_stats, ["_file"], ["_block", "_task"], "n_records"
        ).select(
            *split_columns,
            F.regexp_extract("_file", _FILE_ID_PATTERN, 0).alias("_identity"),
            (F.col("n_before") - F.col("first")).alias("_shift"),
        )
        record_id = F.xxhash64(
            "_identity", F.col("_number") + F.col("_shift"), *records.columns
        )
        yield join_lookup(materialized, offsets, list(split_columns)).select(
            *records.columns, record_id.alias(name)
        )
