"""Corpus table schemas and shared helpers for reading and filtering documents."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    # Evaluation items that must not leak into the training data.
    "benchmark": "item_id bigint, text string",
    # Binary (0 or 1) labels for a subset of the documents.
    "labels": "doc_id bigint, quality int, toxic int",
}

# Target amount of text per batch sent to and returned from Python workers.
SLICE_BYTES = 2 * 1024 * 1024
ROW_OVERHEAD_BYTES = 64
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file. ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8, which Spark allows but Python rejects, replaced by U+FFFD."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def text_hash() -> Column:
    """Hash the text to disambiguate rows that share a ``doc_id``, so that results join back to the correct row."""
    return F.xxhash64(text_or_empty()).alias("text_hash")


def pack_rows(docs: DataFrame, *keys: Column) -> DataFrame:
    """Select ``doc_id``, ``keys``, and a ``row`` struct that nests all input columns to avoid name collisions."""
    return docs.select(doc_id(), *keys, F.struct("*").alias("row"))


def select_first_per_group(
    packed_rows: DataFrame, group_keys: Sequence[Column | str]
) -> DataFrame:
    """Unpack one ``pack_rows`` row per group: the one with the smallest ID, nulls last, ties broken by content hash.

    Map-side partial aggregation means that even a large group shuffles only one row per task.
    """
    sort_key = F.struct(
        F.isnull("doc_id"), "doc_id", F.xxhash64(F.col("row").cast("string"))
    )
    return (
        packed_rows.groupBy(*group_keys)
        .agg(F.min_by("row", sort_key).alias("row"))
        .select("row.*")
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at ``SLICE_BYTES``, unless the session already sets a limit.

    By default a batch holds up to 64 MB, and every task keeps several copies of it outside the JVM heap.
    The setting cannot be restored afterwards, because Spark reads it only when the query executes.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, SLICE_BYTES)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that each batch ends at the row where its cumulative text size reaches ``target_bytes``."""
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        while len(batch):
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy() + ROW_OVERHEAD_BYTES,
                dtype=np.int64,
            )
            n_rows = min(
                np.searchsorted(cumulative_bytes, remaining_bytes) + 1, len(batch)
            )
            pending.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_bytes = remaining_bytes - cumulative_bytes[n_rows - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], target_bytes
    if pending:
        yield pa.concat_batches(pending)


def map_text_batches(
    docs: DataFrame,
    make_batch_fn: Callable[[], Callable[[list[str]], Iterable]],
    schema: str,
    passthrough_columns: Sequence[Column] = (),
) -> DataFrame:
    """Map a function over batches of texts, returning ``doc_id``, ``passthrough_columns`` and ``schema`` columns per row.

    ``make_batch_fn`` is called once per task, so the function it returns can hold state such as a cache or compressor.
    """
    limit_arrow_batch_size(docs.sparkSession)
    input_df = docs.select(doc_id(), *passthrough_columns, valid_utf8_text())
    added_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(added_schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_fn = make_batch_fn()
        for batch in rebatch_by_text_size(batches):
            result = batch.drop_columns(["text"])
            for field, values in zip(
                arrow_schema, batch_fn(batch["text"].to_pylist()), strict=True
            ):
                result = result.append_column(field, pa.array(values, field.type))
            yield result

    return input_df.mapInArrow(
        process_batches, StructType([*input_df.drop("text").schema, *added_schema])
    )


def map_texts(
    docs: DataFrame,
    make_text_fn: Callable[[], Callable[[str], tuple]],
    schema: str,
    passthrough_columns: Sequence[Column] = (),
) -> DataFrame:
    """Apply ``map_text_batches`` with a function that takes a single text and returns a tuple of fields."""

    def make_batch_fn() -> Callable[[list[str]], Iterable]:
        text_fn = make_text_fn()
        return lambda texts: zip(*map(text_fn, texts))

    return map_text_batches(docs, make_batch_fn, schema, passthrough_columns)
