"""Small synthetic corpora and helpers for the tests."""

import random
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from delaylab.llm.corpus import SCHEMAS
from tests.support import make_df

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = (
    *(
        "row",
        "hash",
        "size",
        "range",
        "position",
        "key",
        "term",
        "doc_no",
        "node",
        "component",
        "text_hash",
    ),
    *(
        "score",
        "grade",
        "kept",
        "count",
        "ids",
        "spans",
        "kind",
        "held_out",
        "n_tokens",
        "_right_0",
        "a.b",
    ),
)


def random_text(seed: object, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


LONG_TEXT = random_text("long", 60_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, random_text("twice", 30)),
    (4, random_text("twice", 30)),
    (4, random_text("same id", 30)),
    (None, random_text("no id", 30)),
    (None, random_text("twice", 30)),
    (-5, "Ünï ÇÖDE 𝔘😀 x"),
    (2**62, LONG_TEXT),
]


def make_documents(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", rows).repartition(n_partitions)


def make_numbered_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return make_documents(spark, list(enumerate(texts)))


def add_colliding_columns(docs: DataFrame) -> DataFrame:
    """Add a null or constant column for each of ``COLLIDING_COLUMN_NAMES``, plus a non-orderable map column."""
    extra_columns = [
        F.lit(name if i % 2 else None).cast("string").alias(name)
        for i, name in enumerate(COLLIDING_COLUMN_NAMES)
    ]
    return docs.select(
        "*", *extra_columns, F.create_map(F.lit("k"), F.lit(1)).alias("tags")
    )


def write_corpus_tables(directory, **tables: list[tuple]) -> str:
    """Write the corpus tables as Parquet. Omitted tables are empty, omitted trailing columns are null, and text may be invalid UTF-8."""
    for name, ddl in SCHEMAS.items():
        schema, binary_schema = (
            to_arrow_schema(StructType.fromDDL(schema_ddl))
            for schema_ddl in (ddl, ddl.replace("string", "binary"))
        )
        batch = pa.RecordBatch.from_pylist(
            [dict(zip(binary_schema.names, row)) for row in tables.get(name, [])],
            binary_schema,
        )
        unvalidated_columns = [batch[field.name].view(field.type) for field in schema]
        pq.write_table(
            pa.table(unvalidated_columns, schema=schema), directory / f"{name}.parquet"
        )
    return str(directory)


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()
