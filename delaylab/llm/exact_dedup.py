"""Exact deduplication of documents with byte-identical text.

Rows are grouped by a 128-bit hash, so for most rows only the hash is shuffled. Full texts are shuffled and
compared only when their hash is duplicated, so a hash collision cannot remove a document.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylab.llm.corpus import doc_id, select_first_per_group, pack_rows, text_or_empty
from delaylab.llm.staging import StagingArea
from delaylab.operators.lookup import fits_broadcast, skew_aware_join
from delaylab.workspace import checkpoint

KEEP_STRATEGIES = {"smallest": F.min, "largest": F.max}


def content_hash(text: Column) -> Column:
    """Return the 16-byte MD5 digest. Collision resistance is not needed, since texts sharing a hash are compared."""
    return F.unhex(F.md5(text))


def find_exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    carry: Sequence[Column] = (),
    hash_of: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` expressions for each row.

    ``keep_id`` is the smallest or largest ID among rows with the same text, depending on ``keep``.
    Null and empty texts are treated as equal. A null ID is kept only if its group has no non-null ID. Rows
    with the same ID and text count separately in ``group_size`` and get the same ``kept`` value.
    """
    if keep not in KEEP_STRATEGIES:
        raise ValueError(f"keep must be one of {sorted(KEEP_STRATEGIES)}")
    rows = docs.select(
        hash_of(text_or_empty()).alias("hash"),
        text_or_empty(),
        F.struct(doc_id(), *carry).alias("row"),
    )
    doc_id_col = F.col("row.doc_id")
    with StagingArea("exact-copies") as staging:
        hashes = staging.table(rows.drop("text"))
        duplicate_hashes = staging.table(_find_duplicate_hashes(hashes))
        candidates = staging.table(
            skew_aware_join(rows, duplicate_hashes, ["hash"], "semi", keys_from=hashes)
        )
        groups = candidates.groupBy("hash", "text").agg(
            KEEP_STRATEGIES[keep](doc_id_col).alias("keep_id"),
            F.count("*").alias("group_size"),
        )
        compared_rows = staging.join(candidates, groups, ["hash", "text"]).select(
            "row", "keep_id", "group_size"
        )
        unique_rows = skew_aware_join(
            hashes, duplicate_hashes, ["hash"], "anti"
        ).select("row", doc_id_col, F.lit(1))
        passthrough_columns = [
            F.col("row")[name].alias(name)
            for name in rows.schema["row"].dataType.names[1:]
        ]
        is_kept = doc_id_col.eqNullSafe(F.col("keep_id")).alias("kept")
        return checkpoint(
            compared_rows.union(unique_rows).select(
                doc_id_col, "keep_id", "group_size", is_kept, *passthrough_columns
            )
        )


def drop_exact_duplicates(
    docs: DataFrame, hash_of: Callable[[Column], Column] = content_hash
) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the smallest ID, even if entire rows are duplicated.

    If there are too many duplicate hashes to broadcast, filtering for their rows would need an extra shuffle.
    In that case all rows are grouped directly, which gives the same result.
    """
    rows = pack_rows(docs, hash_of(text_or_empty()).alias("hash"))
    duplicate_hashes = checkpoint(_find_duplicate_hashes(rows))
    dedup_keys = ["hash", F.coalesce(F.col("row.text"), F.lit(""))]
    if not fits_broadcast(duplicate_hashes):
        return select_first_per_group(rows, dedup_keys)
    deduplicated = select_first_per_group(
        rows.join(F.broadcast(duplicate_hashes), "hash", "semi"), dedup_keys
    )
    return (
        rows.join(F.broadcast(duplicate_hashes), "hash", "anti")
        .select("row.*")
        .union(deduplicated)
    )


def _find_duplicate_hashes(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
