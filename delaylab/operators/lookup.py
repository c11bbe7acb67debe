"""Broadcast and skew-aware joins for enriching rows with lookup tables and aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylab.operators.reshape import quoted
from delaylab.workspace import checkpoint

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
BYTES_PER_FIELD = 16
# Each element of a nested value prints as at least one character, and takes a slot and padding in memory.
BYTES_PER_PRINTED_CHARACTER = 8
# Types for which equal values are guaranteed to have equal hashes.
HASHED_TYPES = ("string", "int", "bigint")

# Target number of rows per salt bucket when a hot key is split for a shuffle join.
ROWS_PER_PART = 100_000
# Approximate number of rows sampled per salt bucket to estimate a key's row count.
SAMPLES_PER_SALT_BUCKET = 100
# Caps the broadcast list of hot keys. Any key beyond the cap holds under 1/100,000 of the rows.
MAX_HOT_KEYS = 100_000


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return an upper bound on the in-memory size of each row, in bytes."""
    size_exprs = [f"{BYTES_PER_FIELD * len(df.columns)}L"]
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length({quoted(name)}), 0)")
        elif dtype.startswith(("array", "map", "struct")):
            size_exprs.append(
                f"{BYTES_PER_PRINTED_CHARACTER}L * coalesce(octet_length(string({quoted(name)})), 0)"
            )
    return F.expr(" + ".join(size_exprs))


def fits_broadcast(df: DataFrame, n_bytes: int | None = None) -> bool:
    """Check whether a materialized table can be broadcast. Costs one cheap scan unless ``n_bytes`` is given."""
    if n_bytes is None:
        n_bytes = df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0
    return n_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join for a small materialized table, otherwise a sort-merge join. Assumes no hot keys."""
    return F.broadcast(df) if fits_broadcast(df) else df.hint("merge")


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping only the left side's key columns."""
    key_aliases = {key: f"_right_{i}" for i, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())


def broadcast_join_on_hash(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Broadcast join on a hash of the keys, then compare the keys themselves to rule out collisions.

    Probing a broadcast table is much faster with a single numeric key than with a string or composite key.
    """
    key_aliases = {key: f"_right_{i}" for i, key in enumerate(keys)}
    left_keys = [quoted(key) for key in keys]
    right_keys = list(key_aliases.values())
    condition = F.xxhash64(*left_keys) == F.xxhash64(*right_keys)
    for left, right in zip(map(F.col, left_keys), map(F.col, right_keys)):
        # Spark would make a plain equality part of the equi-join key.
        condition &= F.coalesce(
            left == right, left.isNull() & right.isNull() & F.lit(match_nulls)
        )
    return df.join(
        F.broadcast(lookup_df.withColumnsRenamed(key_aliases)), condition, how
    ).drop(*right_keys)


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    keys_from: DataFrame | None = None,
    match_nulls: bool = False,
    n_bytes: int | None = None,
    by_hash: bool = False,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a materialized ``lookup_df`` with an inner, left, semi or anti join.

    A small lookup is broadcast. A large one uses a shuffle join with salted hot keys. Adaptive query execution
    alone is not enough: it does not split a skewed key if the next step groups by it, or if its rows compress well.

    Pass ``keys_from`` to detect hot keys on a DataFrame that has the same keys as ``df`` and is cheaper to scan.
    With ``by_hash``, a small lookup is joined with ``broadcast_join_on_hash`` if the key types allow it.
    """
    if how.removeprefix("left_") not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a {how} join cannot be salted")
    join_fn = join_on if match_nulls else lambda left, *args: left.join(*args)
    if fits_broadcast(lookup_df, n_bytes):
        if by_hash and _keys_are_hash_compatible(df, lookup_df, keys):
            return broadcast_join_on_hash(df, lookup_df, keys, how, match_nulls)
        return join_fn(df, F.broadcast(lookup_df), list(keys), how)

    key_hash = F.xxhash64(
        *(F.col(quoted(key)).try_cast(df.schema[key].dataType) for key in keys)
    )
    hot_keys_df = F.broadcast(
        _find_hot_keys(df if keys_from is None else keys_from, key_hash)
    )
    n_salt_buckets = F.coalesce("_n_parts", F.lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            side_df.join(hot_keys_df, key_hash == F.col("_key_hash"), "left")
            .withColumn("_salt", salt)
            .drop(*hot_keys_df.columns)
        )

    # A retried task keeps its partition ID, so each row gets the same salt on every attempt.
    salted_df = add_salt(df, F.pmod(F.spark_partition_id(), n_salt_buckets))
    replicated_df = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), n_salt_buckets - 1))
    )
    return join_fn(salted_df, replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    by_hash: bool = False,
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` with null-safe keys, avoiding a shuffle of ``df`` if the lookup is small.

    The lookup is checkpointed and sized first. Adaptive query execution alone would shuffle the
    large side before the size of the lookup was known.
    """
    return skew_aware_join(
        df, checkpoint(lookup_df), keys, how, match_nulls=True, by_hash=by_hash
    )


def _keys_are_hash_compatible(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> bool:
    common_dtypes = set(left.dtypes) & set(right.dtypes)
    return set(keys) <= {name for name, dtype in common_dtypes if dtype in HASHED_TYPES}


def _find_hot_keys(df: DataFrame, key_hash: Column) -> DataFrame:
    """Find the keys that need several salt buckets. Sampling error affects only partitioning, never the join result."""
    sample_df = df.sample(min(SAMPLES_PER_SALT_BUCKET / ROWS_PER_PART, 1.0), seed=0)
    n_salt_buckets = (
        F.ceil(F.count("*") / SAMPLES_PER_SALT_BUCKET).cast("int").alias("_n_parts")
    )
    bucket_counts_df = sample_df.groupBy(key_hash.alias("_key_hash")).agg(
        n_salt_buckets
    )
    return checkpoint(
        bucket_counts_df.filter(F.col("_n_parts") > 1)
        .orderBy(F.desc("_n_parts"))
        .limit(MAX_HOT_KEYS)
    )
