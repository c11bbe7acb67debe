"""Deterministic train/test splits and cross-validation folds.

Rows are assigned by a hash of their own values. Unlike seeded random sampling, this is stable across
repartitioning and task retries, so every row ends up in exactly one split.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 42
TRAIN_SHARE = 0.8
N_FOLDS = 3
N_SPLIT_BUCKETS = 1_000_000
N_KEY_BUCKETS = 100


def is_test_row(
    id_col: str, train_fraction: float = TRAIN_SHARE, seed: int = SEED
) -> Column:
    """Return a predicate matching test rows. Each value of ``id_col`` is assigned independently."""
    return _hash_bucket(id_col, "side", seed, N_SPLIT_BUCKETS) >= round(
        train_fraction * N_SPLIT_BUCKETS
    )


def train_test_split(
    df: DataFrame, id_col: str, train_fraction: float = TRAIN_SHARE, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into disjoint training and test sets that together cover every row."""
    is_test = is_test_row(id_col, train_fraction, seed)
    return df.filter(~is_test), df.filter(is_test)


def k_folds(
    df: DataFrame, id_col: str, n_folds: int = N_FOLDS, seed: int = SEED
) -> list[tuple[DataFrame, DataFrame]]:
    """Return a (training, validation) pair for each fold. Folds are independent of the train/test split."""
    fold = _hash_bucket(id_col, "fold", seed, n_folds)
    return [(df.filter(fold != i), df.filter(fold == i)) for i in range(n_folds)]


def key_bucket(key_columns: Sequence[str], seed: int = SEED) -> Column:
    """Hash a key to a bucket from 0 to 99 that any system with MD5 can reproduce. Equal keys share a bucket.

    The seed and the key values are joined with colons, treating null as an empty string. The bucket is
    the first eight hexadecimal digits of that string's digest, modulo 100.
    """
    hash_input = F.concat_ws(
        ":",
        F.lit(str(seed)),
        *(F.coalesce(F.col(name).cast("string"), F.lit("")) for name in key_columns),
    )
    return (
        F.conv(F.substring(F.md5(hash_input), 1, 8), 16, 10).cast("bigint")
        % N_KEY_BUCKETS
    ).cast("int")


def is_test_bucket(bucket: Column, train_fraction: float = TRAIN_SHARE) -> Column:
    """Return whether a ``key_bucket`` belongs to the test set."""
    return bucket >= round(train_fraction * N_KEY_BUCKETS)


def _hash_bucket(id_col: str, salt: str, seed: int, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(f"{salt}:{seed}"), id_col), F.lit(n_buckets))
