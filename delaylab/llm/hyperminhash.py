"""HyperMinHash sketches of shingle sets (Yu and Weber, "HyperMinHash: MinHash in LogLog space").

A sketch has one 16-bit register per bucket. Each register encodes the bucket's minimum hash like a
floating-point number: the leading zero count, and a mantissa of the ten bits after the first set bit.
"""

import math

import numpy as np
import xxhash

from delaylab.llm.hashing import GOLDEN, mix_bits

N_BUCKETS = 256
MANTISSA_BITS = 10
# Four registers pack into one 64-bit integer, which is used directly as the LSH band key.
REGISTERS_PER_BAND = 4
N_BANDS = N_BUCKETS // REGISTERS_PER_BAND

_HASH_BITS = 48
_EMPTY_REGISTER = np.uint64(2**64 - 1)
# This many hash draws are usually enough to fill every bucket.
_INITIAL_HASH_DRAWS = 2048


def hash_shingles(text: str, n_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all ``n_words``-word shingles. A shorter text is one shingle.

    Tokenization uses ``bytes`` methods, so it splits on ASCII whitespace and lowercases only A to Z.
    """
    words = text.encode().lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    if not words:
        return word_hashes
    shingle_size = min(n_words, len(words))
    shingles = np.zeros(len(words) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        shingles = (shingles ^ shingles >> 29) * GOLDEN + word_hashes[
            offset : offset + len(shingles)
        ]
    shingles.sort()
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def compute_sketch(shingles: np.ndarray) -> np.ndarray:
    """Compute the sketch registers for a non-empty shingle set.

    A short text would leave buckets empty and make the LSH bands useless. The set is therefore rehashed with
    new seeds until every bucket is filled, with earlier rounds taking precedence (Dahlgaard, Knudsen and Thorup,
    "Fast Similarity Sketching"). Two sets of any size then match in a bucket with probability equal to their
    Jaccard similarity.
    """
    min_hashes = np.full(N_BUCKETS, _EMPTY_REGISTER)
    start_round = 0
    end_round = math.ceil(_INITIAL_HASH_DRAWS / len(shingles))
    while min_hashes.max() == _EMPTY_REGISTER:
        rounds = np.arange(start_round, end_round, dtype=np.uint64)[:, None]
        hashes = mix_bits(shingles + rounds * GOLDEN)
        ranks = rounds << _HASH_BITS | hashes >> (64 - _HASH_BITS)
        np.minimum.at(
            min_hashes, (hashes % N_BUCKETS).astype(np.intp).ravel(), ranks.ravel()
        )
        start_round, end_round = end_round, 2 * end_round
    fraction, n_bits = np.frexp((min_hashes % 2**_HASH_BITS).astype(np.float64))
    mantissa = (fraction * 2 ** (MANTISSA_BITS + 1)).astype(np.int64) % 2**MANTISSA_BITS
    return ((_HASH_BITS - n_bits) << MANTISSA_BITS | mantissa).astype(np.uint16)


def leading_zero_distribution(registers: np.ndarray) -> np.ndarray:
    """Return the fraction of a sketch's registers with each leading zero count."""
    return np.bincount(registers >> MANTISSA_BITS, minlength=_HASH_BITS + 1) / N_BUCKETS


def estimate_jaccard(registers: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
    """Estimate a sketch's Jaccard similarity to each row of ``other_sketches``, corrected for random collisions.

    Different minimum hashes collide when both their leading zero counts and their mantissas match. The
    probability of matching zero counts depends on the two set sizes and is estimated from the sketches.
    """
    match_rate = (other_sketches == registers).mean(axis=1)
    collision_rate = (
        leading_zero_distribution(registers)[other_sketches >> MANTISSA_BITS].mean(
            axis=1
        )
        / 2**MANTISSA_BITS
    )
    return (match_rate - collision_rate) / (1 - collision_rate)


def binomial_lower_bound(n_trials: int, success_prob: float, miss_rate: float) -> int:
    """Return the largest ``n`` such that P(X < n) <= ``miss_rate``, for X ~ Binomial(n_trials, success_prob)."""
    cumulative_prob = 0.0
    for n in range(n_trials):
        cumulative_prob += (
            math.comb(n_trials, n)
            * success_prob**n
            * (1 - success_prob) ** (n_trials - n)
        )
        if cumulative_prob > miss_rate:
            return n
    return n_trials
