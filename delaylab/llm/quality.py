"""Document quality grading using ordinal regression on hashed text features.

One score per document and a list of increasing thresholds give the probability of every grade. These are used
to derive the expected grade, for ranking, and the probability of reaching a minimum grade, for filtering.
"""

import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylab.llm.corpus import (
    doc_id,
    limit_arrow_batch_size,
    map_texts,
    pack_rows,
    valid_utf8_text,
    text_or_empty,
)
from delaylab.llm.ordinal import SparseRows, fit_cumulative_link
from delaylab.llm.staging import StagingArea

JUNK, TOXIC, CLEAN = 0, 1, 2

N_WORD_FEATURES = 2**20
# A word's prefix is also hashed as a stem feature, so that learned weights generalise to its inflected forms.
STEM_BYTES = 4
# Shape features are 4-grams of per-byte character classes. An eighth class covers all other symbols.
_LETTERS = string.ascii_lowercase + "".join(map(chr, range(128, 256)))
_CHAR_CLASSES = (
    _LETTERS,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    ".,;:?",
    "\"'()-",
)
_BYTE_TO_CHAR_CLASS = bytes(
    next((i for i, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars), 7)
    for byte in range(256)
)
N_SHAPE_FEATURES = 8**4
N_REPETITION_FEATURES = 16
N_FEATURES = N_WORD_FEATURES + N_SHAPE_FEATURES + N_REPETITION_FEATURES
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)

# The prior standard deviation for the weight of a feature strongly associated with the grade, and the
# chi-squared statistic at which a feature gets half of that scale.
WEIGHT_SCALE = 100.0
RELEVANCE_HALF_SATURATION = 50.0
MIN_FEATURE_DOCUMENTS = 2


@dataclass(frozen=True)
class QualityModel:
    """A fitted model whose ``thresholds`` separate the ``grades`` seen in training. Both are empty without ratings."""

    grades: list[int]
    thresholds: list[float]
    features: np.ndarray
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        @F.arrow_udf("double")
        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            weights = np.zeros(N_FEATURES)
            weights[self.features] = self.weights
            for texts in batches:
                vectors = (text_features(text.as_py()) for text in texts)
                yield pa.array(
                    [weights[indices] @ values for indices, values in vectors],
                    pa.float64(),
                )

        return score_batches(text)

    def tail_probability(self, score: Column, grade: int) -> Column:
        """Return the probability of ``grade`` or higher."""
        n_below = sum(known_grade < grade for known_grade in self.grades)
        if 0 < n_below < len(self.grades):
            return 1 / (1 + F.exp(self.thresholds[n_below - 1] - score))
        return F.lit(float(n_below == 0) if self.grades else None).cast("double")

    def expected_grade(self, score: Column) -> Column:
        grade_pairs = zip(self.grades, self.grades[1:])
        lowest_grade = F.lit(min(self.grades, default=None)).cast("double")
        return sum(
            (
                (upper - lower) * self.tail_probability(score, upper)
                for lower, upper in grade_pairs
            ),
            lowest_grade,
        )


def grades_from_labels(labels: DataFrame) -> DataFrame:
    """Map the ``quality`` and ``toxic`` flags to ``JUNK``, ``TOXIC`` or ``CLEAN``, or to null if inconclusive."""
    quality, toxic = F.col("quality"), F.col("toxic")
    well_formed_grade = F.when(toxic == 1, TOXIC).when(toxic == 0, CLEAN)
    return labels.select(
        "doc_id",
        F.when(quality == 0, JUNK).when(quality == 1, well_formed_grade).alias("grade"),
    )


def text_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse vector (indices, values) of hashed word, stem, shape and bigram repetition features.

    Values are square roots of relative frequencies, so the vector's norm does not grow with text length.
    """
    text_bytes = text.encode()
    words, stems = _hash_words_and_stems(text_bytes)
    word_indices, word_counts = np.unique(
        np.append(words, stems) % N_WORD_FEATURES, return_counts=True
    )

    char_classes = np.frombuffer(
        text_bytes.translate(_BYTE_TO_CHAR_CLASS), np.uint8
    ).astype(np.uint16)
    ngrams = (
        char_classes[:-3] << 9
        | char_classes[1:-2] << 6
        | char_classes[2:-1] << 3
        | char_classes[3:]
    )
    ngram_counts = np.bincount(ngrams)
    ngram_indices = np.flatnonzero(ngram_counts)

    bigrams = np.sort(words[:-1] << 31 ^ words[1:])
    repetition_bin = (
        N_REPETITION_FEATURES
        * np.count_nonzero(bigrams[1:] == bigrams[:-1])
        // max(len(bigrams), 1)
    )
    indices = np.concatenate(
        [
            word_indices,
            N_WORD_FEATURES + ngram_indices,
            [N_WORD_FEATURES + N_SHAPE_FEATURES + repetition_bin],
        ]
    )
    frequencies = np.concatenate(
        [word_counts / len(words), ngram_counts[ngram_indices] / len(ngrams), [1]]
    )
    return indices.astype(np.int32), np.sqrt(frequencies, dtype=np.float32)


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 10_000,
    max_entries: int = 4_000_000,
) -> QualityModel:
    """Fit a model on the documents that have an integer ``grade`` in ``ratings``, where higher is better.

    Training uses a deterministic sample based on a hash of the id: at most ``max_examples`` whole documents,
    with at most ``max_entries`` non-zero features in total. This bounds the data collected to the driver, at
    8 bytes per entry.

    Null ids and null grades are ignored, a document with several ratings gets the lowest, and duplicate rows
    count as one example. With fewer than two distinct grades, the model gives all documents the same score.
    """
    sample_key = F.xxhash64("doc_id")
    with StagingArea("quality-fit") as staging:
        grades = (
            ratings.select(doc_id(), "grade")
            .dropna()
            .groupBy("doc_id")
            .agg(F.min("grade").alias("grade"))
        )
        matched_grades = (
            docs.select(doc_id()).join(staging.lookup(grades), "doc_id").distinct()
        )
        sample = staging.lookup(matched_grades.orderBy(sample_key).limit(max_examples))
        rated_docs = (
            docs.select(doc_id(), text_or_empty()).join(sample, "doc_id").distinct()
        )
        passthrough_cols = [F.col("grade"), F.xxhash64("doc_id", "text").alias("draw")]
        featurized = map_texts(
            rated_docs,
            lambda: text_features,
            "slots array<int>, values array<float>",
            passthrough_cols,
        )
        examples = staging.table(featurized)

        sizes = (
            examples.select("draw", F.size("slots"))
            .orderBy("draw")
            .limit(max_examples)
            .collect()
        )
        n_selected = np.searchsorted(
            np.cumsum([size for _, size in sizes]), max_entries, side="right"
        )
        is_selected = (
            F.col("draw") <= sizes[n_selected - 1].draw if n_selected else F.lit(False)
        )
        return _fit_model(
            *_collect_examples(examples.filter(is_selected).orderBy("draw"))
        )


def grade_documents(
    docs: DataFrame,
    model: QualityModel,
    min_grade: int = CLEAN,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``expected_grade``, ``tail_probability`` and ``kept`` per row, without a shuffle.

    A document is kept if its probability of reaching ``min_grade`` is at least ``min_probability``. Null, empty
    and blank texts are graded but never kept. A model fitted without ratings gives null grades and keeps all
    other texts.
    """
    rows = docs.select(doc_id(), valid_utf8_text())
    return _with_grades(rows, model, min_grade, min_probability).drop("text")


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    min_grade: int = CLEAN,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows that ``grade_documents`` marks as ``kept``."""
    return (
        _with_grades(
            pack_rows(docs, valid_utf8_text()), model, min_grade, min_probability
        )
        .filter("kept")
        .select("row.*")
    )


def _hash_words_and_stems(text_bytes: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of a text's words and of their stems, using a different seed for stems."""
    words = text_bytes.lower().translate(_PUNCTUATION_TO_SPACE).split()
    stem_hashes = (
        zlib.crc32(word[:STEM_BYTES], 1) for word in words if len(word) >= STEM_BYTES
    )
    return np.fromiter(map(zlib.crc32, words), np.int64), np.fromiter(
        stem_hashes, np.int64
    )


def _with_grades(
    df: DataFrame, model: QualityModel, min_grade: int, min_probability: float
) -> DataFrame:
    limit_arrow_batch_size(df.sparkSession)
    score = F.col("score")
    graded = df.withColumn("score", model.score(F.col("text"))).withColumns(
        {
            "expected_grade": model.expected_grade(score),
            "tail_probability": model.tail_probability(score, min_grade),
        }
    )
    meets_threshold = F.coalesce(
        F.col("tail_probability") >= min_probability, F.lit(True)
    )
    return graded.withColumn("kept", F.col("text").rlike(r"\S") & meets_threshold)


def _collect_examples(examples: DataFrame) -> tuple[SparseRows, np.ndarray]:
    """Collect the examples' features and grades to the driver, then release the Arrow buffers."""
    table = examples.toArrow()
    indices, values = (
        np.array(pc.list_flatten(table[name])) for name in ("slots", "values")
    )
    lengths = np.array(pc.list_value_length(table["slots"]))
    ratings = np.array(table["grade"])
    del table
    pa.default_memory_pool().release_unused()
    return SparseRows(indices, values, lengths, N_FEATURES), ratings


def _fit_model(features: SparseRows, ratings: np.ndarray) -> QualityModel:
    grades, levels = np.unique(ratings, return_inverse=True)
    if len(grades) < 2:
        return QualityModel(grades.tolist(), [], np.empty(0, np.int64), np.empty(0))
    # Features below the minimum document frequency map to column 0, whose weight is fixed at zero.
    is_frequent = (
        features.column_sums(np.ones(len(levels)), power=0) >= MIN_FEATURE_DOCUMENTS
    )
    feature_to_column = np.cumsum(is_frequent, dtype=np.int32) * is_frequent
    features = replace(
        features,
        columns=feature_to_column[features.columns],
        n_columns=is_frequent.sum() + 1,
    )
    weight_scales = WEIGHT_SCALE * _compute_feature_relevance(features, levels)
    weight_scales[0] = 0
    weights, thresholds = fit_cumulative_link(features, levels, weight_scales)
    return QualityModel(
        grades.tolist(), thresholds.tolist(), np.flatnonzero(is_frequent), weights[1:]
    )


def _compute_feature_relevance(features: SparseRows, levels: np.ndarray) -> np.ndarray:
    """Score each feature from 0 to 1 by how significantly its mean differs between grades.

    Scaling the priors by this score lets a few informative words outweigh many uninformative ones.
    """
    unit_weights = np.ones(len(levels))
    ss_mean = features.column_sums(unit_weights) ** 2 / len(levels)
    ss_between = (
        sum(
            features.column_sums(levels == level) ** 2 / n
            for level, n in enumerate(np.bincount(levels))
        )
        - ss_mean
    )
    ss_total = features.column_sums(unit_weights, power=2) - ss_mean
    chi_squared = len(levels) * ss_between / np.maximum(ss_total, 1e-6)
    return chi_squared**2 / (chi_squared**2 + RELEVANCE_HALF_SATURATION**2)
