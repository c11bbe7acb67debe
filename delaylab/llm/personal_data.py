"""Detection of personally identifiable information (PII) using weak supervision.

Regular expressions extract candidate spans, and format, gazetteer and context labelers vote on each. A single
aggregation counts each combination of votes and context features (the ``traits`` column) across the corpus.
From those counts, expectation-maximisation estimates each labeler's reliability, and the resulting soft labels
train a logistic span classifier per PII type. Extraction, voting and classification are all column
expressions, and the texts are read only once.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylab.llm.corpus import doc_id, text_or_empty
from delaylab.llm.labelers import PII_TYPES, CandidateSpan, PiiType
from delaylab.llm.staging import StagingArea
from delaylab.llm.weak_supervision import estimate_reliabilities, train_classifier
from delaylab.workspace import checkpoint

CONTEXT_CHARACTERS = 48
# Features of the text preceding a span, used alongside the votes: a line start, a field name, a pronoun.
CONTEXT_FEATURE_PATTERNS = (
    r"(\A|\n)\s*\z",
    r"[:=]\s*\z",
    r"\b(i|me|my|you|your|his|her|our|their)\b",
)


@dataclass(frozen=True)
class SpanClassifier:
    """Labeler ``reliabilities`` and logistic ``weights`` (votes first, then context features) for one PII type."""

    reliabilities: list[float]
    weights: list[float]


def fit_span_classifiers(
    docs: DataFrame, pii_types: Sequence[PiiType] = PII_TYPES
) -> dict[str, SpanClassifier]:
    """Fit a classifier per PII type on all candidates in ``docs``. Types without candidates weight votes equally."""
    return _fit_classifiers(_extract_candidates(docs, pii_types), pii_types)


def find_personal_data(
    docs: DataFrame,
    classifiers: Mapping[str, SpanClassifier] | None = None,
    pii_types: Sequence[PiiType] = PII_TYPES,
    min_probability: float = 0.7,
) -> DataFrame:
    """Return ``doc_id`` and the detected PII ``spans`` for each row.

    Each span has ``kind``, ``start``, ``end``, ``probability`` and ``certain``. Spans follow the order of
    ``pii_types`` and are then sorted by start. Offsets are in code points and the end is exclusive.
    Spans flagged ``certain``, such as a card number that passes the Luhn check, are always reported. Others must
    reach ``min_probability`` and not be contained in another reported span. If ``classifiers`` is omitted, they
    are fitted on ``docs``. Null and empty texts have no spans.
    """
    with StagingArea("personal-data") as staging:
        candidates = staging.table(_extract_candidates(docs, pii_types))
        classifiers = classifiers or _fit_classifiers(candidates, pii_types)
        weights = _dispatch_by_pii_type(
            pii_types, lambda pii_type: F.lit(classifiers[pii_type.name].weights)
        )
        terms = F.zip_with(
            F.concat("votes", "traits"), weights, lambda value, weight: value * weight
        )
        log_odds = F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)
        scored = candidates.withColumn("probability", 1 / (1 + F.exp(-log_odds))).drop(
            "votes", "traits"
        )
        return checkpoint(_aggregate_spans(scored, pii_types, min_probability))


def _dispatch_by_pii_type(
    pii_types: Sequence[PiiType], build_expr: Callable[[PiiType], Column]
) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("kind_no") == i, build_expr(pii_type))
            for i, pii_type in enumerate(pii_types)
        )
    )


def _extract_candidates(docs: DataFrame, pii_types: Sequence[PiiType]) -> DataFrame:
    """Return one row per candidate span with its votes, or one null-padded row for a document with no candidates.

    Spark's regex extraction does not return match offsets. Splitting the text on the same pattern gives the gap
    before each match, which provides its context and, through a later cumulative sum, its offset.
    """
    text = F.col("text")
    match_columns = {
        f"matches_{type_index}": F.when(
            text.rlike(pii_type.hint),
            F.regexp_extract_all(text, F.lit(pii_type.pattern), 0),
        )
        for type_index, pii_type in enumerate(pii_types)
    }

    def build_candidates(type_index: int, pii_type: PiiType) -> Column:
        def to_struct(value: Column, gap: Column) -> Column:
            context = F.lower(F.right(gap, F.lit(CONTEXT_CHARACTERS))).alias("before")
            return F.struct(
                F.lit(type_index).alias("kind_no"),
                value.alias("value"),
                F.length(gap).alias("gap"),
                context,
            )

        values = F.col(f"matches_{type_index}")
        gaps = F.slice(F.split(text, pii_type.pattern), 1, F.size(values))
        return F.when(
            F.size(values) > 0, F.zip_with(values, gaps, to_struct)
        ).otherwise(F.array())

    with_matches = docs.select(
        F.monotonically_increasing_id().alias("doc_no"), doc_id(), text_or_empty()
    ).withColumns(match_columns)
    exploded = F.posexplode_outer(
        F.concat(
            *(build_candidates(i, pii_type) for i, pii_type in enumerate(pii_types))
        )
    )
    candidates = with_matches.select(
        "doc_no", "doc_id", exploded.alias("ordinal", "found")
    ).select("*", "found.*")
    span = CandidateSpan(F.col("value"), F.col("before"))
    return candidates.select(
        *("doc_no", "doc_id", "ordinal", "kind_no", "gap"),
        F.length("value").alias("length"),
        _dispatch_by_pii_type(pii_types, lambda pii_type: pii_type.certain(span)).alias(
            "certain"
        ),
        _dispatch_by_pii_type(
            pii_types, lambda pii_type: F.array(*pii_type.votes(span))
        ).alias("votes"),
        F.array(
            F.lit(1),
            *(
                span.before.rlike(pattern).cast("int")
                for pattern in CONTEXT_FEATURE_PATTERNS
            ),
        ).alias("traits"),
    )


def _fit_classifiers(
    candidates: DataFrame, pii_types: Sequence[PiiType]
) -> dict[str, SpanClassifier]:
    """Fit one classifier per PII type from aggregated counts.

    At most 3^labelers x 2^features rows per type are collected to the driver, regardless of corpus size.
    """
    combination_counts = (
        candidates.groupBy("kind_no", "votes", "traits")
        .count()
        .dropna(subset="kind_no")
    )
    combinations = sorted(combination_counts.collect())
    classifiers = {}
    for type_index, pii_type in enumerate(pii_types):
        rows = [row for row in combinations if row.kind_no == type_index]
        n_labelers = len(pii_type.votes(CandidateSpan(F.lit(""), F.lit(""))))
        votes = np.array([row.votes for row in rows], float).reshape(-1, n_labelers)
        context_features = np.array([row.traits for row in rows], float).reshape(
            -1, 1 + len(CONTEXT_FEATURE_PATTERNS)
        )
        counts = np.array([row["count"] for row in rows], float)
        reliabilities = estimate_reliabilities(votes, counts)
        weights = train_classifier(votes, context_features, counts, reliabilities)
        classifiers[pii_type.name] = SpanClassifier(
            reliabilities.tolist(), weights.tolist()
        )
    return classifiers


def _aggregate_spans(
    scored: DataFrame, pii_types: Sequence[PiiType], min_probability: float
) -> DataFrame:
    """Compute span offsets and collect each document's reported spans. All steps reuse one shuffle by document."""
    offset_window = Window.partitionBy("doc_no", "kind_no").orderBy("ordinal")
    with_offsets = scored.repartition("doc_no").withColumn(
        "end", F.sum(F.col("gap") + F.col("length")).over(offset_window)
    )
    with_offsets = with_offsets.withColumn("start", F.col("end") - F.col("length"))

    is_accepted = F.col("certain") | (F.col("probability") >= min_probability)
    nesting_window = Window.partitionBy("doc_no").orderBy(
        "start", F.desc("end"), F.desc("certain"), "kind_no"
    )
    max_prev_end = F.max(F.when(is_accepted, F.col("end"))).over(
        nesting_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = with_offsets.withColumn(
        "reported",
        F.col("certain")
        | is_accepted & (F.col("end") > F.coalesce(max_prev_end, F.lit(0))),
    )

    type_name = _dispatch_by_pii_type(
        pii_types, lambda pii_type: F.lit(pii_type.name)
    ).alias("kind")
    span = F.struct("ordinal", type_name, "start", "end", "probability", "certain")
    sorted_spans = F.sort_array(F.collect_list(F.when(F.col("reported"), span)))
    output_spans = F.transform(sorted_spans, lambda x: x.dropFields("ordinal")).alias(
        "spans"
    )
    return flagged.groupBy("doc_no", "doc_id").agg(output_spans).drop("doc_no")
