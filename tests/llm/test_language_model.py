import math
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from delaylab.llm import language_model
from delaylab.llm.corpus import read_table
from delaylab.llm.language_model import SamplerConfig, score_documents
from delaylab.llm.queries import language_model_scores
from delaylab.llm.seating import MAX_EXACT_CUSTOMERS, PitmanYor
from tests.llm.support import (
    EDGE_CASE_ROWS,
    add_colliding_columns,
    make_documents,
    make_numbered_documents,
)
from tests.support import assert_rows_equal, collect_rows

FAST_SAMPLER = SamplerConfig(burn_in=1, n_samples=1)
COUNT_MODEL_COLUMNS = [
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
]


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def reference_unigram_scores(rows, is_held_out):
    counts = Counter(
        token
        for doc_id, text in rows
        if not is_held_out(doc_id)
        for token in tokenize(text)
    )
    for doc_id, text in rows:
        tokens, total = tokenize(text), counts.total()
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        yield doc_id, is_held_out(doc_id), len(tokens), sum(
            token in counts for token in tokens
        ), total, score


def table_count_distribution(n_customers, rate, discount):
    """Compute the exact table count distribution of the Chinese restaurant process, adding one customer at a time."""
    weights = np.array([0.0, 1.0])
    for n_seated in range(1, n_customers):
        weights = np.append(
            weights * (n_seated - discount * np.arange(n_seated + 1)), 0
        ) + np.append(0, weights * rate)
        weights /= weights.sum()
    return weights


def reference_gibbs_sampler(train_texts, test_texts, config, n_sweeps=40):
    """Score ``test_texts`` with a standard Gibbs sampler that tracks every table and resamples one customer at a time."""
    rng = random.Random(0)
    bigrams = lambda text: list(zip([None, *tokenize(text)], tokenize(text)))
    train_bigrams = [bigram for text in train_texts for bigram in bigrams(text)]
    uniform_prob = 1 / (len({word for _, word in train_bigrams}) + 1)
    tables = {}
    n_customers = Counter()
    n_tables = Counter()

    def get_seating_weights(context, word):
        prior = config.root if context == "root" else config.contexts
        parent_prob = (
            uniform_prob
            if context == "root"
            else sum(get_seating_weights("root", word))
        )
        existing_table_weights = [
            size - prior.discount for size in tables.setdefault((context, word), [])
        ]
        new_table_weight = (
            prior.strength + prior.discount * n_tables[context]
        ) * parent_prob
        return [
            weight / (prior.strength + n_customers[context])
            for weight in (*existing_table_weights, new_table_weight)
        ]

    def update_seating(context, word, delta):
        weights = (
            get_seating_weights(context, word) if delta > 0 else tables[context, word]
        )
        sizes = tables[context, word] + [0]
        table_index = rng.choices(range(len(weights)), weights)[0]
        sizes[table_index] += delta
        tables[context, word] = [size for size in sizes if size]
        n_customers[context] += delta
        if sizes[table_index] == max(delta, 0):
            n_tables[context] += delta
            if context != "root":
                update_seating("root", word, delta)

    for bigram in train_bigrams:
        update_seating(*bigram, 1)
    prob_sums = Counter()
    for sweep in range(2 * n_sweeps):
        for bigram, delta in product(train_bigrams, (-1, 1)):
            update_seating(*bigram, delta)
        if sweep >= n_sweeps:
            prob_sums.update(
                {
                    bigram: sum(get_seating_weights(*bigram))
                    for text in test_texts
                    for bigram in bigrams(text)
                }
            )
    return [
        sum(math.log10(prob_sums[bigram] / n_sweeps) for bigram in bigrams(text))
        for text in test_texts
    ]


def generate_markov_text(seed, n_words=30):
    """Generate synthetic text in which each word strongly predicts the next."""
    rng, word_ids = random.Random(seed), [0]
    for _ in range(n_words):
        word_ids.append(
            (word_ids[-1] * 7 + 1) % 60
            if rng.random() < 0.6
            else int(rng.paretovariate(0.6)) % 200
        )
    return " ".join(f"w{word_id}" for word_id in word_ids[1:])


@pytest.mark.parametrize("rate", [0.01, 1.0, 30.0, 3000.0])
@pytest.mark.parametrize("n_customers", [2, 9, MAX_EXACT_CUSTOMERS + 1, 1500])
def test_sampled_table_counts_match_exact_distribution(n_customers, rate):
    exact_pmf = table_count_distribution(n_customers, rate, 0.8)
    table_counts = np.arange(n_customers + 1)
    mean = exact_pmf @ table_counts
    std = math.sqrt(exact_pmf @ (table_counts - mean) ** 2)
    samples = PitmanYor(0.8, 1.0).draw_tables(
        np.full(20_000, n_customers), rate, np.random.default_rng(0)
    )
    if n_customers <= MAX_EXACT_CUSTOMERS:
        assert np.bincount(samples, minlength=len(exact_pmf)) / len(
            samples
        ) == pytest.approx(exact_pmf, abs=0.012)
    assert abs(samples.mean() - mean) < 0.2 * std + 0.01
    assert samples.std() == pytest.approx(std, rel=0.25, abs=0.02)


def test_scores_match_reference_sampler_regardless_of_partitioning(spark, monkeypatch):
    texts = [generate_markov_text(seed) for seed in range(80)]
    texts.append(" ".join(random.Random(0).sample(texts[-1].split(), 30)))
    config = SamplerConfig(tokens_per_shard=600)
    is_held_out = F.col("doc_id") >= 60
    scores_df = score_documents(
        make_numbered_documents(spark, texts), is_held_out, config
    )
    held_out_rows = scores_df.filter("held_out").sort("doc_id").collect()
    expected = reference_gibbs_sampler(texts[:60], texts[60:], config)
    assert [row.score for row in held_out_rows] == pytest.approx(expected, rel=0.03)
    assert sum(row.score for row in held_out_rows) > 0.8 * sum(
        row.base_score for row in held_out_rows
    )
    assert held_out_rows[-1].perplexity > 2 * held_out_rows[-2].perplexity

    monkeypatch.setattr(language_model, "BLOCK_BYTES", 1000)
    assert_rows_equal(
        score_documents(
            make_numbered_documents(spark, texts).repartition(2), is_held_out, config
        ),
        scores_df,
    )


def test_job_counts_every_training_token(spark, small_dir):
    rows = collect_rows(
        read_table(spark, small_dir, "documents").select("doc_id", "text")
    )
    scores_df = language_model_scores(spark, small_dir)
    assert_rows_equal(
        scores_df.select(COUNT_MODEL_COLUMNS),
        list(
            reference_unigram_scores(
                rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
            )
        ),
    )
    assert (
        scores_df.filter("held_out")
        .agg(F.sum("score") > F.sum("base_score"))
        .first()[0]
    )


def test_handles_edge_case_rows(spark):
    scores_df = score_documents(
        add_colliding_columns(make_documents(spark, EDGE_CASE_ROWS)),
        F.col("doc_id") < 2,
        FAST_SAMPLER,
    )
    assert_rows_equal(
        scores_df.select(COUNT_MODEL_COLUMNS),
        list(
            reference_unigram_scores(
                EDGE_CASE_ROWS, lambda doc_id: doc_id is not None and doc_id < 2
            )
        ),
    )
    assert scores_df.filter(
        "score < 0 AND perplexity BETWEEN 1 AND 1e9"
    ).count() == len(EDGE_CASE_ROWS)


def test_handles_empty_training_set(spark):
    scores_df = score_documents(
        make_numbered_documents(spark, ["a b"]), F.lit(True), FAST_SAMPLER
    )
    assert_rows_equal(scores_df, [(0, True, 3, 0, 0, 0.0, 0.0, 1.0)])
