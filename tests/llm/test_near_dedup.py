import random
from itertools import combinations

import numpy as np
import pytest

from delaylab.llm import near_dedup
from delaylab.llm.components import connected_components
from delaylab.llm.hyperminhash import N_BUCKETS, estimate_jaccard, compute_sketch
from delaylab.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from delaylab.llm.staging import StagingArea
from delaylab.operators import lookup
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    add_colliding_columns,
    make_documents,
    make_numbered_documents,
    random_text,
)
from tests.support import assert_rows_equal, make_df


def reference_near_duplicates(texts):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
            if words
        }
        for words in tokenized
    ]
    labels = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= 75 * len(left | right):
            merged_labels = {labels[i], labels[j]}
            labels = [
                min(merged_labels) if label in merged_labels else label
                for label in labels
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.random()}"
    return " ".join(words)


def make_near_threshold_texts():
    """Generate clusters around the similarity threshold, a chain of overlapping texts, and texts that share only a footer."""
    rng = random.Random(5)
    texts = [
        apply_random_edits(random_text(group, 120), rng.randrange(6), rng)
        for group in range(6)
        for _ in range(3 + 4 * group**2)
    ]
    chain_words = random_text("chain", 400).split()
    texts += [" ".join(chain_words[start : start + 80]) for start in range(0, 300, 10)]
    texts += [
        f"{random_text(f'own {i}', 1 + i % 9)} {random_text('footer', 20)}"
        for i in range(60)
    ]
    rng.shuffle(texts)
    return texts


def test_clusters_match_all_pairs_reference(spark):
    boundary_texts = [
        "a b c d e f g",
        "A b c\td e f g h",
        "p q r s t u",
        "p q r s t u v",
    ]
    short_texts = [
        "short one",
        "Short  ONE",
        "short one too",
        "É",
        "é",
        "x " * 6,
        "x " * 50,
    ]
    texts = [*make_near_threshold_texts(), *boundary_texts, *short_texts]
    assert_rows_equal(
        find_near_duplicates(make_numbered_documents(spark, texts)),
        reference_near_duplicates(texts),
    )


def test_small_tiles_and_shuffle_joins_preserve_clusters(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "MIN_BLOCK_WEIGHT", 700)
    monkeypatch.setattr(near_dedup, "MAX_BLOCK_WEIGHT", 2500)
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", -1)
    texts = make_near_threshold_texts()
    assert_rows_equal(
        find_near_duplicates(make_numbered_documents(spark, texts)),
        reference_near_duplicates(texts),
    )


def test_large_cluster_uses_bounded_tiles_and_linear_work(spark, monkeypatch):
    n_compared = spark.sparkContext.accumulator(0)
    original_tile_links = near_dedup._tile_links

    def tile_links_spy(tile, similarity):
        if len(tile) > 200:
            raise ValueError(f"a tile of {len(tile)} texts")
        n_compared.add(len(tile))
        return original_tile_links(tile, similarity)

    monkeypatch.setattr(near_dedup, "_tile_links", tile_links_spy)
    clusters_df = find_near_duplicates(
        make_numbered_documents(
            spark, [f"{random_text('page', 60)} visitor{i}" for i in range(3000)]
        )
    )
    assert_rows_equal(clusters_df.groupBy("component_id").count(), [(0, 3000)])
    assert 3000 <= n_compared.value <= 3 * 3000


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (7, f"{LONG_TEXT} and more"),
        (4, f"{random_text('twice', 30)} more"),
    ]
    docs = add_colliding_columns(make_documents(spark, rows))
    singletons = [(1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True)]
    singletons += [(4, 26, 4, True), (None, 26, None, True), (-5, 1, -5, True)]
    duplicates = [
        (4, 26, 4, True),
        (4, 26, 4, True),
        (None, 26, 4, False),
        (4, 27, 4, True),
    ]
    assert_rows_equal(
        find_near_duplicates(docs),
        [*singletons, *duplicates, (7, 59_998, 7, True), (2**62, 59_996, 7, False)],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        [(1,), (2,), (3,), (4,), (4,), (None,), (-5,), (7,)],
    )


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_jaccard_estimates_are_unbiased_across_set_sizes(size):
    hash_sets = (
        np.random.default_rng(size).integers(2**63, size=(200, size)).astype(np.uint64)
    )
    estimates = [
        estimate_jaccard(
            compute_sketch(hashes), compute_sketch(hashes[: size * 3 // 4])[None]
        )[0]
        for hashes in hash_sets
    ]
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.007)
    assert np.std(estimates) < 1.15 * np.sqrt(0.75 * 0.25 / N_BUCKETS)


def test_jaccard_estimate_corrects_for_random_collisions():
    hash_sets = (
        np.random.default_rng(0).integers(2**63, size=(400, 3000)).astype(np.uint64)
    )
    left_sketches, right_sketches = np.split(
        np.array([compute_sketch(hashes) for hashes in hash_sets]), 2
    )
    collision_rate = np.mean([right_sketches == sketch for sketch in left_sketches])
    assert (
        abs(
            np.mean(
                [estimate_jaccard(sketch, right_sketches) for sketch in left_sketches]
            )
        )
        < collision_rate / 5
    )


def test_connected_components_handles_long_chains(spark):
    nodes = random.Random(3).sample(range(1000), 120)
    chains = [nodes[:100], nodes[100:]]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    with StagingArea("test") as staging_area:
        components_df = connected_components(
            make_df(spark, "high long, low long", edges), staging_area
        )
        assert_rows_equal(
            components_df,
            [
                (node, min(chain))
                for chain in chains
                for node in chain
                if node != min(chain)
            ],
        )


def test_rejects_threshold_too_low_for_lsh_bands():
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0.3)
