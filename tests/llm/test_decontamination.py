import re

import pytest

from delaylab.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    find_matches,
    build_inverted_index,
)
from delaylab.operators import lookup
from delaylab.workspace import checkpoint
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    add_colliding_columns,
    make_documents,
    make_numbered_documents,
    random_text,
)
from tests.support import assert_rows_equal, make_df


def make_benchmark(spark, items):
    return make_df(spark, "item_id bigint, text string", items)


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_ngram_matches(rows, items, size=10):
    """Find matches by brute force, checking every benchmark n-gram at every document position."""
    for doc_id, text in rows:
        words = split_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for item_id, item_text in items:
            terms = split_words(item_text)
            n = min(size, len(terms))
            ngrams = {
                tuple(terms[i : i + n]) for i in range(len(terms) - n + 1) if terms
            }
            for start in range(len(words) - n + 1):
                if tuple(words[start : start + n]) in ngrams:
                    matched_positions.update(range(start, start + n))
                    matched_item_ids.add(item_id)
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_item_ids - {None}
        )


@pytest.mark.parametrize(
    "broadcast_limit", [lookup.MAX_BROADCAST_BYTES, -1], ids=["broadcast", "shuffled"]
)
def test_index_search_matches_sliding_window_reference(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", broadcast_limit)
    # With a four-word vocabulary, matches overlap and no term is rare.
    items = [
        (i, random_text(f"item {i}", 1 + 2 * i, vocabulary=4)) for i in range(1, 8)
    ] + [(9, "w0 " * 7), (10, "Été")]
    texts = [random_text(i, 5 * i, vocabulary=4) for i in range(40)] + [
        "w0 " * 30,
        "été; ÉTÉ, Été_Été!",
        items[4][1].upper(),
    ]
    rows = list(enumerate(texts))
    contamination_df = find_contamination(
        make_documents(spark, rows), make_benchmark(spark, items), window=5
    )
    assert_rows_equal(
        contamination_df.drop("text_hash"),
        list(reference_ngram_matches(rows, items, size=5)),
    )


def test_handles_edge_case_rows_and_benchmark_items(spark):
    suffix = " ".join(LONG_TEXT.split()[-12:])
    items = [
        (1, None),
        (2, "?!"),
        (3, suffix),
        (3, suffix),
        (30, suffix),
        (None, random_text("twice", 30)),
    ]
    docs = add_colliding_columns(make_documents(spark, EDGE_CASE_ROWS))
    benchmark = add_colliding_columns(make_benchmark(spark, items))
    expected = list(reference_ngram_matches(EDGE_CASE_ROWS, items))
    assert_rows_equal(find_contamination(docs, benchmark).drop("text_hash"), expected)
    clean_rows = [
        row
        for row, (_, _, n_matched, _) in zip(EDGE_CASE_ROWS, expected)
        if not n_matched
    ]
    assert len(clean_rows) == 6
    assert_rows_equal(
        drop_contaminated(docs, benchmark),
        add_colliding_columns(make_documents(spark, clean_rows)),
    )


def test_empty_benchmark_has_no_matches(spark):
    assert_rows_equal(
        find_contamination(
            make_numbered_documents(spark, ["a b"]), make_benchmark(spark, [])
        ).drop("text_hash"),
        [(0, 2, 0, [])],
    )


def test_checkpointed_index_supports_phrase_and_proximity_search(spark):
    texts = [
        "so the quick zebra ran off",
        "the quick zebra then ran off",
        "the quick zebra was seen and ran off",
    ]
    index = checkpoint(
        build_inverted_index(
            make_numbered_documents(spark, [*texts, "the quick ran off"])
        )
    )
    benchmark = make_benchmark(spark, [(7, "The quick zebra ran off.")])
    assert_rows_equal(find_matches(index, benchmark), [(0, 7, 0, 1, 6, True)])
    assert_rows_equal(
        find_matches(index, benchmark, slop=1),
        [(0, 7, 0, 1, 6, True), (1, 7, 0, 0, 6, False)],
    )
