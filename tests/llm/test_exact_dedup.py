import pytest
from pyspark.sql import functions as F

from delaylab.llm.exact_dedup import (
    content_hash,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from delaylab.operators import lookup
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    add_colliding_columns,
    make_documents,
    make_numbered_documents,
)
from tests.support import assert_rows_equal

TEXTS = [
    "cat",
    "dog",
    "cat",
    "Cat",
    "cat ",
    "é",
    "é",
    "dog",
    "cat",
    LONG_TEXT + "a",
    LONG_TEXT + "b",
]


@pytest.mark.parametrize("hash_of", [content_hash, F.length], ids=["md5", "colliding"])
def test_groups_only_byte_identical_texts(spark, hash_of):
    docs = make_numbered_documents(spark, TEXTS)
    expected = [
        (doc_id, TEXTS.index(text), TEXTS.count(text), doc_id == TEXTS.index(text))
        for doc_id, text in enumerate(TEXTS)
    ]
    assert_rows_equal(find_exact_duplicates(docs, hash_of=hash_of), expected)
    assert_rows_equal(
        drop_exact_duplicates(docs, hash_of),
        [(TEXTS.index(text), text) for text in set(TEXTS)],
    )


def test_keeps_largest_id_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", -1)
    groups_df = find_exact_duplicates(
        make_numbered_documents(spark, ["a", "bb", "a"]),
        "largest",
        [F.length("text").alias("n")],
    )
    assert_rows_equal(
        groups_df, [(0, 2, 2, False, 1), (1, 1, 1, True, 2), (2, 2, 2, True, 1)]
    )


def test_handles_edge_case_rows(spark):
    docs = add_colliding_columns(make_documents(spark, EDGE_CASE_ROWS))
    singletons = [(doc_id, doc_id, 1, True) for doc_id in (3, 4, None, -5, 2**62)]
    duplicates = [
        (1, 1, 2, True),
        (2, 1, 2, False),
        (4, 4, 3, True),
        (4, 4, 3, True),
        (None, 4, 3, False),
    ]
    assert_rows_equal(find_exact_duplicates(docs), singletons + duplicates)
    deduplicated_rows = [
        row for i, row in enumerate(EDGE_CASE_ROWS) if i not in (1, 4, 7)
    ]
    assert_rows_equal(
        drop_exact_duplicates(docs),
        add_colliding_columns(make_documents(spark, deduplicated_rows)),
    )
