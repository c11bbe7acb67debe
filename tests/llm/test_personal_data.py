"""PII detection tests. All names, addresses and numbers in this file are synthetic."""

import random
import re

import numpy as np
import pytest

from delaylab.llm.personal_data import find_personal_data, fit_span_classifiers
from delaylab.llm.queries import personal_data_report
from delaylab.llm.weak_supervision import (
    estimate_reliabilities,
    compute_soft_labels,
    train_classifier,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    add_colliding_columns,
    write_corpus_tables,
    sha256_hex,
    make_documents,
    make_numbered_documents,
)
from tests.support import assert_rows_equal, collect_rows


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    return (
        16 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_PATTERNS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    ("card", r"[0-9]([\x20-]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
]


def reference_pii_spans(text):
    return [
        [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        for kind, pattern, is_valid in REFERENCE_PATTERNS
    ]


def detect_pii_values(spark, texts, **options):
    rows = sorted(
        collect_rows(
            find_personal_data(make_numbered_documents(spark, texts), **options)
        )
    )
    return [
        [(span["kind"], texts[doc_id][span["start"] : span["end"]]) for span in spans]
        for doc_id, spans in rows
    ]


def test_rule_based_spans_match_reference_patterns(spark, tmp_path):
    fragments = [
        "@",
        "a.b",
        "@x.io",
        "_",
        "%",
        "+",
        "+49 ",
        "(0)",
        "-",
        " ",
        " ",
        ".",
        "1.",
        "0255.",
        "256",
        "7.8.9",
        "12",
    ]
    fragments += ["4111 1111 1111 1111", "5555-4444", "😀", "é", "\n", ","]
    rng = random.Random(4)
    rows = list(
        enumerate(
            [None, "", *("".join(rng.choices(fragments, k=60)) for _ in range(400))]
        )
    )
    report_df = personal_data_report(
        spark, write_corpus_tables(tmp_path, documents=rows)
    )
    reference_spans = [reference_pii_spans(text) for _, text in rows]
    assert all(
        sum(len(spans[kind_index]) for spans in reference_spans) > 20
        for kind_index in range(4)
    )
    expected = [
        (doc_id, *map(len, spans), sha256_hex(",".join(sum(spans, []))))
        for doc_id, spans in enumerate(reference_spans)
    ]
    assert_rows_equal(report_df.drop("spans"), expected)
    for doc_id, spans in collect_rows(report_df.select("doc_id", "spans")):
        assert set(sum(reference_spans[doc_id], [])) <= set(spans.split(","))


def test_weak_supervision_adds_spans_without_false_positives(spark):
    cases = {
        "Dear Xavier Quill, thanks.": [("name", "Xavier Quill")],
        "It was Mary Smith who moved to 12 Baker Street.": [
            ("address", "12 Baker Street"),
            ("name", "Mary Smith"),
        ],
        "She was born on 3 May 1980.": [("birthdate", "3 May 1980")],
        "ssn: 123-45-6789, call (212) 555-0134": [
            ("telephone", "(212) 555-0134"),
            ("ssn", "123-45-6789"),
        ],
        "pay to DE89 3704 0044 0532 0130 00": [("iban", "DE89 3704 0044 0532 0130 00")],
        "my amex is 3782 822463 10005": [("card", "3782 822463 10005")],
        "write to jo [at] example [dot] org": [
            ("mailbox", "jo [at] example [dot] org")
        ],
        "ring +1 (212) 555-0134": [("phone", "+1 (212) 555-0134")],
        "Released under the General Public License on 3 May 1980.": [],
        "version 999.1.2.3 of order 4111111111111112, part 000-12-3456": [],
        "code XY12 ABCD EFGH IJKL has 3 Red Apples": [],
    }
    assert detect_pii_values(spark, list(cases)) == list(cases.values())


def test_classifiers_fitted_on_one_corpus_apply_to_another(spark):
    texts = ["card 4111 1111 1111 1111"] * 40 + ["card 9111111111111111"] * 40
    classifiers = fit_span_classifiers(make_numbered_documents(spark, texts))
    checksum_reliability, _, _, context_reliability = classifiers["card"].reliabilities
    assert checksum_reliability > 0.9 > 0.7 > context_reliability
    detected = detect_pii_values(
        spark, ["card 9111111111111111", "Dr. Ada Quill"], classifiers=classifiers
    )
    assert detected == [[], [("name", "Ada Quill")]]


def test_recovers_reliabilities_and_classifier_outperforms_voting():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    labels = rng.choice([-1, 1], (20_000, 1))
    votes = (
        labels
        * np.where(rng.random((20_000, 4)) < true_reliabilities, 1, -1)
        * (rng.random((20_000, 4)) < 0.6)
    )
    reliabilities = estimate_reliabilities(votes, np.ones(20_000))
    assert reliabilities == pytest.approx(true_reliabilities, abs=0.025)

    features = labels * np.where(rng.random((20_000, 1)) < 0.9, 1, -1)
    weights = train_classifier(votes, features, np.ones(20_000), reliabilities)
    majority_scores = votes.sum(axis=1)
    weighted_scores = compute_soft_labels(votes, reliabilities) - 0.5
    classifier_scores = np.hstack([votes, features]) @ weights
    accuracies = [
        np.mean(np.sign(scores) == labels[:, 0])
        for scores in (majority_scores, weighted_scores, classifier_scores)
    ]
    assert accuracies[0] < accuracies[1] < accuracies[2]


def test_handles_edge_case_rows_and_long_repetitive_texts(spark):
    repetitive_texts = [
        "7" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + "@",
        "+1" * 50_000,
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(repetitive_texts, 10),
        (20, "a@" + "b." * 50_000 + "c"),
        (21, "1.2.3.4 x " * 5000),
    ]
    span_ends_df = find_personal_data(
        add_colliding_columns(make_documents(spark, rows))
    ).select("doc_id", "spans.end")
    assert_rows_equal(
        span_ends_df,
        [
            *((doc_id, []) for doc_id, _ in rows[:-2]),
            (20, [100_003]),
            (21, list(range(7, 50_000, 10))),
        ],
    )
