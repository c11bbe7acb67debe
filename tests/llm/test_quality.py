import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from delaylab.llm.corpus import read_table
from delaylab.llm.ordinal import SparseRows, fit_cumulative_link
from delaylab.llm.quality import (
    CLEAN,
    JUNK,
    drop_low_quality,
    fit_quality_model,
    grade_documents,
    grades_from_labels,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    add_colliding_columns,
    make_documents,
    make_numbered_documents,
    random_text,
)
from tests.support import assert_rows_equal, make_df, collect_rows

GRADES = [1, 2, 4, 5]


def make_graded_text(doc_id):
    """Generate synthetic text in which higher grades have fewer occurrences of the word "spam"."""
    words = (
        random_text(doc_id, 60, vocabulary=200).split()
        + ["spam"] * (24, 9, 2, 0)[doc_id % 4]
    )
    return " ".join(random.Random(doc_id).sample(words, len(words)))


def make_ratings(spark, rows):
    return make_df(spark, "doc_id bigint, grade int", rows)


@pytest.fixture(scope="module")
def corpus(spark):
    return make_numbered_documents(
        spark, [make_graded_text(doc_id) for doc_id in range(400)]
    )


@pytest.fixture(scope="module")
def first_ratings(spark):
    return make_ratings(spark, [(doc_id, GRADES[doc_id % 4]) for doc_id in range(300)])


@pytest.fixture(scope="module")
def model(corpus, first_ratings):
    return fit_quality_model(corpus, first_ratings)


def test_sparse_products_match_dense_with_low_peak_memory():
    rng = np.random.default_rng(0)
    dense = rng.random((5001, 100))
    weights = rng.random(100)
    row_weights = rng.random(5001)
    sparse = SparseRows(
        np.tile(np.arange(100), 5001), dense.ravel(), np.full(5001, 100), 100
    )
    tracemalloc.start()
    scores = sparse.times(weights)
    sums_of_squares = sparse.column_sums(row_weights, power=2)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert scores == pytest.approx(
        dense @ weights
    ) and sums_of_squares == pytest.approx(row_weights @ dense**2)
    assert peak_bytes < dense.nbytes / 4


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = [1.5, -0.7, 0.0]
    thresholds = [-1.0, 0.5, 2.5]
    features = rng.normal(size=(20_000, 3))
    levels = np.searchsorted(thresholds, features @ weights + rng.logistic(size=20_000))
    matrix = SparseRows(
        np.tile(np.arange(3), 20_000), features.ravel(), np.full(20_000, 3), 3
    )
    fitted_params = fit_cumulative_link(matrix, levels, np.full(3, 10.0))
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.08
    )


def test_fit_converges_with_mixed_dense_and_rare_features():
    rng = np.random.default_rng(0)
    n_rows = 3000
    n_dense = 30
    n_rare = 300
    rare_feature_ids = rng.integers(n_rare, size=n_rows)
    columns = np.column_stack(
        [np.tile(np.arange(n_dense), (n_rows, 1)), n_dense + rare_feature_ids]
    )
    values = np.column_stack(
        [
            rng.random((n_rows, n_dense)) * np.geomspace(0.01, 10, n_dense),
            np.full(n_rows, 0.1),
        ]
    )
    matrix = SparseRows(
        columns.ravel(), values.ravel(), np.full(n_rows, n_dense + 1), n_dense + n_rare
    )
    weights, (threshold,) = fit_cumulative_link(
        matrix, rare_feature_ids % 2, np.full(matrix.n_columns, 100.0)
    )
    # At the optimum, the log-likelihood gradient of each weight cancels its log-prior gradient.
    residuals = rare_feature_ids % 2 - 1 / (
        1 + np.exp(threshold - matrix.times(weights))
    )
    assert (100.0**2 * matrix.column_sums(residuals))[n_dense:] == pytest.approx(
        weights[n_dense:], rel=0.1
    )


def test_rejects_unseen_variant_of_spam_word(spark, model):
    clean_text = random_text("unseen", 60, vocabulary=200)
    graded_df = grade_documents(
        make_numbered_documents(spark, [clean_text, clean_text + " spammers" * 24]),
        model,
        min_grade=4,
    )
    assert_rows_equal(graded_df.select("doc_id", "kept"), [(0, True), (1, False)])


def test_predicts_grades_of_held_out_documents(corpus, model):
    assert model.grades == GRADES and model.thresholds == sorted(model.thresholds)
    graded_rows = grade_documents(
        corpus.filter("doc_id >= 300"), model, min_grade=4
    ).collect()
    assert (
        np.mean(
            [abs(row.expected_grade - GRADES[row.doc_id % 4]) for row in graded_rows]
        )
        < 0.15
    )
    assert [row.kept for row in graded_rows] == [
        row.doc_id % 4 >= 2 for row in graded_rows
    ]


def test_drops_junk_and_keeps_clean_documents_in_labelled_corpus(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents")
    ratings_df = grades_from_labels(read_table(spark, medium_dir, "labels"))
    graded_df = grade_documents(
        docs, fit_quality_model(docs, ratings_df.filter("doc_id % 4 > 0"))
    )
    held_out_df = graded_df.join(ratings_df.filter("doc_id % 4 = 0"), "doc_id")
    retention_by_grade = dict(
        collect_rows(held_out_df.groupBy("grade").agg(F.avg(F.col("kept").cast("int"))))
    )
    assert retention_by_grade[JUNK] < 0.15 and retention_by_grade[CLEAN] > 0.95


def test_training_sample_is_bounded_and_independent_of_partitioning(
    corpus, first_ratings, model
):
    example_capped_model = fit_quality_model(corpus, first_ratings, max_examples=12)
    repartitioned_model = fit_quality_model(
        corpus.union(corpus).repartition(7), first_ratings, max_examples=12
    )
    assert example_capped_model.thresholds == repartitioned_model.thresholds
    entry_capped_model = fit_quality_model(corpus, first_ratings, max_entries=400)
    assert (
        len(entry_capped_model.features)
        < len(example_capped_model.features)
        < len(model.features)
    )


def test_inconclusive_labels_produce_null_grade(spark):
    rows = [(1, 0, None), (2, 1, 1), (3, 1, 0), (4, 1, None), (5, None, 1), (6, 0, 1)]
    ratings_df = grades_from_labels(
        make_df(spark, "doc_id bigint, quality int, toxic int", rows)
    )
    assert_rows_equal(
        ratings_df, [(1, 0), (2, 1), (3, 2), (4, None), (5, None), (6, 0)]
    )


def test_handles_edge_case_rows(spark, model):
    docs = add_colliding_columns(make_documents(spark, EDGE_CASE_ROWS))
    assert_rows_equal(
        drop_low_quality(docs, model, min_grade=1),
        add_colliding_columns(make_documents(spark, EDGE_CASE_ROWS[3:])),
    )
    edge_case_model = fit_quality_model(
        docs,
        make_ratings(
            spark, [(1, 0), (4, 2), (4, 1), (None, 5), (3, None), (2**62, 2), (99, 7)]
        ),
    )
    assert edge_case_model.grades == [0, 1, 2]
    graded_df = grade_documents(docs, edge_case_model)
    assert graded_df.filter(
        "expected_grade BETWEEN 0 AND 2 AND tail_probability BETWEEN 0 AND 1"
    ).count() == len(EDGE_CASE_ROWS)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], (None, None, True)), ([(0, 2)], (2, 1, True)), ([(0, 0)], (0, 0, False))],
)
def test_handles_fewer_than_two_grades(spark, rows, expected):
    docs = make_numbered_documents(spark, ["some text"])
    assert_rows_equal(
        grade_documents(docs, fit_quality_model(docs, make_ratings(spark, rows))),
        [(0, 0, *expected)],
    )
