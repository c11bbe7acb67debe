"""Test the built-in jobs against their reference SQL, on empty tables, and on invalid UTF-8."""

import pytest

from delaylab.llm import queries, sql
from delaylab.llm.sharding import LENGTH_PREFIX_BYTES
from tests.llm.support import write_corpus_tables, random_text
from tests.support import assert_matches_sql, assert_rows_equal

# Deliberately invalid UTF-8. The email address and token are synthetic test data.
MALFORMED_TEXTS = [
    random_text(0, 90).encode()
    + b" caf\xe9 \xff\xfe jo@example.org token=Zq81kLm02XvBn7Rt",
    random_text(0, 90).encode() + b" \xf0\x9f",
    b"\xfe",
    b"\xff",
]
BYTE_LEVEL_JOBS = (
    queries.shard_manifest,
    queries.exact_copy_groups,
    queries.language_model_scores,
)


def write_corpus(directory, texts):
    labels = [(0, 1, 0), (1, 1, 0), (2, 0, 0)]
    return write_corpus_tables(
        directory,
        documents=list(enumerate(texts)),
        labels=labels,
        benchmark=[(1, texts[0])],
    )


@pytest.fixture(scope="module")
def empty_corpus_dir(spark, tmp_path_factory):
    return write_corpus_tables(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(scope="module")
def broken_corpus_dir(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("broken_corpus"), MALFORMED_TEXTS)


@pytest.mark.parametrize(
    "job", [getattr(queries, name) for name in sql.list_sql_jobs()]
)
@pytest.mark.parametrize("tables", ["medium_dir"])
def test_job_matches_reference_sql(job, medium_dir, result):
    assert_matches_sql(result, medium_dir, sql.read_job_sql(job.__name__))


@pytest.mark.parametrize("job", queries.JOBS)
@pytest.mark.parametrize("tables", ["empty_corpus_dir"])
def test_empty_tables_produce_empty_result(result):
    assert result.columns[0] == "doc_id" and result.isEmpty()


@pytest.mark.parametrize(
    "job", [job for job in queries.JOBS if job not in BYTE_LEVEL_JOBS]
)
@pytest.mark.parametrize("tables", ["broken_corpus_dir"])
def test_invalid_bytes_are_read_as_replacement_characters(spark, tmp_path, job, result):
    assert_rows_equal(
        result,
        job(
            spark,
            write_corpus(
                tmp_path, [text.decode(errors="replace") for text in MALFORMED_TEXTS]
            ),
        ),
    )


def test_byte_level_jobs_preserve_invalid_bytes(spark, broken_corpus_dir):
    manifest_df, groups_df, scores_df = (
        job(spark, broken_corpus_dir) for job in BYTE_LEVEL_JOBS
    )
    assert_rows_equal(
        manifest_df.select("size"),
        [(len(text) + LENGTH_PREFIX_BYTES,) for text in MALFORMED_TEXTS],
    )
    assert_rows_equal(groups_df.select("group_size"), [(1,)] * len(MALFORMED_TEXTS))
    assert_rows_equal(
        scores_df.select("n_tokens"),
        [(len(text.split()) + 1,) for text in MALFORMED_TEXTS],
    )
