"""Execution tests for the corpus operators: batching, staging cleanup, data skew and the CLI."""

import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from delaylab.llm import staging
from delaylab.llm.__main__ import main
from delaylab.llm.components import connected_components
from delaylab.llm.corpus import ROW_OVERHEAD_BYTES, rebatch_by_text_size
from delaylab.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from delaylab.llm.staging import StagingArea
from delaylab.operators import lookup
from delaylab.parallel import parallel_map
from delaylab.workspace import get_shared_folder
from tests.llm.support import write_corpus_tables
from tests.support import assert_rows_equal, max_task_shuffle_rows, settings
from tests.test_hot_keys import NO_SKEW_MITIGATION_CONF


@pytest.mark.parametrize("rows_per_batch", [1, 3, 100])
def test_rebatching_is_independent_of_input_batch_size(rows_per_batch):
    texts = ["a" * length for length in (100, 100, 100, 5000, 0, 100, 200, 100)]
    batches = pa.table({"text": texts}).to_batches(rows_per_batch)
    rebatched_texts = [
        batch["text"].to_pylist()
        for batch in rebatch_by_text_size(batches, 200 + 2 * ROW_OVERHEAD_BYTES)
    ]
    assert rebatched_texts == [texts[:2], texts[2:4], texts[4:7], texts[7:]]


def test_staging_cleans_up_tables_and_config_after_failure(spark):
    initial_entries = set(os.listdir(get_shared_folder(spark)))

    def run_failing_job(n_rows):
        with pytest.raises(Exception, match="stopped"), StagingArea(
            "test"
        ) as staging_area:
            staging_area.table(
                staging_area.lookup(spark.range(n_rows)).select(
                    F.raise_error(F.lit("stopped")).cast("int")
                )
            )

    parallel_map(spark, run_failing_job, range(1, 5))
    assert set(os.listdir(get_shared_folder(spark))) == initial_entries
    assert spark.conf.get(staging.SHUFFLE_CLEANUP_KEY, None) is None


@pytest.fixture
def nothing_fits(spark, monkeypatch):
    """Simulate a large corpus: no lookup table can be broadcast, and a hot key far exceeds the per-task row target."""
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(lookup, "ROWS_PER_PART", 500)
    with settings(spark, NO_SKEW_MITIGATION_CONF):
        yield


@pytest.fixture
def flooded(spark):
    """Return 12,000 skewed rows: a third share the same text and the rest are duplicate pairs."""
    text_expr = "IF(id % 3 = 0, 'same', string(id DIV 3)) AS text"
    return spark.range(12_000, numPartitions=8).selectExpr("id AS doc_id", text_expr)


def test_exact_dedup_splits_hot_key_across_tasks(spark, nothing_fits, flooded):
    def deduplicate():
        group_sizes_df = (
            find_exact_duplicates(flooded)
            .groupBy("group_size")
            .agg(F.count("*"), F.count_if("kept"))
        )
        assert_rows_equal(group_sizes_df, [(2, 8000, 4000), (4000, 4000, 1)])
        assert drop_exact_duplicates(flooded).toArrow().num_rows == 4001

    assert max_task_shuffle_rows(spark, deduplicate) < 3000


def test_connected_components_splits_high_degree_node_across_tasks(spark, nothing_fits):
    edges = spark.range(1, 12_001, numPartitions=8).selectExpr(
        "2 * id AS high", "IF(id % 3 = 0, 0, 2 * id - 1) AS low"
    )

    def compute_components():
        with StagingArea("test") as staging_area:
            assert_rows_equal(connected_components(edges, staging_area), edges)

    assert max_task_shuffle_rows(spark, compute_components) < 3000


def test_job_runs_from_cli(spark, tmp_path):
    main(
        [
            "exact_copy_groups",
            write_corpus_tables(tmp_path, documents=[(1, "a"), (2, "a")]),
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out").select("doc_id", "kept"),
        [(1, False), (2, True)],
    )
