"""Tests that every job expressible in SQL returns the same rows as its reference query."""

import pytest

from delaylab.plans import sql
from delaylab.plans.catalog import JOBS
from tests.support import assert_matches_sql, connect_duckdb


@pytest.mark.parametrize("job", [JOBS[name] for name in sql.list_sql_jobs()])
@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_job_matches_reference_sql(request, job, tables, result):
    assert_matches_sql(
        result, request.getfixturevalue(tables), sql.load_sql(job.__name__)
    )


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_pruned_year_projections_match_column_roles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    roles = (
        connect_duckdb(data_dir)
        .sql(sql.load_sql("prune_and_classify_columns"))
        .order("field_no")
    )
    conditions_by_job = {
        "pruned_year": "is_kept",
        "numerical_columns": "column_role = 'numerical'",
        "number_typed_columns": "is_kept AND has_number_type",
    }
    for job, condition in conditions_by_job.items():
        columns = ", ".join(row[0] for row in roles.filter(condition).fetchall())
        assert_matches_sql(
            JOBS[job](spark, data_dir),
            data_dir,
            f"SELECT record_id, {columns} FROM year_extract",
        )
