"""Tests for the model jobs with block-based tree training, the code path used for large tables."""

import pytest

from delaylab.ml import trees
from delaylab.plans.catalog import JOBS

# SQL predicate that each job's result must satisfy.
JOB_INVARIANTS = {
    "retrain_and_promote": "count(rmse) = 2 AND count_if(is_serving) = 1",
    "tune_boosted_trees": "count(cv_rmse) = 4 AND max(test_r2) > 0.5",
    "validate_on_latest_year": "count(r2) = 2 AND min(r2) > 0.5",
    "tune_forest_size": "count(cv_rmse) = 6 AND max(test_r2) > 0.5",
    "eliminate_weak_inputs": "count(r2) = 5 AND min(r2) > 0.4 AND every(array_contains(inputs, 'dep_delay'))",
    "feature_importances": "abs(sum(importance) - 2) < 1e-9 AND max_by(input_name, importance) = 'dep_delay'",
    "score_departures": "every(is_scored = isnotnull(prediction)) AND stddev(prediction) > 0",
    "delay_model_on_history": "count(r2) = 2 AND min(r2) > 0.5",
    "compare_models_by_carrier": "count(DISTINCT model) = 3 AND every((n_test = 0) = isnull(rmse))",
    "model_errors_by_delay_band": "count(DISTINCT model) = 3 AND count(rmse) = count(*)",
}


@pytest.fixture(scope="module", autouse=True)
def from_blocks():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(trees, "MIN_ROWS_FOR_BLOCKS", 1)
        patch.setattr(trees.RandomForestRegressor, "fit", None)
        patch.setattr(trees.GBTRegressor, "fit", None)
        yield


@pytest.mark.parametrize(
    ("job", "tables"), [(JOBS[name], "learnable_odd_dir") for name in JOB_INVARIANTS]
)
def test_job_trains_from_blocks(job, result):
    assert result.selectExpr(JOB_INVARIANTS[job.__name__]).first()[0]
