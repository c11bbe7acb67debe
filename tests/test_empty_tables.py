"""Tests for empty input: reports still list every column, and all other jobs return no rows."""

import pytest

from delaylab.plans import (
    cleaning,
    delays,
    experiments,
    features,
    ingest,
    live,
    models,
    profiling,
    quality,
    study_steps,
)

EXPECTED_ROW_COUNTS = {
    cleaning.prune_and_classify_columns: 29,
    cleaning.filter_inliers: 0,
    delays.regression_metrics: 1,
    delays.variable_correlations: 55,
    delays.delay_by_category: 0,
    experiments.compare_models_by_carrier: 0,
    features.build_labeled_set: 0,
    features.prepare_flight_files: 0,
    features.transform_skewed_variables: 3,
    features.usual_delay_features: 0,
    ingest.read_files_without_schema: 0,
    ingest.infer_file_schemas: 0,
    ingest.load_flight_table: 0,
    ingest.merge_reports_into_table: 0,
    live.stream_daily_accuracy: 0,
    live.stream_label_departures: 0,
    live.stream_load_flight_files: 0,
    live.stream_outlier_alerts: 0,
    models.boosted_trees_predictions: 0,
    models.linear_delay_model: 0,
    models.random_forest_predictions: 0,
    models.retrain_and_promote: 2,
    profiling.approx_distinct_counts: 19,
    profiling.profile_text_columns: 14,
    profiling.approx_frequent_values: 0,
    profiling.approx_outlier_report: 11,
    profiling.explore_cleaned_flights: 16,
    profiling.refresh_profile_by_year: 0,
    profiling.trim_outliers_until_stable: 11,
    quality.distinct_counts: 19,
    quality.validate_against_dictionary: 29,
    study_steps.variable_kurtosis: 11,
    study_steps.variable_skewness: 11,
    study_steps.variable_summary: 11,
}


@pytest.mark.parametrize(
    ("job", "tables"), [(job, "empty_dir") for job in EXPECTED_ROW_COUNTS]
)
def test_counts_are_zero_and_statistics_are_null(job, result):
    rows = result.collect()
    assert len(rows) == EXPECTED_ROW_COUNTS[job]
    for name, dtype in result.dtypes:
        if dtype == "double":
            assert all(row[name] is None for row in rows)
        elif name == "n" or name.startswith("n_"):
            assert all(row[name] == 0 for row in rows)
