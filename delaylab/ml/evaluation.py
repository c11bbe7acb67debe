"""Regression metrics and holdout evaluation."""

from pyspark.sql import DataFrame

from delaylab.functions.statistics import METRICS, error_metric_aggregates
from delaylab.ml.trees import Ensemble, Learner, NoTrainingRows, predict

METRICS_SCHEMA = ", ".join(f"{name} double" for name in METRICS)


def regression_metrics(
    df: DataFrame, label_col: str = "label", prediction_col: str = "prediction"
) -> DataFrame:
    """Return one row with ``n_rows``, RMSE, MAE, MSE and R2, computed in a single aggregation."""
    return df.agg(*error_metric_aggregates(label_col, prediction_col)).select(
        "n_rows", *METRICS
    )


def accuracy(model: Ensemble, test_df: DataFrame) -> dict:
    """Return the model's regression metrics on the test set, with the row count as ``n_test``."""
    metrics = regression_metrics(predict(model, test_df)).withColumnRenamed(
        "n_rows", "n_test"
    )
    return metrics.first().asDict()


def evaluate_holdout(learner: Learner, train_df: DataFrame, test_df: DataFrame) -> dict:
    """Train a model and return its test metrics (see ``accuracy``). The metrics are None if either set is empty."""
    try:
        return accuracy(learner(train_df), test_df)
    except NoTrainingRows:
        return {"n_test": test_df.count(), **dict.fromkeys(METRICS)}
