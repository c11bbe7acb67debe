"""Jobs over the live departure feed. Each processes a leg once, despite duplicate or late deliveries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylab.flights import (
    CALENDAR_FEATURES,
    daily_count_aggregates,
    filter_departed_flights,
    with_calendar_features,
)
from delaylab.folder import Folder
from delaylab.functions.calendar import to_utc_date
from delaylab.ml.delay_model import DelayModel
from delaylab.ml.features import LIVE_INPUTS
from delaylab.ml.trees import fit_random_forest
from delaylab.operators.moments import summary_stats
from delaylab.operators.outliers import Fences, collect_fences, iqr_fences
from delaylab.schema import CANCELLED, PREDICTORS, SCHEDULED_DATE
from delaylab.streaming.feeds import deduplicate_feed

MONITORED_COLUMNS = ("dep_delay", "distance", "crs_elapsed_time")
PROFILE_KEYS = ("window_start", "column_name")

_LEG_COLUMNS = ("leg_id", "event_at")


def departure_features(departures: DataFrame) -> DataFrame:
    """Compute the calendar features of each departed flight."""
    return deduplicate_feed(
        with_calendar_features(filter_departed_flights(departures)).select(
            *_LEG_COLUMNS, *CALENDAR_FEATURES
        ),
        "leg_id",
    )


def volume_by_day(departures: DataFrame) -> DataFrame:
    """Count flights and cancellations per scheduled local date, along with the latest ``sent_at``."""
    legs = deduplicate_feed(
        departures.select(*_LEG_COLUMNS, "sent_at", *SCHEDULED_DATE, CANCELLED),
        "leg_id",
    )
    return legs.groupBy(*SCHEDULED_DATE).agg(
        *daily_count_aggregates(), F.max("sent_at").alias("last_sent_at")
    )


def sliding_profile(departures: DataFrame, n_days: int = 7) -> DataFrame:
    """Compute summary statistics for ``MONITORED_COLUMNS`` over sliding windows starting at each UTC midnight."""
    legs = deduplicate_feed(
        filter_departed_flights(departures).select(*_LEG_COLUMNS, *MONITORED_COLUMNS),
        "leg_id",
    )
    windowed = legs.withColumn(
        "window", F.window("event_at", f"{n_days} days", "1 day")
    )
    profile = summary_stats(windowed, MONITORED_COLUMNS, ["window"])
    return profile.select(to_utc_date("window.start").alias("window_start"), "*").drop(
        "window"
    )


def load_or_compute_fences(history: DataFrame, path: str) -> dict[str, Fences]:
    """Return IQR fences for ``MONITORED_COLUMNS``, computed once from ``history`` and persisted across restarts."""
    fences_path = Folder(history.sparkSession, path)
    if not fences_path.exists():
        with fences_path.draft() as staging_path:
            iqr_fences(
                filter_departed_flights(history), MONITORED_COLUMNS
            ).write.parquet(staging_path)
    return collect_fences(history.sparkSession.read.parquet(path))


def load_or_train_model(history: DataFrame, id_column: str, path: str) -> DelayModel:
    """Return a random forest for the live feed, trained once on ``history`` and persisted across restarts."""
    if not Folder(history.sparkSession, path).exists():
        DelayModel.train(history, id_column, fit_random_forest, LIVE_INPUTS).save(path)
    return DelayModel.load(history.sparkSession, path)


def outlier_alerts(departures: DataFrame, fences: Mapping[str, Fences]) -> DataFrame:
    """Emit one alert per flight and column outside its fences. Only legs with an alert are kept in state."""
    alert_exprs = [
        F.when(
            bounds.exclude(F.col(name)),
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(name).cast("double").alias("observed"),
                F.lit(bounds.lower).cast("double").alias("lower_fence"),
                F.lit(bounds.upper).cast("double").alias("upper_fence"),
            ),
        )
        for name, bounds in fences.items()
    ]
    legs = filter_departed_flights(departures).select(
        *_LEG_COLUMNS, F.array_compact(F.array(*alert_exprs)).alias("alerts")
    )
    return deduplicate_feed(legs.filter(F.size("alerts") > 0), "leg_id").select(
        "leg_id", F.inline("alerts")
    )


def scored_departures(departures: DataFrame, model: DelayModel) -> DataFrame:
    """Predict each flight's arrival delay at takeoff, using a model trained on ``LIVE_INPUTS``."""
    legs = deduplicate_feed(
        filter_departed_flights(departures).select(*_LEG_COLUMNS, *PREDICTORS), "leg_id"
    )
    return model.score(legs).select(*_LEG_COLUMNS, "is_scored", "prediction")
