"""Filters and derived columns shared by the flight jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylab.functions import calendar
from delaylab.functions.numbers import is_full_match, nan_to_null
from delaylab.operators.cleaning import (
    drop_cancelled,
    drop_leakage_columns,
    drop_missing,
    get_float_columns,
    is_complete,
)
from delaylab.operators.encoding import add_group_count
from delaylab.operators.lookup import join_lookup
from delaylab.schema import (
    CANCELLED,
    LEAKAGE_COLUMNS,
    PREDICTORS,
    REQUIRED_COLUMNS,
    SCHEDULED_DATE,
    TARGET,
)

CALENDAR_FEATURES = ("part_of_day", "is_weekend", "season", "flight_date")
DAILY_VOLUME_COLUMN = "daily_flight_volume"

# Baseline that every model should beat: predict that arrival delay equals departure delay.
BASELINE_COLUMN = "dep_delay"

# Sentinel values that airlines report when the tail number is unknown.
PLACEHOLDER_TAIL_NUMBERS = ("0", "000000", "NOTAIL", "UNKNOW", "UNKNOWN")


def filter_departed_flights(
    flights: DataFrame, complete_in: Sequence[str] = ()
) -> DataFrame:
    """Return departed flights with no missing values in ``complete_in``, dropping the leakage columns."""
    return drop_missing(
        drop_cancelled(drop_leakage_columns(flights, LEAKAGE_COLUMNS), CANCELLED),
        complete_in,
    )


def get_unique_departed_legs(
    departures: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``leg_id`` and ``columns`` for each departed leg, deduplicating redelivered records."""
    return filter_departed_flights(departures).select("leg_id", *columns).distinct()


def is_usable(flights: DataFrame) -> Column:
    """Return whether a flight is usable for training: all predictors are present and the target is finite."""
    float_columns = get_float_columns(flights)
    # Null and NaN also fail the comparison. One predicate per column avoids converting string columns repeatedly.
    predicates = [
        f"{name} <= double('inf')" if name in float_columns else f"{name} IS NOT NULL"
        for name in PREDICTORS
    ]
    return F.expr(" AND ".join([*predicates, f"abs({TARGET}) < double('inf')"]))


def filter_usable_flights(flights: DataFrame) -> DataFrame:
    """Filter departed flights to those usable for training. Outliers are kept."""
    return flights.filter(is_usable(flights))


def with_calendar_features(flights: DataFrame) -> DataFrame:
    """Add the ``CALENDAR_FEATURES``. ``part_of_day`` uses the actual departure time, not the scheduled one."""
    month = F.col("flight_month")
    return flights.withColumns(
        {
            "part_of_day": calendar.part_of_day(F.col("dep_time")),
            "is_weekend": calendar.is_weekend(F.col("day_of_week")),
            "season": calendar.season(month),
            "flight_date": calendar.flight_date_key(month, F.col("day_of_month")),
        }
    )


def with_volume(flights: DataFrame) -> DataFrame:
    """Add the number of flights with the same year and date key as each row.

    Call this before dropping incomplete rows, since those flights also contributed to the day's traffic.
    """
    month = F.col("flight_month")
    day = F.col("day_of_month")
    # Numeric key parts join faster than the string key. As in that key, a single non-null part comes first.
    key_parts = {
        "_first_piece": F.coalesce(month, day),
        "_second_piece": F.when(month.isNotNull(), day),
    }
    return add_group_count(
        flights.withColumns(key_parts), ["flight_year", *key_parts], DAILY_VOLUME_COLUMN
    ).drop(*key_parts)


def with_airport_volume(flights: DataFrame) -> DataFrame:
    """Add ``scheduled_hour`` and ``hourly_departures``, the scheduled departure count for that airport and hour.

    Both are null for an invalid scheduled time. The count is also null if the origin or a date part is missing.
    """
    hour = F.when(
        calendar.is_valid_hhmm(F.col("crs_dep_time")),
        F.expr("CAST(crs_dep_time DIV 100 AS int)"),
    )
    with_hour = flights.withColumn("scheduled_hour", hour)
    join_keys = ["origin", *SCHEDULED_DATE, "scheduled_hour"]
    return join_lookup(
        with_hour,
        drop_missing(with_hour, join_keys)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("hourly_departures")),
        join_keys,
    )


def with_previous_leg(
    flights: DataFrame, placeholders: Sequence[str] = PLACEHOLDER_TAIL_NUMBERS
) -> DataFrame:
    """Add ``leg_no`` per aircraft and day, plus the previous leg's scheduled departure time and departure delay.

    Legs are ordered by actual departure (scheduled time plus delay), so the previous leg is known at take-off.
    Records with the same aircraft and minute count as one leg, represented by the latest scheduled time. All three
    columns are null if the date or time is missing, or if the tail number is a placeholder or invalid.
    """
    tail_num = F.upper(F.trim("tail_num"))
    is_valid_tail_num = is_full_match(tail_num, "[A-Z0-9-]{1,10}") & ~tail_num.isin(
        list(placeholders)
    )
    dep_minute = F.round(
        calendar.clock_minutes(F.col("crs_dep_time")) + nan_to_null("dep_delay")
    )
    with_dep_minute = flights.withColumn("_left_at", dep_minute.try_cast("bigint"))
    partition_keys = ["tail_num", *SCHEDULED_DATE]
    leg_keys = [*partition_keys, "_left_at"]
    window = Window.partitionBy(*partition_keys).orderBy("_left_at")
    valid_flights = drop_missing(with_dep_minute, leg_keys).filter(is_valid_tail_num)
    departures = valid_flights.groupBy(*leg_keys).agg(
        F.max(F.struct("crs_dep_time", "dep_delay")).alias("departure")
    )
    legs = departures.select(
        *leg_keys,
        F.row_number().over(window).alias("leg_no"),
        F.lag("departure.crs_dep_time").over(window).alias("previous_crs_dep_time"),
        F.lag("departure.dep_delay").over(window).alias("previous_dep_delay"),
    )
    return join_lookup(with_dep_minute, legs, leg_keys).drop("_left_at")


def daily_count_aggregates() -> list[Column]:
    """Return aggregates for daily volume and ``n_cancelled``. Both ignore cancellation flags other than 0 or 1."""
    cancelled_flag = F.col(CANCELLED)
    return [
        F.count_if(cancelled_flag == 0).alias(DAILY_VOLUME_COLUMN),
        F.count_if(cancelled_flag == 1).alias("n_cancelled"),
    ]


def count_dropped_rows(flights: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``dropped_row_aggregates`` for each group."""
    return flights.groupBy(*by).agg(*dropped_row_aggregates(flights))


def dropped_row_aggregates(flights: DataFrame) -> list[Column]:
    """Return aggregates counting the rows dropped at each step of building the labelled set, and those remaining."""
    conditions = {
        "n_lost_cancelled": ~F.col(CANCELLED).eqNullSafe(0),
        "n_lost_missing": ~is_complete(flights, REQUIRED_COLUMNS),
        "n_lost_assembly": ~is_usable(flights).eqNullSafe(True),
        "n_usable": F.lit(True),
    }
    first_match = F.coalesce(
        *(
            F.when(condition, index)
            for index, condition in enumerate(conditions.values())
        )
    )
    counts = {"n_rows": F.count("*")} | {
        name: F.count_if(first_match == index) for index, name in enumerate(conditions)
    }
    counts["usable_share"] = F.try_divide(counts["n_usable"], counts["n_rows"])
    return [count.alias(name) for name, count in counts.items()]


def find_inconsistencies(flights: DataFrame) -> DataFrame:
    """Return one row per flight and failed check, named in ``problem``. Missing values are not flagged.

    * ``date``: year, month and day do not form a valid date.
    * ``weekday``: the day of the week does not match the date.
    * ``clock``: a departure time or the scheduled arrival time is not a valid time of day.
    * ``dep_delay``: the delay does not equal actual minus scheduled departure time, modulo 24 hours.
    """
    date = calendar.calendar_date(*map(F.col, SCHEDULED_DATE))
    actual_dep = F.col("dep_time")
    scheduled_dep = F.col("crs_dep_time")
    scheduled_arr = F.col("crs_arr_time")
    delay_discrepancy = (
        calendar.clock_minutes(actual_dep)
        - calendar.clock_minutes(scheduled_dep)
        - nan_to_null("dep_delay")
    )
    violations = {
        "date": is_complete(flights, SCHEDULED_DATE) & date.isNull(),
        "weekday": F.weekday(date) + 1 != F.col("day_of_week"),
        "clock": ~(
            calendar.is_valid_hhmm(actual_dep)
            & calendar.is_valid_hhmm(scheduled_dep)
            & calendar.is_valid_hhmm(scheduled_arr)
        ),
        "dep_delay": delay_discrepancy % calendar.MINUTES_PER_DAY != 0,
    }
    failed_check = F.stack(
        F.lit(len(violations)),
        *(F.when(condition, name) for name, condition in violations.items()),
    )
    return flights.select("*", failed_check.alias("problem")).filter(
        F.col("problem").isNotNull()
    )
