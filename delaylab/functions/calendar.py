"""Calendar features and validation for dates stored as three integers and times stored as ``hhmm``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive hour range for each part of the day. All other hours map to Night.
DAY_PART_HOURS = {"Morning": (5, 11), "Afternoon": (12, 17), "Evening": (18, 22)}
# Months in each season. All other values map to Autumn.
SEASON_MONTHS = {"Winter": (12, 1, 2), "Spring": (3, 4, 5), "Summer": (6, 7, 8)}
# Saturday and Sunday, with Monday as day 1.
WEEKEND_DAYS = (6, 7)

MINUTES_PER_DAY = 24 * 60
SECONDS_PER_DAY = MINUTES_PER_DAY * 60


def part_of_day(hhmm: Column) -> Column:
    """Map a time to Morning, Afternoon, Evening or Night. Out-of-range hours map to Night; null stays null."""
    label_by_hour = ["Night"] * 24
    for name, (first_hour, last_hour) in DAY_PART_HOURS.items():
        label_by_hour[first_hour : last_hour + 1] = [name] * (
            last_hour + 1 - first_hour
        )
    hour = F.floor(hhmm / 100).cast("int")
    return F.coalesce(
        F.get(F.lit(label_by_hour), hour), F.when(hhmm.isNotNull(), "Night")
    )


def season(month: Column) -> Column:
    """Map a month to Winter, Spring, Summer or Autumn. Invalid and null months map to Autumn."""
    return F.coalesce(
        *(F.when(month.isin(*months), name) for name, months in SEASON_MONTHS.items()),
        F.lit("Autumn")
    )


def is_weekend(day_of_week: Column) -> Column:
    """Return 1 for Saturday and Sunday, and 0 for any other value, including null."""
    return F.coalesce(day_of_week.isin(*WEEKEND_DAYS).cast("int"), F.lit(0))


def flight_date_key(month: Column, day: Column, year: Column | None = None) -> Column:
    """Build an unpadded date key such as ``10-5`` or ``1987-10-5``, omitting null parts and their separators."""
    parts = (month, day) if year is None else (year, month, day)
    return F.concat_ws("-", *(part.cast("string") for part in parts))


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """Build a Gregorian date, or return null if it is invalid or outside the years 1 to 9999."""
    midnight = (F.lit(0),) * 3
    return F.when(
        year.between(1, 9999),
        F.try_make_timestamp_ntz(year, month, day, *midnight).cast("date"),
    )


def is_valid_hhmm(hhmm: Column) -> Column:
    """Return whether ``hhmm`` is a valid time of day. Midnight is encoded as 2400, never 0."""
    return hhmm.between(1, 2400) & (hhmm % 100 < 60)


def clock_minutes(hhmm: Column) -> Column:
    """Convert ``hhmm`` to minutes since the start of the day, or null if the time is invalid."""
    return F.when(is_valid_hhmm(hhmm), F.floor(hhmm / 100) * 60 + hhmm % 100)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
