"""Calendar parts and flags, on wall-clock (NTZ) timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rush hours, inclusive on both ends, on every day of the week.
RUSH_HOURS = ((7, 9), (17, 19))
# Months of each season; any other month is fall.
WINTER_MONTHS = (12, 1, 2)
SPRING_MONTHS = (3, 4, 5)
SUMMER_MONTHS = (6, 7, 8)
SEASONS = ("fall", "spring", "summer", "winter")


def weekend_flag(day_of_week: Column) -> Column:
    """1 on Sunday (1) and Saturday (7) of Spark's `dayofweek`, else 0."""
    return F.when(day_of_week.isin(1, 7), 1).otherwise(0)


def rush_hour_flag(hour: Column) -> Column:
    cond = None
    for lo, hi in RUSH_HOURS:
        c = hour.between(lo, hi)
        cond = c if cond is None else (cond | c)
    return F.when(cond, 1).otherwise(0)


def season_of(month: Column) -> Column:
    return (
        F.when(month.isin(*WINTER_MONTHS), "winter")
        .when(month.isin(*SPRING_MONTHS), "spring")
        .when(month.isin(*SUMMER_MONTHS), "summer")
        .otherwise("fall")
    )


def pickup_calendar(ts: str = "tpep_pickup_datetime") -> dict[str, Column]:
    """Fare-model calendar columns: Sunday is day 1, as `dayofweek` counts."""
    t = F.col(ts)
    return {
        "pickup_hour": F.hour(t),
        "pickup_day_of_week": F.dayofweek(t),
        "pickup_month": F.month(t),
        "pickup_year": F.year(t),
    }


def pickup_flags() -> dict[str, Column]:
    """Flags derived from the calendar columns of `pickup_calendar`."""
    return {
        "is_weekend": weekend_flag(F.col("pickup_day_of_week")),
        "is_rush_hour": rush_hour_flag(F.col("pickup_hour")),
        "season": season_of(F.col("pickup_month")),
    }


def season_one_hot(season: Column) -> dict[str, Column]:
    """All four season indicators as doubles, present whatever the input holds."""
    return {f"season_{s}": F.when(season == s, 1.0).otherwise(0.0) for s in SEASONS}


def hour_start(ts: Column) -> Column:
    """The timestamp truncated to its clock hour, staying a wall-clock NTZ value.

    Built from its parts rather than `date_trunc`, which passes through the
    session time zone and could move an hour that daylight saving skips.
    """
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def demand_calendar(ts: str = "ts") -> dict[str, Column]:
    """Demand-model calendar: Monday is day 0 and Sunday day 6 (`weekday`)."""
    t = F.col(ts)
    return {
        "hour": F.hour(t),
        "day_of_week": F.weekday(t),
        "month": F.month(t),
        "is_weekend": F.when(F.weekday(t) >= 5, 1).otherwise(0),
    }


def wall_clock(value) -> Column:
    """A Python datetime as a wall-clock (NTZ) literal, built from its parts
    so that neither the session's nor the Python process's time zone can
    shift it."""
    seconds = value.second + value.microsecond / 1_000_000
    return F.make_timestamp_ntz(
        F.lit(value.year), F.lit(value.month), F.lit(value.day), F.lit(value.hour), F.lit(value.minute),
        F.lit(seconds).cast("decimal(8,6)"),
    )
