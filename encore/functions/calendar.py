"""Calendar labels and parts of a timestamp, as JVM column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_quarter(ts: Column) -> Column:
    """Calendar year, a hyphen and the quarter digit, e.g. ``2021-3``; NULL stays NULL."""
    return F.concat(F.year(ts).cast("string"), F.lit("-"), F.quarter(ts).cast("string"))


def year_month(ts: Column) -> Column:
    """Calendar year and two-digit month, e.g. ``2022-01``; NULL stays NULL."""
    return F.date_format(ts, "yyyy-MM")


def quarter_index(ts: Column) -> Column:
    """Quarters since year 0, so consecutive quarters differ by one."""
    return F.year(ts) * 4 + F.quarter(ts) - 1


def month_index(ts: Column) -> Column:
    """Months since year 0, so consecutive months differ by one."""
    return F.year(ts) * 12 + F.month(ts) - 1


def day_of_week_from_sunday(ts: Column) -> Column:
    """0 for Sunday through 6 for Saturday."""
    return F.dayofweek(ts) - 1


def week_start(ts: Column) -> Column:
    """Midnight of the Monday on or before the timestamp, without time zone."""
    day = F.to_date(ts)
    monday = F.date_sub(day, (F.dayofweek(day) + 5) % 7)
    return F.to_timestamp_ntz(F.date_format(monday, "yyyy-MM-dd"), F.lit("yyyy-MM-dd"))


def wall_clock_as_utc(ts: Column) -> Column:
    """The instant whose UTC wall clock equals a timestamp without time zone.

    Event-time watermarks need instants; reading the wall clock as UTC keeps
    calendar days intact whatever the session time zone is.
    """
    return F.make_timestamp(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts),
        F.date_part(F.lit("SECOND"), ts), F.lit("UTC"),
    )
