"""Date and time column expressions.

All of them are independent of the session time zone: instants are converted
with an explicit zone and civil times are shifted explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEW_YORK = "America/New_York"


def iso_year(d: Column) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), d).cast("int")


def iso_week(d: Column) -> Column:
    return F.weekofyear(d).cast("int")


def iso_period(d: Column) -> Column:
    """ISO year x 100 + ISO week, as long."""
    return (iso_year(d) * 100 + iso_week(d)).cast("long")


def shift_hours(ts_ntz: Column, hours: int) -> Column:
    """Shift a civil time (timestamp without zone) by a fixed number of hours."""
    return ts_ntz + F.make_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(0), F.lit(hours))


def utc_civil_to_zone(ts_ntz: Column, zone: str) -> Column:
    """Read a civil time as UTC and return the civil time in ``zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts_ntz)


def instant_to_zone(ts: Column, zone: str) -> Column:
    """Civil time in ``zone`` of an instant (timestamp with zone)."""
    return F.convert_timezone(None, F.lit(zone), ts)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session zone."""
    return F.to_date(instant_to_zone(ts, "UTC"))


def lit_date(value) -> Column:
    """A date literal from ``'YYYY-MM-DD'``, a ``date`` or an existing column."""
    if isinstance(value, Column):
        return value
    return F.lit(str(value)).cast("date")


def utc_micros(ts_ntz: Column) -> Column:
    """Microseconds from 1970 to a civil time in UTC."""
    seconds = F.unix_date(F.to_date(ts_ntz)).cast("long") * 86400 + F.hour(ts_ntz) * 3600 + F.minute(ts_ntz) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), ts_ntz) * 1_000_000).cast("long")
