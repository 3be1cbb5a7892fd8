"""Departure times and the parts derived from them.

Departures are wall-clock times without a zone, so every expression here works
on ``TIMESTAMP_NTZ`` and never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, a space or 'T', HH:mm:ss, optionally '.' and 1 to 6 fraction digits.
DEPARTURE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
_EDGE_SPACE = r"^\s+|\s+$"

# Time-of-day labels by hour: 0-5, 6-11, 12-17 and 18-23.
TIME_OF_DAY_LABELS = ["Late Night", "Morning", "Afternoon", "Evening"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_departure(text: Column | str) -> Column:
    """Departure text to ``TIMESTAMP_NTZ``; NULL unless it is a real local time.

    Surrounding white space is ignored. Other field orders, '/' dates, zone
    suffixes, a date alone, impossible dates and null tokens give NULL.
    """
    t = F.regexp_replace(_col(text), _EDGE_SPACE, "")
    return F.when(t.rlike(DEPARTURE_PATTERN), t.try_cast("timestamp_ntz"))


def week_start(ts: Column | str) -> Column:
    """00:00:00 of the Monday on or before the date, as ``TIMESTAMP_NTZ``."""
    return F.trunc(_col(ts).cast("date"), "week").cast("timestamp_ntz")


def departure_hour(ts: Column | str) -> Column:
    """Hour of the day, 0 to 23."""
    return F.hour(_col(ts))


def time_of_day(ts: Column | str) -> Column:
    """Late Night, Morning, Afternoon or Evening; NULL for a NULL time."""
    h = departure_hour(ts)
    late_night, morning, afternoon, evening = TIME_OF_DAY_LABELS
    return (
        F.when(h < 6, F.lit(late_night))
        .when(h < 12, F.lit(morning))
        .when(h < 18, F.lit(afternoon))
        .when(h < 24, F.lit(evening))
    )


def daily_rate(count: Column) -> Column:
    """A weekly count as trips per day: divided by 7, unrounded, for any week."""
    return (count / F.lit(7)).cast("double")


def timestamp_text(ts: Column | str) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` text, cut to the second."""
    return F.substring(_col(ts).cast("string"), 1, 19)
