"""Column expressions: null tokens, coordinate parsing and time parts."""

from tripflow.functions.coords import coord_format, parse_point, point_from_pair, point_from_wkt, with_point
from tripflow.functions.nulls import NULL_TOKENS, null_tokens_to_null
from tripflow.functions.timeparts import (
    TIME_OF_DAY_LABELS,
    daily_rate,
    departure_hour,
    parse_departure,
    time_of_day,
    week_start,
)

__all__ = [
    "NULL_TOKENS",
    "TIME_OF_DAY_LABELS",
    "coord_format",
    "daily_rate",
    "departure_hour",
    "null_tokens_to_null",
    "parse_departure",
    "parse_point",
    "point_from_pair",
    "point_from_wkt",
    "time_of_day",
    "week_start",
    "with_point",
]
