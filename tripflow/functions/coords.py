"""Coordinate text to points.

Trip files give a point either as WKT text, ``POINT (<lon> <lat>)`` with the
longitude first, or as a ``<lat>,<lon>`` pair with the latitude first. The
rule, applied to a whole column at once:

1. The text starts, with nothing before it, with upper-case ``POINT``,
   optional white space, ``(``, a run of digits, ``.`` and ``-``, white space,
   a second such run, then ``)``. Anything after ``)`` is ignored. The first
   run is the longitude, the second the latitude; a run that is not a number
   (``1.2.3``, ``-``) gives no point.
2. Otherwise, text holding a comma must split into exactly two fields, each,
   trimmed of white space, a decimal number with optional sign, fraction and
   exponent. The first is the latitude.
3. Anything else gives no point. Non-finite values give no point; there is no
   range check. ``-0.0`` is stored as ``0.0`` so equal points compare equal.

Everything is a native Spark expression, so parsing stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions.nulls import null_tokens_to_null

# Rule 1: upper-case POINT at the very start, two runs of digits, '.' and '-'.
WKT_PATTERN = r"^POINT\s*\(([0-9.\-]+)\s+([0-9.\-]+)\)"
# Both runs of rule 1 with the white space between them.
WKT_RUNS_PATTERN = r"^POINT\s*\(([0-9.\-]+\s+[0-9.\-]+)\)"
# A run of rule 1 that is a number: optional minus, digits with at most one point.
WKT_NUMBER_PATTERN = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# A field of rule 2: optional sign, digits with at most one point, optional exponent.
PAIR_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Leading and trailing white space of a pair field.
EDGE_SPACE_PATTERN = r"^\s+|\s+$"
# The characters that count as white space in these patterns.
SPACES = " \t\n\x0b\f\r"

_MAX_FINITE = 1.7976931348623157e308


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _finite(x: Column) -> Column:
    # NaN fails the comparison, so it is not finite either.
    return F.abs(x) <= F.lit(_MAX_FINITE)


def _unsigned_zero(x: Column) -> Column:
    return F.when(x == 0.0, F.lit(0.0)).otherwise(x)


def _wkt_parts(t: Column) -> tuple[Column, Column, Column]:
    matched = t.rlike(WKT_PATTERN)
    lon_text = F.regexp_extract(t, WKT_PATTERN, 1)
    lat_text = F.regexp_extract(t, WKT_PATTERN, 2)
    lon = F.when(lon_text.rlike(WKT_NUMBER_PATTERN), lon_text.try_cast("double"))
    lat = F.when(lat_text.rlike(WKT_NUMBER_PATTERN), lat_text.try_cast("double"))
    return matched, lat, lon


def _pair_parts(t: Column) -> tuple[Column, Column, Column]:
    has_comma = F.instr(t, ",") > 0
    fields = F.split(t, ",", -1)
    first = F.regexp_replace(F.get(fields, 0), EDGE_SPACE_PATTERN, "")
    second = F.regexp_replace(F.get(fields, 1), EDGE_SPACE_PATTERN, "")
    well_formed = (
        (F.size(fields) == 2) & first.rlike(PAIR_NUMBER_PATTERN) & second.rlike(PAIR_NUMBER_PATTERN)
    )
    lat = F.when(well_formed, first.try_cast("double"))
    lon = F.when(well_formed, second.try_cast("double"))
    return has_comma, lat, lon


def _point_parts(text: Column | str) -> tuple[Column, Column, Column, Column]:
    """(wkt matched, has comma, lat, lon); lat and lon NULL without a point."""
    t = _col(text)
    wkt, wkt_lat, wkt_lon = _wkt_parts(t)
    comma, pair_lat, pair_lon = _pair_parts(t)
    lat = F.when(wkt, wkt_lat).when(comma, pair_lat)
    lon = F.when(wkt, wkt_lon).when(comma, pair_lon)
    ok = lat.isNotNull() & lon.isNotNull() & _finite(lat) & _finite(lon)
    return wkt, comma, F.when(ok, _unsigned_zero(lat)), F.when(ok, _unsigned_zero(lon))


def parse_point(text: Column | str) -> Column:
    """``struct<lat double, lon double>`` for coordinate text, NULL without a point."""
    _, _, lat, lon = _point_parts(text)
    return F.when(lat.isNotNull(), F.struct(lat.alias("lat"), lon.alias("lon")))


# Formats reported by the coordinate profile.
COORD_FORMATS = ["missing", "wkt", "pair", "malformed", "unrecognised"]


def coord_format(text: Column | str) -> Column:
    """Which form coordinate text takes.

    ``missing`` for NULL, empty text or a trip-file null token; ``wkt`` or
    ``pair`` when rule 1 or rule 2 gives a point; ``malformed`` when rule 1
    matches or the text has a comma yet no point results; ``unrecognised``
    for any other text.
    """
    t = _col(text)
    wkt, comma, lat, _ = _point_parts(t)
    return (
        F.when(null_tokens_to_null(t).isNull(), F.lit("missing"))
        .when(wkt & lat.isNotNull(), F.lit("wkt"))
        .when(lat.isNotNull(), F.lit("pair"))
        .when(wkt | comma, F.lit("malformed"))
        .otherwise(F.lit("unrecognised"))
    )


def with_point(df, text: str, out: str, format_col: str | None = None):
    """Add ``out``, the ``struct<lat, lon>`` point of column ``text`` (NULL without one).

    The same rule as :func:`parse_point`, computed in successive projections so
    that every regular expression runs once per row: Spark does not share
    subexpressions across the branches of a conditional, and one nested
    expression would repeat them. With ``format_col`` the text's form (as in
    :func:`coord_format`) is added too.
    """
    t = F.col(text)
    p = f"_tf_{out}"
    # Rule 1 takes no other text than that starting with POINT, and such text is never a pair.
    wkt_like = F.coalesce(t.startswith("POINT"), F.lit(False))
    split = df.withColumns(
        {
            f"{p}_runs": F.when(wkt_like, F.regexp_extract(t, WKT_RUNS_PATTERN, 1)),
            f"{p}_comma": F.coalesce(F.contains(t, F.lit(",")), F.lit(False)),
            f"{p}_fields": F.when(~wkt_like, F.split(t, ",", -1)),
        }
    )
    runs, fields, trim = F.col(f"{p}_runs"), F.col(f"{p}_fields"), F.lit(SPACES)
    stage1 = split.withColumns(
        {
            f"{p}_wkt": F.coalesce(runs != "", F.lit(False)),
            f"{p}_ab": F.split(runs, r"\s+", -1),
            f"{p}_f1": F.when(F.size(fields) == 2, F.btrim(F.get(fields, F.lit(0)), trim)),
            f"{p}_f2": F.when(F.size(fields) == 2, F.btrim(F.get(fields, F.lit(1)), trim)),
        }
    )
    wkt, comma = F.col(f"{p}_wkt"), F.col(f"{p}_comma")
    ab, f1, f2 = (F.col(f"{p}_{k}") for k in ("ab", "f1", "f2"))
    # A point needs both numbers, so each is checked alone. Of digits, '.' and '-' alone, the cast takes just what is a number.
    a, b = (F.get(ab, F.lit(i)).try_cast("double") for i in (0, 1))
    stage2 = stage1.withColumns(
        {
            f"{p}_lat": F.when(wkt, b).when(f1.rlike(PAIR_NUMBER_PATTERN), f1.try_cast("double")),
            f"{p}_lon": F.when(wkt, a).when(f2.rlike(PAIR_NUMBER_PATTERN), f2.try_cast("double")),
        }
    )
    lat, lon = F.col(f"{p}_lat"), F.col(f"{p}_lon")
    ok = F.coalesce(_finite(lat) & _finite(lon), F.lit(False))
    stage3 = stage2.withColumn(f"{p}_ok", ok)
    point = F.when(F.col(f"{p}_ok"), F.struct(_unsigned_zero(lat).alias("lat"), _unsigned_zero(lon).alias("lon")))
    added = {out: point}
    if format_col:
        added[format_col] = (
            F.when(null_tokens_to_null(t).isNull(), F.lit("missing"))
            .when(wkt & F.col(f"{p}_ok"), F.lit("wkt"))
            .when(F.col(f"{p}_ok"), F.lit("pair"))
            .when(wkt | comma, F.lit("malformed"))
            .otherwise(F.lit("unrecognised"))
        )
    temps = [f"{p}_{k}" for k in ("runs", "fields", "wkt", "ab", "comma", "f1", "f2", "lat", "lon", "ok")]
    return stage3.withColumns(added).drop(*temps)


def with_points(df, columns: dict[str, str]):
    """Add several points at once: ``{out: text column}``."""
    for out, text in columns.items():
        df = with_point(df, text, out)
    return df


def point_from_wkt(text: Column | str) -> Column:
    """The point of rule 1 alone (WKT text, longitude first); NULL otherwise."""
    t = _col(text)
    wkt, lat, lon = _wkt_parts(t)
    ok = wkt & _finite(lat) & _finite(lon)
    return F.when(ok, F.struct(_unsigned_zero(lat).alias("lat"), _unsigned_zero(lon).alias("lon")))


def point_from_pair(text: Column | str) -> Column:
    """The point of rule 2 alone (``lat,lon`` text, latitude first); NULL otherwise."""
    t = _col(text)
    comma, lat, lon = _pair_parts(t)
    ok = comma & _finite(lat) & _finite(lon)
    return F.when(ok, F.struct(_unsigned_zero(lat).alias("lat"), _unsigned_zero(lon).alias("lon")))
