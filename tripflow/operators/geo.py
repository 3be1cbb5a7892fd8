"""Reverse geocoding: the nearest place of every point, exactly.

Nearest means least squared planar distance in degrees,
``(lat - place.lat)^2 + (lon - place.lon)^2``, with no wrap at the antimeridian
and no distance cap; an exactly equal distance goes to the lower place_id.

The place list is small and fixed, while points grow with the trip data, so
the join never shuffles points. For each grid resolution ``h`` the places are
bucketed into cells of ``h`` degrees, and every cell gets the places of its
3x3 block as one array. A point looks up its own cell with an equi-join
against that index and takes the best candidate of the array. A place outside
the block is at least ``h`` away, so the winner is accepted only when it is
closer than ``h``; otherwise the point tries the next, coarser resolution, and
points still open at the end are compared with the whole list. Every point
therefore gets the exact answer, and each row joins at most one index row per
level, so row counts never change.

When the place list is within ``max_broadcast_places`` the indexes are
broadcast and the whole lookup runs inside the map stage of the points. For a
larger list the distinct points alone are resolved, by
:mod:`tripflow.operators.tiles`, and then joined to the rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.operators.tiles import nearest_in_tiles, tile_places

# Cell sizes in degrees, finest first. Each level resolves the points whose
# nearest place lies within one cell size; the rest fall through.
DEFAULT_LEVELS = (1.0 / 32.0, 1.0 / 8.0, 1.0, 8.0)
# Largest place list that is broadcast to every task: each level holds nine
# copies of every place, so 100,000 places make about 22 MB per level.
DEFAULT_MAX_BROADCAST_PLACES = 100_000
# Points beyond this many degrees skip the grid and go straight to the full list.
_GRID_LIMIT = 1.0e12
# Accept a winner only when it is clearly inside the cell size, so rounding in
# the cell arithmetic can never accept a wrong place.
_GUARD = 1.0 - 1.0e-9
# Points joined to their rows without a shuffle. Every point that more than a
# thousandth of the rows share is among the thousand with the most rows.
HOT_POINTS = 1000


# Column names of the index tables. The same names are used for every lookup,
# so the lookups of both trip ends read identical index plans and Spark
# broadcasts each index once.
_CI, _CJ = "_tf_cell_i", "_tf_cell_j"
_LATS, _LONS, _IDS = "_tf_lats", "_tf_lons", "_tf_ids"
_PID, _NAME, _CC = "_tf_place_id", "_tf_place_name", "_tf_place_cc"
_WIN, _DISTS, _MIN = "_tf_level_winner", "_tf_dists", "_tf_min"


@dataclass(frozen=True)
class PlaceIndex:
    """A way to find nearest places: candidate arrays for one DataFrame per grid level, or ``search``.

    ``search`` takes distinct points (lat, lon) and returns them with
    place_id, name, cc and dist2. ``found`` has such points already, with the
    number of rows at each.
    """

    levels: tuple[float, ...] = ()
    grids: tuple[DataFrame, ...] = ()
    everything: DataFrame | None = None
    names: DataFrame | None = None
    empty: bool = False
    search: Callable[[DataFrame], DataFrame] | None = None
    found: DataFrame | None = None


def _candidates(grouped) -> DataFrame:
    """Per cell: latitudes, longitudes and ids of its candidates, ordered by place_id.

    Parallel arrays of primitives keep the per-point scan free of object
    allocation; the id order makes the first of equally near candidates the
    one with the lower place_id.
    """
    ordered = F.array_sort(F.collect_list(F.struct("place_id", "lat", "lon")))
    return grouped.agg(ordered.alias("_c")).select(
        _CI,
        _CJ,
        F.transform("_c", lambda c: c["lat"]).alias(_LATS),
        F.transform("_c", lambda c: c["lon"]).alias(_LONS),
        F.transform("_c", lambda c: c["place_id"]).alias(_IDS),
    )


def build_place_index(
    places: DataFrame,
    levels: tuple[float, ...] = DEFAULT_LEVELS,
    max_broadcast_places: int = DEFAULT_MAX_BROADCAST_PLACES,
) -> PlaceIndex:
    """Index a place list ``(place_id, name, cc, lat, lon)`` for nearest lookups.

    Counts the places once to decide whether the indexes may be broadcast.
    """
    slim = places.select("place_id", "lat", "lon")
    n_places = slim.count()
    if n_places > max_broadcast_places:
        return PlaceIndex(search=partial(nearest_in_tiles, tiles=tile_places(places, n_places)))
    grids = []
    offsets = [(di, dj) for di in (-1, 0, 1) for dj in (-1, 0, 1)]
    for h in levels:
        ci = F.floor(F.col("lat") / F.lit(h))
        cj = F.floor(F.col("lon") / F.lit(h))
        block = F.array(*[F.struct((ci + di).alias("ci"), (cj + dj).alias("cj")) for di, dj in offsets])
        exploded = slim.where((F.abs("lat") < _GRID_LIMIT) & (F.abs("lon") < _GRID_LIMIT)).select(
            F.explode(block).alias("cell"), "place_id", "lat", "lon"
        )
        grids.append(_candidates(exploded.groupBy(F.col("cell.ci").alias(_CI), F.col("cell.cj").alias(_CJ))))
    # The last level holds every place under one key. The key is computed from
    # the data, not a literal, so the lookup stays an equi-join.
    zero = (F.col("place_id") * 0).cast("long")
    everything = _candidates(slim.groupBy(zero.alias(_CI), zero.alias(_CJ)))
    names = places.select(F.col("place_id").alias(_PID), F.col("name").alias(_NAME), F.col("cc").alias(_CC))
    return PlaceIndex(
        levels=tuple(levels),
        grids=tuple(grids),
        everything=everything,
        names=names,
        empty=n_places == 0,
    )


def with_nearest_place(
    df: DataFrame, lat: str, lon: str, index: PlaceIndex, prefix: str
) -> DataFrame:
    """Add ``{prefix}_place_id`` and ``{prefix}_dist2`` for the point (lat, lon).

    Rows without a point, and all rows when the place list is empty, get NULL.
    Rows are neither added nor dropped.
    """
    best_col = f"{prefix}_best"
    if index.empty:
        return df.withColumn(f"{prefix}_place_id", F.lit(None).cast("long")).withColumn(
            f"{prefix}_dist2", F.lit(None).cast("double")
        )
    out = df.withColumn(best_col, F.lit(None).cast("struct<dist2:double,place_id:bigint>"))
    plat, plon = F.col(lat), F.col(lon)
    on_grid = plat.isNotNull() & (F.abs(plat) < _GRID_LIMIT) & (F.abs(plon) < _GRID_LIMIT)
    stages = [(h, g) for h, g in zip(index.levels, index.grids)] + [(None, index.everything)]
    best = F.col(best_col)
    for h, grid in stages:
        open_row = best.isNull()
        if h is None:
            key_i = F.when(open_row & plat.isNotNull(), F.lit(0).cast("long"))
            key_j = key_i
        else:
            key_i = F.when(open_row & on_grid, F.floor(plat / F.lit(h)))
            key_j = F.when(open_row & on_grid, F.floor(plon / F.lit(h)))
        out = out.withColumns({_CI: key_i, _CJ: key_j}).join(F.broadcast(grid), on=[_CI, _CJ], how="left")
        # Distances are computed once per candidate, in their own projection;
        # the first position of the least distance names the winner, which is
        # kept only when it is closer than the cell size.
        dists = F.zip_with(F.col(_LATS), F.col(_LONS), lambda a, b: (plat - a) * (plat - a) + (plon - b) * (plon - b))
        out = out.withColumn(_DISTS, dists).drop(_LATS, _LONS, _CI, _CJ)
        least = F.array_min(_DISTS)
        winner = F.struct(least.alias("dist2"), F.element_at(_IDS, F.array_position(_DISTS, least).cast("int")).alias("place_id"))
        accept = least.isNotNull() if h is None else least < F.lit(h * h * _GUARD)
        out = out.withColumn(best_col, F.coalesce(best, F.when(accept, winner))).drop(_IDS, _DISTS)
    return out.withColumns(
        {f"{prefix}_place_id": best["place_id"], f"{prefix}_dist2": best["dist2"]}
    ).drop(best_col)


def with_place_names(df: DataFrame, index: PlaceIndex, prefix: str) -> DataFrame:
    """Add ``{prefix}_name`` and ``{prefix}_cc`` for ``{prefix}_place_id``."""
    keyed = df.withColumnRenamed(f"{prefix}_place_id", _PID)
    named = keyed.join(F.broadcast(index.names), on=_PID, how="left")
    return named.withColumnsRenamed({_PID: f"{prefix}_place_id", _NAME: f"{prefix}_name", _CC: f"{prefix}_cc"})


def nearest_place(points: DataFrame, index: PlaceIndex) -> DataFrame:
    """For a DataFrame of distinct ``(lat, lon)`` points: the place_id, name, cc and
    dist2 of each point's nearest place."""
    if index.search:
        return index.search(points)
    found = with_nearest_place(points, "lat", "lon", index, "p")
    named = with_place_names(found, index, "p")
    return named.select(
        "lat",
        "lon",
        F.col("p_place_id").alias("place_id"),
        F.col("p_name").alias("name"),
        F.col("p_cc").alias("cc"),
        F.col("p_dist2").alias("dist2"),
    )


def attach_places(df: DataFrame, lat: str, lon: str, found: DataFrame, prefix: str) -> DataFrame:
    """Add ``{prefix}_place_id``, ``_dist2``, ``_name`` and ``_cc`` from resolved points to the rows of ``df``.

    ``found`` has one row per point (lat, lon), with its places and ``n``, the
    number of rows at the point. The points with the most rows are sent to all
    tasks. The other rows are shuffled by point, and rows that need nothing
    more, by a hash of their own, so no key gathers many rows.
    """
    values = F.struct("place_id", "dist2", "name", "cc")
    known = found.select(F.col("lat").alias("_p_lat"), F.col("lon").alias("_p_lon"), values.alias("_p"), "n")
    hot = known.orderBy(F.desc("n"), "_p_lat", "_p_lon").limit(HOT_POINTS)
    hot = hot.select(F.col("_p_lat").alias("_h_lat"), F.col("_p_lon").alias("_h_lon"), F.col("_p").alias("_h"))
    out = df.join(F.broadcast(hot), (F.col(lat) == F.col("_h_lat")) & (F.col(lon) == F.col("_h_lon")), "left")
    still_open = F.col("_h").isNull() & F.col(lat).isNotNull() & F.col(lon).isNotNull()
    spread = F.when(still_open, F.xxhash64(lat, lon)).otherwise(F.xxhash64(*df.columns))
    out = out.withColumns({"_o_lat": F.when(still_open, F.col(lat)), "_o_lon": F.when(still_open, F.col(lon)), "_spread": spread})
    known = known.drop("n").withColumn("_p_spread", F.xxhash64("_p_lat", "_p_lon"))
    same = (F.col("_o_lat") == F.col("_p_lat")) & (F.col("_o_lon") == F.col("_p_lon")) & (F.col("_spread") == F.col("_p_spread"))
    place = F.coalesce("_h", "_p")
    added = [place[c].alias(f"{prefix}_{c}") for c in ("place_id", "dist2", "name", "cc")]
    return out.join(known, same, "left").select(*df.columns, *added)


def with_places(df: DataFrame, points: dict[str, tuple[str, str]], index: PlaceIndex) -> DataFrame:
    """Add ``{prefix}_place_id``, ``_dist2``, ``_name`` and ``_cc`` for each prefix's point (lat, lon).

    An index with a search of its own is asked once for each distinct point of all prefixes.
    """
    if not index.search:
        for prefix, (lat, lon) in points.items():
            df = with_place_names(with_nearest_place(df, lat, lon, index, prefix), index, prefix)
        return df
    found = index.found or search_points(df, points, index).found
    for prefix, (lat, lon) in points.items():
        df = attach_places(df, lat, lon, found, prefix)
    return df


def search_points(df: DataFrame, points: dict[str, tuple[str, str]], index: PlaceIndex) -> PlaceIndex:
    """``index`` with the places of all points (lat, lon) of ``df`` found, if it has a search of its own."""
    if not index.search:
        return index
    ends = F.array(*[F.struct(F.col(lat).alias("lat"), F.col(lon).alias("lon")) for lat, lon in points.values()])
    # Kept, as the search and the join below both read the points and parsing the rows costs more than they hold.
    counted = point_counts(df.select(F.explode(ends).alias("pt")).select("pt.lat", "pt.lon")).checkpoint()
    return replace(index, found=index.search(counted).join(counted, ["lat", "lon"]).checkpoint())


def point_counts(points: DataFrame) -> DataFrame:
    """lat, lon and ``n``, the number of rows, of each distinct point that isn't NULL."""
    return points.where("lat IS NOT NULL AND lon IS NOT NULL").groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n"))


def distinct_points(df: DataFrame, point_columns: list[str]) -> DataFrame:
    """The distinct non-NULL points over several ``struct<lat, lon>`` columns.

    Partial aggregation collapses repeated points, such as a busy hub, inside
    each task before the shuffle.
    """
    ends = F.explode(F.array(*[F.col(c) for c in point_columns])).alias("pt")
    return (
        df.select(ends)
        .where(F.col("pt").isNotNull())
        .select(F.col("pt.lat").alias("lat"), F.col("pt.lon").alias("lon"))
        .distinct()
    )


def enrich_endpoints(
    df: DataFrame,
    index: PlaceIndex,
    ends: tuple[tuple[str, str], ...] = (("origin", "origin_point"), ("destination", "destination_point")),
) -> DataFrame:
    """Add ``{prefix}_city``, ``_country``, ``_latitude`` and ``_longitude``.

    ``ends`` pairs each prefix with a ``struct<lat, lon>`` point column. The
    latitude and longitude are the point itself, city and country the name
    and code of its nearest place. A row without a point keeps NULL in all
    four, and no row is added or dropped. Same-named columns are replaced.
    """
    out = df
    for prefix, point in ends:
        out = out.drop(f"{prefix}_city", f"{prefix}_country", f"{prefix}_latitude", f"{prefix}_longitude")
        out = out.withColumns({f"{prefix}_latitude": F.col(point)["lat"], f"{prefix}_longitude": F.col(point)["lon"]})
    out = with_places(out, {f"_{prefix}": (f"{prefix}_latitude", f"{prefix}_longitude") for prefix, _ in ends}, index)
    for prefix, _ in ends:
        out = out.withColumnsRenamed({f"_{prefix}_name": f"{prefix}_city", f"_{prefix}_cc": f"{prefix}_country"})
        out = out.drop(f"_{prefix}_place_id", f"_{prefix}_dist2")
    return out


def geocode_audit(trips: DataFrame, index: PlaceIndex) -> DataFrame:
    """region, trip_end, checked, mismatched: how often stored places are not the nearest.

    For each trip end with a stored point and city, the nearest place to the
    stored point is looked up again; a row is mismatched when the stored city
    or country differs from that place's name or code.
    """
    out = trips
    for prefix in ("origin", "destination"):
        has = F.col(f"{prefix}_latitude").isNotNull() & F.col(f"{prefix}_longitude").isNotNull() & F.col(f"{prefix}_city").isNotNull()
        out = out.withColumns(
            {f"_a_{prefix}_lat": F.when(has, F.col(f"{prefix}_latitude")), f"_a_{prefix}_lon": F.when(has, F.col(f"{prefix}_longitude"))}
        )
    out = with_places(out, {f"_a_{p}": (f"_a_{p}_lat", f"_a_{p}_lon") for p in ("origin", "destination")}, index)
    ends = []
    for prefix in ("origin", "destination"):
        checked = F.col(f"_a_{prefix}_lat").isNotNull()
        differs = ~F.col(f"{prefix}_city").eqNullSafe(F.col(f"_a_{prefix}_name")) | ~F.col(f"{prefix}_country").eqNullSafe(
            F.col(f"_a_{prefix}_cc")
        )
        ends.append(F.struct(F.lit(prefix).alias("trip_end"), checked.alias("checked"), (checked & differs).alias("mismatched")))
    cells = out.select("region", F.explode(F.array(*ends)).alias("e"))
    return cells.groupBy("region", F.col("e.trip_end").alias("trip_end")).agg(
        F.count(F.when(F.col("e.checked"), F.lit(1))).alias("checked"),
        F.count(F.when(F.col("e.mismatched"), F.lit(1))).alias("mismatched"),
    )
