"""Nearest places in a place list of any size.

Places are cut into strips by longitude and these into tiles of about equal
count, which don't overlap and are small where places are dense. Each distinct
point visits the tile around it first. The distance found there rules out all
tiles that lie farther away; most points are then done, and the others visit
the few tiles left. The best of a point's visits wins, which is exact.

Tiles hold some thousands of places, so few points lie near the edge of one and
have to visit another. The outlines of the tiles are all that is gathered or
sent to every task. Points are taken in blocks that lie close together, so each
is compared with the outlines, and in a tile with the places, around its block
alone. A tile that many points visit is dealt to several groups, each of
bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Visits that one group takes, points of a block, and places of a tile unless the list is very short or long.
GROUP_VISITS, BLOCK, TILE_PLACES = 20_000, 256, 4096
#: Slack for rounding when a tile is ruled out.
SLACK = 1 + 1e-9


@dataclass(frozen=True)
class PlaceTiles:
    """The place list with its ``tile`` numbers, and each tile's number and outline."""

    places: DataFrame
    numbers: np.ndarray
    low: np.ndarray
    high: np.ndarray


def tile_places(places: DataFrame, n_places: int) -> PlaceTiles:
    """Cut a list of ``n_places`` places (place_id, name, cc, lat, lon) into tiles: strips by longitude, then pieces by latitude."""
    size = max(64, min(TILE_PLACES, n_places // 64), isqrt(n_places))
    strips = isqrt(n_places // size) or 1
    edges = places.approxQuantile("lon", [i / strips for i in range(1, strips)], 0.1 / strips) if strips > 1 else []
    strip = F.size(F.filter(F.array(*[F.lit(e) for e in edges]), lambda e: e < F.col("lon"))) if edges else F.lit(0)
    order = ["strip", "lat", "place_id"]
    ordered = places.select("place_id", "name", "cc", "lat", "lon", strip.alias("strip")).repartitionByRange(*order).sortWithinPartitions(*order)
    # The ids are consecutive within a partition, and those of two partitions far apart.
    tile = F.floor(F.monotonically_increasing_id() / size) * strips + F.col("strip")
    tiled = ordered.withColumn("tile", tile).drop("strip").checkpoint()
    outlines = tiled.groupBy("tile").agg(F.min("lat"), F.min("lon"), F.max("lat"), F.max("lon")).collect()
    numbers, *edges = (np.array(column) for column in zip(*outlines, strict=True))
    return PlaceTiles(tiled, numbers, np.stack(edges[:2]), np.stack(edges[2:]))


def close_blocks(points: np.ndarray) -> Iterator[np.ndarray]:
    """Positions of all points in blocks that lie close together, by halving them along their longer side."""
    waiting = [np.arange(points.shape[1])] if points.size else []
    while waiting:
        some = waiting.pop()
        if len(some) <= BLOCK:
            yield some
            continue
        part = points.take(some, axis=1)
        side = part[(part.max(axis=1) - part.min(axis=1)).argmax()]
        order, half = side.argpartition(len(some) // 2), len(some) // 2
        waiting += [some[order[:half]], some[order[half:]]]


def nearest_positions(points: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point, the position of its nearest place, the first of equally near ones, and the squared distance."""
    around = tiles_around(points, places, places)
    north, east = points[:, :, None] - places.take(around, axis=1)[:, None]
    distances = north * north + east * east
    best = distances.argmin(axis=1)
    return around[best], distances[np.arange(len(best)), best]


def tiles_around(points: np.ndarray, low: np.ndarray, high: np.ndarray, dist2: float | None = None) -> np.ndarray:
    """Positions of the tiles that can hold the nearest place of any of these points, or places within ``dist2`` of one."""
    least, most = points.min(axis=1)[:, None], points.max(axis=1)[:, None]
    gap = np.maximum(np.maximum(low - most, least - high), 0)
    if dist2 is None:
        reach = np.maximum(high - least, most - low)
        dist2 = (reach * reach).sum(axis=0).min()
    return np.flatnonzero((gap * gap).sum(axis=0) <= dist2 * SLACK)


def first_tiles(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each point, the position of the tile that lies around it or closest to it, of several the one sure to hold the closest place."""
    around = tiles_around(points, low, high)
    at = points[:, :, None]
    below, above = low.take(around, axis=1)[:, None] - at, at - high.take(around, axis=1)[:, None]
    gap = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=0)
    # Every edge of an outline touches a place, so one lies no farther than the far end of the nearer edge.
    to_low, to_high = np.abs(below), np.abs(above)
    near, far = np.minimum(to_low, to_high) ** 2, np.maximum(to_low, to_high) ** 2
    sure = np.minimum(near[0] + far[1], near[1] + far[0])
    return around[np.where(gap == gap.min(axis=1)[:, None], sure, np.inf).argmin(axis=1)]


def tiles_within(points: np.ndarray, dist2: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a point and a tile, by position and in the order of points, where the tile can hold a place within the point's ``dist2``."""
    around = tiles_around(points, low, high, dist2.max())
    at = points[:, :, None]
    gap = np.maximum(np.maximum(low.take(around, axis=1)[:, None] - at, at - high.take(around, axis=1)[:, None]), 0)
    point, tile = np.nonzero((gap * gap).sum(axis=0) <= dist2[:, None] * SLACK)
    return point, around[tile]


def visited(visits: DataFrame, tiles: PlaceTiles, first: bool) -> DataFrame:
    """lat, lon, place_id, name, cc and dist2 of the nearest place in the tile of each visit (lat, lon, tile).

    After the ``first`` visit, ``others`` lists the tiles that can hold a place as near as the one found.
    """
    numbers, low, high = tiles.numbers, tiles.low, tiles.high

    def choose(key, points: pa.Table, places: pa.Table) -> pa.Table:
        places = places.sort_by("place_id")  # the first of equally near places is the one with the lowest id
        spots = np.stack([places["lat"].to_numpy(), places["lon"].to_numpy()])
        at = np.stack([points["lat"].to_numpy(), points["lon"].to_numpy()])
        n = at.shape[1]
        order, others = [np.arange(0)], [numbers[:0]]
        best, dist2, counts = np.zeros(n, np.int64), np.zeros(n), np.zeros(n, np.int64)
        with np.errstate(over="ignore"):
            for some in close_blocks(at):
                order.append(some)
                best[some], dist2[some] = nearest_positions(at.take(some, axis=1), spots)
                if first:
                    point, tile = tiles_within(at.take(some, axis=1), dist2[some], low, high)
                    other = numbers[tile] != key[0].as_py()
                    counts[some] = np.bincount(point[other], minlength=len(some))
                    others.append(numbers[tile[other]])
        # The points now take the order of the blocks, as their other tiles do.
        order = np.concatenate(order)
        at, best, dist2, counts = at[:, order], best[order], dist2[order], counts[order]
        found = places.select(["place_id", "name", "cc"]).take(pa.array(best))
        columns = {"lat": at[0], "lon": at[1], "dist2": dist2, **{c: found[c] for c in found.column_names}}
        if first:
            bounds = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
            columns["others"] = pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(others), pa.int64()))
        return pa.table(columns)

    # One row for each tile, as in the outlines gathered before.
    groups = F.broadcast(visits.groupBy("tile").agg(F.ceil(F.count("*") / GROUP_VISITS).alias("groups")))
    dealt = visits.join(groups, "tile").withColumn("part", F.pmod(F.xxhash64("lat", "lon"), "groups")).drop("groups")
    held = tiles.places.join(groups, "tile").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1))).drop("groups")
    schema = "lat double, lon double, dist2 double, place_id long, name string, cc string" + ", others array<long>" * first
    return dealt.groupBy("tile", "part").cogroup(held.groupBy("tile", "part")).applyInArrow(choose, schema)


def nearest_in_tiles(points: DataFrame, tiles: PlaceTiles) -> DataFrame:
    """lat, lon, place_id, name, cc and dist2 of the nearest place of every distinct point (lat, lon)."""
    numbers, low, high = tiles.numbers, tiles.low, tiles.high

    def visit(batches):
        for batch in batches:
            whole = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            whole = whole.compress(~np.isnan(whole).any(axis=0), axis=1)
            tile = np.zeros(whole.shape[1], np.int64)
            with np.errstate(over="ignore"):
                for some in close_blocks(whole):
                    tile[some] = numbers[first_tiles(whole.take(some, axis=1), low, high)]
            yield pa.RecordBatch.from_arrays([whole[0], whole[1], tile], names=["lat", "lon", "tile"])

    first = visited(points.select("lat", "lon").mapInArrow(visit, "lat double, lon double, tile long").checkpoint(), tiles, first=True).checkpoint()
    more = visited(first.select("lat", "lon", F.explode("others").alias("tile")), tiles, first=False)
    done = F.size("others") == 0
    best = (
        first.where(~done).drop("others").unionByName(more)
        .groupBy("lat", "lon").agg(F.min(F.struct("dist2", "place_id", "name", "cc")).alias("best"))
    )
    return first.where(done).drop("others").unionByName(best.select("lat", "lon", "best.*"))
