"""Keep the nearest place of every point once it is found, for all later loads.

Trips keep starting and ending at the same stops and hubs, so most points of a
load are known from earlier ones. The store is a table of points with their
places. A load takes known points from it and searches the place list for the
others alone, which are then added. When the place list has changed, all
stored points are looked up again before the store is used.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.operators.geo import PlaceIndex, build_place_index, nearest_place
from tripflow.sources.tables import Warehouse

POINTS_SCHEMA = T.StructType(
    [
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("place_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("cc", T.StringType()),
        T.StructField("dist2", T.DoubleType()),
        T.StructField("first_file_id", T.LongType()),
    ]
)
#: What the stored places were taken from: the number of places and a sum of their hashes.
PLACE_LIST_SCHEMA = T.StructType([T.StructField("places", T.LongType()), T.StructField("digest", T.DecimalType(38, 0))])


class PointStore:
    """The points table of a warehouse, kept in step with a place list. One load may write to it at a time."""

    def __init__(self, warehouse: Warehouse, places: DataFrame, table: str = "points"):
        self.warehouse, self.places, self.table = warehouse, places, table
        source = f"{table}_source"
        warehouse.create_if_absent(table, POINTS_SCHEMA)
        warehouse.create_if_absent(source, PLACE_LIST_SCHEMA)
        columns = ["place_id", "name", "cc", "lat", "lon"]
        digest = F.coalesce(F.sum(F.xxhash64(*columns).cast("decimal(38,0)")), F.lit(0)).cast("decimal(38,0)")
        current = places.agg(F.count(F.lit(1)).alias("places"), digest.alias("digest"))
        if warehouse.read(source, PLACE_LIST_SCHEMA).collect() != current.collect():
            if not self.read().isEmpty():
                # The list is marked as used last, so a run that breaks off here is simply repeated.
                warehouse.overwrite(table, self._look_up(self.read()), POINTS_SCHEMA)
            warehouse.overwrite(source, current, PLACE_LIST_SCHEMA)

    def read(self) -> DataFrame:
        return self.warehouse.read(self.table, POINTS_SCHEMA)

    @cached_property
    def _index(self) -> PlaceIndex:
        # Built when the first unknown point turns up.
        return build_place_index(self.places)

    def _look_up(self, points: DataFrame) -> DataFrame:
        found = nearest_place(points.select("lat", "lon"), self._index)
        return found.join(points.select("lat", "lon", "first_file_id"), ["lat", "lon"])

    def extend(self, points: DataFrame) -> int:
        """Look up and store the points the store lacks; returns their number.

        ``points`` has distinct points (lat, lon) and, where known,
        ``first_file_id``, the delivery that brought each of them first.
        """
        if "first_file_id" not in points.columns:
            points = points.withColumn("first_file_id", F.lit(None).cast("long"))
        unknown = points.join(self.read(), ["lat", "lon"], "left_anti").checkpoint()
        count = unknown.count()
        if count:
            self.warehouse.append(self.table, self._look_up(unknown), POINTS_SCHEMA)
        return count

    def resolve(self, points: DataFrame) -> DataFrame:
        """lat, lon, place_id, name, cc and dist2 of distinct points, unknown ones added to the store first."""
        self.extend(points.select("lat", "lon"))
        return self.read().drop("first_file_id").join(points.select("lat", "lon"), ["lat", "lon"], "left_semi")

    def index(self) -> PlaceIndex:
        """The store in place of a place list, for any load."""
        return PlaceIndex(search=self.resolve)


def first_deliveries_of_points(parsed: DataFrame) -> DataFrame:
    """lat, lon and first_file_id of the distinct points at both ends of parsed rows (file_id, arrived_at)."""
    end = F.explode(F.array("origin_point", "destination_point")).alias("point")
    first = F.min_by("file_id", F.struct("arrived_at", "file_id")).alias("first_file_id")
    points = parsed.select("file_id", "arrived_at", end).where("point IS NOT NULL")
    return points.groupBy(F.col("point.lat").alias("lat"), F.col("point.lon").alias("lon")).agg(first)
