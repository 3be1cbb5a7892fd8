"""Keep both marts up to date from upload batches, reading each batch once.

A loader uploads every file in numbered batches and may upload a batch again,
which replaces all rows it brought before. Each refresh counts only the rows
that have just arrived and stores these counts by batch and upload. A small
register of uploads then tells which earlier counts are replaced. Their
difference to the new ones is added to the marts, so no refresh reads trip rows
of an earlier one.

A refresh that is run again after a stop writes its counts and its part of the
register over those of its first attempt, and leaves out a mart that already
carries its mark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripflow.functions.timeparts import daily_rate
from tripflow.operators.geo import PlaceIndex, build_place_index
from tripflow.plans.marts import ROUTE_KEYS, ROUTE_MART_SCHEMA, WEEKLY_MART_SCHEMA
from tripflow.sources.tables import LOAD_ID, Warehouse
from tripflow.streaming.counts import route_counts, weekly_region_counts

#: What identifies a batch, and one upload of it.
BATCH = ("file_id", "batch_no")
UPLOAD = (*BATCH, "upload_id")
REGISTER_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in UPLOAD])
WEEKLY_KEYS = ("region", "week")


def _counts_schema(mart: T.StructType, keys: tuple[str, ...]) -> T.StructType:
    return T.StructType([*REGISTER_SCHEMA.fields, *[mart[k] for k in keys], mart["trip_count"]])


def count_changes(register: DataFrame, refresh: str) -> DataFrame:
    """The uploads whose counts a refresh adds to the marts (sign 1) or takes out of them (sign -1).

    ``register`` has the uploads' columns and the refresh that brought them, in
    ``load_id``. Of each batch in this refresh, the greatest upload counts. It
    replaces the one that counted before, unless both are the same upload,
    whose rows arrived in parts.
    """
    new = F.col(LOAD_ID) == refresh
    touched = register.where(new).select(*BATCH).distinct()
    ranked = register.join(touched, list(BATCH), "left_semi").groupBy(*BATCH).agg(
        F.max("upload_id").alias("_newest"), F.max(F.when(~new, F.col("upload_id"))).alias("_before")
    )
    added = new & (F.col("upload_id") == F.col("_newest"))
    removed = ~new & (F.col("upload_id") == F.col("_before")) & (F.col("_before") < F.col("_newest"))
    signed = register.join(ranked, list(BATCH)).withColumn("sign", F.when(added, 1).when(removed, -1))
    return signed.where("sign IS NOT NULL").select(*UPLOAD, LOAD_ID, "sign")


class MartRefresh:
    """foreachBatch body: bring both marts up to date with newly arrived rows."""

    def __init__(self, warehouse: Warehouse, index: PlaceIndex, name: str):
        self.warehouse, self.index, self.name = warehouse, index, name
        warehouse.create_if_absent("mart_uploads", REGISTER_SCHEMA)
        for mart, schema, keys in (
            ("mart_region_weekly", WEEKLY_MART_SCHEMA, WEEKLY_KEYS),
            ("mart_od_time_of_day", ROUTE_MART_SCHEMA, ROUTE_KEYS),
        ):
            warehouse.create_if_absent(mart, schema)
            warehouse.create_if_absent(f"{mart}_counts", _counts_schema(schema, keys))

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        refresh = f"{self.name}-{batch_id:012d}"
        self.warehouse.replace_load("mart_uploads", rows.select(*UPLOAD).distinct(), REGISTER_SCHEMA, refresh)
        changes = count_changes(self.warehouse.read("mart_uploads", REGISTER_SCHEMA, with_load_id=True), refresh)
        weekly, routes = weekly_region_counts(rows, UPLOAD), route_counts(rows, self.index, UPLOAD)
        self._merge("mart_region_weekly", WEEKLY_MART_SCHEMA, WEEKLY_KEYS, weekly, changes, refresh)
        self._merge("mart_od_time_of_day", ROUTE_MART_SCHEMA, ROUTE_KEYS, routes, changes, refresh)

    def _merge(self, mart: str, schema: T.StructType, keys: tuple[str, ...], counts: DataFrame, changes: DataFrame, refresh: str) -> None:
        stored = self.warehouse.read(mart, schema, with_load_id=True)
        if not stored.where(F.col(LOAD_ID) == refresh).isEmpty():
            return
        by_upload = _counts_schema(schema, keys)
        self.warehouse.replace_load(f"{mart}_counts", counts, by_upload, refresh)
        # Counts lie in a folder per refresh, so Spark can skip the folders of refreshes without changed uploads.
        changed = self.warehouse.read(f"{mart}_counts", by_upload, with_load_id=True).join(changes, [*UPLOAD, LOAD_ID])
        both = stored.select(*keys, "trip_count").unionByName(changed.select(*keys, (F.col("trip_count") * F.col("sign")).alias("trip_count")))
        merged = both.groupBy(*keys).agg(F.sum("trip_count").alias("trip_count")).where("trip_count > 0")
        if "avg_trips_per_day" in schema.fieldNames():
            merged = merged.withColumn("avg_trips_per_day", daily_rate(F.col("trip_count")))
        self.warehouse.overwrite(mart, merged.withColumn(LOAD_ID, F.lit(refresh)), schema)


def start_mart_refresh(
    uploads: DataFrame,
    places: DataFrame | PlaceIndex,
    warehouse: Warehouse,
    checkpoint: str,
    name: str = "refresh",
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``mart_region_weekly`` and ``mart_od_time_of_day`` equal to a count over all rows in force.

    ``uploads`` is a stream of raw trip rows with file_id, batch_no and
    upload_id, none of them null. Of each batch (file_id, batch_no), the rows
    of its greatest upload_id are in force, in whatever order uploads arrive
    and however they are split into refreshes. Groups left without rows vanish.
    """
    index = places if isinstance(places, PlaceIndex) else build_place_index(places)
    writer = uploads.writeStream.foreachBatch(MartRefresh(warehouse, index, name)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()
