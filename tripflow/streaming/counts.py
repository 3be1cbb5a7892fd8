"""Running counts over trip rows as they arrive.

The counts are Structured Streaming aggregations: the checkpoint holds both
the progress through the source files and the running count of every group,
so a restart resumes without losing or double-counting rows. There is no
watermark, so rows for weeks seen long ago still update their week. Each
micro-batch writes the full, small result table in place of the previous one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripflow.functions.coords import with_point
from tripflow.functions.nulls import null_tokens_to_null
from tripflow.functions.timeparts import daily_rate, parse_departure, time_of_day, week_start
from tripflow.operators.geo import PlaceIndex, build_place_index, enrich_endpoints
from tripflow.plans.marts import ROUTE_MART_SCHEMA, WEEKLY_MART_SCHEMA
from tripflow.sources.tables import Warehouse
from tripflow.streaming.files import MAX_FILE_AGE


def weekly_region_counts(raw: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """region, week, trip_count over raw trip rows (streaming or not), apart for each value of the columns ``by``."""
    rows = raw.select(*by, null_tokens_to_null("region").alias("region"), parse_departure("datetime").alias("departure_time"))
    return rows.groupBy(*by, "region", week_start("departure_time").alias("week")).agg(F.count(F.lit(1)).alias("trip_count"))


def route_counts(raw: DataFrame, index: PlaceIndex, by: tuple[str, ...] = ()) -> DataFrame:
    """origin_city, destination_city, time_of_day, trip_count over raw trip rows, apart for each value of ``by``."""
    rows = raw.select(*by, "origin_coord", "destination_coord", parse_departure("datetime").alias("departure_time"))
    rows = with_point(with_point(rows, "origin_coord", "origin_point"), "destination_coord", "destination_point")
    rows = enrich_endpoints(rows, index)
    return rows.groupBy(
        *by, "origin_city", "destination_city", time_of_day("departure_time").alias("time_of_day")
    ).agg(F.count(F.lit(1)).alias("trip_count"))


class ReplaceResult:
    """foreachBatch body: store the complete result table of the micro-batch."""

    def __init__(self, warehouse: Warehouse, table: str, schema: T.StructType):
        self.warehouse, self.table, self.schema = warehouse, table, schema

    def __call__(self, result: DataFrame, batch_id: int) -> None:
        if "avg_trips_per_day" in self.schema.fieldNames():
            result = result.withColumn("avg_trips_per_day", daily_rate(F.col("trip_count")))
        self.warehouse.overwrite(self.table, result, self.schema)


def _start(counts: DataFrame, warehouse: Warehouse, table: str, schema: T.StructType, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(ReplaceResult(warehouse, table, schema))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def read_raw_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
    max_file_age: str = MAX_FILE_AGE,
) -> DataFrame:
    """A folder of Parquet files of raw trip rows, read as they arrive.

    Files dated more than ``max_file_age`` before the newest one are not read.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", max_file_age)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def start_weekly_region_counts(
    raw_stream: DataFrame, warehouse: Warehouse, checkpoint: str, table: str = "weekly_region_counts", available_now: bool = True
) -> StreamingQuery:
    """Keep ``table`` equal to the weekly region counts of every row seen so far."""
    return _start(weekly_region_counts(raw_stream), warehouse, table, WEEKLY_MART_SCHEMA, checkpoint, available_now)


def start_route_counts(
    raw_stream: DataFrame,
    places: DataFrame | PlaceIndex,
    warehouse: Warehouse,
    checkpoint: str,
    table: str = "route_counts",
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``table`` equal to the route counts of every row seen so far."""
    index = places if isinstance(places, PlaceIndex) else build_place_index(places)
    return _start(route_counts(raw_stream, index), warehouse, table, ROUTE_MART_SCHEMA, checkpoint, available_now)
