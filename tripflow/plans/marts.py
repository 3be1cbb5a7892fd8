"""The staging view and the two marts built from the trips table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.operators.analytics import route_counts, weekly_counts
from tripflow.schema import STAGING_COLUMNS, TRIPS_SCHEMA, TRIPS_COLUMNS
from tripflow.sources.tables import Warehouse

WEEKLY_MART_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("week", T.TimestampNTZType()),
        T.StructField("trip_count", T.LongType()),
        T.StructField("avg_trips_per_day", T.DoubleType()),
    ]
)
ROUTE_MART_SCHEMA = T.StructType(
    [
        T.StructField("origin_city", T.StringType()),
        T.StructField("destination_city", T.StringType()),
        T.StructField("time_of_day", T.StringType()),
        T.StructField("trip_count", T.LongType()),
    ]
)
ROUTE_KEYS = ("origin_city", "destination_city", "time_of_day")


def route_order() -> list[F.Column]:
    """The route mart's order: the three keys ascending by code point, NULLs last."""
    return [F.asc_nulls_last(k) for k in ROUTE_KEYS]


def stage_trips(trips: DataFrame) -> DataFrame:
    """Every trips row with each column cast to its type, in staging order."""
    return trips.select(*[F.col(c).cast(TRIPS_SCHEMA[c].dataType).alias(c) for c in STAGING_COLUMNS])


def mart_region_weekly(trips: DataFrame) -> DataFrame:
    """region, week, trip_count, avg_trips_per_day for every region and week with trips."""
    return weekly_counts(trips, ["region"])


def mart_od_time_of_day(trips: DataFrame) -> DataFrame:
    """origin_city, destination_city, time_of_day, trip_count, sorted by the three keys."""
    return route_counts(trips).orderBy(*route_order())


def _count_row(df: DataFrame, name: str, kind: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("object"), F.lit(kind).alias("kind"), "row_count"
    )


def refresh_marts(
    spark: SparkSession,
    warehouse: Warehouse,
    trips_table: str = "trips",
    view_name: str = "stg_trips",
) -> DataFrame:
    """Publish the staging view, then rebuild both marts from it.

    Each mart table is replaced whole, so a rerun gives the same contents.
    Returns object, kind and row_count for the view and the two tables.
    """
    trips = warehouse.read(trips_table, TRIPS_SCHEMA).select(*TRIPS_COLUMNS)
    stage_trips(trips).createOrReplaceTempView(view_name)
    staged = spark.table(view_name)
    warehouse.overwrite("mart_region_weekly", mart_region_weekly(staged), WEEKLY_MART_SCHEMA)
    warehouse.overwrite("mart_od_time_of_day", route_counts(staged), ROUTE_MART_SCHEMA)
    return (
        _count_row(spark.table(view_name), view_name, "view")
        .unionByName(_count_row(warehouse.read("mart_region_weekly", WEEKLY_MART_SCHEMA), "mart_region_weekly", "table"))
        .unionByName(
            _count_row(warehouse.read("mart_od_time_of_day", ROUTE_MART_SCHEMA), "mart_od_time_of_day", "table")
        )
    )
