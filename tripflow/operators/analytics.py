"""Questions asked of the trips table: filters, weekly averages, rankings.

All are built-in DataFrame operations. Aggregations run in two phases, so a
hot region collapses to one partial row per task before the shuffle; the
top-k and latest-row queries keep only their few rows per task before any
data moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.timeparts import daily_rate, time_of_day, week_start


def filter_region(trips: DataFrame, region: str) -> DataFrame:
    """Rows whose region equals ``region`` exactly; NULL never matches."""
    return trips.where(F.col("region") == F.lit(region))


def filter_datasource(trips: DataFrame, datasource: str) -> DataFrame:
    """Rows whose datasource equals ``datasource`` exactly; NULL never matches."""
    return trips.where(F.col("datasource") == F.lit(datasource))


def filter_bbox(trips: DataFrame, lat_min: float, lat_max: float, lon_min: float, lon_max: float) -> DataFrame:
    """Rows whose origin lies in the box, edges included.

    Only the origin is tested. Inverted bounds give no rows; the box never
    wraps the antimeridian. The bounds reach the Parquet scan as pushed filters.
    """
    lat, lon = F.col("origin_latitude"), F.col("origin_longitude")
    return trips.where(
        (lat >= F.lit(float(lat_min)))
        & (lat <= F.lit(float(lat_max)))
        & (lon >= F.lit(float(lon_min)))
        & (lon <= F.lit(float(lon_max)))
    )


def weekly_counts(trips: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, week, trip_count and avg_trips_per_day for every week with trips.

    week is the Monday 00:00:00 on or before the departure; NULL departures
    form a NULL week. NULL keys form their own groups.
    """
    grouped = trips.groupBy(*[F.col(k) for k in keys], week_start("departure_time").alias("week"))
    counted = grouped.agg(F.count(F.lit(1)).alias("trip_count"))
    return counted.withColumn("avg_trips_per_day", daily_rate(F.col("trip_count")))


def _weekly_average(rows: DataFrame, label: str, value) -> DataFrame:
    weekly = weekly_counts(rows, [])
    return weekly.select(
        F.lit(value).cast("string").alias(label), "week", "avg_trips_per_day"
    ).orderBy(F.asc_nulls_last("week"))


def weekly_avg_region(trips: DataFrame, region: str) -> DataFrame:
    """region, week, avg_trips_per_day for one region, ordered by week."""
    return _weekly_average(filter_region(trips, region), "region", region)


def weekly_avg_bbox(trips: DataFrame, lat_min: float, lat_max: float, lon_min: float, lon_max: float) -> DataFrame:
    """week, avg_trips_per_day for trips starting in the box, ordered by week."""
    weekly = weekly_counts(filter_bbox(trips, lat_min, lat_max, lon_min, lon_max), [])
    return weekly.select("week", "avg_trips_per_day").orderBy(F.asc_nulls_last("week"))


def weekly_average(
    trips: DataFrame,
    mode: str,
    region: str | None = None,
    lat_min: float | None = None,
    lat_max: float | None = None,
    lon_min: float | None = None,
    lon_max: float | None = None,
) -> DataFrame:
    """The weekly average for a region or for a box, chosen by ``mode``.

    ``'region'`` needs a non-empty region, ``'bbox'`` all four bounds (0.0 is
    valid); the other mode's arguments are ignored. Returns region, week and
    avg_trips_per_day, region NULL in box mode. Bad arguments raise ValueError.
    """
    if mode == "region":
        if region is None or region == "":
            raise ValueError("region mode needs a non-empty region")
        return weekly_avg_region(trips, region)
    if mode == "bbox":
        bounds = {"lat_min": lat_min, "lat_max": lat_max, "lon_min": lon_min, "lon_max": lon_max}
        missing = [k for k, v in bounds.items() if v is None]
        if missing:
            raise ValueError(f"bbox mode needs {', '.join(missing)}")
        rows = weekly_avg_bbox(trips, lat_min, lat_max, lon_min, lon_max)
        return rows.select(F.lit(None).cast("string").alias("region"), "week", "avg_trips_per_day").orderBy(
            F.asc_nulls_last("week")
        )
    raise ValueError(f"unknown mode {mode!r}; use 'region' or 'bbox'")


def weekly_average_by_origin(trips: DataFrame, column: str, value) -> DataFrame:
    """column, week, avg_trips_per_day for trips whose ``column`` equals ``value``.

    ``value`` is a literal or a one-row, one-column DataFrame holding it.
    """
    if isinstance(value, DataFrame):
        chosen = value.select(F.col(value.columns[0]).alias(column))
        rows = trips.join(F.broadcast(chosen), column, "left_semi")
        weekly = rows.groupBy(F.col(column), week_start("departure_time").alias("week")).agg(
            F.count(F.lit(1)).alias("trip_count")
        )
        return weekly.select(column, "week", daily_rate(F.col("trip_count")).alias("avg_trips_per_day")).orderBy(
            F.asc_nulls_last("week")
        )
    return _weekly_average(trips.where(F.col(column) == F.lit(value)), column, value)


def most_frequent(trips: DataFrame, column: str) -> DataFrame:
    """One row: the non-NULL value of ``column`` with the most rows, ties to the lowest."""
    counts = trips.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc(column)).limit(1).select(column)


def region_counts(trips: DataFrame) -> DataFrame:
    """region, trip_count for every region value, NULL as one group."""
    return trips.groupBy("region").agg(F.count(F.lit(1)).alias("trip_count"))


def top_regions(trips: DataFrame, k: int = 2) -> DataFrame:
    """rank, region, trip_count of the k regions with the most trips.

    Ties go to the lower region by code point, NULL after every text. The
    sort and limit plan as one top-k that keeps k rows per task.
    """
    ranked = region_counts(trips).orderBy(F.desc("trip_count"), F.asc_nulls_last("region")).limit(k)
    order = Window.orderBy(F.desc("trip_count"), F.asc_nulls_last("region"))
    return ranked.select(F.row_number().over(order).alias("rank"), "region", "trip_count").orderBy("rank")


def semi_join_top_regions(trips: DataFrame, k: int = 2) -> DataFrame:
    """Trips whose region is one of the k busiest; a NULL region never matches."""
    top = top_regions(trips, k).select("region")
    return trips.join(F.broadcast(top), "region", "left_semi")


def latest_per_region(trips: DataFrame) -> DataFrame:
    """region, datasource, departure_time of each region's most recent trip.

    Undated trips rank after dated ones; ties go to the lower datasource,
    NULL last. The filter on the row number lets Spark keep one row per
    region in every task before the shuffle, so a hot region moves one row
    per task.
    """
    order = Window.partitionBy("region").orderBy(
        F.desc_nulls_last("departure_time"), F.asc_nulls_last("datasource")
    )
    ranked = trips.select("region", "datasource", "departure_time", F.row_number().over(order).alias("rn"))
    return ranked.where(F.col("rn") == 1).drop("rn")


def latest_datasource_top_regions(trips: DataFrame, k: int = 2) -> DataFrame:
    """The latest trip's datasource and time in each of the k busiest regions."""
    return latest_per_region(semi_join_top_regions(trips, k))


def regions_for_datasource(trips: DataFrame, datasource: str = "cheap_mobile") -> DataFrame:
    """The distinct regions in which ``datasource`` appears, NULL included."""
    return filter_datasource(trips, datasource).select("region").distinct()


def regions_per_datasource(trips: DataFrame) -> DataFrame:
    """datasource, region, trip_count for every pair that occurs."""
    return trips.groupBy("datasource", "region").agg(F.count(F.lit(1)).alias("trip_count"))


def route_counts(trips: DataFrame, origin: str = "origin_city", destination: str = "destination_city") -> DataFrame:
    """origin, destination, time_of_day and trip_count for every route and time of day."""
    return trips.groupBy(
        F.col(origin), F.col(destination), time_of_day("departure_time").alias("time_of_day")
    ).agg(F.count(F.lit(1)).alias("trip_count"))


def time_bounds(trips: DataFrame) -> DataFrame:
    """One row: the least and greatest non-NULL departure_time."""
    return trips.agg(
        F.min("departure_time").alias("min_departure"), F.max("departure_time").alias("max_departure")
    )
