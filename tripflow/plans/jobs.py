"""Jobs over stored trip tables, each taking a session and the tables' folder.

The folder holds one ``<name>.parquet`` per table: ``loaded_trips`` (the trips
table as the warehouse holds it), ``raw_trips`` and ``upload_trips`` (rows
of delivered files), ``trip_files`` (the deliveries) and ``places`` (the place
list). Jobs that store tables write them into a fresh folder under the
session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.coords import point_from_pair, point_from_wkt, with_point
from tripflow.functions.nulls import null_tokens_to_null
from tripflow.functions.timeparts import departure_hour, parse_departure, time_of_day, week_start
from tripflow.functions.timeparts import timestamp_text as ts_text
from tripflow.operators import analytics, dedupe, profile, repair, resample
from tripflow.operators.conform import conform_schema as conform_layout
from tripflow.operators.conform import fold_column_names
from tripflow.operators import geo
from tripflow.operators.geo import build_place_index, distinct_points
from tripflow.operators.partitioning import spread
from tripflow.plans import marts, recovery
from tripflow.plans.ingest import ENRICHED_SCHEMA, LINE_TRIPS_SCHEMA, QUARANTINE_SCHEMA, RAW_SCHEMA
from tripflow.plans.ingest import ingest_raw_and_enriched as load_raw_and_enriched
from tripflow.plans.ingest import ingest_trips as load_files
from tripflow.plans.ingest import ingest_with_quarantine as load_with_quarantine
from tripflow.plans.ingest import load_trip_text, parse_trip_text
from tripflow.plans.points import PointStore, first_deliveries_of_points
from tripflow.schema import ENRICH_COLUMNS, TRIPS_COLUMNS, TRIPS_SCHEMA
from tripflow.sources.csv import read_csv_text, read_csv_typed, write_csv
from tripflow.sources.json_lines import read_weekly_export, write_json_lines
from tripflow.sources.tables import Warehouse, read_source
from tripflow.workspace import new_folder

# Parameters of the standing questions: the region, datasource, country code,
# box and k that the weekly, ranking and filter reports are asked with.
REGION = "Velmora"
DATASOURCE = "cheap_mobile"
COUNTRY = "NA"
BBOX = (-18.3, -18.0, 11.0, 11.3)
TOP_K = 2


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_source(spark, tables_dir, "loaded_trips").select(
        *[F.col(c).cast(TRIPS_SCHEMA[c].dataType) for c in TRIPS_COLUMNS]
    )


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_source(spark, tables_dir, "raw_trips"))


def _warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(spark, new_folder(spark, purpose))


# Questions over the trips table.


def filter_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.filter_region(_trips(spark, tables_dir), REGION)


def filter_bbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.filter_bbox(_trips(spark, tables_dir), *BBOX)


def filter_datasource(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.filter_datasource(_trips(spark, tables_dir), DATASOURCE)


def weekly_avg_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.weekly_avg_region(_trips(spark, tables_dir), REGION)


def weekly_avg_bbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.weekly_avg_bbox(_trips(spark, tables_dir), *BBOX)


def weekly_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.weekly_average(_trips(spark, tables_dir), "region", region=REGION)


def weekly_average_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = _trips(spark, tables_dir)
    city = analytics.most_frequent(trips, "origin_city")
    return analytics.weekly_average_by_origin(trips, "origin_city", city)


def weekly_average_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.weekly_average_by_origin(_trips(spark, tables_dir), "origin_country", COUNTRY)


def region_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.region_counts(_trips(spark, tables_dir))


def top_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_regions(_trips(spark, tables_dir), TOP_K)


def latest_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.latest_per_region(_trips(spark, tables_dir))


def latest_datasource_top_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.latest_datasource_top_regions(_trips(spark, tables_dir), TOP_K)


def semi_join_top_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.semi_join_top_regions(_trips(spark, tables_dir), TOP_K)


def regions_for_datasource(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.regions_for_datasource(_trips(spark, tables_dir), DATASOURCE)


def regions_per_datasource(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.regions_per_datasource(_trips(spark, tables_dir))


def route_counts_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.route_counts(_trips(spark, tables_dir), "origin_country", "destination_country")


def time_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.time_bounds(_trips(spark, tables_dir))


# The staging view and the marts.


def stg_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the typed staging view of the trips table and return its rows."""
    view = "stg_trips"
    marts.stage_trips(_trips(spark, tables_dir)).createOrReplaceTempView(view)
    return spark.table(view)


def mart_region_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the weekly mart, replacing any earlier one, and return its rows."""
    wh = _warehouse(spark, "marts")
    wh.overwrite("mart_region_weekly", marts.mart_region_weekly(_trips(spark, tables_dir)), marts.WEEKLY_MART_SCHEMA)
    return wh.read("mart_region_weekly", marts.WEEKLY_MART_SCHEMA)


def mart_od_time_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the route mart, replacing any earlier one, and return it sorted."""
    wh = _warehouse(spark, "marts")
    wh.overwrite("mart_od_time_of_day", analytics.route_counts(_trips(spark, tables_dir)), marts.ROUTE_MART_SCHEMA)
    return wh.read("mart_od_time_of_day", marts.ROUTE_MART_SCHEMA).orderBy(*marts.route_order())


def refresh_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the trips table into a warehouse and refresh the view and marts twice.

    The second run must replace, never add to, what the first stored.
    """
    wh = _warehouse(spark, "refresh")
    wh.append("trips", _trips(spark, tables_dir), TRIPS_SCHEMA)
    marts.refresh_marts(spark, wh).collect()
    return marts.refresh_marts(spark, wh)


def export_results_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the weekly mart as JSON lines, nulls kept, and read the export back."""
    folder = new_folder(spark, "export")
    write_json_lines(marts.mart_region_weekly(_trips(spark, tables_dir)), folder)
    return read_weekly_export(spark, folder)


def csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the trips table as headered CSV and read it back with its types."""
    folder = new_folder(spark, "csv")
    write_csv(_trips(spark, tables_dir), folder)
    return read_csv_typed(spark, folder, TRIPS_SCHEMA)


def append_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the trips table unless it exists, then append the trips twice by name."""
    wh = _warehouse(spark, "append")
    trips = _trips(spark, tables_dir)
    wh.create_if_absent("trips", TRIPS_SCHEMA)
    wh.append("trips", trips, TRIPS_SCHEMA)
    wh.create_if_absent("trips", TRIPS_SCHEMA)
    # Columns in another order still land by name.
    wh.append("trips", trips.select(*reversed(trips.columns)), TRIPS_SCHEMA)
    return wh.read("trips", TRIPS_SCHEMA)


# Jobs over raw trip rows.


def normalize_coords(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = with_point(with_point(_raw(spark, tables_dir), "origin_coord", "o"), "destination_coord", "d")
    o, d = F.col("o"), F.col("d")
    return raw.select(
        "file_id",
        "line_no",
        o["lat"].alias("origin_lat"),
        o["lon"].alias("origin_lon"),
        d["lat"].alias("destination_lat"),
        d["lon"].alias("destination_lon"),
    )


def trip_time_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir).select("file_id", "line_no", parse_departure("datetime").alias("departure_time"))
    return raw.select(
        "file_id",
        "line_no",
        "departure_time",
        week_start("departure_time").alias("week"),
        departure_hour("departure_time").alias("hour"),
        time_of_day("departure_time").alias("time_of_day"),
    )


def raw_weekly_region_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir).select(
        null_tokens_to_null("region").alias("region"), parse_departure("datetime").alias("departure_time")
    )
    return analytics.weekly_counts(raw, ["region"])


def coordinate_format_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.coordinate_format_profile(_raw(spark, tables_dir))


def column_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.column_domains(_raw(spark, tables_dir))


def approx_distinct_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_distinct_points(_raw(spark, tables_dir))


def nearest_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = with_point(with_point(_raw(spark, tables_dir), "origin_coord", "o"), "destination_coord", "d")
    index = build_place_index(read_source(spark, tables_dir, "places"))
    return geo.nearest_place(distinct_points(raw, ["o", "d"]), index)


def enrich_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir).select("file_id", "line_no", "origin_coord", "destination_coord")
    raw = with_point(with_point(raw, "origin_coord", "origin_point"), "destination_coord", "destination_point")
    index = build_place_index(read_source(spark, tables_dir, "places"))
    enriched = geo.enrich_endpoints(raw, index)
    return enriched.select("file_id", "line_no", *ENRICH_COLUMNS)


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform_layout(read_source(spark, tables_dir, "upload_trips"), keep=("file_id", "line_no"))


def ingest_with_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load raw rows, valid ones enriched into trips, and return the quarantine table."""
    wh = _warehouse(spark, "quarantine")
    load_with_quarantine(_raw(spark, tables_dir), read_source(spark, tables_dir, "places"), wh)
    return wh.read("trips_quarantine", QUARANTINE_SCHEMA)


def ingest_raw_and_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load raw rows into a raw table and their enriched form into another."""
    wh = _warehouse(spark, "raw-enriched")
    load_raw_and_enriched(
        _raw(spark, tables_dir),
        read_source(spark, tables_dir, "trip_files"),
        read_source(spark, tables_dir, "places"),
        wh,
    )
    return wh.read("trips_enriched", ENRICHED_SCHEMA)


# Repair of the stored trips table.


def repair_loaded_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the trips table into a warehouse, then repair it in place."""
    wh = _warehouse(spark, "repair")
    wh.append("trips", _trips(spark, tables_dir), TRIPS_SCHEMA)
    index = build_place_index(read_source(spark, tables_dir, "places"))
    stored = wh.read("trips", TRIPS_SCHEMA, with_load_id=True)
    wh.overwrite("trips", repair.repair_trips(spread(stored), index), TRIPS_SCHEMA)
    return wh.read("trips", TRIPS_SCHEMA)


def regeocode_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correct the stored cities by the nearest place, in place, and return the rebuilt route mart."""
    wh = _warehouse(spark, "regeocode")
    wh.append("trips", _trips(spark, tables_dir), TRIPS_SCHEMA)
    index = build_place_index(read_source(spark, tables_dir, "places"))
    stored = wh.read("trips", TRIPS_SCHEMA, with_load_id=True)
    wh.overwrite("trips", repair.regeocode_trips(spread(stored), index), TRIPS_SCHEMA)
    wh.overwrite("mart_od_time_of_day", analytics.route_counts(wh.read("trips", TRIPS_SCHEMA)), marts.ROUTE_MART_SCHEMA)
    return wh.read("mart_od_time_of_day", marts.ROUTE_MART_SCHEMA).orderBy(*marts.route_order())


# Checking and finishing loads.


def reconcile_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: lines missing from storage, stored repeatedly, changed or never delivered."""
    tables = [read_source(spark, tables_dir, t) for t in ("raw_trips", "trip_loads", "trip_files")]
    return recovery.reconcile_loads(*tables)


def resume_broken_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landing lines that a broken load never stored; a second run finds nothing to do."""
    wh = _warehouse(spark, "resume")
    wh.append("trip_lines", read_source(spark, tables_dir, "trip_loads"), RAW_SCHEMA)
    raw, places = read_source(spark, tables_dir, "raw_trips"), read_source(spark, tables_dir, "places")
    recovery.resume_load(raw, places, wh)
    recovery.resume_load(raw, places, wh)
    return wh.read("trips", LINE_TRIPS_SCHEMA)


def ingest_with_point_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landing deliveries in order of arrival, in three loads that share a store of resolved points."""
    wh = _warehouse(spark, "point-store")
    store = PointStore(wh, read_source(spark, tables_dir, "places"))
    raw = read_source(spark, tables_dir, "raw_trips")
    files = read_source(spark, tables_dir, "trip_files").select("file_id", "arrived_at")
    # One row per delivery, a few thousand lines each.
    turn = F.ntile(3).over(Window.orderBy("arrived_at", "file_id")).alias("turn")
    files = files.join(raw.select("file_id").distinct(), "file_id", "left_semi").select("file_id", "arrived_at", turn).checkpoint()
    for load in (1, 2, 3):
        lines = raw.join(files.where(F.col("turn") == load), "file_id").drop("turn")
        store.extend(first_deliveries_of_points(parse_trip_text(conform_layout(lines, keep=("file_id", "arrived_at")))))
        load_trip_text(lines, store.index(), wh)
    return store.read().select("lat", "lon", "place_id", "name", "cc", "first_file_id")


def ingest_without_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every delivery but those that repeat an earlier one line for line."""
    wh = _warehouse(spark, "new-deliveries")
    layouts = {"landing": read_source(spark, tables_dir, "raw_trips"), "upload": read_source(spark, tables_dir, "upload_trips")}
    files, places = read_source(spark, tables_dir, "trip_files"), read_source(spark, tables_dir, "places")
    recovery.load_without_redeliveries(layouts, files, places, wh)
    return wh.read("trips", LINE_TRIPS_SCHEMA)


# Resampling.

SEED = 42
SYNTHETIC_ROWS = 1_000_000


def _raw_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir).select("region", "origin_coord", "destination_coord", "datetime", "datasource")
    return raw.select(*[null_tokens_to_null(c).alias(c) for c in raw.columns])


def sample_uniform_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resample.sample_uniform_domain(spark, _raw_text(spark, tables_dir), "region", SYNTHETIC_ROWS, SEED)


def sample_by_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resample.sample_by_frequency(spark, _raw_text(spark, tables_dir), "datasource", SYNTHETIC_ROWS, SEED)


def sample_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resample.sample_timestamps(spark, _trips(spark, tables_dir), SYNTHETIC_ROWS, SEED)


def _synthetic_csv(spark: SparkSession, tables_dir: str) -> str:
    folder = new_folder(spark, "synthetic")
    rows = resample.synthesize(spark, _raw_text(spark, tables_dir), SYNTHETIC_ROWS, SEED).drop("row_id")
    write_csv(rows, folder)
    return folder


def synthesize_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the synthetic trips as headered CSV and read them back as text."""
    return read_csv_text(spark, _synthetic_csv(spark, tables_dir))


def synthesize_city_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resample the trips table, city included, to headered CSV and read it back as text."""
    trips = _trips(spark, tables_dir).withColumn("city", F.col("origin_city"))
    seed = trips.select("region", "city", "origin_coord", "destination_coord", "departure_time", "datasource")
    rows = resample.synthesize(spark, seed, SYNTHETIC_ROWS, SEED).drop("row_id")
    folder = new_folder(spark, "synthetic-city")
    write_csv(rows.withColumn("departure_time", ts_text("departure_time")), folder)
    return read_csv_text(spark, folder)


def ingest_synthetic_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resample synthetic trips to CSV, then load them into an empty trips table."""
    folder = _synthetic_csv(spark, tables_dir)
    wh = _warehouse(spark, "synthetic-load")
    load_files(spark, folder, read_source(spark, tables_dir, "places"), wh)
    return wh.read("trips", TRIPS_SCHEMA)


# Single steps of a load, each over whole tables.


def coords_from_wkt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin and destination points of raw rows by the WKT rule alone."""
    raw = _raw(spark, tables_dir)
    o, d = point_from_wkt("origin_coord"), point_from_wkt("destination_coord")
    return raw.select("file_id", "line_no", o["lat"].alias("origin_lat"), o["lon"].alias("origin_lon"),
                      d["lat"].alias("destination_lat"), d["lon"].alias("destination_lon"))


def coords_from_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin and destination points of raw rows by the ``lat,lon`` rule alone."""
    raw = _raw(spark, tables_dir)
    o, d = point_from_pair("origin_coord"), point_from_pair("destination_coord")
    return raw.select("file_id", "line_no", o["lat"].alias("origin_lat"), o["lon"].alias("origin_lon"),
                      d["lat"].alias("destination_lat"), d["lon"].alias("destination_lon"))


def geocode_distinct_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """lat, lon, city and country of each distinct point over both trip ends, resolved once."""
    return nearest_place(spark, tables_dir).select("lat", "lon", F.col("name").alias("city"), F.col("cc").alias("country"))


def timestamp_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure text read as a wall-clock time and written back to the second."""
    raw = _raw(spark, tables_dir).select("file_id", "line_no", parse_departure("datetime").alias("departure_time"))
    return raw.select("file_id", "line_no", "departure_time", ts_text("departure_time").alias("departure_text"))


def normalize_column_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload rows with every column name folded to lower case, values unchanged."""
    return fold_column_names(read_source(spark, tables_dir, "upload_trips"))


def geocode_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region and trip end: stored places checked against the nearest place, and mismatches."""
    index = build_place_index(read_source(spark, tables_dir, "places"))
    return geo.geocode_audit(spread(_trips(spark, tables_dir)), index)


def dedupe_double_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trips table without the rows of upload batches loaded twice."""
    stored = read_source(spark, tables_dir, "loaded_trips")
    return dedupe.dedupe_double_loads(stored.select(*TRIPS_COLUMNS)).select(
        *[F.col(c).cast(TRIPS_SCHEMA[c].dataType) for c in TRIPS_COLUMNS]
    )


def ingest_distinct_synthetic_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark load whose points are all distinct: resampled trips, each point moved by its own offset.

    Resampled rows repeat the seed's points, which hides the cost of the
    nearest-place join; here every row's origin and destination differ.
    """
    rows = resample.synthesize(spark, _raw_text(spark, tables_dir), SYNTHETIC_ROWS, SEED)
    for column in ("origin_coord", "destination_coord"):
        rows = resample.jitter_points(rows, column, SEED)
    folder = new_folder(spark, "synthetic-distinct")
    write_csv(rows.drop("row_id"), folder)
    wh = _warehouse(spark, "synthetic-distinct-load")
    load_files(spark, folder, read_source(spark, tables_dir, "places"), wh)
    return wh.read("trips", TRIPS_SCHEMA)
