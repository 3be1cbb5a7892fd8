"""Loading trip rows into the trips table.

A load is one lazy plan from the CSV scan to the append: text columns get the
trip-file null rule, departures and both coordinates are parsed, both ends are
tagged with their nearest place, and the rows are conformed by name to the 13
trips columns. One input line gives one output row, at any size. The load
metrics are collected with ``observe`` during the write itself, not by a
second pass over the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.coords import with_point
from tripflow.functions.timeparts import parse_departure
from tripflow.operators.conform import conform_schema
from tripflow.operators.geo import PlaceIndex, build_place_index, enrich_endpoints, search_points
from tripflow.operators.partitioning import spread
from tripflow.schema import TRIP_TEXT_COLUMNS, TRIPS_COLUMNS, TRIPS_SCHEMA
from tripflow.sources.csv import apply_null_rule, read_csv_by_own_header, read_csv_text
from tripflow.sources.tables import Warehouse

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("rows_read", T.LongType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("origin_missing", T.LongType()),
        T.StructField("origin_unrecognised", T.LongType()),
        T.StructField("destination_missing", T.LongType()),
        T.StructField("destination_unrecognised", T.LongType()),
        T.StructField("departure_missing", T.LongType()),
    ]
)

_TEXT_NO_TIME = [c for c in TRIP_TEXT_COLUMNS if c != "departure_time"]


def parse_trip_text(text: DataFrame) -> DataFrame:
    """Conformed text rows with the null rule applied, the departure parsed and both points added."""
    df = apply_null_rule(spread(text), TRIP_TEXT_COLUMNS)
    df = df.withColumn("departure_time", parse_departure("departure_time"))
    return with_point(with_point(df, "origin_coord", "origin_point"), "destination_coord", "destination_point")


def finish_trip_rows(parsed: DataFrame, index: PlaceIndex, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trips rows from parsed rows: nearest places added, ``keep`` then the 13 trips columns."""
    return enrich_endpoints(parsed, index).select(*keep, *TRIPS_COLUMNS)


def trip_rows(text: DataFrame, index: PlaceIndex, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trips rows from conformed text rows (departure still text).

    Applies the trip-file null rule, parses the departure and both points and
    adds the nearest places. Returns ``keep`` columns, then the 13 trips columns.
    """
    return finish_trip_rows(parse_trip_text(text), index, keep)


def metric_columns() -> list[F.Column]:
    """Counts over trips rows: missing and unrecognised points and times."""
    def count_if(cond: F.Column) -> F.Column:
        return F.count(F.when(cond, F.lit(1)))

    return [
        F.count(F.lit(1)).alias("rows_loaded"),
        count_if(F.col("origin_coord").isNull()).alias("origin_missing"),
        count_if(F.col("origin_coord").isNotNull() & F.col("origin_latitude").isNull()).alias("origin_unrecognised"),
        count_if(F.col("destination_coord").isNull()).alias("destination_missing"),
        count_if(
            F.col("destination_coord").isNotNull() & F.col("destination_latitude").isNull()
        ).alias("destination_unrecognised"),
        count_if(F.col("departure_time").isNull()).alias("departure_missing"),
    ]


@dataclass
class LoadResult:
    """What one load did: its load id and its metrics row."""

    load_id: str
    metrics: dict

    def metrics_frame(self, spark: SparkSession) -> DataFrame:
        row = tuple(self.metrics[f.name] for f in METRICS_SCHEMA.fields)
        return spark.createDataFrame([row], METRICS_SCHEMA)


def load_trip_text(
    text: DataFrame,
    places: DataFrame | PlaceIndex,
    warehouse: Warehouse,
    table: str = "trips",
    load_id: str | None = None,
) -> LoadResult:
    """Conform, enrich and append text rows of any header layout to ``table``.

    Creates the table if absent, keeping existing rows. Header names match
    case-insensitively; a ``datetime`` column becomes ``departure_time``; both
    time names, or a missing coordinate column, fail the load.
    """
    index = places if isinstance(places, PlaceIndex) else build_place_index(places)
    conformed = conform_schema(text)
    # Points are searched before the rows are counted, as the counts must come from the write alone.
    ends = {p: (f"{p}_point.lat", f"{p}_point.lon") for p in ("origin", "destination")}
    index = search_points(parse_trip_text(conformed), ends, index)
    read_obs, load_obs = Observation("rows_read"), Observation("rows_loaded")
    observed = conformed.observe(read_obs, F.count(F.lit(1)).alias("rows_read"))
    rows = trip_rows(observed, index).observe(load_obs, *metric_columns())
    warehouse.create_if_absent(table, TRIPS_SCHEMA)
    load_id = warehouse.append(table, rows, TRIPS_SCHEMA, load_id=load_id)
    metrics = {**read_obs.get, **load_obs.get}
    return LoadResult(load_id=load_id, metrics={k: int(v) for k, v in metrics.items()})


def ingest_trips(
    spark: SparkSession,
    paths: str | list[str],
    places: DataFrame | PlaceIndex,
    warehouse: Warehouse,
    table: str = "trips",
) -> LoadResult:
    """Load headered trip CSV files of one header layout into ``table``."""
    return load_trip_text(read_csv_text(spark, paths), places, warehouse, table)


def ingest_mixed_files(
    spark: SparkSession,
    paths: str | list[str],
    places: DataFrame | PlaceIndex,
    warehouse: Warehouse,
    table: str = "trips",
) -> LoadResult:
    """Load headered trip CSV files whose column order, name case or time name differ from file to file."""
    coordinates = ("origin_coord", "destination_coord")
    text = read_csv_by_own_header(spark, paths, TRIP_TEXT_COLUMNS, {"datetime": "departure_time"}, coordinates)
    return load_trip_text(text, places, warehouse, table)


def backfill(
    spark: SparkSession,
    layouts: list[str | list[str]],
    places: DataFrame | PlaceIndex,
    warehouse: Warehouse,
    table: str = "trips",
) -> LoadResult:
    """Load files of several header layouts in one append.

    Each entry of ``layouts`` holds the paths of files sharing one header;
    each is read by its own header and conformed by name before the union, so
    no layout's columns can land in another's.
    """
    conformed = [conform_schema(read_csv_text(spark, paths)) for paths in layouts]
    union = conformed[0]
    for other in conformed[1:]:
        union = union.unionByName(other)
    return load_trip_text(union, places, warehouse, table)


QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("origin_coord", T.StringType()),
        T.StructField("destination_coord", T.StringType()),
        T.StructField("datetime", T.StringType()),
        T.StructField("datasource", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def ingest_with_quarantine(
    raw: DataFrame,
    places: DataFrame | PlaceIndex,
    warehouse: Warehouse,
    table: str = "trips",
    quarantine: str = "trips_quarantine",
) -> tuple[LoadResult, str]:
    """Append valid rows, enriched, and quarantine rows lacking a point or a time.

    ``raw`` holds ``file_id``, ``line_no`` and the five text columns of a
    landing file. Rows are judged one by one after the trip-file null rule:
    the reason is the first failing check of 'origin', 'destination' and
    'departure'. The quarantine table keeps the text exactly as given, with the
    reason. Rows are parsed once; the parsed rows are persisted while both
    tables are written, and recomputed from the source if an executor is lost.
    """
    index = places if isinstance(places, PlaceIndex) else build_place_index(places)
    text_columns = ["region", "origin_coord", "destination_coord", "datetime", "datasource"]
    originals = {f"_raw_{c}": F.col(c) for c in text_columns}
    conformed = conform_schema(raw.withColumns(originals), keep=("file_id", "line_no", *originals))
    parsed = parse_trip_text(conformed)
    reason = (
        F.when(F.col("origin_point").isNull(), F.lit("origin"))
        .when(F.col("destination_point").isNull(), F.lit("destination"))
        .when(F.col("departure_time").isNull(), F.lit("departure"))
    )
    judged = parsed.withColumn("reason", reason).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted = finish_trip_rows(judged.where(F.col("reason").isNull()), index)
        load_obs, rejected_obs = Observation("rows_loaded"), Observation("rows_rejected")
        warehouse.create_if_absent(table, TRIPS_SCHEMA)
        load_id = warehouse.append(table, accepted.observe(load_obs, *metric_columns()), TRIPS_SCHEMA)
        rejected = judged.where(F.col("reason").isNotNull()).select(
            "file_id", "line_no", *[F.col(f"_raw_{c}").alias(c) for c in text_columns], "reason"
        )
        warehouse.create_if_absent(quarantine, QUARANTINE_SCHEMA)
        rejected = rejected.observe(rejected_obs, F.count(F.lit(1)).alias("rows"))
        quarantine_id = warehouse.append(quarantine, rejected, QUARANTINE_SCHEMA)
    finally:
        judged.unpersist()
    metrics = {k: int(v) for k, v in load_obs.get.items()}
    metrics["rows_read"] = metrics["rows_loaded"] + int(rejected_obs.get["rows"])
    return LoadResult(load_id=load_id, metrics=metrics), quarantine_id


RAW_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("origin_coord", T.StringType()),
        T.StructField("destination_coord", T.StringType()),
        T.StructField("datetime", T.StringType()),
        T.StructField("datasource", T.StringType()),
    ]
)

#: Trips rows that keep the link to the delivered line they come from.
LINE_TRIPS_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("line_no", T.LongType())] + list(TRIPS_SCHEMA.fields)
)

ENRICHED_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("line_no", T.LongType()), T.StructField("file_name", T.StringType())]
    + list(TRIPS_SCHEMA.fields)
)


def ingest_raw_and_enriched(
    raw: DataFrame,
    files: DataFrame,
    places: DataFrame | PlaceIndex,
    warehouse: Warehouse,
    raw_table: str = "trips_raw",
    enriched_table: str = "trips_enriched",
) -> tuple[str, str]:
    """Keep raw rows unchanged in one table and their enriched form in another.

    ``raw`` holds ``file_id``, ``line_no`` and the landing text columns;
    ``files`` maps ``file_id`` to ``file_name``. Enriched rows keep
    ``file_id`` and ``line_no`` as the link to their raw row. Both appends
    take a fresh load id, so loading the same rows twice stores them twice.
    """
    index = places if isinstance(places, PlaceIndex) else build_place_index(places)
    warehouse.create_if_absent(raw_table, RAW_SCHEMA)
    raw_id = warehouse.append(raw_table, raw, RAW_SCHEMA)
    named = raw.join(files.select("file_id", "file_name"), "file_id", "left")
    text = conform_schema(named, keep=("file_id", "line_no", "file_name"))
    enriched = trip_rows(text, index, keep=("file_id", "line_no", "file_name"))
    warehouse.create_if_absent(enriched_table, ENRICHED_SCHEMA)
    enriched_id = warehouse.append(enriched_table, enriched, ENRICHED_SCHEMA)
    return raw_id, enriched_id
