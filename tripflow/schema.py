"""Column layouts of the trip tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The five trip columns as files deliver them, in the trips table's order.
TRIP_TEXT_COLUMNS = ["region", "origin_coord", "destination_coord", "departure_time", "datasource"]

# The eight enrichment columns, in the trips table's order.
ENRICH_COLUMNS = [
    "origin_city",
    "origin_country",
    "origin_latitude",
    "origin_longitude",
    "destination_city",
    "destination_country",
    "destination_latitude",
    "destination_longitude",
]

TRIPS_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("origin_coord", T.StringType()),
        T.StructField("destination_coord", T.StringType()),
        T.StructField("departure_time", T.TimestampNTZType()),
        T.StructField("datasource", T.StringType()),
        T.StructField("origin_city", T.StringType()),
        T.StructField("origin_country", T.StringType()),
        T.StructField("origin_latitude", T.DoubleType()),
        T.StructField("origin_longitude", T.DoubleType()),
        T.StructField("destination_city", T.StringType()),
        T.StructField("destination_country", T.StringType()),
        T.StructField("destination_latitude", T.DoubleType()),
        T.StructField("destination_longitude", T.DoubleType()),
    ]
)
TRIPS_COLUMNS = [f.name for f in TRIPS_SCHEMA.fields]

# The staging view puts the city and country columns ahead of the numeric ones.
STAGING_COLUMNS = [
    "region",
    "origin_coord",
    "destination_coord",
    "departure_time",
    "datasource",
    "origin_city",
    "origin_country",
    "destination_city",
    "destination_country",
    "origin_latitude",
    "origin_longitude",
    "destination_latitude",
    "destination_longitude",
]

# Header of a landing file, in file order.
LANDING_HEADER = ["region", "origin_coord", "destination_coord", "datetime", "datasource"]

# The place list used for reverse geocoding.
PLACES_SCHEMA = T.StructType(
    [
        T.StructField("place_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("cc", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)


def text_schema(names: list[str]) -> T.StructType:
    """A schema of nullable string columns, for reading CSV files as text."""
    return T.StructType([T.StructField(n, T.StringType()) for n in names])
