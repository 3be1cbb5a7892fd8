"""JSON-lines export of result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Export options: one object per row, NULL fields written as null, never
# omitted; wall-clock times as yyyy-MM-ddTHH:mm:ss text.
JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
    "encoding": "UTF-8",
}

WEEKLY_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("week", T.StringType()),
        T.StructField("trip_count", T.LongType()),
        T.StructField("avg_trips_per_day", T.DoubleType()),
    ]
)


def write_json_lines(df: DataFrame, folder: str, mode: str = "error") -> None:
    """Write a folder of UTF-8 JSON-lines files, one object per row."""
    df.write.mode(mode).options(**JSON_WRITE_OPTIONS).json(folder)


def read_json_lines(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read a JSON-lines export back with a schema."""
    return spark.read.schema(schema).json(folder)


def read_weekly_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read a weekly-mart export back, week as text."""
    return read_json_lines(spark, folder, WEEKLY_EXPORT_SCHEMA)
