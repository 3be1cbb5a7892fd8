"""Profiles of raw trip text: coordinate forms, domains, distinct points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.coords import with_point
from tripflow.functions.nulls import null_tokens_to_null


def coordinate_format_profile(raw: DataFrame, columns: tuple[str, ...] = ("origin_coord", "destination_coord")) -> DataFrame:
    """coord_column, format, row_count: how many rows of each column take each form."""
    df = raw.select(*columns)
    for c in columns:
        df = with_point(df, c, f"_tf_{c}_point", format_col=f"_tf_{c}_format")
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("coord_column"), F.col(f"_tf_{c}_format").alias("format")) for c in columns])
    ).alias("cell")
    return (
        df.select(cells)
        .groupBy(F.col("cell.coord_column").alias("coord_column"), F.col("cell.format").alias("format"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def column_domains(raw: DataFrame, columns: tuple[str, ...] = ("region", "datasource", "origin_coord", "destination_coord")) -> DataFrame:
    """column_name, value: the distinct non-NULL values of each column, null rule applied."""
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), null_tokens_to_null(c).alias("value")) for c in columns])
    ).alias("cell")
    return (
        raw.select(cells)
        .select("cell.column_name", "cell.value")
        .where(F.col("value").isNotNull())
        .distinct()
    )


def approx_distinct_points(raw: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """region, rows, distinct_origins: an estimate of distinct origin points per region.

    HyperLogLog sketches merge map-side, so a hot region costs one small
    sketch per task, never a shuffle of its points.
    """
    pts = with_point(raw.select(null_tokens_to_null("region").alias("region"), "origin_coord"), "origin_coord", "point")
    point = F.col("point")
    return pts.groupBy("region").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(point, rsd=relative_error).cast("long").alias("distinct_origins"),
    )
