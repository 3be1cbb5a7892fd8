"""Resample a seed table into a large synthetic one, each cell drawn independently.

Columns the trip files repeat heavily (region, city, datasource and the
coordinate texts) are drawn uniformly from their distinct values; a
``departure_time`` column is drawn as a whole-day offset plus a second of the
day between the seed's earliest and latest departure; any other column is drawn
from its non-NULL rows, keeping frequencies.

Every distinct value owns a range of numbers: one number where values are drawn
uniformly, one for each of its rows where frequencies are kept. Row ``i`` of
column ``c`` takes the value that owns ``pmod(xxhash64(seed, c, i), total)``.
Ranges follow the values' sorted order, so an equal seed gives equal output at
any partitioning. They come from a distributed prefix sum over the distinct
values of all columns at once: seed rows are counted, never sorted, and a hot
value is one row.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.nulls import null_tokens_to_null
from tripflow.operators.analytics import time_bounds

# Columns drawn uniformly from their distinct values.
DOMAIN_COLUMNS = ("region", "city", "datasource", "origin_coord", "destination_coord")
# Largest value list, in bytes of text and numbers, that is broadcast to the draws.
MAX_BROADCAST_BYTES = 32 << 20
# Most buckets that a column's number range is cut into for the lookup.
MAX_BUCKETS = 1 << 20


@dataclass(frozen=True)
class ColumnPool:
    """``value``, ``lo``, ``hi``, ``bucket`` of one column: a value owns the numbers from lo up to hi."""

    values: DataFrame
    total: int
    width: int
    bytes: int


def value_pools(df: DataFrame, uniform: list[str], by_frequency: list[str]) -> dict[str, ColumnPool]:
    """The number ranges of every column's distinct non-NULL values; columns without values are left out."""
    columns = [*uniform, *by_frequency]
    if not columns:
        return {}
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    counted = df.select(F.inline(cells)).where("value IS NOT NULL").groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    weight = F.when(F.col("column").isin(by_frequency), F.col("n")).otherwise(F.lit(1)).alias("weight")
    ranged = counted.select("column", "value", weight).repartitionByRange(partitions, "column", "value")
    before = Window.partitionBy("part").orderBy("column", "value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("part", F.spark_partition_id()).withColumn("end", F.sum("weight").over(before)).checkpoint()
    parts = local.groupBy("part").agg(F.sum("weight").alias("weight"))
    shifts = parts.select("part", (F.sum("weight").over(Window.orderBy("part")) - F.col("weight")).alias("shift"))
    placed = local.join(F.broadcast(shifts), "part").withColumn("hi", F.col("shift") + F.col("end"))
    size = F.octet_length("value") + 32
    facts = placed.groupBy("column").agg(
        F.min(F.col("hi") - F.col("weight")).alias("start"),
        F.sum("weight").alias("total"),
        F.count(F.lit(1)).alias("distinct"),
        F.sum(size).alias("bytes"),
        F.sum(size * F.col("weight").cast("double")).alias("weighted_bytes"),
    )
    pools = {}
    for r in facts.collect():  # one row per column
        width = max(1, r.total // min(4 * r.distinct, MAX_BUCKETS))
        hi = F.col("hi") - F.lit(r.start)
        own = placed.where(F.col("column") == r.column).select("value", (hi - F.col("weight")).alias("lo"), hi.alias("hi"))
        buckets = F.sequence(F.floor(F.col("lo") / width), F.floor((F.col("hi") - 1) / width))
        # A value lies in at most weight / width + 2 buckets.
        most_bytes = int(r.weighted_bytes / width + 2 * r.bytes)
        pools[r.column] = ColumnPool(own.withColumn("bucket", F.explode(buckets)), r.total, width, most_bytes)
    return pools


def _draw_index(seed: int, column: str, size: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(column), F.col("row_id")), F.lit(size))


def _draw(rows: DataFrame, pool: ColumnPool | None, seed: int, column: str, dtype: str = "string") -> DataFrame:
    """Add ``column`` to ``rows`` (row_id, ...), drawn from its pool."""
    if pool is None:
        return rows.withColumn(column, F.lit(None).cast(dtype))
    values = pool.values.select(
        F.col("value").cast(dtype).alias(column), F.col("lo").alias("_lo"), F.col("hi").alias("_hi"), F.col("bucket").alias("_in")
    )
    if pool.bytes <= MAX_BROADCAST_BYTES:
        values = F.broadcast(values)
    drawn = rows.withColumn("_at", _draw_index(seed, column, pool.total)).withColumn("_bucket", F.floor(F.col("_at") / pool.width))
    owner = (F.col("_bucket") == F.col("_in")) & (F.col("_at") >= F.col("_lo")) & (F.col("_at") < F.col("_hi"))
    return drawn.join(values, owner).select(*rows.columns, column)


def row_ids(spark: SparkSession, n: int) -> DataFrame:
    return spark.range(n).select(F.col("id").alias("row_id"))


def sample_uniform_domain(spark: SparkSession, df: DataFrame, column: str, n: int, seed: int) -> DataFrame:
    """row_id, column: n values drawn uniformly from the column's distinct values."""
    return _draw(row_ids(spark, n), value_pools(df, [column], []).get(column), seed, column, dict(df.dtypes)[column])


def sample_by_frequency(spark: SparkSession, df: DataFrame, column: str, n: int, seed: int) -> DataFrame:
    """row_id, column: n values drawn from the column's non-NULL rows, keeping frequencies."""
    return _draw(row_ids(spark, n), value_pools(df, [], [column]).get(column), seed, column, dict(df.dtypes)[column])


def departure_draw(trips: DataFrame, column: str, seed: int) -> Column:
    """A departure for each ``row_id``: start + d whole days + s seconds, d in 0..span, s in 0..86399.

    start and end are the earliest and latest non-NULL departures; span is the
    whole days between them. Values can pass end by under a day.
    """
    bounds = time_bounds(trips.select(F.col(column).alias("departure_time"))).select(
        F.col("min_departure").cast("string"), F.col("max_departure").cast("string")
    ).first()
    if bounds[0] is None:
        return F.lit(None).cast("timestamp_ntz")
    start, end = (dt.datetime.fromisoformat(b) for b in bounds)
    day = _draw_index(seed, f"{column}:day", (end - start).days + 1)
    second = _draw_index(seed, f"{column}:second", 86400)
    return F.timestamp_add("SECOND", day * F.lit(86400) + second, F.lit(bounds[0]).cast("timestamp_ntz"))


def sample_timestamps(spark: SparkSession, trips: DataFrame, n: int, seed: int, column: str = "departure_time") -> DataFrame:
    """row_id, column: n departures drawn by :func:`departure_draw`."""
    return row_ids(spark, n).withColumn(column, departure_draw(trips, column, seed))


def synthesize(spark: SparkSession, seed_rows: DataFrame, n: int, seed: int) -> DataFrame:
    """n synthetic rows with the seed's columns in seed order, each cell drawn independently.

    Text columns of the seed have the trip-file null rule applied first. A
    column without values stays NULL.
    """
    cleaned = seed_rows.select(
        *[null_tokens_to_null(c).alias(c) if t == "string" else F.col(c) for c, t in seed_rows.dtypes]
    )
    drawn = [c for c in cleaned.columns if c != "departure_time"]
    uniform = [c for c in drawn if c in DOMAIN_COLUMNS]
    pools = value_pools(cleaned, uniform, [c for c in drawn if c not in uniform])
    out = row_ids(spark, n)
    for column, dtype in cleaned.dtypes:
        if column == "departure_time":
            out = out.withColumn(column, departure_draw(cleaned, column, seed))
        else:
            out = _draw(out, pools.get(column), seed, column, dtype)
    return out


def jitter_points(df: DataFrame, column: str, seed: int, radius: float = 0.01) -> DataFrame:
    """Move every parseable point of a coordinate column by its own small offset.

    Each row's point shifts by up to ``radius`` degrees in latitude and
    longitude, drawn from a hash of the seed, the column and ``row_id``, and
    is written back as WKT text; text without a point is kept. Resampled rows
    repeat their seed's points, so this gives a load whose points are all
    distinct.
    """
    from tripflow.functions.coords import with_point

    pointed = with_point(df, column, "_tf_jitter")

    def offset(axis: str) -> F.Column:
        u = F.pmod(F.xxhash64(F.lit(seed), F.lit(f"{column}:{axis}"), F.col("row_id")), F.lit(1_000_003)) / F.lit(1_000_003.0)
        return (u * 2.0 - 1.0) * F.lit(radius)

    lat = F.col("_tf_jitter.lat") + offset("lat")
    lon = F.col("_tf_jitter.lon") + offset("lon")
    text = F.concat(F.lit("POINT ("), lon.cast("string"), F.lit(" "), lat.cast("string"), F.lit(")"))
    return pointed.withColumn(column, F.when(F.col("_tf_jitter").isNotNull(), text).otherwise(F.col(column))).drop("_tf_jitter")
