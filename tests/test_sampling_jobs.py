"""Jobs without one fixed result: checked against exact counts and their tolerances."""

from __future__ import annotations

from pyspark.sql import functions as F

from tripflow.functions.nulls import null_tokens_to_null
from tripflow.operators import resample
from tripflow.plans import jobs


def raw_text(spark, folder):
    raw = spark.read.parquet(f"{folder}/raw_trips.parquet")
    return raw.select(*[null_tokens_to_null(c).alias(c) for c in ("region", "origin_coord", "destination_coord", "datetime", "datasource")])


def shares(df, column):
    n = df.count()
    return {r[column]: r["count"] / n for r in df.groupBy(column).count().collect()}


def test_uniform_domain_job(spark, sf0001):
    out = jobs.sample_uniform_domain(spark, sf0001)
    domain = {r.region for r in raw_text(spark, sf0001).where("region IS NOT NULL").select("region").distinct().collect()}
    got = shares(out, "region")
    assert out.count() == jobs.SYNTHETIC_ROWS
    assert set(got) <= domain
    assert all(abs(s - 1 / len(domain)) <= 0.003 for s in got.values())
    assert out.agg(F.min("row_id"), F.max("row_id")).first() == (0, jobs.SYNTHETIC_ROWS - 1)


def test_frequency_job(spark, sf0001):
    out = jobs.sample_by_frequency(spark, sf0001)
    pool = raw_text(spark, sf0001).where("datasource IS NOT NULL")
    want = shares(pool, "datasource")
    got = shares(out, "datasource")
    assert set(got) <= set(want)
    assert all(abs(got.get(v, 0.0) - s) <= 0.003 for v, s in want.items())


def test_timestamps_job(spark, sf0001):
    out = jobs.sample_timestamps(spark, sf0001)
    bounds = spark.read.parquet(f"{sf0001}/loaded_trips.parquet").agg(F.min("departure_time"), F.max("departure_time")).first()
    lo, hi = out.agg(F.min("departure_time"), F.max("departure_time")).first()
    assert lo >= bounds[0]
    assert (hi - bounds[1]).total_seconds() < 86400
    hours = shares(out.select(F.hour("departure_time").alias("h")), "h")
    assert len(hours) == 24 and all(abs(s - 1 / 24) <= 0.003 for s in hours.values())


def test_approx_distinct_points_within_five_percent(spark, sf001):
    got = {r.region: (r.rows, r.distinct_origins) for r in jobs.approx_distinct_points(spark, sf001).collect()}
    normalized = jobs.normalize_coords(spark, sf001).select("file_id", "line_no", "origin_lat", "origin_lon")
    raw = spark.read.parquet(f"{sf001}/raw_trips.parquet").select("file_id", "line_no", null_tokens_to_null("region").alias("region"))
    exact = raw.join(normalized, ["file_id", "line_no"]).groupBy("region").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.when(F.col("origin_lat").isNotNull(), F.struct("origin_lat", "origin_lon"))).alias("d"),
    )
    for r in exact.collect():
        rows, estimate = got[r.region]
        assert rows == r.rows
        if r.d == 0:
            assert estimate == 0
        else:
            assert abs(estimate - r.d) <= 0.05 * r.d


def test_synthetic_trips_and_their_load(spark, sf0001):
    synthetic = jobs.synthesize_trips(spark, sf0001)
    assert synthetic.columns == ["region", "origin_coord", "destination_coord", "datetime", "datasource"]
    assert synthetic.count() == jobs.SYNTHETIC_ROWS
    seed = raw_text(spark, sf0001)
    for c in ("region", "datasource", "origin_coord", "destination_coord", "datetime"):
        drawn = synthetic.select(c).distinct()
        assert drawn.join(seed.select(c).distinct(), c, "left_anti").count() == 0, c
    loaded = jobs.ingest_synthetic_trips(spark, sf0001)
    assert loaded.count() == jobs.SYNTHETIC_ROWS
    per_text = loaded.groupBy("origin_coord").agg(F.countDistinct(F.struct("origin_city", "origin_latitude")).alias("n"))
    assert per_text.where("n > 1").count() == 0


def test_distinct_point_load(spark, sf0001):
    loaded = jobs.ingest_distinct_synthetic_trips(spark, sf0001)
    assert loaded.count() == jobs.SYNTHETIC_ROWS
    with_points = loaded.where("origin_latitude IS NOT NULL")
    distinct = with_points.select("origin_latitude", "origin_longitude").distinct().count()
    assert distinct >= 0.99 * with_points.count()
    assert loaded.where("origin_latitude IS NOT NULL AND origin_city IS NULL").count() == 0


def test_city_trips_draw_every_distinct_value_alike(spark, sf0001):
    out = jobs.synthesize_city_trips(spark, sf0001)
    columns = ["region", "city", "origin_coord", "destination_coord", "departure_time", "datasource"]
    assert out.columns == columns and out.count() == jobs.SYNTHETIC_ROWS
    seed = spark.read.parquet(f"{sf0001}/loaded_trips.parquet").withColumn("city", F.col("origin_city"))
    for c in ("region", "city", "datasource", "origin_coord"):
        domain = {r[0] for r in seed.select(null_tokens_to_null(c)).distinct().collect()} - {None}
        got = {r[c]: r["count"] for r in out.groupBy(c).count().collect()}
        each = jobs.SYNTHETIC_ROWS / len(domain)
        assert set(got) == domain, c
        assert all(abs(k - each) <= 6 * each**0.5 + 10 for k in got.values()), c
    assert out.where(~F.col("departure_time").rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$")).count() == 0


def test_frequencies_hold_where_one_value_has_nearly_all_rows(spark):
    """Made-up values: one hot, and thousands that occur once."""
    seed = spark.range(40_000).select(F.when(F.col("id") % 10 > 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("v"))
    out = resample.sample_by_frequency(spark, seed, "v", 50_000, 3)
    assert out.count() == 50_000
    assert abs(out.where("v = 'hot'").count() / 50_000 - 0.9) < 0.01
    assert sorted(out.collect()) == sorted(resample.sample_by_frequency(spark, seed.repartition(7), "v", 50_000, 3).collect())
