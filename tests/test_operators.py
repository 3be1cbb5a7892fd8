"""Operators on small rows built here, including ties, NULLs and odd values."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripflow.operators import analytics, geo, resample, tiles
from tripflow.operators.conform import LayoutError, conform_schema
from tripflow.plans.ingest import ingest_trips
from tripflow.schema import PLACES_SCHEMA, TRIPS_SCHEMA
from tripflow.sources.csv import read_csv_typed, write_csv
from tripflow.sources.tables import Warehouse
from tripflow.workspace import new_folder


def trips(spark, rows):
    """Trips rows from (region, departure, datasource, origin lat, origin lon)."""
    full = [
        (r, None, None, t, d, None, None, la, lo, None, None, None, None)
        for r, t, d, la, lo in rows
    ]
    return spark.createDataFrame(full, TRIPS_SCHEMA)


def places(spark, rows):
    return spark.createDataFrame(rows, PLACES_SCHEMA)


def brute_force(points, place_rows):
    out = {}
    for lat, lon in points:
        best = min(((lat - p[3]) * (lat - p[3]) + (lon - p[4]) * (lon - p[4]), p[0]) for p in place_rows)
        out[(lat, lon)] = best
    return out


def test_nearest_matches_brute_force_everywhere(spark):
    rng = random.Random(5)
    # A dense cluster, scattered places and points far off the globe.
    place_rows = [(i, f"c{i}", "NA", round(45 + rng.uniform(-0.2, 0.2), 5), round(7 + rng.uniform(-0.2, 0.2), 5)) for i in range(200)]
    place_rows += [(1000 + i, f"w{i}", "XX", round(rng.uniform(-90, 90), 5), round(rng.uniform(-180, 180), 5)) for i in range(40)]
    place_rows += [(5000, "twin-a", "AA", 10.0, 10.0), (4999, "twin-b", "BB", 10.0, 10.0)]
    points = [(45 + rng.uniform(-0.3, 0.3), 7 + rng.uniform(-0.3, 0.3)) for _ in range(300)]
    points += [(rng.uniform(-200, 200), rng.uniform(-400, 400)) for _ in range(300)]
    points += [(10.0, 10.0), (0.0, 0.0), (95.0, 200.0), (1e200, -1e200), (-1e308, 1e308)]
    index = geo.build_place_index(places(spark, place_rows))
    df = spark.createDataFrame(points, "lat double, lon double")
    got = {(r.lat, r.lon): (r.dist2, r.place_id) for r in geo.nearest_place(df, index).collect()}
    want = brute_force(points, place_rows)
    assert got == want
    assert got[(10.0, 10.0)] == (0.0, 4999)


def test_equidistant_goes_to_lower_id(spark):
    index = geo.build_place_index(places(spark, [(7, "east", "E", 0.0, 1.0), (3, "west", "W", 0.0, -1.0)]))
    got = geo.nearest_place(spark.createDataFrame([(0.0, 0.0)], "lat double, lon double"), index).first()
    assert (got.place_id, got.name, got.dist2) == (3, "west", 1.0)


def test_empty_place_list_keeps_points(spark):
    index = geo.build_place_index(places(spark, []))
    df = spark.createDataFrame([(1, 45.0, 7.0), (2, None, None)], "id int, lat double, lon double")
    df = df.select("id", F.when(F.col("lat").isNotNull(), F.struct("lat", "lon")).alias("origin_point"), F.lit(None).cast("struct<lat:double,lon:double>").alias("destination_point"))
    rows = sorted(geo.enrich_endpoints(df, index).collect())
    assert [(r.id, r.origin_city, r.origin_latitude) for r in rows] == [(1, None, 45.0), (2, None, None)]


def test_enrichment_keeps_row_count_above_chunk_size(spark):
    n = 60_000
    pts = spark.range(n).select(
        "id", F.struct((F.col("id") % 90).cast("double").alias("lat"), (F.col("id") % 170).cast("double").alias("lon")).alias("origin_point"),
        F.lit(None).cast("struct<lat:double,lon:double>").alias("destination_point"),
    )
    index = geo.build_place_index(places(spark, [(1, "a", "A", 1.0, 1.0), (2, "b", "B", 50.0, 100.0)]))
    out = geo.enrich_endpoints(pts, index)
    assert out.count() == n
    assert out.where(F.col("origin_city").isNull()).count() == 0


def test_weekly_average_validation(spark):
    t = trips(spark, [("A", dt.datetime(2025, 3, 5), "x", 1.0, 1.0)])
    with pytest.raises(ValueError):
        analytics.weekly_average(t, "region")
    with pytest.raises(ValueError):
        analytics.weekly_average(t, "region", region="")
    with pytest.raises(ValueError):
        analytics.weekly_average(t, "bbox", lat_min=0.0, lat_max=1.0, lon_min=0.0)
    with pytest.raises(ValueError):
        analytics.weekly_average(t, "city", region="A")
    rows = analytics.weekly_average(t, "bbox", lat_min=0.0, lat_max=1.0, lon_min=0.0, lon_max=1.0, region="ignored").collect()
    assert [(r.region, r.avg_trips_per_day) for r in rows] == [(None, 1 / 7)]


def test_bbox_edges_and_inverted_bounds(spark):
    t = trips(spark, [("A", None, "x", 0.0, 0.0), ("A", None, "x", 1.0, 1.0), ("A", None, "x", 1.0000001, 0.5), ("A", None, "x", None, None)])
    assert analytics.filter_bbox(t, 0.0, 1.0, 0.0, 1.0).count() == 2
    assert analytics.filter_bbox(t, 1.0, 0.0, 0.0, 1.0).count() == 0


def test_top_regions_ties_and_null(spark):
    rows = [("B", None, "x", None, None)] * 2 + [("A", None, "x", None, None)] * 2 + [(None, None, "x", None, None)] * 3
    t = trips(spark, rows)
    top = [(r["rank"], r.region, r.trip_count) for r in analytics.top_regions(t, 2).collect()]
    assert top == [(1, None, 3), (2, "A", 2)]
    latest = analytics.latest_datasource_top_regions(t, 2).collect()
    assert [r.region for r in latest] == ["A"]


def test_latest_per_region_order(spark):
    t0 = dt.datetime(2025, 3, 5, 10)
    rows = [
        ("A", t0, "zeta", None, None),
        ("A", t0, "alpha", None, None),
        ("A", None, "aaa", None, None),
        ("A", t0, None, None, None),
        ("B", None, "b", None, None),
    ]
    got = {r.region: (r.datasource, r.departure_time) for r in analytics.latest_per_region(trips(spark, rows)).collect()}
    assert got == {"A": ("alpha", t0), "B": ("b", None)}


def test_conform_layout_errors(spark):
    both = spark.createDataFrame([("a", "b", "c", "d")], "datetime string, departure_time string, origin_coord string, destination_coord string")
    with pytest.raises(LayoutError):
        conform_schema(both)
    no_coord = spark.createDataFrame([("a", "b")], "region string, origin_coord string")
    with pytest.raises(LayoutError):
        conform_schema(no_coord)
    twice = spark.createDataFrame([("a", "b", "c")], "Region string, REGION string, origin_coord string").withColumn("destination_coord", F.lit("x"))
    with pytest.raises(LayoutError):
        conform_schema(twice)
    ok = spark.createDataFrame([("x", "1,2", "3,4", "t", "n")], "DATASOURCE string, ORIGIN_COORD string, Destination_Coord string, DateTime string, notes string")
    row = conform_schema(ok).first()
    assert (row.region, row.origin_coord, row.departure_time, row.datasource) == (None, "1,2", "t", "x")


def test_loading_twice_doubles_rows_and_reads_by_header(spark):
    folder = new_folder(spark, "test-files")
    # Made-up trip rows for the test; the second file lists its columns in another order.
    a = spark.createDataFrame([("R1", "POINT (7.5 45.25)", "45,7", "2025-03-05 10:00:00", "src, \"quoted\"")], "region string, origin_coord string, destination_coord string, datetime string, datasource string")
    write_csv(a, f"{folder}/in/a")
    b = spark.createDataFrame([("src2", "2025-03-06 11:00:00", "NA", "unknown", " R2 ")], "DataSource string, DATETIME string, Destination_Coord string, origin_coord string, region string")
    write_csv(b, f"{folder}/in/b")
    wh = Warehouse(spark, f"{folder}/wh")
    pl = places(spark, [(1, "Here", "NA", 45.0, 7.0)])
    first = ingest_trips(spark, f"{folder}/in/a", pl, wh)
    ingest_trips(spark, f"{folder}/in/b", pl, wh)
    ingest_trips(spark, f"{folder}/in/a", pl, wh)
    rows = wh.read("trips", TRIPS_SCHEMA).collect()
    assert len(rows) == 3
    assert sorted(r.datasource for r in rows) == ['src, "quoted"', 'src, "quoted"', "src2"]
    r2 = [r for r in rows if r.datasource == "src2"][0]
    assert (r2.region, r2.destination_coord, r2.origin_latitude) == (" R2 ", None, None)
    assert first.metrics == {
        "rows_read": 1, "rows_loaded": 1, "origin_missing": 0, "origin_unrecognised": 0,
        "destination_missing": 0, "destination_unrecognised": 0, "departure_missing": 0,
    }


def test_csv_round_trip_keeps_odd_text(spark):
    folder = new_folder(spark, "test-csv")
    # Made-up text values with commas, quotes, line breaks and padding.
    values = ['a,b', 'say "hi"', "line\nbreak", "  padded  ", "Ωmega 東京", ""]
    rows = [(v, dt.datetime(2025, 3, 30, 2, 30), 0.1 + i / 3) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "t string, ts timestamp_ntz, x double")
    write_csv(df, folder)
    back = sorted(read_csv_typed(spark, folder, df.schema).collect(), key=lambda r: r.x)
    assert [r.t for r in back] == values[:-1] + [None]
    assert all(r.ts == dt.datetime(2025, 3, 30, 2, 30) for r in back)
    assert [r.x for r in back] == [0.1 + i / 3 for i in range(len(values))]


def test_resampling_shares_and_determinism(spark):
    # One hot value and several rare ones.
    pool = spark.createDataFrame([("hot",)] * 900 + [(f"v{i}",) for i in range(9)] + [(None,)] * 5, "v string")
    n = 200_000
    uni = resample.sample_uniform_domain(spark, pool, "v", n, 11)
    shares = {r.v: r["count"] / n for r in uni.groupBy("v").count().collect()}
    assert set(shares) == {"hot"} | {f"v{i}" for i in range(9)}
    assert all(abs(s - 0.1) < 0.003 for s in shares.values())
    freq = resample.sample_by_frequency(spark, pool, "v", n, 11)
    fshares = {r.v: r["count"] / n for r in freq.groupBy("v").count().collect()}
    assert abs(fshares["hot"] - 900 / 909) < 0.003
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = resample.sample_by_frequency(spark, pool.repartition(5), "v", n, 11)
        assert sorted(again.collect()) == sorted(freq.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    empty = resample.sample_by_frequency(spark, pool.where("v IS NULL"), "v", 10, 11)
    assert [r.v for r in empty.collect()] == [None] * 10


def test_sample_timestamps_range(spark):
    t = trips(spark, [("A", dt.datetime(2025, 3, 3, 5, 0), "x", None, None), ("A", dt.datetime(2025, 3, 10, 4, 0), "x", None, None), ("A", None, "x", None, None)])
    out = resample.sample_timestamps(spark, t, 50_000, 3)
    rows = out.agg(F.min("departure_time"), F.max("departure_time"), F.countDistinct(F.to_date("departure_time"))).first()
    assert rows[0] >= dt.datetime(2025, 3, 3, 5, 0)
    assert rows[1] < dt.datetime(2025, 3, 10, 5, 0)
    days = (dt.datetime(2025, 3, 10, 4) - dt.datetime(2025, 3, 3, 5)).days
    assert days == 6
    counts = [r["count"] for r in out.groupBy(F.floor((F.unix_micros(F.col("departure_time").cast("timestamp")) - F.unix_micros(F.lit("2025-03-03 05:00:00").cast("timestamp"))) / 86_400_000_000)).count().collect()]
    assert len(counts) == days + 1
    assert all(abs(c / 50_000 - 1 / 7) < 0.01 for c in counts)


def test_sum_of_marts_equals_rows(spark, sf001):
    from tripflow.plans import jobs

    total = jobs._trips(spark, sf001).count()
    assert jobs.mart_region_weekly(spark, sf001).agg(F.sum("trip_count")).first()[0] == total
    assert jobs.mart_od_time_of_day(spark, sf001).agg(F.sum("trip_count")).first()[0] == total


def test_no_python_evaluation_in_plans(spark, sf001):
    from tripflow.plans import jobs

    for name in ("enrich_endpoints", "mart_region_weekly", "normalize_coords", "latest_per_region"):
        plan = formatted_plan(getattr(jobs, name)(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def formatted_plan(df) -> str:
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_filters_reach_the_scan(spark, sf001):
    from tripflow.plans import jobs

    plan = formatted_plan(jobs.filter_bbox(spark, sf001))
    assert "GreaterThanOrEqual(origin_latitude,-18.3)" in plan and "LessThanOrEqual(origin_longitude,11.3)" in plan
    plan = formatted_plan(jobs.filter_region(spark, sf001))
    assert "EqualTo(region,Velmora)" in plan
    plan = formatted_plan(jobs.weekly_avg_region(spark, sf001))
    assert "ReadSchema: struct<region:string,departure_time:timestamp_ntz>" in plan


def test_dedupe_removes_only_reloaded_batches(spark):
    from tripflow.operators.dedupe import dedupe_double_loads

    rng = random.Random(3)
    rows = [(f"r{i % 7}", f"POINT ({rng.random()} {rng.random()})", i) for i in range(400)]
    # Scattered repeats and NULL-only rows are ordinary content and stay.
    rows[50] = rows[10]
    rows[300] = rows[120]
    rows[201] = (None, None, None)
    rows[202] = (None, None, None)
    reloaded = rows[100:140]
    table = rows[:260] + reloaded + rows[260:]
    folder = new_folder(spark, "test-dedupe")
    spark.createDataFrame(table, "region string, coord string, n int").coalesce(1).write.parquet(folder)
    stored = spark.read.parquet(folder)
    out = dedupe_double_loads(stored, min_rows=30).collect()
    assert Counter(tuple(r) for r in out) == Counter(rows)
    # The same table stored as several files, in order, gives the same rows.
    positioned = spark.createDataFrame([(i, *r) for i, r in enumerate(table)], "i int, region string, coord string, n int")
    split = new_folder(spark, "test-dedupe-files")
    positioned.repartitionByRange(3, "i").sortWithinPartitions("i").drop("i").write.parquet(split)
    assert len(spark.read.parquet(split).inputFiles()) == 3
    out = dedupe_double_loads(spark.read.parquet(split), min_rows=30).collect()
    assert Counter(tuple(r) for r in out) == Counter(rows)


def test_dedupe_finds_batches_of_any_length_and_number_of_loads(spark, monkeypatch):
    from tripflow.operators import dedupe

    monkeypatch.setattr(dedupe, "STRETCH", 64)  # runs then cross many stretches
    rows = [(f"r{i % 7}", i) for i in range(900)]
    for i in range(205, 300, 10):  # content of the batch that also occurs before it
        rows[i] = rows[3]
    short, long = rows[40:75], rows[200:500]
    # The long batch is loaded three times, the short one twice; 20 repeated rows are too few for a batch.
    table = rows[:600] + long + short + rows[600:] + long + rows[700:720]
    folder = new_folder(spark, "test-dedupe-lengths")
    spark.createDataFrame(table, "region string, n int").coalesce(1).write.parquet(folder)
    out = dedupe.dedupe_double_loads(spark.read.parquet(folder), min_rows=30).collect()
    assert Counter(tuple(r) for r in out) == Counter(rows + rows[700:720])


def test_tiled_search_matches_brute_force(spark):
    """Dense clusters, lone places, twins and points far off, among far more tiles than one."""
    rng = random.Random(9)
    place_rows = [(i, f"p{i}", "NA", round(rng.uniform(-60, 60), 5), round(rng.uniform(-120, 120), 5)) for i in range(300)]
    place_rows += [(1000 + i, f"d{i}", "XX", 45 + i // 60 / 128, 7 + i % 60 / 128) for i in range(2400)]
    place_rows += [(9001, "twin-b", "BB", 10.0, 10.0), (9000, "twin-a", "AA", 10.0, 10.0)]
    points = [(rng.uniform(-70, 70), rng.uniform(-130, 130)) for _ in range(300)]
    points += [(45 + rng.uniform(-0.2, 0.6), 7 + rng.uniform(-0.2, 0.8)) for _ in range(300)]
    points += [(45 + 1 / 256, 7 + 1 / 256), (10.0, 10.0), (95.0, 200.0), (1e200, -1e200), (-1e308, 1e308)]
    index = geo.build_place_index(places(spark, place_rows), max_broadcast_places=10)
    assert len(tiles.tile_places(places(spark, place_rows), len(place_rows)).numbers) > 20
    df = spark.createDataFrame(points, "lat double, lon double")
    got = geo.nearest_place(df, index).collect()
    assert {(r.lat, r.lon): (r.dist2, r.place_id) for r in got} == brute_force(points, place_rows)
    names = {p[0]: p[1:3] for p in place_rows}
    assert all((r.name, r.cc) == names[r.place_id] for r in got)


def test_points_are_compared_with_the_tiles_around_them():
    """Of ten thousand tiles, a block of close points looks at those nearby, however many there are elsewhere."""
    corner = np.stack([n.ravel() for n in np.meshgrid(np.arange(100.0), np.arange(100.0), indexing="ij")])
    points = np.array([[50.2, 50.4, 50.9], [7.1, 7.5, 7.3]])
    assert len(tiles.tiles_around(points, corner, corner + 0.9)) < 30
    assert tiles.first_tiles(points, corner, corner + 0.9).tolist() == [5007] * 3
    point, tile = tiles.tiles_within(points, np.array([0.01, 0.01, 0.2]), corner, corner + 0.9)
    assert list(zip(point.tolist(), tile.tolist(), strict=True)) == [(0, 5007), (1, 5007), (2, 5006), (2, 5007), (2, 5106), (2, 5107)]


def test_rows_of_busy_or_missing_points_stay_spread(spark):
    """With a large place list, a hub of a third of the rows and rows without a point fill no partition of their own."""
    point = lambda lat, lon: F.when(lat.isNotNull(), F.struct(lat.cast("double").alias("lat"), lon.cast("double").alias("lon")))
    i = F.col("id")
    lat = F.when(i % 3 == 0, 5).when(i % 3 == 1, i / 1000 - 20)
    df = spark.range(30_000).select("id", point(lat, i % 50).alias("origin_point"), point(F.when(i % 3 > 0, 5), F.lit(5)).alias("destination_point"))
    place_rows = [(n, f"p{n}", "NA", n % 40 - 20.0, n // 40 * 2.5) for n in range(800)]
    small = geo.enrich_endpoints(df, geo.build_place_index(places(spark, place_rows)))
    old = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    for k, v in zip(old, ("false", "-1")):
        spark.conf.set(k, v)
    try:
        large = geo.enrich_endpoints(df, geo.build_place_index(places(spark, place_rows), max_broadcast_places=10)).checkpoint()
        sizes = sorted(r["count"] for r in large.groupBy(F.spark_partition_id()).count().collect())
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert sorted(map(str, large.collect())) == sorted(map(str, small.collect()))
    assert len(sizes) == 8 and sizes[-1] < 1.2 * sizes[4]


@pytest.mark.parametrize("name", ["trip_time_parts", "mart_region_weekly", "latest_per_region", "csv_sink"])
def test_results_ignore_time_zone_and_partitions(spark, sf0001, name):
    from tripflow.plans import jobs

    def run(zone: str, partitions: str):
        old_zone = spark.conf.get("spark.sql.session.timeZone")
        old_parts = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            return sorted(map(tuple, getattr(jobs, name)(spark, sf0001).collect()), key=repr)
        finally:
            spark.conf.set("spark.sql.session.timeZone", old_zone)
            spark.conf.set("spark.sql.shuffle.partitions", old_parts)

    assert run("UTC", "8") == run("America/Los_Angeles", "3") == run("Europe/Prague", "13")


def test_points_visit_the_tile_around_them_first():
    """A point inside a large tile starts there, though a small tile beside it is sure to hold a place within its reach."""
    low, high = np.array([[0.0, 4.0], [0.0, 10.0]]), np.array([[10.0, 5.0], [10.0, 11.0]])
    assert tiles.first_tiles(np.array([[5.0, 4.5], [8.0, 12.0]]), low, high).tolist() == [0, 1]


def test_close_blocks_hold_each_point_once():
    """Shuffled points of a grid fall into small blocks, each in a corner of its own."""
    grid = np.stack([g.ravel() for g in np.meshgrid(np.arange(64.0), np.arange(64.0))])
    points = grid[:, np.random.default_rng(1).permutation(4096)]
    blocks = list(tiles.close_blocks(points))
    assert sorted(np.concatenate(blocks).tolist()) == list(range(4096))
    assert all(len(b) <= tiles.BLOCK and (np.ptp(points[:, b], axis=1) < 17).all() for b in blocks)
    assert not list(tiles.close_blocks(points[:, :0]))
