"""Round trips and plans of the file sources."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.operators.partitioning import spread
from tripflow.schema import TRIPS_SCHEMA
from tripflow.sources.csv import read_csv_by_own_header, read_csv_text, read_csv_typed, write_csv
from tripflow.sources.tables import Warehouse
from tripflow.streaming.counts import read_raw_stream, start_weekly_region_counts
from tripflow.plans.marts import WEEKLY_MART_SCHEMA
from tripflow.workspace import new_folder


def test_csv_keeps_fractions_of_a_second(spark):
    schema = T.StructType([f for f in TRIPS_SCHEMA.fields if f.name in ("region", "departure_time")])
    times = [dt.datetime(2025, 3, 3, 4, 5, 6), dt.datetime(2025, 3, 3, 4, 5, 6, 120_000), None]
    rows = [tuple(t if f.name == "departure_time" else "a" for f in schema.fields) for t in times]
    path = new_folder(spark, "csv-fractions")
    write_csv(spark.createDataFrame(rows, schema).coalesce(1), path)
    assert sorted(map(str, read_csv_typed(spark, path, schema).collect())) == sorted(
        map(str, spark.createDataFrame(rows, schema).collect())
    )
    text = "\n".join(r.value for r in spark.read.text(path).collect())
    assert "04:05:06.12" in text and "04:05:06.0" not in text


def test_only_small_inputs_are_spread(spark):
    path = new_folder(spark, "spread")
    spark.range(300_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text")).coalesce(1).write.parquet(path)
    df = spark.read.parquet(path)
    log = spark.range(50).select(F.col("id"))
    log.repartition(40).write.parquet(path + "-log")

    def exchanges(frame):
        return frame._jdf.queryExecution().optimizedPlan().toString().count("Repartition")

    assert exchanges(spread(df)) == 1
    assert exchanges(spread(df.join(spark.read.parquet(path + "-log"), "id", "left_anti"))) == 1
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        assert exchanges(spread(df)) == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_counts_take_late_dated_files_and_forget_no_path(spark):
    """Made-up deliveries: one dated 9 days before the newest, and one path sent again 20 days later."""
    source, checkpoint = new_folder(spark, "raw-stream"), new_folder(spark, "raw-stream-checkpoint")
    schema = "region string, datetime string"
    wh = Warehouse(spark, new_folder(spark, "raw-stream-tables"))
    folder = source.removeprefix("file://")
    os.makedirs(folder)
    day, now = 86_400, dt.datetime(2025, 6, 1).timestamp()

    def deliver(name, when):
        made = new_folder(spark, "raw-file")
        spark.createDataFrame([("a", "2025-03-03 10:00:00")], schema).coalesce(1).write.parquet(made)
        (part,) = [f for f in os.listdir(made.removeprefix("file://")) if f.endswith(".parquet")]
        os.replace(os.path.join(made.removeprefix("file://"), part), os.path.join(folder, name))
        os.utime(os.path.join(folder, name), (when, when))

    def total():
        stream = read_raw_stream(spark, source, T.StructType.fromDDL(schema))
        start_weekly_region_counts(stream, wh, checkpoint).awaitTermination()
        return wh.read("weekly_region_counts", WEEKLY_MART_SCHEMA).agg(F.sum("trip_count")).first()[0]

    deliver("first.parquet", now)
    assert total() == 1
    deliver("late.parquet", now - 9 * day)
    assert total() == 2
    deliver("newer.parquet", now + 19 * day)
    assert total() == 3
    deliver("first.parquet", now + 20 * day)
    assert total() == 3


def test_files_with_few_and_many_columns_are_read_together(spark):
    """Columns are found at any position up to the most that a file may have."""
    root = new_folder(spark, "test-wide-files")
    names = [f"c{i}" for i in range(30)]
    wide = spark.createDataFrame([tuple(f'{i} "é", {n}' for i in range(30)) for n in range(3)], names)
    write_csv(wide, f"{root}/wide")
    write_csv(spark.createDataFrame([("x", None), ("y", "z")], "c29 string, c1 string").coalesce(1), f"{root}/narrow")
    got = {tuple(r) for r in read_csv_by_own_header(spark, root, ["c1", "c11", "c12", "c29"], max_columns=30).collect()}
    assert got == {tuple(f'{i} "é", {n}' for i in (1, 11, 12, 29)) for n in range(3)} | {(None, None, None, "x"), ("z", None, None, "y")}
    with pytest.raises(Exception, match="more than 29 columns"):
        read_csv_by_own_header(spark, root, ["c1"], max_columns=29).collect()


def test_each_file_is_read_by_its_own_header(spark):
    """Made-up files: two column orders, another time name, a missing column, and line breaks in a field."""
    root = new_folder(spark, "own-headers")
    files = {
        "a.csv": 'b,A,when\n"x ""1""\nx",1,t1\n,2,t2\n',
        "b.csv": "WHEN,extra,B\nt3,e,y\n",
        "c.csv": "a,b\n",
    }
    folder = root.removeprefix("file://").removeprefix("file:")
    os.makedirs(folder)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write(text)
    got = read_csv_by_own_header(spark, root, ["a", "b", "time"], {"when": "time"}, required=("b",))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[2]) == [("1", 'x "1"\nx', "t1"), ("2", None, "t2"), (None, "y", "t3")]
    with pytest.raises(Exception, match="lacks a"):
        read_csv_by_own_header(spark, root, ["a", "b"], required=("a",)).collect()


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_large_files_are_read_in_splits(spark, end):
    """Made-up files far larger than a split, with line breaks, quotes and commas in fields, some longer than a split."""
    draw = random.Random(len(end))
    folder = new_folder(spark, "large-csv").removeprefix("file://").removeprefix("file:")
    os.makedirs(f"{folder}/sub")

    def field():
        text = "".join(draw.choice(["a", "é", '""', ",", end, " ", "b"]) for _ in range(draw.choice([0, 1, 5, 5, 9, 2500 if draw.random() < 0.05 else 3])))
        return f'"{text}"' if draw.random() < 0.6 or set(text) & set('",\r\n') else text

    for name, rows in (("big.csv", 1500), ("sub/other.csv", 400), ("small.csv", 2), ("empty.csv", 0)):
        with open(f"{folder}/{name}", "w", newline="") as f:
            f.write(f"id,one,two{end}" + "".join(f"{i},{field()},{field()}{end}" for i in range(rows)))
    want = read_csv_text(spark, folder)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        got = read_csv_text(spark, folder)
        assert got.select(F.spark_partition_id()).distinct().count() > 10
        assert got.columns == want.columns
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
        with open(f"{folder}/wrong.csv", "w") as f:
            f.write("id,two,one\n1,2,3\n")
        with pytest.raises(Exception, match="header"):
            read_csv_text(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_a_failed_replacement_leaves_the_table(spark):
    schema = T.StructType.fromDDL("n bigint")
    wh = Warehouse(spark, new_folder(spark, "replace"))
    wh.append("t", spark.range(3).toDF("n"), schema, load_id="first")
    with pytest.raises(Exception, match="made up"):
        wh.overwrite("t", spark.range(5).select(F.raise_error(F.lit("made up")).cast("long").alias("n")), schema)
    assert wh.read("t", schema).count() == 3
    for _ in range(3):  # a table may be replaced by rows computed from it, which keep their load
        stored = wh.read("t", schema, with_load_id=True)
        wh.overwrite("t", stored.withColumn("n", F.col("n") + 1), schema)
    wh.replace_load("t", spark.range(3).toDF("n"), schema, "first")
    assert sorted(r.n for r in wh.read("t", schema).collect()) == [0, 1, 2]


def test_loads_appended_during_a_replacement_stay(spark):
    schema = T.StructType.fromDDL("n bigint")
    wh = Warehouse(spark, new_folder(spark, "replace-late"))
    wh.append("t", spark.range(3).toDF("n"), schema)
    stored = wh.read("t", schema, with_load_id=True)
    wh.append("t", spark.range(10, 12).toDF("n"), schema, load_id="late")
    wh.overwrite("t", stored.where("n > 0"), schema)
    assert sorted(r.n for r in wh.read("t", schema).collect()) == [1, 2, 10, 11]
    wh.replace_load("t", spark.range(20, 21).toDF("n"), schema, "late")
    assert sorted(r.n for r in wh.read("t", schema).collect()) == [1, 2, 20]
    wh.overwrite("t", spark.range(1).toDF("n"), schema)  # rows from elsewhere replace everything
    assert [r.n for r in wh.read("t", schema).collect()] == [0]
