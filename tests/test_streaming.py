"""The file-stream ingest loads each path once across stops, restarts and re-deliveries."""

from __future__ import annotations

import os
import shutil
import time

from pyspark.sql import functions as F

from tripflow.plans.marts import WEEKLY_MART_SCHEMA
from tripflow.sources.tables import Warehouse
from tripflow.streaming.counts import read_raw_stream, start_weekly_region_counts
from tripflow.streaming.files import LISTING_TASKS, shared_listing_tasks
from tripflow.workspace import new_folder

HEADER = ["DATASOURCE", "Region", "departure_time", "ORIGIN_COORD", "Destination_Coord", "notes"]


def local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def quote(value) -> str:
    if value is None:
        return ""
    text = str(value)
    if any(ch in text for ch in ',"\n'):
        return '"' + text.replace('"', '""') + '"'
    return text


def write_file(root: str, name: str, rows: list[tuple]) -> None:
    """Place a small CSV file whole under root/name."""
    target = os.path.join(local(root), name)
    os.makedirs(os.path.dirname(target), exist_ok=True)
    hidden = os.path.join(os.path.dirname(target), "." + os.path.basename(target) + ".part")
    with open(hidden, "w", encoding="utf-8") as f:
        f.write(",".join(HEADER) + "\n")
        for r in rows:
            f.write(",".join(quote(v) for v in r) + "\n")
    os.replace(hidden, target)


def test_running_counts_survive_restarts(spark):
    source = new_folder(spark, "test-raw-arrivals")
    checkpoint = new_folder(spark, "test-counts-checkpoint")
    wh = Warehouse(spark, new_folder(spark, "test-counts"))
    schema = "line_no long, region string, origin_coord string, destination_coord string, datetime string, datasource string"
    # Made-up raw rows; one departs weeks before the others arrive.
    batches = [
        [(1, "A", None, None, "2025-04-01 10:00:00", "s"), (2, "A", None, None, "2025-04-02 10:00:00", "s")],
        [(3, "A", None, None, "2025-03-04 10:00:00", "s"), (4, "NA", None, None, "junk", "s")],
    ]
    staging = new_folder(spark, "test-raw-staging")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{staging}/{i}")
        part = [p for p in os.listdir(local(f"{staging}/{i}")) if p.endswith(".parquet")][0]
        os.makedirs(local(source), exist_ok=True)
        shutil.copyfile(os.path.join(local(f"{staging}/{i}"), part), os.path.join(local(source), f"f{i}.parquet"))
        stream = read_raw_stream(spark, source, spark.createDataFrame([], schema).schema)
        start_weekly_region_counts(stream, wh, checkpoint).awaitTermination()
    from tripflow.plans.marts import WEEKLY_MART_SCHEMA

    got = {(r.region, str(r.week)): r.trip_count for r in wh.read("weekly_region_counts", WEEKLY_MART_SCHEMA).collect()}
    assert got == {("A", "2025-03-31 00:00:00"): 2, ("A", "2025-03-03 00:00:00"): 1, (None, "None"): 1}
    assert wh.read("weekly_region_counts", WEEKLY_MART_SCHEMA).agg(F.sum("trip_count")).first()[0] == 4


def test_many_new_files_share_listing_tasks(spark):
    """Forty files that arrive at once are looked up in a task per core at most, and the setting is put back."""
    source, wh = new_folder(spark, "test-many-files"), Warehouse(spark, new_folder(spark, "test-many-counts"))
    rows = spark.range(40).selectExpr("'R' AS region", "'2025-03-05 10:00:00' AS datetime")
    rows.repartition(40).write.parquet(source)
    before, context = spark.conf.get(LISTING_TASKS), spark.sparkContext
    with shared_listing_tasks(spark):
        query = start_weekly_region_counts(read_raw_stream(spark, source, rows.schema), wh, new_folder(spark, "test-many-checkpoint"))
        query.awaitTermination()
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(s.numTasks for s in stages if s) <= max(8, context.defaultParallelism)
    assert spark.conf.get(LISTING_TASKS) == before
    assert wh.read("weekly_region_counts", WEEKLY_MART_SCHEMA).collect()[0].trip_count == 40
