"""Marts kept up to date by upload equal a full count after every refresh."""

from __future__ import annotations

from collections import Counter

from tripflow.operators.geo import build_place_index
from tripflow.plans.marts import ROUTE_MART_SCHEMA, WEEKLY_MART_SCHEMA
from tripflow.schema import PLACES_SCHEMA
from tripflow.sources.tables import Warehouse
from tripflow.streaming.mart_refresh import MartRefresh, count_changes
from tripflow.workspace import new_folder

ROWS = "upload_id long, file_id long, batch_no long, region string, origin_coord string, destination_coord string, datetime string"
HERE, THERE = "POINT (7 45)", "POINT (11 -18)"


def upload(upload_id: int, batch_no: int, *regions: str | None) -> list[tuple]:
    """Made-up rows of one upload; the hour and the direction go by the region."""
    return [(upload_id, 1, batch_no, r, HERE if r else None, THERE, "2025-03-05 10:00:00" if r != "B" else "junk") for r in regions]


def in_force(rows: list[tuple]) -> list[tuple]:
    newest = {}
    for r in rows:
        newest[r[1:3]] = max(r[0], newest.get(r[1:3], 0))
    return [r for r in rows if r[0] == newest[r[1:3]]]


def test_refreshes_equal_a_full_count(spark):
    wh = Warehouse(spark, new_folder(spark, "test-refresh"))
    index = build_place_index(spark.createDataFrame([(1, "Here", "NA", 45.0, 7.0), (2, "There", "XX", -18.0, 11.0)], PLACES_SCHEMA))
    refresh = MartRefresh(wh, index, "t")
    arrivals = [
        upload(1, 1, "A", "A", "B") + upload(2, 2, "C", None),
        # Batch 1 again with fewer rows, twice at once; batch 2 goes on where its upload broke off.
        upload(3, 1, "A", "B") + upload(4, 1, "D") + upload(2, 2, "C"),
        # An upload older than the one in force arrives late and changes nothing.
        upload(3, 1, "A"),
        upload(5, 2, "A", None, None) + upload(6, 3, "B"),
    ]
    seen = []
    for i, rows in enumerate(arrivals):
        seen += rows
        batch = spark.createDataFrame(rows, ROWS)
        refresh(batch, i)
        if i % 2:
            # A refresh that is run again after a stop counts nothing twice.
            MartRefresh(wh, index, "t")(batch, i)
        left = in_force(seen)
        weekly = {(r.region, str(r.week)): r.trip_count for r in wh.read("mart_region_weekly", WEEKLY_MART_SCHEMA).collect()}
        assert weekly == Counter((r[3], "None" if r[6] == "junk" else "2025-03-03 00:00:00") for r in left)
        routes = {tuple(r)[:3]: r.trip_count for r in wh.read("mart_od_time_of_day", ROUTE_MART_SCHEMA).collect()}
        assert routes == Counter(("Here" if r[4] else None, "There", None if r[6] == "junk" else "Morning") for r in left)


def test_only_replaced_uploads_are_taken_out(spark):
    register = spark.createDataFrame(
        [(1, 1, 1, "r0"), (1, 1, 2, "r1"), (1, 2, 3, "r1"), (1, 1, 4, "r2"), (1, 1, 5, "r2"), (1, 3, 6, "r2")],
        "file_id long, batch_no long, upload_id long, load_id string",
    )
    changes = {(r.upload_id, r.load_id): r.sign for r in count_changes(register, "r2").collect()}
    assert changes == {(2, "r1"): -1, (5, "r2"): 1, (6, "r2"): 1}
