"""The store of resolved points: known points are never searched again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tripflow.operators.geo import build_place_index
from tripflow.plans import points
from tripflow.plans.ingest import load_trip_text
from tripflow.plans.points import POINTS_SCHEMA, PointStore
from tripflow.schema import PLACES_SCHEMA, TRIPS_SCHEMA
from tripflow.sources.tables import Warehouse
from tripflow.workspace import new_folder

PLACES = [(1, "a", "AA", 1.0, 1.0), (2, "b", "BB", 5.0, 5.0)]


def text(spark, rows):
    return spark.createDataFrame([("R", o, d, "2025-03-05 10:00:00", "x") for o, d in rows],
                                 "region string, origin_coord string, destination_coord string, datetime string, datasource string")


def test_known_points_are_not_searched_again(spark, monkeypatch):
    wh = Warehouse(spark, new_folder(spark, "test-points"))
    places = spark.createDataFrame(PLACES, PLACES_SCHEMA)
    first = text(spark, [("1,1", "POINT (5 5)"), ("1,1", "junk"), (None, "4.5,4")])
    load_trip_text(first, PointStore(wh, places).index(), wh)

    def search(*args, **kwargs):
        raise AssertionError("searched the place list")

    monkeypatch.setattr(points, "build_place_index", search)
    again = text(spark, [("4.5,4", "1,1"), ("-0.0,x", "5,5")])
    store = PointStore(wh, places)
    load_trip_text(again, store.index(), wh)
    assert sorted((r.lat, r.lon, r.name) for r in store.read().collect()) == [(1, 1, "a"), (4.5, 4, "b"), (5, 5, "b")]
    with pytest.raises(AssertionError):
        store.extend(spark.createDataFrame([(9.0, 9.0)], "lat double, lon double"))

    monkeypatch.undo()
    plain = Warehouse(spark, new_folder(spark, "test-points-plain"))
    for rows in (first, again):
        load_trip_text(rows, build_place_index(places), plain)
    rows = [sorted(map(str, w.read("trips", TRIPS_SCHEMA).collect())) for w in (wh, plain)]
    assert rows[0] == rows[1]


def test_changed_place_list_resolves_stored_points_anew(spark):
    wh = Warehouse(spark, new_folder(spark, "test-points"))
    points = spark.createDataFrame([(4.0, 4.0, 7), (1.0, 1.0, 8)], "lat double, lon double, first_file_id long")
    lists = {"none": [], "two": PLACES, "nearer": [*PLACES, (3, "c", "CC", 4.0, 4.0)], "renamed": [(1, "A", "AA", 1.0, 1.0), PLACES[1]]}
    found = {}
    for name, rows in lists.items():
        store = PointStore(wh, spark.createDataFrame(rows, PLACES_SCHEMA))
        assert store.extend(points) == (2 if name == "none" else 0)
        found[name] = [(r.name, r.first_file_id) for r in store.read().orderBy("lat").collect()]
    assert found == {
        "none": [(None, 8), (None, 7)], "two": [("a", 8), ("b", 7)], "nearer": [("a", 8), ("c", 7)], "renamed": [("A", 8), ("b", 7)],
    }
    assert wh.read("points", POINTS_SCHEMA).where(F.col("lat").isNull()).isEmpty()
