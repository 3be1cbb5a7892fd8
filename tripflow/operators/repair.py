"""Repair a trips table left by a loader that wrote enrichment by position.

That loader appended rows holding only enrichment values, with the five trip
columns NULL, and left real rows without their enrichment. Repair removes the
enrichment-only rows and, for each trip end whose four enrichment values are
all NULL while its coordinate text gives a point, fills them by the nearest
place. Stored values are otherwise kept as they are, even where another place
is nearer. Rows are repaired one by one, repeated rows included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.coords import with_point
from tripflow.functions.nulls import null_tokens_to_null
from tripflow.operators.geo import PlaceIndex, enrich_endpoints, with_places
from tripflow.schema import TRIP_TEXT_COLUMNS, TRIPS_COLUMNS

_PARTS = ("city", "country", "latitude", "longitude")


def enrichment_only(trips: DataFrame) -> F.Column:
    """True for a row whose five trip columns are all NULL."""
    cond = F.lit(True)
    for c in TRIP_TEXT_COLUMNS:
        cond = cond & F.col(c).isNull()
    return cond


def repair_trips(trips: DataFrame, index: PlaceIndex) -> DataFrame:
    """The repaired rows: the trips columns, then any other columns of ``trips`` unchanged."""
    others = [c for c in trips.columns if c not in TRIPS_COLUMNS]
    kept = trips.where(~enrichment_only(trips))
    needs = {}
    for prefix in ("origin", "destination"):
        blank = F.lit(True)
        for part in _PARTS:
            blank = blank & F.col(f"{prefix}_{part}").isNull()
        needs[prefix] = f"_{prefix}_needs"
        kept = with_point(kept.withColumn(f"_{prefix}_text", F.when(blank, null_tokens_to_null(f"{prefix}_coord"))), f"_{prefix}_text", f"_{prefix}_point")
        kept = kept.drop(f"_{prefix}_text").withColumn(
            needs[prefix], F.col(f"_{prefix}_point").isNotNull()
        )
        for part in _PARTS:
            kept = kept.withColumnRenamed(f"{prefix}_{part}", f"_stored_{prefix}_{part}")
    filled = enrich_endpoints(kept, index, (("origin", "_origin_point"), ("destination", "_destination_point")))
    out = []
    for c in TRIPS_COLUMNS:
        prefix = c.split("_", 1)[0]
        if prefix in needs and c.split("_", 1)[1] in _PARTS:
            out.append(F.when(F.col(needs[prefix]), F.col(c)).otherwise(F.col(f"_stored_{c}")).alias(c))
        else:
            out.append(F.col(c))
    return filled.select(*out, *others)


def regeocode_trips(trips: DataFrame, index: PlaceIndex) -> DataFrame:
    """``trips`` with each end's city and country taken from the place nearest its stored point.

    An end whose stored latitude and longitude aren't both finite numbers keeps
    its city and country, as every end does when the place list is empty. All
    other columns, and the rows themselves, stay as they are.
    """
    out = trips
    for prefix in ("origin", "destination"):
        lat, lon = F.col(f"{prefix}_latitude"), F.col(f"{prefix}_longitude")
        finite = (F.abs(lat) < float("inf")) & (F.abs(lon) < float("inf"))
        out = out.withColumns({"_near_lat": F.when(finite, lat), "_near_lon": F.when(finite, lon)})
        out = with_places(out, {"_near": ("_near_lat", "_near_lon")}, index)
        found = F.col("_near_place_id").isNotNull()
        out = out.withColumns(
            {
                f"{prefix}_city": F.when(found, F.col("_near_name")).otherwise(F.col(f"{prefix}_city")),
                f"{prefix}_country": F.when(found, F.col("_near_cc")).otherwise(F.col(f"{prefix}_country")),
            }
        ).select(*trips.columns)
    return out
