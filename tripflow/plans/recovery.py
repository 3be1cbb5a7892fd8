"""Check what loads stored against what was delivered, and load only what is due.

``file_id`` and ``line_no`` identify a delivered line; both are never NULL and
a file numbers each of its lines once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.operators.conform import conform_schema
from tripflow.operators.geo import PlaceIndex, build_place_index
from tripflow.plans.ingest import LINE_TRIPS_SCHEMA, RAW_SCHEMA, trip_rows
from tripflow.schema import LANDING_HEADER, TRIP_TEXT_COLUMNS
from tripflow.sources.tables import Warehouse

LINE = ["file_id", "line_no"]

SKIPPED_SCHEMA = T.StructType([T.StructField("file_id", T.LongType()), T.StructField("first_file_id", T.LongType())])


def reconcile_loads(delivered: DataFrame, stored: DataFrame, files: DataFrame) -> DataFrame:
    """Per file: lines delivered, missing, stored repeatedly, changed and never delivered.

    ``delivered`` and ``stored`` hold ``file_id``, ``line_no`` and the landing
    text columns; ``files`` names the files. Text is compared exactly, NULL
    equal to NULL alone. ``repeated`` counts stored rows beyond the first of
    their line, the other counts are of lines.
    """
    ours = delivered.select(*LINE, F.struct(*LANDING_HEADER).alias("_delivered"))
    theirs = stored.select(*LINE, F.struct(*LANDING_HEADER).alias("_stored"))
    both = ours.join(theirs, LINE, "full_outer")
    is_ours, is_theirs = F.col("_delivered").isNotNull(), F.col("_stored").isNotNull()
    lines = both.groupBy(*LINE).agg(
        F.bool_or(is_ours).alias("ours"),
        F.count_if(is_theirs).alias("copies"),
        F.bool_or(is_ours & is_theirs & ~F.col("_delivered").eqNullSafe(F.col("_stored"))).alias("differs"),
    )
    counts = lines.groupBy("file_id").agg(
        F.count_if("ours").alias("delivered"),
        F.count_if(F.col("ours") & (F.col("copies") == 0)).alias("missing"),
        F.sum(F.greatest(F.col("copies") - 1, F.lit(0))).alias("repeated"),
        F.count_if("differs").alias("changed"),
        F.count_if(~F.col("ours")).alias("undelivered"),
    )
    named = counts.join(files.select("file_id", "file_name"), "file_id", "left")
    return named.select("file_id", "file_name", "delivered", "missing", "repeated", "changed", "undelivered")


def resume_load(
    delivered: DataFrame,
    places: DataFrame | PlaceIndex,
    warehouse: Warehouse,
    lines_table: str = "trip_lines",
    table: str = "trips",
) -> None:
    """Load the delivered lines that ``lines_table`` lacks, and nothing else.

    Their enriched rows are written first, then the lines themselves, which
    mark the work as done. A run that fails in between is repeated under the
    same load id, taken from the number of lines stored so far, and so replaces
    the rows of its first attempt.
    """
    warehouse.create_if_absent(lines_table, RAW_SCHEMA)
    warehouse.create_if_absent(table, LINE_TRIPS_SCHEMA)
    stored = warehouse.read(lines_table, RAW_SCHEMA).select(*LINE)
    missing = delivered.join(stored, LINE, "left_anti")
    if missing.isEmpty():
        return
    load_id = f"resume-{stored.count()}"
    index = places if isinstance(places, PlaceIndex) else build_place_index(places)
    rows = trip_rows(conform_schema(missing, keep=tuple(LINE)), index, keep=tuple(LINE))
    warehouse.replace_load(table, rows, LINE_TRIPS_SCHEMA, load_id)
    warehouse.append(lines_table, missing, RAW_SCHEMA, load_id)


def first_of_equal_deliveries(lines: DataFrame, files: DataFrame) -> DataFrame:
    """``file_id``, ``first_file_id``: for each delivery the earliest one with the same lines.

    ``lines`` holds ``file_id``, ``line_no`` and the trip text columns, ``files``
    the deliveries with ``arrived_at``. Files are compared by their number of
    lines and the exclusive or of 120 bits of every line's SHA-256, which needs
    no order and combines inside each task, however large a file is.
    """
    fields = [F.coalesce(F.concat(F.length(c), F.lit(":"), F.col(c)), F.lit("-")) for c in TRIP_TEXT_COLUMNS]
    digest = F.sha2(F.concat_ws(",", F.col("line_no"), *fields), 256)
    halves = [F.conv(F.substring("_digest", start, 15), 16, 10).cast("long") for start in (1, 16)]
    prints = lines.select("file_id", digest.alias("_digest")).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.bit_xor(halves[0]).alias("_high"), F.bit_xor(halves[1]).alias("_low")
    )
    contents = ["_lines", "_high", "_low"]
    known = prints.join(files.select("file_id", "arrived_at"), "file_id")
    firsts = known.groupBy(*contents).agg(F.min_by("file_id", F.struct("arrived_at", "file_id")).alias("first_file_id"))
    return known.join(firsts, contents).select("file_id", "first_file_id")


def load_without_redeliveries(
    layouts: dict[str, DataFrame],
    files: DataFrame,
    places: DataFrame | PlaceIndex,
    warehouse: Warehouse,
    table: str = "trips",
    skipped_table: str = "skipped_deliveries",
) -> None:
    """Load each delivery whose lines no earlier delivery holds; record the others.

    ``layouts`` maps a channel of ``files`` to its rows, in any header layout,
    with ``file_id`` and ``line_no``. Rows of files that ``files`` doesn't list
    for that channel are ignored.
    """
    lines = None
    for channel, rows in layouts.items():
        listed = files.where(F.col("channel") == channel).select("file_id")
        own = conform_schema(rows, keep=tuple(LINE)).join(listed, "file_id", "left_semi")
        lines = own if lines is None else lines.unionByName(own)
    # Stored as a table of its own, so that Spark knows its size when it joins the lines to it.
    warehouse.overwrite("delivery_contents", first_of_equal_deliveries(lines, files), SKIPPED_SCHEMA)
    contents = warehouse.read("delivery_contents", SKIPPED_SCHEMA)
    repeats = F.col("file_id") != F.col("first_file_id")
    index = places if isinstance(places, PlaceIndex) else build_place_index(places)
    due = lines.join(contents.where(~repeats).select("file_id"), "file_id", "left_semi")
    warehouse.create_if_absent(table, LINE_TRIPS_SCHEMA)
    warehouse.append(table, trip_rows(due, index, keep=tuple(LINE)), LINE_TRIPS_SCHEMA)
    warehouse.create_if_absent(skipped_table, SKIPPED_SCHEMA)
    warehouse.append(skipped_table, contents.where(repeats), SKIPPED_SCHEMA)
