"""Remove the rows of upload batches that a loader wrote into a table twice.

A double load appends an already loaded batch of consecutive rows again, so
the table holds a run of rows equal, row by row, to an earlier run at a fixed
distance. Rows are taken in stored order (file, then row within the file).

1. Every row gets its position and a hash of its whole content, NULLs
   included, and the distance back to the first row with the same content.
2. Rows of one distance that follow each other, with a few others between them
   at most, form a run. Runs are found inside stretches of ``STRETCH`` positions
   and then joined across them, so no task sorts more than one stretch.
3. The rows of a long enough run are removed when they equal the row exactly
   that distance earlier.

A batch may have any length from ``min_rows`` on and may be loaded any number of
times; its first copy stays. The table doesn't say which file a row came from,
so a file delivered again under another name counts as loaded twice as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.operators.partitioning import prefix_offsets

#: Positions in which runs are searched at a time, and positions in a block of the final comparison.
STRETCH, BLOCK = 1_000_000, 2_500
#: Rows of other distances that may lie between two rows of a run: their content also occurs before the batch.
SLACK = 20
#: Parts into which the rows of one content are dealt, as a few contents may fill much of a table.
SALTS = 8


def with_positions(df: DataFrame) -> DataFrame:
    """Add ``_pos``, each row's position in stored order across the table's files."""
    located = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    sizes = located.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    offsets = prefix_offsets(sizes, "_file", "_n").withColumnRenamed("offset", "_offset")
    return located.join(offsets, "_file").select(*df.columns, (F.col("_offset") + F.col("_row")).alias("_pos"))


def content_hash(columns: list[str]) -> F.Column:
    """A hash of a whole row; NULL and empty text, and column order, are told apart."""
    return F.xxhash64(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}))


def repeated_runs(gaps: DataFrame, min_rows: int, share: float) -> DataFrame:
    """Parts (``_gap``, ``_start``, ``_end``) of the runs in ``gaps`` (``_pos``, ``_gap``), each inside one stretch."""
    stretch = (F.col("_pos") / STRETCH).cast("long")
    in_order = Window.partitionBy("_gap", "_stretch").orderBy("_pos")
    begins = F.coalesce(F.col("_pos") - F.lag("_pos").over(in_order) > SLACK, F.lit(True)).cast("long")
    parts = (
        gaps.withColumn("_stretch", stretch)
        .withColumn("_begins", begins)
        .withColumn("_part", F.sum("_begins").over(in_order))
        .groupBy("_gap", "_stretch", "_part")
        .agg(F.min("_pos").alias("_start"), F.max("_pos").alias("_end"), F.count(F.lit(1)).alias("_n"))
    )
    # Only a part at the edge of its stretch can go on in the next one; other short parts are chance repeats.
    at_edge = (F.col("_start") % STRETCH <= SLACK) | (F.col("_end") % STRETCH >= STRETCH - SLACK)
    parts = parts.where(at_edge | (F.col("_n") >= min_rows))
    by_start = Window.partitionBy("_gap").orderBy("_start")
    begins = F.coalesce(F.col("_start") - F.lag("_end").over(by_start) > SLACK, F.lit(True)).cast("long")
    run = Window.partitionBy("_gap", "_run")
    rows, length = F.sum("_n").over(run), F.max("_end").over(run) - F.min("_start").over(run) + 1
    joined = parts.withColumn("_begins", begins).withColumn("_run", F.sum("_begins").over(by_start))
    return (
        joined.withColumns({"_rows": rows, "_length": length})
        .where((F.col("_rows") >= min_rows) & (F.col("_rows") >= share * F.col("_length")))
        .select("_gap", "_start", "_end")
    )


def double_loaded(df: DataFrame, min_rows: int = 100, share: float = 0.8) -> DataFrame:
    """Positions (``_pos``) of rows that repeat a re-loaded batch; ``df`` has ``_pos``.

    ``share`` is the least part of a run's rows that must have its distance.
    """
    columns = [c for c in df.columns if c != "_pos"]
    rows = df.select("_pos", content_hash(columns).alias("_h"))
    first = rows.groupBy("_h").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    first = first.select("_h", "_first", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt"))
    repeats = rows.withColumn("_salt", (F.col("_pos") % SALTS).cast("int")).join(first, ["_h", "_salt"])
    gaps = repeats.select("_pos", (F.col("_pos") - F.col("_first")).alias("_gap")).where("_gap > 0")

    # The first rows of a batch may lack the run's distance, so a run is compared a little beyond its ends.
    runs = repeated_runs(gaps, min_rows, share).select("_gap", (F.col("_start") - SLACK).alias("_from"), (F.col("_end") + SLACK).alias("_to"))
    blocks = F.sequence(F.floor(F.col("_from") / BLOCK), F.floor(F.col("_to") / BLOCK))
    near = runs.withColumn("_block", F.explode(blocks))
    candidates = rows.withColumn("_block", F.floor(F.col("_pos") / BLOCK)).join(near, "_block").where("_pos BETWEEN _from AND _to")
    earlier = rows.select(F.col("_pos").alias("_then"), F.col("_h").alias("_h_then"))
    matched = candidates.join(earlier, candidates["_pos"] - candidates["_gap"] == earlier["_then"])
    return matched.where(F.col("_h") == F.col("_h_then")).select("_pos").distinct()


def dedupe_double_loads(df: DataFrame, min_rows: int = 100, share: float = 0.8) -> DataFrame:
    """The rows of a stored table without the rows of re-loaded batches."""
    positioned = with_positions(df)
    removed = double_loaded(positioned, min_rows, share)
    return positioned.join(removed, "_pos", "left_anti").drop("_pos")
