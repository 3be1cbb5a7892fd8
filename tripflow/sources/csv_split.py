"""Read large CSV files by many tasks each, although fields may hold line breaks.

Spark splits text files at any line, but a line is the start of a record only
if no quoted field is open before it, which depends on all quotes earlier in
the file. Every split's quotes are counted first. Summed up in file order they
tell which splits start inside a quoted field, so each split can then find its
own records. A record that crosses from one split into others arrives in
pieces, and only these few pieces are shuffled and joined.

Quotes must follow RFC 4180: fields that hold one are quoted, with each quote
inside doubled.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: What a row of text is: a whole record, the end of a record from an earlier split, the start of one that goes on, a header.
RECORD, END, START, HEADER = range(4)
PIECES = "path string, block long, kind int, text string"


def _lines(spark: SparkSession, paths: str | list[str], recursive: bool) -> DataFrame:
    """Lines with their file and the first byte of their split."""
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", str(recursive).lower()).text(paths)
    return lines.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), "value")


def splits_inside_quotes(lines: DataFrame) -> dict[tuple[str, int], bool]:
    """For each split, whether it starts inside a quoted field. There is one entry per split, as in Spark's own file listing."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    counts = lines.groupBy("path", "block").agg(F.sum(quotes).alias("quotes")).orderBy("path", "block").collect()
    inside = {}
    for _, splits in groupby(counts, key=lambda r: r.path):
        seen = 0
        for split in splits:
            inside[split.path, split.block] = seen % 2 == 1
            seen += split.quotes
    return inside


def split_records(lines: DataFrame, inside: dict[tuple[str, int], bool]) -> DataFrame:
    """path, block, kind and text of the records, or pieces of records, in every split."""

    def rows(key, kinds, texts):
        n = len(texts)
        columns = [pa.array([key[0]] * n), pa.array(np.full(n, key[1])), pa.array(kinds, pa.int32()), pa.array(texts, pa.string())]
        return pa.RecordBatch.from_arrays(columns, names=["path", "block", "kind", "text"])

    def find(batches):
        key, quoted, held, kind = None, False, [], RECORD
        for batch in batches:
            paths, blocks = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            bounds = [i for i in range(len(paths)) if i == 0 or (paths[i], blocks[i]) != (paths[i - 1], blocks[i - 1])]
            for start, stop in zip(bounds, [*bounds[1:], len(paths)], strict=True):
                if (paths[start], blocks[start]) != key:
                    if held:
                        yield rows(key, [END if kind == END else START], ["\n".join(held)])
                    key, held = (paths[start], blocks[start]), []
                    if key not in inside:
                        raise ValueError(f"{key[0]} is now split at other places; read it again")
                    quoted = inside[key]
                    kind = END if quoted else HEADER if key[1] == 0 else RECORD
                values = batch.column(2).slice(start, stop - start)
                after = np.cumsum(pc.count_substring(values, '"').to_numpy()) + quoted
                # A record ends with each line after which no quoted field is open.
                ends = np.flatnonzero(after % 2 == 0) + 1
                quoted = bool(after[-1] % 2)
                if kind == RECORD and not held and len(ends) == len(values):
                    yield rows(key, np.zeros(len(values), np.int32), values)
                    continue
                texts, kinds, values, first = [], [], values.to_pylist(), 0
                for end in ends.tolist():
                    texts.append("\n".join([*held, *values[first:end]]))
                    kinds.append(kind)
                    held, first, kind = [], end, RECORD
                held.extend(values[first:])
                if texts:
                    yield rows(key, kinds, texts)
        if held:
            yield rows(key, [END if kind == END else START], ["\n".join(held)])

    return lines.mapInArrow(find, PIECES)


def joined_pieces(pieces: DataFrame) -> DataFrame:
    """The records that cross splits, each put together from its pieces; at most two pieces come from a split."""
    in_order = Window.partitionBy("path").orderBy("block", "kind")
    numbered = pieces.withColumn("record", F.sum((F.col("kind") == START).cast("int")).over(in_order))
    parts = F.array_sort(F.collect_list(F.struct("block", "kind", "text")))
    return numbered.groupBy("path", "record").agg(F.array_join(F.transform(parts, lambda p: p["text"]), "\n").alias("text"))


def read_split_csv(spark: SparkSession, paths: str | list[str], recursive: bool, columns: list[str], options: dict[str, str]) -> DataFrame:
    """The rows of CSV files with the header ``columns``, all text, as ``spark.read.csv`` gives them file by file.

    A file with another header fails the read. Row order is not kept.
    """
    lines = _lines(spark, paths, recursive)
    inside = splits_inside_quotes(lines)
    found = split_records(lines, inside)
    records = found.where(F.col("kind").isin(RECORD, HEADER)).select("path", "kind", "text")
    if any(inside.values()):
        crossing = joined_pieces(found.where(F.col("kind").isin(END, START)))
        records = records.unionByName(crossing.select("path", F.lit(RECORD).alias("kind"), "text"))
    # Files may end their lines with a carriage return as well, within fields too.
    text = F.regexp_replace(F.replace("text", F.lit("\r\n"), F.lit("\n")), "\r$", "")
    schema = ", ".join(f"`{c}` string" for c in columns)
    parsed = records.select("path", "kind", text.alias("text")).where("text <> ''").select(
        "path", "kind", F.from_csv("text", schema, {k: v for k, v in options.items() if k in ("escape", "mode")}).alias("row")
    )
    names = F.array(*[F.ltrim(F.col("row")[c], F.lit("\ufeff")) if i == 0 else F.col("row")[c] for i, c in enumerate(columns)])
    wrong = (F.col("kind") == HEADER) & ~names.eqNullSafe(F.array(*map(F.lit, columns)))
    error = F.raise_error(F.concat(F.lit("the header differs from that of the other files: "), "path"))
    return parsed.where(F.when(wrong, error.cast("boolean")).otherwise(F.col("kind") != HEADER)).select("row.*")
