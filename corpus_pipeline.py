"""Turn crawled documents into a sharded training corpus, stage by stage.

Each stage takes the documents the stage before has left, calls one operator
and applies what it decides. Stages hand documents on as Parquet tables in the
shared folder, so a lost executor costs at most the stage at work. Every row
gets an id of its own before the first decision and is kept or removed by it,
as a doc_id may be null or repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.decontamination import find_leaks, split_items
from tripflow.llm.lines import judge_documents
from tripflow.llm.mixing import mix
from tripflow.llm.rows import stored, table
from tripflow.llm.sharding import number_slots, shard_of
from tripflow.llm.simhash import near_duplicates

#: Name of the row ids while a stage works with them, and the mark that tells their column from the documents' own.
ROW = "_row"
MARK = {"corpus_row_id": True}


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a row id, stored so that every later read finds the same one.

    The first stage adds the column, under a name that the documents don't
    have, and it is carried until mixing repeats rows.
    """
    if row_column(docs):
        return docs
    name, taken = "corpus_row", {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return stored(docs.select("*", F.monotonically_increasing_id().alias(name, metadata=MARK)), "numbered")


def row_column(docs: DataFrame) -> str | None:
    """The column of row ids that an earlier stage added."""
    return next((f.name for f in docs.schema if f.metadata == MARK), None)


def by_row(operator: Callable[..., DataFrame], docs: DataFrame, *args) -> DataFrame:
    """What ``operator``, which tells documents apart by doc_id, finds when row ids stand there."""
    return operator(docs.withColumn("doc_id", F.col(row_column(docs))), *args).withColumnRenamed("doc_id", ROW)


def without(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """``docs`` but those whose row id is in ``removed``.

    The ids are stored first, so Spark knows their size and sends a short list
    to the documents instead of shuffling the texts.
    """
    removed = stored(removed.select(ROW).distinct(), "removed")
    return docs.join(removed, docs[row_column(docs)] == removed[ROW], "left_anti")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that are too short, too repetitive or little more than their host's template lines."""
    docs = numbered(docs)
    return without(docs, by_row(judge_documents, docs).filter("NOT kept"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: that of smallest doc_id, of equal ones the first row."""
    docs = numbered(docs)
    groups = stored(by_row(near_duplicates, docs), "row-groups")
    order = F.struct(F.isnull("doc_id"), "doc_id", ROW)
    first = groups.join(docs.select(F.col(row_column(docs)).alias(ROW), "doc_id"), ROW).groupBy("component_id").agg(F.min(order).alias("first"))
    return without(docs, groups.join(first.select(f"first.{ROW}"), ROW, "left_anti"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark item."""
    docs = numbered(docs)
    return without(docs, by_row(find_leaks, docs, split_items(table(spark, sf_dir, "benchmark"))))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop or repeat documents so that the sources, in order, weigh 1, 2 and 3 in turn.

    The choice follows from what documents hold, not from where their rows lie.
    Equal rows share a key and take the numbers of copies decided for it in turn.
    """
    docs = numbered(docs)
    row = F.col(row_column(docs))
    keyed = docs.select("source", "text", row.alias(ROW), F.xxhash64("doc_id", "source", "text").alias("doc_id"))
    same = Window.partitionBy("doc_id")
    decided = mix(keyed, weights=[1, 2, 3]).select(
        "doc_id", F.col("copies").cast("int").alias("_copies"), F.row_number().over(same.orderBy("copies")).alias("_turn")
    )
    rows = keyed.select(ROW, "doc_id", F.row_number().over(same.orderBy(ROW)).alias("_turn"))
    # A row for every copy to be taken; the join then repeats the documents.
    copies = rows.join(decided, ["doc_id", "_turn"]).filter("_copies > 0").select(ROW, F.explode(F.sequence(F.lit(1), "_copies")).alias("_copy"))
    return docs.join(copies, row == copies[ROW]).select([docs[c] for c in docs.columns if c != row_column(docs)])


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's shard (0 to 23) and its place there, in place of any columns ``shard`` and ``slot``."""
    own = docs.drop("shard", "slot")
    return number_slots(own.withColumn("shard", shard_of(F.col("doc_id"), 24)))


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_dedup),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
