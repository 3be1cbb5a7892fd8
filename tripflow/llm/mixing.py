"""Mix sources to target weights by pivotal dependent rounding.

A source that should give 1.4 times its words needs 1.4 copies of each
document. Whole copies are taken as they are. The fractions are rounded in
pairs: two documents trade probability, in words, until one of them is taken
for certain or left out, and the other carries on with what remains. A source
then misses its target by one document at most, and every document keeps its
expected number of copies. Documents trade inside small groups first and what
is left of each group meets in the next round, so no task sees a whole source.
"""

from __future__ import annotations

from itertools import groupby

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tripflow.llm.rows import BATCH_ROWS, WORD, stored, table, to_batch

#: Documents that trade in one group of the first round, and leftovers in one group of a later round.
GROUP_ROWS = 4096

DECIDED = "group long, source string, doc_id long, size long, share double, taken boolean"


def source_targets(sizes: dict, weights: list[float], most: float) -> dict:
    """Target words of each source.

    Sources in code point order, null last, take ``weights`` in turn and share
    the words of all. None gets more than ``most`` times its own words; what is
    cut is shared again by weight among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, open_sources, left = {}, [s for s in order], float(sum(sizes.values()))
    while open_sources:
        total = sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if left * weight[s] / total > most * sizes[s]]
        for s in full or open_sources:
            targets[s] = float(most * sizes[s]) if full else left * weight[s] / total
        left -= sum(targets[s] for s in full)
        open_sources = [s for s in open_sources if full and s not in targets]
    return targets


def _trade(rows, seed: int):
    """Round the shares of one group's (doc_id, size, share) rows; yields each with its decision.

    The last row has the decision None if a fraction is left of it.
    """
    held = None
    for doc_id, size, share in rows:
        if held is None:
            held = (doc_id, size, share)
            continue
        other, other_size, other_share = held
        # Words move from this row to the held one or back; the chances keep each row's expected share.
        gain = min((1 - other_share) * other_size, share * size)
        give = min(other_share * other_size, (1 - share) * size)
        draw = xxhash.xxh64_intdigest(f"{other} {doc_id}", seed) / 2**64
        moved = gain if draw * (gain + give) < give else -give
        held = None
        for row in ((other, other_size, other_share + moved / other_size), (doc_id, size, share - moved / size)):
            if 1e-9 < row[2] < 1 - 1e-9:
                held = row
            else:
                yield (*row, row[2] > 0.5)
    if held:
        yield (*held, None)


def _round(rows: DataFrame, seed: int) -> DataFrame:
    """One round of trading: every row with its decision, None for one row per group and source at most."""
    arrow = to_arrow_schema(T.StructType.fromDDL(DECIDED))

    def run(batches):
        dealt = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        out = []
        for key, members in groupby(dealt, key=lambda r: r[:2]):
            for row in _trade((m[2:] for m in members), seed):
                out.append((*key, *row))
                if len(out) >= BATCH_ROWS:
                    yield to_batch(out, arrow)
                    out = []
        if out:
            yield to_batch(out, arrow)

    # Rows that tie in this order are equal, so any order of them gives the same result.
    order = ["group", "source", "doc_id", "size", "share"]
    return rows.select(order).repartition("group", "source").sortWithinPartitions(order).mapInArrow(run, DECIDED)


def mix(docs: DataFrame, weights: list[float], most: float = 3.0, seed: int = 7) -> DataFrame:
    """How many copies of each document of ``docs`` (doc_id, source, text) bring its source to its target.

    Returns doc_id, size (words), source, source_size, target and copies, one
    row per input row, repeated rows included. A null text has no words;
    documents without words are never taken. One row per source is gathered to
    set the targets by ``source_targets``.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(docs.select("doc_id", "source", size.alias("size")), "mix-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("docs")).collect()
    targets = source_targets({t.source: t.words for t in totals}, weights, most)
    rates = F.broadcast(  # one row per source, as gathered above
        spark.createDataFrame(
            [(t.source, t.words, targets[t.source], min(most, targets[t.source] / (t.words or 1))) for t in totals],
            "name string, source_size long, target double, rate double",
        )
    )
    by_source = F.col("source").eqNullSafe(F.col("name"))
    share = F.col("rate") - F.floor("rate")
    rated = sized.join(rates, by_source).withColumn("share", F.when(F.col("size") > 0, share).otherwise(0.0))

    columns = ["doc_id", "source", "size", "taken"]
    decided = rated.filter("share = 0").withColumn("taken", F.lit(False)).select(columns)
    groups = sum(t.docs for t in totals) // GROUP_ROWS + 1
    rows = rated.filter("share > 0").withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
    while True:
        done = stored(_round(rows, seed), "mix-round")
        decided = decided.unionByName(done.filter("taken IS NOT NULL").select(columns))
        rows = done.filter("taken IS NULL")
        if groups == 1:
            break
        groups = groups // GROUP_ROWS + 1
        rows = rows.withColumn("group", F.pmod("group", F.lit(groups)))
    # One fraction is left per source; it is drawn by its own chance.
    draw = F.pmod(F.xxhash64("source", "doc_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    decided = decided.unionByName(rows.withColumn("taken", draw < F.col("share")).select(columns))
    copies = F.when(F.col("size") > 0, F.floor("rate")).otherwise(0) + F.col("taken").cast("long")
    return decided.join(rates, by_source).select(
        "doc_id", "size", "source", "source_size", "target", copies.cast("long").alias("copies")
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken of every document when the sources weigh 1, 2 and 3 in turn."""
    mixed = mix(table(spark, tables_dir, "documents"), weights=[1, 2, 3])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
