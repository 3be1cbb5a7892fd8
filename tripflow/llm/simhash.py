"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Two fingerprints that differ in at most ``radius`` bits agree in full on
``blocks - radius`` of ``blocks`` blocks of bits. Fingerprints are therefore
sharded once for every choice of so many blocks, by their bits there, and
linked inside each shard by a BK-tree, whose edges carry the Hamming distance
between child and parent: a search follows only the edges within the radius
of its own distance to the parent.
"""

from __future__ import annotations

from itertools import combinations, groupby, islice

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tripflow.llm.components import components
from tripflow.llm.rows import BATCH_ROWS, flat_map, salted_join, stored, table, to_batch, utf8

#: Fingerprints expected in a shard before more blocks are used.
SHARD_ROWS = 64


def fingerprint(text: bytes, words: int = 4) -> int:
    """SimHash of the text's shingles of ``words`` words, ASCII letters lower-cased; 0 without words."""
    tokens = text.lower().split()
    width = min(words, len(tokens))
    if not width:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(width))))
    ones, count = np.zeros(64, np.int64), 0
    while chunk := [xxhash.xxh64_intdigest(s, 42) for s in islice(shingles, 1 << 16)]:
        bits = np.unpackbits(np.array(chunk, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(0, dtype=np.int64)
        count += len(chunk)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


class BKTree:
    """Distinct fingerprints by Hamming distance to their parent; each can be taken out once."""

    def __init__(self, values: list[int]):
        self.values = values
        self.children: list[dict[int, int]] = [{} for _ in values]
        self.parent = [-1] * len(values)
        self.left = [1] * len(values)  # nodes of the subtree that are still in
        self.here = [True] * len(values)
        for node in range(1, len(values)):
            at = 0
            while (found := self.children[at].get(d := (values[node] ^ values[at]).bit_count())) is not None:
                at = found
            self.children[at][d] = node
            self.parent[node] = at
        for node in range(len(values) - 1, 0, -1):
            self.left[self.parent[node]] += self.left[node]

    def take(self, node: int) -> None:
        self.here[node] = False
        while node >= 0:
            self.left[node] -= 1
            node = self.parent[node]

    def near(self, value: int, radius: int) -> list[int]:
        """Nodes still in the tree within ``radius`` bits of ``value``."""
        found, stack = [], [0]
        while stack:
            node = stack.pop()
            if not self.left[node]:
                continue
            distance = (value ^ self.values[node]).bit_count()
            if distance <= radius and self.here[node]:
                found.append(node)
            stack += [c for d, c in self.children[node].items() if abs(d - distance) <= radius]
        return found


def linked(values: list[int], radius: int):
    """Groups of two or more indexes that chains of near values connect.

    A value leaves the tree once it is reached, so a large group of near
    copies costs about one search per member, not one per pair.
    """
    tree = BKTree(values)
    for start in range(len(values)):
        if not tree.here[start]:
            continue
        tree.take(start)
        group = [start]
        for member in group:
            for node in tree.near(values[member], radius):
                tree.take(node)
                group.append(node)
        if len(group) > 1:
            yield group


def block_masks(rows: int, radius: int) -> list[int]:
    """Masks of the bits that shards agree on, for about ``rows`` distinct fingerprints."""
    blocks = radius + 1
    while blocks < 16 and rows / 2 ** (64 * (blocks - radius) / blocks) > SHARD_ROWS:
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - radius)]


def _links(prints: DataFrame, radius: int, masks: list[int]) -> DataFrame:
    """Links (a, b) that join the ids of near ``prints`` (fingerprint, id) to one id per group and shard."""
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    shard = F.explode(
        F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)])
    )
    sharded = prints.select("fingerprint", "id", shard.alias("shard")).select("shard.mask", "shard.bits", "fingerprint", "id")
    schema = "a long, b long"
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))

    def run(batches):
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        out = []
        for _, members in groupby(rows, key=lambda r: r[:2]):
            members = list(members)
            if len(members) > 1:
                for group in linked([m[2] & 0xFFFFFFFFFFFFFFFF for m in members], radius):
                    center = min(members[i][3] for i in group)
                    out += [(center, members[i][3]) for i in group if members[i][3] != center]
            if len(out) >= BATCH_ROWS:
                yield to_batch(out, arrow)
                out = []
        if out:
            yield to_batch(out, arrow)

    return sharded.repartition("mask", "bits").sortWithinPartitions("mask", "bits").mapInArrow(run, schema)


def near_duplicates(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """Fingerprint and group of every row of ``docs`` (doc_id, text).

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; component_id is the smallest doc_id reachable over links. Texts
    without words, null ones included, have the fingerprint 0 and are linked
    like any other. Repeated rows are all returned. A null doc_id takes part
    like any other row, but never names a group that has another id.
    """
    prints = stored(
        flat_map(docs.select("doc_id", utf8("text")), lambda i, t: [(i, _signed(fingerprint(t, words)))], "doc_id long, fingerprint long"),
        "fingerprints",
    )
    distinct = stored(
        prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"), F.count("*").alias("rows")), "distinct-fingerprints"
    )
    # Fingerprints are linked rather than ids, so those that only rows without an id have join others as well.
    nodes = distinct.select("fingerprint", F.col("fingerprint").alias("id"))
    roots = components(_links(nodes, radius, block_masks(distinct.count(), radius)))
    rooted = distinct.join(roots, distinct.fingerprint == roots.node, "left").withColumn("root", F.coalesce("root", "fingerprint"))
    # A row whose fingerprint is its own and unlinked is a group by itself and needs no lookup.
    named = rooted.groupBy("root").agg(F.min("id").alias("component_id"), F.sum("rows").alias("members")).filter("members > 1")
    groups = salted_join(rooted.select("fingerprint", "root"), named, ["root"]).select("fingerprint", "component_id")
    return salted_join(prints, groups, ["fingerprint"], "left").select(
        "doc_id", "fingerprint", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def grouped_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint in hexadecimal and near-duplicate group of every document."""
    found = near_duplicates(table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
