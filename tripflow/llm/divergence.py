"""Audit how far the vocabulary of each source is from that of the others in its language.

The counts of all kept terms form a table with a column per source. Most terms
are rare and most of their counts equal, so terms are put in an order that
brings equal counts together, and each column is kept as runs of one count.
Two sources are compared run by run: their run limits are intersected, and the
divergence of a stretch is worked out once and multiplied by its length. The
table is cut into blocks of bounded size whose sums add up.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.rows import stored, table, utf8

#: Letters: A-Z in lower case, a-z and every byte of a character beyond ASCII. All other bytes separate terms.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: Probabilities are whole billionths.
UNIT = 1_000_000_000
#: Terms that a task counts before it hands its counts on, and cells of a block of the table.
HELD_TERMS, BLOCK_CELLS = 500_000, 4_000_000


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n and documents of every term; one row with a null term per (lang, source)."""

    def count(batches):
        found, seen = {}, {}

        def rows():
            for (lang, source), terms in found.items():
                documents = seen[lang, source]
                columns = [[None, *terms], [0, *terms.values()], [0, *(documents[t] for t in terms)]]
                texts = [pa.array([t] * (len(terms) + 1), pa.string()) for t in (lang, source)]
                arrays = [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()), strict=True)]
                yield pa.RecordBatch.from_arrays([*texts, *arrays], names=["lang", "source", "term", "n", "documents"])
            found.clear()
            seen.clear()

        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                terms = text.translate(LETTERS).split()
                found.setdefault((lang, source), Counter()).update(terms)
                seen.setdefault((lang, source), Counter()).update(set(terms))
                if sum(map(len, found.values())) > HELD_TERMS:
                    yield from rows()
        yield from rows()

    texts = docs.select(F.coalesce("lang", F.lit("")), F.coalesce("source", F.lit("")), utf8("text"))
    counted = texts.mapInArrow(count, "lang string, source string, term string, n long, documents long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def probability(n: str, size: str) -> Column:
    """Smoothed share of a term with ``n`` of the occurrences, in billionths; decimals keep any count exact."""
    return F.expr(f"1 + (cast({n} + 1 AS decimal(20, 0)) * {UNIT}) div cast({size} AS decimal(20, 0))")


class Runs:
    """One source's column of a block: where each run of equal counts starts, and its probability."""

    def __init__(self, counts: np.ndarray, size: int):
        self.starts = np.flatnonzero(np.diff(counts, prepend=-1))
        distinct, place = np.unique(counts[self.starts], return_inverse=True)
        # Python's integers have no limit, so large counts stay exact.
        self.p = np.array([1 + UNIT * (c + 1) // size for c in distinct.tolist()], np.int64)[place]

    def at(self, places: np.ndarray) -> np.ndarray:
        return self.p[np.searchsorted(self.starts, places, "right") - 1]


def block_divergences(key, shapes: pa.Table, groups: pa.Table) -> pa.Table:
    """Divergence summed over one block for each ordered pair of a language's sources.

    ``shapes`` has the nonzero counts by source that some terms share, and the
    number of these terms; ``groups`` every source and its size.
    """
    sources = groups["source"].to_pylist()
    column = {s: i for i, s in enumerate(sources)}
    counts = np.zeros((shapes.num_rows, len(sources)), np.int64)
    for row, cells in enumerate(shapes["cells"].to_pylist()):
        for cell in cells:
            counts[row, column[cell["source"]]] = cell["n"]
    order = np.lexsort(counts.T) if len(counts) else np.zeros(0, np.int64)
    before = np.concatenate([[0], np.cumsum(shapes["terms"].to_numpy()[order])])
    runs = [Runs(counts[order, i], n) for i, n in enumerate(groups["size"].to_pylist())]
    found = {"lang": [], "source": [], "item": [], "value": []}
    for i, one in enumerate(runs):
        for j, other in enumerate(runs[:i]):
            starts = np.union1d(one.starts, other.starts)
            length = np.diff(before[np.append(starts, len(counts))])
            p, q = one.at(starts), other.at(starts)
            square = (p - q) * (p - q)
            for a, b, base in ((i, j, q), (j, i, p)):
                found["lang"].append(key[0].as_py())
                found["source"].append(sources[a])
                found["item"].append(sources[b])
                found["value"].append(int((square // base * length).sum()))
    types = {"lang": pa.string(), "source": pa.string(), "item": pa.string(), "value": pa.int64()}
    return pa.table({c: pa.array(found[c], t) for c, t in types.items()})


def pair_divergences(vocabulary: DataFrame, groups: DataFrame) -> DataFrame:
    """lang, source, item and value for each ordered pair of sources (source, item) of a language."""
    shapes = stored(vocabulary.groupBy("lang", "cells").agg(F.count("*").alias("terms")), "count-shapes")
    cells = F.coalesce(F.col("shapes"), F.lit(0)) * F.col("sources")
    blocks = (
        groups.groupBy("lang").agg(F.count("*").alias("sources"))
        .join(shapes.groupBy("lang").agg(F.count("*").alias("shapes")), "lang", "left")
        .select("lang", F.floor(cells / BLOCK_CELLS + 1).alias("blocks"))
    )
    dealt = shapes.join(blocks, "lang").withColumn("block", F.pmod(F.xxhash64("cells"), "blocks"))
    headed = groups.join(blocks, "lang").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    sums = (
        dealt.select("lang", "block", "cells", "terms").groupBy("lang", "block")
        .cogroup(headed.select("lang", "block", "source", "size").groupBy("lang", "block"))
        .applyInArrow(block_divergences, "lang string, source string, item string, value long")
    )
    return sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """How far each source's choice of terms is from other sources and from its whole language.

    Takes lang, source and text, nulls as empty texts; other columns are not
    read. A language keeps the terms in ``least_documents`` or more of its
    documents. With p and q a term's smoothed shares, a term adds
    ``(p - q)^2 / q``. Returns lang, source, part, item, value and rank:
    part ``pair`` has the sum over all terms for every other source of the
    language, part ``term`` the ``top_terms`` terms that the source uses more
    than its language. Sources without terms are compared like any other, and
    a language that keeps no term has zeros. No document gives no row.

    The result has a row per pair of sources; a task holds a bounded block of
    terms for the sources of one language.
    """
    counts = stored(term_counts(docs), "term-counts")
    vocabulary = stored(
        counts.filter("term IS NOT NULL")
        .groupBy("lang", "term")
        .agg(F.sum("documents").alias("documents"), F.sum("n").alias("lang_n"), F.sort_array(F.collect_list(F.struct("source", "n"))).alias("cells"))
        .filter(F.col("documents") >= least_documents)
        .drop("documents"),
        "vocabulary",
    )
    used = vocabulary.select("lang", "term", "lang_n", F.inline("cells"))
    terms = vocabulary.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_size"))
    groups = stored(
        counts.filter("term IS NULL").select("lang", "source")
        .join(used.groupBy("lang", "source").agg(F.sum("n").alias("size")), ["lang", "source"], "left")
        .join(terms, "lang", "left")
        .fillna(0)
        .select("lang", "source", (F.col("size") + F.col("terms")).alias("size"), (F.col("lang_size") + F.col("terms")).alias("lang_size")),
        "groups",
    )
    shares = used.join(groups, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), probability("n", "size").alias("p"), probability("lang_n", "lang_size").alias("q")
    )
    typical = shares.filter("p > q").withColumn("value", F.expr("(p - q) * (p - q) div q"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    parts = [
        ("pair", pair_divergences(vocabulary, groups).withColumn("rank", F.row_number().over(by_value))),
        ("term", typical.withColumn("rank", F.row_number().over(by_value)).filter(F.col("rank") <= top_terms)),
    ]
    pairs, terms = (df.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for part, df in parts)
    return pairs.unionByName(terms)


def diverging_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of all documents."""
    return source_divergence(table(spark, tables_dir, "documents"))


#: The same audit stated over a table ``documents``.
DIVERGING_SOURCES_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS d, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), words AS (
    SELECT d, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term, count(*)::HUGEINT AS n FROM words GROUP BY ALL HAVING count(DISTINCT d) >= 3
), langs AS (
    SELECT lang, count(*) AS v, sum(n) AS n FROM kept GROUP BY lang
), groups AS (
    SELECT DISTINCT lang, source FROM docs
), cells AS (
    SELECT g.lang, g.source, k.term, count(w.term)::HUGEINT AS n
    FROM groups g JOIN kept k USING (lang) LEFT JOIN words w ON w.lang = g.lang AND w.source = g.source AND w.term = k.term
    GROUP BY ALL
), sizes AS (
    SELECT lang, source, sum(n) AS n FROM cells GROUP BY ALL
), shares AS (
    SELECT c.lang, c.source, c.term, c.n, 1 + (1000000000 * (c.n + 1)) // (s.n + l.v) AS p, 1 + (1000000000 * (k.n + 1)) // (l.n + l.v) AS q
    FROM cells c JOIN sizes s USING (lang, source) JOIN langs l USING (lang) JOIN kept k USING (lang, term)
), pairs AS (
    SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source
    GROUP BY ALL
), found AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(p.value, 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN pairs p ON p.lang = a.lang AND p.source = a.source AND p.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM found
)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INTEGER AS rank FROM ranked WHERE part = 'pair' OR rank <= 200
"""
