"""Find the phrases whose words stand together more often than their parts suggest.

Texts form a graph for each language: a node is a run of words one shorter than
the longest phrase, an edge a run of full length that leads from the node of
its first words to that of its last. Only edges are counted over the corpus.
A piece of text ends in shorter runs, counted along with them, so what flows
out of a node, its ends included, is the count of that node's words, and the
counts of shorter phrases are sums over nodes. Nodes that everything enters
and leaves by one edge are joined into paths: a long path is a passage that
repeats as a whole rather than an expression.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tripflow.llm.arrays import positions, span_hashes
from tripflow.llm.components import components
from tripflow.llm.rows import salted_join, stored, table, to_batch, utf8

#: A-Z in lower case, tabs as blanks, and a line feed for each character that ends a piece.
PIECES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)
BLANK, END = 32, 10
#: Bytes of text cut into runs at a time; a longer piece is cut as a whole.
CHUNK_BYTES = 1 << 20
#: Groups that each language's phrases are dealt to before the best ones are ranked.
RANK_GROUPS = 64


def word_runs(text: bytes, width: int) -> pa.Array:
    """For every word of ``text``, the run of up to ``width`` words that starts there and ends in its piece.

    Pieces end with a line feed; a run has single blanks between its words and
    a line feed after the last.
    """
    codes = np.frombuffer(text + b"\n", np.uint8)
    blank = codes == BLANK
    # Of several blanks the last stays, and none before the end of a piece.
    codes = codes[~blank | ~np.concatenate([blank[1:] | (codes[1:] == END), [False]])]
    ends = codes == END
    word = ~ends & (codes != BLANK)
    starts = np.flatnonzero(word & ~np.concatenate([[False], word[:-1]]))
    stops = np.flatnonzero(word & ~np.concatenate([word[1:], [False]])) + 1
    piece = np.cumsum(ends)[starts]
    last = np.minimum(np.arange(len(starts)) + width, np.searchsorted(piece, piece, "right")) - 1
    lengths = stops[last] - starts + 1
    data = codes[positions(starts, lengths)]
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    data[bounds[1:] - 1] = END
    return strings(data, bounds)


def strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Texts that lie end to end in ``data``, between ``bounds``."""
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data))


def runs_of(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a column of texts, end to end, and their bounds."""
    texts = texts.combine_chunks()
    _, bounds, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(bounds, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def first_words(data: np.ndarray, bounds: np.ndarray, words: int) -> np.ndarray:
    """Where the first ``words`` words of each run stop; shorter runs stop before their line feed."""
    blanks = np.append(np.flatnonzero(data == BLANK), len(data))
    nth = np.minimum(np.searchsorted(blanks, bounds[:-1]) + words - 1, len(blanks) - 1)
    return np.minimum(blanks[nth], bounds[1:] - 1)


def total(texts: pa.Array, counts: pa.Array) -> pa.Table:
    """Each different text with the sum of its counts, as ``phrase`` and ``n``."""
    sums = pa.table({"phrase": texts, "n": counts}).group_by("phrase", use_threads=False).aggregate([("n", "sum")])
    return pa.table({"phrase": sums["phrase"], "n": sums["n_sum"]})


def _chunks(text: bytes):
    """``text`` in parts of about ``CHUNK_BYTES`` that end with a piece."""
    start = 0
    while start < len(text):
        stop = text.find(b"\n", start + CHUNK_BYTES) + 1 or len(text)
        yield text[start:stop]
        start = stop


def count_edges(docs: DataFrame, longest: int, part_bytes: int = 8 << 20) -> DataFrame:
    """lang, part, runs and counts: how often runs of ``longest`` words occur, and shorter ones that end a piece.

    A row packs the runs that a chunk of text sends to one part of the graph,
    with their counts in the chunk. All edges of a node go to the same part,
    and there is one part for every ``part_bytes`` of text.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), utf8("text").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // part_bytes + 1

    def packed(chunk):
        runs = word_runs(chunk, longest)
        edges = total(runs, pa.array(np.ones(len(runs), np.int64)))
        data, bounds = runs_of(edges["phrase"])
        part = span_hashes(data, bounds[:-1], first_words(data, bounds, longest - 1)) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        data = data[positions(bounds[order], np.diff(bounds)[order])]
        bounds = np.concatenate([[0], np.cumsum(np.diff(bounds)[order])])
        counts = edges["n"].to_numpy()[order]
        found, first = np.unique(part[order], return_index=True)
        for p, a, b in zip(found.tolist(), first, [*first, len(order)][1:], strict=True):
            yield p, data[bounds[a] : bounds[b]].tobytes(), counts[a:b].astype("<i8").tobytes()

    def count(batches):
        for batch in batches:
            by_lang = {}
            for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                by_lang.setdefault(lang, []).append(text)
            for lang, found in by_lang.items():
                for chunk in _chunks(b"\n".join(found).translate(PIECES)):
                    if rows := [(lang, *row) for row in packed(chunk)]:
                        yield to_batch(rows, arrow)

    schema = "lang string, part long, runs binary, counts binary"
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))
    return texts.mapInArrow(count, schema)


def phrase_counts(edges: DataFrame, longest: int, least: int) -> DataFrame:
    """lang, phrase, words and n of all single words and of longer phrases with ``n >= least``."""

    def flow(key, rows):
        data = np.frombuffer(b"".join(rows["runs"].to_pylist()), np.uint8)
        bounds = np.concatenate([[0], np.flatnonzero(data == END) + 1])
        counts = pa.array(np.frombuffer(b"".join(rows["counts"].to_pylist()), "<i8"))
        whole = total(strings(data, bounds), counts)
        found = [(longest, whole)]
        for words in range(longest - 1, 0, -1):
            stops = first_words(data, bounds, words)
            lengths = stops - bounds[:-1] + 1
            data = data[positions(bounds[:-1], lengths)]
            bounds = np.concatenate([[0], np.cumsum(lengths)])
            data[bounds[1:] - 1] = END
            node = total(strings(data, bounds), counts)
            found.append((words, node))
            data, bounds = runs_of(node["phrase"])
            counts = node["n"]
        tables = []
        for words, table in found:
            blanks = pc.count_substring(table["phrase"], " ")
            keep = pc.equal(blanks, words - 1)
            if words >= max(2, longest - 1):  # found in this part alone
                keep = pc.and_(keep, pc.greater_equal(table["n"], least))
            table = table.filter(keep)
            langs = pa.array([key[0].as_py()] * table.num_rows, pa.string())
            kinds = pa.array(np.full(table.num_rows, words, np.int32))
            tables.append(pa.table({"lang": langs, "phrase": pc.utf8_rtrim(table["phrase"], "\n"), "words": kinds, "n": table["n"]}))
        return pa.concat_tables(tables)

    sums = edges.groupBy("lang", "part").applyInArrow(flow, "lang string, phrase string, words int, n long")
    return sums.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).filter((F.col("words") == 1) | (F.col("n") >= least))


def path_words(phrases: DataFrame, longest: int) -> DataFrame:
    """lang, phrase and path_words, the length of the unbranched path that an edge lies on, for paths of several edges."""
    edges = phrases.filter(F.col("words") == longest).withColumn("id", F.xxhash64("lang", "phrase"))
    into = edges.select("lang", F.expr(f"substring_index(phrase, ' ', {1 - longest})").alias("phrase"), "n", F.col("id").alias("a"))
    out = edges.select("lang", F.expr(f"substring_index(phrase, ' ', {longest - 1})").alias("phrase"), "n", F.col("id").alias("b"))
    # An edge with the count of its node is the only one on its side, so these joins find at most one pair for each node.
    nodes = phrases.filter(F.col("words") == longest - 1).select("lang", "phrase", "n")
    links = nodes.join(into, ["lang", "phrase", "n"]).join(out, ["lang", "phrase", "n"]).select("a", "b")
    joined = components(links)
    paths = joined.groupBy("root").agg((F.count("*") + longest).alias("path_words"))
    members = joined.unionByName(paths.select(F.col("root").alias("node"), "root"))
    lengths = salted_join(members, paths, ["root"]).select(F.col("node").alias("id"), "path_words")
    return edges.join(lengths, "id").select("lang", "phrase", "path_words")


def mine_phrases(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000, inside_percent: int = 50) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts would by chance.

    Takes lang and text; a null lang is ``und``, a null text is empty, other
    columns are not read. Texts are lower-cased (A-Z) and cut into pieces at
    punctuation and line breaks; phrases of 2 to ``longest`` words lie in one
    piece and are candidates from ``least`` occurrences (a) on. A candidate is cut
    where ``a^2 / (l * r)``, in millionths and rounded down, is smallest, l and r
    being the counts of both parts; that is its score. Candidates that lie in a
    longer one with at least ``inside_percent`` of their occurrences are left
    out. Returns lang, rank, phrase, a, l, r, n (words of the language), score
    and path_words: the words of the unbranched path around the phrase, its own
    number where it has none. Repeated documents count each time.
    """
    phrases = stored(phrase_counts(count_edges(docs, longest), longest, least), "phrase-counts")
    candidates = phrases.filter("words > 1")
    parts = phrases.select("lang", "phrase", "n")
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "*", F.expr("substring_index(phrase, ' ', k)").alias("first"), F.expr("substring_index(phrase, ' ', k - words)").alias("rest")
    )
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = salted_join(cuts, parts.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    exact = {c: f"cast({c} AS decimal(15, 0))" for c in ("n", "l", "r")}
    score = F.expr(f"({exact['n']} * {exact['n']} * 1000000) div ({exact['l']} * {exact['r']})")
    scored = cuts.groupBy("lang", "phrase", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # Of all longer candidates around a phrase, one that is a single word longer has the most occurrences.
    ends = F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))
    around = candidates.filter("words > 2").select("lang", F.explode(ends).alias("phrase"), "n")
    around = around.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    free = scored.join(around, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("n"))
    )
    best = [F.desc("cut.score"), F.desc("n"), F.asc("phrase")]
    group = F.pmod(F.xxhash64("phrase"), F.lit(RANK_GROUPS))
    chosen = free.withColumn("rank", F.row_number().over(Window.partitionBy("lang", group).orderBy(*best))).filter(F.col("rank") <= top)
    chosen = chosen.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).filter(F.col("rank") <= top)
    sizes = phrases.filter("words = 1").groupBy("lang").agg(F.sum("n").alias("size"))
    own = F.length("phrase") - F.length(F.replace("phrase", F.lit(" "), F.lit(""))) + 1
    return (
        chosen.join(sizes, "lang")
        .join(path_words(phrases, longest), ["lang", "phrase"], "left")
        .select(
            "lang", F.col("rank").cast("long"), "phrase", F.col("n").alias("a"), "cut.l", "cut.r", F.col("size").alias("n"), "cut.score",
            F.coalesce("path_words", own.cast("long")).alias("path_words"),
        )
    )


def corpus_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of all documents."""
    return mine_phrases(table(spark, tables_dir, "documents"))


#: The same phrases, but for path_words, stated over a table ``documents``.
CORPUS_PHRASES_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                        '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), words AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w FROM pieces
), runs AS (
    SELECT lang, k, list_aggregate(w[i:i + k - 1], 'string_agg', ' ') AS phrase
    FROM (SELECT lang, w, k, unnest(range(1, len(w) - k + 2)) AS i FROM words, range(1, 4) AS widths(k))
), counts AS (
    SELECT lang, k, phrase, count(*)::HUGEINT AS n FROM runs GROUP BY ALL
), candidates AS (
    SELECT * FROM counts WHERE k > 1 AND n >= 10
), cuts AS (
    SELECT lang, k, phrase, n, cut, array_to_string(string_split(phrase, ' ')[:cut], ' ') AS first,
           array_to_string(string_split(phrase, ' ')[cut + 1:], ' ') AS rest
    FROM candidates, range(1, 3) AS cuts(cut) WHERE cut < k
), scored AS (
    SELECT c.lang, c.k, c.phrase, c.n AS a, l.n AS l, r.n AS r, 1000000 * c.n * c.n // (l.n * r.n) AS score,
           row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY 1000000 * c.n * c.n // (l.n * r.n), cut) AS place
    FROM cuts c JOIN counts l ON l.lang = c.lang AND l.phrase = c.first JOIN counts r ON r.lang = c.lang AND r.phrase = c.rest
), free AS (
    SELECT * FROM scored s
    WHERE place = 1 AND NOT EXISTS (
        SELECT 1 FROM candidates o
        WHERE o.lang = s.lang AND o.k > s.k AND contains(' ' || o.phrase || ' ', ' ' || s.phrase || ' ') AND 100 * o.n >= 50 * s.a)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank FROM free
)
SELECT lang, rank, phrase, a::BIGINT AS a, l::BIGINT AS l, r::BIGINT AS r,
       (SELECT sum(n) FROM counts c WHERE c.lang = ranked.lang AND k = 1)::BIGINT AS n, score::BIGINT AS score
FROM ranked WHERE rank <= 2000
"""
