"""Remove passages that the corpus holds more than once, by seeding and extending.

Seeds are winnowed: of the runs of ``SEED_WORDS`` words inside every window of
``length`` words, the one with the smallest hash. Equal windows choose equal
seeds, so two documents that share a window meet at its seed. From a seed that
occurs more than once, the match is extended both ways: first over the whole
stretch of windows that chose this seed, which settles copies at once, then,
where stretches differ, window by window outwards. Repeated windows that touch
add up to the longest repeats, and their words are removed.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.rows import flat_map, salted_join, stored, table, utf8

SEED_WORDS = 8
#: Odd base of the rolling hash, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


class Runs:
    """Hashes of any run of a text's words, each in constant time."""

    up = down = np.ones(1, np.uint64)  # powers of the base and its inverse, as many as the longest text needed

    def __init__(self, words: list[bytes]):
        size = len(words)
        if len(Runs.up) <= size:
            Runs.up, Runs.down = (_powers(b, 1 << max(16, size.bit_length())) for b in (BASE, INVERSE))
        values = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, size)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * Runs.up[:size])])

    def hashes(self, starts: np.ndarray, width) -> np.ndarray:
        found = (self.sums[starts + width] - self.sums[starts]) * Runs.down[starts]
        # Mixed, so that the order of hashes has nothing to do with the words.
        found = (found ^ (found >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return found ^ (found >> np.uint64(29))


def seeds(words: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Seed hash, stretch hash, first window and number of windows of each stretch of windows with one seed."""
    windows = len(words) - length + 1
    if windows < 1:
        return (np.zeros(0, np.int64),) * 4
    runs = Runs(words)
    grams = runs.hashes(np.arange(len(words) - SEED_WORDS + 1), SEED_WORDS)
    chosen = np.arange(windows) + np.lib.stride_tricks.sliding_window_view(grams, length - SEED_WORDS + 1).argmin(1)
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    count = np.diff(first, append=windows)
    stretch = runs.hashes(first, count + length - 1) ^ count.astype(np.uint64)
    return grams[chosen[first]].view(np.int64), stretch.view(np.int64), first, count


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """``doc`` and ``spans`` (first window, mask of repeated windows from there) of documents with repeats.

    ``docs`` has the columns doc, which equal rows share, and text. ``length``
    may be up to 70, as a mask has a bit for each of the windows of a seed.
    """
    found = stored(
        flat_map(docs, lambda doc, text: [(doc, *seeds(text.split(), length))], "doc long, seed array<long>, stretch array<long>, first array<long>, count array<long>"),
        "seeds",
    )
    every = found.select("doc", F.explode(F.arrays_zip("seed", "stretch", "first", "count")).alias("s")).select(
        "doc", "s.seed", "s.stretch", (F.col("s.first") * 64 + F.col("s.count")).alias("at")
    )
    twice = every.groupBy("seed").count().filter("count > 1").select("seed")
    met = stored(salted_join(every, twice, ["seed"]), "met-seeds")

    # Equal stretches are repeats as a whole; of each kind, one meets the other kinds at its seed.
    kinds = stored(
        met.groupBy("seed", "stretch").agg(F.count("*").alias("n"), F.min(F.struct("doc", "at")).alias("one")), "stretches"
    )
    several = kinds.groupBy("seed").count().filter("count > 1").select("seed")
    extended = (
        salted_join(kinds, several, ["seed"])
        .groupBy(F.col("one.doc").alias("doc"))
        .agg(F.collect_list(F.struct("seed", "stretch", "one.at")).alias("open"))
    )

    def extend(open_seeds, text):
        runs = Runs(text.split())
        for s in open_seeds:
            first, count = divmod(s["at"], 64)
            for i, w in enumerate(runs.hashes(np.arange(first, first + count), length).view(np.int64).tolist()):
                yield s["seed"], s["stretch"], i, w

    one_text = docs.join(extended, "doc").dropDuplicates(["doc"]).select("open", "text")
    windows = stored(flat_map(one_text, extend, "seed long, stretch long, place int, window long"), "extended")
    shared = windows.groupBy("seed", "window").count().filter("count > 1").drop("count")
    masks = (
        salted_join(windows, shared, ["seed", "window"])
        .groupBy("seed", "stretch")
        .agg(F.sum(F.expr("shiftleft(1L, place)")).alias("mask"))
    )
    repeats = (
        kinds.join(masks, ["seed", "stretch"], "left")
        .select("seed", "stretch", F.when(F.col("n") > 1, F.lit(-1)).otherwise(F.col("mask")).alias("mask"))
        .filter("mask IS NOT NULL")
    )
    return (
        salted_join(met, stored(repeats, "repeats"), ["seed", "stretch"])
        .groupBy("doc")
        .agg(F.collect_set(F.struct("at", "mask")).alias("spans"))
    )


def _without(words: list[bytes], spans, length: int) -> list[bytes]:
    edges = np.zeros(len(words) + 1, np.int64)
    for span in spans:
        first, count = divmod(span["at"], 64)
        for i in range(count):
            if span["mask"] >> i & 1:
                edges[first + i] += 1
                edges[first + i + length] -= 1
    return list(compress(words, (np.cumsum(edges[:-1]) == 0).tolist()))


def remove_repeats(docs: DataFrame, length: int = 35) -> DataFrame:
    """Cut every word inside a run of ``length`` words that also starts anywhere else, in any document.

    Takes doc_id and text; returns doc_id, n_words, n_removed and kept (the
    words left, with single spaces) for every row. All copies of a passage go,
    as windows are judged on the input. Null texts have no words. Repeated rows
    are copies of each other like any equal texts.
    """
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc"), utf8("text").alias("text"))
    spans = repeated_windows(keyed.select("doc", "text"), length)

    def cut(doc_id, text, spans):
        words = text.split()
        kept = _without(words, spans, length) if spans else words
        yield doc_id, len(words), len(words) - len(kept), b" ".join(kept)

    whole = keyed.join(spans, "doc", "left").select("doc_id", "text", "spans")
    cut_rows = flat_map(whole, cut, "doc_id long, n_words long, n_removed long, kept binary")
    return cut_rows.withColumn("kept", F.col("kept").cast("string"))


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from every document as repeated passages, and a digest of what is left."""
    cut = remove_repeats(table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
