"""Find training documents that hold benchmark items, by BM25 search over the items.

The benchmark is the small side: its items go into an inverted index of a
bounded size, and every passage of every document is a query against it. Items
are kept in blocks, and each term knows the most it can add to any item of a
block. Summed over a passage's terms, these maxima bound the score of the whole
block, so only blocks whose bound reaches the threshold are scored item by
item. Words that many items hold are not looked up for the bound: all of them
together count as what they weigh at most in an item of the block. What scores high enough is then checked against the text itself.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from math import log

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.rows import flat_map, table, utf8

#: ASCII capitals become small letters and ASCII punctuation becomes blanks.
FOLD = bytes(
    c + 32 if 65 <= c <= 90 else 32 if c < 128 and not chr(c).isalnum() else c for c in range(256)
)
SHINGLE = 5
#: Passages of a text whose bounds are computed at a time.
SLICE = 64


def terms(text: bytes) -> list[bytes]:
    return text.translate(FOLD).split()


def overlap(part: list[bytes], passage: list[bytes]) -> float:
    """Share of the part's runs of five words that the passage holds; a shorter part is one run."""
    width = min(SHINGLE, len(part))
    if not width:
        return 1.0
    wanted, held = (set(zip(*(words[i:] for i in range(width)), strict=False)) for words in (part, passage))
    return len(wanted & held) / len(wanted)


class ItemIndex:
    """Inverted index of items (item_id, question, answer) with block maxima.

    A term adds to an item's score its BM25 weight there as a share of the
    weight of all the item's terms, so a passage that holds the whole item
    scores 1 whatever the item's length.
    """

    def __init__(self, items: list[tuple], block: int = 4, k1: float = 1.2, b: float = 0.75):
        self.items = [(i, terms(q), terms(a)) for i, q, a in items]
        self.items = [item for item in self.items if item[1] or item[2]]
        bags = [Counter(q + a) for _, q, a in self.items]
        sizes = [sum(bag.values()) for bag in bags]
        self.longest = max(sizes, default=1)
        holders = Counter(t for bag in bags for t in bag)
        self.term_ids = {t: i for i, t in enumerate(holders)}
        common = {self.term_ids[t] for t, n in holders.items() if n > max(8, len(bags) // 16)}
        self.weights: list[dict[int, float]] = []
        for bag, size in zip(bags, sizes, strict=True):
            norm = k1 * (1 - b + b * size * len(bags) / sum(sizes))
            parts = {
                self.term_ids[t]: log(1 + (len(bags) - holders[t] + 0.5) / (holders[t] + 0.5)) * f * (k1 + 1) / (f + norm)
                for t, f in bag.items()
            }
            whole = sum(parts.values())
            self.weights.append({t: w / whole for t, w in parts.items()})
        # Items alike in what their common words weigh share a block, which keeps its bound close.
        shares = [sum(w for t, w in weights.items() if t in common) for weights in self.weights]
        order = sorted(range(len(bags)), key=shares.__getitem__)
        self.items, self.weights = [self.items[n] for n in order], [self.weights[n] for n in order]
        self.block, self.blocks = block, -(-len(bags) // block)
        self.common = np.array([max(shares[n] for n in order[i : i + block]) for i in range(0, len(order), block)])
        most: dict[int, dict[int, float]] = defaultdict(dict)
        for n, weights in enumerate(self.weights):
            for t, w in weights.items():
                if t not in common:
                    most[t][n // block] = max(w, most[t].get(n // block, 0.0))
        self.starts, self.counts = (np.zeros(len(holders) + 1, np.int64) for _ in range(2))
        places, maxima = [], []
        for t, by_block in most.items():
            self.starts[t], self.counts[t] = len(places), len(by_block)
            places += by_block.keys()
            maxima += by_block.values()
        self.places, self.maxima = np.array(places, np.int64), np.array(maxima, np.float64)

    def bounds(self, ids: np.ndarray, stride: int) -> np.ndarray:
        """Upper bound of the score of each block (column) for each passage of two strides (row)."""
        steps = -(-len(ids) // stride)
        held = np.flatnonzero(self.counts[ids])
        counts = self.counts[ids[held]]
        # One entry for each occurrence of a term and block that has it.
        entry = np.repeat(self.starts[ids[held]] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        cell = np.repeat(held // stride, counts) * self.blocks + self.places[entry]
        sums = np.bincount(cell, self.maxima[entry], steps * self.blocks).reshape(steps, self.blocks)
        return self.common + (sums[:-1] + sums[1:] if steps > 1 else sums)

    def search(self, words: list[bytes], threshold: float):
        """Item number, score and passage of every item that a passage of ``words`` scores at ``threshold`` or more."""
        stride = self.longest
        unknown = len(self.term_ids)
        # Long texts are searched in slices that overlap by a passage.
        for start in range(0, max(1, len(words) - stride), SLICE * stride):
            part = words[start : start + (SLICE + 1) * stride]
            ids = np.fromiter((self.term_ids.get(w, unknown) for w in part), np.int64, len(part))
            for p, block in zip(*np.nonzero(self.bounds(ids, stride) >= threshold), strict=True):
                at = int(p) * stride
                held = set(ids[at : at + 2 * stride].tolist())
                for n in range(block * self.block, min(len(self.items), (block + 1) * self.block)):
                    score = sum(w for t, w in self.weights[n].items() if t in held)
                    if score >= threshold:
                        yield n, score, part[at : at + 2 * stride]


def _item_blocks(items: DataFrame, most_bytes: int):
    """The items in lists of at most about ``most_bytes`` of text."""
    block, size = [], 0
    for row in items.toLocalIterator():
        block.append(tuple(row))
        size += len(row[1]) + len(row[2])
        if size >= most_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_leaks(
    docs: DataFrame, items: DataFrame, threshold: float = 0.6, least_overlap: float = 0.8, index_bytes: int = 8 << 20
) -> DataFrame:
    """Pairs of document and benchmark item where a passage of the document holds the item.

    ``docs`` has doc_id and text; ``items`` has item_id, question and answer.
    Every passage is searched; a passage is long enough to hold any item whole.
    An item is reported with its best score once a passage scores it at
    ``threshold`` or more and holds at least ``least_overlap`` of the question's
    runs of five words and of the answer's. Returns doc_id, item_id, score,
    question_overlap and answer_overlap, one row per pair.

    Indexes are built for ``index_bytes`` of items at a time and each searches
    all documents, so a large benchmark costs more passes but no more memory.
    Null texts match nothing; null questions or answers count as empty, and
    items without words are never found. Repeated rows give one pair.
    """
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    texts = docs.select("doc_id", utf8("text").alias("text"))
    found = spark.createDataFrame([], schema)
    wanted = items.select("item_id", utf8("question").alias("question"), utf8("answer").alias("answer")).orderBy("item_id", "question", "answer")
    for block in _item_blocks(wanted, index_bytes):
        index = ItemIndex([(i, bytes(q), bytes(a)) for i, q, a in block])

        def search(doc_id, text, index=index):
            for n, score, passage in index.search(terms(text), threshold):
                item_id, question, answer = index.items[n]
                in_question, in_answer = overlap(question, passage), overlap(answer, passage)
                if min(in_question, in_answer) >= least_overlap:
                    yield doc_id, item_id, score, in_question, in_answer

        found = found.unionByName(flat_map(texts, search, schema))
    best = F.max(F.struct("score", "question_overlap", "answer_overlap")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def split_items(benchmark: DataFrame, answer_share: float = 0.25) -> DataFrame:
    """Items given as one text, cut into a question and, as the last words, its answer."""
    words = F.split(F.trim(F.coalesce("text", F.lit(""))), r"\s+")
    cut = F.ceil(F.size(words) * (1 - answer_share)).cast("int")
    return benchmark.select(
        "item_id",
        F.array_join(F.slice(words, F.lit(1), cut), " ").alias("question"),
        F.array_join(F.slice(words, cut + 1, F.size(words)), " ").alias("answer"),
    )


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_leaks(table(spark, tables_dir, "documents"), split_items(table(spark, tables_dir, "benchmark")))
