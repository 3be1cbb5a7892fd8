"""Score texts for toxicity with a small recurrent network over words and their characters.

Each word is a vector of evidence: how much more often it, and the groups of
characters in it, appear in toxic documents than in others. A bidirectional
gated recurrent network reads windows of such vectors, attention pools its
states, and a document scores as its worst window. Windows overlap and cover
the whole text. The network is trained here, in numpy.
"""

from __future__ import annotations

from collections import Counter
from math import log

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tripflow.llm.decontamination import terms
from tripflow.llm.rows import table, to_batch, utf8

WINDOW, STRIDE = 64, 48
#: Length of the character groups, the marks of a word's start and end included.
GROUP = 5
FEATURES = 4


def sigmoid(x):
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def groups(word: bytes) -> list[str]:
    """Character groups of a word between marks of its start and end."""
    text = f"<{word.decode('utf-8', 'replace').lower()}>"
    return [text[i : i + GROUP] for i in range(max(1, len(text) - GROUP + 1))]


def evidence(texts: list[list[bytes]], toxic: list[int], prior: float = 4.0) -> tuple[dict, dict, dict]:
    """Log odds of toxic documents for words and character groups, shrunk to 0 where few documents hold them.

    Three tables: for any text, and for a document of the sample labelled 0 or
    1, from whose point of view its own label is left out.
    """
    counts: tuple[Counter, Counter] = Counter(), Counter()
    for words, label in zip(texts, toxic, strict=True):
        held = set(words)
        counts[label].update(held | set().union(*map(groups, held)))
    share = sum(toxic) / len(toxic)
    a, b = prior * share, prior * (1 - share)
    tables: tuple[dict, dict, dict] = {}, {}, {}
    for key in counts[0].keys() | counts[1].keys():
        good, bad = counts[0][key], counts[1][key]
        if good + bad < 3:
            continue
        for out, less_good, less_bad in zip(tables, (0, 1, 0), (0, 0, 1), strict=True):
            odds = log((max(0, bad - less_bad) + a) / (max(0, good - less_good) + b) * b / a)
            if abs(odds) > 0.2:
                out[key] = odds
    return tables


def vector(word: bytes, table: dict) -> tuple:
    """What a word and its character groups say."""
    parts = [table.get(g, 0.0) for g in groups(word)]
    return (table.get(word, 0.0), max(parts), sum(parts) / len(parts), 1.0)


class Vectors(dict):
    """Row in ``rows`` of the vector of each word met so far."""

    def __init__(self, table: dict):
        self.table, self.rows = table, np.zeros((1 << 10, FEATURES), np.float32)

    def __missing__(self, word: bytes) -> int:
        if len(self) == len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        self.rows[len(self)] = vector(word, self.table)
        self[word] = len(self)
        return self[word]

    def read(self, words: list[bytes]) -> np.ndarray:
        if len(self) > 200_000:
            self.clear()
        places = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return self.rows[places]


class Network:
    """Bidirectional gated recurrent network with attention pooling, over (steps, windows, features)."""

    def __init__(self, features: int = FEATURES, hidden: int = 8, seed: int = 1, dtype=np.float32):
        draw = np.random.default_rng(seed)
        shape = {"x": (2, features, 3 * hidden), "h": (2, hidden, 3 * hidden), "a": (2 * hidden, hidden), "v": (hidden,), "o": (2 * hidden,)}
        self.p = {k: (draw.normal(size=s) / np.sqrt(s[-2] if len(s) > 1 else s[0])).astype(dtype) for k, s in shape.items()}
        self.p |= {"b": np.zeros((2, 3 * hidden), dtype), "c": np.zeros(1, dtype)}
        self.hidden = hidden

    def _read(self, x, side: int, keep: list | None):
        """States of one direction; ``keep`` gets what the way back needs."""
        size, states = self.hidden, np.empty((*x.shape[:2], self.hidden), x.dtype)
        inputs = x @ self.p["x"][side] + self.p["b"][side]
        h = np.zeros((x.shape[1], size), x.dtype)
        for t in range(len(x)) if side == 0 else range(len(x) - 1, -1, -1):
            own = h @ self.p["h"][side]
            gates = sigmoid(inputs[t, :, : 2 * size] + own[:, : 2 * size])
            update, reset = gates[:, :size], gates[:, size:]
            new = np.tanh(inputs[t, :, 2 * size :] + reset * own[:, 2 * size :])
            if keep is not None:
                keep.append((t, h, update, reset, new, own[:, 2 * size :]))
            h = states[t] = update * h + (1 - update) * new
        return states

    def forward(self, x, mask, keep: dict | None = None):
        """Logit of each window; ``mask`` is true at its words."""
        back = ([], []) if keep is not None else (None, None)
        states = np.concatenate([self._read(x, s, back[s]) for s in (0, 1)], axis=2)
        seen = np.tanh(states @ self.p["a"])
        scores = np.where(mask, seen @ self.p["v"], -1e9)
        weights = np.exp(scores - scores.max(0))
        weights /= weights.sum(0)
        pooled = (weights[:, :, None] * states).sum(0)
        if keep is not None:
            keep.update(states=states, seen=seen, weights=weights, pooled=pooled, back=back)
        return pooled @ self.p["o"] + self.p["c"][0]

    def gradients(self, x, mask, toxic):
        """Gradients of the mean cross-entropy."""
        k: dict = {}
        error = (sigmoid(self.forward(x, mask, k)) - toxic) / len(toxic)
        g = {name: np.zeros_like(value) for name, value in self.p.items()}
        g["o"], g["c"] = k["pooled"].T @ error, np.array([error.sum()], x.dtype)
        pooled = error[:, None] * self.p["o"]
        scores = (k["states"] * pooled).sum(2)
        scores = k["weights"] * (scores - (k["weights"] * scores).sum(0))
        states = k["weights"][:, :, None] * pooled
        g["v"] = np.einsum("tnh,tn->h", k["seen"], scores)
        seen = scores[:, :, None] * self.p["v"] * (1 - k["seen"] ** 2)
        g["a"] = np.einsum("tni,tnj->ij", k["states"], seen)
        states = states + seen @ self.p["a"].T
        size = self.hidden
        for side in (0, 1):
            carried = np.zeros((x.shape[1], size), x.dtype)
            for t, before, update, reset, new, own in reversed(k["back"][side]):
                h = states[t, :, side * size : (side + 1) * size] + carried
                d_new = h * (1 - update) * (1 - new**2)
                d_update = h * (before - new) * update * (1 - update)
                d_reset = d_new * own * reset * (1 - reset)
                inputs = np.concatenate([d_update, d_reset, d_new], axis=1)
                inner = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
                g["x"][side] += x[t].T @ inputs
                g["b"][side] += inputs.sum(0)
                g["h"][side] += before.T @ inner
                carried = h * update + inner @ self.p["h"][side].T
        return g

    def fit(self, x, mask, toxic, steps: int, rate: float = 0.01, batch: int = 128, seed: int = 1) -> None:
        """``steps`` steps of Adam over shuffled batches."""
        draw, step = np.random.default_rng(seed), 0
        first = {k: np.zeros_like(v) for k, v in self.p.items()}
        second = {k: np.zeros_like(v) for k, v in self.p.items()}
        while step < steps:
            order = draw.permutation(len(toxic))
            for start in range(0, len(order), batch):
                rows, step = order[start : start + batch], step + 1
                for k, g in self.gradients(x[:, rows], mask[:, rows], toxic[rows]).items():
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.999 * second[k] + 0.001 * g * g
                    move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
                    self.p[k] = (self.p[k] - rate * move).astype(self.p[k].dtype)


def windows(vectors: np.ndarray) -> list[np.ndarray]:
    """Overlapping windows that cover every word."""
    return [vectors[i : i + WINDOW] for i in range(0, max(1, len(vectors) - WINDOW + STRIDE), STRIDE)]


def padded(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x, mask = np.zeros((WINDOW, len(parts), FEATURES), np.float32), np.zeros((WINDOW, len(parts)), bool)
    for i, part in enumerate(parts):
        x[: len(part), i], mask[: len(part), i] = part, True
    return x, mask


class Scorer:
    """A fitted model. With labels of one kind only, every text scores as the share of toxic ones."""

    def __init__(self, texts: list[bytes], toxic: list[int], steps: int = 300):
        self.share = sum(toxic) / len(toxic) if toxic else 0.0
        self.network = None
        if not 0 < self.share < 1:
            return
        words = [terms(t) for t in texts]
        table, *own_tables = evidence(words, toxic)
        self.vectors = Vectors(table)
        self.network = Network()
        chosen, labels = [], []
        for text, label in zip(words, toxic, strict=True):
            if not text:
                continue
            parts = windows(Vectors(own_tables[label]).read(text))
            # A label speaks of the whole text. Its most suspicious window stands for it, in either class.
            sums = [np.maximum(p[:, :2], 0).max(1).sum() for p in parts]
            chosen.append(parts[int(np.argmax(sums))])
            labels.append(label)
            if not label and len(parts) > 1:
                chosen.append(parts[len(text) % len(parts)])
                labels.append(0)
        self.network.fit(*padded(chosen), np.array(labels, np.float32), steps)

    def scores(self, texts: list[bytes], most: int = 2048) -> list[float]:
        """Score of each text: that of its worst window; 0 for a text without words."""
        if not self.network:
            return [self.share] * len(texts)
        worst = np.zeros(len(texts))
        parts: list[np.ndarray] = []
        owners: list[int] = []

        def flush():
            if parts:
                np.maximum.at(worst, owners, sigmoid(self.network.forward(*padded(parts))))
                parts.clear()
                owners.clear()

        for i, text in enumerate(texts):
            if words := terms(text):
                # Read in slices that begin where the windows before them ended, so long texts stay small.
                for start in range(0, max(1, len(words) - WINDOW + STRIDE), most * STRIDE):
                    part = words[start : start + (most - 1) * STRIDE + WINDOW]
                    for window in windows(self.vectors.read(part)):
                        parts.append(window)
                        owners.append(i)
                    if len(parts) >= most:
                        flush()
        flush()
        return worst.tolist()


def whole_words(text: bytes, most_bytes: int) -> bytes:
    """``text``, or the words of its first ``most_bytes`` bytes that end there."""
    return text if len(text) <= most_bytes else b" ".join(text[: most_bytes + 1].split()[:-1])


def fit_scorer(docs: DataFrame, labels: DataFrame, most_docs: int = 1000, most_bytes: int = 10_000) -> Scorer:
    """Train on at most ``most_docs`` toxic and three times as many other documents, ``most_bytes`` of each at most.

    ``labels`` has doc_id and toxic. The documents are those of smallest id
    hash, so a second run takes the same ones; only they reach the driver.
    Longer texts are taken only where too few short ones are labelled, and are
    then cut at a blank. Null labels are left out; of several labels of one
    document the largest holds.
    """
    known = labels.filter("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    long = F.octet_length("text") > most_bytes
    sizes = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").groupBy("doc_id").agg(F.min(long).alias("long"))
    candidates = known.join(sizes, "doc_id")
    chosen = [
        candidates.filter(F.col("toxic") == label).orderBy("long", F.xxhash64("doc_id"), "doc_id").limit(most)
        for label, most in ((0, 3 * most_docs), (1, most_docs))
    ]
    chosen = F.broadcast(chosen[0].unionByName(chosen[1]))
    text = F.substring(utf8("text"), 1, most_bytes + 1).alias("text")
    texts = docs.join(chosen, "doc_id").filter(~long | F.col("long")).select("doc_id", text, "toxic")
    rows = sorted(((i, whole_words(bytes(text), most_bytes), toxic) for i, text, toxic in texts.collect()), key=lambda r: r[:2])
    return Scorer([r[1] for r in rows], [r[2] for r in rows])


def score_documents(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row of ``docs``; null texts score like empty ones."""
    schema = "doc_id long, score double"
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids, texts = (c.to_pylist() for c in part.columns)
                yield to_batch(list(zip(ids, scorer.scores(texts), strict=True)), arrow)

    return docs.select("doc_id", utf8("text")).mapInArrow(run, schema)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the two thirds of labels that are not held out."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1
    scored = score_documents(docs, fit_scorer(docs, labels.filter(~held_out)))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
