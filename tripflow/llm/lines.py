"""Judge documents by their words and by how much of them other documents of the host repeat.

Lines that many documents of one host share are menus, notices and other
template text. They are counted over the whole corpus and taken out, and a
document with little else is rejected.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.rows import flat_map, salted_join, stored, table, utf8

SYMBOLS = b"#*$%&|<>"
#: Lines are compared in lower case with every digit as 0, so counters and dates don't tell them apart.
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ123456789", b"abcdefghijklmnopqrstuvwxyz000000000")

FACTS = (
    "doc_id long, source string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "content long, lines array<struct<line: long, words: long>>"
)


def repeat_words(words: list[bytes], width: int = 3) -> int:
    """Words inside runs of ``width`` words that the text holds twice or more, the first run included."""
    if len(words) <= width:
        return 0
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    runs = ids
    for shift in range(1, width):
        runs = runs[:-1] * len(known) + ids[shift:]
        if len(known) > 1 << 20:  # renumbered before the products could overflow
            runs = np.unique(runs, return_inverse=True)[1]
    _, place, counts = np.unique(runs, return_inverse=True, return_counts=True)
    again = counts[place] > 1
    inside = np.zeros(len(words), bool)
    for shift in range(width):
        inside[shift : shift + len(again)] |= again
    return int(inside.sum())


def line_key(line: bytes, source: str | None) -> int:
    """Signed 64-bit hash of a normalised line within its host."""
    host = b"\0" if source is None else source.encode()
    return xxhash.xxh64_intdigest(b" ".join([host, *line.translate(FOLD).split()])) - (1 << 63)


def _facts(doc_id, source, text: bytes):
    words = text.split()
    seen, repeated, lines = set(), 0, {}
    for line in text.split(b"\n"):
        if count := len(line.split()):
            repeated += line in seen
            seen.add(line)
            key = line_key(line, source)
            lines[key] = lines.get(key, 0) + count
    yield (
        doc_id,
        source,
        len(words),
        len(b"".join(words).decode("utf-8", "replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        repeated,
        repeat_words(words),
        xxhash.xxh64_intdigest(text) - (1 << 63),
        [{"line": k, "words": n} for k, n in lines.items()],
    )


def frequent_lines(facts: DataFrame, most_documents: int) -> DataFrame:
    """``line`` of each line that more than ``most_documents`` distinct documents of its host hold.

    Documents of exactly the same text count as one; copies are no sign of a
    template. ``content`` is the digest of the whole text that tells them apart.
    """
    lines = facts.select("content", F.explode("lines.line").alias("line"))
    return lines.distinct().groupBy("line").count().filter(F.col("count") > most_documents).select("line")


def judge_documents(
    docs: DataFrame, most_documents: int = 20, least_left: float = 0.3, least_words: int = 50, most_repeated: float = 0.5
) -> DataFrame:
    """Word statistics and verdict of every row of ``docs`` (doc_id, source, text).

    ``base_failed`` marks documents of fewer than ``least_words`` words or with
    over ``most_repeated`` of their words in repeated runs. ``kept`` is false
    for them and for documents that keep less than ``least_left`` of their
    words once the lines that more than ``most_documents`` documents of their
    source share are gone; ``n_template_words`` counts the words of these
    lines. A null text has no words; null sources form one host. Repeated rows
    are all returned.
    """
    facts = stored(
        flat_map(docs.select("doc_id", "source", utf8("text")), _facts, FACTS).withColumn("row", F.monotonically_increasing_id()),
        "line-facts",
    )
    frequent = stored(frequent_lines(facts, most_documents), "frequent-lines")
    held = facts.select("row", F.explode("lines").alias("held")).select("row", "held.line", "held.words")
    template = salted_join(held, frequent, ["line"]).groupBy("row").agg(F.sum("words").alias("n_template_words"))
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    left = F.col("n_words") - F.col("n_template_words")
    return (
        facts.drop("lines", "content")
        .join(template, "row", "left")
        .fillna(0, ["n_template_words"])
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (left >= least_left * F.col("n_words")))
        .drop("row")
    )


def remove_lines(docs: DataFrame, most_documents: int = 20) -> DataFrame:
    """``docs`` with the lines that more than ``most_documents`` documents of their source share cut from text.

    Other lines stay as they are, a null text stays null.
    """
    # What is cut follows from source and text alone, so equal rows share a key and a doc_id may be missing.
    keyed = docs.withColumn("_key", F.xxhash64("source", "text"))
    facts = stored(flat_map(keyed.select("_key", "source", utf8("text")), _facts, FACTS), "line-facts")
    frequent = stored(frequent_lines(facts, most_documents), "frequent-lines")
    held = facts.select("doc_id", F.explode("lines.line").alias("line"))
    cut = salted_join(held, frequent, ["line"]).groupBy(F.col("doc_id").alias("_key")).agg(F.collect_set("line").alias("_cut"))

    @F.udf("string", useArrow=True)
    def without(text, source, lines):
        if text is None or not lines:
            return text
        return "\n".join(x for x in text.split("\n") if line_key(x.encode(), source) not in lines)

    return keyed.join(cut, "_key", "left").withColumn("text", without("text", "source", "_cut")).select(docs.columns)


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics and verdict of every document."""
    return judge_documents(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_template_words"
    )
