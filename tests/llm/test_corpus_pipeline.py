"""The corpus pipeline over small made-up tables."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from tripflow.workspace import new_folder


def texts_after(spark, rows, item="no such text in any document"):
    """How often each text comes out of the whole pipeline; all documents are of one source, so mixing keeps each once."""
    folder = new_folder(spark, "pipeline-test")
    spark.createDataFrame([(i, t, "a") for i, t in rows], "doc_id long, text string, source string").write.parquet(
        f"{folder}/documents.parquet"
    )
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == ["doc_id", "text", "source", "shard", "slot"]
    return Counter(r.text for r in out.collect())


def prose(draw, n):
    return " ".join(f"w{draw.randrange(5000)}" for _ in range(n))


def test_documents_without_id_are_judged_like_others(spark):
    draw = random.Random(1)
    good = [prose(draw, 120) for _ in range(12)]
    item = prose(draw, 40)
    bad = [prose(draw, 10), f"{prose(draw, 60)} {item} {prose(draw, 60)}"]  # too short, and a benchmark item
    rows = [(i if i % 2 else None, t) for i, t in enumerate(good)] + [(None, t) for t in bad]
    assert texts_after(spark, rows, item) == Counter(good)


def test_one_row_stays_of_a_table_loaded_twice(spark):
    draw = random.Random(2)
    rows = [(i if i else None, prose(draw, 120)) for i in range(12)]
    assert texts_after(spark, rows + rows) == Counter(t for _, t in rows)


def test_columns_with_the_names_of_row_ids_are_kept(spark):
    draw = random.Random(3)
    texts = [prose(draw, 120) for _ in range(12)]
    folder = new_folder(spark, "pipeline-test")
    rows = [(i, t, "a", 7, 8, 9) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, corpus_row int, _row int, _copy int")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, "no such text")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == [*docs.columns, "shard", "slot"]
    assert Counter(map(tuple, out.drop("shard", "slot").collect())) == Counter(rows)
