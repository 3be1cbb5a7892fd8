"""Vocabulary audits, phrases and token files over small made-up texts."""

from __future__ import annotations

import os
import random
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tripflow.llm.divergence import DIVERGING_SOURCES_SQL, source_divergence
from tripflow.llm.phrases import CORPUS_PHRASES_SQL, count_edges, mine_phrases, phrase_counts
from tripflow.llm.token_files import BLOCK, Encoder, TokenFile, decode_blocks, encode_blocks, read_tokens, write_tokens
from tripflow.workspace import new_folder

# The clashing names are those the operators use inside.
SCHEMA = "doc_id long, lang string, source string, text string, n string, term string, run string, rank string, start string"


def documents(spark, rows):
    return spark.createDataFrame([(*r, "x", "y", None, "z", "0") for r in rows], SCHEMA)


def duck(rows):
    con = duckdb.connect()
    con.register("given", pd.DataFrame(rows, columns=["doc_id", "lang", "source", "text"], dtype=object))
    con.execute("CREATE TABLE documents AS SELECT doc_id::BIGINT doc_id, lang::VARCHAR lang, source::VARCHAR source, text::VARCHAR text FROM given")
    return con


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts with shared sentences, copies, odd blanks and marks, nulls, a repeated row and one long text."""
    draw = random.Random(3)

    def text(n, vocabulary):
        words = [f"{chr(97 + w % 26)}{chr(97 + w // 26 % 26)}" for w in (int(draw.random() ** 3 * vocabulary) for _ in range(n))]
        return "".join(w.title() * (draw.random() < 0.1) or w + draw.choice([" "] * 20 + [", ", ".\n", "  ", "\t", " . "]) for w in words)

    rows = [(i, draw.choice(["en", "fr", None]), f"s{draw.randrange(5)}", text(draw.randrange(120), 300)) for i in range(80)]
    passage = "the Quick brown été fox jumps over 12 lazy dogs again and again and again"
    rows += [(100 + i, "en", f"s{i % 3}", f"{text(9, 99)} {passage}\r{text(5, 99)}") for i in range(14)]
    rows += [(200, None, None, None), (201, "", "s1", ""), (202, "de", None, "eins zwei"), (203, "de", "s1", " \t\n.,"), (204, "en", "s9", "?!")]
    rows += [(None, "en", "s0", "no id"), rows[0], (205, "en", "s1", text(30_000, 200)), (206, "en", "s2", "aa " * 500)]
    return rows


def test_divergence_is_that_of_the_sql(spark, corpus):
    got = source_divergence(documents(spark, corpus))
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck(corpus), DIVERGING_SOURCES_SQL))


def test_phrases_are_those_of_the_sql(spark, corpus):
    got = mine_phrases(documents(spark, corpus))
    assert_same_rows(rows_of_spark(got.drop("path_words")), rows_of_duck(duck(corpus), CORPUS_PHRASES_SQL))


def test_phrase_counts_are_whole_in_a_graph_of_many_parts(spark, corpus):
    """Texts of any length send a phrase to the same part, where all its occurrences are counted."""
    docs = documents(spark, corpus).repartition(8)
    whole, dealt = (phrase_counts(count_edges(docs, 3, part_bytes=size), 3, 10) for size in (1 << 30, 1 << 10))
    assert_same_rows(rows_of_spark(dealt), rows_of_spark(whole))


def test_texts_without_words_have_no_phrases(spark):
    rows = [(1, "en", "s", "?! \n ."), (2, "fr", "s", "a b. " * 10)]
    assert [tuple(r)[:5] for r in mine_phrases(documents(spark, rows)).collect()] == [("fr", 1, "a b", 10, 10)]


def test_repeated_passage_is_one_path(spark):
    """A passage of 9 words that always occurs whole is one path; a phrase with many surroundings is its own."""
    draw = random.Random(4)
    rows = [(i, "en", "s", f"x{i} one two three four five six seven eight nine y{i}. a{i} New York b{i}") for i in range(12)]
    found = {r.phrase: r.path_words for r in mine_phrases(documents(spark, rows)).collect()}
    assert found == {" ".join(p): 9 for p in zip(*("one two three four five six seven eight nine".split()[i:] for i in range(3)))} | {"new york": 2}


@pytest.mark.parametrize("operator", [source_divergence, mine_phrases])
def test_no_documents_give_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 2**32 - 1), st.integers(0, 50_000), st.integers(7, 9)), max_size=3 * BLOCK))
def test_blocks_keep_every_id(ids):
    ids = np.array(ids * 3, np.uint32)
    blocks = encode_blocks(ids)
    starts = np.cumsum([0, *map(len, blocks)])[:-1].astype(np.int64)
    assert len(blocks) == -(-len(ids) // BLOCK)
    if blocks:
        assert decode_blocks(b"".join(blocks), starts)[: len(ids)].tolist() == ids.tolist()


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_encoding_by_words_equals_encoding_whole_texts(tokenizer_file):
    texts = ["", " ", "It's  the end of ΌΣΟΣ\tΣ\x1cday <|endoftext|> x<|startoftext|>y", "e ́ é e\ńa 漢字かな交じり文 12,345.6 'S 's", "a\x0bb\x0cc\rd \x85 e"]
    encoder = Encoder(tokenizer_file)
    ids, lengths = encoder.encode([t.encode() for t in texts], end=2)
    want = [[*encoder.tokenizer.encode(t, add_special_tokens=False).ids, 2] for t in texts]
    assert ids.tolist() == sum(want, [])
    assert lengths.tolist() == list(map(len, want))


def test_files_hold_every_document_in_order(spark, corpus, tokenizer_file):
    folder = new_folder(spark, "token-test")
    manifest = write_tokens(documents(spark, corpus), folder, tokenizer_file, end_id=2, file_tokens=3000, slice_bytes=1000)
    encode = Encoder(tokenizer_file).tokenizer.encode
    want, start = [], 0
    for doc_id, _, _, text in sorted(corpus, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((doc_id, start, zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(((r.doc_id, r.start, zlib.crc32(r.ids)) for r in read_tokens(spark, folder).collect()), key=lambda r: r[1]) == want
    files = manifest.orderBy("part", "roll").collect()
    assert sum(f.tokens for f in files) == start and len({f.part for f in files}) < len(files)

    largest = max(files, key=lambda f: f.tokens)
    tokens = TokenFile(folder, largest.file)
    every = tokens.ids(0, tokens.tokens)
    for a, b in [(0, 0), (0, 1), (BLOCK - 1, BLOCK + 1), (5, tokens.tokens)]:
        assert tokens.ids(a, b).tolist() == every[a:b].tolist()


def test_no_documents_give_no_files(spark, tokenizer_file):
    folder = new_folder(spark, "token-test")
    assert write_tokens(documents(spark, []), folder, tokenizer_file, end_id=2).collect() == []
    assert read_tokens(spark, folder).collect() == []
