"""Document operators against brute-force versions, over small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from tripflow.llm.components import components
from tripflow.llm.decontamination import ItemIndex, find_leaks, split_items, terms
from tripflow.llm.lines import judge_documents, line_key, remove_lines
from tripflow.llm.mixing import _trade, mix, source_targets
from tripflow.llm.sharding import jump_hash, number_slots, shard_of
from tripflow.llm.simhash import fingerprint, linked, near_duplicates
from tripflow.llm.substrings import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# The clashing names are those the operators use inside.
SCHEMA = "doc_id long, text string, source string, _salt string, shard string, line string, seed string"


def table(spark, rows):
    return spark.createDataFrame([(i, t, s, "x", "y", "z", None) for i, t, s in rows], SCHEMA)


def prose(draw, n, vocabulary=400):
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts: copies, near copies, shared passages, odd blanks, nulls, one long text and one repeated row."""
    draw = random.Random(5)
    passage = prose(draw, 60)
    rows = [(i, prose(draw, draw.randrange(1, 300)), f"s{i % 3}") for i in range(40)]
    rows += [(40 + i, f"{prose(draw, 40)}\n{passage}  {prose(draw, i)}", "s0") for i in range(8)]
    rows += [(50 + i, rows[3][1], "s1") for i in range(3)]
    near = prose(draw, 400).split()
    for i in range(6):
        near[i * 50] = f"Changed{i}"
        rows.append((60 + i, " ".join(near), None))
    rows += [(70, None, "s1"), (71, "", None), (72, "   \t\x0b", "s2"), (73, "one two", "s2"), (74, "ONE two", "s2")]
    rows += [(80, passage + " " + passage, "s2"), (81, prose(draw, 20_000, 10**6), "s2"), (5, rows[5][1], rows[5][2])]
    return rows


def words(text):
    return WORD.findall(text or "")


def test_fingerprint_counts_bits_of_every_shingle():
    text = "A b c d e É\n b c d e"
    shingles = [w.split("|") for w in ["a|b|c|d", "b|c|d|e", "c|d|e|É", "d|e|É|b", "e|É|b|c", "É|b|c|d", "b|c|d|e"]]
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), seed=42) for s in shingles]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert fingerprint(text.encode()) == want
    assert fingerprint(b"Two words") == xxhash.xxh64_intdigest(b"two words", seed=42)
    assert fingerprint(b" \t") == 0


def groups_of(nodes, near):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and near(a, b) and find(a) != find(b):
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {n: find(n) for n in nodes}


def test_tree_links_what_brute_force_links():
    draw = random.Random(1)
    values = {0, (1 << 64) - 1}
    for _ in range(60):
        value = draw.getrandbits(64)
        for _ in range(draw.randrange(6)):
            values.add(value)
            for _ in range(draw.randrange(1, 5)):
                value ^= 1 << draw.randrange(64)
    values = sorted(values)
    want = groups_of(range(len(values)), lambda a, b: (values[a] ^ values[b]).bit_count() <= 4)
    got = {i: min(g) for g in linked(values, 4) for i in g}
    assert {i: got.get(i, i) for i in range(len(values))} == want


def test_near_duplicates_match_brute_force(spark, corpus):
    got = near_duplicates(table(spark, corpus)).collect()
    assert len(got) == len(corpus)
    prints = {i: fingerprint((t or "").encode()) for i, t, _ in corpus}
    want = groups_of(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {r.doc_id: r.component_id for r in got} == want
    assert all(r.fingerprint % (1 << 64) == prints[r.doc_id] for r in got)
    assert near_duplicates(table(spark, [])).count() == 0


def test_components_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 90), (90, 95), (95, 95), (100, 90)]
    random.Random(2).shuffle(links)
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(2, 41)} | {95: 90, 100: 90}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("length", [10, 35])
def test_repeats_match_brute_force(spark, corpus, length):
    starts = Counter(tuple(w[i : i + length]) for _, t, _ in corpus for w in [words(t)] for i in range(len(w) - length + 1))
    want = Counter()
    for i, t, _ in corpus:
        w = words(t)
        gone = {j + k for j in range(len(w) - length + 1) if starts[tuple(w[j : j + length])] > 1 for k in range(length)}
        want[i, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)] += 1
    got = Counter(tuple(r) for r in remove_repeats(table(spark, corpus), length).collect())
    assert got == want
    assert sum(n for (_, _, gone, _), n in got.items() if gone) > 10


def test_repeats_of_an_empty_table(spark):
    assert remove_repeats(table(spark, [])).count() == 0


def base_figures(text):
    found = words(text)
    runs = Counter(zip(found, found[1:], found[2:]))
    inside = {i + k for i in range(len(found) - 2) if runs[tuple(found[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (
        len(found),
        sum(map(len, found)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(inside),
    )


def test_word_statistics_match_brute_force(spark, corpus):
    extra = [(90, "a b c a b c\na b c a b c\n\n \n#x <é> |", "s"), (91, "a b a b a", "s"), (92, "x\r\nx\nx", None)]
    got = judge_documents(table(spark, corpus + extra)).collect()
    assert len(got) == len(corpus) + 3
    texts = {i: t for i, t, _ in corpus + extra}
    for r in got:
        figures = base_figures(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == figures, r.doc_id
        assert r.base_failed == (figures[0] < 50 or 100 * figures[4] > 50 * figures[0])
        assert not (r.base_failed and r.kept)
    assert judge_documents(table(spark, [])).count() == 0


def test_template_lines_are_counted_by_host_and_distinct_document(spark):
    draw = random.Random(3)
    menu = prose(draw, 60)
    rows = [(i, f"{menu} {2000 + i}\n{prose(draw, 20)}", "a") for i in range(6)]  # mostly menu
    rows += [(10 + i, f"{menu} 1999\n{prose(draw, 90)}", "a") for i in range(2)]  # menu and more
    rows += [(20, f"{menu} 1\n{prose(draw, 20)}", "b")]  # the menu is no template of this host
    copied = prose(draw, 80) + "\n" + prose(draw, 70)
    rows += [(30 + i, copied, "a") for i in range(9)]  # copies of one document are no template
    docs = table(spark, rows)
    kept = {r.doc_id: r.kept for r in judge_documents(docs, most_documents=5).collect()}
    assert kept == {i: not i < 6 for i, _, _ in rows}
    left = {r.doc_id: r.text for r in remove_lines(docs, most_documents=5).collect()}
    assert all(left[i] == (t.split("\n")[1] if i < 20 else t) for i, t, _ in rows)


def test_template_lines_are_counted_whatever_their_hash(spark):
    draw = random.Random(8)
    candidates = sorted((prose(draw, 60) for _ in range(2000)), key=lambda x: line_key(x.encode(), "a"))
    for menu in (candidates[0], candidates[-1]):
        rows = [(i, f"{menu}\n{prose(draw, 20)}", "a") for i in range(6)]
        assert not any(r.kept for r in judge_documents(table(spark, rows), most_documents=5).collect())
        assert all(r.kept for r in judge_documents(table(spark, rows), most_documents=6).collect())


def test_targets_share_what_capped_sources_leave():
    sizes = {"b": 100, "a": 1000, None: 50, "c": 0}
    got = source_targets(sizes, [1, 2, 3], 3)
    assert got["b"] == 300 and got["c"] == 0
    # a weighs 1 and the null source, last, weighs 1 again; what it can't take goes to a.
    assert got[None] == 150 and got["a"] == pytest.approx(700)
    assert sum(got.values()) == pytest.approx(1150)


def test_mix_meets_targets_and_repeats_itself(spark):
    draw = random.Random(4)
    rows = [(i, prose(draw, draw.randrange(1, 90)), draw.choice(["a", "a", "a", "b", "c", None])) for i in range(900)]
    rows += [(1000, None, "a"), (1001, "", "zz"), (5, "x y z", "b"), (5, "x y z", "b")]
    docs = table(spark, rows)
    got = mix(docs, [1, 2, 3]).collect()
    assert len(got) == len(rows)
    taken, target = defaultdict(int), {}
    for r in got:
        taken[r.source] += r.copies * r["size"]
        target[r.source] = r.target
        assert 0 <= r.copies <= 3 and abs(r.copies - r.target / max(1, r.source_size)) < 1
    assert all(abs(taken[s] - target[s]) <= 90 for s in target)
    assert sorted(map(str, got)) == sorted(map(str, mix(docs.repartition(7, "text"), [1, 2, 3]).collect()))
    assert mix(table(spark, []), [1]).count() == 0


def test_rounding_keeps_each_documents_chance_and_the_words_taken():
    rows, times, taken = [(i, 1 + i * 7 % 11, 0.37) for i in range(15)], 4000, Counter()
    for seed in range(times):
        done = list(_trade(rows, seed))
        assert sorted(r[0] for r in done) == list(range(15)) and sum(r[3] is None for r in done) <= 1
        assert sum(r[1] * r[2] for r in done) == pytest.approx(sum(n * p for _, n, p in rows))
        for doc_id, _, share, _ in done:
            taken[doc_id] += share
    assert all(abs(taken[i] / times - 0.37) < 0.04 for i in range(15))


def test_jump_hash_moves_rows_only_to_the_new_shard():
    keys = np.random.default_rng(0).integers(0, 1 << 63, 20_000).astype(np.uint64)
    before = jump_hash(keys, 1)
    assert not before.any()
    for shards in range(2, 30):
        now = jump_hash(keys, shards)
        moved = now != before
        assert (now[moved] == shards - 1).all() and abs(moved.mean() - 1 / shards) < 0.02
        before = now


def test_slots_have_no_gaps(spark, monkeypatch):
    monkeypatch.setattr("tripflow.llm.sharding.SLOT_ROWS", 7)
    docs = spark.createDataFrame([(i if i % 9 else None, "t") for i in range(300)] + [(1, "t")], "doc_id long, text string")
    found = defaultdict(list)
    for r in number_slots(docs.withColumn("shard", shard_of(docs.doc_id, 5))).collect():
        found[r.shard].append(r.slot)
    assert sorted(found) == [0, 1, 2, 3, 4] and all(sorted(v) == list(range(len(v))) for v in found.values())


def test_leaks_are_found_wherever_the_item_stands(spark):
    draw = random.Random(6)
    benchmark = [(i, prose(draw, draw.randrange(15, 60), 3000)) for i in range(60)] + [(60, None), (61, "")]
    rows = [(i, prose(draw, draw.randrange(0, 900), 3000), "a") for i in range(60)] + [(99, None, None)]
    planted = set()
    for i in range(0, 60, 4):
        before = rows[i][1].split()
        at = draw.randrange(len(before) + 1)
        rows[i] = (i, " ".join([*before[:at], benchmark[i][1].upper() + ",", *before[at:]]), "a")
        planted.add((i, i))
    # Half an item is no leak.
    rows.append((100, " ".join(benchmark[1][1].split()[:7]), "a"))
    items = split_items(spark.createDataFrame(benchmark, "item_id long, text string"))
    for index_bytes in (8 << 20, 2000):  # one index, then several
        got = find_leaks(table(spark, rows + rows[:1]), items, index_bytes=index_bytes).collect()
        assert sorted((r.doc_id, r.item_id) for r in got) == sorted(planted)
    assert find_leaks(table(spark, rows), items.limit(0)).count() == 0
    assert find_leaks(table(spark, []), items).count() == 0


def test_index_skips_no_item_over_the_threshold():
    draw = random.Random(7)
    index = ItemIndex([(i, prose(draw, 20, 80).encode(), prose(draw, 6, 80).encode()) for i in range(40)])
    text = terms(prose(draw, 3000, 80).encode())
    width = index.longest
    want = set()
    for at in range(0, len(text) - width, width):
        held = {index.term_ids.get(w) for w in text[at : at + 2 * width]}
        for n, weights in enumerate(index.weights):
            if sum(w for t, w in weights.items() if t in held) >= 0.5:
                want.add((n, at))
    got = {(n, tuple(p)) for n, _, p in index.search(text, 0.5)}
    assert want and got == {(n, tuple(text[at : at + 2 * width])) for n, at in want}


def test_kept_text_digest_is_that_of_the_joined_words(spark):
    row = remove_repeats(table(spark, [(1, " a\tb  c ", "s")])).first()
    assert hashlib.sha256(row.kept.encode()).hexdigest() == hashlib.sha256(b"a b c").hexdigest()


def test_texts_without_id_link_others(spark):
    """A chain of fingerprints whose middle one only a row without id has."""
    draw = random.Random(8)
    base = prose(draw, 3000).split()
    texts = [" ".join(base)]
    for i in range(60):
        base[i * 40] = f"changed{i}"
        texts.append(" ".join(base))
    prints = [fingerprint(t.encode(), 4) for t in texts]
    far = next(i for i, p in enumerate(prints) if (p ^ prints[0]).bit_count() > 4)
    middle = next(i for i in range(far) if 0 < (prints[i] ^ prints[0]).bit_count() <= 4 and (prints[i] ^ prints[far]).bit_count() <= 4)
    rows = [(5, texts[0], "a"), (None, texts[middle], "a"), (9, texts[far], "a"), (None, "alone and without id", "a")]
    got = {r.doc_id: r.component_id for r in near_duplicates(table(spark, rows)).filter("component_id IS NOT NULL").collect()}
    assert got == {5: 5, None: 5, 9: 5}


def test_lines_are_cut_from_texts_without_id(spark):
    rows = [(i if i % 2 else None, f"text {chr(97 + i)} stays\nAll rights reserved", "a") for i in range(26)]
    assert {r.text for r in remove_lines(table(spark, rows)).collect()} == {f"text {chr(97 + i)} stays" for i in range(26)}
