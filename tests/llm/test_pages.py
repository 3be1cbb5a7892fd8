"""Archives, URL reputation, toxicity and preference pairs, over small made-up rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from tripflow.llm.preference import TURN, format_preferences
from tripflow.llm.reputation import RULES, filter_urls, host_reputation
from tripflow.llm.toxicity import Network, Scorer, fit_scorer, score_documents, sigmoid
from tripflow.llm.warc import MANIFEST, read_archives, write_archives
from tripflow.workspace import new_folder

PAGES = "page_id long, url string, html string, digest string, shard string"


def test_archives_return_every_page(spark):
    draw = random.Random(1)
    copy = "é" * 60
    rows = [(i, f"http://a.b/{i} x\n", f"<p>{draw.random()}</p>" * draw.randrange(40)) for i in range(200)]
    rows += [(300, "http://a.b/300", copy), (301, None, copy), (299, "u", copy), (302, "u", "short"), (303, "u", "short")]
    rows += [(400, "u", None), (401, "u", ""), (None, None, copy), (299, "u", copy), (500, "u", "\r\n\r\nx" * 5000)]
    pages = spark.createDataFrame([(*r, "x", "y") for r in rows], PAGES)
    files = []
    for n in (1, 5):  # the same files however the pages lie
        folder = new_folder(spark, "warc-test")
        write_archives(pages.repartition(n), folder, shard_bytes=60_000, file_bytes=4000)
        manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").collect()
        files.append(sorted(map(tuple, manifest)))
    assert files[0] == files[1] and len(files[0]) > 5 and sum(f[1] for f in files[0]) == len(rows)
    want = []
    for i, _, html in rows:
        payload = (html or "").encode()
        refers = 299 if html == copy and i is not None and i > 299 else None
        want.append((i, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if refers else "response", refers))
    got = read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    empty = new_folder(spark, "warc-test")
    assert write_archives(pages.limit(0), empty).count() == 0 and read_archives(spark, empty).count() == 0


def test_rules_and_url_parts(spark):
    urls = {
        1: ("HTTP://WWW.Example.COM/en/a?b#c", "www.example.com", "/en/a", "www.example.com/en/", "allow"),
        2: ("http://blog.example.com/en/x", "blog.example.com", "/en/x", "example.com/en/", "block"),
        3: ("http://badexample.com/en/x", "badexample.com", "/en/x", "com/", "allow"),
        4: ("http://a.com", "a.com", "", None, "allow"),
        5: ("x://b.net?q=/es/", "b.net", "", None, "allow"),
        6: ("x://b.net/es/1://z", "b.net", "/es/1://z", "net/es/", "block"),
        7: ("no scheme.com/", "", "", None, "allow"),
        8: (None, "", "", None, "allow"),
        9: ("://ÄB.net/fr/\nx#", "Äb.net", "/fr/\nx", "net/fr/", "block"),
    }
    pages = spark.createDataFrame([(i, u[0], "x") for i, u in urls.items()], "page_id long, url string, host string")
    labels = spark.createDataFrame([(1, None), (99, 0)], "page_id long, good int")
    got = filter_urls(pages, labels, RULES).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == {i: u[1:] for i, u in urls.items()}
    assert filter_urls(pages.limit(0), labels.limit(0), RULES).count() == 0


def test_reputation_is_shrunk_towards_the_domain(spark):
    rows = [("a.bad.org", 0)] * 40 + [("b.bad.org", 0)] * 30 + [("c.bad.org", None), ("c.bad.org", 0)]
    rows += [(f"{h}.good.org", 1) for h in "xyz" for _ in range(40)] + [("new.good.org", 0), ("none.net", None)]
    got = {r.host: r for r in host_reputation(spark.createDataFrame(rows, "host string, good int")).collect()}
    assert got["a.bad.org"].blocked and got["c.bad.org"].blocked  # one label, but a bad domain
    assert not got["new.good.org"].blocked  # one bad page of a good domain
    assert not got["none.net"].blocked and got["none.net"].labelled == 0
    assert got["a.bad.org"].good_rate < got["new.good.org"].good_rate < got["x.good.org"].good_rate


def test_new_domains_are_blocked_with_their_suffix(spark):
    rows = [(f"www.{i}.bad", 0) for i in range(20) for _ in range(10)] + [(f"www.{i}.fine", 1) for i in range(20) for _ in range(10)]
    rows += [(f"www.{i}.mixed", i % 2) for i in range(20) for _ in range(10)]
    rows += [(f"new.{suffix}", None) for suffix in ("bad", "fine", "mixed")]
    got = {r.host: r.blocked for r in host_reputation(spark.createDataFrame(rows, "host string, good int")).collect()}
    assert got["new.bad"] and not got["new.fine"] and not got["new.mixed"]
    unlabelled = spark.createDataFrame([("a.b", None)], "host string, good int")
    assert not host_reputation(unlabelled).first().blocked


def test_network_gradients_match_differences():
    draw = np.random.default_rng(3)
    net = Network(features=4, hidden=3, dtype=np.float64)
    x, mask, toxic = draw.normal(size=(5, 6, 4)), draw.random((5, 6)) < 0.8, draw.integers(0, 2, 6).astype(float)
    mask[0] = True

    def loss():
        p = sigmoid(net.forward(x, mask))
        return -np.mean(toxic * np.log(p) + (1 - toxic) * np.log(1 - p))

    for name, gradient in net.gradients(x, mask, toxic).items():
        for place in list(np.ndindex(gradient.shape))[::7]:
            value = net.p[name][place]
            net.p[name][place] = value + 1e-5
            up = loss()
            net.p[name][place] = value - 1e-5
            assert gradient[place] == pytest.approx((up - loss()) / 2e-5, abs=1e-7), (name, place)
            net.p[name][place] = value


def test_toxic_words_are_found_anywhere_in_held_out_texts(spark):
    """Made-up words stand in for insults; some only share their first letters with those of the sample."""
    draw = random.Random(8)

    def text(i, toxic, size):
        found = [f"w{draw.randrange(300)}" for _ in range(size)]
        if toxic:
            found[draw.randrange(size) : 0] = [f"grumbl{draw.randrange(1000)}" for _ in range(3)]
        return i, " ".join(found), int(toxic)

    rows = [text(i, i % 4 == 0, draw.randrange(5, 200)) for i in range(600)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows[:400]] + [(1, None), (0, 1)], "doc_id long, toxic int")
    scorer = fit_scorer(docs, labels)
    held_out = rows[400:] + [text(1000, True, 9000), text(1001, False, 9000), (1002, None, 0), (1003, "", 0)]
    frame = spark.createDataFrame([(i, t) for i, t, _ in held_out], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in score_documents(frame, scorer).collect()}
    right = sum((scores[i] >= 0.7) == bool(y) for i, _, y in held_out)
    assert right >= 0.97 * len(held_out) and scores[1000] >= 0.7 and scores[1002] == scores[1003] == 0
    assert Scorer([], []).scores([b"a"]) == [0.0] and Scorer([b"a"], [1]).scores([b""]) == [1.0]


def test_preference_pairs_share_one_prompt(spark):
    """Made-up conversations; pair 2 has equal sides, pair 3 only one, pair 4 nulls and a repeated row."""
    sides = {
        1: ([("user", "q"), ("assistant", "a"), ("user", "r"), ("assistant", "good")], [("user", "q"), ("assistant", "a"), ("user", "s"), ("assistant", "bad")]),
        2: ([("user", "q")], [("user", "q")]),
        3: ([("assistant", "only")], []),
        4: ([(None, "q"), ("assistant", None)], [("user", "q"), ("assistant", "x"), ("assistant", "y")]),
    }
    rows = [(p, s, t, *turn, "z") for p, both in sides.items() for s, turns in zip(("chosen", "rejected"), both) for t, turn in enumerate(turns)]
    rows += [(4, "rejected", 1, "assistant", "x", "z"), (None, "chosen", 0, "user", "q", "z")]
    got = format_preferences(spark.createDataFrame(rows, "pair_id long, side string, turn long, role string, text string, part string")).collect()
    want = []
    for p, (chosen, rejected) in sides.items():
        chosen, rejected = ([(r or "user", t or "") for r, t in x] for x in (chosen, rejected))
        same = 0
        while same < min(len(chosen), len(rejected)) and chosen[same] == rejected[same]:
            same += 1
        parts = [("prompt", 0, chosen[:same]), ("chosen", same, chosen[same:]), ("rejected", same, rejected[same:])]
        want += [(p, n, at + i, r, TURN % (r, t), n != "prompt" and r == "assistant") for n, at, turns in parts for i, (r, t) in enumerate(turns)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_long_texts_train_where_short_ones_are_missing(spark):
    """Made-up labels: every toxic text is longer than the training takes."""
    draw = random.Random(6)
    line = lambda words: " ".join(draw.choice(words) for _ in range(120))
    good, bad = ["apple", "river", "green", "music"], ["vile", "scum", "filth", "rotten"]
    rows = [(i, f"{line(bad)} {line(bad)}" if i % 2 else line(good)[:500]) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, toxic int")
    scorer = fit_scorer(docs, labels, most_bytes=600)
    scores = {r.doc_id: r.score for r in score_documents(docs, scorer).collect()}
    assert min(s for i, s in scores.items() if i % 2) > max(s for i, s in scores.items() if i % 2 == 0)
