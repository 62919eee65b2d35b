"""Near embeddings, shards, page texts, derived WARC records and graph components."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from callprep.llm import cover_tree, html_text, sharding, warc
from callprep.llm.components import components


def test_components(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + k) for k in range(1, 60)] + [
        (rng.randint(200, 400), rng.randint(200, 400)) for _ in range(120)] + [(7, 7), (500, 500)]
    name = {x: x for pair in links for x in pair}
    for _ in name:
        for a, b in links:
            name[a] = name[b] = min(name[a], name[b])
    got = dict(tuple(r) for r in components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == name


def test_near_vectors(spark, monkeypatch):
    monkeypatch.setattr(cover_tree, "TASK_ROWS", 40)  # several tasks for each part of a tree
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 16))
    rows = []
    for i in range(400):
        v = centres[rng.integers(30)] + rng.normal(scale=0.06, size=16)
        rows.append([i, v.tolist(), int(rng.integers(3)) if i % 50 else None])
    rows += [[400, None, 1], [401, [], 1], [402, [0.0] * 16, 1], [403, [float("nan")] * 16, 1], [404, [1.0, None], 1],
             [405, [1.0, 1.0], 1], [406, [2.0, 2.0], 1], [407, rows[3][1], rows[3][2]], [408, rows[3][1], rows[3][2]]]
    linked = {i: set() for i, _, _ in rows}
    usable = [(i, np.array(v), label) for i, v, label in rows
              if label is not None and v and None not in v and np.isfinite(v).all() and np.any(v)]
    for i, v, a in usable:
        for j, w, b in usable:
            if i != j and a == b and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98:
                linked[i].add(j)
    name = {i: i for i in linked}
    for _ in range(30):
        name = {i: min([name[i], *(name[j] for j in linked[i])]) for i in name}
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: tuple(r)[1:] for r in cover_tree.near_vectors(df).collect()}
    assert got == {i: (len(linked[i]), name[i], name[i] == i) for i in linked}
    assert cover_tree.near_vectors(df.limit(0)).collect() == []


def test_slots_are_shared_evenly_and_move_little():
    names = [f"s{i}" for i in range(10)]
    before, after = sharding.slot_owners(names, 1009), sharding.slot_owners(names[:-1], 1009)
    counts = Counter(before)
    assert max(counts.values()) - min(counts.values()) <= 1
    moved = sum(a != b for a, b in zip(before, after))
    assert moved <= 3 * counts["s9"]
    for bad in ([], ["a", "a"]):
        with pytest.raises(ValueError):
            sharding.slot_owners(bad)


def test_place(spark):
    rows = [(k % 7 if k % 2 else None, f"t{k}", "old") for k in range(400)]
    got = sharding.place(spark.createDataFrame(rows, "k int, text string, shard string"), ["k"], ["a", "b", "c"], 101).collect()
    assert len(got) == 400 and {r["shard"] for r in got} == {"a", "b", "c"}
    assert all(len({r["shard"] for r in got if r["k"] == k}) == 1 for k in range(1, 7, 2))
    assert len({r["shard"] for r in got if r["k"] is None}) == 3


PAGE = """<html><head><title>T</title><style>p{}</style><script>var a = "</p>";</script></head><body>
<header class="site"><a href=/>Home</a></header><div id="cookie-notice">We use cookies. Accept them, please.</div>
<div class="sidebar"><p>Popular posts, of which there are many.</p></div><div class="post-content"><h2>A &amp; B</h2>
<p>First long paragraph, with   some text; it goes on,<br>and on, for a while.<ul><li>one<li>two</ul><p>Second
<a href="x>y">linked</a> paragraph. It has two sentences, too.<p>Sh<b>or</b>t.</div><section id="comments"><p>I like this
article a lot, thanks for writing. Well done, all of you!</p></section><form><p>Sign up</p></form><footer>&copy;</footer>"""


def test_main_text(spark):
    want = ("A & B\n\nFirst long paragraph, with some text; it goes on, and on, for a while.\n\none\n\ntwo\n\n"
            "Second linked paragraph. It has two sentences, too.\n\nShort.")
    odd = {1: PAGE, 2: None, 3: "", 4: "plain", 5: "<p", 6: "<div>" * 5000 + "deep", 7: "<!-- open", 8: '<p class="a>b' * 300}
    df = spark.createDataFrame([(i, "u", h, "clash") for i, h in odd.items()], "page_id long, url string, html string, text string")
    got = {r["page_id"]: r["text"] for r in html_text.extract(df).collect()}
    assert got[1] == want and [got[i] for i in (2, 3, 4, 6, 7)] == ["", "", "plain", "deep", ""]
    assert len(got) == len(odd)


@pytest.mark.parametrize("tag", ["<font>", "<a name=x>", "<div>"])
def test_main_text_at_any_depth(tag):
    parts = [f"Paragraph {i}, with some text; it goes on for a while." for i in range(200)]
    page = "<body><article>" + "".join(f"{tag}<p>{x}</p>" for x in parts) + "</article><div>Elsewhere.</div>"
    assert html_text.main_text(page) == "\n\n".join(parts)


@pytest.mark.parametrize("paragraphs", [1, 5, 100])
def test_main_text_keeps_the_opening_of_long_articles(paragraphs):
    lead = "The lead says what it is about, in one sentence, and why it matters."
    body = [f"Paragraph {i}, with some text; it goes on for a while, as they do." for i in range(paragraphs)]
    page = (f"<body><div><a href=/>Start</a></div><main><h1>Headline</h1><p>{lead}</p><div>"
            + "".join(f"<p>{x}</p>" for x in body) + "</div></main><footer>Imprint</footer>")
    assert html_text.main_text(page) == "\n\n".join(["Headline", lead, *body])


def test_warc_derivatives(spark, tmp_path):
    # made-up responses
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nX-A: 1\r\nx-a: 2\r\n\r\n<title>T\xe9</title><p>caf\xe9 <a href='b?x=1&amp;y'>go</a>"
    df = spark.createDataFrame([("<urn:1>", "http://h/a", "2026-01-01T00:00:00Z", bytearray(http)), (None, None, None, None)],
                               "record_id string, target_uri string, date string, http binary")
    rows = warc.derive(df).collect()
    assert Counter(r["warc_type"] for r in rows) == {"metadata": 2, "conversion": 2}
    meta, text = (next(r for r in rows if r["refers_to"] and r["warc_type"] == k) for k in ("metadata", "conversion"))
    assert meta["block"] == "title: Té\r\noutlink: http://h/b?x=1&y a\r\n"
    assert text["block"] == "café go" and text["refers_to"] == "<urn:1>" and text["content_length"] == 8
    assert text["source_headers"]["x-a"] == "1, 2" and text["source_digest"] == warc.digest(http.split(b"\r\n\r\n")[1])
    assert len({r["record_id"] for r in rows}) == 4
    warc.write_warc(warc.derive(df.limit(1)).coalesce(1), f"{tmp_path}/out")
    data = next((tmp_path / "out").glob("part-*")).read_bytes()
    for r in (meta, text):
        at = data.index(b"WARC-Record-ID: " + r["record_id"].encode())
        body = data.index(b"\r\n\r\n", at) + 4
        assert data[body:body + r["content_length"]].decode() == r["block"]
        assert data[body + r["content_length"]:][:4] == b"\r\n\r\n"
