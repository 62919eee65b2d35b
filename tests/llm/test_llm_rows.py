"""Token alignment, repeated lines and whitening against brute force."""

from __future__ import annotations

import json
import os
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from callprep.llm import line_dedup, token_alignment, whitening
from callprep.llm.common import SPACES
from conftest import tables

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [None, "", " ", "\n", "one two", "one two", "Two  spaces\tand\ttabs ", "naïve café, 漢字かな 🙂", "a▁b", "<s> x </s><|endoftext|> <0x0A>",
         "a\x00b", " " * 3000 + "x", "longword" * 900, "line\nline\r\n\r\nline", "don't we'll 1234567 3.14%", "é"]


def overlaps(text, byte_level, pieces):
    """Ids of both sides, their groups and links, found from the byte range of every token."""
    a = byte_level.encode(f" {text}", add_special_tokens=False)
    b = pieces.encode(text)
    characters = json.load(open(FILES[0], encoding="utf-8"))["model"]["vocab"]
    size_a = {i: len(t) for t, i in characters.items()}  # one character stands for one byte
    spell = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
             for i, p in ((i, pieces.id_to_piece(i)) for i in b)]
    if b"".join(spell) != f" {text}".encode():
        return [], [], [], []
    ends_a, ends_b = np.cumsum([size_a[i] for i in a.ids]).tolist(), np.cumsum(list(map(len, spell))).tolist()
    ranges = [list(zip([0, *ends], ends)) for ends in (ends_a, ends_b)]
    links, low = [], 0
    for i, (start, end) in zip(a.ids, ranges[0]):
        while ranges[1][low][1] <= start:
            low += 1
        k = low
        while k < len(b) and ranges[1][k][0] < end:
            links.append((i, b[k]))
            k += 1
    groups, before = [], 0
    for cut in sorted({*ends_a} & {*ends_b}):
        groups.append("|".join(",".join(str(i) for i, e in zip(ids, ends) if before < e <= cut)
                               for ids, ends in ((a.ids, ends_a), (b, ends_b))))
        before = cut
    return a.ids, b, groups, links


def test_token_alignment(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "BATCH_BYTES", 2000)
    byte_level, pieces = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    byte_level.encode_special_tokens = True
    want = [overlaps(t, byte_level, pieces) if t else ([], [], [], []) for t in TEXTS]
    count = Counter(pair for *_, links in want for pair in set(links))
    most = defaultdict(int)
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(TEXTS)], "doc_id long, text string, links string")
    got = {r["doc_id"]: r for r in token_alignment.with_popularity(token_alignment.align(docs, *FILES)).collect()}
    assert len(got) == len(TEXTS)
    for k, (a, b, groups, links) in enumerate(want):
        r = got[k]
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"]) == (len(a), len(b), len(groups), len(links)), TEXTS[k]
        assert r["groups"] == ";".join(groups)
        assert r["count_sum"] == sum(count[x] for x in links) and r["n_best"] == sum(count[x] == most[x[0]] for x in links)
    assert token_alignment.with_popularity(token_alignment.align(docs.limit(0), *FILES)).collect() == []


def test_windows_are_remembered_and_forgotten(monkeypatch):
    aligner = token_alignment.Aligner(*FILES)
    first = aligner.align(["some words, some more words"] * 2).to_pylist()
    known = len(aligner.known)
    assert aligner.align(["some more words, some words"]).to_pylist()[0]["n_a"] == first[0]["n_a"] and known <= len(aligner.known) <= known + 3
    monkeypatch.setattr(token_alignment, "KEPT_LINKS", 0)
    assert aligner.align(["some words, some more words"]).to_pylist() == first[:1] and len(aligner.known) == known


def test_remembered_windows_take_little_memory():
    aligner = token_alignment.Aligner(*FILES)
    aligner.align(["a start"])
    tracemalloc.start()
    aligner.align([" ".join(f"word{i}" for i in range(20_000))])
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert len(aligner.known) > 20_000 and held < 400 * len(aligner.known)


def lines_left(rows, min_length=10, min_docs=2):
    """(id, kept, lines, dropped) of each row; rows without an id are one document after all others."""
    def key(line):
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(SPACES))

    def place(doc_id):
        return doc_id is None, doc_id or 0

    held = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_length:
                held[key(line)].add(place(doc_id))
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(held[key(x)]) < min_docs or min(held[key(x)]) == place(doc_id)]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def test_repeated_lines(spark):
    menu, long = "Home | About | Contact", "\n".join(f"line number {i % 700} of many" for i in range(3000))
    rows = [(5, f"{menu}\nfirst"), (3, f"own text here\n\t{menu.upper()} \r\n{menu}\n\n"), (9, None), (8, ""), (7, "\n"), (6, "short\nshort"),
            (4, "short"), (None, f"{menu}\nunnamed"), (None, "unnamed text, twice"), (2, "unnamed text, twice"), (11, "ÉCOLE normale"),
            (12, "École normale"), (13, "École NORMALE"), (5, f"{menu}\nfirst"), (5, f"another\n{menu}"), (20, long), (21, long),
            (22, f" {menu}"), (23, menu)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, kept string")

    def got(**options):
        found = line_dedup.drop_repeated_lines(docs, **options).select("doc_id", "kept", "n_lines", "n_dropped")
        return Counter(tuple(r) for r in found.collect())

    assert got() == Counter(lines_left(rows))
    assert got(min_length=3, min_docs=3) == Counter(lines_left(rows, 3, 3))
    assert line_dedup.drop_repeated_lines(docs.limit(0)).collect() == []


def test_repeated_lines_of_a_table(spark):
    docs = spark.read.parquet(f"{tables('odd')}/documents.parquet").select("doc_id", "text")
    found = line_dedup.drop_repeated_lines(docs).select("doc_id", "kept", "n_lines", "n_dropped")
    assert Counter(tuple(r) for r in found.collect()) == Counter(lines_left([tuple(r) for r in docs.collect()]))


@pytest.mark.parametrize("block_entries", [60, 1 << 20])
def test_whitening(spark, monkeypatch, block_entries):
    monkeypatch.setattr(whitening, "BLOCK_ENTRIES", block_entries)
    rng = np.random.default_rng(3)
    mixed = rng.normal(size=(150, 6)) @ rng.normal(size=(6, 6)) / 4 + rng.normal(size=6)
    rows = [(i, v.tolist()) for i, v in enumerate(mixed)] + [(200 + i, mixed[0].tolist()) for i in range(80)]
    odd = [(300, None), (301, []), (302, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (303, [float("nan")] * 6), (304, [float("-inf")] * 6), (305, [1.0])]
    vectors = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<double>, n int")
    got = defaultdict(dict)
    for r in whitening.whiten(vectors).collect():
        got[r["vec_id"]][r["component"]] = r

    steps = {i: np.floor(256 * np.array(v)).astype(int) for i, v in rows}
    distinct = np.array(sorted({tuple(v.tolist()) for v in steps.values()}))
    n, total = len(distinct), distinct.sum(axis=0)
    variance, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert set(got) == set(steps)
    for i, v in steps.items():
        assert set(got[i]) == {1, 2, 3, 4}
        for k, r in got[i].items():
            assert r["n"] == n and r["deviation"] == sum(int(x) ** 2 for x in n * v - total)
            want = (v - total / n) @ axes[:, -k] / np.sqrt(variance[-k])
            sign = np.sign(axes[:, -k] @ (steps[0] - total / n)) * np.sign(got[0][k]["whitened"])
            assert r["whitened"] == pytest.approx(sign * want, abs=1e-8)
            assert r["explained"] == pytest.approx(variance[-k] / variance.sum()) and r["identity_error"] < 1e-9


def test_whitening_without_variance(spark):
    vectors = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id int, embedding array<float>")
    got = whitening.whiten(vectors)
    assert [(r["whitened"], r["explained"], r["identity_error"], r["n"]) for r in got.collect()] == [(0.0, 0.0, 1.0, 1)] * 4
    empty = whitening.whiten(vectors.where(F.lit(False)))
    assert empty.collect() == [] and empty.columns == got.columns
