"""Operators on texts against brute-force versions, on built rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
import string
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from callprep.llm import language_id, mixing, ngram_join, packing, quality, queries, suffix_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = "an the or ing ver un des lo que ra mi sta pel ton gi".split()


def made_up_text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words))


def documents(spark, texts, sources=None):
    """A table of documents with columns that clash with those the operators add."""
    rows = [(i * 3, t, None if i % 5 == 4 else "en", (sources or ["a"])[i % len(sources or ["a"])], "x", 1.5)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept string, size double")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    base = [made_up_text(rng, rng.choice([5, 30, 120, 400])) for _ in range(40)]
    shared = made_up_text(rng, 90) + " été"
    near = [" ".join(w if rng.random() > 0.01 else "changed" for w in base[k].split()) for k in range(12)]
    joined = [f"{made_up_text(rng, 40)} {shared} {made_up_text(rng, 30)}" for _ in range(4)]
    period = "again and again " * 60
    return [None, "", " \n\t", "one", "One", "two words", *base, *near, base[3], base[3], *joined, period,
            made_up_text(rng, 60_000), "\n".join(["same line here"] * 5), "é" * 900]


@pytest.mark.parametrize("length", [60, 400])
def test_repeated_passages(spark, texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    got = {r["doc_id"]: r for r in suffix_dedup.remove_repeats(documents(spark, texts), length).collect()}
    assert len(got) == len(texts)
    for i, d in enumerate(data):
        gone = bytearray(len(d))
        for at in range(len(d) - length + 1):
            if seen[d[at:at + length]] > 1:
                gone[at:at + length] = b"\1" * length
        spans = [m.span() for m in re.finditer(b"\1+", bytes(gone))]
        row = got[i * 3]
        assert [tuple(s) for s in row["spans"]] == spans
        assert bytes(row["kept"]) == bytes(b for b, g in zip(d, gone) if not g)
        assert (row["n_bytes"], row["n_removed"], row["source"]) == (len(d), sum(gone), "a")


def test_whole_characters_stay(spark):
    # two texts share bytes up to the middle of a character
    left, common = "x" * 30, "y" * 80
    rows = documents(spark, [f"{left}{common}é{'a' * 50}", f"{common}è{'b' * 50}"])
    kept = {r["doc_id"]: bytes(r["kept"]).decode() for r in suffix_dedup.remove_repeats(rows, 60, whole_characters=True).collect()}
    assert kept == {0: f"{left}é{'a' * 50}", 3: f"è{'b' * 50}"}


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80), (1, 50)])
def test_near_copies(spark, texts, size, percent):
    sets = {}
    for i, t in enumerate(texts):
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(t or "")]
        sets[i * 3] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in
           ngram_join.near_copies(documents(spark, texts), size, percent).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}


def test_quality_counts(spark, texts):
    got = {r["doc_id"]: r for r in quality.judge(documents(spark, texts)).collect()}
    for i, t in enumerate(texts):
        text, words, covered, seen, lines = t or "", WORD.findall(t or ""), set(), set(), 0
        runs = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        for k in range(len(words) - 7):
            if runs[tuple(words[k:k + 8])] > 1:
                covered.update(range(k, k + 8))
        for line in text.split("\n"):
            if WORD.search(line):
                lines += line in seen
                seen.add(line)
        r = got[i * 3]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(covered))
        assert r["base_failed"] == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (r["base_failed"] and r["kept"])


def test_quality_rejects_what_diverges(spark):
    rng = random.Random(8)
    clean = ["the " + made_up_text(rng, 80).replace(" an ", " of the ") + "." for _ in range(30)]
    shouted = clean[0].upper().replace(" ", "!! ")  # deliberately corrupted
    got = {r["doc_id"]: r["kept"] for r in quality.judge(documents(spark, [*clean, shouted]).drop("lang").selectExpr(
        "*", "'xx' lang")).collect()}
    assert not got.pop(90) and all(got.values())


def test_quality_compares_documents_of_every_language(spark):
    rng = random.Random(9)
    docs = documents(spark, [made_up_text(rng, 30) for _ in range(300)]).withColumn("lang", F.col("doc_id").cast("string"))
    assert quality.judge(docs).where("class_distance IS NULL").count() == 0


def test_mix(spark, texts):
    docs = documents(spark, texts * 4, ["b", None, "a", "c", "d"])
    rows = mixing.mix(docs).collect()
    assert rows == mixing.mix(docs.repartition(5)).orderBy("doc_id").collect() or sorted(rows) == sorted(mixing.mix(docs.repartition(5)).collect())
    size, taken, target, most = Counter(), Counter(), {}, Counter()
    for r in rows:
        assert r["size"] == len(WORD.findall((texts * 4)[r["doc_id"] // 3] or ""))
        assert r["taken"] in (r["size"] * k for k in range(4))
        size[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        most[r["source"]] = max(most[r["source"]], r["size"])
    weights = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    low, high = 0.0, 3.0 * sum(size.values())
    for _ in range(200):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(3 * size[s], level * w) for s, w in weights.items()) < sum(size.values()) else (low, level)
    for s, w in weights.items():
        assert target[s] == pytest.approx(min(3 * size[s], high * w), rel=1e-6)
        assert abs(taken[s] - target[s]) <= most[s]


def test_pack_gives_every_id_back(spark, texts):
    path = queries.tokenizer_path()
    tokenizer = Tokenizer.from_file(path)
    odd = [*texts, "A b\u0085c <|endoftext|> It's", "é ́x", "１２ Ａ"]
    pieces = packing.pack(documents(spark, odd), path, end_id=2, context=1024).collect()
    assert len({p["sequence_id"] for p in pieces}) == len(pieces)
    for i, t in enumerate(odd):
        own = sorted((p for p in pieces if p["doc_id"] == i * 3), key=lambda p: p["start"])
        want = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]
        assert [x for p in own for x in p["ids"]] == want
        assert all(p["length"] == len(p["ids"]) <= 1024 and p["length"].bit_count() == 1 and p["offset"] == 0 for p in own)
        assert [p["start"] for p in own] == [sum(q["length"] for q in own[:k]) for k in range(len(own))]
    assert all(p["ids_crc32"] == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in p["ids"])) for p in pieces)


def test_words_and_the_marks_after_them_are_encoded_apart():
    encoder = packing.WordEncoder(queries.tokenizer_path())
    encoder.encode(pa.array(["word word, word. word; (word) word!"]))
    assert set(encoder.rows) == {"word", ",", ".", ";", "(word", ")", "!"}
    # made up for the test: every mark between and after letters, accents written apart, special tokens
    odd = [f"{a}{m}{n}{b}" for m in string.punctuation for n in ("", ".", "'", "\u0301") for a in ("It", "e", "é", "7") for b in ("", "s", "RE x", "\u00a0y")]
    odd += ["a<|endoftext|>b,", "x<|startoftext|>", "don't, 'tis'. we'll!'s", "H\u0331, \u0130. a,\u0301b"]
    ids, counts = encoder.encode(pa.array(odd))
    want = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in odd]
    assert ids.tolist() == [i for w in want for i in w] and counts.tolist() == [len(w) for w in want]


def test_marks_stay_with_words_where_the_tokenizer_keeps_them():
    tokenizer = Tokenizer(models.BPE())
    assert packing.marks_after_words(tokenizer) == ""
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    assert packing.marks_after_words(tokenizer) == ""


def test_language_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    langs = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    rows = queries.identify_languages(spark, folder).collect()
    held = [r for r in rows if r["held_out"]]
    assert len(rows) == len(langs)
    assert {r["doc_id"] for r in held} == {i for i in langs if zlib.crc32(str(i).encode()) % 3 == 1}
    assert sum(r["lang_pred"] == langs[r["doc_id"]] for r in held) >= 0.97 * len(held)


def test_language_of_odd_texts(spark):
    model = language_id.train(spark.createDataFrame(
        [("the cat sat on the mat", "en"), ("die Katze liegt auf der Matte", "de"), (None, "en"), ("x", None)], "text string, lang string"))
    docs = documents(spark, [None, "", "12 !?", "the mat", "DIE MATTE", "Katzen", "漢字" * 2000])
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language_id.predict(docs, model).collect()}
    assert [got[i][0] for i in (0, 3, 6, 9, 12, 15)] == ["und", "und", "und", "en", "de", "de"]
    assert all(0 <= s <= 1 for _, s in got.values())


def test_every_labelled_language_is_learned(spark):
    rng = random.Random(6)
    own = {f"l{k:03d}": ["".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(4)] for k in range(130)}  # made up
    model = language_id.train(spark.createDataFrame([(" ".join(w), k) for k, w in own.items()], "text string, lang string"))
    got = {r["doc_id"]: r["lang_pred"] for r in language_id.predict(documents(spark, [" ".join(w[:3]) for w in own.values()]), model).collect()}
    assert [got[i * 3] for i in range(len(own))] == list(own)


def test_empty_tables(spark):
    docs = documents(spark, ["x"]).limit(0)
    model = language_id.train(docs)
    for result in (suffix_dedup.remove_repeats(docs), ngram_join.near_copies(docs), quality.judge(docs), mixing.mix(docs),
                   packing.pack(docs, queries.tokenizer_path(), 2), language_id.predict(docs, model)):
        assert result.collect() == []
    assert {r["lang_pred"] for r in language_id.predict(documents(spark, ["some text", None]), model).collect()} == {"und"}


def test_passage_query_digest(spark, tmp_path):
    documents(spark, ["abc", None]).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r["kept_sha256"] for r in queries.cut_repeated_passages(spark, str(tmp_path)).collect()}
    assert got == {0: hashlib.sha256(b"abc").hexdigest(), 3: hashlib.sha256(b"").hexdigest()}
