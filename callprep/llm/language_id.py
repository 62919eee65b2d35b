"""Language identification by known words first, character n-grams for the rest.

A word that the training texts hold often enough is scored by its frequency in
each language.  An unseen word is read as character n-grams: the longest known
one counts, then the longest where that one ends, and so on.  A step down to a
shorter n-gram would cost all languages the same, so it isn't charged.  A text's
score is the sum over its words.

Training counts the words of all labelled texts as a Spark aggregation.  The
model keeps the words and n-grams that make up a stated share of their language,
and scores only for the languages that have them.  One share's inverse bounds how
many there can be.  So its size, and that of its broadcast, grows with the number
of languages but not with the corpus.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored

# What a word or n-gram must make up of its language to be known.
WORD_SHARE = 5e-6
GRAM_SHARE = 5e-6
LONGEST_GRAM = 4
COUNTED_WORDS = 500_000
KEPT_SCORES = 4_000_000
SCORES_AT_ONCE = 2_000_000
LONGEST_WORD = 40


@dataclass
class Scores:
    """Log likelihood of items by language: ``unseen``, and what an item adds where it was seen."""

    place: dict[str, int]
    starts: np.ndarray  # of each item in the next two, and their length
    langs: np.ndarray
    gains: np.ndarray
    unseen: np.ndarray


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of all ranges, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


@dataclass
class Model:
    languages: list[str]
    words: Scores
    grams: Scores

    def grams_of(self, word: str) -> list[int]:
        """Rows of the n-grams a word is read as, each the longest known one where the last ended."""
        text, found, i = f" {word} ", [], 0
        while i < len(text):
            for size in range(LONGEST_GRAM, 0, -1):
                row = self.grams.place.get(text[i:i + size])
                if row is not None:
                    break
            found.append(len(self.grams.place) if row is None else row)
            i += size
        return found

    def score(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """How many languages each word gains in, these languages, the gains, and whether it is read as n-grams."""
        rows = np.array([self.words.place.get(w, -1) for w in words], np.int64)
        new = (rows < 0) & np.array([bool(w) for w in words], bool)
        parts = [self.grams_of(words[i]) for i in np.flatnonzero(new)]
        lengths = np.array([len(p) for p in parts], np.int64)
        gram = np.fromiter((x for p in parts for x in p), np.int64, lengths.sum())
        owners, langs, gains = [], [], []
        for of, row, owner, share in ((self.words, rows[rows >= 0], np.flatnonzero(rows >= 0), None),
                                      (self.grams, gram, np.repeat(np.flatnonzero(new), lengths), np.repeat(1 / lengths, lengths))):
            sizes = of.starts[row + 1] - of.starts[row]
            at = spread(of.starts[row], sizes)
            owners.append(np.repeat(owner, sizes))
            langs.append(of.langs[at])
            gains.append(of.gains[at] if share is None else of.gains[at] * np.repeat(share, sizes))
        # a language's gains from several n-grams of a word are summed
        keys, which = np.unique(np.concatenate(owners) * len(self.languages) + np.concatenate(langs), return_inverse=True)
        owner, lang = np.divmod(keys, max(1, len(self.languages)))
        return (np.bincount(owner, minlength=len(words)), lang.astype(np.int32),
                np.bincount(which, np.concatenate(gains), len(keys)), new)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Runs of letters in small letters; very long runs, as of scripts without spaces, are cut."""
    runs = pc.replace_substring_regex(pc.utf8_lower(texts), rf"(\pL{{{LONGEST_WORD}}})", r"\1 ")
    return pc.split_pattern_regex(runs, r"\PL+")


def count_words(labelled: DataFrame) -> DataFrame:
    """``lang, word, n`` over all rows of ``lang, text``; counted within tasks before the exchange."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}

        def flush() -> pa.RecordBatch:
            rows = [(lang, w, n) for lang, c in counts.items() for w, n in c.items() if w]
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in
                                               enumerate((pa.string(), pa.string(), pa.int64()))], ["lang", "word", "n"])

        for batch in batches:
            for lang in pc.unique(batch.column(0)).to_pylist():
                own = batch.column(1).filter(pc.equal(batch.column(0), lang))
                for at in range(0, len(own), 1000):
                    found = split_words(own.slice(at, 1000)).flatten().value_counts()
                    counts.setdefault(lang, Counter()).update(
                        dict(zip(found.field(0).to_pylist(), found.field(1).to_pylist())))
            if sum(map(len, counts.values())) > COUNTED_WORDS:
                yield flush()
        yield flush()

    partial = labelled.select("lang", "text").mapInArrow(count, "lang string, word string, n long")
    return partial.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def train(labelled: DataFrame) -> Model:
    """A model of the languages in ``labelled`` (``lang``, ``text``); rows with a null in either are left out."""
    counts = stored(count_words(labelled.where("lang IS NOT NULL AND text IS NOT NULL")))
    languages = sorted(r["lang"] for r in counts.select("lang").distinct().collect())

    def known(items: DataFrame, share: float) -> DataFrame:
        totals = items.groupBy("lang").agg(F.sum("n").alias("total"))
        # one row per language
        return items.join(F.broadcast(totals), "lang").where(F.col("n") >= share * F.col("total")).drop("total")

    words = stored(known(counts.withColumnRenamed("word", "item"), WORD_SHARE))
    padded = F.concat(F.lit(" "), "item", F.lit(" "))
    at = F.sequence(F.lit(1), F.length(padded))
    grams = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(LONGEST_GRAM)), lambda size: F.transform(
        F.filter(at, lambda i: i + size - 1 <= F.length(padded)), lambda i: F.substring(padded, i, size))))
    of_words = stored(words.select("lang", "n", F.explode(grams).alias("item")).groupBy("lang", "item").agg(F.sum("n").alias("n")))

    def table(items: DataFrame) -> Scores:
        rows = items.select("lang", "item", "n").toArrow().combine_chunks()
        coded = rows["item"].combine_chunks().dictionary_encode() if len(rows) else pa.array([], pa.string()).dictionary_encode()
        item, n = coded.indices.to_numpy(), rows["n"].to_numpy()
        lang = pc.index_in(rows["lang"], pa.array(languages, pa.string())).to_numpy()
        order = np.argsort(item, kind="stable")
        # one item more, for all that was never seen
        starts = np.concatenate(([0], np.cumsum(np.bincount(item, minlength=len(coded.dictionary) + 1))))
        unseen = np.log(0.5 / (np.bincount(lang, n, len(languages)) + 1))
        return Scores({x: i for i, x in enumerate(coded.dictionary.to_pylist())}, starts,
                      lang[order].astype(np.int32), np.log(2 * n[order] + 1), unseen)

    return Model(languages, table(words), table(known(of_words, GRAM_SHARE)))


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, lang_pred, score`` for each row of ``docs`` (``doc_id``, ``text``).

    ``score`` is the predicted language's share of the posterior, from 0 to 1.
    A text that is null or without letters gives ``und`` and 0, as does a model
    without languages.  Ties go to the first language by name.  Other columns
    are ignored and repeated rows are kept.
    """
    # with its class, so executors need not install this package
    shared = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(model))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = pickle.loads(shared.value)
        width = len(m.languages)
        rows = max(1, min(1000, SCORES_AT_ONCE // max(1, width)))
        known: dict[str, int] = {}
        cache = [np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0), np.zeros(0, bool)]
        for whole in batches:
            for at in range(0, whole.num_rows, rows):
                batch = whole.slice(at, rows)
                lists = split_words(batch.column(1).fill_null(""))
                coded = lists.flatten().dictionary_encode()
                words = coded.dictionary.to_pylist()
                if len(cache[1]) + len(known) > KEPT_SCORES:
                    known, cache = {}, [x[:0] for x in cache]
                new = [w for w in words if w not in known]
                if new:
                    known.update(zip(new, range(len(known), len(known) + len(new))))
                    cache = [np.concatenate(x) for x in zip(cache, m.score(new))]
                    starts = np.cumsum(cache[0]) - cache[0]
                letters = np.array([bool(w) for w in words], bool)
                which = coded.indices.to_numpy()
                ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
                word = np.array([known[w] for w in words], np.int64)[which]
                doc = np.repeat(np.arange(len(batch)), np.diff(ends))
                by_grams = np.bincount(doc, cache[3][word], len(batch))
                with_letters = np.bincount(doc, letters[which], len(batch))
                sums = np.outer(with_letters - by_grams, m.words.unseen) + np.outer(by_grams, m.grams.unseen)
                # gains are added in blocks, so that long texts don't need much memory
                upto = np.cumsum(cache[0][word])
                cuts = np.searchsorted(upto, np.arange(SCORES_AT_ONCE, upto[-1] if len(upto) else 0, SCORES_AT_ONCE))
                for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(word)]):
                    sizes = cache[0][word[a:b]]
                    gain = spread(starts[word[a:b]], sizes) if b > a else np.zeros(0, np.int64)
                    place = np.repeat(doc[a:b] * width, sizes) + cache[1][gain]
                    sums += np.bincount(place, cache[2][gain], sums.size).reshape(sums.shape)
                some = with_letters > 0
                if m.languages:
                    sums -= sums.max(axis=1, keepdims=True)
                    best = sums.argmax(axis=1)
                    share = 1 / np.exp(np.maximum(sums, -700)).sum(axis=1)
                    names = [m.languages[b] if s else "und" for b, s in zip(best, some)]
                else:
                    names, share = ["und"] * len(some), np.zeros(len(some))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(names, pa.string()), pa.array(np.where(some, share, 0.0))],
                    ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(read, f"doc_id {kind}, lang_pred string, score double")
