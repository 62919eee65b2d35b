"""Quality rules: drop documents whose make-up diverges from their language's.

Each document is described by two histograms: its characters by class, and its
words by the most common words of its language.  The reference of a language is
the same pair of histograms pooled over all its documents.  The Jensen-Shannon
distance between document and reference is 0 for equal histograms and 1 for
disjoint ones.  Short texts have noisy histograms, so each comparison applies
only from a minimum length on.

Everything runs as DataFrame expressions inside the row; only the references,
one row per language, are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import SPACES, bound, stored, without, words_of

# Character classes; the rest, mostly small letters and spaces, is the last class.
CLASSES = {"capital": r"\p{Lu}", "symbol": r"[#*$%&|<>]", "shout": r"[!?]", "digit": r"\p{Nd}", "stop": r"[.,;:]"}

# The sixteen most frequent words of running text, by language.
COMMON_WORDS = {
    "en": "the of and to in a is that it for was on are with as be",
    "de": "die der und in zu den das nicht von sie ist des sich mit dem ein",
    "fr": "de la le et les des en un du une que est pour qui dans par",
    "es": "de la que el en y a los se del las un por con no una",
}
LETTERS = "ABCDEFGHIJKLMNOP"
WINDOW = 8


def repeated_window_words(words: Column, size: int = WINDOW) -> Column:
    """How many words lie in a run of ``size`` words that the text holds twice or more.

    Runs are compared by a 64-bit hash, built from hashes of half the length, so
    ``size`` is a power of two.  Only texts that do repeat a run pay for finding where.
    """

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda p, i: F.least(
            F.lit(size), F.coalesce(F.get(starts, i + 1) - p, F.lit(size))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda a, g: a + g)

    def repeats(runs: Column) -> Column:
        placed = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        equal = lambda s, x, j: F.coalesce(F.get(s, j)["h"] == x["h"], F.lit(False))
        twice = bound(placed, lambda s: F.filter(s, lambda x, i: equal(s, x, i - 1) | equal(s, x, i + 1)))
        return bound(F.array_sort(F.transform(twice, lambda x: x["i"])), covered)

    def doubled(runs: Column, step: int) -> Column:
        return bound(runs, lambda r: F.zip_with(
            r, F.slice(r, F.lit(step + 1), F.greatest(F.size(r) - step, F.lit(0))), lambda a, b: F.xxhash64(a, b)))

    def of(hashes: Column) -> Column:
        runs, length = hashes, 1
        while length < size:
            runs, length = doubled(runs, length), length * 2
        whole = bound(runs, lambda r: F.slice(r, F.lit(1), F.size(r) - (size - 1)))
        return bound(whole, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), repeats(r))
                     .otherwise(F.lit(0).cast("long")))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return bound(hashes, lambda h: F.when(F.size(h) > size, of(h)).otherwise(F.lit(0).cast("long")))


def repeated_lines(text: Column) -> Column:
    """Lines that hold a word and equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: without(x, SPACES) != "")
    return bound(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def common_word_counts(words: Column, lang: Column) -> Column:
    """How often each common word of the language occurs, in the order of its list."""
    lists = reduce(lambda rest, item: F.when(lang == item[0], F.array(*map(F.lit, item[1].split()))).otherwise(rest),
                   COMMON_WORDS.items(), F.array().cast("array<string>"))
    # each common word becomes one letter, so that counting is a scan of a short text
    coded = bound(lists, lambda known: F.array_join(F.transform(
        words, lambda w: F.substring(F.lit(" " + LETTERS), F.array_position(known, w).cast("int") + 1, F.lit(1))), ""))
    return bound(F.replace(coded, F.lit(" "), F.lit("")), lambda c: F.array(
        *[(F.length(c) - F.length(F.replace(c, F.lit(x), F.lit("")))).cast("long") for x in LETTERS]))


def measures(docs: DataFrame) -> DataFrame:
    """``doc_id, lang``, the plain counts of each text and its two histograms."""
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    of_words = bound(words_of(F.col("text")), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_window_words(w).alias("n_repeat_words"), common_word_counts(w, F.col("lang")).alias("common")))
    # small letters and blanks are most of a text: without them each class is a short scan
    count = lambda t, p: (F.length(t) - F.length(F.regexp_replace(t, p, ""))).cast("long")
    of_chars = bound(F.regexp_replace("text", "[a-z ]++", ""),
                     lambda t: F.array(*[count(t, p) for p in CLASSES.values()]))
    rest = lambda counts, total: F.concat(counts, F.array(total - F.aggregate(
        counts, F.lit(0).cast("long"), lambda a, x: a + x)))
    return (texts.select("doc_id", "lang", F.length("text").cast("long").alias("n_chars"), of_words.alias("w"),
                         of_chars.alias("c"), repeated_lines(F.col("text")).alias("n_dup_lines"))
            .select("doc_id", "lang", "w.n_words", "w.word_chars", F.col("c")[1].alias("n_symbols"), "n_dup_lines",
                    "w.n_repeat_words", rest(F.col("c"), F.col("n_chars")).alias("classes"),
                    rest(F.col("w.common"), F.col("w.n_words")).alias("common")))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2) of two histograms given as arrays of counts."""

    def shares(h: Column) -> Column:
        total = F.aggregate(h, F.lit(0.0), lambda a, x: a + x)
        return bound(total, lambda t: F.transform(h, lambda x: F.when(t > 0, x / t).otherwise(F.lit(0.0))))

    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(F.lit(0.0))

    terms = F.zip_with(shares(p), shares(q), lambda x, y: (part(x, y) + part(y, x)) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, x: a + x)))


def judge(docs: DataFrame, max_class_distance: float = 0.25, max_word_distance: float = 0.29,
          min_words: int = 20, min_common_words: int = 60, max_repeat_percent: int = 30) -> DataFrame:
    """One row per document with its measures, distances and verdict ``kept``.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; other columns are ignored,
    and repeated rows are judged alike.  A null text counts as empty, and a null
    ``lang`` as a language of its own.  ``base_failed`` marks texts of under
    ``min_words`` words and texts with over ``max_repeat_percent`` percent of
    their words in repeated runs of eight; they are never kept.  Others are kept
    unless their characters are farther than ``max_class_distance`` from their
    language's or, from ``min_common_words`` words on, their common words farther
    than ``max_word_distance``.  Languages without a list of common words skip that
    comparison.  An empty table gives an empty result.
    """
    measured = stored(measures(docs))
    pooled = lambda name, n: F.array(*[F.sum(F.col(name)[i]) for i in range(n)]).alias(f"ref_{name}")
    # stored, so that Spark knows the size and sends the references out while they are small
    languages = stored(measured.groupBy("lang").agg(
        pooled("classes", len(CLASSES) + 1), pooled("common", len(LETTERS) + 1)))
    listed = F.col("lang").isin(list(COMMON_WORDS)) & (F.col("n_words") >= min_common_words)
    distances = F.struct(
        js_distance(F.col("classes"), F.col("ref_classes")).alias("class_distance"),
        F.when(listed, js_distance(F.col("common"), F.col("ref_common"))).alias("word_distance"))
    near = lambda d: (F.coalesce(d["class_distance"], F.lit(0.0)) <= max_class_distance) & (
        F.coalesce(d["word_distance"], F.lit(0.0)) <= max_word_distance)
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    verdict = bound(distances, lambda d: F.struct(
        failed.alias("base_failed"), (~failed & near(d)).alias("kept"),
        d["class_distance"].alias("class_distance"), d["word_distance"].alias("word_distance")))
    return (measured.join(languages, "lang", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", verdict.alias("v"))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "v.*"))
