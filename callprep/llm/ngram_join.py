"""Groups of near-copies by Jaccard similarity of word n-grams, exact.

Two sets can only reach the similarity if they share one of their first tokens
in a common order: their prefixes.  The order puts frequent tokens last, so a
line that many documents share is no reason to compare them.  A document whose
prefix gets to the frequent tokens is indexed by combinations of tokens instead:
all its tokens are dealt into parts, more than the tokens in which two linked
sets can differ, so that at least one part of both is equal.

Documents under one index key are first compared with a single one of them.
Only pairs that this leaves in different groups are compared further.  A bit
sketch, which never rejects a linked pair, is compared within the join.  It says
little about long texts, so these also compare how many tokens fall into each of
a few hundred bins.  Pairs that pass are verified on the whole sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import join_bounded
from .common import stored
from .components import components
from .hashing import BYTE_NAMES, mixed, pair, text_bytes

COUNTED_TOKENS = 2_000_000
FREQUENT_IN_COUNT = 12
MAX_FREQUENT = 500_000
SKETCH_WORDS = 8
LONG_SET = 1000
BINS = 512
POWERS = np.cumprod(np.full(1 << 16, 0x5851F42D4C957F2D, np.uint64)) | np.uint64(1)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def shingles(data: np.ndarray, size: int) -> np.ndarray:
    """Names of the runs of ``size`` words of a text, A-Z in small letters; of fewer words, of all in one."""
    gap = IS_SPACE[data]
    starts = np.flatnonzero(~gap & np.concatenate(([True], gap[:-1]))) if len(data) else np.empty(0, np.int64)
    if not len(starts):
        return np.empty(0, np.uint64)
    edges = np.append(starts, len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(edges))
    letters = BYTE_NAMES[LOWER[data[starts[0]:]]] * POWERS[place & 0xFFFF]
    letters[gap[starts[0]:]] = 0
    words = mixed(np.add.reduceat(letters, starts - starts[0]))
    size = min(size, len(words))
    names = words[:len(words) - size + 1]
    for k in range(1, size):
        names = pair(names, words[k:len(words) - size + 1 + k])
    return mixed(names + np.uint64(size))


class Index:
    """The index keys of a set of tokens for one similarity, given as a percentage."""

    def __init__(self, percent: int, frequent: np.ndarray):
        self.percent, self.frequent = percent, frequent
        self.step = math.log(100 / percent) * 1.000001

    def prefix(self, n: int) -> int:
        return n + (-self.percent * n) // 100 + 1  # n less the least overlap, and one

    def keys(self, tokens: np.ndarray) -> tuple[np.ndarray, int]:
        """Keys of a sorted set, and how many of its tokens are rare."""
        n = len(tokens)
        at = np.minimum(np.searchsorted(self.frequent, tokens), len(self.frequent) - 1)
        rare = tokens[self.frequent[at] != tokens] if len(self.frequent) else tokens
        first = self.prefix(n)
        if len(rare) >= first:
            return rare[:first], len(rare)
        size_class = int(math.log(n) / self.step)
        return np.concatenate([rare, self.parts(tokens, size_class), self.parts(tokens, size_class - 1)]), len(rare)

    def parts(self, tokens: np.ndarray, scheme: int) -> np.ndarray:
        """Keys for comparison with sets of size class ``scheme`` and the next."""
        largest = math.exp(self.step * (scheme + 2)) + 1
        differ = int((100 - self.percent) / (100 + self.percent) * 2 * largest)
        number = differ + differ // 2 + 2
        part = (tokens >> np.uint64(20)) % np.uint64(number)
        order = np.argsort(part, kind="stable")
        names, starts = np.unique(part[order], return_index=True)
        sums = np.add.reduceat(mixed(tokens[order]), starts)
        if len(names) <= differ:  # too few parts hold tokens: equal empty parts count, too
            empty = np.setdiff1d(np.arange(number, dtype=np.uint64), names)
            names, sums = np.append(names, empty), np.append(sums, np.zeros(len(empty), np.uint64))
        return mixed(pair(sums, names + np.uint64((scheme + 2) << 32)))


def frequent_tokens(docs: DataFrame, size: int) -> np.ndarray:
    """Tokens that occur ``FREQUENT_IN_COUNT`` times among some ``COUNTED_TOKENS``, at most ``MAX_FREQUENT``.

    This only steers which keys are used; any choice gives the same result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def often() -> pa.RecordBatch:
            names, n = np.unique(np.concatenate(held or [np.empty(0, np.uint64)]), return_counts=True)
            held.clear()
            some = n >= FREQUENT_IN_COUNT
            return pa.RecordBatch.from_arrays([pa.array(names[some].view(np.int64)), pa.array(n[some])], ["token", "n"])

        for batch in batches:
            for text in batch.column(0):
                held.append(shingles(text_bytes(text), size))
                if sum(map(len, held[-1:])) and len(held) % 64 == 0 and sum(map(len, held)) > COUNTED_TOKENS:
                    yield often()
        yield often()

    found = (docs.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n"), "token").limit(MAX_FREQUENT).select("token").toPandas()["token"])
    return np.sort(found.to_numpy(np.int64).view(np.uint64))


def _sketch(tokens: np.ndarray) -> np.ndarray:
    """For each bit, whether an odd number of tokens falls on it; linked sets differ in few bits."""
    hits = np.bincount((tokens >> np.uint64(7)).astype(np.int64) % (64 * SKETCH_WORDS), minlength=64 * SKETCH_WORDS)
    return np.packbits((hits & 1).astype(np.uint8)).view(np.int64)


def _bins(tokens: np.ndarray) -> bytes | None:
    """How many tokens of a long set fall into each bin, modulo 256."""
    if len(tokens) < LONG_SET:
        return None
    return np.bincount((tokens >> np.uint64(33)).astype(np.int64) % BINS, minlength=BINS).astype(np.uint8).tobytes()


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    A text's set holds its runs of ``size`` words, A-Z in small letters; a text of
    fewer words is one run.  Two documents are linked when their sets share at
    least ``percent`` percent of their union.  ``component_id`` is the smallest
    ``doc_id`` reachable over links.  Texts that are null or without words have an
    empty set and are linked with nothing.  Other columns are ignored; repeated
    rows are kept, each linked with its copies.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(frequent_tokens(docs, size))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    bits = [f"b{i}" for i in range(SKETCH_WORDS)]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = Index(percent, shared.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                sets = [np.unique(shingles(text_bytes(t), size)) for t in batch.column(1)]
                keys = [of.keys(s) if len(s) else (s, 0) for s in sets]
                names = np.array([np.add.reduce(mixed(s ^ np.uint64(len(s)))) for s in sets], np.uint64)
                sketches = np.array([_sketch(s) for s in sets])
                ends = np.cumsum([0, *(len(k) for k, _ in keys)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(names.view(np.int64)),
                     pa.array([r for _, r in keys], pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([k for k, _ in keys]).view(np.int64))),
                     pa.array([_bins(s) for s in sets], pa.binary()),
                     *(pa.array(np.ascontiguousarray(sketches[:, i])) for i in range(SKETCH_WORDS))],
                    ["doc_id", "n", "set_id", "rare", "keys", "bins", *bits])

    rows = stored(docs.select("doc_id", "text").mapInArrow(
        index, f"doc_id {id_type}, n long, set_id long, rare long, keys array<long>, bins binary, " + ", ".join(f"{b} long" for b in bits)))
    # copies have one set: from here on sets are compared
    sets = rows.where("n > 0").groupBy("set_id").agg(F.first("n").alias("n"), *[F.first(b).alias(b) for b in bits])
    keyed = rows.where("n > 0").select(F.explode("keys").alias("key"), "set_id", "rare")
    buckets = stored(keyed.groupBy("key").agg(
        F.min(F.struct("rare", "set_id")).alias("one"), F.min("set_id").alias("low"), F.max("set_id").alias("high"))
        .where("low < high").select("key", F.col("one.set_id").alias("one")))
    members = stored(keyed.join(buckets, "key").select("key", "set_id", "one").distinct())
    sketched = stored(sets.join(members.select("set_id").distinct(), "set_id"))

    def alike(a: str, b: str) -> Column:
        apart = reduce(lambda x, y: x + y, [F.bit_count(F.col(f"{a}.{i}").bitwiseXOR(F.col(f"{b}.{i}"))) for i in bits])
        total = F.col(f"{a}.n") + F.col(f"{b}.n")
        return ((100 + percent) * apart <= (100 - percent) * total) & (
            100 * F.least(f"{a}.n", f"{b}.n") >= percent * F.greatest(f"{a}.n", f"{b}.n"))

    long_sets = stored(rows.where("bins IS NOT NULL").groupBy("set_id").agg(F.first("n").alias("n"), F.first("bins").alias("bins")))

    def near_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs but for those whose bins alone differ in too many tokens."""
        for batch in batches:
            keep = []
            for n, x, m, y in zip(*(batch.column(i) for i in range(2, 6))):
                apart = 0
                if x.is_valid and y.is_valid:
                    x, y = (np.frombuffer(v.as_buffer(), np.uint8) for v in (x, y))
                    apart = int(np.abs((x - y).view(np.int8).astype(np.int64)).sum())
                keep.append(apart == 0 or (100 + percent) * apart <= (100 - percent) * (n.as_py() + m.as_py()))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs ``a, b`` of sets that are linked."""
        binned = (pairs.join(long_sets.toDF("a", "n", "x"), "a", "left").join(long_sets.toDF("b", "m", "y"), "b", "left")
                  .select("a", "b", "n", "x", "m", "y"))
        pairs = stored(binned.mapInArrow(near_bins, "a long, b long"))
        asked = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        holders = stored(rows.groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).join(asked, "set_id"))

        def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    found = np.unique(shingles(text_bytes(batch.column(1)[i]), size))
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, 1), pa.array([found.tobytes()])], ["set_id", "tokens"])

        # texts are only shuffled when too many documents are asked for to send out their ids
        texts = join_bounded(docs.select("doc_id", "text"), holders, "doc_id", "inner", holders.count())
        whole = stored(texts.select("set_id", "text")
                       .mapInArrow(tokens, "set_id long, tokens binary"))
        both = pairs.join(whole.toDF("a", "x"), "a").join(whole.toDF("b", "y"), "b")

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                linked = []
                for x, y in zip(batch.column(2), batch.column(3)):
                    x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    linked.append(100 * common >= percent * (len(x) + len(y) - common))
                yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

        return stored(both.select("a", "b", "x", "y").mapInArrow(compare, "a long, b long"))

    ordered = lambda x, y: [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]
    stars = members.where("set_id <> one").select(*ordered("set_id", "one")).distinct()
    near = (stars.join(sketched.alias("s"), F.col("a") == F.col("s.set_id"))
            .join(sketched.alias("t"), (F.col("b") == F.col("t.set_id")) & alike("s", "t")).select("a", "b"))
    links = verified(near)

    groups = stored(components(links))
    placed = (members.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
              .withColumn("group", F.coalesce("component", "set_id")))
    mixed_keys = placed.groupBy("key").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x < y").select("key")
    open_ = stored(placed.join(mixed_keys, "key").select("key", "group", "one", "set_id").join(sketched, "set_id"))
    rest = (open_.alias("s").join(open_.alias("t"), (F.col("s.key") == F.col("t.key")) & (F.col("s.set_id") < F.col("t.set_id"))
                                  & (F.col("s.group") != F.col("t.group")) & (F.col("s.one") != F.col("t.set_id"))
                                  & (F.col("s.one") != F.col("s.set_id")) & alike("s", "t"))
            .select(F.col("s.set_id").alias("a"), F.col("t.set_id").alias("b")).distinct())
    more = verified(rest)

    named = components(links.unionByName(more)).toDF("set_id", "group")
    grouped = stored(rows.select("doc_id", "n", "set_id").join(named, "set_id", "left")
                     .select("doc_id", "n", F.coalesce("group", "set_id").alias("group")))
    names = stored(grouped.where("n > 0").groupBy("group").agg(F.min("doc_id").alias("component_id")))
    return grouped.join(names, "group", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
