"""Alignment of two tokenizers over the same texts, anchored at white space.

Both tokenizers read whole documents.  Where a token that starts with a space
begins in both at one byte, the tokens before it end together, so the document
can be cut there without cutting a token.  The windows between such anchors are
mostly single words.  Each kind of window, named by the token ids of its two
sides, is aligned once and remembered.

Within a window, tokens of the two sides are linked when their bytes overlap, and
byte positions where both sides end a token cut it into groups, the smallest
pieces that the two tokenizers spell with whole tokens.
"""

from __future__ import annotations

import json
import os
import re
import sys
from collections.abc import Iterator
from functools import cached_property
from types import ModuleType

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..operators.joins import join_bounded
from .common import stored

BATCH_BYTES = 2 << 20
KEPT_LINKS = 2_500_000
LONG_WINDOW = 16
SCHEMA = "n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<a:int,b:int,n:int>>"

# How byte-level tokenizers cut a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Printable bytes stand for themselves in a byte-level vocabulary; the others, in order, for the characters from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
# The fast encoder fails on longer runs of white space.
LONG_SPACE = re.compile(r"\s{1000}")


class ByteLevel:
    """A byte-level BPE tokenizer file: ``encode`` a text, and the bytes of each id in ``tokens``."""

    def __init__(self, path: str):
        self.path = path
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        others = [b for b in range(256) if b not in PRINTABLE]
        byte = {chr(b): b for b in PRINTABLE} | {chr(256 + k): b for k, b in enumerate(others)}
        special = {t["content"] for t in content["added_tokens"]}
        vocabulary = {bytes(map(byte.__getitem__, t)): i for t, i in content["model"]["vocab"].items() if t not in special}
        self.tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.tokens[i] = token
        self.fast = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=vocabulary, special_tokens={})

    @cached_property
    def careful(self) -> Tokenizer:
        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, text: str) -> np.ndarray:
        if LONG_SPACE.search(text):
            return np.array(self.careful.encode(text, add_special_tokens=False).ids, np.int64)
        return self.fast.encode_to_numpy(text)


class Pieces:
    """A sentence-piece model file with the same two parts as :class:`ByteLevel`; it puts a space before each text."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = map(self.model.id_to_piece, range(len(self.model)))
        self.tokens = [bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
                       for i, name in enumerate(names)]

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.model.encode(text), np.int64)


def stretches(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indices of all stretches of an array, one stretch after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class Spelling:
    """The bytes of a vocabulary's tokens, looked up for whole arrays of ids."""

    def __init__(self, tokens: list[bytes]):
        self.size = np.array(list(map(len, tokens)))
        self.marked = np.array([t.startswith(b" ") for t in tokens])
        self.start = np.cumsum(self.size) - self.size
        self.pool = np.frombuffer(b"".join(tokens), np.uint8)

    def spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The joined bytes of ``ids``, and where each token starts in them, with the end of the last."""
        size = self.size[ids]
        starts = np.concatenate(([0], np.cumsum(size)))
        return self.pool[np.arange(starts[-1]) + np.repeat(self.start[ids] - starts[:-1], size)], starts


class Aligner:
    """Aligns texts and remembers the alignment of every kind of window met, up to ``KEPT_LINKS`` links."""

    def __init__(self, byte_level: str, pieces: str):
        self.a, self.b = ByteLevel(byte_level), Pieces(pieces)
        self.spelling = Spelling(self.a.tokens), Spelling(self.b.tokens)
        self.written = [f"{i}{sign}" for i in range(max(len(self.a.tokens), len(self.b.tokens))) for sign in ",|;"]
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.groups: list[str] = []
        self.counts = np.empty((0, 2), np.int64)  # groups and links of each known window
        self.links = np.empty(0, np.int64)

    @staticmethod
    def names(ids: list[np.ndarray], starts: list[np.ndarray], sizes: list[np.ndarray]) -> list[bytes]:
        """Each window as 32-bit numbers: how many ids its first side has, these ids, and those of the other side.

        Tuples of numbers would take several times the memory.
        """
        ends = np.cumsum(sizes[0] + sizes[1] + 1)
        at = ends - sizes[0] - sizes[1]
        numbers = np.empty(ends[-1] if len(ends) else 0, np.int32)
        numbers[at - 1] = sizes[0]
        for x, start, size, to in zip(ids, starts, sizes, (at, at + sizes[0])):
            numbers[stretches(to, size)] = x[stretches(start, size)]
        data, edges = numbers.tobytes(), [0, *(ends * 4).tolist()]
        return [data[i:j] for i, j in zip(edges, edges[1:])]

    def learn(self, windows: list[bytes]) -> None:
        """Align all of ``windows`` at once and remember them."""
        numbers = np.frombuffer(b"".join(windows), np.int32).astype(np.int64)
        size = np.fromiter(map(len, windows), np.int64, len(windows)) // 4
        at = np.cumsum(size) - size + 1
        first = numbers[at - 1]
        ids = [numbers[stretches(at, first)], numbers[stretches(at + first, size - 1 - first)]]
        tokens = [np.cumsum(first), np.cumsum(size - 1 - first)]
        ends = [spelling.spell(x)[1][1:] for spelling, x in zip(self.spelling, ids)]
        # two tokens overlap in one stretch without any end, so each end of either side closes one link
        every, shared = np.union1d(*ends), np.intersect1d(*ends)
        a, b = (x[np.searchsorted(end, every)] for x, end in zip(ids, ends))
        last = ends[0][tokens[0] - 1]
        counts = np.stack([np.diff(np.searchsorted(e, last, "right"), prepend=0) for e in (shared, every)], axis=1)
        # the text of a group: its ids of one side, then those of the other, each followed by what separates it from the next
        group = [np.searchsorted(shared, end) for end in ends]
        signs = [np.where(np.diff(g, append=-1) != 0, closing, 0) for g, closing in zip(group, (1, 2))]
        order = np.argsort(np.concatenate([g * 2 + side for side, g in enumerate(group)]), kind="stable")
        written = (np.concatenate(ids) * 3 + np.concatenate(signs))[order].tolist()
        edges = [0, *(tokens[0] + tokens[1]).tolist()]
        self.known.update(zip(windows, range(len(self.groups), len(self.groups) + len(windows))))
        self.groups += ["".join(map(self.written.__getitem__, written[i:j]))[:-1] for i, j in zip(edges, edges[1:])]
        self.counts = np.concatenate((self.counts, counts))
        self.links = np.concatenate((self.links, a << 32 | b))

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of all texts on both sides, and how many each text has; none for texts that a side spells differently."""
        none = np.empty(0, np.int64)
        found = [(self.a.encode(f" {t}"), self.b.encode(t)) if t else (none, none) for t in texts]
        ids = [np.concatenate([none, *(f[side] for f in found)]).astype(np.int64) for side in (0, 1)]
        counts = [np.array([len(f[side]) for f in found], np.int64) for side in (0, 1)]
        good = np.ones(len(texts), bool)
        for side in (0, 1):
            data, starts = self.spelling[side].spell(ids[side])
            edges = starts[np.concatenate(([0], np.cumsum(counts[side])))].tolist()
            data = data.tobytes()
            good &= np.array([not t or data[i:j] == f" {t}".encode() for t, i, j in zip(texts, edges, edges[1:])], bool)
        return [x[np.repeat(good, n)] for x, n in zip(ids, counts)], [n * good for n in counts]

    def align(self, texts: list[str | None]) -> pa.StructArray:
        """One row of ``SCHEMA`` for each text."""
        if len(self.links) > KEPT_LINKS:
            self.forget()
        ids, n = self.encode(texts)
        starts = [spelling.spell(x)[1] for spelling, x in zip(self.spelling, ids)]
        marked = [np.flatnonzero(spelling.marked[x]) for spelling, x in zip(self.spelling, ids)]
        # every document starts with a space on both sides, so it also starts a window
        _, *at = np.intersect1d(starts[0][marked[0]], starts[1][marked[1]], True, True)
        cuts = [np.append(m[k], len(x)) for m, k, x in zip(marked, at, ids)]
        # windows of the same ids get the same number, so each kind is looked up once; very long ones are all looked up
        kind, kinds = np.zeros(len(at[0]), np.int64), 1
        for x, cut in zip(ids, cuts):
            for k in range(LONG_WINDOW):
                more = np.flatnonzero(np.diff(cut) > k)
                found, names = pd.factorize(kind[more] << 32 | x[cut[more] + k])
                kind[more], kinds = kinds + found, kinds + len(names)
        long = np.flatnonzero(np.maximum(*map(np.diff, cuts)) > LONG_WINDOW)
        kind[long] = kinds + np.arange(len(long))
        _, sample, kind = np.unique(kind, return_index=True, return_inverse=True)
        names = self.names(ids, [cut[sample] for cut in cuts], [cut[sample + 1] - cut[sample] for cut in cuts])
        self.learn([*dict.fromkeys(name for name in names if name not in self.known)])
        windows = np.fromiter(map(self.known.__getitem__, names), np.int64, len(names))[kind]
        return self._rows(n, np.searchsorted(cuts[0][:-1], np.cumsum(n[0])), windows)

    def _rows(self, n: list[np.ndarray], ends: np.ndarray, windows: np.ndarray) -> pa.StructArray:
        """Rows of documents whose windows end at ``ends``."""
        edges = np.concatenate(([0], ends))
        upto = np.concatenate((np.zeros((1, 2), np.int64), np.cumsum(self.counts[windows], axis=0)))
        sums = np.diff(upto[edges], axis=0)
        texts, order = self.groups, windows.tolist()
        groups = [";".join(map(texts.__getitem__, order[i:j])) for i, j in zip(edges[:-1].tolist(), edges[1:].tolist())]
        # the links of all windows, those of each document together
        size = self.counts[windows, 1]
        first = (np.cumsum(self.counts[:, 1]) - self.counts[:, 1])[windows]
        links = self.links[np.arange(upto[-1, 1]) + np.repeat(first - upto[:-1, 1], size)]
        coded, pairs = pd.factorize(links)
        width = max(1, len(pairs))
        each, times = np.unique(np.repeat(np.arange(len(ends)), sums[:, 1]) * width + coded, return_counts=True)
        pair = pairs[each % width]
        lists = np.searchsorted(each, np.arange(len(ends) + 1) * width)
        links = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (pair >> 32, pair & 0xFFFFFFFF, times)], ["a", "b", "n"])
        return pa.StructArray.from_arrays(
            [pa.array(n[0]), pa.array(n[1]), pa.array(sums[:, 0]), pa.array(sums[:, 1]), pa.array(groups, pa.string()),
             pa.ListArray.from_arrays(pa.array(lists.astype(np.int32)), links)], ["n_a", "n_b", "n_groups", "n_links", "groups", "links"])


def process_aligner(byte_level: str, pieces: str) -> Aligner:
    """The aligner of this Python process, which keeps what it learned from task to task.

    It lives in a module of its own because this module's code is sent anew with each task.
    """
    held = vars(sys.modules.setdefault("callprep_aligners", ModuleType("callprep_aligners")))
    name = "|".join(f"{path}:{os.stat(path).st_size}:{os.stat(path).st_mtime_ns}" for path in (byte_level, pieces))
    if name not in held:
        held[name] = Aligner(byte_level, pieces)
    return held[name]


def align(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """The columns of ``docs`` but ``text``, and how both tokenizers spell each text (columns of ``SCHEMA``).

    ``byte_level`` is the path of a byte-level BPE file for ``tokenizers``, which
    reads each text after a space; ``pieces`` is that of a ``sentencepiece`` model,
    which puts that space there itself.  Both must be readable by every executor.
    ``groups`` lists the ids of each group as ``a1,a2|b1;a3|b2,b3``.  ``links``
    holds each pair of linked ids and how often the text links it.  Texts that are
    null or empty, or that either side can't spell byte by byte, have no tokens.
    Columns of ``docs`` named like a new one are replaced; repeated rows stay.
    """
    new = [part.split()[0] for part in SCHEMA.split(", ")]
    others = [c for c in docs.columns if c not in ("text", *new)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = process_aligner(byte_level, pieces)
        for batch in batches:
            filled = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy())
            cuts = np.searchsorted(filled, np.arange(BATCH_BYTES, filled[-1] if len(filled) else 0, BATCH_BYTES))
            edges = np.unique([0, *cuts, len(filled)]).tolist()
            for i, j in zip(edges, edges[1:]):
                part = batch.slice(i, j - i)
                rows = aligner.align(part["text"].to_pylist())
                yield pa.RecordBatch.from_arrays([*(part[c] for c in others), *rows.flatten()], [*others, *new])

    kept = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in others)
    return docs.select(*others, "text").mapInArrow(read, kept + SCHEMA)


def with_popularity(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of ``links``.

    The count of a pair of ids is the number of rows of ``aligned`` that link it.
    ``count_sum`` adds up the counts of all links of a row; ``n_best`` is how many of
    them no other partner of the same first id exceeds.  Both are 0 without links.
    """
    rows = stored(aligned.withColumn("_row", F.monotonically_increasing_id()))
    links = rows.select("_row", F.inline("links"))
    # one row per pair of vocabulary entries; the partners of one id are no more than the other vocabulary
    counts = links.groupBy("a", "b").agg(F.count(F.lit(1)).alias("docs"))
    counts = stored(counts.withColumn("best", F.col("docs") == F.max("docs").over(Window.partitionBy("a"))))
    sums = join_bounded(links, counts, ["a", "b"], "inner", counts.count()).groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("docs")).alias("count_sum"))
    zero = F.lit(0).cast("long")
    return rows.drop("links").join(sums, "_row", "left").drop("_row").withColumns(
        {"n_best": F.coalesce("n_best", zero), "count_sum": F.coalesce("count_sum", zero)})
