"""Remove long passages that occur more than once, by distributed prefix doubling.

Prefix doubling ranks every position by the text that starts there: the rank for
a doubled length is the pair of ranks at the position and at one length further.
Positions whose rank is unique can't start a repeat and drop out; the others are
ranked again at greater length, until it reaches the passage length.  Here ranks
are 64-bit names, equal for equal text, so doubling within a document needs no
exchange, and Spark counts which names occur more than once.

Ranking every byte of a large corpus would cost many times its size.  So each
window of the passage length is represented by its mark, the position in it with
the lowest name.  Equal windows have equal marks at equal distance.  Three rounds
narrow down which windows repeat:

1. the text at the mark alone; most marks are unique and drop out here;
2. runs of neighbouring windows of one mark, by the text they share and the text
   they cover: if the whole repeats, so do all its windows;
3. single windows, where only a part of a run repeats, as at a passage's ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored
from .hashing import BYTE_NAMES, pair, text_bytes

PIECE = 1 << 20
PLACE_BITS = np.uint64(21)
RUN = 16


def doubled(data: np.ndarray, length: int) -> np.ndarray:
    """Names of the text of ``length``, a power of two, from each position of ``data``."""
    names, n = BYTE_NAMES[data], 1
    while n < length:
        names, n = pair(names[:-n], names[n:]), 2 * n
    return names


def lowest(names: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    n = 1
    while 2 * n <= width:
        names, n = np.minimum(names[:-n], names[n:]), 2 * n
    return np.minimum(names[:len(names) - (width - n)], names[width - n:]) if n < width else names


def marks_of(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Name and position of each mark, and the first and last window it stands for."""
    short = 1 << (length // 3).bit_length() - 1
    found = []
    for start in range(0, len(data) - length + 1, PIECE):
        names = doubled(data[start:start + PIECE + length - 1], short)
        # the position in the low bits: of equal names the first counts
        least = lowest(names >> PLACE_BITS << PLACE_BITS | np.arange(len(names), dtype=np.uint64), length - short + 1)
        first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        at = (least[first] & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
        found.append((names[at], at + start, first + start, np.append(first[1:], len(least)) - 1 + start))
    name, at, first, last = (np.concatenate(x) for x in zip(*found))
    new = np.concatenate(([True], at[1:] != at[:-1]))  # a mark may stand for windows of two pieces
    return name[new], at[new], first[new], last[np.append(np.flatnonzero(new)[1:], len(new)) - 1]


def name_runs(data: np.ndarray, at: np.ndarray, low: np.ndarray, width: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the ``width`` windows that start ``low`` to ``low + width - 1`` before ``at``: the name of what they
    share, the name of all they cover, and whether the latter lies within the text."""
    inner_size, outer_size = length - width + 1, length + width - 1
    inner, outer, whole = np.zeros(len(at), np.uint64), np.zeros(len(at), np.uint64), np.zeros(len(at), bool)
    for start in range(0, len(data), PIECE):
        own = np.flatnonzero((at >= start) & (at < start + PIECE))
        if not len(own):
            continue
        base = max(0, start - length - width)
        part = data[base:start + PIECE + outer_size]
        last = at[own] - low[own] - base
        first = last - width + 1

        def named(begin: np.ndarray, size: int) -> np.ndarray:
            half = 1 << size.bit_length() - 1
            names = doubled(part, half)
            return pair(names[begin], names[begin + size - half])

        # equal windows lie equally far before their marks; this also keeps a place from matching itself
        inner[own] = pair(named(last, inner_size), low[own].astype(np.uint64))
        fits = (first >= 0) & (first + outer_size <= len(part))
        whole[own] = fits
        if fits.any():
            outer[own[fits]] = named(first[fits], outer_size)
    return inner, outer, whole


def _signed(names: np.ndarray) -> pa.Array:
    return pa.array(names.view(np.int64))


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id, first, last``: ranges of window starts whose ``length`` bytes also start elsewhere."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text").where(F.octet_length("text") >= length)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                found = [marks_of(text_bytes(t), length) for t in batch.column(1).slice(at, 256)]
                owner = np.repeat(np.arange(len(found)) + at, [len(f[0]) for f in found])
                name, place, first, last = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner)), _signed(name), pa.array(place),
                     pa.array((place - last).astype(np.int32)), pa.array((place - first).astype(np.int32))],
                    ["doc_id", "name", "at", "near", "far"])

    marks = stored(texts.mapInArrow(mark, f"doc_id {id_type}, name long, at long, near int, far int"))
    again = stored(marks.groupBy("name").count().where("count > 1").select("name"))
    steps = F.sequence(F.floor(F.col("near") / RUN), F.floor(F.col("far") / RUN))
    runs = marks.join(again, "name").select("doc_id", "at", F.explode(steps).alias("k"), "near", "far").select(
        "doc_id", "at", (F.col("k") * RUN).cast("int").alias("low"), "near", "far")

    def name(width: int):
        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    asked = batch.column(2)[i].values
                    at, low = (asked.field(k).to_numpy().astype(np.int64) for k in (0, 1))
                    inner, outer, whole = name_runs(text_bytes(batch.column(1)[i]), at, low, width, length)
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(batch.column(0)[i], len(at)), *asked.flatten(), _signed(inner),
                         pa.array(outer.view(np.int64), mask=~whole)],
                        ["doc_id", "at", "low", "near", "far", "inner", "outer"])
        return read

    def ranked(runs: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
        """Runs that repeat as a whole, and those of which a part may."""
        asked = runs.groupBy("doc_id").agg(F.collect_list(F.struct("at", "low", "near", "far")).alias("runs"))
        rows = stored(texts.join(asked, "doc_id").select("doc_id", "text", "runs").mapInArrow(
            name(width), f"doc_id {id_type}, at long, low int, near int, far int, inner long, outer long"))
        # text that reaches over a document's end is like no other
        key = F.coalesce("outer", F.xxhash64("doc_id", "at", "low"))
        rows = rows.withColumn("outer", key)
        same = rows.groupBy("inner", "outer").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "at")).alias("one"))
        kinds = same.groupBy("inner").agg(F.count(F.lit(1)).alias("kinds"), F.sum("n").alias("all")).where("all > 1")
        known = stored(same.join(kinds.drop("all"), "inner"))
        judged = stored(rows.join(known, ["inner", "outer"]))
        # one of the runs that repeat stays, for others to be compared with
        still = judged.where((F.col("kinds") > 1) & ((F.col("n") == 1) | (F.col("one") == F.struct("doc_id", "at"))))
        return judged.where("n > 1"), still

    whole, part = ranked(runs, RUN)
    inside = F.sequence(F.greatest("low", "near"), F.least(F.col("low") + RUN - 1, F.col("far")))
    single, _ = ranked(part.select("doc_id", "at", F.explode(inside).alias("low"), "near", "far"), 1)
    return whole.select("doc_id", (F.col("at") - F.least(F.col("low") + RUN - 1, F.col("far"))).alias("first"),
                        (F.col("at") - F.greatest("low", "near")).alias("last")).unionByName(
        single.select("doc_id", (F.col("at") - F.col("low")).alias("first"), (F.col("at") - F.col("low")).alias("last")))


def remove_repeats(docs: DataFrame, length: int = 400, whole_characters: bool = False) -> DataFrame:
    """``docs`` with ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``spans`` of removed bytes.

    Every byte of the UTF-8 text goes that lies in a string of ``length`` bytes,
    24 or more, which also starts anywhere else, in the same document or another;
    all occurrences go.  ``spans`` are the maximal removed stretches, as start and
    end.  ``docs`` needs a unique ``doc_id`` and ``text``; a null text counts as
    empty.  A repeated row is another document, so its long texts go entirely.
    Columns of the added names are replaced.  With ``whole_characters``, a
    character of which only some bytes would go stays, so ``kept`` is valid text.
    """
    if length < 24:
        raise ValueError("length must be at least 24 bytes")
    windows = repeated_windows(docs, length).groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("first", "last"))).alias("windows"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                data, found = text_bytes(batch.column("text")[i]), batch.column("windows")[i]
                edge = np.zeros(len(data) + 1, np.int64)
                if found.is_valid:
                    np.add.at(edge, found.values.field(0).to_numpy(), 1)
                    np.add.at(edge, found.values.field(1).to_numpy() + length, -1)
                gone = np.cumsum(edge)[:-1] > 0
                if whole_characters and gone.any():
                    starts = np.flatnonzero(data & 0xC0 != 0x80)
                    gone = np.repeat(np.logical_and.reduceat(gone, starts), np.diff(np.append(starts, len(data))))
                turns = np.flatnonzero(np.diff(np.concatenate(([0], gone, [0]))))
                spans = [{"start": a, "end": b} for a, b in turns.reshape(-1, 2).tolist()]
                row = batch.slice(i, 1)
                yield pa.RecordBatch.from_arrays(
                    [*(row.column(c) for c in own), pa.array([data[~gone].tobytes()]), pa.array([len(data)]),
                     pa.array([int(gone.sum())]), pa.array([spans], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                    [*own, "kept", "n_bytes", "n_removed", "spans"])

    rows = docs.drop("kept", "n_bytes", "n_removed", "spans", "windows")
    own = rows.columns
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema),
                        "kept binary, n_bytes long, n_removed long, spans array<struct<start:long,end:long>>"])
    return rows.join(windows, "doc_id", "left").select(*own, "windows").mapInArrow(cut, schema)
