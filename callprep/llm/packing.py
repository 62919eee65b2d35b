"""Packing by powers of two: training sequences that never cross documents.

A tokenized document is cut into pieces whose lengths are powers of two, the
longest first and none above the model's context.  Each piece is a sequence of
its own, and sequences of one length form a bucket, so a batch drawn from one
bucket needs no padding and no token attends to another document.
"""

from __future__ import annotations

import os
import re
import string
import sys
import zlib
from collections.abc import Iterator
from itertools import chain, repeat
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CONTEXT = 4096
BATCH_BYTES = 8 << 20
KEPT_WORDS = 1_000_000
# White space of Unicode, at which the tokenizer's own pattern always cuts.
WHITE = "\t\n\x0b\x0c\r \x85\xa0  -     　"


def marks_after_words(tokenizer: Tokenizer) -> str:
    """The ASCII punctuation marks before which ``tokenizer`` always ends a word; none that its added tokens hold."""
    added = "".join(t.content for t in tokenizer.get_added_tokens_decoder().values())
    cutter = tokenizer.pre_tokenizer

    def ends_word(mark: str) -> bool:
        return all(any(start == 2 for _, (start, _) in cutter.pre_tokenize_str(f"ab{mark}{rest}")) for rest in ("", "cd", "s", mark))

    # an apostrophe may belong to what follows
    return "".join(m for m in string.punctuation if m not in f"'{added}" and ends_word(m)) if cutter else ""


class WordEncoder:
    """Token ids of texts, each distinct word encoded once.

    This equals encoding whole texts for tokenizers that cut at white space and
    drop it.  If they also cut between a word and the punctuation mark after it,
    the two are encoded apart, which leaves far fewer distinct words.  Encoded
    words are kept between batches, up to ``KEPT_WORDS``.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps every core busy
        self.tokenizer = Tokenizer.from_file(path)
        self.marks = marks_after_words(self.tokenizer)
        self.forget()

    def forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.ids, self.ends = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def learn(self, words: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.rows.update(zip(words, range(len(self.rows), len(self.rows) + len(words))))
        self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum())))
        self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(sizes)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the number of ids of each text."""
        if self.marks:
            texts = pc.replace_substring_regex(texts, f"([A-Za-z])([{re.escape(self.marks)}])", r"\1 \2")
        parts = pc.split_pattern_regex(texts, f"[{WHITE}]+")
        coded = parts.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        found = np.fromiter(map(self.rows.get, words, repeat(-1)), np.int64, len(words))
        if len(self.rows) + np.count_nonzero(found < 0) > KEPT_WORDS:
            self.forget()
            found[:] = -1
        new = np.flatnonzero(found < 0)
        found[new] = len(self.rows) + np.arange(len(new))
        self.learn([words[k] for k in new.tolist()])
        rows = found[coded.indices.to_numpy()]
        lengths = self.ends[rows + 1] - self.ends[rows]
        upto = np.concatenate(([0], np.cumsum(lengths)))
        ids = self.ids[np.arange(upto[-1]) + np.repeat(self.ends[rows] - upto[:-1], lengths)]
        return ids, np.diff(upto[parts.offsets.to_numpy() - parts.offsets[0].as_py()])


def process_encoder(path: str) -> WordEncoder:
    """The encoder of this Python process and tokenizer file.

    Spark runs many tasks in one process but sends this module's code anew with
    each, so the encoders, and the words they know, are held as a module of their own.
    """
    file = os.stat(path)
    held = vars(sys.modules.setdefault("callprep_word_encoders", ModuleType("callprep_word_encoders")))
    name = f"{path}:{file.st_size}:{file.st_mtime_ns}"
    if name not in held:
        held[name] = WordEncoder(path)
    return held[name]


def piece_lengths(n: int, context: int = CONTEXT) -> list[int]:
    """Powers of two that add up to ``n``, longest first, none above ``context``."""
    rest = n % context
    return [context] * (n // context) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(docs: DataFrame, tokenizer: str, end_id: int, context: int = CONTEXT) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids, ids_crc32, doc_tokens, sequence_id, offset``.

    ``tokenizer`` is the path of a ``tokenizers`` file, readable by every
    executor, that cuts at white space and drops it.  ``context`` is a power of
    two.  Each document (null text: empty) ends with ``end_id``, so none is
    without a piece, and every id lies in one piece.  ``ids_crc32`` is the checksum
    of the ids as little-endian 32-bit numbers, by which readers can verify a
    piece.  ``length`` also names the
    bucket; a sequence holds one piece from ``offset`` 0 and needs no padding.
    ``sequence_id`` is unique and the same whenever the input is read in the
    same partitions.  Extra columns of ``docs`` are ignored.
    """
    if context < 1 or context & (context - 1):
        raise ValueError("context must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = process_encoder(tokenizer)
        for batch in batches:
            doc_ids, texts = batch.column(0), batch.column(1).fill_null("")
            filled = np.cumsum(pc.binary_length(texts).to_numpy())
            cuts = np.unique(np.searchsorted(filled, np.arange(BATCH_BYTES, filled[-1] if len(filled) else 0, BATCH_BYTES)))
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(texts)]):
                if a < b:
                    yield pieces(doc_ids.slice(a, b - a), *encoder.encode(texts.slice(a, b - a)))

    def pieces(doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        ends = np.cumsum(counts)
        ids = np.insert(ids, ends, end_id).astype("<u4")
        totals = counts + 1
        lengths = [piece_lengths(int(n), context) for n in totals]
        per_doc = np.array([len(x) for x in lengths])
        length = np.concatenate(lengths).astype(np.int64)
        offsets = np.concatenate(([0], np.cumsum(length)))
        starts = offsets[:-1] - np.repeat(np.cumsum(totals) - totals, per_doc)
        owner = np.repeat(np.arange(len(totals)), per_doc)
        data, edges = memoryview(ids.tobytes()), (offsets * 4).tolist()
        sums = [zlib.crc32(data[a:b]) for a, b in zip(edges, edges[1:])]
        return pa.RecordBatch.from_arrays(
            [doc_ids.take(pa.array(owner)), pa.array(starts), pa.array(length),
             pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.view(np.int32))),
             pa.array(sums, pa.int64()), pa.array(totals[owner])],
            ["doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start long, length long, ids array<int>, ids_crc32 long, doc_tokens long"
    return (docs.select("doc_id", "text").mapInArrow(cut, schema)
            .withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long")))


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write the sequences with one folder per length, ready to be batched by length."""
    pieces.write.partitionBy("length").mode("error").parquet(path)
