"""The corpus operators applied to whole tables of a folder, with production settings.

Each function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``documents.parquet``, ``embeddings.parquet`` or ``pages.parquet``, and returns
a DataFrame with one row per document, vector, page or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (cover_tree, html_text, language_id, line_dedup, mixing, ngram_join, packing, quality, sharding,
               suffix_dedup, token_alignment, whitening)
from .common import read_table

TOKENIZER = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
END_ID = 2
OUTPUT_SHARDS = [f"shard-{i:03d}" for i in range(64)]


def tokenizer_path(file: str = TOKENIZER) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The output shard of each document: ``doc_id, slot, shard``."""
    ids = read_table(spark, tables_dir, "documents").select("doc_id")
    return sharding.place(ids, ["doc_id"], OUTPUT_SHARDS)


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of each document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language_id.train(docs.where(~held_out))
    return language_id.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the training mix takes of each document, and its source's size and target."""
    mixed = mixing.mix(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies", "source")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut into training sequences; ids are given by their checksum."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), tokenizer_path(), END_ID)
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract(read_table(spark, tables_dir, "pages"))


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality measures of each document and whether it is kept."""
    return quality.judge(read_table(spark, tables_dir, "documents"))


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of each embedding within its label."""
    return cover_tree.near_vectors(read_table(spark, tables_dir, "embeddings"))


def cut_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur more than once."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    cut = suffix_dedup.remove_repeats(docs, 400)
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose runs of three words agree by nine tenths."""
    return ngram_join.near_copies(read_table(spark, tables_dir, "documents"), size=3, percent=90)


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a sentence-piece tokenizer agree on each document; the groups are given by their digest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    aligned = token_alignment.align(docs, tokenizer_path(BYTE_LEVEL), tokenizer_path(PIECES))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    counted = token_alignment.with_popularity(aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "links"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def drop_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the lines that earlier documents hold."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four main components of every embedding, uncorrelated and of variance one."""
    white = whitening.whiten(read_table(spark, tables_dir, "embeddings"))
    return white.withColumn("deviation", F.col("deviation").cast("long"))
