"""From raw documents to packed training sequences, in five stages.

Quality rules drop documents unlike their language, one document of each group
of near-copies stays, passages that still repeat are cut out, the sources are
mixed to their weights, and the result is packed into token sequences.  Each
stage reads all that the stage before kept and is written out before the next.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callprep.llm import mixing, ngram_join, packing, quality, suffix_dedup
from callprep.llm.common import read_table, stored
from callprep.llm.queries import END_ID, tokenizer_path
from callprep.operators.joins import join_bounded
from callprep.session import prepare

# Passages of some fifty words.
PASSAGE_BYTES = 250


def with_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``doc_id``; ids may be null or repeated and stay in ``own_id``.

    The key is the row's place in its file, which is the same however often and in
    whatever splits the file is read.  Documents that don't come straight from files
    are stored first.
    """
    place = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    try:
        docs.select(*place)
    except AnalysisException:
        docs = stored(docs)
    # one row per file, in the order of their names
    files = docs.select(place[0]).distinct().withColumn("_number", F.row_number().over(Window.orderBy("_file")).cast("long"))
    placed = docs.select("*", *place).withColumnRenamed("doc_id", "own_id").join(F.broadcast(files), "_file")
    return placed.withColumn("doc_id", F.shiftleft("_number", 40) + F.col("_row")).drop("_file", "_row", "_number")


def with_own_ids(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.drop("doc_id").withColumnRenamed("own_id", "doc_id").select(columns)


def without_rows(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """``rows`` but for those whose ``doc_id`` is in ``dropped``; texts only move when too many ids are dropped to send out."""
    dropped = stored(dropped.select("doc_id"))
    return join_bounded(rows, dropped, "doc_id", "left_anti", dropped.count())


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rows = with_keys(docs)
    return with_own_ids(without_rows(rows, quality.judge(rows).where("NOT kept")), docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group whose runs of five words agree by four fifths; null ids come last."""
    prepare(spark)
    rows = with_keys(docs)
    groups = stored(ngram_join.near_copies(rows, size=5, percent=80).join(rows.select("doc_id", "own_id"), "doc_id"))
    first = F.min(F.struct(F.isnull("own_id").alias("unnamed"), "own_id", "doc_id")).alias("first")
    kept = groups.groupBy("component_id").agg(first).select("first.doc_id")
    return with_own_ids(without_rows(rows, groups.join(kept, "doc_id", "left_anti")), docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that others, or they themselves, repeat; none without a word is left."""
    prepare(spark)
    cut = suffix_dedup.remove_repeats(with_keys(docs), PASSAGE_BYTES, whole_characters=True).withColumn("text", F.decode("kept", "UTF-8"))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return with_own_ids(cut.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")), docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as many times as the mix takes it."""
    # the mix draws by key, so keys follow from the rows alone: the same documents give the same mix
    content = F.xxhash64("text", "source")
    alike = Window.partitionBy("doc_id", content).orderBy(content)
    key = F.concat_ws(":", F.col("doc_id").cast("string"), content.cast("string"), F.row_number().over(alike).cast("string"))
    rows = stored(docs.withColumn("own_id", F.col("doc_id")).withColumn("doc_id", key))
    copies = mixing.mix(rows).where("copies > 0").select("doc_id", "copies")
    taken = rows.join(copies, "doc_id").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return with_own_ids(taken, docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of lengths that are powers of two."""
    prepare(spark)
    return packing.pack(docs, tokenizer_path(), END_ID)


STAGES = [
    ("quality", keep_good_documents),
    ("near_copies", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
