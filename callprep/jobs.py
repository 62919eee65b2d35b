"""Runnable jobs: each reads the tables in a folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
Parquet table per name (``fc_records.parquet``, ``call_records.parquet``, ...).
Jobs that write outputs put them under the shared work folder of
:func:`callprep.session.work_dir` and return what they read back.
"""

from __future__ import annotations

import functools
import hashlib
import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from . import session
from .functions import json_values as J
from .functions.json_repair import repair_json, repair_messages
from .operators import allocation as A
from .operators import extract as X
from .operators import sampling as S
from .operators import sketches as K
from .operators import stats as St
from .operators.call_checks import call_violations
from .operators.cover import covering_order
from .operators.chats import chat_messages
from .operators.distractors import closest_tools, with_more_tools, word_weights
from .operators.few_shot import closest_examples, prompts
from .operators.labels import UNKNOWN_LABEL, with_label
from .operators.labels import label_name_collisions as spelling_collisions
from .operators.joins import join_bounded
from .operators.rowid import ROW_ID, assign_row_id
from .operators.tool_aliases import same_tools as tools_with_twins
from .operators.tool_lists import called_names, offered_names, tool_definitions, words
from .plans import normalize as N
from .plans import reports as R
from .plans import split as SP
from .plans import subsets as SB
from .plans import tool_choice as TC
from .sources import readers as IO
from .sources import writers as W
from .streaming import jobs as STR

log = logging.getLogger(__name__)

FC_RECORDS = "fc_records"
CALL_RECORDS = "call_records"
CHAT_RECORDS = "chat_records"
CHAT_EXPORTS = "chat_exports"
TYPED_RECORDS = "typed_records"
RAW_TABLES = (FC_RECORDS, CHAT_RECORDS, CHAT_EXPORTS, TYPED_RECORDS)
TEST_SIZE = SP.DEFAULT_TEST_SIZE
SEED = S.DEFAULT_SEED
SIZES = list(SB.DEFAULT_SIZES)
DRIFT_TEST_SIZE = 200
STREAM_TEST_FRACTION = 0.035
REPAIRED_COLUMNS = ["tools", "tool_defs", "answers", "calls", "arguments"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def output_dir(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """Where jobs over ``tables_dir`` put an output; each source folder has its own place."""
    source = tables_dir.rstrip("/")
    tag = f"{source.rpartition('/')[2]}-{hashlib.md5(source.encode()).hexdigest()[:10]}"
    return session.work_dir(spark, tag, *parts)


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder; raw tables are spread over every core for parsing."""
    session.prepare(spark)
    df = IO.read_records(spark, table_path(tables_dir, name))
    return IO.spread(df) if name in RAW_TABLES else df


def _materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` and continue from the written copy (cuts lineage, fixes results)."""
    W.write_table(df, path, partition_by)
    return df.sparkSession.read.parquet(path)


# ------------------------------------------------------------ sources and sinks

def ingest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the raw snapshot as a raw table of declared columns and read it back."""
    raw = IO.read_records(spark, table_path(tables_dir, FC_RECORDS), schema=IO.RAW_SCHEMA)
    session.prepare(spark)
    return _materialize(raw, output_dir(spark, tables_dir, "raw", FC_RECORDS))


def ingest_typed_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save a snapshot stored with nested types as a flat raw table, nested cells as JSON text."""
    typed = _read(spark, tables_dir, TYPED_RECORDS)
    return _materialize(J.flat_cells(typed), output_dir(spark, tables_dir, "raw", TYPED_RECORDS))


def load_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records from the primary location, falling back only when it is missing."""
    session.prepare(spark)
    primary = table_path(tables_dir, FC_RECORDS)
    fallback = output_dir(spark, tables_dir, "raw", FC_RECORDS)
    df = IO.load_source(spark, primary, fallback)
    log.info("loaded %d raw rows; columns %s", df.count(), df.columns)
    return df


def read_checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized records as stored, checked for query, tools and gold_call."""
    session.prepare(spark)
    return IO.read_checked(spark, table_path(tables_dir, CALL_RECORDS))


def write_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export raw records as CSV and read them back with the same schema."""
    raw = _read(spark, tables_dir, FC_RECORDS)
    path = output_dir(spark, tables_dir, "export", "fc_records_csv")
    W.write_csv(raw, path)
    return IO.read_records(spark, path, "csv", schema=raw.schema)


def write_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write test and train pool as three-column outputs partitioned by split; read back."""
    split = _split(spark, tables_dir)
    path = output_dir(spark, tables_dir, "splits", "call_records")
    W.write_partitions(split, path, "split")
    return spark.read.parquet(path).select("split", *W.NORMALIZED_COLUMNS)


def write_subset_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each nested subset as its own three-column output; read back."""
    records = _read(spark, tables_dir, CALL_RECORDS)
    members = SB.training_subsets(records, SIZES, SEED)
    rows = members.join(records, "record_id").select("size", *W.NORMALIZED_COLUMNS)
    path = output_dir(spark, tables_dir, "subsets", "call_records")
    W.write_partitions(rows, path, "size")
    return spark.read.parquet(path).select(F.col("size").cast("long"), *W.NORMALIZED_COLUMNS)


# ------------------------------------------------------------ extraction

def repair_json_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _read(spark, tables_dir, FC_RECORDS)
    return raw.select("record_id", *[repair_json(F.col(c)).alias(c) for c in REPAIRED_COLUMNS])


def repair_chat_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _read(spark, tables_dir, CHAT_EXPORTS)
    return raw.select("record_id", repair_messages(F.col("messages")).alias("messages"))


def query_from_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _read(spark, tables_dir, FC_RECORDS)
    return raw.select("record_id", X.query_from_aliases(raw).alias("query"))


def query_from_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = X.with_message_view(_read(spark, tables_dir, CHAT_RECORDS), "view")
    return raw.select("record_id", X.query_from_messages(F.col("view")).alias("query"))


def tools_from_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _read(spark, tables_dir, FC_RECORDS)
    return X.with_tools_from_aliases(raw, "tools_out").select("record_id", F.col("tools_out").alias("tools"))


def tools_from_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _read(spark, tables_dir, FC_RECORDS)
    parsed = raw.select("record_id", repair_json(F.col("tools"), marked=True).alias("_tools"))
    objects = parsed.filter(F.substring("_tools", 1, 1) == "{")
    return objects.select("record_id", X.tools_from_map(F.col("_tools")).alias("tools"))


def tools_from_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _read(spark, tables_dir, FC_RECORDS)
    kinds = raw.withColumns({f"_{a}": F.substring(repair_json(F.col(a)), 1, 1) for a in ("tools", "tool_defs")})
    shaped = F.coalesce(F.col("_tools").isin("[", "{"), F.lit(False)) | F.coalesce(
        F.col("_tool_defs").isin("[", "{"), F.lit(False))
    return kinds.filter(~shaped).select("record_id", X.tools_from_name(raw).alias("tools"))


def normalize_call(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _read(spark, tables_dir, FC_RECORDS).withColumn("_answers", repair_json(F.col("answers"), marked=True))
    offered = raw.withColumn("_offered", X.offered_call(F.col("_answers")))
    return X.with_normalized_call(offered, "_offered", "call").select("record_id", "call")


def gold_from_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _read(spark, tables_dir, FC_RECORDS)
    return X.with_gold_from_answers(raw, "gold_out").select("record_id", F.col("gold_out").alias("gold_call"))


def gold_from_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _read(spark, tables_dir, FC_RECORDS)
    return X.with_gold_from_fields(raw, "gold_out").select("record_id", F.col("gold_out").alias("gold_call"))


def gold_from_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = X.with_message_view(_read(spark, tables_dir, CHAT_RECORDS), "view")
    return X.with_gold_from_messages(raw, "view", "gold_out").select(
        "record_id", F.col("gold_out").alias("gold_call"))


# ------------------------------------------------------------ normalization

def _normalize_and_write(spark: SparkSession, tables_dir: str, raw: DataFrame, name: str,
                         keep: list[str] | None = None) -> DataFrame:
    """Normalize, count loaded and kept rows while writing, and read the table back.

    The counts are written beside the table as ``<name>_yield``.
    """
    flags = N.normalize_all(IO.spread(raw), keep)
    counted = Observation(f"yield_{name}")
    complete = F.col("query").isNotNull() & F.col("tools").isNotNull() & F.col("gold_call").isNotNull()
    observed = flags.observe(counted, F.count(F.lit(1)).alias("loaded"), F.count_if(complete).alias("kept"))
    path = output_dir(spark, tables_dir, "normalized", name)
    W.write_table(N.complete(observed), path)
    stats = counted.get
    log.info("normalized %s: loaded %s rows, kept %s", name, stats.get("loaded"), stats.get("kept"))
    spark.createDataFrame(
        [(int(stats.get("loaded", 0)), int(stats.get("kept", 0)))], "loaded long, kept long"
    ).write.mode("overwrite").json(output_dir(spark, tables_dir, "normalized", f"{name}_yield"))
    return spark.read.parquet(path)


def normalize_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = IO.read_records(spark, table_path(tables_dir, FC_RECORDS), schema=IO.RAW_SCHEMA)
    session.prepare(spark)
    return _normalize_and_write(spark, tables_dir, raw, FC_RECORDS)


def normalize_chat_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _normalize_and_write(spark, tables_dir, _read(spark, tables_dir, CHAT_RECORDS), CHAT_RECORDS)


def normalize_chat_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _normalize_and_write(spark, tables_dir, _read(spark, tables_dir, CHAT_EXPORTS), CHAT_EXPORTS)


def normalize_typed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalize a snapshot whose tools, answers, transcripts and arguments are nested values."""
    return _normalize_and_write(spark, tables_dir, _read(spark, tables_dir, TYPED_RECORDS), TYPED_RECORDS)


def normalize_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that normalization drops, with which parts were missing.

    The quarantine table keeps each rejected raw row whole (as the ``raw``
    struct) for inspection; the job returns the ids and flags.
    """
    raw = _read(spark, tables_dir, FC_RECORDS)
    with_row = raw.withColumn("raw", F.struct(*[F.col(c) for c in raw.columns]))
    rejects = N.normalize_rejects(with_row, keep=["record_id", "raw"])
    quarantined = _materialize(rejects, output_dir(spark, tables_dir, "quarantine", "normalize_rejects"))
    return quarantined.select("record_id", "no_query", "no_tools", "no_call")


def normalize_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.yield_counts(_read(spark, tables_dir, FC_RECORDS))


def shard_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.shard_yield(_read(spark, tables_dir, FC_RECORDS))


def parallel_call_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized raw records by how many calls their gold answer held (all but the first are dropped)."""
    return N.parallel_call_counts(_read(spark, tables_dir, FC_RECORDS))


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = _read(spark, tables_dir, CALL_RECORDS)
    return N.drop_incomplete(records).select("record_id", "query", "tools", "gold_call")


def serialize_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.serialize_records(_read(spark, tables_dir, CALL_RECORDS))


def chat_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    normalized = N.normalize_records(_read(spark, tables_dir, CHAT_RECORDS))
    return A.label_counts(with_label(normalized))


def raw_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, non-null and non-blank values per raw column, in one pass."""
    return St.column_profile(_read(spark, tables_dir, FC_RECORDS))


def duplicate_id_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SP.duplicate_ids(_read(spark, tables_dir, FC_RECORDS))


# ------------------------------------------------------------ labels and allocation

def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_label(_read(spark, tables_dir, CALL_RECORDS))


def tool_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _labelled(spark, tables_dir).select("record_id", "label")


def label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.label_counts(_labelled(spark, tables_dir))


def label_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tool labels of call_records that differ only in case or outer white space."""
    return spelling_collisions(_labelled(spark, tables_dir))


def unknown_label_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    unknown = _labelled(spark, tables_dir).filter(F.col("label") == UNKNOWN_LABEL)
    return _materialize(unknown.select("record_id", "gold_call"),
                        output_dir(spark, tables_dir, "quarantine", "unknown_label"))


def approx_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.heavy_labels(_labelled(spark, tables_dir))


def assign_row_id_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = _read(spark, tables_dir, CALL_RECORDS)
    return assign_row_id(records.select("record_id"), ["record_id"])


def allocate_quotas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.allocate_quotas(A.label_counts(_labelled(spark, tables_dir)), TEST_SIZE)


def allocate_clamped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.allocate_clamped(A.label_counts(_labelled(spark, tables_dir)), SIZES)


def nested_quotas(spark: SparkSession, tables_dir: str) -> DataFrame:
    quotas = A.allocate_clamped(A.label_counts(_labelled(spark, tables_dir)), SIZES)
    return A.nested_quotas(quotas).select("size", "label", "quota", "taken")


def class_shuffle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.shuffle_ranks(SP.label_keys(_labelled(spark, tables_dir)), seed=SEED, stage=S.SUBSET_STAGE)


def stratified_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    drawn = SP.stratified_sample(_labelled(spark, tables_dir), TEST_SIZE, SEED)
    return drawn.select("record_id", "label")


def tool_share_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each tool in a 200-row stratified test set against the full data."""
    labelled = _labelled(spark, tables_dir)
    counts = A.label_counts(labelled)
    total = A.total_rows(counts)
    drawn = SP.stratified_sample(labelled, DRIFT_TEST_SIZE, SEED)
    test_counts = drawn.groupBy("label").agg(F.count(F.lit(1)).alias("test_count"))
    return counts.join(test_counts, "label", "left").select(
        F.col("label").alias("tool"),
        F.col("n").cast("long").alias("full_count"),
        (F.col("n") / F.lit(total)).alias("full_share"),
        F.coalesce(F.col("test_count"), F.lit(0)).cast("long").alias("test_count"),
        (F.coalesce(F.col("test_count"), F.lit(0)) / F.lit(DRIFT_TEST_SIZE)).alias("test_share"),
    ).withColumn("drift", F.col("test_share") - F.col("full_share"))


# ------------------------------------------------------------ split

def _split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default split of call_records, written once and read back."""
    records = _read(spark, tables_dir, CALL_RECORDS)
    split = SP.train_test_split(records, TEST_SIZE, SEED)
    # a place of its own, so that no later job replaces a split that is still in use
    return _materialize(split, output_dir(spark, tables_dir, "split", "assignment", uuid.uuid4().hex))


def _split_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids, labels and sides of the default split, written once without the records' texts."""
    labels = SP.split_labels(_read(spark, tables_dir, CALL_RECORDS), TEST_SIZE, SEED)
    return _materialize(labels, output_dir(spark, tables_dir, "split", "labels", uuid.uuid4().hex))


def _split_counts(split: DataFrame) -> DataFrame:
    return St.group_label_counts(split, "split")


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign every record to test or train pool; write both outputs and the report."""
    split = _split(spark, tables_dir)
    W.write_partitions(split, output_dir(spark, tables_dir, "split", "outputs"), "split")
    W.write_report(R.split_report(_split_counts(split)), output_dir(spark, tables_dir, "split", "report"))
    return split.select("record_id", "label", "split")


def train_pool(spark: SparkSession, tables_dir: str) -> DataFrame:
    pool = SP.train_pool(_split(spark, tables_dir))
    return pool.select("record_id", "query", "tools", "gold_call", "label")


def split_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = St.with_full(_split_counts(_split_labels(spark, tables_dir)), "split")
    return St.distribution(counts, "split")


def split_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    cover = St.coverage(St.with_full(_split_counts(_split_labels(spark, tables_dir)), "split"), "split")
    full_tools = F.max(F.when(F.col("split") == St.FULL, F.col("tools"))).over(Window.partitionBy())
    return cover.select("split", "rows", "tools", (F.col("tools") / full_tools).cast("double").alias("coverage"))


def approx_tool_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = _split_labels(spark, tables_dir)
    return K.distinct_labels_estimate(split, "split")


def split_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = R.split_report(_split_counts(_split_labels(spark, tables_dir)))
    W.write_report(lines, output_dir(spark, tables_dir, "split", "report"))
    return lines


# ------------------------------------------------------------ subsets

def _subsets(spark: SparkSession, tables_dir: str):
    records = _read(spark, tables_dir, CALL_RECORDS)
    IO.check_columns(records)
    keys = SP.label_keys(with_label(records))
    plan, clamped, total = SB.subset_plan(keys, SIZES)
    return keys, plan, clamped, total


def training_subsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested subsets of call_records as pool; one output per size and the report."""
    keys, plan, clamped, _ = _subsets(spark, tables_dir)
    members = _materialize(SB.nested_members(keys, plan, clamped, SEED),
                           output_dir(spark, tables_dir, "subsets", "members"))
    records = _read(spark, tables_dir, CALL_RECORDS)
    rows = join_bounded(records, members, "record_id", "inner", members.count()).select(
        "size", *W.NORMALIZED_COLUMNS)
    W.write_partitions(rows, output_dir(spark, tables_dir, "subsets", "outputs"), "size")
    subset_counts = St.group_label_counts(members, "size")
    W.write_report(R.subset_report(A.label_counts(keys), subset_counts, clamped),
                   output_dir(spark, tables_dir, "subsets", "report"))
    return members


def nested_subsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    labelled, plan, clamped, _ = _subsets(spark, tables_dir)
    return SB.nested_members(labelled, plan, clamped, SEED)


def subset_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    labelled, plan, clamped, _ = _subsets(spark, tables_dir)
    members = SB.nested_members(labelled, plan, clamped, SEED)
    return St.distribution(St.group_label_counts(members, "size"), "size")


def subset_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    labelled, plan, clamped, total = _subsets(spark, tables_dir)
    members = SB.nested_members(labelled, plan, clamped, SEED)
    cover = St.coverage(St.group_label_counts(members, "size"), "size")
    pool_tools = int(A.label_counts(labelled).count())
    sizes = spark.createDataFrame([(s,) for s in clamped], "size long")
    return sizes.join(cover, "size", "left").select(
        "size",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.col("tools"), F.lit(0)).cast("long").alias("tools"),
        (F.coalesce(F.col("tools"), F.lit(0)) / F.lit(max(1, pool_tools))).cast("double").alias("coverage"),
        F.lit(total).cast("long").alias("pool_rows"),
        F.lit(pool_tools).cast("long").alias("pool_tools"),
    )


def subset_overshoot(spark: SparkSession, tables_dir: str) -> DataFrame:
    labelled, plan, clamped, total = _subsets(spark, tables_dir)
    members = SB.nested_members(labelled, plan, clamped, SEED)
    return SB.overshoot(plan, members, SIZES, total)


def subset_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    labelled, plan, clamped, _ = _subsets(spark, tables_dir)
    members = SB.nested_members(labelled, plan, clamped, SEED)
    lines = R.subset_report(A.label_counts(labelled), St.group_label_counts(members, "size"), clamped)
    W.write_report(lines, output_dir(spark, tables_dir, "subsets", "report"))
    return lines


# ------------------------------------------------------------ whole preparation

def split_then_subsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split call_records, then draw nested subsets from the train pool."""
    split = _split(spark, tables_dir)
    W.write_partitions(split, output_dir(spark, tables_dir, "split_then_subsets", "outputs"), "split")
    W.write_report(R.split_report(_split_counts(split)), output_dir(spark, tables_dir, "split_then_subsets", "report"))
    pool = SP.train_pool(split)
    plan, clamped, _ = SB.subset_plan(pool, SIZES)
    members = _materialize(SB.nested_members(pool, plan, clamped, SEED),
                           output_dir(spark, tables_dir, "subsets_of_pool", "members"))
    rows = members.join(pool, ["record_id", "label"]).select("size", *W.NORMALIZED_COLUMNS)
    W.write_partitions(rows, output_dir(spark, tables_dir, "subsets_of_pool", "outputs"), "size")
    W.write_report(R.subset_report(A.label_counts(pool), St.group_label_counts(members, "size"), clamped),
                   output_dir(spark, tables_dir, "subsets_of_pool", "report"))
    roles = split.select(F.col("split").alias("role"), "record_id", "label")
    subset_roles = members.select(F.concat(F.lit("train_"), F.col("size").cast("string")).alias("role"),
                                  "record_id", "label")
    return roles.unionByName(subset_roles)


def _normalized_with_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = IO.read_records(spark, table_path(tables_dir, FC_RECORDS), schema=IO.RAW_SCHEMA)
    session.prepare(spark)
    # written first (with its yield): numbering samples and scans its input more than once
    normalized = _normalize_and_write(spark, tables_dir, raw, "fc_records_unnumbered", keep=["record_id", "shard"])
    numbered = assign_row_id(normalized, ["record_id"])
    return _materialize(numbered, output_dir(spark, tables_dir, "normalized", "fc_records_numbered"))


def _normalized_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered normalized raw records with their label and split, written once."""
    normalized = _normalized_with_ids(spark, tables_dir)
    return _materialize(SP.train_test_split(normalized, TEST_SIZE, SEED, id_col=ROW_ID),
                        output_dir(spark, tables_dir, "normalized_split", "assignment", uuid.uuid4().hex))


def normalized_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalize raw records, number them by record_id, then split by tool."""
    split = _normalized_assignment(spark, tables_dir)
    W.write_partitions(split, output_dir(spark, tables_dir, "normalized_split", "outputs"), "split")
    W.write_report(R.split_report(_split_counts(split)),
                   output_dir(spark, tables_dir, "normalized_split", "report"))
    return split.select(ROW_ID, "record_id", "label", "split")


def split_coverage_by_shard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw shard: normalized rows, test rows and share, and tools covered by its test rows."""
    return St.shard_test_coverage(_normalized_assignment(spark, tables_dir))


def _pool_subsets(pool: DataFrame) -> tuple[DataFrame, list[int]]:
    """The members of a train pool's nested subsets, and the subsets' sizes."""
    plan, clamped, _ = SB.subset_plan(pool, SIZES)
    return SB.nested_members(pool, plan, clamped, SEED, id_col=ROW_ID).checkpoint(), clamped


def _drawn_subsets(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The default split of all normalized raw records, and the members of its nested training subsets."""
    split = _normalized_assignment(spark, tables_dir)
    return split, _pool_subsets(SP.train_pool(split))[0]


def prepare_from_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test set, train pool and nested subsets as CSV, prepared from raw snapshots in CSV with guessed column types.

    Writes both raw snapshots and the normalized table as CSV, one CSV folder per part, and both reports.
    """
    place = functools.partial(output_dir, spark, tables_dir, "csv_files")
    normalized = []
    for name in (FC_RECORDS, TYPED_RECORDS):
        W.write_csv(J.flat_cells(_read(spark, tables_dir, name)), place("raw", name))
        raw = IO.read_csv_guessing_types(spark, place("raw", name))
        normalized.append(N.normalize_records(IO.spread(raw)))
    W.write_csv(functools.reduce(DataFrame.unionByName, normalized), place("normalized"))
    records = assign_row_id(IO.read_checked(spark, place("normalized"), "csv"), ["record_id"])
    split = session.stored(SP.train_test_split(records, TEST_SIZE, SEED, id_col=ROW_ID))
    pool = SP.train_pool(split)
    members, clamped = _pool_subsets(pool)
    subsets = join_bounded(pool, members.drop("label"), ROW_ID, "inner", members.count()).withColumn(
        "part", F.concat(F.lit("train_"), F.col("size").cast("string")))
    columns = ["part", *W.NORMALIZED_COLUMNS]
    W.write_csv(split.withColumnRenamed("split", "part").select(columns).unionByName(subsets.select(columns)), place("parts"), ["part"])
    W.write_report(R.split_report(_split_counts(split)), place("split_report"))
    W.write_report(R.subset_report(A.label_counts(pool), St.group_label_counts(members, "size"), clamped), place("subset_report"))
    return IO.read_records(spark, place("parts"), "csv").select(columns)


def _test_and_subset_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records of the default test set and of each nested subset, named by ``role``."""
    split, members = _drawn_subsets(spark, tables_dir)
    in_subset = members.select(ROW_ID, F.concat(F.lit("train_"), F.col("size").cast("string")).alias("role"))
    subsets = join_bounded(split, in_subset, ROW_ID, "inner", members.count())
    test = split.where(F.col("split") == St.TEST).withColumn("role", F.lit(St.TEST))
    return test.unionByName(subsets).select("role", ROW_ID, *W.NORMALIZED_COLUMNS)


def training_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test set and nested training subsets as chat transcripts for fine-tuning a model on tool calls.

    Writes one folder per role, with one JSON object of ``messages`` and ``tools`` per line.
    """
    records = _test_and_subset_records(spark, tables_dir)
    chats = session.stored(records.select("role", ROW_ID, chat_messages(F.col("query"), F.col("gold_call")).alias("messages"), "tools"))
    lines = chats.select("role", J.build_object([("messages", F.col("messages")), ("tools", F.col("tools"))]).alias("line"))
    lines.write.mode("overwrite").partitionBy("role").text(output_dir(spark, tables_dir, "training_chats"))
    return chats


def few_shot_prompts(spark: SparkSession, tables_dir: str, shots: int = 5) -> DataFrame:
    """The solved examples of each training subset most similar to every test request.

    Writes one prompt per size and test record: the examples with their calls, then the
    record's own tools and request.
    """
    split, members = _drawn_subsets(spark, tables_dir)
    records = split.select(ROW_ID, *W.NORMALIZED_COLUMNS)
    examples = session.stored(join_bounded(records, members.groupBy(ROW_ID).agg(F.collect_set("size").alias("sizes")),
                                           ROW_ID, "inner", members.count()))
    test = split.where(F.col("split") == St.TEST).select(ROW_ID, "query", "tools")
    found = _materialize(closest_examples(test, examples, ROW_ID, shots), output_dir(spark, tables_dir, "few_shot", "examples"))
    W.write_table(prompts(test, found, examples, ROW_ID), output_dir(spark, tables_dir, "few_shot", "prompts"), ["size"])
    return found


def tool_learning_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tool predicted for every test record after learning from each training subset.

    The share of right answers per subset size is written as a small table.
    """
    split, members = _drawn_subsets(spark, tables_dir)
    rows = split.select(ROW_ID, "query", "tools")
    # every size adds at most its own number of rows
    train = join_bounded(rows, members, ROW_ID, "inner", members.count())
    test = split.where(F.col("split") == St.TEST)
    predicted = TC.answers(train, test.select(ROW_ID, "query", "tools"), ROW_ID)
    curve = _materialize(
        test.select(ROW_ID, "record_id", "label").join(predicted, ROW_ID).select("size", ROW_ID, "record_id", "label", "predicted"),
        output_dir(spark, tables_dir, "learning_curve", "answers"))
    W.write_table(TC.right_answers(curve).coalesce(1), output_dir(spark, tables_dir, "learning_curve", "right_answers"))
    return curve


def leak_free_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split normalized raw records so that near-equal requests stay on one side.

    Writes both sides as three-column outputs and each label's distance from its quota.
    """
    normalized = _normalized_with_ids(spark, tables_dir)
    split, distances = SP.leak_free_split(normalized, TEST_SIZE, SEED, ROW_ID)
    assigned = _materialize(split.join(normalized.select(ROW_ID, "record_id", *W.NORMALIZED_COLUMNS), ROW_ID),
                            output_dir(spark, tables_dir, "leak_free_split", "assignment", uuid.uuid4().hex))
    W.write_partitions(assigned, output_dir(spark, tables_dir, "leak_free_split", "outputs"), "split")
    W.write_table(distances.coalesce(1), output_dir(spark, tables_dir, "leak_free_split", "distances"))
    return assigned.select(ROW_ID, "record_id", "label", "group_id", "split")


def _records_once(spark: SparkSession, tables_dir: str, keep: list[str]) -> DataFrame:
    """Normalized raw records without repeated ids (rows of one id are copies), written once."""
    normalized = N.normalize_records(_read(spark, tables_dir, FC_RECORDS), keep)
    return session.stored(normalized.dropDuplicates(["record_id"]))


def invalid_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where gold calls break the definition of the tool they call: ``(record_id, tool, path, rule)``.

    Writes the records with valid calls as a three-column table, the others with their
    violations to a quarantine table, and the number of violations per rule.
    """
    records = _records_once(spark, tables_dir, ["record_id"])
    checked = session.stored(records.withColumn("violations", call_violations(F.col("tools"), F.col("gold_call"))))
    valid = F.size("violations") == 0
    W.write_table(checked.where(valid).select(*W.NORMALIZED_COLUMNS), output_dir(spark, tables_dir, "checked_calls", "valid"))
    W.write_table(checked.where(~valid), output_dir(spark, tables_dir, "quarantine", "invalid_calls"))
    broken = checked.select("record_id", F.inline("violations"))
    W.write_table(broken.groupBy("rule").agg(F.count(F.lit(1)).alias("violations")).coalesce(1),
                  output_dir(spark, tables_dir, "checked_calls", "violations_per_rule"))
    return broken


def grown_snapshot_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carry the test split of all but the last shard over to the whole snapshot.

    The earlier split is written and read back, as if the last shard had arrived later.  Writes both
    sides as three-column outputs, and how many test records stayed, left and joined.
    """
    records = _records_once(spark, tables_dir, ["record_id", "shard"])
    last = _read(spark, tables_dir, FC_RECORDS).agg(F.max("shard")).first()[0]
    earlier = _materialize(SP.split_labels(records.where(F.col("shard") != last), TEST_SIZE, SEED),
                           output_dir(spark, tables_dir, "grown_split", "earlier", uuid.uuid4().hex))
    split = _materialize(SP.grown_split(with_label(records), earlier, TEST_SIZE, SEED),
                         output_dir(spark, tables_dir, "grown_split", "assignment", uuid.uuid4().hex))
    W.write_partitions(records.join(split, "record_id"), output_dir(spark, tables_dir, "grown_split", "outputs"), "split")
    was_test, is_test = F.col("was") == St.TEST, F.col("split") == St.TEST
    W.write_table(split.agg(F.count_if(was_test & is_test).alias("stayed"), F.count_if(was_test & ~is_test).alias("left"),
                            F.count_if(~was_test & is_test).alias("joined")),
                  output_dir(spark, tables_dir, "grown_split", "changes"))
    return split.select("record_id", "label", "was", "split")


def covering_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transcripts that show the most tools in the fewest examples, in order.

    Writes the whole transcripts of each nested set, and how many of all called tools each set shows.
    """
    chats = _read(spark, tables_dir, CHAT_RECORDS)
    called = session.stored(chats.select("record_id", called_names(F.col("messages")).alias("items")))
    order = covering_order(called, max(SIZES))
    places = spark.createDataFrame([(n, *row) for n, row in enumerate(order, 1)],
                                   "position long, record_id long, round long, new_tools long")
    sizes = F.filter(F.array(*[F.lit(s).cast("long") for s in SIZES]), lambda size: size >= F.col("position"))
    members = places.select("record_id", "position", F.explode(sizes).alias("size"))
    W.write_table(chats.join(F.broadcast(members), "record_id"), output_dir(spark, tables_dir, "covering", "outputs"), ["size"])
    tools = F.count_distinct("tool").alias("tools")
    all_tools = called.select(F.explode("items").alias("tool")).agg(tools).first()[0]
    shown = called.join(F.broadcast(members), "record_id").select("size", F.explode_outer("items").alias("tool"))
    W.write_table(shown.groupBy("size").agg(tools).withColumn("share", F.col("tools") / F.lit(max(1, all_tools))).coalesce(1),
                  output_dir(spark, tables_dir, "covering", "coverage"))
    return places


def hard_distractors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five tools most easily mistaken for the right one, for each normalized raw record.

    Writes the records with these tools added to their tool lists.
    """
    records = _records_once(spark, tables_dir, ["record_id"])
    definitions = session.stored(tool_definitions(records))
    asked = with_label(records).select("record_id", words(F.col("query")).alias("words"),
                                       F.array_append(offered_names(F.col("tools")), F.col("label")).alias("known"))
    found = _materialize(closest_tools(asked, word_weights(definitions)), output_dir(spark, tables_dir, "distractors", "tools"))
    W.write_table(with_more_tools(records, found, definitions), output_dir(spark, tables_dir, "distractors", "records"))
    return found


def same_tools(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tools offered under several names: each name with the first name of its group."""
    offered = N.normalize_records(_read(spark, tables_dir, FC_RECORDS)).select("tools")
    return _materialize(tools_with_twins(session.stored(tool_definitions(offered))), output_dir(spark, tables_dir, "same_tools"))


def tool_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tool offered or called in any raw snapshot: records offering it, calling it, or calling it unoffered."""
    # one snapshot after the other: each plan is large, and only its counts are needed
    counted = [St.tool_catalog(with_label(N.normalize_records(_read(spark, tables_dir, name), keep=[]))).checkpoint()
               for name in RAW_TABLES]
    return functools.reduce(DataFrame.unionByName, counted).groupBy("tool").agg(
        *[F.sum(c).alias(c) for c in ("offered", "called", "called_unoffered")])


def raw_to_subsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records to test set, train pool and nested training subsets."""
    normalized = _normalized_with_ids(spark, tables_dir)
    split = _materialize(SP.train_test_split(normalized, TEST_SIZE, SEED, id_col=ROW_ID),
                         output_dir(spark, tables_dir, "raw_to_subsets", "assignment"))
    W.write_partitions(split, output_dir(spark, tables_dir, "raw_to_subsets", "split_outputs"), "split")
    W.write_report(R.split_report(_split_counts(split)), output_dir(spark, tables_dir, "raw_to_subsets", "split_report"))
    pool = SP.train_pool(split)
    plan, clamped, _ = SB.subset_plan(pool, SIZES)
    members = _materialize(SB.nested_members(pool, plan, clamped, SEED, id_col=ROW_ID),
                           output_dir(spark, tables_dir, "raw_to_subsets", "members"))
    rows = members.join(pool, [ROW_ID, "label"]).select("size", *W.NORMALIZED_COLUMNS)
    W.write_partitions(rows, output_dir(spark, tables_dir, "raw_to_subsets", "subset_outputs"), "size")
    W.write_report(R.subset_report(A.label_counts(pool), St.group_label_counts(members, "size"), clamped),
                   output_dir(spark, tables_dir, "raw_to_subsets", "subset_report"))
    roles = split.select(F.col("split").alias("role"), ROW_ID, "label")
    subset_roles = members.select(F.concat(F.lit("train_"), F.col("size").cast("string")).alias("role"),
                                  ROW_ID, "label")
    return roles.unionByName(subset_roles)


# ------------------------------------------------------------ streaming

def _table_stream(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file name that stream one table, stored as one file or as a folder of files."""
    path = table_path(tables_dir, name)
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(spark._jsc.hadoopConfiguration())
    return (path, None) if files.getFileStatus(at).isDirectory() else (tables_dir, f"{name}.parquet")


def _stream_dirs(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    return (output_dir(spark, tables_dir, "streams", name, "output"),
            output_dir(spark, tables_dir, "streams", name, "checkpoint"))


def stream_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    source = _read(spark, tables_dir, CALL_RECORDS)
    output, checkpoint = _stream_dirs(spark, tables_dir, "label_counts")
    folder, pattern = _table_stream(spark, tables_dir, CALL_RECORDS)
    return STR.running_label_counts(spark, folder, source.schema, checkpoint, output, file_pattern=pattern)


def stream_normalize_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    output, checkpoint = _stream_dirs(spark, tables_dir, "normalize_records")
    folder, pattern = _table_stream(spark, tables_dir, FC_RECORDS)
    return STR.append_normalized(spark, folder, IO.RAW_SCHEMA, output, checkpoint, file_pattern=pattern)


def streaming_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    source = _read(spark, tables_dir, CALL_RECORDS)
    output, checkpoint = _stream_dirs(spark, tables_dir, "test_split")
    folder, pattern = _table_stream(spark, tables_dir, CALL_RECORDS)
    return STR.assign_split_stream(spark, folder, source.schema, output, checkpoint, STREAM_TEST_FRACTION,
                                   SEED, file_pattern=pattern)


def streaming_stratified_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stratified sample of exact size from records that arrive as a stream."""
    source = _read(spark, tables_dir, CALL_RECORDS)
    output, checkpoint = _stream_dirs(spark, tables_dir, "stratified_sample")
    folder, pattern = _table_stream(spark, tables_dir, CALL_RECORDS)
    return STR.stratified_sample_stream(spark, folder, source.schema, output, checkpoint, DRIFT_TEST_SIZE,
                                        SEED, file_pattern=pattern).select("record_id", "label")
