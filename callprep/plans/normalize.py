"""Normalize raw records of any shape into ``query``, ``tools``, ``gold_call``.

One narrow pass with no shuffle: every fallback is an expression, and the
lenient-parse UDF only sees cells that still need it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.json_repair import strict_json_value
from ..operators import extract as X

NORMALIZED = ["query", "tools", "gold_call"]

# Normalized records holding all three parts; blank or unparsable text counts as present.
COMPLETE_CALL_RECORDS_SQL = """
SELECT record_id, query, tools, gold_call
FROM call_records
WHERE query IS NOT NULL AND tools IS NOT NULL AND gold_call IS NOT NULL
"""


def normalize_all(raw: DataFrame, keep: list[str] | None = None, with_calls: bool = False) -> DataFrame:
    """Every raw row with its extracted ``query``, ``tools`` and ``gold_call``
    (NULL where extraction failed), plus the ``keep`` columns.

    Query: alias columns, then the first user message.  Tools: alias columns,
    then the flat tool name.  Gold call: answer columns, then the last usable
    assistant call, then the flat name and arguments columns.  Each fallback
    only works on rows the earlier tiers left empty.  ``with_calls`` adds
    ``calls``: how many calls the answer that gave the gold call held (1 for
    a call built from flat fields), of which only the first is kept.
    """
    keep = [c for c in (keep if keep is not None else ["record_id"]) if c in raw.columns]
    staged = X.with_parsed_cells(raw)
    staged = staged.withColumn("__query", X.query_from_aliases(raw))
    staged = X.with_tools_from_aliases(staged, "__tools")
    staged = X.with_gold_from_answers(staged, "__gold", calls_out="__calls" if with_calls else None)
    if X.MESSAGES_COLUMN in raw.columns:
        staged = X.with_message_view(staged, "__view")
        staged = staged.drop(*X.parsed_columns(staged))
        staged = staged.withColumn(
            "__query", F.coalesce(F.col("__query"), X.query_from_messages(F.col("__view")))
        )
        staged = X.with_gold_from_messages(staged, "__view", "__gold_m", only_if=F.col("__gold").isNull())
        staged = staged.withColumn("__gold", F.coalesce(F.col("__gold"), F.col("__gold_m")))
    staged = X.with_gold_from_fields(staged, "__gold_f", only_if=F.col("__gold").isNull())
    extra = []
    if with_calls:
        from_fields = F.when(F.col("__gold").isNull() & F.col("__gold_f").isNotNull(), F.lit(1).cast("long"))
        extra.append(F.coalesce(F.col("__calls"), from_fields).alias("calls"))
    extracted = staged.select(
        *keep,
        F.col("__query").alias("query"),
        F.col("__tools").alias("tools"),
        F.coalesce(F.col("__gold"), F.col("__gold_f")).alias("gold_call"),
        *extra,
        F.spark_partition_id().alias("__partition"),
    )
    # Always true, but Spark moves no filter past a partition number.  A later filter on
    # the extracted parts would otherwise repeat the whole extraction for each of its tests.
    return extracted.where(F.col("__partition") >= 0).drop("__partition")


def complete(df: DataFrame) -> DataFrame:
    """Rows whose query, tools and gold call are all present."""
    return df.filter(F.col("query").isNotNull() & F.col("tools").isNotNull() & F.col("gold_call").isNotNull())


def normalize_records(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Normalized records; rows missing any of the three fields are dropped."""
    return complete(normalize_all(raw, keep))


def normalize_rejects(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Dropped rows with flags telling which parts were missing."""
    out = normalize_all(raw, keep)
    keep = [c for c in out.columns if c not in NORMALIZED]
    flagged = out.select(
        *keep,
        F.col("query").isNull().alias("no_query"),
        F.col("tools").isNull().alias("no_tools"),
        F.col("gold_call").isNull().alias("no_call"),
    )
    return flagged.filter(F.col("no_query") | F.col("no_tools") | F.col("no_call"))


def drop_incomplete(records: DataFrame) -> DataFrame:
    """Keep records whose query, tools and gold call are non-null (blank text counts)."""
    return complete(records)


def yield_counts(raw: DataFrame) -> DataFrame:
    """One row: rows loaded, rows kept by normalization and rows dropped (one pass)."""
    flags = normalize_all(raw, keep=[])
    kept = F.col("query").isNotNull() & F.col("tools").isNotNull() & F.col("gold_call").isNotNull()
    counts = flags.agg(F.count(F.lit(1)).alias("loaded"), F.count_if(kept).alias("kept"))
    return counts.select(
        F.col("loaded").cast("long"), F.col("kept").cast("long"),
        (F.col("loaded") - F.col("kept")).cast("long").alias("dropped"),
    )


def shard_yield(raw: DataFrame, shard: str = "shard") -> DataFrame:
    """Per shard: rows loaded, rows kept by normalization and the kept share."""
    flags = normalize_all(raw, keep=[shard])
    kept = F.col("query").isNotNull() & F.col("tools").isNotNull() & F.col("gold_call").isNotNull()
    return flags.groupBy(shard).agg(
        F.count(F.lit(1)).alias("loaded"),
        F.count_if(kept).alias("kept"),
    ).withColumn("kept_share", F.col("kept") / F.col("loaded"))


def serialize_records(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``query`` unchanged; ``tools`` and ``gold_call`` re-written as compact JSON.

    Text that is not one strict JSON value (NaN included) becomes NULL.
    """
    keep = [c for c in (keep if keep is not None else ["record_id"]) if c in records.columns]

    def compact(name: str):
        return strict_json_value(F.col(name)).alias(name)

    return records.select(*keep, "query", compact("tools"), compact("gold_call"))


def parallel_call_counts(raw: DataFrame) -> DataFrame:
    """``(calls, records)``: kept records by how many calls their gold answer held.

    Normalization keeps only the first call of a list, so every record with
    ``calls > 1`` lost parallel calls.
    """
    kept = complete(normalize_all(raw, keep=[], with_calls=True))
    return kept.groupBy("calls").agg(F.count(F.lit(1)).cast("long").alias("records"))
