"""Distribution and coverage statistics of splits and subsets.

Every statistic is computed from one ``(group, label, count)`` table, which
holds one row per label present in a group, so the record-level work is a
single partially aggregated shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import py_strip
from ..sources.readers import RAW_SCHEMA
from .tool_lists import offered_names

FULL = "full"
TEST = "test"
TRAIN_POOL = "train_pool"
SPLITS = [FULL, TEST, TRAIN_POOL]


def round_half_even(x: Column, places: int = 6) -> Column:
    """NumPy/pandas ``round``: ``rint(x * 10^p) / 10^p``."""
    scale = float(10 ** places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def group_label_counts(labelled: DataFrame, group: str, label: str = "label") -> DataFrame:
    """``(group, label, count)`` for labels present in each group."""
    return labelled.groupBy(group, label).agg(F.count(F.lit(1)).alias("count"))


def with_full(counts: DataFrame, group: str, label: str = "label") -> DataFrame:
    """Add the ``full`` group: per-label totals over all groups."""
    full = counts.groupBy(label).agg(F.sum("count").alias("count")).withColumn(group, F.lit(FULL))
    return counts.unionByName(full)


def distribution(counts: DataFrame, group: str, label: str = "label", tool: str = "tool") -> DataFrame:
    """``(group, tool, count, share, rank)``: share of the group's rows rounded
    half-even to 6 places; rank by count descending then tool ascending."""
    by_group = Window.partitionBy(group)
    ranked = Window.partitionBy(group).orderBy(F.col("count").desc(), F.col(label).asc())
    return counts.select(
        group,
        F.col(label).alias(tool),
        F.col("count").cast("long").alias("count"),
        round_half_even(F.col("count") / F.sum("count").over(by_group)).alias("share"),
        F.row_number().over(ranked).cast("long").alias("rank"),
    )


def coverage(counts: DataFrame, group: str, label: str = "label") -> DataFrame:
    """``(group, rows, tools)`` per group from a group-label count table."""
    return counts.groupBy(group).agg(
        F.sum("count").cast("long").alias("rows"),
        F.count(label).cast("long").alias("tools"),
    )


def shard_test_coverage(split: DataFrame, shard: str = "shard", label: str = "label") -> DataFrame:
    """``(shard, rows, test_rows, test_share, tools, test_tools)`` per source shard.

    Shows whether the stratified test set draws evenly from every snapshot
    file: the share of each shard's rows that went to test, and how many of
    its distinct tools its test rows cover.  One pass over (shard, label)
    counts, combined map-side before the shuffle.
    """
    per_label = split.groupBy(shard, label).agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("split") == TEST).alias("_test")
    )
    return per_label.groupBy(shard).agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.sum("_test").cast("long").alias("test_rows"),
        (F.sum("_test") / F.sum("_rows")).cast("double").alias("test_share"),
        F.count(F.lit(1)).cast("long").alias("tools"),
        F.count_if(F.col("_test") > 0).cast("long").alias("test_tools"),
    )


def fixed6_text(x: Column) -> Column:
    """A share already rounded to 6 places, printed with exactly 6 decimals."""
    return F.bround(x.cast("decimal(38,18)"), 6).cast("decimal(24,6)").cast("string")


def column_profile(df: DataFrame) -> DataFrame:
    """``(column, rows, non_null, non_blank)`` for every column of ``df``.

    One aggregation computes all counts; text counts as blank when nothing is
    left after stripping Python white space, other types when null.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        filled = F.col(f.name).isNotNull()
        blankless = filled & (py_strip(F.col(f.name)) != "") if isinstance(f.dataType, T.StringType) else filled
        aggs.append(F.count_if(filled).alias(f"nn_{f.name}"))
        aggs.append(F.count_if(blankless).alias(f"nb_{f.name}"))
    per_column = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column"), F.col(f"nn_{f.name}").alias("non_null"),
                 F.col(f"nb_{f.name}").alias("non_blank"))
        for f in df.schema.fields
    ])).alias("_c")
    return df.agg(*aggs).select(F.col("_rows").alias("rows"), per_column).select(
        F.col("_c.column").alias("column"), F.col("rows").cast("long").alias("rows"),
        F.col("_c.non_null").cast("long").alias("non_null"),
        F.col("_c.non_blank").cast("long").alias("non_blank"),
    )


# Python white space (str.isspace) as an RE2 class, for SQL engines using RE2.
_RE2_PY_SPACE = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _profile_select(name: str, text: bool) -> str:
    blank = (f"regexp_replace({name}, '^{_RE2_PY_SPACE}+|{_RE2_PY_SPACE}+$', '', 'g') <> ''" if text
             else f"{name} IS NOT NULL")
    return (f"SELECT '{name}' AS \"column\", count(*) AS rows, count({name}) AS non_null, "
            f"count(*) FILTER (WHERE {name} IS NOT NULL AND {blank}) AS non_blank FROM fc_records")


# Fill profile of every raw column, one SELECT per column of the raw schema.
RAW_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_select(f.name, isinstance(f.dataType, T.StringType)) for f in RAW_SCHEMA.fields
)


def tool_catalog(labelled: DataFrame) -> DataFrame:
    """``(tool, offered, called, called_unoffered)`` over normalized records with their ``label``.

    A record counts once for each name it offers and once for the tool it calls.
    """
    named = labelled.select(F.col("label").alias("tool"), offered_names(F.col("tools")).alias("names"))
    unoffered = F.when(F.array_contains("names", F.col("tool")), 0).otherwise(1)
    roles = F.concat(
        F.array(F.struct("tool", F.lit(0).alias("offered"), F.lit(1).alias("called"), unoffered.alias("called_unoffered"))),
        F.transform("names", lambda name: F.struct(
            name.alias("tool"), F.lit(1).alias("offered"), F.lit(0).alias("called"), F.lit(0).alias("called_unoffered"))))
    return named.select(F.inline(roles)).groupBy("tool").agg(
        *[F.sum(c).alias(c) for c in ("offered", "called", "called_unoffered")])
