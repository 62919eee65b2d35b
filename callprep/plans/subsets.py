"""Nested training subsets stratified by tool."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import allocation as A
from ..operators import sampling as S
from ..operators.labels import with_label
from .split import label_keys
from ..sources.readers import check_columns

DEFAULT_SIZES = (50, 200, 1000, 5000)


def subset_plan(labelled: DataFrame, sizes=DEFAULT_SIZES, label: str = "label") -> tuple[DataFrame, list[int], int]:
    """``(size, label, n, quota, taken)`` per clamped size and label, the clamped
    sizes, and the pool size."""
    counts = A.label_counts(labelled, label)
    total = A.total_rows(counts)
    clamped = A.clamp_sizes(sizes, total)
    quotas = A.allocate_clamped(counts, clamped, label, total=total)
    # one row per (size, label): small, and read by every later pass
    return A.nested_quotas(quotas, label).checkpoint(eager=True), clamped, total


def nested_members(labelled: DataFrame, plan: DataFrame, clamped: list[int], seed: int = S.DEFAULT_SEED,
                   label: str = "label", id_col: str = "record_id") -> DataFrame:
    """``(size, id, label)``: a record is in subset ``size`` when its rank in the
    label's seeded order is at most the label's ``taken`` at that size."""
    largest = plan.groupBy(label).agg(F.max("taken").alias("limit"), F.first("n").alias("n"))
    drawn = S.draw_prefixes(labelled, largest, label, id_col, seed, S.SUBSET_STAGE,
                            max_total=sum(clamped))
    taken = plan.select("size", label, "taken")
    return (
        drawn.join(taken, label)
        .filter(F.col("rank") <= F.col("taken"))
        .select(F.col("size").cast("long"), id_col, label)
    )


def training_subsets(pool: DataFrame, sizes=DEFAULT_SIZES, seed: int = S.DEFAULT_SEED,
                     tool_key: str = "tool_name", id_col: str = "record_id",
                     label: str = "label") -> DataFrame:
    """``(size, id, label)`` for each nested subset of the pool.

    Sizes are clamped to the pool size and named by the clamped value.  Each
    subset holds each label's first ``taken`` rows of one seeded order, so it
    contains every smaller subset and may exceed its nominal size.
    """
    check_columns(pool)
    keys = label_keys(with_label(pool, tool_key=tool_key, out=label), id_col, label)
    plan, clamped, _ = subset_plan(keys, sizes, label)
    return nested_members(keys, plan, clamped, seed, label, id_col)


def overshoot(plan: DataFrame, members: DataFrame, sizes, total: int, label: str = "label") -> DataFrame:
    """Per requested size: clamped size, actual rows, overshoot and labels over quota."""
    requested = sorted({int(s) for s in sizes})
    per_size = plan.groupBy("size").agg(
        F.sum("taken").cast("long").alias("rows"),
        F.count_if(F.col("taken") > F.col("quota")).cast("long").alias("labels_over"),
    )
    asked = members.sparkSession.createDataFrame(
        [(r, min(max(r, 0), total)) for r in requested], "requested long, size long"
    )
    return (
        asked.join(per_size, "size", "left")
        .select(
            "requested", "size",
            F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
            (F.coalesce(F.col("rows"), F.lit(0)) - F.col("size")).cast("long").alias("overshoot"),
            F.coalesce(F.col("labels_over"), F.lit(0)).cast("long").alias("labels_over"),
        )
    )
