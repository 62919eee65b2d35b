"""Approximate label statistics in one pass with bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .stats import FULL


def heavy_labels(labelled: DataFrame, label: str = "label", min_share: float = 0.01,
                 max_items: int = 16384) -> DataFrame:
    """``(label, n_est)`` for labels holding about ``min_share`` of the rows or more.

    A frequent-items sketch of ``max_items`` counters (``approx_top_k``) keeps
    every count within about ``3.5 / max_items`` of the total, so labels
    are reported when their estimate reaches three quarters of ``min_share``:
    all labels at ``min_share`` appear and none below half of it does.
    """
    k = int(1.0 / (0.75 * min_share)) + 1
    sketch = labelled.agg(
        F.count(F.lit(1)).alias("_N"),
        F.expr(f"approx_top_k({label}, {k}, {int(max_items)})").alias("_top"),
    )
    top = sketch.select("_N", F.explode("_top").alias("_t"))
    return top.filter(F.col("_t.count") >= F.lit(0.75 * min_share) * F.col("_N")).select(
        F.col("_t.item").alias(label), F.col("_t.count").cast("long").alias("n_est")
    )


def distinct_labels_estimate(labelled: DataFrame, group: str, label: str = "label",
                             lg_config_k: int = 14) -> DataFrame:
    """``(group, rows, tools_est, coverage_est)`` from HyperLogLog sketches.

    One pass builds a sketch per group; the ``full`` row merges those sketches,
    and coverage divides each group's estimate by the full estimate.
    """
    per_group = labelled.groupBy(group).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.hll_sketch_agg(label, lg_config_k).alias("_sketch"),
    )
    full = per_group.agg(
        F.sum("rows").cast("long").alias("rows"),
        F.hll_union_agg("_sketch", True).alias("_sketch"),
    ).withColumn(group, F.lit(FULL))
    both = per_group.unionByName(full).withColumn("tools_est", F.hll_sketch_estimate("_sketch").cast("long"))
    everything = Window.partitionBy()
    full_est = F.max(F.when(F.col(group) == FULL, F.col("tools_est"))).over(everything)
    return both.select(
        group, "rows", "tools_est",
        (F.col("tools_est") / F.greatest(full_est, F.lit(1))).cast("double").alias("coverage_est"),
    )
