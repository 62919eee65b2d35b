"""Seeded, partition-independent ordering and exact per-label sampling.

Each record's place in its label's random order is fixed by
``md5("<seed>:<stage>:<id>")`` with the id breaking ties, so the same seed
and ids give the same sample on any cluster, partitioning or rerun.  A
sample of ``q`` rows from a label is the first ``q`` rows of that order.

Large labels never land in one task:

* :func:`draw_prefixes` only ranks rows whose hash falls below a per-label
  threshold a few standard deviations above ``q / n`` (a prefix of the same
  order), then checks that every label kept enough rows and widens the
  threshold for any that did not, so the result stays exact.
* :func:`ranked` cuts labels larger than ``rows_per_bucket`` into hash-range
  buckets, ranks within buckets and adds each bucket's offset.  Full shuffles
  and large draws both use it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .joins import join_bounded

SPLIT_STAGE = "split"
SUBSET_STAGE = "subset"
DEFAULT_SEED = 2025
ROWS_PER_BUCKET = 1_000_000
_U_SCALE = float(16 ** 13)


def order_hash(seed: int, stage: str, id_col: str) -> Column:
    """Hex digest ordering a label's rows for ``seed`` and ``stage``."""
    return F.md5(F.concat(F.lit(f"{int(seed)}:{stage}:"), F.col(id_col).cast("string")))


def uniform_of(h: Column) -> Column:
    """A number in [0, 1) that rises with the hex digest ``h``."""
    return F.conv(F.substring(h, 1, 13), 16, 10).cast("double") / F.lit(_U_SCALE)


def keyed(df: DataFrame, label: str, id_col: str, seed: int, stage: str) -> DataFrame:
    """``(id, label, _h, _u)`` for every record."""
    return (
        df.select(id_col, label)
        .withColumn("_h", order_hash(seed, stage, id_col))
        .withColumn("_u", uniform_of(F.col("_h")))
    )


def shuffle_ranks(df: DataFrame, label: str = "label", id_col: str = "record_id",
                  seed: int = DEFAULT_SEED, stage: str = SUBSET_STAGE,
                  rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """``(id, label, rank)``: each label's rows ranked 1..n in seeded random order."""
    return ranked(keyed(df, label, id_col, seed, stage), label, id_col, rows_per_bucket).select(id_col, label, "rank")


def ranked(keys: DataFrame, label: str, id_col: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Hashed ``keys`` with each row's ``rank`` in its label; no task orders much more than ``rows_per_bucket`` rows.

    Buckets share the range of hashes that a label's rows cover, so they are
    as even for a prefix of its order as for all its rows.
    """
    counts = keys.groupBy(label).agg(F.count(F.lit(1)).alias("_n"), F.max("_u").alias("_top"))
    # at most total / rows_per_bucket labels are large enough to be cut
    hot = counts.filter(F.col("_n") > rows_per_bucket).select(
        label, "_top", F.ceil(F.col("_n") / F.lit(rows_per_bucket)).alias("_buckets")
    )
    bucketed = keys.join(F.broadcast(hot), label, "left").withColumn(
        "_bucket",
        F.when(F.col("_buckets").isNull() | (F.col("_top") == 0), F.lit(0)).otherwise(
            F.least(F.floor(F.col("_u") / F.col("_top") * F.col("_buckets")), F.col("_buckets") - 1)
        ),
    )
    # offsets: rows in earlier buckets of the same label (one row per bucket of a hot label)
    before = Window.partitionBy(label).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        bucketed.filter(F.col("_buckets").isNotNull())
        .groupBy(label, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
        .withColumn("_offset", F.coalesce(F.sum("_c").over(before), F.lit(0)))
        .select(label, "_bucket", "_offset")
    )
    local = Window.partitionBy(label, "_bucket").orderBy("_h", id_col)
    placed = bucketed.withColumn("_local", F.row_number().over(local)).join(F.broadcast(offsets), [label, "_bucket"], "left")
    return placed.select(*keys.columns, (F.col("_local") + F.coalesce(F.col("_offset"), F.lit(0))).cast("long").alias("rank"))


def _threshold(limit: Column, n: Column, sigmas: float) -> Column:
    """Hash threshold keeping about ``limit`` rows of ``n`` plus a safety margin."""
    expected = limit + F.lit(sigmas) * F.sqrt(limit.cast("double")) + F.lit(16.0)
    return F.when(limit >= n, F.lit(1.0)).otherwise(F.least(F.lit(1.0), expected / n))


def draw_prefixes(df: DataFrame, limits: DataFrame, label: str = "label", id_col: str = "record_id",
                  seed: int = DEFAULT_SEED, stage: str = SPLIT_STAGE, max_total: int | None = None,
                  sigmas: float = 8.0, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """``(id, label, rank)`` of each label's first ``limit`` rows in seeded order.

    ``limits`` holds ``(label, n, limit)`` with ``limit <= n``.  ``max_total``
    bounds ``sum(limit)``; it decides whether the per-label thresholds can be
    broadcast.  The few candidate rows are checkpointed once, counted, and
    ranked; labels that kept fewer than their limit (a many-sigma event) are
    drawn again from all their rows.  Draws that may take more than
    ``rows_per_bucket`` rows of one label rank them in buckets.
    """
    wanted = limits.filter(F.col("limit") > 0).select(
        label, "limit", _threshold(F.col("limit"), F.col("n"), sigmas).alias("_t")
    )
    keys = keyed(df, label, id_col, seed, stage)
    candidates = join_bounded(keys, wanted, label, "inner", max_total).filter(F.col("_u") < F.col("_t"))
    candidates = candidates.checkpoint(eager=True)

    kept = candidates.groupBy(label).agg(F.count(F.lit(1)).alias("_kept"))
    short = wanted.join(kept, label, "left").filter(
        F.coalesce(F.col("_kept"), F.lit(0)) < F.col("limit")
    ).select(label, "limit", "_t")
    if not short.isEmpty():
        redo = join_bounded(keys, short.select(label, "limit"), label, "inner", max_total)
        candidates = (
            join_bounded(candidates, short.select(label), label, "left_anti", max_total)
            .unionByName(redo.withColumn("_t", F.lit(1.0)))
            .checkpoint(eager=True)
        )

    if max_total is not None and max_total <= rows_per_bucket:
        order = Window.partitionBy(label).orderBy("_h", id_col)
        places = candidates.withColumn("rank", F.row_number().over(order).cast("long"))
    else:
        places = ranked(candidates, label, id_col, rows_per_bucket)
    return places.filter(F.col("rank") <= F.col("limit")).select(id_col, label, "rank")
