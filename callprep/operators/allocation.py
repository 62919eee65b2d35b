"""Proportional allocation of a sample size among labels (largest remainder).

All allocation tables hold one row per label (per size), never per record,
so their windows are small even when the records are not.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def label_counts(labelled: DataFrame, label: str = "label") -> DataFrame:
    """``(label, n)``: records per label (partial aggregation before the shuffle)."""
    return labelled.groupBy(label).agg(F.count(F.lit(1)).alias("n"))


def total_rows(counts: DataFrame) -> int:
    """Sum of ``n`` over a label-count table (one small aggregate)."""
    return int(counts.agg(F.sum("n")).first()[0] or 0)


def _largest_remainder(counts: DataFrame, label: str, by: list[str]) -> DataFrame:
    """Quota per row of ``counts`` holding ``k`` and ``n``, within groups ``by``.

    ``ideal = k * n / N`` in double precision (product first); each label gets
    ``floor(ideal)`` and the ``k - sum(floor)`` labels with the largest
    fractional part, ties broken by label descending, get one more.
    """
    group = Window.partitionBy(*by)
    ideal = (F.col("k") * F.col("n")).cast("double") / F.col("_N").cast("double")
    staged = (
        counts.withColumn("_N", F.sum("n").over(group))
        .withColumn("_ideal", ideal)
        .withColumn("_base", F.floor("_ideal"))
        .withColumn("_extra", F.col("k") - F.sum("_base").over(group))
        .withColumn(
            "_order",
            F.row_number().over(
                Window.partitionBy(*by).orderBy(
                    (F.col("_ideal") - F.col("_base")).desc(), F.col(label).desc()
                )
            ),
        )
    )
    quota = F.when(F.col("k") <= 0, F.lit(0)).otherwise(
        F.col("_base") + F.when(F.col("_order") <= F.col("_extra"), 1).otherwise(0)
    )
    return staged.withColumn("quota", quota.cast("long")).drop("_N", "_ideal", "_base", "_extra", "_order")


def allocate_quotas(counts: DataFrame, k: int, label: str = "label", total: int | None = None) -> DataFrame:
    """``(label, n, quota)`` sharing exactly ``k`` rows; fails if ``k`` exceeds the total."""
    total = total_rows(counts) if total is None else total
    if k > total:
        raise ValueError(f"sample size {k} exceeds the {total} available rows")
    if k < 0:
        raise ValueError(f"sample size {k} is negative")
    with_k = counts.withColumn("k", F.lit(int(k)).cast("long"))
    return _largest_remainder(with_k, label, []).select(label, "n", "quota")


def clamp_sizes(sizes: Iterable[int], total: int) -> list[int]:
    """Requested sizes clamped to ``0..total``, ascending, repeats collapsed."""
    return sorted({min(max(int(s), 0), total) for s in sizes})


def allocate_clamped(counts: DataFrame, sizes: Iterable[int], label: str = "label",
                     total: int | None = None) -> DataFrame:
    """``(size, label, n, quota)`` for each clamped size; one row per (size, label)."""
    total = total_rows(counts) if total is None else total
    clamped = clamp_sizes(sizes, total)
    if not clamped:
        raise ValueError("no subset sizes given")
    per_size = counts.withColumn("size", F.explode(F.array(*[F.lit(s).cast("long") for s in clamped])))
    per_size = per_size.withColumn("k", F.col("size"))
    return _largest_remainder(per_size, label, ["size"]).select("size", label, "n", "quota")


def nested_quotas(quotas: DataFrame, label: str = "label") -> DataFrame:
    """Add ``taken``: the largest quota of the label at this or any smaller size.

    Rows once taken are never given back, so a subset may exceed its size when
    a label's quota shrinks as the size grows.
    """
    grow = Window.partitionBy(label).orderBy("size").rowsBetween(Window.unboundedPreceding, 0)
    return quotas.withColumn("taken", F.max("quota").over(grow))
