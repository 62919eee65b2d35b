"""Contiguous row ids in a stated order, computed without a single-task sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import session

ROW_ID = "_row_id"

# Row ids 0..n-1 of call_records in ascending record_id order.
CALL_RECORD_ROW_IDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY record_id) - 1 AS BIGINT) AS _row_id, record_id
FROM call_records
"""
_POSITION_BITS = 33


def assign_row_id(df: DataFrame, order_by: list[str], out: str = ROW_ID) -> DataFrame:
    """Prepend ids ``0..n-1`` following ``order_by``; keep an existing ``out`` column.

    Rows are range-partitioned and sorted on ``order_by``; each row's
    partition and position come from ``monotonically_increasing_id`` (partition
    index in the upper bits, position below), and a partition's offset is the
    number of rows in earlier partitions, one small row per partition.  Rows
    tying on ``order_by`` must be interchangeable for the ids to be stable;
    ties are ordered by input position, so a key held by a large share of the
    rows still spreads over many partitions.
    """
    if out in df.columns:
        return df
    # the input position breaks ties, so rows sharing one key (however many)
    # are spread over several range partitions instead of landing in one task
    tied = df.withColumn("_tie", F.monotonically_increasing_id())
    ordered = tied.repartitionByRange(*order_by, "_tie").sortWithinPartitions(*order_by, "_tie")
    # Written once: the offsets and the rows must see the same partition
    # numbers, and adaptive execution may coalesce a re-read shuffle differently.
    session.ensure_checkpoint_dir(df.sparkSession)
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id()).withColumns({
        "_part": F.shiftright(F.col("_mid"), _POSITION_BITS),
        "_pos": F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)),
    }).checkpoint(eager=True)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_c"))
        .withColumn("_offset", F.coalesce(F.sum("_c").over(earlier), F.lit(0)))
        .select("_part", "_offset")
    )
    # one row per partition: always small enough to broadcast
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        out, (F.col("_offset") + F.col("_pos")).cast("long")
    )
    return numbered.select(out, *df.columns)
