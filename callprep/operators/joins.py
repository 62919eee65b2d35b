"""Joins whose small side is broadcast only under a stated row bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest small side, in rows, that is shipped to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def join_bounded(big: DataFrame, small: DataFrame, on, how: str, small_rows: int | None,
                 limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``small`` into ``big``, broadcasting it when ``small_rows`` is a known
    bound under ``limit``; otherwise leave the strategy to Spark (shuffle join,
    with adaptive execution splitting skewed keys)."""
    if small_rows is not None and small_rows <= limit:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
