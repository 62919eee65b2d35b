"""Order rows so that the first few cover as many different items as possible.

Greedy maximum coverage picks, again and again, the row with the most items not yet
covered.  One Spark pass per pick would be far too slow, but a row's gain never rises
while items get covered.  So each pass brings only the rows with the highest gains to
the driver, where picking goes on for as long as the best of them is ahead of every
row left behind.  The order is the same as if all rows had been compared each time.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import session

# Rows compared on the driver at a time: an id and a few item names each.
HELD_ROWS = 20_000


def picks(rows: Iterable[tuple[int, list[str]]], covered: set[str], behind: tuple[int, int] | None = None) -> Iterator[tuple[int, int]]:
    """``(id, gain)`` of the rows to take, adding their items to ``covered``, until none adds an item.

    ``behind`` is the ``(-gain, id)`` of the last row held when others had to stay behind; picking stops there.
    """
    heap = [(-len(items), i, items) for i, items in rows]
    heapq.heapify(heap)
    while heap:
        gain, i, items = heap[0]
        left = [x for x in items if x not in covered]
        if -len(left) != gain:
            if left:
                heapq.heapreplace(heap, (-len(left), i, left))
            else:
                heapq.heappop(heap)
            continue
        if behind is not None and (gain, i) > behind:
            return
        heapq.heappop(heap)
        covered.update(left)
        yield i, len(left)


def covering_order(rows: DataFrame, count: int, id_col: str = "record_id", items: str = "items",
                   held: int = HELD_ROWS) -> list[tuple[int, int, int]]:
    """The first ``count`` rows in greedy order as ``(id, round, gain)``; ties go to the smaller id.

    ``items`` holds each row's distinct items.  When no row left adds an item, a new round begins
    with nothing covered.  Rows without items come last, by id, with round and gain 0.  Ids are unique.
    """
    narrow = session.stored(rows.select(F.col(id_col).alias("id"), F.sort_array(items).alias("items")))
    filled = narrow.where(F.size("items") > 0)
    left = filled.count()
    order: list[tuple[int, int, int]] = []
    covered: set[str] = set()
    round_ = 1
    while left > 0 and len(order) < count:
        rest = filled
        if order:
            placed = rows.sparkSession.createDataFrame([(i,) for i, _, _ in order], "id long")
            rest = filled.join(F.broadcast(placed), "id", "left_anti")
        if left <= held:
            # all rows fit: later rounds need no further pass
            pool = {r["id"]: r["items"] for r in rest.collect()}
            while pool and len(order) < count:
                taken = list(islice(picks(pool.items(), covered), count - len(order)))
                order += [(i, round_, gain) for i, gain in taken]
                for i, _ in taken:
                    del pool[i]
                round_, covered = round_ + 1, set()
            break
        # of rows with the same items, only the first can be next in this round
        firsts = rest.groupBy("items").agg(F.min("id").alias("id"))
        if covered:
            firsts = firsts.withColumn("items", F.filter("items", lambda x: ~x.isin(list(covered))))
        best = firsts.where(F.size("items") > 0).orderBy(F.size("items").desc(), "id").limit(held).collect()
        if not best:
            round_, covered = round_ + 1, set()
            continue
        behind = (-len(best[-1]["items"]), best[-1]["id"]) if len(best) == held else None
        taken = list(islice(picks([(r["id"], r["items"]) for r in best], covered, behind), count - len(order)))
        order += [(i, round_, gain) for i, gain in taken]
        left -= len(taken)
    if len(order) < count:
        empty = narrow.where(F.size("items") == 0).orderBy("id").limit(count - len(order)).collect()
        order += [(r["id"], 0, 0) for r in empty]
    return order
