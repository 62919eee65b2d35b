"""Place rows on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table whose size
is prime.  The shards take turns, each claiming the free slot it prefers most,
until the table is full.  A row's shard is the owner of the slot its key hashes
to.  All shards own almost equally many slots, and adding or removing a shard
moves little more than its share of the rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537


def slot_owners(shards: list[str], slots: int = SLOTS) -> list[str]:
    """The owner of each slot; ``slots`` is a prime far above the number of shards."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct, at least one and no more than there are slots")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    number = lambda name, use: int.from_bytes(hashlib.blake2b(f"{use}:{name}".encode(), digest_size=8).digest())
    at = [number(s, "offset") % slots for s in shards]
    skip = [number(s, "skip") % (slots - 1) + 1 for s in shards]
    owner: list[str | None] = [None] * slots
    for turn in range(slots):
        k = turn % len(shards)
        while owner[at[k]] is not None:
            at[k] = (at[k] + skip[k]) % slots
        owner[at[k]] = shards[k]
    return owner


def place(df: DataFrame, key: list[str], shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``df`` with the columns ``slot`` and ``shard``, which replace columns of these names.

    Rows of one key share a shard.  Rows whose key is null in every column have
    nothing to keep together, so they are spread by the whole row.  The table of
    slots is broadcast; its size is fixed by ``slots``, whatever the data.
    """
    rows = df.drop("slot", "shard")
    table = df.sparkSession.createDataFrame(list(enumerate(slot_owners(shards, slots))), "slot long, shard string")
    unkeyed = F.lit(True)
    for c in key:
        unkeyed = unkeyed & F.col(c).isNull()
    hashable = [c for c, kind in rows.dtypes if "map<" not in kind and "variant" not in kind]
    hashed = F.when(unkeyed, F.xxhash64(*hashable)).otherwise(F.xxhash64(*key))
    return (rows.withColumn("slot", F.pmod(hashed, F.lit(slots)))
            .join(F.broadcast(table), "slot").select(*rows.columns, "slot", "shard"))
