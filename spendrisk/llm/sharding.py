"""Spread rows over shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized
table. The shards take turns, each claiming the first slot of its order that is
still free, until the table is full. All shards then hold nearly the same number
of slots, and adding or removing a shard moves few other slots. A row's key
hashes to a slot, whose owner is the row's shard.
"""

from __future__ import annotations

from collections.abc import Sequence

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_table(shards: Sequence[str], slots: int = 65_537) -> list[int]:
    """The position in ``shards`` of each slot's owner; ``slots`` must be a prime."""
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be a prime")
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct, at least one, and no more than the slots")
    place = [xxhash.xxh64_intdigest(s, seed=1) % slots for s in shards]
    step = [xxhash.xxh64_intdigest(s, seed=2) % (slots - 1) + 1 for s in shards]
    owner, free = [-1] * slots, slots
    while True:
        for k in range(len(shards)):
            while owner[place[k]] >= 0:
                place[k] = (place[k] + step[k]) % slots
            owner[place[k]] = k
            free -= 1
            if not free:
                return owner


def assign_shards(rows: DataFrame, key: Column, shards: Sequence[str], slots: int = 65_537) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row, replacing columns of those names.

    The table has ``slots`` rows whatever the input, so it is broadcast; rows stay
    where they are. Equal keys share a shard, and null is a key like any other.
    """
    owners = [(slot, shards[k]) for slot, k in enumerate(lookup_table(shards, slots))]
    table = rows.sparkSession.createDataFrame(owners, "slot int, shard string")
    slot = F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")
    return rows.withColumn("slot", slot).drop("shard").join(F.broadcast(table), "slot").select(*[c for c in rows.columns if c not in ("slot", "shard")], "slot", "shard")
