"""Spread rows over shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table whose
size is a prime. The shards take turns, each claiming its next free slot, so
they end with equally many slots, give or take one. A row's key is hashed to
a slot. When a shard leaves or joins, few other slots change hands.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A prime, much larger than the number of shards.
SLOTS = 65_537


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """Index of the shard that owns each slot.

    ``slots`` must be a prime of at least the number of shards. The table
    depends on the shards' names and order only.
    """
    if not shards or len(set(shards)) != len(shards) or len(shards) > slots:
        raise ValueError("there must be one or more shards with different names, and no more than slots")
    if slots < 2 or any(slots % n == 0 for n in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be a prime")
    places, steps = [], []
    for shard in shards:
        digest = hashlib.sha256(shard.encode()).digest()
        places.append(int.from_bytes(digest[:8], "big") % slots)
        steps.append(int.from_bytes(digest[8:16], "big") % (slots - 1) + 1)
    owners = [-1] * slots
    taken = 0
    while True:
        for i, step in enumerate(steps):
            place = places[i]
            while owners[place] >= 0:
                place = (place + step) % slots
            owners[place] = i
            places[i] = (place + step) % slots
            taken += 1
            if taken == slots:
                return owners


def assign_shards(docs: DataFrame, shards: list[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row; existing columns of these names are replaced.

    Equal keys share a shard; rows without a key share one too. The table of
    ``slots`` rows is broadcast, so rows are placed without a shuffle.
    """
    owners = [(slot, shards[i]) for slot, i in enumerate(lookup_table(shards, slots))]
    table = docs.sparkSession.createDataFrame(owners, "slot int, shard string")
    placed = docs.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int"))
    columns = [c for c in placed.columns if c != "slot"]
    return placed.join(F.broadcast(table), "slot").select(*columns, "slot", "shard")
