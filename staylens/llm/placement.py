"""Placement of rows on shards through a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a table of prime
size, and the shards take turns claiming their next free slot.  Every shard
gets an equal share of the slots to within one, and when a shard leaves or
joins, few slots besides its own change hands.  Finding a row's shard is one
array lookup.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537


def fill_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The index of the shard that holds each slot.

    ``slots`` must be prime, so that any step visits every slot, and no fewer
    than the shards.  Shard names must differ; their order does not matter to
    which name gets a slot.
    """
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shard names must be given and differ")
    if slots < max(len(shards), 2) or any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError("slots must be a prime number, at least as large as the number of shards")
    turns = []
    for index in sorted(range(len(shards)), key=shards.__getitem__):
        digest = hashlib.sha256(shards[index].encode()).digest()
        turns.append([index, int.from_bytes(digest[:8], "big") % slots,
                      int.from_bytes(digest[8:16], "big") % (slots - 1) + 1])
    table, free = [-1] * slots, slots
    while free:
        for turn in turns[:free]:
            index, slot, step = turn
            while table[slot] >= 0:
                slot = (slot + step) % slots
            table[slot] = index
            turn[1] = slot
            free -= 1
    return table


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    """The table slot of a key; a null key has one too."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def place(df: DataFrame, key: str, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row, replacing columns of these names.

    Rows with equal keys go to one shard; null keys share one slot.  Nothing is
    shuffled: the table, a few hundred kilobytes whatever the data, travels
    with the plan.
    """
    table = F.split(F.lit(",".join(map(str, fill_table(shards, slots)))), ",").cast("array<int>")
    names = F.array(*map(F.lit, shards))
    slot = slot_of(df[key], slots)
    return df.withColumns({"slot": slot, "shard": F.get(names, F.get(table, slot))})
