"""Placing rows on shards by a lookup table that shards fill in turns.

Every shard has its own order of preference over the slots of a table of prime
size. Shards take turns, each claiming the first free slot of its order,
until the table is full: all shards get the same number of slots, give or take
one, and when a shard is added or removed few rows move between the others.
A row's key is hashed to a slot, and the table, whose size is a parameter,
is broadcast, so that placing a row takes constant time and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import blake2b

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537


def filled_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The number of the shard that owns each slot; `slots` must be a prime above the number of shards."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shard names must be distinct, at least one and at most as many as slots")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the number of slots must be a prime")
    at, steps = [], []
    for name in shards:
        digest = blake2b(name.encode(), digest_size=16).digest()
        at.append(int.from_bytes(digest[:8]) % slots)
        steps.append(int.from_bytes(digest[8:]) % (slots - 1) + 1)
    owner, free = [-1] * slots, slots
    while free:
        for shard, step in enumerate(steps):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + step) % slots
            owner[at[shard]] = shard
            free -= 1
            if not free:
                break
    return owner


def with_shards(df: DataFrame, key_col: str, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """`df` with two columns more, replacing any of those names: `slot` and `shard`.

    Rows with equal keys share a shard, as all with a NULL key do. No row is
    dropped, repeated or shuffled.
    """
    owners = ",".join(map(str, filled_slots(shards, slots)))
    names = F.array(*map(F.lit, shards))
    table = df.sparkSession.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "owner"))
    table = table.select("slot", F.get(names, F.col("owner").cast("int")).alias("shard"))
    slot = F.pmod(F.xxhash64(F.col(key_col).cast("string")), F.lit(slots)).cast("int")
    return df.drop("slot", "shard").withColumn("slot", slot).join(F.broadcast(table), "slot", "left").select(
        *[c for c in df.columns if c not in ("slot", "shard")], "slot", "shard")
