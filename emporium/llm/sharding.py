"""Places documents on shards through a lookup table that shards fill in turns.

The table has a prime number of slots. Each shard has its own order of preference
over all slots, a permutation given by two hashes of its name. In turns every shard
claims the first free slot of its order, until none is left; so all shards get the
same number of slots, give or take one, and adding or removing a shard moves few
documents beyond those that have to move. A document's hash names its slot.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import blake2b

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A prime, some hundred times the number of shards.
SLOTS = 65_537


def slot_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The number of the shard that holds each slot; ``slots`` is a prime over ``len(shards)``."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("give different shard names, one at least and no more than there are slots")
    digests = [blake2b(name.encode(), digest_size=16).digest() for name in shards]
    place = [int.from_bytes(d[:8]) % slots for d in digests]
    skip = [int.from_bytes(d[8:]) % (slots - 1) + 1 for d in digests]
    table = [-1] * slots
    free = slots
    while free:
        for shard in range(min(len(shards), free)):
            while table[place[shard]] >= 0:
                place[shard] = (place[shard] + skip[shard]) % slots
            table[place[shard]] = shard
            free -= 1
    return table


def assign_shards(docs: DataFrame, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """``docs`` with the column ``shard``, the name of each row's shard.

    The shard depends on ``doc_id`` alone, so copies of a row stay together. Rows without
    an id are placed by their text, so that they do not fill one shard. An existing column
    called ``shard`` is replaced. The lookup table has ``slots`` rows, whatever the input.
    """
    table = ",".join(map(str, slot_table(shards, slots)))
    names = F.array(*[F.lit(s) for s in shards])
    lookup = docs.sparkSession.range(1).select(
        F.posexplode(F.split(F.lit(table), ",")).alias("_slot", "_shard")
    ).select("_slot", names[F.col("_shard").cast("int")].alias("shard"))
    by = F.when(F.col("doc_id").isNull(), F.xxhash64(F.col("text"))).otherwise(F.xxhash64(F.col("doc_id").cast("long")))
    kept = [c for c in docs.columns if c.lower() != "shard"]
    return (
        docs.select(*kept).withColumn("_slot", F.pmod(by, F.lit(slots)).cast("int"))
        .join(F.broadcast(lookup), "_slot")
        .select(*kept, "shard")
    )
