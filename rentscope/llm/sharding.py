"""Sharding by a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a table whose
size is a prime.  Shards take turns, each claiming its next free slot, until
the table is full.  A document's key hashes to a slot, which names its shard:
shards get nearly equal parts of the slots, and a change in the number of
shards moves few documents besides those that must move.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm.corpus import read_table

SHARDS = 64
SLOTS = 65_537


def shard_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For each slot the number of the shard that claimed it.  ``slots`` must be a prime above the number of shards."""
    if not shards or slots <= len(shards) or any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the number of slots must be a prime above the number of shards, of which there is one at least")
    # A start and a step for each shard; as the size is prime, every step visits all slots.
    at = [zlib.crc32(f"start {name}".encode()) % slots for name in shards]
    steps = [zlib.crc32(f"step {name}".encode()) % (slots - 1) + 1 for name in shards]
    table, free = [-1] * slots, slots
    while free:
        for shard, step in enumerate(steps[:free]):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + step) % slots
            table[at[shard]] = shard
            free -= 1
    return table


def assign_shards(docs: DataFrame, keys: list[str], shards: int = SHARDS, slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` by the hash of the key columns; columns of these names are replaced.

    Rows with equal keys go to one shard.  Nulls are a value like any other.  The table of slots, whose size is
    fixed, is broadcast.
    """
    table = shard_table([f"shard-{i}" for i in range(shards)], slots)
    places = docs.sparkSession.createDataFrame(enumerate(table), "slot int, shard int")
    slotted = docs.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int"))
    return slotted.join(F.broadcast(places), "slot").select(*[c for c in slotted.columns if c != "slot"], "slot", "shard")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document.

    The text is part of the key, so that an id under which many texts were stored is spread over the shards.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return assign_shards(docs, ["doc_id", "text"]).select("doc_id", "slot", "shard")
