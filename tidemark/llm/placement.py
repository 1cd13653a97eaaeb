"""Place documents on shards through a permutation-filled lookup table.

Every shard prefers the slots of a prime-sized table in an order of its own.
The shards take turns claiming their next free slot until the table is full, so
each gets an equal share, and adding or removing a shard moves few slots.  A
document's id hashes to a slot.  The table has a fixed number of slots, so it
is sent to every task and a placement costs one lookup.

Defined cases: a null id is placed by its text, so such rows spread; equal ids
always share a shard; an empty table gives an empty result; columns other than
the id and the text are ignored.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A prime well above the number of shards keeps the shares even.
TABLE_SIZE = 65_537


def preference(shard: str, table_size: int) -> tuple[int, int]:
    """First slot and step of a shard's order; any step visits every slot of a prime-sized table."""
    digest = hashlib.blake2b(shard.encode(), digest_size=16).digest()
    return (int.from_bytes(digest[:8], "little") % table_size,
            int.from_bytes(digest[8:], "little") % (table_size - 1) + 1)


def lookup_table(shards: list[str], table_size: int = TABLE_SIZE) -> list[int]:
    """The number of the shard that owns each slot."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards need distinct names")
    orders = [preference(shard, table_size) for shard in shards]
    # The turn order must not depend on how the shards are listed.
    turns = sorted(range(len(shards)), key=lambda k: shards[k])
    at = [first for first, _ in orders]
    owner = [-1] * table_size
    free = table_size
    while True:
        for shard in turns:
            slot = at[shard]
            while owner[slot] >= 0:
                slot = (slot + orders[shard][1]) % table_size
            owner[slot] = shard
            at[shard] = slot
            free -= 1
            if not free:
                return owner


def place(docs: DataFrame, shards: list[str], table_size: int = TABLE_SIZE,
          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rows ``doc_id``, ``slot``, ``shard`` for every document."""
    owners = " ".join(map(str, lookup_table(shards, table_size)))
    names = F.array(*map(F.lit, shards))
    table = (
        docs.sparkSession.range(1)
        .select(F.posexplode(F.split(F.lit(owners), " ")).alias("slot", "owner"))
        .select("slot", F.element_at(names, F.col("owner").cast("int") + 1).alias("shard"))
    )
    key = F.when(F.col(id_column).isNull(), F.xxhash64(F.col(text_column))).otherwise(F.xxhash64(F.col(id_column)))
    slots = docs.select(F.col(id_column).alias("doc_id"), F.pmod(key, F.lit(table_size)).cast("int").alias("slot"))
    return slots.join(F.broadcast(table), "slot").select("doc_id", "slot", "shard")
