"""Placing documents on shards with a permutation-filled lookup table.

Every shard ranks the slots of a prime-sized table in its own order, given by an offset and a
step derived from the shard's name. Shards take turns claiming their best free slot until the
table is full, so each owns the same number of slots give or take one, and when a shard is
added or removed most slots keep their owner. A document's key is hashed to a slot and the
broadcast table names its shard: one lookup per row, no shuffle.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwise.llm.text import identity_hash

SHARDS = 64
# Prime, and about a thousand times the number of shards; the broadcast table has so many rows.
TABLE_SIZE = 65_537
SEED = 11


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n ** 0.5) + 1))


def _preference(name: str, table_size: int) -> tuple[int, int]:
    digest = hashlib.sha256(name.encode()).digest()
    return (int.from_bytes(digest[:8], "big") % table_size,
            int.from_bytes(digest[8:16], "big") % (table_size - 1) + 1)


def lookup_table(shard_names: list[str], table_size: int = TABLE_SIZE) -> list[int]:
    """The owner (index into ``shard_names``) of every slot."""
    if not _is_prime(table_size):
        raise ValueError("the table size must be prime")
    if not 0 < len(shard_names) <= table_size:
        raise ValueError("there must be between one shard and one per slot")
    wanted = [_preference(name, table_size) for name in shard_names]
    tried = [0] * len(shard_names)
    owner = [-1] * table_size
    free = table_size
    while free:
        for shard, (offset, step) in enumerate(wanted):
            slot = (offset + tried[shard] * step) % table_size
            while owner[slot] >= 0:
                tried[shard] += 1
                slot = (offset + tried[shard] * step) % table_size
            owner[slot] = shard
            free -= 1
            if not free:
                break
    return owner


def assign_shards(docs: DataFrame, key_hash: Column | None = None, shards: int = SHARDS,
                  table_size: int = TABLE_SIZE) -> DataFrame:
    """``docs`` with the columns ``slot`` and ``shard`` (both int; existing columns of these
    names are replaced).

    ``key_hash`` is a 64-bit hash; by default that of ``doc_id``, or of ``text`` where the id
    is null. Rows with equal keys, repeated rows among them, share a shard. An empty table
    stays empty.
    """
    owner = lookup_table([f"shard-{i}" for i in range(shards)], table_size)
    table = docs.sparkSession.createDataFrame(list(enumerate(owner)), "slot int, shard int")
    key_hash = identity_hash(SEED) if key_hash is None else key_hash
    placed = (docs.drop("shard")
              .withColumn("slot", F.pmod(key_hash, F.lit(table_size)).cast("int"))
              .join(F.broadcast(table), "slot"))
    return placed.select(*[c for c in docs.columns if c not in ("slot", "shard")],
                         "slot", "shard")
