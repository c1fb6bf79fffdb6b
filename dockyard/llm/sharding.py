"""Place rows on shards by a permutation-filled lookup table.

Every shard has its own preference order of the slots of a prime-sized table;
the shards take turns, each claiming its first slot that is still free, until
the table is full.  Shards so get equally many slots (give or take one), and
when a shard is added or removed, few slots change hands.  A row's key hashes
to a slot.  The table's size is a parameter, so it can always be broadcast.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SIZE = 65537


def _number(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "big")


def fill_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The position in `shards` of the owner of each slot; `size` is a prime over the number of shards."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > size:
        raise ValueError("shards must be distinct, at least one and at most as many as slots")
    if any(size % divisor == 0 for divisor in range(2, int(size**0.5) + 1)):
        raise ValueError(f"the table's size must be a prime, not {size}")
    turns = sorted(range(len(shards)), key=lambda at: shards[at])
    wanted = {at: _number(f"offset {shards[at]}") % size for at in turns}
    steps = {at: _number(f"step {shards[at]}") % (size - 1) + 1 for at in turns}
    owners, free = [-1] * size, size
    while free:
        for at in turns[:free]:
            while owners[wanted[at]] >= 0:
                wanted[at] = (wanted[at] + steps[at]) % size
            owners[wanted[at]] = at
            free -= 1
    return owners


def slot_of(size: int, *keys: str | Column) -> Column:
    """The slot of a row's key: its hash modulo the table's size."""
    return F.pmod(F.xxhash64(*keys), F.lit(size)).cast("int")


def place(rows: DataFrame, keys: Sequence[str], shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """The rows' key columns with slot and shard.

    A row's place depends on its key alone: repeated keys share a shard, and
    null parts of a key are skipped by the hash.  Other columns are ignored;
    an empty table gives no rows.
    """
    owners = fill_table(shards, size)
    table = rows.sparkSession.createDataFrame(
        [(slot, shards[owner]) for slot, owner in enumerate(owners)], "slot int, shard string"
    )
    keyed = rows.select(*keys, slot_of(size, *keys).alias("slot"))
    return keyed.join(F.broadcast(table), "slot").select(*keys, "slot", "shard")


def document_shards(spark: SparkSession, folder: str, shards: int = 64) -> DataFrame:
    """The shard of each document, by doc_id."""
    names = [f"shard-{number:05d}" for number in range(shards)]
    return place(spark.read.parquet(f"{folder}/documents.parquet"), ["doc_id"], names)
