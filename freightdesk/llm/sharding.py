"""Placement of rows on shards by a permutation-filled lookup table.

Each shard walks the table's slots in an order of its own, given by an offset
and a step that hash from its name. The shards take turns claiming the first
free slot in their order until the table is full, so each gets an equal share
and most slots stay where they were when a shard comes or goes.
"""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A prime number of slots, so that every step visits all of them.
SLOTS = 65_537
#: About how much text a shard's files hold.
FILE_BYTES = 256 << 20


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The position in ``shards`` of each slot's owner.

    ``slots`` is a prime number above the number of shards. The order of the
    names doesn't matter for who owns a slot. Names must not repeat.
    """
    if not 0 < len(set(shards)) == len(shards) < slots:
        raise ValueError("shards need distinct names, one at least, and fewer than there are slots")
    if any(slots % n == 0 for n in range(2, int(slots ** 0.5) + 1)):
        raise ValueError(f"the number of slots must be prime, not {slots}")
    turns = []
    for shard in sorted(shards):
        name = shard.encode()
        turns.append([shards.index(shard), crc32(name) % slots, crc32(b"step " + name) % (slots - 1) + 1])
    owners, free = [-1] * slots, slots
    while free:
        for turn in turns[:free]:
            owner, slot, step = turn
            while owners[slot] >= 0:
                slot = (slot + step) % slots
            owners[slot], turn[1] = owner, (slot + step) % slots
        free -= min(free, len(turns))
    return owners


def place(rows: DataFrame, key: str, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``rows`` with the columns ``slot`` and ``shard`` of their ``key``.

    The table goes to every executor, and a row finds its slot by the hash of
    its key. Equal keys share a shard, null keys included. Columns that are
    already called ``slot`` or ``shard`` are replaced.
    """
    value = F.xxhash64(F.col(key).cast("string"))
    placed = rows.withColumn("slot", F.pmod(value, F.lit(slots)))
    table = _table(rows.sparkSession, shards, slots)
    return placed.drop("shard").join(F.broadcast(table), "slot").select(*placed.drop("shard", "slot").columns, "slot", "shard")


def _table(spark: SparkSession, shards: list[str], slots: int) -> DataFrame:
    owners = F.split(F.lit(",".join(map(str, lookup_table(shards, slots)))), ",")
    names = F.array(*map(F.lit, shards))
    return spark.range(1).select(F.posexplode(owners).alias("slot", "owner")).select(
        F.col("slot").cast("long").alias("slot"), F.element_at(names, F.col("owner").cast("int") + 1).alias("shard"))


def write_shards(placed: DataFrame, path: str, files: int = 1) -> None:
    """Write rows that have a ``shard`` as Parquet, a folder for each shard with about ``files`` files.

    More files split a shard that holds many of the rows over as many tasks.
    """
    part = F.pmod(F.xxhash64(*placed.columns), F.lit(files))
    placed.withColumn("__part", part).repartition("shard", "__part").drop("__part").write.partitionBy("shard").parquet(path)
