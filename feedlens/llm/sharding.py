"""Placing documents on shards with a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized
table, and the shards take turns in claiming the next free slot they prefer.
Each gets an equal part of the slots; when a shard joins or leaves, almost
all slots keep their owner (Eisenbud et al., "Maglev").  A document's hash
picks a slot, so placing it is one lookup in a broadcast table of fixed size.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.sources.tables import read_table

SHARDS = 64
# A prime at least a hundred times the number of shards keeps them even to 1 %.
SLOTS = 65_537


def fill_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The shard (place in ``shards``) that owns each of the slots.

    ``slots`` must be prime, so that every step length visits all of them.
    """
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards need distinct names, at least one and at most one per slot")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    at = [zlib.crc32(f"start {s}".encode()) % slots for s in shards]
    step = [zlib.crc32(f"step {s}".encode()) % (slots - 1) + 1 for s in shards]
    owner = [-1] * slots
    for turn in range(slots):
        i = turn % len(shards)
        while owner[at[i]] >= 0:
            at[i] = (at[i] + step[i]) % slots
        owner[at[i]] = i
    return owner


def lookup_table(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """(slot, shard): one row per slot, whatever the size of the data."""
    owners = F.split(F.lit(",".join(map(str, fill_table(shards, slots)))), ",")
    return spark.range(1).select(F.posexplode(owners).alias("slot", "owner")).select(
        "slot", F.col("owner").cast("int").alias("shard"))


def place_documents(docs: DataFrame, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """Adds slot and shard (place in ``shards``) to the columns of ``docs``,
    replacing columns of these names.

    Rows go by doc_id, so repeated rows share a shard; those without one go by
    their text.  Source and size play no part: a source that holds a third of
    all rows spreads evenly.
    """
    key = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")).otherwise(F.xxhash64("text"))
    placed = docs.drop("slot", "shard").withColumn("slot", F.pmod(key, F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(lookup_table(docs.sparkSession, shards, slots)), "slot")


def write_shards(docs: DataFrame, path: str, shards: list[str]) -> None:
    """Writes ``docs`` as Parquet with one folder per shard.  A shard's files
    come from many tasks; none gathers it."""
    place_documents(docs, shards).drop("slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard of every document among 64."""
    placed = place_documents(read_table(spark, data_dir, "documents"), [f"shard-{i:03d}" for i in range(SHARDS)])
    return placed.select("doc_id", "slot", "shard")
