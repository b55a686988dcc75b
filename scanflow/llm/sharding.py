"""Dealing documents to shards through a permutation-filled lookup table.

Every shard prefers the slots of a prime-sized table in its own order: from an
offset on, in steps of a fixed skip, both taken from a hash of the shard's name.
The shards take turns, each claiming its next free slot, until the table is
full. A document's hash picks a slot and so its shard, in constant time. Shards
get equal shares, whatever the keys, and when a shard is added or removed, few
documents besides those of that shard move.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, functions as F

from scanflow.sources.tables import read_table

SLOTS = 65_537
SHARDS = 64


def lookup_table(names: list[str], slots: int = SLOTS) -> list[int]:
    """For each slot the position of its shard in ``names``. ``slots`` must be prime."""
    digests = [hashlib.sha256(name.encode()).digest() for name in names]
    position = [int.from_bytes(d[:8], "big") % slots for d in digests]
    skip = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    table, free = [-1] * slots, slots
    while True:
        for shard in range(len(names)):
            while table[position[shard]] >= 0:
                position[shard] = (position[shard] + skip[shard]) % slots
            table[position[shard]] = shard
            free -= 1
            if not free:
                return table


def assign_shards(docs: DataFrame, names: list[str], slots: int = SLOTS) -> DataFrame:
    """``docs`` with ``slot``, ``shard`` (its position in ``names``) and ``shard_name``.

    The key is ``doc_id``; documents without one are dealt by their text, so
    that no shard gets all of them. Equal rows share a shard. Columns of these
    names are replaced.
    """
    spark = docs.sparkSession
    table = spark.sql(
        "SELECT pos AS slot, CAST(col AS INT) AS shard, element_at(:names, CAST(col AS INT) + 1) "
        "AS shard_name FROM (SELECT posexplode(split(:table, ',')))",
        args={"table": ",".join(map(str, lookup_table(names, slots))),
              "names": F.array(*map(F.lit, names))})
    key = F.coalesce(F.col("doc_id").cast("string"), F.col("text"), F.lit(""))
    keyed = docs.drop("shard", "shard_name").withColumn(
        "slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int"))
    # The table has exactly `slots` rows.
    return keyed.join(F.broadcast(table), "slot")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, with the size of its text in bytes."""
    docs = read_table(spark, data_dir, "documents")
    placed = assign_shards(docs, [f"shard-{i:05d}" for i in range(SHARDS)])
    return placed.select("doc_id", "slot", "shard", "shard_name",
                         F.octet_length(F.coalesce("text", F.lit(""))).alias("n_bytes"))
