"""Mixing the sources of a corpus to target weights.

The mix takes a given multiple of the corpus, shared among the sources by
weight; no source may be repeated more than ``max_repeats`` times, and what
exceeds that is shared again among the others.

Documents are dealt to blocks of about ``block_words`` words within their
source. Each source draws whole blocks in a permuted order, pass after pass,
until its target is met; of its last block, the exact number of words counts. A
splitting tree then spreads the drawn blocks over the output shards: at each
node, a multivariate hypergeometric draw halves the block quotas of all sources
at once, so each shard is a fair sample of the mix with exact totals. Shards
take disjoint runs of a source's permuted blocks and are shuffled locally.

All of this is decided on sums per block. A document finds out what is taken of
it from its block's row alone, so no source is ever gathered in one place.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from scanflow.llm.storage import WorkTables, broadcast_if_small
from scanflow.session import ship_package
from scanflow.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
SMALL_TABLE = 200_000
# A source has at most so many blocks; those of larger sources have more words.
SOURCE_BLOCKS = 100_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...], multiple: float,
                   max_repeats: int) -> DataFrame:
    """``source, source_size`` -> also ``src`` (number of the source) and ``target``.

    Sources in code-point order, null last, take the weights in turn. Ordered
    by how soon they reach their limit, the sources that do are a prefix. For
    each row, ``level`` is the words per weight if exactly the rows before it
    are at their limit; the first row that stays within its limit at that level
    gives the level of the mix.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("fills_at", "src")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("src") % len(weights) + 1).cast("int"))
    return (sizes.withColumn("src", F.row_number().over(by_name) - 1)
            .withColumn("weight", weight)
            .withColumn("most", F.col("source_size") * float(max_repeats))
            .withColumn("fills_at", F.col("most") / F.col("weight"))
            .withColumn("left", F.sum("source_size").over(everything) * multiple
                        - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
            .withColumn("level", F.col("left") / (F.sum("weight").over(everything)
                        - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("fills_at"),
                                              F.struct("fills_at", "src", "level")))
                        .over(everything)["level"])
            .select("source", "src", "source_size", F.coalesce(
                F.least("most", F.col("level") * F.col("weight")), "most").alias("target")))


def split_quotas(quotas: pd.DataFrame, shards: int, seed: int) -> pd.DataFrame:
    """Share each source's ``quota`` of blocks among shards by a splitting tree.

    Returns ``src, shard, first, last``: the shard takes the source's blocks
    with ranks ``first`` to ``last`` (exclusive).
    """
    import numpy as np

    rows, src = [], quotas.sort_values("src")["src"].to_numpy()

    def split(counts, low: int, high: int, start) -> None:
        if high - low == 1:
            rows.append(pd.DataFrame({"src": src, "shard": low, "first": start,
                                      "last": start + counts})[counts > 0])
            return
        middle = (low + high) // 2
        drawn = int(counts.sum()) * (middle - low) // (high - low)
        rng = np.random.default_rng([seed, low, high])
        left = rng.multivariate_hypergeometric(counts, drawn, method="marginals")
        split(left, low, middle, start)
        split(counts - left, middle, high, start + left)

    counts = quotas.sort_values("src")["quota"].to_numpy().astype("int64")
    split(counts, 0, shards, np.zeros_like(counts))
    return pd.concat(rows)


class Mix:
    """The plan of a mix over ``docs``: see the module's description.

    ``sized`` has a row per document: ``doc_id, source, size, key``.
    """

    def __init__(self, docs: DataFrame, weights=(3, 1, 2), multiple: float = 1.5,
                 max_repeats: int = 2, block_words: int = 100_000, shards: int = 64,
                 seed: int = 42):
        spark = docs.sparkSession
        ship_package(spark)
        self.seed, self.shards, self.block_words = seed, shards, block_words
        work = WorkTables(spark, "mixing")
        self.sized = work.store(self.measured(docs).select("doc_id", "source", "size", "key"),
                                "sizes")
        self.sources = work.store(source_targets(
            self.sized.groupBy("source").agg(F.sum("size").alias("source_size")),
            weights, multiple, max_repeats), "sources")

        in_blocks = self.blocked(self.sized)
        of_source = Window.partitionBy("src")
        running = of_source.orderBy("pass", F.xxhash64("src", "pass", "block", F.lit(seed)), "block")
        draws = (in_blocks.groupBy("src", "block").agg(F.sum("size").alias("words"),
                                                       F.first("target").alias("target"))
                 .where("words > 0")
                 .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
                 .withColumn("room", F.round("target").cast("long")
                             - F.sum("words").over(running) + F.col("words"))
                 .where("room > 0")
                 .withColumn("rank", F.row_number().over(of_source.orderBy(
                     F.xxhash64("block", "pass", F.lit(seed + 1)), "pass", "block")) - 1))
        draws = work.store(draws, "draws")

        shares = (draws.groupBy("src").agg(F.count(F.lit(1)).alias("quota"))
                  .groupBy().applyInPandas(
                      lambda quotas: split_quotas(quotas, shards, seed),
                      "src int, shard int, first long, last long"))
        # One block per source at most is taken in part: up to the document `cut_key`,
        # of which `cut_words` are taken.
        by_key = Window.partitionBy("src", "pass").orderBy("key")
        cuts = (in_blocks.select("src", "block", "key", "size")
                .join(broadcast_if_small(draws.where("room < words").select(
                    "src", "block", "pass", "room"), SMALL_TABLE), ["src", "block"])
                .groupBy("src", "block", "pass", "room", "key")
                .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows"))
                .withColumn("before", F.sum("size").over(by_key) - F.col("size"))
                .where("before < room and before + size >= room")
                .select("src", "block", "pass", F.col("key").alias("cut_key"),
                        F.ceil((F.col("room") - F.col("before")) / F.col("rows"))
                        .alias("cut_words")))
        self.plan = work.store(
            draws.join(shares, "src").where("rank >= first and rank < last")
            .join(cuts, ["src", "block", "pass"], "left")
            .groupBy("src", "block").agg(F.sort_array(F.collect_list(
                F.struct("pass", "shard", "cut_key", "cut_words"))).alias("draws")), "plan")

    @staticmethod
    def measured(docs: DataFrame) -> DataFrame:
        """Add ``size`` in words and ``key``, the document's place in any order."""
        text = F.coalesce(F.col("text"), F.lit(""))
        return docs.withColumns({"size": F.regexp_count(text, F.lit(WORD)).cast("long"),
                                 "key": F.xxhash64("doc_id", text)})

    def blocked(self, measured: DataFrame) -> DataFrame:
        """Add the source's columns and the block of each document."""
        sources = self.sources.withColumnRenamed("source", "_source")
        block = F.pmod(F.xxhash64("key", F.lit(self.seed)),
                       F.least(F.ceil(F.greatest("source_size", F.lit(1)) / self.block_words),
                               F.lit(SOURCE_BLOCKS)))
        return (measured.join(broadcast_if_small(sources, SMALL_TABLE),
                              F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
                .withColumn("block", block))

    def placed(self, measured: DataFrame) -> DataFrame:
        """Add ``draws``: what is taken of each document, as ``pass, shard, words``."""
        words = lambda d: (F.when(d["cut_key"].isNull() | (F.col("key") < d["cut_key"]), F.col("size"))
                           .when(F.col("key") == d["cut_key"], F.least("size", d["cut_words"]))
                           .otherwise(F.lit(0).cast("long")))
        return (self.blocked(measured)
                .join(broadcast_if_small(self.plan, SMALL_TABLE), ["src", "block"], "left")
                .withColumn("draws", F.transform("draws", lambda d: F.struct(
                    d["pass"].alias("pass"), d["shard"].alias("shard"), words(d).alias("words")))))

    def shares(self) -> DataFrame:
        """``doc_id, size, source_size, target, taken`` for every document."""
        taken = F.aggregate("draws", F.lit(0).cast("long"), lambda total, d: total + d["words"])
        return self.placed(self.sized).select(
            "doc_id", "size", "source_size", "target", F.coalesce(taken, F.lit(0)).alias("taken"))

    def documents(self, docs: DataFrame) -> DataFrame:
        """The mixed corpus: the columns of ``docs``, one row for each time a document is taken.

        Documents stay whole, so a source may exceed its target by a part of its
        last one. Rows are dealt to the shards and lie in random order within them.
        """
        row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
        drawn = (self.placed(self.measured(docs.select(row, "doc_id", "source", "text")))
                 .withColumn("draw", F.explode("draws")).where("draw.words > 0"))
        place = [F.col("draw.shard").alias("_shard"),
                 F.xxhash64("key", "draw.pass", F.lit(self.seed)).alias("_place")]
        return (drawn.select("row.*", *place)
                .repartition(self.shards, "_shard").sortWithinPartitions("_shard", "_place")
                .drop("_shard", "_place"))


def mix_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document.

    Null texts have no words and are never taken. Equal rows are taken alike.
    """
    return Mix(read_table(spark, data_dir, "documents")).shares()
