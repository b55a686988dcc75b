"""Exact deduplication of documents that are equal apart from white space.

A digest can belong to a third of all documents, so frequent and rare digests
take different ways:

1. A frequent-items sketch (Misra-Gries counters, merged in two levels) names
   every digest that may hold more than a few thousandths of the rows.
2. The document that stays is found exactly for each of these digests by an
   aggregation that combines before its shuffle. The result has at most
   ``counters`` rows, so it is broadcast and settles those documents where they
   are read.
3. All other digests are shuffled; by then no group is large.

The sketch only chooses the way a document takes, never the outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from scanflow.llm.storage import WorkTables, pick_documents
from scanflow.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: str = "text") -> F.Column:
    """SHA-256 of the text without ASCII white space; a null text counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SPACE, ""), 256)


def frequent_digests(keyed: DataFrame, counters: int) -> DataFrame:
    """At most ``counters`` digests, among them all that are frequent."""
    # An empty digest joins in, since sketches of no rows can't be combined.
    rows = keyed.select("digest", (F.spark_partition_id() % 64).alias("part")).union(
        keyed.sparkSession.range(1).select(F.lit(""), F.lit(0)))
    partial = rows.groupBy("part").agg(
        F.expr(f"approx_top_k_accumulate(digest, {counters})").alias("sketch"))
    # Grouped, since a global aggregation also asks empty partitions for a sketch.
    merged = partial.groupBy(F.lit(0).alias("all")).agg(F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {counters}), {counters})")
        .alias("top"))
    return (merged.select(F.inline("top")).where("count > 1")
            .select(F.col("item").alias("digest")))


def exact_dedup(docs: DataFrame, counters: int = 4096) -> DataFrame:
    """For each row of ``docs``, which document of equal text stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Of equal texts
    the one with most characters stays, then the one with the smallest id; null
    ids come last, and of rows equal in all of this an arbitrary one stays.
    Null and empty texts form one group. Further columns are ignored.
    """
    work = WorkTables(docs.sparkSession, "exact-dedup")
    keyed = work.store(docs.select(
        "doc_id", text_digest().alias("digest"),
        F.length(F.coalesce("text", F.lit(""))).alias("n_chars"),
        F.monotonically_increasing_id().alias("row_id")), "digests")
    # The smallest of these structs is the document that stays.
    order = F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"),
                     "doc_id", "row_id")

    frequent = work.store(frequent_digests(keyed, counters), "frequent")
    winners = (keyed.join(F.broadcast(frequent), "digest")
               .groupBy("digest").agg(F.min(order).alias("first"),
                                      F.count(F.lit(1)).alias("group_size")))
    settled = keyed.join(F.broadcast(work.store(winners, "winners")), "digest")

    group = Window.partitionBy("digest")
    rest = (keyed.join(F.broadcast(frequent), "digest", "left_anti")
            .withColumn("first", F.min(order).over(group))
            .withColumn("group_size", F.count(F.lit(1)).over(group)))
    return settled.unionByName(rest).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row_id") == F.col("first.row_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those that repeat another's text (see ``exact_dedup``)."""
    names = exact_dedup(docs).groupBy("doc_id", F.col("text_sha256").alias("digest")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("kept").alias("stay")).where("stay > 0")
    work = WorkTables(docs.sparkSession, "kept-documents")
    return pick_documents(docs, work.store(names, "names"), text_digest())


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the id of the copy that stays."""
    return exact_dedup(read_table(spark, data_dir, "documents"))
