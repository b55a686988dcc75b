"""Near-duplicate documents by HyperMinHash.

A text's set of word shingles is summarised in ``REGISTERS`` registers. A
shingle's hash picks a register, and the register keeps the least hash in short
form: its count of leading zeros and the ``MANTISSA`` bits after them. Registers
that no shingle falls into borrow from others in a fixed order. Groups of
``ROWS`` registers (bands) bring documents together that may be similar.

Documents with equal sets are treated as one from the start. The members of a
band's bucket are first compared with one, then with a few of them (hubs): most
groups are joined by that. What remains are buckets whose members are still
separate. Small ones compare all that is separate; large ones do so in blocks
of bounded size, each of which intersects its sets in one task and returns only
links. So every pair that shares a bucket is compared or joined by others. A
pair whose estimated similarity, corrected for registers that agree by chance,
is clearly too low is dropped; all others are checked on their full sets.

At a similarity of exactly 0.8, the chance that no band brings a pair together
is about 5 in 100 million.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from scanflow.llm.components import connected_components
from scanflow.llm.storage import WorkTables, pick_documents, semi_join
from scanflow.session import ship_package
from scanflow.slices import in_slices
from scanflow.sources.tables import read_table

REGISTERS = 128
ROWS = 4
MANTISSA = 10
# Two different minimums agree in leading zeros with chance 1/3 and in the mantissa with 2^-10.
CHANCE = 1 / 3 / 2 ** MANTISSA
# Hubs that the members of each bucket are compared with before what is separate is.
HUBS = 4
# Larger buckets are compared in blocks of at most so many documents and shingles.
SMALL_BUCKET = 32
BLOCK_ROWS = 2_048
BLOCK_SHINGLES = 1_000_000


def shingle_hashes(text: str, size: int):
    """Sorted distinct 64-bit hashes of the word shingles of ``text``.

    ASCII letters are lower-cased. Fewer than ``size`` words are one shingle.
    """
    import numpy as np
    import xxhash

    words = text.encode().lower().split()
    if len(words) < size:
        whole = [xxhash.xxh3_64_intdigest(b" ".join(words), len(words))] if words else []
        return np.array(whole, dtype=np.uint64)
    digest = xxhash.xxh3_64_intdigest
    hashes = np.fromiter(map(digest, words), dtype=np.uint64, count=len(words))
    found = hashes[:len(words) - size + 1].copy()
    for i in range(1, size):
        found *= np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(32)
        found += hashes[i:len(words) - size + 1 + i]
    found ^= found >> np.uint64(33)
    found *= np.uint64(0xFF51AFD7ED558CCD)
    found ^= found >> np.uint64(33)
    return np.unique(found)


def borrowing_order():
    """For each register, all registers in the order in which it borrows from them."""
    import numpy as np

    rng = np.random.default_rng(7)
    order = np.array([rng.permutation(REGISTERS) for _ in range(REGISTERS)])
    own = order == np.arange(REGISTERS)[:, None]
    return np.hstack([np.arange(REGISTERS)[:, None], order[~own].reshape(REGISTERS, -1)])


def registers(hashes, order):
    """The registers of a sorted, non-empty set of hashes."""
    import numpy as np

    bits = REGISTERS.bit_length() - 1
    slots = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    first = np.flatnonzero(np.diff(slots, prepend=-1))
    rest = (hashes[first] << np.uint64(bits)) | np.uint64(1 << (bits - 1))
    # The exponent of a float is the place of the leading one.
    zeros = 64 - np.frexp((rest >> np.uint64(11)).astype(np.float64))[1] - 11
    after = rest << zeros.astype(np.uint64) << np.uint64(1) >> np.uint64(64 - MANTISSA)
    filled, values = np.zeros(REGISTERS, dtype=bool), np.zeros(REGISTERS, dtype=np.int64)
    filled[slots[first]] = True
    values[slots[first]] = zeros << MANTISSA | after.astype(np.int64)
    return values[order[np.arange(REGISTERS), filled[order].argmax(axis=1)]]


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, digest, node, n_shingles, registers``; ``node`` identifies the set of shingles."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import xxhash

        order = borrowing_order()
        for batch in in_slices(batches):
            sets = [shingle_hashes(text, size) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"), "digest": batch["digest"],
                "node": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                "n_shingles": [len(s) for s in sets],
                "registers": [registers(s, order).astype("int16") if len(s) else None for s in sets]})

    return texts(docs).mapInPandas(
        run, "doc_id long, digest long, node binary, n_shingles long, registers array<smallint>")


def row_digest() -> F.Column:
    """A 64-bit hash of a document's id and text."""
    return F.xxhash64("doc_id", F.coalesce("text", F.lit("")))


def texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), row_digest().alias("digest"),
                       F.coalesce("text", F.lit("")).alias("text"))


def full_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``node, shingles`` for the documents in ``wanted`` (``node, digest``)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_slices(batches):
            yield pd.DataFrame({"digest": batch["digest"],
                                "shingles": [shingle_hashes(text, size).view("int64")
                                             for text in batch["text"]]})

    made = (semi_join(texts(docs), wanted, ["digest"]).select("digest", "text")
            .mapInPandas(run, "digest long, shingles array<long>"))
    return made.join(wanted, "digest").select("node", "shingles").dropDuplicates(["node"])


def similar_rows(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between separate components of one block, by intersecting all sets at once.

    ``rows`` has ``node, component, main, shingles``. Rows of the ``main``
    component are found by the others and do not search themselves.
    """
    import numpy as np

    rows = rows.drop_duplicates("node").reset_index(drop=True)
    sizes = rows["shingles"].map(len).to_numpy()
    owner = np.repeat(np.arange(len(rows)), sizes)
    values, column = np.unique(np.concatenate(rows["shingles"].to_numpy()), return_inverse=True)
    holders = owner[np.argsort(column, kind="stable")]
    first = np.concatenate([[0], np.cumsum(np.bincount(column, minlength=len(values)))])
    ends = np.cumsum(sizes)
    component = pd.factorize(rows["component"])[0]
    found = []
    for row in np.flatnonzero((rows["component"] != rows["main"]).to_numpy()):
        own = column[ends[row] - sizes[row]:ends[row]]
        common = np.bincount(np.concatenate([holders[first[c]:first[c + 1]] for c in own]),
                             minlength=len(rows))
        close = (100 * common >= percent * (sizes + sizes[row] - common)) & (component != component[row])
        found += [(rows["node"][row], rows["node"][other]) for other in np.flatnonzero(close)]
    return pd.DataFrame(found, columns=["a", "b"])


class NearDuplicates:
    """Groups of similar documents; see the module's description."""

    def __init__(self, docs: DataFrame, size: int = 5, percent: int = 80):
        self.docs, self.size, self.percent = docs, size, percent
        self.work = WorkTables(docs.sparkSession, "near-dedup")
        self.sketched = self.work.store(sketches(docs, size), "sketches")
        # One document stands for all with the same set.
        first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "digest"))
        self.nodes = self.work.store(
            self.sketched.where("node is not null").groupBy("node").agg(
                first.alias("one"), F.first("n_shingles").alias("n"),
                F.first("registers").alias("registers"))
            .select("node", "one.digest", "n", "registers"), "nodes")
        self.components = self._linked()

    def _buckets(self) -> DataFrame:
        """``bucket, node, hub, members`` for all buckets of more than one member."""
        bands = [F.xxhash64(F.lit(i), *[F.col("registers")[i * ROWS + j] for j in range(ROWS)])
                 for i in range(REGISTERS // ROWS)]
        spread = self.nodes.select("node", F.explode(F.array(*bands)).alias("bucket"))
        shared = (spread.groupBy("bucket").agg(F.min("node").alias("hub"),
                                               F.count(F.lit(1)).alias("members"))
                  .where("members > 1"))
        return spread.join(shared, "bucket")

    def _summary(self, name: str) -> DataFrame:
        """``name`` (a node), its number of shingles and its registers, for ``_likely``."""
        return self.nodes.select(F.col("node").alias(name), F.col("n").alias(f"n_{name}"),
                                 F.col("registers").alias(f"r_{name}"))

    def _likely(self) -> F.Column:
        """Whether ``a`` and ``b`` may be similar enough, by their sizes and registers."""
        least, smaller, larger = self.percent / 100, F.least("n_a", "n_b"), F.greatest("n_a", "n_b")
        agree = F.size(F.filter(F.zip_with("r_a", "r_b", lambda x, y: x == y), lambda same: same))
        share = (agree / REGISTERS - CHANCE) / (1 - CHANCE)
        # Five standard errors; small sets fill few registers of their own.
        margin = 5 * F.sqrt(least * (1 - least) / F.least(smaller, F.lit(REGISTERS)))
        return F.when(100 * smaller >= self.percent * larger, share >= least - margin)

    def _links(self, likely: DataFrame, name: str) -> DataFrame:
        """The pairs (``a, b, n_a, n_b``) that are similar enough, checked on their full sets."""
        work = self.work
        likely = work.store(likely, f"{name}-likely")
        ends = likely.select(F.col("a").alias("node")).union(likely.select("b")).distinct()
        wanted = self.nodes.select("node", "digest").join(ends, "node", "left_semi")
        sets = work.store(full_sets(self.docs, work.store(wanted, f"{name}-wanted"), self.size),
                          f"{name}-sets")
        common = F.size(F.array_intersect("s_a", "s_b"))
        links = (likely.join(sets.toDF("a", "s_a"), "a").join(sets.toDF("b", "s_b"), "b")
                 .where(100 * common >= self.percent * (F.col("n_a") + F.col("n_b") - common))
                 .select("a", "b"))
        links = work.store(links, f"{name}-links")
        work.drop(f"{name}-sets")
        return links

    def _linked(self) -> DataFrame:
        """``node, component`` for all nodes with a link."""
        work = self.work
        buckets = work.store(self._buckets(), "buckets")
        # First, every node meets the least of its hubs, which similar nodes mostly share.
        nearest = (buckets.where("node <> hub").groupBy("node").agg(F.min("hub").alias("b"))
                   .withColumnRenamed("node", "a"))
        links = self._links(nearest.join(self._summary("a"), "a").join(self._summary("b"), "b")
                            .where(self._likely()).select("a", "b", "n_a", "n_b"), "round-0")
        components = work.store(connected_components(links, work, "joined-0"), "components-0")
        separate = self._separate(buckets, components, "separate-1")
        # A member is a hub by its hash: all are in small buckets, about HUBS in others.
        chance = F.pmod(F.xxhash64("node"), F.lit(1 << 30)) / float(1 << 30)
        links = links.union(self._links(self._pairs(
            separate, separate.where(chance * F.col("members") < HUBS)), "round-1"))
        components = work.store(connected_components(links, work, "joined-1"), "components-1")

        separate = self._separate(separate.select("bucket", "node", "members")
                                  .where(F.col("members") > HUBS), components, "separate-2")
        small = separate.where(F.col("members") <= SMALL_BUCKET)
        links = (links.union(self._links(self._pairs(small, small), "round-2"))
                 .union(self._block_links(separate.where(F.col("members") > SMALL_BUCKET))))
        return work.store(connected_components(links, work, "joined-2"), "components-2")

    def _separate(self, buckets: DataFrame, components: DataFrame, name: str) -> DataFrame:
        """The buckets whose members are not yet joined, with ``component`` and the ``main`` one."""
        placed = buckets.join(components, "node", "left").select(
            "bucket", "node", "members", F.coalesce("component", "node").alias("component"))
        apart = (placed.groupBy("bucket").agg(
            F.min("component").alias("low"), F.max("component").alias("high"),
            F.mode("component").alias("main")).where("low <> high").select("bucket", "main"))
        return self.work.store(placed.join(apart, "bucket"), name)

    def _pairs(self, members: DataFrame, hubs: DataFrame) -> DataFrame:
        """Likely pairs of separate members and hubs that share a bucket.

        The bucket's main component need not look for the others: they look for it.
        """
        hub = (hubs.select("bucket", F.col("node").alias("b"), F.col("component").alias("other"))
               .join(self._summary("b"), "b"))
        return (members.where("component <> main")
                .select("bucket", F.col("node").alias("a"), "component")
                .join(self._summary("a"), "a").alias("one")
                .join(hub.alias("two"), (F.col("one.bucket") == F.col("two.bucket"))
                      & (F.col("component") != F.col("other")) & self._likely())
                .select("a", "b", "n_a", "n_b").distinct())

    def _block_links(self, separate: DataFrame) -> DataFrame:
        """Links between separate members of large buckets, each pair of blocks in one task."""
        work, percent = self.work, self.percent
        wanted = self.nodes.select("node", "digest", "n").join(
            separate.select("node").distinct(), "node", "left_semi")
        wanted = work.store(wanted, "blocks-wanted")
        sets = work.store(full_sets(self.docs, wanted, self.size), "blocks-sets")
        sizes = separate.join(wanted, "node").groupBy("bucket").agg(F.greatest(
            F.ceil(F.count(F.lit(1)) / BLOCK_ROWS), F.ceil(F.sum("n") / BLOCK_SHINGLES))
            .cast("int").alias("blocks"))
        block = F.pmod(F.hash("node"), F.col("blocks"))
        meets = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        dealt = (separate.join(sizes, "bucket").withColumn("own", block).withColumn("other", meets)
                 .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}))
        links = (dealt.join(sets, "node")
                 .select("bucket", "low", "high", "node", "component", "main", "shingles")
                 .groupBy("bucket", "low", "high")
                 .applyInPandas(lambda rows: similar_rows(rows, percent), "a binary, b binary"))
        return work.store(links, "blocks-links")

    def groups(self) -> DataFrame:
        """``doc_id, digest, n_shingles, component_id`` for each row of the documents.

        ``component_id`` is the least ``doc_id`` of the group; texts without
        words are alone.
        """
        labelled = (self.sketched.select("doc_id", "digest", "n_shingles", "node")
                    .join(self.components, "node", "left")
                    .withColumn("component", F.coalesce("component", "node")))
        least = labelled.groupBy("component").agg(F.min("doc_id").alias("least"))
        return labelled.join(least, "component", "left").select(
            "doc_id", "digest", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"),
            "component")


def drop_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with one document of each group of similar ones.

    The document with the smallest id stays; null ids come last. Texts without
    words all stay.
    """
    groups = NearDuplicates(docs, size, percent).groups()
    rows = groups.groupBy("component", "doc_id", "digest").agg(F.count(F.lit(1)).alias("rows"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "digest", "rows"))
    names = (rows.where("component is not null").groupBy("component").agg(first.alias("one"))
             .select("one.doc_id", "one.digest", "one.rows", F.lit(1).cast("long").alias("stay"))
             .union(rows.where("component is null")
                    .select("doc_id", "digest", "rows", F.col("rows").alias("stay"))))
    work = WorkTables(docs.sparkSession, "kept-documents")
    return pick_documents(docs, work.store(names, "names"), row_digest())


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of every document by shingles of four words."""
    groups = NearDuplicates(read_table(spark, data_dir, "documents"), size=4).groups()
    return groups.select("doc_id", "n_shingles", "component_id",
                         F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
