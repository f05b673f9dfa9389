"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

1. Documents with equal shingle sets form classes, linked to their smallest id.
2. One document of each class gets a similarity sketch, cut into bands. Those that share a
   band are compared with the smallest id among them, on their full shingle sets.
3. Where documents that share a band are still in different components, the smaller
   components are compared with all others there, block by block inside tasks. Only links
   leave a task, so a large group of copies never becomes a table of pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timberflow.llm.bpe import slices
from timberflow.llm.graphs import components, saved
from timberflow.llm.sketches import band_keys, shingle_set, similarity_sketch

#: 40 bands of 6 coordinates miss a pair of similarity 0.8 once in 200,000.
BANDS, ROWS = 40, 6
#: Documents on each side of a comparison inside one task.
BLOCK = 400
PERCENT = 80


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` and ``bands`` of each row; the last two null without words."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in slices(batches):
            sizes, keys, bands = [], [], []
            for text in batch.column("text").to_pylist():
                items = shingle_set(text, width)
                sizes.append(len(items))
                keys.append(xxhash.xxh3_128_digest(items.tobytes()) if len(items) else None)
                bands.append(band_keys(similarity_sketch(items, BANDS * ROWS), ROWS) if len(items) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "bands"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def _linked(common: np.ndarray, size: int, others: np.ndarray) -> np.ndarray:
    return 100 * common >= PERCENT * (size + others - common)


def verified(pairs: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """The rows (a, b) of ``pairs`` whose texts have similar shingle sets."""
    texts = docs.select("doc_id", "text")
    both = (pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, items = None, None
        for batch in slices(batches, "text_b"):
            keep = []
            for a, b in zip(batch.column("text_a"), batch.column("text_b").to_pylist()):
                if last is None or a != last:
                    last, items = a, shingle_set(a.as_py(), width)
                other = shingle_set(b, width)
                common = len(np.intersect1d(items, other, assume_unique=True))
                keep.append(bool(_linked(common, len(items), len(other))) and common > 0)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _block_links(width: int):
    """Links between the components of one group of rows (component, side, text).

    Documents of side 1 are compared with all of side 0, or with each other if there is no side 0.
    """

    def run(table: pa.Table) -> pa.Table:
        sets = [shingle_set(t, width) for t in table.column("text").to_pylist()]
        of = table.column("component").to_numpy()
        side = table.column("side").to_numpy()
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        here = np.flatnonzero(side == 0) if (side == 0).any() else np.arange(len(sets))
        items, owner = np.concatenate([sets[i] for i in here]), np.repeat(here, sizes[here])
        order = np.argsort(items, kind="stable")
        items, owner = items[order], owner[order]
        found = set()
        for i in np.flatnonzero(side == 1):
            low, high = np.searchsorted(items, sets[i], "left"), np.searchsorted(items, sets[i], "right")
            n = high - low
            at = np.repeat(low - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
            common = np.bincount(owner[at], minlength=len(sets))
            near = np.flatnonzero((common > 0) & _linked(common, sizes[i], sizes) & (of != of[i]))
            found.update((min(of[i], c), max(of[i], c)) for c in np.unique(of[near]).tolist())
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def remaining_links(spark: SparkSession, shared: DataFrame, labels: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """Links (a, b) between components of ``labels`` that share bands in ``shared`` (bucket, doc_id)."""
    placed = shared.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    open_buckets = placed.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("z")).where("a < z")
    split = saved(spark, placed.join(open_buckets, "bucket").select("a", F.col("component").alias("b"), "doc_id").distinct(), "open-buckets")
    groups = components(spark, split.select("a", "b")).select(F.col("node").alias("component"), F.col("component").alias("cluster"))
    members = split.select("doc_id", F.col("b").alias("component")).distinct().join(groups, "component", "left").withColumn(
        "cluster", F.coalesce("cluster", "component"))
    sizes = members.groupBy("cluster", "component").count()
    largest = sizes.groupBy("cluster").agg(
        F.max(F.struct("count", "component")).alias("top"), F.sum("count").alias("all")).select(
        "cluster", F.col("top.component").alias("largest"),
        F.ceil(F.col("top.count") / BLOCK).cast("int").alias("n0"),
        F.ceil((F.col("all") - F.col("top.count")) / BLOCK).cast("int").alias("n1"))
    # Side 0 is the largest component of a cluster; each of its blocks meets each block of side 1.
    sided = members.join(largest, "cluster").withColumn("side", (F.col("component") != F.col("largest")).cast("int")).withColumn(
        "own", F.pmod(F.xxhash64("doc_id"), F.when(F.col("side") == 0, F.col("n0")).otherwise(F.col("n1"))).cast("int"))
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    with_largest = F.when(F.col("side") == 0, F.transform(every("n1"), lambda j: F.struct(F.lit(0).alias("k"), F.col("own").alias("i"), j.alias("j")))).otherwise(
        F.transform(every("n0"), lambda i: F.struct(F.lit(0).alias("k"), i.alias("i"), F.col("own").alias("j"))))
    among = F.when(F.col("side") == 1, F.transform(every("n1"), lambda j: F.struct(
        F.lit(1).alias("k"), F.least(j, "own").alias("i"), F.greatest(j, "own").alias("j")))).otherwise(
        F.array().cast("array<struct<k:int,i:int,j:int>>"))
    texts = docs.select("doc_id", "text")
    tasks = sided.join(texts, "doc_id").select("cluster", "component", "side", "text", F.explode(F.concat(with_largest, among)).alias("at"))
    return tasks.select("cluster", "at.k", "at.i", "at.j", "component", "side", "text").groupBy("cluster", "k", "i", "j").applyInArrow(
        _block_links(width), "a long, b long")


def near_duplicates(spark: SparkSession, docs: DataFrame, width: int = 5) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Documents are linked if at least 80 % of the union of their ``width``-word shingle
    sets is common. ``component_id`` is the smallest id reachable over links, ``kept`` marks the
    row with that id. Texts without words are linked with nothing. Rows that share an id
    count as one document; rows with a null id are kept and have no component.
    """
    signed = saved(spark, signatures(docs, width), "signatures")
    known = signed.where(F.col("doc_id").isNotNull() & F.col("set_key").isNotNull())
    classes = saved(spark, known.groupBy("set_key").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")), "set-classes")
    copies = known.join(classes.where("leader < last"), "set_key").select(F.col("leader").alias("a"), F.col("doc_id").alias("b"))
    leaders = known.join(classes.select("set_key", F.col("leader").alias("doc_id")), ["set_key", "doc_id"], "left_semi")
    banded = leaders.select("doc_id", F.explode("bands").alias("bucket"))
    centres = banded.groupBy("bucket").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("z")).where("a < z").drop("z")
    shared = saved(spark, banded.join(centres, "bucket").distinct(), "shared-bands")
    # Only texts that share a band are ever compared, so the others are left out before the joins.
    ids = saved(spark, shared.select("doc_id").distinct(), "compared-ids")
    compared = saved(spark, docs.select("doc_id", "text").join(ids, "doc_id", "left_semi"), "compared-texts")
    stars = verified(shared.select("a", F.col("doc_id").alias("b")).where("a < b").distinct(), compared, width)
    first = components(spark, copies.unionAll(stars))
    second = components(spark, remaining_links(spark, shared, first, compared, width))
    second = second.select(F.col("node").alias("component"), F.col("component").alias("final"))
    # Members of a joined component follow it; its own smallest document does too.
    labels = first.join(second, "component", "left").select("node", F.coalesce("final", "component").alias("component_id"))
    labels = labels.unionAll(second.select(F.col("component").alias("node"), F.col("final").alias("component_id")))
    joined = signed.select("doc_id", "n_shingles").join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return joined.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document, on two-word shingles."""
    return near_duplicates(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), width=2)


def keep_one(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate group; all columns stay.

    Of rows that share an id one stays. Rows with a null id and texts without words stay.
    """
    found = saved(spark, near_duplicates(spark, docs), "near-duplicates")
    # Saved, so that Spark knows the size when it picks the join: few marks leave the texts in place.
    marks = saved(spark, found.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.bool_and("kept").alias("__first"), (F.count("*") > 1).alias("__repeated")).where("not __first or __repeated"), "copy-marks")
    left = docs.join(marks, "doc_id", "left").where(F.coalesce("__first", F.lit(True)))
    once = left.where("__repeated").dropDuplicates(["doc_id"])
    return left.where(F.coalesce(~F.col("__repeated"), F.lit(True))).unionByName(once).select(docs.columns)
