"""Exact top-k search by inner product over a bit-sliced index.

The index holds, for blocks of vectors, one bitmap for each bit of each quantised
component. For a query the bitmaps are added up, weighted by the query's components, with
carry-save adders: the result is a bit-sliced score of every row. Going from its most
significant slice downward finds the k-th best coarse score; the rows that the dropped
low bits could still lift to it are the boundary, and get their exact scores.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timberflow.llm.graphs import saved

#: Rows of an index block and queries of a query block.
ROWS, QUERIES = 8192, 256
#: Low bits that the slices leave out.
DROPPED = 2


def quantised(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``size`` and ``values`` = floor(scale * x); vectors with null or non-finite parts are left out."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.forall("embedding", finite))
    return whole.select("vec_id", F.size("embedding").alias("size"),
                        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("values"))


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """One row for each block of about ``rows`` vectors: ``size``, ``block``, ``blocks``, ``ids`` and ``matrix``."""

    def pack(table: pa.Table) -> pa.Table:
        values = table.column("values").combine_chunks().flatten().to_numpy()
        first = table.slice(0, 1)
        ids = table.column("vec_id").to_numpy().astype("<i8")
        return pa.table({"size": first["size"], "block": first["block"], "blocks": first["blocks"],
                         "ids": pa.array([ids.tobytes()], pa.binary()), "matrix": pa.array([values.astype("<i8").tobytes()], pa.binary())})

    counts = vectors.groupBy("size").agg(F.ceil(F.count("*") / rows).cast("int").alias("blocks"))
    placed = vectors.join(F.broadcast(counts), "size").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    return placed.groupBy("size", "block").applyInArrow(pack, "size int, block int, blocks int, ids binary, matrix binary")


class SlicedBlock:
    """The bit slices of a block of vectors."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray):
        self.ids, self.matrix = ids, matrix
        coarse = (matrix - matrix.min(axis=0)) >> DROPPED
        self.bits = max(1, int(coarse.max(initial=0)).bit_length())
        self.valid = self._bitmap(np.ones(len(ids), bool))
        # slices[d, b] is the bitmap of bit b of component d, flipped[d, b] its complement.
        self.slices = np.stack([self._bitmap((coarse.T >> b & 1).astype(bool)) for b in range(self.bits)], axis=1)
        self.flipped = ~self.slices & self.valid

    @staticmethod
    def _bitmap(flags: np.ndarray) -> np.ndarray:
        packed = np.packbits(flags, axis=-1, bitorder="little")
        pad = [(0, 0)] * (packed.ndim - 1) + [(0, -packed.shape[-1] % 8)]
        return np.ascontiguousarray(np.pad(packed, pad)).view(np.uint64)

    def scores(self, query: np.ndarray) -> list[np.ndarray]:
        """Slices, least significant first, of the sum of |q| times the component or its complement."""
        summands = defaultdict(list)
        size = np.abs(query)
        for b in range(int(size.max(initial=0)).bit_length()):
            has = size >> b & 1 == 1
            for source, chosen in ((self.slices, has & (query > 0)), (self.flipped, has & (query < 0))):
                if chosen.any():
                    for c in range(self.bits):
                        summands[b + c].append(source[chosen, c])
        out = []
        while summands:
            rows = np.concatenate(summands.pop(len(out))) if len(out) in summands else np.zeros((1, len(self.valid)), np.uint64)
            while len(rows) > 1:
                third = max(1, len(rows) // 3)
                a, b, rest = rows[:third], rows[third : 2 * third], rows[2 * third :]
                odd = a ^ b
                if len(rest) >= third:
                    c, rest = rest[:third], rest[third:]
                    carry, odd = (a & b) | (odd & c), odd ^ c
                else:
                    carry = a & b
                summands[len(out) + 1].append(carry)
                rows = np.concatenate([odd, rest]) if len(rest) else odd
            out.append(rows[0])
        return out

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the k best rows other than the query's own; ties go to smaller ids."""
        allowed = self.valid & ~self._bitmap(self.ids == query_id)
        slices = self.scores(query)
        above, equal, kth = np.zeros_like(allowed), allowed, 0
        for level in range(len(slices) - 1, -1, -1):
            ones = equal & slices[level]
            if np.bitwise_count(above | ones).sum() >= k:
                equal, kth = ones, kth | 1 << level
            else:
                above, equal = above | ones, equal & ~slices[level]
        # Dropped bits are worth less than one coarse unit for each unit of the query.
        least = kth - int(np.abs(query).sum())
        chosen = self._at_least(slices, allowed, max(0, least))
        rows = np.flatnonzero(np.unpackbits(chosen.view(np.uint8), bitorder="little")[: len(self.ids)])
        exact = self.matrix[rows] @ query
        best = np.lexsort((self.ids[rows], -exact))[:k]
        return self.ids[rows[best]], exact[best]

    @staticmethod
    def _at_least(slices: list[np.ndarray], allowed: np.ndarray, least: int) -> np.ndarray:
        above, equal = np.zeros_like(allowed), allowed
        for level in range(len(slices) - 1, -1, -1):
            if least >> level & 1:
                equal = equal & slices[level]
            else:
                above, equal = above | (equal & slices[level]), equal & ~slices[level]
        return above | equal


def top_k(spark: SparkSession, vectors: DataFrame, queries: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the k best rows for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; those where ``queries`` holds are the
    queries. Components are floored after scaling, so scores are whole numbers. A query never finds
    rows with its own id, finds all rows if there are fewer than k, and only rows of its
    own length. Vectors that are null or hold null or non-finite components take no part.
    """
    whole = saved(spark, quantised(vectors, scale), "quantised-vectors")
    index = _blocks(whole, ROWS)
    asked = _blocks(whole.where(queries).dropDuplicates(["vec_id"]), QUERIES).select(
        "size", F.col("block").alias("group"), F.col("ids").alias("query_ids"), F.col("matrix").alias("queries"))
    counts = whole.groupBy("size").agg(F.ceil(F.count("*") / ROWS).cast("int").alias("blocks"))
    # Every query block meets every index block of its size, in a task of its own.
    meetings = asked.join(F.broadcast(counts), "size").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    tasks = index.drop("blocks").join(meetings, ["size", "block"]).repartition(
        4 * spark.sparkContext.defaultParallelism, "size", "block", "group")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, matrix, query_ids, asked = (
                    np.frombuffer(batch.column(c)[row].as_py(), "<i8") for c in ("ids", "matrix", "query_ids", "queries"))
                size = batch.column("size")[row].as_py()
                block = SlicedBlock(ids, matrix.reshape(len(ids), size))
                found = [block.top(i, q, k) for i, q in zip(query_ids.tolist(), asked.reshape(len(query_ids), size))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(query_ids, [len(f[0]) for f in found])),
                     pa.array(np.concatenate([f[0] for f in found])), pa.array(np.concatenate([f[1] for f in found]))],
                    ["query_id", "vec_id", "score"])

    best = tasks.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every vector whose id is divisible by 20."""
    return top_k(spark, spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
