"""Ranked lexical search: the best documents of a corpus for each of many queries.

A term scores by its rarity, times a share that grows with its count in the document and
falls with the document's length. Each document folds the shares of its terms into a short
sketch: a term's hash picks the coordinate, which keeps the largest share that falls on it.
Looking up the terms of a query there gives an upper bound of its score, for a whole batch
of documents and queries by one matrix product. Documents are then scored exactly in
descending order of their bounds, until no bound reaches the worst of the best so far. The
result is the exact ranking, as a bound is never too low.

Only terms that some query holds can count, so the corpus is read once into a table of
those, and everything else works on that.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timberflow.llm.bpe import slices
from timberflow.llm.graphs import saved

#: Digits, letters and all bytes of other characters stay, A-Z is lower-cased, the rest separates terms.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: Coordinates of a document's sketch.
SKETCH = 1024
#: Terms of the queries that are searched together; more queries take further passes over the corpus.
BLOCK_TERMS = 1_000_000
#: Documents sketched at a time, and scored exactly at a time for one query.
BATCH, STEP = 4096, 128


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order and with repeats."""
    return text.translate(_FOLD).split()


class QueryBlock:
    """Queries that are searched together, with a number for each of their terms."""

    def __init__(self, items: list[tuple[int, set[bytes]]]):
        self.numbers = {t: i for i, t in enumerate(sorted(set().union(*(own for _, own in items))))}
        self.ids = [item for item, _ in items]
        self.terms = [np.array(sorted(map(self.numbers.__getitem__, own)), np.int64) for _, own in items]


def query_blocks(queries: DataFrame, size: int = BLOCK_TERMS) -> Iterator[QueryBlock]:
    """The queries (``item_id``, ``text``) in blocks of about ``size`` terms."""
    texts = (queries.where("item_id is not null and text is not null")
             .groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.array_join(F.collect_set("text"), " ").alias("text")))
    items, held = [], 0
    for row in texts.toLocalIterator():
        own = set(terms(row.text.encode()))
        if items and held + len(own) > size:
            yield QueryBlock(items)
            items, held = [], 0
        if own:
            items.append((row.item_id, own))
            held += len(own)
    if items:
        yield QueryBlock(items)


def term_table(docs: DataFrame, block: QueryBlock) -> DataFrame:
    """``doc_id``, ``length`` in terms, and number and count of each term that a query holds."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = block.numbers.get
        for batch in slices(batches):
            lengths, offsets, found, counts = [], [0], [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                words = terms(text or b"")
                held = sorted((i, n) for i, n in ((number(w), n) for w, n in Counter(words).items()) if i is not None)
                found += [i for i, _ in held]
                counts += [n for _, n in held]
                lengths.append(len(words))
                offsets.append(len(found))
            offsets = pa.array(offsets, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()),
                 pa.ListArray.from_arrays(offsets, pa.array(found, pa.int32())),
                 pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32()))],
                ["doc_id", "length", "terms", "counts"])

    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, length long, terms array<int>, counts array<int>")


def holders(table: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each of the ``size`` terms."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=size)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "n"])

    total = np.zeros(size, np.int64)
    # At most one row for each term of the queries.
    for term, n in table.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        total[term] = n
    return total


class Best:
    """The ``k`` best (score, document) pairs seen so far; of equal scores the smaller document wins."""

    def __init__(self, k: int):
        self.k = k
        self.scores = self.docs = np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """The score that a further document has to reach."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        scores, docs = np.r_[self.scores, scores], np.r_[self.docs, docs]
        order = np.lexsort((docs, -scores))[: self.k]
        order = order[scores[order] > 0]
        self.scores, self.docs = scores[order], docs[order]


def _best_of_task(table: DataFrame, block: QueryBlock, weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The ``k`` best documents of each query among those of each task."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(weights)
        # Neighbouring numbers belong to similar words; this spreads them over the sketch.
        place = np.random.default_rng(0).permutation(size) % SKETCH
        lookup = np.zeros((SKETCH, len(block.ids)))
        for q, own in enumerate(block.terms):
            np.add.at(lookup[:, q], place[own], weights[own])
        best = [Best(k) for _ in block.ids]
        for batch in (b.slice(at, BATCH) for b in batches for at in range(0, b.num_rows, BATCH)):
            docs, length = (batch.column(c).to_numpy() for c in ("doc_id", "length"))
            held, counts = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
            row = np.repeat(np.arange(len(docs)), batch.column("terms").value_lengths().to_numpy())
            size_factor = 50 + 50 * length * n_docs // n_terms
            share = 1_000_000_000 * counts // (1000 * counts + 20 * size_factor[row])
            sketch = np.zeros(len(docs) * SKETCH)
            np.maximum.at(sketch, row * SKETCH + place[held], share)
            # All numbers are whole and far below 2**53, so the bounds are exact sums.
            bounds = sketch.reshape(-1, SKETCH) @ lookup
            keys = np.append(row * size + held, np.iinfo(np.int64).max)
            share = np.append(share, 0)
            for q, top in enumerate(best):
                bound = bounds[:, q]
                open_ = np.flatnonzero(bound >= top.least)
                open_ = open_[np.argsort(-bound[open_], kind="stable")]
                own = block.terms[q]
                for at in range(0, len(open_), STEP):
                    some = open_[at : at + STEP]
                    if bound[some[0]] < top.least:
                        break
                    wanted = some[:, None] * size + own
                    found = np.searchsorted(keys, wanted)
                    top.add(np.where(keys[found] == wanted, share[found] * weights[own], 0).sum(1), docs[some])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.array(block.ids, np.int64), [len(b.docs) for b in best])),
             pa.array(np.concatenate([b.docs for b in best])), pa.array(np.concatenate([b.scores for b in best]))],
            ["item_id", "doc_id", "score"])

    return table.mapInArrow(run, "item_id long, doc_id long, score long")


def search(spark: SparkSession, docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents (``doc_id``, ``text``) with the highest scores above 0 for each query.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal scores rank by
    document id. Queries that share an ``item_id`` are one query with the terms of all its
    texts. Queries and documents without an id are left out, and those without terms find
    nothing and are never found. Rows that repeat a document's id rank each for themselves.
    """
    found = [_search_block(spark, docs, block, k) for block in query_blocks(queries)]
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionAll, found)


def _search_block(spark: SparkSession, docs: DataFrame, block: QueryBlock, k: int) -> DataFrame:
    table = saved(spark, term_table(docs, block), "query-terms")
    n_docs, n_terms = table.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * n + 1))) for n in holders(table, len(block.numbers)).tolist()], np.int64)
    candidates = _best_of_task(table, block, weights, n_docs, max(n_terms, 1), k)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that rank highest for each benchmark item."""
    docs, items = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return search(spark, docs, items)
