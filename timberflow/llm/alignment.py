"""Alignment of two tokenizers over the same texts.

Both token sequences of a text are lists of ascending byte offsets, the tokens' ends. The
ends they share cut the text into the smallest groups of tokens that cover the same bytes.
They are found by galloping: the shorter list drives a search into the longer one, in
doubling steps and then by halves, so long runs of tokens inside one token of the other
side are skipped. The ranks of two successive shared ends give the tokens between them.

The tokens that end a group together are linked. Counted over the corpus, the links tell
which token of one vocabulary stands for which of the other.
"""

from __future__ import annotations

import functools
import hashlib
import json
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from timberflow.llm.bpe import PART, SPLIT, byte_letters, default_vocabulary, parts, slices
from timberflow.llm.graphs import saved

#: A link is one number: the first token's id in the upper, the second's in the lower 32 bits.
SHIFT = 32


def shared_ends(first: Sequence[int], second: Sequence[int]) -> tuple[list[int], list[int]]:
    """The ranks in both ascending lists of the values that they share, by galloping."""
    if len(first) > len(second):
        return shared_ends(second, first)[::-1]
    ranks, found, at, size = [], [], 0, len(second)
    for rank, end in enumerate(first):
        step = 1
        while at < size and second[at] < end:
            low = at
            at += step
            step *= 2
        if step > 2:
            at = bisect_left(second, end, low + 1, min(at, size))
        if at >= size:
            break
        if second[at] == end:
            ranks.append(rank)
            found.append(at)
            at += 1
    return ranks, found


class Aligner:
    """Aligns a byte-level BPE file with a SentencePiece model that puts a blank before each text."""

    def __init__(self, vocabulary: str, model: str):
        with open(vocabulary, encoding="utf-8") as f:
            spec = json.load(f)
        letters = byte_letters()
        special = {t["content"] for t in spec.get("added_tokens", [])}
        ids = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.first = tiktoken.Encoding("first", pat_str=SPLIT, mergeable_ranks=ids, special_tokens={})
        self.second = SentencePieceProcessor(model_file=model)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError(f"{model} has pieces that go on after a word's end")
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        sizes = np.zeros(max(ids.values()) + 1, np.int64)
        sizes[list(ids.values())] = [len(b) for b in ids]
        self.sizes = sizes, np.array([len(b) for b in self.second_bytes])
        # Each id as text with the sign after it: within a group, and at the end of its side.
        self.written = [f"{i}{sign}" for ids, end in ((sizes, "|"), (pieces, ";")) for i in range(len(ids)) for sign in (",", end)]

    def _align(self, part: str) -> tuple[str, np.ndarray, int, int] | None:
        """Groups, links and token counts of a part of a text that starts with a blank; None if its tokens lose bytes."""
        # The model adds the blank itself. Byte-level tokens always give back a text; pieces may not.
        first, second = self.first.encode_ordinary(part), self.second.encode(part[1:])
        if b"".join(map(self.second_bytes.__getitem__, second)) != part.encode():
            return None
        first, second = np.array(first), np.array(second)
        i, j = map(np.array, shared_ends(self.sizes[0][first].cumsum().tolist(), self.sizes[1][second].cumsum().tolist()))
        # A group's tokens lie between the ranks of successive shared ends: first those of one side, then of the other.
        signs = [np.zeros(len(ids), np.int64) for ids in (first, second)]
        signs[0][i] = signs[1][j] = 1
        merged = np.empty(len(first) + len(second), np.int64)
        merged[np.arange(len(first)) + np.repeat(np.r_[0, j[:-1] + 1], np.diff(i, prepend=-1))] = 2 * first + signs[0]
        merged[np.arange(len(second)) + np.repeat(i + 1, np.diff(j, prepend=-1))] = 2 * (second + len(self.sizes[0])) + signs[1]
        groups = "".join(map(self.written.__getitem__, merged.tolist()))
        return groups, first[i] << SHIFT | second[j], len(first), len(second)

    def align(self, text: str | None) -> tuple[str, np.ndarray, int, int]:
        """Groups as text (``a1,a2|b1;...``), links and token counts of both sides."""
        aligned = [self._align(part) for part in parts(" " + text)] if text else []
        if not aligned or None in [a and a[0] for a in aligned]:
            return "", np.empty(0, np.int64), 0, 0
        groups, links, n_first, n_second = zip(*aligned)
        return "".join(groups)[:-1], np.concatenate(links), sum(n_first), sum(n_second)


@functools.lru_cache(maxsize=1)
def load_aligner(vocabulary: str, model: str) -> Aligner:
    return Aligner(vocabulary, model)


def align(docs: DataFrame, vocabulary: str, model: str, digest: bool = False) -> DataFrame:
    """``doc_id``, ``n_a``, ``n_b``, ``groups`` and ``links`` of each row's text with a blank before it.

    Side a is the byte-level BPE file ``vocabulary``, side b the SentencePiece ``model``.
    ``groups`` lists the ids as ``a1,a2|b1;a3|b2,b3`` and ``links`` has one number for each
    group, of the tokens that end it (see SHIFT). With ``digest``, ``groups`` is the SHA-256
    of its text, empty without tokens, which spares sending long texts. Special tokens written out in a text are
    plain text. Null and empty texts have no tokens, nor have those whose bytes either side
    doesn't give back. Each row is aligned for itself, whatever its ``doc_id``.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load_aligner(vocabulary, model)
        for batch in slices(batches, size=PART):
            groups, links, n_a, n_b = zip(*map(aligner.align, batch.column("text").to_pylist()))
            if digest:
                groups = [g and hashlib.sha256(g.encode()).hexdigest() for g in groups]
            offsets = np.cumsum([0, *map(len, links)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(groups, pa.string()),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(links)))],
                ["doc_id", "n_a", "n_b", "groups", "links"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_a long, n_b long, groups string, links array<long>")


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each ``link`` occurs in all texts, and whether it is its b token's most frequent (``best``).

    Of two linked tokens one ends with the other, so the rows are bounded by the lengths of
    all tokens of both vocabularies, whatever the size of the corpus.
    """
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("n"))
    same = Window.partitionBy(F.col("link").bitwiseAND((1 << SHIFT) - 1))
    return counts.select("link", "n", (F.col("n") == F.max("n").over(same)).alias("best"))


def with_support(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of ``links``: how many of a
    text's links are best ones, and the sum of their counts."""
    table = counts.orderBy("link").toPandas()
    links, n, best = (table[c].to_numpy() for c in ("link", "n", "best"))
    fields = [f for f in aligned.schema.fields if f.name != "links"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields) + ", n_best long, count_sum long"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("links")
            at = np.searchsorted(links, own.flatten().to_numpy())
            ends = np.cumsum(own.value_lengths().to_numpy())
            sums = [np.diff(np.r_[0, np.r_[0, np.cumsum(values[at], dtype=np.int64)][ends]]) for values in (best, n)]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in fields), *map(pa.array, sums)],
                                             [*(f.name for f in fields), "n_best", "count_sum"])

    return aligned.mapInArrow(run, schema)


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two public vocabularies align in every document, with a digest of the groups."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    groups = align(docs, default_vocabulary("byte_bpe_50k.json"), default_vocabulary("piece_bpe_32k.model"), digest=True)
    size = F.size("links").cast("long")
    aligned = saved(spark, groups.select(
        "doc_id", "n_a", "n_b", size.alias("n_groups"), size.alias("n_links"),
        F.col("groups").alias("groups_sha256"), "links"), "alignments")
    return with_support(aligned, link_counts(aligned)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
