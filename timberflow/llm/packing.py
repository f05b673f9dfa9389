"""Packing of tokenised documents into training sequences by harmonic classes.

Class k holds documents of more than ``capacity / (k + 1)`` and at most ``capacity / k``
tokens, and a sequence of that class takes exactly ``k`` of them, whole. What is left of it is
filled from a small stock of documents, the only ones that are cut, so there is no padding.
Longer documents first fill sequences of their own. Every worker fills its sequences alone,
without a shuffle. What remains open at its end is joined and cut into full sequences and,
for the last of it, lengths that are powers of two, which need no padding either.
"""

from __future__ import annotations

import functools
import os
import re
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timberflow.llm.bpe import default_vocabulary, slices

END = 2
CAPACITY = 4096
PACKED = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
#: What the vocabulary takes as one piece in lower-case Latin-1 text: a run of letters, an ending
#: after an apostrophe, a digit, or a run of other characters without white space.
PIECES = re.compile(
    rb"[a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff]+|'s|'t|'re|'ve|'m|'ll|'d|[0-9\xb2\xb3\xb9\xbc-\xbe]"
    rb"|[^a-z0-9\t-\r \x85\xa0\xaa\xb2\xb3\xb5\xb9\xba\xbc-\xbe\xdf-\xf6\xf8-\xff]+")
LOWER = bytes(range(256)).decode("latin-1").lower().encode("latin-1")
#: Words with characters outside Latin-1.
OTHER_WORDS = re.compile(r"(?<![^\t-\r ])([\x00-\x08\x0e-\x1f!-\xff]*[^\x00-\xff][^\t-\r ]*)")
#: Pieces and words remembered with their ids.
REMEMBERED = 1_000_000


class WordTokenizer:
    """Token ids of texts as little-endian 32-bit bytes, remembering pieces of text.

    No token crosses white space or the bounds of a piece, so a text's ids are those of
    its pieces in order. Latin-1 text is cut into pieces here; other words are left whole
    to the tokenizer.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[bytes | str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        #: Whether a token ends a piece.
        self.closing = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closing[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True

    def _pieces(self, text: str) -> list[bytes | str]:
        """Latin-1 pieces as bytes and other words as text, in order."""
        if any(s in text for s in self.special):
            return re.findall(r"[^\t-\r ]+", text)
        try:
            return PIECES.findall(text.encode("latin-1").translate(LOWER))
        except UnicodeEncodeError:
            found = []
            for i, part in enumerate(OTHER_WORDS.split(text)):
                found += [part] if i % 2 else PIECES.findall(part.encode("latin-1").translate(LOWER))
            return found

    def _learn(self, missing: set[bytes | str]) -> None:
        pieces = [p for p in missing if isinstance(p, bytes)]
        words = [w for w in missing if isinstance(w, str)]
        for start in range(0, len(words), 10_000):
            some = words[start : start + 10_000]
            found = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            self.known.update((w, np.array(f.ids, "<u4").tobytes()) for w, f in zip(some, found))
        # Each piece has one closing token, so many can be encoded as one line.
        for start in range(0, len(pieces), 10_000):
            some = pieces[start : start + 10_000]
            lines = [b" ".join(some[i : i + 100]).decode("latin-1") for i in range(0, len(some), 100)]
            found = self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)
            ids = np.concatenate([np.array(f.ids, "<u4") for f in found])
            ends = (4 * (np.flatnonzero(self.closing[ids]) + 1)).tolist()
            data = ids.tobytes()
            self.known.update(zip(some, [data[a:b] for a, b in zip([0, *ends], ends)], strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        pieces = [self._pieces(t) for t in texts]
        missing = set().union(*pieces).difference(self.known)
        if len(self.known) + len(missing) > REMEMBERED:
            self.known.clear()
            missing = set().union(*pieces)
        self._learn(missing)
        return [b"".join(map(self.known.__getitem__, p)) for p in pieces]


@functools.lru_cache(maxsize=2)
def load_words(path: str) -> WordTokenizer:
    return WordTokenizer(path)


class Packer:
    """Fills the sequences of one worker; ``numbers`` gives their ids.

    A document, or what is left of it, is kept as its id, start, ids from there and whole length.
    """

    def __init__(self, capacity: int, numbers: Iterator[int]):
        self.capacity, self.numbers = capacity, numbers
        self.open: dict[int, list[tuple]] = {}
        self.stock: deque[tuple] = deque()
        self.in_stock = 0

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        """Takes a document; yields the pieces of all sequences that it fills."""
        total = len(ids) // 4
        whole = total - total % self.capacity
        for start in range(0, whole, self.capacity):
            yield from self.sequence([(doc_id, start, ids[4 * start : 4 * (start + self.capacity)], total)])
        size = total - whole
        if not size:
            return
        rest = (doc_id, whole, ids[4 * whole :], total)
        # No sequence lacks more than half when it has its documents, so it can always be filled.
        if 2 * self.in_stock < self.capacity:
            self.stock.append(rest)
            self.in_stock += size
            return
        count = self.capacity // size
        waiting = self.open.setdefault(count, [])
        waiting.append(rest)
        if len(waiting) == count:
            del self.open[count]
            yield from self.sequence(waiting + self.take(self.capacity - sum(len(p[2]) for p in waiting) // 4))

    def take(self, size: int) -> list[tuple]:
        """Pieces from the stock with ``size`` tokens together."""
        taken = []
        self.in_stock -= size
        while size:
            doc_id, start, ids, total = self.stock.popleft()
            taken.append((doc_id, start, ids[: 4 * size], total))
            if len(ids) > 4 * size:
                self.stock.appendleft((doc_id, start + size, ids[4 * size :], total))
            size -= len(taken[-1][2]) // 4
        return taken

    def sequence(self, pieces: list[tuple]) -> Iterator[tuple]:
        number, offset = next(self.numbers), 0
        for doc_id, start, ids, total in pieces:
            yield doc_id, start, len(ids) // 4, ids, total, number, offset
            offset += len(ids) // 4

    def finish(self) -> Iterator[tuple]:
        """Packs what is left, cut into full sequences and one for each binary digit of the rest."""
        for _, waiting in sorted(self.open.items()):
            self.stock.extend(waiting)
            self.in_stock += sum(len(p[2]) for p in waiting) // 4
        self.open.clear()
        while self.in_stock:
            yield from self.sequence(self.take(min(self.capacity, 1 << (self.in_stock.bit_length() - 1))))


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """One row for each piece of each document, with its ``ids`` and place in a sequence.

    ``capacity`` is a power of two. A null or empty text is one end token. Rows with
    repeated or null ids are packed row by row. Sequence ids hold the partition number
    above 40 bits, so a task that runs again gives the same ones.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    fields = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], fields)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = load_words(vocabulary)
        first = TaskContext.get().partitionId() << 40
        packer = Packer(capacity, iter(range(first, first + (1 << 40))))
        end = END.to_bytes(4, "little")
        for part in slices(batches):
            rows = []
            ids = words.encode([t or "" for t in part.column("text").to_pylist()])
            for doc_id, own in zip(part.column("doc_id").to_pylist(), ids):
                rows.extend(packer.add(doc_id, own + end))
            if rows:
                yield batch(rows)
        if rows := list(packer.finish()):
            yield batch(rows)

    return docs.select("doc_id", "text").mapInArrow(run, PACKED)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    packed = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), default_vocabulary("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
