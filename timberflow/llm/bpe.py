"""Byte-level BPE as a streaming transducer with bounded lookahead, and its inverse.

A text is read in parts and its tokens are emitted as soon as they are stable, whatever
follows. No token crosses the start of a word, so all tokens before it are stable. Within a
run that never ends a word, the merge list fixes how far to the right a token can depend on
the text: a token that ends at least this sufficient lookahead before the end of what has
been read is stable. So a text of any length is encoded in constant memory. Tokens are
turned back into text by a byte-to-text state machine that holds back incomplete characters.
"""

from __future__ import annotations

import codecs
import functools
import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession

SPACE = "\t-\r \x85\xa0  -     　"
#: How the vocabulary splits a text into pieces that no token crosses.
SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"""
         r"""|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+""")
#: Characters encoded at a time; a longer piece is encoded by the window.
PART = 1 << 20
NONE = np.iinfo(np.int64).max


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class BytePairEncoder:
    """Encodes text with the vocabulary and merge list of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = byte_letters()
        vocab = spec["model"]["vocab"]
        self.token_bytes = {i: bytes(letters[c] for c in t) for t, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.token_bytes |= {i: t.encode() for t, i in self.special.items()}
        self.decimal = [f"{i}" for i in range(max(self.token_bytes) + 1)]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.rules = [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]
        left, right, made = np.array(self.rules, np.int64).reshape(-1, 3).T
        keys = left << 20 | right
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = np.append(keys[order], NONE), np.append(order, NONE), made
        self.single = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.single[byte] = vocab[letter]
        self.lookahead = self._lookahead()
        if (made[1:] <= made[:-1]).any():
            raise ValueError(f"the ids of {path} don't follow its merge list")
        #: Encodes whole pieces; merges by id, which is their order.
        self.pieces = tiktoken.Encoding("pieces", pat_str=SPLIT, special_tokens=self.special,
                                        mergeable_ranks={b: i for i, b in self.token_bytes.items() if i not in self.special.values()})
        self._specials = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    def _lookahead(self) -> int:
        """Bytes to the right of a token's end that can decide whether it is made.

        A merge (a, b) happens or not depending on b and on earlier merges that could take
        b, or a part that ends b, away to the right; these look further in turn. Ranks
        fall along such a chain, so one pass over the merge list finds the longest.
        """
        size = {i: len(b) for i, b in self.token_bytes.items()}
        ends: dict[int, int] = {}
        reach: dict[int, int] = {}
        for a, b, made in self.rules:
            further, part = 0, b
            while part is not None:
                further = max(further, reach.get(part, 0))
                part = ends.get(part)
            reach[a] = max(reach.get(a, 0), size[b] + further)
            ends.setdefault(made, b)
        return max(reach.values(), default=0)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 20 | right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.ranks[at], NONE)

    def encode_pieces(self, pieces: list[bytes]) -> list[list[int]]:
        """Token ids of each piece, merged by rank and from the left, all pieces at once."""
        finished = []
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        tokens = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), sizes)
        # rank[i] is that of merging token i with the next one.
        rank = np.full(len(tokens), NONE)
        inner = np.flatnonzero(owner[:-1] == owner[1:])
        rank[inner] = self._rank(tokens[inner], tokens[inner + 1])
        while len(tokens):
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            best = np.minimum.reduceat(rank, first)
            count = np.diff(np.r_[first, len(tokens)])
            done = best == NONE
            over = np.repeat(done, count)
            finished.append((owner[over], tokens[over]))
            if done.all():
                break
            hit = np.flatnonzero(rank == np.repeat(np.where(done, -1, best), count))
            # Of overlapping places of one merge, every other one counts, from the left.
            run = np.r_[True, np.diff(hit) != 1]
            offset = np.arange(len(hit)) - np.maximum.accumulate(np.where(run, np.arange(len(hit)), 0))
            same = tokens[hit] == tokens[hit + 1]
            hit = hit[~same | (offset % 2 == 0)]
            tokens[hit] = self.made[rank[hit]]
            keep = ~over
            keep[hit + 1] = False
            moved = np.cumsum(keep) - 1
            tokens, owner, rank, hit = tokens[keep], owner[keep], rank[keep], moved[hit]
            stale = np.r_[hit, hit[hit > 0] - 1]
            rank[stale] = NONE
            stale = stale[stale + 1 < len(tokens)]
            stale = stale[owner[stale] == owner[stale + 1]]
            rank[stale] = self._rank(tokens[stale], tokens[stale + 1])
        if not finished:
            return [[] for _ in pieces]
        owner, tokens = map(np.concatenate, zip(*finished))
        ids = tokens[np.argsort(owner, kind="stable")].tolist()
        ends = np.cumsum(np.bincount(owner, minlength=len(pieces))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def encode_long(self, piece: bytes, window: int = 4096) -> Iterator[int]:
        """Token ids of a piece of any length, each emitted once it is stable."""
        at = 0
        while at < len(piece):
            seen = piece[at : at + window + self.lookahead]
            last = at + len(seen) == len(piece)
            for token in self.encode_pieces([seen])[0]:
                size = len(self.token_bytes[token])
                if not last and len(seen) - size < self.lookahead:
                    break
                yield token
                at += size
                seen = seen[size:]

    def encode(self, text: str) -> Iterator[Sequence[int]]:
        """Token ids of successive parts of a text; special tokens written out in it become their ids."""
        for section in self._specials.split(text) if self._specials else [text]:
            if section in self.special:
                yield [self.special[section]]
                continue
            for part in parts(section):
                if len(part) <= 2 * PART:
                    yield self.pieces.encode_ordinary(part)
                else:
                    yield from self._encode_unbroken(part)

    def _encode_unbroken(self, text: str) -> Iterator[Sequence[int]]:
        """Token ids of a long text that has no single blanks between words to cut it at."""
        start = end = 0
        # White space after ``end``. At the end of what is encoded it would be one piece, so each goes alone.
        spaces: list[str] = []
        for piece in regex.finditer(SPLIT, text):
            if len(piece[0]) > PART:
                yield from map(self.pieces.encode_ordinary, (text[start:end], *spaces))
                yield from batched(self.encode_long(piece[0].encode()), PART)
                start, end, spaces = piece.end(), piece.end(), []
            elif re.match(f"[{SPACE}]", piece[0][-1]):
                spaces.append(piece[0])
            else:
                end, spaces = piece.end(), []
                if end - start > PART:
                    yield self.pieces.encode_ordinary(text[start:end])
                    start = end
        yield from map(self.pieces.encode_ordinary, (text[start:end], *spaces))


def parts(text: str, size: int = PART) -> Iterator[str]:
    """Cuts a text before single blanks between words, so that no unit is cut."""
    start = 0
    while len(text) - start > size:
        cut = re.compile(f"(?<=[^{SPACE}]) (?=[^{SPACE}])").search(text, start + size)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    if start < len(text):
        yield text[start:]


class TextDecoder:
    """Turns bytes of tokens into text; bytes of an unfinished character wait for the next ones."""

    def __init__(self):
        self.machine = codecs.getincrementaldecoder("utf-8")(errors="replace")

    def feed(self, data: bytes, last: bool = False) -> str:
        return self.machine.decode(data, last)


@functools.lru_cache(maxsize=2)
def load_encoder(path: str) -> BytePairEncoder:
    return BytePairEncoder(path)


def default_vocabulary(name: str) -> str:
    """The tokenizer file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 4 * PART) -> Iterator[pa.RecordBatch]:
    """Cuts record batches so that the texts of each hold about ``size`` bytes, or are one text."""
    for batch in batches:
        lengths = np.array([n or 0 for n in pc.binary_length(batch.column(column)).to_pylist()])
        start = total = 0
        for i, n in enumerate(lengths):
            if total and total + n > size:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += n
        if start < batch.num_rows:
            yield batch.slice(start)


def encode_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` (decimal, joined by commas) and ``decoded`` of each row.

    A null or empty text has no tokens and empty strings. Special tokens written out in a
    text become their own ids. Rows with repeated or null ids are encoded row by row.
    """

    def results(encoder: BytePairEncoder, text: str) -> tuple[int, str, str]:
        parts, decoder = [ids for ids in encoder.encode(text) if ids], TextDecoder()
        decoded = [decoder.feed(encoder.pieces.decode_bytes(ids)) for ids in parts]
        return sum(map(len, parts)), ",".join(encoder.decimal[i] for ids in parts for i in ids), "".join(decoded) + decoder.feed(b"", True)

    return _each_text(docs, vocabulary, results, ("ids", "decoded"))


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """As :func:`encode_decode`, with the SHA-256 digests of both texts, which are never held whole."""

    def results(encoder: BytePairEncoder, text: str) -> tuple[int, str, str]:
        n, ids_digest, text_digest, decoder = 0, hashlib.sha256(), hashlib.sha256(), TextDecoder()
        for ids in encoder.encode(text):
            if ids:
                ids_digest.update(((("," if n else "") + ",".join(map(encoder.decimal.__getitem__, ids))).encode()))
                text_digest.update(decoder.feed(encoder.pieces.decode_bytes(ids)).encode())
                n += len(ids)
        text_digest.update(decoder.feed(b"", True).encode())
        return n, ids_digest.hexdigest(), text_digest.hexdigest()

    return _each_text(docs, vocabulary, results, ("ids_sha256", "decoded_sha256"))


def _each_text(docs: DataFrame, vocabulary: str, results, names: tuple[str, str]) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(vocabulary)
        for batch in slices(batches):
            counts, *texts = zip(*(results(encoder, text or "") for text in batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), *(pa.array(t, pa.string()) for t in texts)],
                ["doc_id", "n_tokens", *names])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, n_tokens long, {names[0]} string, {names[1]} string")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    return token_digests(spark.read.parquet(f"{data_dir}/documents.parquet"), default_vocabulary("byte_bpe_50k.json"))
