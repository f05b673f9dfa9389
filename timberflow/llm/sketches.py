"""Word shingles and fast similarity sketches of documents, as numpy arrays."""

from __future__ import annotations

import numpy as np

_MIX = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LETTER = mix(np.arange(1, 257, dtype=np.uint64))
_LETTER[65:91] = _LETTER[97:123]
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0x5851F42D4C957F2D
_powers = np.ones((2, 1), np.uint64)


def _powers_to(n: int) -> np.ndarray:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers
    if _powers.shape[1] < n:
        size = 1 << (n - 1).bit_length()
        steps = np.ones((2, size), np.uint64)
        steps[:, 1:] = np.array([[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64)
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word of ``text``, in order.

    Words are separated by ASCII white space and A-Z is lower-cased. The hash of a word
    is a polynomial in its bytes, taken from the running sum over the whole text.
    """
    data = np.frombuffer(text.encode(), np.uint8)
    if not len(data):
        return np.empty(0, np.uint64)
    powers = _powers_to(len(data) + 1)
    edges = np.flatnonzero(np.diff(_IS_SPACE[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTER[data] * powers[0, : len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers[1, starts] + (ends - starts).astype(np.uint64))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit fingerprints of the ``width``-word shingles of ``text``.

    A text with fewer words than ``width`` has its whole word sequence as its only
    shingle; a text without words has none.
    """
    codes = word_hashes(text or "")
    if not len(codes):
        return codes
    span = min(width, len(codes))
    n = len(codes) - span + 1
    out = np.full(n, span, np.uint64)
    for k in range(span):
        out = mix(out * _MIX + codes[k : k + n])
    out.sort()
    return out[np.r_[True, out[1:] != out[:-1]]]


def similarity_sketch(items: np.ndarray, size: int) -> np.ndarray:
    """Fast similarity sketch of a non-empty set: ``size`` coordinates, none left empty.

    In each of the first ``size`` rounds every item falls into one random bin with a
    random value; an earlier round beats a later one and within a round the least value
    wins. Rounds ``size`` to ``2 * size - 1`` each fill one fixed bin, so every bin is
    filled at the latest then. Two sets agree in a coordinate with the probability of
    their Jaccard similarity. Rounds are drawn in batches; they stop once all bins hold
    a value, which changes nothing as later rounds never win.
    """
    bins = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    first = 0
    # About size * ln(size) draws fill all bins.
    batch = max(1, int(1.2 * size * np.log(size + 1) / len(items)))
    while first < size and bins.max() == np.iinfo(np.uint64).max:
        rounds = np.arange(first, min(first + batch, size), dtype=np.uint64)
        drawn = mix(items[None, :] + (rounds[:, None] + np.uint64(1)) * _MIX)
        where = ((drawn >> np.uint64(40)) * np.uint64(size)) >> np.uint64(24)
        value = (drawn & np.uint64((1 << 40) - 1)) | (rounds[:, None] << np.uint64(40))
        np.minimum.at(bins, where.ravel().astype(np.int64), value.ravel())
        first += batch
        batch = max(1, batch // 4)
    for b in np.flatnonzero(bins == np.iinfo(np.uint64).max):
        # The fixed rounds: one bin each.
        rank = np.array([size + b], np.uint64)
        drawn = mix(items + (rank + np.uint64(1)) * _MIX) & np.uint64((1 << 40) - 1)
        bins[b] = drawn.min() | (rank[0] << np.uint64(40))
    return bins


def band_keys(sketch: np.ndarray, rows: int) -> np.ndarray:
    """One signed 64-bit key for each band of ``rows`` coordinates; bands never share keys by design."""
    bands = sketch.reshape(-1, rows)
    keys = np.arange(1, len(bands) + 1, dtype=np.uint64)
    for k in range(rows):
        keys = mix(keys * _MIX + bands[:, k])
    return keys.view(np.int64)
