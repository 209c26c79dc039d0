"""Words of many texts at once, as NumPy arrays over their UTF-8 bytes.

Used inside Arrow tasks. A batch is cut into slabs of about a megabyte, so memory follows the
slab (or the longest single text), never the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLAB_BYTES = 1 << 20
#: Word bytes: all but ASCII white space, or only ASCII letters, digits and non-ASCII.
VISIBLE = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])

_BYTE_VALUES = np.random.default_rng(20_240_501).integers(1, 1 << 63, (2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
_powers: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(n: int, base: int) -> np.ndarray:
    """The first n + 1 powers of a base modulo 2^64, kept from one call to the next."""
    if base not in _powers or len(_powers[base]) <= n:
        table = np.full(max(n + 1, SLAB_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base]


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offset of each; a null text is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), ends


def slabs(offsets: np.ndarray, most: int = SLAB_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of rows of at most ``most`` bytes, or of one longer row."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, min(last, n)
        first = last


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, which: int = 0) -> np.ndarray:
    """A 64-bit hash of each byte span, equal for equal spans wherever they lie."""
    base = int(_BASES[which])
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[which][data] * powers(len(data), base)[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(len(data), pow(base, -1, 1 << 64))[starts])


@dataclass
class Words:
    """Words of the rows ``first`` to ``first + len(row_starts) - 2`` of a batch, in order."""

    first: int
    row_starts: np.ndarray  # index of each row's first word, and the number of words
    rows: np.ndarray  # row of each word, from 0
    hashes: np.ndarray
    starts: np.ndarray  # byte positions in data
    ends: np.ndarray
    data: np.ndarray


def word_slabs(texts: pa.Array, kind: np.ndarray = VISIBLE, lower: bool = False) -> Iterator[Words]:
    """The words of a text column, a slab of rows at a time."""
    data, offsets = utf8(texts)
    for first, last in slabs(offsets):
        own = data[offsets[first] : offsets[last]]
        if lower:
            own = np.where((own >= 65) & (own <= 90), own + 32, own).astype(np.uint8)
        edges = offsets[first : last + 1] - offsets[first]
        inside = kind[own]
        cut = np.zeros(len(own) + 1, bool)
        cut[edges] = True
        before = np.concatenate([[False], inside[:-1]]) if len(own) else inside
        after = np.concatenate([inside[1:], [False]]) if len(own) else inside
        starts = np.flatnonzero(inside & (~before | cut[:-1]))
        ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
        row_starts = np.searchsorted(starts, edges)
        rows = np.repeat(np.arange(last - first), np.diff(row_starts))
        yield Words(first, row_starts, rows, span_hashes(own, starts, ends), starts, ends, own)


def runs(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all runs of n words within a row, and a hash of each run."""
    count = max(0, len(words.hashes) - n + 1)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = total * _BASES[1] + words.hashes[k : k + count]
    at = np.flatnonzero(words.rows[:count] == words.rows[n - 1 : n - 1 + count])
    return at, mix(total[at])
