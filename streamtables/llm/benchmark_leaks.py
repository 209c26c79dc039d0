"""Benchmark items that stand in documents, whole or with small changes.

A document is read through windows as long as each item. Windows get SimHash fingerprints of
their five-word shingles, weighted by how often they occur; a multi-index over blocks of the
fingerprint finds every item within the Hamming radius; and the weighted Jaccard similarity
of the shingles themselves decides. Windows in which fewer shingles are known from any item
than that similarity needs are skipped, which loses nothing.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtables.llm.word_arrays import ALPHANUMERIC, runs, word_slabs

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: A fingerprint within 19 bits of another agrees with it in one of 10 blocks up to one bit.
BLOCKS = 10
RADIUS = 2 * BLOCKS - 1
EDGES = np.linspace(0, 64, BLOCKS + 1).astype(int)
#: Shingles of the items that one pass over the documents looks for.
PASS_SHINGLES = 2_000_000


def fingerprints(sums: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Fingerprints from the number of shingles that have each of the 64 bits."""
    return np.packbits(2 * sums > weight[:, None], axis=1).view(np.uint64).ravel()


def bit_sums(hashes: np.ndarray) -> np.ndarray:
    """For each of 64 bits, how many of the first n hashes have it; n from 0."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    return np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])


def block_values(prints: np.ndarray) -> np.ndarray:
    """Value of each block of each fingerprint."""
    return np.stack([(prints >> np.uint64(a)) & np.uint64((1 << int(b - a)) - 1) for a, b in zip(EDGES[:-1], EDGES[1:], strict=True)], axis=1).astype(int)


def weighted_similarity(a: Counter, b: Counter) -> float:
    return sum((a & b).values()) / sum((a | b).values())


class ItemIndex:
    """Items by their number of shingles, with a multi-index over their fingerprints."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.known = np.unique(np.concatenate([h for _, h in items])) if items else np.zeros(0, np.uint64)
        self.items: dict[int, list[tuple[int, Counter]]] = {}
        self.prints: dict[int, np.ndarray] = {}
        self.blocks: dict[int, list[dict[int, list[int]]]] = {}
        for item, hashes in items:
            self.items.setdefault(len(hashes), []).append((item, Counter(hashes.tolist())))
        for item, hashes in items:
            own = fingerprints(bit_sums(hashes)[-1:], np.array([len(hashes)]))
            self.prints[len(hashes)] = np.append(self.prints.get(len(hashes), np.zeros(0, np.uint64)), own)
        for size, prints in self.prints.items():
            tables: list[dict[int, list[int]]] = [{} for _ in range(BLOCKS)]
            for i, values in enumerate(block_values(prints)):
                for b, value in enumerate(values.tolist()):
                    for near in (value, *(value ^ (1 << bit) for bit in range(EDGES[b + 1] - EDGES[b]))):
                        tables[b].setdefault(near, []).append(i)
            self.blocks[size] = tables

    def within_radius(self, size: int, prints: np.ndarray) -> Iterator[tuple[int, int]]:
        """Pairs of a fingerprint's place and an item's, at most ``RADIUS`` bits apart."""
        for w, values in enumerate(block_values(prints).tolist()):
            near = {i for b, value in enumerate(values) for i in self.blocks[size][b].get(value, ())}
            for i in near:
                if int(self.prints[size][i] ^ prints[w]).bit_count() <= RADIUS:
                    yield w, i

    def windows(self, seeds: np.ndarray, n: int, size: int) -> np.ndarray:
        """Starts of the windows of a text of n shingles with enough of them at ``seeds``."""
        need = int(np.ceil(SIMILARITY * size))
        if len(seeds) < need:
            return seeds[:0]
        if n <= size:
            return np.zeros(1, seeds.dtype)
        first, last = seeds[: len(seeds) - need + 1], seeds[need - 1 :]
        tight = last - first < size
        low, high = np.maximum(last[tight] - size + 1, 0), np.minimum(first[tight], n - size)
        counts = np.maximum(high - low + 1, 0)
        return np.unique(np.repeat(low - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())) if len(counts) else low

    def leaks(self, hashes: np.ndarray) -> dict[int, tuple[float, int, int]]:
        """Similarity, first word and words of the best window for each item in a text."""
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        seeds = np.flatnonzero(self.known[at] == hashes)
        best: dict[int, tuple[float, int, int]] = {}
        sums = None
        for size in self.items:
            starts = self.windows(seeds, len(hashes), size)
            if not len(starts):
                continue
            sums = bit_sums(hashes) if sums is None else sums
            ends = np.minimum(starts + size, len(hashes))
            for w, i in self.within_radius(size, fingerprints(sums[ends] - sums[starts], ends - starts)):
                item, shingles = self.items[size][i]
                similarity = weighted_similarity(shingles, Counter(hashes[starts[w] : ends[w]].tolist()))
                found = (similarity, -int(starts[w]), int(ends[w] - starts[w]) + SHINGLE_WORDS - 1)
                if similarity >= SIMILARITY and found > best.get(item, (0.0,)):
                    best[item] = found
        return {item: (s, -start, n) for item, (s, start, n) in best.items()}


def shingled_items(items: DataFrame) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Items with the hashes of their shingles, in lists of at most ``PASS_SHINGLES`` shingles."""
    ready, size = [], 0
    for row in items.where("item_id is not null and text is not null").select("item_id", F.lower("text").alias("text")).toLocalIterator():
        for words in word_slabs(pa.array([row["text"]]), ALPHANUMERIC):
            hashes = runs(words, SHINGLE_WORDS)[1]
            if len(hashes):
                ready.append((row["item_id"], hashes))
                size += len(hashes)
        if size >= PASS_SHINGLES:
            yield ready
            ready, size = [], 0
    if ready:
        yield ready


def benchmark_leaks(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``similarity``, ``first_word`` and ``words`` of each leak.

    One row for each row of ``documents`` and item that it holds: the most similar window, the
    first of equals. Case and punctuation are ignored, other columns are not read. Items under
    five words are too short to tell a leak from chance and are left out, as are null texts.
    The items, a stated set that the caller picks, go through the driver a list at a time; the
    documents are read once for each list.
    """

    def search(index: list[tuple[int, np.ndarray]]):
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lookup = ItemIndex(index)
            for batch in batches:
                found = []
                for words in word_slabs(batch.column(1), ALPHANUMERIC):
                    at, hashes = runs(words, SHINGLE_WORDS)
                    near = np.minimum(np.searchsorted(lookup.known, hashes), len(lookup.known) - 1)
                    rows = words.rows[at]
                    for row in np.unique(rows[lookup.known[near] == hashes]).tolist():
                        own = hashes[np.searchsorted(rows, row) : np.searchsorted(rows, row, "right")]
                        found += [(words.first + row, item, *leak) for item, leak in lookup.leaks(own).items()]
                rows, *columns = zip(*found, strict=True) if found else [[]] * 5
                kinds = [pa.int64(), pa.float64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                    names=["doc_id", "item_id", "similarity", "first_word", "words"],
                )

        return scan

    texts = documents.select("doc_id", F.lower("text").alias("text")).where("text is not null")
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, item_id bigint, similarity double, first_word bigint, words bigint"
    leaks = documents.sparkSession.createDataFrame([], schema)
    for index in shingled_items(items):
        leaks = leaks.union(texts.mapInArrow(search(index), schema))
    return leaks
