"""Repeated passages, byte for byte, found by grouping content-sampled seeds.

A byte is repeated if it lies in a ``MATCH``-byte string that also starts earlier in the
corpus. No suffixes are sorted. Places are sampled by content instead: every window of ``MATCH`` bytes names its smallest hashed ``SEED``-byte string, and
equal windows name the same one wherever they lie. What holds for a sampled place then settles
the run of windows around it:

1. seeds that occur once cannot be part of a repeated window;
2. runs with the same bytes repeat their first occurrence as a whole;
3. only the first of each kind of run that shares a seed with unlike runs, such as one beside an
   edit, is compared window by window. Its bytes travel, and its windows are made where they meet.

Everything that shares a seed meets in one shuffle, and the texts are shuffled once. All sorting
and grouping is Spark's, which spills to disk, and no step holds a group in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtables.llm.graph import saved
from streamtables.llm.word_arrays import slabs, span_hashes, utf8

MATCH = 100
SEED = 50


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of every ``width`` neighbours."""
    n, done = len(values) - width + 1, 1
    while 2 * done <= width:
        values, done = pick(values[:-done], values[done:]), 2 * done
    return pick(values[:n], values[width - done : width - done + n]) if done < width else values[:n]


def seeds(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the seed at each byte, and the seed that each window names."""
    at = np.arange(len(text) - SEED + 1)
    hashes = span_hashes(text, at, at + SEED)
    return hashes, sliding(hashes, MATCH - SEED + 1, np.minimum)


def window_runs(named: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First window and number of windows of each run that names the same seed."""
    first = np.flatnonzero(np.concatenate([[True], named[1:] != named[:-1]]))
    return first, np.diff(np.append(first, len(named)))


def seed_places(hashes: np.ndarray, named: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """How often the seed that each run names stands in the bytes of the run."""
    if not len(first):
        return count
    size = np.minimum(count + MATCH - SEED, len(hashes) - first)
    starts = np.cumsum(size) - size
    at = np.repeat(first - starts, size) + np.arange(size.sum())
    return np.add.reduceat((hashes[at] == np.repeat(named[first], size)).astype(np.int64), starts)


def long_texts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Row and bytes of each text that has a window at all."""
    data, offsets = utf8(batch.column(1))
    for row in np.flatnonzero(np.diff(offsets) >= MATCH).tolist():
        yield row, data[offsets[row] : offsets[row + 1]]


def packed(first: np.ndarray, windows: np.ndarray, again: np.ndarray) -> np.ndarray:
    """Runs as single numbers in the order of their starts; odd ones may repeat parts of themselves."""
    return (first.astype(np.int64) << 32) | (windows.astype(np.int64) << 1) | again


def unpacked(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First window and number of windows of packed runs."""
    return spans >> 32, (spans & 0xFFFFFFFF) >> 1


def emit_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every run of windows that name the same seed, with a hash of all its bytes."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for low, high in slabs(utf8(batch.column(1))[1]):
            found = [(np.zeros(0, np.int64),) * 4]
            for row, text in long_texts(batch.slice(low, high - low)):
                hashes, named = seeds(text)
                first, count = window_runs(named)
                same = span_hashes(text, first, first + count + MATCH - 1, 1)
                again = seed_places(hashes, named, first, count) > 1
                found.append((np.full(len(first), ids[low + row]), named[first].view(np.int64), same.view(np.int64), packed(first, count, again)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], names=["doc_id", "seed", "same", "span"])


def emit_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each text's listed runs, if any."""
    for batch in batches:
        data, offsets = utf8(batch.column(1))
        ids, seed, starts, parts = [], [], [], []
        for row in np.flatnonzero(batch.column(2).is_valid()).tolist():
            runs = batch.column(2)[row].values
            first, count = unpacked(runs.field("span").to_numpy())
            text = data[offsets[row] : offsets[row + 1]].tobytes()
            parts += [text[f : f + n + MATCH - 1] for f, n in zip(first.tolist(), count.tolist(), strict=True)]
            ids += [batch.column(0)[row].as_py()] * len(first)
            seed.append(runs.field("seed").to_numpy())
            starts.append(first)
        if ids:
            columns = [pa.array(ids, pa.int64()), pa.array(np.concatenate(seed)), pa.array(np.concatenate(starts)), pa.array(parts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "seed", "first", "data"])


def covered(first: np.ndarray, count: np.ndarray, size: int) -> np.ndarray:
    """Which bytes lie in the windows of the given runs."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, first + count + MATCH - 1, -1)
    return np.cumsum(change[:-1]) > 0


def cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each row without its repeated bytes, and what was removed."""
    for batch in batches:
        data, offsets = utf8(batch.column(1))
        kept, removed, spans = [], [], []
        for row in range(batch.num_rows):
            text, runs = data[offsets[row] : offsets[row + 1]], batch.column(2)[row]
            if runs.is_valid:
                out = covered(*unpacked(runs.values.to_numpy()), len(text))
                removed.append(int(out.sum()))
                spans.append(int(out[0]) + int((out[1:] & ~out[:-1]).sum()))
                text = text[~out]
            else:
                removed.append(0)
                spans.append(0)
            kept.append(text.tobytes())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(np.diff(offsets)),
                pa.array(removed, pa.int64()),
                pa.array(spans, pa.int64()),
                pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
                pa.array(kept, pa.binary()),
            ],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
        )


def repeated_windows(runs: DataFrame) -> DataFrame:
    """``doc_id`` and ``span`` of the windows of the given runs' bytes that also start earlier.

    Equal windows name the same seed, so after one shuffle by seed they are all in one place.
    """
    # A few bytes make many windows, so the partitions must not be merged by their size.
    dealt = runs.repartition(int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "seed")
    starts = F.sequence(F.lit(1), F.length("data") - (MATCH - 1))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.substring("data", i, MATCH)))
    windows = dealt.select("seed", "doc_id", "first", F.posexplode(hashes).alias("place", "window"))
    windows = windows.select("seed", "doc_id", "window", (F.col("first") + F.col("place")).alias("at"))
    nth = F.rank().over(Window.partitionBy("seed", "window").orderBy("doc_id", "at"))
    later = windows.withColumn("nth", nth).where("nth > 1")
    # Neighbours differ from their rank by the same number.
    row = F.dense_rank().over(Window.partitionBy("seed", "doc_id").orderBy("at"))
    joined = later.withColumn("stretch", F.col("at") - row).groupBy("seed", "doc_id", "stretch").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    return joined.select("doc_id", (F.shiftleft("first", 32) + 2 * (F.col("last") - F.col("first") + 1)).alias("span"))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and packed ``span`` of runs of windows that also start earlier."""
    runs = docs.mapInArrow(emit_runs, "doc_id bigint, seed bigint, same bigint, span bigint")
    nth = F.rank().over(Window.partitionBy("seed", "same").orderBy("doc_id", "span"))
    by_seed = Window.partitionBy("seed")
    met = runs.withColumn("nth", nth).withColumn("unlike", F.min("same").over(by_seed) != F.max("same").over(by_seed))
    # The first of its kind is open if it may share windows with another kind or with itself.
    open_seed = F.when(F.col("nth") == 1, F.col("seed")).alias("open_seed")
    found = saved(met.where("nth > 1 or unlike or span % 2 = 1").select("doc_id", "span", open_seed))

    open_ = found.where("open_seed is not null").groupBy("doc_id").agg(F.collect_list(F.struct(F.col("open_seed").alias("seed"), "span")).alias("runs"))
    parts = docs.join(open_, "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(emit_bytes, "doc_id bigint, seed bigint, first bigint, data binary")
    return found.where("open_seed is null").select("doc_id", "span").union(repeated_windows(parts))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Every document without the bytes of passages that stand earlier in the corpus.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes),
    ``kept`` (the remaining bytes, which may end inside a character) and ``kept_sha256``.
    Earlier means a smaller ``doc_id``, or an earlier start in the same text. Matches never
    cross documents and are judged on the texts as given. A null or short text loses nothing.
    Ids must be unique; other columns are not read.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    removed = repeated_runs(docs).groupBy("doc_id").agg(F.collect_list("span").alias("runs"))
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
    return docs.join(removed, "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(cut_texts, schema)
