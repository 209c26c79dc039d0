"""Word passages that stand more than once in a corpus, found by difference-cover anchors.

A window is ``WINDOW`` words in a row. Hashing every window of a corpus would be wasteful, so
only short anchors are hashed, at word positions whose remainder by ``PERIOD`` is in ``COVER``.
Every difference of two remainders occurs within the cover; two equal windows therefore have an
anchor at the same place inside both, wherever they stand in their texts. Windows are hashed
whole only around anchors that occur again, which extends those matches to the exact words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtables.llm.graph import saved
from streamtables.llm.ngram_model import words as split_words
from streamtables.llm.word_arrays import Words, runs, word_slabs

WINDOW = 35
#: A perfect difference cover: each of the 20 differences occurs exactly once.
PERIOD = 21
COVER = (3, 6, 7, 12, 14)
#: The longest anchor that every window holds at each of its first ``PERIOD`` words.
ANCHOR = WINDOW - PERIOD + 1


def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word position and hash of each text's anchors."""
    covered = np.isin(np.arange(PERIOD), COVER)
    for batch in batches:
        keys = batch.column(0).to_numpy()
        for words in word_slabs(batch.column(1)):
            at, hashes = runs(words, ANCHOR)
            place = at - words.row_starts[words.rows[at]]
            used = covered[place % PERIOD]
            columns = [keys[words.first + words.rows[at[used]]], place[used].astype(np.int32), hashes[used].view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "at", "anchor"])


def marked(words: Words, lists: pa.ListArray, before: int, after: int) -> np.ndarray:
    """Which words lie at most ``before`` words ahead of a listed position or ``after`` behind it."""
    cuts = lists.offsets.to_numpy()[words.first : words.first + len(words.row_starts)]
    rows = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
    at = words.row_starts[rows] + lists.values.to_numpy()[cuts[0] : cuts[-1]]
    change = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(change, np.maximum(at - before, words.row_starts[rows]), 1)
    np.add.at(change, np.minimum(at + after + 1, words.row_starts[rows + 1]), -1)
    return np.cumsum(change[:-1]) > 0


def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First word and hash of every window around a text's listed anchors."""
    for batch in batches:
        keys = batch.column(0).to_numpy()
        for words in word_slabs(batch.column(1)):
            near = marked(words, batch.column(2), PERIOD - 1, 0)
            at, hashes = runs(words, WINDOW)
            used = near[at]
            rows = words.rows[at[used]]
            columns = [keys[words.first + rows], (at[used] - words.row_starts[rows]).astype(np.int32), hashes[used].view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "at", "window"])


def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the words of its listed windows."""
    for batch in batches:
        for words in word_slabs(batch.column(1)):
            left, raw = ~marked(words, batch.column(2), 0, WINDOW - 1), words.data.tobytes()
            edges, kept, removed = words.row_starts.tolist(), [], []
            for first, last in zip(edges[:-1], edges[1:], strict=True):
                own = np.flatnonzero(left[first:last]) + first
                kept.append(b" ".join(raw[s:e] for s, e in zip(words.starts[own].tolist(), words.ends[own].tolist(), strict=True)).decode())
                removed.append(last - first - len(own))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(words.first, len(kept)), pa.array(kept, pa.string()), pa.array(removed, pa.int64())],
                names=["key", "cut_text", "cut_words"],
            )


def occurring_again(found: DataFrame, name: str) -> DataFrame:
    """The rows whose value in column ``name`` occurs more than once.

    Only counts are grouped, partly before the shuffle; the rows meet them in a merge join,
    which Spark splits where one value is very common.
    """
    again = found.groupBy(name).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    return found.join(again.hint("merge"), name)


def remove_shared_passages(documents: DataFrame) -> DataFrame:
    """Every document without the words of windows that also stand anywhere else.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining words parted by
    single spaces. Words are runs of other characters than ASCII white space. Windows never
    cross documents and are judged on the texts as given; all their copies go, the first
    included. Every row is a document of its own, so rows with the same text lose all their
    windows, whatever their ids. A null text counts as empty. Other columns are not read.

    Equal texts and equal windows are told by 64-bit hashes; equal texts are searched once. Column ``kept`` costs a further
    shuffle of the texts, so leave it out where its digest will do: ``kept_sha256``.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    found = texts.select("key", "text").mapInArrow(anchors, "key bigint, at int, anchor bigint")
    hits = occurring_again(found, "anchor").groupBy("key").agg(F.collect_set("at").alias("anchors"))
    single = texts.groupBy("key").agg(F.first("text").alias("text"))
    searched = saved(single.join(hits.hint("merge"), "key"))

    around = searched.mapInArrow(windows, "key bigint, at int, window bigint")
    shared = occurring_again(around, "window").groupBy("key").agg(F.collect_list("at").alias("windows"))
    parts = searched.select("key", "text").join(shared.hint("merge"), "key").mapInArrow(cut, "key bigint, cut_text string, cut_words bigint")
    parts = parts.select("key", "cut_text", "cut_words", F.sha2("cut_text", 256).alias("cut_sha256"))

    copied = texts.groupBy("key").agg(F.count("*").alias("copies")).where("copies > 1")
    own = F.array_join(split_words(F.col("text")), " ")
    whole = texts.select("doc_id", "key", F.size(split_words(F.col("text"))).cast("long").alias("n_words"), own.alias("own"), F.sha2(own, 256).alias("own_sha256"))
    all_gone = F.col("copies").isNotNull() & (F.col("n_words") >= WINDOW)
    return whole.join(copied.hint("merge"), "key", "left").join(parts.hint("merge"), "key", "left").select(
        "doc_id",
        "n_words",
        F.when(all_gone, F.col("n_words")).otherwise(F.coalesce("cut_words", F.lit(0))).alias("n_removed"),
        F.when(all_gone, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("cut_sha256", "own_sha256")).alias("kept_sha256"),
        F.when(all_gone, "").otherwise(F.coalesce("cut_text", "own")).alias("kept"),
    )
