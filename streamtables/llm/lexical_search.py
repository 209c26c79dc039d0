"""Ranked word search of a set of queries over all documents, with geometric blocks.

The documents are held as sparse vectors: what each of their words adds to the score of a query
that asks for it. Every task indexes its documents a slab at a time. A word's posting list is
clustered by the likeness of its documents, and each block keeps the largest value of every
coordinate among them. The sum of those maxima over a query's words is the most that any document
of the block can score, so a block is skipped only if that is less than the query's tenth best
score so far. Nothing is pruned otherwise, and the ranking is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtables.llm.graph import saved
from streamtables.llm.word_arrays import ALPHANUMERIC, word_slabs

TOP = 10
#: Queries are searched together as long as they hold no more different words than this.
VOCABULARY = 8192
#: Numbers in a slab's table of documents by words (8 bytes each).
SLAB_CELLS = 1 << 22
BLOCK_DOCUMENTS = 16


def distinct_words(texts: pa.Array) -> list[np.ndarray]:
    """Hashes of the different words of each text, letters A-Z in lower case."""
    out = []
    for words in word_slabs(texts, ALPHANUMERIC, lower=True):
        out += [np.unique(words.hashes[a:b]) for a, b in zip(words.row_starts[:-1], words.row_starts[1:], strict=True)]
    return out


def query_slices(queries: DataFrame) -> Iterator[tuple[list, list[np.ndarray], np.ndarray]]:
    """Ids, words and joint vocabulary of the queries, in slices of a bounded vocabulary.

    The queries pass through the driver one after the other.
    """
    ids, asked, known = [], [], np.zeros(0, np.uint64)
    for row in queries.toLocalIterator():
        (own,) = distinct_words(pa.array([row[1]], pa.string()))
        joint = np.union1d(known, own)
        if ids and len(joint) > VOCABULARY:
            yield ids, asked, known
            ids, asked, joint = [], [], own
        ids, asked, known = [*ids, row[0]], [*asked, own], joint
    if ids:
        yield ids, asked, known


def word_vectors(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id``, ``n`` (words), ``terms`` (places in the vocabulary) and ``tf`` of each document."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slabs(batch.column(1), ALPHANUMERIC, lower=True):
                term = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
                asked = vocabulary[term] == words.hashes
                cell, tf = np.unique(words.rows[asked] * len(vocabulary) + term[asked], return_counts=True)
                size = np.diff(words.row_starts)
                cuts = pa.array(np.searchsorted(cell, np.arange(len(size) + 1) * len(vocabulary)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(words.first, len(size)),
                        pa.array(size),
                        pa.ListArray.from_arrays(cuts, pa.array((cell % len(vocabulary)).astype(np.int32))),
                        pa.ListArray.from_arrays(cuts, pa.array(tf)),
                    ],
                    names=["doc_id", "n", "terms", "tf"],
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id bigint, n bigint, terms array<int>, tf array<bigint>")


@dataclass
class Postings:
    """One word's documents in blocks of like ones, and each block's largest coordinates."""

    rows: np.ndarray
    starts: np.ndarray
    largest: np.ndarray


@dataclass
class Slab:
    """The scores that some documents get for each word of the vocabulary."""

    scores: np.ndarray
    lists: dict[int, Postings] = field(default_factory=dict)

    def postings(self, term: int, coordinates: np.ndarray) -> Postings:
        """The posting list of a word, clustered when it is first asked for.

        Evenly spread documents of the list serve as centres; each of the others joins the one
        it has the largest inner product with. Only the given coordinates are summarised.
        """
        if term not in self.lists:
            rows = np.flatnonzero(self.scores[:, term])
            own = self.scores[np.ix_(rows, coordinates)]
            centres = own[:: BLOCK_DOCUMENTS]
            cluster = np.argmax(own @ (centres / np.maximum(np.linalg.norm(centres, axis=1), 1)[:, None]).T, axis=1) if len(rows) else rows
            order = np.argsort(cluster, kind="stable")
            starts = np.flatnonzero(np.diff(cluster[order], prepend=-1))
            largest = np.zeros((len(starts), self.scores.shape[1]))
            if len(rows):
                largest[:, coordinates] = np.maximum.reduceat(own[order], starts)
            self.lists[term] = Postings(rows[order], starts, largest)
        return self.lists[term]


def best_rows(slab: Slab, terms: np.ndarray, least: float, most: np.ndarray, coordinates: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Documents of the slab that may belong to a query's best, and their scores.

    Lists are opened from the word that can add most to the one that can add least. What only
    the unopened words can add is a bound for all documents that stand in no opened list.
    """
    seen = np.zeros(len(slab.scores), bool)
    order = terms[np.argsort(-most[terms], kind="stable")]
    rest = most[order].sum() - np.cumsum(most[order])
    found, scores = np.zeros(0, np.int64), np.zeros(0)
    for term, further in zip(order.tolist(), rest.tolist(), strict=True):
        lists = slab.postings(term, coordinates[term])
        if len(lists.rows):
            promising = lists.largest[:, terms].sum(axis=1) >= max(least, 1.0)
            rows = lists.rows[np.repeat(promising, np.diff(np.append(lists.starts, len(lists.rows))))]
            rows = rows[~seen[rows]]
            seen[rows] = True
            found = np.concatenate([found, rows])
            scores = np.concatenate([scores, slab.scores[np.ix_(rows, terms)].sum(axis=1)])
            if len(found) >= TOP:
                least = max(least, float(np.partition(scores, -TOP)[-TOP]))
        if further < least:
            break
    good = scores >= max(least, 1.0)
    return found[good], scores[good]


def search(vectors: DataFrame, ids: list, asked: list[np.ndarray], weights: np.ndarray, length: np.ndarray) -> DataFrame:
    """The best documents of every task for each query: ``item_id``, ``doc_id`` and ``score``."""
    total, documents = length
    width = len(weights)
    coordinates = [np.zeros(0, np.int64)] * width
    for terms in asked:
        for t in terms.tolist():
            coordinates[t] = np.union1d(coordinates[t], terms)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, bool)) for _ in ids]
        step = max(1, SLAB_CELLS // width)
        for batch in batches:
            for first in range(0, batch.num_rows, step):
                part = batch.slice(first, step)
                size = part.column(1).to_numpy()
                rows = np.repeat(np.arange(part.num_rows), np.diff(part.column(2).offsets.to_numpy()))
                terms, tf = part.column(2).flatten().to_numpy(), part.column(3).flatten().to_numpy()
                damp = 100 - 90 + (90 * size * documents) // max(total, 1)
                scores = np.zeros((part.num_rows, width))
                # All values are whole and far below 2^53, so sums of doubles are exact.
                scores[rows, terms] = weights[terms] * ((1_000_000_000 * tf) // (1000 * tf + 8 * damp[rows]))
                slab, most = Slab(scores), scores.max(axis=0, initial=0.0)
                names, nameless = part.column(0).fill_null(0).to_numpy(), part.column(0).is_null().to_numpy(zero_copy_only=False)
                for k, asked_terms in enumerate(asked):
                    doc, value, null = best[k]
                    least = float(value.min()) if len(value) == TOP else 0.0
                    found, value_found = best_rows(slab, asked_terms, least, most, coordinates)
                    doc, value, null = np.append(doc, names[found]), np.append(value, value_found), np.append(null, nameless[found])
                    top = np.lexsort((doc, null, -value))[:TOP]
                    best[k] = doc[top], value[top], null[top]
        counts = [len(b[0]) for b in best]
        columns = [np.concatenate([b[i] for b in best]) for i in range(3)]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([i for i, c in zip(ids, counts, strict=True) for _ in range(c)], pa.int64()),
                pa.array(columns[0], pa.int64(), mask=columns[2]),
                pa.array(columns[1].astype(np.int64)),
            ],
            names=["item_id", "doc_id", "score"],
        )

    return vectors.mapInArrow(rank, "item_id bigint, doc_id bigint, score bigint")


def ranked_documents(documents: DataFrame, queries: DataFrame) -> DataFrame:
    """The ten best documents for each query: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``queries`` has the columns ``item_id`` and ``text``. Words are runs of ASCII letters and
    digits and of all other non-ASCII characters; only A-Z lose their case. A word counts once
    for a query, and more for a document the rarer it is in the corpus, the more often it stands
    there and the shorter the document is. All of it is whole-number arithmetic.

    Documents that score 0 are never returned, so a query without words, or with unknown ones,
    has no rows. Equal scores go by ascending ``doc_id``, null last. Rows are documents of their
    own even if they repeat. Queries with equal ids share one ranking, where a document may stand
    once for each of them. Other columns are not read.

    Queries may be many: they are searched in slices whose joint vocabulary is bounded, each
    slice against all documents.
    """
    spark, found = documents.sparkSession, None
    for ids, asked, vocabulary in query_slices(queries.select(F.col("item_id").cast("long"), "text")):
        if not len(vocabulary):
            continue
        vectors = saved(word_vectors(documents, vocabulary))
        size = vectors.agg(F.count(F.when(F.col("n") > 0, 1)).alias("documents"), F.sum("n").alias("words")).first()
        df = np.zeros(len(vocabulary), np.int64)
        for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            df[row["term"]] = row["count"]
        weights = np.floor(1000 * np.log((2 * size["documents"] + 2) / (2 * df + 1))).astype(np.int64)
        asked = [np.searchsorted(vocabulary, a) for a in asked]
        part = search(vectors, ids, asked, weights, (size["words"] or 0, size["documents"]))
        found = part if found is None else found.union(part)
    if found is None:
        found = spark.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP).select("item_id", "rank", "doc_id", "score")
