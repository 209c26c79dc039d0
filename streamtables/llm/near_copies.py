"""Near copies by Order MinHash: texts that share most of their word runs in the same order.

Every run of five words is a k-mer, labelled with how often it has occurred before in its
text. The hash range of the k-mers is divided into bands; in each band the smallest few are
sampled and kept in text order, and equal samples make two texts candidates. Candidates are
verified by aligning their k-mers within a diagonal band.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtables.llm.graph import connected_groups, saved
from streamtables.llm.word_arrays import ALPHANUMERIC, SLAB_BYTES, Words, mix, runs, word_slabs

KMER_WORDS = 5
SIMILARITY = 0.8
BAND_BITS = 4
SAMPLED = 3
#: K-mers by which each text of a bucket with several groups is compared again.
SINGLE = 64
#: The hash range is cut into so many parts for the profile of a text.
PROFILE_BITS = 512
#: Most texts, and about as many k-mers, that one verification task holds beside their pivot.
CHUNK = 200
CHUNK_KMERS = 2_000_000


def labelled_kmers(words: Words, k: int = KMER_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every k-mer in text order; repeats within a row get hashes of their own."""
    at, hashes = runs(words, k)
    rows = words.rows[at]
    order = np.argsort(hashes ^ mix(rows.astype(np.uint64)), kind="stable")
    h, r = hashes[order], rows[order]
    new = np.ones(len(order), bool)
    new[1:] = (h[1:] != h[:-1]) | (r[1:] != r[:-1])
    firsts = np.flatnonzero(new)
    occurrence = np.empty(len(order), np.uint64)
    occurrence[order] = np.arange(len(order)) - np.repeat(firsts, np.diff(np.append(firsts, len(order))))
    again = occurrence > 0
    hashes[again] = mix(hashes[again] + occurrence[again])
    return rows, hashes


def ordered_samples(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and key of each band that holds k-mers: its smallest few, hashed in text order."""
    if not len(rows):
        return rows, hashes
    order = np.argsort((rows.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    band = (rows[order] << BAND_BITS) | (hashes[order] >> np.uint64(64 - BAND_BITS)).astype(np.int64)
    firsts = np.flatnonzero(np.concatenate([[True], band[1:] != band[:-1]]))
    rank = np.arange(len(band)) - np.repeat(firsts, np.diff(np.append(firsts, len(band))))
    picked = order[rank < SAMPLED]
    band = band[rank < SAMPLED]
    by_place = np.lexsort((picked, band))
    picked, band = picked[by_place], band[by_place]
    firsts = np.flatnonzero(np.concatenate([[True], band[1:] != band[:-1]]))
    place = np.arange(len(band)) - np.repeat(firsts, np.diff(np.append(firsts, len(band))))
    keys = np.add.reduceat(mix(hashes[picked] + place.astype(np.uint64)), firsts)
    return band[firsts] >> BAND_BITS, mix(keys + (band[firsts] & ((1 << BAND_BITS) - 1)).astype(np.uint64))


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """K-mers aligned in order, as a share of all k-mers of both texts; 0 if surely below ``least``.

    Labelled k-mers are unique within a text, so an alignment is an increasing chain of their
    positions. Pairs of positions too far from the diagonal cannot be part of one that
    reaches ``least`` and are left out.
    """
    total = len(a) + len(b)
    if not len(a) or not len(b) or min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    width = total - 2 * int(np.ceil(least * total / (1 + least)))
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= width
    chain = j[near][np.argsort(i[near])]
    if (1 + least) * len(chain) < least * total:
        return 0.0
    if not np.all(chain[1:] > chain[:-1]):
        tails: list[int] = []
        for x in chain.tolist():
            at = bisect_left(tails, x)
            tails[at : at + 1] = [x]
        chain = tails
    return len(chain) / (total - len(chain))


def profiles(rows: np.ndarray, hashes: np.ndarray, texts: int) -> np.ndarray:
    """One line for each text: its number of k-mers, then for each part of the hash range a bit, whether that number is odd there."""
    part = (hashes >> np.uint64(64 - PROFILE_BITS.bit_length() + 1)).astype(np.int64)
    counts = np.bincount(rows * PROFILE_BITS + part, minlength=texts * PROFILE_BITS).reshape(texts, PROFILE_BITS)
    return np.column_stack([counts.sum(axis=1), np.packbits((counts & 1).astype(np.uint8), axis=1).view(np.int64)])


def can_be_similar(a: Column, b: Column) -> Column:
    """False only if the profiles show that two texts differ in too many k-mers.

    Each k-mer that only one of them has changes one bit, so they differ in at least as many
    k-mers as bits.
    """
    bits = sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(1, 1 + PROFILE_BITS // 64)), F.lit(0))
    most = (a[0] + b[0]) * ((1 - SIMILARITY) / (1 + SIMILARITY)) + 1e-6
    return (F.abs(a[0] - b[0]) <= most) & (bits <= most)


def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Id, digest of the word sequence, band keys and profile of each text that has words."""
    for batch in batches:
        for words in word_slabs(batch.column(1), ALPHANUMERIC, lower=True):
            kmers = labelled_kmers(words)
            rows, keys = ordered_samples(*kmers)
            kept = np.flatnonzero(np.diff(words.row_starts))
            cuts = np.append(np.searchsorted(rows, kept), len(rows)).astype(np.int32)
            lines = profiles(*kmers, len(words.row_starts) - 1)[kept]
            digests = [
                hashlib.blake2b(words.hashes[words.row_starts[r] : words.row_starts[r + 1]].tobytes(), digest_size=16).digest() for r in kept
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(kept + words.first)),
                    pa.array(digests, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(cuts), pa.array(keys.view(np.int64))),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(kept) + 1, dtype=np.int32) * lines.shape[1]), pa.array(lines.ravel())),
                ],
                names=["doc_id", "digest", "keys", "profile"],
            )


def single_kmers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest k-mers of each text, one to a row."""
    for batch in batches:
        for words in word_slabs(batch.column(1), ALPHANUMERIC, lower=True):
            rows, hashes = labelled_kmers(words)
            order = np.lexsort((hashes, rows))
            rows, hashes = rows[order], hashes[order]
            least = np.arange(len(rows)) - np.searchsorted(rows, rows) < SINGLE
            ids = batch.column(0).take(pa.array(rows[least] + words.first))
            yield pa.RecordBatch.from_arrays([pa.array(hashes[least].view(np.int64)), ids], names=["key", "id"])


def spread_kmers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The k-mers of each text, once for every chunk of comparisons that it takes part in."""
    for batch in batches:
        chunks = batch.column(2)
        for words in word_slabs(batch.column(1), ALPHANUMERIC, lower=True):
            rows, hashes = labelled_kmers(words)
            cuts = np.searchsorted(rows, np.arange(len(words.row_starts)))
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            for r in range(len(words.row_starts) - 1):
                wanted, own = chunks[words.first + r].as_py(), short[cuts[r] : cuts[r + 1]].tobytes()
                most = max(1, SLAB_BYTES // max(1, len(own)))  # a long text is repeated in several batches
                for part in (wanted[i : i + most] for i in range(0, len(wanted), most)):
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([c["pivot"] for c in part], pa.int64()),
                            pa.array([c["chunk"] for c in part], pa.int64()),
                            pa.array([batch.column(0)[words.first + r].as_py()] * len(part), pa.int64()),
                            pa.array([own] * len(part), pa.binary()),
                        ],
                        names=["pivot", "chunk", "doc_id", "kmers"],
                    )


def verify_chunk(key: tuple, table: pa.Table) -> pa.Table:
    """Links between a pivot and the texts of its chunk that align well enough."""
    pivot = key[0].as_py()
    texts = [(i, np.frombuffer(k, np.uint32)) for i, k in zip(table["doc_id"].to_pylist(), table["kmers"].to_pylist(), strict=True)]
    pivots = [k for i, k in texts if i == pivot]
    found = [i for i, k in texts if i != pivot and any(aligned_similarity(p, k) >= SIMILARITY for p in pivots)]
    return pa.table({"a": pa.array([pivot] * len(found), pa.int64()), "b": pa.array(found, pa.int64())})


def verified_links(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs of ``pivot`` and ``member`` whose texts are similar enough, as ``a`` and ``b``.

    ``kmers`` is the number of k-mers of a pair's member.
    """
    chunks = F.floor(F.greatest(F.count("*") / CHUNK, F.sum("kmers") / CHUNK_KMERS)) + 1
    dealt = pairs.join(pairs.groupBy("pivot").agg(chunks.alias("chunks")), "pivot")
    dealt = dealt.select("pivot", "member", F.pmod(F.xxhash64("member"), "chunks").alias("chunk"))
    roles = (
        dealt.select(F.col("member").alias("id"), "pivot", "chunk")
        .union(dealt.select(F.col("pivot").alias("id"), "pivot", "chunk").distinct())
        .groupBy("id")
        .agg(F.collect_list(F.struct("pivot", "chunk")).alias("chunks"))
    )
    texts = docs.join(roles, F.col("doc_id") == F.col("id")).select("doc_id", "text", "chunks")
    spread = texts.mapInArrow(spread_kmers, "pivot bigint, chunk bigint, doc_id bigint, kmers binary")
    return spread.groupBy("pivot", "chunk").applyInArrow(verify_chunk, "a bigint, b bigint")


def central_pairs(buckets: DataFrame, traits: DataFrame) -> DataFrame:
    """Each text beside the most central one of its bucket: ``member``, ``pivot`` and the member's ``kmers``.

    The most central text shares most buckets with others; usually it is the original that they
    were copied from. Texts of its own group and those that can't be similar are left out. There
    are never more pairs than rows of ``buckets`` (``key, id, weight, group``), however large a
    bucket is. ``traits`` has the ``profile`` of each ``id``.
    """
    centre = F.max_by(F.struct("id", "group"), F.struct("weight", "id")).alias("centre")
    centres = buckets.groupBy("key").agg(centre, F.count("*").alias("n")).where("n > 1")
    met = buckets.join(centres, "key").where(F.col("group") != F.col("centre.group"))
    pairs = met.select(F.col("centre.id").alias("pivot"), F.col("id").alias("member")).distinct()
    its = traits.select(F.col("id").alias("pivot"), F.col("profile").alias("its"))
    own = traits.select(F.col("id").alias("member"), F.col("profile").alias("own"))
    return pairs.join(its, "pivot").join(own, "member").where(can_be_similar(F.col("own"), F.col("its"))).groupBy("pivot", "member").agg(F.max(F.col("own")[0]).alias("kmers"))


def near_copy_groups(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``group`` of every document: the smallest id among its near copies.

    Texts with the same words count as one from the start, so large groups of exact copies
    cost one comparison. In each band bucket, texts are compared with the most central one.
    Texts often share a bucket only for a passage that is common in the corpus, and then the
    bucket still holds several groups. Its texts are dealt anew by ``SINGLE`` k-mers each, of
    which those outside the passage bring near copies together, and compared with the most
    central text there. So a text is compared at most once for each of its bands and k-mers,
    and the work never grows with the square of a bucket.

    Case and punctuation are ignored. Texts under five words are grouped only with texts of
    the same words; a null text or one without words is alone in its group. A null ``doc_id``
    has a null group. Rows with the same id count as one document, with the links of all.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = saved(docs.where("doc_id is not null and text is not null").mapInArrow(sketch, "doc_id bigint, digest binary, keys array<bigint>, profile array<bigint>"))
    firsts = saved(sketches.groupBy("digest").agg(F.min("doc_id").alias("id")))
    single = sketches.join(firsts.withColumnRenamed("digest", "own"), (F.col("doc_id") == F.col("id")) & (F.col("digest") == F.col("own")))
    found = single.select(F.explode(F.array_distinct("keys")).alias("key"), "id").distinct()
    buckets = saved(found.join(found.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"), "key"))
    weights = buckets.groupBy("id").agg(F.sum("size").alias("weight"))
    traits = saved(single.select("id", "profile").distinct().join(weights, "id"))
    weights = traits.select("id", "weight").distinct()

    texts = docs.where("text is not null")
    compared = saved(central_pairs(buckets.join(weights, "id").select("key", "id", "weight", F.col("id").alias("group")), traits))
    links = saved(verified_links(texts, compared))

    groups = connected_groups(links)
    placed = buckets.join(groups, "id", "left").select("key", "id", F.coalesce("group", "id").alias("group"))
    mixed = placed.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("key")
    unsettled = saved(placed.join(mixed, "key").select("id", "group").distinct().join(weights, "id"))
    left = saved(texts.join(unsettled.select("id").distinct(), F.col("doc_id") == F.col("id")).select("doc_id", "text"))
    dealt = left.mapInArrow(single_kmers, "key bigint, id bigint")
    more = saved(central_pairs(dealt.join(unsettled, "id"), traits).join(compared, ["pivot", "member"], "left_anti"))
    links = links.union(saved(verified_links(left, more)))

    same = sketches.select("digest", "doc_id").join(firsts, "digest").where("doc_id <> id").select(F.col("id").alias("a"), F.col("doc_id").alias("b"))
    groups = connected_groups(links.union(same))
    return documents.select("doc_id").join(groups, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", F.coalesce("group", F.col("doc_id").cast("long")).alias("group")
    )
