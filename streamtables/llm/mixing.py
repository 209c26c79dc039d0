"""Mixing sources to target weights: fixed-length blocks of words, drawn shard by shard.

The words of each source form one long sequence, cut into blocks of equal length. Every output
shard draws how many of its slots each source fills; a source's slots then run through a
pseudorandom permutation of its blocks, a new one for each pass over the source. Documents
meet the slots by block number, so no text moves before it is known where it goes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtables.llm.ngram_model import words

BLOCK_WORDS = 128
SHARD_WORDS = 1 << 26
#: Each source is laid out in this many hashed runs, so that its running offsets are summed
#: in parallel, whatever its share of the documents.
RUNS = 4096


def capped_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """``total`` shared by weight; no share above ``most`` times its size, the excess reshared."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = min(total, most * sum(sizes))
    while open_:
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / weight >= most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else left * weights[i] / weight
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def slots_for(target: float, size: int, blocks: int) -> int:
    """How many blocks of a source come nearest to ``target`` words.

    A whole pass takes all its words; what is left goes by the mean words of a block.
    """
    return round(target * blocks / size) if size else 0


def shard_draws(slots: Sequence[int], shard_slots: int, seed: int) -> Iterator[tuple[int, int, int, int]]:
    """(shard, source, first slot of the source, slots) for every shard and source it draws.

    Each shard's counts are multinomial over what the sources have left, so the shares vary
    from shard to shard while every source ends on its total.
    """
    left, used = np.array(slots, np.int64), np.zeros(len(slots), np.int64)
    rng, shard = np.random.default_rng(seed), 0
    while left.sum():
        counts, wanted = np.zeros_like(left), min(shard_slots, int(left.sum()))
        while wanted:
            rest = left - counts
            counts += np.minimum(rng.multinomial(wanted, rest / rest.sum()), rest)
            wanted = min(shard_slots, int(left.sum())) - int(counts.sum())
        for source in np.flatnonzero(counts).tolist():
            yield shard, source, int(used[source]), int(counts[source])
        left, used, shard = left - counts, used + counts, shard + 1


def permuted(index: np.ndarray, size: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Where a keyed permutation of 0 to size - 1 sends each index (a Feistel network)."""
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(size, 2))).astype(np.uint64) + np.uint64(1)) // np.uint64(2)).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, open_ = index.astype(np.uint64), np.ones(len(index), bool)
    while open_.any():
        left, right = out[open_] >> half[open_], out[open_] & mask[open_]
        for turn in range(4):
            f = (right + np.uint64(turn + 1)) * np.uint64(0x9E3779B97F4A7C15) ^ seed[open_].astype(np.uint64)
            f = (f ^ (f >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((f ^ (f >> np.uint64(32))) & mask[open_])
        out[open_] = (left << half[open_]) | right
        open_ = out >= size.astype(np.uint64)
    return out.astype(np.int64)


def place_slots(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Block of each slot: pass k over a source uses the source's k-th permutation."""
    for f in frames:
        turn, at = f["index"] // f["blocks"], f["index"] % f["blocks"]
        block = permuted(at.to_numpy(), f["blocks"].to_numpy(), (f["source_no"] * 1_000_003 + turn).to_numpy())
        yield pd.DataFrame({"source_no": f["source_no"], "block": block, "shard": f["shard"], "slot": f["index"]})


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float],
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 7,
    with_text: bool = False,
) -> DataFrame:
    """Every piece of every document, with the output slots that take it.

    Sources, sorted by code point with null last, weigh ``weights`` in turn and share
    ``share`` times all words; none is repeated more than ``most`` times. A piece is the part
    of a document in one block: ``doc_id``, ``source``, ``size`` (words of the document),
    ``source_size``, ``target`` (words wanted from the source), ``source_no``, ``block``,
    ``first_word`` and ``words``, with ``text`` if asked for (words parted by single spaces).
    A piece has a row for each ``shard`` and ``slot`` taking it, or one with nulls there. Together,
    ``source_no``, ``run`` and ``place`` name the row of ``documents``.

    Documents without words have one empty piece. Repeated rows count as often as they occur.
    The same rows and seed give the same mix. The driver handles one row per source, and one
    per source and shard.
    """
    sized = documents.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"), *(["text"] if with_text else []))
    found = sorted(sized.groupBy("source").agg(F.sum("size").alias("size")).collect(), key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in found]
    targets = capped_targets(sizes, [weights[i % len(weights)] for i in range(len(found))], share * sum(sizes), most)
    blocks = [-(-n // BLOCK_WORDS) for n in sizes]
    slots = [slots_for(t, n, b) for t, n, b in zip(targets, sizes, blocks, strict=True)]

    spark = documents.sparkSession
    sources = spark.createDataFrame(
        [(i, r["source"], r["size"], float(t)) for i, (r, t) in enumerate(zip(found, targets, strict=True))],
        "source_no bigint, name string, source_size bigint, target double",
    )
    draws = spark.createDataFrame(
        [(h, s, a, n, blocks[s]) for h, s, a, n in shard_draws(slots, SHARD_WORDS // BLOCK_WORDS, seed)],
        "shard bigint, source_no bigint, first bigint, slots bigint, blocks bigint",
    )
    runs = draws.select("shard", "source_no", "blocks", "first", "slots", F.explode(F.expr("sequence(0, slots - 1, 65536)")).alias("from"))
    index = runs.repartition("shard", "source_no", "from").select(
        "shard", "source_no", "blocks", F.explode(F.expr("sequence(first + from, first + least(from + 65536, slots) - 1)")).alias("index")
    )
    placed = index.mapInPandas(place_slots, "source_no bigint, block bigint, shard bigint, slot bigint")

    numbered = sized.join(sources, F.col("source").eqNullSafe(F.col("name"))).drop("name").withColumn("run", F.pmod(F.xxhash64("doc_id"), F.lit(RUNS)))
    totals = numbered.groupBy("source_no", "run").agg(F.sum("size").alias("run_size"))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        "source_no", "run", F.coalesce(F.sum("run_size").over(before(Window.partitionBy("source_no").orderBy("run"))), F.lit(0)).alias("run_start")
    )
    order = Window.partitionBy("source_no", "run").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id", "size")
    laid = numbered.withColumn("inside", F.coalesce(F.sum("size").over(before(order)), F.lit(0))).withColumn("place", F.row_number().over(order))
    pieces = cut_pieces(laid.join(starts, ["source_no", "run"]), F.col("run_start") + F.col("inside"), with_text)
    # Slots grow with the corpus, so they are never sent to all tasks.
    return pieces.join(placed.hint("merge"), ["source_no", "block"], "left")


def cut_pieces(laid: DataFrame, start: Column, with_text: bool) -> DataFrame:
    """A row for each block that a document, starting at ``start`` in its source, reaches into."""
    last = F.greatest(F.col("start"), F.col("start") + F.col("size") - 1)
    blocks = F.sequence(F.floor(F.col("start") / BLOCK_WORDS), F.floor(last / BLOCK_WORDS))

    def piece(block: Column) -> Column:
        first = F.greatest(block * BLOCK_WORDS - F.col("start"), F.lit(0))
        count = F.greatest(F.least((block + 1) * BLOCK_WORDS - F.col("start"), F.col("size")) - first, F.lit(0))
        fields = [block.alias("block"), first.alias("first_word"), count.alias("words")]
        if with_text:
            fields.append(F.array_join(F.slice("split", (first + 1).cast("int"), count.cast("int")), " ").alias("text"))
        return F.struct(*fields)

    # The words are split once for each document, not for each of its pieces.
    whole = laid.withColumn("start", start).withColumn("split", words(F.col("text")) if with_text else F.lit(None))
    pieces = whole.withColumn("pieces", F.transform(blocks, piece))
    return pieces.select("doc_id", "source", "size", "source_size", "target", "source_no", "run", "place", F.inline("pieces"))
