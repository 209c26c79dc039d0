"""Importance resampling: choosing the raw documents that read most like a target corpus.

The importance of a document is the ratio of two hashed n-gram models, one of trusted target
text and one of the whole raw corpus. Adding Gumbel noise to its logarithm and keeping the k
largest sums draws k documents without replacement, each with odds in proportion to its
importance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtables.llm.graph import saved
from streamtables.llm.ngram_model import fit_log_ratios, log_ratio, word_hashes

#: Divides the noise: how closely the sample follows the ratios. 1 samples in proportion.
SHARPNESS = 8.0
BINS = 4096
#: A range of keys with no more rows than this is sorted on the driver.
LAST_BIN = 10_000


def gumbel(seed: int, *columns: str) -> Column:
    """Standard Gumbel noise that depends on nothing but the seed and the columns."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) + 0.5) / float(1 << 53)
    return -F.log(-F.log(uniform))


def kth_largest(keys: DataFrame, k: int) -> float | None:
    """The k-th largest ``key``, found by counting in ever finer bins; None if there are fewer.

    Only bin counts reach the driver, and in the end the keys of one small bin.
    """
    span = keys.agg(F.min("key").alias("low"), F.max("key").alias("high"), F.count("key").alias("n")).first()
    if k > span["n"] or k < 1:
        return None
    low, high = span["low"], span["high"]
    while True:
        inside = keys.where((F.col("key") >= low) & (F.col("key") <= high))
        width = (high - low) / BINS
        if width <= 0 or low + width == low:
            return high
        bin_ = F.least(F.floor((F.col("key") - low) / width), F.lit(BINS - 1)).alias("bin")
        bins = inside.groupBy(bin_).agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")).collect()
        for b in sorted(bins, key=lambda b: -b["bin"]):
            if k <= b["n"]:
                break
            k -= b["n"]
        low, high = b["low"], b["high"]
        if b["n"] <= LAST_BIN:
            found = keys.where((F.col("key") >= low) & (F.col("key") <= high)).select("key").collect()
            return sorted((r["key"] for r in found), reverse=True)[k - 1]


def importance_sample(documents: DataFrame, trusted: DataFrame, share: float, sharpness: float = SHARPNESS, seed: int = 11) -> DataFrame:
    """``share`` of the documents, drawn by importance: ``doc_id``, ``log_importance``, ``key``.

    ``trusted`` holds the ``doc_id`` of target documents, a table that the caller bounds. The
    log ratio of a text is divided by the square root of its words, so that long texts are not
    drawn or lost for their length alone. Texts without words are never drawn, and a share of less
    than half a row draws nothing. Rows that agree
    in id and text share their fate. The same rows and seed give the same sample.
    """
    scored = documents.select("doc_id", "text", word_hashes(F.col("text")).alias("hashes"), fit_log_ratios(documents, trusted).scalar().alias("log_ratios"))
    weight = log_ratio(F.col("hashes"), F.col("log_ratios")) / F.sqrt(F.size("hashes"))
    keys = saved(
        scored.where(F.size("hashes") > 0)
        .select("doc_id", weight.alias("log_importance"), gumbel(seed, "doc_id", "text").alias("noise"))
        .select("doc_id", "log_importance", (F.col("log_importance") + F.col("noise") / sharpness).alias("key"))
    )
    wanted = round(share * documents.count())
    least = kth_largest(keys, wanted)
    if least is None:
        return keys if wanted > 0 else keys.limit(0)
    return keys.where(F.col("key") >= F.lit(least))
