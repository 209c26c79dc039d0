"""Hashed n-gram models of trusted and raw text, and their log-likelihood ratio per text.

Both models are multinomials over hashed single words and word pairs. The trusted model is
shrunk towards the raw one, so an n-gram that is too rare to judge has a ratio near zero.
Everything here is DataFrame expressions; the fitted model is one array of ``SLOTS`` numbers,
whatever the size of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK = r"[\x20\x09-\x0D]+"
WORD_SLOTS = 1 << 18
PAIR_SLOTS = 1 << 16
SLOTS = WORD_SLOTS + PAIR_SLOTS
#: Pseudo-counts that pull a slot's ratio towards zero; pairs share slots, so they need more.
WORD_PRIOR = 2.0
PAIR_PRIOR = 200.0

#: A slot seen less often says more about the one text it stands in than about either corpus.
LEAST_SEEN = 10


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), BLANK), lambda w: w != "")


def word_hashes(text: Column) -> Column:
    return F.transform(words(text), lambda w: F.xxhash64(w))


def slots(hashes: Column) -> Column:
    """Model slots of a text's words and word pairs, given its word hashes."""
    single = F.transform(hashes, lambda h: F.pmod(h, F.lit(WORD_SLOTS)).cast("int"))
    pairs = F.zip_with(
        hashes,
        F.slice(hashes, 2, F.greatest(F.size(hashes), F.lit(1))),
        lambda a, b: (F.lit(WORD_SLOTS) + F.pmod(F.xxhash64(a, b), F.lit(PAIR_SLOTS))).cast("int"),
    )
    return F.concat(single, F.slice(pairs, 1, F.greatest(F.size(hashes) - 1, F.lit(0))))


def fit_log_ratios(docs: DataFrame, trusted: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row with ``log_ratios``, an array of ``SLOTS`` values of log(trusted / raw).

    The raw counts cover every row of ``docs``; the trusted counts those whose ``key`` is in
    ``trusted``, a table the caller bounds (it is broadcast). A slot that is hardly seen has ratio 0,
    and so has every slot if no trusted row has text.
    """
    known = F.broadcast(trusted.select(F.col(key).alias("trusted_key")).where(F.col(key).isNotNull()).distinct())
    seen = (
        docs.select(F.col(key).alias("key"), word_hashes(F.col(text)).alias("hashes"))
        .join(known, F.col("key") == F.col("trusted_key"), "left")
        .select(F.explode(slots(F.col("hashes"))).alias("slot"), F.col("trusted_key").isNotNull().cast("long").alias("good"))
        .groupBy("slot")
        .agg(F.count("*").alias("raw"), F.sum("good").alias("good"))
    )
    every = docs.sparkSession.range(SLOTS).select(F.col("id").cast("int").alias("slot"), F.lit(0).alias("raw"), F.lit(0).alias("good"))
    # Exactly SLOTS rows reach the last aggregate, whatever the corpus holds.
    dense = seen.unionByName(every).groupBy("slot").agg(F.sum("raw").alias("raw"), F.sum("good").alias("good"))
    gathered = dense.agg(
        F.greatest(F.sum("raw"), F.lit(1)).alias("all_raw"),
        F.sum("good").alias("all_good"),
        F.sort_array(F.collect_list(F.struct("slot", "raw", "good"))).alias("counts"),
    )
    share = F.col("all_good") / F.col("all_raw")
    prior = lambda c: F.when(c["slot"] < WORD_SLOTS, WORD_PRIOR).otherwise(PAIR_PRIOR)
    ratio = lambda c: F.log((c["good"] + prior(c)) / (c["raw"] * share + prior(c)))
    return gathered.select(
        F.transform("counts", lambda c: F.when(c["raw"] < LEAST_SEEN, 0.0).otherwise(ratio(c))).alias("log_ratios")
    )


def log_ratio(hashes: Column, log_ratios: Column) -> Column:
    """Sum of the log ratios over a text's words and word pairs, given its word hashes."""
    return F.aggregate(slots(hashes), F.lit(0.0), lambda total, slot: total + F.get(log_ratios, slot))
