"""Quality rules: surface counts of a text and its likeness to trusted text.

A document is rejected if it is too short or repeats itself too much, or if the trusted
n-gram model explains its words worse than the raw corpus model does, beyond a fixed
threshold. Only DataFrame expressions run, and scoring needs no shuffle: the fitted model is
one array of fixed size that every task reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtables.llm.ngram_model import fit_log_ratios, log_ratio, words

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
#: Lowest accepted sum of log ratios divided by the square root of the number of words. The
#: root keeps the spread of ordinary texts alike at every length, so that a few damning words
#: still count in a long text.
MIN_LIKENESS = -0.2
#: Largest number of trusted documents that the trusted model is fitted on.
TRUSTED_LIMIT = 20_000


def trusted_documents(labels: DataFrame, limit: int = TRUSTED_LIMIT) -> DataFrame:
    """Up to ``limit`` labelled documents of good quality that are not toxic.

    The same ones on every run: those whose hashed id is smallest.
    """
    good = labels.where((F.col("quality") == 1) & (F.col("toxic") == 0) & F.col("doc_id").isNotNull())
    return good.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def window_hashes(hashes: Column) -> Column:
    """One hash for each run of ``WINDOW`` words, by start."""
    starts = F.sequence(F.lit(1), F.size(hashes) - (WINDOW - 1))
    windows = F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, WINDOW)))
    return F.when(F.size(hashes) >= WINDOW, windows).otherwise(F.array().cast("array<bigint>"))


def repeated_starts(ranked: Column) -> Column:
    """Starts of the windows that occur twice or more; ``ranked`` holds (hash, start), sorted."""
    twice = F.filter(
        ranked,
        lambda s, k: F.coalesce(s["hash"] == F.get(ranked, k - 1)["hash"], F.lit(False))
        | F.coalesce(s["hash"] == F.get(ranked, k + 1)["hash"], F.lit(False)),
    )
    return F.sort_array(F.transform(twice, lambda s: s["start"]))


def covered_words(starts: Column) -> Column:
    """Words inside the windows that begin at the given sorted starts."""
    return F.aggregate(
        starts,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
        lambda seen, i: F.struct(
            (i + WINDOW).alias("end"), (seen["words"] + i + WINDOW - F.greatest(i, seen["end"])).alias("words")
        ),
        lambda seen: seen["words"],
    )


def quality_signals(docs: DataFrame, trusted: DataFrame, min_likeness: float = MIN_LIKENESS) -> DataFrame:
    """Every row of ``docs`` as the struct ``row``, with its counts and verdict beside it.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``likeness``, ``base_failed`` and ``kept``. A null or empty text has no words, so it is
    rejected. Repeated rows get the same verdict, and other columns are left alone, whatever
    their names.
    """
    text = F.coalesce(F.col("row.text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, BLANKS, "") != "")
    model = fit_log_ratios(docs, trusted)
    found = (
        docs.select(F.struct("*").alias("row"))
        .select(
            "row",
            F.transform(words(text), lambda w: F.xxhash64(w)).alias("hashes"),
            lines.alias("lines"),
            F.length(F.translate(text, BLANKS, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            model.scalar().alias("log_ratios"),
        )
        .select(
            "row",
            "word_chars",
            "n_symbols",
            F.size("hashes").cast("long").alias("n_words"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            (log_ratio(F.col("hashes"), F.col("log_ratios")) / F.sqrt(F.size("hashes") + F.lit(1))).alias("likeness"),
            window_hashes(F.col("hashes")).alias("windows"),
        )
        .withColumn(
            "ranked",
            F.when(
                F.size("windows") > F.size(F.array_distinct("windows")),
                F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("start")))),
            ).otherwise(F.array().cast("array<struct<hash:bigint,start:int>>")),
        )
        .withColumn("n_repeat_words", covered_words(repeated_starts(F.col("ranked"))).cast("long"))
        .drop("windows", "ranked")
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("likeness") >= min_likeness))


def accepted_documents(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, as they are.

    The verdict depends on a column that Spark may not move, so that it is worked out once,
    step by step, and not anew for each place where the filter would use it.
    """
    judged = quality_signals(docs, trusted).withColumn("turn", F.monotonically_increasing_id())
    return judged.where("kept and turn >= 0").select("row.*")
