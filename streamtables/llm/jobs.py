"""The corpus operators applied to the tables of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.llm import (
    benchmark_leaks,
    importance_sample,
    lexical_search,
    license_templates,
    mixing,
    near_copies,
    quality_rules,
    repeated_spans,
    shared_passages,
    surrogates,
    warc,
    whitening,
)
from streamtables.session import run_dir

#: Weights of the sources in a mix, by code point order, repeated from the start as needed.
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surface counts, likeness to trusted text and verdict of every document."""
    trusted = quality_rules.trusted_documents(table(spark, data_dir, "labels"))
    signals = quality_rules.quality_signals(table(spark, data_dir, "documents"), trusted)
    return signals.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "likeness"
    )


def importance_sample_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sample of the documents by their likeness to trusted ones.

    It is as large as the share of labelled documents that are trusted.
    """
    labels = table(spark, data_dir, "labels")
    good = F.coalesce((F.col("quality") == 1) & (F.col("toxic") == 0), F.lit(False))
    share = labels.agg(F.avg(good.cast("double")).alias("share")).first()["share"] or 0.0
    trusted = quality_rules.trusted_documents(labels)
    return importance_sample.importance_sample(table(spark, data_dir, "documents"), trusted, share)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and templates found in every document."""
    return license_templates.scan_licenses(table(spark, data_dir, "documents"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_copies.near_copy_groups(table(spark, data_dir, "documents"))


def surrogate_texts(spark: SparkSession, data_dir: str, key: str = "corpus-key") -> DataFrame:
    """Every document with its personal data replaced by surrogates made with ``key``."""
    return surrogates.replace_personal_data(table(spark, data_dir, "documents"), key).select("doc_id", "text", "replaced")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of all sources takes."""
    pieces = mixing.mix_sources(table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    taken = F.sum(F.when(F.col("slot").isNotNull(), F.col("words")).otherwise(0)).alias("taken")
    by_document = pieces.groupBy("source_no", "run", "place", "doc_id", "size", "source_size", "target").agg(taken)
    return by_document.select("doc_id", "size", "source_size", "target", "taken")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as it is read back from web archives written to the shared work folder."""
    path = run_dir(spark, "archives")
    warc.write_archives(table(spark, data_dir, "pages"), path)
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)", 1).try_cast("long")
    return warc.read_archives(spark, path).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        F.coalesce(F.sha2("payload", 256), F.substring_index("digest", ":", -1)).alias("payload_digest"),
        F.col("type").alias("record_type"),
        page("refers_to").alias("refers_to"),
    )


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the place and similarity of each."""
    return benchmark_leaks.benchmark_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated passages leaves of every document."""
    return repeated_spans.remove_repeats(table(spark, data_dir, "documents")).drop("kept")


def without_shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the word passages that stand elsewhere too."""
    return shared_passages.remove_shared_passages(table(spark, data_dir, "documents")).drop("kept")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.ranked_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on its whitened components, a row for each component."""
    vectors = table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), whitening.fixed_point(F.col("embedding")).alias("x"))
    found = whitening.whiten(vectors)
    values = F.arrays_zip("whitened", "explained")
    return found.select(F.col("id").alias("vec_id"), "n", "deviation", "identity_error", F.posexplode(values).alias("place", "value")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        "deviation",
        "value.whitened",
        "value.explained",
        "identity_error",
    )
