"""From raw documents to a training mix: filter, deduplicate, decontaminate, protect, mix.

Each stage takes the documents that its predecessor kept. All but the last return documents
again, with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtables.llm import jobs
from streamtables.llm.benchmark_leaks import benchmark_leaks
from streamtables.llm.mixing import mix_sources
from streamtables.llm.near_copies import near_copy_groups
from streamtables.llm.quality_rules import accepted_documents, trusted_documents
from streamtables.llm.surrogates import replace_personal_data
from streamtables.session import run_dir

SURROGATE_KEY = "corpus-key"


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return accepted_documents(docs, trusted_documents(jobs.table(spark, sf_dir, "labels")))


def keyed(docs: DataFrame) -> DataFrame:
    """The rows as the struct ``row``, each with a ``key`` made from its id and text."""
    return docs.select(F.struct("*").alias("row")).withColumn("key", F.xxhash64("row.doc_id", "row.text"))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Rows are told apart by id and text, so other texts with the same id or none are documents of
    their own. One without an id stays only if no near copy has one. All null texts stay.
    """
    rows = keyed(docs.where("text is not null"))
    groups = near_copy_groups(rows.select(F.col("key").alias("doc_id"), "row.text")).distinct()
    ids = rows.select("key", F.col("row.doc_id").alias("id")).distinct().join(groups.withColumnRenamed("doc_id", "key"), "key")
    first = ids.groupBy("group").agg(F.min_by("key", F.struct(F.col("id").isNull(), "id", "key")).alias("key")).select("key")
    order = F.row_number().over(Window.partitionBy("key").orderBy(F.xxhash64("row")))
    kept = rows.join(first, "key", "left_semi").withColumn("order", order).where("order = 1")
    return kept.select("row.*").union(docs.where("text is null"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items. Rows are told apart by id and text."""
    rows = keyed(docs)
    found = benchmark_leaks(rows.select(F.col("key").alias("doc_id"), "row.text"), jobs.table(spark, sf_dir, "benchmark"))
    return rows.join(found.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti").select("row.*")


def surrogates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced and their length counted anew."""
    clean = replace_personal_data(docs, SURROGATE_KEY).drop("replaced")
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of text that fill the slots of a weighted mix of all sources."""
    pieces = mix_sources(docs, jobs.SOURCE_WEIGHTS, with_text=True).where("slot is not null")
    return pieces.select("shard", "source", "slot", "block", "doc_id", "first_word", "words", "text")


STAGES = [
    ("quality rules", quality),
    ("near copies", near_copies),
    ("benchmark decontamination", decontaminate),
    ("personal data", surrogates),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mix made from the documents of a folder; stages are stored in the shared work folder."""
    docs, folder = jobs.table(spark, sf_dir, "documents"), run_dir(spark, "pipeline")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
