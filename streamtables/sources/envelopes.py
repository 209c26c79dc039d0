"""Message envelopes: Kafka records, or Parquet dumps of them, as DataFrames.

An envelope row is ``key, value, topic, partition, offset, timestamp``. Every operator takes
and returns DataFrames, so the same code runs over a live Kafka subscription, a stream of
Parquet files, or a batch replay of a topic dump.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from streamtables.plans.specs import TableSpec

ENVELOPE = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]


def read_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a topic dump (Parquet files of envelopes).

    The files' row groups and the ``spark.sql.files`` settings decide how it is split.
    """
    return spark.read.schema(ENVELOPE).parquet(path)


def stream_envelopes(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a folder of envelope files; new files are new messages."""
    reader = spark.readStream.schema(ENVELOPE).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def kafka_envelopes(spark: SparkSession, spec: TableSpec, streaming: bool = True) -> DataFrame:
    """Read a table's topic from Kafka; ``properties.*`` are passed on unchecked.

    Needs Spark's Kafka connector on the classpath.
    """
    reader = spark.readStream if streaming else spark.read
    df = reader.format("kafka").options(**spec.kafka_options()).load()
    return df.select(*ENVELOPE_COLUMNS)


def start_from(envelopes: DataFrame, mode: str, position=None) -> DataFrame:
    """Messages a reader sees when it starts at ``mode`` on a finished topic.

    ``earliest``: every message. ``latest``: none (only messages appended later).
    ``timestamp``: per partition, from the first offset whose timestamp is at or after
    ``position`` (a TIMESTAMP literal or ``datetime``) onward. ``specific-offsets``:
    ``position`` maps partition to starting offset; other partitions start at the earliest.
    On a live Kafka source the same choices are options (see ``TableSpec.start_options``).
    """
    mode = mode.replace("-offset", "").replace("_", "-")
    if mode == "earliest":
        return envelopes
    if mode == "latest":
        return envelopes.where(F.lit(False))
    if mode == "timestamp":
        ts = position if isinstance(position, Column) else F.lit(position).cast("timestamp")
        # One row per partition: small and bounded by the topic's partition count.
        firsts = (
            envelopes.where(F.col("timestamp") >= ts)
            .groupBy("partition")
            .agg(F.min("offset").alias("_first"))
        )
        return (
            envelopes.join(F.broadcast(firsts), "partition")
            .where(F.col("offset") >= F.col("_first"))
            .drop("_first")
            .select(*envelopes.columns)
        )
    if mode in ("specific-offsets", "specific"):
        starts: Mapping[int, int] = dict(position or {})
        if not starts:
            return envelopes
        start = F.try_element_at(
            F.create_map(*[x for p, o in starts.items() for x in (F.lit(int(p)), F.lit(int(o)))]),
            F.col("partition"),
        )
        return envelopes.where(start.isNull() | (F.col("offset") >= start))
    raise ValueError(f"unknown start mode {mode!r}")
