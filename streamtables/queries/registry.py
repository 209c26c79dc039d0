"""The component registry: snapshots, versions, compaction, diffs, merges and joins."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.functions.scalars import columns_once, is_finite, ms_instant, utc_date
from streamtables.operators.changelog import (
    _last_message,
    changes,
    compact,
    decode_changelog,
    encode_keyed,
    snapshot,
    versions,
)
from streamtables.plans.catalog import COMPONENTS
from streamtables.queries.inputs import component_envelopes, metrics, plain_table
from streamtables.session import run_dir

KEYS = ["aid", "cid"]
VALUES = ["name", "componentType", "dataType", "unit", "on"]
SNAPSHOT_COLUMNS = KEYS + VALUES + ["offset"]
UTC = dt.timezone.utc
DEFAULT_CUT = dt.datetime(2025, 10, 27, tzinfo=UTC)


def changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_changelog(component_envelopes(spark, data_dir), COMPONENTS)


def registry_snapshot(spark: SparkSession, data_dir: str, envelopes: DataFrame | None = None) -> DataFrame:
    env = component_envelopes(spark, data_dir) if envelopes is None else envelopes
    return snapshot(decode_changelog(env, COMPONENTS), KEYS).select(*SNAPSHOT_COLUMNS)


def component_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current registration of every component: last message per key, tombstones delete."""
    return registry_snapshot(spark, data_dir)


def component_snapshot_as_of(spark: SparkSession, data_dir: str, at: dt.datetime = DEFAULT_CUT) -> DataFrame:
    """The registry as it stood at log time ``at`` (messages with timestamp <= at)."""
    env = component_envelopes(spark, data_dir).where(F.col("timestamp") <= F.lit(at).cast("timestamp"))
    return registry_snapshot(spark, data_dir, env)


def component_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registration version with its event-time validity interval."""
    return versions(changelog(spark, data_dir), KEYS, ["name", "componentType", "dataType", "unit"])


def changelog_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The components topic after log compaction, written as a new table and read back."""
    out = run_dir(spark, "components-compacted")
    compact(component_envelopes(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("partition", "offset", "key", "value", "timestamp")


def upsert_changes(spark: SparkSession, data_dir: str, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    """Upserts and tombstones that turn the registry before ``cut`` into the current one.

    They are written as keyed messages beside the returned rows.
    """
    env = component_envelopes(spark, data_dir)
    old = registry_snapshot(spark, data_dir, env.where(F.col("timestamp") < F.lit(cut).cast("timestamp")))
    new = registry_snapshot(spark, data_dir, env)
    found = changes(old, new, KEYS, VALUES).select("aid", "cid", "op", *VALUES)
    path = run_dir(spark, "registry-changes")
    found.write.parquet(f"{path}/rows")
    found = spark.read.parquet(f"{path}/rows")
    upsert_messages(found).write.parquet(f"{path}/messages")
    return found


def upsert_messages(change_rows: DataFrame) -> DataFrame:
    """Change rows as keyed JSON messages; deletes become NULL-valued tombstones."""
    enc = encode_keyed(change_rows, KEYS, KEYS + VALUES, deleted=F.col("op") == "delete")
    return enc.select(F.col("key_json").cast("binary").alias("key"), F.col("value_json").cast("binary").alias("value"))


def keyed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry as keyed messages: JSON (aid, cid) key and JSON row value."""
    enc = encode_keyed(registry_snapshot(spark, data_dir), KEYS, KEYS + VALUES)
    return enc.select("aid", "cid", "key_json", "value_json")


def merge_batches(spark: SparkSession, envelopes: DataFrame, table_dir: str) -> DataFrame:
    """Merge new messages of a changelog into a written table; returns the table.

    The table keeps the last message of every key, tombstones included, with its log position.
    A message therefore never replaces a newer one, however the topic is split into batches, and
    merging one again changes nothing. Every merge writes a new version beside the old one and
    logs it with the days and log positions that the batch held.
    """
    log_path = f"{table_dir}/_applied"
    try:
        log = spark.read.json(log_path, schema="version int, day date, partition int, offset bigint").agg(F.max("version")).first()[0]
    except AnalysisException:
        log = None
    rows = decode_changelog(envelopes, COMPONENTS)
    if log is not None:
        rows = spark.read.parquet(f"{table_dir}/v{log:05d}").unionByName(rows)
    version = 0 if log is None else log + 1
    path = f"{table_dir}/v{version:05d}"
    _last_message(rows, KEYS).write.mode("overwrite").parquet(path)
    applied = envelopes.groupBy(utc_date("timestamp").alias("day"), "partition").agg(F.max("offset").alias("offset"))
    applied.select(F.lit(version).alias("version"), "day", "partition", "offset").write.mode("append").json(log_path)
    return spark.read.parquet(path).where(~F.col("deleted"))


def component_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry table maintained by upsert/delete merges of the changelog, all its days at once."""
    table = merge_batches(spark, component_envelopes(spark, data_dir), run_dir(spark, "registry-merge"))
    return table.select(*SNAPSHOT_COLUMNS)


def readings_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with its component's current registration and its account."""
    r = metrics(spark, data_dir).select("partition", "offset", "aid", "cid", "ts", "dvalue")
    reg = registry_snapshot(spark, data_dir).select(*KEYS, "name", "componentType", "unit")
    acc = plain_table(spark, data_dir, "accounts").select("aid", F.col("name").alias("account_name"), "timezone")
    j = r.join(reg, KEYS, "left").join(acc, "aid", "left")
    return j.select(
        "partition", "offset", "aid", "cid", "ts", "dvalue", "name", "componentType", "unit", "account_name", "timezone"
    )


def orphan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components that send readings but have no current registration."""
    per = (
        metrics(spark, data_dir)
        .where(F.col("aid").isNotNull() & F.col("cid").isNotNull())
        .groupBy(*KEYS)
        .agg(F.count(F.lit(1)).alias("readings"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )
    return per.join(registry_snapshot(spark, data_dir).select(*KEYS), KEYS, "left_anti")


def registry_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components in readings, in the registry, or both."""
    seen = (
        metrics(spark, data_dir)
        .where(F.col("aid").isNotNull() & F.col("cid").isNotNull())
        .select(*KEYS)
        .distinct()
        .withColumn("__r", F.lit(True))
    )
    reg = registry_snapshot(spark, data_dir).select(*KEYS).withColumn("__g", F.lit(True))
    j = seen.join(reg, KEYS, "full_outer")
    status = F.when(F.col("__r") & F.col("__g"), "both").when(F.col("__r"), "readings_only").otherwise("registry_only")
    return j.select(*KEYS, status.alias("status"))


def stale_components(
    spark: SparkSession, data_dir: str, at: dt.datetime = dt.datetime(2025, 11, 3, 1, 0, 0), hours: int = 24
) -> DataFrame:
    """Registered components silent for ``hours`` before Berlin wall-clock ``at``."""
    ref = F.lit(at).cast("timestamp_ntz")
    last = (
        columns_once(metrics(spark, data_dir), *KEYS, "ts")
        .where(F.col("ts") <= ref)
        .groupBy(*KEYS)
        .agg(F.max("ts").alias("last_ts"))
    )
    reg = registry_snapshot(spark, data_dir).select(*KEYS, "name")
    j = reg.join(last, KEYS, "left")
    cutoff = ref - F.make_dt_interval(hours=F.lit(hours))
    return j.where(F.col("last_ts").isNull() | (F.col("last_ts") < cutoff)).select(*KEYS, "name", "last_ts")


def principal_component_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered components each principal may subscribe to through its grants."""
    grants = plain_table(spark, data_dir, "account_grants").select("principal", "aid").distinct()
    reg = registry_snapshot(spark, data_dir).select(*KEYS)
    j = grants.join(reg, "aid")
    channel = F.concat_ws(".", F.lit("metrics"), F.col("aid"), F.col("cid"))
    return j.select("principal", "aid", "cid", channel.alias("channel"))

