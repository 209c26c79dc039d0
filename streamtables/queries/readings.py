"""Batch queries over the metrics table: reads, versioned views, reports and checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtables.functions.scalars import columns_once, floor_instant, is_finite, utc_date
from streamtables.operators.latest import latest_per_key, top_n_per_key
from streamtables.operators.runs import stored
from streamtables.operators.stats import nearest_rank_percentiles
from streamtables.plans.catalog import METRICS
from streamtables.queries.inputs import metric_envelopes, metrics
from streamtables.session import run_dir
from streamtables.sources.decode import reject_reasons, rejects, skipped
from streamtables.sources.envelopes import start_from

# Newest first: event time, then log position. NULL event time sorts last.
def newest_first():
    return [F.col("ts").desc_nulls_last(), F.col("offset").desc(), F.col("partition").desc()]


VALID_TYPES = ["Number", "Boolean", "String", "ByteArray"]


def _finite_dvalue():
    return F.when(is_finite("dvalue"), F.col("dvalue"))


def metrics_table_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metrics topic as its typed table: physical columns, ``dvalue`` and ``ts``."""
    return metrics(spark, data_dir)


def latest_component_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest reading of every (aid, cid) by event time, ties to the later log position."""
    latest = latest_per_key(metrics(spark, data_dir), ["aid", "cid"], ["ts", "offset", "partition"])
    return latest.select("aid", "cid", "dataType", "value", "dvalue", "on", "ts", "systemon", "partition", "offset")


def recent_readings(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` newest readings of every component, ranked 1 (newest) to n."""
    top = top_n_per_key(metrics(spark, data_dir), ["aid", "cid"], newest_first(), n)
    return top.select("aid", "cid", "rank", "partition", "offset", "ts", "value", "dvalue")


def account_type_stats(spark: SparkSession, data_dir: str, min_readings: int = 10) -> DataFrame:
    """Per (aid, dataType) with at least ``min_readings`` rows: counts and numeric stats."""
    fin = _finite_dvalue()
    return (
        metrics(spark, data_dir)
        .groupBy("aid", "dataType")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_distinct("cid").alias("components"),
            F.count(fin).alias("numeric"),
            F.avg(fin).alias("mean"),
            F.stddev_samp(fin).alias("stddev"),
        )
        .where(F.col("readings") >= min_readings)
    )


def account_component_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct components and the sorted distinct data types per account."""
    return (
        metrics(spark, data_dir)
        .where(F.col("aid").isNotNull())
        .groupBy("aid")
        .agg(
            F.count_distinct("cid").alias("components"),
            F.array_sort(F.collect_set("dataType")).alias("data_types"),
            F.count(F.lit(1)).alias("readings"),
        )
    )


def reading_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROLLUP(aid, cid): component, account and total subtotals in one result."""
    fin = _finite_dvalue()
    g = (
        metrics(spark, data_dir)
        .rollup("aid", "cid")
        .agg(
            F.grouping_id().alias("__g"),
            F.count(F.lit(1)).alias("readings"),
            F.count(fin).alias("numeric"),
            F.avg(fin).alias("mean"),
        )
    )
    level = F.when(F.col("__g") == 0, "component").when(F.col("__g") == 1, "account").otherwise("total")
    return g.select(level.alias("level"), "aid", "cid", "readings", "numeric", "mean")


def busiest_components(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` components with the most readings (global ORDER BY ... LIMIT)."""
    counts = (
        metrics(spark, data_dir)
        .where(F.col("aid").isNotNull() & F.col("cid").isNotNull())
        .groupBy("aid", "cid")
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    order = [F.col("readings").desc(), F.col("aid").asc(), F.col("cid").asc()]
    top = counts.orderBy(*order).limit(k)
    # At most k rows reach this window.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "aid", "cid", "readings")


def account_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, payload bytes and active components per account and UTC arrival day."""
    df = metrics(spark, data_dir, carry={"src_timestamp": "timestamp", "raw_bytes": F.octet_length("value")})
    return (
        df.groupBy("aid", utc_date("src_timestamp").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.sum("raw_bytes").cast("long").alias("bytes"),
            F.count_distinct("cid").alias("components"),
        )
    )


def arrival_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival minus event time per account: count, mean, nearest-rank p50 and p95, max."""
    d = (
        metrics(spark, data_dir)
        .where(F.col("aid").isNotNull() & F.col("on").isNotNull() & F.col("systemon").isNotNull())
        .select("aid", (F.col("systemon") - F.col("on")).alias("delay"))
    )
    # Read for the averages and for the ranks, so the readings are decoded only once.
    d = stored(d, "arrival-delays")
    basic = d.groupBy("aid").agg(
        F.count(F.lit(1)).alias("n"), F.avg("delay").alias("mean_ms"), F.max("delay").alias("max_ms")
    )
    pct = nearest_rank_percentiles(d, ["aid"], "delay", {"p50_ms": 0.5, "p95_ms": 0.95})
    return basic.join(pct, "aid").select("aid", "n", "mean_ms", "p50_ms", "p95_ms", "max_ms")


def account_readings(
    spark: SparkSession,
    data_dir: str,
    aid: str | None = None,
    start: dt.datetime = dt.datetime(2025, 10, 25),
    end: dt.datetime = dt.datetime(2025, 10, 28),
) -> DataFrame:
    """One account's readings with Berlin wall-clock ``ts`` in ``[start, end)``.

    With no ``aid``, the account with the most readings is exported (chosen by a
    distributed aggregate and a one-row join, not on the driver).
    """
    m = metrics(spark, data_dir)
    in_range = (F.col("ts") >= F.lit(start).cast("timestamp_ntz")) & (F.col("ts") < F.lit(end).cast("timestamp_ntz"))
    if aid is not None:
        chosen = m.where((F.col("aid") == aid) & in_range)
    else:
        top = (
            m.where(F.col("aid").isNotNull())
            .groupBy("aid")
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("aid"))
            .limit(1)
            .select("aid")
        )
        chosen = m.where(in_range).join(F.broadcast(top), "aid", "left_semi")
    return chosen.select("partition", "offset", "cid", "dataType", "value", "dvalue", "on", "ts")


def validation_reason():
    """First failed check of a decoded reading, NULL when it passes."""
    trimmed = F.lower(F.btrim(F.col("value"), F.lit(" \t\n\r\f\u000b")))
    return (
        F.when(F.col("aid").isNull() | F.col("cid").isNull(), "missing_id")
        .when(F.col("on").isNull(), "missing_time")
        .when(~F.coalesce(F.col("dataType").isin(VALID_TYPES), F.lit(False)), "unknown_type")
        .when(F.col("value").isNull(), "missing_value")
        .when((F.col("dataType") == "Number") & ~is_finite("dvalue"), "bad_value")
        .when((F.col("dataType") == "Boolean") & ~trimmed.isin("true", "false", "1", "0"), "bad_value")
        .when((F.col("dataType") == "ByteArray") & (F.col("value") == ""), "bad_value")
    )


def reading_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with ``valid`` and the first failed check as ``reason``.

    Valid readings are written to a clean table and the others to a quarantine table, both
    partitions of one folder, which the returned rows are read from.
    """
    reason = validation_reason()
    checked = metrics(spark, data_dir).select(
        "partition", "offset", "aid", "cid", "dataType", "value", reason.isNull().alias("valid"), reason.alias("reason")
    )
    path = run_dir(spark, "validated-readings")
    checked.withColumn("table", F.when(F.col("valid"), "clean").otherwise("quarantine")).write.partitionBy("table").parquet(path)
    return spark.read.schema(checked.schema).parquet(path).select(checked.columns)


def clock_skew_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose device clock is unset, ahead of arrival, or far behind it."""
    skew = F.col("on") - F.col("systemon")
    kind = (
        F.when(F.col("on") < 946684800000, "unset")
        .when(skew > 60000, "ahead")
        .when(skew < -604800000, "stale")
    )
    return (
        columns_once(metrics(spark, data_dir), "partition", "offset", "aid", "cid", "on", "systemon")
        .where(F.col("on").isNotNull() & F.col("systemon").isNotNull())
        .select("partition", "offset", "aid", "cid", "on", "systemon", skew.alias("skew_ms"), kind.alias("kind"))
        .where(F.col("kind").isNotNull())
    )


def dedup_envelopes(envelopes: DataFrame) -> DataFrame:
    """First delivery of every (partition, key bytes, value bytes); NULL keys are equal.

    One aggregate: map-side partial aggregation collapses repeats before the shuffle.
    """
    first = F.min_by(F.struct("offset", "timestamp", "topic"), "offset")
    return (
        envelopes.groupBy("partition", "key", "value")
        .agg(first.alias("__f"))
        .select("key", "value", "__f.topic", "partition", "__f.offset", "__f.timestamp")
    )


def dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metrics table without producer re-deliveries (first delivery kept)."""
    from streamtables.plans.tables import read_table

    table = read_table(spark, METRICS, dedup_envelopes(metric_envelopes(spark, data_dir)))
    return table.select("partition", "offset", "aid", "cid", "dataType", "value", "dvalue", "on", "ts", "systemon")


def metric_decode_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages the lenient decoder drops or that lack fields, with the first reason.

    They are written to a quarantine table, which the returned rows are read from.
    """
    path = run_dir(spark, "rejected-metrics")
    rejects(metric_envelopes(spark, data_dir), METRICS).write.parquet(path)
    return spark.read.parquet(path)


def malformed_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition and UTC hour: messages received, rejected and skipped."""
    r = reject_reasons(metric_envelopes(spark, data_dir), METRICS)
    return (
        r.groupBy("partition", floor_instant("timestamp", 3600).alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count("reason").alias("rejected"),
            F.count(F.when(skipped(F.col("raw")), F.lit(1))).alias("skipped"),
        )
    )


def scan_start_position(
    spark: SparkSession,
    data_dir: str,
    mode: str = "timestamp",
    position=dt.datetime(2025, 10, 27, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Envelopes a reader sees starting at ``mode`` (earliest, latest, timestamp, offsets)."""
    env = metric_envelopes(spark, data_dir)
    return start_from(env, mode, position).select("partition", "offset", "key", "value", "timestamp")
