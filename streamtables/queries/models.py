"""Learned baselines over the readings: anomaly scores and hourly forecasts.

Both learn per-group statistics with aggregates (one small row per group), then score or
extend the data with a join on the group, so the work is a pair of shuffles however large
the history is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.functions.scalars import is_finite, ms_instant
from streamtables.operators.runs import stored
from streamtables.queries.inputs import metrics
from streamtables.queries.registry import readings_component_version

KEYS = ["aid", "cid"]


def reading_anomaly_scores(spark: SparkSession, data_dir: str, threshold: float = 4.0) -> DataFrame:
    """Robust anomaly score of every numeric reading against its component type.

    The baseline of a component type (the registration valid at the reading's time, NULL
    for unregistered components) is the approximate median and the median absolute
    deviation of its finite readings; the score is ``|dvalue - median| / (1.4826 * MAD)``
    and readings scoring above ``threshold`` are flagged.
    """
    r = readings_component_version(spark, data_dir).where(is_finite("dvalue"))
    # Read three times below, so the readings are decoded and joined only once.
    r = stored(r.select("partition", "offset", "aid", "cid", "componentType", "dvalue"), "typed-readings")
    med = r.groupBy("componentType").agg(F.percentile_approx("dvalue", 0.5, 10000).alias("median"))
    dev = r.join(med, r["componentType"].eqNullSafe(med["componentType"]), "left").drop(med["componentType"])
    dev = dev.withColumn("__absdev", F.abs(F.col("dvalue") - F.col("median")))
    mad = dev.groupBy("componentType").agg(F.percentile_approx("__absdev", 0.5, 10000).alias("mad"))
    scored = dev.join(mad, dev["componentType"].eqNullSafe(mad["componentType"]), "left").drop(mad["componentType"])
    scale = F.col("mad") * F.lit(1.4826)
    score = F.when(scale > 0, F.col("__absdev") / scale).otherwise(F.when(F.col("__absdev") == 0, F.lit(0.0)))
    return scored.select(
        "partition",
        "offset",
        "aid",
        "cid",
        "componentType",
        "dvalue",
        "median",
        "mad",
        score.alias("score"),
        F.coalesce(score > threshold, F.lit(True)).alias("anomaly"),
    )


def component_forecast(spark: SparkSession, data_dir: str, horizon: int = 24, days: int = 7) -> DataFrame:
    """Next ``horizon`` hourly means of every numeric component, seasonal by hour of day.

    Each future hour is forecast as the mean of the component's hourly means at the same
    UTC hour of day over the last ``days`` days before its last observed hour, falling back
    to the mean of those days when that hour of day has no data.
    """
    m = metrics(spark, data_dir).where(
        F.col("aid").isNotNull() & F.col("cid").isNotNull() & F.col("on").isNotNull() & is_finite("dvalue")
    )
    hour = F.floor(F.unix_micros(ms_instant("on")) / F.lit(3_600_000_000)).cast("long")
    # Used five times below, so the readings are decoded and averaged only once.
    hourly = stored(m.groupBy(*KEYS, hour.alias("__h")).agg(F.avg("dvalue").alias("__mean")), "hourly-means")
    last = hourly.groupBy(*KEYS).agg(F.max("__h").alias("__last"))
    recent = hourly.join(last, KEYS).where(F.col("__h") > F.col("__last") - days * 24)
    profile = recent.groupBy(*KEYS, (F.col("__h") % 24).alias("__hod")).agg(F.avg("__mean").alias("__p"))
    level = recent.groupBy(*KEYS).agg(F.avg("__mean").alias("__level"))
    future = last.withColumn("__h", F.explode(F.sequence(F.col("__last") + 1, F.col("__last") + horizon)))
    future = future.withColumn("__hod", F.col("__h") % 24)
    f = future.join(profile, [*KEYS, "__hod"], "left").join(level, KEYS, "left")
    return f.select(
        *KEYS,
        F.timestamp_seconds(F.col("__h") * 3600).alias("hour_start"),
        (F.col("__h") - F.col("__last")).cast("int").alias("step"),
        F.coalesce(F.col("__p"), F.col("__level")).alias("forecast"),
    )
