"""Approximate aggregates: distinct counts, quantiles and heavy hitters with error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.functions.scalars import is_finite, ms_instant, utc_date
from streamtables.queries.inputs import metrics

KEYS = ["aid", "cid"]


def approx_distinct_components(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct components per account and UTC day.

    Mergeable fixed-size sketches (about 2^14 registers at 1% relative error) are built
    per task and combined, so hot accounts cost no more memory than small ones.
    """
    m = metrics(spark, data_dir).where(F.col("aid").isNotNull() & F.col("cid").isNotNull() & F.col("on").isNotNull())
    return m.groupBy("aid", utc_date(ms_instant("on")).alias("day")).agg(
        F.approx_count_distinct("cid", rsd).cast("double").alias("estimate")
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, p95 and p99 per numeric component from a mergeable quantile sketch.

    The sketch's rank error is at most n / ``accuracy``, and it keeps every value while n
    is small, so small components get exact nearest-rank values.
    """
    m = metrics(spark, data_dir).where(F.col("aid").isNotNull() & F.col("cid").isNotNull() & is_finite("dvalue"))
    g = m.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("dvalue", [0.5, 0.95, 0.99], accuracy).alias("__q"),
    )
    return g.select(*KEYS, "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p95"), F.col("__q")[2].alias("p99"))


def heavy_hitter_components(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Components sending at least ``share`` of all messages, with their counts.

    Counting per component is one partially aggregated shuffle of one row per component
    and task, which is already cheaper than a sketch and exact; only the total is brought
    to the driver.
    """
    m = metrics(spark, data_dir).where(F.col("aid").isNotNull() & F.col("cid").isNotNull())
    counts = m.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("__n"))
    total = counts.agg(F.sum("__n").alias("t")).first()["t"] or 0
    return counts.where(F.col("__n") >= F.lit(share * total)).select(*KEYS, F.col("__n").cast("double").alias("estimate"))
