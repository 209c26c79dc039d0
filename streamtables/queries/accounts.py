"""Tables kept per account: daily figures that late readings restate, and erasure on request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.functions.scalars import is_finite, ms_instant, utc_date
from streamtables.queries.inputs import metrics, plain_table
from streamtables.session import run_dir

ACCOUNT_TABLES = (
    "metric_messages",
    "component_changes",
    "entity_messages",
    "accounts",
    "account_grants",
    "subscription_requests",
    "alert_rules",
)


def merge_daily(spark: SparkSession, readings: DataFrame, table_dir: str) -> DataFrame:
    """Take batches of readings into a table of daily figures per account; returns the table.

    ``readings`` has ``aid``, ``day``, ``dvalue`` and ``batch``, the date on which a reading
    arrived; all readings of a date must come together. Each batch's share of every row is kept,
    so a batch that comes again replaces itself. Only the days that the new batches touch are
    summed up and written anew. Any number of batches may come at once, in any order.
    """
    finite = F.when(is_finite("dvalue"), F.col("dvalue"))
    shares = readings.groupBy("batch", "aid", "day").agg(F.count("*").alias("readings"), F.count(finite).alias("numeric"), F.sum(finite).alias("total"))
    writing = lambda df, by: df.repartition(by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by)
    arriving = run_dir(spark, "daily-shares")
    shares.write.parquet(arriving)
    arrived = spark.read.parquet(arriving)
    writing(arrived, "batch").parquet(f"{table_dir}/shares")

    days = arrived.select(F.col("day").alias("touched")).distinct()
    touched = spark.read.schema(arrived.schema).parquet(f"{table_dir}/shares").join(days, F.col("day").eqNullSafe(F.col("touched")), "left_semi")
    rows = touched.groupBy("aid", "day").agg(
        F.sum("readings").alias("readings"),
        F.sum("numeric").alias("numeric"),
        F.sum("total").alias("total"),
        F.min("batch").alias("first_batch"),
        F.max("batch").alias("last_batch"),
        (F.count("*") - 1).alias("restatements"),
    )
    writing(rows, "day").parquet(f"{table_dir}/days")
    return spark.read.schema(rows.schema).parquet(f"{table_dir}/days").select(rows.columns)


def account_daily_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per account and day of their event time, with how often late ones restated them."""
    table = metrics(spark, data_dir, carry={"arrived": "timestamp"}).where("aid is not null and `on` is not null")
    readings = table.select("aid", utc_date(ms_instant("on")).alias("day"), "dvalue", utc_date("arrived").alias("batch"))
    return merge_daily(spark, readings, run_dir(spark, "account-daily"))


def mentions(table: DataFrame, word: str) -> Column:
    """Whether any text or binary value of a row holds ``word``, whatever the case of ASCII letters.

    Binary values are searched byte by byte, so malformed messages count too. No row mentions an
    empty word.
    """
    if not word:
        return F.lit(False)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    found = F.lit(False)
    for field in table.schema:
        column, kind = F.col(f"`{field.name}`"), field.dataType.simpleString()
        if kind == "binary":
            column = F.decode(column, "ISO-8859-1")
        elif "string" in kind and kind != "string":
            column = F.to_json(F.struct(column))
        elif kind != "string":
            continue
        found = found | F.coalesce(F.contains(F.translate(column, upper, lower), F.lit(word.translate(str.maketrans(upper, lower)))), F.lit(False))
    return found


def busiest_account(spark: SparkSession, data_dir: str) -> str | None:
    """The account with the most readings, of several the first by code point."""
    counts = metrics(spark, data_dir).where("aid is not null").groupBy("aid").count()
    row = counts.orderBy(F.desc("count"), "aid").first()
    return row["aid"] if row else None


def erase_account(spark: SparkSession, data_dir: str, aid: str, target_dir: str) -> DataFrame:
    """Write all stored tables anew without the rows that mention an account; counts per table.

    The source tables stay as they are, and so do all other rows.
    """
    counts = []
    for name in ACCOUNT_TABLES:
        table = plain_table(spark, data_dir, name)
        table.where(~mentions(table, aid)).write.parquet(f"{target_dir}/{name}.parquet")
        counts.append((name, table.count(), plain_table(spark, target_dir, name).count()))
    rows = spark.createDataFrame(counts, "table_name string, total bigint, kept bigint")
    return rows.select("table_name", "total", (F.col("total") - F.col("kept")).alias("removed"), "kept")


def account_erasure(spark: SparkSession, data_dir: str, aid: str | None = None) -> DataFrame:
    """Erase one account, by default the busiest, from all stored topics and tables."""
    return erase_account(spark, data_dir, aid or busiest_account(spark, data_dir) or "", run_dir(spark, "without-account"))
