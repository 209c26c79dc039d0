"""The components that send most per account and day, kept current in an upsert topic."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtables.functions.scalars import utc_date
from streamtables.operators.changelog import encode_keyed
from streamtables.plans.catalog import METRICS
from streamtables.plans.tables import read_table
from streamtables.queries.inputs import table_path
from streamtables.session import run_dir
from streamtables.streaming.runner import read_upsert_sink

LIST = ["aid", "day"]
RANKED = "aid string, day date, rank int, cid string, messages bigint, bytes bigint"


def keep_ranks(base: str, most: int) -> Callable[[DataFrame, int], None]:
    """Writes the ranks that a micro-batch of new totals changes, as keyed messages.

    Totals only grow, so a component can enter a list only in a batch that holds its new
    total. The old list and the new totals are therefore enough to rank exactly, and no list ever
    gets shorter. A batch that comes again replaces its own messages.
    """

    def write(totals: DataFrame, batch: int) -> None:
        spark = totals.sparkSession
        totals.write.mode("overwrite").parquet(f"{base}/totals/batch_id={batch}")
        new = spark.read.schema(totals.schema).parquet(f"{base}/totals/batch_id={batch}")
        try:
            before = spark.read.parquet(f"{base}/ranks").where(F.col("batch_id") < batch)
        except AnalysisException:
            before = spark.createDataFrame([], f"{RANKED}, batch_id int")
        touched = before.join(new.select(*LIST).distinct(), LIST, "left_semi")
        row = F.struct("cid", "messages", "bytes")
        old = touched.groupBy(*LIST, "rank").agg(F.max_by(row, "batch_id").alias("row")).select(*LIST, "rank", "row.*")
        rest = old.drop("rank").join(new.select(*LIST, "cid"), [*LIST, "cid"], "left_anti")
        order = Window.partitionBy(*LIST).orderBy(F.desc("bytes"), "cid")
        ranked = rest.unionByName(new).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
        columns = [*LIST, "rank", "cid", "messages", "bytes"]
        changed = ranked.select(*columns).join(old.select(*columns), columns, "left_anti")
        keyed = encode_keyed(changed, [*LIST, "rank"], columns)
        keyed = keyed.select(*columns, F.col("key_json").alias("key"), F.col("value_json").alias("message"), F.lit(0).alias("version"))
        keyed.write.mode("overwrite").parquet(f"{base}/ranks/batch_id={batch}")

    return write


def follow_top_senders(spark: SparkSession, topic: str, base: str, most: int = 10, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ``most`` components by bytes of each account and UTC day, as far as the topic has come.

    Called again with the same ``base``, it reads only new messages and goes on from the old totals.
    """
    carry = {"arrived": "timestamp", "size": F.octet_length("value")}
    table = read_table(spark, METRICS, path=topic, streaming=True, max_files_per_trigger=max_files_per_trigger, carry=carry)
    table = table.where("aid IS NOT NULL AND cid IS NOT NULL")
    totals = table.groupBy("aid", utc_date("arrived").alias("day"), "cid").agg(F.count("*").alias("messages"), F.sum("size").cast("long").alias("bytes"))
    writer = totals.writeStream.outputMode("update").option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True)
    writer.foreachBatch(keep_ranks(base, most)).start().awaitTermination()
    state = read_upsert_sink(spark, f"{base}/ranks")
    return state.select(F.from_json("message", RANKED).alias("row")).select("row.*")


def account_top_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten components that sent the most bytes per account and day."""
    return follow_top_senders(spark, table_path(data_dir, "metric_messages"), run_dir(spark, "top-senders"))
