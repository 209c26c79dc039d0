"""Readings in base units, kept right while readings and registrations arrive in any order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.functions.scalars import is_finite, ms_instant
from streamtables.operators.changelog import decode_changelog, versions
from streamtables.operators.temporal import as_of_join
from streamtables.plans.catalog import COMPONENTS, METRICS
from streamtables.plans.tables import read_table
from streamtables.queries.energy import in_base_units
from streamtables.queries.inputs import table_path
from streamtables.session import run_dir
from streamtables.sources.envelopes import stream_envelopes

KEYS = ["aid", "cid"]


def unit_versions(changes: DataFrame) -> DataFrame:
    """The unit that each component was registered with, and from when to when."""
    return versions(decode_changelog(changes, COMPONENTS), KEYS, ["unit"]).select(*KEYS, "valid_from", "valid_to", "unit")


def convert_batches(base: str) -> Callable[[DataFrame, int], None]:
    """Writes the readings that a micro-batch brings, and those whose unit it changes.

    The batch may hold readings, registrations or both. If registrations change what was valid
    in some span of time, the stored readings of these components since then are converted anew.
    A batch that comes again replaces its own rows.
    """

    def add(rows: DataFrame, name: str, batch: int) -> tuple[DataFrame, DataFrame]:
        """Store the batch's rows; returns those of earlier batches and the new ones."""
        rows.write.mode("overwrite").parquet(f"{base}/{name}/batch_id={batch}")
        stored = rows.sparkSession.read.schema(f"{rows.schema.toDDL()}, batch_id BIGINT").parquet(f"{base}/{name}")
        return stored.where(F.col("batch_id") < batch).drop("batch_id"), stored.where(F.col("batch_id") == batch).drop("batch_id")

    def write(messages: DataFrame, batch: int) -> None:
        known, arrived = add(messages.where("registration").drop("registration"), "registrations", batch)
        table = read_table(messages.sparkSession, METRICS, messages.where("NOT registration").drop("registration"))
        numeric = table.where(is_finite("dvalue") & F.col("on").isNotNull()).select("partition", "offset", *KEYS, "on", "dvalue")
        # Sorted files let a later search for recent readings skip the old ones.
        earlier, readings = add(numeric.sortWithinPartitions("on"), "readings", batch)

        valid = unit_versions(known.union(arrived))
        if not arrived.isEmpty():
            before = unit_versions(known)
            differing = valid.exceptAll(before).union(before.exceptAll(valid)).groupBy(*KEYS).agg(F.min("valid_from").alias("since"))
            first = differing.agg(F.floor(F.min(F.unix_micros("since")) / 1000)).first()[0]
            if first is not None:
                again = earlier.where(F.col("on") >= first).join(differing, KEYS).where(ms_instant("on") >= F.col("since"))
                readings = readings.unionByName(again.drop("since"))
        joined = as_of_join(readings.withColumn("at", ms_instant("on")), valid, KEYS, "at")
        converted = in_base_units(joined).drop("at", "valid_from", "valid_to")
        converted.write.mode("overwrite").parquet(f"{base}/converted/batch_id={batch}")

    return write


def follow_base_units(spark: SparkSession, readings: str, registrations: str, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """All numeric readings in base units, as far as both topics have come.

    The registration valid at a reading's event time gives its unit, also if it arrives later.
    Called again with the same ``base``, only new messages are read.
    """
    sources = [
        stream_envelopes(spark, path, max_files_per_trigger)
        .select("key", "value", "topic", "partition", "offset", "timestamp")
        .withColumn("registration", F.lit(kind))
        for path, kind in ((readings, False), (registrations, True))
    ]
    writer = sources[0].unionByName(sources[1]).writeStream.option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True)
    writer.foreachBatch(convert_batches(base)).start().awaitTermination()
    written = spark.read.parquet(f"{base}/converted")
    row = F.struct(*KEYS, "on", "dvalue", "unit", "base_value", "base_unit")
    return written.groupBy("partition", "offset").agg(F.max_by(row, "batch_id").alias("row")).select("partition", "offset", "row.*")


def base_unit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every numeric reading in the base unit of its quantity, from both topics as streams."""
    return follow_base_units(
        spark, table_path(data_dir, "metric_messages"), table_path(data_dir, "component_changes"), run_dir(spark, "base-units")
    )
