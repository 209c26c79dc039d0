"""Read a topic as the table its spec declares: decode, computed columns, event time."""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.functions.scalars import register_functions, wall_as_instant
from streamtables.plans.specs import TableSpec
from streamtables.sources.decode import decode, with_computed
from streamtables.sources.envelopes import kafka_envelopes, read_envelopes, stream_envelopes

ROWTIME = "rowtime"


def with_event_time(df: DataFrame, column: str, delay: str, as_column: str = ROWTIME) -> DataFrame:
    """Declare ``column`` as event time tolerating ``delay`` of disorder.

    Watermarks need TIMESTAMP columns, so a wall-clock TIMESTAMP_NTZ column is read as a
    UTC instant into ``as_column`` and the watermark is set on that; windows over it
    therefore follow the wall clock, as the table's own event time does.
    """
    dtype = dict(df.dtypes)[column]
    if dtype == "timestamp_ntz":
        df = df.withColumn(as_column, wall_as_instant(F.col(column)))
    else:
        df = df.withColumn(as_column, F.col(column).cast("timestamp"))
    return df.withWatermark(as_column, delay)


def read_table(
    spark: SparkSession,
    spec: TableSpec,
    envelopes: DataFrame | None = None,
    *,
    path: str | None = None,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
    carry: Mapping[str, "str | Column"] | None = None,
    keep_rowtime: bool | None = None,
) -> DataFrame:
    """The append table of ``spec``: decoded physical columns plus computed columns.

    Reads ``envelopes`` if given, else the Parquet topic dump at ``path`` (batch or
    stream), else the spec's Kafka topic. The spec's watermark is declared on the
    ``rowtime`` column; that column is kept on streams (stateful operators need it) and
    dropped from batch results unless ``keep_rowtime``.
    """
    register_functions(spark)
    if envelopes is None:
        if path is not None:
            envelopes = (
                stream_envelopes(spark, path, max_files_per_trigger) if streaming else read_envelopes(spark, path)
            )
        else:
            envelopes = kafka_envelopes(spark, spec, streaming)
    carry = dict(carry or {})
    table = with_computed(decode(envelopes, spec, carry=carry), spec, keep=tuple(carry))
    if spec.watermark:
        col, delay = spec.watermark
        table = with_event_time(table, col, delay)
        keep = table.isStreaming if keep_rowtime is None else keep_rowtime
        if not keep:
            table = table.drop(ROWTIME)
    return table
