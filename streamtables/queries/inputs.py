"""Loading the platform's topics and tables from a folder of Parquet dumps."""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from streamtables.plans.catalog import METRICS
from streamtables.plans.tables import read_table
from streamtables.sources.envelopes import read_envelopes


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def metric_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_envelopes(spark, table_path(data_dir, "metric_messages"))


def component_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_envelopes(spark, table_path(data_dir, "component_changes"))


def entity_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_envelopes(spark, table_path(data_dir, "entity_messages"))


def metrics(spark: SparkSession, data_dir: str, carry: Mapping[str, "str | Column"] | None = None) -> DataFrame:
    """The typed metrics table (batch)."""
    return read_table(spark, METRICS, metric_envelopes(spark, data_dir), carry=carry)


def plain_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
