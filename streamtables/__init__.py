"""streamtables: device-telemetry tables, views and continuous inserts on Spark.

Message topics (Kafka, or Parquet dumps of Kafka envelopes) become typed tables with
computed columns and an event-time watermark; views reduce them to the latest row per
key; inserts write append or upsert topics and resume from checkpoints; subscription
feeds route readings to the accounts allowed to see them. Every operator is a
DataFrame-to-DataFrame function, so the same code serves batch replays and streams.
"""

from streamtables.functions.scalars import register_functions
from streamtables.plans.catalog import METRICS, METRICS_COPY, COMPONENTS
from streamtables.plans.specs import Field, TableSpec, ViewSpec
from streamtables.plans.tables import read_table

__all__ = [
    "COMPONENTS",
    "METRICS",
    "METRICS_COPY",
    "Field",
    "TableSpec",
    "ViewSpec",
    "read_table",
    "register_functions",
]
