"""The platform's table definitions: metrics, metrics-copy and the component registry.

``METRICS_COPY_RESOURCES`` declares the copy job as the platform's resource documents do.
"""

from __future__ import annotations

from streamtables.plans.specs import Field, TableSpec

_BROKERS = {"bootstrap.servers": "kafka:9092"}

# Readings: epoch-ms event time `on`, wall-clock event time `ts` in Berlin, and the
# numeric view `dvalue` of the text reading. Event time tolerates 5 s of disorder.
METRICS = TableSpec(
    name="metrics",
    topic="metrics",
    fields=(
        Field("partition", type="INT", metadata="partition"),
        Field("offset", type="BIGINT", metadata="offset"),
        Field("aid", type="STRING"),
        Field("value", type="STRING"),
        Field("dvalue", expr="parse_double(`value`)"),
        Field("on", type="BIGINT"),
        Field("ts", expr="epoch2SQL(`on`, 'Europe/Berlin')"),
        Field("cid", type="STRING"),
        Field("systemon", type="BIGINT"),
        Field("dataType", type="STRING"),
    ),
    watermark=("ts", "5 seconds"),
    ignore_parse_errors=True,
    fail_on_missing_field=False,
    startup_mode="latest-offset",
    properties=_BROKERS,
)

# The copy target: the same physical columns, in name order, as its insert selects them.
METRICS_COPY = TableSpec(
    name="metrics-copy",
    topic="metrics-copy",
    fields=(
        Field("aid", type="STRING"),
        Field("cid", type="STRING"),
        Field("dataType", type="STRING"),
        Field("on", type="BIGINT"),
        Field("systemon", type="BIGINT"),
        Field("value", type="STRING"),
        Field("dvalue", expr="parse_double(`value`)"),
        Field("ts", expr="epoch2SQL(`on`, 'Europe/Berlin')"),
    ),
    watermark=("ts", "5 seconds"),
    startup_mode="latest-offset",
    properties=_BROKERS,
)

# Component registry: an upsert topic keyed by JSON (aid, cid); NULL values delete.
COMPONENTS = TableSpec(
    name="components",
    topic="components",
    connector="upsert-kafka",
    key_format="json",
    primary_key=("aid", "cid"),
    fields=(
        Field("aid", type="STRING"),
        Field("cid", type="STRING"),
        Field("name", type="STRING"),
        Field("componentType", type="STRING"),
        Field("dataType", type="STRING"),
        Field("unit", type="STRING"),
        Field("on", type="BIGINT"),
    ),
    startup_mode="earliest-offset",
    properties=_BROKERS,
)


def _readings_resource(name: str) -> dict:
    """A topic of readings as a table resource."""
    return {
        "kind": "SqlTable",
        "metadata": {"name": name},
        "spec": {
            "connector": "kafka",
            "fields": {
                "aid": "STRING",
                "cid": "STRING",
                "dataType": "STRING",
                "on": "BIGINT",
                "systemon": "BIGINT",
                "value": "STRING",
                "dvalue": "AS CAST(`value` AS DOUBLE)",
                "ts": "AS epoch2SQL(`on`, 'Europe/Berlin')",
                "watermark": "FOR `ts` AS `ts` - INTERVAL '5' SECOND",
            },
            "kafka": {"topic": name, "properties": _BROKERS, "scan.startup.mode": "latest-offset"},
            "value": {"format": "json", "json.fail-on-missing-field": False, "json.ignore-parse-errors": True},
        },
    }


METRICS_COPY_RESOURCES = (
    _readings_resource("metrics"),
    _readings_resource("metrics-copy"),
    {
        "kind": "SqlStatementSet",
        "metadata": {"name": "metrics-copy-job"},
        "spec": {
            "sqlstatements": ["INSERT INTO `metrics-copy` SELECT aid, cid, dataType, `on`, systemon, `value` FROM metrics;"],
            "tables": ["metrics", "metrics-copy"],
        },
    },
)
