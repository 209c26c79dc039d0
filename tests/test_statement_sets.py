"""Statement sets from resource documents, their updates, and message formats.

All messages and resources here are made up for the tests.
"""

import copy
import datetime as dt
import os

import pytest

from streamtables.plans.catalog import METRICS, METRICS_COPY, METRICS_COPY_RESOURCES
from streamtables.plans.resources import statement_set
from streamtables.plans.specs import TableSpec
from streamtables.queries.readings import metrics_table_read
from streamtables.sources.decode import decode

ENVELOPE = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def write_messages(spark, path, offsets):
    rows = [(None, b'{"aid":"a","dataType":"Number","value":"%d"}' % i, "metrics", 0, i, dt.datetime(2025, 10, 20, i)) for i in offsets]
    spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("append").parquet(path)


def changed(position, *keys, value=None):
    """The declared copy job with one entry of one document set, or removed."""
    documents = copy.deepcopy(list(METRICS_COPY_RESOURCES))
    inner = documents[position]["spec"]
    for k in keys[:-1]:
        inner = inner[k]
    inner[keys[-1]] = value
    if value is None:
        del inner[keys[-1]]
    return documents


@pytest.mark.parametrize(
    "documents, reason",
    [
        (changed(0, "connector", value="filesystem"), "connector"),
        (changed(1, "kafka", "topic"), "topic"),
        (changed(1, "kafka", "properties", value={}), "servers"),
        (changed(0, "value"), "value block"),
        (changed(0, "value", "format", value="avro"), "format"),
        (changed(2, "tables", value=["metrics", "elsewhere"]), "elsewhere"),
        (changed(2, "views", value=["latest"]), "latest"),
        (changed(2, "sqlstatements", value=["DROP TABLE metrics"]), "INSERT"),
        (changed(2, "updateStrategy", value="restart"), "restart"),
    ],
)
def test_incomplete_documents_are_refused(documents, reason):
    with pytest.raises(ValueError, match=reason):
        statement_set(documents)


def test_documents_with_views_settings_and_ordered_fields(spark, tmp_path):
    view = {"kind": "SqlView", "metadata": {"name": "latest"}, "spec": {"name": "newest", "sqlstatement": "SELECT max(`on`) AS m, aid FROM metrics GROUP BY aid"}}
    documents = [*changed(2, "views", value=["latest"]), view]
    documents[2]["spec"]["sqlsettings"] = [{"pipeline.name": "my job", "spark.sql.shuffle.partitions": 3}, {"a": "b"}]
    documents[1]["spec"]["fields"] = [{"value": "STRING"}, {"aid": "STRING"}, {"value": "BIGINT"}]
    sset = statement_set(documents)
    assert (sset.job_name, dict(sset.settings)["spark.sql.shuffle.partitions"], sset.views[0].name) == ("my job", "3", "newest")
    assert sset.table("metrics-copy").physical_names == ["value", "aid"] and sset.table("metrics").physical_names[0] == "aid"
    assert statement_set(METRICS_COPY_RESOURCES).job_name == "default/metrics-copy-job"


TEXTS = [None, "", " ", "a,b", 'q"x"', '"', '""', "l\nm", "l\r\nm", "\r", " lead", "trail ", "\\", '\\"', "é", "\t", "null", "x y", '",\n' * 20_000]


def test_csv_records_of_another_shape_are_malformed(spark):
    target = TableSpec(name="t", topic="t", fields=METRICS_COPY.physical[:2], value_format="csv")
    records = ["a,b", "a", "a,b,c", 'a"b,c', '"a,b', "", ",", None]
    envelopes = spark.createDataFrame([(None, None if r is None else r.encode(), "t", 0, i, dt.datetime(2025, 10, 20)) for i, r in enumerate(records)], ENVELOPE)
    assert [tuple(r) for r in decode(envelopes, target).collect()] == [("a", "b"), (None, None)]


def test_raw_topics_keep_their_payload(spark):
    target = TableSpec(name="t", topic="t", fields=METRICS_COPY.physical[:1], value_format="raw")
    envelopes = spark.createDataFrame([(None, b'{"aid": 1.50} x', "t", 0, 0, dt.datetime(2025, 10, 20))], ENVELOPE)
    assert decode(envelopes, target).first()["aid"] == '{"aid": 1.50} x'
    with pytest.raises(ValueError, match="exactly one"):
        TableSpec(name="t", topic="t", fields=METRICS_COPY.physical[:2], value_format="raw")


def test_start_positions_reach_the_kafka_source():
    start = lambda **k: TableSpec(name="t", topic="t", fields=METRICS.fields, **k).start_options()
    assert start(startup_mode="earliest-offset") == {"startingOffsets": "earliest"}
    assert start(startup_mode="timestamp", startup_position="1761523200000") == {"startingTimestamp": "1761523200000"}
    assert start(startup_mode="specific-offsets", startup_position="partition:0,offset:42;partition:1,offset:300") == {"startingOffsets": '{"t": {"0": 42, "1": 300}}'}
