"""Table specs, statement sets and streaming behaviour: watermarks, restarts, refusals."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from streamtables.plans.catalog import METRICS
from streamtables.plans.specs import TableSpec, parse_watermark

RESOURCE = {
    "metadata": {"name": "metrics"},
    "spec": {
        "connector": "kafka",
        "fields": {
            "aid": "STRING",
            "value": "STRING",
            "dvalue": "AS CAST(`value` AS DOUBLE)",
            "on": "BIGINT",
            "ts": "AS epoch2SQL(`on`, 'Europe/Berlin')",
            "watermark": "FOR `ts` AS `ts` - INTERVAL '5' SECOND",
        },
        "kafka": {"topic": "metrics", "properties": {"bootstrap.servers": "broker:9092"}, "scan.startup.mode": "latest-offset"},
        "value": {"format": "json", "json.fail-on-missing-field": False, "json.ignore-parse-errors": True},
    },
}


def test_spec_from_resource():
    spec = TableSpec.from_resource(RESOURCE)
    assert spec.column_names == ["aid", "dvalue", "on", "ts", "value"]
    assert spec.physical_names == ["aid", "on", "value"]
    assert spec.watermark == ("ts", "5 seconds")
    assert spec.ignore_parse_errors and not spec.fail_on_missing_field
    assert spec.kafka_options()["startingOffsets"] == "latest"


def test_list_form_keeps_order_and_refuses_bad_specs():
    res = {"metadata": {"name": "t"}, "spec": dict(RESOURCE["spec"], fields=[{"b": "STRING"}, {"a": "BIGINT"}, {"b": "INT"}])}
    spec = TableSpec.from_resource(res)
    assert [(f.name, f.type) for f in spec.fields] == [("b", "INT"), ("a", "BIGINT")]
    with pytest.raises(ValueError):
        TableSpec.from_resource({"metadata": {"name": "t"}, "spec": dict(RESOURCE["spec"], connector="wrong")})
    with pytest.raises(ValueError):
        TableSpec.from_resource({"metadata": {"name": "t"}, "spec": dict(RESOURCE["spec"], connector="upsert-kafka")})
    with pytest.raises(ValueError):
        parse_watermark("FOR ts AS other - INTERVAL '5' SECOND")


def _envelopes(spark, rows):
    # made-up metric messages: (seconds, value) pairs of one component
    data = [
        (b"c", f'{{"aid":"a","cid":"c","dataType":"Number","on":{s * 1000},"systemon":0,"value":"{v}"}}'.encode(), "metrics", 0, i,
         dt.datetime(2025, 10, 20, tzinfo=dt.timezone.utc))
        for i, (s, v) in rows
    ]
    return spark.createDataFrame(data, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")


def test_watermark_drops_late_rows_between_batches(spark, tmp_path):
    from streamtables.plans.tables import read_table

    batches = [[(1, 1), (12, 2)], [(40, 3)], [(2, 4), (41, 5)], [(3, 6), (100, 7)]]
    src = tmp_path / "src"
    off = 0
    for b, rows in enumerate(batches):
        numbered = []
        for r in rows:
            numbered.append((off, r))
            off += 1
        _envelopes(spark, numbered).write.parquet(str(src / f"b{b}"))
    table = read_table(spark, METRICS, path=str(src), streaming=True, max_files_per_trigger=1)
    # Berlin wall clock of epoch 0 is 01:00; windows follow the wall clock.
    agg = table.groupBy(F.window("rowtime", "10 seconds")).agg(F.sum("dvalue").alias("s"))
    q = (
        agg.writeStream.outputMode("append").format("memory").queryName("late_windows")
        .option("checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    got = dict(sorted((r.window.start.second, r.s) for r in spark.table("late_windows").collect()))
    # Whether the row at 2 s still counts depends on where micro-batches end (the
    # watermark moves between batches); the row at 3 s is always behind it.
    assert got[10] == 2.0 and got[40] == 8.0 and got[0] in (1.0, 5.0)
    assert set(got) == {0, 10, 40}
