"""Rows that once gave wrong answers: made up here, each with its expected result."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from streamtables.functions.scalars import closed_object, integer_text, valid_zone
from streamtables.plans.catalog import METRICS
from streamtables.queries.registry import merge_batches
from streamtables.sources.decode import decode

ENVELOPE = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
A, C = "0" * 8 + "-0000-0000-0000-" + "0" * 12, "1" * 8 + "-0000-0000-0000-" + "0" * 12


def change(offset, day, cid, value):
    key = json.dumps({"aid": "a", "cid": cid}).encode()
    body = None if value is None else json.dumps({"aid": "a", "cid": cid, "name": value, "on": offset}).encode()
    return key, body, "components", 0, offset, dt.datetime(2025, 10, day, 12)


def test_merge_takes_up_new_days_and_late_messages_of_the_last(spark, tmp_path):
    first = [change(0, 20, "x", "one"), change(1, 20, "y", "one"), change(2, 21, "x", None)]
    second = [*first, change(3, 21, "z", "one"), change(4, 22, "y", "two")]
    names = lambda rows: {r["cid"]: r["name"] for r in merge_batches(spark, spark.createDataFrame(rows, ENVELOPE), f"{tmp_path}/t").collect()}
    assert names(first) == {"y": "one"}
    assert names(second) == {"y": "two", "z": "one"}
    assert names(second) == {"y": "two", "z": "one"}


def test_text_after_an_object_or_number_is_refused(spark):
    rows = [(None, v, "metrics", 0, i, None) for i, v in enumerate([b'{"aid": "b"}', b'{"aid": "b"} trailing', b'{"aid": "b"} \n'])]
    found = decode(spark.createDataFrame(rows, ENVELOPE), METRICS)
    assert sorted(r["offset"] for r in found.collect()) == [0, 2]
    one = spark.range(1)
    assert one.select(integer_text(F.lit("12\n"))).first()[0] is None
    assert one.select(closed_object(F.lit("[1]"))).first()[0] is None


@pytest.mark.parametrize(
    "zone, good", [("+19:00", False), ("+18:30", False), ("+05:3012", False), ("UTC\n", False), ("+18:00", True), ("-0530", True), ("UTC+5", True)]
)
def test_fixed_zones(spark, zone, good):
    assert spark.range(1).select(valid_zone(F.lit(zone), ["Europe/Berlin"])).first()[0] is good


def test_decoding_takes_exactly_one_object_and_keeps_number_text(spark):
    # made-up metric messages: text, and the value and time that they give if they count
    cases = [
        ('{"value":21.50,"on":12}', ("21.50", 12)),
        ('{"value":1e3,"on":"+7"}', ("1e3", 7)),
        ('{"value":-0,"on":1.0}', ("-0", None)),
        ('{"value":"a \\" 1.50","on":null}', ('a " 1.50', None)),
        (' {"value":true}\n', ("true", None)),
        ('{"value":"%s"}' % ("x\\\\1" * 20_000), ("x\\1" * 20_000, None)),
        ('{"aid":"b"} {"aid":"c"}', None),
        ('{"aid":"b"} junk}', None),
        ('{"aid":"b"},{"aid":"c"}', None),
        ('{"value":01}', None),
        ('"text"', None),
    ]
    rows = [(None, text.encode(), "metrics", 0, i, dt.datetime(2025, 10, 20)) for i, (text, _) in enumerate(cases)]
    envelopes = spark.createDataFrame(rows, ENVELOPE)
    got = {r["offset"]: (r["value"], r["on"]) for r in decode(envelopes, METRICS).collect()}
    assert got == {i: want for i, (_, want) in enumerate(cases) if want}


def test_strict_decoding_refuses_missing_members_but_takes_null(spark):
    full = '{"aid":null,"value":"1","on":1,"cid":"c","systemon":2,"dataType":"Number"}'
    rows = lambda text: spark.createDataFrame([(None, text.encode(), "metrics", 0, 0, dt.datetime(2025, 10, 20))], ENVELOPE)
    assert decode(rows(full), METRICS, fail_on_missing_field=True).first()["aid"] is None
    with pytest.raises(Exception, match="missing field"):
        decode(rows(full.replace('"aid":null,', "")), METRICS, fail_on_missing_field=True).collect()
