"""epoch2SQL, getJsonField and the lenient casts, as column expressions and in SQL."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from streamtables.functions.scalars import (
    epoch_to_local,
    json_field,
    reading_double,
    register_functions,
    valid_zone,
    zone_region_ids,
)
from streamtables.plans.catalog import METRICS
from streamtables.queries.inputs import metric_envelopes
from streamtables.queries.series import numeric_readings
from streamtables.sources.decode import rejects

EPOCH_CASES = [
    (0, "UTC", dt.datetime(1970, 1, 1)),
    (-1, "UTC", dt.datetime(1969, 12, 31, 23, 59, 59, 999000)),
    (0, "+05:30", dt.datetime(1970, 1, 1, 5, 30)),
    (1704067207179, "Europe/Berlin", dt.datetime(2024, 1, 1, 1, 0, 7, 179000)),
    (1711846799999, "Europe/Berlin", dt.datetime(2024, 3, 31, 1, 59, 59, 999000)),
    (1711846800000, "Europe/Berlin", dt.datetime(2024, 3, 31, 3, 0)),
    (1729989000000, "Europe/Berlin", dt.datetime(2024, 10, 27, 2, 30)),
    (1729992600000, "Europe/Berlin", dt.datetime(2024, 10, 27, 2, 30)),
    (None, "UTC", None),
]

JSON_CASES = [
    (None, "id", None),
    ("", "id", None),
    ("", "", None),
    ("", None, None),
    ("{}", "id", None),
    ('{"id":"urn:123"}', "id", "urn:123"),
    ('{"id":"urn:123"}', "depth", None),
    ('{"depth": {"type": "Property", "value": "1.0"}}', "depth", "1.0"),
    ('{"a":true}', "a", "true"),
    ('{"a":1.50}', "a", "1.50"),
    ('{"a":null}', "a", None),
    ('{"a":["x"]}', "a", "x"),
    ('{"a":[1,2]}', "a", None),
    ('{"a":{"type":"R"}}', "a", None),
    ('{"a":{"value":{"x":1}}}', "a", None),
    ('{"a":"{\\"value\\":1}"}', "a", '{"value":1}'),
    ('{"a.b":"x"}', "a.b", "x"),
    ('{"http://x/y#z":{"value":7}}', "http://x/y#z", "7"),
    ('[{"a":1}]', "a", None),
    ('{"t":{"type":"Property","value":34.80,"unitCode":"CEL"}}', "t", "34.80"),
    ('{"f":{"type":"Property","value":7e-1}}', "f", "7e-1"),
    ('{"a":1,"a":2}', "a", "2"),
    ("{a:1.50}", "a", "1.50"),
    ('{"a":[2.50]}', "a", "2.50"),
    ('{"a":', "a", None),
    ('{"a":-0}', "a", "-0"),
    ('{"b":"} 2.5","c":{"d":[1]},"a":{"type":"P","value":1.50}}', "a", "1.50"),
    ('{a1:2.0, a:"x 1.0 \\" 5"}', "a", 'x 1.0 " 5'),
    ('{"b":{"x":1,"x":2},"a":1e3}', "a", "1e3"),
    ('{"a":1} {"a":2}', "a", None),
    ('{"a":1} junk}', "a", None),
]


@pytest.mark.parametrize("tz", ["UTC", "America/New_York"])
def test_epoch_to_local(spark, tz):
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        df = spark.createDataFrame([(m, z) for m, z, _ in EPOCH_CASES], "ms bigint, zone string")
        got = [r[0] for r in df.select(epoch_to_local("ms", F.col("zone"))).collect()]
        register_functions(spark)
        df.createOrReplaceTempView("epochs")
        via_sql = [r[0] for r in spark.sql("SELECT epoch2SQL(ms, zone) FROM epochs").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    want = [w for _, _, w in EPOCH_CASES]
    assert got == want
    assert via_sql == want


def test_unknown_zone_raises(spark):
    df = spark.createDataFrame([(0, "Mars/X")], "ms bigint, zone string")
    with pytest.raises(Exception):
        df.select(epoch_to_local("ms", F.col("zone"))).collect()


def test_valid_zone(spark):
    zones = ["Europe/Berlin", "UTC", "GMT", "Z", "+05:30", "PST", "europe/berlin", " Europe/Berlin", "", None, "Mars/Phobos"]
    df = spark.createDataFrame([(z,) for z in zones], "z string")
    got = [r[0] for r in df.select(valid_zone("z", zone_region_ids(spark))).collect()]
    assert got == [True, True, True, True, True, False, False, False, False, False, False]


@pytest.mark.parametrize("json,field,want", JSON_CASES)
def test_json_field(spark, json, field, want):
    df = spark.createDataFrame([(json, field)], "j string, f string")
    assert df.select(json_field("j", F.col("f"))).first()[0] == want


def test_json_field_sql_matches(spark):
    register_functions(spark)
    df = spark.createDataFrame([(j, f) for j, f, _ in JSON_CASES], "j string, f string")
    df.createOrReplaceTempView("json_cases")
    got = [r[0] for r in spark.sql("SELECT getJsonField(j, f) FROM json_cases").collect()]
    assert got == [w for _, _, w in JSON_CASES]


def test_reading_double(spark):
    # made-up readings covering the accepted and refused forms
    texts = ["21.50", " 68.77 ", "1e3", "-2.5E+2", "NaN", "Infinity", "-Infinity", "1e400", "0x1F", "12,5", "n/a", "", None, "1.5d", ".5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(reading_double("t")).collect()]
    assert got[:4] == [21.5, 68.77, 1000.0, -250.0]
    assert got[4] != got[4]  # NaN
    assert got[5:8] == [float("inf"), float("-inf"), float("inf")]
    assert got[8:14] == [None] * 6
    assert got[14] == 0.5


def test_no_python_in_plan(spark):
    df = spark.createDataFrame([('{"a":1}', 0)], "j string, ms bigint")
    plan = df.select(json_field("j", "a"), epoch_to_local("ms", "UTC"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_each_message_is_parsed_once(spark, sf001):
    envelopes = metric_envelopes(spark, sf001)
    for frame in (numeric_readings(spark, sf001), rejects(envelopes, METRICS)):
        plan = frame._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json(") == 1
