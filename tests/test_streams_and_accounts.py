"""Keyed state on streams, daily merges, missed deliveries and erasure.

All messages and accounts here are made up for the tests.
"""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F
from streamtables.queries import accounts, readings, registry
from streamtables.queries.inputs import table_path

ENVELOPE = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
START = dt.datetime(2025, 10, 20)


def same_rows(a, b):
    assert sorted(a.columns) == sorted(b.columns)
    b = b.select(a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def deliveries():
    """Messages of two log partitions, many of them repeated after minutes or hours."""
    rng, rows = random.Random(4), []
    for partition in (0, 1):
        minute = 0
        for offset in range(150):
            minute += rng.choice([0, 1, 10, 60])
            value = b'{"aid":"%d","on":%d}' % (rng.randrange(6), partition)
            rows.append((rng.choice([None, b"", b"k"]), value, "metrics", partition, offset, START + dt.timedelta(minutes=minute)))
    return rows


def test_daily_figures_take_late_readings_and_replays(spark, tmp_path):
    day = lambda d: dt.date(2025, 10, d)
    # aid, day of the reading, value, day of arrival
    rows = [("a", day(1), 1.0, day(1)), ("a", day(1), None, day(1)), ("b", day(1), float("nan"), day(1)), ("a", day(1), 2.0, day(3)), ("a", day(2), 5.0, day(2))]
    merge = lambda *batches: accounts.merge_daily(
        spark, spark.createDataFrame([r for r in rows if r[3].day in batches], "aid string, day date, dvalue double, batch date"), f"{tmp_path}/t"
    )
    merge(1)
    merge(3)
    expected = {("a", day(1), 3, 2, 3.0, day(1), day(3), 1), ("b", day(1), 1, 0, None, day(1), day(1), 0), ("a", day(2), 1, 1, 5.0, day(2), day(2), 0)}
    assert {tuple(r) for r in merge(2).collect()} == expected
    assert {tuple(r) for r in merge(1, 3).collect()} == expected


def test_daily_figures_equal_a_full_recount(spark, sf001):
    found = accounts.account_daily_merge(spark, sf001)
    whole = readings.metrics_table_read(spark, sf001).where("aid is not null and `on` is not null")
    count = whole.groupBy("aid", F.date_add(F.lit(dt.date(1970, 1, 1)), F.floor(F.col("on") / 86_400_000).cast("int")).alias("day")).agg(F.count("*").alias("readings"))
    assert same_rows(found.select("aid", "day", "readings"), count)


def test_an_erased_account_occurs_nowhere(spark, sf001, tmp_path):
    aid = accounts.busiest_account(spark, sf001)
    first = {r["table_name"]: r for r in accounts.erase_account(spark, sf001, aid, f"{tmp_path}/a").collect()}
    assert first["metric_messages"]["removed"] > 0 and first["accounts"]["removed"] == 1
    assert all(r["total"] == r["removed"] + r["kept"] for r in first.values())
    again = accounts.erase_account(spark, f"{tmp_path}/a", aid.upper(), f"{tmp_path}/b").collect()
    assert len(again) == 7 and all(r["removed"] == 0 and r["total"] == first[r["table_name"]]["kept"] for r in again)
    left = spark.read.parquet(table_path(f"{tmp_path}/a", "metric_messages"))
    assert left.exceptAll(spark.read.parquet(table_path(sf001, "metric_messages"))).isEmpty()


def test_mentions_are_found_in_bytes_and_nested_texts(spark):
    rows = [(b"\xff{ABC", "x", None), (b"", "aBc.", None), (None, None, [("abc",)]), (b"ab", "c", [(None,)])]
    table = spark.createDataFrame(rows, "b binary, s string, a array<struct<t:string>>")
    assert [r[0] for r in table.select(accounts.mentions(table, "AbC")).collect()] == [True, True, True, False]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1), (1, 2, 0)])
def test_registry_merges_keep_the_newest_message(spark, tmp_path, order):
    def change(partition, offset, hour, cid, name):
        body = None if name is None else json.dumps({"name": name}).encode()
        return json.dumps({"aid": "a", "cid": cid}).encode(), body, "components", partition, offset, START + dt.timedelta(hours=hour)

    batches = [[change(0, 5, 1, "x", "old"), change(0, 6, 1, "y", "old")], [change(1, 0, 30, "x", "new"), change(0, 7, 30, "y", None)], [change(0, 8, 3, "z", "one")]]
    for i in (*order, 0):
        found = registry.merge_batches(spark, spark.createDataFrame(batches[i], ENVELOPE), f"{tmp_path}/t")
    assert {r["cid"]: r["name"] for r in found.collect()} == {"x": "new", "z": "one"}
