"""Upsert changelogs: snapshot, changes and their laws, compaction, versions."""

import datetime as dt

from pyspark.sql import functions as F

from streamtables.operators.changelog import apply_changes, changes, compact, snapshot, versions

T0 = dt.datetime(2025, 10, 20, tzinfo=dt.timezone.utc)


def _log(spark, rows):
    return spark.createDataFrame(
        [(k, v is None, v, 0, o, T0 + dt.timedelta(seconds=o)) for o, k, v in rows],
        "k string, deleted boolean, v string, partition int, offset bigint, timestamp timestamp",
    )


def test_snapshot_last_message_wins_and_tombstones_delete(spark):
    rows = [(0, "a", "1"), (1, "b", "2"), (2, "a", "3"), (3, "b", None), (4, "c", None), (5, "d", "4"), (6, "d", None), (7, "d", "5")]
    snap = snapshot(_log(spark, rows), ["k"])
    assert sorted((r.k, r.v) for r in snap.collect()) == [("a", "3"), ("d", "5")]


def test_snapshot_ignores_row_order(spark):
    rows = [(7, "d", "5"), (0, "a", "1"), (6, "d", None), (2, "a", "3"), (5, "d", "4")]
    snap = snapshot(_log(spark, rows).repartition(3), ["k"])
    assert sorted((r.k, r.v) for r in snap.collect()) == [("a", "3"), ("d", "5")]


def test_changes_applied_to_old_give_new(spark):
    old = spark.createDataFrame([("a", "1", None), ("b", "2", "x"), ("c", "3", None)], "k string, v string, w string")
    new = spark.createDataFrame([("a", "1", None), ("b", "2", "y"), ("d", "4", None)], "k string, v string, w string")
    ch = changes(old, new, ["k"], ["v", "w"])
    ops = sorted((r.k, r.op) for r in ch.collect())
    assert ops == [("b", "upsert"), ("c", "delete"), ("d", "upsert")]
    rebuilt = apply_changes(old, ch, ["k"], ["v", "w"])
    assert sorted(rebuilt.collect()) == sorted(new.collect())


def test_compaction_keeps_last_per_key_bytes(spark):
    env = spark.createDataFrame(
        [(b"a", b"1", 0, 0), (b"a", b"2", 0, 1), (b"b", None, 0, 2), (None, b"x", 0, 3), (b"a", b"3", 1, 0)],
        "key binary, value binary, partition int, offset bigint",
    ).withColumn("timestamp", F.lit(T0).cast("timestamp"))
    got = sorted((r.partition, r.offset, r.key, r.value) for r in compact(env).collect())
    assert got == [(0, 1, b"a", b"2"), (0, 2, b"b", None), (1, 0, b"a", b"3")]


def test_versions_intervals(spark):
    def ms(d):
        return int((T0 + dt.timedelta(days=d)).timestamp() * 1000)

    log = spark.createDataFrame(
        [("a", False, "v1", ms(0), 0, 0), ("a", False, "v1", ms(0), 0, 1), ("a", False, "v2", ms(2), 0, 2),
         ("a", True, None, None, 0, 3)],
        "k string, deleted boolean, name string, on bigint, partition int, offset bigint",
    ).withColumn("timestamp", F.lit(T0 + dt.timedelta(days=5)).cast("timestamp"))
    v = versions(log, ["k"], ["name"]).orderBy("valid_from").collect()
    assert [(r.name, r.valid_from, r.valid_to) for r in v] == [
        ("v1", T0.replace(tzinfo=None), (T0 + dt.timedelta(days=2)).replace(tzinfo=None)),
        ("v2", (T0 + dt.timedelta(days=2)).replace(tzinfo=None), (T0 + dt.timedelta(days=5)).replace(tzinfo=None)),
    ]
