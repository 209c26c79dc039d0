"""Ordered per-key operators against brute-force versions on small, awkward inputs."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from streamtables.operators.sequences import ewma, range_window_with_context, running_max_before

T0 = dt.datetime(2025, 10, 20)


def test_ewma_matches_recursion_across_segments(spark):
    rnd = random.Random(7)
    rows = []
    # one busy key with 2,500 rows inside one hour (three segments), repeated times,
    # and a quiet key spread over several hours
    for i in range(2500):
        rows.append(("hot", T0 + dt.timedelta(milliseconds=i * 1000 // 2), i, rnd.uniform(-5, 5)))
    for i in range(40):
        rows.append(("quiet", T0 + dt.timedelta(minutes=17 * i), i, rnd.uniform(0, 100)))
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, offset bigint, x double")
    got = {(r.k, r.offset): r.ewma for r in ewma(df, ["k"], ["ts", "offset"], "ts", "x", 0.2).collect()}
    for key in ("hot", "quiet"):
        seq = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        e = None
        for _, _, off, x in seq:
            e = x if e is None else 0.2 * x + 0.8 * e
            assert abs(got[(key, off)] - e) < 1e-9 * max(1.0, abs(e))


def test_running_max_before_blockwise(spark):
    rnd = random.Random(3)
    rows = [(p, o, None if rnd.random() < 0.1 else rnd.randint(0, 1000)) for p in range(3) for o in range(300)]
    df = spark.createDataFrame(rows, "p int, o bigint, v int")
    got = {(r.p, r.o): r.max_before for r in running_max_before(df, "p", "o", "v", block=16).collect()}
    for p in range(3):
        best = None
        for o in range(300):
            assert got[(p, o)] == best
            v = rows[p * 300 + o][2]
            if v is not None:
                best = v if best is None else max(best, v)


def _spread_rows(rnd):
    # a busy key over several hours with repeated times, and a sparse key
    rows = [("hot", T0 + dt.timedelta(seconds=rnd.randint(0, 4 * 3600)), i, rnd.uniform(0, 9)) for i in range(600)]
    rows += [("sparse", T0 + dt.timedelta(hours=5 * i), 1000 + i, float(i)) for i in range(6)]
    return rows


def test_bucketed_neighbours_equal_plain_windows(spark):
    from streamtables.operators.sequences import next_in_order, previous_in_order

    df = spark.createDataFrame(_spread_rows(random.Random(11)), "k string, ts timestamp_ntz, offset bigint, x double")
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("ts"))
    hour = F.floor(micros / F.lit(3_600_000_000)).cast("long")
    order = [F.col("ts"), F.col("offset")]
    for fn in (previous_in_order, next_in_order):
        plain = {r.offset: (r.px, r.pt) for r in fn(df, ["k"], order, {"px": "x", "pt": "ts"}).collect()}
        bucketed = {r.offset: (r.px, r.pt) for r in fn(df, ["k"], order, {"px": "x", "pt": "ts"}, hour).collect()}
        assert plain == bucketed


def test_range_window_with_context_equals_plain(spark):
    from pyspark.sql import Window

    from streamtables.operators.sequences import range_window_with_context

    df = spark.createDataFrame(_spread_rows(random.Random(5)), "k string, ts timestamp_ntz, offset bigint, x double")
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("ts"))
    w = Window.partitionBy("k").orderBy(micros).rangeBetween(-600_000_000, 0)
    plain = {r.offset: (r.n, round(r.m, 9)) for r in df.select("offset", F.count(F.lit(1)).over(w).alias("n"), F.avg("x").over(w).alias("m")).collect()}
    ctx = range_window_with_context(df, ["k"], micros, 600_000_000, 3_600_000_000, {"n": F.count(F.lit(1)), "m": F.avg("x")})
    got = {r.offset: (r.n, round(r.m, 9)) for r in ctx.collect()}
    assert got == plain


@pytest.mark.parametrize("minutes", [10, 60, 150])
def test_frames_of_any_length_match_brute_force(spark, minutes):
    times = [0, 5, 10, 59, 60, 61, 69, 70, 150, 151, 209, 210, 211, 400]
    rows = spark.createDataFrame([("k", t * 60_000_000) for t in times], "k string, t bigint")
    found = range_window_with_context(rows, ["k"], F.col("t"), minutes * 60_000_000, 3_600_000_000, {"n": F.count("*")}).collect()
    assert sorted((r["t"] // 60_000_000, r["n"]) for r in found) == [(t, sum(t - minutes <= u <= t for u in times)) for t in times]
