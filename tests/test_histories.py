"""Value histories, energy from power readings and ranked senders against brute-force loops.

All messages and readings here are made up for the tests.
"""

import datetime as dt
import json
import random
from collections import Counter, defaultdict
from zoneinfo import ZoneInfo

import pytest
from streamtables.queries import energy, top_senders

BERLIN = ZoneInfo("Europe/Berlin")
START = dt.datetime(2025, 10, 20)


def test_energy_matches_a_loop_over_days_of_23_and_25_hours(spark):
    rng, rows, ms = random.Random(9), [], lambda t: int(t.timestamp() * 1000)
    for cid, first in (("a", dt.datetime(2025, 10, 24, tzinfo=BERLIN)), ("b", dt.datetime(2025, 3, 28, 22, tzinfo=BERLIN)), ("c", dt.datetime(2025, 10, 26, tzinfo=BERLIN))):
        at = ms(first)
        for n in range(40):
            rows.append(("acc", cid, at, n, 0, rng.choice([-5.0, 100.0, 250.5])))
            at += rng.choice([0, 1, 60_000, 3_600_000, 20 * 3_600_000, 50 * 3_600_000])
    expected = defaultdict(lambda: [0.0, 0.0, set()])
    for cid in "abc":
        own = sorted(r[2:] for r in rows if r[1] == cid)
        for (at, _, _, watts), following in zip(own, own[1:]):
            until = min(following[0], at + 24 * 3_600_000)
            while at < until:
                day = dt.datetime.fromtimestamp(at / 1000, BERLIN).date()
                end = min(until, ms(dt.datetime.combine(day + dt.timedelta(1), dt.time(), BERLIN)))
                total = expected[day]
                total[0] += watts * (end - at) / 3.6e9
                total[1] += (end - at) / 3.6e6
                total[2].add(cid)
                at = end
    found = energy.energy_by_day(spark.createDataFrame(rows, "aid string, cid string, `on` bigint, offset bigint, partition int, watts double")).collect()
    assert {r.day: r.components for r in found} == {d: len(t[2]) for d, t in expected.items()}
    for r in found:
        assert (r.kwh, r.covered_hours) == pytest.approx(expected[r.day][:2])


def test_units_are_converted_by_exact_name(spark):
    rows = [(300.0, "Kelvin"), (250.0, "kPa"), (1.5, "kW"), (2.0, "kw"), (3.0, None)]
    found = energy.in_base_units(spark.createDataFrame(rows, "dvalue double, unit string")).collect()
    assert [(r.base_value, r.base_unit) for r in found] == [(300.0 - 273.15, "Degrees Celsius"), (2.5, "Bar"), (1500.0, "Watt"), (2.0, "kw"), (3.0, None)]


def test_top_senders_do_not_depend_on_batches_or_restarts(spark, tmp_path):
    rng, rows, sent = random.Random(5), [], Counter()
    for n in range(300):
        aid, cid, at = rng.choice("xy"), f"c{rng.randrange(9)}", START + dt.timedelta(minutes=7 * n)
        value = json.dumps({"aid": aid, "cid": cid, "value": "v" * rng.randrange(5)}).encode()
        rows.append((None, value, "metrics", 0, n, at))
        sent[aid, at.date(), cid] += len(value)
    expected = set()
    for aid, day in {k[:2] for k in sent}:
        order = sorted((-size, k[2]) for k, size in sent.items() if k[:2] == (aid, day))
        expected |= {(aid, day, rank, cid, -size) for rank, (size, cid) in enumerate(order[:3], 1)}
    first = 0
    for cut in (40, 41, 170, 300):  # each turn stops the stream and starts it again
        new = spark.createDataFrame(rows[first:cut], "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")
        new.coalesce(1).write.mode("append").parquet(f"{tmp_path}/topic")
        found, first = top_senders.follow_top_senders(spark, f"{tmp_path}/topic", f"{tmp_path}/job", most=3), cut
    assert {(r.aid, r.day, r["rank"], r.cid, r.bytes) for r in found.collect()} == expected
