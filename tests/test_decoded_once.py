"""Queries that use the readings several times decode the topic only once.

The messages are made up for the test.
"""

import datetime as dt
import json

import pytest
from streamtables.queries import energy, models, readings, registry, series

ENVELOPE = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
START = 1_761_400_000_000


@pytest.fixture(scope="module")
def topics(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("topics")
    ids = {"aid": "a", "cid": "c"}

    def write(name, messages):
        at = dt.datetime(2025, 10, 25)
        rows = [(json.dumps(ids).encode(), json.dumps(ids | m).encode(), name, 0, i, at) for i, m in enumerate(messages)]
        spark.createDataFrame(rows, ENVELOPE).write.parquet(f"{path}/{name}.parquet")

    times = [START + i * 7_200_000 for i in range(4)]
    write("metric_messages", [{"dataType": "Number", "value": "2.5", "on": t, "systemon": t + 5} for t in times])
    write("component_changes", [{"name": "n", "componentType": "t", "dataType": "Number", "unit": "Watt", "on": START - 1000}])
    return str(path)


@pytest.mark.parametrize(
    "query",
    [
        models.component_forecast,
        series.ewma_smoothing,
        energy.account_energy_daily,
        series.hourly_resample_ffill,
        readings.arrival_delay_stats,
        series.component_silence,
    ],
)
def test_topic_is_decoded_once(spark, topics, query):
    found = query(spark, topics)
    assert found.count() > 0
    assert not [f for f in found.inputFiles() if "metric_messages" in f]


@pytest.mark.parametrize(
    "query, costly",
    [
        (registry.stale_components, "convert_timezone("),
        (readings.clock_skew_readings, "systemon, \\A"),
    ],
)
def test_costly_columns_are_computed_once(spark, topics, query, costly, capsys):
    query(spark, topics).explain()
    assert capsys.readouterr().out.count(costly) == 1


@pytest.fixture(scope="module")
def subscribed(spark, tmp_path_factory):
    """One component with a message an hour, and two subscriptions with a gap of two hours."""
    path = tmp_path_factory.mktemp("subscribed")
    aid, cid = "00000000-0000-0000-0000-00000000000a", "00000000-0000-0000-0000-00000000000c"
    day = dt.datetime(2025, 10, 25)
    hours = [day + dt.timedelta(hours=h) for h in range(7)]
    body = json.dumps({"aid": aid, "cid": cid, "dataType": "Number", "value": "1", "on": START, "systemon": START}).encode()
    rows = [(None, body, "metrics", 0, i, at + dt.timedelta(minutes=30)) for i, at in enumerate(hours)]
    spark.createDataFrame(rows, ENVELOPE).write.parquet(f"{path}/metric_messages.parquet")
    request = json.dumps({"service": "metrics", "components": [[aid, cid]]})
    requests = [(1, "x", "p", request, hours[0], hours[2]), (2, "y", "p", request, hours[4], hours[6])]
    schema = "request_id bigint, connection_id string, principal string, message string, received_at timestamp, closed_at timestamp"
    spark.createDataFrame(requests, schema).write.parquet(f"{path}/subscription_requests.parquet")
    spark.createDataFrame([("p", aid)], "principal string, aid string").write.parquet(f"{path}/account_grants.parquet")
    return str(path)
