"""Queries compared with independent DuckDB statements of their results."""

import pytest

from compare import assert_same, duck
from streamtables.queries import readings, registry, series
from streamtables.queries.reference_sql import ORACLES

QUERIES = {
    "metrics_table_read": readings.metrics_table_read,
    "latest_component_view": readings.latest_component_view,
    "recent_readings": readings.recent_readings,
    "account_type_stats": readings.account_type_stats,
    "account_component_counts": readings.account_component_counts,
    "busiest_components": readings.busiest_components,
    "clock_skew_readings": readings.clock_skew_readings,
    "reading_validation": readings.reading_validation,
    "state_transitions": series.state_transitions,
    "late_rows": series.late_rows,
    "component_snapshot": registry.component_snapshot,
    "reading_deltas": series.reading_deltas,
    "moving_average": series.moving_average,
    "component_silence": series.component_silence,
    "account_usage_daily": readings.account_usage_daily,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, sf001, name):
    assert_same(QUERIES[name](spark, sf001), duck(ORACLES[name], sf001))
