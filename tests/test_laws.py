"""Laws the registry and subscription queries must keep on the shared test tables."""

from pyspark.sql import functions as F

from streamtables.operators.changelog import apply_changes
from streamtables.plans.catalog import COMPONENTS
from streamtables.queries import readings, registry
from streamtables.queries.inputs import component_envelopes

KEYS = ["aid", "cid"]
VALUES = ["name", "componentType", "dataType", "unit", "on"]


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_merge_batches_equals_snapshot(spark, sf001):
    cols = KEYS + VALUES + ["offset"]
    assert _rows(registry.component_table_merge(spark, sf001), cols) == _rows(registry.component_snapshot(spark, sf001), cols)


def test_upsert_changes_turn_old_into_new(spark, sf001):
    env = component_envelopes(spark, sf001)
    old = registry.registry_snapshot(spark, sf001, env.where(F.col("timestamp") < F.lit(registry.DEFAULT_CUT).cast("timestamp")))
    new = registry.component_snapshot(spark, sf001)
    ch = registry.upsert_changes(spark, sf001)
    assert _rows(apply_changes(old, ch, KEYS, VALUES), KEYS + VALUES) == _rows(new, KEYS + VALUES)


def test_keyed_records_decode_back(spark, sf001):
    from streamtables.operators.changelog import decode_changelog, snapshot

    enc = registry.keyed_records(spark, sf001)
    env = enc.select(
        F.col("key_json").cast("binary").alias("key"),
        F.col("value_json").cast("binary").alias("value"),
        F.lit("components").alias("topic"),
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
    back = snapshot(decode_changelog(env, COMPONENTS), KEYS)
    assert _rows(back, KEYS + VALUES) == _rows(registry.component_snapshot(spark, sf001), KEYS + VALUES)


def test_compaction_keeps_the_snapshot(spark, sf001):
    compacted = registry.changelog_compact(spark, sf001)
    from streamtables.operators.changelog import decode_changelog, snapshot

    again = snapshot(decode_changelog(compacted.withColumn("topic", F.lit("components")), COMPONENTS), KEYS)
    assert _rows(again, KEYS + VALUES) == _rows(registry.component_snapshot(spark, sf001), KEYS + VALUES)


def test_dedup_keeps_first_delivery(spark, sf001):
    d = readings.dedup_messages(spark, sf001)
    m = readings.metrics_table_read(spark, sf001)
    assert d.count() <= m.count()
    assert d.select("partition", "offset").distinct().count() == d.count()
