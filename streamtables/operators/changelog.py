"""Upsert changelogs: decoding, snapshots, compaction, versions, diffs and merges.

An upsert topic carries the key in the message key and the row (or NULL, a tombstone)
in the value. The current table is the last message per key with tombstones removed.
Every operator here is an aggregate or a join on the key, so it partitions by key and
runs the same way in batch and, where Spark allows, on streams.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from streamtables.functions.scalars import closed_object, exact_number_members, ms_instant
from streamtables.plans.specs import TableSpec
from streamtables.sources.decode import message_text, typed_member


def _string_member(members: Column, name: str) -> Column:
    hits = F.filter(F.map_entries(members), lambda e: e["key"] == F.lit(name))
    v = F.try_element_at(hits, F.lit(-1))["value"]
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def decode_changelog(envelopes: DataFrame, spec: TableSpec, carry: Sequence[str] = ()) -> DataFrame:
    """Decode an upsert topic into ``key columns, deleted, value columns, position``.

    The key is a JSON object whose key members are JSON strings (member order and
    spacing do not matter). Messages with an undecodable key, or a value that is neither
    NULL nor a JSON object, are dropped. ``deleted`` marks tombstones; their value
    columns are NULL.
    """
    keys = list(spec.primary_key)
    values = [f for f in spec.physical if f.name not in keys]
    key_members = F.from_json(closed_object(message_text(F.col("key"))), "map<string,variant>")
    text = message_text(F.col("value"))
    schema = StructType([StructField(f.name, StringType()) for f in values])
    staged = envelopes.select(
        *[_string_member(key_members, k).alias(k) for k in keys],
        F.col("value").isNull().alias("deleted"),
        closed_object(text).isNotNull().alias("__object"),
        F.from_json(exact_number_members(text), schema).alias("__v"),
        "partition",
        "offset",
        "timestamp",
        *carry,
    )
    ok = F.lit(True)
    for k in keys:
        ok = ok & F.col(k).isNotNull()
    staged = staged.where(ok & (F.col("deleted") | F.col("__object")))
    return staged.select(
        *keys,
        "deleted",
        *[typed_member(F.col("__v").getField(f.name), f.type).alias(f.name) for f in values],
        "partition",
        "offset",
        "timestamp",
        *carry,
    )


def _last_message(changelog: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Last message per key, tombstones included.

    Within one partition log position decides; a key spread over several partitions is
    decided by timestamp, then partition, then offset. One aggregate with partial
    aggregation, so a busy key costs one row per map task before the shuffle.
    """
    rest = [c for c in changelog.columns if c not in keys]
    row = F.struct(*rest)
    return (
        changelog.groupBy(*keys)
        .agg(
            F.max_by(row, F.col("offset")).alias("__by_offset"),
            F.max_by(row, F.struct("timestamp", "partition", "offset")).alias("__by_time"),
            F.min("partition").alias("__pmin"),
            F.max("partition").alias("__pmax"),
        )
        .select(
            *keys,
            F.when(F.col("__pmin") == F.col("__pmax"), F.col("__by_offset"))
            .otherwise(F.col("__by_time"))
            .alias("__w"),
        )
        .select(*keys, *[F.col("__w").getField(c).alias(c) for c in rest])
    )


def snapshot(changelog: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Current table of a decoded changelog: last message per key, deletes removed."""
    return _last_message(changelog, keys).where(~F.col("deleted")).drop("deleted")


def compact(envelopes: DataFrame) -> DataFrame:
    """Log compaction: per (partition, raw key bytes) the highest-offset message.

    Tombstones are kept; NULL keys are dropped, as compaction requires keys.
    """
    return (
        envelopes.where(F.col("key").isNotNull())
        .groupBy("partition", "key")
        .agg(F.max_by(F.struct("offset", "value", "timestamp"), "offset").alias("__m"))
        .select("partition", "__m.offset", "key", "__m.value", "__m.timestamp")
    )


def versions(changelog: DataFrame, keys: Sequence[str], value_cols: Sequence[str], time_col: str = "on") -> DataFrame:
    """Versioned table: every registration with its ``[valid_from, valid_to)`` interval.

    A message's version time is its value's ``time_col`` (epoch ms) as an instant, or its
    timestamp (to the millisecond) for tombstones and values without one. Equal version
    times keep the highest offset. ``valid_to`` is the key's next version time; deleted
    stretches have no row. The window per key holds only that key's registrations.
    """
    keys = list(keys)
    vt = F.coalesce(
        F.when(~F.col("deleted"), ms_instant(F.col(time_col))),
        F.timestamp_millis(F.unix_millis("timestamp")),
    )
    rows = changelog.withColumn("__vt", vt)
    rest = [c for c in rows.columns if c not in keys + ["__vt"]]
    one = (
        rows.groupBy(*keys, "__vt")
        .agg(F.max_by(F.struct(*rest), "offset").alias("__r"))
        .select(*keys, "__vt", *[F.col("__r").getField(c).alias(c) for c in rest])
    )
    w = Window.partitionBy(*keys).orderBy("__vt")
    return (
        one.withColumn("valid_to", F.lead("__vt").over(w))
        .where(~F.col("deleted"))
        .select(*keys, F.col("__vt").alias("valid_from"), "valid_to", *value_cols)
    )


def changes(old: DataFrame, new: DataFrame, keys: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Upserts and deletes that turn snapshot ``old`` into ``new``.

    ``op`` is ``upsert`` (with new values) for new keys and changed rows, ``delete``
    (NULL values) for keys that left. Equal rows, NULL equal to NULL, give nothing.
    """
    keys = list(keys)
    o = old.select(*keys, F.struct(*value_cols).alias("__o"))
    n = new.select(*keys, F.struct(*value_cols).alias("__n"))
    j = o.join(n, keys, "full_outer")
    op = (
        F.when(F.col("__n").isNull(), F.lit("delete"))
        .when(F.col("__o").isNull(), F.lit("upsert"))
        .when(~F.col("__o").eqNullSafe(F.col("__n")), F.lit("upsert"))
    )
    return j.select(*keys, op.alias("op"), *[F.col("__n").getField(c).alias(c) for c in value_cols]).where(
        F.col("op").isNotNull()
    )


def apply_changes(table: DataFrame, change_rows: DataFrame, keys: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Apply upsert/delete rows to a table (the inverse law of ``changes``)."""
    keys = list(keys)
    kept = table.select(*keys, *value_cols).join(change_rows.select(*keys), keys, "left_anti")
    ups = change_rows.where(F.col("op") == "upsert").select(*keys, *value_cols)
    return kept.unionByName(ups)


def encode_keyed(df: DataFrame, keys: Sequence[str], value_cols: Sequence[str], deleted: Column | None = None) -> DataFrame:
    """Keyed messages: JSON key of the (composite) key, JSON row as value, NULL to delete.

    NULL fields are written as ``null`` so that decoding gives them back exactly.
    """
    keep_nulls = {"ignoreNullFields": "false"}
    key = F.to_json(F.struct(*keys), keep_nulls)
    value = F.to_json(F.struct(*value_cols), keep_nulls)
    if deleted is not None:
        value = F.when(~deleted, value)
    return df.select(key.alias("key_json"), value.alias("value_json"), *[c for c in df.columns])
