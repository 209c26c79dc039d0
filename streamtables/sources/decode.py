"""Message decoding into a table's physical columns, and its reject report.

Decoding JSON is one ``from_json`` per message into string-typed members (exact, case-
sensitive names; a repeated member counts by its last occurrence; numbers keep their digits
as written), plus a check that the text is exactly one object. Typed columns are
then derived from the member text with lenient casts, so ``"on": "12"`` reads as 12 and
bad text becomes NULL instead of failing the stream.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from streamtables.functions.scalars import closed_object, computed_once, exact_number_members, integer_text, reading_double
from streamtables.plans.specs import TableSpec
from streamtables.sources.formats import csv_fields

_INTEGER_TYPES = {"BIGINT": "bigint", "INT": "int", "INTEGER": "int", "SMALLINT": "smallint", "TINYINT": "tinyint"}
_FLOAT_TYPES = {"DOUBLE": "double", "FLOAT": "float", "REAL": "float"}


def spark_type(type_text: str) -> str:
    """Spark spelling of a declared column type (``String``, ``TIMESTAMP(3)``, ``ROW<…>``)."""
    t = type_text.strip()
    u = t.upper()
    if u.startswith("TIMESTAMP(") or u == "TIMESTAMP":
        return "timestamp_ntz"
    if u.startswith("TIMESTAMP_LTZ") or u.startswith("TIMESTAMP WITH LOCAL TIME ZONE"):
        return "timestamp"
    if u.startswith("VARCHAR") or u == "STRING":
        return "string"
    if u.startswith("ROW<"):
        return "struct<" + t[4:]
    return t.lower()


def typed_member(text: Column, type_text: str) -> Column:
    """A member's text as the declared type; NULL when it does not fit."""
    u = type_text.strip().upper()
    if u in ("STRING",) or u.startswith("VARCHAR"):
        return text
    if u in _INTEGER_TYPES:
        return integer_text(text).try_cast(_INTEGER_TYPES[u])
    if u in _FLOAT_TYPES:
        return reading_double(text).cast(_FLOAT_TYPES[u])
    if u == "BOOLEAN":
        low = F.lower(text)
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    return text.try_cast(spark_type(type_text))


def message_text(value: Column) -> Column:
    """Message bytes as text; NULL for NULL or invalid UTF-8."""
    return F.when(F.is_valid_utf8(value), value.cast("string"))


def _member_schema(spec: TableSpec) -> StructType:
    return StructType([StructField(n, StringType()) for n in spec.physical_names])


def message_members(text: Column, spec: TableSpec) -> tuple[Column, Column]:
    """A struct with the text of each physical column, and what is NULL if the text is malformed."""
    names = spec.physical_names
    if spec.value_format == "csv":
        fields = csv_fields(text, len(names))
        return F.struct(*[F.get(fields, F.lit(i)).alias(n) for i, n in enumerate(names)]), fields
    if spec.value_format == "raw":
        return F.struct(text.alias(names[0])), text
    return F.from_json(exact_number_members(text), _member_schema(spec)), closed_object(text)


def decode(
    envelopes: DataFrame,
    spec: TableSpec,
    *,
    ignore_parse_errors: bool | None = None,
    fail_on_missing_field: bool | None = None,
    carry: Mapping[str, "str | Column"] | None = None,
) -> DataFrame:
    """Parse each message into the spec's physical and metadata columns, in field order.

    Messages whose value is NULL, not UTF-8 or malformed (for JSON: not one object) are skipped
    when ``ignore_parse_errors`` (the spec's setting by default), else they fail the job.
    Missing or null members give NULL; missing ones fail the job when ``fail_on_missing_field``.
    Computed columns are added by ``with_computed``. ``carry`` keeps envelope columns
    as extra columns: output name to envelope column name or expression, for example
    ``{"src_timestamp": "timestamp"}``.
    """
    ignore = spec.ignore_parse_errors if ignore_parse_errors is None else ignore_parse_errors
    strict_fields = spec.fail_on_missing_field if fail_on_missing_field is None else fail_on_missing_field
    carry = dict(carry or {})
    members, well_formed = message_members(message_text(F.col("value")), spec)
    staged = envelopes.select(
        *[F.col(c) for c in ("partition", "offset", "timestamp", "topic", "key")],
        *[(F.col(src) if isinstance(src, str) else src).alias(f"__carried_{dst}") for dst, src in carry.items()],
        well_formed.alias("__message"),
        computed_once(members).alias("__m"),
    )
    is_object = F.col("__message").isNotNull()
    if ignore:
        staged = staged.where(is_object)
    else:
        staged = staged.where(
            F.when(is_object, F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit(f"unparseable message in {spec.topic} at partition "),
                                       F.col("partition").cast("string"), F.lit(" offset "),
                                       F.col("offset").cast("string")))
            )
        )
    if strict_fields and spec.value_format == "json":
        names = F.array(*[F.lit(n) for n in spec.physical_names])
        complete = F.size(F.array_except(names, F.json_object_keys("__message"))) == 0
        staged = staged.where(
            F.when(complete, F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit(f"missing field in {spec.topic} at offset "),
                                       F.col("offset").cast("string")))
            )
        )
    cols: list[Column] = []
    for f in spec.fields:
        if f.kind == "metadata":
            cols.append(F.col(f.metadata).cast(spark_type(f.type)).alias(f.name))
        elif f.kind == "physical":
            cols.append(typed_member(F.col("__m").getField(f.name), f.type).alias(f.name))
    cols += [F.col(f"__carried_{dst}").alias(dst) for dst in carry]
    return staged.select(*cols)


def with_computed(df: DataFrame, spec: TableSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Add the spec's computed columns (Spark SQL text) in their declared positions."""
    for f in spec.fields:
        if f.kind == "computed":
            df = df.withColumn(f.name, F.expr(f.expr))
    extra = [c for c in df.columns if c not in spec.column_names and (c in keep)]
    return df.select(*[F.col(f"`{n}`") for n in spec.column_names], *extra)


def reject_reasons(envelopes: DataFrame, spec: TableSpec) -> DataFrame:
    """Messages that lenient decoding drops or that lack fields, with the first reason.

    Reasons, in order: ``null_value``, ``not_utf8``, ``not_json``, ``not_object``,
    ``missing_field`` (any physical member absent by exact name), ``bad_field`` (an
    integer member present and not null but not an integer or integer text). ``fields``
    names the members behind the last two reasons, in name order.
    """
    names = sorted(spec.physical_names)
    ints = [f.name for f in sorted(spec.physical, key=lambda f: f.name) if f.type.strip().upper() in _INTEGER_TYPES]
    value = F.col("value")
    text = message_text(value)
    staged = envelopes.select(
        "partition",
        "offset",
        "timestamp",
        value.alias("raw"),
        text.alias("__text"),
        computed_once(
            F.struct(
                F.json_object_keys(closed_object(text)).alias("keys"),
                F.from_json(exact_number_members(text), _member_schema(spec)).alias("members"),
            )
        ).alias("__parsed"),
    ).select("*", F.col("__parsed.keys").alias("__keys"), F.col("__parsed.members").alias("__m"))
    missing = F.array_compact(
        F.array(*[F.when(~F.array_contains("__keys", n), F.lit(n)) for n in names])
    )
    bad = F.array_compact(
        F.array(
            *[
                F.when(
                    F.array_contains("__keys", n)
                    & F.col("__m").getField(n).isNotNull()
                    & integer_text(F.col("__m").getField(n)).isNull(),
                    F.lit(n),
                )
                for n in ints
            ]
        )
    )
    reason = (
        F.when(F.col("raw").isNull(), "null_value")
        .when(F.col("__text").isNull(), "not_utf8")
        .when(F.col("__keys").isNull() & (F.try_parse_json("__text").isNull() | F.json_object_keys("__text").isNotNull()), "not_json")
        .when(F.col("__keys").isNull(), "not_object")
        .when(F.size(missing) > 0, "missing_field")
        .when(F.size(bad) > 0, "bad_field")
    )
    fields = (
        F.when(reason == "missing_field", F.array_join(missing, ","))
        .when(reason == "bad_field", F.array_join(bad, ","))
    )
    found = computed_once(F.struct(reason.alias("reason"), fields.alias("fields")))
    return staged.select("partition", "offset", "timestamp", "raw", found.alias("__found")).select(
        "partition", "offset", "timestamp", "__found.reason", "__found.fields", "raw"
    )


def rejects(envelopes: DataFrame, spec: TableSpec) -> DataFrame:
    """Rejected messages only: ``partition, offset, reason, fields, raw``."""
    return reject_reasons(envelopes, spec).where(F.col("reason").isNotNull()).drop("timestamp")


def skipped(value: Column) -> Column:
    """True for messages the lenient decoder skips (NULL, non-UTF-8, non-object)."""
    return closed_object(message_text(value)).isNull()
