"""Scalar functions of the metrics tables, as native column expressions.

``epoch_to_local`` and ``json_field`` are the platform's two SQL functions (``epoch2SQL``
and ``getJsonField``); ``reading_double`` and ``integer_text`` are the lenient casts the
decoders use. All of them stay inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Epoch milliseconds that Spark timestamps can hold (years 0001 to 9999).
_MS_MIN = -62135596800000
_MS_MAX = 253402300799999



def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")

# A decimal or exponent number; NaN and the infinities are handled separately.
_DECIMAL_TEXT = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
_WHITESPACE = " \t\n\r\f\u000b"

# Zone texts besides region ids that a zone lookup accepts: Z, UTC, GMT, UT, and fixed
# offsets (+h, +hh, +hh:mm, +hhmm, +hh:mm:ss, +hhmmss) of up to 18 hours, alone or after
# UTC, GMT or UT.
_OFFSET = (
    r"[+-]([0-9]|(0[0-9]|1[0-7])(:[0-5][0-9](:[0-5][0-9])?|[0-5][0-9]([0-5][0-9])?)?"
    r"|18(:00(:00)?|00(00)?)?)"
)
_FIXED_ZONE = rf"\A(Z|UTC|GMT|UT|{_OFFSET}|(UTC|GMT|UT){_OFFSET})\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit(c) -> Column:
    return c if isinstance(c, Column) else F.lit(c)


def computed_once(value: Column) -> Column:
    """The value as a column that is computed once per row, however often it is used later.

    Spark copies the expression of a plain column into every later condition that names it,
    so a costly one, such as a parsed message, would be computed again for each mention. It
    does not do so with generated columns. A select may hold one of these.
    """
    return F.explode(F.array(value))


def columns_once(frame: DataFrame, *columns: "str | Column") -> DataFrame:
    """These columns of the frame, each computed once per row; see ``computed_once``."""
    return frame.select(computed_once(F.struct(*columns)).alias("__row")).select("__row.*")


#: A JSON number outside strings, after everything that precedes it.
_NUMBER_AFTER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|(?<![:\[,\s])[0-9-])*+)(-?[0-9][0-9.eE+-]*+)'


def closed_object(text) -> Column:
    """The text if it is exactly one JSON object, else NULL.

    Spark's JSON functions stop at the end of the first value, so they accept an object
    that other text follows. As the first item of a longer array it has to end properly.
    """
    text = _col(text)
    items = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0,0,0]")))
    return F.when(F.ltrim(text, F.lit(" \t\r\n")).startswith("{") & (items == 4), text)
#: A number that Spark may print with other digits; whole numbers other than -0 keep theirs.
_PRINTED_ANEW = r"[:\[,]\s*+-?+(?:[0-9]++[.eE]|(?<=-)0)"


def exact_number_members(text) -> Column:
    """``exact_numbers`` where it makes a difference to members that are read as text."""
    text = _col(text)
    return F.when(text.rlike(_PRINTED_ANEW), exact_numbers(text)).otherwise(text)


def exact_numbers(text) -> Column:
    """JSON text with its numbers as strings, which keep the digits as written.

    Spark's JSON functions print numbers anew (``21.50`` as ``21.5``). Names and strings stay
    as they are. Text that is not JSON may become so; check it before.
    """
    return F.regexp_replace(_col(text), F.lit(_NUMBER_AFTER), F.lit('$1"$2"'))


def epoch_to_local(ms, zone) -> Column:
    """Wall-clock time (TIMESTAMP_NTZ, milliseconds) of epoch-ms ``ms`` in ``zone``.

    Independent of the session time zone. NULL for a NULL or out-of-range ``ms``. Zone
    text is passed to Spark, which raises on unknown ids; use ``valid_zone`` first when
    zones come from data.
    """
    ms = _col(ms)
    utc_wall = F.timestamp_add("MILLISECOND", ms, _epoch_ntz())
    return F.when(ms.between(_MS_MIN, _MS_MAX), F.convert_timezone(F.lit("UTC"), _lit(zone), utc_wall))


def utc_wall(ts) -> Column:
    """UTC wall-clock TIMESTAMP_NTZ of a TIMESTAMP instant, whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), _epoch_ntz())


def utc_date(ts) -> Column:
    """UTC calendar date of a TIMESTAMP instant."""
    return F.to_date(utc_wall(ts))


def ms_instant(ms) -> Column:
    """TIMESTAMP instant of epoch milliseconds, NULL when out of range."""
    ms = _col(ms)
    return F.when(ms.between(_MS_MIN, _MS_MAX), F.timestamp_millis(ms))


def wall_as_instant(ntz) -> Column:
    """Read a wall-clock TIMESTAMP_NTZ as if it were UTC, giving a TIMESTAMP.

    Watermarks need TIMESTAMP columns; this keeps the wall-clock event time of a table
    (and its repeated hour when clocks go back) while satisfying that rule.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), _col(ntz)))


def instant_as_wall(ts) -> Column:
    """Inverse of ``wall_as_instant``."""
    return utc_wall(ts)


def floor_instant(ts, seconds: int) -> Column:
    """TIMESTAMP truncated to a whole multiple of ``seconds`` since the epoch (UTC)."""
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / step).cast("long") * step)


def valid_zone(zone, region_ids) -> Column:
    """True when ``zone`` names a zone exactly as a strict zone lookup accepts it.

    ``region_ids`` is the set of region ids (see ``zone_region_ids``); case and padding
    matter, and short ids such as PST are refused.
    """
    zone = _col(zone)
    return F.coalesce(zone.isin(list(region_ids)) | zone.rlike(_FIXED_ZONE), F.lit(False))


def zone_region_ids(spark: SparkSession) -> list[str]:
    """Region ids known to the session's JVM time-zone database (about 600, bounded)."""
    try:
        ids = spark.sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds()
        return sorted(str(z) for z in ids)
    except Exception:
        import zoneinfo

        return sorted(zoneinfo.available_timezones())


def reading_double(text) -> Column:
    """Numeric view of a reading: decimal or exponent text after trimming white space.

    ``NaN``, ``Infinity`` and ``-Infinity`` are accepted and overflow gives an infinity;
    any other text (hex, decimal commas, ``n/a``, empty) gives NULL.
    """
    t = F.btrim(_col(text), F.lit(_WHITESPACE))
    return (
        F.when(t.rlike(_DECIMAL_TEXT), t.try_cast("double"))
        .when(t == "NaN", F.lit(float("nan")))
        .when(t == "Infinity", F.lit(float("inf")))
        .when(t == "-Infinity", F.lit(float("-inf")))
    )


def is_finite(x) -> Column:
    x = _col(x)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))


def integer_text(text) -> Column:
    """BIGINT of text that is exactly an optionally signed integer, else NULL."""
    t = _col(text)
    return F.when(t.rlike(_INTEGER_TEXT), t.try_cast("bigint"))


# ---------------------------------------------------------------- JSON properties

_LENIENT = {"allowUnquotedFieldNames": "true"}


def _only_object(text: Column, members: str) -> Column:
    """The text's members if it is one object; see ``closed_object`` for the other items."""
    items = F.from_json(F.concat(F.lit("["), text, F.lit(",{},{},{}]")), f"array<map<string,{members}>>", _LENIENT)
    return F.when(F.size(items) == 4, F.get(items, F.lit(0)))


def _as_variant(text: Column) -> Column:
    nested = text.startswith("{") | text.startswith("[")
    return F.when(text.isNull(), F.parse_json(F.lit("null"))).when(nested, F.try_parse_json(text)).otherwise(text.cast("variant"))


def json_members(text, literal_numbers: bool = True) -> Column:
    """Top-level members of a JSON object text, as a map of name to variant.

    Parsed leniently (unquoted member names accepted). NULL when the text is not one
    JSON object. Repeated names stay as repeated entries, in document order. Numbers are
    strings of their digits as written, unless ``literal_numbers`` is false. A member that
    holds an object with a repeated name is NULL, and the others are kept.
    """
    text = exact_numbers(text) if literal_numbers else _col(text)
    one_by_one = F.transform_values(_only_object(text, "string"), lambda _, v: _as_variant(v))
    return F.coalesce(_only_object(text, "variant"), one_by_one)


def last_member(members: Column, name) -> Column:
    """Variant of the last member called ``name`` (a literal key, never a path)."""
    hits = F.filter(F.map_entries(members), lambda e: e["key"] == _lit(name))
    return F.try_element_at(hits, F.lit(-1))["value"]


def variant_kind(v: Column) -> Column:
    """JSON kind of a variant: string, number, boolean, null, array or object."""
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(s.startswith("OBJECT"), F.lit("object"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .when(s == "VOID", F.lit("null"))
        .when(s == "STRING", F.lit("string"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def property_text(members: Column, name) -> Column:
    """Value of member ``name`` of a JSON object, by the getJsonField rules.

    ``members`` is what ``json_members`` gives. The last occurrence of the member counts. An
    object member gives its ``value`` member instead. Then a string gives its text, a number
    its literal text as written, a boolean ``true``/``false``, an array of exactly one scalar
    that element's text, and anything else (missing, null, objects, longer arrays) NULL.
    """
    v = last_member(members, name)
    inner = F.when(F.schema_of_variant(v).startswith("OBJECT"), F.try_variant_get(v, "$.value", "variant")).otherwise(v)
    items = F.try_variant_get(inner, "$", "array<variant>")
    x = F.when(items.isNotNull(), F.when(F.size(items) == 1, F.get(items, F.lit(0)))).otherwise(inner)
    return F.when(F.schema_of_variant(x).isin("STRING", "BOOLEAN"), F.try_variant_get(x, "$", "string"))


def json_field(text, name) -> Column:
    """``getJsonField(json, field)`` over a JSON text column."""
    return property_text(json_members(text), name)


# ---------------------------------------------------------------- SQL registration

def register_functions(spark: SparkSession) -> None:
    """Make ``epoch2SQL``, ``getJsonField`` and ``parse_double`` callable in SQL.

    They are SQL functions, so Catalyst inlines them and they work in computed columns,
    views, inserts and streams. Function names ignore case.
    """
    for ddl in _SQL_FUNCTIONS:
        spark.sql(ddl)


# SQL string literals unescape backslashes, so regex escapes are doubled here.
_SQL_FUNCTIONS = [
    r"""CREATE OR REPLACE TEMPORARY FUNCTION epoch2sql(ms BIGINT, zone STRING)
        RETURNS TIMESTAMP_NTZ
        RETURN CASE WHEN ms BETWEEN -62135596800000 AND 253402300799999 THEN
          convert_timezone('UTC', zone, timestampadd(MILLISECOND, ms, TIMESTAMP_NTZ'1970-01-01 00:00:00'))
        END""",
    r"""CREATE OR REPLACE TEMPORARY FUNCTION parse_double(text STRING)
        RETURNS DOUBLE
        RETURN CASE
          WHEN btrim(text, ' \t\n\r\f\u000B') RLIKE '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$'
            THEN try_cast(btrim(text, ' \t\n\r\f\u000B') AS DOUBLE)
          WHEN btrim(text, ' \t\n\r\f\u000B') = 'NaN' THEN double('NaN')
          WHEN btrim(text, ' \t\n\r\f\u000B') = 'Infinity' THEN double('Infinity')
          WHEN btrim(text, ' \t\n\r\f\u000B') = '-Infinity' THEN double('-Infinity')
        END""",
    # getJsonField, built from small steps that Catalyst inlines.
    r"""CREATE OR REPLACE TEMPORARY FUNCTION json_literal(json STRING)
        RETURNS STRING
        RETURN concat('[', regexp_replace(json, '%s', '$1"$2"'), ',{},{},{}]')"""
    % _NUMBER_AFTER.replace("\\", "\\\\"),
    r"""CREATE OR REPLACE TEMPORARY FUNCTION json_member_map(json STRING)
        RETURNS MAP<STRING, VARIANT>
        RETURN coalesce(
          CASE WHEN size(from_json(json_literal(json), 'array<map<string,variant>>', map('allowUnquotedFieldNames', 'true'))) = 4
            THEN from_json(json_literal(json), 'array<map<string,variant>>', map('allowUnquotedFieldNames', 'true'))[0] END,
          CASE WHEN size(from_json(json_literal(json), 'array<map<string,string>>', map('allowUnquotedFieldNames', 'true'))) = 4
            THEN transform_values(
              from_json(json_literal(json), 'array<map<string,string>>', map('allowUnquotedFieldNames', 'true'))[0],
              (k, v) -> CASE WHEN v IS NULL THEN parse_json('null')
                             WHEN startswith(v, '{') OR startswith(v, '[') THEN try_parse_json(v)
                             ELSE CAST(v AS VARIANT) END) END)""",
    r"""CREATE OR REPLACE TEMPORARY FUNCTION json_member(json STRING, field STRING)
        RETURNS VARIANT
        RETURN try_element_at(filter(map_entries(json_member_map(json)), e -> e.key = field), -1).value""",
    r"""CREATE OR REPLACE TEMPORARY FUNCTION json_unwrap(v VARIANT)
        RETURNS VARIANT
        RETURN CASE WHEN schema_of_variant(v) LIKE 'OBJECT%' THEN try_variant_get(v, '$.value', 'variant')
                    ELSE v END""",
    r"""CREATE OR REPLACE TEMPORARY FUNCTION json_single(v VARIANT)
        RETURNS VARIANT
        RETURN CASE WHEN try_variant_get(v, '$', 'array<variant>') IS NULL THEN v
                    WHEN size(try_variant_get(v, '$', 'array<variant>')) = 1
                      THEN try_element_at(try_variant_get(v, '$', 'array<variant>'), 1) END""",
    r"""CREATE OR REPLACE TEMPORARY FUNCTION json_scalar(v VARIANT)
        RETURNS STRING
        RETURN CASE WHEN schema_of_variant(v) IN ('STRING', 'BOOLEAN') THEN try_variant_get(v, '$', 'string') END""",
    r"""CREATE OR REPLACE TEMPORARY FUNCTION getJsonField(json STRING, field STRING)
        RETURNS STRING
        RETURN json_scalar(json_single(json_unwrap(json_member(json, field))))""",
]
