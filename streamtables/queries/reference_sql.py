"""Independent DuckDB statements of what several queries return, used to test them.

Each constant runs in DuckDB over the Parquet tables registered as views under their own
names (``metric_messages``, ``component_changes``, ...). ``METRICS_TABLE_SQL`` restates
the decoding rules of the metrics table with DuckDB's own JSON functions; the others
build on it.
"""

# The decoded metrics table: one row per UTF-8 JSON-object message, members by exact name
# and last occurrence, integer members from JSON integers or integer strings.
METRICS_TABLE_SQL = r"""
WITH src AS (
  SELECT "partition", "offset", "timestamp", "value" AS raw, try(decode("value")) AS s
  FROM metric_messages
),
obj AS (
  SELECT * FROM src WHERE s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT'
),
members AS (
  SELECT o."partition", o."offset", e.key AS k, e.value AS v, e.type AS t, e.id AS pos
  FROM obj o, json_each(o.s) e
  WHERE e.key IN ('aid', 'cid', 'dataType', 'on', 'systemon', 'value')
),
lastm AS (
  SELECT "partition", "offset", k, arg_max(v, pos) AS v, arg_max(t, pos) AS t
  FROM members GROUP BY ALL
),
txt AS (
  SELECT "partition", "offset", k,
         CASE WHEN t = 'VARCHAR' THEN v ->> '$' WHEN t = 'NULL' THEN NULL ELSE CAST(v AS VARCHAR) END AS x
  FROM lastm
),
wide AS (
  SELECT o."partition", o."offset", o."timestamp", o.raw,
         max(x) FILTER (WHERE k = 'aid') AS aid,
         max(x) FILTER (WHERE k = 'cid') AS cid,
         max(x) FILTER (WHERE k = 'dataType') AS "dataType",
         max(x) FILTER (WHERE k = 'on') AS on_t,
         max(x) FILTER (WHERE k = 'systemon') AS sys_t,
         max(x) FILTER (WHERE k = 'value') AS "value"
  FROM obj o LEFT JOIN txt t ON o."partition" = t."partition" AND o."offset" = t."offset"
  GROUP BY ALL
),
typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(on_t, '[+-]?[0-9]+') THEN TRY_CAST(on_t AS BIGINT) END AS "on",
         CASE WHEN regexp_full_match(sys_t, '[+-]?[0-9]+') THEN TRY_CAST(sys_t AS BIGINT) END AS systemon,
         trim("value", ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS vt
  FROM wide
)
SELECT "partition", "offset", aid, "value",
       CASE WHEN regexp_full_match(vt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN coalesce(TRY_CAST(vt AS DOUBLE),
                            CASE WHEN starts_with(vt, '-') THEN '-Infinity'::DOUBLE ELSE 'Infinity'::DOUBLE END)
            WHEN vt = 'NaN' THEN 'NaN'::DOUBLE
            WHEN vt = 'Infinity' THEN 'Infinity'::DOUBLE
            WHEN vt = '-Infinity' THEN '-Infinity'::DOUBLE END AS dvalue,
       "on",
       timezone('Europe/Berlin', timezone('UTC', epoch_ms("on"))) AS ts,
       cid, systemon, "dataType", "timestamp", raw
FROM typed
"""


def _over_metrics(body: str) -> str:
    return f"WITH metrics AS ({METRICS_TABLE_SQL})\n{body}"


_FINITE = "(dvalue IS NOT NULL AND NOT isnan(dvalue) AND abs(dvalue) != 'Infinity'::DOUBLE)"

METRICS_TABLE_READ_SQL = _over_metrics(
    'SELECT "partition", "offset", aid, "value", dvalue, "on", ts, cid, systemon, "dataType" FROM metrics'
)

LATEST_COMPONENT_VIEW_SQL = _over_metrics(
    """
SELECT aid, cid, "dataType", "value", dvalue, "on", ts, systemon, "partition", "offset" FROM (
  SELECT *, row_number() OVER (PARTITION BY aid, cid
                               ORDER BY ts DESC NULLS LAST, "offset" DESC, "partition" DESC) AS rn
  FROM metrics) WHERE rn = 1
"""
)

RECENT_READINGS_SQL = _over_metrics(
    """
SELECT aid, cid, rn AS rank, "partition", "offset", ts, "value", dvalue FROM (
  SELECT *, row_number() OVER (PARTITION BY aid, cid
                               ORDER BY ts DESC NULLS LAST, "offset" DESC, "partition" DESC) AS rn
  FROM metrics) WHERE rn <= 3
"""
)

ACCOUNT_TYPE_STATS_SQL = _over_metrics(
    f"""
SELECT aid, "dataType", count(*) AS readings, count(DISTINCT cid) AS components,
       count(*) FILTER (WHERE {_FINITE}) AS "numeric",
       avg(dvalue) FILTER (WHERE {_FINITE}) AS mean,
       stddev_samp(dvalue) FILTER (WHERE {_FINITE}) AS stddev
FROM metrics GROUP BY aid, "dataType" HAVING count(*) >= 10
"""
)

ACCOUNT_COMPONENT_COUNTS_SQL = _over_metrics(
    """
SELECT aid, count(DISTINCT cid) AS components,
       list_sort(list_distinct(list("dataType") FILTER (WHERE "dataType" IS NOT NULL))) AS data_types,
       count(*) AS readings
FROM metrics WHERE aid IS NOT NULL GROUP BY aid
"""
)

BUSIEST_COMPONENTS_SQL = _over_metrics(
    """
SELECT row_number() OVER (ORDER BY readings DESC, aid, cid)::INTEGER AS rank, aid, cid, readings FROM (
  SELECT aid, cid, count(*) AS readings FROM metrics
  WHERE aid IS NOT NULL AND cid IS NOT NULL GROUP BY aid, cid)
ORDER BY readings DESC, aid, cid LIMIT 10
"""
)

CLOCK_SKEW_READINGS_SQL = _over_metrics(
    """
SELECT * FROM (
  SELECT "partition", "offset", aid, cid, "on", systemon, "on" - systemon AS skew_ms,
         CASE WHEN "on" < 946684800000 THEN 'unset'
              WHEN "on" - systemon > 60000 THEN 'ahead'
              WHEN "on" - systemon < -604800000 THEN 'stale' END AS kind
  FROM metrics WHERE "on" IS NOT NULL AND systemon IS NOT NULL)
WHERE kind IS NOT NULL
"""
)

READING_VALIDATION_SQL = _over_metrics(
    f"""
SELECT "partition", "offset", aid, cid, "dataType", "value", reason IS NULL AS valid, reason FROM (
  SELECT *, CASE
    WHEN aid IS NULL OR cid IS NULL THEN 'missing_id'
    WHEN "on" IS NULL THEN 'missing_time'
    WHEN "dataType" IS NULL OR "dataType" NOT IN ('Number', 'Boolean', 'String', 'ByteArray') THEN 'unknown_type'
    WHEN "value" IS NULL THEN 'missing_value'
    WHEN "dataType" = 'Number' AND NOT {_FINITE} THEN 'bad_value'
    WHEN "dataType" = 'Boolean'
         AND lower(trim("value", ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)))
             NOT IN ('true', 'false', '1', '0') THEN 'bad_value'
    WHEN "dataType" = 'ByteArray' AND "value" = '' THEN 'bad_value'
  END AS reason FROM metrics)
"""
)

ACCOUNT_DAILY_WINDOWS_SQL = _over_metrics(
    f"""
SELECT aid, date_trunc('day', ts) AS window_start, date_trunc('day', ts) + INTERVAL 1 DAY AS window_end,
       count(*) AS readings, count(DISTINCT cid) AS components,
       avg(dvalue) FILTER (WHERE {_FINITE}) AS mean
FROM metrics WHERE ts IS NOT NULL GROUP BY aid, date_trunc('day', ts)
"""
)

HOURLY_COMPONENT_ROLLUP_SQL = _over_metrics(
    f"""
SELECT aid, cid, date_trunc('hour', ts) AS hour_start, count(*) AS n,
       arg_min(dvalue, (ts, "offset", "partition")) AS first_value,
       arg_max(dvalue, (ts, "offset", "partition")) AS last_value,
       min(dvalue) AS min_value, max(dvalue) AS max_value, avg(dvalue) AS mean
FROM metrics WHERE ts IS NOT NULL AND {_FINITE}
GROUP BY aid, cid, date_trunc('hour', ts)
"""
)

STATE_TRANSITIONS_SQL = _over_metrics(
    """
SELECT aid, cid, "partition", "offset", "on", state, previous FROM (
  SELECT *, lag(state) OVER (PARTITION BY aid, cid ORDER BY "on", "offset", "partition") AS previous FROM (
    SELECT *, CASE WHEN lower(trim("value", ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('true', '1') THEN true
                   WHEN lower(trim("value", ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('false', '0') THEN false
              END AS state
    FROM metrics
    WHERE "dataType" = 'Boolean' AND aid IS NOT NULL AND cid IS NOT NULL AND "on" IS NOT NULL)
  WHERE state IS NOT NULL)
WHERE previous IS NULL OR previous != state
"""
)

LATE_ROWS_SQL = _over_metrics(
    """
SELECT "partition", "offset", aid, cid, ts, max_before,
       CASE WHEN ts IS NULL OR max_before IS NULL THEN NULL ELSE ts < max_before - INTERVAL 5 SECOND END AS late
FROM (SELECT *, max(ts) OVER (PARTITION BY "partition" ORDER BY "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
      FROM metrics)
"""
)

READING_DELTAS_SQL = _over_metrics(
    f"""
SELECT "partition", "offset", aid, cid, ts, dvalue, prev_dvalue, dvalue - prev_dvalue AS delta,
       (epoch_us(ts) - epoch_us(prev_ts)) / 1e6 AS seconds
FROM (SELECT *, lag(dvalue) OVER w AS prev_dvalue, lag(ts) OVER w AS prev_ts
      FROM metrics WHERE aid IS NOT NULL AND cid IS NOT NULL AND ts IS NOT NULL AND {_FINITE}
      WINDOW w AS (PARTITION BY aid, cid ORDER BY ts, "offset", "partition"))
"""
)

MOVING_AVERAGE_SQL = _over_metrics(
    f"""
SELECT "partition", "offset", aid, cid, ts,
       count(*) OVER w AS n, avg(dvalue) OVER w AS mean
FROM metrics WHERE aid IS NOT NULL AND cid IS NOT NULL AND ts IS NOT NULL AND {_FINITE}
WINDOW w AS (PARTITION BY aid, cid ORDER BY ts RANGE BETWEEN INTERVAL 10 MINUTE PRECEDING AND CURRENT ROW)
"""
)

COMPONENT_SILENCE_SQL = _over_metrics(
    """
SELECT aid, cid, make_timestamp(prev * 1000) AS gap_start, make_timestamp("on" * 1000) AS gap_end,
       ("on" - prev) / 1000.0 AS gap_seconds
FROM (SELECT aid, cid, "on", lag("on") OVER (PARTITION BY aid, cid ORDER BY "on") AS prev
      FROM metrics WHERE aid IS NOT NULL AND cid IS NOT NULL AND "on" IS NOT NULL)
WHERE "on" - prev > 3600000
"""
)

ACCOUNT_USAGE_DAILY_SQL = _over_metrics(
    """
SELECT aid, CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS messages,
       sum(octet_length(raw)) AS bytes, count(DISTINCT cid) AS components
FROM metrics GROUP BY ALL
"""
)

# The component registry: last message per decoded (aid, cid) key, tombstones delete.
COMPONENT_SNAPSHOT_SQL = r"""
WITH src AS (
  SELECT "partition", "offset", "timestamp", try(decode("key")) AS ks, "value" IS NULL AS deleted,
         try(decode("value")) AS vs, "value" AS raw
  FROM component_changes
),
keyed AS (
  SELECT *, ks ->> '$.aid' AS aid, ks ->> '$.cid' AS cid FROM src
  WHERE ks IS NOT NULL AND json_valid(ks) AND json_type(ks) = 'OBJECT'
    AND json_type(ks, '$.aid') = 'VARCHAR' AND json_type(ks, '$.cid') = 'VARCHAR'
    AND (deleted OR (vs IS NOT NULL AND json_valid(vs) AND json_type(vs) = 'OBJECT'))
),
ranked AS (
  SELECT *, count(DISTINCT "partition") OVER (PARTITION BY aid, cid) AS nparts FROM keyed
),
winner AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY aid, cid ORDER BY
             CASE WHEN nparts = 1 THEN "offset" END DESC NULLS LAST,
             "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
    FROM ranked) WHERE rn = 1 AND NOT deleted
)
SELECT aid, cid,
       CASE WHEN json_type(vs, '$.name') = 'VARCHAR' THEN vs ->> '$.name' WHEN json_type(vs, '$.name') IN ('NULL') THEN NULL ELSE CAST(vs -> '$.name' AS VARCHAR) END AS name,
       CASE WHEN json_type(vs, '$.componentType') = 'VARCHAR' THEN vs ->> '$.componentType' WHEN json_type(vs, '$.componentType') = 'NULL' THEN NULL ELSE CAST(vs -> '$.componentType' AS VARCHAR) END AS "componentType",
       CASE WHEN json_type(vs, '$.dataType') = 'VARCHAR' THEN vs ->> '$.dataType' WHEN json_type(vs, '$.dataType') = 'NULL' THEN NULL ELSE CAST(vs -> '$.dataType' AS VARCHAR) END AS "dataType",
       CASE WHEN json_type(vs, '$.unit') = 'VARCHAR' THEN vs ->> '$.unit' WHEN json_type(vs, '$.unit') = 'NULL' THEN NULL ELSE CAST(vs -> '$.unit' AS VARCHAR) END AS unit,
       CASE WHEN regexp_full_match(coalesce(vs ->> '$.on', ''), '[+-]?[0-9]+') AND json_type(vs, '$.on') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN TRY_CAST(vs ->> '$.on' AS BIGINT) END AS "on",
       "offset"
FROM winner
"""

ORACLES = {
    "metrics_table_read": METRICS_TABLE_READ_SQL,
    "latest_component_view": LATEST_COMPONENT_VIEW_SQL,
    "recent_readings": RECENT_READINGS_SQL,
    "account_type_stats": ACCOUNT_TYPE_STATS_SQL,
    "account_component_counts": ACCOUNT_COMPONENT_COUNTS_SQL,
    "busiest_components": BUSIEST_COMPONENTS_SQL,
    "clock_skew_readings": CLOCK_SKEW_READINGS_SQL,
    "reading_validation": READING_VALIDATION_SQL,
    "state_transitions": STATE_TRANSITIONS_SQL,
    "late_rows": LATE_ROWS_SQL,
    "component_snapshot": COMPONENT_SNAPSHOT_SQL,
    "reading_deltas": READING_DELTAS_SQL,
    "moving_average": MOVING_AVERAGE_SQL,
    "component_silence": COMPONENT_SILENCE_SQL,
    "account_usage_daily": ACCOUNT_USAGE_DAILY_SQL,
}
