"""Per-component time series: deltas, moving statistics, smoothing, gaps, states, lateness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtables.functions.scalars import is_finite, ms_instant
from streamtables.operators.runs import stored
from streamtables.operators.sequences import (
    ewma,
    next_in_order,
    previous_in_order,
    range_window_with_context,
    running_max_before,
)
from streamtables.queries.inputs import metrics

KEYS = ["aid", "cid"]
WHITESPACE = " \t\n\r\f\u000b"


def numeric_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with a component, an event time and a finite numeric value."""
    return metrics(spark, data_dir).where(
        F.col("aid").isNotNull() & F.col("cid").isNotNull() & F.col("ts").isNotNull() & is_finite("dvalue")
    )


def _ts_order():
    return [F.col("ts"), F.col("offset"), F.col("partition")]


def _wall_hour(ts: str = "ts"):
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(ts))
    return F.floor(micros / F.lit(3_600_000_000)).cast("long")


def _ms_hour(ms: str = "on"):
    return F.floor(F.col(ms) / F.lit(3_600_000)).cast("long")


def reading_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each numeric reading with the previous one of its component: change and seconds."""
    r = previous_in_order(
        numeric_readings(spark, data_dir), KEYS, _ts_order(), {"prev_dvalue": "dvalue", "__pts": "ts"}, _wall_hour()
    )
    seconds = F.timestamp_diff("MICROSECOND", F.col("__pts"), F.col("ts")) / F.lit(1e6)
    return r.select(
        "partition",
        "offset",
        "aid",
        "cid",
        "ts",
        "dvalue",
        "prev_dvalue",
        (F.col("dvalue") - F.col("prev_dvalue")).alias("delta"),
        seconds.alias("seconds"),
    )


def moving_average(spark: SparkSession, data_dir: str, minutes: int = 10) -> DataFrame:
    """Mean and count of the component's numeric readings in ``[ts - minutes, ts]``."""
    r = numeric_readings(spark, data_dir).select("partition", "offset", "aid", "cid", "ts", "dvalue")
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("ts"))
    out = range_window_with_context(
        r, KEYS, micros, minutes * 60 * 1_000_000, 3_600_000_000,
        {"n": F.count(F.lit(1)), "mean": F.avg("dvalue")},
    )
    return out.select("partition", "offset", "aid", "cid", "ts", "n", "mean")


def ewma_smoothing(spark: SparkSession, data_dir: str, alpha: float = 0.2) -> DataFrame:
    """Exponentially weighted moving average per component, weight ``alpha`` on the newest."""
    # Summed up and then finished, so the readings are decoded only once.
    r = stored(numeric_readings(spark, data_dir).select("partition", "offset", "aid", "cid", "ts", "dvalue"), "numeric-readings")
    out = ewma(r, KEYS, ["ts", "offset", "partition"], "ts", "dvalue", alpha)
    return out.select("partition", "offset", "aid", "cid", "ts", "ewma")


def component_silence(spark: SparkSession, data_dir: str, gap_ms: int = 3_600_000) -> DataFrame:
    """Gaps longer than ``gap_ms`` between consecutive readings of a component."""
    r = metrics(spark, data_dir).where(F.col("aid").isNotNull() & F.col("cid").isNotNull() & F.col("on").isNotNull())
    # Each hour's readings meet a summary of the other hours; both come from one decoding.
    r = stored(r.select(*KEYS, "on"), "reading-times")
    r = previous_in_order(r, KEYS, [F.col("on")], {"__prev": "on"}, _ms_hour())
    gaps = r.where((F.col("on") - F.col("__prev")) > gap_ms)
    return gaps.select(
        *KEYS,
        ms_instant("__prev").alias("gap_start"),
        ms_instant("on").alias("gap_end"),
        ((F.col("on") - F.col("__prev")) / F.lit(1000.0)).alias("gap_seconds"),
    )


def boolean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boolean readings whose value parses: true/1 and false/0, trimmed, any case."""
    t = F.lower(F.btrim(F.col("value"), F.lit(WHITESPACE)))
    state = F.when(t.isin("true", "1"), F.lit(True)).when(t.isin("false", "0"), F.lit(False))
    return (
        metrics(spark, data_dir)
        .where(
            (F.col("dataType") == "Boolean")
            & F.col("aid").isNotNull()
            & F.col("cid").isNotNull()
            & F.col("on").isNotNull()
        )
        .withColumn("state", state)
        .where(F.col("state").isNotNull())
    )


def state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows where a Boolean component's parsed state changes (the first is a change)."""
    b = boolean_readings(spark, data_dir).select(*KEYS, "partition", "offset", "on", "state")
    order = [F.col("on"), F.col("offset"), F.col("partition")]
    b = previous_in_order(b, KEYS, order, {"previous": "state"}, _ms_hour())
    changed = F.col("previous").isNull() | (F.col("previous") != F.col("state"))
    return b.where(changed).select(*KEYS, "partition", "offset", "on", "state", "previous")


def boolean_duty_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of held time a Boolean component was true, per UTC day."""
    b = boolean_readings(spark, data_dir).select(*KEYS, "partition", "offset", "on", "state")
    order = [F.col("on"), F.col("offset"), F.col("partition")]
    held = next_in_order(b, KEYS, order, {"__next": "on"}, _ms_hour()).where(F.col("__next").isNotNull())
    held = held.where(F.col("__next") > F.col("on"))
    day_ms = 86_400_000
    first_day = F.floor(F.col("on") / day_ms).cast("long")
    last_day = F.floor((F.col("__next") - 1) / day_ms).cast("long")
    pieces = held.withColumn("__d", F.explode(F.sequence(first_day, last_day)))
    lo = F.greatest(F.col("on"), F.col("__d") * day_ms)
    hi = F.least(F.col("__next"), (F.col("__d") + 1) * day_ms)
    pieces = pieces.withColumn("__secs", (hi - lo) / F.lit(1000.0))
    per_day = pieces.groupBy(*KEYS, "__d").agg(
        F.sum("__secs").alias("covered_seconds"),
        F.sum(F.when(F.col("state"), F.col("__secs")).otherwise(F.lit(0.0))).alias("on_seconds"),
    )
    return per_day.where(F.col("covered_seconds") > 0).select(
        *KEYS,
        F.date_from_unix_date(F.col("__d").cast("int")).alias("day"),
        "covered_seconds",
        "on_seconds",
        (F.col("on_seconds") / F.col("covered_seconds")).alias("duty"),
    )


def hourly_resample_ffill(
    spark: SparkSession,
    data_dir: str,
    start: dt.datetime = dt.datetime(2025, 10, 20, tzinfo=dt.timezone.utc),
    end: dt.datetime = dt.datetime(2025, 11, 3, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Regular hourly series per numeric component, last value carried forward."""
    hour_ms = 3_600_000
    s_h = int(start.timestamp() * 1000) // hour_ms
    e_h = -(-int(end.timestamp() * 1000) // hour_ms)  # hours of the range: [s_h, e_h)
    r = metrics(spark, data_dir).where(
        F.col("aid").isNotNull() & F.col("cid").isNotNull() & F.col("on").isNotNull() & is_finite("dvalue")
    )
    # Read three times below, so the readings are decoded only once.
    r = stored(r.select(*KEYS, "on", "offset", "partition", "dvalue"), "numeric-readings")
    # A reading counts inside hour floor(on); it is the value of every hour whose end is at
    # or after it, the first being ceil(on) - 1. Earlier readings seed the first hour.
    count_h = F.floor(F.col("on") / hour_ms).cast("long")
    value_h = F.greatest(F.ceil(F.col("on") / hour_ms).cast("long") - 1, F.lit(s_h))
    in_range = (count_h >= s_h) & (count_h < e_h)
    active = r.where(in_range).select(*KEYS).distinct()
    counts = r.where(in_range).groupBy(*KEYS, count_h.alias("__h")).agg(F.count(F.lit(1)).alias("readings"))
    last = (
        r.where(value_h < e_h)
        .groupBy(*KEYS, value_h.alias("__h"))
        .agg(F.max_by("dvalue", F.struct("on", "offset", "partition")).alias("__v"))
    )
    grid = active.withColumn("__h", F.explode(F.sequence(F.lit(s_h), F.lit(e_h - 1)).cast("array<long>")))
    g = grid.join(counts, [*KEYS, "__h"], "left").join(last, [*KEYS, "__h"], "left")
    w = Window.partitionBy(*KEYS).orderBy("__h").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = F.last("__v", ignorenulls=True).over(w)
    readings = F.coalesce(F.col("readings"), F.lit(0)).cast("long")
    return g.select(
        *KEYS,
        F.timestamp_seconds(F.col("__h") * 3600).alias("hour_start"),
        filled.alias("value"),
        readings.alias("readings"),
        (readings == 0).alias("filled"),
    )


def _with_max_before(spark: SparkSession, data_dir: str) -> DataFrame:
    r = metrics(spark, data_dir).select("partition", "offset", "aid", "cid", "ts")
    return running_max_before(r, "partition", "offset", "ts")


def late_rows(spark: SparkSession, data_dir: str, delay_seconds: int = 5) -> DataFrame:
    """Flag readings older than the partition's running maximum event time minus delay."""
    r = _with_max_before(spark, data_dir)
    late = F.col("ts") < F.col("max_before") - F.make_dt_interval(secs=F.lit(delay_seconds))
    return r.select("partition", "offset", "aid", "cid", "ts", "max_before", late.alias("late"))


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition, rows a 5 s, 1 min, 10 min or 1 h watermark would call late."""
    r = _with_max_before(spark, data_dir)

    def late(secs: int):
        cond = F.col("ts") < F.col("max_before") - F.make_dt_interval(secs=F.lit(secs))
        return F.count(F.when(cond, F.lit(1)))

    return r.groupBy("partition").agg(
        F.count(F.lit(1)).alias("rows"),
        late(5).alias("late_5s"),
        late(60).alias("late_1m"),
        late(600).alias("late_10m"),
        late(3600).alias("late_1h"),
    )

