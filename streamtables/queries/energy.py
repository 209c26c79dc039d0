"""Readings in one base unit per quantity, and the energy that accounts use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtables.functions.scalars import is_finite
from streamtables.operators.runs import stored
from streamtables.queries.registry import readings_component_version

#: The base unit of each other unit, and how its values are converted.
BASE_UNITS = {
    "Kelvin": ("Degrees Celsius", lambda v: v - 273.15),
    "kPa": ("Bar", lambda v: v / 100),
    "kW": ("Watt", lambda v: v * 1000),
}
ZONE = "Europe/Berlin"
DAY_MS = 86_400_000


def in_base_units(readings: DataFrame) -> DataFrame:
    """Readings (``dvalue``, ``unit``) with ``base_value`` and ``base_unit``; other units stay."""
    value, unit = F.col("dvalue"), F.col("unit")
    for name, (base, convert) in BASE_UNITS.items():
        here = F.col("unit") == name
        value, unit = F.when(here, convert(F.col("dvalue"))).otherwise(value), F.when(here, base).otherwise(unit)
    return readings.withColumn("base_value", value).withColumn("base_unit", unit)


def local_midnight_ms(day: Column, zone: str = ZONE) -> Column:
    """The instant at which a date begins in ``zone``, in epoch milliseconds."""
    begins = F.convert_timezone(F.lit(zone), F.lit("UTC"), day.cast("timestamp_ntz"))
    return F.timestamp_diff("MILLISECOND", F.lit("1970-01-01").cast("timestamp_ntz"), begins)


def local_date(ms: Column, zone: str = ZONE) -> Column:
    """The date in ``zone`` at an instant in epoch milliseconds."""
    utc = F.timestamp_add("MILLISECOND", ms, F.lit("1970-01-01").cast("timestamp_ntz"))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc).cast("date")


def held_spans(readings: DataFrame, longest_ms: int = DAY_MS) -> DataFrame:
    """Readings with ``until``: when the component's next reading comes, ``longest_ms`` later at most.

    A component's last reading holds nothing and is left out. Each task sorts one component's
    readings of one span of ``longest_ms``; the last of them needs only the first reading of the next span.
    """
    keys = ["aid", "cid"]
    rows = readings.withColumn("_span", F.floor(F.col("on") / longest_ms))
    spans = rows.groupBy(*keys, "_span").agg(F.min("on").alias("_first"))
    last = rows.groupBy(*keys).agg(F.max(F.struct("on", "offset", "partition")).alias("_last"))
    following = spans.select(*keys, (F.col("_span") - 1).alias("_span"), F.col("_first").alias("_following"))
    rows = rows.join(following, [*keys, "_span"], "left").join(last, keys)
    within = F.lead("on").over(Window.partitionBy(*keys, "_span").orderBy("on", "offset", "partition"))
    until = F.least(F.coalesce(within, "_following", F.col("on") + longest_ms), F.col("on") + longest_ms)
    found = rows.withColumn("until", until).where(F.struct("on", "offset", "partition") != F.col("_last"))
    return found.drop("_span", "_following", "_last")


def energy_by_day(readings: DataFrame) -> DataFrame:
    """Energy per account and local day from power readings (``aid, cid, on, offset, partition, watts``)."""
    spans = held_spans(readings).where(F.col("until") > F.col("on"))
    days = F.sequence(local_date(F.col("on")), local_date(F.col("until")))
    parts = spans.withColumn("day", F.explode(days))
    begin = F.greatest(F.col("on"), local_midnight_ms(F.col("day")))
    end = F.least(F.col("until"), local_midnight_ms(F.date_add("day", 1)))
    parts = parts.withColumn("hours", (end - begin) / 3_600_000).where("hours > 0")
    by_component = parts.groupBy("aid", "day", "cid").agg(F.sum(F.col("watts") * F.col("hours")).alias("wh"), F.sum("hours").alias("hours"))
    return by_component.groupBy("aid", "day").agg(
        (F.sum("wh") / 1000).alias("kwh"), F.sum("hours").alias("covered_hours"), F.count("*").alias("components")
    )


def account_energy_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy each account used per Berlin day, from the power readings of its components.

    A reading holds until the component's next one, for 24 hours at most.
    """
    readings = in_base_units(readings_component_version(spark, data_dir).where(is_finite("dvalue")))
    power = readings.where("base_unit = 'Watt' AND aid IS NOT NULL AND cid IS NOT NULL")
    # Each span of readings meets summaries of the others, so they are joined to their units only once.
    return energy_by_day(stored(power.select("aid", "cid", "on", "offset", "partition", F.col("base_value").alias("watts")), "power-readings"))
