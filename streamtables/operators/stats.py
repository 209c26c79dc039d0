"""Exact order statistics that scale with distinct values, not with rows."""

from __future__ import annotations

from fractions import Fraction
from typing import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank_percentiles(
    df: DataFrame, keys: Sequence[str], value: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Nearest-rank percentiles per key: the smallest value with at least q of values ≤ it.

    Values are first counted per (key, value), so a hot key costs one row per distinct
    value; a running sum over those counts then finds each rank. Comparisons use exact
    fractions, so 95% of 20 is exactly rank 19.
    """
    keys = list(keys)
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__c"))
    running = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    cum = counts.select(
        *keys, value, F.sum("__c").over(running).alias("__cum"), F.sum("__c").over(whole).alias("__n")
    )
    aggs = []
    for name, q in quantiles.items():
        fr = Fraction(q).limit_denominator(1_000_000)
        reached = F.col("__cum") * F.lit(fr.denominator) >= F.col("__n") * F.lit(fr.numerator)
        aggs.append(F.min(F.when(reached, F.col(value))).alias(name))
    return cum.groupBy(*keys).agg(*aggs)
