"""Ordered per-key computations that do not put a whole key or log partition in one task.

``running_max_before`` is a prefix maximum over a log partition, computed blockwise:
per-block maxima are combined over the small table of blocks, then each block finishes
its own rows. ``ewma`` evaluates the recurrence ``e = a*x + (1-a)*e_prev`` as affine maps:
every (key, day, chunk) segment computes its local part with a bounded window, segment
summaries are folded over the previous segments of the key (decay makes older segments
vanish below double precision, which bounds the fold), and rows are finished with a join.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OFFSET_BLOCK = 1 << 16
_CHUNK = 1000


def running_max_before(
    df: DataFrame, group: str, order: str, value: str, out: str = "max_before", block: int = OFFSET_BLOCK
) -> DataFrame:
    """Add ``out``: the greatest non-NULL ``value`` among rows of the same ``group`` with a
    lower ``order`` (NULL if none). ``order`` must be integral and unique per group.
    """
    b = F.floor(F.col(order) / F.lit(block)).cast("long")
    rows = df.withColumn("__blk", b)
    per_block = rows.groupBy(group, "__blk").agg(F.max(value).alias("__bmax"))
    earlier = Window.partitionBy(group).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_block.select(group, "__blk", F.max("__bmax").over(earlier).alias("__prior"))
    inside = Window.partitionBy(group, "__blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = rows.withColumn("__local", F.max(value).over(inside))
    joined = local.join(prior, [group, "__blk"], "left")
    best = F.greatest(F.col("__local"), F.col("__prior"))  # greatest skips NULLs
    return joined.withColumn(out, best).drop("__blk", "__local", "__prior")


def ewma(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    time_col: str,
    value: str,
    alpha: float,
    out: str = "ewma",
) -> DataFrame:
    """Exponentially weighted moving average per key in ``order``.

    The first row's average is its value; each later row's is ``alpha*value +
    (1-alpha)*previous``. ``time_col`` (TIMESTAMP or TIMESTAMP_NTZ, the first ``order``
    column) defines the daily segments.
    """
    keys = list(keys)
    d = 1.0 - alpha
    # Previous segments whose decay is still representable in a double.
    horizon = int(math.ceil(330.0 / -math.log10(d))) if 0 < d < 1 else 1
    # Rows per segment, so that d ** -chunk stays far from overflow.
    chunk = max(1, min(_CHUNK, int(300.0 / -math.log10(d)))) if 0 < d < 1 else _CHUNK
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(time_col).cast("timestamp_ntz"))
    day = F.floor(micros / F.lit(86_400_000_000)).cast("long")
    ordered = [F.col(c) for c in order]
    rows = df.withColumn("__day", day)
    rn = F.row_number().over(Window.partitionBy(*keys, "__day").orderBy(*ordered))
    rows = rows.withColumn("__rn", rn)
    rows = rows.withColumn("__sub", F.floor((F.col("__rn") - 1) / chunk).cast("long")).withColumn(
        "__j", ((F.col("__rn") - 1) % chunk + 1).cast("int")
    )
    seg = [*keys, "__day", "__sub"]
    run = Window.partitionBy(*seg).orderBy("__j").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scaled = F.lit(alpha) * F.col(value) * F.pow(F.lit(d), -F.col("__j"))
    rows = rows.withColumn("__L", F.pow(F.lit(d), F.col("__j")) * F.sum(scaled).over(run))
    summary = rows.groupBy(*seg).agg(
        F.max("__j").alias("__len"),
        F.max_by("__L", "__j").alias("__Llast"),
        F.min_by(F.col(value), "__j").alias("__x0"),
    )
    by_key = Window.partitionBy(*keys).orderBy("__day", "__sub")
    prev = by_key.rowsBetween(-horizon, -1)
    summary = summary.select(
        *seg,
        F.collect_list(F.struct("__len", "__Llast")).over(prev).alias("__prev"),
        F.count(F.lit(1)).over(by_key.rowsBetween(Window.unboundedPreceding, -1)).alias("__nprev"),
        F.first("__x0").over(by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("__xfirst"),
    )
    start = F.when(F.col("__nprev") <= horizon, F.col("__xfirst")).otherwise(F.lit(0.0))
    e_in = F.aggregate(
        "__prev",
        start,
        lambda acc, s: F.pow(F.lit(d), s["__len"]) * acc + s["__Llast"],
    )
    seg_in = summary.select(*seg, e_in.alias("__Ein"))
    joined = rows.join(seg_in, seg)
    result = F.pow(F.lit(d), F.col("__j")) * F.col("__Ein") + F.col("__L")
    return joined.withColumn(out, result).drop("__day", "__rn", "__sub", "__j", "__L", "__Ein")


def _neighbour_in_order(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], cols: dict[str, str], bucket: Column | None, step: int
) -> DataFrame:
    keys = list(keys)
    if bucket is None:
        w = Window.partitionBy(*keys).orderBy(*order)
        fn = F.lag if step < 0 else F.lead
        for new, src in cols.items():
            df = df.withColumn(new, fn(src).over(w))
        return df
    # Per (key, bucket) windows, then the edge row of each bucket is taken from the
    # neighbouring non-empty bucket through a small table of one row per (key, bucket).
    srcs = list(dict.fromkeys(cols.values()))
    rows = df.withColumn("__bkt", bucket)
    inner = Window.partitionBy(*keys, "__bkt").orderBy(*order)
    asc = order if step < 0 else [o.desc() if hasattr(o, "desc") else o for o in order]
    rows = rows.withColumn("__edge", F.row_number().over(Window.partitionBy(*keys, "__bkt").orderBy(*asc)) == 1)
    fn = F.lag if step < 0 else F.lead
    for new, src in cols.items():
        rows = rows.withColumn(new, fn(src).over(inner))
    order_struct = F.struct(*order) if step < 0 else F.struct(*order)
    pick = F.max_by if step < 0 else F.min_by
    edges = rows.groupBy(*keys, "__bkt").agg(pick(F.struct(*[F.col(c) for c in srcs]), order_struct).alias("__last"))
    between = Window.partitionBy(*keys).orderBy("__bkt")
    nb = F.lag("__last").over(between) if step < 0 else F.lead("__last").over(between)
    edges = edges.select(*keys, "__bkt", nb.alias("__nb"))
    out = rows.join(edges, [*keys, "__bkt"], "left")
    for new, src in cols.items():
        out = out.withColumn(new, F.when(F.col("__edge"), F.col("__nb").getField(src)).otherwise(F.col(new)))
    return out.drop("__bkt", "__edge", "__nb")


def previous_in_order(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], cols: dict[str, str], bucket: Column | None = None
) -> DataFrame:
    """Add the previous row's columns per key in ``order`` (``{new_name: source}``).

    With ``bucket`` (a time bucket that never decreases along ``order``), windows run
    per (key, bucket), so a busy key is spread over its buckets; the first row of each
    bucket gets its predecessor from the previous non-empty bucket. Keys must not be NULL.
    """
    return _neighbour_in_order(df, keys, order, cols, bucket, -1)


def next_in_order(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], cols: dict[str, str], bucket: Column | None = None
) -> DataFrame:
    """Add the next row's columns per key in ``order``; see ``previous_in_order``."""
    return _neighbour_in_order(df, keys, order, cols, bucket, 1)


def range_window_with_context(
    df: DataFrame, keys: Sequence[str], time_us: Column, lookback_us: int, bucket_us: int, aggs: dict[str, Column]
) -> DataFrame:
    """Aggregates over ``[t - lookback, t]`` per key, computed per (key, time bucket).

    Each row is also copied, as context only, into all later buckets that begin within
    ``lookback`` of it, so every frame, however long, is complete inside one bucket and
    a busy key is spread over its buckets. ``aggs`` maps output names to aggregate
    expressions evaluated over the frame.
    """
    keys = list(keys)
    rows = df.withColumn("__t", time_us)
    b = F.floor(F.col("__t") / F.lit(bucket_us)).cast("long")
    last = F.floor((F.col("__t") + lookback_us) / F.lit(bucket_us)).cast("long")
    copies = F.transform(F.sequence(b, last), lambda i: F.struct(i.alias("b"), (i > b).alias("ctx")))
    rows = rows.withColumn("__c", F.explode(copies))
    w = Window.partitionBy(*keys, F.col("__c.b")).orderBy("__t").rangeBetween(-lookback_us, 0)
    for name, agg in aggs.items():
        rows = rows.withColumn(name, agg.over(w))
    return rows.where(~F.col("__c.ctx")).drop("__c", "__t")
