"""Connected groups of a link table that is far larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtables.session import run_dir


def saved(frame: DataFrame) -> DataFrame:
    """The frame as read back from the session's shared work folder, with a short lineage."""
    path = run_dir(frame.sparkSession, "saved")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def connected_groups(links: DataFrame) -> DataFrame:
    """``id`` and ``group`` (the smallest id linked to it, directly or not) of all linked ids.

    ``links`` has the columns ``a`` and ``b``. Each step takes the smallest group among an id
    and its neighbours, then that group's own group, so chains shrink by half each time. An id
    with very many links is reduced in every task before the shuffle.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).where("a <> b"))
    groups, total = both.select(F.col("a").alias("id"), F.least("a", "b").alias("group")).groupBy("id").agg(F.min("group").alias("group")), None
    while True:
        groups = saved(groups)
        # Groups only ever get smaller, so they are final once their sum stays.
        before, total = total, groups.agg(F.sum(F.col("group").cast("decimal(38,0)"))).first()[0]
        if before == total:
            return groups
        near = both.join(groups, F.col("b") == F.col("id")).select(F.col("a").alias("id"), "group")
        further = groups.alias("own").join(groups.alias("next"), F.col("own.group") == F.col("next.id")).select("own.id", "next.group")
        groups = near.union(further).groupBy("id").agg(F.min("group").alias("group"))
