"""Merging of overlapping and adjacent periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_periods(periods: DataFrame, key: str, since: str, until: str) -> DataFrame:
    """The longest unbroken periods of each key: key, since, until.

    A period runs from ``since`` up to, not including, ``until``; without ``until`` it never ends.
    Periods that overlap or follow each other directly become one; those that end before or when
    they begin are dropped. Repeated periods are reduced before the shuffle, and a key's periods are
    read in order, never gathered.
    """
    longest = (periods.filter(F.col(until).isNull() | (F.col(until) > F.col(since)))
               .groupBy(key, since)
               .agg(F.max(F.struct(F.col(until).isNull().alias("open"), F.col(until).alias("at")))
                    .alias("_end")))
    order = Window.partitionBy(key).orderBy(since)
    before = F.max("_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = before.isNull() | (~before["open"] & (before["at"] < F.col(since)))
    return (longest.withColumn("_starts", starts.cast("int"))
            .withColumn("_run", F.sum("_starts").over(order))
            .groupBy(key, "_run").agg(F.min(since).alias(since), F.max("_end").alias("_end"))
            .select(key, since, F.col("_end")["at"].alias(until)))
