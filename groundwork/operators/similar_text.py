"""Joining texts that differ by a few letters, without comparing all pairs.

A text with at most k letters changed keeps at least one of k + 1 segments whole, moved by k places at
the most (Li, Deng, Wang and Feng, Pass-Join, VLDB 2011). So stored texts are cut into k + 1 segments,
entered texts into all pieces that could be one of them, and the two meet in an equi-join. Only texts
that share a segment are compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def plain(texts: pd.Series) -> pd.Series:
    """Composed accents, no surrounding white space, lower case."""
    return texts.str.normalize("NFC").str.strip().str.lower()


def _start(length: Column, number: Column, segments: int) -> Column:
    return F.floor(length * number / segments).cast("int")


def _segments(text: str, most: int, shifts: int) -> Column:
    """Keys (length, segment number, letters) for every length up to ``shifts`` away from the text's own
    and every place up to ``shifts`` away from the segment's own."""
    own = F.char_length(text)

    def of_length(length: Column) -> Column:
        return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(most)), lambda i: at(length, i)))

    def at(length: Column, i: Column) -> Column:
        first = _start(length, i, most + 1)
        size = _start(length, i + 1, most + 1) - first
        places = F.filter(F.sequence(first - shifts, first + shifts),
                          lambda p: (p >= 0) & (p + size <= own))
        return F.transform(places, lambda p: F.struct(
            length.alias("length"), i.alias("number"),
            F.col(text).substr(p + 1, size).alias("letters")))

    lengths = F.sequence(F.greatest(own - shifts, F.lit(0)), own + shifts)
    return F.array_distinct(F.flatten(F.transform(lengths, of_length)))


def closest_texts(entered: DataFrame, stored: DataFrame, text: str, same: Sequence[str] = (),
                  most: int = 2) -> DataFrame:
    """For every distinct entered text the stored ones it is closest to, up to ``most`` letters.

    The distance is the least number of letters to insert, delete or replace; case, surrounding
    blanks and the way accents are written don't count. Only rows with equal ``same`` columns are
    compared. Returns the ``same`` columns, the text, ``distance`` and ``suggestions`` (all stored
    texts at the smallest distance, in order); null and an empty array where none is near enough.
    Null texts are left out on both sides.
    """
    asked = entered.select(*same, F.col(text).alias("_asked")).dropna(subset="_asked").distinct()
    known = stored.select(*same, F.col(text).alias("_known")).dropna(subset="_known").distinct()
    left = asked.withColumn("_a", plain("_asked"))
    right = known.withColumn("_k", plain("_known"))
    pairs = (left.withColumn("_segment", F.explode(_segments("_a", most, most)))
             .join(right.withColumn("_segment", F.explode(_segments("_k", most, 0))),
                   [*same, "_segment"])
             .withColumn("distance", F.levenshtein("_a", "_k", most)).filter("distance >= 0"))
    nearest = (pairs.groupBy(*same, "_asked", "distance")
               .agg(F.array_sort(F.collect_set("_known")).alias("suggestions"))
               .groupBy(*same, "_asked")
               .agg(F.min(F.struct("distance", "suggestions")).alias("_best")))
    return asked.join(nearest, [*same, "_asked"], "left").select(
        *same, F.col("_asked").alias(text), F.col("_best.distance").alias("distance"),
        F.coalesce("_best.suggestions", F.array().cast("array<string>")).alias("suggestions"))
