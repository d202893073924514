"""Mixing sources to target weights by Poisson replication.

Every source has a mean repetition rate that takes it to its target share. A document's number of
copies is drawn from the Poisson distribution of that rate by inverting it at a hash of the
document, so a rerun draws the same, and all copies are put in one global random order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groundwork.llm.tables import read_table, stored

# Shares follow the source sizes to this power: large sources shrink, small ones grow.
SMOOTHING = 0.5


def _fraction(*parts: Column) -> Column:
    """A number in [0, 1) from a hash of the parts."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) * F.lit(2.0**-53)


def _poisson_steps(rate: Column) -> Column:
    """Cumulative probabilities of 0, 1, 2, ... copies, until the rest is below any hash step."""
    most = F.ceil(rate + 12 * F.sqrt(rate) + 25).cast("int")
    start = F.struct((-rate).alias("log"), F.array(F.exp(-rate)).alias("sums"))

    def step(state: Column, k: Column) -> Column:
        log = state["log"] + F.log(rate) - F.log(k.cast("double"))
        return F.struct(log.alias("log"), F.concat(state["sums"], F.array(
            F.element_at(state["sums"], -1) + F.exp(log))).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), most), start, step, lambda s: s["sums"])


def mixing_rates(documents: DataFrame, weights: Mapping[str, float] | None = None,
                 smoothing: float = SMOOTHING) -> DataFrame:
    """Per source its rows, target share and mean number of copies; the total stays the same.

    ``weights`` names the wanted shares by source (in any unit; sources left out get none).
    Without it, shares follow the source sizes to the power ``smoothing``. Documents without a
    source are a source of their own.
    """
    sizes = documents.groupBy("source").agg(F.count(F.lit(1)).alias("rows"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow(F.col("rows").cast("double"), F.lit(smoothing)))
    else:
        given = documents.sparkSession.createDataFrame(
            [(k, float(v)) for k, v in weights.items()], "_name string, weight double")
        sizes = (sizes.join(given, F.col("source").eqNullSafe(F.col("_name")), "left")
                      .withColumn("weight", F.coalesce("weight", F.lit(0.0))))
    total = sizes.agg(F.sum("rows").alias("rows"), F.sum("weight").alias("weight")).first()
    share = F.col("weight") / F.lit(total["weight"] or 1.0)
    return sizes.select("source", "rows", share.alias("share"),
                        (share * F.lit(total["rows"] or 0) / F.col("rows")).alias("rate"))


def mix_sources(documents: DataFrame, weights: Mapping[str, float] | None = None,
                seed: int = 17) -> DataFrame:
    """Repeat or drop documents so that sources take their target shares, in random order.

    ``documents`` needs doc_id and source; all its columns are kept as they are, and a document
    drawn n times comes out as n equal rows. Rows with the same doc_id are drawn alike. Null texts
    and ids count as any other. An empty table gives an empty one.
    """
    rates = stored(mixing_rates(documents, weights).filter("rate > 0").select(
        F.col("source").alias("_source"), _poisson_steps(F.col("rate")).alias("_steps")), "rates")
    drawn = (documents.withColumn("_u", _fraction(F.col("doc_id"), F.lit(seed)))
             .join(rates, F.col("source").eqNullSafe(F.col("_source")))
             .withColumn("_copies", F.size(F.filter("_steps", lambda p: p <= F.col("_u"))))
             .filter("_copies > 0")
             .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
             .withColumn("_order", F.xxhash64("doc_id", "_copy", F.lit(seed + 1))))
    return drawn.orderBy("_order").select([documents[c] for c in documents.columns])


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole documents table, mixed to smoothed source shares."""
    return mix_sources(read_table(spark, data_dir, "documents"))
