"""Uniformly random shards of exactly equal size, by a hypergeometric communication matrix.

Rows fall into partitions by a hash. How many rows each partition sends to each shard is drawn
from the distribution that a full random permutation would give: multivariate hypergeometric, with
the partition sizes and the exact shard sizes as margins. Partitions are then permuted locally,
their rows exchanged by these counts, and the shards permuted again. No task ever holds a shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groundwork.llm.tables import read_table, stored

SHARDS = 16
PARTITION_ROWS = 50_000
# Partitions, and blocks of a shard, at most; beyond, they hold more rows. Bounds the matrix.
MOST_PARTITIONS = 4096


def _fraction(*parts: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) * F.lit(2.0**-53)


def _hypergeometric(total: Column, good: Column, draws: Column, u: Column) -> Column:
    """How many of ``draws`` rows taken from ``total`` are among its ``good`` ones, at quantile u.

    Probabilities are built up from their ratios over nine deviations around the mean.
    """
    mean = draws * good / total
    spread = F.sqrt(mean * (total - good) / total) * 9 + 4
    low = F.greatest(F.lit(0), draws + good - total, F.floor(mean - spread)).cast("long")
    high = F.least(draws, good, F.ceil(mean + spread).cast("long"))
    known = F.struct(low.alias("low"), high.alias("high"), total.alias("total"),
                     good.alias("good"), draws.alias("draws"), u.alias("u"))

    def quantile(b: Column) -> Column:
        def next_weight(state: Column, k: Column) -> Column:
            ratio = ((b["good"] - k + 1) * (b["draws"] - k + 1).cast("double")
                     / (k * (b["total"] - b["good"] - b["draws"] + k)))
            return F.when(k == b["low"], F.lit(1.0)).otherwise(state["weight"] * ratio)

        def add(state: Column, k: Column) -> Column:
            weight = next_weight(state, k)
            return F.struct(weight.alias("weight"), (state["sum"] + weight).alias("sum"))

        def find(state: Column, k: Column) -> Column:
            weight = next_weight(state, k)
            upto = state["sum"] + weight
            return F.struct(weight.alias("weight"), upto.alias("sum"), state["aim"].alias("aim"),
                            (state["n"] + (upto <= state["aim"]).cast("long")).alias("n"))

        steps, zero = F.sequence(b["low"], b["high"]), F.lit(0.0)
        whole = F.aggregate(steps, F.struct(zero.alias("weight"), zero.alias("sum")), add,
                            lambda s: s["sum"])
        begin = F.struct(zero.alias("weight"), zero.alias("sum"), (b["u"] * whole).alias("aim"),
                         b["low"].alias("n"))
        return F.least(F.aggregate(steps, begin, find, lambda s: s["n"]), b["high"])

    drawn = F.element_at(F.transform(F.array(known), quantile), 1)
    return F.when((total <= 0) | (draws <= 0), F.lit(0).cast("long")).otherwise(drawn)


def communication_matrix(sizes: DataFrame, shards: int, seed: int) -> DataFrame:
    """Draw how many rows each partition sends to each shard.

    ``sizes`` has part (int) and n (long), at most ``MOST_PARTITIONS`` rows. Shard sizes differ by
    one at most. Returns part and upto: for each shard, the rows sent to it and to those before.
    """
    rows = sizes.agg(F.sort_array(F.collect_list(F.struct("part", "n"))).alias("parts"),
                     F.coalesce(F.sum("n"), F.lit(0)).alias("total"))
    room = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda j: (
        F.floor(F.col("total") / shards) + (j < F.col("total") % shards).cast("long")).cast("long"))
    none = F.array().cast("array<long>")

    def send(state: Column, part: Column) -> Column:
        def to_shard(inner: Column, j: Column) -> Column:
            good = F.element_at(state["room"], j)
            n = _hypergeometric(inner["total"], good, inner["left"],
                                _fraction(part["part"], j, F.lit(seed)))
            bound = F.element_at(F.transform(F.array(n), lambda x: F.struct(
                (inner["total"] - good).alias("total"), (inner["left"] - x).alias("left"),
                F.concat(inner["sent"], F.array(x)).alias("sent"))), 1)
            return bound

        total = F.aggregate(state["room"], F.lit(0).cast("long"), lambda a, x: a + x)
        begin = F.struct(total.alias("total"), part["n"].alias("left"), none.alias("sent"))
        sent = F.aggregate(F.sequence(F.lit(1), F.lit(shards)), begin, to_shard, lambda s: s["sent"])
        return F.element_at(F.transform(F.array(sent), lambda x: F.struct(
            F.zip_with(state["room"], x, lambda a, b: a - b).alias("room"),
            F.concat(state["rows"], F.array(F.struct(part["part"].alias("part"), x.alias("sent"))))
            .alias("rows"))), 1)

    empty = F.expr("cast(array() as array<struct<part: int, sent: array<bigint>>>)")
    drawn = F.aggregate("parts", F.struct(F.col("room"), empty.alias("rows")), send,
                        lambda s: s["rows"])
    upto = F.transform("sent", lambda _, j: F.aggregate(
        F.slice("sent", 1, j + 1), F.lit(0).cast("long"), lambda a, x: a + x))
    return (rows.withColumn("room", room).select(F.inline(drawn))
                .select("part", upto.alias("upto")))


def random_shards(rows: DataFrame, shards: int = SHARDS, seed: int = 29) -> DataFrame:
    """Deal rows into shards uniformly at random, with sizes at most one apart.

    Keeps all columns of ``rows`` and adds shard (int, from 0) and slot (long, gapless from 0 in
    each shard, in random order). The draw depends only on the rows and the seed, so lost tasks
    repeat it. Equal rows are interchangeable; nulls count as values. An empty table gives an
    empty one.
    """
    columns = list(rows.columns)
    held = rows.select(F.struct(*[rows[c] for c in columns]).alias("_row")).withColumn(
        "_hash", F.xxhash64("_row", F.lit(seed)))
    parts = min(MOST_PARTITIONS, max(1, -(-rows.count() // PARTITION_ROWS)))
    placed = held.withColumn("part", F.pmod("_hash", F.lit(parts)).cast("int"))
    local = Window.partitionBy("part").orderBy(F.xxhash64("_hash", F.lit(1)), "_hash")
    sizes = placed.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    matrix = communication_matrix(sizes, shards, seed)
    sent = (placed.withColumn("_rank", F.row_number().over(local))
            .join(F.broadcast(matrix), "part")
            .withColumn("shard", F.size(F.filter("upto", lambda b: b < F.col("_rank"))))
            .withColumn("_again", F.xxhash64("_hash", F.lit(2)))
            .withColumn("_block", F.floor(_fraction(F.col("_again")) * parts).cast("int")))
    sent = stored(sent.select("_row", "_again", "_hash", "shard", "_block"), "dealt-rows")
    blocks = sent.groupBy("shard", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("shard").orderBy("_block")
    starts = blocks.select(F.col("shard").alias("_s"), F.col("_block").alias("_b"),
                           (F.sum("_n").over(before) - F.col("_n")).alias("_start"))
    inner = Window.partitionBy("shard", "_block").orderBy(_fraction(F.col("_again")), "_hash")
    return (sent.withColumn("_rank", F.row_number().over(inner))
            .join(F.broadcast(starts), (F.col("shard") == F.col("_s"))
                  & (F.col("_block") == F.col("_b")))
            .select("_row.*", F.col("shard").alias("_shard"),
                    (F.col("_start") + F.col("_rank") - 1).alias("_slot"))
            .toDF(*columns, "shard", "slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole documents table dealt into 16 shards whose row counts differ by one at most.

    Per document its size (UTF-8 bytes and one), the checksum of its text, and its place.
    """
    text = F.col("text").cast("binary")
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"))
    return random_shards(rows).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
