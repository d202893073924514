"""Approximate nearest neighbours with learned partitions.

The neighbour graph of a sample is cut into balanced parts that keep neighbours together, and a
small classifier learns to name the part of any vector. Every vector is stored in its most
probable part; a query visits its several most probable parts and ranks all vectors there exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groundwork.llm.tables import read_table, stored

NEAREST = 10
QUERY_STEP = 100
# Vectors read to fit the partitions, at most; all others are indexed by the fitted classifier.
SAMPLE = 4000
GRAPH_NEIGHBOURS = 10
PARTS = 16
# Parts are visited in order of probability until they hold this much of it together.
COVERED = 0.995
LEAST_VISITS = 3
BLOCK = 5000


@dataclass(frozen=True)
class Router:
    """A classifier with one hidden layer: from a vector to the probability of each part."""

    centre: np.ndarray
    scale: float
    hidden: np.ndarray
    out: np.ndarray

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """One row of probabilities for each row of ``x``."""
        h = np.maximum(_with_one((x - self.centre) / self.scale) @ self.hidden, 0)
        z = _with_one(h) @ self.out
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.column_stack([x, np.ones(len(x))])


def neighbour_graph(x: np.ndarray, k: int) -> np.ndarray:
    """The k nearest other rows of every row."""
    squares = (x**2).sum(axis=1)
    near = []
    for at in range(0, len(x), 500):
        d = squares - 2 * x[at:at + 500] @ x.T
        d[np.arange(len(d)), np.arange(at, at + len(d))] = np.inf
        near.append(np.argpartition(d, k - 1, axis=1)[:, :k])
    return np.concatenate(near)


def balanced_parts(x: np.ndarray, near: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """Cut the neighbour graph into parts of at most 1.1 times the mean size.

    Starts from halves along the main directions, then moves rows to the part that most of their
    neighbours are in, best gains first, while there is room.
    """
    part = np.zeros(len(x), int)
    groups = [np.arange(len(x))]
    while len(groups) < parts:
        groups.sort(key=len)
        own = groups.pop()
        middle = x[own] - x[own].mean(axis=0)
        side = middle @ np.linalg.svd(middle, full_matrices=False)[2][0]
        order = own[np.argsort(side, kind="stable")]
        groups += [order[:len(own) // 2], order[len(own) // 2:]]
    for k, own in enumerate(groups):
        part[own] = k
    room = int(1.1 * len(x) / parts) + 1
    sizes = np.bincount(part, minlength=parts)
    for _ in range(rounds):
        votes = np.zeros((len(x), parts), int)
        np.add.at(votes, (np.repeat(np.arange(len(x)), near.shape[1]), part[near].ravel()), 1)
        np.add.at(votes, (near.ravel(), np.repeat(part, near.shape[1])), 1)
        best = votes.argmax(axis=1)
        gain = votes.max(axis=1) - votes[np.arange(len(x)), part]
        for i in np.argsort(-gain, kind="stable")[:(gain > 0).sum()]:
            if sizes[best[i]] < room:
                sizes[part[i]] -= 1
                sizes[best[i]] += 1
                part[i] = best[i]
    return part


def train_router(x: np.ndarray, part: np.ndarray, near: np.ndarray, parts: int, width: int = 64,
                 steps: int = 600) -> Router:
    """Learn where a vector's neighbours live: targets are the parts of it and its neighbours."""
    rng = np.random.default_rng(5)
    centre, scale = x.mean(axis=0), float(x.std() or 1.0)
    data = _with_one((x - centre) / scale)
    goal = np.zeros((len(x), parts))
    np.add.at(goal, (np.repeat(np.arange(len(x)), near.shape[1]), part[near].ravel()), 1.0)
    goal[np.arange(len(x)), part] += 1
    goal /= goal.sum(axis=1, keepdims=True)
    w = [rng.normal(size=(data.shape[1], width)) * (2 / data.shape[1])**0.5,
         rng.normal(size=(width + 1, parts)) * 0.1]
    first, second = [np.zeros_like(a) for a in w], [np.zeros_like(a) for a in w]
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(x), min(len(x), 512))
        h = np.maximum(data[rows] @ w[0], 0)
        z = _with_one(h) @ w[1]
        p = np.exp(z - z.max(axis=1, keepdims=True))
        off = (p / p.sum(axis=1, keepdims=True) - goal[rows]) / len(rows)
        slopes = [data[rows].T @ ((off @ w[1][:-1].T) * (h > 0)), _with_one(h).T @ off]
        for k in (0, 1):
            first[k] = 0.9 * first[k] + 0.1 * slopes[k]
            second[k] = 0.999 * second[k] + 0.001 * slopes[k]**2
            w[k] -= 0.01 * (first[k] / (1 - 0.9**step)) / (
                np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return Router(centre, scale, w[0], w[1])


def usable(vector: Column | str) -> Column:
    """Vectors that can be compared: not null or zero, all components finite."""
    v = F.col(vector) if isinstance(vector, str) else vector
    good = F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(good & F.exists(v, lambda x: x != 0), F.lit(False))


def fit(vectors: DataFrame, sample: int = SAMPLE, parts: int = PARTS) -> Router | None:
    """Fit partitions on at most ``sample`` vectors; None when there are too few to cut."""
    rows = (vectors.select("vec_id", "embedding").orderBy(F.xxhash64("vec_id"), "vec_id")
            .limit(sample).collect())
    if len(rows) < 50 * parts:
        return None
    x = np.unique(np.array([r["embedding"] for r in rows], float), axis=0)
    if len(x) < 50 * parts:
        return None
    near = neighbour_graph(x, GRAPH_NEIGHBOURS)
    return train_router(x, balanced_parts(x, near, parts), near, parts)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _route(vectors: DataFrame, router: Router | None, several: bool) -> DataFrame:
    """The vectors with ``part``: the most probable one, or one row for each part to visit."""
    kind = vectors.schema["embedding"].dataType.simpleString()

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows, part = np.arange(batch.num_rows), np.zeros(batch.num_rows, int)
            if router is not None:
                p = router.probabilities(_matrix(batch["embedding"]))
                part = p.argmax(axis=1)
                if several:
                    order = np.argsort(-p, axis=1, kind="stable")
                    before = np.cumsum(np.take_along_axis(p, order, 1), 1)
                    before = np.column_stack([np.zeros(len(p)), before[:, :-1]])
                    visit = (before < COVERED) | (np.arange(p.shape[1]) < LEAST_VISITS)
                    rows, place = np.nonzero(visit)
                    part = order[rows, place]
            out = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [out["vec_id"], out["embedding"], pa.array(part, pa.int32())],
                names=["vec_id", "embedding", "part"])

    return vectors.select("vec_id", "embedding").mapInArrow(
        route, f"vec_id long, embedding {kind}, part int")


def _rank(rows: pa.Table, k: int) -> pa.RecordBatch:
    """The k nearest vectors of one block for each query sent to it."""
    asks = rows["query"].to_numpy(zero_copy_only=False).astype(bool)
    ids = rows["vec_id"].to_numpy()
    x = _matrix(rows["embedding"].combine_chunks())
    base, base_ids, found = x[~asks], ids[~asks], []
    squares = (base**2).sum(axis=1)
    for q, own in zip(ids[asks].tolist(), x[asks], strict=True):
        rough = squares - 2 * base @ own + own @ own
        rough[base_ids == q] = np.inf
        if len(rough) > k:
            limit = np.partition(rough, k - 1)[k - 1]
            close = np.flatnonzero(rough <= limit + 1e-9 * (1 + own @ own + squares.max()))
        else:
            close = np.arange(len(rough))
        close = close[base_ids[close] != q]
        exact = np.sqrt(((base[close] - own)**2).sum(axis=1))
        for i in np.lexsort((base_ids[close], exact))[:k]:
            found.append((q, int(base_ids[close[i]]), float(exact[i])))
    columns = list(zip(*found, strict=True)) or [(), (), ()]
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
         pa.array(columns[2], pa.float64())], names=["query_id", "vec_id", "score"])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEAREST) -> DataFrame:
    """Find the nearest vectors (Euclidean) of every query among all others.

    Both tables need vec_id and embedding; other columns are ignored. Null, zero and non-finite
    vectors take no part, nor do vectors whose length is not the usual one. Small tables are one
    part, so they are searched in full. Parts are cut into blocks of about ``BLOCK`` vectors, and a
    block is ranked by one task. Returns query_id, rank (from 1), vec_id and score (the distance in
    double precision); ties go to the smaller vec_id.
    """
    def clean(df: DataFrame) -> DataFrame:
        return df.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").filter(
            F.col("vec_id").isNotNull() & usable("embedding"))

    vectors, queries = clean(vectors), clean(queries)
    usual = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(
        F.desc("count"), "n").first()
    length = usual["n"] if usual else 0
    vectors, queries = (x.filter(F.size("embedding") == length) for x in (vectors, queries))
    router = fit(vectors)
    placed = stored(_route(vectors, router, False), "placed-vectors")
    blocks = placed.groupBy(F.col("part").alias("_part")).agg(
        F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("_blocks"))
    base = (placed.join(F.broadcast(blocks), F.col("part") == F.col("_part"))
            .withColumn("block", F.pmod(F.xxhash64("vec_id"), "_blocks").cast("int")))
    asked = (_route(queries, router, True).join(F.broadcast(blocks), F.col("part") == F.col("_part"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))))
    columns = ["part", "block", "vec_id", "embedding"]
    both = base.select(*columns, F.lit(False).alias("query")).unionByName(
        asked.select(*columns, F.lit(True).alias("query")))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([rest, rows]) if rest is not None else rows
            keys = rows["part"].to_numpy().astype(np.int64) << 32 | rows["block"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist()]
            for a, b in zip(cuts, cuts[1:], strict=False):
                yield _rank(rows.slice(a, b - a), k)
            rest = rows.slice(cuts[-1])
        if rest is not None and len(rest):
            yield _rank(rest, k)

    found = (both.repartition("part", "block").sortWithinPartitions("part", "block")
             .mapInArrow(rank, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest neighbours of every hundredth vector among the whole embeddings table."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % QUERY_STEP == 0))
