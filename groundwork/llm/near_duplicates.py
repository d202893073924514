"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification, grouping.

Two documents are linked when their sets of distinct word shingles share at least three quarters
of their union. The steps:

1. one pass over the texts gives every document a key of its whole set, band keys and a short
   form of its signature; equal sets collapse to one representative at once;
2. every bucket (equal band key) links its members to the smallest one, never to each other, and
   each such pair is verified on the full sets read again from the texts;
3. buckets whose members are still in different groups are compared across groups, in blocks of
   bounded size, by signature and then on the full sets;
4. links are contracted by union-find inside each partition and then joined to components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundwork.llm.shingles import band_keys, mix, shingle_sets, super_minhash
from groundwork.llm.tables import read_table, rows_per_batch, stored
from groundwork.operators.components import connected_components

WORDS = 5
SHARE_PERCENT = 75
BANDS = 32
ROWS = 4
BLOCK = 1024
# Pairs at the limit agree on 96 of 128 slots on average; fewer than 75 is over four deviations off.
LIKELY = 75 / 128
# Ids sent to every executor at most; more are joined by shuffling.
BROADCAST_IDS = 2_000_000

_SIGNED = ("doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, slots binary")


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 2000):
            part = batch.slice(at, 2000)
            rows = []
            for own in shingle_sets(part["text"], WORDS):
                if not len(own):
                    rows.append((0, None, None, None, None))
                    continue
                signature = super_minhash(own, BANDS * ROWS)
                rows.append((len(own), int(own.sum().astype(np.int64)),
                             int(mix(own).sum().astype(np.int64)),
                             band_keys(signature, ROWS).view(np.int64),
                             mix(signature.view(np.uint64)).astype(np.uint8).tobytes()))
            columns = list(zip(*rows, strict=True))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].cast(pa.int64()), pa.array(columns[0], pa.int64()),
                 pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64()),
                 pa.array(columns[3], pa.list_(pa.int64())), pa.array(columns[4], pa.binary())],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "slots"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full shingle sets are alike enough."""
    last, own = None, None
    for batch in batches:
        keep = []
        others = shingle_sets(batch["text_b"], WORDS)
        for row, (a, other) in enumerate(zip(batch["a"].to_pylist(), others, strict=True)):
            if a != last:
                last, own = a, next(shingle_sets(batch["text_a"].slice(row, 1), WORDS))
            shared = len(np.intersect1d(own, other, assume_unique=True))
            if 100 * shared >= SHARE_PERCENT * (len(own) + len(other) - shared):
                keep.append(row)
        yield batch.select(["a", "b"]).take(pa.array(keep, pa.int64()))


def _texts_of(ids: DataFrame, documents: DataFrame) -> DataFrame:
    """The documents named in ``ids`` (one column ``_id``, any repeats)."""
    ids = stored(ids.distinct(), "wanted-texts")
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return documents.join(ids, documents["doc_id"] == ids["_id"], "left_semi")


def verified(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs (a, b) of ``pairs`` that are linked, checked on the sets of their whole texts."""
    pairs = stored(pairs.distinct(), "candidate-pairs")
    texts = _texts_of(pairs.select(F.explode(F.array("a", "b")).alias("_id")), documents)
    both = (pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
                 .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a"))
    with rows_per_batch(pairs.sparkSession, 200):
        return stored(both.select("a", "b", "text_a", "text_b")
                          .mapInArrow(_compare, "a long, b long"), "links")


def _contract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Union-find over the links of one partition: each node with the smallest it reaches."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    for frame in frames:
        for a, b in zip(frame["src"].tolist(), frame["dst"].tolist(), strict=True):
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    nodes = list(parent)
    for at in range(0, len(nodes), 100_000):
        part = nodes[at:at + 100_000]
        yield pd.DataFrame({"src": part, "dst": [root(x) for x in part]}, dtype="int64")


def groups(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Smallest node reachable over the links (a, b) for every row of ``nodes``: node, component."""
    edges = links.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    return connected_components(edges.mapInPandas(_contract, "src long, dst long"), nodes)


def _link_blocks(rows: pa.Table) -> pa.RecordBatch:
    """Links between two blocks of one bucket, across groups, checked on the full sets.

    Signatures pick the pairs to check; a pair counts only in the first band it shares.
    """
    band, i, j = (rows[c][0].as_py() for c in ("band", "i", "j"))
    ids, own, block = (rows[c].to_numpy() for c in ("doc_id", "component", "block"))
    slots = np.frombuffer(b"".join(rows["slots"].to_pylist()), np.uint8).reshape(len(ids), -1)
    bands = rows["bands"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    right = np.flatnonzero(block == j)
    likely = []
    for x in np.flatnonzero(block == i):
        other = right[own[right] != own[x]]
        if i == j:
            other = other[ids[other] > ids[x]]
        other = other[(slots[other] == slots[x]).mean(axis=1) >= LIKELY]
        other = other[(bands[other] == bands[x]).argmax(axis=1) == band]
        if len(other):
            likely.append((x, other))
    links = []
    if likely:
        need = np.unique(np.concatenate([[x, *other] for x, other in likely]))
        texts = rows["text"].combine_chunks().take(pa.array(need))
        sets = dict(zip(need.tolist(), shingle_sets(texts, WORDS), strict=True))
        for x, other in likely:
            sizes = np.array([len(sets[y]) for y in other.tolist()])
            hits = np.isin(np.concatenate([sets[y] for y in other.tolist()]), sets[x])
            shared = np.add.reduceat(hits.astype(np.int64), np.cumsum(sizes) - sizes)
            good = 100 * shared >= SHARE_PERCENT * (len(sets[x]) + sizes - shared)
            links += [sorted((int(ids[x]), int(ids[y]))) for y in other[good]]
    return pa.RecordBatch.from_arrays([pa.array([p[k] for p in links], pa.int64())
                                       for k in (0, 1)], names=["a", "b"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted rows into pairs of blocks; the last one of a batch may go on in the next."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([rest, rows]) if rest is not None else rows
        keys = np.stack([rows[c].to_numpy() for c in ("band", "key", "i", "j")])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist()]
        for a, b in zip(cuts, cuts[1:], strict=False):
            yield _link_blocks(rows.slice(a, b - a))
        rest = rows.slice(cuts[-1])
    if rest is not None and len(rest):
        yield _link_blocks(rest)


def links_across_groups(buckets: DataFrame, signed: DataFrame, labels: DataFrame,
                        documents: DataFrame) -> DataFrame:
    """Links (a, b) between groups that still meet in a bucket.

    A bucket is cut into blocks of about ``BLOCK`` documents, and two blocks are compared at a
    time, so no task holds a whole bucket and only true links leave it. Buckets of two documents
    have nothing left to compare.
    """
    placed = buckets.join(labels, F.col("doc_id") == F.col("node")).drop("node")
    mixed = (placed.groupBy("band", "key")
             .agg(F.min("component").alias("_low"), F.max("component").alias("_high"),
                  F.count(F.lit(1)).alias("_size"))
             .filter("_low < _high and _size > 2")
             .select("band", "key", F.ceil(F.col("_size") / BLOCK).cast("int").alias("_blocks")))
    members = stored(placed.join(mixed, ["band", "key"]).withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), "_blocks").cast("int")), "open-buckets")
    met = F.transform(F.sequence(F.lit(0), F.col("_blocks") - 1),
                      lambda k: F.struct(F.least(k, "block").alias("i"),
                                         F.greatest(k, "block").alias("j")))
    sides = members.withColumn("_met", F.explode(met)).select(
        "band", "key", "doc_id", "component", "block", "_met.*")
    texts = _texts_of(members.select(F.col("doc_id").alias("_id")), documents)
    full = (sides.join(signed.select("doc_id", "bands", "slots"), "doc_id")
                 .join(texts.select("doc_id", "text"), "doc_id"))
    keys = ["band", "key", "i", "j"]
    with rows_per_batch(buckets.sparkSession, 500):
        return stored(full.repartition(*keys).sortWithinPartitions(*keys)
                          .mapInArrow(_blocks, "a long, b long"), "links")


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Group near-duplicate documents.

    ``documents`` needs ``doc_id`` (unique, not null) and ``text``; other columns are ignored.
    Returns per document: doc_id, n_shingles (size of its set), component_id (smallest doc_id it
    reaches over links, itself included) and kept (whether it is that document). Null, empty and
    blank texts have no shingles and stay alone; texts under five words count as one shingle.
    An empty table gives an empty result.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(documents.mapInArrow(_sign, _SIGNED), "signatures")
    whole = ["set_a", "set_b", "n_shingles"]
    sets = (signed.filter("n_shingles > 0").groupBy(*whole).agg(F.min("doc_id").alias("first_id")))
    first = stored(signed.filter("n_shingles > 0").join(sets, whole)
                   .select("doc_id", "first_id"), "equal-sets")
    chosen = signed.join(first.filter("doc_id = first_id").select("doc_id"), "doc_id", "left_semi")

    placed = chosen.select("doc_id", F.posexplode("bands").alias("band", "key"))
    shared = (placed.groupBy("band", "key")
              .agg(F.min("doc_id").alias("a"), F.count(F.lit(1)).alias("_n")).filter("_n > 1"))
    buckets = stored(placed.join(shared.drop("_n"), ["band", "key"]), "buckets")
    stars = buckets.filter("a < doc_id").select("a", F.col("doc_id").alias("b"))
    links = verified(stars, documents)

    met = buckets.select(F.col("doc_id").alias("node")).distinct()
    labels = stored(groups(links, met), "groups")
    links = links.unionByName(links_across_groups(buckets.select("doc_id", "band", "key"), signed,
                                                  labels, documents))
    labels = groups(links, met)

    found = (first.join(labels, F.col("first_id") == F.col("node"), "left")
             .select(F.col("doc_id").alias("_id"),
                     F.coalesce("component", "first_id").alias("component_id")))
    return (signed.select("doc_id", "n_shingles").join(found, F.col("doc_id") == F.col("_id"), "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("component_id") == F.col("doc_id")))


def keep_one_per_group(documents: DataFrame) -> DataFrame:
    """The documents without their near copies: the smallest doc_id of each group stays."""
    kept = near_duplicate_groups(documents).filter("kept").select(F.col("doc_id").alias("_kept"))
    return documents.join(kept, F.col("doc_id") == F.col("_kept"), "left_semi")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
