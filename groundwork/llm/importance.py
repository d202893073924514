"""Importance resampling: draw the documents whose words look most like a target collection.

Runs of words are hashed into a fixed number of buckets by their CRC-32. A bucket's gain is the
logarithm of how much more common it is in the target than in the documents, and a document's
weight is the mean gain of its features. Adding Gumbel noise, fixed by a seed and the document's
id, and keeping the highest scores draws without replacement in proportion to the weights (Xie et
al., Data Selection for Language Models via Importance Resampling, 2023).

CRC-32 is linear over XOR, so a byte's share of the checksum depends on its value and its distance
from the end alone. All features of a block of texts are hashed at once: shares are looked up in a
table by byte and distance, XORed over each feature with ``bitwise_xor.reduceat``, and combined with a
constant for the feature's length. Features longer than the table are folded piece by piece.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groundwork.llm.shingles import text_bytes
from groundwork.llm.tables import read_table, stored

MAX_WORDS = 1
BUCKETS = 10_000
MIN_WORDS = 20
SHARE_PERCENT = 10
SEED = 2024

# Distances from the end that the table covers, and bytes of text and of features handled at once.
SPAN = 256
_BLOCK_BYTES = 1 << 20

_ONES = np.uint32(0xFFFFFFFF)
_IS_WORD = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
_LOWER = np.array([ord(chr(b).lower()) if b < 0x80 else b for b in range(256)], np.uint8)


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Share of the checksum by [distance from the end, byte], and the constant by length."""
    step = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
    shares = np.empty((SPAN, 256), np.uint32)
    shares[0] = step
    for d in range(1, SPAN):
        shares[d] = step[shares[d - 1] & 255] ^ (shares[d - 1] >> 8)
    return shares.ravel(), np.array([zlib.crc32(bytes(n)) for n in range(SPAN + 1)], np.uint32)


_SHARES, _LENGTHS = _tables()


def _past_a_piece(state: np.ndarray) -> np.ndarray:
    """Checksum states after SPAN further zero bytes."""
    out = np.zeros_like(state)
    for k in range(4):
        out ^= _SHARES[(SPAN - 1 - k) * 256 + ((state >> np.uint32(8 * k)) & np.uint32(255))]
    return out


def span_crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of every non-empty span of ``data``; spans may overlap and have any length."""
    pieces = (ends - starts + SPAN - 1) // SPAN
    first = np.cumsum(pieces) - pieces
    behind = np.repeat(pieces + first - 1, pieces) - np.arange(int(pieces.sum()))
    stop = np.repeat(ends, pieces) - behind * SPAN
    begin = np.maximum(np.repeat(starts, pieces), stop - SPAN)
    sizes = stop - begin
    at = np.concatenate(([0], np.cumsum(sizes)))
    linear = np.empty(len(sizes), np.uint32)
    lo = 0
    while lo < len(sizes):
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + _BLOCK_BYTES, "right")) - 1)
        offset = at[lo:hi] - at[lo]
        place = np.arange(at[hi] - at[lo]) + np.repeat(begin[lo:hi] - offset, sizes[lo:hi])
        distance = np.repeat(stop[lo:hi] - 1, sizes[lo:hi]) - place
        linear[lo:hi] = np.bitwise_xor.reduceat(_SHARES[distance * 256 + data[place]], offset)
        lo = hi
    state = linear[first] ^ _LENGTHS[sizes[first]] ^ _ONES
    long = np.flatnonzero(pieces > 1)
    k = 1
    while len(long):
        state[long] = _past_a_piece(state[long]) ^ linear[first[long] + k]
        k += 1
        long = long[pieces[long] > k]
    return state ^ _ONES


def _words(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, stop and text number of every word; words end where their text ends."""
    inside = np.concatenate(([False], _IS_WORD[data], [False]))
    opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cut = ends[(ends > 0) & (ends < len(data))]
    opens[cut], closes[cut - 1] = inside[cut + 1], inside[cut]
    start, stop = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return start, stop, np.searchsorted(ends, start, "right")


def text_features(texts: pa.Array, max_words: int, buckets: int
                  ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """The features of all texts, some texts at a time.

    Yields the number of the first text, the words of each text, and text and bucket per feature.
    """
    if not len(texts):
        return
    data, ends = text_bytes(texts)
    at = 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(ends, ends[at] + _BLOCK_BYTES, "right")) - 1)
        part = _LOWER[data[ends[at]:ends[upto]]]
        start, stop, text = _words(part, ends[at + 1:upto + 1] - ends[at])
        if max_words > 1 and len(start):
            # Words one blank apart, so that a run of words is one span.
            sizes = stop - start
            moved = np.cumsum(sizes + 1) - sizes - 1
            spaced = np.full(int(moved[-1] + sizes[-1]), 0x20, np.uint8)
            shift = np.repeat(moved - start, sizes)
            place = np.flatnonzero(_IS_WORD[part])
            spaced[place + shift] = part[place]
            part, start, stop = spaced, moved, moved + sizes
        owners, found = [], []
        for n in range(1, min(max_words, len(start)) + 1):
            last = len(start) - n + 1
            run = np.flatnonzero(text[:last] == text[n - 1:])
            owners.append(text[run])
            found.append(span_crcs(part, start[run], stop[run + n - 1]) % np.uint32(buckets))
        none = np.zeros(0, np.int64)
        yield (at, np.bincount(text, minlength=upto - at), np.concatenate([none, *owners]),
               np.concatenate([none, *found]).astype(np.int64))
        at = upto


def bucket_counts(texts: DataFrame, max_words: int = MAX_WORDS, buckets: int = BUCKETS
                  ) -> DataFrame:
    """Number of features in each bucket over all ``text`` values; buckets without any are left out."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, _, found in text_features(batch["text"], max_words, buckets):
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    return (texts.select("text").mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")))


def _counts(texts: DataFrame, max_words: int, buckets: int) -> list[int]:
    found = {r["bucket"]: r["n"] for r in bucket_counts(texts, max_words, buckets).collect()}
    return [found.get(b, 0) for b in range(buckets)]


def bucket_gains(documents: list[int], target: list[int]) -> list[int]:
    """Thousandths of the natural logarithm of each bucket's smoothed share in the target over its
    share in the documents, rounded down."""
    size = len(documents)
    all_documents, all_target = float(sum(documents) + size), float(sum(target) + size)
    return [math.floor(1000 * math.log((t + 1) * all_documents / ((s + 1) * all_target)))
            for s, t in zip(documents, target, strict=True)]


def importance_weights(documents: DataFrame, target: DataFrame, max_words: int = MAX_WORDS,
                       buckets: int = BUCKETS) -> DataFrame:
    """Per document the number of words and features and the mean gain of the features.

    ``documents`` needs doc_id and text, ``target`` needs text; other columns are ignored. Null
    and empty texts have no features and weight 0. Repeated rows stay repeated. The gains, one
    number for each bucket, are all that is gathered from the two tables.
    """
    gains = np.array(bucket_gains(_counts(documents, max_words, buckets),
                                  _counts(target, max_words, buckets)), np.int64)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, words, owner, found in text_features(batch["text"], max_words, buckets):
                n = np.bincount(owner, minlength=len(words))
                # Sums of whole numbers below 2^53 are exact in doubles.
                total = np.bincount(owner, gains[found], len(words)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(at, len(words)), pa.array(words), pa.array(n),
                     pa.array(total // np.maximum(n, 1))],
                    ["doc_id", "n_words", "n_features", "weight"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        weigh, f"doc_id {kind}, n_words long, n_features long, weight long")


def gumbel_noise(seed: int) -> F.Column:
    """Thousandths of a Gumbel variate, rounded down, fixed by the seed and doc_id."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(2.0**32))))


def resample(documents: DataFrame, target: DataFrame, share_percent: int = SHARE_PERCENT,
             min_words: int = MIN_WORDS, max_words: int = MAX_WORDS, buckets: int = BUCKETS,
             seed: int = SEED) -> DataFrame:
    """Score every document and rank the drawn share, the highest scores first.

    The share, rounded down, is taken of the documents with at least ``min_words`` words, ties to
    the smaller doc_id. Returns doc_id, n_features, weight, score and rank (from 1; null where not
    drawn), one row per row of ``documents``.

    Scores are whole numbers of a small range, so ranks come from the number of documents at each
    score plus the order among equals: no task ever holds all drawn documents.
    """
    scored = stored(importance_weights(documents, target, max_words, buckets)
                    .withColumn("score", F.col("weight") + gumbel_noise(seed))
                    .withColumn("_fits", F.col("n_words") >= min_words), "importance")
    higher = Window.orderBy(F.desc("_score")).rowsBetween(Window.unboundedPreceding, -1)
    levels = (scored.filter("_fits").groupBy(F.col("score").alias("_score"))
              .agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_above", F.coalesce(F.sum("_n").over(higher), F.lit(0))))
    drawn = scored.filter("_fits").count() * share_percent // 100
    equals = Window.partitionBy("_fits", "score").orderBy("doc_id")
    rank = F.col("_above") + F.row_number().over(equals)
    return (scored.join(levels, F.col("score") == F.col("_score"), "left")
            .withColumn("rank", rank)
            .select("doc_id", "n_features", "weight", "score",
                    F.when(F.col("_fits") & (F.col("rank") <= drawn), F.col("rank"))
                    .alias("rank")))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw the tenth of the documents that looks most like the benchmark texts."""
    return resample(read_table(spark, data_dir, "documents"),
                    read_table(spark, data_dir, "benchmark")).withColumn(
                        "doc_id", F.col("doc_id").cast("long"))
