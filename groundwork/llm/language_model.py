"""Language-model scores: a bigram model with deleted interpolation, over any number of texts.

A token's probability mixes three estimates: how often it followed the word before it, how often it
occurs at all, and one over the vocabulary. How far the first can be trusted depends on how often
the word before was seen, so the mixture has weights of its own for every range of that frequency.
They are learned by expectation-maximisation on counts of held-out text (Jelinek and Mercer,
Interpolated estimation of Markov source parameters, 1980): part of the training texts is left out
of the counts, and the weights that explain it best are kept for the model of all training texts.

No task holds the whole model. Documents are dealt into blocks of bounded size, and

1. every block lists its distinct words and word pairs, as hashes in order, with their counts;
2. the lists are cut by hash range, added up over all blocks, and every block gets back the totals of
   exactly the entries it listed, in the same order;
3. the left-out blocks yield the held-out counts for the weights, and all blocks are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groundwork.llm.shingles import mix, text_bytes, word_hashes
from groundwork.llm.tables import read_table, stored

# Bytes of text in a block, and of text hashed at once.
BLOCK_BYTES = 8 << 20
_PIECE_BYTES = 1 << 20

# One training document in this many is left out of the counts to learn the weights from it.
LEFT_OUT = 4

_FIT, _LEFT_OUT, _OTHER = 0, 1, 2
_BEGIN, _END = (mix(np.array([k], np.uint64))[0] for k in (11, 12))
_PAIR = np.uint64(0x9E3779B97F4A7C15)
_ROUNDS = 100


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts in a row, and where each text starts and the last ends."""
    data, ends = text_bytes(texts)
    words, sizes, at = [], [], 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(ends, ends[at] + _PIECE_BYTES, "right")) - 1)
        found, before = word_hashes(data[ends[at]:ends[upto]], ends[at:upto + 1] - ends[at])
        words.append(found)
        sizes.append(np.diff(before))
        at = upto
    stops = np.cumsum(np.concatenate(sizes))
    return np.insert(np.concatenate(words), stops, _END), np.concatenate(
        ([0], stops + np.arange(1, len(stops) + 1)))


class _Block:
    """The distinct words and pairs of a block's texts, and which of them each token is."""

    def __init__(self, texts: pa.ChunkedArray):
        tokens, self.at = _tokens(texts.combine_chunks())
        before = np.concatenate(([_BEGIN], tokens[:-1]))
        before[self.at[:-1]] = _BEGIN
        self.grams, self.which, self.times = zip(*(
            np.unique(x, return_inverse=True, return_counts=True)
            for x in (tokens, mix(before * _PAIR + tokens))), strict=True)

    def counts(self, totals: pa.Table, column: str, texts: int
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per token the counts of its pair, of the word before it and of itself, from the totals sent
        to this block; ``texts`` is the count of the beginning of a text."""
        own = []
        for size in (0, 1):
            parts = totals.filter(pa.compute.equal(totals["size"], size)).sort_by("part")[column]
            joined = b"".join(parts.to_pylist())
            own.append(np.frombuffer(joined, np.int64)[self.which[size]])
        before = np.concatenate(([0], own[0][:-1]))
        before[self.at[:-1]] = texts
        return own[1], before, own[0]


def _list_grams(parts: int):
    """One row for every hash range in which a block has words (size 0) or pairs (size 1)."""
    edges = np.arange(1, parts, dtype=np.uint64) * np.uint64(2**64 // parts)

    def list_grams(table: pa.Table) -> pa.Table:
        block, kind = table["_block"][0].as_py(), table["_kind"][0].as_py()
        found, rows = _Block(table["text"]), []
        for size in (0, 1):
            grams, times = found.grams[size], found.times[size].astype(np.int32)
            cuts = np.concatenate(([0], np.searchsorted(grams, edges), [len(grams)]))
            for part in np.flatnonzero(np.diff(cuts)):
                own = slice(cuts[part], cuts[part + 1])
                rows.append((block, kind, size, int(part), grams[own].tobytes(),
                             times[own].tobytes()))
        return pa.Table.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _LISTED.types, strict=True)],
            schema=_LISTED)

    return list_grams


_LISTED = pa.schema([("_block", pa.int64()), ("_kind", pa.int32()), ("size", pa.int32()),
                     ("part", pa.int32()), ("grams", pa.binary()), ("times", pa.binary())])
_TOTALS = pa.schema([("_block", pa.int64()), ("size", pa.int32()), ("part", pa.int32()),
                     ("fit", pa.binary()), ("trained", pa.binary()), ("words_fit", pa.int64()),
                     ("words_trained", pa.int64()), ("tokens_fit", pa.int64()),
                     ("tokens_trained", pa.int64())])
_TOTALS_SQL = ("_block long, size int, part int, fit binary, trained binary, words_fit long, "
               "words_trained long, tokens_fit long, tokens_trained long")


def _add_up(table: pa.Table) -> pa.Table:
    """Totals of one hash range, for every block in the order of its own list, and a row without a
    block that counts the different words and all tokens of the range."""
    size, part = table["size"][0].as_py(), table["part"][0].as_py()
    lists = [np.frombuffer(g, np.uint64) for g in table["grams"].to_pylist()]
    kinds = np.repeat(table["_kind"].to_numpy(), [len(g) for g in lists])
    times = np.frombuffer(b"".join(table["times"].to_pylist()), np.int32)
    distinct, which = np.unique(np.concatenate(lists), return_inverse=True)
    sums = []
    for used in (kinds == _FIT, kinds != _OTHER):
        total = np.zeros(len(distinct), np.int64)
        np.add.at(total, which[used], times[used])
        sums.append(total)
    rows, at = [], 0
    for block, kind, own in zip(table["_block"].to_pylist(), table["_kind"].to_pylist(), lists,
                                strict=True):
        mine = which[at:at + len(own)]
        at += len(own)
        rows.append((block, size, part, sums[0][mine].tobytes() if kind == _LEFT_OUT else None,
                     sums[1][mine].tobytes(), None, None, None, None))
    if size == 0:
        rows.append((None, size, part, None, None, *(int((s > 0).sum()) for s in sums),
                     *(int(s.sum()) for s in sums)))
    return pa.Table.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _TOTALS.types, strict=True)],
        schema=_TOTALS)


def pack_counts(counts: tuple[np.ndarray, ...]) -> np.ndarray:
    """Counts of one token as one number, each by its size and first three binary digits only, so
    that few different ones remain."""
    packed = np.zeros(len(counts[0]), np.int64)
    for c in counts:
        spare = np.maximum(np.frexp(c.astype(float))[1].astype(np.int64) - 3, 0)
        packed = packed << 9 | spare << 3 | c >> spare
    return packed


def unpack_counts(packed: np.ndarray) -> list[np.ndarray]:
    """The three rounded counts behind each number of ``pack_counts``."""
    codes = [packed >> shift & 511 for shift in (18, 9, 0)]
    return [(c & 7) << (c >> 3) for c in codes]


def frequency_range(counts: np.ndarray) -> np.ndarray:
    """Number of the frequency range (a doubling each) that a context's count lies in."""
    return np.frexp(counts.astype(float))[1]


def estimates(pair: np.ndarray, before: np.ndarray, own: np.ndarray, tokens: int, words: int
              ) -> np.ndarray:
    """The three probabilities of each token that the model mixes."""
    return np.stack((pair / np.maximum(before, 1), own / max(tokens, 1),
                     np.full(len(own), 1 / (words + 1))), axis=1)


def learn_weights(probabilities: np.ndarray, ranges: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Mixture weights by frequency range, by expectation-maximisation on held-out tokens.

    Every range starts from, and leans by one token on, equal weights, so ranges without held-out
    tokens have usable ones. Contexts never seen (range 0) have no estimate of their own.
    """
    lean = np.full((64, 3), 1 / 3)
    lean[0] = 0, 0.5, 0.5
    weights = lean.copy()
    for _ in range(_ROUNDS):
        shares = weights[ranges] * probabilities
        shares *= (times / shares.sum(axis=1))[:, None]
        sums = lean.copy()
        np.add.at(sums, ranges, shares)
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def score_texts(documents: DataFrame, training: Column, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score every whole text with a model of the texts for which ``training`` is true.

    ``documents`` needs doc_id and text; ``training`` may use any column. A-Z count as lower case;
    tokens are the words between white space, then one end of text, so null and empty texts have one
    token. Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens, base_score
    (log10 probability by smoothed word frequencies alone) and score (log10 probability by the model).
    All words never seen in training share one place in the vocabulary. Repeated rows stay repeated.
    """
    spark = documents.sparkSession
    name = F.xxhash64("doc_id", "text")
    kind = (F.when(~F.coalesce(training, F.lit(False)), _OTHER)
            .when(F.pmod(F.xxhash64(F.lit("left out"), "doc_id"), F.lit(LEFT_OUT)) == 0, _LEFT_OUT)
            .otherwise(_FIT))
    texts = documents.select("doc_id", "text", kind.alias("_kind"))
    found = {r["_kind"]: r for r in texts.groupBy("_kind").agg(
        F.count(F.lit(1)).alias("texts"), F.sum(F.octet_length("text")).alias("bytes")).collect()}
    blocks = [(found[k]["bytes"] or 0) // block_bytes + 1 if k in found else 1
              for k in (_FIT, _LEFT_OUT, _OTHER)]
    n_texts = [found[k]["texts"] if k in found else 0 for k in (_FIT, _LEFT_OUT)]
    first = [sum(blocks[:k]) for k in range(3)]
    texts = texts.withColumn("_block", F.pmod(name, F.array(*map(F.lit, blocks))[F.col("_kind")])
                             + F.array(*map(F.lit, first))[F.col("_kind")])
    listed = texts.groupBy("_block").applyInArrow(
        _list_grams(sum(blocks)),
        "_block long, _kind int, size int, part int, grams binary, times binary")
    totals = stored(listed.groupBy("size", "part").applyInArrow(_add_up, _TOTALS_SQL), "word_totals")
    size = totals.filter("_block is null").agg(*[
        F.coalesce(F.sum(c), F.lit(0)).alias(c)
        for c in ("words_fit", "words_trained", "tokens_fit", "tokens_trained")]).first()
    for_block = totals.filter("_block is not null").select("_block", "size", "part", "fit", "trained")

    def held_out_counts(table: pa.Table, sent: pa.Table) -> pa.Table:
        counts = _Block(table["text"]).counts(sent, "fit", n_texts[0])
        packed, times = np.unique(pack_counts(counts), return_counts=True)
        return pa.Table.from_arrays([pa.array(packed), pa.array(times)], ["counts", "times"])

    # Rounded counts leave at most a few hundred thousand different rows for any number of texts.
    held_out = (texts.filter(F.col("_kind") == _LEFT_OUT).groupBy("_block")
                .cogroup(for_block.filter("fit is not null").groupBy("_block"))
                .applyInArrow(held_out_counts, "counts long, times long")
                .groupBy("counts").agg(F.sum("times").alias("times")).toArrow())
    pair, before, own = unpack_counts(held_out["counts"].to_numpy())
    times = held_out["times"].to_numpy()
    weights = learn_weights(estimates(pair, before, own, size["tokens_fit"], size["words_fit"]),
                            frequency_range(before), times)
    tokens, words = size["tokens_trained"], size["words_trained"]
    if not tokens:
        weights[:] = 0, 0, 1

    def score(table: pa.Table, sent: pa.Table) -> pa.Table:
        block = _Block(table["text"])
        pair, before, own = block.counts(sent, "trained", sum(n_texts))
        mixed = (estimates(pair, before, own, tokens, words) * weights[frequency_range(before)]).sum(
            axis=1)
        base = np.log10((own + 0.5) / (tokens + 0.5 * (words + 1)))
        at = block.at[:-1]
        return pa.Table.from_arrays(
            [table["doc_id"], pa.array(np.diff(block.at)),
             pa.array(np.add.reduceat((own > 0).astype(np.int64), at)),
             pa.array(np.full(len(at), tokens, np.int64)), pa.array(np.add.reduceat(base, at)),
             pa.array(np.add.reduceat(np.log10(mixed), at))],
            ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    key = documents.schema["doc_id"].dataType.simpleString()
    return (texts.groupBy("_block").cogroup(for_block.groupBy("_block"))
            .applyInArrow(score, f"doc_id {key}, n_tokens long, n_known long, train_tokens long, "
                                 "base_score double, score double"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the whole documents table; a fifth of it, by a checksum of the id, isn't learned from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    scores = score_texts(read_table(spark, data_dir, "documents"), ~held_out)
    return scores.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"),
                         "n_tokens", "n_known", "train_tokens", "base_score", "score")
