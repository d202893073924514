"""Encoding and decoding with a SentencePiece vocabulary, by a lattice of pieces.

The frequent words of a corpus are encoded by joins: each word's substrings of bounded length are
matched with the table of pieces, the matches are grouped by word, and a fold over them in order of
score picks the segmentation. Every text is then put together from encoded words; words outside the
frequent ones take the same steps where they occur, and are remembered there.

For a byte-pair vocabulary the fold joins neighbouring symbols, best score first, which is what such
a vocabulary defines; the path of the highest total score is another one.
"""

from __future__ import annotations

import heapq
import os
import re
import uuid
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groundwork.llm.tables import read_table

MODEL = "piece_bpe_32k.model"
# Frequent words sent to every worker, at most, and the longest that the bit fold can hold.
FREQUENT_WORDS = 200_000
LONGEST_WORD = 60
KNOWN_WORDS = 1_000_000

# No piece crosses from a word to a blank or holds a line end, so texts can be cut there.
_WORD = re.compile(r"\n| *[^ \n]+| +")


class Pieces:
    """The vocabulary: pieces with their place in order of score, and single bytes."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in every if model.is_byte(i)}
        usual = [i for i in every if not (model.is_byte(i) or model.is_control(i)
                                          or model.is_unknown(i) or model.is_unused(i))]
        usual.sort(key=lambda i: -model.get_score(i))
        names = {i: model.id_to_piece(i).replace("▁", " ") for i in usual}
        self.places = {names[i]: (place, i) for place, i in enumerate(usual)}
        self.unknown = model.unk_id()
        self.texts = ({i: n.encode() for i, n in names.items()}
                      | {i: bytes([b]) for b, i in self.bytes.items()})
        if any(re.search("[^ ] |\n", n) for n in self.places):
            raise ValueError("this vocabulary has pieces that reach over the end of a word")

    def late(self) -> set[str]:
        """Pieces that can be put together from a part of lower score than their own."""
        found = set()
        for piece, (place, _) in self.places.items():
            for k in range(1, len(piece)):
                parts = (piece[:k], piece[k:])
                if all(len(x) == 1 or x in self.places for x in parts) and any(
                        len(x) > 1 and self.places[x][0] > place for x in parts):
                    found.add(piece)
        return found

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Join the best-scoring neighbours until none can be joined; the leftmost on ties."""
        n = len(word)
        after, before = list(range(1, n + 2)), list(range(-1, n + 1))
        queue: list[tuple[int, int, int, int]] = []

        def offer(a: int) -> None:
            if a >= 0 and after[a] < n:
                end = after[after[a]]
                if found := self.places.get(word[a:end]):
                    heapq.heappush(queue, (found[0], a, after[a], end))

        for a in range(n - 1):
            offer(a)
        gone = bytearray(n + 1)
        while queue:
            _, a, middle, end = heapq.heappop(queue)
            if gone[a] or after[a] != middle or gone[middle] or after[middle] != end:
                continue
            gone[middle] = 1
            after[a] = end
            before[end] = a
            offer(a)
            offer(before[a])
        ids: list[int] = []
        a = 0
        while a < n:
            piece = word[a:after[a]]
            if piece in self.places:
                ids.append(self.places[piece][1])
            elif self.bytes:
                ids += [self.bytes[b] for b in piece.encode("utf-8", "replace")]
            else:
                ids.append(self.unknown)
            a = after[a]
        return tuple(ids)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of a sequence of ids; the blank put before every text is taken off again."""
        whole = b"".join(map(self.texts.get, ids)).decode("utf-8", "replace")
        return whole[1:] if whole.startswith(" ") else whole


@lru_cache(maxsize=2)
def load_pieces(path: str) -> Pieces:
    return Pieces(path)


def _words(text: str) -> list[str]:
    return _WORD.findall(" " + text.replace("▁", " ")) if text else []


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter = Counter()
        for text in batch["text"]:
            counts.update(_words(text.as_py() or ""))
        yield pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
            names=["word", "n"])


def frequent_words(documents: DataFrame, most: int = FREQUENT_WORDS) -> DataFrame:
    """The words of all texts that occur often enough for at most ``most`` to be left."""
    counts = (documents.select("text").mapInArrow(_count_words, "word string, n long")
              .groupBy("word").agg(F.sum("n").alias("n"))
              .filter(F.length("word") <= LONGEST_WORD).persist())
    sizes = dict(counts.groupBy(F.least("n", F.lit(100_000)).alias("n")).count().collect())
    total, least = 0, 100_001
    for n in sorted(sizes, reverse=True):
        if total + sizes[n] > most:
            break
        total, least = total + sizes[n], n
    return counts.filter(F.col("n") >= least).select("word")


def _inner(start: Column, end: Column) -> Column:
    """Bits strictly between two places."""
    one = F.lit(1).cast("long")
    return F.call_function("shiftleft", one, end) - F.call_function("shiftleft", one, start + 1)


def encode_words(words: DataFrame, pieces: Pieces) -> DataFrame:
    """Encode short words by joins: word and ids.

    Symbol borders are the bits of a number; matches are visited in order of score, and each one
    that spans exactly two symbols removes the border between them. Words that this order may get
    wrong (they hold a piece made of lower-scoring parts) or that hold unknown characters are left
    out.
    """
    spark = words.sparkSession
    late = pieces.late()
    table = spark.createDataFrame([(p, place, i, p in late) for p, (place, i) in pieces.places.items()],
                                  "piece string, place int, id int, late boolean")
    longest = max(map(len, pieces.places))
    n = F.length("word")
    cuts = F.flatten(F.transform(F.sequence(F.lit(1), n), lambda a: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(longest), n - a + 1)),
        lambda k: F.struct((a - 1).alias("start"), (a - 1 + k).alias("end"),
                           F.substring(F.col("word"), a, k).alias("piece")))))
    edges = (words.select("word", F.inline(cuts)).join(F.broadcast(table), "piece")
             .groupBy("word").agg(
                 F.sort_array(F.collect_list(F.struct("place", "start", "end", "id"))).alias("edges"),
                 F.max("late").alias("late")).filter("not late"))
    one = F.lit(1).cast("long")
    borders = F.call_function("shiftleft", one, n + 1) - 1

    def is_border(mask: Column, at: Column) -> Column:
        return F.call_function("shiftrightunsigned", mask, at).bitwiseAND(one) == 1

    def join_two(mask: Column, edge: Column) -> Column:
        between = mask.bitwiseAND(_inner(edge["start"], edge["end"]))
        fits = (is_border(mask, edge["start"]) & is_border(mask, edge["end"])
                & (F.bit_count(between) == 1))
        return F.when(fits, mask.bitwiseXOR(between)).otherwise(mask)

    folded = edges.withColumn("_mask", F.aggregate("edges", borders, join_two))
    kept = F.filter("edges", lambda e: is_border(F.col("_mask"), e["start"])
                    & is_border(F.col("_mask"), e["end"])
                    & (F.col("_mask").bitwiseAND(_inner(e["start"], e["end"])) == 0))
    parts = F.sort_array(F.transform(kept, lambda e: F.struct(e["start"], e["end"], e["id"])))
    covered = F.aggregate(parts, F.lit(0), lambda a, e: a + e["end"] - e["start"])
    return (folded.withColumn("_parts", parts).filter(covered == n)
            .select("word", F.transform("_parts", lambda e: e["id"]).alias("ids")))


class _Memory(dict):
    """Encoded words, their ids packed as 4-byte numbers; others are encoded on first use."""

    def __init__(self, pieces: Pieces, known: dict[str, bytes]):
        super().__init__(known)
        self.pieces, self.known = pieces, known

    def __missing__(self, word: str) -> bytes:
        self[word] = packed = array("i", self.pieces.encode_word(word)).tobytes()
        return packed

    def encode(self, text: str) -> bytes:
        if len(self) > KNOWN_WORDS + len(self.known):
            self.clear()
            self.update(self.known)
        return b"".join(map(self.__getitem__, _words(text)))


def decode_texts(encoded: DataFrame, model_path: str) -> DataFrame:
    """The text of every row of ids: doc_id and text. Null ids count as none: an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_pieces(model_path)
        for batch in batches:
            texts = [vocabulary.decode(x.as_py() or []) for x in batch["ids"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())],
                                             names=["doc_id", "text"])

    key = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {key}, text string")


_MEMORIES: dict[str, _Memory] = {}


def encode_texts(documents: DataFrame, model_path: str, check: bool = False) -> DataFrame:
    """Encode every whole text.

    ``documents`` needs doc_id and text; other columns are ignored. ``model_path`` is a SentencePiece
    file that every executor can read. Returns doc_id, ids (the pieces, without begin and end) and
    n_pieces. A null or empty text has no pieces. Repeated rows stay repeated. With ``check`` every
    text is decoded again, and ``restored`` tells whether that gives the same text (null counts as
    empty); it does not for texts that hold the vocabulary's own sign for a blank, U+2581.
    """
    spark = documents.sparkSession
    pieces = load_pieces(model_path)
    known = {r["word"]: array("i", r["ids"]).tobytes()
             for r in encode_words(frequent_words(documents), pieces).toLocalIterator()}
    shared, run = spark.sparkContext.broadcast(known), uuid.uuid4().hex
    key = documents.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if run not in _MEMORIES:
            _MEMORIES.clear()
            _MEMORIES[run] = _Memory(load_pieces(model_path), shared.value)
        memory = _MEMORIES[run]
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = [t.as_py() or "" for t in part["text"]]
                packed = [memory.encode(t) for t in texts]
                sizes = np.array([len(x) // 4 for x in packed], np.int64)
                starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(
                    pa.array(starts), pa.array(np.frombuffer(b"".join(packed), np.int32)))
                columns = {"doc_id": part["doc_id"], "ids": ids, "n_pieces": pa.array(sizes)}
                if check:
                    columns["restored"] = pa.array(
                        [memory.pieces.decode(array("i", x)) == t
                         for x, t in zip(packed, texts, strict=True)], pa.bool_())
                yield pa.RecordBatch.from_pydict(columns)

    return documents.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {key}, ids array<int>, n_pieces long" + ", restored boolean" * check)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole documents table as pieces of the vocabulary in ``TOKENIZER_DIR``, and decoded again."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    return encode_texts(read_table(spark, data_dir, "documents"), path, check=True)
