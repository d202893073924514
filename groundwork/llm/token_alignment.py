"""Alignment of two tokenizers' tokens over the same texts.

A byte-level BPE vocabulary (A) and a SentencePiece vocabulary (B) cut the same bytes in different
places. Tokens whose byte ranges overlap are linked; where tokens of both end at the same byte, the text
is cut into groups, the smallest stretches that both vocabularies spell out completely. Corpus-wide
link counts tell which token of A usually stands for a token of B, for instance to start the
embeddings of one vocabulary from those of the other.

The steps:

1. every text is encoded with both vocabularies and the ids are stored;
2. one pointer into A's tokens and one into B's advance through all documents of a batch in
   lockstep: each step links the two tokens pointed at, then moves the pointer whose token ends
   first, or both where the ends meet, which is a cut; finished documents leave the state;
3. links are counted over the corpus, and a second pass looks the counts up for every link.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groundwork.llm.tables import read_table, rows_per_batch, stored

BYTE_LEVEL = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"

# Link counts that every executor holds at once, the most frequent ones; the rest are joined.
HELD_LINKS = 2_000_000

# Tokens after which a long document continues in a further lane, from the next cut on.
LANE = 512

# Bytes of text encoded at once, and tokens aligned at once; a longer text is handled alone.
_BLOCK_BYTES = 1 << 20
_BLOCK_TOKENS = 1 << 18
_BATCH_ROWS = 1000
# How byte-level vocabularies of this kind split a text before merging.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Both tokenizers start a new token at a single blank between two other characters.
_BREAK = re.compile(r"(?<=\S) (?=\S)")


@lru_cache(maxsize=2)
def _byte_level(path: str):
    """The encoding of a byte-level BPE tokenizer file, and the bytes of every id."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        stored_as = json.load(file)
    # Byte-level vocabularies write visible bytes as themselves and the others from U+0100 on.
    visible = [b for b in range(256) if 0x21 <= b <= 0x7E or b >= 0xA1 and b != 0xAD]
    hidden = [b for b in range(256) if b not in visible]
    code = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}
    vocabulary = stored_as["model"]["vocab"]
    names = [b""] * (max(vocabulary.values()) + 1)
    for token, number in vocabulary.items():
        names[number] = bytes(code[c] for c in token)
    merges = [m.split(" ") if isinstance(m, str) else m for m in stored_as["model"]["merges"]]
    if any(vocabulary["".join(m)] != 256 + k for k, m in enumerate(merges)):
        raise ValueError(f"{path}: ids don't follow the order of the merges")
    special = {t["id"] for t in stored_as["added_tokens"]}
    ranks = {name: k for k, name in enumerate(names) if k not in special}
    return tiktoken.Encoding("byte_level", pat_str=_SPLIT, mergeable_ranks=ranks,
                             special_tokens={}), names


@lru_cache(maxsize=2)
def _pieces(path: str):
    """The tokenizer, and the bytes of every id."""
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=path)
    names = [bytes([int(library.id_to_piece(k)[3:-1], 16)]) if library.is_byte(k)
             else library.id_to_piece(k).replace("▁", " ").encode()
             for k in range(library.get_piece_size())]
    return library, names


def _blocks(batch: pa.RecordBatch, sizes: pa.Array, most: int) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose sizes add up to ``most`` at the most."""
    ends = np.concatenate(([0], np.cumsum(pc.fill_null(sizes, 0).to_numpy(), dtype=np.int64)))
    at = 0
    while at < batch.num_rows:
        upto = max(at + 1, int(np.searchsorted(ends, ends[at] + most, "right")) - 1)
        yield batch.slice(at, upto - at)
        at = upto


@lru_cache(maxsize=2)
def _marked_numbers(size: int) -> pa.Array:
    """Every number below ``size`` with each of the marks that may follow it."""
    return pa.array([f"{k}{mark}" for mark in (",", "|", ";", "") for k in range(size)])


def _lists(rows: list[list[int]]) -> pa.ListArray:
    ends = np.concatenate(([0], np.cumsum([len(r) for r in rows], dtype=np.int64)))
    flat = np.fromiter((x for r in rows for x in r), np.int32, ends[-1])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))


def _encode_texts(texts: list[str | None], path_a: str, path_b: str) -> list[pa.ListArray]:
    """Ids of both vocabularies for every text; distinct words are encoded once."""
    (a, names_a), (b, names_b) = _byte_level(path_a), _pieces(path_b)
    words = [_BREAK.split(t) if t else [] for t in texts]
    sizes = np.array([len(w) for w in words])
    codes, distinct = pd.factorize(np.array([x for w in words for x in w], object))
    ids_a = [a.encode_ordinary(f" {w}") for w in distinct]
    ids_b = b.encode(list(distinct), num_threads=1)
    whole = np.array([b"".join([names_a[k] for k in x]) == b"".join([names_b[k] for k in y])
                      == b" " + w.encode() for w, x, y in zip(distinct, ids_a, ids_b, strict=True)],
                     bool)
    text = np.repeat(np.arange(len(texts)), sizes)
    spoilt = np.bincount(text[~whole[codes]], minlength=len(texts)) > 0
    codes, text = codes[~spoilt[text]], text[~spoilt[text]]
    out = []
    for ids in (ids_a, ids_b):
        taken = _lists(ids).take(pa.array(codes))
        size = np.bincount(text, pc.list_value_length(taken).to_numpy(), len(texts))
        out.append(pa.ListArray.from_arrays(
            pa.array(np.concatenate(([0], np.cumsum(size))), pa.int32()), taken.flatten()))
    return out


def encode_both(documents: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Every text as ids of both vocabularies: doc_id, a, b (arrays of int).

    A text is encoded with one blank before it, without special tokens; their strings inside a text
    are plain text. Null and empty texts, and texts that one of the vocabularies can't spell byte
    for byte, have no ids. ``documents`` needs doc_id and text; other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _blocks(batch, pc.binary_length(batch["text"]), _BLOCK_BYTES):
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *_encode_texts(part["text"].to_pylist(), path_a, path_b)],
                    ["doc_id", "a", "b"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, a array<int>, b array<int>")


def lockstep(ends_a: np.ndarray, ends_b: np.ndarray, starts_a: np.ndarray, starts_b: np.ndarray,
             lane: int = LANE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links and cuts of all documents of a batch at once.

    ``ends_*`` are the byte offsets at which the tokens of all documents in a row end, ``starts_*``
    each document's first token. Returns the linked token positions in A and B, and the positions
    of the tokens in A and B that end at cuts, in order.
    """
    far = np.arange(lane, len(ends_a), lane)
    close = np.searchsorted(ends_b, ends_a[far])
    while len(missed := np.flatnonzero(ends_b[close] != ends_a[far])):
        far[missed] += 1
        close[missed] = np.searchsorted(ends_b, ends_a[far[missed]])
    i, first = np.unique(np.concatenate((starts_a, far + 1)), return_index=True)
    j = np.concatenate((starts_b, close + 1))[first]
    i, j = i[i < len(ends_a)], j[i < len(ends_a)]
    stop = np.append(i[1:], len(ends_a))
    links_a, links_b, cuts_a, cuts_b = [], [], [], []
    while len(i):
        links_a.append(i)
        links_b.append(j)
        end_a, end_b = ends_a[i], ends_b[j]
        cut = end_a == end_b
        cuts_a.append(i[cut])
        cuts_b.append(j[cut])
        i, j = i + (end_a <= end_b), j + (end_b <= end_a)
        if (i == stop).any():
            going = i < stop
            i, j, stop = i[going], j[going], stop[going]
    none = [np.zeros(0, np.int64)]
    return (np.concatenate(links_a or none), np.concatenate(links_b or none),
            np.sort(np.concatenate(cuts_a or none)), np.sort(np.concatenate(cuts_b or none)))


class _Aligned:
    """The links and cuts of a block of encoded documents."""

    def __init__(self, batch: pa.RecordBatch, path_a: str, path_b: str):
        self.batch, self.ids, self.at, ends = batch, [], [], []
        self.vocabulary = max(len(_byte_level(path_a)[1]), len(_pieces(path_b)[1]))
        for column, (_, names) in ((batch["a"], _byte_level(path_a)), (batch["b"], _pieces(path_b))):
            self.ids.append(column.flatten().to_numpy())
            self.at.append(np.concatenate(([0], np.cumsum(pc.list_value_length(column).to_numpy()))))
            ends.append(np.cumsum(np.array([len(n) for n in names])[self.ids[-1]]))
        full = self.at[0][1:] > self.at[0][:-1]
        self.link_a, self.link_b, self.cut_a, self.cut_b = lockstep(
            *ends, self.at[0][:-1][full], self.at[1][:-1][full])
        self.pairs = (self.ids[0][self.link_a].astype(np.int64) << 32) | self.ids[1][self.link_b]

    def groups(self) -> pa.Array:
        """Each document's groups as text: ids of A, a bar, ids of B, with a semicolon between groups."""
        (ids_a, ids_b), (at_a, at_b) = self.ids, self.at
        last_a, last_b = np.zeros(len(ids_a), bool), np.zeros(len(ids_b), bool)
        last_a[self.cut_a] = last_b[self.cut_b] = True
        # A token stands behind all tokens of earlier groups, B's behind A's of their own group.
        earlier_b = np.concatenate(([0], self.cut_b + 1))[np.cumsum(last_a) - last_a]
        earlier_a = (self.cut_a + 1)[np.cumsum(last_b) - last_b]
        final = np.zeros(len(ids_b), bool)
        final[at_b[1:][at_b[1:] > at_b[:-1]] - 1] = True
        size = self.vocabulary
        order = np.empty(len(ids_a) + len(ids_b), np.int64)
        order[np.arange(len(ids_a)) + earlier_b] = ids_a + last_a * size
        order[np.arange(len(ids_b)) + earlier_a] = ids_b + (last_b * 2 + final) * size
        return pc.binary_join(pa.ListArray.from_arrays(
            pa.array(at_a + at_b, pa.int32()), _marked_numbers(size).take(pa.array(order))), "")


def _aligned(batches: Iterator[pa.RecordBatch], path_a: str, path_b: str) -> Iterator[_Aligned]:
    for batch in batches:
        for part in _blocks(batch, pc.list_value_length(batch["a"]), _BLOCK_TOKENS):
            yield _Aligned(part, path_a, path_b)


def link_counts(tokens: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """How often each token of A is linked with each token of B: a, b, n and ``best``, whether no other
    token of A is linked with b more often."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _aligned(batches, path_a, path_b):
            pairs, n = np.unique(found.pairs, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    # One token of B is linked with at most the whole vocabulary of A, so its window is bounded.
    same_b = Window.partitionBy("b")
    return (tokens.select("a", "b").mapInArrow(count, "pair long, n long")
            .groupBy("pair").agg(F.sum("n").alias("n"))
            .select(F.shiftright("pair", 32).cast("int").alias("a"),
                    F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int").alias("b"), "pair", "n")
            .withColumn("best", F.col("n") == F.max("n").over(same_b)))


def align_tokens(documents: DataFrame, path_a: str, path_b: str, held_links: int = HELD_LINKS
                 ) -> DataFrame:
    """Align the tokens of every whole text.

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links, ``groups`` (the ids of every group, like
    ``5,6|7;8|9,10``), n_best (links to the A token that a B token is linked with most) and count_sum
    (the corpus-wide counts of all links, added up). Texts without ids (see ``encode_both``) have zeros
    and empty groups. Repeated rows stay repeated and count each time.
    """
    with rows_per_batch(documents.sparkSession, _BATCH_ROWS):
        tokens = stored(encode_both(documents, path_a, path_b)
                        .withColumn("_row", F.monotonically_increasing_id()), "token_ids")
        counts = stored(link_counts(tokens, path_a, path_b), "token_links")
    held = counts.orderBy(F.desc("n"), "pair").limit(held_links).select("pair", "n", "best").toArrow()
    held = held.sort_by("pair")
    table = documents.sparkSession.sparkContext.broadcast(
        tuple(held[c].to_numpy() for c in ("pair", "n", "best")))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = table.value
        for found in _aligned(batches, path_a, path_b):
            (at_a, at_b), batch, rows = found.at, found.batch, found.batch.num_rows
            row = np.repeat(np.arange(rows), np.diff(at_a))[found.link_a]
            where = np.searchsorted(pairs, found.pairs)
            where[where == len(pairs)] = 0
            known = pairs[where] == found.pairs if len(pairs) else np.zeros(len(where), bool)
            total = np.zeros(rows, np.int64)
            np.add.at(total, row[known], n[where[known]])
            others = np.argsort(row[~known], kind="stable")
            others_at = np.concatenate(([0], np.cumsum(np.bincount(row[~known], minlength=rows))))
            yield pa.RecordBatch.from_arrays(
                [batch["_row"], batch["doc_id"], pa.array(np.diff(at_a)), pa.array(np.diff(at_b)),
                 pa.array(np.diff(np.searchsorted(found.cut_a, at_a))),
                 pa.array(np.bincount(row, minlength=rows)), found.groups(),
                 pa.array(np.bincount(row[known][best[where[known]]], minlength=rows)),
                 pa.array(total), pa.ListArray.from_arrays(pa.array(others_at, pa.int32()),
                                                           pa.array(found.pairs[~known][others]))],
                ["_row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best",
                 "count_sum", "_others"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    out = tokens.mapInArrow(align, f"_row long, doc_id {kind}, n_a long, n_b long, n_groups long, "
                            "n_links long, groups string, n_best long, count_sum long, "
                            "_others array<long>")
    if counts.count() > held_links:
        rest = (out.select("_row", F.explode("_others").alias("pair"))
                .groupBy("_row", "pair").agg(F.count(F.lit(1)).alias("_times"))
                .join(counts, "pair").groupBy("_row")
                .agg(F.sum(F.when(F.col("best"), F.col("_times")).otherwise(0)).alias("_best"),
                     F.sum(F.col("_times") * F.col("n")).alias("_sum")))
        out = (out.join(rest, "_row", "left")
               .withColumn("n_best", F.col("n_best") + F.coalesce("_best", F.lit(0)))
               .withColumn("count_sum", F.col("count_sum") + F.coalesce("_sum", F.lit(0))))
    return out.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum")


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token alignment of the whole documents table, with the groups as a SHA-256 digest."""
    folder = os.environ["TOKENIZER_DIR"]
    found = align_tokens(read_table(spark, data_dir, "documents"), os.path.join(folder, BYTE_LEVEL),
                         os.path.join(folder, PIECES))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    with rows_per_batch(spark, _BATCH_ROWS):
        return stored(found.select(
            F.col("doc_id").cast("long").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links",
            "n_best", "count_sum", digest.alias("groups_sha256")), "token_alignment")
