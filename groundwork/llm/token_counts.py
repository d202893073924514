"""Token counts of whole texts, exactly as the tokenizer's own library gives them.

Texts of ordinary length are counted word by word with a memory of words already seen. Huge texts
are encoded in overlapping chunks with offsets: two neighbouring chunks are spliced at a white
space inside their overlap which both encodings leave uncrossed and behind which both give the
same tokens. Where no such place exists the overlap is widened, up to the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundwork.llm.tables import read_table

TOKENIZER = "word_bpe_49k.json"
LIMIT = 2048
HUGE_CHARS = 65_536
OVERLAP_CHARS = 512
KNOWN_WORDS = 1_000_000

# Letters that keep one code point when lower-cased and when normalised.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN = re.compile(f"([{_LETTERS}]+)([.,]?)")
_GAP = re.compile(r"[ \t\r\n]")


def _byte_letters() -> dict[int, str]:
    """Byte-level BPE writes each byte as one printable character; this maps Latin-1 letters."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in printable]
    names = {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(other)}
    return {c: "".join(names[b] for b in chr(c).encode()) for c in range(128, 256)}


class WordCounts(dict):
    """Tokens of each word, counted on first use. A word holds no blank, tab or line end."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._bytes = _byte_letters()
        # The short way holds only for tokenizers that see a plain word as one lower-case piece.
        probe = "".join(chr(c) for c in range(65, 256) if re.match(f"[{_LETTERS}]", chr(c)))
        try:
            pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(
                self.tokenizer.normalizer.normalize_str(probe + "."))
            self._short = [p for p, _ in pieces] == [self._piece(probe), "."]
        except AttributeError:
            self._short = False

    def _piece(self, word: str) -> str:
        return word.lower().translate(self._bytes)

    def __missing__(self, word: str) -> int:
        plain = _PLAIN.fullmatch(word) if self._short else None
        if plain and plain[2]:
            n = self[plain[1]] + self[plain[2]]
        elif plain and word != word.lower():
            n = self[word.lower()]
        elif plain:
            n = len(self.tokenizer.model.tokenize(self._piece(word)))
        else:
            n = len(self.tokenizer.encode(word, add_special_tokens=False).ids) if word else 0
        self[word] = n
        return n

    def count(self, text: str) -> int:
        if len(self) > KNOWN_WORDS:
            self.clear()
        words = text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
        return sum(map(self.__getitem__, words))


def _splice(text: str, left: list, right: list, start: int, stop: int) -> tuple[int, int] | None:
    """Tokens of ``left`` before, and of ``right`` before, a stable place in text[start:stop].

    The place is a white space which no token of either side crosses and behind which both sides
    give the same tokens up to the end of the overlap but for the last word, which may be cut.
    ``left`` and ``right`` are lists of (first, end, id) over the whole text.
    """
    gaps = [m.start() + start for m in _GAP.finditer(text[start:stop])]
    if len(gaps) < 3:
        return None
    for at in gaps[1:-1]:
        a = next((k for k, t in enumerate(left) if t[1] > at), len(left))
        b = next((k for k, t in enumerate(right) if t[1] > at), len(right))
        crossed = any(k < len(x) and x[k][0] < at for k, x in ((a, left), (b, right)))
        same = ([t for t in left[a:] if t[1] <= gaps[-1]] == [t for t in right[b:] if t[1] <= gaps[-1]])
        if not crossed and same:
            return a, b
    return None


def count_huge(tokenizer, text: str, chunk: int = HUGE_CHARS // 2,
               overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of a long text from overlapping chunks."""

    def encode(first: int, end: int) -> tuple[list, list]:
        """Token ids of text[first:end] and their offsets inside it."""
        got = tokenizer.encode(text[first:end], add_special_tokens=False)
        return got.ids, got.offsets

    total, start, width = 0, 0, overlap
    stop = min(len(text), chunk)
    ids, offsets = encode(start, stop)
    skip = 0
    while stop < len(text):
        begin = max(start, stop - width)
        end = min(len(text), begin + max(chunk, 2 * width))
        more, places = encode(begin, end)
        tail = next((k for k in range(len(ids) - 1, -1, -1) if offsets[k][1] + start <= begin), -1) + 1
        left = [(a + start, b + start, t) for (a, b), t in zip(offsets[tail:], ids[tail:],
                                                               strict=True)]
        upto = next((k for k, (a, _) in enumerate(places) if a + begin >= stop), len(places))
        right = [(a + begin, b + begin, t) for (a, b), t in zip(places[:upto], more[:upto],
                                                                strict=True)]
        cut = _splice(text, left, right, begin, stop)
        if cut is None or tail + cut[0] < skip:
            if begin == start:
                stop = min(len(text), stop + max(chunk, width))
                ids, offsets = encode(start, stop)
            width *= 2
            continue
        total += tail + cut[0] - skip
        ids, offsets, start, stop, skip, width = more, places, begin, end, cut[1], overlap
    return total + len(ids) - skip


@lru_cache(maxsize=2)
def _counts(path: str) -> WordCounts:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordCounts(path)


def token_counts(documents: DataFrame, tokenizer_path: str, limit: int = LIMIT) -> DataFrame:
    """Count the tokens of every text.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. ``tokenizer_path`` is a
    file of the tokenizers library that every executor can read. No begin, end or padding tokens
    are added and nothing is truncated; special strings inside a text count as the library takes
    them by default. Returns doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit``
    tokens). A null text counts as empty: 0 bytes and 0 tokens. Repeated rows stay repeated.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _counts(tokenizer_path)
        for batch in batches:
            texts = batch["text"].fill_null("")
            found = [count_huge(words.tokenizer, t) if len(t) > HUGE_CHARS else words.count(t)
                     for t in (x.as_py() for x in texts)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pc.binary_length(texts).cast(pa.int64()),
                 pa.array(found, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    key = documents.schema["doc_id"].dataType.simpleString()
    return (documents.select("doc_id", "text")
            .mapInArrow(count, f"doc_id {key}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of the whole documents table with the word tokenizer in ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return token_counts(read_table(spark, data_dir, "documents"), path)
