"""Toxicity by compression distance.

Two zstandard dictionaries are made from labelled texts: one of ordinary text, one of the same plus
the words that set toxic text apart. A word that the second writes as a single copy, in fewer bytes
than the first needs, reads like toxic text. Words are compared whole, because many toxic words
begin like ordinary ones; a beginning counts by itself only if no ordinary text has it, which finds
other forms of a toxic word. A two-byte encoding makes even a short word long enough to show a
difference, and each word is compressed once per worker and remembered. The differences of a text's
words are weighed by a small calibrated model.

Words are runs of letters and digits: in scripts that put no blanks between words, only whole
phrases are compared.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groundwork.llm.tables import read_table

# Labelled texts read for training, at most, of each label.
TRAINING_TEXTS = 3000
STEM_CHARS = 5
ORDINARY_CHARS, TOXIC_CHARS = 12_000, 6_000
KNOWN_WORDS = 500_000
_ENCODING = "utf-16-le"
_WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class Model:
    """Dictionaries of ordinary and of distinctly toxic text, the byte threshold and weights."""

    ordinary: bytes
    toxic: bytes
    threshold: int = 1
    weights: tuple[float, ...] = (0.0, 0.0, 0.0, 0.0)


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters.from_level(
        19, source_size=256, dict_size=len(dictionary), min_match=3, write_content_size=0,
        write_checksum=0, write_dict_id=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS)
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=settings)


class Distances(dict):
    """Bytes saved by the toxic dictionary on each word: the most over its windows."""

    def __init__(self, model: Model):
        super().__init__()
        self._plain = _compressor(model.ordinary)
        self._toxic = _compressor(model.toxic + model.ordinary)
        # Known text before each word gives a frame something to compress, so no frame is stored
        # as it is and lengths can be compared.
        middle = len(model.ordinary) // 4 * 2
        self._lead = model.ordinary[middle:middle + 64]
        self._known: dict[str, int] = {}
        # Fewest bytes of a frame that copies a toxic word, by the word's length.
        self._copied: dict[int, int] = {}
        listed = model.toxic.decode(_ENCODING, "replace").split()
        self._begins = {word[:3] for word in listed}
        for word in listed:
            size = len(self._toxic.compress(self._data(word)))
            self._copied[len(word)] = min(size, self._copied.get(len(word), size))

    def _data(self, word: str) -> bytes:
        # The zero keeps the lead's last copy from running on into the word.
        return self._lead + f"\0 {word} ".encode(_ENCODING, "replace")

    def _saved(self, word: str) -> int:
        # No copy of a whole toxic word can stand for a word of another length or beginning.
        if len(word) not in self._copied or word[:3] not in self._begins:
            return 0
        if word not in self._known:
            data = self._data(word)
            size = len(self._toxic.compress(data))
            whole = size <= self._copied[len(word)]
            self._known[word] = len(self._plain.compress(data)) - size if whole else 0
        return self._known[word]

    def __missing__(self, word: str) -> int:
        most = max((self._saved(form) for run in _WORD.findall(word) for form in _forms(run)),
                   default=0)
        self[word] = most
        return most

    def features(self, text: str, threshold: int) -> tuple[float, float, float]:
        """Largest difference, and how many different words reach the threshold, two ways."""
        if len(self) > KNOWN_WORDS:
            self.clear()
        if len(self._known) > KNOWN_WORDS:
            self._known.clear()
        words = set(text.lower().split())
        found = Counter(map(self.__getitem__, words))
        over = sum(n for d, n in found.items() if d >= threshold)
        return (max(found, default=0) / 4, float(np.log1p(over)),
                10 * over / (len(words) + 10))


@lru_cache(maxsize=2)
def _distances(model: Model) -> Distances:
    return Distances(model)


def _forms(word: str) -> tuple[str, str]:
    """The whole word, and its beginning with a mark that no word contains."""
    return word, word[:STEM_CHARS] + "-"


def _places(texts: list[str]) -> Counter:
    """How many different surroundings (the words before and after) each form of a word occurs in.

    Copied texts and shared passages repeat the same surroundings, so they count once.
    """
    counts: Counter = Counter()
    seen: set[int] = set()
    for text in texts:
        words = ["", *_WORD.findall(text), ""]
        for place in zip(words, words[1:], words[2:], strict=False):
            if (known := hash(place)) not in seen:
                seen.add(known)
                counts.update(_forms(place[1]))
    return counts


def _dictionary(texts: list[str]) -> bytes:
    """The recurring pieces of the texts, found by zstandard's own dictionary training."""
    samples = [t.encode() for t in texts if t]
    try:
        content = zstandard.train_dictionary(ORDINARY_CHARS * 5 // 4, samples).as_bytes()
        plain = content.decode(errors="ignore")
    except (zstandard.ZstdError, ValueError):  # too few texts to train on: they are the dictionary
        plain = " ".join(texts)
    return (" " + plain[-ORDINARY_CHARS:]).encode(_ENCODING, "replace")


def train_dictionaries(toxic: list[str], ordinary: list[str]) -> Model:
    """Dictionaries from lower-case texts of either label."""
    bad, good = _places(toxic), _places(ordinary)
    ratio = (good.total() + 1) / (bad.total() + 1)
    typical = [s for s, n in bad.items()
               if n >= max(3, len(toxic) / 100) and n * ratio > 20 * (good[s] + 0.5)
               and not (s.endswith("-") and good[s])]
    # The most frequent come last. Blanks lead, as no copies are found at the very start.
    listed = " ".join(sorted(typical, key=lambda s: (bad[s], s)))[-TOXIC_CHARS:]
    return Model(_dictionary(ordinary), f"{' ' * 9}{listed} ".encode(_ENCODING, "replace"))


def _fit(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Logistic regression with a slight pull to zero."""
    x = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - labels) + 0.05 * weights
        bend = (x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(x.shape[1])
        weights -= np.clip(np.linalg.solve(bend, slope), -5, 5)
    return tuple(map(float, weights))


def _measured(documents: DataFrame, model: Model, more: str = "") -> DataFrame:
    """doc_id, the columns named in ``more`` and the three features of every text."""
    names = ["doc_id", *more.split()]
    types = [f"{c} {documents.schema[c].dataType.simpleString()}" for c in names]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distances = _distances(model)
        for batch in batches:
            rows = np.array([distances.features(t.as_py() or "", model.threshold)
                             for t in batch["text"]], float).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in names), *(pa.array(rows[:, k]) for k in range(3))],
                names=[*names, "f1", "f2", "f3"])

    return documents.select(*names, "text").mapInArrow(
        measure, ", ".join([*types, "f1 double", "f2 double", "f3 double"]))


def held_out(doc_id: Column | str) -> Column:
    """Whether a document's label is never learned from: a fifth of all, by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(documents: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS) -> Model:
    """Learn from at most ``texts`` labelled documents of each label that are not held out.

    Three quarters of them train the dictionaries, the rest calibrate the score, which is then
    corrected for the share of each label that was read, so that it fits the labels as a whole.
    ``labels`` needs doc_id and toxic (1 or 0); rows with other labels are ignored.
    """
    known = labels.select(F.col("doc_id").alias("_id"), "toxic").filter(~held_out("_id"))
    order = F.xxhash64("_id")
    picked = (known.filter("toxic = 1").orderBy(order, "_id").limit(texts)
              .unionByName(known.filter("toxic = 0").orderBy(order, "_id").limit(texts)))
    sample = (documents.select("doc_id", "text")
              .join(F.broadcast(picked), F.col("doc_id") == F.col("_id"))
              .filter("text is not null").drop("_id")
              .withColumn("_part", F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(4))))
    rows = sample.filter("_part > 0").select("doc_id", "text", "toxic").collect()
    rows = [(r["text"].lower(), r["toxic"]) for r in sorted(rows, key=lambda r: r["doc_id"])]
    model = train_dictionaries([t for t, y in rows if y == 1], [t for t, y in rows if y == 0])
    spare = _measured(sample.filter("_part = 0"), model, "toxic").drop("doc_id").collect()
    if len({r["toxic"] for r in spare}) < 2:
        return Model(model.ordinary, model.toxic, model.threshold, (-2.0, 1.0, 0.5, 0.0))
    table = np.array([tuple(r) for r in spare], float)
    first, *others = _fit(table[:, 1:], table[:, 0])
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    first += float(np.log(max(sizes[1], texts) / max(sizes[0], texts)))
    return Model(model.ordinary, model.toxic, model.threshold, (first, *others))


def toxicity_scores(documents: DataFrame, model: Model) -> DataFrame:
    """Score every whole text with a trained model.

    ``documents`` needs doc_id and text; other columns are ignored. Returns doc_id, held_out,
    score (0 to 1) and predicted (1 from a score of 0.5). Null and empty texts score as texts
    without any toxic window. Repeated rows stay repeated.
    """
    w = model.weights
    total = F.lit(w[0]) + F.col("f1") * w[1] + F.col("f2") * w[2] + F.col("f3") * w[3]
    return (_measured(documents, model)
            .select("doc_id", held_out("doc_id").alias("held_out"),
                    (1 / (1 + F.exp(-total))).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of the whole documents table, learned from the labels table."""
    documents = read_table(spark, data_dir, "documents")
    return toxicity_scores(documents, train(documents, read_table(spark, data_dir, "labels")))


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that do not score as toxic, with all their columns."""
    scores = toxicity_scores(documents, train(documents, labels))
    bad = scores.filter("predicted = 1").select(F.col("doc_id").alias("_toxic")).distinct()
    return documents.join(bad, F.col("doc_id") == F.col("_toxic"), "left_anti")
