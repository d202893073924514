"""Document fingerprints by winnowing.

Every run of three words is hashed; in each window of neighbouring runs the smallest hash is
chosen, the rightmost on ties. Two texts that share a run of ``GRAM_WORDS + WINDOW - 1`` words
therefore always share a chosen hash, and chosen positions tell where. Built from Spark functions
alone, so everything stays in the JVM.

Words are what stands between blanks. In scripts that write without blanks (Chinese, Japanese, Thai,
Lao, Burmese, Khmer) every character counts as a word. Places start again at 0 after 8,388,608 words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM_WORDS = 3
WINDOW = 5
# A chosen hash and its position share one number: 40 bits of hash above 23 bits of position.
_PLACE_BITS = 23
_PLACES = (1 << _PLACE_BITS) - 1


# Characters of scripts without blanks between words.
_UNSPACED = (r"([\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{2E80}-\x{312F}\x{31A0}-\x{9FFF}"
             r"\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}])")


def _words(text: Column) -> Column:
    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _UNSPACED, " $1 ")
    return F.filter(F.split(spaced, "[ \\t\\r\\n]"), lambda w: w != "")


def _bind(value: Column, use) -> Column:
    """Compute ``value`` once and hand it to ``use``."""
    return F.element_at(F.transform(F.array(value), use), 1)


def winnow(text: Column) -> Column:
    """Chosen grams of a text in order: array of (hash << 23 | places left), without repeats.

    A text with fewer words than a gram has its whole sequence as one gram; an empty or null text
    has none. A text with fewer grams than a window is one window.
    """
    hashes = F.transform(_words(text), lambda w: F.xxhash64(w))

    def grams(h: Column) -> Column:
        last = F.greatest(F.lit(1), F.size(h) - GRAM_WORDS + 1)

        def gram(i: Column) -> Column:
            code = F.xxhash64(*[F.get(h, i + k) for k in range(GRAM_WORDS)])
            return F.shiftleft(F.shiftrightunsigned(code, _PLACE_BITS + 1), _PLACE_BITS).bitwiseOR(
                F.lit(_PLACES).cast("long") - i % (_PLACES + 1))

        return F.when(F.size(h) > 0, F.transform(F.sequence(F.lit(0), last - 1), gram)).otherwise(
            F.array().cast("array<bigint>"))

    def choose(g: Column) -> Column:
        windows = F.greatest(F.lit(1), F.size(g) - WINDOW + 1)
        return F.when(F.size(g) > 0, F.array_distinct(F.transform(
            F.sequence(F.lit(0), windows - 1),
            lambda i: F.least(*[F.get(g, i + k) for k in range(WINDOW)])))).otherwise(g)

    return _bind(_bind(hashes, grams), choose)


def chosen_hashes(winnowed: Column) -> Column:
    """The different hashes of a winnowed text."""
    return F.array_distinct(F.transform(winnowed, lambda x: F.shiftright(x, _PLACE_BITS)))


def chosen_positions(winnowed: Column) -> Column:
    """For each chosen gram its hash and the place of its first word, from 0."""
    return F.transform(winnowed, lambda x: F.struct(
        F.shiftright(x, _PLACE_BITS).alias("hash"),
        (F.lit(_PLACES).cast("long") - x.bitwiseAND(F.lit(_PLACES).cast("long"))).alias("place")))


def fingerprint_text(hashes: Column) -> Column:
    """The fingerprint as text: its hashes in hexadecimal, in order of first appearance."""
    return F.array_join(F.transform(hashes, lambda x: F.lower(F.hex(x))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Shared part of two sets of hashes, from 0 to 1; two empty ones are alike."""
    shared = F.size(F.array_intersect(a, b))
    union = F.size(a) + F.size(b) - shared
    return F.when(union == 0, F.lit(1.0)).otherwise(shared / union)
