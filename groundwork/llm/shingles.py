"""Word shingles of whole texts as 64-bit hashes, and their SuperMinHash signatures.

Works on Arrow string arrays with numpy, a block of texts at a time, so no Python code runs per
word. Words are runs of bytes other than blank and 0x09-0x0D; A-Z count as lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACES = [0x20, *range(0x09, 0x0E)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of SplitMix64); distinct inputs stay distinct."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.array([ord(chr(b).lower()) if b < 128 else b for b in range(256)], np.uint64)
             + _BASE)
_IS_WORD = ~np.isin(np.arange(256), _SPACES)
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2^64, at least n of each."""
    size = max(_BLOCK_BYTES, 1 << int(n - 1).bit_length()) if n > 1 else _BLOCK_BYTES
    if size not in _POWERS:
        pair = []
        for base in (_BASE, _INVERSE):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            pair.append(np.cumprod(p, dtype=np.uint64))
        if size > _BLOCK_BYTES:
            return pair[0], pair[1]
        _POWERS[size] = (pair[0], pair[1])
    return _POWERS[size]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts and the last ends."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8), ends


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the number of words before each text (one more than texts)."""
    is_word = _IS_WORD[data]
    first = is_word.copy()
    first[1:] &= ~is_word[:-1]
    inner = ends[1:-1][(ends[1:-1] > 0) & (ends[1:-1] < len(data))]
    first[inner] = is_word[inner]
    last = is_word.copy()
    last[:-1] &= ~is_word[1:]
    last[inner - 1] = is_word[inner - 1]
    start, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = _powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * up[:len(data)], out=sums[1:])
    return mix((sums[stop] - sums[start]) * down[start]), np.searchsorted(start, ends)


def shingle_sets(texts: pa.Array, words: int = 5) -> Iterator[np.ndarray]:
    """For each text its distinct shingles of ``words`` words, as sorted 64-bit hashes.

    A text with fewer words has its whole sequence as one shingle; null and empty texts have none.
    """
    if not len(texts):
        return
    data, ends = text_bytes(texts)
    at = 0
    weights = mix(np.arange(1, words + 1, dtype=np.uint64) * _BASE) | np.uint64(1)
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(ends, ends[at] + _BLOCK_BYTES, "right")) - 1)
        upto = min(upto, len(texts))
        hashes, counts = word_hashes(data[ends[at]:ends[upto]], ends[at:upto + 1] - ends[at])
        n = max(0, len(hashes) - words + 1)
        runs = np.zeros(n, np.uint64)
        for k in range(words):
            runs += hashes[k:k + n] * weights[k]
        runs = mix(runs)
        for a, b in zip(counts[:-1].tolist(), counts[1:].tolist(), strict=True):
            if b - a >= words:
                own = np.sort(runs[a:b - words + 1])
                yield own[np.concatenate(([True], own[1:] != own[:-1]))]
            elif b > a:
                yield mix(np.array([(hashes[a:b] * weights[:b - a]).sum() + np.uint64(b - a)],
                                   np.uint64))
            else:
                yield np.zeros(0, np.uint64)
        at = upto


def super_minhash(elements: np.ndarray, size: int) -> np.ndarray:
    """SuperMinHash signature of a non-empty set: ``size`` values, equal slots mark likeness.

    Every element visits the slots in a random order of its own and offers ``level + fraction``
    at its level-th slot, so its offers are correlated and spread over all slots. Levels stop as
    soon as no later offer can lower any slot.
    """
    signature = np.full(size, np.inf)
    rows, order = np.arange(len(elements)), None
    for level in range(size):
        if level > signature.max():
            break
        x = mix(elements + np.uint64((level + 1) * int(_BASE) % 2**64))
        pick = level + (((x & np.uint64(0x7FF)) * np.uint64(size - level)) >> np.uint64(11)).astype(
            np.int64)
        offer = level + (x >> np.uint64(11)) * 2.0**-53
        if level == 0:
            slot, earlier = pick, pick
        else:
            if order is None:
                order = np.tile(np.arange(size, dtype=np.int16), (len(elements), 1))
                order[rows, earlier], order[:, 0] = 0, earlier
            slot = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, level]
            order[:, level] = slot
        np.minimum.at(signature, slot, offer)
    return signature


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for every ``rows`` neighbouring slots of a signature."""
    bits = signature.view(np.uint64).reshape(-1, rows)
    keys = np.arange(len(bits), dtype=np.uint64)
    for k in range(rows):
        keys = mix(keys * _BASE + bits[:, k])
    return keys
