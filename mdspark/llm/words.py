"""Hashes of the words and word shingles of many texts at once, in NumPy.

A word is a run of ASCII letters, digits and non-ASCII characters of the
lower-cased text, so case and ASCII punctuation do not tell texts apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts of about this many characters are hashed together; what that takes
# stays small beside a worker's memory.
CHUNK_CHARS = 1 << 18
_SEED = np.random.default_rng(20240607)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_CODE = _SEED.integers(1, 1 << 63, 256, dtype=np.uint64)
_IS_WORD = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])
_PAD = np.uint64(0x5851F42D4C957F2D)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        steps = np.full(max(n, 1 << 16), _BASE if kind == "up" else _INVERSE, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps)
    return _powers[kind][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1024) -> Iterator[pa.RecordBatch]:
    """The same rows in batches small enough to copy into Python."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def chunks(texts: list[str | None], size: int = CHUNK_CHARS) -> Iterator[slice]:
    """Slices of ``texts`` of about ``size`` characters; no text is split."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held >= size:
            yield slice(start, i + 1)
            start, held = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def hash_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in order, and where each text's words begin.

    The second array has one entry more than there are texts.
    """
    raw = [(t or "").lower().encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"\n" + b"\n".join(raw) + b"\n", np.uint8)
    begins = np.cumsum([1, *(len(r) + 1 for r in raw)])
    inside = _IS_WORD[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    first, last = edges[::2], edges[1::2]
    sums = np.cumsum(_CODE[data] * _power("up", len(data)))
    words = mix((sums[last - 1] - sums[first - 1]) * _power("down", len(data))[first])
    return words, np.searchsorted(first, begins)


def hash_shingles(texts: list[str | None], width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` consecutive words, and where each text's begin.

    Every text has at least one: a text of fewer words is one shingle, and a
    text without words is a shingle of its own characters.
    """
    words, offsets = hash_words(texts)
    counts = np.diff(offsets)
    padded = np.maximum(counts, width)
    begins = np.concatenate([[0], np.cumsum(padded)])
    line = np.full(begins[-1], _PAD)
    line[np.arange(len(words)) + np.repeat(begins[:-1] - offsets[:-1], counts)] = words
    for i in np.flatnonzero(counts == 0):
        digest = hashlib.blake2b((texts[i] or "").encode("utf-8", "replace"), digest_size=8)
        line[begins[i]] = np.uint64(int.from_bytes(digest.digest(), "little"))
    total = np.zeros(max(len(line) - width + 1, 0), np.uint64)
    for j in range(width):
        total = total * _BASE + line[j : j + len(total)]
    kept = padded - width + 1
    ends = np.concatenate([[0], np.cumsum(kept)])
    return mix(total[np.arange(ends[-1]) + np.repeat(begins[:-1] - ends[:-1], kept)]), ends
