"""Arrow text columns as byte arrays: words are found and hashed for a whole
batch at once, without a Python object for each word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]
IS_SPACE = np.isin(np.arange(256), WHITE_SPACE)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
#: Bytes hashed at a time.
_SPAN = 1 << 19


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each text starts and ends.  Null reads as empty."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def cuts(texts: pa.Array, limit: int = 1 << 20, rows: int = 1 << 30) -> Iterator[tuple[int, int]]:
    """Start and length of consecutive parts of ``texts`` with at most
    ``limit`` bytes and ``rows`` texts; a longer text is a part of its own."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = min(start + rows, max(start + 1, int(np.searchsorted(ends, before + limit, "right"))))
        yield start, stop - start
        start = stop


def slices(batches: Iterable[pa.RecordBatch], column: str, **limits: int) -> Iterator[pa.RecordBatch]:
    """Record batches cut so that the texts of ``column`` keep the limits of ``cuts``."""
    for batch in batches:
        for start, length in cuts(batch.column(column), **limits):
            yield batch.slice(start, length)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))[LOWER]
    codes[IS_SPACE] = 0
    return codes


_CODES = _byte_codes()


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash's base and of its inverse."""
    up = np.full(_SPAN, _BASE, np.uint64)
    down = np.full(_SPAN, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def _long_hash(word: np.ndarray) -> int:
    """The hash of a word longer than the table of powers, part by part."""
    up, total = _powers()[0], 0
    for i in range(0, len(word), _SPAN):
        part = word[i : i + _SPAN]
        total += int((_CODES[part] * up[: len(part)]).sum(dtype=np.uint64)) * pow(_BASE, i, 1 << 64)
    return total % (1 << 64)


def word_hashes(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, A-Z lower-cased, and where each text's
    words start and end.  Words are runs of bytes other than white space."""
    in_word = ~IS_SPACE[raw]
    first = in_word.copy()
    first[1:] &= ~in_word[:-1]
    heads = bounds[:-1][bounds[:-1] < bounds[1:]]
    first[heads] = in_word[heads]
    starts = np.flatnonzero(first)
    stops = np.append(starts[1:], len(raw))[: len(starts)]
    hashes = np.empty(len(starts), np.uint64)
    (up, down), i = _powers(), 0
    while i < len(starts):
        low = starts[i]
        j = int(np.searchsorted(stops, low + _SPAN, "right"))
        if j == i:
            hashes[i], i = _long_hash(raw[low : stops[i]]), i + 1
            continue
        sums = np.zeros(stops[j - 1] - low + 1, np.uint64)
        np.cumsum(_CODES[raw[low : stops[j - 1]]] * up[: len(sums) - 1], out=sums[1:])
        hashes[i:j] = (sums[stops[i:j] - low] - sums[starts[i:j] - low]) * down[starts[i:j] - low]
        i = j
    return mix(hashes), np.searchsorted(starts, bounds)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``width``
    words.  A shorter text is one shingle; one without words has none."""
    words, ends = word_hashes(*text_bytes(texts))
    factors = mix(np.arange(1, width + 1, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    runs = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for k in range(width):
        runs += words[k : k + len(runs)] * factors[k]
    runs = mix(runs)
    sets = []
    for start, stop in zip(ends[:-1], ends[1:], strict=True):
        if stop - start >= width:
            sets.append(np.unique(runs[start : stop - width + 1]))
        else:
            short = words[start:stop]
            sets.append(mix(np.array([(short * factors[: len(short)]).sum() + np.uint64(len(short))], np.uint64))[: len(short)])
    return sets
