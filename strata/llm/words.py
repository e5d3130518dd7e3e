"""Words and shingles of many texts at once, as arrays.

Texts lie end to end in one byte array. Words are runs of bytes other than ASCII
white space (which never occurs inside a UTF-8 character), and each word becomes a
64-bit hash taken from running sums, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from strata.llm.pieces import slices

_BASE = 0x9E3779B97F4A7C55
_INVERSE = pow(_BASE, -1, 2**64)

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can be used."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n - 1)`` modulo 2**64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


class RunningHash:
    """Hashes of any stretches of one array, from its running sums.

    Equal stretches have equal hashes wherever they lie.
    """

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(_BASE, n)[:n], out=self.sums[1:])
        self.back = powers(_INVERSE, n + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes end to end, and where each starts (with the end last)."""
    column = column.fill_null("").cast(pa.large_binary())
    _, places, data = column.buffers()
    ends = np.frombuffer(places, np.int64)[column.offset:column.offset + len(column) + 1]
    found = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data and ends[-1] > ends[0] else np.empty(0, np.uint8)
    return found, ends - ends[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def word_places(data: np.ndarray, ends: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the number of words before each text.

    ``between`` tells of each byte value whether it separates words.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~between[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    cuts = ends[:-1][ends[:-1] < len(data)]
    opens[cuts] = inside[cuts]
    starts = np.flatnonzero(opens)
    closes = np.zeros(len(data) + 1, bool)
    closes[1:] = inside[:-1] & (~inside[1:] | opens[1:])
    return starts, np.flatnonzero(closes), np.searchsorted(starts, ends)


def text_words(batch: pa.RecordBatch, text: str = "text",
               between: np.ndarray = _SPACE) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of a batch with their lower-cased words' hashes and each text's place in them."""
    for part in slices(batch, text, 2 << 20):
        data, ends = text_bytes(part.column(text))
        starts, stops, places = word_places(data, ends, between)
        yield part, RunningHash(lower_ascii(data))(starts, stops), places


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of each ``size`` words in a row; fewer words count as one."""
    if not len(words):
        return np.empty(0, np.uint64)
    runs = max(1, len(words) - size + 1)
    mixed = np.zeros(runs, np.uint64)
    for i in range(min(size, len(words))):
        mixed = mix(mixed + words[i:i + runs] + np.uint64(i + 1))
    return np.unique(mixed)
