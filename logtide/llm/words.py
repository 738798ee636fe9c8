"""Words of whole texts as numpy arrays: positions, 64-bit hashes, windows.

A batch of texts is handled as one UTF-8 buffer, so the cost per word is a
few vectorised passes instead of a Python loop.  Word hashes are polynomial
in the bytes, with a random 64-bit value per byte; hashes of word windows
are polynomial in the word hashes.  Equal words and windows always have
equal hashes, on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text handled at a time; a longer text is handled alone.
BUFFER_BYTES = 1 << 19

_BYTE_VALUE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))
_WORD_BASE = 0xD6E8FEB86659FD93

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_POWERS = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next batch."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        size = max(n, 1024)
        have = np.full(size, base, dtype=np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if size <= 4 * BUFFER_BYTES:
            _POWERS[base] = have
    return have[:n]


@dataclass
class Words:
    """The words of some texts: text ``i`` has words ``bounds[i]:bounds[i+1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        if not len(self.starts):
            return np.zeros(0, dtype=np.uint64)
        n = len(self.data)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUE[self.data] * _powers(_BASE, n), out=sums[1:])
        shift = _powers(int(_BASE_INVERSE), n)[self.starts]
        return mix((sums[self.ends] - sums[self.starts]) * shift)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each window of ``length`` consecutive word hashes, by its start."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(length):
        out *= np.uint64(_WORD_BASE)
        out += words[i : i + n]
    return mix(out)


def split_words(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, Words]]:
    """``(index of the first text, words)`` for consecutive groups of texts.

    Words are runs of characters other than ASCII white space (space, tab to
    carriage return).  ``lower`` maps A-Z to a-z first.  Null has no words.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    raw = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BUFFER_BYTES, "right")) - 1)
        data = raw[offsets[first] : offsets[last]]
        edges = offsets[first : last + 1] - offsets[first]
        inside = ~_SPACE[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        stops = inside.copy()
        stops[:-1] &= ~inside[1:]
        at = edges[1:-1]
        at = at[(at > 0) & (at < len(data))]
        begins[at] = inside[at]
        stops[at - 1] = inside[at - 1]
        starts = np.flatnonzero(begins)
        ends = np.flatnonzero(stops) + 1
        yield first, Words(_LOWER[data] if lower else data, starts, ends, np.searchsorted(starts, edges))
        first = last
