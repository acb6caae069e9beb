"""Word shingles of whole texts as sets of 64-bit hashes, many texts per NumPy pass.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. A text's set holds its distinct
runs of `width` words. A text with fewer words has one shingle, all of them;
a null or blank text has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_SEEDS = np.random.default_rng(20240229).integers(1, 1 << 63, size=(2, 256), dtype=np.uint64) | np.uint64(1)
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word (a bijection on 64-bit integers)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2^64, grown as longer texts arrive."""

    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = 1 << (n - 1).bit_length()
            grow = lambda b: np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b)]))
            cls.up, cls.down = grow(_BASE), grow(cls.inverse)
        return cls.up[:n], cls.down[:n]


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(start offset, hash) of each word of `data`, in order."""
    raw = np.frombuffer(data.translate(_LOWER), np.uint8)
    blank = np.concatenate([[True], _SPACE[raw], [True]])
    edge = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edge[::2], edge[1::2]
    up, down = _Powers.upto(len(raw) + 1)
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_SEEDS[0][raw] * up[:-1], out=total[1:])
    return starts, mix((total[ends] - total[starts]) * down[starts])


def combine(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of `width` words."""
    n = max(0, len(words) - width + 1)
    runs = np.zeros(n, np.uint64)
    for k in range(width):
        runs += words[k:k + n] * _SEEDS[1][k]
    return mix(runs)


def combine_all(words: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """One hash for each short text, of all its `count` words from place `first` on."""
    total = count.astype(np.uint64)
    for k in range(int(count.max(initial=0))):
        more = count > k
        total[more] += words[first[more] + k] * _SEEDS[1][k]
    return mix(total)


def _sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    starts, words = word_hashes(b" ".join(texts))
    bounds = np.cumsum([0] + [len(t) + 1 for t in texts])
    cuts = np.searchsorted(starts, bounds)
    runs = combine(words, width)
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b - a >= width:
            yield np.unique(runs[a:b - width + 1])
        elif b > a:
            yield mix((words[a:b] * _SEEDS[1][:b - a]).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a))
        else:
            yield np.zeros(0, np.uint64)


def shingle_sets(texts: list[str | None], width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order; memory follows the longest text."""
    held, size = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        if held and size + len(data) > SLICE_BYTES:
            yield from _sets(held, width)
            held, size = [], 0
        held.append(data)
        size += len(data) + 1
    if held:
        yield from _sets(held, width)
