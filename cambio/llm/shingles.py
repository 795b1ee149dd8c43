"""Word shingles of a text as sorted arrays of 64-bit hashes.

Words are maximal runs of characters other than space and the control
characters tab to carriage return; only A to Z are lower-cased.  A shingle is
the bytes of ``width`` consecutive words joined by single spaces.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_BYTES = np.random.default_rng(20_240_501).integers(0, 1 << 64, 256, dtype=np.uint64)
#: Longest stretch of text hashed at once; longer texts go stretch by stretch.
_STRETCH = 1 << 20

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _grow(size: int) -> None:
    """Powers of the base and of its inverse modulo 2**64, for positions below ``size``."""
    global _powers, _inverses
    if len(_powers) < size:
        steps = np.full(size, _BASE, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
        steps[1:] = pow(_BASE, -1, _MASK + 1)
        _inverses = np.cumprod(steps, dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit over the result."""
    x = values ^ (values >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _stretch_hashes(words: list[bytes], width: int) -> np.ndarray:
    joined = np.frombuffer(b" ".join(words), np.uint8)
    _grow(len(joined) + 2)
    sums = np.zeros(len(joined) + 1, np.uint64)
    np.cumsum(_BYTES[joined] * _powers[: len(joined)], out=sums[1:])
    gaps = np.flatnonzero(joined == 32)
    starts = np.concatenate(([0], gaps + 1))[: len(words) - width + 1]
    ends = np.concatenate((gaps, [len(joined)]))[width - 1 :]
    return mixed((sums[ends] - sums[starts]) * _inverses[starts] + (ends - starts).astype(np.uint64))


def shingle_hashes(text: bytes | None, width: int = 5) -> np.ndarray:
    """The distinct shingles of a UTF-8 text, hashed and sorted.

    A text of fewer than ``width`` words has its whole word sequence as the
    only shingle; one without words, or a missing one, has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    width = min(width, len(words))
    if len(text) <= _STRETCH:
        return np.unique(_stretch_hashes(words, width))
    parts, start, size = [], 0, 0
    for i, word in enumerate(words):
        size += len(word) + 1
        if size > _STRETCH or i == len(words) - 1:
            if i + 1 - start >= width:
                parts.append(np.unique(_stretch_hashes(words[start : i + 1], width)))
                start, size = i + 2 - width, 0
    return np.unique(np.concatenate(parts))


def word_hashes(text: bytes | None) -> np.ndarray:
    """The hash of every word of a UTF-8 text, in order and with its case."""
    words = (text or b"").split()
    parts, start, size = [np.empty(0, np.uint64)], 0, 0
    for i, word in enumerate(words):
        size += len(word) + 1
        if size > _STRETCH or i == len(words) - 1:
            parts.append(_stretch_hashes(words[start : i + 1], 1))
            start, size = i + 1, 0
    return np.concatenate(parts)
