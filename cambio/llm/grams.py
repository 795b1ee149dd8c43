"""Hashed byte n-grams of texts, stretch by stretch so that texts of any length fit in memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_STRETCH = 1 << 19


def gram_slots(data: np.ndarray, lengths: tuple[int, ...], slots: int) -> Iterator[np.ndarray]:
    """The slot, below ``slots`` (a power of two), of every n-gram of the UTF-8 bytes ``data``.

    Every n-gram of the whole text comes exactly once, in some order.
    """
    shift = np.uint64(64 - slots.bit_length() + 1)
    for start in range(0, len(data), _STRETCH):
        for n in lengths:
            part = data[start : start + _STRETCH + n - 1].astype(np.uint64)
            if len(part) < n:
                continue
            code = part[: len(part) - n + 1].copy()
            for i in range(1, n):
                code = (code << np.uint64(8)) | part[i : len(part) - n + 1 + i]
            yield (((code + np.uint64(n << 56)) * np.uint64(0x9E3779B97F4A7C15)) >> shift).astype(np.int64)
