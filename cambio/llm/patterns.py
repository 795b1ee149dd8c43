"""Pattern packing: which pieces of given lengths share a sequence of fixed capacity.

Lengths are rounded up to classes.  The patterns are all ways for a few
classes to fill a sequence exactly.  Non-negative least squares fits how often
to use each pattern to the histogram of classes; the counts are rounded and
carried out, and the pieces that are left, among them all the short ones, go
by best fit into the room that rounding left, or into new sequences.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from functools import lru_cache

import numpy as np

CLASSES = 64
MOST_PIECES = 3


@lru_cache(maxsize=4)
def patterns(classes: int = CLASSES, most: int = MOST_PIECES, least: int = 4) -> np.ndarray:
    """One column per way to add up to ``classes`` with at most ``most`` parts of ``least`` or more."""
    found: list[list[int]] = []

    def extend(parts: list[int], rest: int) -> None:
        if not rest:
            found.append(parts)
        elif len(parts) < most:
            for part in range(min(rest, parts[-1] if parts else classes), least - 1, -1):
                extend([*parts, part], rest - part)

    extend([], classes)
    table = np.zeros((classes + 1, len(found)))
    for column, parts in enumerate(found):
        np.add.at(table[:, column], parts, 1)
    return table


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 with the least ||a x - b||, by the active-set method of Lawson and Hanson."""
    gram, goal = a.T @ a, a.T @ b
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    slack = 1e-9 * max(1.0, float(np.abs(goal).max(initial=0)))
    for _ in range(3 * a.shape[0]):
        gain = np.where(used, -np.inf, goal - gram @ x)
        best = int(np.argmax(gain))
        if gain[best] <= slack:
            break
        used[best] = True
        while True:
            at = np.flatnonzero(used)
            y = np.linalg.lstsq(gram[np.ix_(at, at)], goal[at], rcond=None)[0]
            if (y > 0).all():
                x[:] = 0
                x[at] = y
                break
            down = y <= 0
            step = np.min(x[at][down] / np.maximum(x[at][down] - y[down], 1e-300))
            x[at] += step * (y - x[at])
            x[at[(x[at] <= slack) & down]] = 0
            used &= x > 0
            if not used.any():
                break
    return x


class _Pieces:
    """The pieces not yet packed, by length."""

    def __init__(self, lengths: np.ndarray) -> None:
        order = np.argsort(lengths, kind="stable")
        sizes, starts = np.unique(lengths[order], return_index=True)
        self.sizes: list[int] = sizes.tolist()
        self.stacks = {size: part.tolist() for size, part in zip(self.sizes, np.split(order, starts[1:]))}

    def take(self, most: int, above: int = 0) -> tuple[int, int] | None:
        """One of the longest pieces of at most ``most``, if it is longer than ``above``, with its length."""
        at = bisect_right(self.sizes, most) - 1
        if at < 0 or self.sizes[at] <= above:
            return None
        size = self.sizes[at]
        piece = self.stacks[size].pop()
        if not self.stacks[size]:
            del self.sizes[at]
        return piece, size

    def put_back(self, piece: int, size: int) -> None:
        if not self.stacks[size]:
            insort(self.sizes, size)
        self.stacks[size].append(piece)


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece; lengths are from 1 to ``capacity``."""
    sequence, offset = np.full(len(lengths), -1), np.zeros(len(lengths), np.int64)
    if not len(lengths):
        return sequence, offset
    width = -(-capacity // CLASSES)
    table = patterns()
    counts = np.bincount(-(-lengths // width), minlength=CLASSES + 1).astype(float)
    fitted = non_negative_least_squares(table, np.where(table.any(axis=1), counts, 0))

    pieces = _Pieces(lengths)
    filled: list[int] = []

    def place(members: list[tuple[int, int]]) -> None:
        end = 0
        for piece, size in members:
            sequence[piece], offset[piece] = len(filled), end
            end += size
        filled.append(end)

    for column in np.argsort(-fitted, kind="stable"):
        *firsts, last = np.repeat(np.arange(CLASSES + 1), table[:, column].astype(int))[::-1].tolist()
        for _ in range(round(fitted[column])):
            members = []
            for part in firsts:
                members.append(pieces.take(part * width, (part - 1) * width))
                if members[-1] is None:
                    break
            else:  # the last piece may use what the others leave of their classes
                room = capacity - sum(size for _, size in members)
                members.append(pieces.take(room, (last - 1) * width))
            if members[-1] is None:
                for piece, size in members[:-1]:
                    pieces.put_back(piece, size)
                break
            place(members)

    rooms: dict[int, list[int]] = {}
    for number, end in enumerate(filled):
        rooms.setdefault(capacity - end, []).append(number)
    sizes = sorted(rooms)
    while (longest := pieces.take(capacity)) is not None:
        piece, length = longest
        at = bisect_left(sizes, length)
        if at < len(sizes):
            room = sizes[at]
            number = rooms[room].pop()
            if not rooms[room]:
                del rooms[room], sizes[at]
        else:
            room, number = capacity, len(filled)
            filled.append(0)
        sequence[piece], offset[piece] = number, filled[number]
        filled[number] += length
        if room > length:
            if room - length not in rooms:
                insort(sizes, room - length)
            rooms.setdefault(room - length, []).append(number)
    return sequence, offset
