"""Sorting all windows of a collection of short texts, column by column.

As in the column-wise construction of a collection's Burrows-Wheeler transform, every round puts one
more symbol in front of each text's current suffix and moves it to its place: behind all suffixes
with a smaller first symbol, and among equal ones in the order of the round before. The state is one
place per text, updated by reading it and the round's column from start to end.
"""

from __future__ import annotations

import numpy as np


def sorted_windows(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of the windows ``data[start : start + length]``, and which share all of it with the one before.

    ``length`` is even: a symbol is a pair of bytes."""
    pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
    order = np.arange(len(starts))
    placed = starts
    for column in range(length - 2, -1, -2):
        by = np.argsort(pairs[placed + column], kind="stable")
        order, placed = order[by], placed[by]
    same = np.zeros(len(starts), bool)
    same[1:] = True
    for column in range(0, length, 2):
        symbols = pairs[placed + column]
        same[1:] &= symbols[1:] == symbols[:-1]
    return order, same
