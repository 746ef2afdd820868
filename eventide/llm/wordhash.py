"""Vectorised word hashing over Arrow string columns, for operators that work on word sequences.

A word is a run of ASCII letters, digits and characters beyond ASCII; A-Z count as a-z. A word's
hash depends on its characters only, so equal words of different documents and tasks agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Text bytes hashed at once; temporary arrays take about 60 times as much.
BLOCK_BYTES = 1 << 20
ODD = np.uint64(0x9E3779B97F4A7C15)

_letters = np.arange(256)
_is_word = ((_letters >= 48) & (_letters <= 57)) | ((_letters >= 97) & (_letters <= 122)) | ((_letters >= 65) & (_letters <= 90)) | (_letters >= 128)
_folded = np.where((_letters >= 65) & (_letters <= 90), _letters + 32, _letters)


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit integers with their bits thoroughly mixed (the finaliser of SplitMix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_value = mixed((_folded + 1).astype(np.uint64) * ODD)


class Words(NamedTuple):
    """Words of several texts, in order: the row of each word's text, and its hash."""

    row: np.ndarray
    hash: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column in one array, and the n + 1 offsets of its rows. Null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``size`` bytes each; a longer text is a range of its own."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        yield start, stop
        start = stop


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of the texts ``data[offsets[i]:offsets[i + 1]]``."""
    if not len(data):
        return Words(np.zeros(0, np.int64), np.zeros(0, np.uint64))
    inside = _is_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    starts = np.flatnonzero(after[:-1] & (~before[:-1] | edge[:-1]))
    ends = np.flatnonzero(before[1:] & (~after[1:] | edge[1:])) + 1
    # A word's value is the sum of byte value times a power of ODD counted from the word's start;
    # differences of one prefix sum over the block give it, but for a power that depends on the place.
    powers = np.cumprod(np.full(len(data) + 1, ODD))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_value[data] * powers[:-1])))
    raw = (sums[ends] - sums[starts]) * powers[len(data) - starts]
    # Every place now carries the same power, which depends on the block's length; take it out.
    raw *= np.uint64(pow(int(ODD), -(len(data) + 2), 1 << 64))
    return Words(np.searchsorted(offsets, starts, "right") - 1, mixed(raw))


def shingles(words: Words, size: int) -> Words:
    """Hashes of ``size`` consecutive words of a text. A shorter text gives one shingle of all its words."""
    n = len(words.row)
    total = np.zeros(n, np.uint64)
    for k in range(min(size, n)):
        same = words.row[k:] == words.row[: n - k]
        total[: n - k] += np.where(same, (words.hash[k:] | np.uint64(1)) * np.uint64(pow(int(ODD), 2 * k + 1, 1 << 64)), np.uint64(0))
    first = np.ones(n, bool)
    first[1:] = words.row[1:] != words.row[:-1]
    full = np.zeros(n, bool)
    if n >= size:
        full[: n - size + 1] = words.row[size - 1 :] == words.row[: n - size + 1]
    chosen = full | first
    return Words(words.row[chosen], mixed(total[chosen]))
