"""Packing tokenised documents into training sequences of a fixed length.

Every partition tokenises its documents, cuts those longer than a sequence, and packs the pieces by
best fit. Bins that are nearly full are final. The others are items of the next round: fewer, larger
groups of them are packed again, so loose ends of many partitions fill one another like a tree
merging towards its root. A group never holds more than a fixed number of bins; the last round is
the one that no longer saves a bin worth having, or has a single group.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.staging import saved

SEQUENCE_TOKENS = 2048
#: A bin with at most this many free tokens is final.
NEARLY_FULL = 8
#: Bins that one task packs at a time; about 100 bytes each.
GROUP_BINS = 200_000
#: Token lists of words that a worker remembers before it starts afresh.
WORDS_REMEMBERED = 1_500_000

PIECE = np.dtype([("doc_id", "<i8"), ("piece", "<i8"), ("start", "<i8"), ("length", "<i8"), ("ids_crc32", "<i8"), ("null_id", "<i8")])
BINS = "fill int, pieces binary"
PACKED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


class _Words(dict):
    """Token ids of words as little-endian 32-bit integers, each worked out when first asked for."""

    def __init__(self, encode: Callable) -> None:
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) > WORDS_REMEMBERED:
            self.clear()
        lower = word.lower()
        if lower != word and word.isascii() and "<" not in word:
            ids = self[lower]  # the vocabulary is lower-case; "<" may start the name of a special token
        elif len(word) > 1 and word[-1] in ".," and word[-2].isascii() and word[-2].isalpha():
            # A full stop or comma behind a letter is a token of its own. Other letters may be decomposed and end in a mark.
            ids = self[word[:-1]] + self[word[-1]]
        else:
            ids = np.array(self.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids


@cache
def _encoder(path: str) -> Callable[[str], bytes]:
    """Token ids of a text. The vocabulary splits at white space before anything else, so they are those of its words in a row."""
    from tokenizers import Tokenizer

    known = _Words(Tokenizer.from_file(path).encode)
    return lambda text: b"".join(map(known.__getitem__, text.replace("\n", " ").split(" ")))


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Indices of the items in each bin: largest first, each into the bin that it fills most."""
    bins: list[list[int]] = []
    open_at: dict[int, list[int]] = {}
    free: list[int] = []  # distinct free sizes of open bins, sorted
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        at = bisect_left(free, size)
        if at == len(free):
            bins.append([i])
            chosen, left = len(bins) - 1, capacity - size
        else:
            room = free[at]
            chosen, left = open_at[room].pop(), room - size
            bins[chosen].append(i)
            if not open_at[room]:
                del open_at[room], free[at]
        if left:
            if left not in open_at:
                open_at[left] = []
                insort(free, left)
            open_at[left].append(chosen)
    return bins


def _packed(fills: np.ndarray, pieces: list[bytes], capacity: int) -> pa.RecordBatch:
    bins = best_fit(fills, capacity)
    return pa.RecordBatch.from_arrays(
        [
            pa.array([int(fills[b].sum()) for b in bins], pa.int32()),
            pa.array([b"".join([pieces[i] for i in b]) for b in bins], pa.binary()),
        ],
        names=["fill", "pieces"],
    )


def _tokenised(tokenizer: str, capacity: int, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer)
        held: list[tuple] = []
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    held.append((doc_id or 0, piece, at // 4, len(part) // 4, zlib.crc32(part), doc_id is None))
            if len(held) >= GROUP_BINS:
                yield _first_bins(held, capacity)
                held = []
        if held:
            yield _first_bins(held, capacity)

    return run


def _first_bins(held: list[tuple], capacity: int) -> pa.RecordBatch:
    pieces = np.array(held, PIECE)
    return _packed(pieces["length"], [p.tobytes() for p in pieces], capacity)


def _repacked(capacity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= GROUP_BINS:
                yield _merged(held, capacity)
                held = []
        if held:
            yield _merged(held, capacity)

    return run


def _merged(held: list[pa.RecordBatch], capacity: int) -> pa.RecordBatch:
    table = pa.Table.from_batches(held)
    return _packed(table["fill"].to_numpy(), table["pieces"].to_pylist(), capacity)


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each piece, with its place in its sequence."""
    for batch in batches:
        blobs = batch.column("pieces").to_pylist()
        pieces = np.frombuffer(b"".join(blobs), PIECE)
        counts = np.array([len(b) // PIECE.itemsize for b in blobs], np.int64)
        ends = np.cumsum(pieces["length"])
        before = ends - pieces["length"]
        firsts = np.cumsum(counts) - counts
        offset = before - np.repeat(before[firsts], counts)
        sequence = np.repeat(batch.column("sequence_id").to_numpy(), counts)
        columns = [pa.array(pieces["doc_id"], mask=pieces["null_id"] == 1), pa.array(pieces["piece"].astype(np.int32))]
        columns += [pa.array(np.ascontiguousarray(pieces[k])) for k in ("start", "length", "ids_crc32")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(sequence), pa.array(offset)], names=[f.split()[0] for f in PACKED.split(", ")])


def packed(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """Where each piece of every document of ``docs (doc_id, text)`` lies in which sequence.

    ``tokenizer`` is the path of a vocabulary file of the tokenizers library that splits at white
    space and is readable on every executor. A document's tokens end with ``end_id``; a null or empty text is that one
    token. Documents over ``capacity`` tokens are cut into pieces of that length and a last shorter
    one. Repeated rows are packed once each; a null ``doc_id`` stays null. Columns: ``doc_id``,
    ``piece``, ``start`` (tokens of the document before it), ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset`` (tokens of the sequence before it).
    """
    bins = saved(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_tokenised(tokenizer, capacity, end_id), BINS), "bins")
    open_bins = F.col("fill") < capacity - NEARLY_FULL
    done, n_open = [bins.filter(~open_bins)], bins.filter(open_bins).count()
    while True:
        # Bins over half full can't join one another; dealing them out by chance mixes them with smaller ones.
        groups = -(-n_open // GROUP_BINS) or 1
        loose = bins.filter(open_bins)
        bins = saved(loose.repartition(groups, F.xxhash64("pieces")).mapInArrow(_repacked(capacity), BINS), "bins")
        before, n_open = n_open, bins.filter(open_bins).count()
        if groups == 1 or n_open > 0.99 * before:
            break
        done.append(bins.filter(~open_bins))
    whole = bins
    for part in done:
        whole = whole.union(part)
    return whole.withColumn("sequence_id", F.monotonically_increasing_id()).select("sequence_id", "pieces").mapInArrow(_placed, PACKED)
