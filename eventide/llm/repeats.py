"""Removing passages that already stand in an earlier document, to the byte.

Every window of 50 bytes is named by the smallest hash of its 18-byte parts; neighbouring windows
mostly share it, so a text falls into short runs. Only runs whose name occurs in several documents
can hold a repeated window. Where all runs of a name are equal, every document but the first repeats
them whole. The others meet by name, equal ones as one, and a column-by-column sort of their windows
finds which are the same, byte for byte, and the first document of each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm import wordhash
from eventide.llm.collection_index import sorted_windows
from eventide.llm.staging import saved

WINDOW = 50
PART = 18
#: Windows of a run; longer runs, of periodic text, are cut.
RUN_WINDOWS = 48
#: Bytes of runs that are sorted together; a name's runs always are.
SORTED_BYTES = 8 << 20

_value = wordhash.mixed((np.arange(256).astype(np.uint64) + np.uint64(1)) * wordhash.ODD)


class Runs(NamedTuple):
    """Runs of windows with one name, in text order."""

    row: np.ndarray
    name: np.ndarray
    at: np.ndarray
    count: np.ndarray
    hash: np.ndarray


def runs(data: np.ndarray, offsets: np.ndarray) -> Runs:
    """The runs of the texts ``data[offsets[i]:offsets[i + 1]]``: the row of their text, the name, the
    place of the first window, the number of windows, and a hash of the bytes they cover."""
    nothing = Runs(*(np.zeros(0, t) for t in (np.int64, np.uint64, np.int64, np.int64, np.uint64)))
    n = len(data) - WINDOW + 1
    if n <= 0:
        return nothing
    powers = np.cumprod(np.full(len(data) + 1, wordhash.ODD))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_value[data] * powers[:-1])))
    # Every place carries the same power of ODD, which depends on the block's length; it is taken out.
    even = np.uint64(pow(int(wordhash.ODD), -(len(data) + 2), 1 << 64))
    parts = (sums[PART:] - sums[:-PART]) * powers[len(data) - np.arange(len(data) - PART + 1)]
    parts = wordhash.mixed(parts * even)
    least, span = parts, 1
    wanted = WINDOW - PART + 1
    while 2 * span <= wanted:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    name = np.minimum(least[:n], least[wanted - span : wanted - span + n])
    new = np.ones(n, bool)
    new[1:] = name[1:] != name[:-1]
    ends = offsets[1:]
    for edge in (offsets[:-1], ends - WINDOW + 1):
        new[edge[(edge >= 0) & (edge < n)]] = True
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, n))
    row = np.searchsorted(offsets, first, "right") - 1
    inside = first + WINDOW <= ends[row]
    first, count, row = first[inside], count[inside], row[inside]
    if not len(first):
        return nothing
    pieces = -(-count // RUN_WINDOWS)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first, row = np.repeat(first, pieces) + nth * RUN_WINDOWS, np.repeat(row, pieces)
    count = np.minimum(np.repeat(count, pieces) - nth * RUN_WINDOWS, RUN_WINDOWS)
    covered = (sums[first + count + WINDOW - 1] - sums[first]) * powers[len(data) - first] * even
    return Runs(row, name[first], first - offsets[row], count, wordhash.mixed(covered + count.astype(np.uint64)))


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data, offsets = wordhash.text_bytes(batch.column("text"))
    for start, stop in wordhash.blocks(offsets):
        yield start, stop, data[offsets[start] : offsets[stop]], offsets[start : stop + 1] - offsets[start]


def _named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The name, document and hash of every run."""
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        for start, _, data, offsets in _blocks(batch):
            found = runs(data, offsets)
            columns = [found.name.view(np.int64), ids[start + found.row], found.hash.view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["name", "doc_id", "run_id"])


def _chosen(found: Runs, names: pa.Array, start: int, stop: int) -> np.ndarray:
    """Which runs have their name in their text's list."""
    chosen = np.zeros(len(found.row), bool)
    edges = np.searchsorted(found.row, np.arange(stop - start + 1))
    for i in range(stop - start):
        part = slice(edges[i], edges[i + 1])
        chosen[part] = np.isin(found.name[part].view(np.int64), names[start + i].values.to_numpy())
    return chosen


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of each text whose names are in its lists ``repeated`` or ``varied``; the latter with their bytes."""
    for batch in batches:
        ids, text_ids = batch.column("doc_id").to_numpy(), batch.column("text_id").to_numpy()
        for start, stop, data, offsets in _blocks(batch):
            found = runs(data, offsets)
            varied = _chosen(found, batch.column("varied"), start, stop)
            chosen = varied | _chosen(found, batch.column("repeated"), start, stop)
            row, name, at, count, run_id = (c[chosen] for c in found)
            same = ~varied[chosen]
            whole = data.tobytes()
            begin = offsets[row] + at
            ends = begin + count + WINDOW - 1
            texts = [None if s else whole[a:b] for s, a, b in zip(same.tolist(), begin.tolist(), ends.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids[start + row]), pa.array(text_ids[start + row]), pa.array(at), pa.array((np.int64(1) << count) - 1),
                    pa.array(name.view(np.int64), mask=same), pa.array(run_id.view(np.int64), mask=same), pa.array(texts, pa.binary()),
                ],
                names=["doc_id", "text_id", "at", "windows", "name", "run_id", "run"],
            )


def _first_seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For distinct runs sorted by name: which of their windows already stand in a document before their first one."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += batch.column("run").nbytes
        if size >= SORTED_BYTES:
            table = pa.Table.from_batches(held).combine_chunks()
            names = table["name"].to_numpy()
            whole = int(np.searchsorted(names, names[-1]))  # the last name may go on in the next batch
            if whole:
                yield _compared(table.slice(0, whole))
            held = table.slice(whole).combine_chunks().to_batches()
            size = sum(b.column("run").nbytes for b in held)
    if held:
        yield _compared(pa.Table.from_batches(held))


def _compared(table: pa.Table) -> pa.RecordBatch:
    texts = table["run"].to_pylist()
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(t) for t in texts], np.int64)
    counts = lengths - WINDOW + 1
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    run = np.repeat(np.arange(len(texts)), counts)
    order, same = sorted_windows(data, np.repeat(np.cumsum(lengths) - lengths, counts) + nth, WINDOW)
    first = table["first"].to_numpy()
    least = np.minimum.reduceat(first[run[order]], np.flatnonzero(~same))[np.cumsum(~same) - 1]
    earlier = np.zeros(len(run), bool)
    earlier[order] = least < first[run[order]]
    bits = np.zeros(len(texts), np.int64)
    np.bitwise_or.at(bits, run[earlier], np.int64(1) << nth[earlier])
    columns = [table["name"].combine_chunks(), table["run_id"].combine_chunks(), pa.array(first), pa.array(bits)]
    return pa.RecordBatch.from_arrays(columns, names=["name", "run_id", "first", "earlier"])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = wordhash.text_bytes(batch.column("text"))
        rows = []
        for i, gone in enumerate(batch.column("gone")):
            text = data[offsets[i] : offsets[i + 1]]
            removed = np.zeros(len(text), bool)
            if gone.is_valid:
                at = gone.values.field("at").to_numpy()
                bits = gone.values.field("bits").to_numpy()
                windows = (at[:, None] + np.arange(RUN_WINDOWS))[(bits[:, None] >> np.arange(RUN_WINDOWS)) & 1 == 1]
                steps = np.bincount(windows, minlength=len(text) + 1) - np.bincount(windows + WINDOW, minlength=len(text) + 1)
                removed = np.cumsum(steps)[: len(text)] > 0
            spans = int(removed[0]) + int((removed[1:] & ~removed[:-1]).sum()) if len(text) else 0
            rows.append((len(text), int(removed.sum()), spans, hashlib.sha256(text[~removed].tobytes()).hexdigest()))
        columns = [pa.array([r[k] for r in rows], pa.int64() if k < 3 else pa.string()) for k in range(4)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each row of ``docs (doc_id, text)`` without passages of earlier documents.

    A byte goes if it lies in a string of 50 bytes that also starts in a document with a smaller
    ``doc_id``; documents are judged as they came. Columns: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs of removed bytes) and ``kept_sha256`` of what is left. A null text is empty.
    Rows that share a ``doc_id`` don't count as earlier than each other; rows with a null ``doc_id``
    stay whole.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    known = docs.filter(f"doc_id is not null and octet_length(text) >= {WINDOW}")
    text_id = F.xxhash64("text").alias("text_id")

    named = known.mapInArrow(_named, "name long, doc_id long, run_id long")
    by_name = named.groupBy("name").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.min("run_id").alias("low"), F.max("run_id").alias("high")
    )
    shared = saved(by_name.filter("first < last").select("name", "first", (F.col("low") != F.col("high")).alias("differ")), "names")

    # The first document of a name whose runs are all equal loses nothing by it.
    held = named.select("name", "doc_id").join(shared.hint("merge"), "name").filter("differ or doc_id > first")
    names = lambda which: F.collect_set(F.when(which, F.col("name")))
    wanted = held.groupBy("doc_id").agg(names(F.col("differ")).alias("varied"), names(~F.col("differ")).alias("repeated"))
    wanted = saved(wanted, "documents")

    cut = known.join(wanted.hint("merge"), "doc_id").select("doc_id", text_id, "text", "varied", "repeated")
    cut = saved(cut.mapInArrow(_cut, "doc_id long, text_id long, at long, windows long, name long, run_id long, run binary"), "runs")

    varied = cut.filter("run is not null")
    distinct = varied.groupBy("name", "run_id").agg(F.min("doc_id").alias("first"), F.first("run").alias("run"))
    sorted_runs = distinct.repartition("name").sortWithinPartitions("name")
    seen = saved(sorted_runs.mapInArrow(_first_seen, "name long, run_id long, first long, earlier long"), "compared")

    bits = F.when(F.col("doc_id") > F.col("first"), F.col("windows")).otherwise(F.col("earlier"))
    found = varied.join(seen.hint("merge"), ["name", "run_id"]).select("doc_id", "text_id", "at", bits.alias("bits")).filter("bits <> 0")
    found = found.union(cut.filter("run is null").select("doc_id", "text_id", "at", "windows"))
    gone = saved(found.groupBy("doc_id", "text_id").agg(F.collect_list(F.struct("at", "bits")).alias("gone")), "repeats")

    out = docs.select("doc_id", "text", text_id).join(gone.hint("merge"), ["doc_id", "text_id"], "left")
    return out.select("doc_id", "text", "gone").mapInArrow(
        _without, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )
