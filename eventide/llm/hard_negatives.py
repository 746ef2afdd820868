"""Hard negatives: for an anchor and one of its positives, other labels' vectors that score nearly as high.

Vectors are stored in blocks along a Hilbert curve through all dimensions, so a block's vectors lie
close together, and with each block the least and greatest value of every dimension. From these, interval
arithmetic bounds the scores that an anchor can meet in a block; the block is read only if a window of
wanted scores reaches into those bounds.

Anchors are the smaller side. Blocks are dealt to slices that a task holds in memory, and each slice
sees all anchors pass, which keep only their best matches so far. The first search finds the positives;
it starts from what an anchor's own block offers, which is near by construction. The second finds
the negatives in the windows that the positives' scores set.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.staging import saved
from eventide.operators.ranking import top_n

#: Vectors of a block.
BLOCK = 1024
#: Vectors of a slice: at most what a task holds, at least what is worth a task.
SLICE_MOST, SLICE_LEAST = 524_288, 8_192
#: Anchors compared with a block at a time.
STRIP = 1024
#: Beyond all scores.
FAR = 1 << 62

BLOCKS = "block long, size int, label string, ids binary, anchors binary, vectors binary, low binary, high binary"
ANCHORS = "id long, size int, label string, vectors binary, lows array<long>, highs array<long>, tags array<long>"
MATCHES = "anchor_id long, tag long, id long, score long"


def hilbert_order(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells``, coordinates of ``bits`` bits, as bytes that sort alike.

    From the highest bit down, every coordinate either flips or swaps the lower bits of the first one
    with its own, which turns the cell's sub-cube into the position of the whole; what remains is a Gray code.
    """
    x = cells.T.astype(np.uint8).copy()
    for bit in range(bits - 1, 0, -1):
        lower = np.uint8((1 << bit) - 1)
        for own in x:
            high = (own >> bit) & 1 == 1
            swapped = np.where(high, 0, (x[0] ^ own) & lower).astype(np.uint8)
            x[0] ^= np.where(high, lower, swapped).astype(np.uint8)
            own ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    flips = np.zeros(x.shape[1], np.uint8)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0).astype(np.uint8)
    x ^= flips
    planes = np.concatenate([(x >> bit) & 1 for bit in range(bits - 1, -1, -1)])
    return np.packbits(planes.T, axis=1)


def _scaled(scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Vectors as integers, with their place on the curve."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                rows = batch.filter(pa.array(sizes == size))
                values = np.floor(rows.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size) * scale)
                sound = np.abs(values).max(axis=1) < 2**31 / np.sqrt(size)
                rows, values = rows.filter(pa.array(sound)), values[sound].astype(np.int32)
                # Four cells in each dimension, cut at zero and at the vector's usual component.
                usual = np.sqrt(np.mean(values.astype(np.float64) ** 2, axis=1, keepdims=True))
                order = hilbert_order((values >= -usual).astype(np.uint8) + (values >= 0) + (values >= usual), 2)
                columns = [rows.column(k) for k in ("id", "size", "label", "anchor")]
                columns += [pa.array([v.tobytes() for v in part], pa.binary()) for part in (values, order)]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "size", "label", "anchor", "vector", "place"])

    return run


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows along the curve as blocks of one label."""
    number = TaskContext.get().partitionId() << 33
    for batch in batches:
        sizes, ids, anchors = batch.column("size").to_numpy(), batch.column("id").to_numpy(), batch.column("anchor").to_numpy(zero_copy_only=False)
        labels, vectors = batch.column("label").to_pylist(), batch.column("vector").to_pylist()
        starts = [0] if labels else []
        for i in range(1, len(labels)):
            if i - starts[-1] == BLOCK or labels[i] != labels[i - 1] or sizes[i] != sizes[i - 1]:
                starts.append(i)
        rows = []
        for start, end in zip(starts, [*starts[1:], len(labels)], strict=True):
            by_id = start + np.argsort(ids[start:end])
            held = np.frombuffer(b"".join([vectors[i] for i in by_id]), np.int32).reshape(end - start, -1)
            parts = (ids[by_id], anchors[by_id].astype(bool), held, held.min(axis=0), held.max(axis=0))
            rows.append((number, int(sizes[start]), labels[start], *(np.ascontiguousarray(p).tobytes() for p in parts)))
            number += 1
        yield _batch(rows, BLOCKS)


def _batch(rows: list[tuple], columns: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    named = [c.split() for c in columns.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kinds[kind]) for i, (_, kind) in enumerate(named)], names=[n for n, _ in named])


def scores(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Exact inner products of two sets of integer vectors."""
    largest = [int(np.abs(x).max(initial=0)) for x in (one, two)]
    kind = np.float64 if largest[0] * largest[1] * one.shape[1] < 2**53 else np.int64
    return one.astype(kind) @ two.astype(kind).T


def _anchored(count: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The anchors, each with the score that ``count`` others of its own block reach as its first lower bound."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for block in batch.to_pylist():
                ids = np.frombuffer(block["ids"], np.int64)
                vectors = np.frombuffer(block["vectors"], np.int32).reshape(len(ids), -1)
                chosen = np.flatnonzero(np.frombuffer(block["anchors"], bool))
                if not len(chosen):
                    continue
                met = scores(vectors[chosen], vectors)
                met[np.arange(len(chosen)), chosen] = -FAR
                floor = np.sort(met, axis=1)[:, -count] if len(ids) > count else np.full(len(chosen), -FAR)
                rows += [
                    (int(ids[i]), block["size"], block["label"], vectors[i].tobytes(), [int(least)], [FAR], [0]) for i, least in zip(chosen, floor, strict=True)
                ]
            yield _batch(rows, ANCHORS)

    return run


class _Best:
    """The best ``count`` matches of each anchor in each of its windows so far: highest score, then smallest id."""

    def __init__(self, anchors: int, windows: int, count: int) -> None:
        self.count = count
        self.score = np.full((windows, anchors, count), -FAR, np.int64)
        self.id = np.full((windows, anchors, count), FAR, np.int64)

    def add(self, window: int, anchor: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        own_score, own_id, touched = self.score[window], self.id[window], np.unique(anchor)
        anchor = np.concatenate([np.repeat(touched, self.count), anchor])
        score = np.concatenate([own_score[touched].ravel(), score.astype(np.int64)])
        ids = np.concatenate([own_id[touched].ravel(), ids])
        order = np.lexsort((ids, -score, anchor))
        anchor = anchor[order]
        place = np.arange(len(order)) - np.searchsorted(anchor, anchor)
        kept = place < self.count
        own_score[anchor[kept], place[kept]] = score[order][kept]
        own_id[anchor[kept], place[kept]] = ids[order][kept]


def _padded(column: pa.Array, filler: int) -> np.ndarray:
    lengths = column.value_lengths().to_numpy()
    out = np.full((len(column), int(lengths.max(initial=0))), filler, np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _matched(anchors: pa.RecordBatch, blocks: list[dict], same_label: bool, count: int) -> pa.RecordBatch:
    """The best matches of anchors of one size among a slice's blocks."""
    ids, labels = anchors.column("id").to_numpy(), np.array(anchors.column("label").to_pylist(), object)
    vectors = np.frombuffer(b"".join(anchors.column("vectors").to_pylist()), np.int32).reshape(len(ids), -1)
    lows, highs, tags = (_padded(anchors.column(k), filler) for k, filler in (("lows", 1), ("highs", 0), ("tags", 0)))
    best = _Best(len(ids), lows.shape[1], count)
    up, down = np.maximum(vectors, 0).astype(np.float64), np.minimum(vectors, 0).astype(np.float64)
    for block in blocks:
        # What the block's scores can be: each component meets the end of its range that helps or harms it most.
        most, least = up @ block["high"] + down @ block["low"], up @ block["low"] + down @ block["high"]
        slack = vectors.shape[1] * 2.0**-50 * float(np.abs(vectors).max()) * max(np.abs(block["low"]).max(), np.abs(block["high"]).max())
        most, least = most + slack, least - slack
        floors = np.maximum(lows, best.score[:, :, -1].T)
        needed = ((most[:, None] >= floors) & (least[:, None] <= highs)).any(axis=1) & ((labels == block["label"]) == same_label)
        needed = np.flatnonzero(needed)
        for start in range(0, len(needed), STRIP):
            strip = needed[start : start + STRIP]
            met = scores(vectors[strip], block["vectors"])
            for window in range(lows.shape[1]):
                i, j = np.nonzero((met >= floors[strip, window, None]) & (met <= highs[strip, window, None]))
                other = ids[strip[i]] != block["ids"][j]
                i, j = i[other], j[other]
                if len(i):
                    best.add(window, strip[i], met[i, j], block["ids"][j])
    window, anchor, place = np.nonzero(best.score > -FAR)
    found = (ids[anchor], tags[anchor, window], best.id[window, anchor, place], best.score[window, anchor, place])
    return pa.RecordBatch.from_arrays([pa.array(f) for f in found], names=[c.split()[0] for c in MATCHES.split(", ")])


def _searched(same_label: bool, count: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows come slice by slice, the blocks first and then the anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, blocks = None, []
        for batch in batches:
            slices, is_block = batch.column("slice").to_numpy(), batch.column("ids").is_valid().to_numpy(zero_copy_only=False)
            for number in np.unique(slices).tolist():
                if number != current:
                    current, blocks = number, []
                here = slices == number
                for row in batch.filter(pa.array(here & is_block)).to_pylist():
                    held = {k: np.frombuffer(row[k], np.int32) for k in ("vectors", "low", "high")}
                    held |= {"size": row["size"], "label": row["label"], "ids": np.frombuffer(row["ids"], np.int64)}
                    held["vectors"] = held["vectors"].reshape(len(held["ids"]), -1)
                    blocks.append(held)
                anchors = batch.filter(pa.array(here & ~is_block))
                sizes = anchors.column("size").to_numpy()
                for size in np.unique(sizes).tolist():
                    fitting = [b for b in blocks if b["size"] == size]
                    yield _matched(anchors.filter(pa.array(sizes == size)), fitting, same_label, count)

    return run


def _search(blocks: DataFrame, anchors: DataFrame, slices: int, same_label: bool, count: int) -> DataFrame:
    """The best ``count`` matches in every window of every anchor."""
    held = blocks.withColumn("slice", F.pmod(F.xxhash64("block"), F.lit(slices)).cast("int"))
    spread = anchors.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    rows = held.select("slice", "size", "label", "vectors", "ids", "low", "high").unionByName(spread, allowMissingColumns=True)
    rows = rows.repartition("slice").sortWithinPartitions("slice", F.col("ids").isNull())
    found = rows.mapInArrow(_searched(same_label, count), MATCHES)
    return top_n(found, ["anchor_id", "tag"], [F.col("score").desc(), F.col("id")], count)


def hard_negatives(
    vectors: DataFrame, anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95
) -> DataFrame:
    """Hard negatives for the rows of ``vectors (vec_id, embedding, label)`` that ``anchor`` picks.

    Components count as whole numbers, times ``scale`` and rounded down; scores are inner products. An anchor's
    positives are the ``positives`` other vectors of its label with the highest scores. For each, the result has the
    ``negatives`` vectors of other labels with the highest scores of ``least_percent`` to ``most_percent`` of
    the positive's. Ties go to the smaller ``vec_id``. Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Vectors of different lengths don't meet. Rows take no part if the id or label is null, or if the vector is null or empty, holds null or
    non-finite values, or values so large that a score might not fit a long. Of rows that repeat a
    ``vec_id`` the smallest by label and values counts.
    """
    rows = vectors.filter("vec_id is not null").withColumn("_anchor", F.coalesce(anchor, F.lit(False)))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.groupBy(F.col("vec_id").cast("long").alias("id")).agg(F.min(F.struct("label", "embedding")).alias("v"), F.max("_anchor").alias("anchor"))
    rows = rows.select("id", "anchor", F.col("v.label").cast("string").alias("label"), F.col("v.embedding").alias("embedding"))
    rows = rows.withColumn("size", F.size("embedding")).filter(F.col("label").isNotNull() & (F.col("size") > 0) & finite)
    placed = saved(rows.mapInArrow(_scaled(scale), "id long, size int, label string, anchor boolean, vector binary, place binary"), "placed")
    order = ("size", "label", "place", "id")
    blocks = saved(placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_blocks, BLOCKS), "blocks")
    anchors = saved(blocks.mapInArrow(_anchored(positives), ANCHORS), "anchors")

    # As many slices as memory asks for; more, for more tasks, while the copies of the anchors stay below the size of the table.
    n, n_anchors = placed.count(), anchors.count()
    slices = max(-(-n // SLICE_MOST), min(n // max(n_anchors, 1), -(-n // SLICE_LEAST)), 1)
    near = _search(blocks, anchors, slices, True, positives)
    near = saved(near.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # Shares of the score rounded inwards. Hundreds and the rest apart, so that no product leaves the range of a long.
    score = F.col("positive_score")
    rest = F.pmod(score, F.lit(100))
    hundreds = F.call_function("div", score - rest, F.lit(100))
    share = lambda percent, more: (hundreds * percent + F.call_function("div", rest * percent + more, F.lit(100))).cast("long")
    window = F.struct(share(least_percent, 99).alias("low"), share(most_percent, 0).alias("high"), F.col("positive_id").alias("tag"))
    windows = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(window).alias("w"))
    wanting = anchors.select("id", "size", "label", "vectors").join(windows, "id")
    wanting = wanting.select("id", "size", "label", "vectors", F.col("w.low").alias("lows"), F.col("w.high").alias("highs"), F.col("w.tag").alias("tags"))
    far = _search(blocks, wanting, slices, False, negatives)
    far = far.select("anchor_id", F.col("tag").alias("positive_id"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return far.join(near, ["anchor_id", "positive_id"]).select("anchor_id", "positive_id", "rank", "negative_id", score, "negative_score")
