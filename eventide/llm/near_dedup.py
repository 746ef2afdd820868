"""Near-duplicate documents by weighted minwise hashing of their word shingles.

A document is the bag of its five-word shingles. BagMinHash gives each bag a signature whose
components agree between two bags with probability equal to their weighted Jaccard similarity:
every shingle owns Poisson processes over its discretised weight, doubling in width (0-1, 1-2, 2-4,
...), a point counts if it falls below the weight, and the earliest point dealt to each component
is that component. Points come in order of time, so a document stops as soon as no later point can
be earliest anywhere.

Documents whose bags are equal are one class from the start. Of the rest, those that agree on all
rows of a band meet in a bucket. Each bucket compares its members with its first and last one; only
members that stay apart from these are then compared with the whole bucket. Every comparison that counts is
exact, on the full bags, and classes are the connected components of the links found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm import wordhash
from eventide.llm.components import connected_components
from eventide.llm.staging import saved

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: 40 bands of 6 rows: two bags of similarity 0.8 miss each other in all bands once in 200,000 times.
BANDS, ROWS = 40, 6
#: One bit of each component. Of bags with similarity 0.8, over 47 of 240 bits differ once in two million times.
SKETCH_WORDS = 4
MAX_DIFFERENT_BITS = 47
#: Bits of a shingle's hash; the rest of a 64-bit key holds the row within the block.
SHINGLE_BITS = 44

SIGNATURE = "doc_id long, bag binary, n_shingles long, sketch array<long>, bands array<long>"


def bags(words: wordhash.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each row in order: row, shingle hash, occurrences."""
    row, value = wordhash.shingles(words, SHINGLE_WORDS)
    key = np.sort((row.astype(np.uint64) << np.uint64(SHINGLE_BITS)) | (value >> np.uint64(64 - SHINGLE_BITS)))
    first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))) if len(key) else np.zeros(0, np.int64)
    count = np.diff(np.append(first, len(key)))
    key = key[first]
    return (key >> np.uint64(SHINGLE_BITS)).astype(np.int64), key & np.uint64((1 << SHINGLE_BITS) - 1), count


def signatures(row: np.ndarray, shingle: np.ndarray, count: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """The BagMinHash signature of each row, as the times of the earliest points. Rows without shingles hold infinity."""
    # One process for each doubling interval of the weight that the shingle reaches.
    levels = np.ceil(np.log2(np.maximum(count, 1))).astype(np.int64) + 1
    level = np.arange(levels.sum()) - np.repeat(np.cumsum(levels) - levels, levels)
    row, weight = np.repeat(row, levels), np.repeat(count, levels).astype(float)
    low = np.where(level == 0, 0.0, 2.0 ** (level - 1))
    width = np.maximum(low, 1.0)
    state = wordhash.mixed(np.repeat(shingle, levels) * np.uint64(64) + level.astype(np.uint64) + np.uint64(1))
    time = np.zeros(len(row))
    earliest = np.full(n_rows * size, np.inf)
    while len(row):
        state = wordhash.mixed(state + wordhash.ODD)
        time = time - np.log((state >> np.uint64(11)).astype(float) * 2.0**-53 + 2.0**-54) / width
        dealt = wordhash.mixed(state ^ wordhash.ODD)
        place = (dealt & np.uint64(0xFFFFFFFF)).astype(np.int64) * size >> 32
        counts = low + width * ((dealt >> np.uint64(32)).astype(float) * 2.0**-32) < weight
        np.minimum.at(earliest, (row * size + place)[counts], time[counts])
        going = time < earliest.reshape(n_rows, size).max(axis=1)[row]
        row, time, state, low, width, weight = (x[going] for x in (row, time, state, low, width, weight))
    return earliest.reshape(n_rows, size)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = wordhash.text_bytes(batch.column("text"))
        for start, stop in wordhash.blocks(offsets):
            part = offsets[start : stop + 1] - offsets[start]
            row, shingle, count = bags(wordhash.hashed_words(data[offsets[start] : offsets[stop]], part))
            n = stop - start
            points = wordhash.mixed(signatures(row, shingle, count, n, BANDS * ROWS).view(np.uint64))
            bands = np.zeros((n, BANDS), np.uint64)
            for k in range(ROWS):
                bands = wordhash.mixed(bands * np.uint64(31) + points[:, k * BANDS : (k + 1) * BANDS])
            bands = wordhash.mixed(bands + np.arange(BANDS, dtype=np.uint64))
            bits = np.zeros((n, SKETCH_WORDS * 64), np.uint8)
            bits[:, : BANDS * ROWS] = points & np.uint64(1)
            sketch = np.packbits(bits, axis=1).view(np.int64)
            # Two commutative sums name the whole bag.
            size = np.zeros(n, np.int64)
            np.add.at(size, row, count)
            name = np.zeros((n, 2), np.uint64)
            for k in range(2):
                np.add.at(name[:, k], row, wordhash.mixed(shingle ^ np.uint64((k + 1) << 60)) * count.astype(np.uint64))
            worded = size > 0
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(start, n).filter(pa.array(worded)),
                    pa.array([x.tobytes() for x in name[worded]], pa.binary()),
                    pa.array(size[worded]),
                    _lists(sketch[worded]),
                    _lists(bands[worded].view(np.int64)),
                ],
                names=["doc_id", "bag", "n_shingles", "sketch", "bands"],
            )


def _lists(values: np.ndarray) -> pa.Array:
    n, width = values.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(0, n * width + 1, width), pa.int32()), pa.array(values.ravel()))


def _bagged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's whole bag as 32-bit integers, a shingle's repeats told apart by their number."""
    for batch in batches:
        data, offsets = wordhash.text_bytes(batch.column("text"))
        for start, stop in wordhash.blocks(offsets):
            row, shingle, count = bags(wordhash.hashed_words(data[offsets[start] : offsets[stop]], offsets[start : stop + 1] - offsets[start]))
            nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            key = wordhash.mixed(np.repeat(shingle, count) + nth.astype(np.uint64) * wordhash.ODD).astype(np.uint32).view(np.int32)
            ends = np.searchsorted(np.repeat(row, count), np.arange(stop - start + 1))
            members = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(key))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, stop - start), members], names=["id", "members"])


def _near(a: Column, b: Column) -> Column:
    """Whether two sketches are close enough for a similarity of ``MIN_SIMILARITY``."""
    return sum(F.bit_count(a[k].bitwiseXOR(b[k])) for k in range(SKETCH_WORDS)) <= MAX_DIFFERENT_BITS


def _alike(a: Column, b: Column) -> Column:
    """Whether two whole bags have a weighted Jaccard similarity of at least ``MIN_SIMILARITY``."""
    shared = F.size(F.array_intersect(a, b))
    return shared * (1 + MIN_SIMILARITY) >= MIN_SIMILARITY * (F.size(a) + F.size(b)) - 1e-6


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``(doc_id, class_id)`` for every distinct ``doc_id`` of ``docs (doc_id, text)``.

    Two documents are linked if the weighted Jaccard similarity of their five-word shingles is at
    least 0.8; a class is what links connect, named by its smallest ``doc_id``. Texts of fewer than
    five words are one shingle. Texts without words, null included, are classes of their own, and
    so are documents without a twin. Rows with a null ``doc_id`` are left out; rows that repeat a
    ``doc_id`` give one result, linked through any of their texts.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null")
    signed = saved(docs.mapInArrow(_signed, SIGNATURE), "signatures")
    named = signed.groupBy("bag").agg(F.min_by(F.struct("doc_id", "sketch", "bands"), "doc_id").alias("one"), F.count("*").alias("n"))
    unique = saved(named.select("bag", "n", F.col("one.doc_id").alias("id"), "one.sketch", "one.bands"), "bags")
    same = unique.filter("n > 1").select("bag", F.col("id").alias("b"))
    copies = signed.select(F.col("doc_id").alias("a"), "bag").join(same.hint("merge"), "bag").select("a", "b")

    # Joins with tables that grow with the corpus merge at every size, so the plan is the same at every size.
    rows = unique.select("id", F.explode("bands").alias("bucket"))
    firsts = rows.groupBy("bucket").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    members = saved(rows.join(firsts.hint("merge"), "bucket"), "buckets")
    met = members.select(F.col("id").alias("doc_id")).distinct()
    held = docs.join(met.hint("merge"), "doc_id", "left_semi").mapInArrow(_bagged, "id long, members array<int>")
    held = saved(held.join(unique.select("id", "sketch").hint("merge"), "id"), "members")

    ends = members.select(F.col("id").alias("a"), F.explode(F.array("first", "last")).alias("b"))
    pairs = ends.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    one, two = (held.select(F.col("id").alias(k), F.struct("members", "sketch").alias(f"of_{k}")).hint("merge") for k in "ab")
    pairs = pairs.join(one, "a").join(two, "b")
    linked = _near(F.col("of_a.sketch"), F.col("of_b.sketch")) & _alike(F.col("of_a.members"), F.col("of_b.members"))
    links = saved(pairs.filter(linked).select("a", "b"), "links")
    found = connected_components(links)

    # In each bucket, members that are not yet with the first one meet all others. A pair leaves the join only as a link.
    placed = members.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    centre = found.select(F.col("id").alias("first"), F.col("component").alias("centre"))
    placed = placed.join(centre, "first", "left").withColumn("apart", F.col("component") != F.coalesce("centre", "first"))
    placed = saved(placed.select("bucket", "id", "component", "apart"), "placed")
    open_buckets = placed.groupBy("bucket").agg(F.count("*").alias("n"), F.max("apart").alias("open")).filter("open and n > 3")
    placed = placed.join(open_buckets.select("bucket"), "bucket", "left_semi").join(held.hint("merge"), "id")
    x, y = placed.filter("apart").alias("x"), placed.alias("y")
    rest = x.join(
        y.hint("merge"),
        (F.col("x.bucket") == F.col("y.bucket"))
        & (F.col("x.component") != F.col("y.component"))
        & (~F.col("y.apart") | (F.col("x.id") > F.col("y.id")))
        & _near(F.col("x.sketch"), F.col("y.sketch"))
        & _alike(F.col("x.members"), F.col("y.members")),
    ).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    classes = connected_components(links.union(rest).union(copies))
    return (
        docs.select("doc_id").distinct()
        .join(classes.select(F.col("id").alias("doc_id"), "component"), "doc_id", "left")
        .select("doc_id", F.coalesce("component", "doc_id").alias("class_id"))
    )


def deduplicated(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that are not the smallest ``doc_id`` of their class. Rows with a null id stay."""
    gone = near_duplicate_classes(docs).filter("doc_id <> class_id").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
