"""Near-duplicate vectors by tiled comparison in the order of their principal components.

Vectors are rotated to the principal axes of the whole table, which leaves cosines as they are and
puts most of each product into the leading dimensions. Tiles of bounded size are compared in pairs,
leading dimensions first: what the rest can add is at most the product of the two suffix norms, so
a pair is given up as soon as that can't lift it to the threshold. Two vectors whose first
components are too far apart can't be similar, so only tiles of the same or the next interval of
that component meet. Equal vectors are compared once, and a tile pair returns one row per linked
vector, never one per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.staging import saved

MIN_COSINE = 0.98
#: Vectors of a tile, and those compared with a whole tile at once.
TILE, STRIP = 2048, 256
#: Leading dimensions of the steps before the last, as shares of all.
STEPS = (0.25, 0.5)


def _unit(column: pa.Array) -> np.ndarray:
    """Rows of equal length as unit vectors in double precision."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        for size in np.unique(sizes).tolist():
            unit = _unit(batch.column("embedding").filter(pa.array(sizes == size)))
            total[size] = total.get(size, 0) + unit.T @ unit
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(total), pa.int32()), pa.array([m.tobytes() for m in total.values()], pa.binary())], names=["size", "moment"]
    )


def _summed(size: tuple, parts: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(m) for m in parts["moment"])
    return pd.DataFrame({"size": [size[0]], "moment": [total.tobytes()]})


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each length of vectors, the axes in falling order of their second moment over all rows.

    What reaches the driver is one square matrix of the vectors' length."""
    parts = vectors.mapInArrow(_moments, "size int, moment binary")
    sums = parts.groupBy("size").applyInPandas(_summed, "size int, moment binary").collect()
    return {r["size"]: np.linalg.eigh(np.frombuffer(r["moment"]).reshape(r["size"], -1))[1][:, ::-1].copy() for r in sums}


def _binned(axes: dict[int, np.ndarray], width: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                chosen = batch.filter(pa.array(sizes == size))
                unit = _unit(chosen.column("embedding"))
                interval = np.floor((unit @ axes[size][:, 0]) / width).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*(chosen.column(k) for k in ("id", "label", "size", "copies")), pa.array(interval), pa.array([u.tobytes() for u in unit], pa.binary())],
                    names=["id", "label", "size", "copies", "interval", "unit"],
                )

    return run


def similar_pairs(one: np.ndarray, two: np.ndarray, axes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs of unit vectors, one of each side, whose cosine reaches ``threshold``."""
    size = one.shape[1]
    a, b = one @ axes, two @ axes
    slack = 1e-9
    start = max(1, int(size * STEPS[0]))
    # What dimensions from ``start`` on can add at most.
    rest = lambda x, k: np.linalg.norm(x[:, k:], axis=1)
    product = a[:, :start] @ b[:, :start].T
    i, j = np.nonzero(product + np.outer(rest(a, start), rest(b, start)) >= threshold - slack)
    product = product[i, j]
    for share in STEPS[1:]:
        stop = max(start, int(size * share))
        product = product + np.einsum("ij,ij->i", a[i, start:stop], b[j, start:stop])
        able = product + rest(a, stop)[i] * rest(b, stop)[j] >= threshold - slack
        i, j, product, start = i[able], j[able], product[able], stop
    exact = np.einsum("ij,ij->i", one[i], two[j]) >= threshold
    return i[exact], j[exact]


def _compared(axes: dict[int, np.ndarray], threshold: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        """Links between two tiles, or within one: for each linked vector, how many and its smallest partner so far."""
        rows = rows.sort_values(["tile", "id"], kind="stable")
        ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
        unit = np.frombuffer(b"".join(rows["unit"])).reshape(len(rows), -1)
        first = rows["tile"].to_numpy() == rows["tile_a"].to_numpy()[0]
        within = rows["tile_a"].iat[0] == rows["tile_b"].iat[0]
        left = np.flatnonzero(first)
        right = left if within else np.flatnonzero(~first)
        links, root = np.zeros(len(rows), np.int64), np.arange(len(rows))

        def top(x: int) -> int:
            while root[x] != x:
                root[x] = root[root[x]]
                x = root[x]
            return x

        for at in range(0, len(left), STRIP):
            strip = left[at : at + STRIP]
            i, j = similar_pairs(unit[strip], unit[right], axes[unit.shape[1]], threshold)
            i, j = strip[i], right[j]
            other = i != j
            i, j = i[other], j[other]
            np.add.at(links, i, copies[j])
            if not within:
                np.add.at(links, j, copies[i])
            for x, y in zip(i.tolist(), j.tolist(), strict=True):
                x, y = top(x), top(y)
                if x != y:
                    root[max(x, y)] = min(x, y)
        linked = np.flatnonzero(links)
        return pd.DataFrame({"id": ids[linked], "n": links[linked], "root": ids[[top(x) for x in linked.tolist()]]})

    return run


def near_duplicate_vectors(vectors: DataFrame, threshold: float = MIN_COSINE) -> DataFrame:
    """Links and components of ``vectors (vec_id, embedding, label)``: one row for each distinct ``vec_id``.

    Vectors of the same label and length are linked if their cosine is at least ``threshold``.
    Columns: ``vec_id``, ``n_links`` (other vectors linked), ``component_id`` (smallest linked
    ``vec_id``, directly or through others) and ``kept`` (whether that is the vector itself).
    Vectors that are null, empty or zero, hold null or non-finite values, or have no label, link
    with nothing. Of rows that repeat a ``vec_id``, the smallest by label and values counts; rows
    with a null ``vec_id`` are left out.
    """
    vectors = vectors.filter("vec_id is not null").groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(F.struct("label", "embedding")).alias("v")
    ).select("vec_id", "v.*")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = vectors.filter(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)).withColumn("size", F.size("embedding"))
    sound = sound.withColumn("label", F.col("label").cast("string"))
    named = saved(sound.withColumn("name", F.struct(F.xxhash64("label", "embedding").alias("a"), F.xxhash64("embedding", "label").alias("b"))), "vectors")
    unique = named.groupBy("name").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("size").alias("size"), F.first("embedding").alias("embedding")
    )
    unique = saved(unique, "unique")
    axes = principal_axes(unique.select("size", "embedding"))
    # The widest gap in one component between unit vectors whose cosine reaches the threshold.
    width = float(np.sqrt(2 - 2 * threshold)) + 1e-6
    held = "id long, label string, size int, copies long, interval int, unit binary"
    placed = saved(unique.select("id", "label", "size", "copies", "embedding").mapInArrow(_binned(axes, width), held), "placed")

    group = ["label", "size"]
    counts = placed.groupBy(*group, "interval").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    near = [counts.select(*group, (F.col("interval") - d).alias("interval"), F.col("tiles").alias(name)) for d, name in ((0, "own"), (1, "next"), (-1, "last"))]
    for part in near:
        placed = placed.join(part, [*group, "interval"], "left")
    number = F.pmod(F.xxhash64("id"), "own").cast("int")
    tile = lambda interval, n: F.struct(interval.alias("interval"), n.alias("number"))
    own = tile(F.col("interval"), number)
    others = lambda count, step: F.transform(
        F.when(F.col(count) > 0, F.sequence(F.lit(0), F.col(count) - 1)).otherwise(F.array().cast("array<int>")), lambda n: tile(F.col("interval") + step, n)
    )
    met = placed.withColumn("tile", own).withColumn("other", F.explode(F.concat(others("own", 0), others("next", 1), others("last", -1))))
    met = met.select(*group, "id", "copies", "unit", F.to_json("tile").alias("tile"), F.to_json(F.least("tile", "other")).alias("tile_a"), F.to_json(F.greatest("tile", "other")).alias("tile_b"))
    found = saved(met.groupBy(*group, "tile_a", "tile_b").applyInPandas(_compared(axes, threshold), "id long, n long, root long"), "found")

    links = found.groupBy("id").agg(F.sum("n").alias("n"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    classes = unique.select("name", "id", "copies").join(links, "id", "left").join(components, "id", "left")
    classes = classes.select("name", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    linked = named.select("vec_id", "name").join(classes, "name").drop("name")
    return (
        vectors.select("vec_id").join(linked, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
