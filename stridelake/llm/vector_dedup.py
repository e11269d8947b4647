"""Near-duplicate embeddings by a pivot-permutation index.

A sample of the vectors serves as reference points, thinned so that no two of them are alike: a
dense group then has few points of its own, and its members name the same ones. Each vector is
described by its nearest reference points in order, and an inverted list holds, per label and
reference point, the vectors that name it. Vectors meet in the lists they share; those that
share enough points and whose cosine reaches the threshold are links. Every pair is counted in
the list of its lowest shared point only, so lists return counts and a spanning forest instead
of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.common import map_batches, stage
from stridelake.llm.components import connected_components
from stridelake.session import ship_package

SIMILAR = 0.93
#: Reference points in a description, and how many of them two vectors must share.
NEAREST = 16
SHARED = 2
MOST_PIVOTS = 1 << 16
#: A longer list is compared in pieces of about this many vectors, each pair of pieces in a group of its own.
PIECE = 1024


def _unit(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors in double precision and the rows they come from; unusable vectors are left out."""
    rows, found = [], []
    for row, vector in enumerate(vectors):
        values = vector.values.to_numpy(zero_copy_only=False).astype(float) if vector.is_valid else np.zeros(0)
        size = np.abs(values).max() if len(values) else 0.0
        if len(values) and np.isfinite(size) and size > 0:
            values = values / size
            rows.append(row)
            found.append(values / np.sqrt(values @ values))
    return np.array(rows, np.int64), found


def _apart(points: np.ndarray, closest: float) -> np.ndarray:
    """The points, in order, whose cosine with every point kept before them is below `closest`."""
    kept = points[:0]
    for start in range(0, len(points), 1024):
        block = points[start : start + 1024]
        free = np.ones(len(block), bool)
        for part in range(0, len(kept), 8192):
            free &= (block @ kept[part : part + 8192].T < closest).all(axis=1)
        block = block[free]
        near, free = block @ block.T >= closest, np.ones(len(block), bool)
        for i in range(len(block)):
            if free[i]:
                free[i + 1 :] &= ~near[i, i + 1 :]
        kept = np.concatenate([kept, block[free]])
    return kept


def _group_links(group: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links inside one list, or between two pieces of it: counts per vector and a forest."""
    if group["vec_id"].duplicated().any():
        group = group[~group.assign(unit=group["unit"].map(np.ndarray.tobytes)).duplicated(["vec_id", "unit"])]
    group = group.sort_values(["piece", "vec_id"])
    vectors, near = np.stack(group["unit"].to_numpy()), np.stack(group["near"].to_numpy())
    ids, pieces, pivot = group["vec_id"].to_numpy(), group["piece"].to_numpy(), group["pivot"].iloc[0]
    points, columns = np.unique(near, return_inverse=True)
    names = np.zeros((len(group), len(points)), np.float32)
    names[np.arange(len(group))[:, None], columns.reshape(near.shape)] = 1
    below = names[:, points < pivot]
    linked = vectors @ vectors.T >= threshold
    linked &= ids[:, None] != ids
    if group["low"].iloc[0] != group["high"].iloc[0]:
        linked &= pieces[:, None] != pieces
    linked &= names @ names.T >= min(SHARED, names[0].sum())  # a vector length may have a single point
    forest = np.arange(len(group))
    while True:
        lower = np.minimum(forest, np.where(linked, forest, len(group)).min(axis=1))
        if (lower == forest).all():
            break
        forest = lower
    counted = (linked & (below @ below.T == 0)).sum(axis=1)
    found = pd.DataFrame({"vec_id": ids, "n_links": counted, "near_id": ids[forest]})
    return found[linked.any(axis=1)]


def linked_vectors(vectors: DataFrame, threshold: float = SIMILAR, pivots: int | None = None) -> DataFrame:
    """Link vectors of equal label whose cosine is at least `threshold`.

    Takes vec_id, label and embedding, other columns are ignored, and returns one row per input
    row: vec_id, n_links (other vectors linked directly), component_id (the smallest vec_id
    reachable over links, itself included) and kept (vec_id = component_id). Vectors that are null,
    empty, zero or hold null or non-finite components link with nothing, nor do those without
    label or id. Repeated rows are one vector. Where rows with one vec_id differ, each links on its own,
    and all of them get the sum of their links and one component. `pivots` is the size of the sample that
    reference points are taken from, by default eight times the square root of the number of vectors
    and at most 65,536; the points are sent to all executors.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("embedding"))
    usable = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(
        ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("embedding", lambda x: x != 0)
    )
    if pivots is None:
        pivots = min(MOST_PIVOTS, 8 * math.isqrt(usable.count()) + NEAREST)
    chosen = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("embedding").toArrow().column(0)
    by_size: dict[int, list[np.ndarray]] = {}
    for vector in _unit(chosen)[1]:
        by_size.setdefault(len(vector), []).append(vector)
    # Points closer than the square of the threshold would split a group that has links between them.
    points = {size: _apart(np.stack(found).astype(np.float32), threshold**2) for size, found in by_size.items()}
    shared = spark.sparkContext.broadcast(points)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                rows, found = _unit(part.column("embedding"))
                near = []
                for unit in _stacks(found):
                    points = shared.value.get(unit.shape[1], np.zeros((1, unit.shape[1]), np.float32))
                    order = np.argsort(-(unit.astype(np.float32) @ points.T), axis=1, kind="stable")[:, :NEAREST]
                    near += list(np.pad(order, ((0, 0), (0, NEAREST - order.shape[1])), mode="edge").astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id").take(pa.array(rows)), part.column("label").take(pa.array(rows)), pa.array(found, pa.list_(pa.float64())), pa.array(near, pa.list_(pa.int32()))],
                    names=["vec_id", "label", "unit", "near"],
                )

    label = vectors.schema["label"].dataType.simpleString()
    described = map_batches(usable, describe, f"vec_id long, label {label}, unit array<double>, near array<int>")
    described = stage(described.withColumn("row", F.monotonically_increasing_id()))
    lists = described.select("row", "vec_id", "label", F.size("unit").alias("width"), F.explode(F.array_distinct("near")).alias("pivot"))
    keys = ["label", "width", "pivot"]
    sizes = lists.groupBy(keys).count().where("count > 1").withColumn("parts", F.ceil(F.col("count") / PIECE).cast("int")).drop("count")
    piece = F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")
    placed = lists.join(sizes, keys).withColumn("piece", piece).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    placed = placed.select(*keys, "row", "piece", F.least("piece", "other").alias("low"), F.greatest("piece", "other").alias("high"))
    groups = placed.join(described.select("row", "vec_id", "unit", "near"), "row").groupBy(*keys, "low", "high")
    found = stage(groups.applyInPandas(lambda group: _group_links(group, threshold), "vec_id long, n_links long, near_id long"))
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    joined = connected_components(found.select(F.col("vec_id").alias("a"), F.col("near_id").alias("b")))
    component = F.coalesce("component", "vec_id")
    return (
        vectors.select("vec_id")
        .join(counts, "vec_id", "left")
        .join(joined.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))
    )


def _stacks(vectors: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Runs of vectors of equal length as matrices, in their order."""
    start = 0
    for end in range(1, len(vectors) + 1):
        if end == len(vectors) or len(vectors[end]) != len(vectors[start]):
            yield np.stack(vectors[start:end])
            start = end
