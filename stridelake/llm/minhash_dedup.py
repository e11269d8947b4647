"""Near-duplicate documents by circulant MinHash.

A first permutation sends each shingle to a place in a circle of `CIRCLE` places. All signature
coordinates come from one second permutation, read from that place on: coordinate k is the least
value found k places further over all shingles. The coordinates of one shingle are therefore
neighbours in memory, and a signature is a minimum over rows of one table.

Bands of coordinates put documents into buckets, `link_buckets` chooses pairs, the signatures
drop pairs that are far from the threshold, and the full shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.llm.buckets import link_buckets
from stridelake.llm.common import give_back_memory, likely_in, map_batches, stage, text_blocks
from stridelake.llm.words import mix, shingles_of, words_of

SIMILAR_PERCENT = 75
CIRCLE = 1 << 22
BANDS = 20
BAND_ROWS = 4
COORDINATES = BANDS * BAND_ROWS
#: A pair at the threshold agrees on 60 of 80 coordinates, give or take 3.9; four deviations are allowed.
AGREEING = 44
_ROWS_AT_ONCE = 1 << 14
#: Texts of a large bucket that one task compares with as many others, their shingles, and shingles at a time.
PIECE = 512
PIECE_SHINGLES = 1 << 19
_COLUMNS = 4096


@lru_cache(maxsize=1)
def _circle() -> np.ndarray:
    places = np.random.default_rng(20240229).permutation(CIRCLE).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([places, places[:COORDINATES]]), COORDINATES)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The MinHash coordinates of one non-empty set of shingle fingerprints."""
    at, circle = (mix(shingles) % np.uint64(CIRCLE)).astype(np.int64), _circle()
    parts = [circle[at[i : i + _ROWS_AT_ONCE]].min(axis=0) for i in range(0, len(at), _ROWS_AT_ONCE)]
    return np.minimum.reduce(parts)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weights = mix(np.arange(1, BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    band = mix(np.arange(100, 100 + BANDS, dtype=np.uint64))
    for block in text_blocks(batches):
        sets = shingles_of(words_of(block.column("text")))
        full = np.array([len(s) > 0 for s in sets], bool)
        signs = np.zeros((len(sets), COORDINATES), np.uint64)
        for row in np.flatnonzero(full):
            signs[row] = signature(sets[row])
        keys = mix((signs.reshape(-1, BANDS, BAND_ROWS) * weights).sum(axis=2, dtype=np.uint64) + band).view(np.int64)
        short = np.ascontiguousarray(signs.astype(np.uint8))
        yield pa.RecordBatch.from_arrays(
            [
                block.column("doc_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([int(mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                pa.array([int(mix(s ^ weights[0]).sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.ravel()),
                pa.array([row.tobytes() for row in short], pa.binary()),
            ],
            names=["doc_id", "n_shingles", "low", "high", "bands", "signature"],
        )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        sets = shingles_of(words_of(block.column("text")))
        ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
        values = np.concatenate(sets).view(np.int64)
        yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.ListArray.from_arrays(ends, values)], names=["doc_id", "shingles"])


def _agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, COORDINATES) for c in ("left", "right"))
        yield batch.select(["a", "b"]).filter(pa.array((left == right).sum(axis=1) >= AGREEING))


def _partners(group: pa.Table) -> pa.Table:
    """Rows of a piece that may be linked with one of another component, by their signatures.

    A pair that shares several buckets counts only in the first one that it shares.
    """
    outside = group.column("outside").to_numpy(zero_copy_only=False)
    signs = np.frombuffer(b"".join(group.column("signature").to_pylist()), np.uint8).reshape(-1, COORDINATES)
    bands = group.column("bands").combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
    component = group.column("component").to_numpy()
    agreeing = np.zeros((int(outside.sum()), int((~outside).sum())), np.uint8)
    for coordinate in range(COORDINATES):
        agreeing += signs[outside, coordinate][:, None] == signs[~outside, coordinate]
    likely = (agreeing >= AGREEING) & (component[outside][:, None] != component[~outside])
    for band in range(int(np.flatnonzero(bands[0] == group.column("bucket")[0].as_py())[0])):
        likely &= bands[outside, band][:, None] != bands[~outside, band]
    involved = np.zeros(len(outside), bool)
    involved[outside], involved[~outside] = likely.any(axis=1), likely.any(axis=0)
    give_back_memory()
    return group.select(["bucket", "node", "rows", "columns", "outside"]).filter(pa.array(involved))


def _set_links(group: pa.Table, percent: int) -> pa.Table:
    """Compare the full sets of the rows marked `outside` with all others of a piece: a forest of the links."""
    ids, sets = group.column("node").to_numpy(), group.column("shingles").combine_chunks()
    outside = group.column("outside").to_numpy(zero_copy_only=False)
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    codes, rows = sets.flatten().to_numpy(), np.repeat(np.arange(len(ids)), sizes)
    # Only what is on both sides can be in an intersection.
    order = np.argsort(codes, kind="stable")
    codes, rows = codes[order], rows[order]
    starts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
    runs = np.diff(np.append(starts, len(codes)))
    asked = np.add.reduceat(outside[rows].astype(np.int64), starts)
    shared = (asked > 0) & (asked < runs)
    column = np.repeat(np.where(shared, np.cumsum(shared) - 1, -1), runs)
    rows, column = rows[column >= 0], column[column >= 0]
    place = np.where(outside, np.cumsum(outside), np.cumsum(~outside)) - 1
    common = np.zeros((int(outside.sum()), int((~outside).sum())), np.float32)
    for start in range(0, int(shared.sum()), _COLUMNS):
        a, b = np.searchsorted(column, [start, start + _COLUMNS])
        left, right = np.zeros((common.shape[0], _COLUMNS), np.float32), np.zeros((common.shape[1], _COLUMNS), np.float32)
        for side, holds in ((outside, left), (~outside, right)):
            of = side[rows[a:b]]
            holds[place[rows[a:b][of]], column[a:b][of] - start] = 1
        common += left @ right.T
    linked = 100 * common >= percent * (sizes[outside][:, None] + sizes[~outside] - common)
    low, high = ids[outside], ids[~outside]
    nearest, tree = linked.argmax(axis=1), np.arange(len(high))
    while linked.any():  # the least place that each text of the other side is connected with
        met = np.where(linked, tree, len(high)).min(axis=1)
        lower = np.minimum(tree, np.where(linked, met[:, None], len(high)).min(axis=0))
        if (lower == tree).all():
            break
        tree = lower
    some, moved = linked.any(axis=1), tree != np.arange(len(high))
    return pa.table({"a": np.append(low[some], high[moved]), "b": np.append(high[nearest[some]], high[tree[moved]])})


def near_duplicates(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of `percent` or more.

    Takes doc_id and text, other columns are ignored, and returns one row per input row:
    doc_id, n_shingles, component_id (the smallest doc_id reachable over links, itself included)
    and kept (doc_id = component_id). Null or blank texts link with nothing. Rows that share a
    doc_id count as one document. A row without doc_id links with nothing, has no component_id and
    is kept. The signature filter suits thresholds from 75 up.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stage(
        map_batches(docs, _sketches, "doc_id long, n_shingles long, low long, high long, bands array<long>, signature binary")
    )
    # Documents with equal sets form a class; its smallest id stands for it from here on.
    named = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stage(
        named.groupBy("low", "high").agg(F.min(F.struct("doc_id", "n_shingles", "bands", "signature")).alias("x")).select("low", "high", "x.*")
    )
    signs = classes.select("doc_id", "n_shingles", "signature")

    def confirm(pairs: DataFrame) -> DataFrame:
        sized = (
            pairs.join(signs.toDF("a", "n_a", "left"), "a")
            .join(signs.toDF("b", "n_b", "right"), "b")
            .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
        )
        likely = stage(map_batches(sized.select("a", "b", "left", "right"), _agreeing, "a long, b long"))
        asked = likely.select(F.explode(F.array("a", "b")).alias("doc_id"))
        sets = stage(map_batches(likely_in(docs, asked, "doc_id"), _shingle_sets, "doc_id long, shingles array<long>"))
        common = F.size(F.array_intersect("s", "t"))
        return (
            likely.join(sets.toDF("a", "s"), "a")
            .join(sets.toDF("b", "t"), "b")
            .where(100 * common >= percent * (F.size("s") + F.size("t") - common))
            .select("a", "b")
        )

    def compare(members: DataFrame) -> DataFrame:
        # The largest component of a bucket needs no comparison within itself, only with all outside of it.
        sized = members.join(signs.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
        largest = sized.groupBy("bucket", "component").agg(F.count("*").alias("size"))
        largest = largest.groupBy("bucket").agg(F.max(F.struct("size", "component"))["component"].alias("largest"))
        marked = stage(sized.join(largest, "bucket").select("bucket", "node", "component", "n_shingles", (F.col("component") != F.col("largest")).alias("outside")))

        def pieces(of: Column, name: str) -> Column:
            texts, shingles = F.count_if(of), F.sum(F.when(of, F.col("n_shingles")).otherwise(0))
            return F.greatest(F.ceil(texts / PIECE), F.ceil(shingles / PIECE_SHINGLES), F.lit(1)).cast("int").alias(name)

        parts = stage(marked.groupBy("bucket").agg(pieces(F.col("outside"), "rows"), pieces(F.lit(True), "columns")))
        placed = marked.join(parts, "bucket")

        def side(of: DataFrame, own: str, other: str, outside: bool) -> DataFrame:
            part = F.pmod(F.xxhash64("node"), F.col(own)).cast("int").alias(own)
            every = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)
            return of.select("bucket", "node", "component", part, every).withColumn("outside", F.lit(outside))

        both = side(placed.where("outside"), "rows", "columns", True).unionByName(side(placed, "columns", "rows", False))
        # Signatures first: they are short, and few texts of a bucket have a likely partner outside their component.
        # Without the explicit keys Spark would reuse the partitioning by bucket and compare a whole bucket in one task.
        signed = both.join(classes.select(F.col("doc_id").alias("node"), "signature", "bands"), "node").repartition("bucket", "rows", "columns")
        piece = "bucket long, node long, rows int, columns int, outside boolean"
        partners = stage(signed.groupBy("bucket", "rows", "columns").applyInArrow(_partners, piece))
        asked = partners.select(F.col("node").alias("doc_id"))
        sets = stage(map_batches(likely_in(docs, asked, "doc_id"), _shingle_sets, "doc_id long, shingles array<long>"))
        grouped = partners.join(sets.toDF("node", "shingles"), "node").repartition("bucket", "rows", "columns")
        return grouped.groupBy("bucket", "rows", "columns").applyInArrow(lambda group: _set_links(group, percent), "a long, b long")

    members = classes.select(F.explode("bands").alias("bucket"), F.col("doc_id").alias("node"))
    linked = link_buckets(members, confirm, compare).withColumnRenamed("node", "doc_id")
    # Rows of one id belong together even where their texts differ, so classes that share ids meet here.
    named_classes = classes.join(linked, "doc_id", "left").select("low", "high", F.coalesce("component", "doc_id").alias("component"))
    found = sketches.join(named_classes, ["low", "high"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )
