"""A Merkle tree over a dataset, stored in blocks of van Emde Boas layout.

Rows are leaves, ordered within their group, and every run of `FANOUT` neighbouring nodes has a
parent. A block is an aligned subtree of at most `BLOCK_LEVELS` levels above its leaves, built by
one task and stored as one row. Inside it the top half of the levels comes first, then the bottom
subtrees one after the other, each split again in the same way, so that a path from leaf to root
touches few neighbouring pieces whatever the size of a cache line or page. The roots of the blocks
are the leaves of the next tier of blocks, up to one root for each group; the groups' roots form a
tree of their own.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stridelake.llm.common import stage
from stridelake.session import ship_package

FANOUT = 16
BLOCK_LEVELS = 3
_BLOCK = FANOUT**BLOCK_LEVELS
_DIGEST = 32


def _nodes(levels: int) -> int:
    """Nodes of a full subtree with `levels` levels above its leaves."""
    return (FANOUT ** (levels + 1) - 1) // (FANOUT - 1)


@lru_cache(maxsize=None)
def addresses(levels: int) -> tuple[np.ndarray, ...]:
    """Places of the nodes of a full subtree by height above the leaves and position in their level."""
    if levels == 0:
        return (np.zeros(1, np.int64),)
    bottom = (levels + 1) // 2  # levels of nodes in each bottom subtree; the others are the top one
    top, below = addresses(levels - bottom), addresses(bottom - 1)
    trees = FANOUT ** (levels - bottom + 1)
    offsets = _nodes(levels - bottom) + np.arange(trees) * _nodes(bottom - 1)
    return tuple((offsets[:, None] + level).ravel() for level in below) + top


def field_text(value: Column) -> Column:
    """A value as `size:value`, its size in UTF-8 bytes, or `-` for null: no two rows read the same."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(fields: list[Column]) -> Column:
    """Digest of the given values of a row."""
    return F.unhex(F.sha2(F.concat(*map(field_text, fields)).cast("binary"), 256))


def _digest(raw: bytes) -> bytes:
    """Digest of neighbouring digests, which enter it as hexadecimal text."""
    return hashlib.sha256(raw.hex().encode()).digest()


def place_leaves(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add `place`, the position of each leaf in its `tree`, and `size`, the number of the tree's leaves.

    No task holds a tree: rows are sorted by range, numbered within a range, and shifted by what
    the earlier ranges hold.
    """
    ranged = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    numbered = stage(ranged.withColumn("_at", F.monotonically_increasing_id()).withColumn("_range", F.shiftright("_at", 33)))
    ranges = numbered.groupBy("tree", "_range").agg(F.min("_at").alias("_from"), F.count("*").alias("_count"))
    earlier = Window.partitionBy("tree").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        "tree", "_range", "_from", F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_before"), F.sum("_count").over(Window.partitionBy("tree")).alias("size")
    )
    placed = numbered.join(stage(ranges), ["tree", "_range"])
    return placed.withColumn("place", F.col("_at") - F.col("_from") + F.col("_before")).drop("_at", "_range", "_from", "_before")


def _build(group: pa.Table) -> pa.Table:
    """One stored block from its leaves (tree, block, place, size, digest)."""
    place = group.column("place").to_numpy()
    order = np.argsort(place)
    held = np.frombuffer(b"".join(group.column("digest").to_pylist()), np.uint8).reshape(-1, _DIGEST)[order]
    levels = block_levels(group.column("size")[0].as_py())
    where = addresses(levels)
    nodes = np.zeros((_nodes(levels), _DIGEST), np.uint8)
    nodes[where[0][: len(held)]] = held
    for level in range(1, levels + 1):
        raw = held.tobytes()
        held = np.frombuffer(b"".join(_digest(raw[i : i + FANOUT * _DIGEST]) for i in range(0, len(raw), FANOUT * _DIGEST)), np.uint8).reshape(-1, _DIGEST)
        nodes[where[level][: len(held)]] = held
    return pa.table(
        {
            "tree": group.column("tree").slice(0, 1),
            "block": group.column("block").slice(0, 1),
            "leaves": pa.array([len(place)], pa.int64()),
            "levels": pa.array([levels], pa.int32()),
            "nodes": pa.array([nodes.tobytes()], pa.binary()),
            "digest": pa.array([held.tobytes()], pa.binary()),
        }
    )


def block_levels(size: int) -> int:
    """Levels above the leaves of a block in a tier of `size` nodes."""
    levels = 0
    while size > 1 and levels < BLOCK_LEVELS:
        size, levels = -(-size // FANOUT), levels + 1
    return levels


_BLOCKS = "tree string, block long, leaves long, levels int, nodes binary, digest binary"


def build_tiers(placed: DataFrame) -> list[DataFrame]:
    """Stored blocks of every tier for leaves (tree, place, size, digest), the leaves' tier first.

    In the last tier each tree has one block, whose digest is the root.
    """
    ship_package(placed.sparkSession)
    tiers, nodes = [], placed.select("tree", "place", "size", "digest")
    while True:
        blocks = nodes.withColumn("block", F.floor(F.col("place") / _BLOCK)).groupBy("tree", "block").applyInArrow(_build, _BLOCKS)
        tiers.append(stage(blocks))
        if not tiers[-1].where("block > 0").limit(1).count():
            return tiers
        sizes = tiers[-1].groupBy("tree").agg(F.count("*").alias("size"))
        nodes = tiers[-1].join(sizes, "tree").select("tree", F.col("block").alias("place"), "size", "digest")


def siblings(nodes: bytes, levels: int, leaves: int, place: int) -> list[tuple[int, bytes]]:
    """The runs from a leaf up to the root of its block: the node's position in each, and the run."""
    where, steps, count = addresses(levels), [], leaves
    held = np.frombuffer(nodes, np.uint8).reshape(-1, _DIGEST)
    for level in range(levels):
        start = place // FANOUT * FANOUT
        run = held[where[level][start : min(start + FANOUT, count)]]
        steps.append((place - start, run.tobytes()))
        place, count = place // FANOUT, -(-count // FANOUT)
    return steps


_PATH = "array<struct<at:int,run:binary>>"
_PATH_TYPE = pa.list_(pa.struct([("at", pa.int32()), ("run", pa.binary())]))


def _extend(leaves: pa.Table, blocks: pa.Table) -> pa.Table:
    """Paths of a block's leaves: their siblings in the block, then the block's own path."""
    if not blocks.num_rows:
        return pa.table({c: pa.array([], t) for c, t in (("tree", pa.string()), ("place", pa.int64()), ("path", _PATH_TYPE))})
    block = blocks.select(["nodes", "levels", "leaves", "path"]).to_pylist()[0]
    above = [(step["at"], step["run"]) for step in block["path"] or []]
    places = leaves.column("place").to_pylist()
    paths = [siblings(block["nodes"], block["levels"], block["leaves"], p % _BLOCK) + above for p in places]
    steps = pa.array([[{"at": at, "run": run} for at, run in path] for path in paths], _PATH_TYPE)
    return pa.table({"tree": leaves.column("tree"), "place": pa.array(places, pa.int64()), "path": steps})


def block_paths(tiers: list[DataFrame]) -> DataFrame:
    """The leaf blocks with `path`: the runs of siblings from each block's root up to its tree's root."""
    above = tiers[-1].withColumn("path", F.lit(None).cast(_PATH))
    for tier in reversed(tiers[:-1]):
        places = tier.select("tree", F.col("block").alias("place"), F.floor(F.col("block") / _BLOCK).alias("block"))
        paths = places.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(_extend, f"tree string, place long, path {_PATH}")
        above = stage(tier.join(paths.withColumnRenamed("place", "block"), ["tree", "block"]))
    return above


def fold(digest: bytes, path: list[tuple[int, bytes]]) -> bytes:
    """The root that a leaf's digest leads to along a path of sibling runs."""
    for at, run in path:
        digest = _digest(run[: at * _DIGEST] + digest + run[(at + 1) * _DIGEST :])
    return digest


def proof_digest(path: list[tuple[int, bytes]]) -> bytes:
    """Digest of all siblings on a path, in order; runs of one node have none."""
    return _digest(b"".join(run[: at * _DIGEST] + run[(at + 1) * _DIGEST :] for at, run in path))


def _prove(leaves: pa.Table, blocks: pa.Table) -> pa.Table:
    block = blocks.select(["nodes", "levels", "leaves", "path"]).to_pylist()[0]
    above = [(step["at"], step["run"]) for step in block["path"] or []]
    proofs, roots = [], []
    for place, claimed in zip(leaves.column("place").to_pylist(), leaves.column("claimed").to_pylist()):
        path = siblings(block["nodes"], block["levels"], block["leaves"], place % _BLOCK) + above
        proofs.append(proof_digest(path))
        roots.append(fold(claimed, path))
    found = leaves.select(["tree", "place"])
    return found.append_column("proof", pa.array(proofs, pa.binary())).append_column("folded_root", pa.array(roots, pa.binary()))


def verify_rows(docs: DataFrame, fields: list[str], claims: dict[str, Column], group: str = "source", order: str = "doc_id") -> DataFrame:
    """Build the manifest of `docs` and check claimed contents of its rows against the root.

    A leaf is the digest of `fields`; leaves ascend by `order` within each `group`, nulls first and
    rows that repeat an `order` by their digests. `claims` replaces fields by what is claimed to
    have been stored. Returns for every row: `order`, leaf, subroot (of its group), root (of all
    groups in byte order), proof_sha256 (digest of all siblings up to the root), folded_root
    (recomputed from the claimed row and these siblings) and verified (whether it equals root).
    Digests are lower-case hexadecimal text. An empty table gives an empty result.
    """
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(order).alias("key"),
        leaf_digest([F.col(f) for f in fields]).alias("digest"),
        leaf_digest([claims.get(f, F.col(f)) for f in fields]).alias("claimed"),
    )
    placed = stage(place_leaves(stage(leaves), ["key", "digest"]))
    tiers = build_tiers(placed)

    # The groups' roots are the leaves of one more tree.
    roots = tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest")
    groups = stage(place_leaves(roots, ["key"]))
    upper = build_tiers(groups)
    root = upper[-1].select("tree", F.col("digest").alias("root"))
    places = groups.select("tree", "place", F.floor(F.col("place") / _BLOCK).alias("block"))
    paths = places.groupBy("tree", "block").cogroup(block_paths(upper).groupBy("tree", "block")).applyInArrow(_extend, f"tree string, place long, path {_PATH}")
    group_paths = groups.join(paths, ["tree", "place"]).join(root, "tree")
    group_paths = stage(group_paths.select(F.col("key").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("path").alias("rest")))

    blocks = block_paths(tiers).join(group_paths, "tree")
    blocks = blocks.withColumn("path", F.concat(F.coalesce("path", F.array().cast(_PATH)), "rest")).drop("rest", "subroot", "root")
    asked = placed.select("tree", "place", "claimed", F.floor(F.col("place") / _BLOCK).alias("block"))
    proven = asked.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(
        _prove, "tree string, place long, proof binary, folded_root binary"
    )
    return (
        placed.join(proven, ["tree", "place"])
        .join(group_paths.select("tree", "subroot", "root"), "tree")
        .select(
            F.col("key").alias(order),
            F.lower(F.hex("digest")).alias("leaf"),
            F.lower(F.hex("subroot")).alias("subroot"),
            F.lower(F.hex("root")).alias("root"),
            F.lower(F.hex("proof")).alias("proof_sha256"),
            F.lower(F.hex("folded_root")).alias("folded_root"),
            (F.col("folded_root") == F.col("root")).alias("verified"),
        )
    )
