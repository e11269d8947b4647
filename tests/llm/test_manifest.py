"""Merkle proofs against a tree built row by row."""

import hashlib
import random
from zlib import crc32

from pyspark.sql import functions as F

from stridelake.llm import manifest
from stridelake.llm.jobs import audited_documents


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root of a list of nodes and the steps (position in its run, run) of every leaf."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for leaf, place in enumerate(places):
            paths[leaf].append((place % 16, runs[place // 16]))
        places, nodes = [p // 16 for p in places], [digest(*run) for run in runs]
    return nodes[0], paths


def expected(rows):
    def leaf(row):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    built = [tree([leaf(r) for r in groups[s]]) for s in order]
    root, upper = tree([subroot for subroot, _ in built])
    for source, (subroot, paths), rest in zip(order, built, upper):
        for row, path in zip(groups[source], paths):
            text = row[4]
            if row[0] is not None and crc32(str(row[0]).encode()) % 5 == 0 and text is not None:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            folded = leaf((*row[:4], text))
            for at, run in path + rest:
                folded = digest(*run[:at], folded, *run[at + 1 :])
            proof = digest(*(d for at, run in path + rest for d in run[:at] + run[at + 1 :]))
            yield row[0], leaf(row), subroot, root, proof, folded, folded == root


def made_up_rows():
    """Sources of one, a few, exactly one block's and more leaves than a block holds, nulls and repeated ids."""
    random.seed(12)
    sizes = {"a": 1, "b": 16, "c": 17, "é": 4096, "B": 4097, "": 5, None: 300}
    rows = [(i, s, "en", 3, random.choice(["Abc", "x", "ÄA", ""])) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    return rows + [(None, "a", None, None, None), (3, "c", "en", 1, "A"), (3, "c", "en", 1, "A"), (3, "c", "en", 1, "B")]


def test_proofs_match_a_plain_tree(spark, tmp_path):
    rows = made_up_rows()
    shuffled = random.sample(rows, len(rows))
    table = spark.createDataFrame([(*r, 1) for r in shuffled], "doc_id long, source string, lang string, n_chars int, text string, tree int")
    table.repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    found = [tuple(r) for r in audited_documents(spark, str(tmp_path)).collect()]
    assert sorted(found, key=str) == sorted(expected(rows), key=str)
    assert {r[6] for r in found} == {True, False}


def test_trees_of_several_tiers_and_of_no_rows(spark):
    leaves = spark.range(70_000).select(F.lit("t").alias("tree"), "id", F.unhex(F.sha2(F.col("id").cast("string").cast("binary"), 256)).alias("digest"))
    tiers = manifest.build_tiers(manifest.place_leaves(leaves, ["id"]))
    root, _ = tree([hashlib.sha256(str(i).encode()).hexdigest() for i in range(70_000)])
    assert len(tiers) == 2 and tiers[-1].first().digest.hex() == root
    empty = spark.createDataFrame([], "doc_id long, source string, text string")
    assert manifest.verify_rows(empty, ["doc_id", "text"], {}).count() == 0


def test_subtrees_lie_together():
    """With three levels above the leaves, the top two levels of nodes come first, then each bottom subtree."""
    heights = manifest.addresses(3)
    assert sorted(a for level in heights for a in level.tolist()) == list(range(4369))
    assert sorted([*heights[3], *heights[2]]) == list(range(17))
    assert sorted([heights[1][0], *heights[0][:16]]) == list(range(17, 34))
