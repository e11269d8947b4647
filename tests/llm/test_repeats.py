"""Repeated passages against a brute-force search of all windows."""

import hashlib
import random
import re

import numpy as np

from stridelake.llm.substring_dedup import anchors, strip_repeats
from stridelake.llm.words import joined


def stripped(rows, window):
    """Words that stay of every row, by comparing all windows of all rows."""
    words = [re.findall("[^\x20\x09-\x0d]+", text or "") for _, text in rows]
    origin = {}
    for (doc, _), found in zip(rows, words):
        for at in range(len(found) - window + 1 if doc is not None else 0):
            key = tuple(found[at : at + window])
            origin[key] = min(doc, origin.get(key, doc))
    for (doc, _), found in zip(rows, words):
        gone = set()
        for at in range(len(found) - window + 1 if doc is not None else 0):
            if origin[tuple(found[at : at + window])] < doc:
                gone.update(range(at, at + window))
        kept = " ".join(w for i, w in enumerate(found) if i not in gone)
        yield doc, len(found), len(gone), hashlib.sha256(kept.encode()).hexdigest()


def made_up_rows():
    """Random words with planted passages, runs of one word, copies, and rows that repeat or lack an id."""
    random.seed(13)
    passages = [random.choices("abcdefgh", k=n) for n in (13, 14, 20, 60)] + [["x"] * 15, ["x", "y"] * 9, ["z"] * 12]
    rows = []
    for doc in range(120):
        parts = [random.choices("abcdefghijk", k=random.randint(0, 20)) for _ in range(4)]
        parts[1:1] = random.choices(passages, k=2)
        rows.append((doc, random.choice([" ", "\n", "\t "]).join(w for p in parts for w in p)))
    rows += [(500, rows[3][1]), (501, rows[3][1] + " end"), (7, rows[8][1]), (7, rows[9][1]), (9, rows[9][1]), (None, rows[5][1])]
    rows += [(600, None), (601, ""), (602, " \n"), (603, "é " * 40), (604, "é " * 30), (605, "A b " * 8_000), (606, "b A " * 9)]
    return rows


def test_repeated_passages_match_brute_force(spark):
    rows = made_up_rows()
    table = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, tag string, first int").repartition(5)
    found = [tuple(r) for r in strip_repeats(table).select("doc_id", "n_words", "n_removed", "kept_sha256").collect()]
    assert sorted(found, key=str) == sorted(stripped(rows, 13), key=str)
    assert strip_repeats(table.where("false")).count() == 0


def test_equal_windows_pick_equal_symbols():
    rng = np.random.default_rng(4)
    codes = rng.integers(1, 4, 3_000).astype(np.uint64)
    codes[500:560] = 1  # a run
    offsets = np.array([0, 0, 5, 900, 2_000, 3_000])
    first, names, _ = anchors(joined(codes, codes), offsets, 7)
    assert len(first) == sum(max(0, b - a - 6) for a, b in zip(offsets[:-1], offsets[1:]))
    seen = {}
    for at, name in zip(first.tolist(), names.tolist()):
        assert seen.setdefault(tuple(codes[at : at + 7].tolist()), name) == name
