"""Passages repeated across documents, found by recompression.

Texts are parsed in rounds. The first names runs of equal words; each further one splits all names
into left and right ones and names every pair of a left and a right neighbour anew. A name follows
from its content alone, so tasks agree on it without a shared table, and a symbol depends on few
words around it: equal passages have equal symbols inside. Every window of words picks the highest
symbols that lie, with all they depend on, inside the window. Where two windows are equal, so are the
symbols they pick; a window whose symbols are found once in the corpus is therefore unique. Only the
others get full names of 96 bits, which are compared over all documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.common import likely_in, map_batches, stage, text_blocks, text_bytes
from stridelake.llm.tallies import chosen_places, holds, merged, partition_bits, slots_of
from stridelake.llm.words import joined, mix, span_codes, spans

WINDOW = 13
ROUNDS = 4


class Symbols(NamedTuple):
    """Neighbouring symbols of a sequence; each depends on the words from `low` up to `high`."""

    names: np.ndarray
    low: np.ndarray
    high: np.ndarray
    wall: np.ndarray  # ends of documents, which nothing is joined with


def _runs(at: Symbols) -> Symbols:
    """Runs of equal symbols become one; that a run ends shows in its neighbours."""
    same = (at.names[1:] == at.names[:-1]) & ~at.wall[1:] & ~at.wall[:-1]
    first = np.flatnonzero(np.append(True, ~same))
    last = np.append(first[1:], len(at.names)) - 1
    size = (last - first + 1).astype(np.uint64)
    names = np.where(size > 1, joined(at.names[first], size), at.names[first])
    low, high = at.low[np.maximum(first - 1, 0)], at.high[np.minimum(last + 1, len(at.names) - 1)]
    wall = at.wall[first]
    return Symbols(names, np.where(wall, at.low[first], low), np.where(wall, at.high[first], high), wall)


def _pairs(at: Symbols, round_no: int) -> Symbols:
    """Every left symbol before a right one becomes a pair with it."""
    right = (mix(at.names + np.uint64(round_no)) & np.uint64(1)).astype(bool) & ~at.wall
    left = ~right & ~at.wall
    first = np.flatnonzero(left[:-1] & right[1:])
    names, low, high = at.names.copy(), at.low.copy(), at.high.copy()
    names[first] = joined(at.names[first], at.names[first + 1])
    # A left symbol alone shows what follows it, a right one what precedes it.
    np.copyto(low[1:], at.low[:-1], where=right[1:])
    np.copyto(high[:-1], at.high[1:], where=left[:-1])
    stay = np.ones(len(names), bool)
    stay[first + 1] = False
    return Symbols(names[stay], low[stay], high[stay], at.wall[stay])


def anchors(codes: np.ndarray, offsets: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window of each text: its first word, the name of its symbols, and whether they are
    others than those of the window before it.

    Text i owns the words codes[offsets[i]:offsets[i + 1]]. Windows with equal words have equal names.
    """
    texts = len(offsets) - 1
    walls = offsets + np.arange(texts + 1)  # before, between and after the texts
    spaced = np.zeros(len(codes) + texts + 1, np.uint64)
    wall = np.zeros(len(spaced), bool)
    wall[walls] = True
    spaced[~wall] = codes
    places = np.arange(len(spaced), dtype=np.int32)
    at = Symbols(spaced, places, places + 1, wall)
    windows = [np.arange(a, b) for a, b in zip(walls[:-1] + 1, walls[1:] - window + 1) if a < b]
    if not windows:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool)
    starts = np.concatenate(windows)
    levels = [at, _runs(at)]
    for round_no in range(1, ROUNDS + 1):
        levels.append(_pairs(levels[-1], round_no))
    names, places = np.zeros(len(starts), np.uint64), np.zeros(len(starts), np.int64)
    missing = np.arange(len(starts))
    for height, level in reversed(list(enumerate(levels))):
        # Symbols that depend on nothing before the window, up to those that depend on nothing after it.
        first = np.append(0, np.cumsum(np.bincount(level.low, minlength=len(spaced) + 1)))[starts[missing]]
        last = np.cumsum(np.bincount(level.high, minlength=len(spaced) + 1))[starts[missing] + window]
        inside = last - first >= (2 if height else 1)
        first, last, found = first[inside], last[inside], missing[inside]
        total = np.append(np.uint64(0), np.cumsum(mix(level.names)))
        names[found] = mix(total[last] - total[first] + (last - first).astype(np.uint64))
        places[found] = ((first * window + last - first) * len(levels)) + height
        missing = missing[~inside]
        if not len(missing):
            break
    return starts - np.searchsorted(walls, starts), names, np.append(True, places[1:] != places[:-1])


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the texts, first and past-the-end byte of every word, and the words' offsets by text."""
    data, offsets = text_bytes(texts)
    starts, ends = spans(data, offsets)
    return data, starts, ends, np.searchsorted(starts, offsets)


def window_names(codes: np.ndarray, starts: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Fingerprints of `window` words from each of `starts` on, put together from powers of two."""
    names, at, powers, width = None, starts, codes, 1
    while width <= window:
        if window & width:
            names = powers[at] if names is None else joined(names, powers[at])
            at = at + width
        powers = joined(powers[:-width], powers[width:]) if len(powers) > width else powers
        width *= 2
    return names


def _slots(bits: int, window: int):
    def slots(block: pa.RecordBatch) -> np.ndarray:
        data, starts, ends, offsets = _words(block.column("text"))
        _, names, fresh = anchors(span_codes(data, starts, ends), offsets, window)
        return slots_of(names[fresh], bits)

    return slots


def _repeated(tallies, mass: int) -> np.ndarray:
    keys, counts = (np.concatenate(x) for x in zip(*tallies))
    keys, counts = merged(keys, counts)
    return keys[counts > 1]


def _named_windows(shared, bits: int, window: int):
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = shared.value
        for block in text_blocks(batches):
            data, starts, ends, offsets = _words(block.column("text"))
            codes = span_codes(data, starts, ends)
            first, names, _ = anchors(codes, offsets, window)
            first = first[holds(bitmap, slots_of(names, bits))]
            text = np.searchsorted(offsets, first, side="right") - 1
            text_row = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id").take(text_row),
                    block.column("tag").take(text_row),
                    pa.array((first - offsets[text]).astype(np.int32)),
                    pa.array(window_names(codes, first, window).view(np.int64)),
                    pa.array(window_names(span_codes(data, starts, ends, seed=1), first, window).astype(np.uint32).view(np.int32)),
                ],
                names=["doc_id", "tag", "at", "name", "name2"],
            )

    return name


def _spaced(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The given words with a space after each, and where each ends."""
    sizes = ends - starts + 1
    to = np.cumsum(sizes)
    if not len(to):
        return b"", to
    text = data[np.minimum(np.repeat(starts - to + sizes, sizes) + np.arange(to[-1]), len(data) - 1)]
    text[to - 1] = 32
    return text.tobytes(), to


def _stripped(window: int):
    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            data, starts, ends, offsets = _words(block.column("text"))
            found = block.column("windows")
            at = np.repeat(offsets[:-1], found.value_lengths().fill_null(0)) + found.flatten().to_numpy(zero_copy_only=False)
            gone = np.bincount(at, minlength=len(starts) + 1) - np.bincount(at + window, minlength=len(starts) + 1)
            stay = np.cumsum(gone)[:-1] == 0
            left = np.append(0, np.cumsum(stay))[offsets]  # words that stay before each text
            text, to = _spaced(data, starts[stay], ends[stay])
            edges = np.append(0, to)[left].tolist()
            digests = [hashlib.sha256(text[a : max(a, b - 1)]).hexdigest() for a, b in zip(edges, edges[1:])]
            sizes = np.diff(offsets)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), block.column("tag"), pa.array(sizes), pa.array(sizes - np.diff(left)), pa.array(digests, pa.string())],
                names=["doc_id", "tag", "n_words", "n_removed", "kept_sha256"],
            )

    return strip


def strip_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove the words of every passage that a document with a smaller doc_id has too.

    A window is `window` neighbouring words of one text, compared byte by byte in its words; each
    word that lies in a window also found in a smaller doc_id goes. Takes doc_id and text, other
    columns are ignored, and returns one row per input row: doc_id, n_words, n_removed and
    kept_sha256, the digest of the words that stay, joined by single spaces. Null and blank texts
    have no words. Rows that share a doc_id are judged each on its own and take nothing from each
    other. Rows without doc_id neither lose words nor take them from others.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("tag", F.xxhash64("text"))
    strip = _stripped(window)
    columns = "doc_id long, tag long, n_words long, n_removed long, kept_sha256 string"
    whole = stage(map_batches(docs.withColumn("windows", F.lit(None).cast("array<int>")), strip, columns))

    # Of documents with the same words the first one speaks for all; the others lose every word.
    first = stage(whole.where(F.col("n_words") >= window).groupBy("kept_sha256").agg(F.min("doc_id").alias("first")).where("first IS NOT NULL"))
    texts = likely_in(docs.where("doc_id IS NOT NULL"), first.select(F.col("first").alias("doc_id")), "doc_id")

    bits = partition_bits(docs)
    shared = docs.sparkSession.sparkContext.broadcast(chosen_places(texts, _slots(bits, window), _repeated))
    windows = map_batches(texts, _named_windows(shared, bits, window), "doc_id long, tag long, at int, name long, name2 int")
    origins = windows.groupBy("name", "name2").agg(F.min("doc_id").alias("origin"), F.max("doc_id").alias("last")).where("origin < last").drop("last")
    repeats = windows.join(origins, ["name", "name2"]).where("doc_id > origin")
    places = stage(repeats.groupBy("doc_id", "tag").agg(F.collect_list("at").alias("windows")))
    changed = stage(map_batches(likely_in(docs, places, "doc_id").join(places, ["doc_id", "tag"]), strip, columns))
    shared.destroy()

    changed = changed.select("doc_id", "tag", F.col("n_removed").alias("gone"), F.col("kept_sha256").alias("left")).distinct()
    copied = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))
    return (
        whole.join(first, "kept_sha256", "left")
        .join(changed, ["doc_id", "tag"], "left")
        .select(
            "doc_id",
            "n_words",
            F.when(copied, F.col("n_words")).otherwise(F.coalesce("gone", F.lit(0))).cast("long").alias("n_removed"),
            F.when(copied, F.lit(hashlib.sha256(b"").hexdigest())).otherwise(F.coalesce("left", "kept_sha256")).alias("kept_sha256"),
        )
    )
