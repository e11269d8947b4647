"""Phrases whose words belong together, found with Misra-Gries summaries.

A first pass sends the fingerprints of all word sequences to hash partitions. Each partition keeps a
Misra-Gries summary with more counters than its total count over the threshold, so every sequence
that is frequent enough survives, whatever the order of the input. A second pass counts the
survivors by their words. Parts of a frequent phrase are at least as frequent, so these counts
hold all that the scores need.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stridelake.llm.common import map_batches, stage, text_blocks, text_bytes
from stridelake.llm.tallies import Tally, chosen_places, holds, merged, partition_bits, slots_of
from stridelake.llm.words import ascii_folded, joined, span_codes

LONGEST = 4
THRESHOLD = 30
LISTED = 2000
UNKNOWN = "und"
_SOLID = np.ones(256, bool)
_SOLID[list(b" \t.,;:!?\n\v\f\r")] = False
_BREAKS = ~_SOLID
_BREAKS[list(b" \t")] = False


def summary(tallies: Iterator[Tally], mass: int, threshold: int) -> np.ndarray:
    """Keys that may count `threshold` or more, from a Misra-Gries summary merged over the tallies.

    The summary holds more than mass / threshold counters. Taking c from all of them removes c times
    that many counts at least, so all that is ever taken from one key stays below the threshold.
    """
    capacity, taken = mass // threshold + 1, 0
    held = (np.zeros(0, np.uint32), np.zeros(0, np.int64))
    waiting, size = [], 0

    def merge(held: Tally, taken: int) -> tuple[Tally, int]:
        keys, counts = merged(*(np.concatenate(x) for x in zip(held, *waiting)))
        if len(keys) > capacity:
            cut = int(np.partition(counts, -(capacity + 1))[-(capacity + 1)])
            keys, counts, taken = keys[counts > cut], counts[counts > cut] - cut, taken + cut
        return (keys, counts), taken

    for tally in tallies:
        waiting.append(tally)
        size += len(tally[0])
        if size > capacity:
            held, taken = merge(held, taken)
            waiting, size = [], 0
    (keys, counts), taken = merge(held, taken)
    return keys[counts + taken >= threshold]


def _sequences(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Folded bytes, first and past-the-end byte of every word, its text, and for each length from one
    word up the words that start a sequence inside one piece, with the fingerprints of all sequences."""
    data, offsets = text_bytes(block.column("text"))
    data = ascii_folded(data)
    solid = _SOLID[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = np.append(False, solid[:-1]) & ~cut[:-1]
    after = np.append(solid[1:], False) & ~cut[1:]
    starts, ends = np.flatnonzero(solid & ~before), np.flatnonzero(solid & ~after) + 1
    text = np.searchsorted(offsets, starts, side="right") - 1
    piece = np.cumsum(_BREAKS[data])[starts] + text  # texts and breaks both start new pieces
    langs, which = np.unique(np.array(block.column("lang").to_pylist(), object), return_inverse=True)
    salts = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in langs], np.uint64)
    words = span_codes(data, starts, ends)
    codes = joined(salts[which[text]], words) if len(words) else words
    firsts, names = [np.arange(len(words))], [codes]
    for length in range(2, LONGEST + 1):
        codes = joined(codes[:-1], words[length - 1 :]) if len(codes) else codes
        firsts.append(np.flatnonzero(piece[: len(codes)] == piece[length - 1 :][: len(codes)]))
        names.append(codes)
    return data, starts, ends, text, firsts, names


def _slots(bits: int):
    def slots(block: pa.RecordBatch) -> np.ndarray:
        *_, firsts, names = _sequences(block)
        return slots_of(np.concatenate([n[f] for f, n in zip(firsts, names)]), bits)

    return slots


def _phrases(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, length: int) -> pa.Array:
    """The sequences of `length` words from each of `first` on, joined by single spaces."""
    sizes = np.stack([ends[first + k] - starts[first + k] + 1 for k in range(length)], axis=1).ravel()
    begins = np.stack([starts[first + k] for k in range(length)], axis=1).ravel()
    to = np.cumsum(sizes)
    raw = data[np.minimum(np.repeat(begins - to + sizes, sizes) + np.arange(to[-1]), len(data) - 1)]
    raw[to - 1] = 32
    drop = to[length - 1 :: length] - 1  # the space after each phrase
    edges = np.append(0, to[length - 1 :: length]) - np.arange(len(first) + 1)
    raw = np.delete(raw, drop)
    return pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(raw)]).cast(pa.string())


def _counted(shared, bits: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = shared.value
        for block in text_blocks(batches):
            data, starts, ends, text, firsts, names = _sequences(block)
            langs = np.array(block.column("lang").to_pylist(), object)
            places, sizes = np.unique(langs, return_inverse=True)
            totals = np.bincount(sizes[text], minlength=len(places))
            yield pa.RecordBatch.from_arrays(
                [pa.array(places, pa.string()), pa.array([None] * len(places), pa.string()), pa.array([0] * len(places), pa.int32()), pa.array(totals, pa.int64())],
                names=["lang", "phrase", "length", "count"],
            )
            for length, (first, codes) in enumerate(zip(firsts, names), 1):
                first = first[holds(bitmap, slots_of(codes[first], bits))]
                if not len(first):
                    continue
                _, at, counts = np.unique(codes[first], return_index=True, return_counts=True)
                first = first[at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(langs[text[first]], pa.string()), _phrases(data, starts, ends, first, length), pa.array(np.full(len(first), length, np.int32)), pa.array(counts, pa.int64())],
                    names=["lang", "phrase", "length", "count"],
                )

    return count


def frequent_phrases(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Stored rows (lang, phrase, length, f) of all sequences of one to four words with f >= threshold.

    A row without phrase holds the number of words of its language.
    """
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    bits = partition_bits(docs)
    shared = docs.sparkSession.sparkContext.broadcast(chosen_places(docs, _slots(bits), lambda tallies, mass: summary(tallies, mass, threshold)))
    counted = map_batches(docs, _counted(shared, bits), "lang string, phrase string, length int, count long")
    counts = counted.groupBy("lang", "phrase", "length").agg(F.sum("count").alias("f"))
    frequent = stage(counts.where((F.col("f") >= threshold) | F.col("phrase").isNull()))
    shared.destroy()
    return frequent


def _part(words: str, start, size) -> F.Column:
    return F.array_join(F.slice(words, start, size), " ")


def collocations(docs: DataFrame, threshold: int = THRESHOLD, listed: int = LISTED, swallowed_percent: int = 80) -> DataFrame:
    """The strongest phrases of two to four words in each language of `docs(lang, text)`.

    A-Z are lower-cased, punctuation and line ends part the text into pieces, and phrases lie within a
    piece. A phrase counted a times, `threshold` at least, scores floor(2,000,000 a / (l + r)) for the
    weakest of its cuts into a first part counted l times and a rest counted r times. Phrases inside a
    longer one that is counted `swallowed_percent` as often or more are dropped. Returns the first
    `listed` of each language by score, count and text: lang, rank, phrase, a, l, r, n (all words of
    the language) and score. Texts without language count as `und`; null and empty texts have no words.
    """
    frequent = frequent_phrases(docs, threshold)
    phrases = frequent.where("length > 1").withColumn("words", F.split("phrase", " "))
    known = frequent.where("phrase IS NOT NULL").select("lang", F.col("phrase").alias("part"), F.col("f").alias("part_f"))

    # Every cut looks up the counts of both its parts.
    cuts = phrases.select("lang", "phrase", F.col("f").alias("a"), "words", "length", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    parts = cuts.select(
        "lang", "phrase", "a", "k",
        F.explode(F.array(F.struct(F.lit(0).alias("rest"), _part("words", F.lit(1), F.col("k")).alias("part")),
                          F.struct(F.lit(1).alias("rest"), _part("words", F.col("k") + 1, F.col("length") - F.col("k")).alias("part")))).alias("half"),
    ).select("lang", "phrase", "a", "k", "half.*")
    halves = parts.join(known, ["lang", "part"]).groupBy("lang", "phrase", "a", "k").agg(
        F.sum(F.when(F.col("rest") == 0, F.col("part_f"))).alias("l"), F.sum(F.when(F.col("rest") == 1, F.col("part_f"))).alias("r")
    )
    score = F.expr("(cast(a AS decimal(20, 0)) * 2000000) div (cast(l AS decimal(20, 0)) + r)")
    weakest = halves.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # The most frequent longer phrase around each phrase.
    inner = F.expr("flatten(transform(sequence(2, length - 1), s -> transform(sequence(1, length - s + 1), p -> array_join(slice(words, p, s), ' '))))")
    around = phrases.where("length > 2").select("lang", F.explode(inner).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("around"))
    swallowed = F.expr(f"cast(around AS decimal(20, 0)) * 100 >= cast(a AS decimal(20, 0)) * {int(swallowed_percent)}")
    standing = weakest.join(around, ["lang", "phrase"], "left").where(~F.coalesce(swallowed, F.lit(False)))

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = standing.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= listed)
    totals = frequent.where("phrase IS NULL").select("lang", F.col("f").alias("n"))
    return ranked.join(F.broadcast(totals), "lang").select(  # a row per language
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
