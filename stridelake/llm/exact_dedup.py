"""Exact duplicates by counting quotient filters.

Each partition turns its texts into 64-bit fingerprints and keeps them as a counting quotient
filter: the high bits (the quotient) name a slot run, and a run holds the sorted remainders with
their counts. Runs of the same quotients from different partitions merge without loss by their
sorted remainders. Only texts whose fingerprint is counted more than once are compared byte by
byte; all others are proven unique without moving.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.common import likely_in, map_batches, stage, text_blocks, text_bytes
from stridelake.llm.words import ascii_folded

#: Slot runs travel in this many ranges of quotients.
RANGE_BITS = 12
REMAINDER_BITS = 64 - RANGE_BITS


def _folded(texts: pa.Array) -> list[bytes]:
    """The bytes of every text with A-Z lower-cased; null counts as empty."""
    data, offsets = text_bytes(texts)
    raw, ends = ascii_folded(data).tobytes(), offsets.tolist()
    return [raw[a:b] for a, b in zip(ends, ends[1:])]


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        texts = _folded(block.column("text"))
        codes = np.array([xxhash.xxh3_64_intdigest(t) for t in texts], np.uint64)
        digests = pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string())
        yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(codes.view(np.int64)), digests], names=["doc_id", "code", "text_sha256"])


def _coded_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        texts = _folded(block.column("text"))
        codes = np.array([xxhash.xxh3_64_intdigest(t) for t in texts], np.uint64)
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id"), pa.array(codes.view(np.int64)), pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "code", "text"]
        )


def _runs(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct fingerprints with summed counts: the lossless merge of filters."""
    distinct, at = np.unique(codes, return_inverse=True)
    return distinct, np.bincount(at, weights=counts, minlength=len(distinct)).astype(np.int64)


def _filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One counting quotient filter per partition, a row per range of quotients."""
    held = (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    for batch in batches:
        codes = batch.column("code").to_numpy(zero_copy_only=False).view(np.uint64)
        held = _runs(np.concatenate([held[0], codes]), np.concatenate([held[1], np.ones(len(codes), np.int64)]))
    codes, counts = held
    if not len(codes):
        return
    quotients = (codes >> np.uint64(REMAINDER_BITS)).astype(np.int32)
    remainders = (codes & np.uint64((1 << REMAINDER_BITS) - 1)).astype(np.int64)
    starts = np.flatnonzero(np.diff(quotients, prepend=-1)).astype(np.int32)
    ends = np.append(starts, len(codes)).astype(np.int32)
    yield pa.RecordBatch.from_arrays(
        [pa.array(quotients[starts]), pa.ListArray.from_arrays(ends, remainders), pa.ListArray.from_arrays(ends, counts)],
        names=["quotient", "remainders", "counts"],
    )


def _repeated(table: pa.Table) -> pa.Table:
    """Fingerprints that the merged filters of one range of quotients count more than once."""
    remainders, counts = (pc.list_flatten(table.column(c)).to_numpy() for c in ("remainders", "counts"))
    codes, counts = _runs(remainders.astype(np.uint64), counts)
    high = np.uint64(table.column("quotient")[0].as_py()) << np.uint64(REMAINDER_BITS)
    return pa.table({"code": (codes[counts > 1] | high).view(np.int64)})


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are identical after lower-casing A-Z; null counts as empty.

    Takes doc_id and text, other columns are ignored, and returns one row per input row: doc_id,
    keep_id (the largest doc_id of the group), group_size, kept (doc_id = keep_id) and
    text_sha256 of the lower-cased text. Rows without doc_id are counted in their group and kept
    only where the whole group has none.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    marks = stage(map_batches(docs, _fingerprints, "doc_id long, code long, text_sha256 string"))
    filters = map_batches(marks.select("code"), _filters, "quotient int, remainders array<long>, counts array<long>")
    repeated = stage(filters.groupBy("quotient").applyInArrow(_repeated, "code long"))

    # Grouping by the text itself compares bytes; copies collapse before they are shuffled.
    suspects = likely_in(map_batches(docs, _coded_texts, "doc_id long, code long, text string"), repeated, "code")
    groups = suspects.groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = stage(groups.select(F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"), "keep_id", "group_size"))
    keep = F.coalesce("keep_id", "doc_id")
    return marks.join(groups, "text_sha256", "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
    )
