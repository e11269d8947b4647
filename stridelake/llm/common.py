"""Shared steps of the corpus operators: staged tables and bounded blocks of text.

Text columns reach Python as Arrow batches. `text_blocks` cuts them into pieces of a few
megabytes, so the memory of a task does not depend on how long the documents are.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.session import ship_package, stage

#: Bytes of text that one vectorised step works on.
BLOCK_BYTES = 2 << 20


def give_back_memory() -> None:
    """Return freed memory of this Python worker to the machine: workers live on between tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # where the C library has it
    if trim is not None:
        trim(0)


def map_batches(df: DataFrame, function, schema: str) -> DataFrame:
    """`mapInArrow` with this package made importable on the executors, and memory given back after each task."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        give_back_memory()

    return df.mapInArrow(run, schema)


#: Bits of the membership bitmap, 16 MB at most, in pieces as long as Spark's bitmap functions build them.
_BITS, _PIECE = 1 << 27, 1 << 15


def likely_in(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Rows of `df` whose `column` may be among the same column of `keys`; none that is gets lost.

    The keys become a bitmap of fixed size, which is broadcast, so wide rows that have no part in a
    join can be dropped before they are shuffled. A fuller bitmap lets more of the others through.
    More keys than it can tell apart are joined instead.
    """
    keys = stage(keys.select(column).distinct())
    if keys.count() > _BITS // 8:
        return df.join(keys, column, "left_semi")
    return _marked(df, keys, column).where("_maybe").select(df.columns)


def without(df: DataFrame, dropped: DataFrame, column: str) -> DataFrame:
    """Rows of `df` whose `column`, never null, is not among the same column of `dropped`.

    Only rows that the bitmap of `likely_in` cannot clear are joined; the others stay where they are.
    """
    dropped = stage(dropped.select(column).distinct())
    if dropped.count() > _BITS // 8:
        return df.join(dropped, column, "left_anti")
    marked = _marked(df, dropped, column)
    rest = marked.where("_maybe").select(df.columns).join(dropped, column, "left_anti")
    return marked.where("NOT _maybe").select(df.columns).unionByName(rest.select(df.columns))


def _marked(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """`df` with `_maybe`: false where `column` is surely not among the keys."""
    place = F.pmod(F.xxhash64(column), F.lit(_BITS))
    piece, bit = F.floor(place / _PIECE), place % _PIECE
    pieces = keys.select(place.alias("_place")).groupBy(F.floor(F.col("_place") / _PIECE).alias("_piece")).agg(
        F.bitmap_construct_agg(F.col("_place") % _PIECE).alias("_bits")
    )
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce((F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2) == 1, F.lit(False))
    return df.withColumn("_piece", piece).join(F.broadcast(stage(pieces)), "_piece", "left").withColumn("_maybe", is_set)


def id_fold(column: str, folds: int):
    """Remainder of crc32 over the id as text: the same fold for the same id everywhere."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string array without copying, and the offsets of its texts (null: empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, ends - ends[0]


def text_blocks(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with at most `limit` bytes of text each, or a single longer text."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end
