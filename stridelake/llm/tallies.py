"""Fingerprints counted over a whole corpus, by hash partition and without a row for each.

A fingerprint is cut to a slot: the number of its hash partition and a key of 32 bits. Tasks count
the slots of a few million fingerprints at a time and send each partition one packed row. What the
partitions choose comes back as a bitmap of fixed size, which every task can hold. Slots may clash,
so a choice can hold too much but never too little; exact names have to follow.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.common import map_batches, text_blocks
from stridelake.llm.words import mix

#: Text per hash partition, about, which bounds what one group holds.
PARTITION_BYTES = 2 << 20
#: Slots that a task counts before it sends them on.
HELD_SLOTS = 4 << 20
#: Bits of the bitmap of chosen slots; 16 MB, however large the corpus is.
BITMAP_BITS = 1 << 27
_PIECE = 1 << 15

Tally = tuple[np.ndarray, np.ndarray]


def partition_bits(docs: DataFrame) -> int:
    """How many bits number the hash partitions for the texts of `docs`."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(4, (size // PARTITION_BYTES).bit_length())


def slots_of(codes: np.ndarray, bits: int) -> np.ndarray:
    """Hash partition and key of fingerprints, as one number of `bits` + 32 bits."""
    return codes >> np.uint64(32 - bits)


def merged(keys: np.ndarray, counts: np.ndarray) -> Tally:
    """The distinct keys, sorted, with their summed counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
    return keys[starts], np.add.reduceat(counts[order], starts) if len(keys) else counts


def _packed(slots: list[np.ndarray]) -> pa.RecordBatch:
    every = np.sort(np.concatenate(slots))
    starts = np.flatnonzero(np.append(True, every[1:] != every[:-1]))
    counts = np.diff(np.append(starts, len(every)))
    every = every[starts]
    part = (every >> np.uint64(32)).astype(np.int32)
    edges = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
    keys, counts = every.astype(np.uint32), np.minimum(counts, (1 << 32) - 1).astype(np.uint32)
    rows = [(keys[a:b], counts[a:b]) for a, b in zip(edges[:-1], edges[1:])]
    several = [c > 1 for _, c in rows]  # keys seen once follow those with a count
    return pa.RecordBatch.from_arrays(
        [
            pa.array(part[edges[:-1]]),
            pa.array([np.concatenate([k[s], k[~s]]).tobytes() for (k, _), s in zip(rows, several)], pa.binary()),
            pa.array([c[s].tobytes() for (_, c), s in zip(rows, several)], pa.binary()),
        ],
        names=["part", "keys", "counts"],
    )


def chosen_places(
    docs: DataFrame, slots: Callable[[pa.RecordBatch], np.ndarray], choose: Callable[[Iterator[Tally], int], np.ndarray]
) -> np.ndarray:
    """Bitmap of the slots that `choose` takes of all that `slots` finds in blocks of `docs`.

    `choose` gets the tallies of one hash partition, which may repeat keys, and their total count.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for block in text_blocks(batches):
            held.append(slots(block))
            size += len(held[-1])
            if size > HELD_SLOTS:
                yield _packed(held)
                held, size = [], 0
        if size:
            yield _packed(held)

    def pick(group: pa.Table) -> pa.Table:
        tallies, mass = [], 0
        for keys, counts in zip(group.column("keys").to_pylist(), group.column("counts").to_pylist()):
            keys, several = np.frombuffer(keys, np.uint32), np.frombuffer(counts, np.uint32)
            counts = np.ones(len(keys), np.int64)
            counts[: len(several)] = several
            tallies.append((keys, counts))
            mass += int(counts.sum())
        keys = choose(iter(tallies), mass).astype(np.uint64)
        places = place_of(keys | np.uint64(group.column("part")[0].as_py()) << np.uint64(32))
        return pa.table({"place": places.astype(np.int64)})

    packed = map_batches(docs, count, "part int, keys binary, counts binary")
    places = packed.groupBy("part").applyInArrow(pick, "place long")
    pieces = places.groupBy(F.floor(F.col("place") / _PIECE).alias("piece")).agg(F.bitmap_construct_agg(F.col("place") % _PIECE).alias("bits"))
    bitmap = np.zeros((BITMAP_BITS // _PIECE, _PIECE // 8), np.uint8)
    for piece, bits in pieces.toLocalIterator():
        bitmap[piece] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def place_of(slots: np.ndarray) -> np.ndarray:
    return mix(slots) % np.uint64(BITMAP_BITS)


def holds(bitmap: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Which of the slots are among the chosen ones; a few others pass too."""
    places = place_of(slots)
    return (bitmap[(places >> np.uint64(3)).astype(np.int64)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 == 1
