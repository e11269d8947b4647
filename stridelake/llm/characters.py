"""Character n-grams of many texts at once, hashed to a fixed number of slots."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.common import map_batches, text_blocks, text_bytes

SLOTS = 1 << 16
ORDERS = (1, 2, 3)
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)


@lru_cache(maxsize=1)
def _folding() -> np.ndarray:
    """Lower-case letter of every code point, 0 for all that is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            low = letter.lower()
            table[point] = ord(low) if len(low) == 1 else point
    return table


def letters_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Folded code points of all texts, and where each text starts and ends."""
    data, offsets = text_bytes(texts)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return _folding()[points], before[offsets]


def gram_slots(letters: np.ndarray, order: int) -> np.ndarray:
    """Slot of the n-gram that starts at each letter; the array is order - 1 shorter."""
    size = max(0, len(letters) - order + 1)
    total = np.full(size, order, np.uint32)
    for k in range(order):
        total += letters[k : k + size]
        total *= _FACTORS[k]
        total ^= total >> np.uint32(15)
    return (total & np.uint32(SLOTS - 1)).astype(np.int64)


def text_slots(letters: np.ndarray, start: int, end: int) -> np.ndarray:
    """Slots of all n-grams of one text, repeats included."""
    return np.concatenate([gram_slots(letters[start:end], order) for order in ORDERS])


def slot_totals(docs: DataFrame, per_text: bool) -> tuple[np.ndarray, int]:
    """For every slot the number of texts with such an n-gram, or of n-grams; and the number of texts.

    Covers all rows of `docs(text)`. Partitions send sums, so the driver gets one row per slot.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, texts = np.zeros(SLOTS + 1, np.int64), 0
        for block in text_blocks(batches):
            letters, offsets = letters_of(block.column("text"))
            texts += len(offsets) - 1
            if not per_text:
                for order in ORDERS:
                    totals[:SLOTS] += np.bincount(gram_slots(letters, order), minlength=SLOTS)
                continue
            for start, end in zip(offsets[:-1], offsets[1:]):
                seen = np.zeros(SLOTS, bool)
                seen[text_slots(letters, start, end)] = True
                totals[:SLOTS] += seen
        totals[SLOTS] = texts
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(totals[used])], names=["slot", "n"])

    rows = map_batches(docs.select("text"), count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(SLOTS + 1, np.int64)
    totals[rows.column("slot").to_numpy()] = rows.column("n").to_numpy()
    return totals[:SLOTS], int(totals[SLOTS])
