"""Words and word shingles of many texts at once, as 64-bit fingerprints.

A word is a run of bytes other than space and the control characters tab to carriage return;
A-Z are lower-cased first. Fingerprints mix in eight bytes of all words at a time, so a block of
text is hashed in a few array operations.
"""

from __future__ import annotations

from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stridelake.llm.common import text_bytes

SHINGLE_WORDS = 5
_BASE = 0x9E3779B97F4A7C15 | 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SOLID = np.ones(256, bool)
_SOLID[[9, 10, 11, 12, 13, 32]] = False


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit (the splitmix64 finaliser)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: What a word's last bytes may fill of an eight-byte piece, by how many are left.
_FILLED = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
#: Longer words get their fingerprint from a hash function of their own, one at a time.
_PIECED_BYTES = 64


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


class Words(NamedTuple):
    """`codes` holds one fingerprint per word; text i owns codes[offsets[i]:offsets[i + 1]]."""

    codes: np.ndarray
    offsets: np.ndarray


def ascii_folded(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z lower-cased."""
    return _LOWER[data]


def spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-end byte of every word; words never reach over two texts."""
    solid = _SOLID[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = solid[:-1], solid[1:]
    return np.flatnonzero(solid & (~before | cut[:-1])), np.flatnonzero(solid & (~after | cut[1:])) + 1


def span_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """64-bit fingerprints of byte ranges; equal ranges have equal fingerprints.

    Another `seed` gives fingerprints that are independent of these.
    """
    sizes = ends - starts
    codes = mix(sizes.astype(np.uint64) + np.uint64((seed + 1) * _BASE % (1 << 64)))
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))  # the eight bytes from every place on
    codes = mix(codes ^ (eights[starts] & _FILLED[np.minimum(sizes, 8)]))
    at = np.flatnonzero(sizes > 8)
    for done in range(8, _PIECED_BYTES, 8):
        if not len(at):
            return codes
        codes[at] = mix(codes[at] ^ (eights[starts[at] + done] & _FILLED[np.minimum(sizes[at] - done, 8)]))
        at = at[sizes[at] > done + 8]
    for i in at.tolist():
        digest = blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8, salt=seed.to_bytes(8, "little"))
        codes[i] = int.from_bytes(digest.digest(), "little")
    return codes


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Fingerprints of sequences from those of their two parts, in order."""
    return mix(left + np.uint64(_BASE) * mix(right))


def words_of(texts: pa.Array) -> Words:
    """Fingerprints of the lower-cased words of each text; null texts have none."""
    data, offsets = text_bytes(texts)
    data = ascii_folded(data)
    starts, ends = spans(data, offsets)
    return Words(span_codes(data, starts, ends), np.searchsorted(starts, offsets))


def shingles_of(words: Words, width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Distinct fingerprints of `width` neighbouring words per text, sorted.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    codes, offsets = words
    joined = np.zeros(max(0, len(codes) - width + 1), np.uint64)
    for k in range(width):
        joined = mix(joined + codes[k : k + len(joined)])
    found = []
    for start, end in zip(offsets[:-1], offsets[1:]):
        if end - start >= width:
            found.append(distinct(joined[start : end - width + 1]))
        elif end > start:
            code = np.full(1, end - start, np.uint64)
            for word in codes[start:end]:
                code = mix(code + word)
            found.append(code)
        else:
            found.append(np.zeros(0, np.uint64))
    return found
