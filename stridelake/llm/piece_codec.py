"""SentencePiece encoding and decoding of whole texts by vectorised merge rounds.

Reads a BPE model file with byte fallback and no text normalisation, and gives the ids that the
sentencepiece library gives. No piece spans a space that follows another character, so the text
falls into words that are encoded independently, each distinct word once. All words of a block lie
in one flat array of symbols. A round finds the best pair of every word, merges it and closes the
gaps; the rounds end when no word has a pair left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from stridelake.llm.common import map_batches, text_blocks, text_bytes
from stridelake.llm.words import span_codes

SPACE = "▁"
_SHIFT = 21
_NONE = np.iinfo(np.int32).max
#: Encoded words that a worker keeps for the next blocks before it starts afresh.
REMEMBERED_WORDS = 400_000

#: Text encoded at a time; merging takes many times as much memory.
ENCODED_BYTES = 1 << 19


def take_ragged(values: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of the given rows one after another, and the rows' new offsets."""
    sizes = (offsets[1:] - offsets[:-1])[rows]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.repeat(offsets[rows] - ends[:-1], sizes) + np.arange(ends[-1])], ends


class PieceTable:
    """The vocabulary of a model as arrays: characters, mergeable pairs and surfaces.

    A character that is no piece of its own has the symbol `size` + code point; if nothing merges
    it, its UTF-8 bytes are encoded one by one.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.size = size = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        plain = {p: i for i, p in enumerate(pieces) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.characters = np.arange(0x110000, dtype=np.int32) + size
        for piece, i in plain.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i

        def symbol(text: str) -> int:
            return plain.get(text, int(self.characters[ord(text)]) if len(text) == 1 else -1)

        places = {score: i for i, score in enumerate(sorted({model.get_score(i) for i in plain.values()}, reverse=True))}
        rank = {i: places[model.get_score(i)] for i in plain.values()}
        pairs = {}
        # A merge is `hasty` if its result can at once merge further at the same or a better rank.
        self.hasty = np.zeros(size, bool)
        for piece, i in plain.items():
            for cut in range(1, len(piece)):
                left, right = symbol(piece[:cut]), symbol(piece[cut:])
                if left >= 0 and right >= 0:
                    pairs[left << _SHIFT | right] = i
                    for part in (left, right):
                        if part < size and rank[i] <= rank[part]:
                            self.hasty[part] = True
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[key] for key in self.pairs.tolist()], np.int32)
        self.ranks = np.array([rank[i] for i in self.merged.tolist()], np.int32)

        surfaces = [p.replace(SPACE, " ").encode() for p in pieces]
        for byte, i in enumerate(self.bytes.tolist()):
            surfaces[i] = bytes([byte])
        for i in range(size):
            if model.is_control(i):
                surfaces[i] = b""
            elif model.is_unknown(i):
                surfaces[i] = " ⁇ ".encode()
        self.surfaces = np.frombuffer(b"".join(surfaces), np.uint8)
        self.surface_offsets = np.cumsum([0, *map(len, surfaces)])
        self._forget()

    def _forget(self) -> None:
        self._known = np.zeros(0, np.uint64)
        self._ids, self._offsets = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = left << _SHIFT | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        found = self.pairs[at] == keys
        return np.where(found, self.ranks[at], _NONE), np.where(found, self.merged[at], -1)

    def merge(self, symbols: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of each word until no pair is left; `words` numbers them, ascending."""
        done = []
        symbols, words = symbols.astype(np.int64), words.copy()
        ranks, merged = np.full(len(symbols), _NONE), np.full(len(symbols), -1)
        inner = np.flatnonzero(words[:-1] == words[1:])
        ranks[inner], merged[inner] = self._look_up(symbols[inner], symbols[inner + 1])
        while len(symbols):
            starts = np.flatnonzero(np.diff(words, prepend=-1))
            sizes = np.diff(np.append(starts, len(words)))
            best = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            going = best < _NONE
            if 2 * np.count_nonzero(going) < len(going):  # words without pairs leave
                done.append((symbols[~going], words[~going]))
                symbols, words, ranks, merged = (x[going] for x in (symbols, words, ranks, merged))
                continue
            at = np.flatnonzero((ranks == best) & going)
            if not len(at):
                continue
            # Of overlapping places, as in 'aaa', every other one counts from the left.
            fresh = np.diff(at, prepend=-2) > 1
            run = at[np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))]
            first = np.diff(words[at], prepend=-1) != 0
            at = at[((at - run) % 2 == 0) & (first | ~self.hasty[merged[at]])]
            symbols[at] = merged[at]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            at = at - np.searchsorted(at, at)  # each merge to the left closed one gap
            symbols, words, ranks, merged = (x[keep] for x in (symbols, words, ranks, merged))
            near = np.zeros(len(symbols) + 1, bool)
            near[at] = near[at - 1] = True  # what lies before the first symbol falls on the spare place
            touched = np.flatnonzero(near[:-1])
            last = (touched + 1 >= len(words)) | (words[np.minimum(touched + 1, len(words) - 1)] != words[touched])
            ranks[touched[last]], merged[touched[last]] = _NONE, -1
            touched = touched[~last]
            ranks[touched], merged[touched] = self._look_up(symbols[touched], symbols[touched + 1])
        symbols, words = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (list(zip(*done)) or [(), ()]))
        order = np.argsort(words, kind="stable")
        return symbols[order], words[order]

    def _encode_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and offsets of the words that lie at the given bytes."""
        letters = _cut(data, starts, ends)
        points = np.frombuffer(letters.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.int64)
        points[points == 32] = ord(SPACE)
        lead = (letters & 0xC0) != 0x80
        words = np.repeat(np.arange(len(starts)), ends - starts)[lead]
        symbols, words = self.merge(self.characters[points], words)
        # What is no piece falls back to its bytes.
        odd = np.flatnonzero(symbols >= self.size)
        sizes = np.ones(len(symbols), np.int64)
        texts = [chr(x).encode() for x in (symbols[odd] - self.size).tolist()]
        sizes[odd] = [len(x) for x in texts]
        ids, words = np.repeat(symbols, sizes), np.repeat(words, sizes)
        ids[ids >= self.size] = self.bytes[np.frombuffer(b"".join(texts), np.uint8)]
        return ids.astype(np.int32), np.searchsorted(words, np.arange(len(starts) + 1))

    def encode(self, texts: pa.Array) -> pa.Array:
        """A list of ids for every text; null and empty texts have none."""
        texts = pc.replace_substring(texts.fill_null(""), SPACE, " ")
        texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(" ", texts, ""))
        data, offsets = text_bytes(texts)
        space = data == 32
        fresh = space.copy()
        fresh[1:] &= ~space[:-1]
        fresh[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(fresh)
        ends = np.append(starts, len(data))[1:]
        codes, first, rows = np.unique(span_codes(data, starts, ends), return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self._known, codes), max(0, len(self._known) - 1))
        new = self._known[at] != codes if len(self._known) else np.ones(len(codes), bool)
        if new.any():
            if len(self._known) > REMEMBERED_WORDS:
                self._forget()
                new[:] = True
            ids, ends_of = self._encode_words(data, starts[first[new]], ends[first[new]])
            known = np.concatenate([self._known, codes[new]])
            order = np.argsort(known)
            joined = np.concatenate([self._offsets, self._offsets[-1] + ends_of[1:]])
            self._ids, self._offsets = take_ragged(np.concatenate([self._ids, ids]), joined, order)
            self._known = known[order]
        ids, ends_of = take_ragged(self._ids, self._offsets, np.searchsorted(self._known, codes)[rows])
        return pa.ListArray.from_arrays(ends_of[np.searchsorted(starts, offsets)].astype(np.int32), ids)

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of every list of ids: the space that encoding puts first is taken off again."""
        ids = ids.combine_chunks() if isinstance(ids, pa.ChunkedArray) else ids
        offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy())])
        flat = ids.flatten().to_numpy(zero_copy_only=False)
        data, ends = take_ragged(self.surfaces, self.surface_offsets, flat)
        raw, ends = data.tobytes(), ends[offsets].tolist()
        return pa.array([_text(raw[a:b].removeprefix(b" ")) for a, b in zip(ends, ends[1:])], pa.string())


def _text(raw: bytes) -> str:
    return raw.decode("utf-8", errors="replace")


def _cut(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return data[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]


def load_pieces(spark: SparkSession, model_file: str):
    """Broadcast the vocabulary of a model file that the driver can read (a few megabytes)."""
    return spark.sparkContext.broadcast(PieceTable(model_file))


def encode_texts(docs: DataFrame, pieces) -> DataFrame:
    """Rows (doc_id, ids array<int>) for all `docs(doc_id, text)`, without begin or end ids.

    Null and empty texts have an empty list; repeated rows and null ids pass through.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, limit=ENCODED_BYTES):
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pieces.value.encode(block.column("text"))], names=["doc_id", "ids"])

    return map_batches(docs.select("doc_id", "text"), encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, pieces) -> DataFrame:
    """Rows (doc_id, ids, text) for `encoded(doc_id, ids)`; null and empty lists give empty texts."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                yield pa.RecordBatch.from_arrays([*part.columns, pieces.value.decode(part.column("ids"))], names=["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return map_batches(encoded.select("doc_id", "ids"), decode, f"doc_id {kind}, ids array<int>, text string")
