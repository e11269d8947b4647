"""Toxicity scores of restored text.

Words can be disguised: letters replaced by look-alike digits and signs, drawn out, or set apart
by spaces and dots. The sender is treated as a noisy channel. Every disguised word becomes a
lattice of the letters that each sign may stand for, and a Viterbi search under a character
language model finds the likeliest original. A logistic regression on the restored words then
scores the text. Plain words are their own restoration and never enter a lattice.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm import ftrl
from stridelake.llm.characters import gram_slots, slot_totals
from stridelake.llm.common import likely_in, map_batches, text_blocks, text_bytes
from stridelake.llm.words import ascii_folded, distinct, span_codes, spans

#: What a sign may stand for in place of a letter.
LOOK_ALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "*": "aeiou", "#": "h", "€": "e", "£": "l",
}
#: Labelled texts of each class that the fit takes, about.
TEXTS_PER_CLASS = 5000
LEAST_TEXTS = 3
#: Longer words are decoded each time they occur instead of being remembered.
LONGEST_KNOWN = 64
#: Longest word looked for among others in a run of single letters.
LONGEST_SPELT = 64
_SUBSTITUTE, _NEARLY, _SPELT_LEAST = math.log(0.2), math.log(100), 3
_PLAIN = np.zeros(256, bool)
_PLAIN[97:123] = _PLAIN[128:] = True
_SOLID_CORE = _PLAIN.copy()
_SOLID_CORE[48:58] = _SOLID_CORE[[36, 64]] = True  # digits, $ and @ can begin or end a disguised word


class ToxicityModel(NamedTuple):
    totals: np.ndarray  # character n-grams of the corpus, by slot
    words: np.ndarray  # sorted fingerprints of the words with a weight
    weights: np.ndarray
    bias: float


class Restorer:
    """Viterbi decoding of disguised words under a character trigram model."""

    def __init__(self, totals: np.ndarray):
        self.totals, self.size = totals, totals.sum() / 3
        self.known: dict[str, str] = {}
        self.steps: dict[str, float] = {}

    def _step(self, before: str, letter: str) -> float:
        if before + letter not in self.steps:
            self.steps[before + letter] = self._chance(before, letter)
        return self.steps[before + letter]

    def _chance(self, before: str, letter: str) -> float:
        points = np.array([0 if c == " " else ord(c) for c in before + letter], np.uint32)
        three, two, one = (self.totals[gram_slots(x, len(x))[0]] for x in (points, points[:2], points[2:]))
        back = (one + 1) / (self.size + 1000)
        return math.log((three + 5 * back) / (two + 5))

    def restore(self, word: str) -> str:
        """The likeliest letters behind a lower-case word; runs of a letter may stand for one or two."""
        word = re.sub(r"^([$@])\1+|([$@])\2+$", "", word)  # repeated signs at an end are ornaments
        if len(word) > LONGEST_KNOWN:
            return self._decode(word)
        if word not in self.known:
            if len(self.known) > 200_000:
                self.known.clear()
            self.known[word] = self._decode(word)
        return self.known[word]

    def spelt(self, signs: list[str], gaps: list[int]) -> set[str]:
        """Words that single signs may spell one after another, `gaps` apart.

        They are read as one word, as words parted by the wider gaps, and as words parted wherever
        that is likely.
        """
        whole = self.restore("".join(signs))
        words, start = {whole} | self._parted(whole), 0
        for end in [i + 1 for i, gap in enumerate(gaps) if gap > min(gaps)] + [len(signs)]:
            if end - start >= _SPELT_LEAST:
                words.add(self.restore("".join(signs[start:end])))
            start = end
        return words

    def _parted(self, text: str) -> set[str]:
        """Words in the ways to put spaces into `text` that are nearly as likely as the best way."""
        size, padded = len(text), "  " + text
        inner = np.cumsum([0.0] + [self._step(padded[i : i + 2], padded[i + 2]) for i in range(size)])
        # A word's first two letters and its end follow a space or come before one.
        first = np.array([self._step(padded[i + 1] + " ", text[i]) for i in range(size)])
        second = np.array([self._step(" " + text[i], text[i + 1]) - inner[i + 2] for i in range(size - 1)] + [0.0])
        end = np.array([0.0] + [self._step(padded[i : i + 2], " ") for i in range(1, size + 1)])
        alone = np.array([self._step(" " + letter, " ") for letter in text])

        def chances(i: np.ndarray | int, j: np.ndarray | int) -> np.ndarray:
            return first[i] + np.where(np.subtract(j, i) == 1, alone[i], second[i] + inner[j] + end[j])

        before, after = np.zeros(size + 1), np.zeros(size + 1)
        for j in range(1, size + 1):
            i = np.arange(max(0, j - LONGEST_SPELT), j)
            before[j] = (before[i] + chances(i, j)).max()
        for i in range(size - 1, -1, -1):
            j = np.arange(i + 1, min(size, i + LONGEST_SPELT) + 1)
            after[i] = (chances(i, j) + after[j]).max()
        words = set()
        for i in range(size):
            j = np.arange(i + 1, min(size, i + LONGEST_SPELT) + 1)
            words.update(text[i:k] for k in j[before[i] + chances(i, j) + after[j] >= before[size] - _NEARLY])
        return words

    def _decode(self, word: str) -> str:
        paths: dict[str, tuple[float, tuple]] = {"  ": (0.0, ())}
        for match in re.finditer(r"(.)\1*", word, re.DOTALL):
            sign, run = match[1], len(match[0])
            letters = [(sign, 0.0)] if sign.isalpha() else [(x, _SUBSTITUTE) for x in LOOK_ALIKES.get(sign, "")]
            if not letters:  # dots and dashes only set letters apart
                continue
            ways = [(x * n, cost) for x, cost in letters for n in ((1, 2) if run > 2 else (run,))]
            ahead: dict[str, tuple[float, tuple]] = {}
            for state, (score, text) in paths.items():
                for piece, cost in ways:
                    now, total = state, score + cost
                    for letter in piece:
                        total, now = total + self._step(now, letter), now[1] + letter
                    if now not in ahead or total > ahead[now][0]:
                        ahead[now] = (total, (text, piece))  # linked, so that a long word costs no copies
            paths = ahead
        text, pieces = max(((score + self._step(state, " "), text) for state, (score, text) in paths.items()), key=lambda x: x[0])[1], []
        while text:
            text, piece = text
            pieces.append(piece)
        return "".join(reversed(pieces))


def restored_words(texts: pa.Array, restorer: Restorer) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the restored words of all texts, and the text each belongs to."""
    data, offsets = text_bytes(texts)
    data = ascii_folded(data)
    starts, ends = spans(data, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    owner = np.searchsorted(offsets, starts, side="right") - 1
    core = np.flatnonzero(_SOLID_CORE[data])
    first, last = np.searchsorted(core, starts), np.searchsorted(core, ends) - 1
    real = first <= last
    starts, ends, owner = core[first[real]], core[last[real]] + 1, owner[real]
    codes = span_codes(data, starts, ends)

    plain = np.concatenate([[0], np.cumsum(_PLAIN[data])])
    drawn = np.zeros(len(data) + 1, np.int64)
    if len(data) > 2:
        drawn[3:] = np.cumsum((data[2:] == data[1:-1]) & (data[1:-1] == data[:-2]))
    letters, sizes = plain[ends] - plain[starts], ends - starts
    odd = (letters > 0) & ((letters < sizes) | (drawn[ends] > drawn[np.minimum(starts + 2, ends)]))
    more, owners = [], []
    for i in np.flatnonzero(odd).tolist():
        more.append(restorer.restore(data[starts[i] : ends[i]].tobytes().decode(errors="replace")))
        owners.append(owner[i])
    # Letters that stand alone one after another may spell a word.
    single = np.flatnonzero((sizes == 1) | ((sizes == 2) & (data[starts] >= 128)))
    fresh = (np.diff(single, prepend=-2) != 1) | (np.diff(owner[single], prepend=-1) != 0)
    bounds = np.append(np.flatnonzero(fresh), len(single))
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= _SPELT_LEAST:
            run = single[a:b]
            signs = [data[starts[i] : ends[i]].tobytes().decode(errors="replace") for i in run]
            words = restorer.spelt(signs, (starts[run[1:]] - ends[run[:-1]]).tolist())
            more += words
            owners += [owner[run[0]]] * len(words)
    if more:
        raw = [x.encode() for x in more]
        edges = np.cumsum([0, *map(len, raw)])
        extra = span_codes(np.frombuffer(b"".join(raw), np.uint8), edges[:-1], edges[1:])
        codes, owner = np.concatenate([codes, extra]), np.concatenate([owner, np.array(owners, np.int64)])
    return codes, owner


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = TEXTS_PER_CLASS) -> ToxicityModel:
    """Learn from `labels(doc_id, toxic)` of `docs(doc_id, text)`; null labels are ignored.

    The character model counts every text in `docs`. About `per_class` labelled texts of each class
    reach the fit, which then corrects for the true share of toxic texts.
    """
    docs = docs.select("doc_id", "text")
    totals, _ = slot_totals(docs, per_text=False)
    labels = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    shares = {row.toxic: row["count"] for row in labels.groupBy("toxic").count().collect()}
    if len(shares) < 2:
        return ToxicityModel(totals, np.zeros(0, np.uint64), np.zeros(0), -20.0 if 1 not in shares else 20.0)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    chosen = labels.where(F.when(F.col("toxic") == 1, draw * shares[1] < per_class * (1 << 30)).otherwise(draw * shares[0] < per_class * (1 << 30)))
    shared = docs.sparkSession.sparkContext.broadcast(totals)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(shared.value)
        for block in text_blocks(batches):
            codes, owner = restored_words(block.column("text"), restorer)
            sets = [distinct(codes[owner == row]).view(np.int64) for row in range(block.num_rows)]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), block.column("toxic"), pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "toxic", "words"])

    texts = likely_in(docs, chosen, "doc_id").join(chosen, "doc_id").select("doc_id", F.col("toxic").cast("int").alias("toxic"), "text")
    rows = map_batches(texts, collect, "doc_id long, toxic int, words array<long>").toArrow().sort_by("doc_id")
    toxic = rows.column("toxic").to_numpy()
    if len(np.unique(toxic)) < 2:  # labels of both classes, but not the texts
        return ToxicityModel(totals, np.zeros(0, np.uint64), np.zeros(0), math.log(shares[1] / shares[0]))
    sets = [x.values.to_numpy().view(np.uint64) for x in rows.column("words")]
    words, at = np.unique(np.concatenate(sets), return_inverse=True)
    bad = np.bincount(at, weights=np.repeat(toxic, [len(s) for s in sets]), minlength=len(words))
    good = np.bincount(at, minlength=len(words)) - bad
    # Words more common in toxic texts, by more than chance explains.
    ratio = np.log((bad + 0.5) / (toxic.sum() + 1)) - np.log((good + 0.5) / ((1 - toxic).sum() + 1))
    useful = (bad >= LEAST_TEXTS) & (ratio > 2 * np.sqrt(1 / (bad + 0.5) + 1 / (good + 0.5)))
    place = np.cumsum(useful) - 1
    words, ratio, size = words[useful], ratio[useful], int(useful.sum())
    examples, start = [], 0
    for found in sets:
        own = at[start : start + len(found)]
        start += len(found)
        slots = place[own[useful[own]]]
        examples.append((np.append(slots, size), np.append(ratio[slots], 1.0)))
    weights = ftrl.fit(examples, toxic.astype(int), size + 1, 2, l1=0.1, l2=0.01, passes=8)
    weights = (weights[:, 1] - weights[:, 0]) * np.append(ratio, 1.0)
    true = math.log(shares[1] / shares[0]) - math.log(max(1, toxic.sum()) / max(1, (1 - toxic).sum()))
    used = weights[:size] != 0
    return ToxicityModel(totals, words[used], weights[:size][used], float(weights[size] + true))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Rows (doc_id, score) for all `docs(doc_id, text)`: the probability that a text is toxic.

    Null and empty texts get the score of a text without telling words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the fit's sample

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        restorer = Restorer(model.totals)
        for block in text_blocks(batches):
            total = np.full(block.num_rows, model.bias)
            codes, owner = restored_words(block.column("text"), restorer)
            if len(model.words) and len(codes):
                at = np.minimum(np.searchsorted(model.words, codes), len(model.words) - 1)
                hit = model.words[at] == codes
                seen = np.unique(np.stack([owner[hit], at[hit]]), axis=1)  # each word counts once a text
                total += np.bincount(seen[0], weights=model.weights[seen[1]], minlength=block.num_rows)
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(total, -500, 500))))], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), score, f"doc_id {kind}, score double")
