"""Language identification by sparse multinomial logistic regression on character n-grams.

The features are TF-IDF values: the share of an n-gram in the text times its inverse document
frequency over all training texts. The model is fitted on a bounded number of texts per language,
its probabilities are calibrated with a temperature on texts that the fit has not seen, and every
text is then scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm import ftrl
from stridelake.llm.characters import ORDERS, SLOTS, gram_slots, letters_of, slot_totals, text_slots
from stridelake.llm.common import map_batches, text_blocks

UNKNOWN = "und"
#: Different texts that the fit takes of each language, about; the choice is a hash of the text.
TEXTS_PER_LANGUAGE = 1000
#: One text in so many of these calibrates instead.
CALIBRATION_SHARE = 5
_SCALE = 30.0


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # per slot and language, times IDF and over the temperature
    bias: np.ndarray


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        letters, offsets = letters_of(block.column("text"))
        found = [np.unique(text_slots(letters, a, b), return_counts=True) for a, b in zip(offsets[:-1], offsets[1:])]
        yield pa.RecordBatch.from_arrays(
            [block.column("lang"), pa.array([s.astype(np.int32) for s, _ in found], pa.list_(pa.int32())), pa.array([n.astype(np.int32) for _, n in found], pa.list_(pa.int32()))],
            names=["lang", "slots", "counts"],
        )


def fit_languages(examples: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from `examples(text, lang)`; rows with a null lang or without letters are ignored.

    About `per_language` different texts of each language reach the fit, or all where there are
    fewer; document frequencies cover all rows.
    """
    examples = examples.select("text", "lang").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    frequencies, texts = slot_totals(examples, per_text=True)
    idf = np.log((1 + texts) / (1 + frequencies)) + 1
    coded = examples.select("lang", F.xxhash64("text").alias("code")).distinct()  # copies of a text count once
    sizes = coded.groupBy("lang").count()
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) * F.col("count") < per_language * (1 << 30)
    chosen = examples.join(F.broadcast(sizes), "lang").where(draw).select("text", "lang").distinct()  # a row per language
    sample = map_batches(chosen, _counted, "lang string, slots array<int>, counts array<int>").toArrow().to_pydict()
    order = sorted(range(len(sample["lang"])), key=lambda i: (sample["lang"][i], sample["slots"][i], sample["counts"][i]))
    languages = sorted(set(sample["lang"]))
    if not languages:
        return LanguageModel([], np.zeros((SLOTS, 0), np.float32), np.zeros(0))
    classes = np.array([languages.index(sample["lang"][i]) for i in order])
    rows = []
    for i in order:
        slots, counts = np.array(sample["slots"][i]), np.array(sample["counts"][i])
        rows.append((np.append(slots, SLOTS), np.append(_SCALE * idf[slots] * counts / counts.sum(), 1.0)))
    tested = np.arange(len(rows)) % CALIBRATION_SHARE == 0
    weights = ftrl.fit([r for r, t in zip(rows, tested) if not t], classes[~tested], SLOTS + 1, len(languages), l1=0.01, l2=0.1)
    logits = np.array([rows[i][1] @ weights[rows[i][0]] for i in np.flatnonzero(tested)]).reshape(-1, len(languages))
    weights /= ftrl.temperature(logits, classes[tested])
    return LanguageModel(languages, (_SCALE * idf[:, None] * weights[:SLOTS]).astype(np.float32), weights[SLOTS])


def _logits(model: LanguageModel, letters: np.ndarray, start: int, end: int) -> np.ndarray:
    total, grams = np.zeros(len(model.languages)), 0
    for order in ORDERS:
        slots = gram_slots(letters[start:end], order)
        counts = np.bincount(slots, minlength=SLOTS) if len(slots) > SLOTS else None
        total += counts @ model.weights if counts is not None else model.weights[slots].sum(axis=0, dtype=np.float64)
        grams += len(slots)
    return total / max(1, grams) + model.bias


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Rows (doc_id, lang_pred, score) for all `docs(doc_id, text)`.

    Null texts and texts without a letter get 'und' and a score of 0, as does every text if the
    model has seen no language. The score is the calibrated probability of the prediction.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size per language

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for block in text_blocks(batches):
            letters, offsets = letters_of(block.column("text"))
            best, score = np.full(block.num_rows, len(names) - 1), np.zeros(block.num_rows)
            for row, (start, end) in enumerate(zip(offsets[:-1], offsets[1:])):
                if model.languages and letters[start:end].any():
                    chances = ftrl.softmax(_logits(model, letters, start, end))
                    best[row], score[row] = chances.argmax(), chances.max()
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), identify, f"doc_id {kind}, lang_pred string, score double")
