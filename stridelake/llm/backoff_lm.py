"""Katz backoff language model of word pairs over a whole corpus, and the score of every text.

Counts are discounted by Good-Turing, and each context's backoff weight is computed from what its
pairs leave over, so its probabilities sum to exactly one. The vocabulary and the pairs grow with
the corpus, so no task holds the model. Texts are cut into blocks, and each block asks for what it
needs: it sends its distinct words or pairs with their local counts to ranges of fingerprints,
where the counts of all blocks are merged and the totals go back in the order of the question.

1. Words: totals, and how many words occur once, twice and so on.
2. Pairs: the same. The first block that holds a pair also reports it to its context.
3. Contexts: the discounted mass of their pairs, hence the backoff weight.
4. Scores: every token takes its pair's probability or backs off to its word's, then to the unknown.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.common import map_batches, stage, text_blocks
from stridelake.llm.words import distinct, mix, words_of
from stridelake.session import checkpoint_dir

#: Text of a block. Larger blocks ask less often for the same pair and need more memory.
BLOCK_TEXT = 12 << 20
#: Counts up to this are discounted by Good-Turing; larger ones give up half an occurrence.
RELIABLE = 5
TAIL_DISCOUNT = 0.5
ADDED = 0.1
#: Tokens whose questions one range of fingerprints answers, so that no range grows with the corpus.
RANGE_TOKENS = 2 << 20
END = np.uint64(0x656E64)
_KEPT = RELIABLE + 2
_ANSWER = "block long, range int, answer array<double>"


class Discounts(NamedTuple):
    """What is left of each count, and the share of all tokens that the discounts set free."""

    kept: np.ndarray
    tokens: int
    types: int
    free: float

    def of(self, counts: np.ndarray) -> np.ndarray:
        small = self.kept[np.minimum(counts, RELIABLE).astype(np.int64)]
        return np.where(counts > RELIABLE, counts - TAIL_DISCOUNT, small)


def good_turing(tokens: int, types: int, seen: np.ndarray) -> Discounts:
    """Katz's discounts from `seen[r]`, the number of types that occur r times, r up to RELIABLE + 1.

    Where copies in the corpus bend these numbers so far that a discount falls outside (0, 1), all
    small counts give up the same part of an occurrence instead.
    """
    counts, kept = np.arange(RELIABLE + 1), np.zeros(RELIABLE + 1)
    common = (RELIABLE + 1) * seen[RELIABLE + 1] / max(1, seen[1])
    rates = np.zeros(RELIABLE)
    if seen[1:].all() and common != 1:
        rates = ((counts[1:] + 1) * seen[2:] / seen[1:-1] / counts[1:] - common) / (1 - common)
    if (rates > 0).all() and (rates < 1).all():
        kept[1:] = counts[1:] * rates
    else:
        kept[1:] = counts[1:] - (seen[1] / (seen[1] + 2 * seen[2]) if seen[1] and seen[2] else TAIL_DISCOUNT)
    small = seen[: RELIABLE + 1]
    free = (small * (counts - kept))[1:].sum() + TAIL_DISCOUNT * (types - small[1:].sum())
    return Discounts(kept, tokens, types, free / tokens if tokens else 1.0)


class Block(NamedTuple):
    """Tokens of some texts as places in their sorted vocabulary; the last token of a text is END."""

    vocabulary: np.ndarray
    tokens: np.ndarray
    ends: np.ndarray
    trains: np.ndarray

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Each token's context, END before the first of a text, and the fingerprint of both."""
        before = np.empty_like(self.tokens)
        before[1:] = self.tokens[:-1]
        before[:1] = np.searchsorted(self.vocabulary, END)
        return before, mix(self.vocabulary[before] * np.uint64(3) + mix(self.vocabulary)[self.tokens])

    def learns(self) -> np.ndarray:
        return np.repeat(self.trains, np.diff(self.ends, prepend=0))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows that hold a block each; its id is drawn at random."""

    def packed(parts: list) -> pa.RecordBatch:
        codes, sizes = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
        ids, trains = pa.concat_arrays([p[2] for p in parts]), pa.concat_arrays([p[3] for p in parts])
        vocabulary = distinct(codes)
        values = [np.searchsorted(vocabulary, codes).astype(np.int32), np.cumsum(sizes).astype(np.int64)]
        columns = [pa.array([uuid.uuid4().int >> 65], pa.int64()), _row(vocabulary.view(np.int64)), *map(_row, values), _row(ids), _row(trains)]
        return pa.RecordBatch.from_arrays(columns, names=["block", "vocabulary", "tokens", "ends", "doc_ids", "trains"])

    parts, held = [], 0
    for block in text_blocks(batches):
        codes, offsets = words_of(block.column("text"))
        parts.append((np.insert(codes, offsets[1:], END), np.diff(offsets) + 1, block.column("doc_id"), block.column("trains")))
        held += block.column("text").nbytes
        if held >= BLOCK_TEXT:
            yield packed(parts)
            parts, held = [], 0
    if parts:
        yield packed(parts)


def _row(values) -> pa.ListArray:
    """One list that holds all values."""
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _flat(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(column))


def _read(table, row: int = 0) -> Block:
    vocabulary, tokens, ends, trains = (_flat(table.column(c).slice(row, 1)) for c in ("vocabulary", "tokens", "ends", "trains"))
    return Block(vocabulary.view(np.uint64), tokens, ends, trains.astype(bool))


def _questions(block: int, keys: np.ndarray, values: list[np.ndarray], ranges: int) -> pa.Table:
    """One row per range of fingerprints; `keys` are sorted, so each range is a slice."""
    bounds = np.searchsorted(keys, np.arange(1, ranges, dtype=np.uint64) * np.uint64((1 << 64) // ranges))
    offsets = pa.array(np.concatenate([[0], bounds, [len(keys)]]), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (keys.view(np.int64), *values)]
    names = ["block", "range", "keys", *(f"value{i}" for i in range(len(values)))]
    table = pa.table([pa.array(np.full(ranges, block), pa.int64()), pa.array(np.arange(ranges), pa.int32()), *lists], names=names)
    return table.filter(pc.greater(pc.list_value_length(table.column("keys")), 0))


def _merged(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys = _flat(table.column("keys"))
    _, first, at = np.unique(keys, return_index=True, return_inverse=True)
    return np.cumsum([0, *pc.list_value_length(table.column("keys")).to_pylist()]), first, at


def _answers(table: pa.Table, offsets: np.ndarray, answer: np.ndarray) -> pa.Table:
    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(answer))
    return pa.table({"block": table.column("block"), "range": table.column("range"), "answer": lists})


def _total_counts(table: pa.Table) -> pa.Table:
    """Counts over all blocks; the first block to ask for a key gets the number plus a half.

    A further row for block -1 says how many tokens and types there are, and types by count.
    """
    offsets, first, at = _merged(table)
    totals = np.bincount(at, weights=_flat(table.column("value0")), minlength=len(first))
    answer = totals[at]
    answer[first] += 0.5
    seen = np.bincount(np.minimum(totals, _KEPT).astype(np.int64), minlength=_KEPT + 1)[:_KEPT]
    summary = np.concatenate([[totals.sum(), np.count_nonzero(totals)], seen]).astype(float)
    counts = _answers(table, offsets, answer)
    extra = pa.table([pa.array([-1], pa.int64()), table.column("range").slice(0, 1), _row(summary)], schema=counts.schema)
    return pa.concat_tables([counts, extra])


def _backoff_weights(table: pa.Table) -> pa.Table:
    offsets, first, at = _merged(table)
    seen, lower = (np.bincount(at, weights=_flat(table.column(c)), minlength=len(first)) for c in ("value0", "value1"))
    return _answers(table, offsets, ((1 - seen) / (1 - lower))[at])


def _discounts(counted: DataFrame) -> Discounts:
    parts = counted.where("block = -1").select(F.posexplode("answer")).groupBy("pos").agg(F.sum("col").alias("n")).collect()
    sums = np.zeros(2 + _KEPT)
    for row in parts:
        sums[row.pos] = row.n
    return good_turing(int(sums[0]), int(sums[1]), sums[2:])


def _in_order(table: pa.Table, kind: int) -> np.ndarray:
    """The answers to one question of a block, in the order of its keys."""
    own = table.filter(pc.equal(table.column("kind"), kind)).sort_by("range")
    return _flat(own.column("answer"))


def _word_chances(counts: np.ndarray, words: Discounts) -> np.ndarray:
    return np.where(counts > 0, words.of(counts) / max(1, words.tokens), words.free)


def _ask_contexts(blocks: pa.Table, answers: pa.Table, words: Discounts, pairs: Discounts, ranges: int) -> pa.Table:
    """What the pairs that this block reports take of their contexts, in both models."""
    block = _read(blocks)
    before, keys = block.pairs()
    _, first = np.unique(keys, return_index=True)
    counts, word_counts = _in_order(answers, 1), np.floor(_in_order(answers, 0))
    reports = (counts % 1 > 0) & (counts >= 1)
    first, counts = first[reports], np.floor(counts[reports])
    context, size = before[first], len(block.vocabulary)
    seen = np.bincount(context, weights=pairs.of(counts) / word_counts[context], minlength=size)
    lower = np.bincount(context, weights=_word_chances(word_counts, words)[block.tokens[first]], minlength=size)
    # Sums over nothing come out as whole numbers.
    return _questions(blocks.column("block")[0].as_py(), block.vocabulary, [seen.astype(float), lower.astype(float)], ranges)


def _score_block(blocks: pa.Table, answers: pa.Table, words: Discounts, pairs: Discounts) -> pa.Table:
    block = _read(blocks)
    before, keys = block.pairs()
    _, at = np.unique(keys, return_inverse=True)
    word_counts, counts, weights = np.floor(_in_order(answers, 0)), np.floor(_in_order(answers, 1))[at], _in_order(answers, 2)
    known = word_counts[block.tokens]
    context = word_counts[before]
    back_off = np.where(context > 0, weights[before], 1.0) * _word_chances(known, words)
    chances = np.where(counts > 0, pairs.of(counts) / np.maximum(context, 1), back_off)
    base = np.log10((known + ADDED) / (words.tokens + ADDED * (words.types + 1)))
    starts = np.concatenate([[0], block.ends[:-1]])
    ids = blocks.column("doc_ids").combine_chunks()
    return pa.table(
        {
            "doc_id": ids.flatten(),
            "n_tokens": np.diff(block.ends, prepend=0),
            "n_known": np.add.reduceat((known > 0).astype(np.int64), starts),
            "train_tokens": np.full(len(starts), words.tokens),
            "base_score": np.add.reduceat(base, starts),
            "score": np.add.reduceat(np.log10(chances), starts),
        }
    )


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every row of `docs(doc_id, text, trains)` under a model of the rows where `trains`.

    Returns doc_id, n_tokens, n_known (tokens whose word occurs in training), train_tokens,
    base_score (log10 under an add-0.1 unigram model) and score (log10 under the backoff model).
    A null or empty text is its end token alone; a null `trains` counts as false. Without training
    rows all probability lies on the unknown word.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce("trains", F.lit(False)).alias("trains"))
    schema = "block long, vocabulary array<long>, tokens array<int>, ends array<long>, doc_ids array<long>, trains array<boolean>"
    # Buckets by block let the answers come to the blocks, which are never shuffled themselves.
    name = f"blocks_{uuid.uuid4().hex}"
    writer = map_batches(docs, _blocks, schema).write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "block")
    writer.option("compression", "zstd").saveAsTable(name, format="parquet", path=f"{checkpoint_dir(spark).rstrip('/')}/{name}")
    blocks = spark.table(name)
    tokens = blocks.agg(F.sum(F.element_at("ends", -1))).first()[0] or 0
    ranges = max(16, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")), tokens // RANGE_TOKENS)

    def ask_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = _read(batch, row)
                counts = np.bincount(block.tokens[block.learns()], minlength=len(block.vocabulary)).astype(np.int32)
                yield from _questions(batch.column("block")[row].as_py(), block.vocabulary, [counts], ranges).to_batches()

    def ask_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = _read(batch, row)
                keys, at = np.unique(block.pairs()[1], return_inverse=True)
                counts = np.bincount(at[block.learns()], minlength=len(keys)).astype(np.int32)
                yield from _questions(batch.column("block")[row].as_py(), keys, [counts], ranges).to_batches()

    asked = "block long, range int, keys array<long>, value0 array<int>"
    slim = blocks.select("block", "vocabulary", "tokens", "ends", "trains")
    words = stage(map_batches(slim, ask_words, asked).groupBy("range").applyInArrow(_total_counts, _ANSWER))
    pairs = stage(map_batches(slim, ask_pairs, asked).groupBy("range").applyInArrow(_total_counts, _ANSWER))
    of_words, of_pairs = _discounts(words), _discounts(pairs)

    def answered(*kinds: DataFrame):
        rows = [df.where("block >= 0").withColumn("kind", F.lit(kind)) for kind, df in enumerate(kinds)]
        return reduce(DataFrame.unionByName, rows).groupBy("block")

    contexts = blocks.groupBy("block").cogroup(answered(words, pairs)).applyInArrow(
        lambda own, answers: _ask_contexts(own, answers, of_words, of_pairs, ranges),
        "block long, range int, keys array<long>, value0 array<double>, value1 array<double>",
    )
    weights = stage(contexts.groupBy("range").applyInArrow(_backoff_weights, _ANSWER))
    scores = blocks.groupBy("block").cogroup(answered(words, pairs, weights)).applyInArrow(
        lambda own, answers: _score_block(own, answers, of_words, of_pairs),
        "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
    scores = stage(scores)
    spark.sql(f"DROP TABLE {name}")  # the catalog's entry; the files lie with the other staged tables
    return scores
