"""Mixing sources to target weights by repeating documents.

Each source has a target number of words. Its repetition rate is the target over its size, and
every document appears floor(rate) times, plus once more with a probability equal to the
fraction; the draw is a hash of the document's id, so reruns agree. Documents without id draw by
their text and their place in the table. Only sums per source are
shuffled; the documents stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.llm.common import stage

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
SEED = 20240229


def _ranked(sources: DataFrame) -> DataFrame:
    """Adds `rank` from 0, by code point with null last, without sorting all sources in one task."""
    ordered = stage(
        sources.orderBy(F.col("source").isNull(), "source").withColumn("at", F.monotonically_increasing_id())
    ).withColumn("part", F.shiftright("at", 33))
    parts = ordered.groupBy("part").agg(F.count("*").alias("n"))
    # One row per partition of the sort, so this window is small however many sources there are.
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return ordered.join(before, "part").withColumn("rank", F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Rows (source, source_size, target) for `sizes(source, size)`.

    Sources in order of code points, null last, take the weights in turn and share the total size
    by weight. No target exceeds `max_repeats` times the source's size; what is above goes to the
    others by weight until none is above. All sources below the limit then have the same target
    per unit of weight, and each step of the loop computes that level from sums over the sources.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    sources = stage(_ranked(sources).select("source", "source_size", weight.cast("double").alias("weight")))
    most = max_repeats * F.col("source_size")
    level, capped = 0.0, -1
    while True:
        full = most <= level * F.col("weight")
        row = sources.agg(
            F.sum("source_size").alias("total"),
            F.coalesce(F.sum(F.when(full, most)), F.lit(0)).alias("fixed"),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)).alias("open"),
            F.count(F.when(full, 1)).alias("capped"),
        ).first()
        if row.capped == capped or not row.open:
            break
        capped, level = row.capped, (row.total - row.fixed) / row.open
    return sources.select("source", "source_size", F.least(most.cast("double"), F.lit(level) * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """How often each document appears in the mix: all columns of `docs` plus the columns below.

    _size (words in the text, null: 0), _source_size, _target (of its source) and _copies.
    Columns of `docs` with these names are replaced. A null source is a source of its own. Repeated rows count each time. Sources without words
    have no copies to give: their documents get one copy, which adds no words.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")
    nameless = F.xxhash64("text", F.monotonically_increasing_id(), F.lit(seed))
    draw = F.when(F.col("doc_id").isNull(), nameless).otherwise(F.xxhash64("doc_id", F.lit(seed)))
    docs = docs.drop("_size", "_source_size", "_target", "_copies", "_of", "_draw")
    sized = docs.withColumns({"_size": size, "_draw": F.pmod(draw, F.lit(1 << 52)) / float(1 << 52)})
    targets = source_targets(stage(sized.select("source", F.col("_size").alias("size"))), weights, max_repeats)
    targets = targets.select(F.col("source").alias("_of"), F.col("source_size").alias("_source_size"), F.col("target").alias("_target"))
    rate = F.col("_target") / F.col("_source_size")
    copies = F.floor(rate) + F.when(F.col("_draw") < rate - F.floor(rate), 1).otherwise(0)
    return (
        sized.join(targets, F.col("source").eqNullSafe(F.col("_of")), "left").drop("_of")
        .withColumn("_copies", F.when(F.col("_source_size") > 0, copies).otherwise(1).cast("int"))
        .drop("_draw")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows and columns of `docs`, each row as often as the mix takes it."""
    # Packed, so that no column of `docs` clashes with those of the mix.
    mixed = mix_sources(docs.select("doc_id", "source", "text", F.struct("*").alias("row")), **options)
    return mixed.select("row", F.explode(F.array_repeat(F.lit(1), F.col("_copies")))).select("row.*")
