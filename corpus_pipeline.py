"""From raw documents to training tokens, one stored table per stage.

Every stage takes (spark, docs, base) and works on all that its predecessor kept. All but the last
return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.llm import exact_dedup, language, minhash_dedup, mixing, piece_codec
from stridelake.llm.common import stage, without
from stridelake.llm.jobs import default_model_file

#: Predictions below this probability count as no language.
LEAST_CONFIDENCE = 0.5


def _numbered(docs: DataFrame) -> DataFrame:
    """`docs` with a key for every row, since ids may repeat or be missing; stored, so that keys stay the same."""
    return stage(docs.withColumn("_row", F.monotonically_increasing_id()))


def _by_row(rows: DataFrame) -> DataFrame:
    """Texts with their row keys in place of ids."""
    return rows.select(F.col("_row").alias("doc_id"), "text")


def _keep(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows whose keys are in `kept`; most stages keep nearly all, so the few others are taken out."""
    return without(rows, rows.select("_row").join(kept, "_row", "left_anti"), "_row").drop("_row")


def _one_of_each(rows: DataFrame, groups: DataFrame, best: Column) -> DataFrame:
    """The row that `best` names of each group in `groups(_row, group)`."""
    chosen = rows.select("_row", "doc_id").join(groups, "_row").groupBy("group").agg(best.alias("best"))
    return _keep(rows, chosen.select("best._row"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents without letters or in no language that the corpus is labelled with."""
    rows = _numbered(docs)
    found = language.identify_languages(_by_row(rows), language.fit_languages(rows))
    known = found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_CONFIDENCE))
    return _keep(rows, known.select(F.col("doc_id").alias("_row")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of identical texts stays, the one with the largest id."""
    rows = _numbered(docs)
    groups = exact_dedup.exact_duplicates(_by_row(rows)).select(F.col("doc_id").alias("_row"), F.col("keep_id").alias("group"))
    return _one_of_each(rows, groups, F.max(F.struct("doc_id", "_row")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of nearly identical texts stays, the one with the smallest id."""
    rows = _numbered(docs)
    groups = minhash_dedup.near_duplicates(_by_row(rows)).select(F.col("doc_id").alias("_row"), F.col("component_id").alias("group"))
    return _one_of_each(rows, groups, F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "_row")))


def mix_by_source(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat or thin out documents until the sources have their target shares."""
    return mixing.mixed_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    pieces = piece_codec.load_pieces(spark, default_model_file())
    encoded = stage(piece_codec.encode_texts(docs, pieces))  # so that a task needs one Python worker at a time
    return piece_codec.decode_ids(encoded, pieces)


STAGES = [
    ("language ID", keep_known_languages),
    ("exact dedup", drop_exact_copies),
    ("MinHash near-dedup", drop_near_copies),
    ("source mixing", mix_by_source),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the `documents` table below `base`."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for _, step in STAGES:
        docs = stage(step(spark, docs, base))
    return docs
