"""Corpus jobs over the tables of a folder: each reads a table, applies one operator and returns its result."""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.llm import backoff_lm, collocations, exact_dedup, language, line_dedup, manifest, minhash_dedup, mixing, piece_codec, substring_dedup, toxicity, url_rules, vector_dedup
from stridelake.llm.common import id_fold

URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def default_model_file() -> str:
    """The 32k piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def judged_pages(spark: SparkSession, base: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, base, "pages"), rules)


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of identical documents and the one that stays of each."""
    return exact_dedup.exact_duplicates(_table(spark, base, "documents"))


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return minhash_dedup.near_duplicates(_table(spark, base, "documents"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words that a mix by source weights takes from every document."""
    mixed = mixing.mix_sources(_table(spark, base, "documents"))
    return mixed.select(
        "doc_id",
        F.col("_size").alias("size"),
        F.coalesce("_source_size", F.lit(0)).alias("source_size"),
        F.coalesce("_target", F.lit(0.0)).alias("target"),
        (F.col("_size") * F.col("_copies")).alias("taken"),
    )


def piece_digests(spark: SparkSession, base: str, model_file: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text they decode to."""
    pieces = piece_codec.load_pieces(spark, model_file or default_model_file())
    decoded = piece_codec.decode_ids(piece_codec.encode_texts(_table(spark, base, "documents"), pieces), pieces)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def linked_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Links and components of near-equal embeddings within each label."""
    return vector_dedup.linked_vectors(_table(spark, base, "embeddings"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out of the training."""
    docs = _table(spark, base, "documents")
    held_out = id_fold("doc_id", 3) == 1
    model = language.fit_languages(docs.where(~F.coalesce(held_out, F.lit(False))))
    return language.identify_languages(docs, model).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, base: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document; a third of the documents is held out of the labels learned from."""
    docs, labels = _table(spark, base, "documents"), _table(spark, base, "labels")
    held_out = F.coalesce(id_fold("doc_id", 3) == 1, F.lit(False))
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Likelihood of every document under a language model of nine tenths of them."""
    docs = _table(spark, base, "documents")
    held_out = F.coalesce(id_fold("doc_id", 10) == 0, F.lit(False))
    scores = backoff_lm.score_texts(docs.withColumn("trains", ~held_out))
    return scores.withColumn("held_out", F.coalesce(id_fold("doc_id", 10) == 0, F.lit(False)))


def near_copied_lines(spark: SparkSession, base: str) -> DataFrame:
    """Groups of nearly equal lines over all documents and the line that stays of each."""
    return line_dedup.near_duplicate_lines(_table(spark, base, "documents"))


def unrepeated_texts(spark: SparkSession, base: str) -> DataFrame:
    """Words that stay of every document once passages of earlier documents are removed."""
    return substring_dedup.strip_repeats(_table(spark, base, "documents"))


def audited_documents(spark: SparkSession, base: str) -> DataFrame:
    """Merkle proof of every document, checked against a copy in which a fifth of the texts lost its capitals."""
    docs = _table(spark, base, "documents")
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    copy = F.when(id_fold("doc_id", 5) == 0, lowered).otherwise(F.col("text"))
    return manifest.verify_rows(docs, ["doc_id", "source", "lang", "n_chars", "text"], {"text": copy})


def strong_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The strongest phrases of every language of the documents."""
    return collocations.collocations(_table(spark, base, "documents"))
