"""Broker records into stored tables, each micro-batch once, with late records set apart.

A micro-batch goes to three tables in folders of its own: `late_records` (raw records behind the
watermark), `messages` (all others, parsed, with the reason where one was rejected) and
`ingest_batches` (what the batch held). A batch that was interrupted is completed on restart: its
input, the watermark and so the split are the same as before, and rows that are there stay alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.operators.ingest import parse_records
from stridelake.sources.tables import stored_table

RECORD_KEY = ["partition", "offset"]


def newest_before(spark: SparkSession, store: str, batch_id: int) -> int | None:
    """Milliseconds of the newest timestamp in all batches before `batch_id`."""
    batches = stored_table(spark, f"{store}/ingest_batches")
    return None if batches is None else batches.where(F.col("batch") < batch_id).agg(F.max("newest_ms")).first()[0]


def write_batch_once(rows: DataFrame, store: str, table: str, batch_id: int, key: list[str]) -> None:
    """Write a batch's rows of one table, but for those that an earlier attempt has stored."""
    folder = f"{store}/{table}/batch={batch_id}"
    stored = stored_table(rows.sparkSession, folder)
    missing = rows if stored is None else rows.join(stored.select(*key), key, "left_anti")
    missing.write.mode("append").parquet(folder)


def ingest_batch(records: DataFrame, batch_id: int, store: str, delay_seconds: int) -> None:
    """Store one micro-batch of broker records.

    A record is late if it is not newer than the newest timestamp of earlier batches less
    `delay_seconds`: the streams that number sessions would drop it. It is stored once, however
    often it arrives.
    """
    spark = records.sparkSession
    records = records.dropDuplicates(RECORD_KEY).persist()
    newest = newest_before(spark, store, batch_id)
    late = F.lit(False) if newest is None else F.coalesce(F.unix_millis("timestamp") <= newest - delay_seconds * 1000, F.lit(False))
    behind = records.where(late)
    known = stored_table(spark, f"{store}/late_records")
    if known is not None:
        behind = behind.join(known.where(F.col("batch") != batch_id).select(*RECORD_KEY), RECORD_KEY, "left_anti")
    write_batch_once(behind, store, "late_records", batch_id, RECORD_KEY)
    parsed = parse_records(records.where(~late)).select("patient_id", *RECORD_KEY, "timestamp", "is_start", "samples", "reject_reason")
    write_batch_once(parsed, store, "messages", batch_id, RECORD_KEY)
    counts = records.agg(F.count("*").alias("n_records"), F.count_if(late).alias("n_late"), F.max(F.unix_millis("timestamp")).alias("newest_ms"))
    write_batch_once(counts, store, "ingest_batches", batch_id, ["n_records"])
    records.unpersist()
