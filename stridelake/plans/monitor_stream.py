"""The gait monitor as a running job: three streams chained through stored tables.

ingest: broker records -> messages, late records, counts
windows: messages -> sessions -> 3000-sample windows
scoring: windows -> features -> adaptive baseline -> reports, anomalies, alerts

Each stream keeps its own checkpoint below the store, so the job goes on where it stopped after
any failure. Every table is written once per record, window or report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stridelake.sources.tables import Tables
from stridelake.streaming import telemetry as ST
from stridelake.streaming.ingest import ingest_batch, write_batch_once
from stridelake.streaming.monitor import sink_scored_batch, stream_monitor

DELAY_SECONDS = 900
WINDOW_KEY = ["patient_id", "end_partition", "end_offset", "end_index"]
MESSAGES = "patient_id long, partition int, offset long, timestamp timestamp, is_start boolean, samples array<double>, reject_reason string"


def _stored_stream(spark: SparkSession, store: str, table: str, schema) -> DataFrame:
    """The batches of a table as a stream; the pattern may match nothing yet."""
    return spark.readStream.schema(schema).parquet(f"{store}/{table}/*")


def start_monitor(spark: SparkSession, records: DataFrame, base: str, store: str, delay_seconds: int = DELAY_SECONDS, interval: str | None = None) -> list[StreamingQuery]:
    """Start or resume the three streams over `records`, a stream of broker records.

    With `interval`, for example '30 seconds', they run until stopped. Without it each takes what is
    there and ends before the next begins. `base` holds the patients and users tables.
    """
    tables, queries = Tables(spark, base), []
    trigger = {"processingTime": interval} if interval else {"availableNow": True}

    def start(rows: DataFrame, name: str, sink) -> None:
        writer = rows.writeStream.option("checkpointLocation", f"{store}/checkpoints/{name}").trigger(**trigger)
        with ST.state_partitions(spark):
            queries.append(sink(writer).start())
        if not interval:
            queries[-1].awaitTermination()

    start(records, "ingest", lambda w: w.foreachBatch(lambda batch, at: ingest_batch(batch, at, store, delay_seconds)))
    messages = _stored_stream(spark, store, "messages", MESSAGES).withWatermark("timestamp", f"{delay_seconds} seconds")
    windows = ST.stream_windows(ST.message_events(messages))
    start(windows, "windows", lambda w: w.foreachBatch(lambda batch, at: write_batch_once(batch, store, "windows", at, WINDOW_KEY)))
    scored = stream_monitor(_stored_stream(spark, store, "windows", windows.schema), tables.patients)
    start(scored, "scoring", lambda w: w.foreachBatch(lambda batch, _: sink_scored_batch(batch, tables.patients, tables.users, store)))
    return queries


def run_monitor(spark: SparkSession, records: DataFrame, base: str, store: str, delay_seconds: int = DELAY_SECONDS, interval: str | None = None) -> None:
    """`start_monitor`, then wait. If one stream fails, the others stop and its error is raised."""
    queries = start_monitor(spark, records, base, store, delay_seconds, interval)
    try:
        while any(q.isActive for q in queries):
            for query in queries:
                query.awaitTermination(1)
    finally:
        for query in queries:
            query.stop()


def late_record_counts(spark: SparkSession, store: str) -> DataFrame:
    """Records and late records of every micro-batch."""
    return spark.read.parquet(f"{store}/ingest_batches").select(F.col("batch").cast("long").alias("batch"), "n_records", "n_late").orderBy("batch")
