"""Streaming ingest: broker records to sessions and windows, with checkpointed state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from stridelake.operators.ingest import parse_records
from stridelake.session import ship_package
from stridelake.sources.tables import TELEMETRY_RECORDS
from stridelake.streaming.state import OUTPUT_SCHEMA, STATE_SCHEMA, advance

DEFAULT_DELAY = "15 minutes"


def record_stream_from_files(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Broker records landed as parquet files, read as a stream with the broker's schema."""
    reader = spark.readStream.schema(TELEMETRY_RECORDS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def record_stream_from_kafka(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Broker records from a Kafka topic, from the earliest offset on first start."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
        .select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")
    )


def stream_events(records: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Session-numbered messages and completed windows from a stream of broker records."""
    return message_events(parse_records(records.withWatermark("timestamp", delay)))


def message_events(parsed: DataFrame) -> DataFrame:
    """Session-numbered messages and completed windows from parsed records with a watermark.

    Event time is tracked on every record (rejected ones included), so a heartbeat record
    moves the watermark like any other. Repeated (partition, offset) records are dropped
    within the watermark, whose delay bounds how late a record may arrive and still be placed
    in timestamp order. Messages within that delay of the newest record stay buffered in state
    until event time moves past them.
    """
    ship_package(parsed.sparkSession)
    msgs = (
        parsed
        # One predicate that reads the event-time column: the optimizer keeps it above the
        # watermark, so rejected records still advance event time.
        .filter(F.when(F.col("timestamp").isNotNull(), F.col("reject_reason").isNull()))
        .select("patient_id", "partition", "offset", "timestamp", "is_start", "samples")
        .dropDuplicatesWithinWatermark(["partition", "offset"])
    )
    return msgs.groupBy("patient_id").applyInPandasWithState(
        advance, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )


def stream_sessions(events: DataFrame) -> DataFrame:
    return events.filter(F.col("kind") == "message").select("partition", "offset", "patient_id", "session_start_offset")


def stream_windows(events: DataFrame) -> DataFrame:
    # Samples are never null after coercion; the pandas-to-Arrow hand-off of the state operator
    # turns NaN inside lists into null, so null is mapped back to NaN here.
    samples = F.transform("samples", lambda x: F.coalesce(x, F.lit(float("nan"))))
    return events.filter(F.col("kind") == "window").select(
        "patient_id", "session_no", "window_no", "timestamp", F.col("offset").alias("end_offset"), samples.alias("samples"),
        "session_start_partition", "session_start_offset", F.col("partition").alias("end_partition"), "end_index",
    )


class state_partitions:
    """Start streams with as many state partitions as the cluster's default parallelism.

    A stateful stream fixes its partition count in its checkpoint on first start; the
    session's shuffle setting is restored afterwards.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.before = spark.conf.get("spark.sql.shuffle.partitions")

    def __enter__(self):
        self.spark.conf.set("spark.sql.shuffle.partitions", str(self.spark.sparkContext.defaultParallelism))

    def __exit__(self, *exc):
        self.spark.conf.set("spark.sql.shuffle.partitions", self.before)


def run_to_table(df: DataFrame, path: str, checkpoint: str) -> None:
    """Run a streaming DataFrame over everything available, appending to a parquet folder."""
    q = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
