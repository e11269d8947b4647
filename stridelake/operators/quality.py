"""Daily telemetry quality counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.functions import periods as P
from stridelake.operators.ingest import parse_records

OFFSET_BUCKET = 100_000


def late_records(records: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Distinct records stamped earlier than some record with a smaller offset in the same broker partition.

    A broker partition can hold a large share of all records, so the running maximum of
    earlier timestamps is a two-level prefix: a running window inside each (partition,
    offset range) and a prefix maximum over the small per-range summary.
    """
    r = records.dropDuplicates(["partition", "offset"]).select(
        "partition", "offset", "timestamp", F.floor(F.col("offset") / F.lit(bucket)).alias("_ob")
    )
    inside = Window.partitionBy("partition", "_ob").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    r = r.withColumn("_max_before", F.max("timestamp").over(inside))
    ranges = r.groupBy("partition", "_ob").agg(F.max("timestamp").alias("_range_max"))
    prior = Window.partitionBy("partition").orderBy("_ob").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_prior_max", F.max("_range_max").over(prior)).drop("_range_max")
    r = r.join(ranges, ["partition", "_ob"])
    earlier = F.greatest(F.col("_max_before"), F.col("_prior_max"))
    return r.filter(F.col("timestamp") < earlier).select("partition", "offset", "timestamp")


def ingest_quality_daily(records: DataFrame) -> DataFrame:
    """Per UTC day: rows, distinct records, repeats, rejects, accepted samples and late records."""
    day = P.utc_date("timestamp")
    rows = records.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("n_rows"))
    parsed = parse_records(records.dropDuplicates(["partition", "offset"]))
    recs = parsed.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("n_rejected"),
        F.coalesce(F.sum(F.when(F.col("reject_reason").isNull(), F.size("samples"))), F.lit(0)).cast("bigint").alias("n_samples"),
    )
    late = late_records(records).groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("n_late"))
    j = rows.join(recs, "day", "left").join(late, "day", "left")
    return j.select(
        "day",
        "n_rows",
        F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
        (F.col("n_rows") - F.coalesce("n_records", F.lit(0))).cast("bigint").alias("n_repeats"),
        F.coalesce("n_rejected", F.lit(0)).cast("bigint").alias("n_rejected"),
        F.coalesce("n_samples", F.lit(0)).cast("bigint").alias("n_samples"),
        F.coalesce("n_late", F.lit(0)).cast("bigint").alias("n_late"),
    )
