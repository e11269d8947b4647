"""How well sessions and windows cover the signal: breaks inside windows, scored shares, step totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.operators.anomaly import CALIBRATION_WINDOWS
from stridelake.operators.windows import WINDOW_SAMPLES, sample_positions

SESSION = ["patient_id", "session_no"]


def window_continuity(sessions: DataFrame, size: int = WINDOW_SAMPLES) -> DataFrame:
    """Messages of every complete window, the time they span and the longest pause between two.

    Messages meet windows by the positions of their samples alone; no sample is moved. A window
    holds `size` messages with samples at most.
    """
    at = sample_positions(sessions).where("_n > 0").select(*SESSION, F.unix_micros("timestamp").alias("us"), "_start", (F.col("_start") + F.col("_n")).alias("_end"))
    first, last = F.floor(F.col("_start") / size), F.floor((F.col("_end") - 1) / size)
    pieces = at.withColumn("window_no", F.explode(F.sequence(first + 1, last + 1)))
    held = F.least("_end", F.col("window_no") * size) - F.greatest("_start", (F.col("window_no") - 1) * size)
    times = F.array_sort(F.collect_list("us"))
    windows = pieces.groupBy(*SESSION, "window_no").agg(F.sum(held).alias("held"), times.alias("at")).where(F.col("held") == size)
    pauses = F.zip_with(F.slice("at", 2, F.greatest(F.size("at") - 1, F.lit(0))), F.slice("at", 1, F.greatest(F.size("at") - 1, F.lit(0))), lambda b, a: b - a)
    return windows.select(
        *SESSION, "window_no", F.size("at").cast("long").alias("n_messages"),
        ((F.array_max("at") - F.array_min("at")) / 1e6).alias("elapsed_s"), (F.coalesce(F.array_max(pauses), F.lit(0)) / 1e6).alias("longest_gap_s"),
    )


def monitoring_coverage(patients: DataFrame, sessions: DataFrame, features: DataFrame) -> DataFrame:
    """Per patient, how many walking windows were scored and how many sessions never got that far.

    A session's windows are scored after its tenth reliable one. `features` holds the walking windows.
    """
    order = Window.partitionBy(*SESSION).orderBy("window_no")
    reliable = features.where("is_reliable").select(*SESSION, "window_no", F.row_number().over(order).alias("at"))
    ready = reliable.where(F.col("at") == CALIBRATION_WINDOWS).select(*SESSION, F.col("window_no").alias("ready"))
    scored = F.coalesce(F.col("window_no") > F.col("ready"), F.lit(False))
    walked = features.join(ready, SESSION, "left").groupBy(*SESSION).agg(
        F.count("*").alias("walking"), F.count_if(scored).alias("scored"), F.max(F.when(scored, F.col("timestamp"))).alias("last_scored_at")
    )
    every = sessions.select(*SESSION).distinct().join(walked, SESSION, "left")
    totals = every.groupBy("patient_id").agg(
        F.count("*").alias("n_sessions"), F.count_if((F.col("walking") > 0) & (F.col("scored") == 0)).alias("unscored_sessions"),
        F.coalesce(F.sum("walking"), F.lit(0)).alias("walking_windows"), F.coalesce(F.sum("scored"), F.lit(0)).alias("scored_windows"),
        F.max("last_scored_at").alias("last_scored_at"),
    )
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_sessions", "unscored_sessions", "walking_windows", "scored_windows")]
    share = F.try_divide(F.col("scored_windows"), F.col("walking_windows"))
    return patients.select(F.col("id").alias("patient_id")).join(totals, "patient_id", "left").select("patient_id", *counts, share.alias("scored_share"), "last_scored_at")


def session_summary(sessions: DataFrame, windows: DataFrame, chunks: DataFrame) -> DataFrame:
    """Times, windows and steps of every session: as counted live and as found in its windows.

    `windows` has a row per complete window with is_walking and n_strides; `chunks` a row per live
    chunk with its steps and calories.
    """
    times = sessions.groupBy(*SESSION).agg(F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"))
    walking = F.coalesce("is_walking", F.lit(False))
    found = windows.groupBy(*SESSION).agg(
        F.count("*").alias("n_windows"), F.count_if(walking).alias("walking_windows"), F.sum(F.when(walking, F.col("n_strides") * 2)).alias("window_steps")
    )
    live = chunks.groupBy(*SESSION).agg(F.sum("steps").alias("live_steps"), F.sum("calories").alias("live_calories"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_windows", "walking_windows", "window_steps", "live_steps")]
    rows = times.join(found, SESSION, "left").join(live, SESSION, "left").select(
        *SESSION, "started_at", "ended_at", ((F.unix_micros("ended_at") - F.unix_micros("started_at")) / 1e6).alias("duration_s"),
        *counts, F.coalesce("live_calories", F.lit(0.0)).alias("live_calories"),
    )
    return rows.withColumn("steps_gap", F.col("live_steps") - F.col("window_steps"))
