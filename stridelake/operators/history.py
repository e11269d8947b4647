"""What a patient's stored history shows: anomaly episodes, re-scored reports, slow change, silence."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.functions.periods import utc_date
from stridelake.operators import anomaly as A
from stridelake.operators.rollups import GAIT_MEANS
from stridelake.operators.strides import RELIABLE_STRIDES
from stridelake.operators.windows import sessionize
from stridelake.session import ship_package

EPISODE_GAP_SECONDS = 1800
_DAY = 86_400
#: A stored score this close to zero counts as normal: identical reports may differ by rounding.
ROUNDING = 1e-9


def anomaly_episodes(anomalies: DataFrame, reports: DataFrame, gap_seconds: int = EPISODE_GAP_SECONDS) -> DataFrame:
    """Runs of a patient's anomalies with no pause longer than `gap_seconds`, numbered by time.

    Anomalies carry their report's timestamp already. `n_windows` counts all the patient's reports
    from the first anomaly to the last. Days are numbered on their own and shifted by what earlier
    days hold, and reports meet episodes day by day, so no task holds a whole patient.
    """
    rows = anomalies.select("patient_id", "timestamp", F.lit(0).alias("partition"), F.col("anomaly_id").alias("offset"),
                            F.lit(False).alias("is_start"), "anomaly_score", "root_cause_feature")
    numbered = sessionize(rows, gap_seconds, _DAY, dedupe=False).withColumnRenamed("session_no", "episode_no")
    key = ["patient_id", "episode_no"]
    causes = numbered.where("root_cause_feature IS NOT NULL").groupBy(*key, "root_cause_feature").count()
    main = causes.groupBy(*key).agg(F.min(F.struct(-F.col("count"), "root_cause_feature"))["root_cause_feature"].alias("main_cause"))
    episodes = numbered.groupBy(*key).agg(
        F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"), F.count("*").alias("n_anomalies"), F.min("anomaly_score").alias("worst_score")
    )
    days = F.sequence(utc_date("started_at"), utc_date("ended_at"))
    spans = episodes.select(*key, "started_at", "ended_at", F.explode(days).alias("day"))
    seen = reports.select("patient_id", F.col("timestamp").alias("at"), utc_date("timestamp").alias("day"))
    inside = seen.join(spans, ["patient_id", "day"]).where("at BETWEEN started_at AND ended_at").groupBy(*key).agg(F.count("*").alias("n_windows"))
    return episodes.join(inside, key, "left").join(main, key, "left").select(
        *key, "started_at", "ended_at", "n_anomalies", F.coalesce("n_windows", F.lit(0)).alias("n_windows"), "worst_score", "main_cause"
    )


_BACKTEST = "window_report_id string, timestamp timestamp, patient_id long, anomaly_score double, new_health string, stored_health string, changed boolean"


def _follow_patients(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Score rows sorted by patient and time; only the open patient's baseline outlives a batch."""
    patient, baseline = None, None
    for batch in batches:
        for key, rows in batch.groupby("patient_id", sort=False):
            vectors = rows[A.MODEL_FEATURES].to_numpy(dtype=np.float64)
            if key != patient:
                patient, baseline = key, vectors[:0]
            judged, baseline = A.follow_baseline(vectors, (rows["n_strides"] >= RELIABLE_STRIDES).to_numpy(), baseline, ROUNDING)
            found = rows[["window_report_id", "timestamp", "patient_id"]].assign(
                anomaly_score=judged["anomaly_score"], new_health=judged["gait_health"], stored_health=rows["gait_health"]
            )[judged["scored"]]
            if len(found):
                yield found.assign(changed=found["new_health"] != found["stored_health"])


def monitor_backtest(reports: DataFrame) -> DataFrame:
    """Judge all stored reports again, each patient against one baseline that lasts and moves on.

    Reports without a stride count or with a model feature that is null or not finite are left out.
    The history passes through the task piece by piece in time order, whatever its length.
    """
    ship_package(reports.sparkSession)
    whole = F.col("n_strides").isNotNull()
    for feature in A.MODEL_FEATURES:
        whole &= F.col(feature).isNotNull() & ~F.isnan(feature) & (F.abs(F.col(feature)) != float("inf"))
    rows = reports.where(whole).select("window_report_id", "timestamp", "patient_id", "gait_health", "n_strides", *A.MODEL_FEATURES)
    ordered = rows.repartition("patient_id").sortWithinPartitions("patient_id", "timestamp", "window_report_id")
    return ordered.mapInPandas(_follow_patients, _BACKTEST)


_DRIFT = "patient_id long, feature string, n_days long, first_day date, last_day date, slope_per_year double, trend_z double"


def _drift(rows: pd.DataFrame) -> pd.DataFrame:
    """Theil-Sen slope and Mann-Kendall statistic of one patient's daily values, a row per day."""
    rows, found = rows.sort_values("day"), []
    for feature in GAIT_MEANS:
        held = rows[rows[feature].notna()]
        n, values = len(held), held[feature].to_numpy(dtype=np.float64)
        if n < 2:
            continue
        days = held["day_no"].to_numpy(dtype=np.float64)
        earlier, later = np.triu_indices(n, 1)
        rise = values[later] - values[earlier]
        slope = float(np.median(rise / (days[later] - days[earlier]))) * 365
        balance = int(np.sign(rise).sum())
        ties = np.unique(values, return_counts=True)[1].astype(object)
        spread = (n * (n - 1) * (2 * n + 5) - int((ties * (ties - 1) * (2 * ties + 5)).sum())) / 18
        z = (balance - np.sign(balance)) / np.sqrt(spread) if balance else 0.0
        found.append((rows["patient_id"].iloc[0], feature, n, held["day"].iloc[0], held["day"].iloc[-1], slope, float(z)))
    return pd.DataFrame(found, columns=["patient_id", "feature", "n_days", "first_day", "last_day", "slope_per_year", "trend_z"])


def gait_drift(daily: DataFrame) -> DataFrame:
    """Slow change of each gait feature per patient: median slope over all pairs of days, and its trend.

    Values of one day are averaged, leaving out null and non-finite ones; features with fewer than two
    days are left out. A group holds one row per calendar day of a patient.
    """
    ship_package(daily.sparkSession)
    finite = {c: F.when(~F.isnan(c) & (F.abs(F.col(c)) != float("inf")), F.col(c)) for c in GAIT_MEANS}
    days = daily.where("report_date IS NOT NULL").groupBy("patient_id", F.col("report_date").alias("day")).agg(*(F.avg(v).alias(c) for c, v in finite.items()))
    return days.withColumn("day_no", F.unix_date("day")).groupBy("patient_id").applyInPandas(_drift, _DRIFT)


def silent_patients(patients: DataFrame, active: DataFrame, today: F.Column) -> DataFrame:
    """Days since each patient was last active, against the longest pause before.

    `active(patient_id, day)` may repeat; days from `today` on are ignored. Patients who were never
    active are included.
    """
    days = active.where(F.col("day") < today).distinct()
    pause = F.datediff("day", F.lag("day").over(Window.partitionBy("patient_id").orderBy("day")))  # a row per calendar day
    known = days.withColumn("pause", pause).groupBy("patient_id").agg(F.max("day").alias("last_active_day"), F.max("pause").alias("longest_pause"))
    silent = F.datediff(today, "last_active_day")
    return patients.select(F.col("id").alias("patient_id"), "caretaker_id").join(known, "patient_id", "left").select(
        "patient_id", "caretaker_id", "last_active_day", silent.alias("silent_days"), "longest_pause", (silent > F.col("longest_pause")).alias("unusual")
    )
