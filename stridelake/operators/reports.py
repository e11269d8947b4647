"""Read-side report queries over stored reports and rollups, for every patient at once.

Each per-patient lookup of a serving API becomes one set-oriented job: newest rows are
`max(struct)` aggregates or `row_number` top-k (planned as a partial WindowGroupLimit
before the shuffle, so a patient with many rows ships at most k rows per map task).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.functions import periods as P
from stridelake.operators.rollups import GAIT_MEANS, rollup_cadence
from stridelake.sources.tables import MEASURE_COLUMNS


def latest_window_report(reports: DataFrame) -> DataFrame:
    """Each patient's newest window report (greatest timestamp, then greatest id), any status."""
    cols = ["window_report_id", "status", "gait_health", "anomaly_score", "steps"]
    newest = reports.groupBy("patient_id").agg(
        F.max(F.struct("timestamp", *cols)).alias("r")
    )
    return newest.select(
        "patient_id",
        F.col("r.window_report_id").alias("window_report_id"),
        F.col("r.timestamp").alias("timestamp"),
        F.col("r.status").alias("status"),
        F.col("r.gait_health").alias("gait_health"),
        F.col("r.anomaly_score").alias("anomaly_score"),
        F.col("r.steps").alias("steps"),
    )


def latest_daily(daily: DataFrame) -> DataFrame:
    """Each patient's newest daily row, however old."""
    newest = daily.groupBy("patient_id").agg(F.max(F.struct("report_date", *MEASURE_COLUMNS)).alias("r"))
    return newest.select("patient_id", "r.report_date", *[F.col(f"r.{c}").alias(c) for c in MEASURE_COLUMNS])


def recent_rows(rollup: DataFrame, key_col: str, k: int) -> DataFrame:
    """Each patient's last `k` rows by `key_col`, numbered oldest first (rank_no 1 is the oldest)."""
    newest_first = Window.partitionBy("patient_id").orderBy(F.col(key_col).desc())
    ranked = rollup.withColumn("_rn", F.row_number().over(newest_first)).filter(F.col("_rn") <= k)
    per_patient = Window.partitionBy("patient_id")
    ranked = ranked.withColumn("rank_no", (F.count(F.lit(1)).over(per_patient) - F.col("_rn") + 1).cast("int"))
    return ranked.select("patient_id", key_col, "rank_no", *MEASURE_COLUMNS)


def stop_request_days(requests: DataFrame, patients: DataFrame) -> DataFrame:
    """Distinct (patient_id, UTC day) of session-stop requests made by a patient's own account."""
    stops = requests.filter(F.col("kind") == F.lit("stop_session")).select(
        "user_id", P.utc_date("received_at").alias("report_date")
    )
    owners = patients.filter(F.col("user_id").isNotNull()).select(F.col("user_id"), F.col("id").alias("patient_id"))
    return stops.join(owners, "user_id").select("patient_id", "report_date").distinct()


def daily_by_date(daily: DataFrame, wanted: DataFrame) -> DataFrame:
    """The daily row for each requested (patient_id, report_date), with found=false and nulls when absent."""
    stored = daily.select("patient_id", "report_date", F.lit(True).alias("_found"), *MEASURE_COLUMNS)
    joined = wanted.select("patient_id", "report_date").join(stored, ["patient_id", "report_date"], "left")
    return joined.select(
        "patient_id", "report_date", F.coalesce(F.col("_found"), F.lit(False)).alias("found"), *MEASURE_COLUMNS
    )


def anomaly_history(anomalies: DataFrame, patients: DataFrame) -> DataFrame:
    """Every logged anomaly of a known patient, unordered and without limit."""
    known = patients.select(F.col("id").alias("patient_id"))
    return anomalies.join(known, "patient_id", "left_semi").select(
        "anomaly_id", "window_id", "patient_id", "timestamp", "anomaly_score", "root_cause_feature", "z_score"
    )


def caretaker_status(patients: DataFrame) -> DataFrame:
    """Whether each patient has a caretaker, and which."""
    return patients.select(
        F.col("id").alias("patient_id"),
        F.col("caretaker_id").isNotNull().alias("has_caretaker"),
        "caretaker_id",
    )


COMPARED = ["total_steps", "avg_cadence", "avg_stride_cv", "anomaly_count"]


def period_comparison(daily: DataFrame, day: dt.date) -> DataFrame:
    """Current and previous ISO week, month and year rollups of every patient for `day`.

    One pass over the daily rows: each row is tagged, per grain, as belonging to the current
    period, the previous one or neither, and a single (patient, grain) aggregate builds both
    sides. A missing period yields nulls; it is never replaced by an older one.
    """
    d = F.lit(day)
    rd = F.col("report_date")
    grains = [
        ("week", P.iso_week_key(d), P.previous_week_key(d), P.iso_week_key(rd)),
        ("month", P.month_key(d), P.previous_month_key(d), P.month_key(rd)),
        ("year", P.year_key(d).cast("string"), P.previous_year(d).cast("string"), P.year_key(rd).cast("string")),
    ]
    tags = F.array(
        *[
            F.struct(
                F.lit(g).alias("grain"),
                cur.alias("latest_key"),
                prev.alias("previous_key"),
                F.when(rk == cur, F.lit("latest")).when(rk == prev, F.lit("previous")).alias("side"),
            )
            for g, cur, prev, rk in grains
        ]
    )
    tagged = daily.select("patient_id", F.inline(tags), *MEASURE_COLUMNS)

    def side_sum(side: str, c: str):
        return F.sum(F.when(F.col("side") == side, F.coalesce(F.col(c), F.lit(0)))).cast("bigint")

    aggs = []
    for side in ("latest", "previous"):
        aggs += [
            side_sum(side, "total_steps").alias(f"{side}_total_steps"),
            side_sum(side, "total_windows_analyzed").alias(f"{side}_total_windows"),
            F.avg(F.when(F.col("side") == side, F.col("avg_stride_cv"))).alias(f"{side}_avg_stride_cv"),
            side_sum(side, "anomaly_count").alias(f"{side}_anomaly_count"),
        ]
    agg = tagged.groupBy("patient_id", "grain", "latest_key", "previous_key").agg(*aggs)

    def cadence(side: str):
        return F.when(F.col(f"{side}_total_steps").isNotNull(), rollup_cadence(F.col(f"{side}_total_steps"), F.col(f"{side}_total_windows")))

    return agg.select(
        "patient_id",
        "grain",
        "latest_key",
        "previous_key",
        "latest_total_steps",
        "previous_total_steps",
        cadence("latest").alias("latest_avg_cadence"),
        cadence("previous").alias("previous_avg_cadence"),
        "latest_avg_stride_cv",
        "previous_avg_stride_cv",
        "latest_anomaly_count",
        "previous_anomaly_count",
    )


def period_keys(dates: DataFrame) -> DataFrame:
    """Period keys of each distinct report_date."""
    d = F.col("report_date")
    return dates.select("report_date").distinct().select(
        "report_date",
        P.day_key(d).alias("day_key"),
        P.iso_week_key(d).alias("week_key"),
        P.month_key(d).alias("month_key"),
        P.year_key(d).alias("year"),
        P.week_start(d).alias("week_start"),
        P.week_end(d).alias("week_end"),
    )


ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def previous_period_keys(date_texts: DataFrame) -> DataFrame:
    """Parse 'yyyy-MM-dd' texts and give current and previous week, month and year keys."""
    t = F.col("date_text")
    parsed = F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))
    base = date_texts.select("date_text").distinct().withColumn("_d", parsed)
    d = F.col("_d")
    ok = d.isNotNull()
    return base.select(
        "date_text",
        ok.alias("valid"),
        F.when(ok, P.iso_week_key(d)).alias("week_key"),
        F.when(ok, P.previous_week_key(d)).alias("prev_week_key"),
        F.when(ok, P.month_key(d)).alias("month_key"),
        F.when(ok, P.previous_month_key(d)).alias("prev_month_key"),
        F.when(ok, P.year_key(d)).alias("year"),
        F.when(ok, P.previous_year(d)).alias("prev_year"),
    )


def report_ids(daily: DataFrame) -> DataFrame:
    """Deterministic daily, weekly, monthly and yearly ids for every stored daily row."""
    d = F.col("report_date")
    pid = F.col("patient_id").cast("string")
    return daily.select(
        "daily_report_id",
        F.concat_ws("_", F.lit("daily"), pid, P.day_key(d)).alias("daily_id"),
        F.concat_ws("_", F.lit("weekly"), pid, P.iso_week_key(d)).alias("weekly_id"),
        F.concat_ws("_", F.lit("monthly"), pid, P.month_key(d)).alias("monthly_id"),
        F.concat_ws("_", F.lit("yearly"), pid, P.year_key(d).cast("string")).alias("yearly_id"),
    )


def anomaly_cause_summary(anomalies: DataFrame) -> DataFrame:
    """Monthly anomaly counts by root-cause feature, with distinct patients and mean |z|."""
    return (
        anomalies.select(
            F.date_format(P.utc_date("timestamp"), "yyyy-MM").alias("month"),
            "root_cause_feature",
            "patient_id",
            F.abs("z_score").alias("abs_z"),
        )
        .groupBy("month", "root_cause_feature")
        .agg(
            F.count(F.lit(1)).alias("n_anomalies"),
            F.countDistinct("patient_id").alias("n_patients"),
            F.avg("abs_z").alias("mean_abs_z"),
        )
    )


def patient_activity_trend(daily: DataFrame) -> DataFrame:
    """Per patient and month: active days, steps, anomaly days and mean steps per active day."""
    agg = (
        daily.select("patient_id", P.month_key(F.col("report_date")).alias("month"), "total_windows_analyzed", "total_steps", "anomaly_count")
        .groupBy("patient_id", "month")
        .agg(
            F.count_if(F.col("total_windows_analyzed") > 0).alias("active_days"),
            F.coalesce(F.sum("total_steps"), F.lit(0)).cast("bigint").alias("total_steps"),
            F.count_if(F.col("anomaly_count") > 0).alias("anomaly_days"),
        )
    )
    return agg.withColumn("mean_daily_steps", F.try_divide(F.col("total_steps").cast("double"), F.col("active_days").cast("double")))


def caretaker_overview(caretakers: DataFrame, patients: DataFrame, anomalies: DataFrame, reports: DataFrame, today: dt.date) -> DataFrame:
    """Per caretaker: roster size, anomalies of the last 7 days, and the newest report of the roster.

    Anomalies and reports are reduced per patient first (partial aggregation), then joined
    to the small patient dimension and reduced per caretaker, so no caretaker group ever
    holds raw fact rows.
    """
    start = dt.datetime(today.year, today.month, today.day, tzinfo=dt.timezone.utc) - dt.timedelta(days=7)
    end = start + dt.timedelta(days=7)
    recent = (
        anomalies.filter((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))
        .groupBy("patient_id")
        .agg(F.count(F.lit(1)).alias("n_anom"))
    )
    last = reports.groupBy("patient_id").agg(F.max("timestamp").alias("last_ts"))
    roster = patients.filter(F.col("caretaker_id").isNotNull()).select(F.col("id").alias("patient_id"), "caretaker_id")
    per_patient = roster.join(recent, "patient_id", "left").join(last, "patient_id", "left")
    per_caretaker = per_patient.groupBy("caretaker_id").agg(
        F.count(F.lit(1)).alias("n_patients"),
        F.coalesce(F.sum("n_anom"), F.lit(0)).cast("bigint").alias("n_anomalies"),
        F.count_if(F.col("n_anom") > 0).alias("n_patients_with_anomaly"),
        F.max("last_ts").alias("last_report_at"),
    )
    out = caretakers.select(F.col("id").alias("caretaker_id")).distinct().join(per_caretaker, "caretaker_id", "left")
    return out.select(
        "caretaker_id",
        F.coalesce("n_patients", F.lit(0)).cast("bigint").alias("n_patients"),
        F.coalesce("n_anomalies", F.lit(0)).cast("bigint").alias("n_anomalies"),
        F.coalesce("n_patients_with_anomaly", F.lit(0)).cast("bigint").alias("n_patients_with_anomaly"),
        "last_report_at",
    )
