"""Daily, weekly, monthly and yearly rollups and their keyed merges.

The daily rollup summarises stored window reports; the coarser grains are always built
from daily rows (each day weighs one in the means, cadence is a ratio of summed totals),
never from raw reports. Every aggregation is a plain hash aggregate with map-side partial
aggregation, keyed by (patient, period), so no single group can grow beyond one
patient-period.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.functions import periods as P
from stridelake.sources.tables import MEASURE_COLUMNS

GAIT_MEANS = ["avg_max_gyr_ms", "avg_val_gyr_hs", "avg_swing_time", "avg_stance_time", "avg_stride_cv"]
REPORT_FEATURES = ["max_gyr_ms", "val_gyr_hs", "swing_time", "stance_time", "stride_cv"]

# Grain -> (key column, key expression on a date column, id prefix)
GRAIN_KEYS = {
    "daily": ("report_date", None, "daily"),
    "weekly": ("report_week", P.iso_week_key, "weekly"),
    "monthly": ("report_month", P.month_key, "monthly"),
    "yearly": ("report_year", P.year_key, "yearly"),
}


def rollup_cadence(total_steps: Column, total_windows: Column) -> Column:
    """Steps per minute at half a minute per window; 0.0 when either total is null or zero."""
    cad = F.try_divide(total_steps.cast("double"), total_windows.cast("double") * F.lit(0.5))
    return F.when((F.coalesce(total_steps, F.lit(0)) == 0) | (F.coalesce(total_windows, F.lit(0)) == 0), F.lit(0.0)).otherwise(cad)


def report_id(prefix: str, patient_id: Column, key: Column) -> Column:
    """Deterministic rollup id '<prefix>_<patient>_<key>'."""
    return F.concat_ws("_", F.lit(prefix), patient_id.cast("string"), key.cast("string"))


def daily_rollup(reports: DataFrame) -> DataFrame:
    """One row per (patient, UTC day) over window reports whose status is exactly MONITORING."""
    monitored = reports.filter(F.col("status") == F.lit("MONITORING")).select(
        "patient_id",
        P.utc_date("timestamp").alias("report_date"),
        "steps",
        "calories",
        "distance_m",
        *REPORT_FEATURES,
        (F.col("gait_health") == F.lit("ANOMALY_DETECTED")).alias("is_anomaly"),
    )
    agg = monitored.groupBy("patient_id", "report_date").agg(
        F.count(F.lit(1)).alias("total_windows_analyzed"),
        F.coalesce(F.sum("steps"), F.lit(0)).cast("bigint").alias("total_steps"),
        F.coalesce(F.sum("calories"), F.lit(0.0)).alias("total_calories"),
        F.coalesce(F.sum("distance_m"), F.lit(0.0)).alias("total_distance_m"),
        *[F.avg(c).alias(f"avg_{c}") for c in REPORT_FEATURES],
        F.count_if(F.col("is_anomaly")).alias("anomaly_count"),
    )
    return agg.select(
        report_id("daily", F.col("patient_id"), P.day_key(F.col("report_date"))).alias("daily_report_id"),
        "patient_id",
        "report_date",
        "total_windows_analyzed",
        "total_steps",
        "total_calories",
        "total_distance_m",
        *GAIT_MEANS,
        rollup_cadence(F.col("total_steps"), F.col("total_windows_analyzed")).alias("avg_cadence"),
        "anomaly_count",
    )


def coarse_rollup(daily: DataFrame, grain: str) -> DataFrame:
    """Roll daily rows up to 'weekly', 'monthly' or 'yearly' rows per patient."""
    key_col, key_expr, prefix = GRAIN_KEYS[grain]
    if key_expr is None:
        raise ValueError("coarse_rollup needs a grain coarser than daily")
    keyed = daily.select("patient_id", key_expr(F.col("report_date")).alias(key_col), *MEASURE_COLUMNS)
    agg = keyed.groupBy("patient_id", key_col).agg(
        F.coalesce(F.sum("total_windows_analyzed"), F.lit(0)).cast("bigint").alias("total_windows_analyzed"),
        F.coalesce(F.sum("total_steps"), F.lit(0)).cast("bigint").alias("total_steps"),
        F.coalesce(F.sum("total_calories"), F.lit(0.0)).alias("total_calories"),
        F.coalesce(F.sum("total_distance_m"), F.lit(0.0)).alias("total_distance_m"),
        *[F.avg(c).alias(c) for c in GAIT_MEANS],
        F.coalesce(F.sum("anomaly_count"), F.lit(0)).cast("bigint").alias("anomaly_count"),
    )
    return agg.select(
        report_id(prefix, F.col("patient_id"), F.col(key_col)).alias(f"{prefix}_report_id"),
        "patient_id",
        key_col,
        "total_windows_analyzed",
        "total_steps",
        "total_calories",
        "total_distance_m",
        *GAIT_MEANS,
        rollup_cadence(F.col("total_steps"), F.col("total_windows_analyzed")).alias("avg_cadence"),
        "anomaly_count",
    )


def weekly_rollup(daily: DataFrame) -> DataFrame:
    return coarse_rollup(daily, "weekly")


def monthly_rollup(daily: DataFrame) -> DataFrame:
    return coarse_rollup(daily, "monthly")


def yearly_rollup(daily: DataFrame) -> DataFrame:
    return coarse_rollup(daily, "yearly")


def rollup_upsert(stored: DataFrame, fresh: DataFrame, grain: str = "daily") -> DataFrame:
    """Replace stored rows whose (patient, period) has a fresh row, insert new pairs, keep the rest.

    A replaced row keeps its stored report id. One full outer join on the natural key: both
    sides hold at most one row per key, so the join cannot fan out or skew on a hot patient.
    """
    key_col, _, prefix = GRAIN_KEYS[grain]
    id_col = f"{prefix}_report_id"
    keys = ["patient_id", key_col]
    s = stored.select(id_col, *keys, *MEASURE_COLUMNS, F.lit(True).alias("_stored"))
    f = fresh.select(
        F.col(id_col).alias("_fresh_id"), *keys, *[F.col(c).alias(f"_f_{c}") for c in MEASURE_COLUMNS], F.lit(True).alias("_fresh")
    )
    joined = s.join(f, keys, "full_outer")
    has_fresh = F.coalesce(F.col("_fresh"), F.lit(False))
    return joined.select(
        F.coalesce(F.col(id_col), F.col("_fresh_id")).alias(id_col),
        *keys,
        *[F.when(has_fresh, F.col(f"_f_{c}")).otherwise(F.col(c)).alias(c) for c in MEASURE_COLUMNS],
    )


def reports_exist_on(reports: DataFrame, day: dt.date) -> DataFrame:
    """A one-row-or-empty frame that is non-empty when any report of any status falls on `day`."""
    start, end = P.period_bounds(day, "day")
    return reports.filter((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end))).select(F.lit(1).alias("_any")).limit(1)


def refresh_daily_for_day(reports: DataFrame, daily: DataFrame, day: dt.date) -> DataFrame:
    """Recompute `day`'s daily rows from reports and merge them into the stored daily table.

    If no report of any status falls on `day`, the stored table is returned unchanged: the
    merge input is then empty, which the full outer join turns into the stored rows.
    The reports scan is range-filtered on the timestamp, so the parquet reader prunes row
    groups (and month partitions, when the table is partitioned).
    """
    start, end = P.period_bounds(day, "day")
    day_reports = reports.filter((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))
    fresh = daily_rollup(day_reports)
    return rollup_upsert(daily, fresh, "daily")


def refresh_coarse_for_day(daily: DataFrame, stored: DataFrame, grain: str, day: dt.date, patients: DataFrame | None = None) -> DataFrame:
    """Recompute the ISO week, month or year holding `day` from daily rows and merge it into `stored`."""
    period = {"weekly": "week", "monthly": "month", "yearly": "year"}[grain]
    start, end = P.period_bounds(day, period)
    in_period = daily.filter((F.col("report_date") >= F.lit(start.date())) & (F.col("report_date") < F.lit(end.date())))
    if patients is not None:
        in_period = in_period.join(patients.select("patient_id").distinct(), "patient_id", "left_semi")
    fresh = coarse_rollup(in_period, grain)
    return rollup_upsert(stored, fresh, grain)


def period_slice(reports: DataFrame, day: dt.date, grain: str, patient_id: int | None = None) -> DataFrame:
    """Window reports whose timestamp falls in the half-open UTC range of `day`'s period."""
    start, end = P.period_bounds(day, grain)
    cond = (F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end))
    if patient_id is not None:
        cond = cond & (F.col("patient_id") == F.lit(patient_id))
    return reports.filter(cond)


def refresh_coarse_for_pairs(daily: DataFrame, stored: DataFrame, grain: str, pairs: DataFrame) -> DataFrame:
    """Recompute the coarse rows of the (patient, period) holding each touched (patient_id,
    report_date) pair from daily rows, and merge them into `stored`; other rows stay."""
    key_col, key_expr, _ = GRAIN_KEYS[grain]
    touched = pairs.select("patient_id", key_expr(F.col("report_date")).alias(key_col)).distinct()
    keyed = daily.withColumn("_k", key_expr(F.col("report_date")))
    sub = keyed.join(touched.withColumnRenamed(key_col, "_k"), ["patient_id", "_k"], "left_semi").drop("_k")
    return rollup_upsert(stored, coarse_rollup(sub, grain), grain)


def compare_rollups(stored: DataFrame, fresh: DataFrame, grain: str, tolerance: float = 1e-6) -> DataFrame:
    """Each (patient, period) of both tables with its `problem`: 'missing' from `stored`, 'stale' if a
    measure differs, 'orphan' if not in `fresh`, else null.

    Doubles differ if they lie further apart than `tolerance` times the larger magnitude; null equals
    only null and NaN only NaN. `wrong_measures` names the differing ones of stale rows in byte order.
    """
    keys = ["patient_id", GRAIN_KEYS[grain][0]]
    sides = [d.select(*keys, F.struct(*MEASURE_COLUMNS).alias(name)) for d, name in ((stored, "s"), (fresh, "f"))]
    kinds = dict(fresh.select(*MEASURE_COLUMNS).dtypes)

    def differs(name: str) -> Column:
        a, b = F.col(f"s.{name}"), F.col(f"f.{name}")
        if kinds[name] != "double":
            return ~a.eqNullSafe(b)
        near = ~F.isnan(a) & ~F.isnan(b) & (F.abs(a - b) <= tolerance * F.greatest(F.abs(a), F.abs(b)))
        return ~(a.eqNullSafe(b) | F.coalesce(near, F.lit(False)))

    wrong = F.array_compact(F.array(*(F.when(differs(c), F.lit(c)) for c in sorted(MEASURE_COLUMNS))))
    problem = F.when(F.col("s").isNull(), "missing").when(F.col("f").isNull(), "orphan").when(F.size(wrong) > 0, "stale")
    return sides[0].join(sides[1], keys, "full_outer").select(
        *keys,
        problem.alias("problem"),
        F.when(problem == "stale", wrong).alias("wrong_measures"),
        F.col("s.total_steps").alias("stored_steps"),
        F.col("f.total_steps").alias("computed_steps"),
    )
