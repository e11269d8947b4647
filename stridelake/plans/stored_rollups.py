"""Rollups at rest: daily, weekly, monthly and yearly tables kept in versions below one folder.

Every job here follows the same path. Fresh daily rows are merged into the months they touch, the
week, month and year rows of the touched patients are computed again from daily rows, and one switch
makes all of it visible. A run that dies before the switch changes nothing; partitions that no
touched day lies in are neither read for writing nor written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.functions import periods as P
from stridelake.operators import reports as Q
from stridelake.operators import rollups as R
from stridelake.operators.facts import purged_before
from stridelake.plans.rollup_jobs import DEFAULT_TODAY, MONTHLY_ROLLUP_SQL, WEEKLY_ROLLUP_SQL, YEARLY_ROLLUP_SQL
from stridelake.session import scratch_folder
from stridelake.sources.tables import MEASURE_COLUMNS, SCHEMAS, Tables, stored_table, table_path
from stridelake.sources.versions import Staged, VersionedTables

COARSE = ("weekly", "monthly", "yearly")


def period_part(grain: str) -> Column:
    """The partition of a rollup row: the month of a daily one, the year of any other."""
    key = R.GRAIN_KEYS[grain][0]
    return P.month_key(F.col(key)) if grain == "daily" else F.substring(F.col(key).cast("string"), 1, 4)


def rollup_columns(grain: str) -> list[str]:
    return [f"{grain}_report_id", "patient_id", R.GRAIN_KEYS[grain][0], *MEASURE_COLUMNS]


def open_rollups(spark: SparkSession, base: str, store: str) -> VersionedTables:
    """The rollup tables below `store`; the first call takes over those that `base` holds."""
    tables = VersionedTables(spark, store)
    if tables.version:
        return tables
    staged = []
    for grain in ("daily", *COARSE):
        name = f"{grain}_averages"
        if stored_table(spark, table_path(base, name)) is not None:
            rows = spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))
            staged.append(tables.stage(name, rows, period_part(grain)))
    return tables.switch(staged)


def read_rollups(tables: VersionedTables, grain: str, parts: set[str] | None = None, staged: Staged | None = None) -> DataFrame:
    """Stored rows of one grain, an empty table if there are none."""
    rows = tables.read(f"{grain}_averages", parts, staged)
    return tables.spark.createDataFrame([], SCHEMAS[f"{grain}_averages"]) if rows is None else rows


def _months_around(days: list[dt.date]) -> set[str]:
    """Months with daily rows of any week, month or year that holds one of the days."""
    months = set()
    for year in {d.year for d in days}:
        months |= {f"{year}-{month:02d}" for month in range(1, 13)}
    for day in days:
        monday = day - dt.timedelta(days=day.weekday())
        months |= {f"{d:%Y-%m}" for d in (monday, monday + dt.timedelta(days=6))}
    return months


def store_refreshed(tables: VersionedTables, fresh: DataFrame, touched: DataFrame) -> VersionedTables:
    """Merge `fresh` daily rows and renew the coarse rows of all `touched(patient_id, report_date)`.

    Rows of other patients and periods stay as they are, also where they disagree with daily rows.
    """
    days = [row.report_date for row in touched.select("report_date").distinct().collect()]  # a row per day
    if not days:
        return tables
    months = {f"{d:%Y-%m}" for d in days}
    daily = tables.stage("daily_averages", R.rollup_upsert(read_rollups(tables, "daily", months), fresh), period_part("daily"))
    staged, around = [daily], read_rollups(tables, "daily", _months_around(days), daily)
    years = {str(y) for d in days for y in (d.year, d.isocalendar().year)}
    for grain in COARSE:
        merged = R.refresh_coarse_for_pairs(around, read_rollups(tables, grain, years), grain, touched)
        staged.append(tables.stage(f"{grain}_averages", merged.select(*rollup_columns(grain)), period_part(grain)))
    return tables.switch(staged)


def refresh_and_store(spark: SparkSession, base: str, store: str, today: dt.date | str = DEFAULT_TODAY) -> DataFrame:
    """The nightly refresh with its writes: yesterday's daily rows from window reports, then its
    ISO week, month and year from daily rows. Returns the stored daily table.

    Nothing changes if no report falls on the day or the day's reports have been purged.
    """
    day, reports = P.yesterday(today), Tables(spark, base).window_reports
    cutoff = purged_before(spark, store)
    tables = open_rollups(spark, base, store)
    if (cutoff is None or day >= cutoff) and not R.reports_exist_on(reports, day).isEmpty():
        start, end = P.period_bounds(day, "day")
        fresh = R.daily_rollup(reports.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end))))
        known = read_rollups(tables, "daily", _months_around([day])).select("patient_id").union(fresh.select("patient_id")).distinct()
        tables = store_refreshed(tables, fresh, known.withColumn("report_date", F.lit(day)))
    return read_rollups(tables, "daily")


def store_stopped_days(spark: SparkSession, stops: DataFrame, base: str, store: str) -> DataFrame:
    """Refresh the patients and days that session-stop requests name; returns the stored daily table.

    Days without a report of the patient and days whose reports have been purged stay as they are.
    """
    t, cutoff = Tables(spark, base), purged_before(spark, store)
    if cutoff is not None:
        stops = stops.where(P.utc_date("received_at") >= F.lit(cutoff))
    reports = t.window_reports.withColumn("report_date", P.utc_date("timestamp"))
    named = Q.stop_request_days(stops.dropDuplicates(["request_id"]), t.patients)
    touched = named.join(reports, ["patient_id", "report_date"], "left_semi")
    fresh = R.daily_rollup(reports.join(named, ["patient_id", "report_date"], "left_semi").drop("report_date"))
    return read_rollups(store_refreshed(open_rollups(spark, base, store), fresh, touched), "daily")


def store_all_days(spark: SparkSession, base: str, store: str) -> DataFrame:
    """Merge daily rows computed from all window reports, and all they touch; returns the daily table."""
    fresh = R.daily_rollup(Tables(spark, base).window_reports)
    return read_rollups(store_refreshed(open_rollups(spark, base, store), fresh, fresh.select("patient_id", "report_date")), "daily")


def all_grains(tables: VersionedTables) -> DataFrame:
    """The stored weekly, monthly and yearly rows in one table with their grain and period."""
    parts = []
    for grain in COARSE:
        report_id, patient, key, *measures = rollup_columns(grain)
        row = [F.lit(grain).alias("grain"), F.col(report_id).alias("report_id"), patient, F.col(key).cast("string").alias("period")]
        parts.append(read_rollups(tables, grain).select(*row, *measures))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def refresh_day_periods(spark: SparkSession, base: str, store: str, day: dt.date | str | None = None) -> DataFrame:
    """Renew the week, month and year rows of everyone with a daily row on `day` (by default the newest).

    Returns all stored coarse rows. Running twice equals running once; a day without rows changes nothing.
    """
    tables = open_rollups(spark, base, store)
    daily = read_rollups(tables, "daily")
    day = P.as_date(day) if day is not None else daily.agg(F.max("report_date")).first()[0]
    if day is not None:
        walked = daily.where(F.col("report_date") == F.lit(day)).select("patient_id", "report_date")
        tables = store_refreshed(tables, daily.limit(0), walked)
    return all_grains(tables)


def mend_rollups(spark: SparkSession, base: str, store: str) -> DataFrame:
    """Find coarse rows that are missing or disagree with the daily rows, and mend them.

    Returns one row per fault, as found before the repair: grain, patient_id, period, problem
    ('missing', 'stale' or 'orphan'), wrong_measures (names in byte order, only for stale rows),
    stored_steps and computed_steps. Missing rows are added, stale ones get the computed measures
    under their stored id, orphans stay. A second run finds only orphans.
    """
    tables = open_rollups(spark, base, store)
    daily, faults, staged = read_rollups(tables, "daily"), [], []
    for grain in COARSE:
        key, stored, fresh = R.GRAIN_KEYS[grain][0], read_rollups(tables, grain), R.coarse_rollup(daily, grain)
        found = R.compare_rollups(stored, fresh, grain).where("problem IS NOT NULL")
        faults.append(found.select(F.lit(grain).alias("grain"), "patient_id", F.col(key).cast("string").alias("period"), "problem", "wrong_measures", "stored_steps", "computed_steps"))
        faulty = found.where("problem <> 'orphan'").withColumn("part", period_part(grain))
        parts = {row.part for row in faulty.select("part").distinct().collect()}  # a row per year
        if parts:
            mended = fresh.join(faulty, ["patient_id", key], "left_semi")
            merged = R.rollup_upsert(read_rollups(tables, grain, parts), mended, grain)
            staged.append(tables.stage(f"{grain}_averages", merged.select(*rollup_columns(grain)), period_part(grain)))
    tables.switch(staged)  # the faults read the version before, whose files stay
    return faults[0].unionByName(faults[1]).unionByName(faults[2])


def weekly_rollup_refresh(spark: SparkSession, base: str, day: dt.date | str | None = None, store: str | None = None) -> DataFrame:
    """`refresh_day_periods` into `store`, by default a new folder below the checkpoint folder."""
    return refresh_day_periods(spark, base, store or scratch_folder(spark), day)


def rollup_repair(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """`mend_rollups` in `store`, by default a new folder below the checkpoint folder."""
    return mend_rollups(spark, base, store or scratch_folder(spark))


def _refresh_sql() -> str:
    """Stored coarse rows with those of the newest day's patients and periods computed again."""
    grains = []
    for grain, key, fresh, day_key in (
        ("weekly", "report_week", WEEKLY_ROLLUP_SQL, "printf('%d-W%02d', isoyear(d), week(d))"),
        ("monthly", "report_month", MONTHLY_ROLLUP_SQL, "strftime(d, '%Y-%m')"),
        ("yearly", "report_year", YEARLY_ROLLUP_SQL, "CAST(year(d) AS INTEGER)"),
    ):
        picks = ", ".join(f"CASE WHEN f.patient_id IS NOT NULL THEN f.{c} ELSE s.{c} END AS {c}" for c in MEASURE_COLUMNS)
        grains.append(f"""
SELECT '{grain}' AS grain, COALESCE(s.{grain}_report_id, f.{grain}_report_id) AS report_id,
       COALESCE(s.patient_id, f.patient_id) AS patient_id, CAST(COALESCE(s.{key}, f.{key}) AS VARCHAR) AS period, {picks}
FROM {grain}_averages s FULL OUTER JOIN (
  SELECT r.* FROM ({fresh}) r, (SELECT MAX(report_date) AS d FROM daily_averages) t
  WHERE r.{key} = {day_key} AND r.patient_id IN (SELECT patient_id FROM daily_averages WHERE report_date = d)
) f ON s.patient_id = f.patient_id AND s.{key} = f.{key}""")
    return "\nUNION ALL\n".join(grains)


WEEKLY_ROLLUP_REFRESH_SQL = _refresh_sql()


def _repair_sql() -> str:
    grains = []
    for grain, key, fresh in (("weekly", "report_week", WEEKLY_ROLLUP_SQL), ("monthly", "report_month", MONTHLY_ROLLUP_SQL), ("yearly", "report_year", YEARLY_ROLLUP_SQL)):
        differs = {
            c: f"abs(s.{c} - f.{c}) > 1e-6 * greatest(abs(s.{c}), abs(f.{c}))" if c.startswith("avg_") or c in ("total_calories", "total_distance_m") else f"s.{c} <> f.{c}"
            for c in sorted(MEASURE_COLUMNS)
        }
        wrong = ", ".join(f"CASE WHEN (s.{c} IS NULL) <> (f.{c} IS NULL) OR {d} THEN '{c}' END" for c, d in differs.items())
        grains.append(f"""
SELECT '{grain}' AS grain, COALESCE(s.patient_id, f.patient_id) AS patient_id, CAST(COALESCE(s.{key}, f.{key}) AS VARCHAR) AS period,
       CASE WHEN s.patient_id IS NULL THEN 'missing' WHEN f.patient_id IS NULL THEN 'orphan' ELSE 'stale' END AS problem,
       CASE WHEN s.patient_id IS NOT NULL AND f.patient_id IS NOT NULL THEN list_filter([{wrong}], lambda x: x IS NOT NULL) END AS wrong_measures,
       s.total_steps AS stored_steps, f.total_steps AS computed_steps
FROM {grain}_averages s FULL OUTER JOIN ({fresh}) f ON s.patient_id = f.patient_id AND s.{key} = f.{key}""")
    return "SELECT * FROM (" + "\nUNION ALL\n".join(grains) + ") WHERE problem <> 'stale' OR len(wrong_measures) > 0"


ROLLUP_REPAIR_SQL = _repair_sql()
