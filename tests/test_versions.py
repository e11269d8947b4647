"""Stored rollups: a run that dies changes nothing, and only touched periods are written."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stridelake.plans import stored_rollups as S
from stridelake.sources.tables import DAILY_AVERAGES, Tables
from stridelake.sources.versions import VersionedTables


@pytest.fixture
def base(spark, tmp_path):
    """Two patients, made up for the test, who walk on days around the turn of a year."""
    days = [dt.date(2025, 11, 3), dt.date(2025, 12, 29), dt.date(2026, 1, 1), dt.date(2026, 1, 20), dt.date(2026, 3, 2)]
    rows = [(f"daily_{p}_{d:%Y%m%d}", p, d, 2, 10 * p + d.month, 1.0, 1.0, None, float("nan"), 1.0, 1.0, 1.0, 9.0, 0) for p in (1, 2) for d in days]
    folder = str(tmp_path / "base")
    spark.createDataFrame(rows, DAILY_AVERAGES).write.parquet(f"{folder}/daily_averages.parquet")
    return folder


def contents(spark, store):
    tables = VersionedTables(spark, store)
    return {g: sorted(map(str, S.read_rollups(tables, g).collect())) for g in ("daily", *S.COARSE)}


@pytest.mark.parametrize("writes", [1, 3])
def test_a_run_killed_between_its_writes_loses_nothing(spark, base, tmp_path, monkeypatch, writes):
    store = str(tmp_path / "store")
    S.refresh_day_periods(spark, base, store, dt.date(2026, 1, 1))
    before, stage = contents(spark, store), VersionedTables.stage
    left = [writes]

    def dying(self, *args):
        if not left[0]:
            raise KeyboardInterrupt
        left[0] -= 1
        return stage(self, *args)

    monkeypatch.setattr(VersionedTables, "stage", dying)
    with pytest.raises(KeyboardInterrupt):
        S.refresh_day_periods(spark, base, store)
    monkeypatch.undo()
    assert contents(spark, store) == before
    S.refresh_day_periods(spark, base, store)
    after = contents(spark, store)
    assert after["daily"] == before["daily"] and all(set(before[g]) < set(after[g]) for g in S.COARSE[:2])


def test_a_refresh_writes_only_the_periods_it_touches(spark, base, tmp_path):
    store = str(tmp_path / "store")
    rows = S.refresh_day_periods(spark, base, store, dt.date(2026, 1, 1))
    # The week holds days of two years; each patient's week, month and year are there once.
    assert {(r.grain, r.period, r.total_windows_analyzed) for r in rows.collect()} == {("weekly", "2026-W01", 4), ("monthly", "2026-01", 4), ("yearly", "2026", 6)}
    written = {p.name for p in (tmp_path / "store" / "data" / "daily_averages").iterdir()}
    S.refresh_day_periods(spark, base, store, dt.date(2026, 3, 2))
    (new,) = {p.name for p in (tmp_path / "store" / "data" / "daily_averages").iterdir()} - written
    assert {p.name for p in (tmp_path / "store" / "data" / "daily_averages" / new).glob("part=*")} == {"part=2026-03"}
    before = contents(spark, store)
    S.refresh_day_periods(spark, base, store, dt.date(2026, 3, 2))
    S.refresh_day_periods(spark, base, store, dt.date(2026, 3, 3))
    assert contents(spark, store) == before


def test_two_runs_do_not_overwrite_each_other(spark, base, tmp_path):
    store = str(tmp_path / "store")
    S.open_rollups(spark, base, store)
    one, other = VersionedTables(spark, store), VersionedTables(spark, store)
    rows = S.read_rollups(one, "daily", {"2026-01"})
    one.switch([one.stage("daily_averages", rows.withColumn("total_steps", F.lit(5)), S.period_part("daily"))])
    with pytest.raises(RuntimeError, match="another run"):
        other.switch([other.stage("daily_averages", rows, S.period_part("daily"))])
    assert VersionedTables(spark, store).read("daily_averages", {"2026-01"}).where("total_steps = 5").count() == 4


def test_a_repair_leaves_only_orphans(spark, sf0001, tmp_path):
    store = str(tmp_path / "store")
    first = S.mend_rollups(spark, sf0001, store).groupBy("problem").count().collect()
    assert {r.problem for r in first} >= {"missing", "stale"}
    second = S.mend_rollups(spark, sf0001, store).groupBy("problem").count().collect()
    assert {r.problem: r["count"] for r in second} == {r.problem: r["count"] for r in first if r.problem == "orphan"}
    ids = {r[0] for r in Tables(spark, sf0001).weekly_averages.select("weekly_report_id").collect()}
    assert ids <= {r[0] for r in VersionedTables(spark, store).read("weekly_averages").select("weekly_report_id").collect()}


def test_all_days_are_stored_by_period(spark, sf0001, tmp_path):
    tables = Tables(spark, sf0001)
    stored = S.store_all_days(spark, sf0001, str(tmp_path / "store"))
    days = S.R.daily_rollup(tables.window_reports).select("patient_id", "report_date").union(tables.daily_averages.select("patient_id", "report_date"))
    assert stored.count() == days.distinct().count()
