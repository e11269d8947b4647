"""Rollup edge cases: ISO weeks, unweighted means, keyed upserts and idempotence."""

import datetime as dt

from stridelake.operators import reports as Q
from stridelake.operators import rollups as R
from stridelake.sources.tables import DAILY_AVERAGES


def _daily(spark, rows):
    full = []
    for pid, d, windows, steps, swing in rows:
        full.append((f"daily_{pid}_{d:%Y%m%d}", pid, d, windows, steps, 0.0, 0.0, None, None, swing, None, None, 0.0, 0))
    return spark.createDataFrame(full, DAILY_AVERAGES)


def test_iso_week_keys(spark):
    d = _daily(spark, [(1, dt.date(2024, 12, 30), 1, 1, 1.0), (1, dt.date(2021, 1, 3), 1, 1, 1.0), (1, dt.date(2027, 1, 1), 1, 1, 1.0)])
    keys = {r.report_date: (r.week_key, r.week_start, r.week_end) for r in Q.period_keys(d).collect()}
    assert keys[dt.date(2024, 12, 30)][0] == "2025-W01"
    assert keys[dt.date(2021, 1, 3)] == ("2020-W53", dt.date(2020, 12, 28), dt.date(2021, 1, 3))
    assert keys[dt.date(2027, 1, 1)][0] == "2026-W53"


def test_weekly_mean_weighs_each_day_once(spark):
    d = _daily(spark, [(1, dt.date(2026, 1, 5), 1, 10, 1.0), (1, dt.date(2026, 1, 6), 3, 30, 3.0)])
    w = R.weekly_rollup(d).collect()[0]
    assert w.avg_swing_time == 2.0 and w.total_windows_analyzed == 4 and w.avg_cadence == 40 / 2.0


def test_upsert_touches_only_fresh_keys_and_is_idempotent(spark):
    stored = _daily(spark, [(1, dt.date(2026, 1, 5), 1, 10, 1.0), (2, dt.date(2026, 1, 5), 2, 20, 2.0)])
    fresh = _daily(spark, [(1, dt.date(2026, 1, 5), 5, 50, 5.0), (3, dt.date(2026, 1, 5), 1, 1, 1.0)])
    once = R.rollup_upsert(stored, fresh)
    twice = R.rollup_upsert(once, fresh)
    a = sorted(map(tuple, once.collect()))
    assert a == sorted(map(tuple, twice.collect()))
    by = {r.patient_id: r for r in once.collect()}
    assert by[1].total_steps == 50 and by[2].total_steps == 20 and by[3].total_steps == 1


def test_coarse_refresh_touches_only_given_patient_periods(spark):
    daily = _daily(spark, [(1, dt.date(2026, 1, 5), 1, 10, 1.0), (1, dt.date(2026, 1, 20), 1, 30, 1.0), (2, dt.date(2026, 1, 5), 1, 7, 1.0)])
    stored = R.weekly_rollup(_daily(spark, [(1, dt.date(2026, 1, 5), 1, 999, 1.0), (2, dt.date(2026, 1, 5), 1, 888, 1.0)]))
    pairs = spark.createDataFrame([(1, dt.date(2026, 1, 6))], "patient_id long, report_date date")
    got = {(r.patient_id, r.report_week): r.total_steps for r in R.refresh_coarse_for_pairs(daily, stored, "weekly", pairs).collect()}
    assert got == {(1, "2026-W02"): 10, (2, "2026-W02"): 888}
