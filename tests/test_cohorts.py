"""Cohort statistics closed forms and the approximate percentile bound."""

import datetime as dt
import os

from stridelake.operators import cohorts as C
from stridelake.sources.tables import COHORT_BENCHMARK_DATA, Tables
from tests.conftest import data_root


def test_stats_closed_forms(spark):
    now = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    snap = spark.createDataFrame(
        [(30, "m", [1.0, 2.0, 3.0, 4.0], now), (31, "m", [2.0], now), (32, "m", [], now)], COHORT_BENCHMARK_DATA
    )
    s = {r.age_center: r for r in C.cohort_stats(snap).collect()}
    assert s[30].mean == 2.5 and round(s[30].lower, 3) == 1.209 and round(s[30].upper, 3) == 3.791
    assert s[31].sd == 0.0 and s[31].lower == 2.0
    assert s[32].size == 0 and s[32].mean is None and s[32].sd is None


def test_approx_percentile_within_one_point(spark):
    base = os.path.join(data_root(), "sf0.01")
    t = Tables(spark, base)
    exact = {(r.patient_id, r.metric): r.percentile for r in C.cohort_percentile(t.patients, t.daily_averages, t.cohort_benchmark_data).collect()}
    approx = {(r.patient_id, r.metric): r.percentile for r in C.approx_cohort_percentile(t.patients, t.daily_averages, t.cohort_benchmark_data).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        if e is None:
            assert approx[k] is None
        else:
            assert 0.0 <= approx[k] <= 100.0 and abs(approx[k] - e) <= 1.0
