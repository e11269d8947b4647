"""Physical-plan checks: filters reach the scan, relational jobs stay free of Python."""

import datetime as dt
import os

from stridelake.operators import rollups as R
from stridelake.plans import cohort_jobs, rollup_jobs
from stridelake.sources.tables import Tables
from tests.conftest import data_root


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_slice_pushes_timestamp_range_into_scan(spark):
    base = os.path.join(data_root(), "sf0.01")
    plan = _plan(R.period_slice(Tables(spark, base).window_reports, dt.date(2026, 3, 18), "week"))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan


def test_rollups_and_cohorts_run_without_python(spark):
    base = os.path.join(data_root(), "sf0.01")
    for df in (rollup_jobs.daily_rollup(spark, base), cohort_jobs.cohort_benchmark(spark, base)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEvalPython" not in plan


def test_daily_rollup_reads_only_needed_columns(spark):
    base = os.path.join(data_root(), "sf0.01")
    plan = _plan(rollup_jobs.daily_rollup(spark, base))
    assert "ReadSchema: struct<patient_id:bigint,timestamp:timestamp,status:string,gait_health:string" in plan
    assert "anomaly_score" not in plan.split("ReadSchema")[1].split(">")[0]
