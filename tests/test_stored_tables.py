"""Tables that jobs store must survive later runs, whatever kind of path names them."""

import datetime as dt

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from stridelake.plans.fact_jobs import partitioned_load, purge_and_store, retention_purge
from stridelake.plans.stored_rollups import refresh_and_store, store_stopped_days
from stridelake.sources.tables import Tables, stored_table
from stridelake.sources.versions import VersionedTables


def test_refreshes_of_two_days_keep_both(spark, sf0001, tmp_path):
    store = f"file://{tmp_path}/rollups"
    days = sorted(r[0] for r in Tables(spark, sf0001).window_reports.selectExpr("to_date(timestamp) AS d").where("d IS NOT NULL").distinct().collect())
    first, second = days[0], days[-1]

    def weeks():
        return {tuple(r) for r in VersionedTables(spark, store).read("weekly_averages").select("patient_id", "report_week").collect()}

    refresh_and_store(spark, sf0001, store, today=first + dt.timedelta(days=1))
    before = weeks()
    daily = refresh_and_store(spark, sf0001, store, today=second + dt.timedelta(days=1))
    assert {first, second} <= {r[0] for r in daily.select("report_date").distinct().collect()}
    assert before and before < weeks()


def test_a_failed_read_does_not_count_as_nothing_stored(spark, tmp_path):
    assert stored_table(spark, f"file://{tmp_path}/none") is None
    (tmp_path / "broken").mkdir()
    assert stored_table(spark, str(tmp_path / "broken")) is None
    (tmp_path / "broken" / "part-0.parquet").write_text("made up for the test: no parquet file")
    with pytest.raises((PySparkException, Py4JJavaError)):
        stored_table(spark, str(tmp_path / "broken"))


def test_a_purge_rewrites_only_months_that_lose_rows(spark, sf0001, tmp_path):
    store = str(tmp_path)
    partitioned_load(spark, sf0001, output=store)

    def files():
        return {p.parent.name: {q.name for q in p.parent.glob("*.parquet")} for p in tmp_path.glob("window_reports/*/*.parquet")}

    before = files()
    months = sorted(month.split("=")[1] for month in before)
    today = dt.date.fromisoformat(f"{months[len(months) // 2]}-01")
    rewritten = purge_and_store(spark, store, today)
    after = files()
    assert rewritten and max(rewritten) < f"{today:%Y-%m}"
    assert {m.split("=")[1] for m in before if before[m] != after.get(m)} == set(rewritten)
    left = {r[0] for r in spark.read.parquet(f"{store}/window_reports").select("window_report_id").collect()}
    assert left == {r[0] for r in retention_purge(spark, sf0001, today=today).select("window_report_id").collect()}
    assert purge_and_store(spark, store, today) == []
    before = sorted(map(str, Tables(spark, sf0001).daily_averages.collect()))
    assert sorted(map(str, refresh_and_store(spark, sf0001, store, today=today).collect())) == before


def test_session_stops_refresh_their_day_unless_it_was_purged(spark, sf0001, tmp_path):
    tables = Tables(spark, sf0001)
    report = tables.window_reports.join(tables.patients.selectExpr("id AS patient_id", "user_id"), "patient_id").where("user_id IS NOT NULL").first()
    stop = [("stop", report.user_id, "stop_session", None, report.timestamp)]
    stops = spark.createDataFrame(stop, tables.api_requests.schema)
    week = f"{report.timestamp:%G-W%V}"
    stored, steps = tables.weekly_averages, []
    for name, purged in (("whole", False), ("purged", True)):
        store = f"{tmp_path}/{name}"
        if purged:
            cutoff = report.timestamp.date() + dt.timedelta(days=2)
            spark.createDataFrame([(cutoff,)], "cutoff date").write.parquet(f"{store}/purged_before")
        store_stopped_days(spark, stops, sf0001, store)
        changed = VersionedTables(spark, store).read("weekly_averages").select(*stored.columns).exceptAll(stored)
        steps.append([(r.patient_id, r.report_week) for r in changed.collect()])
    assert steps == [[(report.patient_id, week)], []]
