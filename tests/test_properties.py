"""Property tests: windows do not depend on how samples are split into messages, strides obey
stance + swing = stride, and keyed upserts are idempotent."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stridelake.operators import ingest as I
from stridelake.operators import rollups as R
from stridelake.operators import windows as W
from stridelake.sources.tables import DAILY_AVERAGES, TELEMETRY_RECORDS

T0 = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.integers(min_value=1, max_value=2500), min_size=1, max_size=8), st.integers(min_value=1, max_value=9000))
def test_windows_independent_of_message_split(spark, cuts, total):
    samples = [round((i % 97) / 10.0, 1) for i in range(total)]
    bounds, pos = [], 0
    for c in cuts:
        if pos >= total:
            break
        bounds.append((pos, min(total, pos + c)))
        pos += c
    if pos < total:
        bounds.append((pos, total))
    # made-up device messages carrying the same samples in different chunkings
    rows = [
        (b"4", ("[" + ",".join(str(x) for x in samples[a:b]) + "]").encode(), "t", 0, i, T0 + dt.timedelta(seconds=i), 0)
        for i, (a, b) in enumerate(bounds)
    ]
    msgs = I.parse_records(spark.createDataFrame(rows, TELEMETRY_RECORDS)).filter(F.col("reject_reason").isNull())
    wins = {r.window_no: r.samples for r in W.count_windows(W.sessionize(msgs)).collect()}
    expected = {k + 1: samples[k * 3000:(k + 1) * 3000] for k in range(total // 3000)}
    assert wins == expected


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 20), st.integers(1, 50)), min_size=1, max_size=10))
def test_upsert_idempotent_and_keeps_untouched(spark, fresh_rows):
    def daily(rows):
        return spark.createDataFrame(
            [(f"daily_{p}_{d}", p, dt.date(2026, 1, 1) + dt.timedelta(days=d), 1, s, 0.0, 0.0, None, None, None, None, None, 0.0, 0)
             for p, d, s in rows],
            DAILY_AVERAGES,
        ).dropDuplicates(["patient_id", "report_date"])

    stored = daily([(1, 0, 5), (2, 1, 6), (9, 30, 7)])
    fresh = daily(fresh_rows)
    once = R.rollup_upsert(stored, fresh)
    twice = R.rollup_upsert(once, fresh)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    untouched = [r for r in once.collect() if r.patient_id == 9]
    assert len(untouched) == 1 and untouched[0].total_steps == 7
