"""Daily ingest quality counters against a plain-Python count over the same records."""

import datetime as dt
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from stridelake.operators.quality import ingest_quality_daily
from stridelake.sources.tables import Tables
from tests import telemetry_reference as TR
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_quality_counters_match_brute_force(spark, folder):
    base = os.path.join(data_root(), folder)
    rows = pq.read_table(os.path.join(base, "telemetry_records.parquet")).to_pylist()

    def day(ts):
        return ts.astimezone(dt.timezone.utc).date()

    exp = defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    first = {}
    for r in rows:
        exp[day(r["timestamp"])][0] += 1
        first.setdefault((r["partition"], r["offset"]), r)
    by_part = defaultdict(list)
    for (p, o), r in first.items():
        d = day(r["timestamp"])
        exp[d][1] += 1
        ok, payload = TR.decode(r["value"])
        pid, _ = TR.patient_of(r["key"], payload, ok)
        raw = TR.raw_samples(payload, ok)
        if not ok or pid is None or raw is None:
            exp[d][3] += 1
        else:
            exp[d][4] += sum(1 for x in raw if TR.to_double(x) is not None)
        by_part[p].append((o, r["timestamp"]))
    for p, recs in by_part.items():
        recs.sort()
        top = None
        for o, ts in recs:
            if top is not None and ts < top:
                exp[day(ts)][5] += 1
            top = ts if top is None or ts > top else top
    for v in exp.values():
        v[2] = v[0] - v[1]
    got = {r.day: [r.n_rows, r.n_records, r.n_repeats, r.n_rejected, r.n_samples, r.n_late] for r in ingest_quality_daily(Tables(spark, base).telemetry_records).collect()}
    assert got == dict(exp)
