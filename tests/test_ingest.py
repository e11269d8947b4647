"""Telemetry decoding, sessions and windows against a plain-Python statement of the rules."""

import datetime as dt
import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stridelake.operators import ingest as I
from stridelake.operators import windows as W
from stridelake.sources.tables import TELEMETRY_RECORDS, Tables
from tests import telemetry_reference as TR
from tests.conftest import data_root

T0 = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def _records(spark, rows):
    """rows: (key, value, partition, offset, seconds after T0). Payloads are made up for the test."""
    data = [
        (k.encode() if isinstance(k, str) else k, v.encode() if isinstance(v, str) else v, "t", p, o, T0 + dt.timedelta(seconds=s), 0)
        for k, v, p, o, s in rows
    ]
    return spark.createDataFrame(data, TELEMETRY_RECORDS)


def _nan(xs):
    return ["nan" if isinstance(x, float) and math.isnan(x) else x for x in xs]


def test_payload_edge_cases(spark):
    rows = [
        ("7", '{"gyro_z":[1,"2.5",null,"x",true,[3]]}', 0, 1, 0),
        ("7", '{"gyro_z":1.5}', 0, 2, 1),
        ("7", "[1,2]", 0, 3, 2),
        ("7", "3", 0, 4, 3),
        ("7", "true", 0, 5, 4),
        ("7", '{"gyro_z":"1.5"}', 0, 6, 5),
        ("7", "{}", 0, 7, 6),
        ("7", '"3"', 0, 8, 7),
        ("7", "null", 0, 9, 8),
        ("7", "{bad", 0, 10, 9),
        ("7", '{"patient_id":9,"gyro_z":[1]}', 0, 11, 10),
        ("abc", '{"patient_id":9.9,"gyro_z":[1]}', 0, 12, 11),
        (None, "[1,2]", 0, 13, 12),
        ("7", '{"command":"START_SESSION","gyro_z":[1]}', 0, 14, 13),
        (" 8 ", "[NaN, -Infinity, \" 4 \"]", 0, 15, 14),
        ("7", b"\xff\xfe", 0, 16, 15),
        ("7", '{"gyro_z":[1]}', 0, 1, 0),
    ]
    got = {r.offset: (r.patient_id, r.is_start, _nan(r.samples)) for r in I.telemetry_ingest(_records(spark, rows)).collect()}
    assert got == {
        1: (7, False, [1.0, 2.5, 1.0]),
        2: (7, False, [1.5]),
        3: (7, False, [1.0, 2.0]),
        4: (7, False, [3.0]),
        5: (7, False, [1.0]),
        6: (7, False, []),
        7: (7, False, []),
        11: (7, False, [1.0]),
        12: (9, False, [1.0]),
        14: (7, True, []),
        15: (8, False, ["nan", float("-inf"), 4.0]),
    }


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_ingest_sessions_windows_match_brute_force(spark, folder):
    base = os.path.join(data_root(), folder)
    rec = Tables(spark, base).telemetry_records
    rows = pq.read_table(os.path.join(base, "telemetry_records.parquet")).to_pylist()
    accepted, seen = [], set()
    for r in rows:
        k = (r["partition"], r["offset"])
        if k in seen:
            continue
        seen.add(k)
        ok, p = TR.decode(r["value"])
        pid, _ = TR.patient_of(r["key"], p, ok)
        raw = TR.raw_samples(p, ok)
        if ok and pid is not None and raw is not None:
            vals = [TR.to_double(x) for x in raw]
            ts = int(r["timestamp"].timestamp() * 1_000_000)
            accepted.append((r["partition"], r["offset"], ts, pid, TR.is_start(p, ok), [v for v in vals if v is not None]))
    got = {(r.partition, r.offset): (r.patient_id, _nan(r.samples)) for r in I.telemetry_ingest(rec).collect()}
    assert got == {(a[0], a[1]): (a[3], _nan(a[5])) for a in accepted}
    msgs = I.parse_records(rec).filter(F.col("reject_reason").isNull())
    ses = W.sessionize(msgs)
    got_s = {(r.partition, r.offset): r.session_no for r in ses.select("partition", "offset", "session_no").collect()}
    exp_s = TR.sessionize(accepted)
    assert got_s == exp_s
    got_w = {(r.patient_id, r.session_no, r.window_no): (r.end_offset, _nan(r.samples)) for r in W.count_windows(ses).collect()}
    exp_w = {k: (v[0], _nan(v[1])) for k, v in TR.windows(accepted, exp_s).items()}
    assert got_w == exp_w


def test_session_gap_boundary_and_split_independence(spark):
    # made-up messages: 1800 s gap stays in the session, 1801 s opens a new one
    rows = [
        ("5", "[" + ",".join(["1"] * 1500) + "]", 0, 1, 0),
        ("5", "[" + ",".join(["2"] * 1500) + "]", 0, 2, 1800),
        ("5", "[" + ",".join(["3"] * 3000) + "]", 0, 3, 3601),
    ]
    msgs = I.parse_records(_records(spark, rows)).filter(F.col("reject_reason").isNull())
    ses = W.sessionize(msgs)
    assert {r.offset: r.session_no for r in ses.collect()} == {1: 1, 2: 1, 3: 2}
    wins = {(r.session_no, r.window_no): (r.end_offset, r.samples[0], r.samples[-1]) for r in W.count_windows(ses).collect()}
    assert wins == {(1, 1): (2, 1.0, 2.0), (2, 1): (3, 3.0, 3.0)}
    # the same samples split into 100-sample messages give the same windows
    split = [("5", "[" + ",".join([str(v)] * 100) + "]", 0, 10 + i, i) for i, v in enumerate([1] * 15 + [2] * 15)]
    s2 = W.sessionize(I.parse_records(_records(spark, split)).filter(F.col("reject_reason").isNull()))
    w2 = W.count_windows(s2).collect()
    assert len(w2) == 1 and w2[0].samples == [1.0] * 1500 + [2.0] * 1500


def test_bare_lists_of_plain_numbers_are_read_without_a_variant(spark):
    # Payloads, broken ones too, are made up for the test.
    texts = ["[1,-0.5,2.25]", "[]", "[1,-0.0]", "[1,,2]", '[1,"2"]']
    rows = [(None, t.encode(), "t", 0, i, None, 0) for i, t in enumerate(texts)]
    records = spark.createDataFrame(rows, TELEMETRY_RECORDS)
    assert [r["_fast"] for r in I._payloads(records).orderBy("offset").collect()] == [[1.0, -0.5, 2.25], [], None, None, None]
    found = I.parse_records(records).orderBy("offset").select("samples", "reject_reason").collect()
    assert [r.samples for r in found] == [[1.0, -0.5, 2.25], [], [1.0, 0.0], [], [1.0, 2.0]]
    assert [r.reject_reason for r in found] == ["no_patient"] * 3 + ["undecodable", "no_patient"]
