"""The running monitor: late records are kept and counted, and restarts neither lose nor repeat rows.

The signal is made up for the test: one patient, three messages of 1,000 samples a batch.
"""

import datetime as dt
import json

import pytest

from stridelake.plans.monitor_stream import late_record_counts, run_monitor
from stridelake.sources.tables import SCHEMAS, TELEMETRY_RECORDS
from stridelake.streaming import ingest
from stridelake.streaming.telemetry import record_stream_from_files

NOON = dt.datetime(2026, 6, 1, 12, tzinfo=dt.timezone.utc)


def record(offset, minutes, samples=1000):
    return (b"7", json.dumps({"gyro_z": [0.5] * samples}).encode(), "t", 0, offset, NOON + dt.timedelta(minutes=minutes), 0)


@pytest.fixture
def folders(spark, tmp_path):
    base = str(tmp_path / "base")
    for name in ("patients", "users"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{base}/{name}.parquet")
    return str(tmp_path / "landed"), base, str(tmp_path / "store")


def land(spark, folder, *records):
    spark.createDataFrame(list(records), TELEMETRY_RECORDS).coalesce(1).write.mode("append").parquet(folder)


def run(spark, folders):
    landed, base, store = folders
    run_monitor(spark, record_stream_from_files(spark, landed), base, store)
    return {t: sorted(r.offset for r in spark.read.parquet(f"{store}/{t}").collect()) for t in ("messages", "late_records")}


def test_records_behind_the_watermark_are_stored_and_counted(spark, folders):
    land(spark, folders[0], record(1, 0), record(2, 1), record(3, 2))
    assert run(spark, folders) == {"messages": [1, 2, 3], "late_records": []}
    # Offset 4 is 20 minutes behind the newest record, offset 5 only ten; offset 4 arrives twice more.
    land(spark, folders[0], record(4, -18), record(4, -18), record(5, -8), record(6, 40), record(7, 80))
    assert run(spark, folders) == {"messages": [1, 2, 3, 5, 6, 7], "late_records": [4]}
    land(spark, folders[0], record(4, -18), record(8, 81))
    assert run(spark, folders) == {"messages": [1, 2, 3, 5, 6, 7, 8], "late_records": [4]}
    assert [tuple(r) for r in late_record_counts(spark, folders[2]).collect()] == [(0, 3, 0), (1, 4, 1), (2, 2, 1)]
    windows = spark.read.parquet(f"{folders[2]}/windows").collect()
    assert [(w.patient_id, w.end_offset, len(w.samples)) for w in windows] == [(7, 2, 3000)]  # 5, 1 and 2 in order of time


def test_a_crash_between_two_tables_neither_loses_nor_repeats_records(spark, folders, monkeypatch):
    land(spark, folders[0], record(1, 0), record(2, 1))
    run(spark, folders)
    land(spark, folders[0], record(3, -60), record(4, 2))
    write = ingest.write_batch_once

    def dying(rows, store, table, *args):
        write(rows, store, table, *args)
        if table == "messages":
            raise OSError("the machine went away")

    monkeypatch.setattr(ingest, "write_batch_once", dying)
    with pytest.raises(Exception, match="the machine went away"):
        run(spark, folders)
    monkeypatch.undo()
    assert run(spark, folders) == {"messages": [1, 2, 4], "late_records": [3]}
    assert [tuple(r) for r in late_record_counts(spark, folders[2]).collect()] == [(0, 2, 0), (1, 2, 1)]
