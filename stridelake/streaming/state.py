"""Per-patient streaming state for sessions and windows (applyInPandasWithState).

State of one patient: the last processed message time, the open session (its number and
the offset that opened it), the leftover samples of that session (fewer than one window),
the window counter, and a reorder buffer of messages not yet covered by the watermark.

Messages are processed in (timestamp, partition, offset) order once the watermark passes
them, so records arriving up to the watermark delay late are placed exactly as the batch
job places them. An event-time timeout flushes the buffer when the watermark moves without
new data for the patient, and evicts the state once the patient has been idle for longer
than the session gap (the next message then opens a new session, as it would anyway).
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState

SESSION_GAP_US = 1800 * 1_000_000
WINDOW = 3000
# Rows handed over at a time, so that a patient with much new data does not fill the worker's memory.
ROWS_AT_ONCE = 4096

STATE_SCHEMA = T.StructType(
    [
        T.StructField("last_ts", T.LongType()),
        T.StructField("session_no", T.LongType()),
        T.StructField("start_partition", T.IntegerType()),
        T.StructField("start_offset", T.LongType()),
        T.StructField("window_no", T.LongType()),
        T.StructField("buf", T.ArrayType(T.DoubleType())),
        T.StructField("p_ts", T.ArrayType(T.LongType())),
        T.StructField("p_part", T.ArrayType(T.IntegerType())),
        T.StructField("p_off", T.ArrayType(T.LongType())),
        T.StructField("p_start", T.ArrayType(T.BooleanType())),
        T.StructField("p_samples", T.ArrayType(T.ArrayType(T.DoubleType()))),
    ]
)

OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("patient_id", T.LongType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("session_no", T.LongType()),
        T.StructField("session_start_partition", T.IntegerType()),
        T.StructField("session_start_offset", T.LongType()),
        T.StructField("window_no", T.LongType()),
        T.StructField("end_index", T.LongType()),
        T.StructField("samples", T.ArrayType(T.DoubleType())),
    ]
)


def _ts_us(series: pd.Series) -> np.ndarray:
    s = pd.to_datetime(series, utc=True)
    return (s.astype("int64") // 1000).to_numpy() if s.dt.unit == "ns" else s.astype("int64").to_numpy()


def _floats(values) -> array:
    """Samples at eight bytes each, in a form that Spark stores as a list of doubles; a missing one is NaN."""
    return array("d", np.asarray([] if values is None else values, dtype=np.float64).tobytes())


def advance(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Apply one micro-batch of a patient's messages (or a timeout) to its state."""
    patient_id = int(key[0])
    if state.exists:
        (last_ts, session_no, s_part, s_off, window_no, buf, p_ts, p_part, p_off, p_start, p_samples) = state.get
        buf = _floats(buf)
        pend = [
            (int(a), int(b), int(c), bool(d), _floats(e))
            for a, b, c, d, e in zip(p_ts or [], p_part or [], p_off or [], p_start or [], p_samples or [])
        ]
    else:
        last_ts, session_no, s_part, s_off, window_no, buf, pend = None, 0, None, None, 0, _floats(None), []

    for pdf in batches:
        if len(pdf):
            ts = _ts_us(pdf["timestamp"])
            for i in range(len(pdf)):
                samples = pdf["samples"].iloc[i]
                pend.append((int(ts[i]), int(pdf["partition"].iloc[i]), int(pdf["offset"].iloc[i]),
                             bool(pdf["is_start"].iloc[i]), samples))

    wm_us = state.getCurrentWatermarkMs() * 1000
    pend.sort(key=lambda r: (r[0], r[1], r[2]))
    ready = [r for r in pend if r[0] <= wm_us]
    keep = [r for r in pend if r[0] > wm_us]
    out = []
    for ts, part, off, is_start, samples in ready:
        if last_ts is None or is_start or ts - last_ts > SESSION_GAP_US:
            session_no += 1
            s_part, s_off, buf, window_no = part, off, _floats(None), 0
        last_ts = ts
        when = pd.Timestamp(ts, unit="us", tz="UTC")
        out.append(("message", patient_id, part, off, when, session_no, s_part, s_off, None, None, None))
        if not is_start:
            before = len(buf)
            buf.extend(_floats(samples))
            consumed = 0
            while len(buf) >= WINDOW:
                window_no += 1
                consumed += WINDOW
                # index, within this message, of the window's last sample
                end_index = consumed - before - 1
                out.append(("window", patient_id, part, off, when, session_no, s_part, s_off, window_no, end_index, np.array(buf[:WINDOW])))
                buf = buf[WINDOW:]
        if len(out) >= ROWS_AT_ONCE:
            yield pd.DataFrame(out, columns=OUTPUT_SCHEMA.names)
            out = []

    idle = last_ts is not None and not keep and wm_us - last_ts > SESSION_GAP_US
    if state.hasTimedOut and idle:
        state.remove()
    else:
        state.update((
            last_ts, session_no, s_part, s_off, window_no, buf,
            [r[0] for r in keep], [r[1] for r in keep], [r[2] for r in keep], [r[3] for r in keep], [_floats(r[4]) for r in keep],
        ))
        wake = min([r[0] for r in keep] + ([last_ts + SESSION_GAP_US + 1] if last_ts is not None else []))
        state.setTimeoutTimestamp(max(wake // 1000 + 1, state.getCurrentWatermarkMs() + 1))
    if out:
        yield pd.DataFrame(out, columns=OUTPUT_SCHEMA.names)
