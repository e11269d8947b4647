"""A plain-Python statement of the telemetry decoding rules, used to test the Spark jobs."""

from __future__ import annotations

import json
import math
import re

_INT = re.compile(r"^[+-]?[0-9]+$")
_FLOAT = re.compile(r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[nN][aA][nN]|[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])$")


def decode(value: bytes | None):
    """(ok, payload); NaN and Infinity tokens allowed."""
    if value is None:
        return False, None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return False, None
    try:
        return True, json.loads(text)
    except ValueError:
        return False, None


def _int_text(s: str):
    s = s.strip()
    if _INT.match(s):
        v = int(s)
        if -(2**63) <= v < 2**63:
            return v
    return None


def patient_of(key: bytes | None, payload, ok: bool):
    if key is not None:
        try:
            v = _int_text(bytes(key).decode("utf-8"))
        except UnicodeDecodeError:
            v = None
        if v is not None:
            return v, "key"
    if ok and isinstance(payload, dict):
        raw = payload.get("patient_id")
        if isinstance(raw, bool):
            return None, None
        if isinstance(raw, int):
            return raw, "payload"
        if isinstance(raw, float) and math.isfinite(raw):
            return int(raw), "payload"
        if isinstance(raw, str):
            v = _int_text(raw)
            if v is not None:
                return v, "payload"
    return None, None


def is_start(payload, ok: bool) -> bool:
    return ok and isinstance(payload, dict) and isinstance(payload.get("command"), str) and payload.get("command") == "START_SESSION"


def raw_samples(payload, ok: bool):
    """The sample list, or None when the payload is rejected."""
    if not ok:
        return None
    if isinstance(payload, dict):
        if is_start(payload, ok):
            return []
        g = payload.get("gyro_z")
        if isinstance(g, list):
            return g
        if isinstance(g, (int, float)):
            return [g]
        return []
    if isinstance(payload, list):
        return payload
    if isinstance(payload, (int, float)):
        return [payload]
    return None


def to_double(x):
    if isinstance(x, bool):
        return 1.0 if x else 0.0
    if isinstance(x, (int, float)):
        return float(x)
    if isinstance(x, str):
        s = x.strip()
        if _FLOAT.match(s):
            return float(s)
    return None


def ingest(rows):
    """rows: iterable of dicts with key, value, partition, offset, timestamp. Returns accepted rows."""
    seen = set()
    out = []
    for r in rows:
        k = (r["partition"], r["offset"])
        if k in seen:
            continue
        seen.add(k)
        ok, payload = decode(r["value"])
        pid, _ = patient_of(r["key"], payload, ok)
        raw = raw_samples(payload, ok)
        if not ok or pid is None or raw is None:
            continue
        vals = [to_double(x) for x in raw]
        out.append((r["partition"], r["offset"], pid, is_start(payload, ok), [v for v in vals if v is not None]))
    return out


def sessionize(accepted, gap_micros: int = 1800 * 1_000_000):
    """accepted: (partition, offset, ts_micros, patient_id, is_start, samples). Returns {(partition, offset): session_no}."""
    by_patient = {}
    for r in accepted:
        by_patient.setdefault(r[3], []).append(r)
    out = {}
    for rows in by_patient.values():
        rows.sort(key=lambda r: (r[2], r[0], r[1]))
        s, prev = 0, None
        for r in rows:
            if prev is None or r[4] or r[2] - prev > gap_micros:
                s += 1
            prev = r[2]
            out[(r[0], r[1])] = s
    return out


def windows(accepted, sessions, size: int = 3000):
    """{(patient, session, window_no): (end_offset, samples)} over complete windows."""
    by_session = {}
    for r in accepted:
        by_session.setdefault((r[3], sessions[(r[0], r[1])]), []).append(r)
    out = {}
    for (pid, s), rows in by_session.items():
        rows.sort(key=lambda r: (r[2], r[0], r[1]))
        buf, owner = [], []
        for r in rows:
            buf.extend(r[5])
            owner.extend([r[1]] * len(r[5]))
        for k in range(len(buf) // size):
            out[(pid, s, k + 1)] = (owner[(k + 1) * size - 1], buf[k * size:(k + 1) * size])
    return out
