"""Signal kernels for gyroscope windows: zero-phase low-pass filtering and peak finding.

These are the only sequential numeric steps of the pipeline (an IIR recursion and a greedy
peak suppression), so they run as Arrow UDFs: a few hundred windows at a time
form one matrix and the filter recursion advances all of them at once, one sample
step per NumPy operation. Everything before and after (windowing, stride matching,
features) is plain Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stridelake.session import ship_package

# Order-4 Butterworth low-pass at 6 Hz for 100 Hz samples (bilinear transform):
# numerator b = gain * [1, 4, 6, 4, 1] and denominator a, as used by the monitor.
FILTER_GAIN = 0.0008063598650371005
FILTER_B = FILTER_GAIN * np.array([1.0, 4.0, 6.0, 4.0, 1.0])
FILTER_A = np.array([1.0, -3.017555238686489, 3.5071937247162053, -1.8475509441185773, 0.3708142159294547])
# Samples added at each end by odd reflection before filtering: 3 * max(len(a), len(b)).
PAD = 15

# Peak rules of the window analysis.
MS_HEIGHT_RATIO = 0.25
MS_DISTANCE = 40
HS_DISTANCE = 30
# Peak rules of the live one-second step counter.
LIVE_HEIGHT = 2.0
LIVE_DISTANCE = 60
# Windows filtered at a time, whatever the size of Spark's batches: this bounds a worker's memory.
WINDOWS_AT_ONCE = 256


# Filter memory after a long run of ones. The filter leaves constants as they are, so each memory cell
# holds what the later coefficients add for an input and an output of one.
STEADY = np.cumsum((FILTER_B - FILTER_A)[:0:-1])[::-1]


def _lfilter(x: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Direct-form II transposed IIR filter along axis 0, for every column at once."""
    b, a = FILTER_B[1:, None], FILTER_A[1:, None]
    y = np.empty_like(x)
    memory = np.concatenate([z, np.zeros_like(z[:1])])  # the last cell stays empty, so that one step moves all cells
    cells, later = memory[:-1], memory[1:]
    fed, returned = np.empty_like(z), np.empty_like(z)
    for xi, yi in zip(x, y):
        np.multiply(FILTER_B[0], xi, out=yi)
        yi += memory[0]
        np.multiply(b, xi, out=fed)
        np.multiply(a, yi, out=returned)
        fed -= returned
        fed += later
        cells[:] = fed
    return y


def filtfilt_rows(x: np.ndarray) -> np.ndarray:
    """Zero-phase forward-backward filtering of each row (rows longer than PAD samples)."""
    x = np.ascontiguousarray(x.T)  # a step reads one sample of every row: these lie together
    left = 2.0 * x[:1] - x[PAD:0:-1]
    right = 2.0 * x[-1:] - x[-2 : -PAD - 2 : -1]
    ext = np.concatenate([left, x, right])
    rev = _lfilter(ext, STEADY[:, None] * ext[0])[::-1]
    back = _lfilter(rev, STEADY[:, None] * rev[0])
    return np.ascontiguousarray(back[::-1][PAD:-PAD].T)


def local_maxima(x: np.ndarray) -> np.ndarray:
    """Indices of samples higher than both neighbours; a flat top counts once at its middle
    (rounded down); the first and last samples never count."""
    d = np.diff(x)
    moving = np.flatnonzero(d != 0)
    if moving.size < 2:
        return np.empty(0, dtype=np.int64)
    rising = d[moving[:-1]] > 0
    falling = d[moving[1:]] < 0
    sel = np.flatnonzero(rising & falling)
    left = moving[sel] + 1
    right = moving[sel + 1]
    return (left + right) // 2


def find_peaks(x: np.ndarray, height: float | None, distance: int) -> np.ndarray:
    """Peaks at or above `height`, thinned so no two kept peaks are closer than `distance`.

    The highest peak is taken first (equal heights: the later one) and closes the samples around it
    to all lower peaks; a peak that falls on a closed sample closes nothing itself.
    """
    peaks = local_maxima(x)
    if height is not None:
        peaks = peaks[x[peaks] >= height]
    taken, closed = [], np.zeros(x.size, dtype=bool)
    for at in sorted(peaks.tolist(), key=lambda i: (x[i], i), reverse=True):
        if not closed[at]:
            taken.append(at)
            closed[max(0, at - distance + 1) : at + distance] = True
    return np.array(sorted(taken), dtype=np.int64)


def gait_events(filtered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mid-swing peaks and heel-strike troughs of one filtered window."""
    ms = find_peaks(filtered, MS_HEIGHT_RATIO * float(np.max(filtered)), MS_DISTANCE)
    hs = find_peaks(-filtered, None, HS_DISTANCE)
    return ms, hs


def _filtered(samples: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Places of the arrays that hold finite samples only, and these filtered; all arrays have one length."""
    lengths = pc.list_value_length(samples)
    if len(pc.unique(lengths.drop_null())) > 1:
        raise ValueError("signal batches must hold arrays of one length")
    rows = np.flatnonzero(samples.is_valid().to_numpy(zero_copy_only=False))
    if not rows.size:
        return rows, np.empty((0, 0))
    values = samples.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(rows.size, -1)
    finite = np.isfinite(values).all(axis=1)
    return rows[finite], filtfilt_rows(values[finite])


def _lists(n: int, rows: np.ndarray, found: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """`n` lists: those of `found` at `rows`, null elsewhere."""
    sizes, missing = np.zeros(n + 1, np.int32), np.ones(n, bool)
    sizes[rows + 1], missing[rows] = [len(x) for x in found], False
    values = pa.array(np.concatenate(found) if found else [], kind)
    return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes, dtype=np.int32)), values, mask=pa.array(missing))


WINDOW_SIGNAL = T.StructType(
    [
        T.StructField("filtered", T.ArrayType(T.DoubleType())),
        T.StructField("ms_idx", T.ArrayType(T.IntegerType())),
        T.StructField("hs_idx", T.ArrayType(T.IntegerType())),
    ]
)


@F.arrow_udf(WINDOW_SIGNAL)
def _window_signal(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        for at in range(0, len(batch), WINDOWS_AT_ONCE):
            samples = batch.slice(at, WINDOWS_AT_ONCE)
            rows, filtered = _filtered(samples)
            events = [gait_events(f) for f in filtered]
            columns = [(list(filtered), pa.float64()), ([ms for ms, _ in events], pa.int32()), ([hs for _, hs in events], pa.int32())]
            yield pa.StructArray.from_arrays([_lists(len(samples), rows, *c) for c in columns], names=WINDOW_SIGNAL.names)


# Marked non-deterministic only so the optimizer never copies the kernel call into a pushed-down
# filter: each window is filtered exactly once per plan. (The kernels are pure functions.)
_WINDOW_SIGNAL = _window_signal.asNondeterministic()


def window_signal(samples: Column) -> Column:
    """struct(filtered, ms_idx, hs_idx) of a sample window; all null when a sample is not finite."""
    ship_package()
    return _WINDOW_SIGNAL(samples)


@F.arrow_udf(T.IntegerType())
def _live_peak_count(samples: pa.Array) -> pa.Array:
    out = np.zeros(len(samples), dtype=np.int32)
    rows, filtered = _filtered(samples)
    out[rows] = [find_peaks(f, LIVE_HEIGHT, LIVE_DISTANCE).size for f in filtered]
    return pa.array(out)


_LIVE_PEAK_COUNT = _live_peak_count.asNondeterministic()


def live_peak_count(samples: Column) -> Column:
    """Number of strong peaks in a one-second chunk filtered on its own."""
    ship_package()
    return _LIVE_PEAK_COUNT(samples)
