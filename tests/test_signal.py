"""Closed-form checks of the filter, peak rules, strides, activity rounding and LOF."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from stridelake.operators import signal as S
from stridelake.operators import strides as ST


def wave(period, gain=1.0, n=3000):
    t = 2 * np.pi * (np.arange(n) - 25) / period
    return gain * (2.5 * np.cos(t) + 1.5 * np.cos(2 * t))


def test_filter_passes_constant_and_halves_power_at_cutoff():
    assert np.allclose(S.filtfilt_rows(np.full((1, 3000), 3.0)), 3.0, atol=1e-9)
    t = np.arange(3000) / 100.0
    y = S.filtfilt_rows(np.sin(2 * np.pi * 6.0 * t)[None, :])[0]
    amp = np.abs(y[500:2500]).max()
    assert abs(amp - 0.5) < 0.01


def test_local_maxima_plateau_and_edges():
    x = np.array([3.0, 1.0, 2.0, 2.0, 2.0, 2.0, 1.0, 5.0])
    assert S.local_maxima(x).tolist() == [3]
    assert S.local_maxima(np.array([1.0, 2.0, 2.0, 1.0])).tolist() == [1]


def test_distance_thinning_keeps_highest_and_later_on_ties():
    x = np.zeros(200)
    x[[10, 30, 45, 100, 120]] = [5.0, 6.0, 5.5, 4.0, 4.0]
    assert S.find_peaks(x, None, 40).tolist() == [30, 120]


@pytest.mark.parametrize(
    "period,first,walking",
    [(100, (25, 57, 93), True), (125, (25, 65, 110), True), (160, None, False)],
)
def test_closed_form_waveform_events(spark, period, first, walking):
    rows = [(1, 1, 1, wave(period).tolist())]
    df = spark.createDataFrame(rows, "patient_id long, session_no long, window_no long, samples array<double>")
    a = ST.analyse_windows(df).select("pairs", "strides", "is_walking", *ST.feature_columns()).collect()[0]
    assert a.is_walking == walking
    if first:
        ms, hs, to = first
        assert (a.pairs[0].ms, a.pairs[0].hs) == (ms, hs)
        assert a.strides[0].to_idx == to
        assert a.stride_cv == pytest.approx(0.0, abs=1e-9)
        assert a.max_gyr_ms == pytest.approx(4.0, abs=0.01)


def test_not_walking_cases(spark):
    rows = [
        (1, 1, 1, (wave(100) * 0.2).tolist()),
        (1, 1, 2, [0.5] * 3000),
        (1, 1, 3, wave(100).tolist()[:1500] + [float("nan")] + wave(100).tolist()[1501:]),
    ]
    df = spark.createDataFrame(rows, "patient_id long, session_no long, window_no long, samples array<double>")
    got = {r.window_no: r.reject_reason for r in ST.analyse_windows(df).select("window_no", "reject_reason").collect()}
    assert got == {1: "weak_signal", 2: "weak_signal", 3: "non_finite"}


def test_activity_rounding_matches_exact_binary_rounding(spark):
    df = spark.createDataFrame([(22, 70.0, 175.0), (29, 70.0, 175.0), (23, 70.0, 175.0)], "n int, kg double, cm double")
    rows = df.select("n", *ST.activity_columns(F.col("n"), F.col("kg"), F.col("cm"))).collect()
    got = {r.n: (r.steps, r.mets, r.calories, r.distance_m) for r in rows}
    assert got[22] == (44, 3.0, 1.75, 31.95)
    assert got[29] == (58, 4.0, 2.33, 42.12)
    assert got[23] == (46, 3.0, 1.75, 33.41)
    for n, (steps, mets, cal, dist) in got.items():
        assert cal == round((mets * 70.0) * (30 / 3600), 2)
        assert dist == round(steps * 175.0 * 0.415 / 100, 2)


def _baseline():
    return np.column_stack([np.arange(10.0)] + [np.full(10, 2.0)] * 4)


def _feature_frame(spark, extra):
    rows = []
    for i, v in enumerate(list(_baseline()[:, 0]) + extra):
        rows.append((1, 1, i + 1, True, float(v), 2.0, 2.0, 2.0, 2.0))
    return spark.createDataFrame(
        rows, "patient_id long, session_no long, window_no long, is_reliable boolean, "
        "max_gyr_ms double, val_gyr_hs double, swing_time double, stance_time double, stride_cv double"
    )


def test_windows_are_filtered_a_bounded_number_at_a_time(monkeypatch):
    """600 made-up windows in one batch, one of them not finite."""
    sizes, whole = [], S.filtfilt_rows
    monkeypatch.setattr(S, "filtfilt_rows", lambda x: sizes.append(len(x)) or whole(x))
    signal = np.random.default_rng(5).normal(size=(600, 40))
    signal[300, 7] = np.nan
    found = pa.concat_arrays(S._window_signal.func(iter([pa.array(list(signal))]))).field("filtered")
    assert max(sizes) <= S.WINDOWS_AT_ONCE and sum(sizes) == 599
    assert not found[300].is_valid and np.array_equal(found[599].values.to_numpy(), whole(signal[599:])[0])


def test_stride_analysis_is_computed_once_and_copies_no_window(spark):
    df = spark.range(1).selectExpr("id AS patient_id", "array_repeat(0D, 3000) AS samples")
    walking = ST.analyse_windows(df).where("is_walking").select("patient_id", *ST.feature_columns())
    plan = walking._jdf.queryExecution().executedPlan().toString()
    assert plan.count("array_position(") == 1
    assert "slice(" not in plan


def test_toe_off_is_the_first_lowest_sample_between_heel_strike_and_swing(spark):
    filtered = [0.0] * 300
    filtered[60], filtered[80], filtered[90] = -3.0, -2.0, -2.0  # the lowest lies before the search begins
    row = spark.createDataFrame([(filtered, [(40, 58), (140, 158)])], "filtered array<double>, pairs array<struct<ms: int, hs: int>>")
    stride = row.select(F.inline(ST.stride_candidates(F.col("pairs"), F.col("filtered")))).collect()[0]
    assert (stride.to_idx, stride.stance, stride.swing) == (80, 0.22, 0.78)
