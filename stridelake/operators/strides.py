"""Strides and gait features of each window, as Spark array expressions on the window row.

After the signal kernel has produced the filtered window and its peak/trough indices, all
remaining steps are higher-order array functions evaluated per row inside whole-stage
codegen: no shuffle, no Python. Work per window is bounded by the window length.

Indices are 0-based positions in the window; 100 samples are one second.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.functions.json_text import computed_in_place, computed_once
from stridelake.functions.numeric import round_exact
from stridelake.operators.signal import window_signal

FS = 100
MATCH_WINDOW = 50  # a heel strike must follow its mid-swing within 50 samples
TOE_OFF_DELAY = 5  # toe-off search starts five samples after heel strike
PHASE_MIN, PHASE_MAX = 20, 200  # plausible stance and swing, in samples (0.2 s, 2.0 s)
MIN_PEAK = 1.0
MIN_PAIRS = 5
MIN_STRIDES = 4
RELIABLE_STRIDES = 20
WINDOW_SECONDS = 30


def _mean(arr: Column, f) -> Column:
    n = F.size(arr)
    return F.when(n > 0, F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + f(x)) / n)


def heel_strike_pairs(ms_idx: Column, hs_idx: Column) -> Column:
    """array<struct<ms, hs>>: each mid-swing with the first trough strictly within 50 samples after it."""
    paired = F.transform(
        ms_idx,
        lambda m: F.struct(
            m.alias("ms"),
            F.array_min(F.filter(hs_idx, lambda h: (h > m) & (h < m + MATCH_WINDOW))).alias("hs"),
        ),
    )
    return F.filter(paired, lambda p: p["hs"].isNotNull())


def stride_candidates(pairs: Column, filtered: Column) -> Column:
    """array<struct>: consecutive pairs with hs < next_ms < next_hs, with stride time and toe-off."""

    def consecutive(found: Column) -> Column:
        idx = F.when(F.size(found) >= 2, F.sequence(F.lit(0), F.size(found) - 2)).otherwise(F.array().cast("array<int>"))
        return F.transform(
            idx,
            lambda i: F.struct(
                F.get(found, i)["hs"].alias("hs"),
                F.get(found, i + 1)["ms"].alias("next_ms"),
                F.get(found, i + 1)["hs"].alias("next_hs"),
            ),
        )

    raw = computed_once(pairs, consecutive)
    strides = F.filter(raw, lambda s: (s["hs"] < s["next_ms"]) & (s["next_ms"] < s["next_hs"]))

    # The toe-off is looked up in place: a slice would copy the whole window for every stride. It is added in a
    # step of its own, since Spark repeats an expression wherever a later one names it.
    def with_toe_off(s: Column) -> Column:
        start = s["hs"] + TOE_OFF_DELAY
        searched = F.transform(F.sequence(start, s["next_ms"] - 1), lambda i: F.get(filtered, i))
        lowest = computed_once(searched, lambda values: F.array_position(values, F.array_min(values)))
        to_idx = F.when(s["next_ms"] > start, start + lowest.cast("int") - 1)
        return F.struct(s["hs"].alias("hs"), s["next_ms"].alias("next_ms"), s["next_hs"].alias("next_hs"), to_idx.alias("to_idx"))

    def with_phases(s: Column) -> Column:
        return F.struct(
            s["hs"].alias("hs"),
            s["next_ms"].alias("next_ms"),
            s["next_hs"].alias("next_hs"),
            ((s["next_hs"] - s["hs"]) / F.lit(float(FS))).alias("stride_time"),
            s["to_idx"].alias("to_idx"),
            ((s["to_idx"] - s["hs"]) / F.lit(float(FS))).alias("stance"),
            ((s["next_hs"] - s["to_idx"]) / F.lit(float(FS))).alias("swing"),
        )

    return F.transform(F.transform(strides, with_toe_off), with_phases)


def plausible(strides: Column) -> Column:
    """Strides with a toe-off whose stance and swing are both strictly between 20 and 200 samples."""
    return F.filter(
        strides,
        lambda s: s["to_idx"].isNotNull()
        & ((s["to_idx"] - s["hs"]) > PHASE_MIN)
        & ((s["to_idx"] - s["hs"]) < PHASE_MAX)
        & ((s["next_hs"] - s["to_idx"]) > PHASE_MIN)
        & ((s["next_hs"] - s["to_idx"]) < PHASE_MAX),
    )


def analyse_windows(windows: DataFrame) -> DataFrame:
    """Add the signal kernel's output and the per-window stride analysis columns.

    Adds: filtered, ms_idx, hs_idx, pairs, strides (with toe-off), valid (plausible strides),
    non_finite, peak_max, reject_reason, is_walking.
    """
    sig = windows.withColumn("_sig", window_signal(F.col("samples")))
    a = sig.select(
        *[c for c in windows.columns],
        F.col("_sig.filtered").alias("filtered"),
        F.col("_sig.ms_idx").alias("ms_idx"),
        F.col("_sig.hs_idx").alias("hs_idx"),
    )
    a = a.withColumn("pairs", heel_strike_pairs(F.col("ms_idx"), F.col("hs_idx")))
    a = a.withColumn("strides", computed_in_place(stride_candidates(F.col("pairs"), F.col("filtered"))))
    a = a.withColumn("valid", plausible(F.col("strides")))
    a = a.withColumn("non_finite", F.col("filtered").isNull()).withColumn("peak_max", F.array_max("filtered"))
    reason = (
        F.when(F.col("non_finite"), F.lit("non_finite"))
        .when(F.col("peak_max") < MIN_PEAK, F.lit("weak_signal"))
        .when(F.size("pairs") < MIN_PAIRS, F.lit("few_pairs"))
        .when(F.size("valid") < MIN_STRIDES, F.lit("few_strides"))
    )
    return a.withColumn("reject_reason", reason).withColumn("is_walking", F.col("reject_reason").isNull())


def feature_columns() -> list[Column]:
    """The seven gait parameters of an analysed window."""
    f = F.col("filtered")
    v = F.col("valid")
    stride_mean = _mean(v, lambda s: s["stride_time"])
    spread = computed_once(stride_mean, lambda mean: F.sqrt(_mean(v, lambda s: (s["stride_time"] - mean) * (s["stride_time"] - mean))))
    return [
        _mean(F.col("pairs"), lambda p: F.get(f, p["ms"])).alias("max_gyr_ms"),
        _mean(F.col("pairs"), lambda p: F.get(f, p["hs"])).alias("val_gyr_hs"),
        _mean(v, lambda s: s["swing"]).alias("swing_time"),
        _mean(v, lambda s: s["stance"]).alias("stance_time"),
        stride_mean.alias("stride_time"),
        ((spread / stride_mean) * F.lit(100.0)).alias("stride_cv"),
        F.size(v).cast("int").alias("n_strides"),
    ]


def activity_columns(n_strides: Column, weight_kg: Column, height_cm: Column) -> list[Column]:
    """Steps, cadence, METs, calories and distance of a 30-second window, rounded as reported."""
    steps = (n_strides * 2).cast("int")
    cadence = (steps.cast("double") / F.lit(float(WINDOW_SECONDS))) * F.lit(60.0)
    mets = F.when(cadence >= 100, F.lit(4.0)).otherwise(F.lit(3.0))
    calories = round_exact((mets * weight_kg) * F.lit(WINDOW_SECONDS / 3600), 2)
    distance = round_exact(((steps.cast("double") * height_cm) * F.lit(0.415)) / F.lit(100.0), 2)
    return [
        steps.alias("steps"),
        cadence.alias("cadence"),
        mets.alias("mets"),
        calories.alias("calories"),
        distance.alias("distance_m"),
    ]
