"""Age-cohort peer benchmarks for every patient at once.

A cohort is every patient whose age lies within five years of a centre age. The peer
snapshot stores, per (centre, metric), the ascending list of members' latest daily values.

Scale notes:
  * Band membership is an equi join on an exploded age band (eleven rows per patient), not
    a non-equi join, so it plans as a hash join instead of a nested loop.
  * The exact percentile never compares every patient with every peer: peer values
    (weight 1) and patient values (weight 0) are counted per distinct value and a running
    sum over the sorted values of each cohort gives the peers strictly below.
  * The approximate percentile reduces each cohort to a fixed number of quantile probes
    (mergeable sketches with partial aggregation), so its cost per patient is constant.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelake.functions.numeric import round_exact
from stridelake.operators.reports import latest_daily

AGE_BAND = 5

# The seven benchmarked metrics of the latest daily row, in report order.
METRICS = [
    "avg_max_gyr_ms",
    "avg_val_gyr_hs",
    "avg_swing_time",
    "avg_stance_time",
    "avg_stride_cv",
    "total_steps",
    "avg_cadence",
]


def cohort_centers(patients: DataFrame) -> DataFrame:
    """Distinct non-null patient ages."""
    return patients.filter(F.col("age").isNotNull()).select(F.col("age").alias("age_center")).distinct()


def age_cohort_members(patients: DataFrame) -> DataFrame:
    """(centre, patient) pairs with |age - centre| <= 5, for centres that are patient ages."""
    aged = patients.filter(F.col("age").isNotNull()).select(F.col("id").alias("patient_id"), "age")
    banded = aged.select(
        F.explode(F.sequence(F.col("age") - AGE_BAND, F.col("age") + AGE_BAND)).alias("age_center"), "patient_id", "age"
    )
    return banded.join(cohort_centers(patients), "age_center").select("age_center", "patient_id", "age")


def metrics_long(latest: DataFrame) -> DataFrame:
    """Unpivot the seven metrics of latest daily rows to (patient_id, metric, value double)."""
    return latest.select(
        "patient_id", *[F.col(m).cast("double").alias(m) for m in METRICS]
    ).unpivot("patient_id", METRICS, "metric", "value")


def _metric_names() -> Column:
    return F.array(*[F.lit(m) for m in METRICS])


def cohort_values(patients: DataFrame, daily: DataFrame) -> DataFrame:
    """Ascending non-null latest values of each cohort's members, per (centre, metric); empty lists kept."""
    members = age_cohort_members(patients).select("age_center", "patient_id")
    values = metrics_long(latest_daily(daily)).filter(F.col("value").isNotNull())
    lists = (
        members.join(values, "patient_id")
        .groupBy("age_center", "metric")
        .agg(F.sort_array(F.collect_list("value")).alias("cohort_vals"))
    )
    grid = cohort_centers(patients).select("age_center", F.explode(_metric_names()).alias("metric"))
    return grid.join(lists, ["age_center", "metric"], "left").select(
        "age_center", "metric", F.coalesce(F.col("cohort_vals"), F.array().cast("array<double>")).alias("cohort_vals")
    )


def snapshot_once(snapshot: DataFrame) -> DataFrame:
    """The stored snapshot with repeated copies of a (centre, metric) row kept once."""
    return snapshot.dropDuplicates(["age_center", "metric"])


def list_stats(vals: Column) -> dict[str, Column]:
    """Size, mean, sample SD (0 for one value) and one-SD bounds of an array column; nulls when empty."""
    n = F.size(vals)
    total = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + x)
    mean = F.when(n > 0, total / n)
    # The one-element array binds the mean, which would otherwise be computed again for every value.
    ss = F.get(F.transform(F.array(mean), lambda m: F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + (x - m) * (x - m))), 0)
    sd = F.when(n > 1, F.sqrt(ss / (n - 1))).when(n == 1, F.lit(0.0))
    return {"size": n.cast("bigint"), "mean": mean, "sd": sd, "lower": mean - sd, "upper": mean + sd}


def cohort_stats(snapshot: DataFrame) -> DataFrame:
    """Size, mean, sample SD and bounds of every stored peer list."""
    s = list_stats(F.col("cohort_vals"))
    return snapshot.select("age_center", "metric", *[c.alias(k) for k, c in s.items()])


def patient_metric_values(patients: DataFrame, daily: DataFrame) -> DataFrame:
    """(patient_id, age, metric, value) for every patient with an age: seven rows each, value possibly null."""
    aged = patients.filter(F.col("age").isNotNull()).select(F.col("id").alias("patient_id"), "age")
    grid = aged.select("patient_id", "age", F.explode(_metric_names()).alias("metric"))
    values = metrics_long(latest_daily(daily))
    return grid.join(values, ["patient_id", "metric"], "left").select("patient_id", "age", "metric", "value")


def _peers_strictly_below(pm: DataFrame, snapshot: DataFrame) -> DataFrame:
    """For each (patient, metric) with a value, the number of stored peers strictly below it."""
    peers = snapshot.select("age_center", "metric", F.explode("cohort_vals").alias("value"), F.lit(1).alias("w"))
    asked = pm.filter(F.col("value").isNotNull()).select(F.col("age").alias("age_center"), "metric", "value", F.lit(0).alias("w"))
    per_value = peers.unionByName(asked).groupBy("age_center", "metric", "value").agg(F.sum("w").alias("n_at"))
    before = Window.partitionBy("age_center", "metric").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_value.withColumn("below", F.coalesce(F.sum("n_at").over(before), F.lit(0)))
    return pm.join(
        ranked.select(F.col("age_center").alias("age"), "metric", "value", "below"), ["age", "metric", "value"], "left"
    )


def cohort_percentile(patients: DataFrame, daily: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Percent of stored peers strictly below each patient's latest value, one decimal, half-even."""
    snap = snapshot_once(snapshot)
    pm = patient_metric_values(patients, daily)
    sizes = snap.select(F.col("age_center").alias("age"), "metric", F.size("cohort_vals").alias("n"))
    counted = _peers_strictly_below(pm, snap).join(sizes, ["age", "metric"], "left")
    pct = F.when(
        F.col("value").isNotNull() & (F.col("n") > 0),
        round_exact(F.lit(100.0) * F.col("below") / F.col("n"), 1),
    )
    return counted.select("patient_id", "metric", pct.alias("percentile"))


APPROX_PROBES = 400
APPROX_ACCURACY = 20000


def approx_cohort_percentile(patients: DataFrame, daily: DataFrame, snapshot: DataFrame, probes: int = APPROX_PROBES) -> DataFrame:
    """Cohort percentiles from a fixed set of approximate quantiles per cohort.

    Each cohort is summarised by `probes` quantiles at the midpoints of equal rank bins,
    computed with a mergeable sketch; a value's percentile is the share of probes below it.
    The rank error is at most 1/(2*probes) from binning plus 1/accuracy from the sketch,
    well inside one percentage point.
    """
    snap = snapshot_once(snapshot)
    levels = [(i + 0.5) / probes for i in range(probes)]
    sketches = (
        snap.select("age_center", "metric", F.explode("cohort_vals").alias("v"))
        .groupBy("age_center", "metric")
        .agg(F.percentile_approx("v", levels, APPROX_ACCURACY).alias("q"))
    )
    pm = patient_metric_values(patients, daily)
    joined = pm.join(sketches.withColumnRenamed("age_center", "age"), ["age", "metric"], "left")
    share = F.size(F.filter(F.col("q"), lambda x: x < F.col("value"))) / F.lit(float(probes))
    pct = F.when(F.col("value").isNotNull() & F.col("q").isNotNull(), round_exact(share * F.lit(100.0), 1))
    return joined.select("patient_id", "metric", pct.alias("percentile"))


def age_range_label(age: Column) -> Column:
    """'<age-5>–<age+5>' with an en dash."""
    return F.concat((age - AGE_BAND).cast("string"), F.lit("–"), (age + AGE_BAND).cast("string"))


def _label(value: Column, lower: Column, upper: Column, size: Column) -> Column:
    return (
        F.when(value.isNull() | (size == 0) | size.isNull(), F.lit(None).cast("string"))
        .when(value > upper, F.lit("above_peers"))
        .when(value < lower, F.lit("below_peers"))
        .otherwise(F.lit("with_peers"))
    )


def _with_stats(patients: DataFrame, daily: DataFrame, snapshot: DataFrame) -> DataFrame:
    snap = snapshot_once(snapshot)
    pm = patient_metric_values(patients, daily)
    s = list_stats(F.col("cohort_vals"))
    stats = snap.select(F.col("age_center").alias("age"), "metric", *[c.alias(k) for k, c in s.items()])
    counted = _peers_strictly_below(pm, snap)
    return counted.join(stats, ["age", "metric"], "left")


def peer_label(patients: DataFrame, daily: DataFrame, snapshot: DataFrame) -> DataFrame:
    """above_peers / below_peers / with_peers by the unrounded one-SD bounds of the stored cohort."""
    j = _with_stats(patients, daily, snapshot)
    return j.select(
        "patient_id",
        "metric",
        _label(F.col("value"), F.col("lower"), F.col("upper"), F.col("size")).alias("label"),
        age_range_label(F.col("age")).alias("cohort_age_range"),
    )


def cohort_benchmark(patients: DataFrame, daily: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Seven rows per aged patient comparing the latest daily metrics with the stored peer cohort."""
    j = _with_stats(patients, daily, snapshot)
    has_peers = F.coalesce(F.col("size"), F.lit(0)) > 0
    value = F.col("value")
    pct = F.when(value.isNotNull() & has_peers, round_exact(F.lit(100.0) * F.col("below") / F.col("size"), 1))
    return j.select(
        "patient_id",
        F.col("age").alias("patient_age"),
        age_range_label(F.col("age")).alias("cohort_age_range"),
        "metric",
        F.when(has_peers, round_exact(value, 4)).otherwise(value).alias("patient_value"),
        F.when(has_peers, round_exact(F.col("mean"), 4)).alias("cohort_avg"),
        F.coalesce(F.col("size"), F.lit(0)).cast("bigint").alias("cohort_size"),
        pct.alias("percentile"),
        F.when(has_peers, round_exact(F.col("lower"), 4)).alias("lower_bound"),
        F.when(has_peers, round_exact(F.col("upper"), 4)).alias("upper_bound"),
        _label(value, F.col("lower"), F.col("upper"), F.coalesce(F.col("size"), F.lit(0))).alias("label"),
    )


def cohort_upsert(snapshot: DataFrame, fresh: DataFrame, now: dt.datetime) -> DataFrame:
    """Replace stored (centre, metric) rows that have a fresh row, insert new ones, keep vanished ages."""
    stored = snapshot_once(snapshot).select("age_center", "metric", "cohort_vals", "updated_at")
    f = fresh.select("age_center", "metric", F.col("cohort_vals").alias("_fresh_vals"), F.lit(True).alias("_fresh"))
    joined = stored.join(f, ["age_center", "metric"], "full_outer")
    is_fresh = F.coalesce(F.col("_fresh"), F.lit(False))
    return joined.select(
        "age_center",
        "metric",
        F.when(is_fresh, F.col("_fresh_vals")).otherwise(F.col("cohort_vals")).alias("cohort_vals"),
        F.when(is_fresh, F.lit(now).cast("timestamp")).otherwise(F.col("updated_at")).alias("updated_at"),
    )
