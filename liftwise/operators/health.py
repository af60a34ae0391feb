"""Load-sensor health: durations, load runs and the per-machine summary.

A healthy load switch reads "loaded" for whole lifts. A faulty one toggles
often, produces many short loaded runs, or flips while the machine drives.
All measures are time-weighted: every reading holds until the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftwise.functions.numeric import gt, ratio, zero_if_missing
from liftwise.operators.median import exact_median
from liftwise.session import materialize
from liftwise.operators.series import change_flag, scan_series, timed_series

MS_PER_HOUR = 3_600_000.0

SUMMARY_COLUMNS = ["machine", "total_hours", "duty_cycle", "toggles_per_hour", "load_segments",
                   "short_load_segments", "short_load_ratio", "median_load_duration_s",
                   "median_unload_duration_s"]


def sample_durations(readings: DataFrame) -> DataFrame:
    """``machine, seq, ts_ms, duration_s`` for every reading with a time."""
    t = timed_series(readings.select("machine", "seq", "ts_ms"))
    return t.select("machine", "seq", "ts_ms", (F.col("dur_ms") / 1000.0).alias("duration_s"))


def loaded_rows(readings: DataFrame, load_threshold: float = 0.0) -> DataFrame:
    """Timed rows with ``loaded`` (load above the threshold, missing as 0),
    ``speed0`` (missing speed as 0), durations and load-run numbers."""
    rows = readings.select("machine", "seq", "ts_ms",
                           gt("load", load_threshold).alias("loaded"),
                           zero_if_missing("speed").alias("speed0"))
    t = timed_series(rows, prev=["loaded", "speed0"], flags={"chg": change_flag("loaded")})
    return t.withColumnRenamed("chg_count", "run_id")


def run_ids(readings: DataFrame) -> DataFrame:
    """Number the runs of equal load state in each machine's time order."""
    rows = readings.where(F.col("ts_ms").isNotNull()).select(
        "machine", "seq", "ts_ms", gt("load", 0.0).alias("loaded"))
    s = scan_series(rows, prev=["loaded"], flags={"chg": change_flag("loaded")})
    return s.select("machine", "seq", "loaded", F.col("chg_count").alias("run_id"))


def segments_of(rows: DataFrame, state: str = "loaded", run: str = "run_id",
                key: str = "machine", extra: list | None = None) -> DataFrame:
    """One row per run: state, first and last time, summed duration, sample count.

    An aggregate on ``(machine, run)``: map-side partial aggregation means a
    very long run never lands whole in one task.
    """
    return rows.groupBy(key, run).agg(
        F.max(state).alias("state"),
        F.min("ts_ms").alias("start_ms"),
        F.max("ts_ms").alias("end_ms"),
        F.sum("dur_ms").alias("dur_ms"),
        F.count(F.lit(1)).alias("samples"),
        *(extra or []))


def state_segments(readings: DataFrame) -> DataFrame:
    """Runs of equal load state per machine with their time span and duration."""
    seg = segments_of(loaded_rows(readings))
    return seg.select("machine", F.col("run_id").cast("bigint"), "state",
                      F.col("start_ms").cast("bigint"), F.col("end_ms").cast("bigint"),
                      (F.col("dur_ms") / 1000.0).alias("duration_s"),
                      F.col("samples").cast("bigint"))


def _per_machine(readings: DataFrame, short_threshold_s: float, speed_threshold: float) -> DataFrame:
    """All load-health measures of timed rows in one pass: rows -> runs -> machines."""
    rows = loaded_rows(readings)
    fast = F.col("chg") & ((F.col("speed0") > speed_threshold)
                           | (F.coalesce(F.col("prev_speed0"), F.lit(0.0)) > speed_threshold))
    # The run table is read twice (totals and medians), so it is written once.
    seg = materialize(segments_of(rows, extra=[F.count_if(fast).alias("fast_flips")]))
    short_ms = short_threshold_s * 1000.0
    per = seg.groupBy("machine").agg(
        F.sum("dur_ms").alias("total_ms"),
        F.sum(F.when(F.col("state"), F.col("dur_ms")).otherwise(0.0)).alias("loaded_ms"),
        F.count(F.lit(1)).alias("runs"),
        F.count_if("state").alias("load_segments"),
        F.count_if(F.col("state") & (F.col("dur_ms") < short_ms)).alias("short_load_segments"),
        F.sum("fast_flips").alias("fast_flip_count"))
    # A machine can have as many distinct run lengths as runs, so the medians
    # use the two-pass exact median rather than one in-memory map per machine.
    med = exact_median(seg, ["machine", "state"], "dur_ms").groupBy("machine").agg(
        F.max(F.when(F.col("state"), F.col("median"))).alias("median_load_ms"),
        F.max(F.when(~F.col("state"), F.col("median"))).alias("median_unload_ms"))
    return per.join(med, "machine", "left")


def _summary_columns(m: DataFrame) -> DataFrame:
    hours = F.col("total_ms") / MS_PER_HOUR
    return m.select(
        "machine",
        hours.alias("total_hours"),
        ratio("loaded_ms", "total_ms").alias("duty_cycle"),
        ratio(F.greatest(F.col("runs") - 1, F.lit(0)), hours).alias("toggles_per_hour"),
        F.col("load_segments").cast("bigint"),
        F.col("short_load_segments").cast("bigint"),
        ratio("short_load_segments", "load_segments").alias("short_load_ratio"),
        (F.coalesce(F.col("median_load_ms"), F.lit(0.0)) / 1000.0).alias("median_load_duration_s"),
        (F.coalesce(F.col("median_unload_ms"), F.lit(0.0)) / 1000.0).alias("median_unload_duration_s"),
        F.col("fast_flip_count").cast("bigint"),
        ratio("fast_flip_count", hours).alias("fast_flips_per_hour"))


def _all_machines(readings: DataFrame, metrics: DataFrame) -> DataFrame:
    """Every machine of the input, with zeros where it has no timed row."""
    machines = readings.select("machine").distinct()
    zero = {c: 0 for c in metrics.columns if c != "machine"}
    return machines.join(metrics, "machine", "left").fillna(zero)


def load_anomaly_metrics(readings: DataFrame, short_threshold_s: float = 10.0,
                         speed_threshold: float = 0.2) -> DataFrame:
    """Load-sensor summary and fast flips, one row per machine of the input."""
    m = _summary_columns(_per_machine(readings, short_threshold_s, speed_threshold))
    return _all_machines(readings, m).select(*SUMMARY_COLUMNS, "fast_flip_count",
                                             "fast_flips_per_hour")


def load_sensor_summary(readings: DataFrame, short_threshold_s: float = 10.0) -> DataFrame:
    """Per machine: hours observed, duty cycle, toggles per hour, loaded runs,
    short loaded runs and their ratio, median loaded and unloaded run lengths."""
    return load_anomaly_metrics(readings, short_threshold_s).select(*SUMMARY_COLUMNS)


def duty_cycle(readings: DataFrame) -> DataFrame:
    """Per machine with timed rows: hours observed, loaded seconds and duty cycle."""
    rows = timed_series(readings.select("machine", "seq", "ts_ms",
                                        gt("load", 0.0).alias("loaded")))
    m = rows.groupBy("machine").agg(
        F.sum("dur_ms").alias("total_ms"),
        F.sum(F.when(F.col("loaded"), F.col("dur_ms")).otherwise(0.0)).alias("loaded_ms"))
    return m.select("machine", (F.col("total_ms") / MS_PER_HOUR).alias("total_hours"),
                    (F.col("loaded_ms") / 1000.0).alias("loaded_s"),
                    ratio("loaded_ms", "total_ms").alias("duty_cycle"))


def segment_stats(readings: DataFrame, short_threshold_s: float = 10.0) -> DataFrame:
    """Per machine with timed rows: loaded runs, short ones, their ratio and run-length medians."""
    m = _summary_columns(_per_machine(readings, short_threshold_s, 0.2))
    return m.select("machine", "load_segments", "short_load_segments", "short_load_ratio",
                    "median_load_duration_s", "median_unload_duration_s")


def fast_flips(readings: DataFrame, speed_threshold: float = 0.2) -> DataFrame:
    """Per machine with timed rows: load changes made while moving, total and per hour."""
    m = _summary_columns(_per_machine(readings, 10.0, speed_threshold))
    return m.select("machine", "fast_flip_count", "fast_flips_per_hour")


def toggle_rate(readings: DataFrame, load_threshold: float = 0.0,
                raised_threshold: float = 0.5) -> DataFrame:
    """Per machine: changes of the load state and of the raised-forks state, total and per hour."""
    rows = readings.select("machine", "seq", "ts_ms", gt("load", load_threshold).alias("loaded"),
                           gt("height", raised_threshold).alias("raised"))
    t = timed_series(rows, prev=["loaded", "raised"],
                     flags={"lchg": change_flag("loaded"), "rchg": change_flag("raised")})
    m = t.groupBy("machine").agg(F.sum("dur_ms").alias("total_ms"),
                                 F.count_if("lchg").alias("lruns"),
                                 F.count_if("rchg").alias("rruns"))
    hours = F.col("total_ms") / MS_PER_HOUR
    lt = F.greatest(F.col("lruns") - 1, F.lit(0)).cast("bigint")
    rt = F.greatest(F.col("rruns") - 1, F.lit(0)).cast("bigint")
    return m.select("machine", hours.alias("hours"), lt.alias("load_toggles"),
                    ratio(lt, hours).alias("load_toggles_per_hour"), rt.alias("raised_toggles"),
                    ratio(rt, hours).alias("raised_toggles_per_hour"))


def load_intervals(readings: DataFrame) -> DataFrame:
    """Loaded runs as ``[start, last time + median gap]`` with the machine's observed span.

    The end is the run's last reading extended by the machine's typical gap
    (its exact median, or 1 s when that is missing or not positive).
    """
    rows = loaded_rows(readings)
    seg = rows.groupBy("machine", "run_id").agg(
        F.max("loaded").alias("state"), F.min("ts_ms").alias("start_ms"),
        F.max("ts_ms").alias("last_ms"))
    # Only a machine's last row carries its median gap.
    span = rows.groupBy("machine").agg(F.min("ts_ms").alias("span_start_ms"),
                                       F.max("ts_ms").alias("span_end_ms"),
                                       F.max("median_gap_ms").alias("median_gap_ms"))
    g = F.when(F.col("median_gap_ms") > 0, F.col("median_gap_ms")).otherwise(F.lit(1000.0))
    loaded = seg.where(F.col("state")).join(span, "machine").select(
        "machine", F.col("run_id").cast("bigint"), F.col("start_ms").cast("bigint"),
        (F.col("last_ms") + g).cast("double").alias("end_ms"), "span_start_ms", "span_end_ms")
    return loaded.select(
        "machine", "run_id", "start_ms", "end_ms",
        F.col("span_start_ms").cast("bigint"), F.col("span_end_ms").cast("bigint"))
