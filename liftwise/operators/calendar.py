"""Calendar reports: time-weighted shares per day or bucket, with gap-free calendars.

A reading's whole duration goes to the bucket its time falls in. Calendars
run from a machine's first to its last bucket, and buckets without readings
are reported as 0, so charts and downstream joins see every day.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftwise.functions.numeric import gt, ratio
from liftwise.functions.time import MS_PER_DAY, fixed_width_ms, ms_to_day, ms_to_ts
from liftwise.operators.series import change_flag, timed_series
from liftwise.session import attach, materialize

MS_PER_HOUR = 3_600_000.0


# Periods that are generated at once: a calendar of seconds over years is longer than a task's memory.
PIECE = 10_000


def _calendar(spans: DataFrame, key: str, first: str, last: str, step: str, name: str) -> DataFrame:
    """One row per key and calendar value from ``first`` to ``last``, generated in pieces.

    ``step`` is an interval such as ``INTERVAL 7 DAYS``.
    """
    _, n, unit = step.split()
    piece = F.explode(F.sequence(F.col(first), F.col(last), F.expr(f"INTERVAL {int(n) * PIECE} {unit}"))).alias("_piece")
    end = F.least(F.col(last), F.col("_piece") + F.expr(f"INTERVAL {int(n) * (PIECE - 1)} {unit}"))
    return spans.select(key, last, piece).select(key, F.explode(F.sequence(F.col("_piece"), end, F.expr(step))).alias(name))


def fill_calendar(readings: DataFrame) -> DataFrame:
    """Per machine and UTC day from its first to its last reading: readings and seconds."""
    t = timed_series(readings.select("machine", "seq", "ts_ms"))
    per_day = t.groupBy("machine", ms_to_day("ts_ms").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum("dur_ms").alias("_ms"))
    spans = per_day.groupBy("machine").agg(F.min("day").alias("_d0"), F.max("day").alias("_d1"))
    days = _calendar(spans, "machine", "_d0", "_d1", "INTERVAL 1 DAY", "day")
    return days.join(per_day, ["machine", "day"], "left").select(
        "machine", "day", F.coalesce(F.col("readings"), F.lit(0)).cast("bigint").alias("readings"),
        (F.coalesce(F.col("_ms"), F.lit(0.0)) / 1000.0).alias("seconds"))


def bucket_labels(frequency: str):
    """Label expression and calendar step for a bucket frequency.

    Fixed widths ('1D', '6h', '15min', ...) count from 00:00 UTC of the
    machine's first day (column ``_origin``). 'W' labels a time by the first
    Sunday 00:00 at or after it, 'ME' by the first month-end 00:00 at or after
    it and 'MS' by the first day of its month.
    """
    width = fixed_width_ms(frequency)
    t = F.col("ts_ms")
    day = ms_to_day(t)
    midnight = (t % F.lit(MS_PER_DAY)) == 0
    if width is not None:
        label = F.col("_origin") + F.floor((t - F.col("_origin")) / F.lit(width)).cast("bigint") * F.lit(width)
        return ms_to_ts(label), f"INTERVAL {width // 1000} SECONDS", True
    if frequency == "W":
        label = F.when(midnight & (F.dayofweek(day) == 1), day).otherwise(F.next_day(day, "Sun"))
        return F.to_timestamp(label), "INTERVAL 7 DAYS", False
    if frequency == "ME":
        end = F.last_day(day)
        label = F.when((day < end) | midnight, end).otherwise(F.last_day(F.date_add(end, 1)))
        return F.to_timestamp(label), "INTERVAL 1 MONTH", False
    if frequency == "MS":
        return F.to_timestamp(F.trunc(day, "month")), "INTERVAL 1 MONTH", False
    raise ValueError(f"unsupported frequency {frequency!r}: use a fixed width such as '1D' or '6h', "
                     "or 'W', 'ME', 'MS'")


def _month_end_calendar(spans: DataFrame, key: str) -> DataFrame:
    starts = spans.select(key, F.explode(F.sequence(
        F.trunc(F.col("_b0"), "month"), F.trunc(F.col("_b1"), "month"), F.expr("INTERVAL 1 MONTH"))
    ).alias("_m"))
    return starts.select(key, F.to_timestamp(F.last_day("_m")).alias("bucket"))


def load_utilization(readings: DataFrame, frequency: str = "1D") -> DataFrame:
    """Time-weighted loaded share per machine and bucket, empty buckets as 0."""
    label, step, needs_origin = bucket_labels(frequency)
    t = timed_series(readings.select("machine", "seq", "ts_ms", gt("load", 0.0).alias("loaded")))
    if needs_origin:
        origins = t.groupBy("machine").agg(
            (F.floor(F.min("ts_ms") / F.lit(MS_PER_DAY)).cast("bigint") * F.lit(MS_PER_DAY)).alias("_origin"))
        t = attach(t, origins, ["machine"], "left")
    per = t.groupBy("machine", label.alias("bucket")).agg(
        F.sum("dur_ms").alias("_ms"),
        F.sum(F.when(F.col("loaded"), F.col("dur_ms")).otherwise(0.0)).alias("_lms"))
    spans = per.groupBy("machine").agg(F.min("bucket").alias("_b0"), F.max("bucket").alias("_b1"))
    if frequency == "ME":
        cal = _month_end_calendar(spans, "machine")
    else:
        cal = _calendar(spans, "machine", "_b0", "_b1", step, "bucket")
    return cal.join(per, ["machine", "bucket"], "left").select(
        "machine", "bucket", ratio(F.coalesce(F.col("_lms"), F.lit(0.0)), F.col("_ms")).alias("share"))


def fleet_daily_utilization(readings: DataFrame) -> DataFrame:
    """Fleet-wide per UTC day: active machines, observed and loaded hours, loaded share."""
    t = timed_series(readings.select("machine", "seq", "ts_ms", gt("load", 0.0).alias("loaded")))
    per = t.groupBy(ms_to_day("ts_ms").alias("day"), "machine").agg(
        F.sum("dur_ms").alias("_ms"),
        F.sum(F.when(F.col("loaded"), F.col("dur_ms")).otherwise(0.0)).alias("_lms"))
    day = per.groupBy("day").agg(F.count(F.lit(1)).alias("machines"), F.sum("_ms").alias("_ms"),
                                 F.sum("_lms").alias("_lms"))
    return day.select("day", F.col("machines").cast("bigint"),
                      (F.col("_ms") / MS_PER_HOUR).alias("observed_hours"),
                      (F.col("_lms") / MS_PER_HOUR).alias("loaded_hours"),
                      ratio("_lms", "_ms").alias("share"))


# ---------------------------------------------------------------------------
# Reports on the annotated stage (one file per machine, with ``carrying``)

def carrying_rows(samples: DataFrame, key: str = "source_file") -> DataFrame:
    """Timed annotated rows in order with durations and runs of equal ``carrying``.

    Missing labels count as not carrying.
    """
    rows = samples.where(F.col("ts_ms").isNotNull()).select(
        key, "seq", "ts_ms", F.coalesce(F.col("carrying"), F.lit(False)).alias("carrying"),
        gt("load", 0.0).alias("raw_load"))
    t = timed_series(rows, key=[key], prev=["carrying"],
                     flags={"chg": change_flag("carrying"), "one": lambda c, p, h: F.lit(True)})
    return t.withColumnRenamed("chg_count", "run_id").withColumnRenamed("one_count", "pos")


def carrying_segments(samples: DataFrame, key: str = "source_file") -> DataFrame:
    """Runs of equal carrying per file: state, first and last time, time held."""
    seg = carrying_rows(samples, key).groupBy(key, "run_id").agg(
        F.max("carrying").alias("carrying"), F.min("ts_ms").alias("start_ms"),
        F.max("ts_ms").alias("end_ms"), F.sum("dur_ms").alias("_ms"))
    return seg.select(key, F.col("run_id").cast("bigint"), "carrying",
                      F.col("start_ms").cast("bigint"), F.col("end_ms").cast("bigint"),
                      (F.col("_ms") / 1000.0).alias("duration_s"))


def carrying_timeline(samples: DataFrame, key: str = "source_file") -> DataFrame:
    """Per annotated sample in time order: position, time, raw load state, label, duration."""
    t = carrying_rows(samples, key)
    return t.select(key, "seq", F.col("pos").cast("bigint"), ms_to_ts("ts_ms").alias("ts"),
                    "raw_load", "carrying", (F.col("dur_ms") / 1000.0).alias("duration_s"))


def _daily(t: DataFrame, key: str, aggs: list) -> DataFrame:
    per = t.groupBy(key, ms_to_day("ts_ms").alias("day")).agg(*aggs)
    spans = per.groupBy(key).agg(F.min("day").alias("_d0"), F.max("day").alias("_d1"))
    return _calendar(spans, key, "_d0", "_d1", "INTERVAL 1 DAY", "day").join(per, [key, "day"], "left")


def carrying_utilization(samples: DataFrame, key: str = "source_file") -> DataFrame:
    """Daily time-weighted carrying share per file, empty days as 0."""
    t = carrying_rows(samples, key)
    d = _daily(t, key, [F.sum("dur_ms").alias("_ms"),
                        F.sum(F.when(F.col("carrying"), F.col("dur_ms")).otherwise(0.0)).alias("_cms")])
    return d.select(key, "day", ratio(F.coalesce(F.col("_cms"), F.lit(0.0)), F.col("_ms")).alias("share"))


def period_of(frequency: str) -> tuple[Column, str]:
    """The period that a time falls in, and the step between periods.

    Fixed widths ('1D', '6h', ...) are labelled by their start and count from 00:00 UTC of
    the series' first day (``_origin``), 'W' (Monday to Sunday) and 'ME'
    (calendar month) by their last day, 'MS' by the month's first day.
    """
    day = ms_to_day("ts_ms")
    if frequency == "W":
        return F.to_timestamp(F.date_add(F.trunc(day, "week"), 6)), "INTERVAL 7 DAYS"
    if frequency in ("MS", "ME"):
        return F.to_timestamp(F.trunc(day, "month")), "INTERVAL 1 MONTH"
    width = fixed_width_ms(frequency)
    if width is None:
        raise ValueError(f"unsupported frequency {frequency!r}: use a fixed width such as '1D' or '6h', or 'W', 'ME', 'MS'")
    start = F.col("_origin") + F.floor((F.col("ts_ms") - F.col("_origin")) / width).cast("bigint") * width
    return ms_to_ts(start), f"INTERVAL {width // 1000} SECONDS"


def carrying_share_by_period(samples: DataFrame, frequencies: Sequence[str] = ("6h", "W", "MS"),
                             key: str = "source_file") -> DataFrame:
    """Time-weighted carrying share per file and period, for several frequencies at once.

    Every file's periods run from its first to its last without gaps, empty
    ones as 0. The series is ordered once, whatever the number of frequencies.
    """
    periods = {f: period_of(f) for f in dict.fromkeys(frequencies)}
    t = carrying_rows(samples, key)
    origins = samples.where("ts_ms IS NOT NULL").groupBy(key).agg(
        (F.floor(F.min("ts_ms") / MS_PER_DAY).cast("bigint") * MS_PER_DAY).alias("_origin"))
    labels = F.explode(F.array(*(F.struct(F.lit(f).alias("frequency"), label.alias("bucket")) for f, (label, _) in periods.items())))
    sums = materialize(attach(t, origins, [key]).select(key, "carrying", "dur_ms", labels.alias("p")).groupBy(key, "p").agg(
        F.sum("dur_ms").alias("_ms"), F.sum(F.when(F.col("carrying"), F.col("dur_ms")).otherwise(0.0)).alias("_cms")
    ).select(key, "p.*", "_ms", "_cms"))
    found = []
    for frequency, (_, step) in periods.items():
        own = sums.where(F.col("frequency") == frequency)
        spans = own.groupBy(key).agg(F.min("bucket").alias("_b0"), F.max("bucket").alias("_b1"))
        share = ratio(F.coalesce(F.col("_cms"), F.lit(0.0)), F.col("_ms")).alias("share")
        bucket = F.to_timestamp(F.last_day("bucket")).alias("bucket") if frequency == "ME" else F.col("bucket")
        found.append(_calendar(spans, key, "_b0", "_b1", step, "bucket").join(own, [key, "bucket"], "left").select(
            key, F.lit(frequency).alias("frequency"), bucket, share))
    return functools.reduce(DataFrame.unionByName, found)


def daily_carrying_metrics(samples: DataFrame, key: str = "source_file") -> DataFrame:
    """Per file and day: unweighted carrying share of timed samples with a
    non-zero duration, and carrying runs starting that day."""
    t = carrying_rows(samples, key)
    counted = F.col("dur_ms") != 0
    d = _daily(t, key, [
        F.avg(F.when(counted, F.col("carrying").cast("double"))).alias("_share"),
        F.count_if(F.col("chg") & F.col("carrying")).alias("_runs")])
    return d.select(key, "day", F.coalesce(F.col("_share"), F.lit(0.0)).alias("share"),
                    F.coalesce(F.col("_runs"), F.lit(0)).cast("bigint").alias("segment_count"))


def carrying_duration_histogram(samples: DataFrame, bins: int = 30,
                                key: str = "source_file") -> DataFrame:
    """Per file: carrying run lengths in minutes in ``bins`` equal bins, empty bins kept."""
    seg = carrying_segments(samples, key).where(F.col("carrying")).select(
        key, (F.col("duration_s") / 60.0).alias("x"))
    rng = seg.groupBy(key).agg(F.min("x").alias("_lo0"), F.max("x").alias("_hi0"))
    same = F.col("_lo0") == F.col("_hi0")
    rng = rng.select(key, F.when(same, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
                     F.when(same, F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    k = F.least(F.greatest(F.floor((F.col("x") - F.col("_lo")) / width).cast("int") + 1, F.lit(1)),
                F.lit(bins))
    counts = seg.join(rng, key).groupBy(key, k.alias("bin")).agg(F.count(F.lit(1)).alias("runs"))
    grid = rng.select(key, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, [key, "bin"], "left").select(
        key, F.col("bin").cast("int"),
        (F.col("_lo") + (F.col("bin") - 1) * width).alias("bin_start_min"),
        (F.col("_lo") + F.col("bin") * width).alias("bin_end_min"),
        F.coalesce(F.col("runs"), F.lit(0)).cast("bigint").alias("runs"))
