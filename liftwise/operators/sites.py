"""Reports per site: how busy its machines are, with sites taken from the machine register."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftwise.functions.numeric import ratio
from liftwise.functions.time import MS_PER_DAY, ms_to_day
from liftwise.operators.calendar import MS_PER_HOUR
from liftwise.operators.health import load_intervals, loaded_rows
from liftwise.session import attach

# Events are counted in slices of this width; it divides a day.
SLICE_MS = 900_000


def with_site(df: DataFrame, machine_sites: DataFrame) -> DataFrame:
    """Add each machine's ``site``; null for machines that aren't registered."""
    return attach(df, machine_sites.where("machine IS NOT NULL").select("machine", "site"), ["machine"])


def concurrency(intervals: DataFrame, days: DataFrame, key: str = "site") -> DataFrame:
    """The most intervals that hold at one instant of each day.

    ``intervals`` are ``key, start_ms`` (included) and ``end_ms`` (excluded); a null key
    is a group like any other. ``days`` (key, day, and columns of its own)
    names the days to report, so an interval that lasts for years costs no more than a short one.
    Adds ``peak`` and ``peak_ms``, the day's earliest instant that reaches it
    (null if the peak is 0).

    Starts count +1 and ends -1. Each slice of a group's time is summed up in order on its own; what
    earlier slices leave open is added to its peak afterwards. So a large
    group is split over as many tasks as it has slices.
    """
    extra = [c for c in days.columns if c not in (key, "day")]
    change = F.explode(F.array(F.struct(F.col("start_ms").cast("double").alias("t"), F.lit(1).alias("change")),
                               F.struct(F.col("end_ms").cast("double").alias("t"), F.lit(-1).alias("change"))))
    midnight = (F.unix_date("day").cast("bigint") * MS_PER_DAY).cast("double")
    events = intervals.where("end_ms > start_ms").select(key, change.alias("e")).select(key, "e.*").unionByName(
        days.select(key, midnight.alias("t"), F.lit(0).alias("change"), F.struct(F.lit(True).alias("_"), *extra).alias("_day")),
        allowMissingColumns=True)
    instants = events.groupBy(key, "t").agg(F.sum("change").alias("change"), F.max("_day").alias("_day"))
    instants = instants.withColumn("slice", F.floor(F.col("t") / SLICE_MS))
    level = F.sum("change").over(Window.partitionBy(key, "slice").orderBy("t"))
    slices = instants.withColumn("peak", F.struct(level.alias("n"), (-F.col("t")).alias("t"))).groupBy(key, "slice").agg(
        F.sum("change").alias("change"), F.max("peak").alias("peak"), F.max("_day").alias("_day"))
    earlier = Window.partitionBy(key).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    peak = F.struct((before + F.col("peak.n")).alias("n"), F.col("peak.t").alias("t"))
    daily = slices.withColumn("peak", peak).groupBy(key, ms_to_day(F.col("slice") * SLICE_MS).alias("day")).agg(
        F.max("peak").alias("peak"), F.max("_day").alias("_day"))
    return daily.where("_day IS NOT NULL").select(
        key, "day", *(F.col(f"_day.{c}").alias(c) for c in extra), F.col("peak.n").alias("peak"),
        F.when(F.col("peak.n") > 0, (-F.col("peak.t")).cast("bigint")).alias("peak_ms"))


def peak_concurrent_loads(readings: DataFrame, machine_sites: DataFrame) -> DataFrame:
    """Per site and UTC day with readings: its active machines and the most of them loaded at once.

    A machine is loaded during its ``load_intervals``. Where the typical gap carries one of
    them into the next, the machine still counts once.
    """
    runs = load_intervals(readings).select("machine", "run_id", "start_ms", "end_ms")
    # Load runs alternate, so the next loaded run's number is higher by two.
    both = runs.unionByName(runs.select("machine", (F.col("run_id") - 2).alias("run_id"), F.col("start_ms").alias("next_ms")),
                            allowMissingColumns=True)
    cut = both.groupBy("machine", "run_id").agg(
        F.max("start_ms").alias("start_ms"), F.least(F.max("end_ms"), F.max("next_ms")).alias("end_ms"))
    days = (readings.where("ts_ms IS NOT NULL").select("machine", ms_to_day("ts_ms").alias("day")).distinct())
    days = with_site(days, machine_sites).groupBy("site", "day").agg(F.count(F.lit(1)).alias("machines"))
    found = concurrency(with_site(cut.where("start_ms IS NOT NULL"), machine_sites), days)
    return found.select("site", "day", "machines", F.col("peak").cast("bigint").alias("peak_loaded"), "peak_ms")


def site_daily_utilization(readings: DataFrame, machine_sites: DataFrame) -> DataFrame:
    """Per site and UTC day: active machines, observed and loaded hours, loaded share."""
    per_machine = loaded_rows(readings).groupBy("machine", ms_to_day("ts_ms").alias("day")).agg(
        F.sum("dur_ms").alias("_ms"), F.sum(F.when(F.col("loaded"), F.col("dur_ms")).otherwise(0.0)).alias("_loaded"))
    daily = with_site(per_machine, machine_sites).groupBy("site", "day").agg(
        F.count(F.lit(1)).alias("machines"), F.sum("_ms").alias("_ms"), F.sum("_loaded").alias("_loaded"))
    return daily.select("site", "day", "machines", (F.col("_ms") / MS_PER_HOUR).alias("observed_hours"),
                        (F.col("_loaded") / MS_PER_HOUR).alias("loaded_hours"), ratio("_loaded", "_ms").alias("share"))
