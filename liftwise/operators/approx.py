"""Approximate fleet statistics, cheap enough for the largest machines.

Quantiles use Spark's mergeable quantile sketch (``percentile_approx``) and
distinct counts its HyperLogLog++ sketch (``approx_count_distinct``); both are
combined map-side, so a hot machine or a busy day never lands whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftwise.functions.time import ms_to_day
from liftwise.operators.health import state_segments
from liftwise.operators.series import scan_series

# Sketch accuracy: 1/accuracy is the relative rank error (0.1%).
QUANTILE_ACCURACY = 1000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_median_gap(readings: DataFrame) -> DataFrame:
    """Per machine with two or more timed rows: gap count and approximate median gap (ms)."""
    s = scan_series(readings.where(F.col("ts_ms").isNotNull()).select("machine", "seq", "ts_ms"),
                    next_=["ts_ms"])
    gaps = s.where(F.col("has_next")).select("machine", (F.col("next_ts_ms") - F.col("ts_ms")).alias("gap"))
    return gaps.groupBy("machine").agg(
        F.count(F.lit(1)).cast("bigint").alias("gaps"),
        F.percentile_approx("gap", 0.5, QUANTILE_ACCURACY).cast("double").alias("median_gap_ms"))


def approx_active_machines(readings: DataFrame) -> DataFrame:
    """Per UTC day with readings: approximate distinct machines and the exact row count."""
    return (readings.where(F.col("ts_ms").isNotNull())
            .groupBy(ms_to_day("ts_ms").alias("day"))
            .agg(F.approx_count_distinct("machine", DISTINCT_RSD).cast("bigint").alias("machines"),
                 F.count(F.lit(1)).cast("bigint").alias("readings")))


def approx_run_duration_quantiles(readings: DataFrame) -> DataFrame:
    """Fleet-wide run counts and approximate p50/p90/p99 run lengths, per load state."""
    seg = state_segments(readings)
    q = F.percentile_approx("duration_s", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = seg.groupBy("state").agg(F.count(F.lit(1)).cast("bigint").alias("runs"), q.alias("_q"))
    return agg.select("state", "runs", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p90_s"),
                      F.col("_q")[2].alias("p99_s"))
