"""Load-sensor anomaly rules: readable reasons when health measures reach limits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftwise.functions.text import fixed, percent, rules_list

SHORT_RATIO_LIMIT = 0.35
TOGGLE_LIMIT = 12.0
FAST_FLIP_LIMIT = 2.0

ANOMALY_COLUMNS = ["machine", "total_hours", "duty_cycle", "toggles_per_hour", "load_segments",
                   "short_load_segments", "short_load_ratio", "median_load_duration_s",
                   "median_unload_duration_s", "fast_flip_count", "fast_flips_per_hour",
                   "anomaly_reasons", "flagged"]


def reasons_expr(short_ratio_limit: float = SHORT_RATIO_LIMIT, toggle_limit: float = TOGGLE_LIMIT,
                 fast_flip_limit: float = FAST_FLIP_LIMIT) -> Column:
    """Reason texts, in rule order, for every limit a metrics row reaches (>=)."""
    return rules_list(
        (F.col("short_load_ratio") >= short_ratio_limit,
         F.concat(F.lit("short load ratio "), percent("short_load_ratio"),
                  F.lit(f" >= {short_ratio_limit * 100:.0f}%"))),
        (F.col("toggles_per_hour") >= toggle_limit,
         F.concat(F.lit("toggles/hour "), fixed("toggles_per_hour", 2),
                  F.lit(f" >= {toggle_limit:.2f}"))),
        (F.col("fast_flips_per_hour") >= fast_flip_limit,
         F.concat(F.lit("fast flips/hour "), fixed("fast_flips_per_hour", 2),
                  F.lit(f" >= {fast_flip_limit:.2f}"))))


def load_anomalies(metrics: DataFrame, short_ratio_limit: float = SHORT_RATIO_LIMIT,
                   toggle_limit: float = TOGGLE_LIMIT, fast_flip_limit: float = FAST_FLIP_LIMIT,
                   flagged_only: bool = False) -> DataFrame:
    """Load-anomaly metrics with ``anomaly_reasons`` and ``flagged``.

    Every machine is returned unless ``flagged_only``.
    """
    out = metrics.withColumn("anomaly_reasons",
                             reasons_expr(short_ratio_limit, toggle_limit, fast_flip_limit))
    out = out.withColumn("flagged", F.size("anomaly_reasons") > 0).select(*ANOMALY_COLUMNS)
    return out.where(F.col("flagged")) if flagged_only else out
