"""Data quality: the defects of each machine's readings, and which jobs they would stop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftwise.functions.numeric import clean_double, is_missing
from liftwise.operators.cleaning import MAX_HEIGHT, MIN_HEIGHT
from liftwise.operators.compaction import compact_off_duty
from liftwise.operators.series import scan_series

# Columns compared when deciding that a line repeats the line before it.
CONTENT_COLUMNS = ["fffid", "height", "load", "on_duty", "ts_ms", "latitude", "longitude", "speed"]


def data_quality_report(readings: DataFrame) -> DataFrame:
    """Per machine: missing fields, bad position fixes, late, repeated and tied readings.

    Late and repeated lines are judged in file (``seq``) order: a late line's
    time is below the largest time of any earlier line; a repeated line equals
    the line before it in every field but ``seq``.
    """
    def same(cur, prev, has_prev):
        eq = F.lit(True)
        for c in CONTENT_COLUMNS:
            eq = eq & cur(c).eqNullSafe(prev(c))
        return has_prev & eq

    s = scan_series(readings.select("machine", "seq", *CONTENT_COLUMNS), ["machine"], ["seq"],
                    prev=CONTENT_COLUMNS, flags={"repeat": same}, running_max=["ts_ms"])
    late = F.col("ts_ms").isNotNull() & (F.col("ts_ms") < F.col("before_max_ts_ms"))
    no_fix = (F.col("latitude").isNull() | F.col("longitude").isNull()
              | ((F.col("latitude") == 0.0) & (F.col("longitude") == 0.0)))
    per = s.groupBy("machine").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("ts_ms").isNull()).alias("null_ts"),
        F.count_if(is_missing("height")).alias("missing_height"),
        F.count_if(F.col("load").isNull()).alias("missing_load"),
        F.count_if(F.col("on_duty").isNull()).alias("missing_on_duty"),
        F.count_if(F.col("speed").isNull()).alias("missing_speed"),
        F.count_if(no_fix).alias("no_fix"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
        F.count_if("repeat").alias("repeated_lines"))
    ties = (readings.where(F.col("ts_ms").isNotNull()).groupBy("machine", "ts_ms")
            .agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") > 1)
            .groupBy("machine").agg(F.sum("_k").alias("tied_ts")))
    out = per.join(ties, "machine", "left")
    counts = [c for c in out.columns if c != "machine"]
    return out.select("machine", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                   for c in counts])


def preflight_check(readings: DataFrame) -> DataFrame:
    """Which forklifts would stop height cleaning or safety monitoring with an error; trucks have nulls.

    Per machine: its class, the compacted rows with a time and a height, and whether some height lies in range
    (``drop_ok``), heights differ (``scale_ok``) and, besides, a speed is known (``safety_ok``).
    """
    h = clean_double("height")
    usable = F.col("ts_ms").isNotNull() & h.isNotNull()
    found = compact_off_duty(readings).groupBy("machine").agg(
        F.max(F.coalesce(h != 0.0, F.lit(False))).alias("forklift"), F.count_if(usable).alias("usable_rows"),
        F.count_if(usable & h.between(MIN_HEIGHT, MAX_HEIGHT)).alias("inside"),
        F.min(F.when(usable, h)).alias("lowest"), F.max(F.when(usable, h)).alias("highest"),
        F.count_if(usable & ~is_missing("speed")).alias("with_speed"))
    moves = F.coalesce(F.col("highest") > F.col("lowest"), F.lit(False))
    checks = {"drop_ok": F.col("inside") > 0, "scale_ok": moves, "safety_ok": moves & (F.col("with_speed") > 0)}
    return found.select("machine", F.when(F.col("forklift"), "forklift").otherwise("truck").alias("vehicle_type"), "usable_rows",
                        *(F.when(F.col("forklift"), c).alias(k) for k, c in checks.items()))
