"""Off-duty compaction and vehicle classification (the labelled stage).

A sensor box keeps writing while the machine is off duty, so raw files hold
long stretches of repeated ``on_duty = 0`` lines. Compaction keeps only the
first line of each such stretch. Afterwards a machine whose heights are all
zero or missing is a truck; every other machine is a forklift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftwise.functions.numeric import clean_double, ratio
from liftwise.operators.series import apart, auto_bounds, scan_series
from liftwise.session import attach, materialize

TELEMETRY_COLUMNS = ["machine", "seq", "fffid", "height", "load", "on_duty", "ts_ms",
                     "latitude", "longitude", "speed"]


def mark_redundant(readings: DataFrame, key: str = "machine", bounds="auto") -> DataFrame:
    """Add ``redundant``: the row reports on_duty exactly 0 and so does the row before.

    Rows are ordered per machine by time with missing times last, then by
    ``seq``. Missing (null or NaN) on_duty is not zero and breaks a run.
    """
    z = F.coalesce(clean_double("on_duty") == F.lit(0.0), F.lit(False))
    s = scan_series(readings.withColumn("_off", z), [key], ["ts_ms", "seq"], prev=["_off"],
                    bounds=bounds)
    return (s.withColumn("redundant", F.col("_off") & F.col("has_prev") & F.coalesce(
        F.col("prev__off"), F.lit(False)))
        .drop("_off", "prev__off", "has_prev", "has_next"))


def compact_off_duty(readings: DataFrame) -> DataFrame:
    """Readings without the repeated off-duty rows, columns unchanged."""
    cols = readings.columns
    return mark_redundant(readings).where(~F.col("redundant")).select(*cols)


def classify_from_compacted(compacted: DataFrame) -> DataFrame:
    """``machine, vehicle_type`` from compacted rows: forklift if any height is non-zero."""
    h = clean_double("height")
    return compacted.groupBy("machine").agg(
        F.when(F.max(F.coalesce(h != F.lit(0.0), F.lit(False))), F.lit("forklift"))
        .otherwise(F.lit("truck")).alias("vehicle_type"))


def classify_vehicles(readings: DataFrame) -> DataFrame:
    """Label each machine forklift or truck from the heights that survive compaction."""
    return classify_from_compacted(compact_off_duty(readings))


def labelled_stage(readings: DataFrame) -> DataFrame:
    """Compacted readings with ``vehicle_type`` attached (the labelled stage)."""
    compacted = compact_off_duty(readings)
    classes = classify_from_compacted(compacted)
    out = attach(compacted, classes, ["machine"], "inner")
    return out.select("machine", "vehicle_type", *[c for c in readings.columns if c != "machine"])


def _any_forklift(readings: DataFrame, kept: DataFrame) -> bool:
    """Whether a height that survives compaction isn't zero. Readings on duty always survive, so the first of them decides."""
    nonzero = F.coalesce(clean_double("height") != F.lit(0.0), F.lit(False))
    on_duty = F.coalesce(clean_double("on_duty") != F.lit(0.0), F.lit(True))
    return not readings.where(nonzero & on_duty).isEmpty() or not kept.where(nonzero).isEmpty()


def forklift_stage(readings: DataFrame, require: bool = True, store: bool = True) -> DataFrame:
    """Compacted readings of the machines classed as forklifts; trucks left out.

    With ``require``, having no forklift at all is an error. With ``store``, the stage is
    materialized in the checkpoint folder, which pays off when several
    steps read it; otherwise nothing is left behind.
    """
    missing = [c for c in ("machine", "seq", "ts_ms", "load") if c not in readings.columns]
    if missing:
        raise ValueError(f"required columns missing: {missing}")
    cols = readings.columns
    bounds = auto_bounds(readings, ["machine"], "ts_ms")
    whole, cut = (readings, None) if bounds is None else apart(readings, ["machine"], bounds)
    # A machine that isn't cut is one window partition: compaction and
    # the "any non-zero height" test run in one pass.
    kept = mark_redundant(whole, bounds=None).where(~F.col("redundant"))
    nonzero = F.coalesce(clean_double("height") != F.lit(0.0), F.lit(False))
    stage = (kept.withColumn("_fk", F.max(nonzero).over(Window.partitionBy("machine")))
             .where(F.col("_fk")).select(*cols))
    found = False
    if cut is not None:
        compacted = mark_redundant(cut, bounds=bounds).where(~F.col("redundant")).select(*cols)
        forklifts = materialize(classify_from_compacted(compacted)
                                .where(F.col("vehicle_type") == "forklift").select("machine"))
        n = forklifts.count()
        found = n > 0
        stage = stage.unionByName(attach(compacted, forklifts, ["machine"], "left_semi", materialized=True, rows=n).select(*cols))
    if require and not found and not _any_forklift(whole, kept):
        raise ValueError("no forklift file in the labelled stage")
    return materialize(stage) if store else stage


def compaction_stats(readings: DataFrame) -> DataFrame:
    """Per machine file: total, deleted and kept rows and the percent deleted (0-100)."""
    marked = mark_redundant(readings)
    agg = marked.groupBy("machine").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if("redundant").alias("deleted_rows"))
    return stats_columns(agg)


def stats_columns(counts: DataFrame) -> DataFrame:
    """The report's columns from each machine's ``total_rows`` and ``deleted_rows``."""
    return counts.select(
        "machine",
        F.concat(F.col("machine"), F.lit(".csv")).alias("file"),
        F.col("total_rows").cast("bigint").alias("total_rows"),
        F.col("deleted_rows").cast("bigint").alias("deleted_rows"),
        (F.col("total_rows") - F.col("deleted_rows")).cast("bigint").alias("kept_rows"),
        (F.lit(100.0) * ratio("deleted_rows", "total_rows")).alias("percentage_deleted"))


def compaction_summary(stats: DataFrame) -> DataFrame:
    """Fleet totals over ``compaction_stats`` rows: one row."""
    agg = stats.agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("total_rows"), F.lit(0)).alias("original_rows"),
        F.coalesce(F.sum("deleted_rows"), F.lit(0)).alias("deleted_rows"),
        F.coalesce(F.sum("kept_rows"), F.lit(0)).alias("kept_rows"),
        F.avg("percentage_deleted").alias("mean_pct_deleted"),
        F.max("percentage_deleted").alias("max_pct_deleted"),
        F.min("percentage_deleted").alias("min_pct_deleted"),
        F.count_if(F.col("percentage_deleted") == 0).alias("files_zero_deleted"))
    return agg.select(
        F.col("files").cast("bigint"),
        F.col("original_rows").cast("bigint"),
        F.col("deleted_rows").cast("bigint"),
        F.col("kept_rows").cast("bigint"),
        F.col("mean_pct_deleted").cast("double"),
        F.col("max_pct_deleted").cast("double"),
        F.col("min_pct_deleted").cast("double"),
        F.col("files_zero_deleted").cast("bigint"),
        ratio("kept_rows", "original_rows").alias("kept_share"),
        ratio("deleted_rows", "original_rows").alias("deleted_share"))
