"""Whole jobs of the training flow and the fleet reports.

Each job is one lazy plan from its input to its output, written where the
caller says. Stages are published as versions (see ``liftwise.sources.stage``),
and every job returns what it wrote so a caller can chain or record it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftwise.operators import anomalies, carrying, cleaning, compaction, health, ranking, safety
from liftwise.plans.manifest import Manifest
from liftwise.session import ensure_checkpoint_dir
from liftwise.sources import drops as drop_log
from liftwise.sources import raw, stage


@dataclass
class StageResult:
    """What a job wrote: the stage read back, where, under which data version."""
    name: str
    frame: DataFrame
    location: str | None
    version: str | None
    extras: dict = field(default_factory=dict)


def workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs under the session's shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/liftwise-runs/{name}/{stage.new_version()}"


def publish(result: StageResult, root: str, key: str = "machine") -> DataFrame:
    """Write a job's counts as reports under ``root``, record its stage in the manifest there, and return the stage."""
    reports = {name: stage.write_report(counts, f"{root}/{name}") for name, counts in result.extras.items()}
    Manifest(result.frame.sparkSession, root).record(result.name, result.location, result.frame, result.version, key, **reports)
    return result.frame


def assign_headers_job(raw_lines: DataFrame, drop_id: str, output: str,
                       input_location: str | None = None, allow_same: bool = False) -> StageResult:
    """Raw drop -> labelled stage: parse, compact off-duty runs, tag forklift or truck.

    Writes the stage split by vehicle class and machine and reports the
    per-file deletion counts; a drop without ``.csv`` files is an error.
    """
    rows = raw.read_raw(raw_lines, drop_id)
    labelled = compaction.labelled_stage(rows)
    path = stage.write_stage(labelled, output, input_location, allow_same)
    back = stage.read_stage_table(rows.sparkSession, output)
    return StageResult("with_headers", back, path, drop_id,
                       {"deletions": compaction.compaction_stats(rows)})


def clean_height_job(labelled: DataFrame, output: str | None = None, mode: str = "scale",
                     input_location: str | None = None, allow_same: bool = False,
                     version: str | None = None, **bounds: float | None) -> StageResult:
    """Forklift stage -> cleaned stage (heights mapped onto 0 to 6.7 m per machine).

    Trucks are left out; rows without time or height are dropped; a machine
    with constant height is an error in scale mode. Reports per-machine
    removed and adjusted counts. ``bounds`` are the options of ``cleaning.clean_height``.
    """
    forklifts = compaction.forklift_stage(labelled.select(*raw.TELEMETRY_COLUMNS)) \
        if "vehicle_type" not in labelled.columns else labelled.where(
            F.col("vehicle_type") == "forklift").select(*raw.TELEMETRY_COLUMNS)
    cleaned = cleaning.clean_height(forklifts, mode, **bounds)
    stats = cleaning.height_cleaning_stats(forklifts, mode, **{k: v for k, v in bounds.items() if k in ("min_height", "max_height")})
    if output is None:
        return StageResult("height_cleaned", cleaned, None, version, {"stats": stats})
    path = stage.write_stage(cleaned.withColumn("vehicle_type", F.lit("forklift")), output,
                             input_location, allow_same)
    back = stage.read_stage_table(labelled.sparkSession, output).drop("vehicle_type")
    return StageResult("height_cleaned", back, path, version, {"stats": stats})


def carrying_job(cleaned: DataFrame, output: str | None = None, version: str | None = None,
                 **params) -> StageResult:
    """Cleaned stage -> annotated stage with the debounced ``carrying`` flag."""
    missing = [c for c in ("ts_ms", "load") if c not in cleaned.columns]
    if missing:
        raise ValueError(f"required columns missing: {missing}")
    annotated = carrying.add_carrying(cleaned.select(*raw.TELEMETRY_COLUMNS), **params)
    if output is None:
        return StageResult("carrying", annotated, None, version)
    path = stage.write_stage(annotated.withColumn("vehicle_type", F.lit("forklift")), output)
    back = stage.read_stage_table(cleaned.sparkSession, output, with_carrying=True).drop("vehicle_type")
    return StageResult("carrying", back, path, version)


def load_sensor_report(labelled: DataFrame, output: str | None = None,
                       short_threshold_s: float = 10.0) -> DataFrame:
    """Health summary of every forklift, ranked worst first, optionally written as a report."""
    forklifts = compaction.forklift_stage(labelled.select(*raw.TELEMETRY_COLUMNS))
    summary = health.load_sensor_summary(forklifts, short_threshold_s)
    ranked = ranking.global_rank(summary, [F.col("short_load_ratio").desc(),
                                           F.col("toggles_per_hour").desc()])
    if output is not None:
        stage.write_report(ranked, output)
    return ranked


def load_anomaly_job(labelled: DataFrame, output: str | None = None, **limits) -> tuple[DataFrame, DataFrame]:
    """Anomaly flags of every forklift; returns (all machines, flagged machines)."""
    forklifts = compaction.forklift_stage(labelled.select(*raw.TELEMETRY_COLUMNS))
    report = anomalies.load_anomalies(health.load_anomaly_metrics(forklifts), **limits)
    if output is not None:
        stage.write_report(report, output)
    return report, report.where(F.col("flagged"))


def safety_report(cleaned: DataFrame, output: str | None = None, **limits) -> DataFrame:
    """Safety metrics and alerts of every cleaned forklift, ranked by alerts then rates."""
    alerts = safety.safety_alerts(safety.safety_summary(cleaned), **limits)
    ranked = ranking.global_rank(alerts, [F.col("alert_count").desc(),
                                          F.col("overspeed_rate_per_hr").desc(),
                                          F.col("tall_moving_rate_per_hr").desc()])
    if output is not None:
        stage.write_report(ranked, output)
    return ranked


def quarantine_job(raw_lines: DataFrame, output: str) -> StageResult:
    """Raw lines that can't become a reading, stored with the rule each breaks, and how many each drop lost."""
    path = f"{output.rstrip('/')}/v={stage.new_version()}"
    raw.reject_raw_lines(raw_lines).write.parquet(path)
    rejected = raw_lines.sparkSession.read.parquet(path)
    return StageResult("quarantine", rejected, path, None, {"accepted_and_rejected": raw.accepted_and_rejected(raw_lines)})


def dataset_manifest(raw_lines: DataFrame, drops: DataFrame, version: str, root: str | None = None,
                     source: str | None = None) -> DataFrame:
    """Build the stages of a version under ``root`` and return their manifest.

    One row per stage: files, rows, the version inherited from the snapshot and
    the ``location``; that of the raw files is their ``source``. A sensor that never moves has its
    heights cleaned to null instead of stopping the run.
    """
    spark = raw_lines.sparkSession
    root = root or workspace(spark, "dataset_manifest")
    manifest = Manifest(spark, root)
    lines, drop_id = drop_log.snapshot_lines(raw_lines, drops, version)
    # A file of blank lines is still a file.
    files, rows = lines.agg(F.count_distinct("file_name"), F.count_if(raw.strip_cr("line") != "")).first()
    manifest.add("raw_csv", source, files, rows, drop_id)
    path = stage.write_stage(compaction.labelled_stage(raw.lines_to_telemetry(lines).select(*raw.TELEMETRY_COLUMNS)),
                             f"{root}/with_headers")
    labelled = stage.read_stage_table(spark, f"{root}/with_headers")
    manifest.record("with_headers", path, labelled, drop_id)
    cleaned = cleaning.clean_height(labelled.where("vehicle_type = 'forklift'"), check=False)
    path = stage.write_stage(cleaned, f"{root}/height_cleaned")
    manifest.record("height_cleaned", path, stage.read_stage_table(spark, f"{root}/height_cleaned"), drop_id)
    return manifest.entries()
