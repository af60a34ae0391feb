"""Ready-to-run queries over a folder of tables.

Each function takes a session and the folder holding the tables
(``readings``, ``raw_lines``, ``drops``, ``carrying_samples``, ``stage_files``,
``stage_objects`` and ``machine_sites`` as Parquet) and returns the query's DataFrame, with the library's default parameters. They
are the entry points a scheduler or a notebook calls; the work itself lives
in ``liftwise.operators``, ``liftwise.sources`` and ``liftwise.plans``.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftwise.functions.numeric import gt
from liftwise.operators import (anomalies, approx, calendar, cleaning, compaction,
                                health, quality, ranking, series, sites)
from liftwise.plans import jobs, versions
from liftwise.sources import drops as drop_log
from liftwise.sources import files, raw, stage

# Version read by the queries that take one: the head of the main branch.
DEFAULT_VERSION = "main"


def _query(fn):
    """Run a query with one chunk cut per base table, shared by all its series steps."""
    @functools.wraps(fn)
    def run(spark: SparkSession, data_dir: str, *args, **kwargs) -> DataFrame:
        with series.shared_bounds(lambda: table(spark, data_dir, "readings")), \
                series.shared_bounds(lambda: table(spark, data_dir, "carrying_samples"), ("source_file",)):
            return fn(spark, data_dir, *args, **kwargs)
    return run


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _readings(spark, data_dir):
    return table(spark, data_dir, "readings")


def _forklifts(spark, data_dir, store: bool = True):
    return compaction.forklift_stage(_readings(spark, data_dir), store=store)


# --- durations, runs, states -------------------------------------------------

@_query
def sample_durations(spark, data_dir):
    return health.sample_durations(_readings(spark, data_dir))


@_query
def run_ids(spark, data_dir):
    return health.run_ids(_readings(spark, data_dir))


@_query
def state_segments(spark, data_dir):
    return health.state_segments(_readings(spark, data_dir))


@_query
def threshold_states(spark, data_dir):
    r = _readings(spark, data_dir)
    return r.select("machine", "seq", gt("load", 0.0).alias("loaded"),
                    gt("height", 0.5).alias("raised"), gt("height", 3.5).alias("tall"),
                    gt("speed", 8.0).alias("fast"), gt("speed", 1.0).alias("moving"))


@_query
def valid_samples(spark, data_dir, consumer: str = "health"):
    return cleaning.valid_samples(_readings(spark, data_dir), consumer)


# --- load-sensor health ---------------------------------------------------------

@_query
def duty_cycle(spark, data_dir):
    return health.duty_cycle(_readings(spark, data_dir))


@_query
def segment_stats(spark, data_dir):
    return health.segment_stats(_readings(spark, data_dir))


@_query
def toggle_rate(spark, data_dir):
    return health.toggle_rate(_readings(spark, data_dir))


@_query
def fast_flips(spark, data_dir):
    return health.fast_flips(_readings(spark, data_dir))


@_query
def load_sensor_summary(spark, data_dir):
    return health.load_sensor_summary(_readings(spark, data_dir))


@_query
def load_anomaly_metrics(spark, data_dir):
    return health.load_anomaly_metrics(_readings(spark, data_dir))


@_query
def load_anomalies(spark, data_dir):
    return anomalies.load_anomalies(health.load_anomaly_metrics(_forklifts(spark, data_dir, store=False)))


@_query
def load_intervals(spark, data_dir):
    return health.load_intervals(_readings(spark, data_dir))


@_query
def rank_load_sensors(spark, data_dir):
    return ranking.rank_load_sensors(health.load_sensor_summary(_readings(spark, data_dir)))


@_query
def rank_load_toggles(spark, data_dir):
    return ranking.rank_load_toggles(load_anomalies(spark, data_dir))


@_query
def load_sensor_report(spark, data_dir):
    out = jobs.load_sensor_report(_readings(spark, data_dir), jobs.workspace(spark, "load_sensor_report"))
    return out.select(*health.SUMMARY_COLUMNS, "rank")


# --- compaction and classes ------------------------------------------------------

@_query
def compact_off_duty(spark, data_dir):
    return compaction.compact_off_duty(_readings(spark, data_dir))


@_query
def classify_vehicles(spark, data_dir):
    return compaction.classify_vehicles(_readings(spark, data_dir))


@_query
def compaction_stats(spark, data_dir):
    return compaction.compaction_stats(_readings(spark, data_dir))


@_query
def compaction_summary(spark, data_dir):
    return compaction.compaction_summary(compaction.compaction_stats(_readings(spark, data_dir)))


@_query
def read_stage(spark, data_dir):
    return _forklifts(spark, data_dir, store=False)


@_query
def write_stage(spark, data_dir):
    """The labelled stage written under a fresh run folder and read back."""
    labelled = compaction.labelled_stage(_readings(spark, data_dir))
    location = jobs.workspace(spark, "write_stage")
    stage.write_stage(labelled, location, input_location=f"{data_dir}/readings.parquet")
    return stage.read_stage_table(spark, location)


# --- height cleaning -------------------------------------------------------------

@_query
def clean_height_drop(spark, data_dir):
    return cleaning.clean_height(_forklifts(spark, data_dir), "drop")


@_query
def clean_height_clip(spark, data_dir):
    return cleaning.clean_height(_forklifts(spark, data_dir, store=False), "clip")


@_query
def clean_height_scale(spark, data_dir):
    return cleaning.clean_height(_forklifts(spark, data_dir), "scale")


@_query
def height_cleaning_stats(spark, data_dir, mode: str = "scale"):
    return cleaning.height_cleaning_stats(_forklifts(spark, data_dir, store=False), mode)


@_query
def clean_height_job(spark, data_dir, output: str | None = None):
    """The cleaned stage, its counts of removed and adjusted rows, and its manifest, under ``output``."""
    root = output or jobs.workspace(spark, "clean_height_job")
    res = jobs.clean_height_job(_readings(spark, data_dir), f"{root}/height_cleaned",
                                input_location=f"{data_dir}/readings.parquet")
    return jobs.publish(res, root).select(*raw.TELEMETRY_COLUMNS)


@_query
def height_timeline(spark, data_dir):
    return cleaning.height_timeline(_forklifts(spark, data_dir))


# --- carrying --------------------------------------------------------------------


@_query
def carrying_job(spark, data_dir, output: str | None = None):
    """The annotated stage and its manifest, under ``output``."""
    root = output or jobs.workspace(spark, "carrying_job")
    res = jobs.carrying_job(_cleaned(spark, data_dir), f"{root}/carrying")
    return jobs.publish(res, root).select(*raw.TELEMETRY_COLUMNS, "carrying")


# --- safety ------------------------------------------------------------------------


def _cleaned(spark, data_dir):
    return jobs.clean_height_job(_readings(spark, data_dir)).frame


@_query
def safety_report(spark, data_dir):
    return jobs.safety_report(_cleaned(spark, data_dir), jobs.workspace(spark, "safety_report"))


# --- calendar reports ---------------------------------------------------------------

@_query
def fill_calendar(spark, data_dir):
    return calendar.fill_calendar(_readings(spark, data_dir))


@_query
def load_utilization(spark, data_dir, frequency: str = "1D"):
    return calendar.load_utilization(_readings(spark, data_dir), frequency)


@_query
def fleet_daily_utilization(spark, data_dir):
    return calendar.fleet_daily_utilization(_readings(spark, data_dir))


@_query
def peak_concurrent_loads(spark, data_dir):
    return sites.peak_concurrent_loads(_readings(spark, data_dir), table(spark, data_dir, "machine_sites"))


@_query
def site_daily_utilization(spark, data_dir):
    return sites.site_daily_utilization(_readings(spark, data_dir), table(spark, data_dir, "machine_sites"))


def _samples(spark, data_dir):
    return table(spark, data_dir, "carrying_samples")


@_query
def carrying_segments(spark, data_dir):
    return calendar.carrying_segments(_samples(spark, data_dir))


@_query
def carrying_timeline(spark, data_dir):
    return calendar.carrying_timeline(_samples(spark, data_dir))


@_query
def carrying_utilization(spark, data_dir):
    return calendar.carrying_utilization(_samples(spark, data_dir))


@_query
def carrying_share_by_period(spark, data_dir, frequencies=("6h", "W", "MS")):
    return calendar.carrying_share_by_period(_samples(spark, data_dir), frequencies)


@_query
def daily_carrying_metrics(spark, data_dir):
    return calendar.daily_carrying_metrics(_samples(spark, data_dir))


@_query
def carrying_duration_histogram(spark, data_dir):
    return calendar.carrying_duration_histogram(_samples(spark, data_dir))


# --- fleet overview and profiles ----------------------------------------------------

@_query
def data_quality_report(spark, data_dir):
    return quality.data_quality_report(_readings(spark, data_dir))


@_query
def preflight_check(spark, data_dir):
    return quality.preflight_check(_readings(spark, data_dir))


# --- approximate statistics ---------------------------------------------------------

@_query
def approx_median_gap(spark, data_dir):
    return approx.approx_median_gap(_readings(spark, data_dir))


@_query
def approx_active_machines(spark, data_dir):
    return approx.approx_active_machines(_readings(spark, data_dir))


@_query
def approx_run_duration_quantiles(spark, data_dir):
    return approx.approx_run_duration_quantiles(_readings(spark, data_dir))


# --- raw files and drops ------------------------------------------------------------
# Their series are cut by the raw lines' own sizes, not by those of ``readings``.

def _raw(spark, data_dir):
    return table(spark, data_dir, "raw_lines")


def _drops(spark, data_dir):
    return table(spark, data_dir, "drops")


def coerce_telemetry(spark, data_dir):
    return raw.coerce_telemetry(_raw(spark, data_dir))


def reject_raw_lines(spark, data_dir, output: str | None = None):
    """The quarantine table, the counts per drop and the manifest, under ``output``."""
    root = output or jobs.workspace(spark, "reject_raw_lines")
    return jobs.publish(jobs.quarantine_job(_raw(spark, data_dir), f"{root}/quarantine"), root, key="file_name")


def read_raw(spark, data_dir, version: str = DEFAULT_VERSION):
    drop_id = drop_log.resolve_version(_drops(spark, data_dir), version)
    return raw.read_raw(_raw(spark, data_dir), drop_id)


def latest_raw_files(spark, data_dir):
    return drop_log.latest_raw_files(_raw(spark, data_dir), _drops(spark, data_dir))


def drop_file_changes(spark, data_dir):
    return drop_log.drop_file_changes(_raw(spark, data_dir), _drops(spark, data_dir))


def drop_ingest_summary(spark, data_dir):
    return drop_log.drop_ingest_summary(_raw(spark, data_dir), _drops(spark, data_dir))


def read_snapshot(spark, data_dir, version: str = DEFAULT_VERSION):
    return drop_log.read_snapshot(_raw(spark, data_dir), _drops(spark, data_dir), version)


def stage_retention(spark, data_dir, as_of=None):
    return stage.stage_retention(table(spark, data_dir, "stage_objects"), as_of)


def read_stage_files(spark, data_dir):
    return files.forklift_readings(table(spark, data_dir, "stage_files"))


def compare_versions(spark, data_dir, after: str = DEFAULT_VERSION, before: str | None = None):
    return versions.compare_versions(_raw(spark, data_dir), _drops(spark, data_dir), after, before)


def assign_headers_job(spark, data_dir, version: str = DEFAULT_VERSION, output: str | None = None):
    """The labelled stage of one drop, its deletion counts per file and its manifest, under ``output``."""
    root = output or jobs.workspace(spark, "assign_headers")
    drop_id = drop_log.resolve_version(_drops(spark, data_dir), version)
    res = jobs.assign_headers_job(_raw(spark, data_dir), drop_id, f"{root}/with_headers")
    return jobs.publish(res, root).select("machine", "vehicle_type", *raw.TELEMETRY_COLUMNS[1:])


def dataset_manifest(spark, data_dir, version: str = DEFAULT_VERSION, output: str | None = None):
    out = jobs.dataset_manifest(_raw(spark, data_dir), _drops(spark, data_dir), version, output,
                                f"{data_dir}/raw_lines.parquet")
    return out.select("stage", "files", "row_count", "version")


@_query
def parquet_table(spark, data_dir, name: str = "liftwise_readings"):
    return stage.parquet_table(_readings(spark, data_dir), name, jobs.workspace(spark, "tables"))


# --- training ------------------------------------------------------------------------


def end_to_end_training(spark, data_dir, version: str = DEFAULT_VERSION, output: str | None = None,
                        settings: dict | None = None):
    from liftwise.plans.training import run_training
    return run_training(_raw(spark, data_dir), _drops(spark, data_dir), version,
                        output or jobs.workspace(spark, "end_to_end_training"), settings=settings)
