"""The end-to-end training run, from a raw data version to a published model.

Stages, each written as its own versioned output under one run folder:

1. snapshot: the raw store at a version, read in place;
2. labelled stage: parsed, off-duty compacted, tagged forklift or truck;
3. height-cleaned stage: forklifts only, heights scaled per machine;
4. annotated stage: the debounced carrying flag added;
5. training table: four features and the target, stored as a named table;
6. model and report: fitted, evaluated on a stratified hold-out, saved.

The run returns its manifest: one row per stage with its location, file
(machine) count, row count and the data version it inherits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftwise.learning import model as lm
from liftwise.operators import compaction
from liftwise.plans import jobs
from liftwise.plans.manifest import Manifest
from liftwise.plans.settings import Settings
from liftwise.sources import drops as drop_log
from liftwise.sources import raw, stage


def run_training(raw_lines: DataFrame, drops: DataFrame, version: str, root: str,
                 table_name: str = "liftwise_training", settings: dict | None = None) -> DataFrame:
    """Run all stages for one data version; ``settings`` are those of ``liftwise.plans.settings``."""
    spark, chosen = raw_lines.sparkSession, Settings.of(settings or {})
    root = root.rstrip("/")
    manifest = Manifest(spark, root)
    lines, drop_id = drop_log.snapshot_lines(raw_lines, drops, version)
    rows = raw.lines_to_telemetry(lines).select(*raw.TELEMETRY_COLUMNS)
    manifest.record("raw_csv", None, rows, drop_id)

    labelled_at = f"{root}/with_headers"
    path = stage.write_stage(compaction.labelled_stage(rows), labelled_at)
    labelled = stage.read_stage_table(spark, labelled_at)
    manifest.record("with_headers", path, labelled, drop_id)

    res = jobs.clean_height_job(labelled, f"{root}/height_cleaned", input_location=labelled_at, version=drop_id, **chosen.cleaning)
    cleaned = jobs.publish(res, root)
    annotated = jobs.publish(jobs.carrying_job(cleaned, f"{root}/carrying", drop_id, **chosen.carrying), root)

    samples = annotated.withColumn("source_file", F.concat(F.col("machine"), F.lit("_forklift.csv")))
    table_at = f"{root}/training"
    training = stage.parquet_table(lm.training_dataset(samples, chosen.max_rows), table_name, table_at)
    manifest.record("training", stage.current_path(spark, table_at), training, drop_id, key="source_file")

    train, test = lm.split_training(training, chosen.test_size)
    trained = lm.train_classifier(train, chosen.c)
    lm.model_report(trained, lm.evaluate_classifier(trained.model, test), root, drop_id)
    return manifest.entries().select("stage", "location", "files", "row_count", "version")
