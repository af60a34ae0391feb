"""What a new version of the raw data store changes in the stages built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftwise.operators import compaction
from liftwise.sources import drops as drop_log
from liftwise.sources.raw import TELEMETRY_COLUMNS, lines_to_telemetry

# Two rows are the same reading when they agree in these columns; a missing value equals a missing one.
COMPARED = ["ts_ms", "height", "load", "on_duty", "speed"]


def value_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """How often each machine's equal readings occur in the stage ``before`` (``p``) and ``after`` (``q``), with its class in each.

    A large machine's readings are dealt by their values, so that no task counts all of them.
    """

    def side(df: DataFrame, is_after: bool) -> DataFrame:
        return df.select("machine", "vehicle_type", *COMPARED, F.xxhash64(*COMPARED).alias("_values"), F.lit(is_after).alias("_after"))

    # The stages come dealt by machine, which Spark would keep for the counts if it wasn't told otherwise.
    rows = side(before, False).unionByName(side(after, True)).repartition("machine", "_values")
    return rows.groupBy("machine", "_values", *COMPARED).agg(
        F.count_if(~F.col("_after")).alias("p"), F.count_if("_after").alias("q"),
        F.max(F.when(~F.col("_after"), F.col("vehicle_type"))).alias("type_before"),
        F.max(F.when(F.col("_after"), F.col("vehicle_type"))).alias("type_after"))


def stage_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per machine of either labelled stage: how many rows were added and removed, and its class then and now.

    Rows are compared as multisets: what occurs p times before and q times
    after adds or removes the difference, so ``rows_after = rows_before + rows_added - rows_removed``.
    """
    more = F.col("q") - F.col("p")
    found = value_counts(before, after).groupBy("machine").agg(
        F.sum("p").alias("rows_before"), F.sum("q").alias("rows_after"),
        F.sum(F.greatest(more, F.lit(0))).alias("rows_added"), F.sum(F.greatest(-more, F.lit(0))).alias("rows_removed"),
        F.max("type_before").alias("vehicle_type_before"), F.max("type_after").alias("vehicle_type_after"))
    same = (F.col("rows_added") + F.col("rows_removed") == 0) & (F.col("vehicle_type_before") == F.col("vehicle_type_after"))
    change = (F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed")
              .when(same, "same").otherwise("changed"))
    return found.select("machine", change.alias("change"), "rows_before", "rows_after", "rows_added", "rows_removed",
                        "vehicle_type_before", "vehicle_type_after")


def compare_versions(raw_lines: DataFrame, drops: DataFrame, after: str = "main", before: str | None = None) -> DataFrame:
    """What version ``after`` changes in the labelled stage, machine by machine.

    ``before`` defaults to the parent of ``after``. Versions are drop ids or branches; an
    unknown one is an error. A version before the first drop, or without any ``.csv`` file, has an empty stage.
    """
    after = drop_log.resolve_version(drops, after)
    if before is None:
        before = drops.where(F.col("drop_id") == after).select("parent_id").first().parent_id

    def labelled(version: str | None) -> DataFrame:
        lines = drop_log.snapshot_lines(raw_lines, drops, version)[0] if version else raw_lines.limit(0)
        return compaction.labelled_stage(lines_to_telemetry(lines).select(*TELEMETRY_COLUMNS))

    return stage_changes(labelled(before), labelled(after))
