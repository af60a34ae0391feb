"""Ranked reports over per-machine summaries.

``rank`` is 1 plus the number of rows strictly ahead in the ordering, so
ties share a rank and the next rank skips. The ranking is distributed: rows
are range-partitioned on the ordering (equal values always land in the same
partition), ranked inside each partition, and offset by the row counts of
all earlier partitions, a table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftwise.functions.text import join_texts, strip_suffix
from liftwise.session import attach, materialize


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a competition rank (1, 2, 2, 4) over the whole table without one-task windows."""
    # Materialized once, so the ranks and the partition sizes see the same
    # sampled range bounds.
    parted = materialize(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    w = Window.partitionBy("_part").orderBy(*order)
    local = parted.withColumn("_local", F.rank().over(w))
    sizes = parted.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_off"))
    out = attach(local, offsets, ["_part"], "left")
    return out.withColumn(name, (F.col("_off") + F.col("_local")).cast("int")).drop(
        "_part", "_local", "_off")


def rank_load_sensors(summary: DataFrame) -> DataFrame:
    """Machines by short-load ratio, then toggles per hour, both descending."""
    out = global_rank(summary, [F.col("short_load_ratio").desc(), F.col("toggles_per_hour").desc()])
    return out.select("machine", "short_load_ratio", "toggles_per_hour", "duty_cycle",
                      "total_hours", "rank")


def rank_safety(alerts: DataFrame) -> DataFrame:
    """Machines by alert count, overspeed rate and tall-moving rate, all descending."""
    out = global_rank(alerts, [F.col("alert_count").desc(), F.col("overspeed_rate_per_hr").desc(),
                               F.col("tall_moving_rate_per_hr").desc()])
    return out.select("machine", "alert_count", "overspeed_rate_per_hr", "tall_moving_rate_per_hr",
                      "height_toggle_rate_per_hr", "rank")


def rank_load_toggles(anomalies: DataFrame) -> DataFrame:
    """Chart data for load anomalies, ranked by toggles per hour."""
    out = anomalies.select(
        "machine", strip_suffix("machine", "_forklift").alias("label"), "toggles_per_hour",
        (F.col("short_load_ratio") * 100.0).alias("short_load_ratio_pct"),
        (F.col("duty_cycle") * 100.0).alias("duty_cycle_pct"), "fast_flips_per_hour",
        (F.size("anomaly_reasons") > 0).alias("is_anomaly"))
    return global_rank(out, [F.col("toggles_per_hour").desc()])


def rank_height_toggles(alerts: DataFrame) -> DataFrame:
    """Chart data for safety, ranked by height toggles per hour."""
    out = alerts.select(
        "machine", strip_suffix("machine", "_forklift").alias("label"), "overspeed_rate_per_hr",
        "tall_moving_rate_per_hr", "height_toggle_rate_per_hr",
        join_texts("alerts").alias("alerts_text"), (F.col("alert_count") > 0).alias("has_alert"))
    return global_rank(out, [F.col("height_toggle_rate_per_hr").desc()])
