"""What a new version of the raw data changes. All lines are made up."""

import datetime

import pytest
from pyspark.sql import functions as F

from liftwise.plans.versions import compare_versions, value_counts

FIRST = ["F;1;1;1;10;0;0;1", "F;1;1;1;10;0;0;1", "F;0;;1;20;0;0;1", "F;0;0;0;30;0;0;0", "F;0;0;0;40;0;0;0"]


@pytest.fixture
def store(spark):
    """Three drops: two files, then a newer copy of one of them and a new one; a branch without any file."""
    day = datetime.datetime(2026, 3, 2)
    drops = [("one", None, "main", day), ("two", "one", "main", day), ("side", None, "side", day)]
    files = {("one", "a.csv"): FIRST, ("one", "b.csv"): FIRST, ("two", "a.csv"): [FIRST[0], *FIRST[2:], "F;0;0;1;50;0;0;1"],
             ("two", "c.csv"): ["F;0;0;1;5;0;0;1"], ("side", "notes.txt"): ["F;1;1;1;10;0;0;1"]}
    lines = [(d, f, i, line) for (d, f), text in files.items() for i, line in enumerate(text, 1)]
    return (spark.createDataFrame(lines, "drop_id string, file_name string, line_no long, line string"),
            spark.createDataFrame(drops, "drop_id string, parent_id string, branch string, committed_at timestamp"))


def changes(store, *versions):
    return {r.machine: tuple(r)[1:] for r in compare_versions(*store, *versions).collect()}


def test_repeated_readings_count_as_often_as_they_occur(store):
    assert changes(store) == {"a": ("changed", 4, 4, 1, 1, "forklift", "forklift"),
                              "b": ("same", 4, 4, 0, 0, "forklift", "forklift"),
                              "c": ("added", 0, 1, 1, 0, None, "truck")}


def test_versions_can_be_chosen(store):
    assert {m: c[0] for m, c in changes(store, "one").items()} == {"a": "added", "b": "added"}
    assert {m: c[0] for m, c in changes(store, "one", "two").items()} == {"a": "changed", "b": "same", "c": "removed"}
    assert {m: c[0] for m, c in changes(store, "two", "side").items()} == {"a": "added", "b": "added", "c": "added"}
    with pytest.raises(ValueError, match="unknown version"):
        compare_versions(*store, "nobody's")


def test_rows_add_up(spark, root):
    from liftwise import queries
    found = queries.compare_versions(spark, f"{root}/sf0.01")
    assert found.where(F.expr("rows_after != rows_before + rows_added - rows_removed")).isEmpty() and found.count()


def test_no_task_counts_a_whole_machine(spark):
    stage = spark.range(1000).select(F.lit("a").alias("machine"), F.lit("forklift").alias("vehicle_type"), F.col("id").alias("ts_ms"),
                                     *(F.lit(1.0).alias(c) for c in ("height", "load", "on_duty", "speed"))).repartition("machine")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        shares = value_counts(stage, stage).groupBy(F.spark_partition_id()).agg(F.sum("p"), F.sum("q")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(shares) > 1 and sum(r[1] for r in shares) == sum(r[2] for r in shares) == 1000
