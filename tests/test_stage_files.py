"""How stages are laid out on disk, and how stage files and snapshots are counted."""

import datetime
import pathlib

import pytest
from pyspark.sql import functions as F

from liftwise import queries
from liftwise.operators.compaction import forklift_stage
from liftwise.plans.jobs import dataset_manifest
from liftwise.session import _tables_dir
from liftwise.sources.files import forklift_readings, read_stage_files
from liftwise.sources.stage import read_stage_table, write_stage


def test_large_machine_is_written_by_many_tasks_in_time_order(spark, tmp_path):
    n = 20_000
    rows = spark.range(n).select(
        F.when(F.col("id") % 50 == 0, F.lit(None)).otherwise(F.lit("hot")).alias("machine"),
        F.lit("forklift").alias("vehicle_type"), F.col("id").alias("seq"),
        F.when(F.col("id") % 7 != 0, F.xxhash64("id") % 1000).alias("ts_ms"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        path = write_stage(rows, str(tmp_path))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = {}
    for row in (spark.read.parquet(path).where("machine = 'hot'")
                .select(F.input_file_name().alias("f"), F.monotonically_increasing_id().alias("i"), "ts_ms", "seq")
                .orderBy("i").collect()):
        files.setdefault(row.f, []).append((row.ts_ms is None, row.ts_ms or 0, row.seq))
    assert len(files) >= 4 and max(map(len, files.values())) < n / 2
    assert all(part == sorted(part) for part in files.values())
    back = read_stage_table(spark, str(tmp_path))
    assert back.count() == n and back.where("machine IS NULL").count() == n // 50


def test_first_line_is_the_header_whatever_it_says(spark, tmp_path):
    # Made-up stage files: one holds the word Timestamp in a field, one lacks the column.
    good, bad = tmp_path / "good", tmp_path / "bad"
    good.mkdir(), bad.mkdir()
    (good / "a_forklift.csv").write_text("\nFFFID,Load,Timestamp\nTimestamp,1,5\nF,0,6\n")
    assert sorted((r.fffid, r.ts_ms) for r in read_stage_files(spark, str(good)).collect()) == [("F", 6), ("Timestamp", 5)]
    (bad / "a_forklift.csv").write_text("FFFID,Load,Timestamp\nF,1,5\n")
    (bad / "b_forklift.csv").write_text("FFFID,Load,Time\nF,1,5\n")
    with pytest.raises(ValueError, match="b_forklift"):
        read_stage_files(spark, str(bad))


def test_manifest_counts_files_of_blank_lines(spark):
    drops = spark.createDataFrame([("d", None, "main", datetime.datetime(2026, 3, 2))],
                                  "drop_id string, parent_id string, branch string, committed_at timestamp")
    lines = spark.createDataFrame([("d", "a.csv", 1, "F;1;1;1;5;0;0;1"), ("d", "b.csv", 1, "\r")],
                                  "drop_id string, file_name string, line_no long, line string")
    got = {r.stage: (r.files, r.row_count) for r in dataset_manifest(lines, drops, "main").collect()}
    assert got == {"raw_csv": (2, 1), "with_headers": (1, 1), "height_cleaned": (1, 1)}


def test_raw_queries_need_only_raw_tables(spark, root, tmp_path):
    for name in ("raw_lines", "drops"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{root}/sf0.001/{name}.parquet")
    assert queries.read_raw(spark, str(tmp_path)).count() > 0


def test_quoted_fields_and_headers_of_their_own(spark):
    # Made-up lines: quoted commas and quotes, a header in another order, repeated headers, short and very long lines.
    files = {"a_forklift.csv": ["\r", "Load,FFFID,Timestamp,Speed\r", '1,"F, ""one""",5,"1,25"\r', '"0.5",,1.7E+3\r',
                                "Load,FFFID,Timestamp,Speed\r", "2,#F" + "," * 30_000, "#3,F"],
             "b_forklift.csv": ['"Timestamp",Height,Note', '7,"2","x'], "c_forklift.csv": ["Timestamp"], "d_forklift.csv": [""],
             "e_truck.csv": ["Time", "1"], "f_Forklift.csv": ["Time", "1"]}
    table = spark.createDataFrame([(f, i, line) for f, text in files.items() for i, line in enumerate(text, 1)],
                                  "file_name string, line_no int, line string")
    found = forklift_readings(table).select("machine", "seq", "fffid", "height", "load", "ts_ms", "speed").orderBy("machine", "seq")
    assert [tuple(r) for r in found.collect()] == [
        ("a", 3, 'F, "one"', None, 1.0, 5, None), ("a", 4, None, None, 0.5, 1700, None), ("a", 5, "FFFID", None, None, None, None),
        ("a", 6, "#F", None, 2.0, None, None), ("a", 7, "F", None, None, None, None), ("b", 2, None, 2.0, None, 7, None)]
    with pytest.raises(ValueError, match="no stage file"):
        forklift_readings(table.where("file_name LIKE '%truck.csv'"))
    with pytest.raises(ValueError, match="a_forklift.csv: Timestamp"):
        forklift_readings(table.where("line_no != 2"))


def test_reading_the_stage_leaves_nothing_behind(spark, root):
    folder = pathlib.Path(_tables_dir(spark).removeprefix("file:"))
    before = set(folder.glob("*"))
    for _ in range(3):
        assert queries.read_stage(spark, f"{root}/sf0.001").count() > 0
    assert set(folder.glob("*")) == before
    nothing = queries.table(spark, f"{root}/sf0.001", "readings").withColumn("height", F.lit(0.0))
    with pytest.raises(ValueError, match="no forklift"):
        forklift_stage(nothing, store=False)
