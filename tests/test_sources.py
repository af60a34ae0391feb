"""Raw-line parsing, drop ordering, versioned stages and report round trips."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from liftwise.operators import compaction
from liftwise.sources import drops as drop_log
from liftwise.sources import raw, stage

from fixtures import readings

# Raw lines below are made up for the tests; they mimic the dirt of real sensor files.
LINES = [
    ("d1", "m1.csv", 1, "F1;1.5;1;1;1700000000000;48.1;11.5;3.2"),
    ("d1", "m1.csv", 2, "F1; 2.0 ;x;NaN;1.7E+12;48.1;11.5;1,25"),
    ("d1", "m1.csv", 3, "F1;0;0;0;1700000001000.0;48.1;11.5\r"),
    ("d1", "m1.csv", 4, ""),
    ("d1", "m1.csv", 5, "FFFID;Height;Load;OnDuty;Timestamp;Latitude;Longitude;Speed"),
    ("d1", "m1.csv", 6, "F1;1;1;1;99999999999999999999;0;0;1;extra"),
    ("d1", "m1.csv.tmp", 1, "F1;1;1;1;1700000000000;0;0;1"),
]
DDL = "drop_id string, file_name string, line_no bigint, line string"


def test_coerce_fields_and_counts(spark):
    df = raw.coerce_telemetry(spark.createDataFrame(LINES, DDL))
    got = {(r.file_name, r.line_no): r for r in df.collect()}
    a = got[("m1.csv", 1)]
    assert (a.height, a.load, a.ts_ms, a.speed, a.n_fields, a.bad_fields) == (1.5, 1.0, 1700000000000, 3.2, 8, 0)
    b = got[("m1.csv", 2)]
    assert (b.height, b.load, b.on_duty, b.ts_ms, b.speed, b.bad_fields) == (2.0, None, None, 1700000000000, None, 3)
    c = got[("m1.csv", 3)]
    assert (c.ts_ms, c.speed, c.n_fields) == (1700000001000, None, 7)
    assert got[("m1.csv", 4)].n_fields == 1
    assert got[("m1.csv", 6)].ts_ms is None and got[("m1.csv", 6)].n_fields == 9


def test_read_raw_skips_blank_lines_and_other_suffixes(spark):
    df = raw.read_raw(spark.createDataFrame(LINES, DDL), "d1")
    assert sorted(r.seq for r in df.collect()) == [1, 2, 3, 5, 6]
    assert {r.machine for r in df.collect()} == {"m1"}
    with pytest.raises(ValueError):
        raw.read_raw(spark.createDataFrame(LINES, DDL), "d2")


def test_reject_reasons(spark):
    got = {r.line_no: r.reason for r in raw.reject_raw_lines(spark.createDataFrame(LINES, DDL)).collect()
           if r.file_name == "m1.csv"}
    assert got == {2: "number", 3: "field_count", 5: "timestamp", 6: "field_count"}


def test_read_raw_files_from_a_folder(spark, tmp_path):
    folder = tmp_path / "drop"
    folder.mkdir()
    (folder / "dc 1+a.csv").write_text("F1;1;1;1;1700000000000;0;0;1\nF1;2;0;1;1700000001000;0;0;1\n")
    (folder / "ignored.txt").write_text("F1;1;1;1;1700000000000;0;0;1\n")
    df = raw.read_raw_files(spark, str(folder))
    rows = df.orderBy("seq").collect()
    assert [r.machine for r in rows] == ["dc 1+a", "dc 1+a"] and [r.height for r in rows] == [1.0, 2.0]


DROPS_DDL = "drop_id string, parent_id string, branch string, committed_at timestamp, prefix string, message string"


def drops_frame(spark):
    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [("c", "b", "main", t, "p", ""), ("a", None, "main", t, "p", "first"),
            ("b", "a", "dev", t, "p", "x"), ("d", "c", "main", t + dt.timedelta(days=1), "p", "")]
    return spark.createDataFrame(rows, DROPS_DDL)


def test_drop_order_breaks_time_ties_by_parent_chain(spark):
    order = [r.drop_id for r in drop_log.drop_order(drops_frame(spark)).orderBy("pos").collect()]
    assert order == ["a", "b", "c", "d"]
    assert drop_log.resolve_version(drops_frame(spark), "dev") == "b"
    with pytest.raises(ValueError):
        drop_log.resolve_version(drops_frame(spark), "nope")


def test_snapshot_takes_the_newest_copy_among_ancestors(spark):
    lines = spark.createDataFrame([
        ("a", "m.csv", 1, "F;1;1;1;1700000000000;0;0;1"),
        ("c", "m.csv", 1, "F;2;1;1;1700000000000;0;0;1"),
        ("d", "m.csv", 1, "F;3;1;1;1700000000000;0;0;1"),
        ("a", "n.csv", 1, "F;4;1;1;1700000000000;0;0;1")], DDL)
    snap = drop_log.read_snapshot(lines, drops_frame(spark), "c")
    assert sorted((r.machine, r.height, r.version) for r in snap.collect()) == [("m", 2.0, "c"), ("n", 4.0, "c")]
    changes = {(r.drop_id, r.file_name): r.change for r in drop_log.drop_file_changes(lines, drops_frame(spark)).collect()}
    assert changes[("a", "m.csv")] == "added" and changes[("d", "m.csv")] == "replaced"


def test_stage_round_trip_and_guard(spark, tmp_path):
    df = readings(spark, [dict(machine="a b+é", t=i, height=float(i), load=1.0, on_duty=1.0) for i in range(3)]
                  + [dict(machine="t", t=0, height=0.0, load=0.0, on_duty=1.0)])
    labelled = compaction.labelled_stage(df)
    loc = str(tmp_path / "stage")
    stage.write_stage(labelled, loc)
    back = stage.read_stage_table(spark, loc)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in labelled.select(*back.columns).collect())
    stage.write_stage(labelled.where("machine = 't'"), loc, input_location=loc, allow_same=True)
    assert stage.read_stage_table(spark, loc).count() == 1
    with pytest.raises(ValueError):
        stage.write_stage(labelled, loc, input_location=loc)


def test_parquet_table_replaces_content(spark, tmp_path):
    df = readings(spark, [dict(t=i, load=1.0) for i in range(3)])
    loc = str(tmp_path / "tables")
    assert stage.parquet_table(df, "liftwise_test_table", loc).count() == 3
    assert stage.parquet_table(df.limit(1), "liftwise_test_table", loc).count() == 1
    assert spark.table("liftwise_test_table").count() == 1


def test_stage_files_grouped_by_header(spark, tmp_path):
    # Stage files below are made up for the test; one lacks Speed, one lacks Carrying.
    folder = tmp_path / "stage"
    folder.mkdir()
    head = "FFFID,Height,Load,OnDuty,Timestamp,Latitude,Longitude,Speed,Carrying\n"
    (folder / "a_forklift.csv").write_text(head + "F,1.5,1,1,1700000000000,0,0,2.0,True\n"
                                           "F,0.0,0,1,1700000001000,0,0,x,False\n")
    (folder / "b_forklift_v2.csv").write_text("FFFID,Height,Load,OnDuty,Timestamp,Latitude,Longitude,Carrying\n"
                                              "F,2.0,1,1,1700000000000,0,0,True\n")
    (folder / "c_forklift.csv").write_text("FFFID,Height,Load,OnDuty,Timestamp,Latitude,Longitude,Speed\n"
                                           "F,3.0,1,1,1700000000000,0,0,1.0\n")
    (folder / "d_truck.csv").write_text(head + "F,0,0,1,1700000000000,0,0,1.0,False\n")
    from liftwise.sources.files import read_stage_files
    df = read_stage_files(spark, str(folder))
    rows = sorted((r.machine, r.height, r.speed, r.carrying) for r in df.collect())
    assert rows == [("a", 0.0, None, False), ("a", 1.5, 2.0, True), ("b", 2.0, None, True),
                    ("c", 3.0, 1.0, None)]
    with pytest.raises(ValueError):
        read_stage_files(spark, str(folder), required=("Timestamp", "Load", "Speed"))
    with pytest.raises(ValueError):
        read_stage_files(spark, str(folder), pattern="*_none.csv")


def test_plainly_valid_lines_break_no_rule(spark):
    # Made-up sensor lines: whether one pattern is enough, and whether the line is a valid reading.
    lines = {"F;1;;0; 1.7E+12 ;.5;-1.;+2e3": (True, True), "F;1;1;1;" + "9" * 120 + ";0;0;1": (False, True), "F;1;1;1;1e999;0;0;1": (False, False),
             "F;1;1;1;1;0;0;1\n": (False, True), "F;1;1;1;1;0;0": (False, False), "F;x;1;1;1;0;0;1": (False, False), "F;1;1;1;;0;0;1": (False, False)}
    text = F.col("line")
    rows = spark.createDataFrame([(x,) for x in lines], "line string").select("line", text.rlike(raw.PLAIN_LINE), raw.reject_reason(text).isNull())
    assert {r[0]: (r[1], r[2]) for r in rows.collect()} == lines
