"""Long commit logs, and faults at the edges of raw lines and reports."""

import datetime

import pytest

from liftwise.operators.cleaning import clean_height
from liftwise.sources import drops, stage
from liftwise.sources.raw import strip_cr
from liftwise.streaming.refresh import IncrementalRefresh


def log(spark, n):
    day = datetime.datetime(2026, 3, 2)
    rows = [(f"d{i}", f"d{i - 1}" if i else None, "main", day) for i in range(n)]
    return spark.createDataFrame(rows, "drop_id string, parent_id string, branch string, committed_at timestamp")


def test_a_thousand_drops_in_a_row(spark):
    chain = log(spark, 1000)
    order = {r.drop_id: (r.depth, r.pos) for r in drops.drop_order(chain).collect()}
    assert order == {f"d{i}": (i, i + 1) for i in range(1000)}
    assert {r.drop_id for r in drops.ancestors(chain, "d700").collect()} == {f"d{i}" for i in range(701)}


def test_a_circle_is_an_error(spark):
    circle = log(spark, 2).na.fill("d1", ["parent_id"])
    with pytest.raises(ValueError, match="circle"):
        drops.drop_order(circle)


def test_lines_of_an_unknown_drop_are_an_error(spark, tmp_path):
    batch = spark.createDataFrame([("other", "m.csv", 1, "a;1;1;1;1;1;1;1")],
                                  "drop_id string, file_name string, line_no long, line string")
    with pytest.raises(ValueError, match="other"):
        IncrementalRefresh(str(tmp_path), lambda: log(spark, 3)).process_batch(batch, 0)


def test_one_carriage_return_goes(spark):
    lines = spark.createDataFrame([("a\r\r",), ("a\r",), ("a",)], "line string")
    assert [r[0] for r in lines.select(strip_cr("line")).collect()] == ["a\r", "a", "a"]


def test_reports_keep_outer_blanks(spark, tmp_path):
    report = spark.createDataFrame([(" m1 ", 1)], "machine string, n int")
    stage.write_report(report, str(tmp_path))
    assert stage.read_report(spark, str(tmp_path), report.schema).collect() == report.collect()


def test_machines_that_cannot_be_cleaned(spark):
    rows = spark.createDataFrame([("stuck", 1, 2.0), ("stuck", 2, 2.0), ("blind", 1, None)], "machine string, ts_ms long, height double")
    with pytest.raises(ValueError, match="blind"):
        clean_height(rows, "drop")
    assert {r.height for r in clean_height(rows, "scale", check=False).collect()} == {None}
