"""Compaction counts from slices of time, whatever arrives when. All readings are made up."""

import random

import pytest
from pyspark.sql import functions as F

from liftwise.operators.compaction import compaction_stats
from liftwise.streaming.maintained import READINGS_SCHEMA, MaintainedTable, readings_stream, run_until_caught_up
from liftwise.streaming.reports import carrying_table, compaction_stats_table, load_anomalies_table, safety_alerts_table
from liftwise.streaming.slices import CompactionCounts

DAY = 86_400_000


def readings(spark, rows):
    return spark.createDataFrame([(m, seq, None, 1.0, 0.0, duty, t, None, None, None) for m, seq, duty, t in rows], READINGS_SCHEMA)


@pytest.mark.parametrize("slice_ms", [1000, 3_600_000])
def test_counts_equal_a_batch_run_after_every_batch(spark, tmp_path, slice_ms):
    lot, table, arrived = random.Random(2), CompactionCounts(str(tmp_path), slice_ms), []
    rows = [(lot.choice("ab"), i, lot.choice([0.0, 0.0, 0.0, 1.0, None, float("nan")]),
             lot.choice([None, lot.randrange(-5000, 20_000), lot.randrange(3 * DAY)])) for i in range(400)]
    for epoch in range(4):
        for _ in range(2):  # a batch that is run again changes nothing
            table.process_batch(readings(spark, rows[epoch::4]), epoch)
        arrived += rows[epoch::4]
        assert sorted(table.current(spark).collect()) == sorted(compaction_stats(readings(spark, arrived)).collect())


def test_a_batch_opens_only_its_own_days(spark, tmp_path):
    table = compaction_stats_table(str(tmp_path))
    table.process_batch(readings(spark, [("a", 1, 0.0, 5), ("a", 2, 0.0, 9)]), 0)
    # Deliberately broken: reading this day again would fail.
    for file in tmp_path.glob("history/_epoch=0/_day=0/*.parquet"):
        file.write_bytes(b"broken")
    table.process_batch(readings(spark, [("a", 3, 0.0, DAY)]), 1)
    assert [tuple(r)[2:5] for r in table.current(spark).collect()] == [(3, 2, 1)]


def test_a_backlog_is_reported_once(spark, tmp_path):
    computed = []

    def count(rows):
        computed.append(sorted(r.machine for r in rows.select("machine").distinct().collect()))
        return rows.groupBy("machine").count()

    table, landing = MaintainedTable(str(tmp_path / "state"), count), str(tmp_path / "landing")
    for part in (["a", "b"], ["a"], ["b"]), (["a"],):  # a late reading leaves the other machine alone
        for machines in part:
            readings(spark, [(m, 1, 1.0, 5) for m in machines]).coalesce(1).write.mode("append").parquet(landing)
        got = run_until_caught_up(table, readings_stream(spark, landing), str(tmp_path / "checkpoint"))
    assert computed == [["a", "b"], ["a"]] and sorted(map(tuple, got.collect())) == [("a", 3), ("b", 2)]


@pytest.mark.parametrize("make, unread", [(load_anomalies_table, {"height", "on_duty"}), (carrying_table, set())])
def test_history_leaves_out_what_the_report_does_not_read(spark, tmp_path, make, unread):
    rows = readings(spark, [("a", i, 1.0, 1000 * i) for i in range(99)]).withColumns(
        {"load": (F.col("seq") > 9).cast("double"), "speed": F.lit(1.0)})
    table = make(str(tmp_path))
    table.process_batch(rows, 0)
    assert not {"latitude", "longitude", "fffid", *unread} & set(spark.read.parquet(table.history_path).columns)
    assert sorted(table.current(spark).collect()) == sorted(table.compute(rows).collect())
