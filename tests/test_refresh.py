"""The labelled stage kept current from drops that arrive late, blank or in parts."""

import datetime

from liftwise.streaming.refresh import RAW_LINE_SCHEMA, IncrementalRefresh, raw_line_stream

# Made-up raw lines: height 1 makes a forklift, height 0 a truck.
LIFTED, FLAT, OFF = "F;1;1;1;{};0;0;1", "F;0;1;1;{};0;0;1", "F;1;1;0;{};0;0;1"


def refresh(spark, folder, drops=("d0", "d1", "d2")):
    rows = [(d, drops[i - 1] if i else None, "main", datetime.datetime(2026, 3, 2 + i)) for i, d in enumerate(drops)]
    schema = "drop_id string, parent_id string, branch string, committed_at timestamp"
    return IncrementalRefresh(str(folder), lambda: spark.createDataFrame(rows, schema))


def arrive(spark, job, epoch, drop, name, lines, first=1):
    rows = [(drop, name, first + i, line.format(first + i)) for i, line in enumerate(lines)]
    job.process_batch(spark.createDataFrame(rows, RAW_LINE_SCHEMA), epoch)


def stage(spark, job):
    return sorted((r.machine, r.version, r.vehicle_type, r.seq) for r in job.current(spark).collect())


def test_newer_blank_copy_empties_its_machine(spark, tmp_path):
    job = refresh(spark, tmp_path)
    arrive(spark, job, 0, "d0", "a.csv", [LIFTED])
    arrive(spark, job, 1, "d0", "b.csv", [FLAT])
    arrive(spark, job, 2, "d1", "a.csv", ["", "\r"])
    assert stage(spark, job) == [("b", "d0", "truck", 1)]


def test_copy_in_two_files_is_labelled_as_a_whole(spark, tmp_path):
    job = refresh(spark, tmp_path)
    arrive(spark, job, 0, "d0", "a.csv", [FLAT, OFF])
    arrive(spark, job, 1, "d0", "a.csv", [OFF, LIFTED], first=3)
    assert stage(spark, job) == [("a", "d0", "forklift", n) for n in (1, 2, 4)]


def test_late_older_drop_and_repeated_batch_change_nothing(spark, tmp_path):
    job = refresh(spark, tmp_path)
    for _ in range(2):
        arrive(spark, job, 0, "d1", "a.csv", [LIFTED, LIFTED])
    arrive(spark, job, 1, "d0", "a.csv", [FLAT])
    arrive(spark, job, 2, "d2", "notes.txt", ["x"])
    assert stage(spark, job) == [("a", "d1", "forklift", 1), ("a", "d1", "forklift", 2)]


def test_a_batch_reads_only_the_drops_it_touches(spark, tmp_path):
    job = refresh(spark, tmp_path)
    arrive(spark, job, 0, "d0", "a.csv", [LIFTED])
    # Deliberately broken: reading this drop's lines again would fail.
    for file in tmp_path.glob("lines/_epoch=0/drop_id=d0/*.parquet"):
        file.write_bytes(b"broken")
    arrive(spark, job, 1, "d1", "b.csv", [FLAT])
    assert stage(spark, job) == [("a", "d0", "forklift", 1), ("b", "d1", "truck", 1)]


def test_a_backlog_comes_in_few_batches(spark, tmp_path):
    job, landing = refresh(spark, tmp_path / "state"), str(tmp_path / "landing")
    for i in range(6):
        spark.createDataFrame([(f"d{i // 2}", "a.csv", i % 2 + 1, LIFTED.format(i))], RAW_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    job.start(raw_line_stream(spark, landing, 3), str(tmp_path / "checkpoint")).awaitTermination()
    assert stage(spark, job) == [("a", "d2", "forklift", 1), ("a", "d2", "forklift", 2)]
    assert len(list(tmp_path.glob("state/copies/_epoch=*"))) == 2
