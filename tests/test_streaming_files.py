"""The drop-by-drop refresh fed by raw files in one folder per drop."""

import datetime as dt

from liftwise.streaming import refresh

DROPS_DDL = "drop_id string, parent_id string, branch string, committed_at timestamp, prefix string, message string"


def test_refresh_from_drop_folders(spark, tmp_path):
    # The sensor lines below are made up for the test.
    root = tmp_path / "raw"
    (root / "d1").mkdir(parents=True)
    (root / "d1" / "m 1+a.csv").write_text("F;1;1;1;1700000000000;0;0;1\nF;0;0;0;1700000001000;0;0;1\n")
    (root / "d1" / "m2.csv").write_text("F;0;0;1;1700000000000;0;0;1\n")
    (root / "d1" / "notes.txt").write_text("not a sensor file\n")
    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    drops = spark.createDataFrame([("d1", None, "main", t, "p", ""),
                                   ("d2", "d1", "main", t + dt.timedelta(hours=1), "p", "")], DROPS_DDL)
    job = refresh.IncrementalRefresh(str(tmp_path / "state"), drops)
    ckpt = str(tmp_path / "checkpoint")
    job.start(refresh.raw_file_stream(spark, str(root)), ckpt).awaitTermination()
    (root / "d2").mkdir()
    (root / "d2" / "m2.csv").write_text("F;2.5;1;1;1700000005000;0;0;1\nF;2.5;1;1;1700000006000;0;0;1\n")
    job.start(refresh.raw_file_stream(spark, str(root)), ckpt).awaitTermination()
    got = {(r.machine, r.version, r.vehicle_type, r.height) for r in job.current(spark).collect()}
    assert got == {("m 1+a", "d1", "forklift", 1.0), ("m 1+a", "d1", "forklift", 0.0),
                   ("m2", "d2", "forklift", 2.5)}
