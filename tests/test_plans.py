"""Plan checks: no Python in the hot path, windows cut by chunk, scans pruned."""

import pytest

from liftwise import queries
from liftwise.operators.series import CHUNK_ROWS_CONF


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["sample_durations", "toggle_rate",
                                  "compaction_stats", "fill_calendar", "data_quality_report"])
def test_no_python_and_windows_are_chunked(spark, root, name):
    spark.conf.set(CHUNK_ROWS_CONF, "500")
    try:
        plan = plan_of(getattr(queries, name)(spark, f"{root}/sf0.01"))
    finally:
        spark.conf.unset(CHUNK_ROWS_CONF)
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and any("_chunk" in w for w in windows)


def test_scan_reads_only_needed_columns(spark, root):
    plan = plan_of(queries.fast_flips(spark, f"{root}/sf0.01"))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert schemas
    for s in schemas:
        assert "latitude" not in s and "fffid" not in s
