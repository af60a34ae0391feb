"""Approximate statistics stay within their stated error bounds."""

import math

import numpy as np

from liftwise import queries

from compare import duckdb_result

GAPS_SQL = """
SELECT machine, lead(ts_ms) OVER (PARTITION BY machine ORDER BY ts_ms, seq) - ts_ms AS gap
FROM readings WHERE ts_ms IS NOT NULL
"""


def _within_ranks(values, q, got, eps=0.01):
    v = np.sort(np.asarray(values, dtype=float))
    n = len(v)
    lo = min(max(math.floor((q - eps) * n), 1), n)
    hi = min(max(math.ceil((q + eps) * n), 1), n)
    return v[lo - 1] <= got <= v[hi - 1]


def test_approx_median_gap_rank_error(spark, root):
    data = f"{root}/sf0.01"
    gaps = duckdb_result(data, GAPS_SQL).dropna()
    got = {r.machine: r for r in queries.approx_median_gap(spark, data).collect()}
    for m, g in gaps.groupby("machine")["gap"]:
        assert got[m].gaps == len(g)
        assert _within_ranks(g, 0.5, got[m].median_gap_ms)


def test_approx_active_machines_relative_error(spark, root):
    data = f"{root}/sf0.01"
    want = duckdb_result(data, """
        SELECT (DATE '1970-01-01' + (ts_ms // 86400000)::INT) AS day, count(DISTINCT machine) AS m, count(*) AS n
        FROM readings WHERE ts_ms IS NOT NULL GROUP BY 1""")
    got = {r.day: r for r in queries.approx_active_machines(spark, data).collect()}
    assert len(got) == len(want)
    for rec in want.itertuples():
        g = got[rec.day.date()]
        assert g.readings == rec.n and abs(g.machines - rec.m) <= 0.05 * rec.m


def test_approx_run_duration_quantiles(spark, root):
    data = f"{root}/sf0.01"
    runs = queries.state_segments(spark, data).select("state", "duration_s").toPandas()
    got = {r.state: r for r in queries.approx_run_duration_quantiles(spark, data).collect()}
    for state, d in runs.groupby("state")["duration_s"]:
        g = got[state]
        assert g.runs == len(d)
        for q, v in ((0.5, g.p50_s), (0.9, g.p90_s), (0.99, g.p99_s)):
            assert _within_ranks(d, q, v)
