"""The two-pass exact median equals a direct median, whatever the values."""

import numpy as np
import pandas as pd

from liftwise.operators.median import exact_median


def test_exact_median_matches_numpy(spark):
    rng = np.random.default_rng(5)
    rows = []
    for k, n in [("a", 1), ("b", 2), ("c", 101), ("d", 1000)]:
        vals = np.concatenate([rng.exponential(30_000, n // 2), np.full(n - n // 2, 1500.0)])
        vals[:3] = [0.0, -2.5, 7.25][: min(3, n)]
        rows += [(k, float(v)) for v in vals]
    rows += [("e", None), ("e", 4.0), ("e", float("nan"))]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r.median for r in exact_median(df, ["k"], "v").collect()}
    pdf = pd.DataFrame(rows, columns=["k", "v"]).dropna()
    want = pdf.groupby("k")["v"].median().to_dict()
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == want[k]
