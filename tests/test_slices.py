"""Large machines are cut into slices of even size, whatever their times. All readings are made up."""

import random

import pytest
from pyspark.sql import functions as F
from liftwise.operators.series import change_flag, chunk_bounds, scan_series, timed_series, with_chunks

LIMIT = 100


def times(kind: str, n: int = 6000) -> list:
    lot = random.Random(kind)
    if kind == "steady":
        return [i * 1000 for i in range(n)]
    if kind == "burst":  # nine in ten within a second of a year
        return [lot.randrange(31_536_000_000) if i % 10 == 0 else 10**10 + lot.randrange(1000) for i in range(n)]
    if kind == "burst within a burst":
        return [lot.randrange(10 ** lot.choice([4, 8, 12])) for i in range(n)]
    if kind == "one time":
        return [5] * n
    return [lot.choice([None, 7, 7, 7, 8, lot.randrange(-10**6, 10**12)]) for i in range(n)]


@pytest.mark.parametrize("kind", ["steady", "burst", "burst within a burst", "one time", "ties"])
def test_no_slice_is_much_larger_than_its_limit(spark, kind):
    rows = [("big", i, t, i % 3 == 0) for i, t in enumerate(times(kind))] + [("small", i, i, True) for i in range(50)]
    df = spark.createDataFrame(rows, "machine string, seq long, ts_ms long, state boolean")
    cut = chunk_bounds(df, ["machine"], "ts_ms", LIMIT)
    placed = with_chunks(df, ["machine"], "ts_ms", cut).where("ts_ms IS NOT NULL")
    assert placed.groupBy("machine", "_chunk").count().agg(F.max("count")).first()[0] <= 2 * LIMIT
    ordered = [r._chunk for r in placed.where("machine = 'big'").orderBy("ts_ms", "seq").collect()]
    assert ordered == sorted(ordered)

    def series(limit):
        found = scan_series(df, prev=["state"], next_=["seq"], flags={"chg": change_flag("state")}, chunk_rows=limit)
        held = timed_series(df.select("machine", "seq", "ts_ms"), chunk_rows=limit)
        return [sorted(map(str, x.select(*sorted(x.columns)).collect())) for x in (found, held)]

    assert series(LIMIT) == series(10**6)


def test_repeated_rows_end_the_cutting(spark):
    df = spark.createDataFrame([("big", 1, 5)] * 500, "machine string, seq long, ts_ms long")
    assert len(chunk_bounds(df, ["machine"], "ts_ms", LIMIT).levels) == 1
