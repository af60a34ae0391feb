"""Concurrent loads per site against counting at every instant. All intervals are made up."""

import datetime
import random

import pytest

from liftwise.operators import sites

DAY = 86_400_000


@pytest.mark.parametrize("width", [DAY, 900_000, 60_000])
def test_concurrency_equals_counting_at_every_start(spark, monkeypatch, width):
    monkeypatch.setattr(sites, "SLICE_MS", width)
    lot = random.Random(4)
    spans = [(lot.choice(["north", None, ""]), start, start + lot.choice([0.5, 1000.0, 3e6, 2e8]))
             for start in (lot.randrange(0, 6 * DAY, 500_000) for _ in range(300))]
    spans += [("north", -20_000 * DAY, 3.0 * DAY), ("far", DAY, DAY + 5.0), ("far", DAY + 5, DAY + 9.0), ("far", 7, 7.0)]
    days = {(s, d) for s in ("north", None, "", "far", "idle") for d in range(-1, 8) if lot.random() < 0.8}
    expected = []
    for site, day in days:
        own = [(a, b) for s, a, b in spans if s == site]
        instants = sorted({day * DAY, *(a for a, _ in own if day * DAY <= a < (day + 1) * DAY)})
        counts = [sum(a <= t < b for a, b in own) for t in instants]
        peak = max(counts)
        expected.append((site, datetime.date(1970, 1, 1) + datetime.timedelta(day), 7, peak,
                         instants[counts.index(peak)] if peak else None))
    found = sites.concurrency(
        spark.createDataFrame(spans, "site string, start_ms long, end_ms double"),
        spark.createDataFrame([(s, datetime.date(1970, 1, 1) + datetime.timedelta(d), 7) for s, d in days],
                              "site string, day date, machines long"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
