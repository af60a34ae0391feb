"""Calendars are whole however long they are. All samples are made up."""

import pytest

from liftwise import queries
from liftwise.operators import calendar
from liftwise.reference_sql import available

from compare import assert_same_rows, duckdb_result


@pytest.mark.parametrize("name", ["carrying_share_by_period", "load_utilization", "fill_calendar"])
def test_calendars_in_small_pieces_have_every_period_once(spark, root, monkeypatch, name):
    monkeypatch.setattr(calendar, "PIECE", 3)
    assert_same_rows(getattr(queries, name)(spark, f"{root}/odd").toPandas(), duckdb_result(f"{root}/odd", available()[name]))


def test_daily_periods_are_the_daily_shares(spark, root):
    daily = queries.carrying_utilization(spark, f"{root}/sf0.01")
    found = queries.carrying_share_by_period(spark, f"{root}/sf0.01", ["1D"])
    pairs = [sorted((r[0], str(r[1])[:10], r[2]) for r in df.collect()) for df in (daily, found.drop("frequency"))]
    assert pairs[0] == pairs[1]


def test_periods_of_a_second_over_months_and_month_ends(spark):
    day = 86_400_000
    rows = [("a_forklift.csv", 1, 0, True), ("a_forklift.csv", 2, 90 * day, False), ("a_forklift.csv", 3, 90 * day + 1000, False)]
    samples = spark.createDataFrame(rows, "source_file string, seq long, ts_ms long, carrying boolean").selectExpr("*", "0.0 AS load")
    assert calendar.carrying_share_by_period(samples, ["1s"]).count() == 90 * 86_400 + 2
    ends = calendar.carrying_share_by_period(samples, ["ME"]).orderBy("bucket").collect()
    assert [(str(r.bucket)[:10], r.share) for r in ends] == [("1970-01-31", 1), ("1970-02-28", 0), ("1970-03-31", 0), ("1970-04-30", 0)]
    with pytest.raises(ValueError, match="unsupported frequency"):
        calendar.carrying_share_by_period(samples, ["1W"])
