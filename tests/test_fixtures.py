"""Hand-worked examples for each operator family, including boundary cases."""

import datetime as dt
import math

import pytest

from liftwise.operators import (anomalies, calendar, cleaning, compaction, health,
                                )

from fixtures import ms, readings, samples


def by_seq(df, *cols):
    return [tuple(r) for r in df.orderBy("seq").select(*cols).collect()]


# --- ingest: compaction and classes ----------------------------------------------------

ALPHA = [  # (t, on_duty, height): out of time order, one empty on_duty
    (20, 0.0, 0.0), (0, 0.0, 0.0), (10, 0.0, 0.0), (30, 1.0, 1.2), (40, 0.0, 0.0),
    (50, None, 0.0), (60, 0.0, 0.0), (70, 0.0, 0.0)]


def ingest_frame(spark):
    rows = [dict(machine="alpha", t=t, on_duty=o, height=h, load=0.0) for t, o, h in ALPHA]
    rows += [dict(machine="beta", t=t, on_duty=o, height=h, load=0.0)
             for t, o, h in [(0, 0.0, 0.0), (10, 0.0, 2.0), (20, 1.0, None), (30, 1.0, 0.0)]]
    rows += [dict(machine="gamma", t=t, on_duty=o, height=h, load=0.0)
             for t, o, h in [(0, 1.0, -0.1), (10, 1.0, 0.0)]]
    return readings(spark, rows)


def test_compaction_deletes_repeated_off_duty(spark):
    df = ingest_frame(spark)
    kept = compaction.compact_off_duty(df)
    alpha = sorted(r.ts_ms for r in kept.where("machine = 'alpha'").collect())
    assert alpha == [ms(t) for t in (0, 30, 40, 50, 60)]
    stats = {r.machine: r for r in compaction.compaction_stats(df).collect()}
    assert stats["alpha"].deleted_rows == 3 and stats["alpha"].percentage_deleted == 37.5
    assert stats["beta"].percentage_deleted == 25.0 and stats["gamma"].percentage_deleted == 0.0
    # Compacting again removes nothing.
    assert compaction.compact_off_duty(kept).count() == kept.count()


def test_class_is_decided_after_compaction(spark):
    classes = dict(compaction.classify_vehicles(ingest_frame(spark)).collect())
    assert classes == {"alpha": "forklift", "beta": "truck", "gamma": "forklift"}


def test_compaction_summary(spark):
    s = compaction.compaction_summary(compaction.compaction_stats(ingest_frame(spark))).first()
    assert (s.files, s.original_rows, s.deleted_rows, s.kept_rows) == (3, 14, 4, 10)
    assert math.isclose(s.mean_pct_deleted, 62.5 / 3) and s.max_pct_deleted == 37.5
    assert s.min_pct_deleted == 0.0 and s.files_zero_deleted == 1


def test_forklift_stage_requires_a_forklift(spark):
    trucks = readings(spark, [dict(machine="t", t=0, on_duty=1.0, height=0.0, load=0.0)])
    with pytest.raises(ValueError):
        compaction.forklift_stage(trucks)


# --- height cleaning --------------------------------------------------------------------

def cleaning_frame(spark):
    hs = [-1.0, 0.0, 3.0, 6.7, 9.0, float("nan")]
    return readings(spark, [dict(t=i, height=h, load=0.0, on_duty=1.0) for i, h in enumerate(hs)])


@pytest.mark.parametrize("mode,heights,removed,adjusted", [
    ("drop", [0.0, 3.0, 6.7], 2, 0),
    ("clip", [0.0, 0.0, 3.0, 6.7, 6.7], 0, 2),
    ("scale", [0.0, 0.67, 2.68, 5.159, 6.7], 0, 5),
])
def test_cleaning_modes(spark, mode, heights, removed, adjusted):
    df = cleaning_frame(spark)
    got = [r[0] for r in by_seq(cleaning.clean_height(df, mode), "height")]
    assert got == pytest.approx(heights)
    st = cleaning.height_cleaning_stats(df, mode).first()
    assert (st.removed, st.adjusted, st.rows_written) == (removed, adjusted, 5 - removed)


def test_scale_with_given_source_range(spark):
    got = [r[0] for r in by_seq(cleaning.clean_height(cleaning_frame(spark), "scale", source_min=0,
                                                      source_max=6), "height")]
    assert got == pytest.approx([0.0, 0.0, 3.35, 6.7, 6.7])


def test_cleaning_errors(spark):
    flat = readings(spark, [dict(t=i, height=2.0, load=0.0, on_duty=1.0) for i in range(3)])
    with pytest.raises(ValueError):
        cleaning.clean_height(flat, "scale")
    outside = readings(spark, [dict(t=i, height=9.0, load=0.0, on_duty=1.0) for i in range(3)])
    with pytest.raises(ValueError):
        cleaning.clean_height(outside, "drop")
    with pytest.raises(ValueError):
        cleaning.clean_height(flat, "squash")


# --- carrying -----------------------------------------------------------------------------

DEBOUNCE_T = [0, 50, 51, 100, 101, 110, 111, 156, 160]


# --- load-sensor health ----------------------------------------------------------------------

HEALTH = [(0, 0.0, 1.0), (10, 1.0, 0.0), (15, 0.0, 0.0), (30, 1.0, 0.0), (60, 1.0, 0.5), (90, 0.0, 0.0)]


def test_load_health_summary_and_reasons(spark):
    df = readings(spark, [dict(t=t, load=l, speed=s) for t, l, s in HEALTH])
    m = health.load_anomaly_metrics(df).first()
    assert m.total_hours == pytest.approx(105 / 3600)
    assert m.duty_cycle == pytest.approx(0.619048, abs=1e-6)
    assert m.toggles_per_hour == pytest.approx(137.142857, abs=1e-6)
    assert (m.load_segments, m.short_load_segments, m.short_load_ratio) == (2, 1, 0.5)
    assert (m.median_load_duration_s, m.median_unload_duration_s) == (32.5, 15.0)
    assert m.fast_flip_count == 3 and m.fast_flips_per_hour == pytest.approx(102.857143, abs=1e-6)
    reasons = anomalies.load_anomalies(health.load_anomaly_metrics(df)).first().anomaly_reasons
    assert reasons == ["short load ratio 50% >= 35%", "toggles/hour 137.14 >= 12.00",
                       "fast flips/hour 102.86 >= 2.00"]
    iv = sorted((r.start_ms, r.end_ms) for r in health.load_intervals(df).collect())
    assert iv == [(ms(10), ms(25)), (ms(30), ms(75))]


def test_duration_edge_cases(spark):
    one = health.sample_durations(readings(spark, [dict(t=0)])).first()
    assert one.duration_s == 1.0
    tied = health.sample_durations(readings(spark, [dict(t=5), dict(t=5), dict(t=5)]))
    assert sorted(r.duration_s for r in tied.collect()) == [0.0, 0.0, 1.0]


def test_machines_without_time_get_zero_measures(spark):
    df = readings(spark, [dict(machine="a", t=0, load=1.0), dict(machine="a", t=10, load=0.0),
                          dict(machine="b", ts_ms=None, load=1.0)])
    got = {r.machine: r for r in health.load_sensor_summary(df).collect()}
    assert got["b"].total_hours == 0.0 and got["b"].load_segments == 0


# --- safety -----------------------------------------------------------------------------------

SAFETY = [(0, 1.0, 9.0), (600, 4.0, 9.0), (1200, 0.5, 9.0), (1500, None, 9.0), (1800, 4.0, 8.0),
          (2400, 0.6, 8.1), (3000, 3.5, 2.0)]


# --- calendar reports ----------------------------------------------------------------------------

def calendar_samples(spark):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    times = [(22, True), (23, False), (49, True), (49, True), (51, False)]
    rows = [dict(ts_ms=int((base + dt.timedelta(hours=h)).timestamp() * 1000), carrying=c, load=1.0)
            for h, c in times]
    return samples(spark, rows)


def test_daily_shares_fill_empty_days(spark):
    df = calendar_samples(spark)
    util = {r.day.day: r.share for r in calendar.carrying_utilization(df).collect()}
    assert util[1] == pytest.approx(0.037037, abs=1e-6) and util[2] == 0.0
    assert util[3] == pytest.approx(0.571429, abs=1e-6)
    daily = {r.day.day: (r.share, r.segment_count) for r in calendar.daily_carrying_metrics(df).collect()}
    assert daily == {1: (0.5, 1), 2: (0.0, 0), 3: (0.5, 1)}


def test_histogram_keeps_empty_bins_and_closes_the_last(spark):
    rows = ([dict(t=i * 60, carrying=True) for i in range(61)] + [dict(t=3660, carrying=False)]
            + [dict(t=3700 + i * 60, carrying=True) for i in range(121)] + [dict(t=11000, carrying=False)])
    h = calendar.carrying_duration_histogram(samples(spark, rows), bins=2).orderBy("bin").collect()
    assert [r.runs for r in h] == [1, 1]
    assert h[0].bin_start_min == pytest.approx(61.0) and h[1].bin_end_min == pytest.approx(7300 / 60)


def test_weekly_and_month_end_buckets(spark):
    base = dt.datetime(2024, 1, 6, 12, tzinfo=dt.timezone.utc)  # a Saturday
    rows = [dict(ts_ms=int((base + dt.timedelta(days=d)).timestamp() * 1000), load=1.0)
            for d in (0, 1, 30)]
    df = readings(spark, rows)
    weeks = [r.bucket.date() for r in calendar.load_utilization(df, "W").orderBy("bucket").collect()]
    assert weeks[0] == dt.date(2024, 1, 7) and weeks[-1] == dt.date(2024, 2, 11)
    months = [r.bucket.date() for r in calendar.load_utilization(df, "ME").orderBy("bucket").collect()]
    assert months == [dt.date(2024, 1, 31), dt.date(2024, 2, 29)]
    with pytest.raises(ValueError):
        calendar.load_utilization(df, "Q")
