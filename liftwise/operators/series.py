"""Ordered series per key, computed without putting a whole key in one task.

Every per-machine computation in this library walks a machine's readings in
time order: the time until the next reading, whether a state changed since
the previous reading, running counts of such changes. Written naively that
is ``Window.partitionBy("machine").orderBy(...)``, which sends all readings
of a machine to a single task. One machine can hold a large share of the
fleet's rows, so here a machine's series is cut into *chunks*: contiguous
stretches of its time order with a bounded expected number of rows.

* Machines with at most ``chunk_rows`` timed rows are a single chunk.
* Larger machines are cut by time into equal-width slices whose width is
  chosen from the machine's row count and its 1st-99th percentile time range,
  so broken outlier timestamps cannot stretch the slices.
* A slice that still holds far too many rows (a burst) is cut again by the
  times inside it, as often as needed. Rows that share one time are cut by
  their tie-breaker.
* Rows without a time sort last, in a chunk of their own.

Within a chunk a window gives ``lag``/``lead``/running sums. A small per-chunk
summary (first row, last row, number of changes) is then ordered per
machine, and its neighbours patch the values at chunk edges: the first row
of a chunk takes its previous values from the last row of the chunk before,
and running counts are offset by the counts of all earlier chunks. The
result is exactly the naive per-machine window.

The tables that drive the cut only hold machines and slices larger than
``chunk_rows``, so each has at most ``total_rows / chunk_rows`` rows: a proven
bound, checked again before it is broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftwise.session import attach, materialize

# Expected rows per chunk for machines that are cut. A chunk is one window
# partition, so it should fit a task comfortably.
DEFAULT_CHUNK_ROWS = 1_000_000
CHUNK_ROWS_CONF = "liftwise.chunk.rows"

# Column that orders rows of equal time, as in the default ``order``.
TIE = "seq"

# Chunk id of the rows without a time; they sort after every timed row.
_NULL_TIME_CHUNK = 9_000_000_000_000_000_000

# A flag is a boolean expression of the current row and the previous one.
# ``cur(c)`` and ``prev(c)`` give a column's value on those rows and
# ``has_prev`` is false on the first row of a key.
Flag = Callable[[Callable[[str], Column], Callable[[str], Column], Column], Column]


def chunk_rows_setting(df: DataFrame, chunk_rows: int | None = None) -> int:
    if chunk_rows is not None:
        return int(chunk_rows)
    value = df.sparkSession.conf.get(CHUNK_ROWS_CONF, None)
    return int(value) if value else DEFAULT_CHUNK_ROWS


class Cut:
    """How the series of large keys are cut into slices.

    The first table of ``levels`` has one row per cut key, each further one has a row per slice of
    the level before that is cut again (``_s0, _s1, ...`` name its place). ``_origin``
    and ``_width`` give the slices, along the time or, with ``_by_tie``, the tie-breaker.
    """

    def __init__(self, key: Sequence[str], levels: list[DataFrame]):
        self.levels = levels
        self.keys = levels[0].select(*key)

    def place(self, df: DataFrame, key: Sequence[str], time: str) -> DataFrame:
        """Add ``_s0, _s1, ...``: together they never decrease along the order of a key's timed rows."""
        for i, level in enumerate(self.levels):
            df = attach(df, level, [*key, *(f"_s{j}" for j in range(i))], "left", materialized=True)
            at = F.when(F.col("_by_tie"), F.col(TIE)).otherwise(F.col(time)) if TIE in df.columns else F.col(time)
            slice_ = F.floor((at - F.col("_origin")) / F.col("_width")).cast("bigint")
            df = df.withColumn(f"_s{i}", F.coalesce(slice_, F.lit(0).cast("bigint"))).drop("_origin", "_width", "_by_tie")
        return df


def chunk_bounds(df: DataFrame, key: Sequence[str], time: str, chunk_rows: int | None = None) -> Cut | None:
    """How to cut the keys with more than ``chunk_rows`` timed rows; ``None`` when there is none.

    Rows are counted per key first (a cheap map-side aggregate); everything
    else reads only the keys that need cutting. Slices are cut again until none has more than
    twice the rows it should, or only rows with equal time and tie-breaker are left in it.
    """
    limit = chunk_rows_setting(df, chunk_rows)
    timed = df.where(F.col(time).isNotNull())
    counts = timed.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > F.lit(limit))
    # One probe decides whether any key needs cutting; only then is the
    # per-key table written.
    if not counts.limit(1).collect():
        return None
    big = materialize(counts)
    order = [time, TIE] if TIE in df.columns and time != TIE else [time]
    rows = attach(timed.select(*key, *order), big.select(*key), list(key), "left_semi", materialized=True)
    levels: list[DataFrame] = []
    while True:
        placed = Cut(key, levels).place(rows, key, time) if levels else rows
        slices = placed.groupBy(*key, *(f"_s{i}" for i in range(len(levels)))).agg(
            F.count(F.lit(1)).alias("_n"),
            *(F.percentile_approx(c, [0.01, 0.99], 200).alias(f"_q{c}") for c in order),
            *((F.min(c) < F.max(c)).alias(f"_d{c}") for c in order))
        if levels:
            slices = slices.where((F.col("_n") > 2 * limit) & F.greatest(F.lit(False), *(f"_d{c}" for c in order)))
        q = F.when(F.col(f"_d{time}"), F.col(f"_q{time}")).otherwise(F.col(f"_q{order[-1]}"))
        pieces = F.greatest(F.lit(1.0), F.col("_n") * F.lit(0.98) / F.lit(float(limit)))
        width = F.greatest(F.lit(1), F.ceil((q[1] - q[0] + 1).cast("double") / pieces)).cast("bigint")
        level = materialize(slices.select(*key, *(f"_s{i}" for i in range(len(levels))), q[0].alias("_origin"),
                                          width.alias("_width"), (~F.col(f"_d{time}") & (len(order) > 1)).alias("_by_tie")))
        if levels and level.isEmpty():
            return Cut(key, levels)
        levels.append(level)


class _Shared:
    def __init__(self, base: Callable[[], DataFrame], key: Sequence[str], time: str):
        self.base, self.key, self.time = base, list(key), time
        self.done, self.value = False, None


# Cuts of the running query. Queries in other threads have their own.
_SHARED: ContextVar[tuple[_Shared, ...]] = ContextVar("shared cuts", default=())


@contextmanager
def shared_bounds(base: Callable[[], DataFrame], key: Sequence[str] = ("machine",), time: str = "ts_ms"):
    """Within the block, series over ``key`` and ``time`` reuse one cut computed from ``base``.

    Valid for any table whose rows per key are a subset of ``base``'s (filters,
    compaction, cleaning): a subset never puts more rows in a slice than its
    base. ``base`` opens the table. The cut is computed once, on first use, from it alone,
    instead of from each derived table's whole lineage.
    """
    entry = _Shared(base, key, time)
    before = _SHARED.set((*_SHARED.get(), entry))
    try:
        yield entry
    finally:
        _SHARED.reset(before)


def auto_bounds(df: DataFrame, key: Sequence[str], time: str, chunk_rows: int | None = None):
    """The cut a series over ``key`` and ``time`` would use (``None``: no key is cut)."""
    return _auto_bounds(df, list(key), time, chunk_rows)


def _auto_bounds(df: DataFrame, key: list[str], time: str, chunk_rows: int | None):
    for entry in reversed(_SHARED.get()):
        if entry.key == key and entry.time == time and chunk_rows is None:
            if not entry.done:
                entry.value, entry.done = chunk_bounds(entry.base(), key, time), True
            return entry.value
    return chunk_bounds(df, key, time, chunk_rows)


def apart(df: DataFrame, key: Sequence[str], bounds: Cut) -> tuple[DataFrame, DataFrame]:
    """The rows of the keys that stay whole, and those of the keys that are cut.

    Only the second need the steps that join chunks, which shuffle rows more than once.
    """
    return tuple(attach(df, bounds.keys, list(key), how, materialized=True) for how in ("left_anti", "left_semi"))


def with_chunks(df: DataFrame, key: Sequence[str], time: str, bounds: Cut | None) -> DataFrame:
    """Add ``_chunk``: a per-key id that never decreases along the time order."""
    if bounds is None:
        # One chunk per key: rows without a time simply sort last inside it.
        return df.withColumn("_chunk", F.lit(0).cast("bigint"))
    slices = [f"_s{i}" for i in range(len(bounds.levels))]
    last = F.lit(_NULL_TIME_CHUNK).cast("bigint")
    timed, untimed = (F.col("_s0"), last) if len(slices) == 1 else (F.array(*slices), F.array(last))
    placed = bounds.place(df, key, time)
    return placed.withColumn("_chunk", F.when(F.col(time).isNull(), untimed).otherwise(timed)).drop(*slices)


def _order_exprs(order: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in order]


def scan_series(df: DataFrame,
                key: Sequence[str] = ("machine",),
                order: Sequence[str] = ("ts_ms", "seq"),
                prev: Sequence[str] = (),
                next_: Sequence[str] = (),
                flags: dict[str, Flag] | None = None,
                running_max: Sequence[str] = (),
                bounds: Cut | None | str = "auto",
                chunk_rows: int | None = None) -> DataFrame:
    """Walk each key's rows in ``order`` (nulls last) and add neighbour values.

    Adds ``prev_<c>`` for every column in ``prev`` (null on a key's first row),
    ``next_<c>`` for every column in ``next_`` (null on its last row),
    ``has_prev`` and ``has_next``, and for every flag ``name`` the boolean
    ``name`` and ``name_count``, the running number of rows where the flag
    held, current row included. Flags may only read columns in ``prev``.
    For every column in ``running_max``, ``before_max_<c>`` is the largest
    value of that column on the key's earlier rows (null when there is none).
    """
    key, order = list(key), list(order)
    if isinstance(bounds, str):
        bounds = _auto_bounds(df, key, order[0], chunk_rows)
    steps = (key, order, prev, next_, dict(flags or {}), running_max)
    if bounds is None:
        return _scan(df, *steps, None)
    whole, cut = apart(df, key, bounds)
    return _scan(whole, *steps, None).unionByName(_scan(cut, *steps, bounds))


def _scan(df: DataFrame, key: list[str], order: list[str], prev: Sequence[str], next_: Sequence[str],
          flags: dict[str, Flag], running_max: Sequence[str], bounds: Cut | None) -> DataFrame:
    """``scan_series`` with all keys whole, or with all of them cut."""
    carry = list(dict.fromkeys(list(prev) + list(next_)))
    base = with_chunks(df, key, order[0], bounds)
    w = Window.partitionBy(*key, "_chunk").orderBy(*_order_exprs(order))

    step = base.withColumns({
        **{f"_p_{c}": F.lag(c).over(w) for c in prev},
        **{f"_n_{c}": F.lead(c).over(w) for c in next_},
        "_rn": F.row_number().over(w),
        "_nx": F.lead(F.lit(1)).over(w),
    })
    if bounds is None:
        # A key is a single chunk, so its first row has no previous row at all.
        step = step.withColumns({
            f"_f_{name}": fn(F.col, lambda c: F.col(f"_p_{c}"), F.col("_rn") > 1)
            for name, fn in flags.items()})
    else:
        # The first row of a chunk is decided later, from the chunk before.
        step = step.withColumns({
            f"_f_{name}": F.when(F.col("_rn") > 1,
                                 fn(F.col, lambda c: F.col(f"_p_{c}"), F.lit(True)))
            for name, fn in flags.items()})
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    step = step.withColumns({
        **{f"_c_{name}": F.sum(F.coalesce(F.col(f"_f_{name}").cast("bigint"), F.lit(0))).over(running)
           for name in flags},
        **{f"_m_{c}": F.max(c).over(earlier) for c in running_max}})

    if bounds is None:
        # Every key is one chunk: the window values are already final.
        out = step.withColumns({
            **{f"prev_{c}": F.col(f"_p_{c}") for c in prev},
            **{f"next_{c}": F.col(f"_n_{c}") for c in next_},
            "has_prev": F.col("_rn") > 1,
            "has_next": F.col("_nx").isNotNull(),
            **{name: F.col(f"_f_{name}") for name in flags},
            **{f"{name}_count": F.col(f"_c_{name}") for name in flags},
            **{f"before_max_{c}": F.col(f"_m_{c}") for c in running_max},
        })
        return _drop_internal(out, prev, next_, flags, running_max)

    okey = [F.col(order[0]).isNull().alias("_o0")] + [
        F.col(c).alias(f"_o{i + 1}") for i, c in enumerate(order)]
    vals = [F.col(c).alias(f"v_{c}") for c in carry]
    summary = step.groupBy(*key, "_chunk").agg(
        F.min(F.struct(*okey, *vals)).alias("_first"),
        F.max(F.struct(*okey, *vals)).alias("_last"),
        *[F.sum(F.coalesce(F.col(f"_f_{name}").cast("bigint"), F.lit(0))).alias(f"_t_{name}")
          for name in flags],
        *[F.max(c).alias(f"_cm_{c}") for c in running_max])
    ws = Window.partitionBy(*key).orderBy("_chunk")
    summary = summary.withColumns({
        "_prev_last": F.lag("_last").over(ws),
        "_next_first": F.lead("_first").over(ws),
    })
    summary = summary.withColumns({
        f"_ff_{name}": fn(lambda c: F.col("_first")[f"v_{c}"],
                          lambda c: F.col("_prev_last")[f"v_{c}"],
                          F.col("_prev_last").isNotNull())
        for name, fn in flags.items()})
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumns({
        f"_off_{name}": F.coalesce(F.sum(
            F.col(f"_t_{name}") + F.when(F.col(f"_ff_{name}"), 1).otherwise(0)).over(before),
            F.lit(0)).cast("bigint")
        for name in flags})
    summary = summary.withColumns({f"_om_{c}": F.max(f"_cm_{c}").over(before) for c in running_max})
    summary = summary.select(
        *key, "_chunk", "_prev_last", "_next_first",
        *[f"_ff_{name}" for name in flags], *[f"_off_{name}" for name in flags],
        *[f"_om_{c}" for c in running_max])

    joined = step.join(summary, key + ["_chunk"], "inner")
    first = F.col("_rn") == 1
    last = F.col("_nx").isNull()
    out = joined.withColumns({
        **{f"prev_{c}": F.when(first, F.col("_prev_last")[f"v_{c}"]).otherwise(F.col(f"_p_{c}"))
           for c in prev},
        **{f"next_{c}": F.when(last, F.col("_next_first")[f"v_{c}"]).otherwise(F.col(f"_n_{c}"))
           for c in next_},
        "has_prev": ~first | F.col("_prev_last").isNotNull(),
        "has_next": ~last | F.col("_next_first").isNotNull(),
    })
    out = out.withColumns({
        name: F.when(first, F.col(f"_ff_{name}")).otherwise(F.col(f"_f_{name}")) for name in flags})
    out = out.withColumns({
        f"{name}_count": F.col(f"_off_{name}") + F.col(f"_c_{name}")
        + F.when(F.col(f"_ff_{name}"), 1).otherwise(0)
        for name in flags})
    out = out.withColumns({f"before_max_{c}": F.greatest(F.col(f"_om_{c}"), F.col(f"_m_{c}"))
                           for c in running_max})
    out = out.drop("_prev_last", "_next_first", *[f"_ff_{n}" for n in flags],
                   *[f"_off_{n}" for n in flags], *[f"_om_{c}" for c in running_max])
    return _drop_internal(out, prev, next_, flags, running_max)


def _drop_internal(out: DataFrame, prev, next_, flags, running_max=()) -> DataFrame:
    return out.drop("_chunk", "_rn", "_nx",
                    *[f"_p_{c}" for c in prev], *[f"_n_{c}" for c in next_],
                    *[f"_f_{n}" for n in flags], *[f"_c_{n}" for n in flags],
                    *[f"_m_{c}" for c in running_max])


def change_flag(column: str) -> Flag:
    """True on a key's first row and wherever ``column`` differs from the row before."""
    return lambda cur, prev, has_prev: ~has_prev | ~cur(column).eqNullSafe(prev(column))


def entry_flag(column: str) -> Flag:
    """True where the boolean ``column`` holds and did not on the row before."""
    return lambda cur, prev, has_prev: F.coalesce(cur(column), F.lit(False)) & ~(
        has_prev & F.coalesce(prev(column), F.lit(False)))


# ---------------------------------------------------------------------------
# Sample durations

DURATION_FALLBACK_MS = 1000.0


def timed_series(df: DataFrame,
                 key: Sequence[str] = ("machine",),
                 order: Sequence[str] = ("ts_ms", "seq"),
                 prev: Sequence[str] = (),
                 flags: dict[str, Flag] | None = None,
                 bounds: Cut | None | str = "auto",
                 chunk_rows: int | None = None) -> DataFrame:
    """``scan_series`` over rows with a time, plus each row's duration.

    ``dur_ms`` is the time until the key's next row; the last row of a key gets
    the key's exact median gap (mean of the two middle gaps for an even count),
    or one second when the key has a single row or that median is not
    positive. ``gap_ms`` keeps the raw next-minus-this gap (null on the last
    row) and ``median_gap_ms`` the key's median. Durations stay in
    milliseconds so that sums are exact before any division.
    """
    key, order = list(key), list(order)
    time = order[0]
    rows = df.where(F.col(time).isNotNull())
    if isinstance(bounds, str):
        bounds = _auto_bounds(rows, key, time, chunk_rows)
    if bounds is None:
        return _timed(rows, key, order, prev, flags, None)
    whole, cut = apart(rows, key, bounds)
    return _timed(whole, key, order, prev, flags, None).unionByName(_timed(cut, key, order, prev, flags, bounds))


def _timed(rows: DataFrame, key: list[str], order: list[str], prev: Sequence[str], flags: dict[str, Flag] | None,
           bounds: Cut | None) -> DataFrame:
    """``timed_series`` with all keys whole, or with all of them cut."""
    time = order[0]
    s = _scan(rows, key, order, prev, [time], dict(flags or {}), (), bounds)
    s = s.withColumn("gap_ms", F.when(F.col("has_next"), F.col(f"next_{time}") - F.col(time))).drop(f"next_{time}")
    if bounds is None:
        # Every key is one window partition: its median gap is a window
        # aggregate over that partition, computed in the same pass.
        s = s.withColumn("median_gap_ms", F.median("gap_ms").over(Window.partitionBy(*key)).cast("double"))
    else:
        # A cut key spans several chunks. Its median comes from a light pass over key and order
        # columns; that table has at most one row per cut key, a bound set by the cut.
        light = _scan(rows.select(*key, *order), key, order, (), [time], {}, (), bounds)
        medians = light.groupBy(*key).agg(F.median(F.col(f"next_{time}") - F.col(time)).cast("double").alias("median_gap_ms"))
        s = attach(s, medians, key, "left")
    fallback = F.when(F.col("median_gap_ms") > 0, F.col("median_gap_ms")).otherwise(F.lit(DURATION_FALLBACK_MS))
    return s.withColumn("dur_ms", F.when(F.col("has_next"), F.col("gap_ms").cast("double")).otherwise(fallback))
