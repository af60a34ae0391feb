"""Missing-value policies and fork-height cleaning.

Height sensors report metres on most machines, but raw counts or
millimetres on some, with spikes and small negatives. Cleaning maps every
forklift's heights into the believable 0 to 6.7 m range: by dropping rows
outside it, by clipping, or (the default) by linearly rescaling each
machine's own range onto it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftwise.functions.numeric import clean_double, is_missing, zero_if_missing
from liftwise.session import attach, materialize

MIN_HEIGHT = 0.0
MAX_HEIGHT = 6.7
MODES = ("drop", "clip", "scale")

# Which rows each consumer drops and which values it treats as 0.
CONSUMERS = {
    "cleaning": {"drop": ["ts_ms", "height"], "zero": []},
    "health": {"drop": ["ts_ms"], "zero": ["load"]},
    "safety": {"drop": ["ts_ms", "height", "speed"], "zero": []},
    "training": {"drop": [], "zero": ["height", "load", "speed", "on_duty"]},
}


def valid_samples(readings: DataFrame, consumer: str) -> DataFrame:
    """Apply one consumer's missing-value policy (NaN counts as missing)."""
    if consumer not in CONSUMERS:
        raise ValueError(f"unknown consumer {consumer!r}; expected one of {sorted(CONSUMERS)}")
    policy = CONSUMERS[consumer]
    out = readings
    for c in policy["drop"]:
        out = out.where(~is_missing(c)) if c != "ts_ms" else out.where(F.col(c).isNotNull())
    for c in policy["zero"]:
        out = out.withColumn(c, zero_if_missing(c))
    return out.select(*readings.columns)


def _usable(stage: DataFrame) -> DataFrame:
    return stage.where(F.col("ts_ms").isNotNull() & ~is_missing("height"))


def _check_mode(mode: str) -> None:
    if mode not in MODES:
        raise ValueError(f"unknown cleaning mode {mode!r}; expected one of {MODES}")


def scale_bounds(usable: DataFrame, source_min: float | None = None,
                 source_max: float | None = None, key: str = "machine",
                 check: bool = True) -> DataFrame:
    """Per machine ``_a`` and ``_b``: the source range mapped onto the target range.

    Each end is the given value, else the machine's own minimum or maximum.
    A machine whose range is empty (``_b <= _a``) is an error when ``check``.
    """
    h = clean_double("height")
    b = usable.groupBy(key).agg(F.min(h).alias("_lo"), F.max(h).alias("_hi"))
    b = b.select(key,
                 (F.lit(float(source_min)) if source_min is not None else F.col("_lo")).alias("_a"),
                 (F.lit(float(source_max)) if source_max is not None else F.col("_hi")).alias("_b"))
    b = materialize(b)
    if check:
        bad = b.where(F.col("_b") <= F.col("_a")).limit(5).collect()
        if bad:
            names = ", ".join(repr(r[key]) for r in bad)
            raise ValueError(f"height range is empty (source_max <= source_min) for: {names}")
    return b


def scaled_height(lo: float, hi: float):
    h = clean_double("height")
    share = F.try_divide(h - F.col("_a"), F.col("_b") - F.col("_a"))  # null for a sensor that never moves
    return F.when(share.isNotNull(), F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0)) * F.lit(hi - lo) + F.lit(lo))


def clean_height(stage: DataFrame, mode: str = "scale", min_height: float = MIN_HEIGHT,
                 max_height: float = MAX_HEIGHT, source_min: float | None = None,
                 source_max: float | None = None, check: bool = True) -> DataFrame:
    """Clean the forklift stage's heights; rows without time or height are dropped.

    ``drop`` keeps rows within ``[min_height, max_height]`` (a machine left
    empty is an error); ``clip`` caps heights at the bounds; ``scale`` maps
    ``[a, b]`` linearly onto the bounds, per machine unless the source range is
    given, and clips what falls outside.
    """
    _check_mode(mode)
    cols = stage.columns
    usable = _usable(stage)
    h = clean_double("height")
    if mode == "drop":
        inside = (h >= F.lit(min_height)) & (h <= F.lit(max_height))
        if check:
            left = usable.where(inside).select("machine").distinct()
            emptied = stage.select("machine").distinct().join(left, "machine", "left_anti").limit(5).collect()
            if emptied:
                names = ", ".join(repr(r["machine"]) for r in emptied)
                raise ValueError(f"no height within range left for: {names}")
        return usable.where(inside).select(*cols)
    if mode == "clip":
        return usable.withColumn(
            "height", F.least(F.greatest(h, F.lit(min_height)), F.lit(max_height))).select(*cols)
    if source_min is not None and source_max is not None:
        if source_max <= source_min:
            raise ValueError("source_max must be greater than source_min")
        b = usable.select(*cols).withColumns({"_a": F.lit(float(source_min)),
                                              "_b": F.lit(float(source_max))})
    else:
        bounds = scale_bounds(usable, source_min, source_max, check=check)
        b = attach(usable, bounds, ["machine"], "inner")
    return b.withColumn("height", scaled_height(min_height, max_height)).select(*cols)


def height_cleaning_stats(stage: DataFrame, mode: str = "scale",
                          min_height: float = MIN_HEIGHT, max_height: float = MAX_HEIGHT) -> DataFrame:
    """Per forklift: rows written, removed and adjusted by cleaning in ``mode``.

    Rows without time or height are dropped first and counted nowhere.
    """
    _check_mode(mode)
    h = clean_double("height")
    outside = (h < F.lit(min_height)) | (h > F.lit(max_height))
    agg = _usable(stage).groupBy("machine").agg(F.count(F.lit(1)).alias("_n"),
                                                F.count_if(outside).alias("_out"))
    removed = F.col("_out") if mode == "drop" else F.lit(0)
    adjusted = {"drop": F.lit(0), "clip": F.col("_out"), "scale": F.col("_n")}[mode]
    return agg.select("machine", (F.col("_n") - removed).cast("bigint").alias("rows_written"),
                      removed.cast("bigint").alias("removed"), adjusted.cast("bigint").alias("adjusted"))


def height_timeline(stage: DataFrame, min_height: float = MIN_HEIGHT,
                    max_height: float = MAX_HEIGHT) -> DataFrame:
    """Each forklift's timed rows in order, raw height beside the default scale cleaning."""
    from liftwise.functions.time import ms_to_ts
    from liftwise.operators.series import scan_series

    timed = stage.where(F.col("ts_ms").isNotNull()).select(
        "machine", "seq", "ts_ms", clean_double("height").alias("height"))
    bounds = (timed.groupBy("machine").agg(F.min("height").alias("_a"), F.max("height").alias("_b")))
    s = scan_series(timed, flags={"one": lambda cur, prev, has_prev: F.lit(True)})
    s = attach(s, bounds, ["machine"], "left")
    share = F.try_divide(F.col("height") - F.col("_a"), F.col("_b") - F.col("_a"))
    unit = F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0))
    return s.select("machine", "seq", F.col("one_count").cast("bigint").alias("pos"),
                    ms_to_ts("ts_ms").alias("ts"), "height",
                    (unit * F.lit(max_height - min_height) + F.lit(min_height)).alias("cleaned_height"))
