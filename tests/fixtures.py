"""Small hand-built telemetry frames for the tests.

All rows here are made up for the tests: times are ``1700000000000 + 1000 * t``
milliseconds and ``seq`` is the listed order unless given.
"""

from __future__ import annotations

T0 = 1_700_000_000_000
READINGS_DDL = ("machine string, seq bigint, fffid string, height double, load double, "
                "on_duty double, ts_ms bigint, latitude double, longitude double, speed double")


def ms(t: float) -> int:
    return T0 + int(round(1000 * t))


def readings(spark, rows: list[dict]):
    """Readings from dicts; missing fields are null, ``t`` is seconds from T0."""
    out = []
    for i, r in enumerate(rows):
        ts = r.get("ts_ms", ms(r["t"]) if r.get("t") is not None else None)
        out.append((r.get("machine", "m1"), r.get("seq", i), r.get("fffid", "F1"), r.get("height"),
                    r.get("load"), r.get("on_duty"), ts, r.get("latitude", 48.1),
                    r.get("longitude", 11.5), r.get("speed")))
    return spark.createDataFrame(out, READINGS_DDL)


def samples(spark, rows: list[dict], source_file: str = "m1_forklift.csv"):
    """Annotated samples (``carrying_samples`` layout) from dicts."""
    out = []
    for i, r in enumerate(rows):
        ts = r.get("ts_ms", ms(r["t"]) if r.get("t") is not None else None)
        out.append((r.get("source_file", source_file), r.get("seq", i), "F1", r.get("height"),
                    r.get("load"), r.get("on_duty"), ts, 48.1, 11.5, r.get("speed"),
                    r.get("carrying")))
    return spark.createDataFrame(
        out, "source_file string, seq bigint, fffid string, height double, load double, "
             "on_duty double, ts_ms bigint, latitude double, longitude double, speed double, "
             "carrying boolean")
