"""Raw sensor files: headerless ``;``-separated lines in a fixed field order.

Each machine's sensor box writes ``FFFID;Height;Load;OnDuty;Timestamp;
Latitude;Longitude;Speed``. Lines arrive dirty: junk tokens, times written
as ``1.7E+12``, padded numbers, too few or too many fields, a stray header,
trailing carriage returns. Parsing is strict and never inferred: a numeric
field is its value only when it is a finite decimal or exponent number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftwise.functions.numeric import parse_epoch_ms, parse_number

# The fixed field order of a raw line, and the names they get.
RAW_FIELDS = ["fffid", "height", "load", "on_duty", "ts_ms", "latitude", "longitude", "speed"]
NUMERIC_FIELDS = ["height", "load", "on_duty", "latitude", "longitude", "speed"]
TELEMETRY_COLUMNS = ["machine", "seq", "fffid", "height", "load", "on_duty", "ts_ms",
                     "latitude", "longitude", "speed"]


def strip_cr(line: str | Column) -> Column:
    """The line without one trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.when(c.endswith("\r"), F.left(c, F.length(c) - 1)).otherwise(c)


def _fields(text: Column) -> Column:
    return F.split(text, ";", -1)


def parse_fields(text: Column) -> dict[str, Column]:
    """Typed fields of a line (carriage return already removed)."""
    parts = _fields(text)
    out: dict[str, Column] = {"fffid": F.get(parts, 0)}
    for i, name in enumerate(RAW_FIELDS[1:], start=1):
        raw = F.get(parts, i)
        out[name] = parse_epoch_ms(raw) if name == "ts_ms" else parse_number(raw)
    return out


def coerce_telemetry(raw_lines: DataFrame) -> DataFrame:
    """Every raw line as typed fields, with its field count and bad-field count.

    ``bad_fields`` counts numeric fields that hold text but no usable number
    ('NaN' included).
    """
    df = raw_lines.withColumn("_t", strip_cr("line"))
    parts = _fields(F.col("_t"))
    fields = parse_fields(F.col("_t"))
    bad = F.lit(0)
    for i, name in enumerate(RAW_FIELDS[1:], start=1):
        raw = F.get(parts, i)
        present = raw.isNotNull() & (F.trim(raw) != "")
        bad = bad + F.when(present & fields[name].isNull(), 1).otherwise(0)
    return df.select("drop_id", "file_name", "line_no",
                     *[fields[c].alias(c) for c in RAW_FIELDS],
                     F.size(parts).cast("int").alias("n_fields"), bad.cast("int").alias("bad_fields"))


def csv_machine(file_name: str | Column) -> Column:
    """Machine name of a raw file: the name without its ``.csv`` ending."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_replace(c, r"\.csv$", "")


def lines_to_telemetry(lines: DataFrame) -> DataFrame:
    """Non-blank raw lines of ``.csv`` files as telemetry rows.

    ``machine`` is the file name without ``.csv`` and ``seq`` the line number.
    Extra columns (``drop_id``) are kept when present.
    """
    df = lines.where(F.col("file_name").endswith(".csv")).withColumn("_t", strip_cr("line"))
    df = df.where(F.col("_t") != "")
    fields = parse_fields(F.col("_t"))
    keep = [c for c in df.columns if c in ("drop_id", "version")]
    return df.select(*keep, csv_machine("file_name").alias("machine"),
                     F.col("line_no").cast("bigint").alias("seq"),
                     *[fields[c].alias(c) for c in RAW_FIELDS])


def read_raw(raw_lines: DataFrame, drop_id: str) -> DataFrame:
    """One data drop's ``.csv`` files as typed telemetry rows (one per non-blank line).

    A drop without any ``.csv`` file is an error.
    """
    files = raw_lines.where((F.col("drop_id") == drop_id) & F.col("file_name").endswith(".csv"))
    if files.isEmpty():
        raise ValueError(f"drop {drop_id!r} has no .csv file")
    return lines_to_telemetry(files).select(*TELEMETRY_COLUMNS)


REJECT_REASONS = ["field_count", "timestamp", "number"]

# Most lines are plainly valid: eight fields, whose numbers are too short to be out of range.
_PLAIN_NUMBER = r"[+-]?(?:[0-9]{1,99}(?:\.[0-9]{0,99})?|\.[0-9]{1,99})(?:[eE][+-]?[0-9]{1,2})?"
PLAIN_LINE = (r"\A[^;]*+" + rf"; *+(?:{_PLAIN_NUMBER})? *+" * 3 + rf"; *+{_PLAIN_NUMBER} *+"
              + rf"; *+(?:{_PLAIN_NUMBER})? *+" * 3 + r"\z")


def reject_reason(text: Column) -> Column:
    """The first rule a non-blank line breaks, or null when it is a valid reading.

    The rules are looked at one by one only where a line isn't plainly valid.
    """
    parts = _fields(text)
    ts_bad = parse_number(F.get(parts, 4)).isNull()
    num_bad = F.lit(False)
    for i in (1, 2, 3, 5, 6, 7):
        raw = F.get(parts, i)
        num_bad = num_bad | ((F.trim(raw) != "") & parse_number(raw).isNull())
    return (F.when(text.rlike(PLAIN_LINE), F.lit(None).cast("string"))
            .when(F.size(parts) != 8, F.lit("field_count"))
            .when(ts_bad, F.lit("timestamp"))
            .when(num_bad, F.lit("number")))


def reject_raw_lines(raw_lines: DataFrame) -> DataFrame:
    """Raw lines that cannot become a valid reading, with the first rule each breaks."""
    df = raw_lines.withColumn("_t", strip_cr("line")).where(F.col("_t") != "")
    df = df.withColumn("reason", reject_reason(F.col("_t")))
    return df.where(F.col("reason").isNotNull()).select("drop_id", "file_name", "line_no", "line",
                                                        "reason")


def accepted_and_rejected(raw_lines: DataFrame) -> DataFrame:
    """Per drop, how many of its lines that aren't blank are valid readings (``accepted``) and how many not."""
    df = raw_lines.withColumn("_t", strip_cr("line")).where(F.col("_t") != "")
    rejected = F.count_if(reject_reason(F.col("_t")).isNotNull())
    return df.groupBy("drop_id").agg((F.count(F.lit(1)) - rejected).alias("accepted"), rejected.alias("rejected"))


def read_raw_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw ``*.csv`` files of a folder (any Hadoop file system) as telemetry rows.

    The schema is fixed by position; nothing is inferred. ``seq`` increases in
    file order but is not a dense line number: it combines the byte offset of
    the file split with the row's position inside the scan. Spark skips files
    whose names start with ``_`` or ``.`` when listing a folder.
    """
    text = (spark.read.option("pathGlobFilter", "*.csv").text(path)
            .select("value", F.col("_metadata.file_name").alias("_f"),
                    F.col("_metadata.file_block_start").alias("_b"),
                    F.monotonically_increasing_id().alias("_i")))
    lines = text.select(
        F.url_decode(F.regexp_replace("_f", r"\+", "%2B")).alias("file_name"),
        (F.col("_b") * F.lit(1 << 22) + (F.col("_i") % F.lit(1 << 33))).alias("line_no"),
        F.col("value").alias("line"))
    return lines_to_telemetry(lines).select(*TELEMETRY_COLUMNS)
