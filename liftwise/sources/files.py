"""Headered stage files: ``<stem>_forklift.csv``, ``<stem>_truck.csv`` and annotated copies.

Stage files are comma-separated with a header line, and fields may be quoted.
Files written at different times do not all carry the same columns (``Speed``
or ``Carrying`` may be absent, the order may differ), and a CSV scan over many
files binds columns by position. So every field is taken by name from its own
file's header line, and parsed strictly afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftwise.functions.numeric import parse_epoch_ms, parse_number
from liftwise.session import attach, materialize
from liftwise.sources.raw import strip_cr

# Header names of stage files and the names they get here.
FILE_COLUMNS = {"FFFID": "fffid", "Height": "height", "Load": "load", "OnDuty": "on_duty",
                "Timestamp": "ts_ms", "Latitude": "latitude", "Longitude": "longitude",
                "Speed": "speed", "Carrying": "carrying"}
OUTPUT = ["source_file", "machine", "seq", "fffid", "height", "load", "on_duty", "ts_ms",
          "latitude", "longitude", "speed", "carrying"]


def _csv_fields(line: str, n: int, longest: int) -> Column:
    """The first ``n`` fields of a comma-separated line, quotes resolved; null where it is shorter or empty.

    ``longest`` is the length of the longest line: the parser fails on more fields than it was told to expect.
    """
    parsed = F.from_csv(line, ", ".join(f"_{i} string" for i in range(n)), {"escape": '"', "maxColumns": str(longest + n + 1)})
    return F.array(*(parsed[f"_{i}"] for i in range(n)))


def parse_stage_lines(lines: DataFrame, required: tuple[str, ...] = ("Timestamp", "Load")) -> DataFrame:
    """Typed rows from the lines of headered files (``source_file, seq, line``).

    A file's first line that isn't blank is its header, and every later one is a
    row. The headers form a table of one row per file, whose size is checked before it is
    broadcast; the lines of a large file stay spread over its tasks. No file
    at all, or a header without a required column, is an error. A file of
    blank lines has no rows. ``machine`` is the file name without
    ``_forklift``/``_truck`` and what follows.
    """
    text = lines.select("source_file", "seq", strip_cr("line").alias("line"))
    filled = F.when(F.col("line") != "", F.struct("seq", "line"))
    first = text.groupBy("source_file").agg(F.min(filled).alias("_first"), F.max(F.length("line")).alias("_longest"))
    first = materialize(first.select("source_file", "_longest", F.col("_first.seq").alias("_header"),
                                     F.col("_first.line").alias("_names")))
    n, width, longest = first.agg(F.count(F.lit(1)), F.max(F.size(F.split("_names", ","))), F.max("_longest")).first()
    if not n:
        raise ValueError("no stage file found")
    width = max(width or 1, 1)
    headers = first.where("_header IS NOT NULL").select(
        "source_file", "_header", _csv_fields("_names", width, longest).alias("_names"))
    lacking = [F.when(~F.coalesce(F.array_contains("_names", c), F.lit(False)), F.lit(c)) for c in required]
    bad = headers.select("source_file", F.coalesce(*lacking, F.lit(None).cast("string")).alias("column")).where("column IS NOT NULL")
    if named := bad.limit(3).collect():
        raise ValueError("stage files lack required columns: " + ", ".join(f"{r.source_file}: {r.column}" for r in named))
    rows = attach(text.where("line != ''"), headers, ["source_file"], "inner", materialized=True, rows=n)
    rows = rows.where(F.col("seq") > F.col("_header")).withColumn("_fields", _csv_fields("line", width, longest))

    typed = []
    for header, target in FILE_COLUMNS.items():
        place = F.array_position("_names", F.lit(header)).cast("int")
        field = F.when(place > 0, F.get("_fields", place - 1))
        if target == "fffid":
            value = F.when(field != "", field)
        elif target == "ts_ms":
            value = parse_epoch_ms(field)
        elif target == "carrying":
            said = F.lower(F.trim(field))
            value = F.when(said.isin("true", "1"), True).when(said.isin("false", "0"), False)
        else:
            value = parse_number(field)
        typed.append(value.alias(target))
    out = rows.select("source_file", "seq", *typed)
    return out.withColumn("machine", F.regexp_replace("source_file", r"_(forklift|truck).*$", "")).select(*OUTPUT)


def read_stage_files(spark: SparkSession, folder: str, pattern: str = "*_forklift*.csv",
                     required: tuple[str, ...] = ("Timestamp", "Load")) -> DataFrame:
    """Rows of every matching stage file of a folder, as ``parse_stage_lines`` gives them.

    No file list ever passes through the driver. Lines keep their file order in
    ``seq`` (split offset plus position; increasing, not dense).
    """
    text = (spark.read.option("pathGlobFilter", pattern).text(folder)
            .select(F.url_decode(F.regexp_replace(F.col("_metadata.file_name"), r"\+", "%2B")).alias("source_file"),
                    F.col("value").alias("line"),
                    (F.col("_metadata.file_block_start") * F.lit(1 << 22)
                     + (F.monotonically_increasing_id() % F.lit(1 << 33))).alias("seq")))
    return parse_stage_lines(text, required)


def forklift_readings(stage_files: DataFrame) -> DataFrame:
    """Readings in the delivered ``_forklift.csv`` files of a table (file_name, line_no, line); trucks are left out."""
    lines = stage_files.where(F.col("file_name").endswith("_forklift.csv")).select(
        F.col("file_name").alias("source_file"), F.col("line_no").cast("bigint").alias("seq"), "line")
    rows = parse_stage_lines(lines, ("Timestamp",)).drop("carrying")
    return rows.withColumn("machine", F.regexp_replace("source_file", r"_forklift\.csv$", "")).drop("source_file")
