"""Stage tables and reports, published atomically as versions.

A stage (labelled, cleaned, annotated readings) or a report is written under
its location as a new version folder ``v=<time>-<id>``. Spark marks a
finished write with ``_SUCCESS``; readers take the newest finished version.
So a rewrite replaces the previous content for every reader at once, a
failed write is never seen, and writing a stage "over" its own input never
overwrites files that are still being read. Older versions are kept; how
long to keep them is a storage policy outside this library.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liftwise.sources.raw import TELEMETRY_COLUMNS

STAGE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("fffid", T.StringType()),
    T.StructField("height", T.DoubleType()), T.StructField("load", T.DoubleType()),
    T.StructField("on_duty", T.DoubleType()), T.StructField("ts_ms", T.LongType()),
    T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()),
    T.StructField("speed", T.DoubleType()), T.StructField("carrying", T.BooleanType()),
    T.StructField("vehicle_type", T.StringType()), T.StructField("machine", T.StringType())])


def new_version() -> str:
    """A version id that sorts by creation time."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _qualified(spark: SparkSession, path: str) -> str:
    fs, p = _hadoop_path(spark, path)
    return fs.makeQualified(p).toString().rstrip("/")


def finished_versions(spark: SparkSession, location: str) -> list[str]:
    """Finished versions under ``location``, oldest first."""
    fs, p = _hadoop_path(spark, location)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v=") and fs.exists(
                spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(name[2:])
    return sorted(out)


def current_path(spark: SparkSession, location: str) -> str:
    """Folder of the newest finished version; an error when there is none."""
    versions = finished_versions(spark, location)
    if not versions:
        raise FileNotFoundError(f"no finished version under {location}")
    return f"{location.rstrip('/')}/v={versions[-1]}"


def write_stage(df: DataFrame, location: str, input_location: str | None = None,
                allow_same: bool = False, partition_by: tuple[str, ...] = ("vehicle_type", "machine"),
                fmt: str = "parquet") -> str:
    """Write a stage split by vehicle class and machine as a new version; return its folder.

    Writing to the input's own location is an error unless ``allow_same``.
    Tasks take ranges of machine and time, so a machine with few rows makes one
    file, a large one is shared by many tasks, and each file is in time order.
    """
    spark = df.sparkSession
    if input_location is not None and not allow_same:
        if _qualified(spark, input_location) == _qualified(spark, location):
            raise ValueError(f"refusing to write the stage over its input {location}; "
                             "pass allow_same=True to replace it")
    target = f"{location.rstrip('/')}/v={new_version()}"
    # The writer sorts once more, and mixes up the times, unless it sees its rows ordered by
    # these columns. So they must not be nullable (nulls get the folder name that Spark gives
    # them), nor constant (hence the empty piece of another column).
    nothing = F.left(F.coalesce(F.col(partition_by[-1]).cast("string"), F.lit("")), F.lit(0))
    named = df.withColumns({c: F.concat(F.coalesce(c, F.lit("__HIVE_DEFAULT_PARTITION__")), nothing)
                            for c in partition_by})
    order = [*partition_by, *(F.asc_nulls_last(c) for c in ("ts_ms", "seq") if c in df.columns)]
    writer = named.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(target)
    else:
        writer.parquet(target)
    return target


def read_stage_table(spark: SparkSession, location: str, with_carrying: bool = False) -> DataFrame:
    """The newest finished version of a stage, columns in telemetry order."""
    path = current_path(spark, location)
    df = spark.read.schema(STAGE_SCHEMA).parquet(path)
    cols = ["machine", "vehicle_type", *TELEMETRY_COLUMNS[1:]] + (["carrying"] if with_carrying else [])
    return df.select(*cols)


def stage_retention(stage_objects: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """Size, age and number of newer versions of every stored stage version, for a storage policy.

    ``stage_objects`` lists stored files (stage, version, bytes, modified_at). A version counts by its
    last writing. ``as_of`` defaults to the latest writing of all. Nothing is deleted.
    """
    now = F.lit(as_of) if as_of else F.lit(stage_objects.agg(F.max("modified_at")).first()[0])
    versions = stage_objects.groupBy("stage", "version").agg(
        F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
        F.max("modified_at").alias("written_at"))
    newer = F.rank().over(Window.partitionBy("stage").orderBy(F.desc_nulls_last("written_at"))) - 1
    age = (F.unix_micros(now.cast("timestamp")) - F.unix_micros(F.col("written_at").cast("timestamp"))) / 86_400e6
    return versions.select("stage", "version", "files", "bytes", "written_at", age.alias("age_days"),
                           F.when(F.col("written_at").isNotNull(), newer).cast("bigint").alias("newer_versions"))


def write_report(df: DataFrame, location: str) -> str:
    """Write a report as delimited text with a header; list columns as JSON arrays.

    Returns the version folder. Numbers are written so that they read back
    unchanged.
    """
    out = df
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            out = out.withColumn(f.name, F.to_json(f.name))
    target = f"{location.rstrip('/')}/v={new_version()}"
    # The writer trims values unless told otherwise.
    (out.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(target))
    return target


def read_report(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """Read the newest report under ``location`` back with ``schema``.

    List columns are parsed back from their JSON text.
    """
    text_schema = T.StructType([
        T.StructField(f.name, T.StringType() if isinstance(
            f.dataType, (T.ArrayType, T.MapType, T.StructType)) else f.dataType)
        for f in schema.fields])
    df = (spark.read.option("header", True).option("escape", '"').schema(text_schema)
          .option("enforceSchema", False).csv(current_path(spark, location)))
    for f in schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            df = df.withColumn(f.name, F.from_json(f.name, f.dataType))
    return df


def parquet_table(df: DataFrame, name: str, location: str) -> DataFrame:
    """Save ``df`` as the named table, replacing its earlier content, and read it back.

    The rows are written as a new version folder under ``location`` and the
    name is pointed at it, so readers by name switch to the new content at
    once and never see a half-written table.
    """
    spark = df.sparkSession
    target = f"{location.rstrip('/')}/v={new_version()}"
    df.write.parquet(target)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=target, source="parquet")
    return spark.table(name)
