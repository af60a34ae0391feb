"""Incremental refresh of the labelled stage as raw data drops arrive.

Raw lines arrive drop by drop, and a drop may arrive in several files. Each
micro-batch first lands its lines in a table split by drop. Every ``.csv`` copy
that it touched is then labelled anew from all its lines so far (parse,
compact, classify) and appended to the stage log. A small log of copies lists
what was delivered, blank copies included. Readers take, per machine, the
newest copy in commit order, so

* a newer copy replaces every older row of its machine at once, even when it
  is blank,
* an older drop arriving late never overwrites a newer one,
* a machine reclassified by a new copy never lingers under its old class,
  because the stage is keyed by machine, not by vehicle class.

The streaming checkpoint records which drop files were processed, so a
restart resumes after the last finished batch and processes none twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from liftwise.operators import compaction
from liftwise.scratch import Scratch
from liftwise.sources import drops as drop_log
from liftwise.sources.raw import TELEMETRY_COLUMNS, csv_machine, lines_to_telemetry
from liftwise.sources.stage import STAGE_SCHEMA

RAW_LINE_SCHEMA = T.StructType([
    T.StructField("drop_id", T.StringType()), T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())])

STAGE_COLUMNS = ["machine", "version", "vehicle_type", *TELEMETRY_COLUMNS[1:]]

_EPOCH = T.StructField("_epoch", T.LongType())
_LINES = T.StructType([*RAW_LINE_SCHEMA, _EPOCH])
_COPIES = T.StructType([T.StructField("machine", T.StringType()), T.StructField("version", T.StringType()), _EPOCH])
_STAGE = T.StructType([*(f for f in STAGE_SCHEMA if f.name != "carrying"), T.StructField("version", T.StringType()),
                       _EPOCH])


class IncrementalRefresh:
    """Keeps the labelled stage equal to a batch run over the newest file copies.

    ``drops`` is the commit log, or a function that reads it. A long-running
    refresh needs the function, since it is called for every batch and so knows
    drops that were committed after the start. Lines of a drop that the log
    does not have are an error, and the batch is tried again on restart.
    """

    def __init__(self, root: str, drops: DataFrame | Callable[[], DataFrame]):
        self.root = root.rstrip("/")
        self.drops = drops

    def _order(self) -> DataFrame:
        drops = self.drops() if callable(self.drops) else self.drops
        return drop_log.drop_order(drops).select("drop_id", "pos")

    def _write(self, df: DataFrame, name: str, epoch_id: int, *split: str) -> None:
        """Add one batch to a log; a batch that is run again replaces its own rows."""
        (df.withColumn("_epoch", F.lit(int(epoch_id)).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("_epoch", *split).parquet(f"{self.root}/{name}"))

    def _read(self, spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{self.root}/{name}")

    def process_batch(self, batch: DataFrame, epoch_id: int) -> None:
        if "_block" in batch.columns:
            # Lines read from files: number them in file order within the batch.
            batch = batch.withColumn("line_no", F.col("_block") * F.lit(1 << 22) + (
                F.monotonically_increasing_id() % F.lit(1 << 33))).drop("_block")
        spark, order = batch.sparkSession, self._order()
        unknown = batch.select("drop_id").distinct().join(order, "drop_id", "left_anti").limit(5).collect()
        if unknown:
            raise ValueError(f"drops missing from the commit log: {', '.join(str(r.drop_id) for r in unknown)}")
        self._write(batch.where(F.col("file_name").endswith(".csv")).select(*RAW_LINE_SCHEMA.names),
                    "lines", epoch_id, "drop_id")
        lines = self._read(spark, "lines", _LINES)
        arrived = lines.where(F.col("_epoch") == int(epoch_id)).select("drop_id", "file_name").distinct()
        with Scratch(spark) as scratch:
            # Newest copy of every file inside this batch (a batch may hold several drops).
            newest = scratch.table(arrived.join(order, "drop_id").groupBy("file_name").agg(
                F.max_by("drop_id", "pos").alias("drop_id")))
            copies = newest.select(csv_machine("file_name").alias("machine"), F.col("drop_id").alias("version"))
            # Lines are stored by drop, so only these drops' are read, however many came before.
            drops = [r.drop_id for r in newest.select("drop_id").distinct().collect()]
            own = lines.where(F.col("drop_id").isin(drops))
            rows = lines_to_telemetry(own.join(newest, ["drop_id", "file_name"], "left_semi"))
            labelled = compaction.labelled_stage(rows.select(*TELEMETRY_COLUMNS))
            self._write(labelled.join(copies, "machine").select(*STAGE_COLUMNS), "stage", epoch_id)
            self._write(copies, "copies", epoch_id)

    def current(self, spark: SparkSession) -> DataFrame:
        """The labelled stage: per machine, the rows of its newest copy, tagged with ``version``."""
        copies = self._read(spark, "copies", _COPIES).join(
            self._order().withColumnRenamed("drop_id", "version"), "version")
        newest = copies.groupBy("machine").agg(F.max(F.struct("pos", "_epoch")).alias("_last")).select(
            "machine", "_last._epoch")
        return self._read(spark, "stage", _STAGE).join(newest, ["machine", "_epoch"], "left_semi").select(*STAGE_COLUMNS)

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = stream.writeStream.foreachBatch(self.process_batch).option(
            "checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()


def raw_line_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Raw lines arriving as Parquet files in ``landing``, oldest first, a few files per micro-batch.

    A copy is labelled anew in every batch that brings a part of it, so a long
    backlog takes least work in a few large batches.
    """
    return (spark.readStream.schema(RAW_LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))


def raw_file_stream(spark: SparkSession, root: str) -> DataFrame:
    """Raw ``;``-separated files arriving as ``<root>/<drop_id>/<name>.csv``, one folder per drop.

    Lines keep their file order; their numbers (assigned per micro-batch)
    combine the byte offset of the file split with the position inside it,
    so they increase along the file but are not dense.
    """
    path = F.col("_metadata.file_path")
    name = F.regexp_extract(path, r"([^/]+)$", 1)
    return (spark.readStream.format("text").option("pathGlobFilter", "*.csv")
            .load(f"{root.rstrip('/')}/*/")
            .select(F.regexp_extract(path, r"([^/]+)/[^/]+$", 1).alias("drop_id"),
                    F.url_decode(F.regexp_replace(name, r"\+", "%2B")).alias("file_name"),
                    F.col("_metadata.file_block_start").alias("_block"),
                    F.col("value").alias("line")))
