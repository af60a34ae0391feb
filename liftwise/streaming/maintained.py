"""Per-machine results kept current while readings arrive as a stream.

Every report here depends on a machine's whole history (its median gap, its
height-sensor trust, its runs), and a late reading can change results for
rows that arrived long before. So instead of per-row state, each micro-batch:

1. appends its rows to a *history* table, bucketed by a hash of the machine
   and partitioned by batch id, replacing only its own batch's partition, so
   a replayed batch never duplicates rows;
2. recomputes the report for the machines the batch touched, reading only
   their history buckets (partition pruning), with the same batch operators
   as everywhere else;
3. appends those results to a *log* partitioned by batch id.

While a backlog is read, only the first step is done per batch. The other two
follow once, for all machines that it touched (``run_until_caught_up``).

Readers take, per machine, the rows of the newest batch that touched it.
Machines not in a batch keep their earlier result untouched. The streaming
query's checkpoint makes every input file count once, across restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from liftwise.operators.series import shared_bounds

HISTORY_BUCKETS = 64

READINGS_SCHEMA = T.StructType([
    T.StructField("machine", T.StringType()), T.StructField("seq", T.LongType()),
    T.StructField("fffid", T.StringType()), T.StructField("height", T.DoubleType()),
    T.StructField("load", T.DoubleType()), T.StructField("on_duty", T.DoubleType()),
    T.StructField("ts_ms", T.LongType()), T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()), T.StructField("speed", T.DoubleType())])


def bucket_of(key: str, buckets: int = HISTORY_BUCKETS):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


class MaintainedTable:
    """A per-key result table recomputed for the keys each micro-batch touches."""

    def __init__(self, root: str, compute: Callable[[DataFrame], DataFrame], key: str = "machine",
                 buckets: int = HISTORY_BUCKETS, columns: list[str] | None = None):
        self.root = root.rstrip("/")
        self.columns = columns or READINGS_SCHEMA.names  # those that the report reads
        self.compute = compute
        self.key = key
        self.buckets = buckets

    @property
    def history_path(self) -> str:
        return f"{self.root}/history"

    @property
    def log_path(self) -> str:
        return f"{self.root}/log"

    def store(self, batch: DataFrame, epoch_id: int) -> None:
        """Add a batch to the history; a batch that is run again replaces its own rows."""
        staged = batch.select(*self.columns).withColumns({"_bucket": bucket_of(self.key, self.buckets),
                                    "_epoch": F.lit(int(epoch_id)).cast("bigint")})
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_bucket", "_epoch").parquet(self.history_path))

    def update(self, spark: SparkSession, since: int | None = None) -> None:
        """Recompute the keys with rows in batch ``since`` or later; by default, in those after the last update."""
        history = spark.read.parquet(self.history_path)
        if since is None:
            since = self._last_update(spark) + 1
        arrived = history.where(F.col("_epoch") >= F.lit(int(since)))
        found = arrived.groupBy("_bucket").agg(F.max("_epoch").alias("newest")).collect()
        if not found:
            return
        touched = history.where(F.col("_bucket").isin([r["_bucket"] for r in found]))
        if since > 0:
            touched = touched.join(arrived.select(self.key).distinct(), self.key, "left_semi")
        touched = touched.drop("_bucket", "_epoch")
        with shared_bounds(lambda: touched, (self.key,)):
            result = self.compute(touched)
        (result.withColumn("_epoch", F.lit(max(r["newest"] for r in found)).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("_epoch").parquet(self.log_path))

    def _last_update(self, spark: SparkSession) -> int:
        """The newest batch in the log, or -1."""
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.log_path)
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        names = [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []
        return max((int(n[len("_epoch="):]) for n in names if n.startswith("_epoch=")), default=-1)

    def process_batch(self, batch: DataFrame, epoch_id: int) -> None:
        self.store(batch, epoch_id)
        self.update(batch.sparkSession, epoch_id)

    def current(self, spark: SparkSession) -> DataFrame:
        """The maintained table: per key, the rows of the newest batch that touched it."""
        log = spark.read.parquet(self.log_path)
        newest = log.groupBy(self.key).agg(F.max("_epoch").alias("_epoch"))
        return log.join(newest, [self.key, "_epoch"], "left_semi").drop("_epoch")

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True,
              each: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
        """Run ``each`` (``process_batch`` by default) on every batch."""
        writer = stream.writeStream.foreachBatch(each or self.process_batch).option(
            "checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()


def readings_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Readings arriving as Parquet files in ``landing``, a few files per micro-batch."""
    return (spark.readStream.schema(READINGS_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).parquet(landing))


def run_until_caught_up(table: MaintainedTable, stream: DataFrame, checkpoint: str) -> DataFrame:
    """Store everything that has arrived, update the keys it touches, and return the maintained table."""
    q = table.start(stream, checkpoint, available_now=True, each=table.store)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    table.update(stream.sparkSession)
    return table.current(stream.sparkSession)
