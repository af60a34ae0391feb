"""Off-duty compaction counts kept current at the cost of what arrives.

Whether a reading is deleted depends only on the one before it. So a machine's
counts are the sum over slices of its time, plus one look at each seam. The
state is a small summary per machine and slice. A batch reads and sums up
again only the slices it adds to; a late reading costs its own slice, not the machine's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liftwise.functions.numeric import clean_double
from liftwise.operators.compaction import stats_columns
from liftwise.streaming.maintained import MaintainedTable

SLICE_MS = 3_600_000


class CompactionCounts(MaintainedTable):
    """``compaction_stats`` of all readings that have arrived, in any order.

    Readings are stored by day, so that a batch opens only the days it touches.
    """

    def __init__(self, root: str, slice_ms: int = SLICE_MS):
        super().__init__(root, self.compute)
        self.slice_ms = slice_ms

    @staticmethod
    def compute(rows: DataFrame) -> DataFrame:
        """One row per machine and slice: rows, those deleted behind a reading of the same slice, and both ends."""
        order = F.struct(F.col("ts_ms").isNull(), "ts_ms", "seq")
        before = F.lag("off").over(Window.partitionBy("machine", "slice").orderBy(order))
        marked = rows.withColumn("redundant", F.col("off") & F.coalesce(before, F.lit(False)))
        return marked.groupBy("machine", "slice").agg(
            F.count(F.lit(1)).alias("total_rows"), F.count_if("redundant").alias("deleted_rows"),
            F.min_by("off", order).alias("first_off"), F.max_by("off", order).alias("last_off"))

    def process_batch(self, batch: DataFrame, epoch_id: int) -> None:
        spark, epoch = batch.sparkSession, F.lit(int(epoch_id)).cast("bigint")
        # Rows without a time come last, in a slice of their own.
        place = F.coalesce(F.floor(F.col("ts_ms") / self.slice_ms), F.lit((1 << 63) - 1)).cast("bigint")
        day = F.coalesce(F.floor(F.col("ts_ms") / 86_400_000).cast("string"), F.lit("none"))
        off = F.coalesce(clean_double("on_duty") == 0, F.lit(False))
        rows = batch.select("machine", "seq", "ts_ms", off.alias("off"), place.alias("slice"), day.alias("_day"), epoch.alias("_epoch"))
        (rows.repartition("_day", F.xxhash64("machine", "slice") % 16).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("_epoch", "_day").parquet(self.history_path))
        history = spark.read.schema(rows.schema).parquet(self.history_path).where(F.col("_epoch") <= epoch)
        touched = history.where(F.col("_epoch") == epoch).select("_day", "machine", "slice").distinct()
        days = [r[0] for r in touched.select("_day").distinct().collect()]
        summaries = self.compute(history.where(F.col("_day").isin(days)).join(touched, ["_day", "machine", "slice"], "left_semi"))
        (summaries.withColumn("_epoch", epoch).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_epoch").parquet(self.log_path))

    def store(self, batch: DataFrame, epoch_id: int) -> None:
        self.process_batch(batch, epoch_id)

    def update(self, spark: SparkSession, since: int | None = None) -> None:
        """Nothing is left to do: every batch sums up its own slices."""

    def current(self, spark: SparkSession) -> DataFrame:
        """Counts per machine from the newest summary of each slice."""
        log = spark.read.parquet(self.log_path)
        newest = log.groupBy("machine", "slice").agg(F.max_by(F.struct("total_rows", "deleted_rows", "first_off", "last_off"), "_epoch").alias("s"))
        before = F.lag("s.last_off").over(Window.partitionBy("machine").orderBy("slice"))
        seam = (F.col("s.first_off") & F.coalesce(before, F.lit(False))).cast("int")
        sums = newest.withColumn("seam", seam).groupBy("machine").agg(
            F.sum("s.total_rows").alias("total_rows"), F.sum(F.col("s.deleted_rows") + F.col("seam")).alias("deleted_rows"))
        return stats_columns(sums)
