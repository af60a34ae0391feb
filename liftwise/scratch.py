"""Intermediate tables that live only as long as the job that needs them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from liftwise.session import ensure_checkpoint_dir


class Scratch:
    """A folder of its own under the shared checkpoint folder, removed on exit.

    Use it as a context manager around a job that reads a large intermediate
    table several times. Whatever leaves the ``with`` block must no longer
    depend on these tables, so end the job with ``checkpoint()`` or a write.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/scratch-{uuid.uuid4().hex}"

    def __enter__(self) -> Scratch:
        return self

    def table(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once as Parquet and read it back."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __exit__(self, *_: object) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the folder."""
        sc = self.spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)
