"""Spark session settings and the few session-level helpers the jobs share.

Every job here is a plain DataFrame plan; the settings below only make the
plans behave well at scale (adaptive execution, skew-join splitting, UTC
time) and make lineage-cutting checkpoints possible.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the library relies on. Time is always UTC; adaptive execution
# re-plans joins from real sizes and splits skewed shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Largest number of rows a per-key side table may have and still be
# broadcast to every task. Above it the join is a shuffle join, where
# adaptive execution splits skewed keys.
BROADCAST_ROW_LIMIT = 2_000_000


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "liftwise", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    Meant for local runs and tests; on a cluster, pass the same settings
    through the cluster's own configuration.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def apply_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for k, v in RECOMMENDED_CONF.items():
        if k.startswith("spark.sql."):
            spark.conf.set(k, v)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, taking it from the session settings.

    The shared folder named by ``spark.checkpoint.dir`` is used when set. Only
    a local-mode session without that setting gets a fresh folder of its own;
    a cluster session without it is an error, since a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="liftwise-ckpt-"))
        return sc.getCheckpointDir()
    raise ValueError("set spark.checkpoint.dir to a shared folder before running liftwise jobs")


_TABLES_DIR: dict[str, str] = {}


def _tables_dir(spark: SparkSession) -> str:
    """This process's own folder for intermediate tables, under the checkpoint folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    if root not in _TABLES_DIR:
        _TABLES_DIR[root] = f"{root}/liftwise-tables/{uuid.uuid4().hex}"
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_TABLES_DIR[root])
        # Taken now, since a stopped session can't look it up any more.
        atexit.register(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete, path, True)
    return _TABLES_DIR[root]


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Used for small per-key side tables and for intermediate tables read by
    several later steps: it cuts their lineage (a lost executor does not
    recompute the whole plan), computes them exactly once, and makes their
    row count cheap to check before a broadcast.
    """
    path = f"{_tables_dir(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def attach(big: DataFrame, small: DataFrame, on: list[str], how: str = "left",
           row_limit: int = BROADCAST_ROW_LIMIT, materialized: bool = False,
           rows: int | None = None) -> DataFrame:
    """Join a per-key side table onto a large table.

    The side table is materialized (unless it already is) and counted first.
    It is broadcast only when its row count is within ``row_limit``; otherwise
    the join is left to a shuffle join, whose skewed partitions adaptive
    execution splits. A caller that already counted the side table passes
    ``rows``.
    """
    if not materialized:
        small = materialize(small)
    if (rows if rows is not None else small.count()) <= row_limit:
        small = F.broadcast(small)
    return big.join(small, on, how)
