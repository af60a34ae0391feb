"""The raw data store's commit log: drops, their order, and versioned reads.

Raw files arrive in *drops* (commits). A later drop may deliver a newer copy
of a machine's file, which replaces the older copy. Drops are ordered by
commit time; equal times are ordered along the parent chain (a child after
its parent).

The commit log itself grows slowly (one row per drop), so ordering it with a
single window is cheap; the raw lines are only ever joined to it.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftwise.session import attach, ensure_checkpoint_dir
from liftwise.sources.raw import TELEMETRY_COLUMNS, lines_to_telemetry, reject_reason, strip_cr


def _steps_up(drops: DataFrame) -> Iterator[DataFrame]:
    """``drop_id, up, steps``: each drop's ancestor 1, 2, 4, ... steps up, until all chains have ended.

    Where a chain ends earlier, ``up`` is null and ``steps`` is the drop's depth.
    Doubling the distance takes ten small joins for a thousand drops in a row.
    """
    ensure_checkpoint_dir(drops.sparkSession)
    ids = drops.select(F.col("drop_id").alias("up")).distinct().withColumn("_known", F.lit(1))
    now = drops.select("drop_id", F.col("parent_id").alias("up")).join(ids, "up", "left").select(
        "drop_id", F.when(F.col("_known") == 1, F.col("up")).alias("up"))
    now = now.withColumn("steps", F.when(F.col("up").isNull(), 0).otherwise(1)).checkpoint()
    yield now
    left = now.count().bit_length() + 1
    while not now.where("up IS NOT NULL").isEmpty():
        if not left:
            raise ValueError("the drops' parent chain runs in a circle")
        above = now.select(F.col("drop_id").alias("up"), F.col("up").alias("_up"), F.col("steps").alias("_more"))
        now = now.join(above, "up", "left").select(
            "drop_id", F.col("_up").alias("up"), (F.col("steps") + F.coalesce("_more", F.lit(0))).alias("steps")).checkpoint()
        left -= 1
        yield now


def drop_order(drops: DataFrame) -> DataFrame:
    """``drop_id, committed_at, branch, parent_id, depth, pos``: ``pos`` numbers the
    drops from 1 in commit order (time, then depth in the parent chain)."""
    *_, ends = _steps_up(drops)
    depth = ends.groupBy("drop_id").agg(F.max("steps").alias("depth"))
    w = Window.orderBy("committed_at", "depth", "drop_id")
    return (drops.join(depth, "drop_id", "left")
            .withColumn("pos", F.row_number().over(w).cast("bigint"))
            .select("drop_id", "committed_at", "branch", "parent_id", "depth", "pos"))


def resolve_version(drops: DataFrame, version: str) -> str:
    """A drop id, or a branch name meaning that branch's latest drop. Unknown is an error."""
    order = drop_order(drops)
    hit = order.where(F.col("drop_id") == version).select("drop_id").limit(1).collect()
    if hit:
        return hit[0]["drop_id"]
    head = (order.where(F.col("branch") == version).orderBy(F.col("pos").desc())
            .select("drop_id").limit(1).collect())
    if not head:
        raise ValueError(f"unknown version {version!r}: neither a drop id nor a branch")
    return head[0]["drop_id"]


def ancestors(drops: DataFrame, drop_id: str) -> DataFrame:
    """``drop_id``s of the given drop and all its ancestors along ``parent_id``."""
    found = drops.where(F.col("drop_id") == drop_id).select("drop_id").distinct()
    for above in _steps_up(drops):
        # All ancestors within 2**k - 1 steps, and those as far above them again.
        further = found.join(above, "drop_id").where("up IS NOT NULL").select(F.col("up").alias("drop_id"))
        found = found.union(further).distinct().checkpoint()
    return found


def file_copies(raw_lines: DataFrame, drops: DataFrame) -> DataFrame:
    """One row per delivered copy ``(drop_id, file_name)`` with its line count and drop order."""
    copies = raw_lines.groupBy("drop_id", "file_name").agg(F.count(F.lit(1)).alias("lines"))
    order = drop_order(drops).select("drop_id", "committed_at", "pos")
    return attach(copies, order, ["drop_id"], "inner")


def latest_raw_files(raw_lines: DataFrame, drops: DataFrame) -> DataFrame:
    """For every file name: the drop with its newest copy, that copy's lines, and copies delivered."""
    c = file_copies(raw_lines, drops)
    newest = c.groupBy("file_name").agg(
        F.max(F.struct("pos", "drop_id", "committed_at", "lines")).alias("_n"),
        F.count(F.lit(1)).alias("copies"))
    return newest.select("file_name", F.col("_n.drop_id").alias("drop_id"),
                         F.col("_n.committed_at").alias("committed_at"),
                         F.col("_n.lines").cast("bigint").alias("lines"),
                         F.col("copies").cast("bigint"))


def drop_file_changes(raw_lines: DataFrame, drops: DataFrame) -> DataFrame:
    """Per delivered copy: added for the first time, or replacing the previous copy."""
    c = file_copies(raw_lines, drops)
    w = Window.partitionBy("file_name").orderBy("pos")
    prev = F.lag(F.struct("drop_id", "lines")).over(w)
    out = c.withColumn("_p", prev)
    return out.select(
        "drop_id", "file_name",
        F.when(F.col("_p").isNull(), F.lit("added")).otherwise(F.lit("replaced")).alias("change"),
        F.col("_p.drop_id").alias("previous_drop_id"),
        F.col("lines").cast("bigint"),
        F.col("_p.lines").cast("bigint").alias("previous_lines"))


def drop_ingest_summary(raw_lines: DataFrame, drops: DataFrame) -> DataFrame:
    """Per drop (empty drops included): files, lines, blank and rejected lines, machines."""
    t = strip_cr("line")
    lines = raw_lines.withColumn("_t", t).withColumn(
        "_rej", F.when(F.col("_t") != "", reject_reason(F.col("_t"))).isNotNull())
    per_file = lines.groupBy("drop_id", "file_name").agg(
        F.count(F.lit(1)).alias("_lines"), F.count_if(F.col("_t") == "").alias("_blank"),
        F.count_if("_rej").alias("_rej"))
    per_drop = per_file.groupBy("drop_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("file_name").endswith(".csv")).alias("csv_files"),
        F.sum("_lines").alias("lines"), F.sum("_blank").alias("blank_lines"),
        F.sum("_rej").alias("rejected"))
    out = drops.select("drop_id", "committed_at").join(per_drop, "drop_id", "left")
    counts = ["files", "csv_files", "lines", "blank_lines", "rejected"]
    out = out.select("drop_id", "committed_at",
                     *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
    return out.withColumn("machines", F.col("csv_files"))


def snapshot_lines(raw_lines: DataFrame, drops: DataFrame, version: str) -> tuple[DataFrame, str]:
    """Raw lines of the store at ``version``: the newest copy of each ``.csv`` file among
    the version's drop and its ancestors. Returns the lines and the resolved drop id."""
    drop_id = resolve_version(drops, version)
    visible = ancestors(drops, drop_id)
    order = drop_order(drops).join(visible, "drop_id", "left_semi").select("drop_id", "pos")
    copies = (raw_lines.where(F.col("file_name").endswith(".csv"))
              .select("drop_id", "file_name").distinct()
              )
    copies = attach(copies, order, ["drop_id"], "inner")
    newest = copies.groupBy("file_name").agg(F.max(F.struct("pos", "drop_id")).alias("_n")).select(
        "file_name", F.col("_n.drop_id").alias("drop_id"))
    lines = raw_lines.join(newest, ["drop_id", "file_name"], "left_semi")
    return lines, drop_id


def read_snapshot(raw_lines: DataFrame, drops: DataFrame, version: str) -> DataFrame:
    """The store as it stood at ``version``, parsed, every row tagged with the version's drop id.

    Files are read where they lie; nothing is copied. An unknown version, or
    one without any ``.csv`` file, is an error.
    """
    lines, drop_id = snapshot_lines(raw_lines, drops, version)
    if lines.isEmpty():
        raise ValueError(f"version {version!r} has no .csv file")
    return lines_to_telemetry(lines).select(F.lit(drop_id).alias("version"), *TELEMETRY_COLUMNS)


def newest_copies(raw_lines: DataFrame, drops: DataFrame) -> DataFrame:
    """Lines of the newest copy of every ``.csv`` file over all drops, with ``version``."""
    order = drop_order(drops).select("drop_id", "pos")
    copies = (raw_lines.where(F.col("file_name").endswith(".csv"))
              .select("drop_id", "file_name").distinct())
    copies = attach(copies, order, ["drop_id"], "inner")
    newest = copies.groupBy("file_name").agg(F.max(F.struct("pos", "drop_id")).alias("_n")).select(
        "file_name", F.col("_n.drop_id").alias("drop_id"))
    return raw_lines.join(newest, ["drop_id", "file_name"], "left_semi").withColumn(
        "version", F.col("drop_id"))

