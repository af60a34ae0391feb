"""Sharding along a Hilbert curve, so that readers can skip files by several columns at once.

Each metadata column is quantised to a few bits. The Hilbert curve visits the
cells of that grid so that neighbours on the curve are neighbours in every
column. Rows sorted by their place on the curve and cut into runs give files
that cover a small box of the grid each, which a reader's min/max statistics
then rule out for a filter on any of the columns. Column expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROW_BITS = 33  # of monotonically_increasing_id below the partition number


def category_level(column: str, bits: int) -> Column:
    """A cell for a column of names: equal names share it, null is cell 0."""
    return F.when(F.col(column).isNull(), 0).otherwise(F.pmod(F.xxhash64(column), F.lit(1 << bits))).cast("long")


def size_level(size: Column, bits: int) -> Column:
    """A cell for a size: one per doubling, the last one open-ended."""
    return F.least(F.floor(F.log2(F.greatest(size, F.lit(1)))), F.lit((1 << bits) - 1)).cast("long")


def hilbert_index(levels: list[Column], bits: int) -> Column:
    """Place on the Hilbert curve of a cell, whose coordinates are below ``2**bits``.

    Goes from the highest bit of the coordinates to the lowest. One bit of each
    forms a corner of the current cube; the cube's entry corner and direction
    turn it into the corner's number along the curve and give the entry and
    direction of the next smaller cube.
    """
    n = len(levels)
    ones = lambda w: (~w & (w + 1)).bit_length() - 1  # trailing set bits
    gray = lambda w: w ^ w >> 1
    corner = {gray(w): w for w in range(1 << n)}
    entry = [0] + [gray(2 * ((w - 1) // 2)) for w in range(1, 1 << n)]
    turn = [0] + [ones(w if w % 2 else w - 1) % n for w in range(1, 1 << n)]
    # Per corner, entry and direction: the step along the curve, then the next entry and direction.
    rotate = lambda x, k: (x >> k | x << (n - k)) & ((1 << n) - 1)
    table = []
    for e in range(1 << n):
        for d in range(n):
            for at in range(1 << n):
                w = corner[rotate(at ^ e, (d + 1) % n)]
                e2 = e ^ rotate(entry[w], (n - (d + 1)) % n)
                table.append(w << 16 | (e2 * n + (d + turn[w] + 1) % n))
    steps = F.array(*map(F.lit, table))
    corners = [sum((F.shiftright(x, b).bitwiseAND(1) * (1 << i) for i, x in enumerate(levels)), F.lit(0)).cast("int")
               for b in reversed(range(bits))]
    start = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("state"))

    def follow(acc: Column, at: Column) -> Column:
        step = F.get(steps, acc["state"] * (1 << n) + at)
        return F.struct((acc["index"] * (1 << n) + F.shiftright(step, 16)).alias("index"),
                        step.bitwiseAND(0xFFFF).alias("state"))

    return F.aggregate(F.array(*corners), start, follow, lambda acc: acc["index"])


def shard(rows: DataFrame, levels: dict[str, Column], bits: int, shards: int, ties: list[str]) -> DataFrame:
    """Add ``curve``, ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0) to ``rows``.

    ``levels`` names the quantised coordinates, each below ``2**bits``. Rows are
    ordered by their place on the curve, then by ``ties``, and cut into runs
    whose row counts differ by one at most. The sort splits a crowded cell over
    tasks. The sorted rows are checkpointed, because the row numbers must
    not change when a lost task is run again. Null coordinates count as 0,
    repeated rows keep a slot each, and columns of the added names are replaced.
    """
    coordinates = [F.coalesce(x, F.lit(0)) for x in levels.values()]
    placed = rows.drop("shard", "slot", "_part", "_row", "_before").withColumn("curve", hilbert_index(coordinates, bits))
    order = ["curve", *ties]
    number = F.monotonically_increasing_id()
    placed = (placed.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumns({"_part": F.shiftright(number, ROW_BITS),
                            "_row": number.bitwiseAND((1 << ROW_BITS) - 1)}).checkpoint())
    parts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    total = parts.agg(F.sum("_n")).first()[0] or 0
    # One row per partition, so this window is small.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    rank = F.col("_before") + F.col("_row")
    run = F.floor(rank * shards / F.lit(max(total, 1)))
    return (placed.join(F.broadcast(parts), "_part").withColumn("shard", run.cast("int"))
            .withColumn("slot", rank - F.ceil(F.col("shard") * F.lit(total) / shards)).drop("_part", "_row", "_before"))


def write_shards(rows: DataFrame, path: str) -> None:
    """Write one folder per shard; its files, taken in order, hold the rows in slot order."""
    rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
