"""Fixity audit of archived records: Merkle trees over offset ranges find where replicas differ.

Each record is hashed. A leaf of the tree covers a fixed range of an archive
file's offsets and hashes the records that start there, in order; each level
above joins ``FAN`` ranges, up to one root per archive. Two replicas are compared from the
roots down, and only below ranges that differ, until the damaged records are left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAF_BYTES = 1 << 16
FAN = 16


def warc_records(pages: DataFrame, per_archive: int = 1000) -> DataFrame:
    """Lay out ``pages`` (page_id, url, html) as WARC resource records.

    Returns ``archive, offset, record_id, record`` with the record's bytes. An
    archive holds ``per_archive`` neighbouring page ids; ``offset`` is the
    record's first byte. Null addresses and pages are written as empty.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    body = F.encode(text("html"), "UTF-8")
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), text("page_id"),
                    F.lit(">\r\nWARC-Target-URI: "), text("url"), F.lit("\r\nContent-Length: "),
                    F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    rows = pages.select(F.floor(F.col("page_id") / per_archive).alias("archive"), F.col("page_id").alias("record_id"),
                        F.concat(F.encode(head, "UTF-8"), body, F.encode(F.lit("\r\n\r\n"), "UTF-8")).alias("record"))
    before = Window.partitionBy("archive").orderBy("record_id", "_length").rowsBetween(Window.unboundedPreceding, -1)
    sized = rows.withColumn("_length", F.octet_length("record").cast("long"))
    return sized.select("archive", F.coalesce(F.sum("_length").over(before), F.lit(0)).alias("offset"), "record_id", "record")


def digests(records: DataFrame) -> DataFrame:
    """``archive, offset, record_id, length, digest`` of each record; a null record hashes as empty."""
    record = F.coalesce(F.col("record"), F.encode(F.lit(""), "UTF-8"))
    return records.where("archive IS NOT NULL AND offset IS NOT NULL").select(
        "archive", F.col("offset").cast("long"), "record_id", F.octet_length(record).cast("long").alias("length"),
        F.sha2(record, 256).alias("digest"))


def _ranges(nodes: DataFrame, place: Column) -> DataFrame:
    """One node per range: the hash over what lies in it, in order.

    A range holds ``FAN`` nodes, or as many records as fit in ``LEAF_BYTES``, so the lists are short.
    """
    inside = F.sort_array(F.collect_set(F.struct(F.col("place"), F.col("digest"))))
    joined = F.array_join(F.transform(inside, lambda x: F.concat_ws(":", x["place"].cast("string"), x["digest"])), ",")
    return nodes.groupBy("archive", place.alias("range")).agg(F.sha2(joined, 256).alias("digest")).withColumnRenamed("range", "place")


def tree(records: DataFrame) -> list[DataFrame]:
    """The levels of the Merkle trees of ``records`` (from ``digests``), leaves first: ``archive, place, digest``."""
    top = records.agg(F.max("offset")).first()[0] or 0
    levels = [_ranges(records.withColumnRenamed("offset", "place"), F.floor(F.col("place") / LEAF_BYTES)).checkpoint()]
    reach = LEAF_BYTES
    while reach <= top:
        levels.append(_ranges(levels[-1], F.floor(F.col("place") / FAN)).checkpoint())
        reach *= FAN
    return levels


def _differing(one: DataFrame, other: DataFrame) -> DataFrame:
    """``archive, place`` of nodes that are not the same in both."""
    both = one.alias("x").join(other.alias("y"), ["archive", "place"], "full")
    return both.where(~F.col("x.digest").eqNullSafe(F.col("y.digest"))).select("archive", "place")


def audit(one: DataFrame, other: DataFrame) -> DataFrame:
    """Locate the records in which two replicas differ.

    Both are record tables (archive, offset, record_id, record). Returns
    ``archive, offset, record_id, finding, length, other_length`` for each record that is
    ``changed``, ``missing`` in the other replica, or ``extra`` there. Identical replicas give no row.

    Records without an archive or offset can't be placed and are left out.
    Repeated rows count once. Several records at one offset are hashed
    together, and each that lacks an equal one in the other replica is reported.
    """
    one, other = (digests(r).distinct().checkpoint() for r in (one, other))
    trees = [tree(one), tree(other)]
    # The longer replica has more levels: compare from the highest that both have.
    levels = list(zip(*trees))
    wrong = _differing(*levels[-1])
    for pair in reversed(levels[:-1]):
        inside = [nodes.withColumn("_up", F.floor(F.col("place") / FAN)).join(
            wrong.toDF("archive", "_up"), ["archive", "_up"], "left_semi").drop("_up") for nodes in pair]
        wrong = _differing(*inside)
    inside = [r.withColumn("_up", F.floor(F.col("offset") / LEAF_BYTES)).join(
        wrong.toDF("archive", "_up"), ["archive", "_up"], "left_semi").drop("_up") for r in (one, other)]
    x, y = inside[0].alias("x"), inside[1].alias("y")
    same_place = (F.col("x.archive") == F.col("y.archive")) & (F.col("x.offset") == F.col("y.offset"))
    either = lambda c: F.coalesce(f"x.{c}", f"y.{c}").alias(c)
    finding = F.when(F.col("y.digest").isNull(), "missing").when(F.col("x.digest").isNull(), "extra").otherwise("changed")
    return (x.join(y, same_place, "full").where(~F.col("x.digest").eqNullSafe(F.col("y.digest")))
            .select(either("archive"), either("offset"), either("record_id"), finding.alias("finding"),
                    F.col("x.length").alias("length"), F.col("y.length").alias("other_length")))
