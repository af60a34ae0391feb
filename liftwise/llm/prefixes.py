"""The prefix tree of a set of conversations: which openings they share, and what sharing them saves.

A conversation is a key: the fixed-width ids of its turns, in a row. Distinct
keys are sorted over the cluster, and each task builds adaptive radix trees over
stretches of them. A node's children are kept in a layout that fits their number, and
bytes without a branch are compressed into paths. Only bytes at which a turn
ends emit nodes.

The stretches next to each other share the path between them. Every figure of a
node is therefore a sum or minimum over stretches, where each turn is counted as
new in the first stretch that has it. So a stretch can end anywhere, and a
common opening is spread over as many tasks as it takes.
"""

from __future__ import annotations

import hashlib
from bisect import bisect, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftwise.scratch import Scratch
from liftwise.session import attach

TURN = 16  # bytes of a turn id: twelve of a digest, then the number of words, all big-endian
STRETCH = 1 << 20  # bytes of keys per tree, about
WORDS = r"[^\x20\x09-\x0D]+"
FIGURES = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
SCHEMA = ("node binary, parent binary, shared boolean, depth long, conv_id long, parent_conv_id long, "
          + ", ".join(f"{c} long" for c in FIGURES))


class Node:
    """A node of an adaptive radix tree: the bytes that lead on from it without a branch, and its children.

    Up to 16 children stand beside their sorted bytes, up to 48 are found by an
    index of all bytes, and more have one place per byte.
    """

    __slots__ = ("path", "value", "bytes", "children")

    def __init__(self, path: bytes, value: object = None):
        self.path, self.value = path, value
        self.bytes, self.children = bytearray(), []

    def child(self, byte: int) -> Node | None:
        if len(self.children) > 48:
            return self.children[byte]
        at = self.bytes[byte] - 1 if len(self.children) > 16 else self.bytes.find(byte)
        return self.children[at] if at >= 0 else None

    def add(self, byte: int, node: Node) -> None:
        n = len(self.children)
        if n < 16:
            self.children.insert(bisect(self.bytes, byte), node)
            insort(self.bytes, byte)
            return
        if n == 16:
            index = bytearray(256)
            for place, b in enumerate(self.bytes, 1):
                index[b] = place
            self.bytes = index
        if n == 48:
            self.children = [self.children[i - 1] if i else None for i in self.bytes]
        if n >= 48:
            self.children[byte] = node
        else:
            self.children.append(node)
            self.bytes[byte] = n + 1

    def sorted(self) -> list[tuple[int, Node]]:
        """The children with their bytes, in order."""
        if len(self.children) <= 16:
            return list(zip(self.bytes, self.children))
        return [(b, self.child(b)) for b in range(256) if self.child(b)]

    def insert(self, key: bytes, value: object) -> None:
        """Put a value under a key of the tree that starts here."""
        node, at = self, 0
        while True:
            path = node.path
            if not key.startswith(path, at):
                same = next(i for i, b in enumerate(path) if key[at + i:at + i + 1] != path[i:i + 1])
                rest = Node(path[same + 1:], node.value)
                rest.bytes, rest.children = node.bytes, node.children
                node.path, node.value, node.bytes, node.children = path[:same], None, bytearray(), []
                node.add(path[same], rest)
            at += len(node.path)
            if at == len(key):
                node.value = value
                return
            following = node.child(key[at])
            if following is None:
                node.add(key[at], Node(key[at + 1:], value))
                return
            node, at = following, at + 1


def figures(keys: list[tuple[bytes, int, int]], before: bytes | None, after: bytes | None) -> list[list]:
    """The rows (as in ``SCHEMA``) that a stretch of sorted keys adds to the prefix tree.

    ``keys`` are distinct, with the number of conversations and the lowest id of each;
    ``before`` and ``after`` are the keys next to the stretch.
    """
    tree = Node(b"")
    for key, *value in keys:
        tree.insert(key, value)
    rows, key, todo = [], bytearray(), [(tree, 0, None)]
    # Nodes on the way to the present one: row, hash of the prefix, whether it is new, its words, rows of its children.
    way = []

    def close() -> None:
        row, _, new, words, children = way.pop()
        row[9] += (row[6] - new) * words
        for child in children:
            if row[2]:
                child[1] = row[0]
            else:
                child[5] = row[4]
        if way:
            above = way[-1][0]
            above[4] = row[4] if above[4] is None else min(above[4], row[4])
            for i, more in ((6, row[6]), (7, int(new)), (8, row[8]), (9, row[9])):
                above[i] += more
            way[-1][4].append(row)
        rows.append(row)

    while todo:
        node, start, byte = todo.pop()
        while len(way) > start // TURN + 1:
            close()
        del key[start:]
        key += node.path if byte is None else bytes([byte]) + node.path
        while len(way) * TURN <= len(key):
            depth = len(way)
            prefix = bytes(key[:depth * TURN])
            digest = way[-1][1].copy() if way else hashlib.md5()
            digest.update(prefix[-TURN:])
            new = before is None or not before.startswith(prefix)
            shared = not new or (after is not None and after.startswith(prefix))
            way.append(([digest.digest(), None, shared, depth, None, None, 0, 0, 0, 0], digest, new,
                        int.from_bytes(prefix[-4:]), []))
        if node.value:
            row, (n, lowest) = way[-1][0], node.value
            row[4], row[6] = lowest if row[4] is None else min(row[4], lowest), row[6] + n
            row[8] += not node.children and not (len(key) == len(keys[-1][0]) and after is not None
                                                 and key == keys[-1][0] and after.startswith(key))
        todo += [(child, len(key), b) for b, child in reversed(node.sorted())]
    while way:
        close()
    return rows


def conversation_keys(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``key``, the ids of its turns in order, for each conversation."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    words = F.lpad(F.hex(F.regexp_count(text, F.lit(WORDS))), 8, "0")
    turn = F.concat(F.substring(F.md5(F.concat(F.md5(role.cast("binary")), text).cast("binary")), 1, 24), words)
    keys = (turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), "turn", turn.alias("id"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "id")))["id"].alias("ids")))
    if conversations is not None:
        known = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
        keys = known.join(keys, "conv_id", "left")
    return keys.select("conv_id", F.unhex(F.coalesce(F.array_join("ids", ""), F.lit(""))).alias("key"))


def _stretches(batches: Iterator[pa.RecordBatch], edges: dict[int, tuple]) -> Iterator[pa.RecordBatch]:
    """Cut the sorted keys of each part into stretches and return what each adds to the tree."""
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    types = [pa.binary(), pa.binary(), pa.bool_(), *[pa.int64()] * 7]
    keys, size, part, before = [], 0, None, None

    def done(after: bytes | None) -> pa.RecordBatch:
        columns = zip(*figures(keys, before, after))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    for batch in batches:
        for now, *row in zip(*(batch[c].to_pylist() for c in ("part", "key", "n", "lowest"))):
            if keys and (now != part or size > STRETCH):
                yield done(row[0] if now == part else edges[part][1])
                before, keys, size = keys[-1][0], [], 0
            if now != part:
                part, before = now, edges[now][0]
            keys.append(row)
            size += len(row[0])
    if keys:
        yield done(edges[part][1])


def _id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined ids, whose pieces arrive in order."""
    node, digest = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]})

    for batch in batches:
        for now, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
            if now == node:
                digest.update(b",")
            else:
                if digest:
                    yield done()
                node, digest = now, hashlib.sha256()
            digest.update(ids.encode())
    if digest:
        yield done()


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    Returns per opening the smallest ``conv_id`` that starts with it (its members), its ``depth``
    in turns, ``parent_conv_id`` (of the opening one turn shorter), ``n_convs``
    (members), ``n_children`` (openings one turn longer), ``n_leaves`` (the longest openings
    below it, itself if none is longer), ``saved_tokens`` (words that needn't be read again if its
    turns and those below are read once), and ``ends_sha256`` over the ids that end there.
    The opening without turns has depth 0 and no parent.

    Turns are ordered by ``turn``, nulls first, then by content; repeated rows are repeated
    turns. A null role or text counts as empty, and rows without a conv_id are ignored, as are other
    columns. Conversations without turns can be named in ``conversations`` (conv_id). No
    conversation gives no row. A conversation's turn ids, 16 bytes each, must fit into a row.
    """
    spark = turns.sparkSession
    with Scratch(spark) as scratch:
        keys = scratch.table(conversation_keys(turns, conversations))
        distinct = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("lowest"))
        distinct = scratch.table(distinct.repartitionByRange("key").withColumn("part", F.spark_partition_id()))
        # Two keys per partition.
        parts = distinct.groupBy("part").agg(F.min("key").alias("first"), F.max("key").alias("last")).orderBy("part").collect()
        firsts, lasts = [bytes(p["first"]) for p in parts], [bytes(p["last"]) for p in parts]
        edges = dict(zip([p.part for p in parts], zip([None, *lasts], [*firsts[1:], None])))

        ordered = distinct.repartition("part").sortWithinPartitions("part", "key")
        pieces = ordered.mapInArrow(lambda batches: _stretches(batches, edges), SCHEMA)
        nodes = scratch.table(pieces.groupBy("node").agg(
            F.first("parent").alias("parent"), F.bool_or("shared").alias("shared"), F.first("depth").alias("depth"),
            F.min("conv_id").alias("conv_id"), F.min("parent_conv_id").alias("parent_conv_id"),
            *(F.sum(c).alias(c) for c in FIGURES)))
        shared = scratch.table(nodes.where("shared").select(F.col("node").alias("parent"), F.col("conv_id").alias("_lowest")))
        nodes = attach(nodes, shared, ["parent"], materialized=True)

        ids = (keys.groupBy(F.unhex(F.md5("key")).alias("node"), F.shiftright("conv_id", 10).alias("piece"))
               .agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")))
        ends = (ids.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids")
                .mapInArrow(_id_lists, "node binary, ends_sha256 string"))
        none = F.lit(hashlib.sha256().hexdigest())
        return nodes.join(ends, "node", "left").select(
            "conv_id", "depth", F.coalesce("_lowest", "parent_conv_id").alias("parent_conv_id"), *FIGURES,
            F.coalesce("ends_sha256", none).alias("ends_sha256")).checkpoint()
