"""Token-id files that answer questions without being unpacked: one wavelet matrix per shard.

A wavelet matrix stores the ids of a shard bit by bit, the highest first. After
each bit-plane the tokens are regrouped, zeros before ones, and with running
counts of ones it gives the token at a place, a token's count and its k-th
occurrence in one step per plane. Each shard is one compressed Parquet file
that also lists its documents, so any Hadoop file system can hold it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liftwise.llm.tokens import encoder
from liftwise.llm.words import slices

ENCODED_BYTES = 8 << 20  # of text encoded at once: the more, the fewer words are looked up again
FILE_SCHEMA = ("part long, shard long, n_tokens long, doc_ids array<long>, lengths array<long>, "
               "zeros array<long>, planes array<binary>")


def _narrowest(bits: int) -> str:
    """The NumPy type for ids of so many bits."""
    return "<u2" if bits <= 16 else "<u4"


@dataclass
class WaveletMatrix:
    """``planes``: packed bits, highest bit first; ``zeros``: how many tokens have a 0 there."""

    size: int
    zeros: list[int]
    planes: list[bytes]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        zeros, planes, size = [], [], int(ids.max(initial=1)).bit_length()
        ids = ids.astype(_narrowest(size))
        for k in reversed(range(size)):
            bit = (ids & ids.dtype.type(1 << k)) != 0
            planes.append(np.packbits(bit, bitorder="little").tobytes())
            ones = np.compress(bit, ids)  # several times as fast as ids[bit]
            zeros.append(len(ids) - len(ones))
            ids = np.concatenate((np.compress(~bit, ids), ones))
        return cls(len(ids), zeros, planes)

    def _bits(self, level: int) -> np.ndarray:
        packed = np.frombuffer(self.planes[level], dtype=np.uint8)
        return np.unpackbits(packed, count=self.size, bitorder="little").astype(bool)

    def ids(self) -> np.ndarray:
        """All tokens in order, rebuilt from the last plane to the first."""
        ids = np.zeros(self.size, dtype=_narrowest(len(self.planes)))
        for k, level in enumerate(reversed(range(len(self.planes)))):
            bit, above = self._bits(level), np.empty_like(ids)
            above[np.flatnonzero(~bit)] = ids[:self.zeros[level]]
            above[np.flatnonzero(bit)] = ids[self.zeros[level]:] | ids.dtype.type(1 << k)
            ids = above
        return ids.astype("<u4")

    @cached_property
    def _ones(self) -> list[np.ndarray]:
        """Ones before each byte of each plane."""
        counts = [np.bitwise_count(np.frombuffer(p, dtype=np.uint8)) for p in self.planes]
        return [np.concatenate(([0], np.cumsum(c, dtype=np.int64))) for c in counts]

    def _rank(self, level: int, at: int) -> int:
        """Ones among the first ``at`` bits of a plane."""
        byte, rest = divmod(at, 8)
        inside = self.planes[level][byte] & ((1 << rest) - 1) if rest else 0
        return int(self._ones[level][byte]) + inside.bit_count()

    def token(self, at: int) -> int:
        """The token at position ``at``."""
        value = 0
        for level, zeros in enumerate(self.zeros):
            bit = self.planes[level][at >> 3] >> (at & 7) & 1
            ones = self._rank(level, at)
            at = zeros + ones if bit else at - ones
            value = value << 1 | bit
        return value

    def _range(self, token: int) -> tuple[int, int]:
        """Where all copies of ``token`` lie after the last plane."""
        a, b = 0, self.size if token < 1 << len(self.planes) else 0
        for level, zeros in enumerate(self.zeros):
            ones = self._rank(level, a), self._rank(level, b)
            a, b = ((zeros + ones[0], zeros + ones[1]) if token >> (len(self.planes) - 1 - level) & 1
                    else (a - ones[0], b - ones[1]))
        return a, b

    def count(self, token: int) -> int:
        """How often ``token`` occurs."""
        a, b = self._range(token)
        return b - a

    def find(self, token: int, k: int) -> int:
        """The position of the ``k``-th occurrence (from 0) of ``token``."""
        a, b = self._range(token)
        if not 0 <= k < b - a:
            raise IndexError(f"token {token} occurs {b - a} times")
        at = a + k
        for level in reversed(range(len(self.planes))):
            at = self._select(level, at)
        return at

    def _select(self, level: int, at: int) -> int:
        """Where in a plane the token was that stands at ``at`` after regrouping."""
        ones, bit = self._ones[level], at >= self.zeros[level]
        k = at - self.zeros[level] if bit else at
        before = ones if bit else np.arange(len(ones)) * 8 - ones
        byte = int(np.searchsorted(before, k, side="right")) - 1
        k -= int(before[byte])
        for i in range(8):
            if (self.planes[level][byte] >> i & 1) == bit:
                if not k:
                    return byte * 8 + i
                k -= 1
        raise IndexError(at)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, shard_tokens: int = 2_000_000) -> None:
    """Encode the whole texts of ``docs`` (doc_id, text) and write them in doc_id order.

    Each text is followed by ``end_id``; a null text is empty. A shard is closed
    once it holds ``shard_tokens`` tokens, so only a longer document makes a
    longer shard. Rows that share a doc_id are ordered by text, null ids come
    first, and other columns are ignored. An empty table gives an empty folder.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, number = encoder(tokenizer).encode, TaskContext.get().partitionId(), 0
        doc_ids, ids, held = [], [], 0

        def close() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(ids), dtype="<u4"))
            row = {"part": part, "shard": number, "n_tokens": matrix.size, "doc_ids": doc_ids,
                   "lengths": [len(x) // 4 for x in ids], "zeros": matrix.zeros, "planes": matrix.planes}
            kinds = [pa.int64()] * 3 + [pa.list_(pa.int64())] * 3 + [pa.list_(pa.binary())]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), kinds)], names=list(row))

        for batch in slices(batches, limit=ENCODED_BYTES):
            for doc_id, text_ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"])):
                doc_ids.append(doc_id)
                ids.append(text_ids + end)
                held += len(text_ids) // 4 + 1
                if held >= shard_tokens:
                    yield close()
                    doc_ids, ids, held, number = [], [], 0, number + 1
        if ids:
            yield close()

    own = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    (own.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(shards, FILE_SCHEMA)
     .write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path))


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards in ``path`` with ``first``, the number of tokens in all shards before each."""
    shards = spark.read.schema(FILE_SCHEMA).parquet(path)
    # One small row per shard: cheap to add up in order.
    sizes = shards.select("part", "shard", "n_tokens")
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("part", "shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first"))
    return shards.join(first, ["part", "shard"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Decode the files: ``doc_id, start, n_tokens, ids`` per document, ``start`` over all shards."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch[name][i] for name in batch.schema.names}
                matrix = WaveletMatrix(row["n_tokens"].as_py(), row["zeros"].as_py(), row["planes"].as_py())
                lengths = row["lengths"].values.to_numpy()
                cuts = np.concatenate(([0], np.cumsum(lengths)))
                data = pa.py_buffer(matrix.ids())
                ids = pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(cuts * 4), data])
                yield pa.RecordBatch.from_arrays(
                    [row["doc_ids"].values, pa.array(cuts[:-1] + row["first"].as_py()), pa.array(lengths),
                     ids.cast(pa.binary())], names=["doc_id", "start", "n_tokens", "ids"])

    return read_shards(spark, path).mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def count_tokens(spark: SparkSession, path: str, tokens: list[int]) -> DataFrame:
    """How often each of ``tokens`` occurs, from the bit-planes alone."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, zeros, planes in zip(*(batch[c].to_pylist() for c in ("n_tokens", "zeros", "planes"))):
                matrix = WaveletMatrix(size, zeros, planes)
                yield pa.RecordBatch.from_pydict({"token": tokens, "n": [matrix.count(t) for t in tokens]})

    shards = spark.read.schema(FILE_SCHEMA).parquet(path).select("n_tokens", "zeros", "planes")
    return shards.mapInArrow(counts, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
