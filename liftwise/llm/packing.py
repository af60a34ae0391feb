"""Packing documents into training sequences by power-of-two decomposition.

A document of n tokens is cut by the binary digits of n: as many pieces of the
longest length as fit, then one piece for each power of two that the rest is
made of. Every piece is a sequence of its own. So no sequence crosses a
document, none needs padding, and sequences of one length form a bucket from
which a trainer draws equal-shaped batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftwise.llm.tokens import byte_encoder
from liftwise.llm.words import slices

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long"


def piece_lengths(n: int, longest: int) -> list[int]:
    """The powers of two, longest first, that add up to ``n``."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << k for k in range(longest.bit_length() - 2, -1, -1) if rest >> k & 1]


def pack(docs: DataFrame, tokenizer: str, end_id: int, longest: int = 2048) -> DataFrame:
    """Cut the whole texts of ``docs`` (doc_id, text) into sequences without padding.

    ``tokenizer`` is a file of byte-level BPE ranks that every executor can read, ``end_id``
    closes each document, and ``longest`` is a power of two. Returns one row
    per sequence: ``doc_id``, ``start`` (the document's tokens before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``
    and ``sequence_id``, unique within the result. The bucket is ``length``.

    A null or empty text is a document of the end token alone. Repeated rows
    are packed each, a null doc_id stays null, and other columns are ignored.
    Nothing is shuffled: a lost task is run again on its own input split.
    """
    if longest & (longest - 1) or longest < 1:
        raise ValueError("longest must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_encoder(tokenizer).ids
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = np.append(encode(text), np.uint32(end_id))
                n, at = len(ids), 0
                for length in piece_lengths(n, longest):
                    rows.append((doc_id, at, length, ids[at:at + length].tobytes(), n))
                    at += length
            columns = [pa.array(c, t) for c, t in zip(
                zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "length", "ids", "doc_tokens"])

    own = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return own.mapInArrow(cut, SCHEMA).withColumn("sequence_id", F.monotonically_increasing_id())


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write packed sequences as Parquet, one folder per length."""
    sequences.write.partitionBy("length").parquet(path)
