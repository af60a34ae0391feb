"""Fingerprints of documents: threshold-scaled sketches of their word shingles.

A sketch keeps every shingle hash below a fixed fraction of all hashes, so its
size follows the text's. What two texts share is estimated from the hashes
that both sketches would have kept, also when one text is a thousand times longer.
A text with few such hashes keeps its ``LEAST`` lowest ones instead, so that
short texts can be compared too. Either way, the sketch of a union of texts
follows from their sketches alone (``merge``).

As a string, a fingerprint is the base64 form of the hashes in rising order,
each an unsigned 64-bit big-endian integer.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftwise.llm.words import shingle_hashes, slices, word_hashes

SHINGLE = 5  # words
SCALE = 16  # one hash in so many is below the threshold
LEAST = 32  # lowest hashes that are kept in any case
_LIMIT = np.uint64((1 << 64) // SCALE)
RUN = 500  # documents, about, that are walked through in one go
MOST_RUNS = 20_000  # beyond it, runs get longer instead
COLUMNS = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")


def _kept(hashes: np.ndarray) -> np.ndarray:
    """The part of sorted distinct hashes that a sketch keeps."""
    return hashes[:max(LEAST, np.searchsorted(hashes, _LIMIT))]


def sketches(texts: pa.Array) -> list[np.ndarray]:
    """The sketch of each text of a string column; texts without words have an empty one."""
    words, bounds = word_hashes(texts)
    return [_kept(np.unique(shingle_hashes(words[a:b], SHINGLE))) for a, b in zip(bounds[:-1], bounds[1:])]


def merge(parts: Iterable[np.ndarray]) -> np.ndarray:
    """The sketch of all shingles that any of the sketched texts has."""
    return _kept(np.unique(np.concatenate([np.zeros(0, np.uint64), *parts])))


def write(sketch: np.ndarray) -> str:
    """A sketch as a fingerprint string."""
    return base64.b64encode(sketch.astype(">u8").tobytes()).decode()


def read(fingerprint: str) -> np.ndarray:
    """The sketch behind a fingerprint string."""
    return np.frombuffer(base64.b64decode(fingerprint), ">u8").astype(np.uint64)


def contained(one: np.ndarray, other: np.ndarray) -> float:
    """The estimated share of one text's shingles that the other has too, given their sketches.

    Only hashes up to the lower of both limits count: a sketch of fewer than
    ``LEAST`` hashes is complete, any other ends at the threshold or its last
    hash. Two texts without words are alike (1), one without is unlike any other (0).
    """
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    top = min(max(s[-1], _LIMIT - np.uint64(1)) if len(s) >= LEAST else np.uint64(2**64 - 1) for s in (one, other))
    one, other = (s[:np.searchsorted(s, top, "right")] for s in (one, other))
    if not len(one):
        return 0.0
    at = np.minimum(np.searchsorted(other, one), max(len(other) - 1, 0))
    return float(np.mean(other[at] == one)) if len(other) else 0.0


def runs(docs: DataFrame) -> DataFrame:
    """Deal documents into runs of neighbouring ids, each closed by the document that follows it.

    Returns the columns of ``docs`` (doc_id, text) and ``run``, ``borrowed`` (the
    row only closes the run) and ``place``, by which a run is sorted. Ids fall, and
    the highest follows the lowest. Only ids are read to find the cuts.
    """
    place = F.coalesce("doc_id", F.lit(-(1 << 63)))
    n = min(docs.count() // RUN + 1, MOST_RUNS)
    cuts = docs.select(place.cast("double").alias("at")).approxQuantile("at", [i / n for i in range(1, n)], 0.1 / n) if n > 1 else []
    cuts = sorted({-float("inf"), 0.0, float("inf"), *cuts})
    placed = docs.withColumn("place", place).withColumn("_at", place.cast("double"))
    placed = Bucketizer(splits=cuts, inputCol="_at", outputCol="_run").transform(placed)
    placed = placed.select(*docs.columns, F.col("_run").cast("int").alias("run"), "place")
    heads = placed.groupBy("run").agg(F.max("place").alias("place")).collect()  # at most MOST_RUNS
    order = sorted(r.run for r in heads)
    above = dict(zip(order, order[1:] + order[:1]))
    closes = {r.place: above[r.run] for r in heads}
    if not heads:
        return placed.withColumn("borrowed", F.lit(False))
    heads = docs.sparkSession.createDataFrame(list(closes.items()), "place long, closes int")
    both = F.when(F.col("closes").isNull(), F.array("run")).otherwise(F.array("run", "closes"))
    return (placed.join(F.broadcast(heads), "place", "left").select("*", F.posexplode(both).alias("_copy", "_run"))
            .select(*docs.columns, F.col("_run").alias("run"), (F.col("_copy") == 1).alias("borrowed"), "place"))


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint each whole text of ``docs`` (doc_id, text), and see how an edit and another text change it.

    The edited text has its last third, by code points, replaced by the start of the next
    document: the one with the next lower doc_id, or the highest after the
    lowest. Returns per row ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint``, and the share of the text's shingles that the edited
    text (``near_edited``) and the next document (``near_next``) have too.

    A null text counts as empty. A null doc_id comes last and rows with one doc_id
    follow each other by text. A single row is its own next document. Other columns
    are ignored. Texts are shuffled once and streamed in order, so a task
    holds one batch of them, however many documents its run has.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # run, doc_id, text and sketch of the row before
        for batch in slices(batches):
            rows, own = [], sketches(batch["text"])
            for row in zip(*(batch[c].to_pylist() for c in ("run", "borrowed", "doc_id", "text")), own):
                run, borrowed, doc_id, text, sketch = row
                if last and last[0] == run:
                    _, _, previous, whole, base = last
                    cut = len(whole) // 3
                    rows.append((previous, whole, whole[:len(whole) - cut] + text[:cut], base, contained(base, sketch)))
                last = None if borrowed else row
            if rows:
                ids, texts, edited, bases, near = zip(*rows)
                changed = sketches(pa.array(edited, pa.string()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
                     pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]), pa.array(map(write, bases), pa.string()),
                     pa.array(map(write, changed), pa.string()), pa.array(map(contained, bases, changed), pa.float64()),
                     pa.array(near, pa.float64())], names=[c.split()[0] for c in COLUMNS.split(", ")])

    own = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    ordered = runs(own).repartition("run").sortWithinPartitions("run", "borrowed", F.desc("place"), "text")
    return ordered.select("run", "borrowed", "doc_id", "text").mapInArrow(walk, COLUMNS)
