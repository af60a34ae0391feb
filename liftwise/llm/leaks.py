"""Finding benchmark passages in training documents, also where a few words were changed.

Both sides are hashed with spaced seeds: fixed masks over a run of words that
skip some positions, so a changed word there does not matter. Hashes that a
document has in common with an item name a place where both may agree. There
the words are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftwise.llm.words import mix, shared_run, slices, word_hashes

# Word positions that count (1) and that may differ (0).
MASKS = ["1101011011", "1110010111", "1011101101"]
BITMAP_BITS = 1 << 26  # 8 MB, whatever the size of the benchmark
SHARE = 5  # of so many words, one may be changed


def masks_for(length: int) -> set[str]:
    """The masks for an item of ``length`` words, cut to fit a short one."""
    return {m[:length] for m in MASKS} if length else set()


def seed_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """The hash under ``mask`` at each word where it fits."""
    n = len(words) - len(mask) + 1
    total = np.full(max(n, 0), np.uint64(int("1" + mask, 2)))
    for k, counts in enumerate(mask):
        if counts == "1" and n > 0:
            total = total * np.uint64(0x9E3779B97F4A7C15) + words[k:k + n]
    return mix(total)


def _item_seeds(items: DataFrame) -> DataFrame:
    """``seed, item_id, place, mask, words`` for every place of every item."""

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, bounds = word_hashes(batch["text"])
            for item, a, b in zip(batch["item_id"].to_pylist(), bounds[:-1], bounds[1:]):
                for mask in masks_for(b - a):
                    found = seed_hashes(words[a:b], mask).view(np.int64)
                    yield pa.RecordBatch.from_pydict({
                        "seed": found, "item_id": pa.array([item] * len(found), pa.int64()),
                        "place": np.arange(len(found)), "mask": [mask] * len(found)})

    own = items.where("item_id IS NOT NULL").select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    return own.mapInArrow(seeds, "seed long, item_id long, place long, mask string")


def _bitmap(seeds: DataFrame) -> np.ndarray:
    """Which of ``BITMAP_BITS`` hash buckets hold a seed."""
    bucket = F.col("seed").bitwiseAND(BITMAP_BITS - 1)
    words = seeds.groupBy(F.shiftright(bucket, 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(seed & 63 AS int))")).alias("bits")).toArrow()
    out = np.zeros(BITMAP_BITS // 64, dtype=np.int64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return np.unpackbits(out.view(np.uint8), bitorder="little").view(bool)


def _hits(docs: DataFrame, masks: list[str], bitmap: np.ndarray) -> DataFrame:
    """Seeds of documents that fall into a bucket of the bitmap: ``seed, doc_id, at``."""
    packed = docs.sparkSession.sparkContext.broadcast(np.packbits(bitmap, bitorder="little"))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(packed.value, bitorder="little").view(bool)
        for batch in slices(batches):
            words, bounds = word_hashes(batch["text"])
            for mask in masks:
                seeds = seed_hashes(words, mask)
                at = np.flatnonzero(known[seeds & np.uint64(BITMAP_BITS - 1)])
                text = np.searchsorted(bounds, at, side="right") - 1
                inside = at + len(mask) <= bounds[text + 1]
                at, text = at[inside], text[inside]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seeds[at].view(np.int64)), batch["doc_id"].take(pa.array(text)), pa.array(at - bounds[text])],
                    names=["seed", "doc_id", "at"])

    own = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return own.mapInArrow(look, "seed long, doc_id long, at long")


def leaks(docs: DataFrame, items: DataFrame, least: int = 13) -> DataFrame:
    """Find passages of ``items`` (item_id, text) in ``docs`` (doc_id, text).

    Returns ``doc_id, item_id, start, n_words, n_same`` for each document and
    item that share a run of at least ``least`` words, or the whole of a
    shorter item, with at least 80% of them equal. A run starts and ends with an
    equal word. Of several runs the one with most equal words is given;
    ``start`` counts words from 0.

    Upper and lower case of A-Z are the same. Items without words match
    nothing. Rows without an id are left out, since a result could not name
    them; repeated rows count once, and other columns are ignored.
    """
    seeds = _item_seeds(items).checkpoint()
    masks = sorted(r.mask for r in seeds.select("mask").distinct().collect())  # one per mask and short length
    places = (_hits(docs, masks, _bitmap(seeds)).join(seeds, "seed")
              .select("doc_id", "item_id", (F.col("at") - F.col("place")).alias("shift")).distinct())
    texts = items.select("item_id", F.col("text").alias("item_text"))
    pairs = places.groupBy("doc_id", "item_id").agg(F.collect_list("shift").alias("shifts"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, bounds = word_hashes(batch["text"])
            items, edges = word_hashes(batch["item_text"])
            rows = []
            for i, (doc, item, shifts) in enumerate(zip(*(batch[c].to_pylist() for c in ("doc_id", "item_id", "shifts")))):
                text, part = words[bounds[i]:bounds[i + 1]], items[edges[i]:edges[i + 1]]
                for shift in shifts:
                    a, b = max(shift, 0), min(shift + len(part), len(text))
                    same = text[a:b] == part[a - shift:b - shift]
                    start, end = shared_run(same, min(least, len(part) * (SHARE - 1) // SHARE), 1, SHARE - 1)
                    if end:
                        rows.append((doc, item, a + start, end - start, int(same[start:end].sum())))
            names = ["doc_id", "item_id", "start", "n_words", "n_same"]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(5)], names=names)

    found = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(pairs, "doc_id")
             .join(texts, "item_id").select("doc_id", "item_id", "text", "item_text", "shifts")
             .mapInArrow(compare, "doc_id long, item_id long, start long, n_words long, n_same long"))
    run = F.struct("n_same", -F.col("start"), "n_words")
    return found.groupBy("doc_id", "item_id").agg(F.max_by(F.struct("start", "n_words", "n_same"), run).alias("run")).select(
        "doc_id", "item_id", "run.*")
