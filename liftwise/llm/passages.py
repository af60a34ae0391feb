"""Removal of passages that several documents share, by MinHash of paragraphs.

Shared passages start and end anywhere, so every run of some 20 words counts as
a paragraph. Its MinHash is the lowest hash of its word shingles. Neighbours
mostly have the same one, so a text has few. The search runs in three steps:

1. Neighbouring paragraphs with one MinHash form a stretch. Those whose value
   occurs nowhere else are dropped. Equal stretches are compared at the first
   of them, in the order of documents.
2. Where different stretches have one MinHash, the paragraphs in the first of
   each are looked up one by one, and compared at the first place likewise.
3. From there both texts are followed word by word in both directions, past
   changed words, to where they stop agreeing. This whole stretch is judged by
   its Jaccard similarity.
4. A passage and the copy that it passed the test with are linked by their
   MinHash values. The connected components of all links are the classes.

Paragraphs are so short that each passage similar enough has an unchanged one
(see ``paragraph_shingles``). None is missed by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftwise.llm.components import components
from liftwise.llm.words import shared_run, shingle_hashes, slices, stretch_hashes, text_bytes, word_hashes, word_starts
from liftwise.scratch import Scratch

LENGTH = 25  # words in the shortest passage
SHINGLE = 5
INNER = LENGTH - SHINGLE + 1  # shingles in the shortest passage
CHANGED = 4  # equal words that make up for a changed one when two texts are followed
APART = 40  # texts have parted when they are so far behind, counted like that


def paragraph_shingles(percent: int) -> int:
    """How many shingles in a row any two passages of ``percent`` similarity share at least.

    ``m`` changed words part a passage in ``m + 1`` and cost up to ``SHINGLE``
    shingles on either side, which the equal ones must outweigh.
    """
    fewest = (max(INNER - SHINGLE * m, -(-2 * SHINGLE * m * percent // (100 - percent))) for m in range(INNER))
    return min(-(-n // (m + 1)) for m, n in enumerate(fewest))


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (such as the minimum) over each run of ``width`` neighbours, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def _stretches(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, at, key, print``: runs of paragraphs of ``width`` shingles with one MinHash, ``key``.

    ``at`` is the first word and ``print`` is equal for equal stretches.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, bounds = word_hashes(batch["text"])
            counts, parts = np.zeros(len(batch), np.int64), [np.zeros((3, 0), np.uint64)]
            for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                if b - a >= LENGTH:
                    shingles = shingle_hashes(words[a:b], SHINGLE)
                    lowest = _sliding(shingles, width, np.minimum)
                    # In a repeated line the same lowest shingle comes again: each one has its stretch.
                    left = (lowest[1:] != lowest[:-1]) | (shingles[:len(lowest) - 1] == lowest[:-1])
                    at = np.flatnonzero(np.concatenate(([True], left)))
                    ends = np.append(at[1:], len(lowest)) + width - 1
                    counts[i] = len(at)
                    parts.append(np.stack([at.astype(np.uint64), lowest[at], stretch_hashes(shingles, at, ends)]))
            columns = np.concatenate(parts, axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(np.repeat(np.arange(len(batch)), counts))), *map(pa.array, columns)],
                                             names=["doc_id", "at", "key", "print"])

    return docs.mapInArrow(cut, "doc_id long, at long, key long, print long")


def _paragraphs(texts: DataFrame, width: int) -> DataFrame:
    """``print, doc_id, at`` (in words) of the paragraphs of ``texts`` (doc_id, text, keys) whose MinHash is in ``keys``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, bounds = word_hashes(batch["text"])
            found, prints = [], []
            for a, b, keys in zip(bounds[:-1], bounds[1:], batch["keys"]):
                shingles = shingle_hashes(words[a:b], SHINGLE)
                lowest = _sliding(shingles, width, np.minimum)
                keys = np.sort(keys.values.to_numpy().view(np.uint64))
                at = np.flatnonzero(keys[np.minimum(np.searchsorted(keys, lowest), len(keys) - 1)] == lowest)
                found.append(at)
                prints.append(stretch_hashes(shingles, at, at + width))
            owner = pa.array(np.repeat(np.arange(len(found)), [len(x) for x in found]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(prints).view(np.int64)), batch["doc_id"].take(owner), pa.array(np.concatenate(found))],
                names=["print", "doc_id", "at"])

    return texts.mapInArrow(cut, "print long, doc_id long, at long")


def _copies(rows: DataFrame, width: int) -> DataFrame:
    """``doc_id, at, first_doc_id, there`` for ``rows`` (print, doc_id, at) that aren't the first with their print."""
    place = F.struct("doc_id", "at")
    firsts = (rows.groupBy("print").agg(F.min(place).alias("first"), F.max(place).alias("_last"))
              .where("first < _last").drop("_last"))
    elsewhere = (F.col("doc_id") != F.col("first.doc_id")) | (F.col("at") >= F.col("first.at") + LENGTH)
    # Copies that overlap alike in both texts lead to the same passage: one of them is enough.
    alike = [F.col("doc_id"), F.col("first.doc_id").alias("first_doc_id"), (F.col("at") - F.col("first.at")).alias("_shift"),
             F.floor(F.col("at") / width).alias("_part")]
    return (rows.join(firsts, "print").where(elsewhere).groupBy(*alike).agg(F.min("at").alias("at"))
            .select("doc_id", "at", "first_doc_id", (F.col("at") - F.col("_shift")).alias("there")))


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """For how many words from their start two texts agree, past changed words that enough equal ones follow."""
    longest, size = min(len(a), len(b)), 64
    while True:
        size = min(size * 4, longest)
        gain = np.cumsum(np.where(a[:size] == b[:size], 1, -CHANGED))
        parted = np.flatnonzero(np.maximum.accumulate(gain) - gain > APART)
        if len(parted) or size == longest:
            gain = gain[:parted[0]] if len(parted) else gain
            return int(gain.argmax()) + 1 if len(gain) and gain.max() > 0 else 0


def common_passages(text: np.ndarray, other: np.ndarray, places: list[tuple[int, int]], percent: int) -> list[tuple[int, int, int, int]]:
    """Start, end, MinHash and the copy's MinHash of the passages of ``text`` (word hashes) that ``other`` has too.

    ``places`` are pairs of words, one in each text, at which equal paragraphs start.
    Where rows repeat a doc_id, a place can be that of another text, so all is compared.
    """
    out, reach, followed = [], 0, {}
    for at, there in sorted(places):
        shift = at - there
        if at + LENGTH <= reach or at < followed.get(shift, 0) or at > len(text) or there > len(other):
            continue
        followed[shift] = at + _agreeing(text[at:], other[there:])
        parts = [(at - _agreeing(text[:at][::-1], other[:there][::-1]), followed[shift])]
        while parts:
            a, b = parts.pop()
            if b - a < LENGTH:
                continue
            same = _sliding(text[a:b] == other[a - shift:b - shift], SHINGLE, np.logical_and)
            first, last = shared_run(same, INNER, 100 - percent, 2 * percent)
            if last:
                start, end = a + first, a + last + SHINGLE - 1
                own, copy = (int(shingle_hashes(x, SHINGLE).min().view(np.int64)) for x in (text[start:end], other[start - shift:end - shift]))
                out.append((start, end, own, copy))
                reach = max(reach, out[-1][1])
                parts += [(a, a + first), (out[-1][1], b)]
    return out


def _compared(pairs: DataFrame, percent: int) -> DataFrame:
    """The common passages of ``pairs`` (doc_id, text, first_doc_id, first_text, places)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The other text can be far longer than the one that repeats a part of it.
        for batch in slices(slices(batches), "first_text"):
            (words, bounds), (others, edges) = word_hashes(batch["text"]), word_hashes(batch["first_text"])
            rows = []
            for i, (doc, first, places) in enumerate(zip(batch["doc_id"].to_pylist(), batch["first_doc_id"].to_pylist(), batch["places"])):
                at, there = (places.values.field(k).to_numpy().tolist() for k in range(2))
                found = common_passages(words[bounds[i]:bounds[i + 1]], others[edges[i]:edges[i + 1]], list(zip(at, there)), percent)
                rows += [(doc, a, b - a, key, copy, first) for a, b, key, copy in found]
            names = ["doc_id", "start", "n_words", "key", "copy_key", "first_doc_id"]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(6)], names=names)

    return pairs.mapInArrow(compare, "doc_id long, start long, n_words long, key long, copy_key long, first_doc_id long")


def _classed(found: DataFrame) -> DataFrame:
    """``found`` with ``class_id`` in place of its keys: the smallest key that links lead to."""
    classes = components(found.select("key", "copy_key"))
    return found.join(classes, F.col("key") == F.col("node"), "left").select(
        "doc_id", "start", "n_words", F.coalesce("component", "key").alias("class_id"), "first_doc_id")


def repeated_passages(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Find the passages of ``docs`` (doc_id, text) that repeat one that stands earlier.

    Returns ``doc_id, start, n_words, class_id, first_doc_id``, one row per
    passage to remove: it covers ``n_words`` words from word ``start``, to where
    it stops agreeing with ``first_doc_id``. Passages that touch are one row,
    which names the first one's copy. ``class_id`` is the same for passages that
    are similar, be it by way of other ones: the lowest MinHash of them all.
    Earlier means in a smaller doc_id, or further up.

    A passage has 25 words or more, and its shingles are at least ``percent``
    (50 to 99) similar to those of the copy. Words may be changed in it; where
    one was added or left out, the parts before and after count on their own.

    Rows without a doc_id are left out, rows that repeat one are read as copies
    of one document, and other columns are ignored.
    """
    width = paragraph_shingles(percent)
    own = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    with Scratch(docs.sparkSession) as scratch:
        every = scratch.table(_stretches(own, width))
        shared = (every.groupBy("key").agg(F.count(F.lit(1)).alias("n"), (F.min("print") < F.max("print")).alias("differ"))
                  .where("n > 1").drop("n"))
        rows = scratch.table(every.join(shared, "key"))
        differing = rows.where("differ").groupBy("print").agg(F.min_by(F.struct("doc_id", "key"), F.struct("doc_id", "at")).alias("first"))
        wanted = differing.groupBy("first.doc_id").agg(F.collect_set("first.key").alias("keys"))
        single = scratch.table(_paragraphs(own.join(wanted, "doc_id"), width))
        places = _copies(rows, width).unionByName(_copies(single, width)).groupBy("doc_id", "first_doc_id").agg(
            F.collect_list(F.struct("at", "there")).alias("places"))
        texts = own.select(F.col("doc_id").alias("first_doc_id"), F.col("text").alias("first_text"))
        pairs = own.join(scratch.table(places), "doc_id").join(texts, "first_doc_id")
        return _joined(_classed(scratch.table(_compared(pairs, percent)))).checkpoint()


def _joined(found: DataFrame) -> DataFrame:
    """Join the passages of a document that overlap or touch."""
    by_start = Window.partitionBy("doc_id").orderBy("start", "n_words", "first_doc_id", "class_id")
    before = by_start.rowsBetween(Window.unboundedPreceding, -1)
    apart = F.coalesce(F.col("start") > F.max(F.col("start") + F.col("n_words")).over(before), F.lit(True))
    numbered = found.withColumn("_apart", apart.cast("int")).withColumn("_passage", F.sum("_apart").over(by_start))
    named = F.min(F.struct("start", "first_doc_id", "class_id"))
    return numbered.groupBy("doc_id", "_passage").agg(
        named.alias("_first"), (F.max(F.col("start") + F.col("n_words")) - F.min("start")).alias("n_words")).select(
        "doc_id", "_first.start", "n_words", "_first.class_id", "_first.first_doc_id")


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the words of ``passages`` (doc_id, start, n_words) cut out of ``text``.

    A document of which no word is left goes; one that had none before stays.
    """

    @F.arrow_udf("string")
    def cut(text: pa.Array, found: pa.Array) -> pa.Array:
        data, offsets = text_bytes(text)
        starts = word_starts(data, offsets)
        bounds = np.searchsorted(starts, offsets)
        out = []
        for i, spans in enumerate(found.to_pylist()):
            at, kept = offsets[i], []
            words = np.append(starts[bounds[i]:bounds[i + 1]], offsets[i + 1])
            for span in sorted(spans, key=lambda s: s["start"]):
                kept.append(data[at:words[min(span["start"], len(words) - 1)]].tobytes())
                at = max(at, words[min(span["start"] + span["n_words"], len(words) - 1)])
            kept.append(data[at:offsets[i + 1]].tobytes())
            out.append(b"".join(kept).decode())
        return pa.array(out, pa.string())

    found = "_" * (1 + max(map(len, docs.columns)))  # longer than any column's name
    joined = docs.join(passages.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n_words")).alias(found)), "doc_id", "left")
    changed = joined.where(F.col(found).isNotNull()).withColumn("text", cut("text", found)).where(F.btrim("text", F.lit(" \t\n\x0b\f\r")) != "")
    return changed.unionByName(joined.where(F.col(found).isNull())).select(docs.columns)
