"""Alignment of two tokenizers over the same texts.

Both encodings cover a text's bytes without gaps. Wherever a token of each ends
at the same byte, the text can be cut, and the tokens between two cuts form a
group: the smallest stretch that either tokenizer can stand in for the other.
Tokens of one group are linked. Over a corpus, the ids linked in most documents
tell which token of one vocabulary corresponds to which of the other, for
example to carry embeddings over.

Groups are found for many documents at once by interval coalescing: all tokens
are sorted by start, and a group breaks where a start reaches the furthest end so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from liftwise.llm.tokens import byte_encoder
from liftwise.llm.words import slices
from liftwise.session import attach

AT_ONCE = 1 << 17  # bytes of text that are aligned together
LINKS = "array<struct<a:int,b:int,times:int>>"
SCHEMA = f"doc_id long, n_a long, n_b long, n_groups long, groups string, links {LINKS}"


class PieceEncoder:
    """Encodes texts by a sentencepiece model; ``pieces`` holds each id's bytes, with blanks for U+2581."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.pieces = [bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
                       for i, name in enumerate(names)]
        self.widths = np.array([len(p) for p in self.pieces])

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """Each text's ids, or none if their bytes aren't a blank and the text."""
        found = self.model.encode(texts, num_threads=1)
        return [np.array(ids if b"".join(map(self.pieces.__getitem__, ids)) == b" " + text.encode() else [], dtype=np.int64)
                for text, ids in zip(texts, found)]


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The process's encoder for a model file, kept between batches."""
    return PieceEncoder(path)


@lru_cache(maxsize=2)
def _printed(n: int) -> np.ndarray:
    """The ids below ``n`` as text, followed by what separates tokens, sides and groups."""
    return np.array([[f"{i}{mark}" for i in range(n)] for mark in ",|;"], dtype=object)


def coalesce(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token of both sides, given their widths in bytes. Both cover the same bytes."""
    ends = np.concatenate((np.cumsum(a), np.cumsum(b)))
    starts = ends - np.concatenate((a, b))
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    breaks = np.concatenate(([0], starts[order][1:] >= reach[:-1]))[:len(order)]
    groups = np.empty(len(order), dtype=np.int64)
    groups[order] = np.cumsum(breaks)
    return groups[:len(a)], groups[len(a):]


def _tally(keys: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and how often each occurs."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))[:len(keys)])
    if not len(first):
        return keys, keys
    return keys[first], (np.diff(np.append(first, len(keys))) if times is None else np.add.reduceat(times[order], first))


def linked(groups: tuple[np.ndarray, np.ndarray], ids: tuple[np.ndarray, np.ndarray], owner: np.ndarray,
           size: int) -> tuple[np.ndarray, ...]:
    """Distinct linked id pairs of each document: its number, both ids, and how many token pairs they stand for.

    ``owner`` maps groups to documents, ``size`` is above every id. Repeated ids of a
    group are counted before they are paired, so a long repetitive stretch stays small.
    """
    (a, times_a), (b, times_b) = (_tally(g * size + i) for g, i in zip(groups, ids))
    first, last = (np.searchsorted(b // size, a // size, side) for side in ("left", "right"))
    n = last - first
    left = np.repeat(np.arange(len(a)), n)
    right = np.arange(len(left)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)
    pairs, times = _tally((owner[a[left] // size] * size + a[left] % size) * size + b[right] % size, times_a[left] * times_b[right])
    return pairs // size // size, pairs // size % size, pairs % size, times


def align(docs: DataFrame, ranks: str, pieces: str) -> DataFrame:
    """Align two encodings of each whole text of ``docs`` (doc_id, text), a blank set before it.

    ``ranks`` is a file of byte-level BPE ranks (side a), ``pieces`` a
    sentencepiece model (side b); every executor must be able to read them.
    Names of special tokens inside texts are plain text. Returns per row
    ``doc_id``, the tokens of each side, the number of groups, the ``groups``
    written as ``a1,a2|b1;a3|b2``, and the distinct ``links`` with the token pairs behind each.

    Null and empty texts, and texts that one side doesn't give back byte by
    byte, have no tokens. Repeated rows are aligned each, a null doc_id stays
    null, and other columns are ignored.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, two = byte_encoder(ranks), piece_encoder(pieces)
        size = max(len(one.widths), len(two.widths))
        for batch in slices(batches, limit=AT_ONCE):
            texts = batch["text"].fill_null("").to_pylist()
            b = [ids if text else ids[:0] for text, ids in zip(texts, two.ids(texts))]
            a = [one.coder.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64) if len(ids) else ids
                 for text, ids in zip(texts, b)]
            n_a, n_b = np.array([len(x) for x in a]), np.array([len(x) for x in b])
            a, b = np.concatenate(a), np.concatenate(b)
            in_a, in_b = coalesce(one.widths[a], two.widths[b])
            owner = np.repeat(np.arange(len(texts)), n_a)[np.searchsorted(in_a, np.arange(in_a[-1] + 1 if len(a) else 0))]

            place = np.concatenate((2 * in_a, 2 * in_b + 1))
            order = np.argsort(place, kind="stable")
            place = np.append(place[order], -2)
            mark = np.where(place[1:] == place[:-1], 0, np.where(place[1:] >> 1 == place[:-1] >> 1, 1, 2))
            words = _printed(size)[mark, np.concatenate((a, b))[order]].tolist()
            cuts = np.cumsum(np.concatenate(([0], n_a + n_b))).tolist()
            groups = ["".join(words[i:j])[:-1] for i, j in zip(cuts[:-1], cuts[1:])]

            doc, *links = linked((in_a, in_b), (a, b), owner, size)
            links = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in links], names=["a", "b", "times"])
            bounds = pa.array(np.searchsorted(doc, np.arange(len(texts) + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_a), pa.array(n_b), pa.array(np.bincount(owner, minlength=len(texts))),
                 pa.array(groups, pa.string()), pa.ListArray.from_arrays(bounds, links)],
                names=["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    own = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return own.mapInArrow(work, SCHEMA)


def link_counts(aligned: DataFrame) -> DataFrame:
    """In how many rows of ``aligned`` each id pair is linked: ``a, b, n_docs``, and whether no other b has more (``best``)."""
    counts = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_docs"))
    most = counts.groupBy("a").agg(F.max("n_docs").alias("most"))
    return counts.join(most, "a").select("a", "b", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))


def agreement(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """How usual each document's links are in the corpus.

    ``aligned`` is a stored table of ``align``'s columns with a unique ``row``,
    ``counts`` that of its ``link_counts``; it is broadcast only if it is small enough.
    Returns ``row``, its ``n_links`` (token pairs), ``n_best`` (those whose b
    is linked to their a in most documents, ties included) and ``count_sum``
    (documents with the same id pair, summed over the token pairs). Rows
    without links have zeros. A row's links stay in its task until they are summed up.
    """
    links = attach(aligned.select("row", F.inline_outer("links")), counts, ["a", "b"], materialized=True)
    total = {"n_links": F.col("times"), "n_best": F.when(F.col("best"), F.col("times")), "count_sum": F.col("times") * F.col("n_docs")}
    return links.groupBy("row").agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(k) for k, c in total.items()))
