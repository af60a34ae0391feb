"""Token counts per section of a document, from one encoding of the whole text.

Encoding sections on their own gives other tokens at the seams than a model
will see. So each text is encoded once, and every token's character span is
joined to the sections by interval. A token that crosses a boundary belongs to
the section in which it starts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftwise.llm.tokens import byte_encoder
from liftwise.llm.words import slices, text_bytes

COLUMNS = ["section", "start", "end", "n_tokens", "n_crossing"]


def line_starts(text: np.ndarray) -> np.ndarray:
    """Where sections start if each line, with its line end, is one; ``text`` holds UTF-8 bytes."""
    return np.concatenate(([0], np.flatnonzero(text[:-1] == ord("\n")) + 1))


def count_sections(text: np.ndarray, starts: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """Rows of ``COLUMNS`` for the sections that begin at ``starts`` (in bytes).

    ``widths`` are the bytes of each token. Places are returned in characters.
    """
    token_ends = np.cumsum(widths)
    token_starts = token_ends - widths
    bounds = np.append(starts, len(text))
    upto = np.searchsorted(token_starts, bounds)
    last_end = np.concatenate(([0], token_ends))[upto[1:]]
    characters = np.concatenate(([0], np.cumsum((text & 0xC0) != 0x80)))[bounds]
    return np.stack([np.arange(len(starts)), characters[:-1], characters[1:], np.diff(upto),
                     (last_end > bounds[1:]) & (np.diff(upto) > 0)])


def section_tokens(docs: DataFrame, tokenizer: str, sections=line_starts) -> DataFrame:
    """Count the tokens in each section of the whole texts of ``docs`` (doc_id, text).

    ``tokenizer`` is a file of byte-level BPE ranks that every executor can
    read; ``sections`` gives the byte positions at which a text's sections
    start, the first at 0. Returns ``doc_id``, the ``section`` number, its
    ``start`` and ``end`` in characters, ``n_tokens``, and ``n_crossing``: how
    many of these reach into a later section. A document's counts add up to its tokens.

    A null or empty text has one empty section. Repeated rows are counted each,
    a null doc_id stays null, and other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(tokenizer)
        for batch in slices(batches):
            data, offsets = text_bytes(batch["text"])
            parts = []
            for text, a, b in zip(batch["text"].to_pylist(), offsets[:-1], offsets[1:]):
                parts.append(count_sections(data[a:b], sections(data[a:b]), encoder.widths[encoder.ids(text)]))
            owner = np.repeat(np.arange(len(parts)), [p.shape[1] for p in parts])
            columns = np.concatenate(parts, axis=1)
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(owner)), *map(pa.array, columns)],
                                             names=["doc_id", *COLUMNS])

    own = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return own.mapInArrow(count, "doc_id long, " + ", ".join(f"{c} long" for c in COLUMNS))
