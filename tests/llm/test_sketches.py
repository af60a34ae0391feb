"""Document fingerprints against whole shingle sets. All texts are made up."""

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from liftwise.llm import sketches
from liftwise.llm.words import shingle_hashes, word_hashes

LOT = random.Random(5)


def prose(n):
    return " ".join("".join(LOT.choices("abcdefgh", k=LOT.randint(2, 7))) for _ in range(n))


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


TEXTS = [None, "", "é", "two words", *(prose(n) for n in (20, 300, 5000, 90, 90)), "日本🙂 " * 50]
TEXTS += TEXTS[-3:] + [TEXTS[6][:2000]]


def check(rows, docs):
    """``docs`` are (doc_id, text) in their order."""
    docs = [(i, t or "") for i, t in docs]
    found = {(r.doc_id, r.n_chars): r for r in rows}
    assert len(rows) == len(docs)
    for (i, text), (_, following) in zip(docs, docs[1:] + docs[:1]):
        row, cut = found[i, len(text)], len(text) // 3
        edited = text[:len(text) - cut] + following[:cut]
        assert row.edited_sha256 == sha256(edited.encode()).hexdigest()
        assert [row.fingerprint, row.edited_fingerprint] == [
            sketches.write(s) for s in sketches.sketches(pa.array([text, edited]))]
        for near, other in ((row.near_edited, edited), (row.near_next, following)):
            own = shingles(text)
            share = len(own & shingles(other)) / len(own) if own else float(not shingles(other))
            # Sets below the least size are kept whole; others are estimated from 32 hashes or more.
            assert near == pytest.approx(share, abs=0 if len(own) < 32 and len(shingles(other)) < 32 else 0.35)


@pytest.mark.parametrize("run", [1, 3, 500])
def test_neighbours_equal_a_sorted_list(documents, monkeypatch, run):
    monkeypatch.setattr(sketches, "RUN", run)
    check(sketches.compare_with_next(documents(TEXTS)).collect(), list(enumerate(TEXTS))[::-1])


def test_odd_tables(spark, documents):
    assert sketches.compare_with_next(documents(TEXTS).limit(0)).count() == 0
    check(sketches.compare_with_next(documents(["only one"])).collect(), [(0, "only one")])
    rows = [(None, "no id"), (4, "same id, b"), (4, "same id, and a"), (9, "x"), (9, "x")]
    found = sketches.compare_with_next(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 5 and {r.near_next for r in found if r.doc_id == 9} == {0.0, 1.0}


def test_containment_of_unequal_texts():
    long = prose(20_000)
    part = " ".join(long.split()[4000:4400])
    one, other, whole = sketches.sketches(pa.array([part, long, long + " " + part]))
    assert sketches.contained(one, other) == 1
    assert sketches.contained(other, one) == pytest.approx(0.02, abs=0.02)
    assert sketches.contained(whole, other) > 0.99


def test_sketches_merge():
    texts = [prose(n) for n in (3, 10, 40, 900)]
    parts = sketches.sketches(pa.array(texts))
    hashes = [shingle_hashes(word_hashes(pa.array([t]))[0], 5) for t in texts]
    for n in range(len(texts) + 1):
        whole = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes[:n]]))
        assert np.array_equal(sketches.merge(parts[:n]), whole[:max(32, (whole < 2**60).sum())])
    assert all(np.array_equal(sketches.read(sketches.write(p)), p) for p in parts)
