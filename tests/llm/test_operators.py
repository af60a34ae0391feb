"""Corpus operators against plain Python on small tables with odd rows. All texts are made up."""

import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from liftwise.llm import attribution, fixity, leaks, packing, passages, quality, sharding, urls, wavelet
from liftwise.llm.components import components
from liftwise.llm.tokens import tokenizer_path
from liftwise.llm.words import shared_run

RANKS, WORDS = tokenizer_path("byte_bpe_50k.tiktoken"), tokenizer_path("word_bpe_49k.json")
SPLIT = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, n):
    lot = random.Random(seed)
    return " ".join("".join(lot.choices("abcdefgh", k=lot.randint(2, 7))) for _ in range(n))


BASE = prose(0, 300)
ODD = [None, "", " \n\t", "one", "one", "One two", BASE, BASE, BASE.replace(" ", "\n", 40), BASE.upper() + " more words here",
       prose(1, 90) + " " + prose(2, 60) + " " + prose(3, 80), prose(4, 70) + "\n" + prose(2, 60) + " " + prose(5, 90),
       "é日本 🙂 " * 9, "again and again " * 200, "x" * 50_000, prose(6, 20_000)]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def test_packing_keeps_every_token_once(documents):
    whole = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    rows = packing.pack(documents(ODD), RANKS, end_id=1, longest=64).orderBy("doc_id", "start").collect()
    for i, text in enumerate(ODD):
        own = [r for r in rows if r.doc_id == i]
        ids = [x for r in own for x in np.frombuffer(r.ids, "<u4").tolist()]
        assert ids == whole.encode(text or "", add_special_tokens=False).ids + [1]
        assert all(r.length & (r.length - 1) == 0 and r.length <= 64 and r.length * 4 == len(r.ids) for r in own)
    assert len({r.sequence_id for r in rows}) == len(rows)


def test_hilbert_curve_visits_neighbours(spark):
    for n, bits in ((2, 3), (3, 2)):
        cells = spark.range(1 << n * bits)
        axes = [F.shiftright("id", i * bits).bitwiseAND((1 << bits) - 1) for i in range(n)]
        path = [r[1:] for r in sorted(cells.select(sharding.hilbert_index(axes, bits).alias("h"), *axes).collect())]
        assert len(set(path)) == 1 << n * bits
        assert all(sum(abs(a - b) for a, b in zip(x, y)) == 1 for x, y in zip(path, path[1:]))


def test_shards_differ_by_one_row(documents):
    docs = documents(ODD)
    rows = sharding.shard(docs, {"s": sharding.category_level("source", 3), "l": sharding.category_level("lang", 3)}, 3, 5, ["doc_id"]).collect()
    slots = [sorted(r.slot for r in rows if r["shard"] == k) for k in range(5)]
    assert all(s == list(range(len(s))) for s in slots) and {len(s) for s in slots} <= {3, 4}


def test_wavelet_matrix_answers_from_bits():
    ids = np.random.default_rng(0).integers(0, 300, 5000).astype("<u4")
    matrix = wavelet.WaveletMatrix.build(ids)
    assert np.array_equal(matrix.ids(), ids)
    assert [matrix.token(i) for i in range(0, 5000, 97)] == ids[::97].tolist()
    for token in (0, 7, 299, 300, 100_000):
        places = np.flatnonzero(ids == token).tolist()
        assert matrix.count(token) == len(places)
        assert [matrix.find(token, k) for k in range(len(places))] == places


def test_token_files_round_trip(spark, documents, tmp_path):
    wavelet.write_tokens(documents(ODD), str(tmp_path / "t"), WORDS, end_id=2, shard_tokens=500)
    whole, start = Tokenizer.from_file(WORDS), 0
    for i, r in enumerate(wavelet.read_tokens(spark, str(tmp_path / "t")).orderBy("start").collect()):
        ids = whole.encode(ODD[i] or "", add_special_tokens=False).ids + [2]
        assert (r.doc_id, r.start, r.n_tokens, zlib.crc32(r.ids)) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert wavelet.count_tokens(spark, str(tmp_path / "t"), [2]).first().n >= len(ODD)


def test_records_that_differ_are_found(spark):
    pages = spark.createDataFrame([(i, f"http://a/{i}", prose(i, 200)) for i in range(2500)] + [(2500, None, None)],
                                  "page_id long, url string, html string")
    records = fixity.warc_records(pages)
    other = records.where("record_id != 1200").withColumn("record", F.when(
        F.col("record_id").isin(3, 2499), F.encode(F.lit("lost"), "UTF-8")).otherwise(F.col("record")))
    found = {(r.record_id, r.finding) for r in fixity.audit(records, other).collect()}
    assert found == {(3, "changed"), (2499, "changed"), (1200, "missing")}
    assert fixity.audit(records, records).count() == 0
    assert fixity.audit(records.limit(0), records.limit(0)).count() == 0


def test_leaks_survive_changed_words(spark, documents):
    items = spark.createDataFrame([(i, prose(100 + i, 30)) for i in range(5)] + [(5, "a short item of six words"), (6, ""), (7, None)],
                                  "item_id long, text string")
    words = [prose(100 + i, 30).split() for i in range(5)]
    words[1][9], words[2][4], words[2][20] = "other", "other", "other"
    texts = ODD + [f"{prose(50 + i, 80)}\n{' '.join(w)} {prose(70 + i, 9)}" for i, w in enumerate(words)] + ["see: A short item of six words."[5:-1]]
    found = {(r.doc_id - len(ODD), r.item_id) for r in leaks.leaks(documents(texts), items).collect()}
    assert found == {(i, i) for i in range(6)}


def test_leaks_count_words_beyond_a_changed_one(spark, documents):
    changed = {0: (17, [12]), 1: (16, [5, 11]), 2: (20, [10, 16]), 3: (30, [11, 12, 13, 14])}  # words of an item, and which differ
    items = spark.createDataFrame([(i, prose(200 + i, n)) for i, (n, _) in changed.items()], "item_id long, text string")
    texts = []
    for i, (n, places) in changed.items():
        words = prose(200 + i, n).split()
        for k in places:
            words[k] = "other"
        texts.append(f"{prose(300 + i, 40)} {' '.join(words)} {prose(400 + i, 40)}")
    found = {(r.doc_id, r.item_id, r.start, r.n_words, r.n_same) for r in leaks.leaks(documents(texts), items).collect()}
    assert found == {(i, i, 40, n, n - len(places)) for i, (n, places) in changed.items()}


def test_shared_run_equals_brute_force():
    lot = np.random.default_rng(3)
    for _ in range(300):
        same = lot.random(lot.integers(0, 40)) < 0.75
        runs = [int(same[a:b].sum()) for a in range(len(same)) for b in range(a + 8, len(same) + 1)
                if same[a] and same[b - 1] and 5 * same[a:b].sum() >= 4 * (b - a)]
        start, end = shared_run(same, 8, 1, 4)
        assert same[start:end].sum() == max(runs, default=0)
        assert not end or (end - start >= 8 and same[start] and same[end - 1] and 5 * same[start:end].sum() >= 4 * (end - start))


def test_shared_passages_are_removed_once(documents):
    docs = documents(ODD)
    found = passages.repeated_passages(docs)
    pairs = {(r.doc_id, r.first_doc_id) for r in found.collect()}
    assert {(7, 6), (8, 6), (9, 6), (11, 10)} <= pairs
    assert not {d for d, _ in pairs} & {0, 1, 2, 3, 4, 5, 6, 10, 12, 14, 15}
    left = {r.doc_id: r.text for r in passages.without_passages(docs, found).collect()}
    assert left[10] == ODD[10] and prose(2, 60) not in left[11] and left[11].startswith(prose(4, 60))
    assert left[15] == ODD[15] and 7 not in left or len(left[7]) < 250


def test_repeated_passages_go_whole_and_with_changed_words(documents):
    lot, texts, spans = random.Random(8), [], {}
    for i in range(120):
        n = lot.choice([25, 30, 51, 60, 100])
        passage = prose(1000 + i, n).split()
        before = lot.randrange(40)
        texts.append(f"{prose(2000 + i, 30)} {' '.join(passage)} {prose(3000 + i, 30)}")
        for k in lot.sample(range(10, n - 10), {51: 1, 60: 1, 100: 2}.get(n, 0)):
            passage[k] = "changed"
        spans[120 + i] = (before, n, i)
        texts.append((f"{prose(4000 + i, before)} {' '.join(passage)} {prose(5000 + i, 30)}").strip())
    texts = texts[::2] + texts[1::2]
    found = {r.doc_id: (r.start, r.n_words, r.first_doc_id) for r in passages.repeated_passages(documents(texts)).collect()}
    shared = {}  # a neighbouring word can be equal by chance
    for doc, (start, n, first) in spans.items():
        mine, other = texts[doc].split(), texts[first].split()
        end, a, b = start + n, start, 30
        while a and mine[a - 1] == other[b - 1]:
            a, b = a - 1, b - 1
        while end < len(mine) and mine[end] == other[30 + end - start]:
            end += 1
        shared[doc] = (a, end - a, first)
    assert found == shared


def test_similar_passages_are_one_class(documents):
    texts = []
    for i in range(30):
        for changed in (None, 25, 30, 35, None):
            words = prose(6000 + i, 60).split()
            if changed:
                words[changed] = "changed"
            texts.append(f"{prose(7000 + len(texts), 30)} {' '.join(words)} {prose(8000 + len(texts), 30)}")
    classes = {}
    for r in passages.repeated_passages(documents(texts)).collect():
        classes.setdefault(r.doc_id // 5, []).append(r.class_id)
    assert all(len(ids) == 4 and len(set(ids)) == 1 for ids in classes.values())
    assert len({ids[0] for ids in classes.values()}) == len(classes) == 30


@pytest.mark.parametrize("n", [3, 10, 30])
def test_a_line_repeated_in_one_document_goes(documents, n):
    docs = documents([f"{prose(1, 40)}\n" + f"{prose(2, n)}\n" * 40 + prose(3, 40)])
    left = passages.without_passages(docs, passages.repeated_passages(docs)).first().text.split()
    assert left[:40 + n] == docs.first().text.split()[:40 + n] and left[-40:] == prose(3, 40).split() and len(left) < 80 + 2 * 25 + n


def test_a_repeated_row_stays_once(spark, documents):
    docs = documents([prose(1, 60), prose(2, 60), prose(1, 60)])
    left = corpus_pipeline.one_of_each(spark, docs.unionByName(docs), "")
    assert sorted(r.doc_id for r in left.collect()) == [0, 1]


def test_section_counts_add_up(documents):
    whole = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    rows = attribution.section_tokens(documents(ODD), RANKS).collect()
    for i, text in enumerate(ODD):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.section)
        offsets = whole.encode(text or "", add_special_tokens=False).offsets
        assert sum(r.n_tokens for r in own) == len(offsets)
        if text and text.isascii():
            assert [r.n_tokens for r in own] == [sum(r.start <= a < r.end for a, _ in offsets) for r in own]


def test_url_rules(spark):
    rules = spark.createDataFrame([("net/", "block"), ("a.net/en/", "allow"), ("b.com/x", "block")], "rule string, verdict string")
    want = {"http://A.net/en/1": ("a.net/en/", "allow"), "http://q.a.net/de?x": ("net/", "block"), "http://b.com/xyz#k": ("b.com/x", "block"),
            "http://b.com": (None, "allow"), "http://ab.com/x": (None, "allow"), "no scheme": (None, "allow"), None: (None, "allow")}
    pages = spark.createDataFrame([(u, "old") for u in want] * 2, "url string, host string")
    rows = urls.judge(pages, rules).collect()
    assert len(rows) == 2 * len(want) and all((r.rule, r.verdict) == want[r.url] for r in rows)
    assert urls.judge(pages.limit(0), rules).count() == 0 and urls.judge(pages, rules.limit(0)).where("rule IS NOT NULL").count() == 0


def test_quality_measures_equal_brute_force(documents):
    texts = ODD + ["a b c d e f g h " * 2, "a b c d e f g h i a b c d e f g h", "x\n\nx\n x\nx #$ <"]
    rows = {r.doc_id: r for r in quality.judge(quality.measure(documents(texts))).collect()}
    for i, text in enumerate(texts):
        words = SPLIT.findall(text or "")
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        many = {}
        for w in windows:
            many[w] = many.get(w, 0) + 1
        covered = {k + j for k, w in enumerate(windows) if many[w] > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if SPLIT.search(x)]
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text or "")) and not (r.kept and r.base_failed)


def test_pipeline_takes_odd_and_empty_tables(spark, root, documents):
    for docs in (documents(ODD), documents(ODD).limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            left = stage(spark, docs, f"{root}/sf0.001")
            assert left.columns == docs.columns
            docs = left.checkpoint()
