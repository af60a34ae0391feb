"""Filter cascades and host verdicts against plain Python on rows that the tests make up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from liftwise.llm import passages, quality, urls


@pytest.mark.parametrize("most_keys, n_cascades", [(urls.MOST_KEYS, 1), (1000, 4)])
def test_cascades_separate_all_keys(spark, monkeypatch, most_keys, n_cascades):
    monkeypatch.setattr(urls, "LEAST_BITS", 64)
    monkeypatch.setattr(urls, "BITS_PER_KEY", 1)  # small filters let more keys pass wrongly, which takes more levels
    verdict = F.when(F.col("id") % 40 == 0, "block").when(F.col("id") % 3 == 0, "allow")
    known = spark.range(120_000).select(F.xxhash64("id").alias("h1"), F.xxhash64(F.lit(1), "id").alias("h2"), verdict.alias("verdict"))
    parts = urls.cascades(known, "block", most_keys)
    assert len(parts) == n_cascades and max(map(len, parts)) >= 3
    rows = known.toPandas()
    found = urls.listed(parts, *(rows[c].to_numpy().view(np.uint64) for c in ("h1", "h2")))
    assert (found == (rows["verdict"] == "block")).all()


def test_filters_follow_the_listed_keys():
    assert urls.filter_bits(1000, 10**11) <= 1000 * 300 and urls.filter_bits(1, 0) == urls.LEAST_BITS


def test_many_rules_and_pages(spark):
    rules = {f"h{i}.org/" + "ab"[i % 2] * (i % 3): "block" if i % 5 else "allow" for i in range(600)}
    pages = [(f"http://{'www.' * (i % 2)}h{i % 900}.org/{'ab'[i % 2] * (i % 4)}",) for i in range(5000)]
    found = urls.judge(spark.createDataFrame(pages, "url string"), spark.createDataFrame(list(rules.items()), "rule string, verdict string"))
    for r in found.collect():
        host, path = r.url.removeprefix("http://").removeprefix("www.").split("/")
        fits = [k for k in rules if k.startswith(host + "/") and f"{host}/{path}".startswith(k)]
        assert (r.rule, r.verdict) == ((fits[0], rules[fits[0]]) if fits else (None, "allow"))


def test_hosts_change_verdicts(spark):
    fine = " ".join(f"word{chr(97 + i)}" for i in range(24))
    symbols = fine + " ###"  # over one symbol in ten words
    hosts = {"good": [fine] * 400 + [symbols], "mixed": [fine] * 30 + [symbols] * 10, "bad": [fine] * 20 + [symbols] * 180, None: [fine, "short"]}
    docs = spark.createDataFrame([(h, t, "x") for h, texts in hosts.items() for t in texts], "source string, text string, _host string")
    kept = {(r.source, r.text): r.kept for r in quality.judge(quality.measure(docs)).distinct().collect()}
    rates = {h: (len(t), sum(x != fine for x in t)) for h, t in hosts.items()}
    each = np.array([bad / n for n, bad in rates.values()])
    within = each.mean() * (1 - each.mean())
    between = max(each.var(ddof=1) - within * np.mean([1 / n for n, _ in rates.values()]), within / 1000, 1e-9)
    strength = max(within / between - 1, 1)
    rate = {h: (bad + each.mean() * strength) / (n + strength) for h, (n, bad) in rates.items()}
    assert kept == {(h, t): t != "short" and rate[h] < 0.5 and (t == fine or rate[h] <= 0.02) for h, texts in hosts.items() for t in set(texts)}
    assert kept["good", symbols] and not kept["mixed", symbols] and not kept["bad", fine]


def test_cutting_passages_keeps_other_columns(spark):
    docs = spark.createDataFrame([(1, "a b c d", "own"), (2, "e", "own")], "doc_id long, text string, _spans string")
    cut = passages.without_passages(docs, spark.createDataFrame([(1, 1, 2)], "doc_id long, start long, n_words long"))
    assert sorted(map(tuple, cut.collect())) == [(1, "a d", "own"), (2, "e", "own")]
