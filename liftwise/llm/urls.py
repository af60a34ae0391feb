"""URL filtering with cascades of Bloom filters: exact answers without a join.

A rule is a host and the start of a path, such as ``example.net/en/``. Every
host suffix and path start of a corpus's URLs that could be a rule is a key.
All those keys are known, so a Bloom filter of the listed keys can be made
exact: the keys that pass it wrongly go into a second filter, listed keys that
pass that one wrongly go into a third, and so on until none is left. The first
filter that rejects a key then tells whether it is listed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASHES = 6
BITS_PER_KEY = 12
LEAST_BITS = 1 << 12
MOST_KEYS = 1 << 22  # listed keys in one cascade; with more, the keys are split by hash over several
KEY = "h1 long, h2 long"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands after ``://`` up to the path, with A-Z lower-cased, and the path itself."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url)))
    host = F.coalesce(F.regexp_extract(rest, "^[^/?#]*", 0), F.lit(""))
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    upper = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    return F.translate(host, upper, upper.lower()), F.coalesce(path, F.lit(""))


def rule_keys(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """The keys by which rules could match, longest first and of equals the longer path first.

    ``shapes`` lists the numbers of host labels and of path characters that
    occur together in a rule; no other key can be one.
    """
    labels = F.split(host, r"\.")
    known = F.array(*(F.struct(F.lit(n).alias("n"), F.lit(k).alias("k")) for n, k in shapes))
    fitting = F.filter(known, lambda s: (F.size(labels) >= s["n"]) & (F.length(path) >= s["k"]))
    keys = F.transform(fitting, lambda s: F.struct(s["k"].alias("k"), F.concat(
        F.array_join(F.slice(labels, -s["n"], s["n"]), "."), F.substring(path, F.lit(1), s["k"])).alias("key")))
    sized = F.transform(keys, lambda x: F.struct(F.length(x["key"]).alias("size"), x["k"].alias("k"), x["key"].alias("key")))
    return F.transform(F.sort_array(sized, asc=False), lambda x: x["key"])


def _positions(h1: np.ndarray, h2: np.ndarray, level: int, bits: int) -> Iterator[np.ndarray]:
    """The bits of each key, one array per hash function."""
    for i in range(HASHES):
        mixed = h1 + np.uint64(level * HASHES + i + 1) * (h2 | np.uint64(1))
        yield (mixed ^ mixed >> np.uint64(32)) & np.uint64(bits - 1)


def _passes(h1: np.ndarray, h2: np.ndarray, level: int, words: np.ndarray) -> np.ndarray:
    found = np.ones(len(h1), dtype=bool)
    for at in _positions(h1, h2, level, len(words) * 64):
        found &= (words[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)) != 0
    return found


def _columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return tuple(batch[c].to_numpy(zero_copy_only=False).view(np.uint64) for c in ("h1", "h2"))


def filter_bits(n: int, others: int) -> int:
    """The size of a filter of ``n`` keys that at most ``n / 2`` of ``others`` pass, as a power of two."""
    wrong = min(0.5, n / (2 * max(others, 1)))
    per_key = -HASHES / math.log1p(-(wrong ** (1 / HASHES)))
    return max(LEAST_BITS, 1 << math.ceil(math.log2(n * max(per_key, BITS_PER_KEY))))


class Cascade:
    """Bloom filters that together separate ``listed`` keys from all ``others``, without an error.

    Both are tables of 128-bit key hashes (``h1``, ``h2``). Only filters reach
    the driver and the tasks. A filter is made so large that fewer keys pass it
    wrongly than it holds. Sizes thus follow the listed keys and shrink from
    level to level, however many others there are.
    """

    def __init__(self, listed: DataFrame, others: DataFrame):
        self.levels = []
        broadcast = listed.sparkSession.sparkContext.broadcast
        keys, rest = listed.checkpoint(), others
        n, n_rest = keys.count(), others.count()
        while n:
            self.levels.append(broadcast(self._filter(keys, len(self.levels), filter_bits(n, n_rest))))
            keys, rest = self._wrong(rest, len(self.levels) - 1), keys
            n, n_rest = keys.count(), n

    def _filter(self, keys: DataFrame, level: int, bits: int) -> np.ndarray:
        """The filter's 64-bit words, joined from those that each task sets."""

        def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = np.zeros(bits // 64, dtype=np.uint64)
            for batch in batches:
                for at in _positions(*_columns(batch), level, bits):
                    np.bitwise_or.at(own, at >> np.uint64(6), np.uint64(1) << (at & np.uint64(63)))
            used = np.flatnonzero(own)
            for at in range(0, len(used), 1 << 16):
                part = used[at:at + (1 << 16)]
                yield pa.RecordBatch.from_pydict({"word": part, "bits": own[part].view(np.int64)})

        found = keys.mapInArrow(words, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits"))
        found = found.toArrow()
        out = np.zeros(bits // 64, dtype=np.uint64)
        out[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
        return out

    def _wrong(self, keys: DataFrame, level: int) -> DataFrame:
        """Those of ``keys`` that pass a filter in which they don't belong."""
        words = self.levels[level]

        def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(_passes(*_columns(batch), level, words.value)))

        return keys.mapInArrow(passing, KEY).checkpoint()


def cascades(known: DataFrame, verdict: str, most_keys: int = MOST_KEYS) -> list[list]:
    """The levels of the cascades that tell which keys of ``known`` (h1, h2, verdict) have ``verdict``.

    Their number is a power of two; the lowest bits of ``h1`` tell a key's cascade.
    """
    own = F.col("verdict").eqNullSafe(F.lit(verdict))
    n = 1 << max(0, math.ceil(math.log2(max(known.where(own).count(), 1) / most_keys)))
    parts = [known.where(F.col("h1").bitwiseAND(n - 1) == part) for part in range(n)]
    return [Cascade(p.where(own).select("h1", "h2"), p.where(~own).select("h1", "h2")).levels for p in parts]


def listed(parts: list[list], h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
    """Whether keys are listed, by the levels of ``cascades``: they pass an odd number of filters in a row."""
    out = np.zeros(len(h1), dtype=bool)
    for part, levels in enumerate(parts):
        own = np.flatnonzero(h1 & np.uint64(len(parts) - 1) == np.uint64(part))
        a, b = h1[own], h2[own]
        passed, depth = np.ones(len(own), dtype=bool), np.zeros(len(own), dtype=np.int64)
        for level, words in enumerate(levels):
            passed &= _passes(a, b, level, words.value)
            depth += passed
        out[own] = depth % 2 == 1
    return out


def judge(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (block or allow) to ``pages`` by its column ``url``.

    ``rules`` holds a ``rule`` (host, slash, start of the path) and its
    ``verdict``; one with both verdicts allows. A rule covers its host with all
    subdomains. The longest rule wins, of equally long ones that with the
    longer path; a URL without a rule gets ``otherwise``. A URL that is null or
    has no ``://`` has an empty host and path. Columns of the added names are
    replaced; repeated rows stay.
    """
    rules = rules.where("rule IS NOT NULL").groupBy("rule").agg(F.min("verdict").alias("verdict"))
    rule_host = F.split_part("rule", F.lit("/"), F.lit(1))
    shapes = rules.select(F.size(F.split(rule_host, r"\.")), F.length("rule") - F.length(rule_host)).distinct()
    shapes = sorted(map(tuple, shapes.collect()))
    pages = pages.drop("host", "path", "rule", "verdict", "_keys", "_hit")
    pages = pages.withColumns(dict(zip(("host", "path"), host_and_path(F.col("url")))))
    if not shapes:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise)})
    pages = pages.withColumn("_keys", rule_keys(F.col("host"), F.col("path"), shapes))
    hashes = lambda key: (F.xxhash64(key), F.xxhash64(F.lit(1), key))  # the number changes the second one's seed
    universe = pages.select(F.explode("_keys").alias("rule")).distinct()
    known = universe.join(rules, "rule", "left").select(*hashes(F.col("rule")), "verdict").toDF("h1", "h2", "verdict").checkpoint()
    blocked, allowed = cascades(known, "block"), cascades(known, "allow")

    @F.arrow_udf("int")
    def first_rule(h1: pa.Array, h2: pa.Array) -> pa.Array:
        """The place of a page's first key that is a rule, from 1, negative if that allows; else 0."""
        starts = np.concatenate(([0], np.cumsum(h1.value_lengths().to_numpy())))
        keys = [x.flatten().to_numpy().view(np.uint64) for x in (h1, h2)]
        block, allow = listed(blocked, *keys), listed(allowed, *keys)
        hits = np.flatnonzero(block | allow)
        page, first = np.unique(np.searchsorted(starts, hits, side="right") - 1, return_index=True)
        out = np.zeros(len(h1), dtype=np.int32)
        out[page] = (hits[first] - starts[page] + 1) * np.where(block[hits[first]], 1, -1)
        return pa.array(out)

    each = [F.transform("_keys", lambda k: hashes(k)[0]), F.transform("_keys", lambda k: hashes(k)[1])]
    return (pages.withColumn("_hit", first_rule(*each))
            .withColumn("rule", F.get("_keys", F.abs("_hit") - 1))
            .withColumn("verdict", F.when(F.col("_hit") > 0, "block").when(F.col("_hit") < 0, "allow").otherwise(otherwise))
            .drop("_keys", "_hit"))
