"""Quality rules for documents, judged together with the host that published them.

Each text is measured with plain column expressions. Rule failures are then
counted per host, the host's failure rate is shrunk towards the corpus with a
beta prior fitted to all hosts, and the verdict on the host goes back to its
documents:

- a document that fails a base rule (too short, or too repetitive) goes;
- one that fails a style rule (symbols, repeated lines, odd word lengths) goes
  unless its host hardly ever fails;
- on a host where most documents fail, every document goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8  # a power of two

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns of ``MEASURES`` to ``docs``, replacing columns of those names.

    A null text counts as one without words. All work is per row: nothing is
    shuffled, and a text's own length bounds its arrays.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(whole, r"[ \t-\r]+"), lambda w: w != "")
    lines = F.filter(F.split(whole, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    out = docs.drop("_words", "_lines", "_windows", "_twice", "_starts", *MEASURES)
    out = out.withColumns({"_words": words, "_lines": lines})
    out = out.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_words": F.transform("_words", lambda w: F.xxhash64(w)),
    }).drop("_lines")
    # Hashes of 2, 4 and then 8 words in a row, each from two of the hashes before.
    reach = 1
    while reach < WINDOW:
        out = out.withColumn("_words", F.transform(
            "_words", lambda h, i: F.xxhash64(h, F.get(F.col("_words"), i + reach))))
        reach *= 2
    out = out.withColumn("_windows", F.when(F.col("n_words") > WINDOW, F.slice(
        "_words", F.lit(1), (F.col("n_words") - (WINDOW - 1)).cast("int")))).drop("_words")
    return _add_repeats(out)


def _add_repeats(out: DataFrame) -> DataFrame:
    """Turn the window hashes into the number of words that repeated windows cover."""
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    out = out.withColumn("_twice", F.when(repeats, F.sort_array(F.transform(
        "_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("_windows")
    same = lambda x, k: F.coalesce(F.get(F.col("_twice"), k)["h"] == x["h"], F.lit(False))
    starts = F.transform(F.filter("_twice", lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"])
    out = out.withColumn("_starts", F.sort_array(starts)).drop("_twice")
    covered = F.aggregate(
        F.transform("_starts", lambda at, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get(F.col("_starts"), k + 1) - at, F.lit(WINDOW)))),
        F.lit(0), lambda total, n: total + n)
    return out.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_starts")


def base_failed() -> Column:
    """Too few words, or over 30% of them in repeated stretches."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def style_failed() -> Column:
    """Over one symbol in ten words, over half the lines repeated, or an odd mean word length."""
    return ((10 * F.col("n_symbols") > F.col("n_words"))
            | (2 * F.col("n_dup_lines") > F.col("n_lines"))
            | ~F.col("word_chars").between(2 * F.col("n_words"), 12 * F.col("n_words")))


def host_rates(failures: DataFrame, host: str = "source") -> DataFrame:
    """Failure rate per host, shrunk with a beta prior that is fitted to all hosts.

    ``failures`` has a boolean ``failed`` and the host column. The prior's mean
    is the mean host rate and its strength follows from the spread between
    hosts (method of moments), so a host with few documents stays near the
    corpus and a large one keeps its own rate. Returns ``host`` and
    ``host_rate``; documents without a host count as one host, null.
    """
    hosts = failures.groupBy(F.col(host).alias("host")).agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col("failed").cast("long")).alias("_bad"))
    rate = F.col("_bad") / F.col("_n")
    mean, spread, noise = hosts.agg(F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("_n"))).first()
    mean = mean or 0.0
    within = mean * (1 - mean)
    # True rates differ by what sampling noise doesn't explain.
    between = max((spread or 0.0) - within * (noise or 0.0), within / 1000, 1e-9)
    strength = max(within / between - 1, 1.0)
    return hosts.select("host", ((F.col("_bad") + mean * strength) / (F.col("_n") + strength)).alias("host_rate"))


def judge(measured: DataFrame, host: str = "source", tolerated: float = 0.02, hopeless: float = 0.5) -> DataFrame:
    """Add ``base_failed``, ``host_rate`` and ``kept`` to the output of ``measure``.

    ``tolerated`` is the failure rate up to which a host's style failures are
    forgiven, ``hopeless`` the one from which all its documents are rejected.
    The measured rows are checkpointed, since both the host counts and the
    verdicts read them. Columns of the added names are replaced.
    """
    rows = (measured.drop("base_failed", "host_rate", "kept")
            .withColumns({"base_failed": base_failed(), "_style": style_failed()}).checkpoint())
    other = "_" * (1 + max(map(len, rows.columns)))  # longer than any column's name
    rates = host_rates(rows.withColumn("failed", F.col("base_failed") | F.col("_style")), host).toDF(other, "host_rate")
    out = rows.join(rates, F.col(host).eqNullSafe(F.col(other))).drop(other)
    kept = ~F.col("base_failed") & (F.col("host_rate") < hopeless) & ~(F.col("_style") & (F.col("host_rate") > tolerated))
    return out.withColumn("kept", kept).drop("_style")
