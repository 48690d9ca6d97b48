"""Quality rules for documents and their hosts, using built-in Spark expressions only.

Each document is measured once. Its failures are added up per host, the host's failure rate
is shrunk towards the corpus by a beta prior fitted to all hosts, and documents of hosts
that mostly fail are rejected with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


def without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def repeated_words(words: str, runs: str) -> Column:
    """Words that lie in a three-word window found twice or more in the text.

    ``runs`` names the array of (hash, position) of all windows, sorted, so equal windows are
    neighbours. Each repeated window adds the words that the one before it did not cover.
    """
    def again(run: Column, at: Column) -> Column:
        before, after = F.get(F.col(runs), at - 1), F.get(F.col(runs), at + 1)
        return F.coalesce(run["hash"] == before["hash"], F.lit(False)) | F.coalesce(
            run["hash"] == after["hash"], F.lit(False))

    starts = F.array_sort(F.transform(F.filter(runs, again), lambda run: run["at"]))
    seen = F.struct(F.lit(0).alias("total"), F.lit(-3).alias("last"))
    return F.aggregate(starts, seen, lambda s, at: F.struct(
        (s["total"] + F.least(F.lit(3), at - s["last"])).alias("total"), at.alias("last")), lambda s: s["total"])


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add word, symbol and repetition counts of the whole text (NULL counts as empty).

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_marks``
    (exclamation marks), ``n_lines`` (lines with a word), ``n_dup_lines`` (such lines equal to
    an earlier one) and ``n_repeat_words``, all long.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: without(line, SPACES) != "")
    split = docs.withColumn("_words", F.filter(F.split(whole, r"[ \t-\r]+"), lambda w: w != ""))
    window = F.transform(
        F.sequence(F.lit(0), F.size("_words") - 3),
        lambda at: F.struct(F.xxhash64(F.get("_words", at), F.get("_words", at + 1), F.get("_words", at + 2))
                            .alias("hash"), at.alias("at")))
    runs = split.withColumn("_runs", F.when(F.size("_words") >= 3, F.sort_array(window)))
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(without(whole, SPACES)),
        "n_symbols": F.length(whole) - F.length(without(whole, SYMBOLS)),
        "n_marks": F.length(whole) - F.length(without(whole, "!")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.coalesce(repeated_words("_words", "_runs"), F.lit(0)),
    }
    return runs.withColumns({name: value.cast("long") for name, value in counts.items()}).drop("_words", "_runs")


def base_failed() -> Column:
    """Too short, or more than half of the words in repeated passages."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def marked_up() -> Column:
    """Symbol debris or shouting: over 0.3 symbols or over 0.5 exclamation marks a word."""
    return (10 * F.col("n_symbols") > 3 * F.col("n_words")) | (2 * F.col("n_marks") > F.col("n_words"))


def host_rates(measured: DataFrame, host: str) -> DataFrame:
    """Per host: documents, failures, and the failure rate shrunk by an empirical beta prior.

    The prior has the mean and variance of all hosts' rates (method of moments), so a host with
    few documents is judged mostly by the corpus and a large one by its own record. NULL is a
    host of its own.
    """
    hosts = measured.groupBy(F.col(host).alias("_host")).agg(
        F.count(F.lit(1)).alias("documents"), F.sum(F.col("failed").cast("long")).alias("failures"))
    rate = F.col("failures") / F.col("documents")
    prior = hosts.agg((F.sum("failures") / F.sum("documents")).alias("mean"),
                      F.coalesce(F.var_pop(rate), F.lit(0.0)).alias("variance"))
    # Equal rates everywhere would make the prior infinitely strong; a floor keeps it finite.
    strength = F.greatest(
        F.col("mean") * (1 - F.col("mean")) / F.greatest(F.col("variance"), F.lit(1e-6)) - 1, F.lit(1.0))
    return hosts.join(F.broadcast(prior.select("mean", strength.alias("strength")))).withColumn(
        "rate", (F.col("failures") + F.col("mean") * F.col("strength")) / (F.col("documents") + F.col("strength")))


def judge(measured: DataFrame, host: str = "source", worst_rate: float = 0.5) -> DataFrame:
    """Add ``base_failed``, ``host_rejected`` and ``kept`` to documents that ``measure`` has counted.

    A document is kept if it passes the length, repetition and mark-up rules and its host's
    shrunk failure rate is at most ``worst_rate``. Empty and NULL texts fail; repeated rows are
    judged alike; an empty table gives an empty result. Columns of the input that share a name
    with an added one are replaced. The input is read twice, once for the hosts' rates, so
    pass stored measures where they are at hand.
    """
    ruled = measured.withColumn("base_failed", base_failed()).withColumn("failed", F.col("base_failed") | marked_up())
    rejected = (host_rates(ruled, host).where(F.col("rate") > worst_rate)
                .select("_host", F.lit(True).alias("host_rejected")))
    judged = ruled.drop("host_rejected").join(rejected, F.col(host).eqNullSafe(F.col("_host")), "left").drop("_host")
    return (judged.withColumn("host_rejected", F.coalesce("host_rejected", F.lit(False)))
            .withColumn("kept", ~F.col("failed") & ~F.col("host_rejected")).drop("failed"))
