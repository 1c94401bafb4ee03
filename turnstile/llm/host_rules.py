"""Quality rules for documents and for the hosts they come from, in Spark expressions only.

A document fails by its own text: too few words, or too much of it said twice.
Failures are summed up by host. A host's rate of failures is shrunk towards
the rate of all hosts by a beta prior fitted to the hosts themselves, so that a
few bad pages do not condemn a small host. Documents of a host whose shrunken
rate is too high are rejected as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.staging import broadcast_if_small, written

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_HOST_FAILURES = 0.5

_SPACE = r" \t\n\x0B\f\r"
_SYMBOLS = "#*$%&|<>"


def _with_rules(rows: DataFrame, text: Column) -> DataFrame:
    """Add ``_rules``, a struct of the counts that the rules look at."""
    body = F.coalesce(text.cast("string"), F.lit(""))
    rows = rows.withColumn("_words", F.filter(F.split(body, f"[{_SPACE}]+"), lambda w: w != ""))
    n = F.size("_words")
    windows = F.when(n < 3, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.greatest(n - 3, F.lit(0))),
        lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2))))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    rows = rows.withColumns({
        "_windows": windows, "_lines": lines, "_n": n.cast("bigint"),
        "_chars": F.aggregate("_words", F.lit(0).cast("bigint"), lambda total, w: total + F.char_length(w)),
        "_symbols": (F.char_length(body) - F.char_length(F.translate(body, _SYMBOLS, ""))).cast("bigint")})
    # Windows in order of their hashes, equal ones side by side, each with its position.
    rows = rows.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    twice = F.filter(F.transform("_sorted", lambda w, k: F.when(
        w["h"].eqNullSafe(F.get("_sorted", k - 1)["h"]) | w["h"].eqNullSafe(F.get("_sorted", k + 1)["h"]), w["i"])),
        lambda i: i.isNotNull())
    rows = rows.withColumn("_repeated", F.sort_array(twice))
    # Each repeated window covers the words up to the next one's start, three at most.
    covered = F.aggregate("_repeated", F.struct(F.lit(-3).alias("at"), F.lit(0).cast("bigint").alias("n")),
                          lambda s, i: F.struct(i.alias("at"), (s["n"] + F.least(F.lit(3), i - s["at"])).alias("n")))
    return rows.withColumn("_rules", F.struct(
        F.col("_n").alias("n_words"), F.col("_chars").alias("word_chars"), F.col("_symbols").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.coalesce(covered["n"], F.lit(0)).alias("n_repeat_words")))


def host_verdicts(hosts: DataFrame) -> DataFrame:
    """Shrunken failure rate of each host, from columns ``host``, ``documents`` and ``failures``.

    The prior has the mean of all documents; its weight in documents comes from
    how much more the hosts' rates vary than chance alone would make them.
    """
    rate, n = F.col("failures") / F.col("documents"), F.col("documents")
    mean = F.sum("failures") / F.sum(n)
    totals = hosts.agg(mean.alias("mean"), F.sum(n).alias("all"), F.sum(n * n).alias("squares"), F.count("*").alias("hosts"),
                       F.sum(n * rate * rate).alias("spread"))
    chance = F.col("mean") * (1 - F.col("mean"))
    between = F.try_divide(F.col("spread") - F.col("all") * F.col("mean") * F.col("mean") - (F.col("hosts") - 1) * chance,
                           F.col("all") - F.try_divide(F.col("squares"), F.col("all")))
    # Hosts that vary no more than chance are taken as alike: the prior weighs as much as all documents.
    weight = F.when(between > 0, F.greatest(F.try_divide(chance, between) - 1, F.lit(1.0))).otherwise(F.col("all"))
    prior = totals.select(F.col("mean"), F.least(F.coalesce(weight, F.col("all")), F.col("all")).alias("weight"))
    return hosts.join(F.broadcast(prior)).select(  # one row
        "host", ((F.col("failures") + F.col("mean") * F.col("weight")) / (n + F.col("weight"))).alias("failure_rate"))


def judge_documents(documents: DataFrame, host: str = "source", text: str = "text",
                    max_host_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """Counts and verdicts for every document: columns ``row`` (a struct of all input columns), ``rules``,
    ``failed``, ``host_failure_rate`` and ``kept``.

    A null text has no words and fails. Documents of a null host share one
    host. Every row is judged, repeated ones too; an empty table gives no rows.
    """
    rows = documents.select(F.struct("*").alias("_row"), F.col(host).alias("_host"), F.col(text).alias("_text"))
    judged = _with_rules(rows, F.col("_text")).select("_row", "_host", "_rules")
    failed = (F.col("_rules.n_words") < MIN_WORDS) | (
        100 * F.col("_rules.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("_rules.n_words"))
    judged = written(judged.withColumn("_failed", failed), "rules")
    hosts = judged.groupBy(F.col("_host").alias("host")).agg(
        F.count("*").alias("documents"), F.count_if("_failed").alias("failures"))
    verdicts = broadcast_if_small(written(host_verdicts(hosts), "hosts"))
    return judged.join(verdicts, F.col("_host").eqNullSafe(F.col("host")), "left").select(
        F.col("_row").alias("row"), F.col("_rules").alias("rules"), F.col("_failed").alias("failed"),
        F.col("failure_rate").alias("host_failure_rate"),
        (~F.col("_failed") & (F.col("failure_rate") <= max_host_failures)).alias("kept"))


def judge_corpus(spark, root: str) -> DataFrame:
    """Word and repetition counts and the verdict of every document under ``root``."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    # Only the key travels with the counts; the text is read once.
    narrow = documents.select("doc_id", "source", "text")
    return judge_documents(narrow).select(
        "row.doc_id", "rules.*", F.col("failed").alias("base_failed"), "kept", "host_failure_rate")
