"""Quality rules judged per document and per host.

A document breaking a rule is dropped. Beyond that, failures are counted per
host, each host's failure rate is shrunk towards the rate of all hosts with a
beta prior fitted to them, and documents of hosts with a high rate are dropped
too: what such a host still gets past the rules is rarely worth keeping, while
a host with few documents is not condemned by one bad page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.llm.measures import text_measures
from jobmart.llm.storage import stored

MAX_HOST_RATE = 0.5


def base_failed() -> Column:
    """Under 20 words, or more than 30% of the words in runs that repeat."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def rule_failures() -> dict[str, Column]:
    """Name of each rule and whether a document with measure columns breaks it."""
    return {
        "short": F.col("n_words") < 20,
        "repeats": 100 * F.col("n_repeat_words") > 30 * F.col("n_words"),
        "symbols": 10 * F.col("n_symbols") > F.col("n_words"),
        "echoes": 4 * F.col("n_echo_words") > F.col("n_words"),
        "lines": 2 * F.col("n_dup_lines") > F.col("n_lines"),
    }


def beta_prior(hosts: DataFrame, failures: str, documents: str = "n_docs") -> tuple[float, float]:
    """Beta parameters (a, b) fitted by moments to the failure rates of all hosts.

    With one host, or rates that vary no more than chance explains, the prior
    is strong (hosts share one rate); with hosts either all bad or all good it
    is weak. Without documents it is uniform.
    """
    x, n = F.col(failures), F.col(documents)
    total, failed, squares, spread, count = hosts.agg(
        F.sum(n), F.sum(x), F.sum(n * n), F.sum(x * x / n), F.count(F.lit(1))
    ).first()
    if not total:
        return 1.0, 1.0
    rate = (failed + 0.5) / (total + 1.0)
    excess = (spread - rate * (2 * failed - rate * total)) / (rate * (1 - rate)) - (count - 1)
    room = total - squares / total - (count - 1)
    correlation = min(0.999, max(1e-4, excess / room if room > 0 else 0.0))
    strength = 1 / correlation - 1
    return rate * strength, (1 - rate) * strength


def host_verdicts(measured: DataFrame, host_col: str, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Per host: documents, shrunk failure rate of each rule, and whether the host is rejected."""
    rules = list(rule_failures())
    hosts = measured.groupBy(host_col).agg(
        F.count(F.lit(1)).alias("n_docs"),
        *[F.sum(F.col(f"{rule}_failed").cast("bigint")).alias(rule) for rule in rules],
    )
    hosts = stored(hosts)
    rates = []
    for rule in rules:
        a, b = beta_prior(hosts, rule)
        rates.append(((F.col(rule) + a) / (F.col("n_docs") + a + b)).alias(f"{rule}_rate"))
    rated = hosts.select(host_col, F.col("n_docs").alias("host_docs"), *rates)
    worst = F.greatest(*[F.col(f"{rule}_rate") for rule in rules])
    return rated.withColumn("host_rejected", worst > max_rate)


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                    max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """One row per document: id, host, counts, rule failures, host rates and ``kept``.

    Other columns of ``docs`` are left out, so they cannot clash. Repeated rows
    are judged and counted each. A null or empty text has no words and fails
    the length rule; documents with a null host form one host. An empty table
    gives an empty result.
    """
    measured = docs.select(id_col, host_col, text_measures(text_col).alias("measures")).select(
        id_col, host_col, "measures.*")
    measured = stored(measured.select(
        "*", base_failed().alias("base_failed"),
        *[failed.alias(f"{rule}_failed") for rule, failed in rule_failures().items()],
    ))
    hosts = host_verdicts(measured, host_col, max_rate).withColumnRenamed(host_col, "__host")
    broken = F.greatest(*[F.col(f"{rule}_failed") for rule in rule_failures()])
    return (measured.join(hosts, F.col(host_col).eqNullSafe(F.col("__host")), "left").drop("__host")
            .withColumn("kept", ~F.col("base_failed") & ~broken & ~F.col("host_rejected")))
