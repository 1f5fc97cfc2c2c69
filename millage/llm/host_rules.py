"""Document quality rules and host blocking based on per-host failure rates.

Raw rates are unreliable for small hosts: 2 failures in 2 documents is weaker evidence than 900 in 1000. Each
host's rate is therefore shrunk toward the global rate using a beta prior, estimated from all hosts by the
method of moments (Kleinman, "Proportions with extraneous variance", 1973).
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millage.llm.expressions import WORD_PATTERN, let
from millage.operators.joins import broadcast_if_small, lookup_join
from millage.sources.scratch import checkpoint

# Each rule is a SQL predicate over the ``compute_text_metrics`` columns that is true when a document fails.
BASE_RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
}
RULES = BASE_RULES | {"full_of_symbols": "4 * n_symbols > n_words"}
MAX_FAILURE_RATE = 0.5

# Bounds on the prior's effective sample size, regardless of the variance between hosts.
_MIN_PRIOR_DOCS, _MAX_PRIOR_DOCS = 2.0, 1e6


class BetaPrior(NamedTuple):
    """The expected failure rate of an unseen host and the prior's effective sample size in documents."""

    mean: float
    docs: float


def extract_host(url: Column) -> Column:
    """Return the URL's lowercase host without the ``www.`` prefix, or null if it has no host."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.|\.$", ""
    )


def apply_quality_rules(
    docs: DataFrame,
    host: Column,
    rules: Mapping[str, str] = RULES,
    max_failure_rate: float = MAX_FAILURE_RATE,
) -> DataFrame:
    """Return each row's text metrics, ``failed_rules``, ``host_failure_rate``, ``host_blocked`` and ``kept``.

    A host is blocked if the smoothed fraction of its documents failing any rule exceeds ``max_failure_rate``.
    A document is kept if it passes every rule and its host is not blocked.

    Null text is treated as empty and fails as too short. Metrics cover the full text, without truncation. Rows
    with a null host are unrelated, so they get no failure rate and are never blocked. Every row is counted and
    returned, including those with null or duplicate ids. Empty input produces empty output.
    """
    metrics = compute_text_metrics(docs.select("doc_id", host.alias("host"), "text"))
    failed_rules = F.array_compact(
        F.array(*(F.when(F.expr(predicate), name) for name, predicate in rules.items()))
    )
    checked_docs = checkpoint(metrics).withColumn("failed_rules", failed_rules)
    rates = compute_host_failure_rates(checked_docs, list(rules)).selectExpr(
        "host", "failure_rate AS host_failure_rate"
    )
    is_blocked = F.coalesce(F.col("host_failure_rate") > max_failure_rate, F.lit(False))
    flagged_docs = lookup_join(
        checked_docs, broadcast_if_small(rates), "host"
    ).withColumn("host_blocked", is_blocked)
    return flagged_docs.withColumn(
        "kept", F.expr("size(failed_rules) = 0 AND NOT host_blocked")
    )


def compute_host_failure_rates(
    checked_docs: DataFrame, rule_names: list[str]
) -> DataFrame:
    """Return ``n_docs``, the smoothed overall ``failure_rate`` and a map of smoothed per-rule rates for each ``host``."""
    conditions = [
        F.size("failed_rules") > 0,
        *(F.array_contains("failed_rules", name) for name in rule_names),
    ]
    hosts = checked_docs.filter("host IS NOT NULL").groupBy("host")
    hosts = checkpoint(
        hosts.agg(
            F.count("*").alias("n_docs"),
            F.array(*map(F.count_if, conditions)).alias("failures"),
        )
    )
    overall_rate, *rule_rates = (
        (F.col("failures")[index] + prior.mean * prior.docs)
        / (F.col("n_docs") + prior.docs)
        for index, prior in enumerate(_estimate_priors(hosts, len(conditions)))
    )
    rates_by_rule = F.map_from_arrays(F.lit(rule_names), F.array(*rule_rates))
    return hosts.select(
        "host",
        "n_docs",
        overall_rate.alias("failure_rate"),
        rates_by_rule.alias("rule_failure_rates"),
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Replace the ``text`` column with text quality metrics.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters in ``#*$%&|<>``),
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words covered by
    any trigram that occurs more than once in the text).
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    metrics = let(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.concat_ws("", words)).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr)))
            .cast("long")
            .alias("n_dup_lines"),
            F.when(F.size(words) > 3, _count_repeated_words(words))
            .otherwise(0)
            .cast("long")
            .alias("n_repeat_words"),
        ),
    )
    return docs.select(
        *(name for name in docs.columns if name != "text"), F.inline(F.array(metrics))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting the trigrams so that duplicates are adjacent."""
    n_trigrams = F.size(words) - 2
    slices = [
        F.slice(words, start, n_trigrams).alias(name)
        for start, name in enumerate("abc", 1)
    ]

    def count_covered_words(trigrams: Column) -> Column:
        def equals_previous(index: Column) -> Column:
            current = trigrams[index]
            previous = trigrams[index - 1]
            return (
                (current.c == previous.c)
                & (current.b == previous.b)
                & (current.a == previous.a)
            )

        repeats = F.filter(F.sequence(F.lit(1), n_trigrams - 1), equals_previous)
        positions = F.transform(
            repeats,
            lambda i: F.array(
                *(trigrams[i - j].at + k for j in (0, 1) for k in range(3))
            ),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    return let(
        F.sort_array(
            F.arrays_zip(*slices, F.sequence(F.lit(1), n_trigrams).alias("at"))
        ),
        count_covered_words,
    )


def _estimate_priors(hosts: DataFrame, n_priors: int) -> list[BetaPrior]:
    """Estimate a beta prior for each entry of ``failures`` from the overdispersion of host failure rates."""
    failure_counts = [F.col("failures")[index] for index in range(n_priors)]
    n_hosts, n_docs, sum_squared_sizes, failure_totals, sums_of_squares = hosts.agg(
        F.count("*"),
        F.sum("n_docs"),
        F.sum(F.pow("n_docs", 2)),
        F.array(*map(F.sum, failure_counts)),
        F.array(
            *(F.sum(F.pow(count, 2) / F.col("n_docs")) for count in failure_counts)
        ),
    ).first()

    def fit_prior(n_failures: int, sum_of_squares: float) -> BetaPrior:
        mean = n_failures / n_docs if n_hosts else 0.0
        # The correlation estimate's denominator is zero if there is only one host, or one document per host.
        denominator = (
            n_docs - sum_squared_sizes / n_docs - (n_hosts - 1) if n_hosts else 0.0
        )
        if denominator < 1e-9 or mean in (0, 1):
            return BetaPrior(mean, _MIN_PRIOR_DOCS)
        correlation = (
            (sum_of_squares - n_docs * mean**2) / (mean * (1 - mean)) - (n_hosts - 1)
        ) / denominator
        return BetaPrior(
            mean,
            max(_MIN_PRIOR_DOCS, 1 / max(correlation, 1 / (_MAX_PRIOR_DOCS + 1)) - 1),
        )

    return list(map(fit_prior, failure_totals, sums_of_squares))
