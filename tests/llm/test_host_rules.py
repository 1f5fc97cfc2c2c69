"""Tests for document quality rules and host-level filtering. All hosts are synthetic."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from millage.llm.host_rules import (
    compute_host_failure_rates,
    extract_host,
    apply_quality_rules,
    compute_text_metrics,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_native_plan,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import frame, in_order, rows


def measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_brute_force(spark):
    rng = Random(0)
    random_texts = (
        "".join(rng.choices("aab#É    \n\n\r\xa0", k=rng.randrange(90)))
        for _ in range(400)
    )
    records = [
        *EDGE_CASE_ROWS,
        (20, "a a a"),
        (21, "a a a a"),
        *enumerate(random_texts, 100),
    ]
    result_df = apply_quality_rules(
        documents(spark, records), F.lit(None).cast("string")
    )
    metrics_df = result_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert rows(metrics_df) == in_order(
        (doc_id, *measures(text)) for doc_id, text in records
    )
    assert_native_plan(result_df)
    assert_native_plan(
        compute_text_metrics(frame(spark, "text string", [("x",)]).repartition(2))
    )


def test_blocks_high_failure_host_but_not_low_volume_host(spark):
    host_counts = {
        "farm": (80, 20),
        "newcomer": (2, 1),
        None: (9, 1),
        **{f"site{n}": (n % 4, 20) for n in range(60)},
    }
    pages = [
        (None, host and f"https://WWW.{host}.example/page", text)
        for host, (n_failed, n_passed) in host_counts.items()
        for text in [None] * n_failed + [generate_text(0, 60)] * n_passed
    ]
    result_df = apply_quality_rules(
        with_conflicting_columns(
            frame(spark, "doc_id long, url string, text string", pages)
        ),
        extract_host("url"),
    )
    kept_counts = dict(rows(result_df.groupBy("host").agg(F.count_if("kept"))))
    assert kept_counts == {
        host and f"{host}.example": 0 if host == "farm" else n_passed
        for host, (_, n_passed) in host_counts.items()
    }


def test_rule_threshold_boundaries(spark):
    def make_text(n_unique, *extra_words):
        return " ".join([*(f"w{i}" for i in range(n_unique)), *extra_words])

    cases = [
        (make_text(49), ["too_short"]),
        (make_text(50), []),
        (make_text(25, *["x"] * 25), []),
        (make_text(25, *["x"] * 26), ["repetitive"]),
        (make_text(51, "#" * 13), []),
        (make_text(51, "#" * 14), ["full_of_symbols"]),
    ]
    result_df = apply_quality_rules(
        documents(spark, enumerate(text for text, _ in cases)), F.lit("one")
    )
    actual = rows(result_df.select("doc_id", "failed_rules", "kept"))
    assert actual == [
        (doc_id, failed_rules, not failed_rules)
        for doc_id, (_, failed_rules) in enumerate(cases)
    ]


def test_host_failure_rates_recover_beta_prior(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 30, 3000)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    records = [
        (host, ["r"] * int(n < failures[host]))
        for host, size in enumerate(sizes)
        for n in range(size)
    ]
    rates = rows(
        compute_host_failure_rates(
            frame(spark, "host int, failed_rules array<string>", records),
            ["r", "never"],
        )
    )
    assert [row[2] for row in rates] == pytest.approx(
        (failures + 2) / (sizes + 10), abs=0.02
    )
    assert dict(rates[0][3]) == {"r": rates[0][2], "never": 0}


def test_failure_rates_and_kept_flags_match_method_of_moments_reference(spark):
    hosts = {
        "a": (40, 24),
        "b": (30, 3),
        "c": (25, 2),
        "d": (1, 1),
        "e": (50, 9),
        "f": (3, 0),
        "g": (6, 3),
    }
    total_docs, total_failed = (
        sum(column) for column in zip(*hosts.values(), strict=True)
    )
    mean = total_failed / total_docs
    dof = len(hosts) - 1
    chi_square = sum(
        (n_failed - size * mean) ** 2 / (size * mean * (1 - mean))
        for size, n_failed in hosts.values()
    )
    correlation = (chi_square - dof) / (
        sum(size * (1 - size / total_docs) for size, _ in hosts.values()) - dof
    )
    prior_weight = max(2, 1 / correlation - 1)
    rates = {
        host: (n_failed + prior_weight * mean) / (size + prior_weight)
        for host, (size, n_failed) in hosts.items()
    }

    outcomes = [
        (host, n < n_failed)
        for host, (size, n_failed) in hosts.items()
        for n in range(size)
    ]
    records = [
        (n, "short" if failed else generate_text(n, 80), host)
        for n, (host, failed) in enumerate(outcomes)
    ]
    result_df = apply_quality_rules(
        frame(spark, "doc_id long, text string, site string", records), F.col("site")
    )
    expected = [
        (n, pytest.approx(rates[host]), not failed and rates[host] <= 0.5)
        for n, (host, failed) in enumerate(outcomes)
    ]
    assert (
        prior_weight > 2
        and rows(result_df.select("doc_id", "host_failure_rate", "kept")) == expected
    )
    assert [host for host, rate in rates.items() if rate > 0.5] == ["a"]


def test_empty_input_returns_no_rows(spark):
    assert rows(apply_quality_rules(documents(spark, []), F.lit("one"))) == []
