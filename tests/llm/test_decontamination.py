"""Tests for spaced-seed matching against brute-force window comparison. The benchmarks are synthetic."""

from itertools import combinations
from random import Random

import pytest

from millage.llm import decontamination
from millage.llm.decontamination import OverlapRule, find_overlaps, flag_contaminated
from millage.llm.stages import drop_contaminated
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import frame, in_order, rows

BENCHMARK_WORDS = [f"w{index}" for index in range(13)]


def benchmark(spark, records):
    return with_conflicting_columns(frame(spark, "item_id long, text string", records))


def test_matches_with_up_to_two_substitutions_but_not_three(spark):
    cases = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    texts = (
        " ".join(
            "other" if pos in positions else word
            for pos, word in enumerate(BENCHMARK_WORDS)
        )
        for positions in cases
    )
    result_df = flag_contaminated(
        documents(spark, enumerate(texts)),
        benchmark(spark, [(5, " ".join(BENCHMARK_WORDS))]),
    )
    expected_flagged = [
        (True, 13, 0, 5, len(positions), 13)
        for positions in cases
        if len(positions) <= 2
    ]
    assert [row[1:] for row in rows(result_df)] == expected_flagged + [
        (False, 0, None, None, None, 0)
    ] * 286


@pytest.mark.parametrize(
    ("bitmap_bits", "comparisons"), [(6, 1000), (28, 1000), (28, 1), (28, 0)]
)
def test_overlaps_match_brute_force_with_saturated_bitmap_or_hot_seeds(
    spark, monkeypatch, bitmap_bits, comparisons
):
    monkeypatch.setattr(decontamination, "MAX_COMPARISONS", comparisons)
    monkeypatch.setattr(decontamination, "MAX_BITMAP_BITS", bitmap_bits)
    rng = Random(0)
    texts = [rng.choices("ab", k=rng.randrange(60)) for _ in range(30)]
    items = [rng.choices("ab", k=size) for size in (*range(1, 15), 30)]

    expected = {}
    for item_id, item in enumerate(items):
        width, max_mismatches = (
            (13, 2) if len(item) >= 13 else (len(item), len(item) >= 8)
        )
        windows = [item[pos : pos + width] for pos in range(len(item) - width + 1)]
        for doc_id, text in enumerate(texts):
            for start in range(len(text) - width + 1):
                mismatches = min(
                    sum(map(str.__ne__, text[start:], window)) for window in windows
                )
                if mismatches <= max_mismatches:
                    first_item_id, min_mismatches = expected.get(
                        (doc_id, start, start + width), (item_id, mismatches)
                    )
                    expected[doc_id, start, start + width] = (
                        first_item_id,
                        min(min_mismatches, mismatches),
                    )

    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    actual = rows(
        find_overlaps(docs_df, benchmark(spark, enumerate(map(" ".join, items))))
    )
    assert len(actual) > 50 and actual == in_order(
        (*key, *value) for key, value in expected.items()
    )


def test_handles_edge_case_rows_and_flags_reformatted_passage_at_end_of_long_text(
    spark,
):
    leaked_doc = (
        20,
        f"{generate_text(1, 40_000)} “{', '.join(BENCHMARK_WORDS[:6]).upper()} —\n{'  '.join(BENCHMARK_WORDS[6:])}!”",
    )
    items = [
        (None, None),
        (1, ""),
        (2, "One"),
        (4, " ".join(BENCHMARK_WORDS)),
        (3, " ".join(BENCHMARK_WORDS)),
        (3, " ".join(BENCHMARK_WORDS)),
    ]
    result = rows(
        flag_contaminated(
            documents(spark, [*EDGE_CASE_ROWS, leaked_doc, leaked_doc]),
            benchmark(spark, items),
        )
    )
    assert len(result) == len(EDGE_CASE_ROWS) + 2
    assert [row for row in result if row[1]] == [
        (4, True, 1, 0, 2, 0, 1),
        *[(20, True, 13, 40_000, 3, 0, 13)] * 2,
    ]


def test_short_item_matches_with_one_substitution_but_not_two(spark):
    items = {
        size: [f"s{size}{word}" for word in BENCHMARK_WORDS[:size]]
        for size in range(8, 13)
    }
    cases = [
        (size, positions)
        for size in items
        for count in range(3)
        for positions in combinations(range(size), count)
    ]
    texts = (
        " ".join(
            "x" if pos in positions else word for pos, word in enumerate(items[size])
        )
        for size, positions in cases
    )
    benchmark_df = benchmark(
        spark, [(size, " ".join(words)) for size, words in items.items()]
    )
    expected = [
        (n, 0, size, size, len(positions))
        for n, (size, positions) in enumerate(cases)
        if len(positions) <= 1
    ]
    assert (
        rows(find_overlaps(documents(spark, enumerate(texts)), benchmark_df))
        == expected
    )


def test_detects_short_and_cjk_items_with_configurable_min_words(spark):
    items = [
        "Who wrote the novel Salt and Slate?",
        "哪一条河流经过这座城市？",
        "All of these",
        "河",
    ]
    texts = [
        "Quiz: who wrote the novel Salt and Slate",
        "他问：“哪一条河流经过那座城市”。",
        "I like all of these.",
        "Who wrote",
    ]
    docs_df = documents(spark, enumerate(texts))
    benchmark_df = benchmark(spark, enumerate(items))
    results = [
        rows(
            flag_contaminated(docs_df, benchmark_df, min_words=n).select(
                "doc_id", "contaminated"
            )
        )
        for n in (1, 8)
    ]
    assert [
        [doc_id for doc_id, flagged in result if flagged] for result in results
    ] == [[0, 1, 2], [1]]
    assert [
        row[-1] for row in rows(flag_contaminated(docs_df, benchmark_df, min_words=8))
    ] == [7, 11, 3, 0]
    assert rows(drop_contaminated(docs_df, benchmark_df).select("doc_id")) == [
        (2,),
        (3,),
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        rows(
            flag_contaminated(
                documents(spark, []), benchmark(spark, [(1, " ".join(BENCHMARK_WORDS))])
            )
        )
        == []
    )
    assert {
        row[1]
        for row in rows(
            flag_contaminated(documents(spark, EDGE_CASE_ROWS), benchmark(spark, []))
        )
    } == {False}


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        OverlapRule(masks=("111111",))
