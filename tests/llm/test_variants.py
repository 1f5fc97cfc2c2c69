"""Tests for spelling variant grouping against a brute-force pairwise baseline. All words are synthetic test data."""

from collections import Counter
from itertools import combinations, product
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from millage.llm.automata import MUST_EDIT, iter_accepted_pairs, build_minimal_acceptor
from millage.llm.variants import (
    extract_words,
    count_words,
    group_variants,
    find_near_pairs,
    partition_vocabulary,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import frame, in_order, rows


def make_vocabulary_df(spark, counts):
    return frame(spark, "word string, n long", counts)


def is_one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(map(str.__ne__, a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return len(longer) - len(shorter) == 1 and any(
        longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer))
    )


def expected_groups(counts):
    neighbours = {word: [] for word in counts}
    for a, b in filter(lambda pair: is_one_edit_apart(*pair), combinations(counts, 2)):
        neighbours[a].append(b)
        neighbours[b].append(a)
    top_neighbours = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    parents = {
        word: parent
        for word, parent in top_neighbours.items()
        if counts[parent] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return in_order(
        (
            w,
            parents.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(parents.get(w)),
        )
        for w, n in counts.items()
    )


@given(st.sets(st.text("ab🏠", max_size=5), min_size=1))
def test_acceptor_is_minimal_and_composition_accepts_each_near_pair_once(words):
    acceptor = build_minimal_acceptor(words)
    prefixes = {word[:size] for word in words for size in range(len(word) + 1)}
    suffix_sets = {
        frozenset(word[len(prefix) :] for word in words if word.startswith(prefix))
        for prefix in prefixes
    }
    assert len(acceptor) == len(suffix_sets) + 1

    expected = [
        [a, b] for a, b in combinations(sorted(words), 2) if is_one_edit_apart(a, b)
    ]
    assert sorted(map(sorted, iter_accepted_pairs(acceptor))) == expected
    assert sorted(map(sorted, iter_accepted_pairs(acceptor, MUST_EDIT))) == [
        [a, b] for a, b in expected if a[:1] != b[:1]
    ]


def test_preferred_forms_and_roots_match_hand_computed_values(spark):
    counts = [
        ("color", 40),
        ("colour", 20),
        ("colours", 10),
        ("dolours", 10),
        ("dolour", 11),
        ("xolours", 2),
    ]
    edge_cases = [("xolours", 3), (None, 9), ("colon", None), ("colors", 0)]
    vocabulary_df = with_conflicting_columns(
        frame(spark, "spelling string, n int", counts + edge_cases)
    ).drop("word")
    assert rows(
        group_variants(vocabulary_df.withColumnRenamed("spelling", "word"))
    ) == [
        ("color", None, "color", 40, 1, None),
        ("colour", "color", "color", 20, 3, 40),
        ("colours", "colour", "color", 10, 3, 20),
        ("dolour", None, "dolour", 11, 2, None),
        ("dolours", None, "dolours", 10, 3, None),
        ("xolours", "colours", "color", 5, 2, 10),
    ]


@pytest.mark.parametrize("letters_per_partition", [1, 150, 10**6])
def test_groups_match_brute_force_for_any_partition_size(spark, letters_per_partition):
    rng = Random(0)
    words = {"".join(rng.choices("aaabé🏠", k=rng.randrange(7))) for _ in range(900)}
    counts = {word: rng.choice((3, 3, 6, 7, 12, 50, 400)) for word in sorted(words)}
    counts |= {"z" * size: 2**size for size in range(1, 9)}
    result = group_variants(
        make_vocabulary_df(spark, counts.items()),
        letters_per_partition=letters_per_partition,
    )
    assert rows(result) == expected_groups(counts)


def test_partition_size_is_bounded_with_long_common_prefixes_and_suffixes(spark):
    words = [
        f"{'p' * 40}{''.join(middle)}{'s' * 40}" for middle in product("abcd", repeat=4)
    ]
    partitioned_df = partition_vocabulary(
        make_vocabulary_df(spark, [(word, 3) for word in words]),
        letters_per_partition=2000,
    )
    sizes = [
        size
        for *_, size in rows(partitioned_df.groupBy("prefix", "suffix", "edit").count())
    ]
    assert max(sizes) * 84 <= 2000 and sum(sizes) <= 4 * len(words)


def test_long_words_are_compared_without_truncation(spark):
    long_word = "ab" * 20_000 + "z" * 20_000
    words = [
        long_word,
        long_word[:-1],
        long_word[:30_000] + "x" + long_word[30_001:],
        "x" + long_word + "x",
    ]
    assert (
        find_near_pairs(
            make_vocabulary_df(spark, [(word, 3) for word in words])
        ).count()
        == 2
    )


def test_extracts_and_counts_words_in_edge_case_documents(spark):
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS[:6],
            *[(None, "ÉCOLE École×3 naïve-Naïve's four ĀLPHABET")] * 3,
        ],
    )
    expected = Counter(
        {
            "École": 4,
            "école": 1,
            "École×": 3,
            "naïve": 6,
            "lphabet": 3,
            "words": 1,
            "endoftext": 1,
        }
    )
    assert Counter(word for _, word in rows(extract_words(docs))) == expected
    assert dict(rows(count_words(extract_words(docs)))) == {
        word: n for word, n in expected.items() if n >= 3
    }


def test_empty_input_returns_no_rows(spark):
    assert rows(group_variants(count_words(extract_words(documents(spark, []))))) == []


def test_rejects_min_ratio_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="more frequent"):
        group_variants(make_vocabulary_df(spark, []), min_ratio=1)
