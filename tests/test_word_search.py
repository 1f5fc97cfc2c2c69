"""Test word search against brute-force BM25 scoring of every query-document pair. All addresses are synthetic."""

import math
from collections import Counter
from itertools import product
from random import Random

import pytest

from millage.operators import word_search
from millage.operators.word_search import find_best_completions, find_best_matches
from millage.plans.search.words import autocomplete_words, match_words
from tests.support import (
    LARGE_DATA_SETTINGS,
    frame,
    rows,
    make_source_df,
    spark_settings,
)


def search(spark, queries, documents, k, **options):
    queries_df = frame(spark, "query_id int, words array<string>", enumerate(queries))
    return rows(
        find_best_matches(
            queries_df,
            frame(spark, "doc int, words array<string>", enumerate(documents)),
            k,
            **options,
        )
    )


def run_autocomplete(spark, queries, documents, k, **options):
    queries_df = frame(
        spark,
        "query_id int, words array<string>, stem string",
        ((i, *q) for i, q in enumerate(queries)),
    )
    documents_df = frame(spark, "doc int, words array<string>", enumerate(documents))
    return rows(find_best_completions(queries_df, documents_df, k, **options))


def brute_force_search(queries, documents, k, length_fn=len):
    non_empty_docs = [words for words in documents if words]
    doc_freq = Counter(word for words in non_empty_docs for word in set(words))
    avg_length = sum(map(length_fn, non_empty_docs)) / len(non_empty_docs)

    def score_term(word, words):
        idf = math.log(
            1 + (len(non_empty_docs) - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5)
        )
        return (
            idf
            * 2.2
            * words.count(word)
            / (words.count(word) + 1.2 * (0.25 + 0.75 * length_fn(words) / avg_length))
        )

    result = []
    for query_id, query_words in enumerate(queries):
        overlaps = (
            (doc, words, set(words or ()) & set(query_words or ()))
            for doc, words in enumerate(documents)
        )
        scores = {
            doc: sum(score_term(word, words) for word in matched)
            for doc, words, matched in overlaps
            if matched
        }
        top_docs = sorted(scores, key=lambda doc: (-round(scores[doc], 6), doc))[:k]
        result += [
            (query_id, rank, doc, pytest.approx(scores[doc]))
            for rank, doc in enumerate(top_docs, 1)
        ]
    return result


def test_words_may_be_missing_repeated_or_out_of_order(spark):
    addresses = [
        "10 Main Street",
        "12 MAIN STREET",
        "10 ELM STREET",
        "10 MAIN STREET EAST",
        " , ",
        None,
    ]
    lots = [
        {"bbl": f"{key}.0", "address": address}
        for key, address in enumerate(addresses, 1)
    ]
    texts = ["Main Street 10", " street,10\tmain MAIN", "elm", "10", "MAINE", None]
    queries = [
        {"query_id": query_id, "text": text} for query_id, text in enumerate(texts)
    ]
    actual = rows(
        match_words(
            make_source_df(spark, "address_queries", queries),
            make_source_df(spark, "lots", lots * 2),
            3,
        )
    )
    top_matches = [
        (1, "1", "10 MAIN STREET"),
        (2, "4", "10 MAIN STREET EAST"),
        (3, "2", "12 MAIN STREET"),
    ]
    expected = [(query_id, *match) for query_id in (0, 1) for match in top_matches] + [
        (2, 1, "3", "10 ELM STREET")
    ]
    assert [row[:4] for row in actual] == expected
    assert actual[-1][-1] == pytest.approx(
        math.log(1 + 3.5 / 1.5) * 2.2 / (1 + 1.2 * (0.25 + 0.75 * 3 / 3.25))
    )


@pytest.mark.parametrize(("k", "short_list"), [(1, 1), (5, 5), (5, 32)])
def test_search_matches_brute_force_with_high_frequency_terms(spark, k, short_list):
    rng = Random(k)
    vocabulary = [f"w{i}" for i in range(40)]

    def sample_words(max_words):
        return rng.choices(
            vocabulary, [1 / rank for rank in range(1, 41)], k=rng.randint(0, max_words)
        )

    documents = [None, *(sample_words(5) for _ in range(1500))]
    queries = [None, ["unknown"], vocabulary, *(sample_words(6) for _ in range(300))]
    with spark_settings(spark, LARGE_DATA_SETTINGS):
        assert search(
            spark, queries, documents, k, short_list=short_list
        ) == brute_force_search(queries, documents, k)


def test_prunes_candidates_even_when_all_query_terms_are_common(spark, monkeypatch):
    candidate_dfs = []
    original_find_candidates = word_search.find_candidates

    def capture_candidates(*args):
        candidate_dfs.append(original_find_candidates(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(word_search, "find_candidates", capture_candidates)
    grid_addresses = [
        [str(number), f"NAME{name}", "STREET"]
        for number, name in product(range(80), range(60))
    ]
    long_street_addresses = [
        [str(number), "DR", "JO", "QUILL", "JR", "STREET"] for number in range(2400)
    ]
    documents = grid_addresses + long_street_addresses
    queries = [
        ["STREET"],
        ["QUILL", "STREET"],
        *(words[::-1] for words in documents[::97]),
    ]
    assert search(spark, queries, documents, 5) == brute_force_search(
        queries, documents, 5
    )
    assert (
        candidate_dfs[0].groupBy("search").count().agg({"count": "max"}).first()[0]
        < len(documents) / 50
    )


def test_autocomplete_handles_partial_last_word_and_abbreviations(spark):
    addresses = [
        "101 MAIN STREET",
        "10 MAIN STREET",
        "10 MAPLE ROAD",
        "10 WEST ELM ST",
        "10 EAST ELM STREET",
        None,
    ]
    lots = [
        {"bbl": str(key), "address": address}
        for key, address in enumerate(addresses, 1)
    ]
    expected_bbls = {
        "street 10 mai": "2",
        "Main St. 10": "2",
        "main st 1": "1",
        "10 map": "3",
        "elm street w. 1": "4",
    }
    queries = [
        {"query_id": i, "text": text}
        for i, text in enumerate([*expected_bbls, "mai zzz", ",,,", "10", None])
    ]
    result_df = autocomplete_words(
        make_source_df(spark, "address_queries", queries),
        make_source_df(spark, "lots", lots * 2),
        1,
    )
    assert rows(result_df.select("query_id", "bbl")) == list(
        enumerate(expected_bbls.values())
    )


def test_autocomplete_matches_brute_force_over_all_prefixes(spark):
    rng = Random(0)

    def generate_word():
        return "".join(rng.choices("aaaé🏠", k=rng.randint(1, 4)))

    def generate_words(max_words):
        return [generate_word() for _ in range(rng.randint(0, max_words))]

    def count_whole_words(terms):
        return sum(not term.endswith("*") for term in terms)

    documents = [generate_words(4) for _ in range(800)]
    queries = [
        (None, "a"),
        (["a"], None),
        (["a"], ""),
        ([], "z"),
        *((generate_words(3), generate_word()) for _ in range(200)),
    ]
    docs_with_prefixes = [
        words + [f"{word[: n + 1]}*" for word in words for n in range(len(word))]
        for words in documents
    ]
    expected = brute_force_search(
        [[*(words or ()), f"{prefix}*"] for words, prefix in queries],
        docs_with_prefixes,
        3,
        count_whole_words,
    )
    with spark_settings(spark, LARGE_DATA_SETTINGS):
        assert run_autocomplete(spark, queries, documents, 3, short_list=3) == expected


def test_documents_are_not_materialized_per_posting_list(spark, monkeypatch):
    row_counts = []

    def track_row_counts(materialize):
        def materialize_and_count(df):
            materialized_df = materialize(df)
            row_counts.append(materialized_df.count())
            return materialized_df

        return materialize_and_count

    for name in ("checkpoint", "store"):
        monkeypatch.setattr(
            word_search, name, track_row_counts(getattr(word_search, name))
        )
    street_names = ["".join(letters) for letters in product("AB", repeat=5)]
    documents = [
        [str(number), name, "STREET"]
        for number, name in product(range(100, 164), street_names)
    ]
    queries = [
        ([number], name[:length])
        for number, name, _ in documents[::33]
        for length in range(1, 6)
    ]
    docs_with_prefixes = [
        [*words, *(f"{words[1][:length]}*" for length in range(1, 6))]
        for words in documents
    ]
    expected = brute_force_search(
        [[*words, f"{prefix}*"] for words, prefix in queries],
        docs_with_prefixes,
        5,
        lambda _: 3,
    )
    assert run_autocomplete(spark, queries, documents, 5) == expected
    assert max(row_counts) <= len(documents)


def test_no_queries_or_no_documents(spark):
    assert (
        run_autocomplete(spark, [], [["a"]], 5)
        == run_autocomplete(spark, [(["a"], "a")], [None], 5)
        == []
    )
    assert search(spark, [], [["a"]], 5) == search(spark, [["a"]], [], 5) == []
