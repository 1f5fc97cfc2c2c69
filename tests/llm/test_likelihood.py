"""Tests for lattice likelihoods, checked against brute-force enumeration of segmentations."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millage.llm.lattice import Lattices, make_vocabulary, read_vocabulary
from millage.llm.likelihood import score_documents
from millage.llm.queries import SCORING_VOCABULARY
from millage.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    split_lowercase_words,
    generate_text,
)
from tests.support import LARGE_DATA_SETTINGS, in_order, rows, spark_settings

SMALL_VOCABULARY = make_vocabulary(
    {
        piece.encode(): -1 - rank / 3
        for rank, piece in enumerate([" ", "a", "b", "ab", " a", "aba", " bab", "é"])
    }
)
WORDS = [
    "".join(letters) for size in range(5) for letters in product("abéx", repeat=size)
]


def enumerate_segmentations(data):
    if not data:
        yield []
    for piece_id, piece in enumerate(SMALL_VOCABULARY.pieces):
        if data.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(data[len(piece) :])
            )


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(resolve_tokenizer_path(SCORING_VOCABULARY))


def test_forward_backward_sums_over_all_segmentations():
    word_probs = []
    expected_counts = np.zeros(len(SMALL_VOCABULARY.pieces))
    for count, word in enumerate(WORDS, 1):
        paths = list(enumerate_segmentations(f" {word}".encode() if word else b"\n"))
        path_probs = np.array(
            [math.exp(SMALL_VOCABULARY.log_probs[path].sum()) for path in paths]
        )
        word_probs.append(path_probs.sum())
        for path, posterior in zip(paths, path_probs / path_probs.sum(), strict=True):
            np.add.at(expected_counts, path, count * posterior)

    lattices = Lattices(pa.array(WORDS), SMALL_VOCABULARY)
    assert lattices.log_probs() == pytest.approx(np.log(word_probs))
    assert lattices.expected_uses(np.arange(1, len(WORDS) + 1)) == pytest.approx(
        expected_counts
    )


def test_converts_token_ranks_to_probabilities(vocabulary):
    log_prob = dict(zip(vocabulary.pieces, vocabulary.log_probs, strict=True))
    assert np.exp(vocabulary.log_probs).sum() == pytest.approx(1)
    assert log_prob[b" the"] > log_prob[b" Harbor"] > log_prob[b"\xff"]


@pytest.mark.parametrize("max_frequent_bytes", [1, 5000, 2**26])
def test_edge_cases_match_brute_force_for_any_frequent_word_limit(
    spark, vocabulary, max_frequent_bytes
):
    counts = Counter(
        word
        for doc_id, text in EDGE_CASE_ROWS
        if doc_id not in (5, 9)
        for word in [*split_lowercase_words(text), ""]
    )

    def compute_expected_row(doc_id, text):
        tokens = [*split_lowercase_words(text), ""]
        baseline = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        score = Lattices(pa.array(tokens), vocabulary).log_probs().sum() / math.log(10)
        return (
            doc_id,
            doc_id in (5, 9),
            len(tokens),
            sum(map(counts.__contains__, tokens)),
            counts.total(),
            baseline,
            score,
        )

    with spark_settings(spark, LARGE_DATA_SETTINGS):
        docs_df = documents(spark, EDGE_CASE_ROWS)
        held_out = F.col("doc_id").isin(5, 9)
        actual = rows(
            score_documents(
                docs_df, vocabulary, held_out, 0, max_frequent_bytes=max_frequent_bytes
            )
        )
    assert actual == [
        pytest.approx(row)
        for row in in_order(compute_expected_row(*row) for row in EDGE_CASE_ROWS)
    ]


def test_adaptation_improves_held_out_scores_without_leakage(spark, vocabulary):
    corpus = [(doc_id, generate_text(doc_id, 200)) for doc_id in range(40)]

    def score_held_out_document(records, passes):
        return rows(
            score_documents(
                documents(spark, records), vocabulary, F.col("doc_id") <= 0, passes
            )
        )[-40][-1]

    assert score_held_out_document(corpus, 1) > 0.7 * score_held_out_document(corpus, 0)
    assert score_held_out_document(
        [(-1, "other " * 9000), *corpus], 1
    ) == pytest.approx(score_held_out_document(corpus, 1))


def test_handles_empty_input_and_empty_training_set(spark):
    assert rows(score_documents(documents(spark, []), SMALL_VOCABULARY)) == []
    ((*fields, score),) = rows(
        score_documents(documents(spark, [(1, "ab")]), SMALL_VOCABULARY, F.lit(True))
    )
    assert fields == [1, True, 2, 0, 0, 0] and -20 < score < 0
