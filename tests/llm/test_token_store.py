"""Round-trip tests for Re-Pair grammar compression and the token store built on it."""

from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from millage.llm.grammar import compress, read_grammar
from millage.llm.queries import STORE_TOKENIZER
from millage.llm.token_store import (
    read_documents,
    read_index,
    read_token_range,
    write_token_store,
)
from millage.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    encode_texts,
    unpack,
)
from tests.support import LARGE_DATA_SETTINGS, in_order, rows, spark_settings


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    phrases=st.lists(
        st.tuples(
            st.lists(st.sampled_from([0, 1, 2, 70_000]), max_size=4), st.integers(1, 40)
        )
    ),
    min_count=st.integers(2, 5),
    start=st.integers(-3, 200),
    size=st.integers(0, 200),
)
def test_grammar_round_trips_any_token_range(phrases, min_count, start, size):
    ids = [token for phrase, repeats in phrases for token in phrase * repeats]
    grammar = read_grammar(compress(np.array(ids, "<u4"), min_count).to_bytes())
    assert grammar.expand().tolist() == ids
    assert (
        grammar.expand(start, start + size).tolist()
        == ids[max(start, 0) : max(start + size, 0)]
    )


def test_most_frequent_pair_is_replaced_first_and_rules_nest():
    grammar = compress(np.array([7, 8, 9, 7, 8, 9, 8, 9], "<u4"), min_count=2)
    assert grammar.alphabet.tolist() == [7, 8, 9]
    assert (grammar.rules.tolist(), grammar.rule_lengths.tolist()) == (
        [[1, 2], [0, 3]],
        [2, 3],
    )
    assert grammar.sequence.tolist() == [4, 4, 3]


def test_repeated_tokens_compress_and_large_alphabet_uses_32_bit_symbols():
    assert len(compress(np.zeros(10**6, "<u4")).to_bytes()) < 300
    ids = np.tile(np.random.default_rng(0).permutation(40_000).astype("<u4"), 8)
    grammar = read_grammar(compress(ids).to_bytes())
    assert grammar.sequence.itemsize == 4 and len(grammar.sequence) < 1000
    assert np.array_equal(grammar.expand(), ids)


def test_store_round_trips_documents_and_token_ranges(spark, tmp_path):
    records = [
        *EDGE_CASE_ROWS,
        *((doc_id, generate_text(doc_id, 300)) for doc_id in range(200, 100, -1)),
    ]
    path = str(tmp_path)
    with spark_settings(spark, LARGE_DATA_SETTINGS):
        write_token_store(
            documents(spark, records),
            path,
            resolve_tokenizer_path(STORE_TOKENIZER),
            shard_text_bytes=9000,
        )
    offsets, doc_ids, token_counts, ids = zip(
        *rows(read_documents(spark, path).select("start", "doc_id", "n_tokens", "ids"))
    )

    expected = zip(
        (doc_id for doc_id, _ in records),
        encode_texts(STORE_TOKENIZER, (text for _, text in records)),
    )
    assert in_order(zip(doc_ids, map(unpack, ids), strict=True)) == in_order(expected)
    assert list(zip(doc_ids)) == in_order(zip(doc_ids))
    assert list(offsets) == list(accumulate(token_counts[:-1], initial=0))
    assert read_index(spark, path).count() > 15

    stream = unpack(b"".join(ids))
    for start, stop in (
        (0, 1),
        (20_001, 20_050),
        (len(stream) - 9000, len(stream) + 5),
        (5, 5),
        (10**9, 10**10),
    ):
        chunks = rows(read_token_range(spark, path, start, stop))
        assert unpack(b"".join(chunk for _, chunk in chunks)) == stream[start:stop]


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    write_token_store(
        documents(spark, []), str(tmp_path), resolve_tokenizer_path(STORE_TOKENIZER)
    )
    assert rows(read_documents(spark, str(tmp_path))) == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(
            documents(spark, []), str(tmp_path), resolve_tokenizer_path(STORE_TOKENIZER)
        )


@pytest.mark.parametrize("seed", range(3))
def test_grammar_size_is_close_to_sequential_baseline(seed):
    (ids,) = encode_texts(
        STORE_TOKENIZER, [generate_text(seed, 1200) + generate_text(9, 40) * 8]
    )
    sequence, rules = ids, []
    while (most_frequent := Counter(pairwise(sequence)).most_common(1)[0])[1] >= 5:
        rules.append(most_frequent[0])
        previous_sequence, sequence = sequence, []
        for symbol in previous_sequence:
            sequence.append(symbol)
            if tuple(sequence[-2:]) == rules[-1]:
                sequence[-2:] = [-len(rules)]
    grammar = compress(np.array(ids, "<u4"))
    assert tuple(grammar.alphabet[grammar.rules[0]]) == rules[0]
    assert (
        len(grammar.sequence) + 2 * len(grammar.rules)
        < 1.1 * (len(sequence) + 2 * len(rules))
        < 0.8 * len(ids)
    )
