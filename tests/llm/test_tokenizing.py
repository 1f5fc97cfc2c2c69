"""Tests that the caching encoder returns the same token IDs as the underlying tokenizer."""

import json
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from millage.llm.blocks import iter_blocks
from millage.llm.queries import PACKING_TOKENIZER, STORE_TOKENIZER
from millage.llm.tokenizing import Encoder, resolve_tokenizer_path

TEXT_FRAGMENTS = [
    *"aZéßİǅΣ7'.|<_×日🏠\u0301\u0338\xa0\u2003\x85\x1c\t\r\0",
    *"  \n\n",
    "'ll",
    "word",
    "x" * 23,
    "<|endoftext|>",
]
TEXTS_STRATEGY = st.lists(
    st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
    min_size=1,
    max_size=8,
)


@cache
def tokenizers_for(name, prefix_space):
    config = json.loads(Path(resolve_tokenizer_path(name)).read_text())
    if prefix_space:
        config["pre_tokenizer"]["add_prefix_space"] = True
    # Use a small cache to force frequent evictions.
    return Tokenizer.from_str(json.dumps(config)), Encoder(
        json.dumps(config), slot_bits=5
    )


@pytest.mark.parametrize(
    "variant",
    [(STORE_TOKENIZER, False), (PACKING_TOKENIZER, False), (STORE_TOKENIZER, True)],
)
@settings(max_examples=600, deadline=None, derandomize=True)
@given(texts=TEXTS_STRATEGY)
@example(texts=["\n\n", "A", "", "İ:0"])
def test_encoder_matches_tokenizer(variant, texts):
    tokenizer, encoder = tokenizers_for(*variant)
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    encoded = [ids[start:stop].tolist() for start, stop in pairwise(offsets)]
    assert encoded == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]


def test_block_boundaries_are_independent_of_batch_size():
    table = pa.table(
        {"text": ["", "abc", "x" * 50, "abcdefgh", "", "ab", "abcdefghi", "a"]}
    )
    for rows_per_batch in (1, 3, 8):
        assert [
            len(block)
            for block in iter_blocks(table.to_batches(rows_per_batch), block_size=10)
        ] == [3, 2, 2, 1]
