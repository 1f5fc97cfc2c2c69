"""Small corpora and helpers for the LLM tests. All texts are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millage.llm.tokenizing import resolve_tokenizer_path
from tests.support import frame, physical_plan

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "a arrival blob component component_id count directory evidence findings fingerprint grade held_out holder ids "
    "kept length license mask masked n_tokens n_turns n_words row score seed start turns version word "
    "_lookup_doc_id odd.name"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, of which a few are frequent and most are rare."""
    rng = Random(seed)
    syllables = "ka lo mi ren tu sha vo ne di por é ñu".split()
    words = (
        "".join(rng.choices(syllables, k=rng.choice((1, 1, 2, 3, 4))))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choice((*" " * 12, ", ", ". ", ".\n")) for word in words
    ).strip()


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\x0b\x0c"),
    (4, "One"),
    (5, "two  WORDS"),
    (6, "ÉCOLE école\xa0日本語 🏠🏠 \x00 don't\n\n<|endoftext|>  x\u2028y \x1f\x85 İ"),
    (7, generate_text(7, 30_000)),
    (8, "z" * 3000),
    (9, generate_text(9, 80)),
    (9, generate_text(9, 80)),
    (9, generate_text(10, 80)),
    (-10, generate_text(9, 80)),
    (None, generate_text(11, 80)),
    (None, None),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows with extra columns to expose name collisions."""
    return with_conflicting_columns(frame(spark, "doc_id long, text string", rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    """Split text into words, lowercasing only A-Z."""
    return split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def encode_texts(tokenizer_name: str, texts: Iterable[str | None]) -> list[list[int]]:
    """Encode each text directly with the tokenizer and append the EOS token ID."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def unpack(ids: bytes) -> list[int]:
    """Decode token IDs packed as little-endian unsigned 32-bit integers."""
    return np.frombuffer(ids, "<u4").tolist()


def assert_native_plan(df: DataFrame) -> None:
    """Assert that the physical plan has no Python UDFs, Cartesian products or nested loop joins."""
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", physical_plan(df)
    )
