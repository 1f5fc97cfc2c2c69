"""Tests for prefix-target training examples. All conversations are synthetic."""

from hashlib import sha256
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from millage.llm.chat import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    digest_examples,
    expand_replies,
)
from tests.llm.support import assert_native_plan, with_conflicting_columns
from tests.support import (
    LARGE_DATA_SETTINGS,
    frame,
    in_order,
    physical_plan,
    rows,
    spark_settings,
)


def turns(spark, records):
    return with_conflicting_columns(
        frame(spark, "conv_id long, turn long, role string, text string", records)
    )


def test_examples_include_prior_turns_and_only_target_reply_is_trainable(spark):
    messages = [
        ("system", "Be brief"),
        ("user", "Hi 🏠"),
        ("assistant", "Hello"),
        ("user", "?"),
        ("assistant", "a</s>b"),
    ]
    records = [
        (1, index, *turn) for index, turn in enumerate([*messages, ("user", "Bye")])
    ]
    examples_df = expand_replies(turns(spark, reversed(records)))
    first = "<|system|>\nBe brief</s><|user|>\nHi 🏠</s><|assistant|>\nHello</s>"
    second = first + "<|user|>\n?</s><|assistant|>\na<\\/s>b</s>"

    actual = [
        (n_turns, text, text[start:end], is_last)
        for _, n_turns, text, start, end, is_last, _ in rows(examples_df)
    ]
    assert actual == [(3, first, "Hello", False), (5, second, "a<\\/s>b", True)]
    assert_native_plan(examples_df)


def test_escaping_prevents_marker_injection_and_round_trips(spark):
    parts = [
        "<",
        "|",
        ">",
        "\n",
        "\\",
        "/s>",
        "</s>",
        "[INST]",
        "[/",
        "INST]",
        "$0",
        "é",
    ]
    texts = [
        "".join(combination)
        for size in range(4)
        for combination in product(parts, repeat=size)
    ]
    records = [
        turn
        for n, text in enumerate(texts)
        for turn in ((n, 0, text, text), (n, 1, "assistant", text))
    ]
    examples_df = expand_replies(turns(spark, records))

    for conv_id, formatted, parsed in rows(
        examples_df.select("conv_id", "formatted", DEFAULT_TEMPLATE.parse("formatted"))
    ):
        assert parsed == [
            {"role": role, "text": texts[conv_id]}
            for role in (texts[conv_id], "assistant")
        ]
        assert (
            formatted.count("</s>") == 2
            and "[INST]" not in formatted
            and "[/INST]" not in formatted
        )


def test_edge_case_conversations_round_trip(spark):
    conversations = {
        1: [
            (0, "user", None),
            (1, "assistant", None),
            (2, None, "no role"),
            (None, "assistant", "no number"),
        ],
        2: [
            (0, "assistant", "a"),
            (0, "assistant", "b"),
            (0, "assistant", "b"),
            (0, "user", "a"),
        ],
        3: [(5, "user", "never answered")],
        4: [(0, "user", "x" * 300_000), (1, "assistant", "\\</s>" * 50_000)],
        5: [
            (index, ("user", "assistant")[index % 2], f"turn {index}")
            for index in range(301)
        ],
        None: [(0, "assistant", "no id")],
    }
    records = [
        (conv_id, *turn)
        for conv_id, conv_turns in conversations.items()
        for turn in reversed(conv_turns)
    ]

    def compute_digests(conv_id, conv_turns):
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for _, role, text in conv_turns
        )
        replies = "".join(
            text or "" for _, role, text in conv_turns if role == "assistant"
        )
        return (
            conv_id,
            len(conv_turns),
            sha256(transcript.encode()).hexdigest(),
            len(replies),
            sha256(replies.encode()).hexdigest(),
        )

    result_df = digest_examples(
        expand_replies(turns(spark, records), keep_unanswered=True)
    )
    assert rows(result_df.drop("formatted_chars")) == in_order(
        compute_digests(*entry) for entry in conversations.items()
    )
    assert_native_plan(result_df)


def test_long_conversation_examples_span_multiple_partitions(spark):
    with spark_settings(spark, LARGE_DATA_SETTINGS):
        examples_df = expand_replies(
            turns(spark, [(1, n, "assistant", "x") for n in range(100)]),
            examples_per_task=8,
        )
        actual = rows(examples_df.select("n_turns", F.spark_partition_id()))
    assert [n_turns for n_turns, _ in actual] == list(range(1, 101))
    assert len({partition_id for _, partition_id in actual}) > 3


def test_splitting_across_tasks_preserves_examples_and_digests(spark):
    turns_df = turns(
        spark,
        [
            (size, n, ("user", "assistant")[n % 2], str(n))
            for size in range(1, 12)
            for n in range(size)
        ],
    )
    unsplit_df, split_df = (
        expand_replies(turns_df, keep_unanswered=True, examples_per_task=count)
        for count in (64, 2)
    )
    assert rows(split_df.filter("is_spread").select("conv_id").distinct()) == [
        (size,) for size in range(5, 12)
    ]
    assert rows(split_df.drop("is_spread")) == rows(unsplit_df.drop("is_spread"))
    assert rows(digest_examples(split_df)) == rows(digest_examples(unsplit_df))
    assert (
        physical_plan(
            split_df.filter("NOT is_spread").groupBy("conv_id").count()
        ).count("hashpartitioning")
        == 1
    )


@pytest.mark.parametrize("keep_unanswered", [False, True])
def test_edge_case_examples_are_independent_of_block_size(spark, keep_unanswered):
    rng = Random(0)
    values = (
        (None, 1, 2, 3),
        (None, 0, 1, 2, 3),
        (None, "user", "assistant"),
        (None, "", "é</s>", "<a", "🏠" * 40),
    )
    turns_df = turns(
        spark,
        [
            *(tuple(map(rng.choice, values)) for _ in range(80)),
            (4, 0, "user", "x" * 50),
        ],
    )
    unsplit_df, split_df = (
        expand_replies(turns_df, keep_unanswered=keep_unanswered, block_bytes=size)
        for size in (10**6, 40)
    )
    assert rows(split_df.filter("is_spread").drop("is_spread")) == rows(
        unsplit_df.filter("NOT is_spread").drop("is_spread")
    )


def test_turns_after_last_reply_are_not_aggregated(spark):
    role_expr = "if(id = 1, 'assistant', 'user') AS role"
    text_expr = "repeat(md5(string(id)), 32) AS text"
    examples_df = expand_replies(
        spark.range(200_000).selectExpr(
            "7L AS conv_id", "id AS turn", role_expr, text_expr
        )
    )
    assert rows(
        examples_df.selectExpr("n_turns", "length(formatted)", "is_last", "is_spread")
    ) == [(2, 2079, True, True)]


def test_empty_input_returns_no_examples(spark):
    assert rows(digest_examples(expand_replies(turns(spark, [])))) == []


def test_rejects_ambiguous_marker():
    with pytest.raises(ValueError, match="unlike its start"):
        ChatTemplate(end_turn="###")
