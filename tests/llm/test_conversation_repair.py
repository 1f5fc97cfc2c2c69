"""Tests for conversation repair against a brute-force search of edit sequences. All conversations are synthetic."""

import heapq
import re
from collections import defaultdict
from hashlib import sha256
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from millage.llm.conversation_repair import (
    count_faults,
    digest_repairs,
    repair_conversations,
    get_repaired_turns,
)
from millage.llm.edit_paths import rank_by_doubling
from millage.operators.joins import lookup_join
from tests.llm.support import with_conflicting_columns
from tests.support import LARGE_DATA_SETTINGS, frame, in_order, rows, spark_settings


def turns(spark, records):
    return with_conflicting_columns(
        frame(spark, "conv_id long, turn long, role string, text string", records)
    )


def build_repair_report(edits_df):
    return rows(
        lookup_join(count_faults(edits_df), digest_repairs(edits_df), "conv_id")
    )


def find_min_cost_repair(messages, faults):
    """Run a best-first search over all edit sequences, ordered by cost and then lexicographically by edit script."""
    frontier, solutions = [(0, "", 0, ())], []
    while not solutions or frontier and frontier[0][0] <= solutions[0][0]:
        cost, edit_script, pos, repaired = heapq.heappop(frontier)
        role_initials = "".join(role[:1] or "?" for role, _ in repaired)
        if not re.fullmatch("s?(ua)*u?", role_initials):
            continue
        if pos == len(messages) and re.fullmatch("(s?(ua)+)?", role_initials):
            solutions.append(
                (
                    cost,
                    edit_script,
                    sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
                )
            )
        transitions = [(2, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if pos < len(messages):
            transitions.append((3, "D", 1, []))
            if faults[pos] in (None, "truncated"):
                penalty = faults[pos] == "truncated"
                transitions.append((penalty, "K", 1, [messages[pos]]))
                transitions += [
                    (2 + penalty, "R", 1, [(role, messages[pos][1])])
                    for role in ("user", "assistant")
                ]
        for edit_cost, edit, n_consumed, new_turns in transitions:
            heapq.heappush(
                frontier,
                (
                    cost + edit_cost,
                    edit_script + edit,
                    pos + n_consumed,
                    (*repaired, *new_turns),
                ),
            )
    return min(solutions)


def expected_report(records):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in records:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    result = []
    for conv_id, conv_turns in conversations.items():
        turn_numbers = {turn for has_number, turn, *_ in conv_turns if has_number}
        messages, faults = [row[2:] for row in sorted(conv_turns)], []
        for pos, (role, text) in enumerate(messages):
            last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
            checks = {
                "blank": not last_char,
                "duplicate": (role, text) in messages[:pos],
                "truncated": last_char not in ".!?",
            }
            faults.append(
                next((fault for fault, detected in checks.items() if detected), None)
            )
        n_gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        n_invalid_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(messages)
        )
        fault_counts = map(faults.count, ("blank", "duplicate", "truncated"))
        result.append(
            (
                conv_id,
                n_gaps,
                *fault_counts,
                n_invalid_transitions,
                *find_min_cost_repair(messages, faults),
            )
        )
    return in_order(result)


def test_repair_matches_hand_computed_example(spark):
    messages = [
        (0, "system", "Be brief."),
        *[(1, "user", "Hi!")] * 2,
        (2, "user", "Hello"),
        (5, "user", "So?"),
    ]
    edits_df = repair_conversations(
        turns(
            spark,
            [*((7, *turn) for turn in reversed(messages)), (8, 4, "assistant", "Yes.")],
        )
    )
    # Relabeling "Hello" as the reply and inserting a reply to "So?" also costs 8, but KKDRKI sorts later.
    assert [row[:-1] for row in build_repair_report(edits_df)] == [
        (7, 2, 0, 1, 1, 3, 8, "KKDDR"),
        (8, 0, 0, 0, 0, 0, 2, "IK"),
    ]
    assert rows(get_repaired_turns(edits_df)) == [
        (7, 0, "system", "Be brief."),
        (7, 1, "user", "Hi!"),
        (7, 2, "assistant", "So?"),
        (8, 0, "user", ""),
        (8, 1, "assistant", "Yes."),
    ]


def test_short_conversations_get_min_cost_repair_with_lexicographic_tie_break(spark):
    turn_templates = [
        *product(("system", "user", "assistant", "tool"), ("{}.", "{}")),
        ("user", " "),
    ]
    conversations = (
        combination
        for size in range(1, 4)
        for combination in product(turn_templates, repeat=size)
    )
    records = [
        (conv_id, turn, role, text.format(turn))
        for conv_id, conv_turns in enumerate(conversations)
        for turn, (role, text) in enumerate(conv_turns)
    ]
    assert build_repair_report(
        repair_conversations(turns(spark, records))
    ) == expected_report(records)


@pytest.mark.parametrize("turns_per_stretch", [1, 3, 1024])
def test_edge_case_conversations_match_brute_force_for_any_chunk_size(
    spark, turns_per_stretch
):
    rng = Random(0)
    roles = [None, "", "system", "admin", "Üser", *["user", "assistant"] * 4]
    texts = [
        None,
        "",
        " \t\n",
        "a.",
        "a.",
        "b?\r\n",
        "c",
        "d.\xa0",
        "🏠!",
        "e" * 200_000,
        *(f"{n}." for n in range(9)),
    ]
    records = [
        (
            conv_id,
            rng.choice((None, -3, *range(9))),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in (None, -1, *range(60))
        for _ in range(rng.randint(1, 7))
    ]
    records += records[::17]
    with spark_settings(spark, LARGE_DATA_SETTINGS):
        assert build_repair_report(
            repair_conversations(turns(spark, records), turns_per_stretch)
        ) == expected_report(records)


def test_large_conversation_repair_spans_partitions_and_is_well_formed(spark):
    rng = Random(1)
    roles = ("system", "user", "assistant", "assistant", "user")
    records = [
        (1, turn, rng.choice(roles), f"{rng.randrange(9000)}{'.' * (turn % 5)}")
        for turn in range(6000)
    ]
    turns_df = turns(spark, records + [(1, 7, "user", "Again.")] * 3000)
    with spark_settings(spark, LARGE_DATA_SETTINGS):
        edits_df = repair_conversations(turns_df, 500)
        partition_sizes = rows(edits_df.groupBy(F.spark_partition_id()).count())
    assert max(count for _, count in partition_sizes) < edits_df.count() / 3
    assert rows(edits_df) == rows(repair_conversations(turns_df, 10_000))
    repaired = rows(get_repaired_turns(edits_df))
    assert [turn for _, turn, *_ in repaired] == list(range(len(repaired)))
    assert re.fullmatch("s?(ua)+", "".join(role[0] for _, _, role, _ in repaired))


def test_pointer_doubling_follows_lexicographically_smallest_paths():
    rng, final_node = Random(2), 40
    edges = [
        (src, label, rng.randint(src + 1, min(final_node, src + 3)))
        for src in range(final_node)
        for label in rng.sample(range(1, 5), rng.randint(1, 3))
    ]
    min_paths = {final_node: ([], [final_node] * 2 * final_node)}
    for node in reversed(range(final_node)):
        paths = (
            ([label, *min_paths[dst][0]], [dst, *min_paths[dst][1]])
            for src, label, dst in edges
            if src == node
        )
        min_paths[node] = min(paths)
    _, jumps = rank_by_doubling(
        *np.array([*edges, (final_node, 0, final_node)]).T,
        np.arange(final_node + 1) == final_node,
    )
    expected = [
        [min_paths[node][1][2**level - 1] for node in range(final_node + 1)]
        for level in range(len(jumps))
    ]
    assert len(jumps) > 4 and [jump.tolist() for jump in jumps] == expected


def test_empty_input_returns_no_edits(spark):
    assert build_repair_report(repair_conversations(turns(spark, []))) == []
