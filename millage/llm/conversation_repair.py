"""Minimum-cost conversation repair, so that user and assistant turns alternate after at most one system turn.

Edits are planned on narrow rows that exclude the text. Each conversation is split into bounded-length segments
(the ``stretch`` column), which ``edit_paths`` can solve in separate tasks. Costs and states propagate between
segments through pointer-doubling joins, so the input can be arbitrarily skewed toward one conversation.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from millage.llm.blocks import as_bytes, lengths_to_offsets, iter_blocks
from millage.llm.corpus import limit_arrow_batches, build_schema_with_id
from millage.llm.edit_paths import (
    ASKED,
    DELETE,
    EDITS,
    ENDING,
    INSERT,
    START,
    STATES,
    TRUNCATED,
    UNUSABLE,
    compute_transition_costs,
    find_min_cost_paths,
)
from millage.llm.expressions import WORD_PATTERN
from millage.operators.joins import broadcast_if_small, lookup_join, sparse_lookup_join
from millage.operators.ordered import with_rank
from millage.operators.tasks import register_module_by_value
from millage.sources.scratch import checkpoint, store

register_module_by_value(__name__)

TURNS_PER_SEGMENT = 1024
FAULTS = ("blank", "duplicate", "truncated")

_SENTENCE_END_PATTERN = r"[.!?][\x20\x09-\x0D]*+\z"
_ROLE_OF_STATE = f"if(state = {ASKED}, 'user', 'assistant')"
_SEGMENT_KEYS = ["conv_id", "stretch"]
_TURNS_PER_BATCH = 2**15
_DIGESTS_PER_BATCH = 2**12


def repair_conversations(
    turns: DataFrame, turns_per_segment: int = TURNS_PER_SEGMENT
) -> DataFrame:
    """Return the minimum-cost repair, one row per edit, for rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    An ``edit`` is K (keep, cost 0), R (relabel as user or assistant, 2), D (delete, 3) or I (insert an empty
    turn, 2); retaining a truncated turn adds 1 to its ``cost``. Ties go to the lexicographically smallest edit
    sequence. ``position`` and ``new_turn`` count the original and repaired turns before an edit, and together
    order a conversation's edits. All edits except deletions have a ``new_role`` and a ``text``.

    All edits except insertions have the original ``turn`` and ``role``, the ``gap`` of missing turn numbers before
    it, an ``illegal`` flag for an invalid role transition, and the first matching ``fault``: ``blank``,
    ``duplicate`` (same role and text as an earlier turn) or ``truncated`` (does not end in one of ``.!?``).
    Blank and duplicate turns are always deleted.

    Roles are identified by their first letter, and null roles and texts are treated as empty. Null turn numbers
    sort first, ties are broken by role and text, and repeated rows count as duplicates. Rows with a null
    ``conv_id`` form one conversation. Texts are never truncated, other columns are ignored, and empty input
    produces empty output. ``turns_per_segment`` affects only how the work is partitioned.
    """
    normalized = turns.select(
        "conv_id",
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    normalized = normalized.withColumn(
        "content",
        F.expr("unhex(left(sha2(to_json(struct(conv_id, role)) || text, 256), 32))"),
    )
    segments = store(_split_into_segments(_flag_faults(normalized), turns_per_segment))
    edits = _plan_edits(_link_segments(segments)).selectExpr(
        "conv_id",
        f"stretch * {turns_per_segment:d} + place AS position",
        "new_turn",
        "edit",
        "cost",
        *(f"old.{name}" for name in ("turn", "role", "gap", "illegal", "fault")),
        f"CASE edit WHEN 'K' THEN old.role WHEN 'D' THEN NULL ELSE {_ROLE_OF_STATE} END AS new_role",
        # Retained turns have unique content hashes. Other edits get non-matching join keys, hashed to avoid skew.
        "if(edit IN ('K', 'R'), old.content, binary(string(xxhash64(conv_id, stretch, place)))) AS content",
    )
    texts = normalized.groupBy("content").agg(F.first("text").alias("text"))
    edits_with_text = store(edits).join(texts, "content", "left").drop("content")
    return edits_with_text.withColumn("text", F.expr("if(edit = 'I', '', text)"))


def get_repaired_turns(edits: DataFrame) -> DataFrame:
    """Return the repaired conversations, with turns renumbered from 0."""
    return edits.where("edit <> 'D'").selectExpr(
        "conv_id", "new_turn AS turn", "new_role AS role", "text"
    )


def count_faults(edits: DataFrame) -> DataFrame:
    """Aggregate ``gaps``, fault counts, ``illegal`` role transitions and repair ``cost`` per conversation."""
    return edits.groupBy("conv_id").agg(
        F.sum("gap").alias("gaps"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in FAULTS),
        F.count_if("illegal").alias("illegal"),
        F.sum("cost").alias("cost"),
    )


def digest_repairs(edits: DataFrame) -> DataFrame:
    """Return each conversation's edit sequence (``audit``) and the ``repaired_sha256`` of its ``role:text`` lines.

    SHA-256 cannot be parallelized, so each conversation is streamed through one task without buffering its turns.
    """
    schema = build_schema_with_id(
        edits, "audit string, repaired_sha256 string", "conv_id"
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_conversation(conv_id: object, conv_rows: Iterator[tuple]) -> tuple:
        audit = bytearray()
        hasher = hashlib.sha256()
        separator = b""
        for _, edit, line in conv_rows:
            audit += edit
            if line is not None:
                hasher.update(separator)
                hasher.update(line)
                separator = b"\n"
        return conv_id, audit.decode(), hasher.hexdigest()

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_columns = (
            (
                batch["conv_id"].to_pylist(),
                as_bytes(batch["edit"]),
                as_bytes(batch["line"]),
            )
            for batch in batches
        )
        rows = itertools.chain.from_iterable(
            zip(*columns, strict=True) for columns in batch_columns
        )
        digests = itertools.starmap(
            digest_conversation, itertools.groupby(rows, itemgetter(0))
        )
        for chunk in itertools.batched(digests, _DIGESTS_PER_BATCH):
            yield pa.record_batch(
                list(map(list, zip(*chunk, strict=True))), schema=arrow_schema
            )

    limit_arrow_batches(edits.sparkSession)
    sorted_edits = edits.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position", "new_turn"
    )
    return sorted_edits.selectExpr(
        "conv_id", "edit", "new_role || ':' || text AS line"
    ).mapInArrow(digest_batches, schema)


def _flag_faults(turns: DataFrame) -> DataFrame:
    """Add each turn's ``fault`` and a unique row ID (``copy``). Text is kept only where needed as a tiebreaker."""
    keyed = turns.withColumn("slot", F.xxhash64("conv_id", "turn", "role"))
    tied_keys = (
        keyed.groupBy("slot")
        .agg(F.expr("min(xxhash64(text)) <> max(xxhash64(text)) AS tied"))
        .where("tied")
    )
    text = F.col("text")
    turn_metadata = store(
        sparse_lookup_join(keyed, tied_keys, "slot").select(
            "conv_id",
            "turn",
            "role",
            "content",
            F.when(F.col("tied"), text).alias("tied_text"),
            F.monotonically_increasing_id().alias("copy"),
            F.when(~text.rlike(WORD_PATTERN), "blank")
            .when(~text.rlike(_SENTENCE_END_PATTERN), "truncated")
            .alias("fault"),
        )
    )
    content_counts = turn_metadata.groupBy("content").agg(
        F.expr("min(struct(turn, copy)).copy AS original"), F.expr("count(*) AS n")
    )
    fault = F.expr("if(copy <> original AND NOT fault <=> 'blank', 'duplicate', fault)")
    flagged = sparse_lookup_join(
        turn_metadata, content_counts.where("n > 1").drop("n"), "content"
    )
    return flagged.withColumn("fault", fault).drop("original")


def _split_into_segments(flagged_turns: DataFrame, turns_per_segment: int) -> DataFrame:
    """Group each conversation into one row per segment, with arrays of its ``turns`` and their ``kinds``."""
    segment_expr = f"(rank - 1) DIV {turns_per_segment:d}"
    next_turn_segment_expr = f"rank DIV {turns_per_segment:d}"
    window = "OVER (PARTITION BY conv_id, stretch ORDER BY rank)"
    kind_expr = f"""CASE WHEN fault IN ('blank', 'duplicate') THEN {UNUSABLE}
        ELSE find_in_set(left(role, 1), 's,u,a') + if(fault = 'truncated', {TRUNCATED}, 0) END"""
    # Replicate each segment's last turn into the next segment so that lag() works across the boundary.
    annotated = (
        with_rank(flagged_turns, ["conv_id"], ["turn", "role", "tied_text", "copy"])
        .withColumn(
            "stretch",
            F.expr(f"explode(sequence({segment_expr}, {next_turn_segment_expr}))"),
        )
        .withColumn("gap", F.expr(f"greatest(turn - lag(turn) {window} - 1, 0L)"))
        .withColumn("pair", F.expr(f"left(lag(role) {window}, 1) || left(role, 1)"))
        .withColumn("illegal", F.expr("(pair NOT IN ('su', 'ua', 'au')) IS TRUE"))
        .where(f"stretch = {segment_expr}")
    )
    turn_struct = f"struct(rank, {kind_expr} AS kind, struct(turn, role, gap, illegal, fault, content) AS old)"
    return (
        annotated.groupBy(*_SEGMENT_KEYS, "group_size")
        .agg(
            F.expr(f"sort_array(collect_list({turn_struct})) AS entries"),
            F.expr("max(rank) AS last_rank"),
        )
        .selectExpr(
            *_SEGMENT_KEYS,
            f"group_size > {turns_per_segment:d} AS is_cut",
            "entries.old AS turns",
            f"if(last_rank = group_size, array_append(entries.kind, {ENDING}), entries.kind) AS kinds",
        )
    )


def _link_segments(segments: DataFrame) -> DataFrame:
    """Add each segment's suffix costs, entry state and turn offset, using defaults if no conversation was split."""
    if (
        num_doublings := segments.selectExpr("coalesce(max(stretch), 0)")
        .first()[0]
        .bit_length()
    ):
        return _with_entry_state(
            _with_suffix_costs(segments, num_doublings), num_doublings
        )
    return segments.selectExpr(
        "*",
        f"array_repeat(0L, {STATES}) AS costs_after",
        f"{START}L AS entry",
        "0L AS before",
    )


def _with_suffix_costs(segments: DataFrame, num_doublings: int) -> DataFrame:
    """Add ``costs_after``: the minimum cost of the rest of the conversation from each of a segment's exit states."""

    def compute_hops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, "kinds", _TURNS_PER_BATCH):
            costs = compute_transition_costs(block["kinds"])
            row, entry_state, exit_state = np.nonzero(np.isfinite(costs))
            node_offset = block["stretch"].to_numpy()[row] * STATES
            endpoints = {
                "source": node_offset + entry_state,
                "target": node_offset + STATES + exit_state,
            }
            hop_costs = costs[row, entry_state, exit_state].astype(np.int64)
            yield pa.record_batch(
                {
                    "conv_id": block["conv_id"].take(row),
                    **endpoints,
                    "length": hop_costs,
                }
            )

    split_convs = segments.where("is_cut").select(*_SEGMENT_KEYS, "kinds")
    hops = checkpoint(
        split_convs.mapInArrow(
            compute_hops,
            build_schema_with_id(
                split_convs, "source long, target long, length long", "conv_id"
            ),
        )
    )
    for _ in range(num_doublings):
        hops = _double_hops(hops)
    cost_exprs = (
        f"min(if(source % {STATES} = {state}, length, NULL))" for state in range(STATES)
    )
    suffix_costs = hops.groupBy(
        "conv_id", F.expr(f"source DIV {STATES} - 1 AS stretch")
    )
    suffix_costs = suffix_costs.agg(
        F.expr(f"array({', '.join(cost_exprs)}) AS costs_after")
    )
    joined = lookup_join(segments, broadcast_if_small(suffix_costs), _SEGMENT_KEYS)
    return joined.withColumn(
        "costs_after", F.expr(f"coalesce(costs_after, array_repeat(0L, {STATES}))")
    )


def _with_entry_state(segments: DataFrame, num_doublings: int) -> DataFrame:
    """Add each segment's ``entry`` state on the minimum-cost path and the number of repaired turns ``before`` it."""
    candidates = segments.where("is_cut").selectExpr(
        "*", f"explode(sequence(0L, {STATES - 1})) AS entry", "0L AS before"
    )
    hops = checkpoint(
        _plan_edits(candidates)
        .groupBy("conv_id", F.expr(f"stretch * {STATES} + entry AS source"))
        .agg(
            F.expr(
                f"max_by((stretch + 1) * {STATES} + state, place + new_turn) AS target"
            ),
            F.expr("count_if(edit <> 'D') AS length"),
        )
    )
    reachable = hops.where(f"source = {START}").selectExpr(
        "conv_id", "source", "0L AS before"
    )
    for _ in range(num_doublings):
        next_hops = lookup_join(reachable, hops, ["conv_id", "source"], "inner")
        reachable = checkpoint(
            reachable.union(
                next_hops.selectExpr("conv_id", "target", "before + length")
            ).distinct()
        )
        hops = _double_hops(hops)
    entry_states = reachable.selectExpr(
        "conv_id",
        f"source DIV {STATES} AS stretch",
        f"source % {STATES} AS entry",
        "before",
    )
    return lookup_join(
        segments, broadcast_if_small(entry_states), _SEGMENT_KEYS
    ).fillna({"entry": START, "before": 0})


def _double_hops(hops: DataFrame) -> DataFrame:
    """Compute the shortest hops spanning twice as many segments, stopping at the end of the conversation."""
    next_hops = hops.selectExpr(
        "conv_id", "source AS target", "target AS beyond", "length AS further"
    )
    joined = lookup_join(hops, next_hops, ["conv_id", "target"])
    grouped = joined.groupBy(
        "conv_id", "source", F.coalesce("beyond", "target").alias("target")
    )
    return checkpoint(
        grouped.agg(F.expr("min(length + coalesce(further, 0)) AS length"))
    )


def _plan_edits(segments: DataFrame) -> DataFrame:
    """Compute each segment's edits from its ``entry`` state, with the original turn (``old``) at index ``place``."""

    def plan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, "kinds", _TURNS_PER_BATCH):
            suffix_costs = block["costs_after"].flatten().to_numpy().reshape(-1, STATES)
            paths = find_min_cost_paths(
                block["kinds"], block["entry"].to_numpy(), suffix_costs
            )
            new_turn_offsets = lengths_to_offsets(paths.edit != DELETE)[:-1]
            new_turn_offsets -= new_turn_offsets[
                np.searchsorted(paths.stretch, paths.stretch)
            ]
            old_indices = (
                lengths_to_offsets(block["turns"].value_lengths().to_numpy())[
                    paths.stretch
                ]
                + paths.turn
            )
            yield pa.record_batch(
                {
                    **{
                        name: block[name].take(paths.stretch)
                        for name in (*_SEGMENT_KEYS, "entry")
                    },
                    "place": paths.turn,
                    "new_turn": block["before"].to_numpy()[paths.stretch]
                    + new_turn_offsets,
                    "edit": pa.array(EDITS).take(paths.edit),
                    "state": paths.state,
                    "cost": paths.cost,
                    "old": block["turns"]
                    .flatten()
                    .take(pa.array(old_indices, mask=paths.edit == INSERT)),
                }
            )

    fields = "stretch long, entry long, place long, new_turn long, edit string, state long, cost long"
    schema = build_schema_with_id(segments, fields, "conv_id").add(
        "old", segments.schema["turns"].dataType.elementType
    )
    limit_arrow_batches(segments.sparkSession)
    return segments.mapInArrow(plan_batches, schema.toNullable())
