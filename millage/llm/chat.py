"""Convert conversations to prefix-target training examples: one per reply, with all earlier turns as context."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millage.llm.expressions import let
from millage.operators.joins import lookup_join, sparse_lookup_join, union_all
from millage.operators.ordered import RunningAggregate, with_running_aggregates
from millage.sources.scratch import checkpoint

EXAMPLES_PER_TASK = 64
BLOCK_BYTES = 2**20

# Sort keys for turns within a conversation. Ties are broken by text.
_TURN_SORT_COLUMNS = ["unnumbered", "turn", "role"]
# Maps a role and text to a struct of the formatted ``text`` and its ``trainable`` code point count.
_Renderer = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``open_role``, role, ``close_role``, text and ``end_turn``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character
    of each marker or ``reserved`` string. This prevents marker injection and is fully reversible.
    """

    open_role: str = "<|"
    close_role: str = "|>\n"
    end_turn: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        for control in self.controls:
            overlaps_itself = any(
                control.endswith(control[:size]) for size in range(1, len(control))
            )
            if len(control) < 2 or "\\" in control or overlaps_itself:
                raise ValueError(
                    f"{control!r} needs two characters, no backslash and an end unlike its start"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings that must be escaped in roles and texts."""
        return (self.open_role, self.close_role, self.end_turn, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings."""
        patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Restore the original text from the output of ``escape``."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def header(self, role: Column) -> Column:
        """Format the role header that precedes a turn's text."""
        return F.concat(
            F.lit(self.open_role), self.escape(role), F.lit(self.close_role)
        )

    def render(self, role: Column, text: Column) -> Column:
        """Format a complete turn."""
        return F.concat(self.header(role), self.escape(text), F.lit(self.end_turn))

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of ``struct<role, text>``."""

        def parse_turn(turn: Column) -> Column:
            parts = F.split(
                F.substr(turn, F.lit(len(self.open_role) + 1)),
                re.escape(self.close_role),
                2,
            )
            return let(
                parts,
                lambda p: F.struct(
                    self.unescape(p[0]).alias("role"), self.unescape(p[1]).alias("text")
                ),
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.end_turn)), ""), parse_turn
        )


DEFAULT_TEMPLATE = ChatTemplate()


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    target_role: str = "assistant",
    keep_unanswered: bool = False,
    examples_per_task: int = EXAMPLES_PER_TASK,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Build one example per ``target_role`` turn from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each example has ``conv_id``, ``n_turns``, the ``formatted`` text through the end of its reply, and a loss mask:
    the code point range from ``loss_start`` to ``loss_end`` (exclusive), covering exactly that reply's text.
    ``is_last`` marks a conversation's longest example. With ``keep_unanswered``, a conversation that does not
    end in a reply gets an extra example with an empty mask, so no turns are dropped.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role and text,
    and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Examples
    are never truncated, and empty input produces empty output.

    Conversations that exceed ``block_bytes`` or ``examples_per_task`` are flagged ``is_spread``: their turns are
    numbered in slices and concatenated into blocks, and each task collects only the blocks its examples need.
    Neither limit affects the content of the examples.
    """
    normalized = turns.select(
        "conv_id",
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    normalized = normalized.withColumns(
        {"unnumbered": F.isnull("turn"), "is_reply": F.col("role") == target_role}
    )
    needs_extra_example = (
        ~F.max(F.struct(*_TURN_SORT_COLUMNS, "is_reply")).is_reply & keep_unanswered
    )
    sizes = normalized.groupBy("conv_id").agg(
        (F.count_if("is_reply") + needs_extra_example.cast("int")).alias("examples"),
        F.sum(
            F.octet_length("role")
            + F.octet_length("text")
            + len("".join(template.controls))
        ).alias("size"),
    )
    large_convs = checkpoint(
        sizes.filter(
            f"examples > {examples_per_task:d} OR size > {block_bytes:d}"
        ).drop("size")
    )

    def render(role: Column, text: Column) -> Column:
        trainable_chars = F.when(
            role == target_role, F.length(template.escape(text))
        ).otherwise(0)
        return F.struct(
            template.render(role, text).alias("text"),
            trainable_chars.alias("trainable"),
        )

    examples = _expand_small_conversations(
        sparse_lookup_join(normalized, large_convs, "conv_id", "left_anti"),
        render,
        keep_unanswered,
    )
    if not large_convs.isEmpty():
        large_conv_turns = sparse_lookup_join(
            normalized, large_convs, "conv_id"
        ).filter("examples > 0")
        examples = examples.union(
            _expand_in_blocks(
                large_conv_turns,
                render,
                keep_unanswered,
                examples_per_task,
                block_bytes,
            )
        )
    loss_end = F.length("formatted") - len(template.end_turn)
    loss_columns = [
        (loss_end - F.col("trainable")).alias("loss_start"),
        loss_end.alias("loss_end"),
    ]
    return examples.select(
        "conv_id", "n_turns", "formatted", *loss_columns, "is_last", "is_spread"
    )


def digest_examples(
    examples: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Compute per-conversation checksums from the examples' text and masks, for validation against the source.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256`` hashes the
    unescaped text of all loss masks in order, and ``loss_chars`` is that text's length in code points.
    ``formatted_chars`` is the total length of all examples.
    """
    loss_text = F.col("formatted").substr(
        F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
    )
    turns_digest = let(
        template.parse(F.col("formatted")),
        lambda parsed: F.struct(
            F.size(parsed).cast("long").alias("n_turns"),
            _sha256(
                F.transform(
                    parsed, lambda t: F.format_string("%s\n%s\n", t.role, t.text)
                )
            ).alias("turns_sha256"),
        ),
    )
    parsed_examples = examples.select(
        "conv_id",
        "is_spread",
        F.when(F.col("is_last"), turns_digest).alias("turns"),
        F.struct("n_turns", template.unescape(loss_text).alias("text")).alias("reply"),
        F.length("formatted").alias("chars"),
    )

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy("conv_id").agg(
            F.max("turns").alias("turns"),
            F.sort_array(F.collect_list("reply")).text.alias("replies"),
            F.sum("chars").alias("formatted_chars"),
        )

    # Aggregate small conversations separately: they are already partitioned by conv_id and need no shuffle.
    totals = aggregate(parsed_examples.filter("NOT is_spread")).union(
        aggregate(parsed_examples.filter("is_spread"))
    )
    return totals.select(
        "conv_id",
        "turns.*",
        F.length(F.array_join("replies", "")).cast("long").alias("loss_chars"),
        _sha256(F.col("replies")).alias("loss_sha256"),
        "formatted_chars",
    )


def _expand_small_conversations(
    turns: DataFrame, render: _Renderer, keep_unanswered: bool
) -> DataFrame:
    """Build examples for conversations small enough to collect into one row each."""
    turn_struct = F.struct(*_TURN_SORT_COLUMNS, "text", "is_reply")
    conversations = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn_struct)).alias("turns")
    )

    def is_example_end(n_turns: Column) -> Column:
        return (
            F.element_at("turns", n_turns).is_reply
            | (n_turns == F.size("turns")) & keep_unanswered
        )

    rendered = conversations.select(
        "conv_id",
        F.filter(F.sequence(F.lit(1), F.size("turns")), is_example_end).alias("ends"),
        F.transform("turns", lambda turn: render(turn.role, turn.text)).alias("turns"),
    )
    return rendered.selectExpr(
        "*", "array_max(ends) AS last_end", "explode(ends) AS n_turns"
    ).selectExpr(
        "conv_id",
        "n_turns",
        "array_join(slice(turns.text, 1, n_turns), '') AS formatted",
        "element_at(turns, n_turns).trainable AS trainable",
        "n_turns = last_end AS is_last",
        "false AS is_spread",
    )


def _expand_in_blocks(
    turns: DataFrame,
    render: _Renderer,
    keep_unanswered: bool,
    examples_per_task: int,
    block_bytes: int,
) -> DataFrame:
    """Build examples for conversations of any size. Each turn must carry its conversation's ``examples`` count."""
    turns = turns.withColumn("shown", render(F.col("role"), F.col("text")))
    aggregates = {
        "n_turns": RunningAggregate("sum", "1L"),
        "all_turns": RunningAggregate("sum", "1L", "all"),
        "replies": RunningAggregate("sum", "int(is_reply)"),
        "chars": RunningAggregate("sum", "length(shown.text)"),
        "bytes": RunningAggregate("sum", "octet_length(shown.text)"),
    }
    numbered = with_running_aggregates(
        turns, ["conv_id"], _TURN_SORT_COLUMNS, aggregates, ties=["text"]
    ).drop("text")
    numbered = checkpoint(
        numbered.withColumn("block", F.expr(f"bytes DIV {block_bytes:d}"))
    )
    blocks = numbered.groupBy("conv_id", "block").agg(
        _concat_ordered("n_turns", "shown.text").alias("text")
    )

    end_expr = "struct(int(n_turns) AS n_turns, int(chars) AS chars, shown.trainable, example = examples AS is_last)"
    batches = (
        numbered.filter(
            F.col("is_reply") | F.expr("n_turns = all_turns") & keep_unanswered
        )
        .withColumn("example", F.expr("replies + int(NOT is_reply)"))
        .groupBy("conv_id", F.expr(f"(example - 1) DIV {examples_per_task:d} AS batch"))
        .agg(
            F.max("block").alias("last_block"),
            F.expr(f"collect_list({end_expr}) AS ends"),
        )
    )
    required_blocks = batches.selectExpr(
        "conv_id", "batch", "explode(sequence(0, last_block)) AS block"
    )
    return (
        union_all(
            [
                lookup_join(required_blocks, blocks, ["conv_id", "block"], "inner"),
                batches,
            ]
        )
        .repartition("conv_id", "batch")
        .groupBy("conv_id", "batch")
        .agg(
            _concat_ordered("block", "text").alias("context"),
            F.any_value("ends", True).alias("ends"),
        )
        # Unlike ``inline``, ``explode`` lets Spark prune this branch when a downstream filter excludes it.
        .selectExpr("conv_id", "context", "explode(ends) AS end")
        .select("conv_id", "context", "end.*")
        .selectExpr(
            "conv_id",
            "n_turns",
            "left(context, chars) AS formatted",
            "trainable",
            "is_last",
            "true is_spread",
        )
    )


def _concat_ordered(sort_column: str, text_column: str) -> Column:
    return F.expr(
        f"concat_ws('', sort_array(collect_list(struct({sort_column}, {text_column} AS text))).text)"
    )


def _sha256(texts: Column) -> Column:
    return F.sha2(F.array_join(texts, ""), 256)
