"""Grouping a corpus's words with the more frequent spellings that lie one edit away.

Near pairs come from the finite-state composition in ``automata``. A vocabulary grows with its corpus, so its
acceptor is never built whole. The composition's paths are parted by how they leave the initial state:

- Those that copy a letter stay among the words that start with it. The state after that letter is the initial
  state of a smaller partition.
- Those that edit at once copy all the rest, so they stay among the words that have the same ending.

A partition that is still too large is parted again in the same way. Each path lies in exactly one partition.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millage.functions import prevent_pushdown
from millage.llm.automata import (
    MAY_EDIT,
    MUST_EDIT,
    iter_accepted_pairs,
    build_minimal_acceptor,
)
from millage.llm.corpus import limit_arrow_batches
from millage.operators.joins import broadcast_if_small, lookup_join, union_all
from millage.operators.tasks import register_module_by_value
from millage.sources.scratch import checkpoint, store

register_module_by_value(__name__)

LETTERS = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH = 5
MIN_COUNT = 3
MIN_RATIO = 2
LETTERS_PER_PARTITION = 50_000

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PAIR_BATCH_SIZE = 2**16

# A partition's words share a prefix and suffix. The edit is 'anywhere' after the prefix, directly after it ('first'),
# or the entire infix ('alone'). In the last case words differ by one letter, so the alphabet bounds the partition size.
_PARTITION_COLUMNS = ["prefix", "suffix", "edit"]
_INFIX_SQL = (
    "substr(word, length(prefix) + 1, length(word) - length(prefix) - length(suffix))"
)


def extract_words(
    docs: DataFrame, min_length: int = MIN_LENGTH, letter_pattern: str = LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` ``letter_pattern`` characters.

    Only A-Z is lowercased. Null or empty text yields no words, texts are never truncated, and
    rows are not deduplicated.
    """
    matches = F.regexp_extract_all(
        "text", F.lit(f"{letter_pattern}{{{min_length:d},}}+"), 0
    )
    words = docs.select("doc_id", F.explode(matches).alias("word"))
    return words.withColumn(
        "word", prevent_pushdown(F.translate("word", _CAPITALS, _CAPITALS.lower()))
    )


def count_words(
    words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return each ``word`` with at least ``min_length`` code points and a count ``n`` of at least ``min_count``."""
    counts = (
        words.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    return counts.filter(F.col("n") >= min_count)


def group_variants(
    vocabulary: DataFrame,
    min_ratio: float = MIN_RATIO,
    letters_per_partition: int = LETTERS_PER_PARTITION,
) -> DataFrame:
    """Return each vocabulary ``word`` with its ``form``, ``root``, count ``n``, ``n_near`` and ``form_n``.

    Words are near if they differ by one inserted, deleted or substituted code point. A word's form is its most
    frequent near word, with ties broken by code point order, if that is at least ``min_ratio`` times as frequent.
    Otherwise ``form`` and ``form_n`` are null. The root is found by following forms transitively.

    Rows with a null word or without a positive ``n`` are dropped, and counts of duplicate words are summed. Words may
    have any length, other columns are ignored, and empty input returns an empty DataFrame. ``letters_per_partition``
    only controls partitioning and does not affect the result.
    """
    if min_ratio <= 1:
        raise ValueError(
            "a form must be more frequent than its variants, or following the forms might never end"
        )
    counts = (
        vocabulary.filter("word IS NOT NULL AND n > 0")
        .groupBy("word")
        .agg(F.sum("n").cast("long").alias("n"))
    )
    counts = store(counts)
    symmetric_pairs_sql = "inline(array((a, a_n, b, b_n), (b AS a, b_n AS a_n, a AS b, a_n AS b_n))) AS (word, n, near, near_n)"
    word_forms = store(
        union_all(
            [
                counts,
                find_near_pairs(counts, letters_per_partition).selectExpr(
                    symmetric_pairs_sql
                ),
            ]
        )
        .groupBy("word", "n")
        .agg(
            F.expr("count(near) AS n_near"),
            F.expr("min(if(near IS NULL, NULL, (-near_n AS minus_n, near))) AS best"),
        )
        .withColumn(
            "best",
            F.when(-F.col("best.minus_n") >= min_ratio * F.col("n"), F.col("best")),
        )
        .selectExpr(
            "word", "best.near AS form", "n", "n_near", "-best.minus_n AS form_n"
        )
    )
    with_roots = word_forms.join(_resolve_roots(word_forms), "word", "left")
    return with_roots.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def find_near_pairs(
    vocabulary: DataFrame, letters_per_partition: int = LETTERS_PER_PARTITION
) -> DataFrame:
    """Return each near pair once, as ``a`` and ``b`` with their counts. Expects distinct rows of ``word`` and ``n``."""

    def enumerate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for prefix, edit, members in zip(*batch.columns, strict=True):
                words, counts = members.values.flatten()
                indices = {
                    word[len(prefix.as_py()) :]: index
                    for index, word in enumerate(words.to_pylist())
                }
                pairs = iter_accepted_pairs(
                    build_minimal_acceptor(indices),
                    MAY_EDIT if edit.as_py() == "anywhere" else MUST_EDIT,
                )
                for pair_batch in itertools.batched(
                    ((indices[a], indices[b]) for a, b in pairs), _PAIR_BATCH_SIZE
                ):
                    a, b = map(pa.array, zip(*pair_batch, strict=True))
                    yield pa.record_batch(
                        {
                            "a": words.take(a),
                            "a_n": counts.take(a),
                            "b": words.take(b),
                            "b_n": counts.take(b),
                        }
                    )

    limit_arrow_batches(vocabulary.sparkSession)
    partitions = partition_vocabulary(vocabulary, letters_per_partition).groupBy(
        *_PARTITION_COLUMNS
    )
    word_groups = partitions.agg(
        F.expr("collect_list(struct(word, bigint(n))) AS members")
    ).filter("size(members) > 1")
    schema = "a string, a_n long, b string, b_n long"
    return word_groups.select("prefix", "edit", "members").mapInArrow(
        enumerate_pairs, schema
    )


def partition_vocabulary(
    vocabulary: DataFrame, letters_per_partition: int = LETTERS_PER_PARTITION
) -> DataFrame:
    """Assign each word to all of its partitions, keyed by ``prefix``, ``suffix`` and ``edit``.

    A partition exceeds ``letters_per_partition`` only if it holds a single word or its words differ by one letter.
    """
    root_partition = vocabulary.selectExpr(
        "word", "n", "'' AS prefix", "'' AS suffix", "'anywhere' AS edit", "0 AS shared"
    )
    entries = _split_partitions(root_partition)
    finalized = []
    remaining_sql = f"if(edit = 'anywhere', {_INFIX_SQL}, reverse({_INFIX_SQL}))"
    char_matches_sql = (
        "zip_with(split(lowest, ''), split(highest, ''), (a, b) -> a <=> b)"
    )
    while True:
        sizes = (
            entries.filter("edit <> 'alone'")
            .groupBy(*_PARTITION_COLUMNS)
            .agg(F.expr("count(*) AS words"), F.expr("sum(length(word)) AS letters"))
        )
        oversized = broadcast_if_small(
            sizes.filter(f"words > 1 AND letters > {letters_per_partition:d}")
        )
        if oversized.isEmpty():
            return union_all([*finalized, entries])
        finalized.append(
            lookup_join(entries, oversized, _PARTITION_COLUMNS, "left_anti")
        )
        entries = checkpoint(
            lookup_join(entries, oversized, _PARTITION_COLUMNS, "left_semi")
        )
        # The common prefix of the min and max values is shared by the whole partition, so skip it in one step.
        bounds = entries.groupBy(*_PARTITION_COLUMNS).agg(
            F.expr(f"min({remaining_sql}) AS lowest"),
            F.expr(f"max({remaining_sql}) AS highest"),
        )
        shared_lengths = bounds.selectExpr(
            *_PARTITION_COLUMNS,
            f"int(array_position({char_matches_sql}, false)) - 1 AS shared",
        )
        entries = _split_partitions(
            lookup_join(entries, broadcast_if_small(shared_lengths), _PARTITION_COLUMNS)
        )


def _split_partitions(entries: DataFrame) -> DataFrame:
    """Assign entries to subpartitions, skipping the ``shared`` letters common to all words in a partition."""
    prefix_length = "length(prefix) + shared"
    suffix_length = "length(suffix) + shared"

    def build_key_sql(condition: str, prefix: str, suffix: str, edit: str) -> str:
        return f"if({condition}, ({prefix} AS prefix, {suffix} AS suffix, '{edit}' AS edit), NULL)"

    partition_keys = [
        build_key_sql(
            "edit = 'anywhere' AND unread > 0",
            f"left(word, {prefix_length} + 1)",
            "suffix",
            "anywhere",
        ),
        build_key_sql(
            "edit = 'anywhere' AND unread > 0",
            f"left(word, {prefix_length})",
            "right(word, 1)",
            "first",
        ),
        build_key_sql(
            "edit = 'anywhere' AND unread < 2",
            f"left(word, {prefix_length})",
            "suffix",
            "alone",
        ),
        build_key_sql(
            "edit = 'first' AND unread > 0",
            "prefix",
            f"right(word, {suffix_length} + 1)",
            "first",
        ),
        build_key_sql(
            "edit = 'first' AND unread < 2",
            "prefix",
            f"right(word, {suffix_length})",
            "alone",
        ),
    ]
    with_remaining = entries.withColumn(
        "unread", F.expr("length(word) - length(prefix) - length(suffix) - shared")
    )
    return with_remaining.selectExpr(
        "word", "n", f"inline(array_compact(array({', '.join(partition_keys)})))"
    )


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each word that has a form by pointer jumping, doubling the hops on each iteration."""
    edges = word_forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hops = checkpoint(
            lookup_join(
                edges, edges.selectExpr("word AS root", "root AS beyond"), "root"
            )
        )
        edges = next_hops.selectExpr("word", "coalesce(beyond, root) AS root")
        if next_hops.filter("beyond IS NOT NULL").isEmpty():
            return edges
