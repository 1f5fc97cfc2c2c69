"""Exact similarity join for strings within a Levenshtein distance of two.

If a string is split into five segments, two edits leave at least three intact (based on Li, Deng, Wang and
Feng, "Pass-Join", 2011). Each known string is therefore indexed by every combination of three segments, and
each typed string probes every position those segments could have shifted to. When many strings share the same
three segments, as addresses on a long street do, the bucket is split recursively on the remaining two.
Only strings that still share a bucket are compared, and there are no false negatives.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millage.operators.joins import lookup_join, split_by_bitmap_filter, union_all
from millage.sources.scratch import checkpoint

MAX_EDITS = 2
_PIECES = 5

# Each layout holds (start, end, length delta) for two gaps: the segments the gap spans, and how many more
# characters it has in the typed string. Two edits in the same or adjacent segments form a single gap.
_LAYOUTS = [
    *(
        (segment, segment + 2, delta, _PIECES, _PIECES, 0)
        for segment in range(_PIECES - 1)
        for delta in range(-2, 3)
    ),
    *(
        (first, first + 1, first_delta, second, second + 1, second_delta)
        for first, second in combinations(range(_PIECES), 2)
        for first_delta, second_delta in product((-1, 0, 1), repeat=2)
        if second > first + 1
    ),
]
_UNEDITED_LAYOUTS = [layout for layout in _LAYOUTS if layout[2] == layout[5] == 0]

# Approximate cost, in comparisons, of indexing a string in one more bucket.
COMPARISONS_PER_FILING = 8


def close_spellings(typed: DataFrame, known: DataFrame) -> DataFrame:
    """Return all distinct pairs of ``typed`` and ``known`` strings whose edit distance (``edits``) is at most two.

    Each input has a single string column. An edit inserts, deletes or replaces one code point.
    """
    typed, known = (
        checkpoint(df.toDF("text").dropna().distinct()).selectExpr(
            "text", "0L AS bucket", "text AS rest"
        )
        for df in (typed, known)
    )
    candidates = []
    while True:
        typed, known = _rebucket(typed, _LAYOUTS), _rebucket(known, _UNEDITED_LAYOUTS)
        # Few of a known string's buckets are probed, so filter out the rest before the shuffle.
        known, _ = split_by_bitmap_filter(known, typed, ["bucket"])
        oversized_buckets = checkpoint(_find_oversized_buckets(typed, known))
        if oversized_buckets.isEmpty():
            candidates.append(_join_on_bucket(typed, known))
            break
        candidates.append(
            _join_on_bucket(
                lookup_join(typed, oversized_buckets, "bucket", "anti"), known
            )
        )
        typed, known = (
            checkpoint(lookup_join(df, oversized_buckets, "bucket", "semi"))
            for df in (typed, known)
        )
    return (
        union_all(candidates)
        .selectExpr(
            "typed", "known", f"levenshtein(typed, known, {MAX_EDITS}) AS edits"
        )
        .filter("edits >= 0")
        .distinct()
    )


def _rebucket(texts: DataFrame, layouts: list[tuple[int, ...]]) -> DataFrame:
    """Return one row per string and layout, bucketed by its intact segments, with the gaps concatenated as ``rest``."""
    layout_structs = ", ".join(f"struct{layout}" for layout in layouts)
    return (
        texts.selectExpr(
            "*",
            f"inline(array({layout_structs})) AS (start1, end1, growth1, start2, end2, growth2)",
        )
        .selectExpr(
            "*",
            "length(rest) - growth1 - growth2 AS known_length",
            f"int(start1 * known_length DIV {_PIECES}) AS a",
            f"int(end1 * known_length DIV {_PIECES}) + growth1 AS b",
            f"int(start2 * known_length DIV {_PIECES}) + growth1 AS c",
            f"int(end2 * known_length DIV {_PIECES}) + growth1 + growth2 AS d",
        )
        .filter("known_length >= 0 AND a <= b AND c <= d")
        .selectExpr(
            "text",
            "xxhash64(bucket, known_length, start1, start2, left(rest, a), substr(rest, b + 1, c - b),"
            " substr(rest, d + 1)) AS bucket",
            "substr(rest, a + 1, b - a) || substr(rest, c + 1, d - c) AS rest",
        )
    )


def _find_oversized_buckets(typed: DataFrame, known: DataFrame) -> DataFrame:
    """Return the buckets that are cheaper to split again than to compare pairwise."""
    # Once at most MAX_EDITS characters remain, further splitting cannot prune any candidates.
    splittable = known.filter(f"length(rest) > {MAX_EDITS}")
    index_entries = f"(typed * {len(_LAYOUTS)} + known * {len(_UNEDITED_LAYOUTS)})"
    return (
        union_all(
            [
                typed.selectExpr("bucket", "1 AS typed"),
                splittable.selectExpr("bucket", "1 AS known"),
            ]
        )
        .groupBy("bucket")
        .agg(F.expr("double(count(typed)) AS typed"), F.expr("count(known) AS known"))
        .filter(f"typed * known > {COMPARISONS_PER_FILING} * {index_entries}")
        .select("bucket")
    )


def _join_on_bucket(typed: DataFrame, known: DataFrame) -> DataFrame:
    # Force a sort-merge join: Spark's size estimates ignore the exploded layouts, so neither side is safe to broadcast.
    known = known.selectExpr("bucket", "text AS known").hint("merge")
    return (
        typed.selectExpr("bucket", "text AS typed").join(known, "bucket").drop("bucket")
    )
