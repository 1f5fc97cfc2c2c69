"""Joins and unions shared by the jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millage.sources.scratch import checkpoint

MAX_BROADCAST_BYTES = 32 * 2**20
MAX_SIEVE_BYTES = 32 * 2**20

_BITMAP_BITS_PER_KEY = 128
# The size of the bitmaps that ``bitmap_construct_agg`` builds.
_PAGE_BITS = 2**15


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Checkpoint ``table`` and hint a broadcast join if it is small, or a sort-merge join otherwise.

    Adaptive query execution would also detect a small table, but only after shuffling the large side.
    """
    table = checkpoint(table)
    return F.broadcast(table) if _is_broadcastable(table) else table.hint("merge")


def lookup_join(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join the lookup ``table`` to potentially skewed ``rows`` using null-safe equality.

    A lookup table is usually aggregated on its join keys, so Spark reuses the aggregate's
    partitioning. Adaptive query execution can only split a skewed join that reads two shuffles
    directly, so a hot key would end up in a single task. Null-safe keys are hashed differently,
    which forces a separate shuffle of the table. Spark then measures its actual size and either
    broadcasts it, if it is small, or splits the skewed partitions.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return rows.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def sparse_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str,
    how: Literal["left", "left_anti", "left_semi"] = "left",
) -> DataFrame:
    """Run a ``lookup_join`` optimized for wide rows with a low match rate.

    A small ``table`` is broadcast. For a larger one, only a bitmap filter is broadcast, and the rows it rules out
    skip the shuffle. In that case ``rows`` is read twice, so it must be deterministic.
    """
    table = checkpoint(table)
    if _is_broadcastable(table):
        return lookup_join(rows, F.broadcast(table), on, how)
    candidates, unmatched = split_by_bitmap_filter(rows, table, [on])
    joined = lookup_join(candidates, table.hint("merge"), on, how)
    return joined if how == "left_semi" else union_all([joined, unmatched])


def split_by_bitmap_filter(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches without shuffling them.

    The ``keys`` of the materialized ``table`` are hashed into a bitmap of at most ``MAX_SIEVE_BYTES``. The false
    positive rate is under 1% for up to two million keys, and about a third at a hundred million. Matching is null-safe.
    """
    if rows.select(*keys).dtypes != table.select(*keys).dtypes:
        raise ValueError("keys of different types have different hashes")
    num_bits = min(8 * MAX_SIEVE_BYTES, _BITMAP_BITS_PER_KEY * (table.count() + 1))
    bit_index = f"pmod(xxhash64({', '.join(f'`{key}`' for key in keys)}), {num_bits})"
    page = f"{bit_index} DIV {_PAGE_BITS} AS _sieve_page"
    bit = f"{bit_index} % {_PAGE_BITS} AS _sieve_bit"
    pages = (
        table.selectExpr(page, bit)
        .groupBy("_sieve_page")
        .agg(F.expr("bitmap_construct_agg(_sieve_bit) _sieve"))
    )
    # Convert to an array of 64-bit words: Spark copies a binary value on every read, but reads array elements in place.
    word = "bigint(conv(hex(substring(_sieve, 8 * word + 1, 8)), 16, -10))"
    pages = pages.withColumn(
        "_sieve",
        F.expr(f"transform(sequence(0, {_PAGE_BITS // 64 - 1}), word -> {word})"),
    )

    joined = lookup_join(
        rows.selectExpr("*", page, bit), F.broadcast(pages), "_sieve_page"
    )
    # Words are big-endian, so XOR with 56 reverses the byte order.
    may_match = F.expr(
        "getbit(_sieve[int(_sieve_bit DIV 64)], int(_sieve_bit % 64) ^ 56) <=> 1"
    )
    return tuple(
        joined.filter(condition).drop("_sieve", "_sieve_page", "_sieve_bit")
        for condition in (may_match, ~may_match)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _is_broadcastable(table: DataFrame) -> bool:
    # A row's JSON length, including field names, approximates its size in a hash table.
    return (
        table.selectExpr("coalesce(sum(octet_length(to_json(struct(*)))), 0)").first()[
            0
        ]
        <= MAX_BROADCAST_BYTES
    )
