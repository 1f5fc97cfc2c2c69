"""Diff two versions of a keyed table and merge the changes into the target table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millage.operators.joins import broadcast_if_small


def compare_versions(
    old: DataFrame, new: DataFrame, key_expr: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Return one row per value of ``key_expr`` with its ``key``, ``old`` and ``new`` row structs, and an ``action``.

    The action is ``insert``, ``delete``, ``update`` if any of ``compare_cols`` differs, or ``keep`` otherwise.
    Column comparisons are null-safe. Both versions must have the same columns and at most one row per key.
    """

    def to_keyed_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.selectExpr(
            f"{key_expr} AS key", f"struct({', '.join(old.columns)}) AS {alias}"
        )

    unchanged = " AND ".join(
        f"old.{column} <=> new.{column}" for column in compare_cols
    )
    return (
        to_keyed_struct(old, "old")
        .join(to_keyed_struct(new, "new"), "key", "full")
        .selectExpr(
            "*",
            f"""CASE
            WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' WHEN {unchanged} THEN 'keep' ELSE 'update'
        END AS action""",
        )
    )


def apply_changes(target: DataFrame, changes: DataFrame, key_expr: str) -> DataFrame:
    """Return ``target`` with the inserts, updates and deletes from ``compare_versions`` applied."""
    changes = changes.filter("action <> 'keep'")
    changed_keys = broadcast_if_small(changes.select("key"))
    unchanged = (
        target.selectExpr("*", f"{key_expr} AS key")
        .join(changed_keys, "key", "anti")
        .drop("key")
    )
    return unchanged.unionByName(changes.filter("action <> 'delete'").select("new.*"))
