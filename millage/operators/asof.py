"""A two-sided as-of join that finds the nearest preceding and following reference rows for each position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millage.operators.joins import union_all
from millage.operators.ordered import RunningAggregate, with_running_aggregates


def find_asof_neighbours(
    positions: DataFrame, reference: DataFrame, by: Sequence[str], on: str
) -> DataFrame:
    """Return the reference rows ``below``, ``at`` and ``above`` each distinct (``by``, ``on``) key of either table.

    Each is a struct of ``on`` and the non-key reference columns, or null if there is no match; ties at one position
    resolve to the smallest struct. Rows with a missing ``on`` value are dropped. The tables are unioned and sorted
    rather than joined, and groups of any size are distributed across tasks.
    """
    reference_row = F.struct(
        on, *(column for column in reference.columns if column not in (*by, on))
    ).alias("at")
    merged = union_all(
        [reference.select(*by, on, reference_row), positions.select(*by, on)]
    ).dropna(subset=on)
    distinct = merged.groupBy(*by, on).agg(F.min("at").alias("at"))
    neighbours = {
        "below": RunningAggregate("max", "at", "before"),
        "above": RunningAggregate("min", "at", "after"),
    }
    return with_running_aggregates(distinct, by, [on], neighbours)
