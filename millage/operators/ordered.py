"""Ranks and running aggregates over groups of any size.

A window function processes each group in one task, and a single tax class can cover most of a city.
To avoid this skew, rows are range-partitioned into equal-sized slices. Windows are evaluated within
each slice and then combined with the aggregates of the preceding and following slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millage.operators.joins import lookup_join
from millage.sources.scratch import checkpoint, store


class RunningAggregate(NamedTuple):
    """An aggregate of ``column`` over a whole group, or preceding or following rows with or without the current row."""

    function: Literal["sum", "min", "max"]
    column: str
    span: Literal["up_to", "before", "onward", "after", "all"] = "up_to"


_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

# SQL templates for merging two partial aggregates, either of which may be null.
_COMBINE_SQL = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


def with_slice(
    df: DataFrame,
    order_by: Sequence[str],
    slice_col: str,
    num_slices: int | None = None,
) -> DataFrame:
    """Range-partition the rows on ``order_by`` and add the partition ID as ``slice_col``.

    If ``num_slices`` is omitted, Spark sizes the slices like any other shuffle partitions. Slice boundaries
    are sampled, so the result is checkpointed to keep them consistent for all downstream steps.
    """
    partitioned = (
        df.repartitionByRange(num_slices, *order_by)
        if num_slices
        else df.repartitionByRange(*order_by)
    )
    return checkpoint(partitioned.withColumn(slice_col, F.spark_partition_id()))


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates, sorted by ``order_by`` ascending. The ordering must be unique within each group.

    The tie-breaker columns in ``ties`` are not used for range partitioning, so they can be too wide to sample.
    """
    keys = [*by, "_slice"]
    sliced = with_slice(df, [*by, *order_by], "_slice")

    partial_aggs = []
    offset_exprs = []
    result_exprs = []
    for name, (function, column, span) in aggregates.items():
        partial_aggs.append(F.expr(f"{function}({column}) AS _{name}"))
        offset_exprs.append(
            f"{function}(_{name}) OVER {_window_sql(by, ['_slice'], span, _PRECEDING_FRAME)} AS _{name}"
        )
        frame = _PRECEDING_FRAME if span in ("before", "after") else _CUMULATIVE_FRAME
        local_agg = f"{function}({column}) OVER {_window_sql(keys, [*order_by, *ties], span, frame)}"
        combine_sql = "coalesce({0}, {1})" if span == "all" else _COMBINE_SQL[function]
        result_exprs.append(f"{combine_sql.format(f'_{name}', local_agg)} AS {name}")

    # Only groups that cross a slice boundary need an offset, so there are at most two rows per slice.
    offsets = (
        sliced.groupBy(*keys)
        .agg(*partial_aggs)
        .selectExpr(
            *keys,
            *offset_exprs,
            f"count(*) OVER {_window_sql(by, ['_slice'], 'all', _UNBOUNDED_FRAME)} AS _slices",
        )
        .filter("_slices > 1")
    )
    return lookup_join(sliced, F.broadcast(offsets), keys).selectExpr(
        *df.columns, *result_exprs
    )


def with_rank(df: DataFrame, by: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Add each row's 1-based ``rank`` within its group, sorted by ``order_by`` ascending, and its ``group_size``."""
    aggregates = {
        "rank": RunningAggregate("sum", "1L"),
        "group_size": RunningAggregate("sum", "1L", "all"),
    }
    return with_running_aggregates(df, by, order_by, aggregates)


def top_k(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``rank_col``.

    For ``k`` up to 1000, Spark also applies the limit before the shuffle, so each task shuffles at
    most ``k`` rows of a skewed group.
    """
    return df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    ).filter(f"{rank_col} <= {k:d}")


def checkpoint_with_surrogate_key(
    df: DataFrame, key_col: str, surrogate_col: str
) -> DataFrame:
    """Materialize the rows with a numeric ``surrogate_col`` that can be shuffled in place of ``key_col``.

    The surrogate key preserves ordering and equality. Its values are not consecutive and vary between calls.
    """
    sorted_df = (
        df.repartitionByRange(key_col)
        .sortWithinPartitions(key_col)
        .withColumn(surrogate_col, F.monotonically_increasing_id())
    )
    return store(
        sorted_df.withColumn(
            surrogate_col, F.min(surrogate_col).over(Window.partitionBy(key_col))
        )
    )


def _window_sql(
    partition_by: Sequence[str], order_by: Sequence[str], span: str, frame: str
) -> str:
    # Spark recomputes an UNBOUNDED FOLLOWING frame for every row, so forward-looking spans sort descending instead.
    ordering = ", ".join(
        f"{column} DESC" if span in ("onward", "after") else column
        for column in order_by
    )
    partitioning = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    return f"({partitioning} ORDER BY {ordering} {_UNBOUNDED_FRAME if span == 'all' else frame})"
