"""Exact 2D range sums over many boxes, without joining boxes to points.

A box's total follows by inclusion-exclusion from the sums south-west of its four corners. Points and corners
are partitioned into grid columns with equal, task-sized row counts, and a sweep computes the contribution of a
corner's own column. Columns are then merged into blocks level by level, with a fixed fan-in. Each block is split
into task-sized grid rows, so the contribution of its earlier parts south of a corner consists of a partial row,
computed by another sweep, and whole cells, computed by prefix sums. The number of cells grows only in
proportion to the data, and the cost of a box does not depend on its size.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millage.operators.joins import broadcast_if_small, lookup_join, union_all
from millage.operators.ordered import with_slice
from millage.operators.tasks import (
    apply_to_slices,
    register_module_by_value,
    compute_task_count,
)
from millage.sources.scratch import checkpoint

register_module_by_value(__name__)

BOX_COLUMNS = ("west", "east", "south", "north")
ROWS_PER_STRIP = 250_000
PARTS_PER_BLOCK = 1024

# ``x_side`` and ``y_side`` break ties between a corner and points with the same coordinate, so that box
# bounds are inclusive. ``sign`` is the corner's inclusion-exclusion sign, and is 0 for a point.
_CORNERS_SQL = """stack(4,
    east,  1, north,  1,  1,
    west, -1, north,  1, -1,
    east,  1, south, -1, -1,
    west, -1, south, -1,  1
) AS (x, x_side, y, y_side, sign)"""


def sums_in_boxes(
    boxes: DataFrame,
    points: DataFrame,
    weights: Sequence[str],
    rows_per_strip: int = ROWS_PER_STRIP,
    parts_per_block: int = PARTS_PER_BLOCK,
) -> DataFrame:
    """Return one row per distinct box with the sum of each weight over the points inside it, bounds inclusive.

    ``boxes`` has the columns in ``BOX_COLUMNS``, and ``points`` has ``x``, ``y`` and the weight columns.
    Weights must be integers whose total fits in 64 bits; nulls are treated as 0.
    """
    corners = (
        boxes.select(*BOX_COLUMNS)
        .distinct()
        .selectExpr(*BOX_COLUMNS, _CORNERS_SQL, *(f"0L AS {name}" for name in weights))
    )
    point_totals = (
        points.groupBy("x", "y")
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in weights))
        .selectExpr("*", "0 AS x_side", "0 AS y_side", "0 AS sign")
    )
    events = checkpoint(union_all([corners, point_totals]))
    num_strips = compute_task_count(events, rows_per_strip)
    events = with_slice(
        events, ["x", "x_side", "y", *BOX_COLUMNS], "grid_column", num_strips
    )

    partial_sums = [
        _sums_within_strips(
            events.selectExpr("*", "0 AS block"), "grid_column", weights, num_strips
        )
    ]
    part_width = 1
    while part_width < num_strips:
        parts = min(parts_per_block, -(-num_strips // part_width))
        blocks = events.selectExpr(
            "*",
            f"grid_column DIV {part_width * parts} AS block",
            f"int(grid_column DIV {part_width} % {parts}) AS part",
        )
        blocks = with_slice(
            blocks, ["block", "y", "y_side", "x", *BOX_COLUMNS], "grid_row", num_strips
        )
        part_events = blocks.withColumns({"x": F.col("part"), "x_side": -F.abs("sign")})
        partial_sums += [
            _sums_within_strips(part_events, "grid_row", weights, num_strips),
            _sums_of_cells(blocks, weights, parts),
        ]
        part_width *= parts
    return (
        union_all(partial_sums)
        .groupBy(*BOX_COLUMNS)
        .agg(*(F.expr(f"sum(sign * {name}) AS {name}") for name in weights))
    )


def _sums_within_strips(
    events: DataFrame, strip_col: str, weights: Sequence[str], num_strips: int
) -> DataFrame:
    """For each corner, sum the weights of the points south-west of it in the same strip and block."""
    output_cols = [*BOX_COLUMNS, "sign", *weights]

    def sweep_strip(strip: pa.Table) -> pa.Table:
        # Sort blocks descending along x and ascending along y, so that no block contributes to another's sums.
        strip = strip.take(
            np.lexsort(
                [
                    strip["x_side"].to_numpy(),
                    strip["x"].to_numpy(),
                    -strip["block"].to_numpy(),
                ]
            )
        )
        y_ranks = np.argsort(
            np.lexsort([strip[name].to_numpy() for name in ("y_side", "y", "block")])
        )
        sums = _compute_dominance_sums(
            y_ranks, np.column_stack([strip[name].to_numpy() for name in weights])
        )
        result = pa.table(
            [*(strip[name] for name in (*BOX_COLUMNS, "sign")), *sums.T],
            names=output_cols,
        )
        return result.filter(strip["sign"].to_numpy() != 0)

    sweep_input = events.select(
        strip_col, "block", "x", "x_side", "y", "y_side", *output_cols
    )
    return apply_to_slices(
        sweep_input,
        strip_col,
        num_strips,
        sweep_strip,
        events.select(*output_cols).schema,
    )


def _compute_dominance_sums(ranks: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each row, sum the weights of the preceding rows with a lower rank. ``ranks`` must be a permutation.

    Any two ranks have exactly one most significant differing bit. For each bit, rows are grouped by their higher
    bits, preserving order, and rows with the bit set accumulate the weights of preceding rows with it unset.
    """
    sums = np.zeros_like(weights)
    original_ranks = ranks
    for bit in reversed(range(len(ranks).bit_length())):
        is_high = ((ranks >> bit) & 1).astype(bool)[:, None]
        low_weights = np.where(is_high, 0, weights)
        prefix_sums = np.cumsum(low_weights, axis=0) - low_weights
        group_start = (ranks >> (bit + 1)) << (bit + 1)
        sums += np.where(is_high, prefix_sums - prefix_sums[group_start], 0)
        sort_order = np.argsort(ranks >> bit, kind="stable")
        ranks = ranks[sort_order]
        weights = weights[sort_order]
        sums = sums[sort_order]
    return sums[original_ranks]


def _sums_of_cells(events: DataFrame, weights: Sequence[str], parts: int) -> DataFrame:
    """For each corner, sum the weights of its block's points in both an earlier part and an earlier grid row."""
    cell_keys = ["block", "grid_row", "part"]
    grid_rows = events.select("block", "grid_row").distinct()
    all_cells = grid_rows.selectExpr("*", f"explode(sequence(0, {parts - 1})) AS part")
    totals = union_all(
        [events.filter("sign = 0").select(*cell_keys, *weights), all_cells]
    ).groupBy(*cell_keys)
    totals = totals.agg(*(F.expr(f"sum({name}) AS {name}") for name in weights))
    for order_col, partition_col in (("part", "grid_row"), ("grid_row", "part")):
        window_sql = f"PARTITION BY block, {partition_col} ORDER BY {order_col} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        totals = totals.selectExpr(
            *cell_keys,
            *(f"sum({name}) OVER ({window_sql}) AS {name}" for name in weights),
        )
    return lookup_join(
        events.filter("sign <> 0").select(*BOX_COLUMNS, "sign", *cell_keys),
        broadcast_if_small(totals),
        cell_keys,
    ).drop(*cell_keys)
