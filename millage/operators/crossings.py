"""Distributed line segment intersection.

Segments are assigned to the grid cells they pass through and compared only within a cell. The grid is
adaptive: dense cells are repeatedly subdivided into cells about twice the size of their segments. Where
subdivision cannot help, such as around a point shared by thousands of long segments, the join is salted to
spread the cell's comparisons across tasks. Every crossing is found regardless of the cell boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millage.operators.joins import broadcast_if_small, lookup_join, union_all
from millage.sources.scratch import checkpoint

SEGMENTS_PER_CELL = 256

_CELL_COLUMNS = ["west", "south", "side"]
# Segments are padded by this fraction of the largest coordinate, which far exceeds any rounding error.
_MARGIN = 2.0**-44
# Degrees at nanometre precision. Products of coordinate differences still fit Spark's decimal type.
_EXACT_DECIMAL_TYPE = "decimal(17,14)"


def extract_ring_segments(rings: DataFrame, *keep: str) -> DataFrame:
    """Return a ``segment`` for each non-zero-length edge of each ``ring``, with the smaller endpoint first."""
    endpoints = "inline(arrays_zip(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring) - 1))) AS (a, b)"
    return (
        rings.selectExpr(*keep, endpoints)
        .filter("a <> b")
        .selectExpr(*keep, "least(a, b) AS first", "greatest(a, b) AS last")
        .selectExpr(
            *keep,
            "struct(first[0] AS x1, first[1] AS y1, last[0] AS x2, last[1] AS y2) AS segment",
        )
    )


def find_crossing_segments(
    segments: DataFrame, segments_per_cell: int = SEGMENTS_PER_CELL
) -> DataFrame:
    """Return each distinct pair of crossing segments, ``a`` < ``b``, with their intersection ``x`` and ``y``.

    ``segments`` is the output of ``extract_ring_segments``. Two segments cross if they share exactly one point
    that is not an endpoint of either. Borderline cases use decimal arithmetic, so a vertex whose decimal
    coordinates lie on a line is treated as on it. ``segments_per_cell`` affects only how the work is partitioned.
    """
    segments = checkpoint(segments.select("segment").distinct())
    west, east, south, north = segments.selectExpr(
        "coalesce(min(segment.x1), 0)",
        "coalesce(max(segment.x2), 1)",
        "coalesce(min(least(segment.y1, segment.y2)), 0)",
        "coalesce(max(greatest(segment.y1, segment.y2)), 1)",
    ).first()
    max_coord = max(1.0, -west, east, -south, north)
    root_cell = dict(
        zip(
            _CELL_COLUMNS,
            map(F.lit, (west, south, max(east - west, north - south))),
            strict=True,
        )
    )
    entries = _settle(
        segments.withColumns(root_cell), _MARGIN * max_coord, segments_per_cell
    )

    salt = "pmod(xxhash64(segment), shares)"
    all_salts = "explode(sequence(0, shares - 1))"
    left = entries.selectExpr(
        *_CELL_COLUMNS, "segment AS a", f"{salt} AS a_share", f"{all_salts} AS b_share"
    )
    right = entries.selectExpr(
        *_CELL_COLUMNS, "segment AS b", f"{salt} AS b_share", f"{all_salts} AS a_share"
    )
    overlap = "b.x1 <= a.x2 AND least(b.y1, b.y2) <= greatest(a.y1, a.y2) AND least(a.y1, a.y2) <= greatest(b.y1, b.y2)"
    crosses = f"if({overlap} AND a < b, {_straddles_line_sql('a', 'b', max_coord)} AND {_straddles_line_sql('b', 'a', max_coord)}, false)"
    pairs = (
        left.join(right, [*_CELL_COLUMNS, "a_share", "b_share"])
        .filter(crosses)
        .select("a", "b")
        .distinct()
    )

    fraction_along_a = "try_divide((b.x1 - a.x1) * b_rise - (b.y1 - a.y1) * b_run, a_run * b_rise - a_rise * b_run)"
    deltas = (
        f"{s}.{axis}2 - {s}.{axis}1 AS {s}_{name}"
        for s in "ab"
        for axis, name in (("x", "run"), ("y", "rise"))
    )
    return (
        pairs.selectExpr("a", "b", *deltas)
        .selectExpr("*", f"least(greatest({fraction_along_a}, 0), 1) AS along")
        .selectExpr(
            "a",
            "b",
            "if(b_run = 0, b.x1, a.x1 + along * a_run) AS x",
            "if(b_rise = 0, b.y1, a.y1 + along * a_rise) AS y",
        )
    )


def _settle(entries: DataFrame, margin: float, limit: int) -> DataFrame:
    """Assign segments to leaf cells, with the number of salt buckets (``shares``) needed to stay within ``limit``."""
    extent = f"least(side, greatest(segment.x2 - segment.x1, abs(segment.y2 - segment.y1)) + {2 * margin}D)"
    leaf_entries = []
    while True:
        entries = checkpoint(entries)
        dense_cells = broadcast_if_small(
            entries.groupBy(*_CELL_COLUMNS)
            .agg(
                F.expr(f"ceil(count(*) / {limit:d}) AS shares"),
                F.expr(f"avg({extent}) AS extent"),
            )
            .filter("shares > 1")
            .selectExpr(*_CELL_COLUMNS, "shares", "floor(side / (2 * extent)) AS parts")
        )
        entries = lookup_join(entries, dense_cells, _CELL_COLUMNS).fillna(
            {"shares": 1, "parts": 1}
        )
        leaf_entries.append(entries.filter("parts < 2"))
        if dense_cells.filter("parts >= 2").isEmpty():
            return union_all(leaf_entries)
        entries = _subdivide_cells(entries.filter("parts >= 2"), margin)


def _subdivide_cells(entries: DataFrame, margin: float) -> DataFrame:
    """Split each cell into a ``parts`` by ``parts`` grid and assign its segments to subcells, column by column."""

    def cell_indices_sql(low: str, high: str, origin: str) -> str:
        first, last = (
            f"floor(({end} - {origin}) / step)"
            for end in (f"{low} - {margin}D", f"{high} + {margin}D")
        )
        return f"explode(sequence(least(greatest({first}, 0), parts - 1), least(greatest({last}, 0), parts - 1)))"

    def interpolate_y_sql(x: str, y_if_vertical: str) -> str:
        return f"if(x1 = x2, {y_if_vertical}, y1 + (y2 - y1) * ((least(greatest({x}, x1), x2) - x1) / (x2 - x1)))"

    return (
        entries.selectExpr("*", "segment.*", "side / parts AS step")
        .selectExpr("*", f"{cell_indices_sql('x1', 'x2', 'west')} AS column")
        .selectExpr(
            "*",
            f"{interpolate_y_sql(f'west + column * step - {margin}D', 'y1')} AS entering",
            f"{interpolate_y_sql(f'west + (column + 1) * step + {margin}D', 'y2')} AS leaving",
        )
        .selectExpr(
            "*",
            f"{cell_indices_sql('least(entering, leaving)', 'greatest(entering, leaving)', 'south')} AS row",
        )
        .selectExpr(
            "segment",
            "west + column * step AS west",
            "south + row * step AS south",
            "step AS side",
        )
    )


def _straddles_line_sql(line: str, segment: str, max_coord: float) -> str:
    """Return SQL that checks whether the endpoints of ``segment`` lie strictly on opposite sides of ``line``."""

    def orientation_sql(endpoint: int) -> str:
        coord_pairs = [
            (f"{line}.x2", f"{line}.x1"),
            (f"{segment}.y{endpoint}", f"{line}.y1"),
        ]
        coord_pairs += [
            (f"{line}.y2", f"{line}.y1"),
            (f"{segment}.x{endpoint}", f"{line}.x1"),
        ]
        deltas = [f"({end} - {start})" for end, start in coord_pairs]
        exact_deltas = [
            f"(try_cast({end} AS {_EXACT_DECIMAL_TYPE}) - try_cast({start} AS {_EXACT_DECIMAL_TYPE}))"
            for end, start in coord_pairs
        ]
        area, exact_area = (
            "{} * {} - {} * {}".format(*factors) for factors in (deltas, exact_deltas)
        )
        error_bound = (
            f"{1e-14 * max_coord}D * ({' + '.join(f'abs{delta}' for delta in deltas)})"
        )
        return f"if(abs({area}) > {error_bound}, sign({area}), coalesce(sign({exact_area}), sign({area})))"

    return f"{orientation_sql(1)} * {orientation_sql(2)} < 0"
