"""Point-in-polygon join on planar coordinates.

Uses ray casting: a point is inside a polygon when a ray from it crosses the rings an odd number of
times (Hormann and Agathos, "The point in polygon problem for arbitrary polygons", 2001). The ray can
only cross edges at the point's latitude, so polygons are split into thin horizontal bands and each
point is equi-joined to the few edges in its band. The cost per point is independent of ring length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millage.operators.joins import lookup_join
from millage.sources.scratch import checkpoint

# Band height as a multiple of the mean edge height, so each edge spans 1.25 bands on average.
_EDGE_HEIGHTS_PER_BAND = 4

# On average the index stores at most 4.5 copies of each edge, at about 56 bytes each.
MAX_BROADCAST_EDGES = 200_000

# Positive when the point is to the left of the edge. Edges are always oriented south to north.
_ORIENTATION_SQL = "(e.x2 - e.x1) * ({y} - e.y1) - (e.y2 - e.y1) * ({x} - e.x1)"

# Number of edges crossed by the eastward ray, or null if the point lies on an edge.
_CROSSINGS_SQL = f"""
    aggregate(p.edges, 0, (crossings, e) -> CASE
        WHEN {{y}} < e.y1 OR {{y}} > e.y2 OR {{x}} > greatest(e.x1, e.x2) THEN crossings
        WHEN {{x}} < least(e.x1, e.x2) OR {_ORIENTATION_SQL} > 0 THEN crossings + if({{y}} < e.y2, 1, 0)
        WHEN {_ORIENTATION_SQL} < 0 THEN crossings
    END)
"""


def with_containing_area(
    points: DataFrame,
    polygons: DataFrame,
    area_col: str,
    x: str = "Longitude",
    y: str = "Latitude",
) -> DataFrame:
    """Add the minimum ``area_col`` of the polygons that strictly contain each point, or null if none do.

    ``polygons`` has one row per polygon with its ``area_col`` and ``rings``. A point on a ring or in a
    hole is outside that polygon. Returns exactly one row per input point. The points are not shuffled
    unless the boundaries are too large to broadcast.
    """
    edges = checkpoint(_extract_edges(polygons, area_col))
    stats = edges.selectExpr(
        "count(*) AS edges",
        "avg(edge.y2 - edge.y1) AS edge_height",
        "max(width) AS polygon_width",
    ).first()
    # Cells are as wide as the widest polygon, so each band of a polygon spans at most two cells.
    cell_width = stats.polygon_width or 1.0
    band_height = _EDGE_HEIGHTS_PER_BAND * (stats.edge_height or 1.0)

    index = _build_grid_index(edges, band_height, cell_width)
    index = (
        F.broadcast(index)
        if stats.edges <= MAX_BROADCAST_EDGES
        else index.hint("shuffle_hash")
    )
    binned = points.selectExpr(
        "*",
        f"floor({y} / {band_height}D) AS _band",
        f"floor({x} / {cell_width}D) AS _column",
    )
    is_inside = (
        f"{x} > p.west AND {x} < p.east AND {_CROSSINGS_SQL.format(x=x, y=y)} % 2 = 1"
    )
    min_area = F.expr(f"array_min(filter(_pieces, p -> {is_inside}).area)")
    return (
        lookup_join(binned, index, ["_band", "_column"])
        .withColumn(area_col, min_area)
        .drop("_band", "_column", "_pieces")
    )


def _extract_edges(polygons: DataFrame, area_col: str) -> DataFrame:
    """Return one row per edge, oriented south to north so that winding order cannot affect rounding."""
    # Give each row its own ID: if duplicate polygons were grouped together, their crossings would cancel out.
    with_ids = polygons.selectExpr(
        f"{area_col} AS area", "monotonically_increasing_id() AS polygon_no", "rings"
    )
    rings = with_ids.selectExpr("area", "polygon_no", "explode(rings) AS ring")
    return (
        rings.withColumn("xs", F.expr("transform(ring, vertex -> vertex[0])"))
        .selectExpr(
            "area", "polygon_no", "ring", "array_max(xs) - array_min(xs) AS width"
        )
        .selectExpr(
            "area",
            "polygon_no",
            "width",
            "inline(arrays_zip(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring) - 1))) AS (a, b)",
        )
        .selectExpr(
            "area",
            "polygon_no",
            "width",
            """if(a[1] <= b[1],
                  struct(a[0] AS x1, a[1] AS y1, b[0] AS x2, b[1] AS y2),
                  struct(b[0] AS x1, b[1] AS y1, a[0] AS x2, a[1] AS y2)) AS edge""",
        )
    )


def _build_grid_index(
    edges: DataFrame, band_height: float, cell_width: float
) -> DataFrame:
    """Return one row per grid cell with the polygon pieces that overlap it."""
    bands = (
        f"sequence(floor(edge.y1 / {band_height}D), floor(edge.y2 / {band_height}D))"
    )
    grid_columns = f"sequence(floor(west / {cell_width}D), floor(east / {cell_width}D))"
    return (
        edges.selectExpr("area", "polygon_no", "edge", f"explode({bands}) AS _band")
        .repartition("_band")
        .groupBy("_band", "area", "polygon_no")
        .agg(
            F.expr("min(least(edge.x1, edge.x2)) AS west"),
            F.expr("max(greatest(edge.x1, edge.x2)) AS east"),
            F.expr("collect_list(edge) AS edges"),
        )
        .selectExpr(
            "_band",
            "struct(area, west, east, edges) AS piece",
            f"explode({grid_columns}) AS _column",
        )
        .groupBy("_band", "_column")
        .agg(F.expr("collect_list(piece) AS _pieces"))
    )
