"""Cluster points into connected components using a distance threshold.

Points are assigned to a grid fine enough that all points in a cell are within the threshold of each
other (Gan and Tao, "DBSCAN revisited", 2015). Neighbouring cells are linked if any pair of their points
is within the threshold. A small sample from each cell resolves nearly all cell pairs; the rest fall back
to an exact nearest-neighbour search. Point pairs within a dense cell are never enumerated.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millage.functions import geo
from millage.operators.components import with_component
from millage.operators.joins import lookup_join
from millage.operators.nearest import find_nearest_sites
from millage.operators.ordered import top_k
from millage.sources.scratch import checkpoint

WITNESSES_PER_CELL = 16

# Cell ID = row * _ROW_STRIDE + column.
_ROW_STRIDE = 2**32


def with_proximity_group(
    points: DataFrame, max_distance_m: int, bounds: geo.Bounds
) -> DataFrame:
    """Add a connected ``component`` ID, linking points at most ``max_distance_m`` apart (rounded to whole metres).

    Every point must have a ``latitude`` and a ``longitude`` within ``bounds``.
    """
    radius_m = max_distance_m + 0.5
    cell_sql, offsets = _build_grid(radius_m, bounds)
    points = checkpoint(points.selectExpr("*", f"{cell_sql} AS cell"))
    locations = points.select("cell", "latitude", "longitude")

    neighbours = checkpoint(_find_neighbouring_cells(locations, offsets, radius_m))
    links = neighbours.filter("linked").select("cell", "other")
    unresolved = neighbours.filter("NOT linked").select("cell", "other")
    if not unresolved.isEmpty():
        query_points = lookup_join(locations, unresolved, "cell", "inner")
        sites = lookup_join(
            locations.withColumnRenamed("cell", "other"), unresolved, "other", "semi"
        ).selectExpr("*", "0 AS site")
        matches = find_nearest_sites(
            query_points, sites, 1, ["other"], max_distance_m
        ).filter("size(nearest) > 0")
        links = links.union(matches.selectExpr(cell_sql, "other"))
    return with_component(points, "cell", links).drop("cell")


def _build_grid(radius_m: float, bounds: geo.Bounds) -> tuple[str, list[int]]:
    """Return the SQL for a point's cell ID and the positive ID offsets of cells that may be within ``radius_m``."""
    side_m = 0.999 * radius_m / math.sqrt(2)
    max_cos_lat = math.cos(math.radians(max(bounds.south, -bounds.north, 0)))
    min_cos_lat = math.cos(math.radians(max(abs(bounds.south), abs(bounds.north))))
    height = math.degrees(side_m / geo.EARTH_RADIUS_M)
    column_radius = math.ceil(1.001 * radius_m / (side_m * min_cos_lat / max_cos_lat))
    offsets = [
        row * _ROW_STRIDE + column
        for row in range(3)
        for column in range(-column_radius, column_radius + 1)
    ]
    cell_sql = f"floor(latitude / {height}D) * {_ROW_STRIDE} + floor(longitude / {height / max_cos_lat}D)"
    return cell_sql, [offset for offset in offsets if offset > 0]


def _find_neighbouring_cells(
    locations: DataFrame, offsets: list[int], radius_m: float
) -> DataFrame:
    """Return cell pairs that are ``linked`` by their sampled points (``witnesses``) or may be by unsampled ones."""
    cartesian_points = locations.select(
        "cell", *geo.to_cartesian("latitude", "longitude")
    )
    bounding_boxes = cartesian_points.groupBy("cell").agg(
        F.expr(f"count(*) > {WITNESSES_PER_CELL} AS crowded"),
        F.expr("struct(min(x) AS x, min(y) AS y, min(z) AS z) AS low"),
        F.expr("struct(max(x) AS x, max(y) AS y, max(z) AS z) AS high"),
    )
    samples = (
        top_k(
            cartesian_points,
            ["cell"],
            [F.xxhash64("x", "y", "z")],
            WITNESSES_PER_CELL,
            "rank",
        )
        .groupBy("cell")
        .agg(F.expr("collect_list(struct(x, y, z)) AS witnesses"))
    )
    cells = bounding_boxes.join(samples, "cell")
    summary = "struct(crowded, low, high, witnesses)"
    neighbour_ids = ", ".join(f"cell + {offset}" for offset in offsets)
    left_cells = cells.selectExpr(
        "cell", f"{summary} AS a", f"explode(array({neighbour_ids})) AS other"
    )
    right_cells = cells.selectExpr("cell AS other", f"{summary} AS b")

    chord = 2 * geo.EARTH_RADIUS_M * math.sin(radius_m / (2 * geo.EARTH_RADIUS_M))
    point_distance_sq = " + ".join(
        f"(p.{axis} - q.{axis}) * (p.{axis} - q.{axis})" for axis in "xyz"
    )
    box_distance_sq = " + ".join(
        f"pow(greatest(a.low.{axis} - b.high.{axis}, b.low.{axis} - a.high.{axis}, 0D), 2)"
        for axis in "xyz"
    )
    return (
        left_cells.join(right_cells.hint("shuffle_hash"), "other")
        .filter(f"{box_distance_sq} < {chord**2}D")
        .selectExpr(
            "cell",
            "other",
            "a.crowded OR b.crowded AS crowded",
            f"exists(a.witnesses, p -> exists(b.witnesses, q -> {point_distance_sq} < {chord**2}D)) AS linked",
        )
        .filter("crowded OR linked")
    )
