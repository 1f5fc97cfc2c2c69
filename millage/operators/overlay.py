"""Compute shape areas and pairwise intersection areas without constructing intersection geometries.

Each edge has a sign: positive if its shape lies south of it, negative if north. The signs of the edges due north of
a point then sum to the number of times the shape covers that point. The intersection area of two shapes is therefore
a sum over their edge pairs of -1/2 * (product of the signs) * (area between the edges). No term depends on a
topological predicate, so the result is robust to shared borders and rounding, and terms can be summed in any task.

Edges are split into narrow longitude strips. Where two shapes' latitude ranges in a strip do not overlap, their terms
cancel, so only the edges of neighbouring shapes within a strip are paired. Edges are linear in longitude and latitude,
and areas are in square metres on the sphere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millage.functions.geo import EARTH_RADIUS_M
from millage.operators.joins import lookup_join
from millage.sources.scratch import checkpoint

# Strip width as a multiple of the mean edge width. On average, an edge is split into at most three spans.
EDGES_PER_STRIP = 1.0


def extract_signed_edges(polygons: DataFrame) -> DataFrame:
    """Return the signed, non-vertical edges of each polygon, oriented west to east.

    Each input row has a ``shape`` and one polygon's ``rings``. The first ring is the exterior and the others are
    subtracted as holes, regardless of winding order.
    """
    rings = polygons.selectExpr("shape", "posexplode(rings) AS (place, ring)")
    segments = (
        "arrays_zip(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring) - 1))"
    )
    trapezoid = (
        "(step.`1`[0] - step.`0`[0]) * (step.`0`[1] + step.`1`[1] - 2 * ring[0][1])"
    )
    is_clockwise = (
        f"aggregate({segments}, 0D, (total, step) -> total + {trapezoid}) >= 0"
    )
    return checkpoint(
        rings.selectExpr(
            "shape", "ring", f"if(({is_clockwise}) = (place = 0), 1, -1) AS turn"
        )
        .selectExpr("shape", "turn", f"inline({segments}) AS (a, b)")
        .filter("a[0] <> b[0]")
        .selectExpr(
            "shape",
            "if(a < b, turn, -turn) AS sign",
            "least(a, b) AS first",
            "greatest(a, b) AS last",
        )
        .selectExpr(
            "shape",
            "sign",
            "first[0] AS x1",
            "first[1] AS y1",
            "last[0] AS x2",
            "last[1] AS y2",
        )
    )


def compute_shape_areas(edges: DataFrame) -> DataFrame:
    """Compute each shape's ``area`` from the output of ``extract_signed_edges``."""
    area = f"{EARTH_RADIUS_M**2}D * sum(sign * radians(x2 - x1) * {_mean_sine_sql('y1', 'y2')})"
    return edges.groupBy("shape").agg(F.expr(area).alias("area"))


def compute_intersection_areas(
    edges: DataFrame, edges_per_strip: float = EDGES_PER_STRIP
) -> DataFrame:
    """Compute the intersection area (``shared``) of each nearby pair with ``shape <= other``, including self-pairs.

    A region covered m times by one shape and n times by the other is counted m * n times. A shape's intersection
    with itself therefore equals its area if it covers no point more than once, and exceeds it otherwise.
    ``edges_per_strip`` only affects how the work is partitioned.
    """
    spans = checkpoint(_split_into_strips(edges, edges_per_strip))
    pairs = lookup_join(
        _neighbours(spans),
        spans.withColumnRenamed("span", "a"),
        ["strip", "shape"],
        "inner",
    )
    pairs = lookup_join(
        pairs, spans.toDF("strip", "other", "b"), ["strip", "other"], "inner"
    )

    def gap_sql(start: str, end: str) -> str:
        return f"abs({_mean_sine_sql(f'a_{start}', f'a_{end}')} - {_mean_sine_sql(f'b_{start}', f'b_{end}')})"

    latitudes = (
        f"{_interpolate_y_sql(f'{edge}.', end)} AS {edge}_{end}"
        for edge in "ab"
        for end in ("west", "east")
    )
    area_between = f"radians(east - west) * (along * {gap_sql('west', 'cut')} + (1 - along) * {gap_sql('cut', 'east')})"
    return (
        pairs.selectExpr(
            "*", "greatest(a.x1, b.x1) AS west", "least(a.x2, b.x2) AS east"
        )
        .filter("west < east")
        .selectExpr("*", *latitudes)
        .selectExpr(
            "*", "a_west - b_west AS above_west", "a_east - b_east AS above_east"
        )
        # Crossing edges enclose two triangles, so split them at the intersection point.
        .selectExpr(
            "*",
            "if(above_west * above_east < 0, above_west / (above_west - above_east), 1) AS along",
        )
        .selectExpr(
            "*",
            *(
                f"{edge}_west + along * ({edge}_east - {edge}_west) AS {edge}_cut"
                for edge in "ab"
            ),
        )
        .groupBy("shape", "other")
        .agg(
            F.expr(
                f"{-(EARTH_RADIUS_M**2) / 2}D * sum(a.sign * b.sign * {area_between}) AS shared"
            )
        )
    )


def _split_into_strips(edges: DataFrame, edges_per_strip: float) -> DataFrame:
    """Clip each edge to every ``strip`` it crosses, returning one ``span`` per edge and strip."""
    width = edges_per_strip * edges.selectExpr("coalesce(avg(x2 - x1), 1)").first()[0]
    span = f"struct(sign, west AS x1, {_interpolate_y_sql('', 'west')} AS y1, east AS x2, {_interpolate_y_sql('', 'east')} AS y2)"
    return (
        edges.selectExpr(
            "*",
            f"explode(sequence(floor(x1 / {width}D), floor(x2 / {width}D))) AS strip",
        )
        .selectExpr(
            "*",
            f"greatest(x1, strip * {width}D) AS west",
            f"least(x2, (strip + 1) * {width}D) AS east",
        )
        .filter("west < east")
        .selectExpr("strip", "shape", f"{span} AS span")
    )


def _neighbours(spans: DataFrame) -> DataFrame:
    """Return the pairs with ``shape <= other`` whose bounding boxes overlap within each strip."""
    extents = checkpoint(
        spans.groupBy("strip", "shape")
        .agg(
            F.expr("min(span.x1) AS west"),
            F.expr("max(span.x2) AS east"),
            F.expr("min(least(span.y1, span.y2)) AS south"),
            F.expr("max(greatest(span.y1, span.y2)) AS north"),
        )
        .filter("south < north")
    )
    height = extents.selectExpr("coalesce(avg(north - south), 1)").first()[0]
    cells = extents.selectExpr(
        "*",
        f"explode(sequence(floor(south / {height}D), floor(north / {height}D))) AS cell",
    )
    other_cells = cells.selectExpr(
        "strip", "cell", "shape AS other", "struct(west, east, south, north) AS its"
    )
    # Two bounding boxes may overlap in several cells; deduplicate by keeping only the southernmost.
    return (
        lookup_join(cells, other_cells, ["strip", "cell"], "inner")
        .filter(
            "shape <= other AND west < its.east AND its.west < east AND south < its.north AND its.south < north"
        )
        .filter(f"cell = floor(greatest(south, its.south) / {height}D)")
        .select("strip", "shape", "other")
    )


def _interpolate_y_sql(prefix: str, x: str) -> str:
    return f"{prefix}y1 + ({prefix}y2 - {prefix}y1) * (({x} - {prefix}x1) / ({prefix}x2 - {prefix}x1))"


def _mean_sine_sql(start: str, end: str) -> str:
    """Build SQL for an edge's mean sine of latitude, which is proportional to the area between it and the equator."""
    half_delta = f"radians(({end} - {start}) / 2)"
    return f"(sin(radians(({start} + {end}) / 2)) * coalesce(try_divide(sin({half_delta}), {half_delta}), 1))"
