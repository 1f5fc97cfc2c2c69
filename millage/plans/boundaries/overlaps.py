"""Measure overlap areas within and between boundaries.

Many topology errors involve no edge crossing: nested or duplicate districts, a hole outside its shell, nested
shells, or a ring that reverses orientation at a vertex. All of them can be detected as incorrectly covered area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.functions import prevent_pushdown, wkt
from millage.operators.joins import lookup_join, union_all
from millage.operators.overlay import (
    EDGES_PER_STRIP,
    compute_shape_areas,
    compute_intersection_areas,
    extract_signed_edges,
)
from millage.plans.boundaries.validity import read_boundaries
from millage.sources.scratch import checkpoint


def measure_overlaps(
    boundaries: DataFrame, edges_per_strip: float = EDGES_PER_STRIP
) -> DataFrame:
    """Return one self-overlap row per boundary and one row per overlapping pair.

    The input must have a unique ``boundary`` key and a ``the_geom`` column. In the output, ``other`` is the greater
    key of the pair, and ``area_m2``, ``other_area_m2`` and ``overlap_m2`` are rounded to whole square metres.

    Self-overlap is area that a boundary covers twice, or subtracts without covering it. Boundaries with self-overlap
    are excluded from pairwise comparison. Geometries that are not polygons with closed rings and in-range
    coordinates are also excluded, and have null areas.
    """
    parsed = checkpoint(_parse_shapes(boundaries))
    edges = extract_signed_edges(
        parsed.selectExpr("shape", "explode(polygons) AS rings")
    )
    overlaps = checkpoint(compute_intersection_areas(edges, edges_per_strip))
    areas = lookup_join(
        lookup_join(parsed, compute_shape_areas(edges), "shape"),
        overlaps.filter("shape = other"),
        "shape",
    )
    self_overlaps = checkpoint(
        areas.fillna(0, ["area", "shared"]).selectExpr(
            "shape",
            "if(polygons IS NULL, NULL, bigint(round(area))) AS area_m2",
            "if(polygons IS NULL, NULL, bigint(round((shared - area) / 2))) AS overlap_m2",
        )
    )
    valid_shapes = self_overlaps.filter("overlap_m2 = 0").drop("overlap_m2")
    pairs = overlaps.filter("shape < other").selectExpr(
        "shape", "other", "bigint(round(shared)) AS overlap_m2"
    )
    pairs = lookup_join(pairs.filter("overlap_m2 > 0"), valid_shapes, "shape", "inner")
    pairs = lookup_join(
        pairs, valid_shapes.toDF("other", "other_area_m2"), "other", "inner"
    )
    report = union_all(
        [
            pairs,
            self_overlaps.selectExpr("*", "shape AS other", "area_m2 AS other_area_m2"),
        ]
    )
    return report.selectExpr(
        "shape AS boundary", "other", "area_m2", "other_area_m2", "overlap_m2"
    )


def boundary_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure self-overlap and pairwise overlap areas across the current and landed district boundaries."""
    return measure_overlaps(read_boundaries(spark, data_dir)).selectExpr(
        "boundary.*",
        "other.source AS other_source",
        "other.district AS other_district",
        "* EXCEPT (boundary, other)",
    )


def _parse_shapes(boundaries: DataFrame) -> DataFrame:
    """Parse each boundary into a ``shape`` key and its ``polygons``, which are null if it cannot be measured."""
    polygons = F.transform(
        wkt.split_polygons("the_geom"), lambda polygon: wkt.parse_polygon_rings(polygon)
    )
    polygons = F.when(wkt.is_boundary("the_geom"), polygons).when(
        wkt.is_empty("the_geom"), F.array()
    )
    in_bounds = F.expr(
        "forall(flatten(flatten(polygons)), vertex -> abs(vertex[0]) <= 360 AND abs(vertex[1]) <= 90)"
    )
    return (
        boundaries.repartition("boundary")
        .select(
            F.col("boundary").alias("shape"),
            prevent_pushdown(polygons).alias("polygons"),
        )
        .withColumn(
            "polygons",
            F.when(
                in_bounds & wkt.rings_are_closed(F.flatten("polygons")),
                F.col("polygons"),
            ),
        )
    )
