"""Detect boundaries that are unparseable, self-intersect or cross other boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.functions import prevent_pushdown, wkt
from millage.operators.crossings import (
    SEGMENTS_PER_CELL,
    find_crossing_segments,
    extract_ring_segments,
)
from millage.operators.joins import lookup_join, union_all
from millage.sources.landed import validate_lines, get_record_field
from millage.sources.scratch import checkpoint
from millage.sources.tables import read_tables

# Longitudes equal to this many decimal places are tied when choosing the westernmost crossing.
_TIE_PLACES = 12


def get_latest_boundaries(lines: DataFrame) -> DataFrame:
    """Return the boundary from the latest valid landed record for each non-null district number."""
    valid_lines = validate_lines(lines.filter("dataset = 'districts'")).filter(
        "reason IS NULL"
    )
    district_id = (
        get_record_field("districts", "assembly_district")
        .try_cast("bigint")
        .alias("assembly_district")
    )
    latest_geom = F.max_by(
        get_record_field("districts", "the_geom"),
        F.struct("landed_at", "file_name", "line_no"),
    )
    return (
        valid_lines.groupBy(district_id)
        .agg(latest_geom.alias("the_geom"))
        .filter("assembly_district IS NOT NULL")
    )


def read_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current and landed geometries (``the_geom``), keyed by a ``boundary`` struct of source and district."""
    districts, lines = read_tables(spark, data_dir, "districts", "extract_lines")
    return union_all(
        df.selectExpr(
            f"struct('{source}' AS source, assembly_district AS district) AS boundary",
            "the_geom",
        )
        for source, df in (
            ("current", districts),
            ("landed", get_latest_boundaries(lines)),
        )
    )


def count_crossings(
    boundaries: DataFrame, segments_per_cell: int = SEGMENTS_PER_CELL
) -> DataFrame:
    """Count edge crossings, returning one self-pair row per boundary and one row per crossing pair.

    The input must have a unique ``boundary`` key and a ``the_geom`` column. In the output, ``other`` is the greater
    key of the pair. ``crossings`` is the number of crossing edge pairs, or null if the WKT is not a 2D polygon
    with closed rings. Touching and shared edges do not count as crossings.
    ``longitude`` and ``latitude`` locate the westernmost crossing, with ties broken by lowest latitude.
    """
    is_finite = F.expr(
        "forall(flatten(flatten(rings)), coordinate -> abs(coordinate) < double('inf'))"
    )
    parsed = checkpoint(
        boundaries.repartition("boundary")
        .select(
            "boundary",
            prevent_pushdown(wkt.parse_boundary_rings("the_geom")).alias("rings"),
        )
        .withColumn(
            "rings", F.when(is_finite & wkt.rings_are_closed("rings"), F.col("rings"))
        )
    )
    edges = extract_ring_segments(
        parsed.select("boundary", F.explode("rings").alias("ring")), "boundary"
    )
    edges = checkpoint(edges.groupBy("segment", "boundary").count())
    crossings = find_crossing_segments(edges, segments_per_cell)
    for side in "ab":
        crossings = lookup_join(
            crossings,
            edges.toDF(side, f"{side}_boundary", f"{side}_copies"),
            side,
            "inner",
        )
    crossing_pairs = crossings.selectExpr(
        "least(a_boundary, b_boundary) AS boundary",
        "greatest(a_boundary, b_boundary) AS other",
        "a_copies * b_copies AS crossings",
        f"struct(round(x, {_TIE_PLACES}) AS westing, y, x) AS point",
    )
    self_pairs = parsed.selectExpr(
        "boundary", "boundary AS other", "if(rings IS NULL, NULL, 0L) AS crossings"
    )
    return (
        union_all([crossing_pairs, self_pairs])
        .groupBy("boundary", "other")
        .agg(F.expr("sum(crossings) AS crossings"), F.expr("min(point) AS point"))
        .selectExpr(
            "boundary",
            "other",
            "crossings",
            "point.x AS longitude",
            "point.y AS latitude",
        )
    )


def boundary_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report self-intersections and pairwise crossings across the current and newly landed boundaries."""
    return count_crossings(read_boundaries(spark, data_dir)).selectExpr(
        "boundary.*",
        "other.source AS other_source",
        "other.district AS other_district",
        "crossings",
        "longitude",
        "latitude",
    )
