"""Assign points to assembly districts using great-circle edges, as spatial databases do for geography types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millage.operators.spherical import with_spherical_containing_area
from millage.plans.billing.districts import lot_districts, parse_boundaries
from millage.sources.tables import read_table


def with_spherical_district(points: DataFrame, districts: DataFrame) -> DataFrame:
    """Add the ``AssemblyDistrict`` that strictly contains each row's ``Longitude`` and ``Latitude`` on the sphere.

    The district is null for points within 1 mm of a boundary, in a hole or outside the city. If districts
    overlap, the lowest district number is used.
    """
    polygons = parse_boundaries(districts).withColumnRenamed(
        "assembly_district", "AssemblyDistrict"
    )
    return with_spherical_containing_area(points, polygons, "AssemblyDistrict")


def spherical_district_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign lots to assembly districts using spherical geometry, and flag mismatches with the planar result."""
    planar_lots = lot_districts(spark, data_dir).withColumnRenamed(
        "AssemblyDistrict", "planar_district"
    )
    return with_spherical_district(
        planar_lots, read_table(spark, data_dir, "districts")
    ).selectExpr(
        "BoroughBlockLot",
        "Latitude",
        "Longitude",
        "AssemblyDistrict",
        "planar_district",
        "NOT AssemblyDistrict <=> planar_district AS differs",
    )
