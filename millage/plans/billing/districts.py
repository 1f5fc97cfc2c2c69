"""Parse assembly district boundaries into polygons and assign points to districts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.functions import prevent_pushdown, wkt
from millage.operators.containment import with_containing_area
from millage.plans.billing.parcels import deduplicate_lots
from millage.sources.tables import read_table, read_tables


def parse_boundaries(districts: DataFrame) -> DataFrame:
    """Parse WKT boundaries into one row per polygon, with its ``rings``.

    Null and ``EMPTY`` boundaries produce no rows. Malformed WKT fails the job with an error naming the district.
    """
    parse_error = F.raise_error(
        F.format_string("district %s has a malformed boundary", "assembly_district")
    )
    polygon_wkts = F.when(
        wkt.is_boundary("the_geom"), wkt.split_polygons("the_geom")
    ).otherwise(parse_error)
    return (
        districts.filter(~wkt.is_empty("the_geom"))
        .select(
            "assembly_district", F.posexplode(polygon_wkts).alias("position", "polygon")
        )
        .withColumn("rings", prevent_pushdown(wkt.parse_polygon_rings("polygon")))
        .select(
            "assembly_district",
            F.expr("position + 1 AS polygon_no"),
            F.when(wkt.rings_are_closed("rings"), F.col("rings"))
            .otherwise(parse_error)
            .alias("rings"),
        )
    )


def describe_polygons(polygons: DataFrame) -> DataFrame:
    """Add each polygon's hole count, vertex count and the bounding box of its exterior ring."""
    longitudes, latitudes = (
        f"transform(rings[0], vertex -> vertex[{axis}])" for axis in (0, 1)
    )
    return polygons.selectExpr(
        "*",
        "size(rings) - 1 AS holes",
        "size(flatten(rings)) AS vertices",
        f"array_min({longitudes}) AS west",
        f"array_max({longitudes}) AS east",
        f"array_min({latitudes}) AS south",
        f"array_max({latitudes}) AS north",
    )


def with_assembly_district(points: DataFrame, districts: DataFrame) -> DataFrame:
    """Add the ``AssemblyDistrict`` that strictly contains each row's ``Longitude`` and ``Latitude``.

    The district is null for points on a boundary, in a hole or outside the city. If districts overlap,
    the lowest district number is used.
    """
    polygons = parse_boundaries(districts).withColumnRenamed(
        "assembly_district", "AssemblyDistrict"
    )
    return with_containing_area(points, polygons, "AssemblyDistrict")


def district_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the district polygons with their rings and bounding boxes."""
    return describe_polygons(parse_boundaries(read_table(spark, data_dir, "districts")))


def lot_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot with the assembly district that contains it."""
    lots, districts = read_tables(spark, data_dir, "lots", "districts")
    points = deduplicate_lots(lots, "latitude", "longitude").toDF(
        "BoroughBlockLot", "Latitude", "Longitude"
    )
    return with_assembly_district(points, districts)
