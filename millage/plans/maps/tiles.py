"""Aggregates and GeoJSON exports for standard web map tiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.config import DEFAULT_RUN, RunConfig
from millage.functions.geo import tile_x, tile_y
from millage.functions.money import effective_rate
from millage.functions.styles import rate_colour
from millage.plans.billing.bills import read_bills
from millage.plans.billing.measures import pooled_totals, filter_valued_bills
from millage.plans.maps.layer import DEFAULT_MAP, MapView, on_map, style_points
from millage.sources.warehouse import Warehouse

TILE_SUMMARY_EXPORT = "tile_summary"
GEOJSON_EXPORT = "geojson"

# From the map's minimum zoom to the level at which individual houses are distinguishable.
ZOOM_LEVELS = range(13, 20)

_FEATURE_SCHEMA = """
    id string,
    geometry struct<coordinates: array<double>>,
    properties struct<
        Address: string, TaxBill: decimal(18,2), EffectiveTaxRate: double, colour: string, radius: double
    >,
    tile_x bigint,
    tile_y bigint
"""


def summarize_tiles(
    bills: DataFrame, view: MapView = DEFAULT_MAP, zoom_levels: range = ZOOM_LEVELS
) -> DataFrame:
    """Compute the totals, pooled rate and colour of each non-empty tile at each zoom level.

    Bills are aggregated once at the maximum zoom, then rolled up to the lower zoom levels.
    """
    max_zoom = max(zoom_levels)
    return (
        on_map(filter_valued_bills(bills), view.bounds)
        .groupBy(
            tile_x("Longitude", max_zoom).alias("x"),
            tile_y("Latitude", max_zoom).alias("y"),
        )
        .agg(*pooled_totals())
        .withColumn("zoom", F.explode(F.lit(list(zoom_levels))))
        .groupBy(
            "zoom",
            *(
                F.expr(f"shiftright({axis}, {max_zoom} - zoom) AS tile_{axis}")
                for axis in "xy"
            ),
        )
        .agg(
            F.expr("sum(properties) AS properties"),
            F.expr("sum(market_value) AS market_value"),
            F.expr("CAST(sum(tax_total) AS decimal(28,2)) AS tax_total"),
        )
        .withColumn("pooled_rate", effective_rate("tax_total", "market_value"))
        .withColumn("colour", rate_colour("pooled_rate", view.bands))
    )


def export_by_zoom(
    tiles: DataFrame, export_name: str, warehouse: Warehouse
) -> DataFrame:
    """Overwrite an export with the tiles, partitioned by zoom, and return the written rows."""
    folder = warehouse.export(
        export_name, tiles, lambda df, path: df.write.parquet(path, partitionBy="zoom")
    )
    return (
        warehouse.spark.read.schema(tiles.schema)
        .parquet(folder)
        .selectExpr(*tiles.columns)
    )


def write_geojson(points: DataFrame, folder: str, zoom: int = min(ZOOM_LEVELS)) -> None:
    """Write styled points to a new directory as newline-delimited GeoJSON, partitioned by tile."""
    feature_expr = """to_json(named_struct(
        'type', 'Feature',
        'id', property_key,
        'geometry', named_struct('type', 'Point', 'coordinates', array(Longitude, Latitude)),
        'properties', struct(Address, TaxBill, EffectiveTaxRate, colour, radius)
    )) AS feature"""
    features = points.select(
        F.expr(feature_expr),
        tile_x("Longitude", zoom).alias("tile_x"),
        tile_y("Latitude", zoom).alias("tile_y"),
    )
    # Rebalance to keep the file count per tile low while splitting skewed tiles across tasks.
    features.hint("rebalance", "tile_x", "tile_y").write.partitionBy(
        "tile_x", "tile_y"
    ).text(folder)


def read_geojson(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``write_geojson`` as one row per feature."""
    return spark.read.json(folder, _FEATURE_SCHEMA, mode="FAILFAST").selectExpr(
        "id AS property_key",
        "tile_x",
        "tile_y",
        "geometry.coordinates[0] AS Longitude",
        "geometry.coordinates[1] AS Latitude",
        "properties.*",
    )


def map_tile_summary(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    view: MapView = DEFAULT_MAP,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Aggregate the map's properties into tiles at zoom levels 13 to 19 and export them partitioned by zoom."""
    tiles = summarize_tiles(read_bills(spark, data_dir, config), view)
    return export_by_zoom(tiles, TILE_SUMMARY_EXPORT, warehouse or Warehouse(spark))


def map_geojson_export(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    view: MapView = DEFAULT_MAP,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Export the styled points as renderer-agnostic GeoJSON and return the features read back from the export."""
    points = style_points(read_bills(spark, data_dir, config), view)
    return read_geojson(
        spark,
        (warehouse or Warehouse(spark)).export(GEOJSON_EXPORT, points, write_geojson),
    )
