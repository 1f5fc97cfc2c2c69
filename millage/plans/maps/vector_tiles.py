"""Encode the map layer as size-limited binary vector tiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.config import DEFAULT_RUN, RunConfig
from millage.functions.geo import tile_x, tile_y
from millage.functions.styles import rate_colour
from millage.functions.vector_tile import EXTENT_BITS, encode_points
from millage.operators.joins import broadcast_if_small, lookup_join
from millage.plans.billing.bills import read_bills
from millage.plans.maps.layer import DEFAULT_MAP, MapView, on_map
from millage.plans.maps.tiles import export_by_zoom
from millage.plans.maps.views import MAX_LEVEL, MIN_LEVEL
from millage.sources.scratch import checkpoint
from millage.sources.warehouse import Warehouse

VECTOR_TILES_EXPORT = "vector_tiles"
LAYER_NAME = "properties"
MAX_TILE_BYTES = 64 * 1024

# Upper bounds on encoding overhead per tile (excluding features) and per feature (excluding its two strings).
_TILE_OVERHEAD_BYTES = 128
_FEATURE_OVERHEAD_BYTES = 64

_TILE = ("zoom", "tile_x", "tile_y")


def build_vector_tiles(
    bills: DataFrame,
    zoom_levels: range,
    view: MapView = DEFAULT_MAP,
    max_bytes: int = MAX_TILE_BYTES,
) -> DataFrame:
    """Return one row per non-empty tile at each zoom level, with the encoded ``tile`` and its statistics.

    A tile that fits within ``max_bytes`` has one feature per point. An oversized tile is downsampled to
    the finest grid that fits: each cell keeps its highest-value property, with the number of properties it
    represents in ``point_count``. Downsampling runs first, so no task collects more points than fit in a tile.
    """
    max_zoom = max(zoom_levels)
    points = checkpoint(
        on_map(bills, view.bounds).select(
            "property_key",
            "CurrentMarketTotalValue",
            "EffectiveTaxRate",
            rate_colour("EffectiveTaxRate", view.bands).alias("colour"),
            tile_x("Longitude", max_zoom + EXTENT_BITS).alias("unit_x"),
            tile_y("Latitude", max_zoom + EXTENT_BITS).alias("unit_y"),
        )
    )
    tiled = points.withColumn("zoom", F.explode(F.lit(list(zoom_levels)))).selectExpr(
        "*",
        *(
            f"shiftright(unit_{axis}, {max_zoom + EXTENT_BITS} - zoom) AS tile_{axis}"
            for axis in "xy"
        ),
        *(
            f"shiftright(unit_{axis}, {max_zoom} - zoom) % {2**EXTENT_BITS} AS {axis}"
            for axis in "xy"
        ),
    )
    return (
        _downsample_features(tiled, max_bytes - _TILE_OVERHEAD_BYTES)
        .groupBy(*_TILE)
        .agg(
            F.expr("sum(point_count) AS properties"),
            F.expr("count(*) AS features"),
            F.expr(
                "sort_array(collect_list((property_key, x, y, EffectiveTaxRate, colour, point_count))) AS tile"
            ),
        )
        .withColumn("tile", encode_points("tile", LAYER_NAME))
        .withColumn("size_bytes", F.octet_length("tile"))
    )


def map_vector_tiles(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    view: MapView = DEFAULT_MAP,
    warehouse: Warehouse | None = None,
    max_bytes: int = MAX_TILE_BYTES,
    min_zoom: int = MIN_LEVEL,
    max_zoom: int = MAX_LEVEL,
) -> DataFrame:
    """Build vector tiles, by default for all supported zoom levels, and export them partitioned by zoom."""
    tiles = build_vector_tiles(
        read_bills(spark, data_dir, config),
        range(min_zoom, max_zoom + 1),
        view,
        max_bytes,
    )
    return export_by_zoom(tiles, VECTOR_TILES_EXPORT, warehouse or Warehouse(spark))


def _downsample_features(points: DataFrame, max_bytes: int) -> DataFrame:
    """Keep all points in tiles that fit within ``max_bytes``, and one point per grid cell in oversized tiles."""
    size = (
        f"{_FEATURE_OVERHEAD_BYTES} + octet_length(property_key) + octet_length(colour)"
    )
    oversized = broadcast_if_small(
        points.groupBy(*_TILE)
        .agg(
            F.expr(f"sum({size}) AS load"),
            F.expr(f"greatest(floor(sqrt({max_bytes:d} / max({size}))), 1) AS grid"),
        )
        .filter(f"load > {max_bytes:d}")
    )
    cols = "property_key, x, y, EffectiveTaxRate, colour"
    unsampled = lookup_join(points, oversized, _TILE, "anti").selectExpr(
        *_TILE, *cols.split(", "), "1L AS point_count"
    )
    downsampled = (
        lookup_join(points, oversized, _TILE, "inner")
        .groupBy(
            *_TILE,
            *(F.expr(f"shiftright({axis} * grid, {EXTENT_BITS})") for axis in "xy"),
        )
        .agg(
            F.expr(f"max(struct(CurrentMarketTotalValue, {cols})) AS best"),
            F.expr("count(*) AS point_count"),
        )
        .select(*_TILE, "best.*", "point_count")
    )
    return unsampled.unionByName(downsampled.drop("CurrentMarketTotalValue"))
