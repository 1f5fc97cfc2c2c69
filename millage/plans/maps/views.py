"""Viewport totals and nearest-property lookups for map permalinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millage.config import DEFAULT_RUN, RunConfig
from millage.functions.geo import CITY_BOUNDS, Bounds
from millage.operators.joins import lookup_join
from millage.operators.nearest import find_nearest_sites
from millage.operators.range_sums import BOX_COLUMNS, sums_in_boxes
from millage.plans.billing.bills import read_bills
from millage.plans.maps.layer import on_map
from millage.plans.search.links import permalinks_decode
from millage.sources.scratch import checkpoint

# Supported zoom range, and the viewport's half-width and half-height in degrees at zoom level 0.
MIN_LEVEL, MAX_LEVEL = 13, 22
HALF_WIDTH, HALF_HEIGHT = 720, 400

CENTRE_RADIUS_M = 100


def view_bounds(lat: float, lng: float, zoom: float) -> Bounds:
    """Return the viewport's bounding box for a centre point and zoom level."""
    scale = 2 ** int(min(max(zoom, MIN_LEVEL), MAX_LEVEL))
    half_height = HALF_HEIGHT / scale
    half_width = HALF_WIDTH / scale
    return Bounds(
        lat - half_height, lat + half_height, lng - half_width, lng + half_width
    )


def compute_view_totals(links: DataFrame, bills: DataFrame) -> DataFrame:
    """Compute the count, market value and tax of the map's properties within each decoded link's viewport."""
    viewports = checkpoint(
        links.selectExpr(
            "link_id",
            f"int(floor(least(greatest(zoom, {MIN_LEVEL}), {MAX_LEVEL}))) AS level",
            f"lng - {HALF_WIDTH} / pow(2, level) AS west",
            f"lng + {HALF_WIDTH} / pow(2, level) AS east",
            f"lat - {HALF_HEIGHT} / pow(2, level) AS south",
            f"lat + {HALF_HEIGHT} / pow(2, level) AS north",
        )
    )
    points = on_map(bills).selectExpr(
        "Longitude AS x",
        "Latitude AS y",
        "1 AS properties",
        "CurrentMarketTotalValue AS market_value",
        "bigint(TaxBill * 100) AS cents",
    )
    totals = sums_in_boxes(viewports, points, ["properties", "market_value", "cents"])
    return lookup_join(viewports, totals, BOX_COLUMNS).selectExpr(
        "link_id",
        "level",
        "properties",
        "market_value",
        "CAST(cents * 0.01 AS decimal(28,2)) AS tax_total",
    )


def find_centre_properties(
    links: DataFrame, bills: DataFrame, radius_m: int = CENTRE_RADIUS_M
) -> DataFrame:
    """Find the property, if any, nearest the centre of each in-bounds decoded link with no selected parcel."""
    centres = checkpoint(
        links.filter("bbl IS NULL")
        .filter(CITY_BOUNDS.contains("lat", "lng"))
        .selectExpr("link_id", "lat AS latitude", "lng AS longitude")
    )
    sites = on_map(bills).selectExpr(
        "Latitude AS latitude",
        "Longitude AS longitude",
        "struct(property_key, EffectiveTaxRate) AS site",
    )
    return (
        lookup_join(
            centres,
            find_nearest_sites(centres, sites, 1, within_m=radius_m),
            ["latitude", "longitude"],
        )
        .selectExpr("link_id", "inline_outer(nearest)")
        .selectExpr(
            "link_id", "site.property_key", "distance_m", "site.EffectiveTaxRate"
        )
    )


def viewport_summary(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Aggregate the properties and tax within the viewport of each opened link."""
    return compute_view_totals(
        permalinks_decode(spark, data_dir), read_bills(spark, data_dir, config)
    )


def nearest_property(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    radius_m: int = CENTRE_RADIUS_M,
) -> DataFrame:
    """Infer the intended property for each link without a selection, using the one nearest its centre."""
    return find_centre_properties(
        permalinks_decode(spark, data_dir),
        read_bills(spark, data_dir, config),
        radius_m,
    )
