"""Properties as styled map points."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.config import DEFAULT_RUN, RunConfig
from millage.functions import styles
from millage.functions.geo import CITY_BOUNDS, Bounds
from millage.plans.billing.bills import read_bills
from millage.plans.billing.lookups import EXAMPLE_PARCEL

STYLE_COLUMNS = (
    "band",
    "colour",
    "radius",
    "fill_opacity",
    "stroke_weight",
    "stroke_opacity",
)


@dataclass(frozen=True)
class MapView:
    """Map display settings: bounds, rate bands, zoom level, screen type and selected parcel."""

    bounds: Bounds = CITY_BOUNDS
    bands: Sequence[styles.Band] = styles.RATE_BANDS
    zoom: float = 18.0
    touchscreen: bool = True
    selected: str | None = EXAMPLE_PARCEL


DEFAULT_MAP = MapView()


def on_map(bills: DataFrame, bounds: Bounds = CITY_BOUNDS) -> DataFrame:
    """Filter bills to those located within the map bounds."""
    return bills.filter(bounds.contains())


def style_points(bills: DataFrame, view: MapView = DEFAULT_MAP) -> DataFrame:
    """Filter bills to the map bounds and add the ``STYLE_COLUMNS`` used for rendering."""
    is_selected = F.col("BoroughBlockLot") == view.selected
    return (
        on_map(bills, view.bounds)
        .withColumn("band", styles.rate_band("EffectiveTaxRate", view.bands))
        .withColumns(
            {
                "colour": styles.band_colour("band", view.bands),
                "radius": styles.marker_radius(
                    F.lit(view.zoom), is_selected, view.touchscreen
                ),
                "fill_opacity": styles.fill_opacity(is_selected),
                "stroke_weight": F.lit(styles.STROKE_WEIGHT),
                "stroke_opacity": F.lit(styles.STROKE_OPACITY),
            }
        )
    )


def count_bands(bills: DataFrame, view: MapView = DEFAULT_MAP) -> DataFrame:
    """Aggregate bills within the map bounds by tax class and rate band, including empty bands."""
    band_totals = (
        on_map(bills, view.bounds)
        .groupBy(
            "TaxClass", styles.rate_band("EffectiveTaxRate", view.bands).alias("band")
        )
        .agg(
            F.expr(
                "struct(count(*) AS n, sum(CurrentMarketTotalValue) AS value, sum(TaxBill) AS tax) AS totals"
            )
        )
    )
    return (
        band_totals.groupBy("TaxClass")
        .agg(
            F.expr("map_from_entries(collect_list((band, totals))) AS bands"),
            F.expr("sum(totals.n) AS class_size"),
        )
        .selectExpr("*", f"explode(sequence(0, {len(view.bands) - 1})) AS band")
        .select(
            "TaxClass",
            "band",
            styles.band_colour("band", view.bands).alias("colour"),
            F.expr("coalesce(bands[band].n, 0) AS properties"),
            F.expr("coalesce(bands[band].value, 0) AS market_value"),
            F.expr("coalesce(bands[band].tax, 0) AS tax_total"),
            F.expr("properties / class_size AS class_share"),
        )
    )


def map_layer(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    view: MapView = DEFAULT_MAP,
) -> DataFrame:
    """Return a styled point for each property within the map bounds, coloured by effective tax rate."""
    points = style_points(read_bills(spark, data_dir, config), view)
    return points.selectExpr(
        "property_key", "Latitude", "Longitude", "EffectiveTaxRate", *STYLE_COLUMNS
    )


def rate_band_counts(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    view: MapView = DEFAULT_MAP,
) -> DataFrame:
    """Return the distribution of properties, market value and tax across rate bands for each tax class."""
    return count_bands(read_bills(spark, data_dir, config), view)
