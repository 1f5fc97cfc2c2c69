"""Serve the report, map, links and searches from precomputed bills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.config import DEFAULT_RUN, RunConfig
from millage.functions import styles
from millage.functions.permalinks import PROPERTY_ZOOM
from millage.operators.joins import union_all
from millage.plans.billing.bills import (
    BILLS_TABLE,
    estimated_tax_bills,
    read_stored_bills,
)
from millage.plans.billing.lookups import EXAMPLE_PARCEL, property_lookup, with_bill
from millage.plans.maps.layer import DEFAULT_MAP, MapView, map_layer
from millage.plans.ranking.cut_points import normalize_stored_cut_points
from millage.plans.ranking.report import format_property_report, property_report
from millage.plans.search.addresses import address_match
from millage.plans.search.links import permalinks_decode
from millage.sources.tables import read_table
from millage.sources.warehouse import Warehouse

REPORT_TABLE = "property_report"
LAYER_TABLE = "map_layer"
LOOKUP_TABLE = "property_lookup"

_AMOUNT_COLUMNS = ("TaxBill", "EffectiveTaxRate")
_DISPLAY_COLUMNS = (
    "Address",
    "OwnerName",
    "class_label",
    "bill_text",
    "rate_text",
    "direction",
    "share",
)


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all link and search requests, each with its selected ``bbl``, if any, and its ``zoom`` level."""
    links = permalinks_decode(spark, data_dir).selectExpr(
        "'link' AS channel", "link_id AS request_id", "bbl", "zoom"
    )
    query_ids = read_table(spark, data_dir, "address_queries").select("query_id")
    searches = query_ids.join(
        address_match(spark, data_dir, k=1), "query_id", "left"
    ).selectExpr(
        "'search' AS channel",
        "query_id AS request_id",
        "bbl",
        f"double({PROPERTY_ZOOM}) AS zoom",
    )
    return union_all([links, searches])


def resolve_requests(
    requests: DataFrame,
    bills: DataFrame,
    cut_points: DataFrame,
    view: MapView = DEFAULT_MAP,
) -> DataFrame:
    """Join each request to its bill in report format, adding a marker style if the property is within the map bounds."""
    passthrough_cols = [
        "BoroughBlockLot",
        "CondoNumber",
        "Latitude",
        "Longitude",
        *_AMOUNT_COLUMNS,
    ]
    colour = F.when(
        view.bounds.contains(), styles.rate_colour("EffectiveTaxRate", view.bands)
    )
    report = format_property_report(
        bills, cut_points, keep=passthrough_cols
    ).withColumn("colour", colour)
    resolved = with_bill(
        requests, report, "property_key", *_AMOUNT_COLUMNS, *_DISPLAY_COLUMNS, "colour"
    )
    radius = F.when(
        F.isnotnull("colour"), styles.marker_radius("zoom", selected=F.col("found"))
    )
    return resolved.withColumn("radius", radius).drop("zoom", "found")


def serve_stored_bills(
    spark: SparkSession,
    requests_dir: str,
    bills_folder: str,
    warehouse: Warehouse | None = None,
    view: MapView = DEFAULT_MAP,
    key: str | None = EXAMPLE_PARCEL,
) -> DataFrame:
    """Write the report, the map layer and the bill for ``key`` from a stored bills table, and resolve all requests.

    Bills are not recomputed. ``requests_dir`` only needs the permalinks, the address queries, the stored cut points
    and the lots, whose addresses the queries are matched against.
    """
    warehouse = warehouse or Warehouse(spark)
    config = RunConfig(stored_bills=bills_folder)
    warehouse.replace(REPORT_TABLE, property_report(spark, requests_dir, config))
    warehouse.replace(LAYER_TABLE, map_layer(spark, requests_dir, config, view))
    warehouse.replace(LOOKUP_TABLE, property_lookup(spark, requests_dir, key, config))
    cut_points = normalize_stored_cut_points(
        read_table(spark, requests_dir, "stored_cut_points")
    )
    return resolve_requests(
        read_requests(spark, requests_dir),
        read_stored_bills(spark, bills_folder),
        cut_points,
        view,
    )


def published_bills_serve(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    warehouse: Warehouse | None = None,
    key: str | None = EXAMPLE_PARCEL,
) -> DataFrame:
    """Materialize the bills once, then serve the report, map, links and searches from that table."""
    warehouse = warehouse or Warehouse(spark)
    estimated_tax_bills(spark, data_dir, config, warehouse)
    return serve_stored_bills(
        spark, data_dir, warehouse.path(BILLS_TABLE), warehouse, key=key
    )
