"""Interpolate house number locations from their neighbours on the same side of the street.

A number's anchor is the location of its in-bounds lot with the lowest key. Its location is estimated from the adjacent
anchors and never from its own, so every anchored number is also a held-out test of the estimate.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.functions import prevent_pushdown
from millage.functions.addresses import parse_numbered_address
from millage.functions.geo import CITY_BOUNDS, Bounds, distance_m
from millage.operators.asof import find_asof_neighbours
from millage.operators.joins import lookup_join, union_all
from millage.plans.search.addresses import tidy_lots, normalize_queries
from millage.sources.scratch import store
from millage.sources.tables import read_tables
from millage.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

LOCATIONS_TABLE = "house_number_places"
ERRORS_TABLE = "house_number_errors"

_ADDRESS_KEYS = ["borough", "street", "house_number"]


def interpolate_house_numbers(
    queries: DataFrame, lots: DataFrame, bounds: Bounds = CITY_BOUNDS
) -> DataFrame:
    """Return every house number in the lots or queries, with its anchored neighbours and interpolated location.

    A query applies to each borough where its street has an anchor. A number with one neighbour takes its location,
    and a number with none gets null coordinates. ``error_m`` is the distance to the number's own anchor, if any.
    """
    normalized_lots = tidy_lots(
        lots.filter("borough IS NOT NULL"), "borough", "latitude", "longitude"
    )
    lot_addresses = store(_parse_street_addresses(normalized_lots, "address"))
    anchors = lot_addresses.filter(bounds.contains("latitude", "longitude")).select(
        *_ADDRESS_KEYS, "bbl", "latitude", "longitude"
    )
    query_addresses = _parse_street_addresses(
        normalize_queries(queries).select("query_text"), "query_text"
    ).distinct()
    targets = union_all(
        [
            lot_addresses,
            lookup_join(
                query_addresses,
                anchors.select("borough", "street").distinct(),
                "street",
                "inner",
            ),
        ]
    )

    asof_inputs = (
        df.withColumn("side", F.col("house_number") % 2) for df in (targets, anchors)
    )
    fraction = "(house_number - below.house_number) / (above.house_number - below.house_number)"
    locations = find_asof_neighbours(
        *asof_inputs, ["borough", "street", "side"], "house_number"
    ).selectExpr(
        *_ADDRESS_KEYS,
        "below.house_number AS lower_number",
        "above.house_number AS upper_number",
        *(
            f"coalesce(below.{axis} + {fraction} * (above.{axis} - below.{axis}), below.{axis}, above.{axis}) AS {axis}"
            for axis in ("latitude", "longitude")
        ),
        "at",
    )
    return locations.withColumn(
        "error_m", distance_m("latitude", "longitude", "at.latitude", "at.longitude")
    ).drop("at")


def summarize_errors(locations: DataFrame) -> DataFrame:
    """Count the total, located and tested house numbers, and compute the median error.

    An exact median is cheap because whole-metre distances within a city have low cardinality.
    """
    return locations.selectExpr(
        "count(*) AS numbers",
        "count(latitude) AS placed",
        "count(error_m) AS tested",
        "median(error_m) median_error_m",
    )


def house_number_interpolation(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Interpolate house numbers, then write their locations and the median error over the known ones."""
    warehouse = warehouse or Warehouse(spark)
    queries, lots = read_tables(spark, data_dir, "address_queries", "lots")
    locations = warehouse.replace(
        LOCATIONS_TABLE, interpolate_house_numbers(queries, lots)
    )
    errors = warehouse.replace(ERRORS_TABLE, summarize_errors(locations)).first()
    logger.info(
        "the median error over %d known house numbers is %s m",
        errors.tested,
        errors.median_error_m,
    )
    return locations


def _parse_street_addresses(df: DataFrame, address_col: str) -> DataFrame:
    """Replace ``address_col`` with its house number and street, dropping rows that do not parse."""
    parsed = df.withColumn(
        "parts", prevent_pushdown(parse_numbered_address(address_col))
    ).filter("parts IS NOT NULL")
    return parsed.select("*", "parts.*").drop(address_col, "parts")
