"""Measure how newly landed boundaries would reassign properties, value and tax between assembly districts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.config import DEFAULT_RUN, RunConfig
from millage.plans.billing.bills import read_district_bills
from millage.plans.billing.districts import with_assembly_district
from millage.plans.boundaries.validity import count_crossings, get_latest_boundaries
from millage.sources.tables import read_table
from millage.sources.warehouse import Warehouse

BOUNDARIES_TABLE = "landed_boundaries"
QUARANTINE_TABLE = "boundary_quarantine"
MOVES_TABLE = "district_moves"


def find_invalid_boundaries(districts: DataFrame) -> DataFrame:
    """Return districts whose boundary is ``unreadable`` or ``self_crossing``, with the ``reason`` and diagnostics."""
    crossings = count_crossings(
        districts.withColumnRenamed("assembly_district", "boundary")
    )
    invalid_boundaries = crossings.filter(
        "boundary = other AND NOT crossings <=> 0"
    ).selectExpr(
        "boundary AS assembly_district",
        "if(crossings IS NULL, 'unreadable', 'self_crossing') AS reason",
        "crossings",
        "longitude",
        "latitude",
    )
    return invalid_boundaries.join(districts, "assembly_district")


def reassign_districts(bills: DataFrame, new_districts: DataFrame) -> DataFrame:
    """Return each bill's value and tax with its ``old_district`` and the ``new_district`` that contains its point."""
    reassigned = with_assembly_district(
        bills.withColumnRenamed("AssemblyDistrict", "old_district"), new_districts
    )
    return reassigned.selectExpr(
        "property_key",
        "old_district",
        "AssemblyDistrict AS new_district",
        "CurrentMarketTotalValue",
        "TaxBill",
    )


def summarize_moves(moves: DataFrame) -> DataFrame:
    """Compute totals per (old, new) district pair, with the pair's share of each district's property count."""
    pair_totals = moves.groupBy("old_district", "new_district").agg(
        F.expr("count(*) AS properties"),
        F.expr("sum(CurrentMarketTotalValue) AS market_value"),
        F.expr("sum(TaxBill) AS tax_total"),
    )
    return pair_totals.selectExpr(
        "*",
        "properties / sum(properties) OVER (PARTITION BY old_district) AS share_of_old",
        "properties / sum(properties) OVER (PARTITION BY new_district) AS share_of_new",
    )


def redistricting_impact(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load the landed boundaries, quarantine invalid ones, and summarize reassignments from old to new districts.

    Each property's old and new districts are written to ``district_moves``. Properties within a quarantined
    boundary have a null new district.
    """
    warehouse = warehouse or Warehouse(spark)
    latest_boundaries = get_latest_boundaries(
        read_table(spark, data_dir, "extract_lines")
    )
    landed = warehouse.replace(BOUNDARIES_TABLE, latest_boundaries, config.expires_at)
    quarantined = warehouse.replace(
        QUARANTINE_TABLE, find_invalid_boundaries(landed), config.expires_at
    )
    valid_boundaries = landed.join(quarantined, "assembly_district", "anti")
    moves = reassign_districts(
        read_district_bills(spark, data_dir, config), valid_boundaries
    )
    return summarize_moves(warehouse.replace(MOVES_TABLE, moves, config.expires_at))
