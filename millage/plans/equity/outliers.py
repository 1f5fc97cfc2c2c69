"""Detect effective tax rate outliers and spatial clusters of undertaxed properties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.config import DEFAULT_RUN, RunConfig
from millage.functions.geo import CITY_BOUNDS
from millage.functions.money import tax_at_rate
from millage.operators.joins import lookup_join
from millage.operators.ordered import top_k
from millage.operators.proximity import with_proximity_group
from millage.operators.quantiles import exact_medians
from millage.plans.billing.bills import read_bills, read_district_bills
from millage.plans.billing.measures import taxable
from millage.plans.maps.layer import on_map
from millage.plans.ranking.cut_points import get_class_cut_point
from millage.sources.scratch import checkpoint

HOMES_CLASS = 1
MIN_PEERS = 5
HOMES_PER_DISTRICT = 10
CLUSTER_HOP_M = 30


def find_peer_outliers(bills: DataFrame, min_peers: int = MIN_PEERS) -> DataFrame:
    """Return bills whose rate is less than half or more than twice the median for their tax block and class."""
    group_cols = ["tax_block", "TaxClass"]
    rates = checkpoint(
        taxable(bills).selectExpr("property_key", *group_cols, "EffectiveTaxRate")
    )
    peer_medians = (
        exact_medians(rates, group_cols, "EffectiveTaxRate", "peer_median")
        .selectExpr(*group_cols, "group_size AS peers", "peer_median")
        .filter(f"peers >= {min_peers:d}")
    )
    side_expr = """CASE
        WHEN EffectiveTaxRate < peer_median / 2 THEN 'low' WHEN EffectiveTaxRate > peer_median * 2 THEN 'high'
    END"""
    return (
        lookup_join(rates, peer_medians, group_cols, "inner")
        .selectExpr(
            "*", "EffectiveTaxRate / peer_median AS ratio", f"{side_expr} AS side"
        )
        .filter("side IS NOT NULL")
    )


def rank_shortfalls(bills: DataFrame, k: int = HOMES_PER_DISTRICT) -> DataFrame:
    """Return the top ``k`` homes per assembly district by dollar shortfall against the citywide median rate."""
    output_cols = ["property_key", "Address", "CurrentMarketTotalValue", "TaxBill"]
    homes = _select_taxable_homes(bills, "AssemblyDistrict", *output_cols)
    shortfall = tax_at_rate(
        "CurrentMarketTotalValue", get_class_cut_point(homes, HOMES_CLASS, 50)
    ) - F.col("TaxBill")
    undertaxed = homes.withColumn(
        "shortfall", F.round(shortfall, 2).cast("decimal(18,2)")
    ).filter("AssemblyDistrict IS NOT NULL AND shortfall > 0")
    ranked = top_k(
        undertaxed,
        ["AssemblyDistrict"],
        [F.desc("shortfall"), "property_key"],
        k,
        "shortfall_rank",
    )
    return ranked.selectExpr(
        "AssemblyDistrict", "shortfall_rank", *output_cols, "shortfall"
    )


def cluster_low_rates(
    bills: DataFrame, max_distance_m: int = CLUSTER_HOP_M
) -> DataFrame:
    """Cluster homes in the lowest rate quartile, linking those within ``max_distance_m`` metres of each other."""
    homes = _select_taxable_homes(
        bills, "property_key", "CurrentMarketTotalValue", "Latitude", "Longitude"
    )
    low_rate_homes = on_map(homes).filter(
        F.col("EffectiveTaxRate") <= get_class_cut_point(homes, HOMES_CLASS, 25)
    )
    points = low_rate_homes.selectExpr(
        "property_key",
        "CurrentMarketTotalValue",
        "Latitude AS latitude",
        "Longitude AS longitude",
    )
    clustered = with_proximity_group(points, max_distance_m, CITY_BOUNDS)
    cluster_stats = clustered.groupBy("component").agg(
        F.expr("min(property_key) AS cluster_id"),
        F.expr("count(*) AS cluster_size"),
        F.expr("sum(CurrentMarketTotalValue) AS cluster_value"),
    )
    return lookup_join(
        clustered.select("property_key", "component"), cluster_stats, "component"
    ).drop("component")


def peer_rate_outliers(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Find properties taxed far below or far above others of the same class on their block."""
    return find_peer_outliers(read_bills(spark, data_dir, config))


def most_undertaxed_homes(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    k: int = HOMES_PER_DISTRICT,
) -> DataFrame:
    """Find the homes in each assembly district that save the most dollars from a below-median rate."""
    return rank_shortfalls(read_district_bills(spark, data_dir, config), k)


def low_rate_clusters(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    max_distance_m: int = CLUSTER_HOP_M,
) -> DataFrame:
    """Find spatial clusters of homes with low effective tax rates."""
    return cluster_low_rates(read_bills(spark, data_dir, config), max_distance_m)


def _select_taxable_homes(bills: DataFrame, *columns: str) -> DataFrame:
    homes = taxable(bills).filter(f"TaxClass = {HOMES_CLASS}")
    return checkpoint(homes.selectExpr("TaxClass", "EffectiveTaxRate", *columns))
