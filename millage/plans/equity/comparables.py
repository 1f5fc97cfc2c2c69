"""Compare each property's tax rate with those of comparable properties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.config import DEFAULT_RUN, RunConfig
from millage.functions.money import rate_gap
from millage.operators.joins import lookup_join, union_all
from millage.operators.nearest import find_nearest_sites
from millage.operators.ordered import RunningAggregate, with_running_aggregates
from millage.plans.billing.bills import read_bills
from millage.plans.billing.measures import taxable, filter_valued_bills
from millage.plans.maps.layer import on_map
from millage.sources.scratch import checkpoint

APARTMENTS_CLASS = 2
NEIGHBOURS = 5
NEIGHBOURHOOD_M = 500


def pair_condos_with_rentals(bills: DataFrame) -> DataFrame:
    """Match each apartment condominium to the non-condo apartment building closest in value in its district.

    This is a nearest as-of join: both sets are unioned and ordered by value, and each condominium takes
    the closer of the preceding and following rental. No candidate pairs are generated.
    """
    apartments = checkpoint(
        filter_valued_bills(bills)
        .filter(f"TaxClass = {APARTMENTS_CLASS} AND CommunityDistrict IS NOT NULL")
        .selectExpr(
            "CommunityDistrict",
            "CondoNumber",
            "CurrentMarketTotalValue AS value",
            "BoroughBlockLot AS bbl",
            "EffectiveTaxRate AS rate",
        )
    )
    rentals = (
        apartments.filter("CondoNumber IS NULL")
        .groupBy("CommunityDistrict", "value")
        .agg(F.expr("min(struct(value, bbl, rate)) AS rental"))
    )
    with_adjacent_rentals = with_running_aggregates(
        union_all([apartments.filter("CondoNumber IS NOT NULL").drop("bbl"), rentals]),
        ["CommunityDistrict"],
        ["value", "CondoNumber"],
        {
            "below": RunningAggregate("max", "rental"),
            "above": RunningAggregate("min", "rental", "onward"),
        },
    )
    above_is_closer = "(above.value - value AS gap, above.bbl) < (value - below.value AS gap, below.bbl)"
    return (
        with_adjacent_rentals.filter("CondoNumber IS NOT NULL")
        .withColumn(
            "closest",
            F.expr(
                f"if(below IS NULL OR above IS NOT NULL AND {above_is_closer}, above, below)"
            ),
        )
        .selectExpr(
            "CondoNumber",
            "CommunityDistrict",
            "value AS condo_value",
            "rate AS condo_rate",
            "closest.bbl AS match_bbl",
            "closest.value AS match_value",
            "closest.rate AS match_rate",
        )
        .withColumn("rate_gap", rate_gap("match_rate", "condo_rate"))
    )


def find_neighbours(
    bills: DataFrame, k: int = NEIGHBOURS, radius_m: int = NEIGHBOURHOOD_M
) -> DataFrame:
    """Find each taxable property's ``k`` nearest neighbours in the same tax class, with the rate gap to each."""
    join_keys = ["TaxClass", "latitude", "longitude"]
    properties = checkpoint(
        on_map(taxable(bills)).selectExpr(
            "TaxClass",
            "Latitude AS latitude",
            "Longitude AS longitude",
            "struct(property_key, EffectiveTaxRate) AS site",
        )
    )
    # Properties at the same coordinates share one search for k + 1 neighbours; each then drops its self-match.
    nearest_sites = find_nearest_sites(
        properties, properties, k + 1, ["TaxClass"], radius_m
    )
    return (
        lookup_join(properties, nearest_sites, join_keys, "inner")
        .selectExpr(
            "site",
            f"posexplode(slice(filter(nearest, n -> n.site <> site), 1, {k:d})) AS (place, neighbour)",
        )
        .select(
            "site.property_key",
            F.expr("place + 1 AS neighbour_rank"),
            F.expr("neighbour.site.property_key AS neighbour_key"),
            "neighbour.distance_m",
            rate_gap("neighbour.site.EffectiveTaxRate", "site.EffectiveTaxRate").alias(
                "rate_gap"
            ),
        )
    )


def rental_condo_pairs(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Compare each condominium's rate with that of the most similar non-condo apartment building."""
    return pair_condos_with_rentals(read_bills(spark, data_dir, config))


def nearest_comparables(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    k: int = NEIGHBOURS,
    radius_m: int = NEIGHBOURHOOD_M,
) -> DataFrame:
    """Compare each property's rate with those of its nearest neighbours in the same tax class."""
    return find_neighbours(read_bills(spark, data_dir, config), k, radius_m)
