"""Audits of join key uniqueness, coverage and consistency across the sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.config import DEFAULT_RUN, RunConfig
from millage.functions import keys
from millage.operators.joins import lookup_join, union_all
from millage.plans.billing.parcels import (
    filter_billed_abatements,
    filter_billed_roll,
    deduplicate_lots,
    normalize_roll,
)
from millage.plans.history.roll import TRACKED_COLUMNS
from millage.sources.tables import read_tables


def find_duplicate_parcels(roll: DataFrame, lots: DataFrame) -> DataFrame:
    """Return the parcels counted more than once because of duplicate keys in the roll or the lot file."""
    parcels = (
        roll.groupBy(
            keys.normalize_key("parid").alias("BoroughBlockLot"), *TRACKED_COLUMNS
        )
        .agg(F.expr("count(*) AS copies"))
        .groupBy("BoroughBlockLot")
        .agg(F.expr("sum(copies) AS roll_rows"), F.expr("count(*) AS versions"))
    )
    lot_counts = lots.groupBy(keys.normalize_key("bbl").alias("BoroughBlockLot")).agg(
        F.expr("count(*) AS lot_rows")
    )
    return (
        parcels.join(lot_counts, "BoroughBlockLot", "left")
        .fillna({"lot_rows": 0})
        .selectExpr("*", "roll_rows * greatest(lot_rows, 1) AS times_counted")
        .filter("times_counted > 1")
    )


def count_shared_keys(
    roll: DataFrame, lots: DataFrame, abatements: DataFrame
) -> DataFrame:
    """Count the parcels in each combination of the three sources, by borough and with an example key."""
    sources = {
        "in_roll": (roll, "parid"),
        "in_lots": (lots, "bbl"),
        "in_abatements": (abatements, "parid"),
    }
    flagged_keys = union_all(
        source.select(
            keys.normalize_key(column).alias("parcel"), F.expr(f"true AS {flag}")
        )
        for flag, (source, column) in sources.items()
    )
    return (
        flagged_keys.filter("parcel IS NOT NULL")
        .groupBy("parcel")
        .agg(*(F.expr(f"count({flag}) > 0 AS {flag}") for flag in sources))
        .groupBy(keys.borough_digit("parcel").alias("borough_digit"), *sources)
        .agg(F.expr("count(*) AS parcels"), F.expr("min(parcel) AS example_key"))
    )


def check_condominiums(roll: DataFrame, lots: DataFrame) -> DataFrame:
    """Compute roll-up integrity metrics for each condominium.

    A valid condominium has one billing lot, one location and one tax class, and its number matches the lot file.
    """
    # Tax classes are single digits, so a set of them fits in a 10-bit mask that can be aggregated before the shuffle.
    parcels = (
        normalize_roll(roll.filter("condo_number IS NOT NULL"))
        .groupBy("CondoNumber", F.expr("BoroughBlockLot AS bbl"))
        .agg(
            F.expr("bool_or(NOT IsCondoUnit) AS is_billing_lot"),
            F.expr("bit_or(shiftleft(1, int(TaxClass))) AS classes"),
        )
    )
    lot_lookup = deduplicate_lots(lots, "longitude", "condono").select(
        "bbl",
        "longitude",
        F.expr("true AS has_lot"),
        keys.citywide_condo_number("bbl", "condono", width=5).alias("lot_number"),
    )
    return (
        lookup_join(parcels, lot_lookup, "bbl")
        .groupBy("CondoNumber")
        .agg(
            F.expr("count(*) AS parcels"),
            F.expr("count_if(is_billing_lot) AS billing_lots"),
            F.expr("count(longitude) AS located_parcels"),
            F.expr("bigint(coalesce(bit_count(bit_or(classes)), 0)) AS tax_classes"),
            F.expr(
                "count_if(has_lot AND NOT lot_number <=> CondoNumber) AS number_mismatches"
            ),
        )
        .selectExpr(
            "*",
            "billing_lots = 1 AND located_parcels = 1 AND tax_classes = 1 AND number_mismatches = 0 AS is_sound",
        )
    )


def duplicate_key_audit(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Find the parcels that the bills count more than once."""
    assessments, lots = read_tables(spark, data_dir, "assessments", "lots")
    return find_duplicate_parcels(filter_billed_roll(assessments, config), lots)


def join_coverage(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Report parcel key coverage across the roll, the lot file and the abatements, by borough."""
    assessments, lots, abatements = read_tables(
        spark, data_dir, "assessments", "lots", "abatements"
    )
    return count_shared_keys(
        filter_billed_roll(assessments, config),
        lots,
        filter_billed_abatements(abatements, config),
    )


def condo_integrity_audit(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Check each condominium for inconsistencies that make its roll-up unreliable."""
    assessments, lots = read_tables(spark, data_dir, "assessments", "lots")
    return check_condominiums(filter_billed_roll(assessments, config), lots)
