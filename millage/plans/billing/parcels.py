"""Prepare assessments, lots and abatements for billing: normalized keys, tax classes and per-parcel tax."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.config import DEFAULT_RUN, RunConfig
from millage.functions import keys, money
from millage.functions.geo import point
from millage.operators.joins import lookup_join
from millage.sources.tables import read_table, read_tables


def filter_roll_snapshot(assessments: DataFrame, year: str, period: str) -> DataFrame:
    """Filter the assessment roll to the snapshot for the given year and period."""
    return assessments.filter((F.col("year") == year) & (F.col("period") == period))


def filter_billed_roll(assessments: DataFrame, config: RunConfig) -> DataFrame:
    """Filter the assessment roll to the snapshot configured for billing."""
    return filter_roll_snapshot(assessments, config.roll_year, config.roll_period)


def filter_abatements_by_year(abatements: DataFrame, config: RunConfig) -> DataFrame:
    """Filter abatements to the configured tax year."""
    return abatements.filter(F.col("taxyr") == config.abatement_year)


def filter_abatements_by_period(abatements: DataFrame, config: RunConfig) -> DataFrame:
    """Filter abatements to the configured period by exact string match, regardless of year."""
    return abatements.filter(F.col("period") == config.abatement_period)


def filter_billed_abatements(abatements: DataFrame, config: RunConfig) -> DataFrame:
    """Filter abatements to the tax year and period configured for billing."""
    return filter_abatements_by_period(
        filter_abatements_by_year(abatements, config), config
    )


def normalize_roll(roll: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Normalize the roll's join keys and derive each row's tax class and property key."""
    return roll.select(
        *keep,
        keys.normalize_key("parid").alias("BoroughBlockLot"),
        keys.normalize_key("condo_number").alias("CondoNumber"),
        F.expr("coalesce(CondoNumber, BoroughBlockLot) AS property_key"),
        keys.major_tax_class("curtaxclass").alias("TaxClass"),
        keys.is_condo_unit("condo_number", "bldg_class").alias("IsCondoUnit"),
        F.expr("curmkttot AS CurrentMarketTotalValue"),
        F.expr("curtxbtot AS CurrentTaxableValue"),
        F.expr("curtxbextot AS CurrentExemptionValue"),
    )


def normalize_lots(lots: DataFrame) -> DataFrame:
    """Normalize each lot's join key and derive its key components, point geometry and citywide condominium number."""
    return lots.withColumn("BoroughBlockLot", keys.normalize_key("bbl")).select(
        "BoroughBlockLot",
        keys.borough_digit("BoroughBlockLot").alias("borough_digit"),
        keys.block_number("BoroughBlockLot").alias("block"),
        keys.lot_number("BoroughBlockLot").alias("lot"),
        F.expr("address AS Address"),
        F.expr("zipcode AS ZipCode"),
        F.expr("borough AS Borough"),
        F.expr("ownername AS OwnerName"),
        F.expr("council AS CouncilDistrict"),
        F.expr("cd AS CommunityDistrict"),
        F.expr("latitude AS Latitude"),
        F.expr("longitude AS Longitude"),
        point("longitude", "latitude").alias("point"),
        F.expr("yearbuilt AS YearBuilt"),
        F.expr("unitsres AS ResidentialUnits"),
        keys.citywide_condo_number("BoroughBlockLot", "condono").alias("CondoNumber"),
    )


def deduplicate_lots(lots: DataFrame, *columns: str) -> DataFrame:
    """Return one row per lot, with its normalized ``bbl`` and the given columns.

    Rows for the same lot are exact duplicates, so ``distinct`` is enough to make the key unique.
    """
    return lots.select(keys.normalize_key("bbl").alias("bbl"), *columns).distinct()


def sum_abatements(abatements: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count and sum abatements per parcel, including duplicate rows and reversals."""
    return abatements.groupBy(
        *by, keys.normalize_key("parid").alias("BoroughBlockLot")
    ).agg(
        F.expr("count(*) AS abatement_rows"),
        F.expr("CAST(sum(appliedabt) AS decimal(18,2)) AS SumOfAppliedAbatements"),
    )


def compute_roll_entry_taxes(
    assessments: DataFrame, abatements: DataFrame, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Return each billed roll entry with its class rate, parcel abatement total and unrounded net tax."""
    entries = normalize_roll(filter_billed_roll(assessments, config))
    credits = sum_abatements(
        filter_billed_abatements(abatements, config).filter("parid IS NOT NULL")
    ).drop("abatement_rows")
    tax_base = money.tax_base("CurrentTaxableValue", "CurrentExemptionValue")
    net_tax = money.net_tax(tax_base, "tax_rate", "SumOfAppliedAbatements")
    with_rates = entries.withColumn("tax_rate", money.class_rate("TaxClass", config))
    decimal_type = money.exact_decimal_type(config, 20)
    return lookup_join(with_rates, credits, "BoroughBlockLot").withColumn(
        "net_tax", net_tax.cast(decimal_type)
    )


def assessments_normalize(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Return the billed roll with normalized keys, integer tax classes and the condominium unit flag."""
    return normalize_roll(
        filter_billed_roll(read_table(spark, data_dir, "assessments"), config)
    )


def lots_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and normalize the lots table without deduplicating it."""
    return normalize_lots(read_table(spark, data_dir, "lots"))


def abatement_totals(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Sum abatements per parcel for the billing period. Rows with a null parcel key form a single group."""
    return sum_abatements(
        filter_billed_abatements(read_table(spark, data_dir, "abatements"), config)
    )


def parcel_net_tax(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Compute net tax per roll entry, before units are rolled up and unmapped parcels are dropped."""
    return compute_roll_entry_taxes(
        *read_tables(spark, data_dir, "assessments", "abatements"), config
    )
