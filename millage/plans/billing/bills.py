"""Compute the annual tax bill and effective rate of every property.

A property is an ordinary parcel or a whole condominium. Its members are its roll rows, each counted
once per lot row of its parcel, as in a plain join. The join never actually fans out: each source is
pre-aggregated by parcel before the shuffle, and duplicate counts become weights. Even a skewed parcel
key with a third of a source's rows therefore reaches the joins as one row per property it belongs to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from millage.config import DEFAULT_RUN, RunConfig
from millage.functions import keys, money
from millage.plans.billing.districts import with_assembly_district
from millage.plans.billing.parcels import (
    filter_billed_abatements,
    filter_billed_roll,
    normalize_roll,
    sum_abatements,
)
from millage.sources.schemas import MONEY, DOUBLE, STRING, LONG, build_schema
from millage.sources.scratch import checkpoint
from millage.sources.tables import read_table, read_tables
from millage.sources.warehouse import VersionedTable, Warehouse

BILLS_TABLE = "bills"
DETAILS_TABLE = "bill_details"

BILLS_SCHEMA = build_schema(
    BoroughBlockLot=STRING,
    ComponentPropertyBoroughBlockLots=STRING,
    CondoNumber=STRING,
    AssemblyDistrict=LONG,
    CouncilDistrict=LONG,
    CommunityDistrict=LONG,
    Latitude=DOUBLE,
    Longitude=DOUBLE,
    YearBuilt=LONG,
    Address=STRING,
    OwnerName=STRING,
    TaxClass=LONG,
    IsCondoProperty=BooleanType(),
    CurrentMarketTotalValue=LONG,
    CurrentTaxableValue=LONG,
    CurrentExemptionValue=LONG,
    SumOfAppliedAbatements=MONEY,
    TaxBill=MONEY,
    EffectiveTaxRate=DOUBLE,
)

VALUE_COLUMNS = (
    "CurrentMarketTotalValue",
    "CurrentTaxableValue",
    "CurrentExemptionValue",
)

# Attributes a property inherits from the lot that provides its location, mapped to their lot file columns.
LOT_ATTRIBUTES = {
    "CouncilDistrict": "council",
    "CommunityDistrict": "cd",
    "Latitude": "latitude",
    "Longitude": "longitude",
    "YearBuilt": "yearbuilt",
    "Address": "address",
    "OwnerName": "ownername",
    "ResidentialUnits": "unitsres",
}


def build_parcel_ledger(
    roll: DataFrame,
    lots: DataFrame,
    abatements: DataFrame,
    config: RunConfig,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per parcel and property, with the parcel's contribution to the property's totals.

    ``roll`` and ``abatements`` must already be filtered to the billed rows. ``by`` lists extra grouping
    columns in both, for billing several years at once. A member with a null taxable value, exemption or
    rate is excluded from the tax, as is its abatement, but still counts toward the reported totals.
    """
    tax_base = money.tax_base("CurrentTaxableValue", "CurrentExemptionValue")
    entry_columns = {
        "base": tax_base,
        "roll_rows": F.lit(1),
        "based_rows": tax_base.isNotNull().cast("int"),
    }
    entries = sum_entries(
        normalize_roll(roll, keep=by).withColumns(entry_columns), config, by
    )
    return join_parcel_sums(
        entries, sum_lots(lots), sum_abatements(abatements, by), config, by
    )


def sum_entries(
    entries: DataFrame, config: RunConfig, by: Sequence[str] = ()
) -> DataFrame:
    """Apply tax rates to normalized roll entries and aggregate them by parcel and condominium.

    Each entry represents ``roll_rows`` rows of one tax class, of which ``based_rows`` contribute to its tax ``base``.
    """
    entries_with_rate = entries.withColumn("rate", money.class_rate("TaxClass", config))
    return entries_with_rate.groupBy(*by, "BoroughBlockLot", "CondoNumber").agg(
        F.expr("sum(roll_rows) AS roll_rows"),
        F.expr("sum(if(rate IS NULL, 0, based_rows)) AS taxed_rows"),
        F.expr("sum(base * rate) AS gross_tax"),
        F.expr("max(TaxClass) AS TaxClass"),
        F.expr("bool_or(NOT IsCondoUnit) AS stands_for_property"),
        *(F.expr(f"sum({column}) AS {column}") for column in VALUE_COLUMNS),
        *(
            F.expr(f"sum(if(TaxClass = {tax_class}, base, NULL)) AS {column}")
            for tax_class, column in class_base_columns(config).items()
        ),
    )


def sum_lots(lots: DataFrame) -> DataFrame:
    """Return each lot's row count and attributes. If its rows conflict, the attributes come from one with a longitude."""
    return lots.groupBy(keys.normalize_key("bbl").alias("BoroughBlockLot")).agg(
        F.expr("count(*) AS lot_rows"),
        *(
            F.expr(f"max_by({source_column}, longitude) AS {alias}")
            for alias, source_column in LOT_ATTRIBUTES.items()
        ),
    )


def join_parcel_sums(
    entries: DataFrame,
    lots: DataFrame,
    abatements: DataFrame,
    config: RunConfig,
    by: Sequence[str] = (),
) -> DataFrame:
    """Join the results of ``sum_entries``, ``sum_lots`` and ``sum_abatements`` into the parcel ledger."""
    parcels = (
        entries.join(lots, "BoroughBlockLot", "left")
        .join(abatements, [*by, "BoroughBlockLot"], "left")
        .withColumn("weight", F.expr("coalesce(lot_rows, 1)"))
    )
    return parcels.selectExpr(
        *by,
        "coalesce(CondoNumber, BoroughBlockLot) AS property_key",
        "BoroughBlockLot",
        "CondoNumber",
        "TaxClass",
        "stands_for_property",
        "lot_rows",
        *LOT_ATTRIBUTES,
        *(
            f"{column} * weight AS {column}"
            for column in (*VALUE_COLUMNS, *class_base_columns(config).values())
        ),
        "roll_rows * weight AS members",
        "taxed_rows * weight AS taxed_members",
        "SumOfAppliedAbatements * members AS abated",
        "gross_tax * weight - coalesce(CAST(SumOfAppliedAbatements * taxed_members AS decimal(28,2)), 0) AS net_tax",
    )


def class_base_columns(config: RunConfig) -> dict[int, str]:
    """Map each tax class that has a rate to the name of its tax base column."""
    return {tax_class: f"class_{tax_class}_base" for tax_class in config.class_rates}


def roll_up_properties(
    ledger: DataFrame, config: RunConfig, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the output of ``build_parcel_ledger`` to one row per property, with or without a location.

    For deterministic results, the tax class comes from the highest-keyed member that has one, and all
    lot attributes come from the highest-keyed lot with a longitude. Spark prunes the columns that a
    job does not read; in particular, it collects a condominium's keys only for the jobs that publish
    the component list.
    """
    sum_columns = (
        *VALUE_COLUMNS,
        *class_base_columns(config).values(),
        "members",
        "abated",
        "net_tax",
    )
    properties = (
        ledger.selectExpr(
            "*", "if(Longitude IS NULL, NULL, BoroughBlockLot) AS located_key"
        )
        .groupBy(*by, "property_key")
        .agg(
            F.expr(
                "max(if(stands_for_property, BoroughBlockLot, NULL)) AS BoroughBlockLot"
            ),
            F.expr(
                "collect_list(struct(BoroughBlockLot AS key, members)) AS components"
            ),
            F.expr("max(CondoNumber) AS CondoNumber"),
            F.expr(
                "max(if(TaxClass IS NULL, NULL, struct(BoroughBlockLot, TaxClass))).TaxClass AS TaxClass"
            ),
            F.expr("min(BoroughBlockLot) AS least_key"),
            F.expr("max(located_key) AS located_key"),
            F.expr("count(lot_rows) > 0 AS has_lot"),
            *(
                F.expr(f"max_by({column}, located_key) AS {column}")
                for column in LOT_ATTRIBUTES
            ),
            *(F.expr(f"sum({column}) AS {column}") for column in sum_columns),
        )
    )
    repeated_keys_sql = "transform(sort_array(components), c -> repeat(c.key || '|', int(c.members) - 1) || c.key)"
    return properties.withColumns(
        {
            "ComponentPropertyBoroughBlockLots": F.expr(
                f"array_join({repeated_keys_sql}, '|')"
            ),
            "IsCondoProperty": F.isnotnull("CondoNumber"),
            "tax_block": keys.tax_block("least_key"),
            **billed_amounts("net_tax", "abated"),
        }
    ).drop("components")


def billed_amounts(net_tax: str, abatement_total: str) -> dict[str, Column]:
    """Build the published amount columns. The bill is rounded once, and the effective rate uses the unrounded tax."""
    return {
        "SumOfAppliedAbatements": F.expr(f"CAST({abatement_total} AS decimal(18,2))"),
        "TaxBill": F.expr(f"CAST(round({net_tax}, 2) AS decimal(18,2))"),
        "EffectiveTaxRate": money.effective_rate(net_tax, "CurrentMarketTotalValue"),
    }


def compute_all_properties(
    assessments: DataFrame,
    lots: DataFrame,
    abatements: DataFrame,
    config: RunConfig = DEFAULT_RUN,
) -> DataFrame:
    """Return every property on the billed roll, including those without a location."""
    ledger = build_parcel_ledger(
        filter_billed_roll(assessments, config),
        lots,
        filter_billed_abatements(abatements, config),
        config,
    )
    return roll_up_properties(ledger, config)


def is_located_sql(config: RunConfig) -> str:
    """Return the SQL predicate that checks whether a rolled-up property has a location."""
    return (
        "Latitude IS NOT NULL" if config.require_latitude else "Longitude IS NOT NULL"
    )


def filter_located(properties: DataFrame, config: RunConfig) -> DataFrame:
    """Filter to the properties that get a bill: those with a location from a lot.

    Apply this after the roll-up: most units have no lot, but their tax still counts toward their building.
    """
    return properties.filter(is_located_sql(config))


def compute_bills(
    assessments: DataFrame,
    lots: DataFrame,
    abatements: DataFrame,
    config: RunConfig = DEFAULT_RUN,
) -> DataFrame:
    """Compute the bills for downstream analyses, with intermediate columns and without assembly districts."""
    return filter_located(
        compute_all_properties(assessments, lots, abatements, config), config
    )


def build_bills_table(
    assessments: DataFrame,
    lots: DataFrame,
    abatements: DataFrame,
    districts: DataFrame,
    config: RunConfig = DEFAULT_RUN,
) -> DataFrame:
    """Build the published bills, with the columns of ``BILLS_SCHEMA`` in order."""
    bills = compute_bills(assessments, lots, abatements, config)
    return with_assembly_district(bills, districts).selectExpr(*BILLS_SCHEMA.names)


def read_stored_bills(spark: SparkSession, table_path: str) -> DataFrame:
    """Read a warehouse's ``bills`` or ``bill_details`` table by path. Only the latter has the intermediate columns."""
    return (
        VersionedTable(spark, table_path)
        .read()
        .withColumn("property_key", F.coalesce("CondoNumber", "BoroughBlockLot"))
    )


def read_bills(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Read ``config.stored_bills`` if set; otherwise run ``compute_bills`` on the source tables in ``data_dir``."""
    if config.stored_bills:
        return read_stored_bills(spark, config.stored_bills).drop("AssemblyDistrict")
    return compute_bills(
        *read_tables(spark, data_dir, "assessments", "lots", "abatements"), config
    )


def read_district_bills(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Like ``read_bills``, but include each bill's ``AssemblyDistrict``."""
    if config.stored_bills:
        return read_stored_bills(spark, config.stored_bills)
    return with_assembly_district(
        read_bills(spark, data_dir, config), read_table(spark, data_dir, "districts")
    )


def read_bills_table(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Like ``read_district_bills``, but select only the published columns."""
    return read_district_bills(spark, data_dir, config).selectExpr(*BILLS_SCHEMA.names)


def estimated_tax_bills(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Compute every property's bill and effective rate, and overwrite the bills table."""
    bills = read_bills_table(spark, data_dir, config).sortWithinPartitions(
        "BoroughBlockLot"
    )
    return (warehouse or Warehouse(spark)).replace(
        BILLS_TABLE, bills, config.expires_at
    )


def bill_details(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write the bills with their intermediate columns, sorted by key, for downstream reports and analyses."""
    bills = read_district_bills(spark, data_dir, config)
    columns = [
        *BILLS_SCHEMA.names,
        *(name for name in bills.columns if name not in BILLS_SCHEMA.names),
    ]
    sorted_bills = checkpoint(bills.select(*columns)).orderBy(
        "BoroughBlockLot", "property_key"
    )
    return (warehouse or Warehouse(spark)).replace(
        DETAILS_TABLE, sorted_bills, config.expires_at
    )


def bill_components(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """List each parcel's contribution to its property, one row per component to support condominiums of any size."""
    assessments, lots, abatements = read_tables(
        spark, data_dir, "assessments", "lots", "abatements"
    )
    ledger = build_parcel_ledger(
        filter_billed_roll(assessments, config),
        lots,
        filter_billed_abatements(abatements, config),
        config,
    )
    return ledger.selectExpr(
        "property_key",
        "BoroughBlockLot",
        "members",
        *VALUE_COLUMNS,
        "CAST(abated AS decimal(28,2)) AS SumOfAppliedAbatements",
        f"CAST(net_tax AS {money.exact_decimal_type(config, 24)}) AS net_tax",
    )


def condo_rollup(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Roll up each condominium into one property with its member count and totals, even if it has no location."""
    assessments, lots, abatements = read_tables(
        spark, data_dir, "assessments", "lots", "abatements"
    )
    return compute_all_properties(
        assessments.filter("condo_number IS NOT NULL"), lots, abatements, config
    ).selectExpr(
        "CondoNumber",
        "BoroughBlockLot",
        "members",
        "TaxClass",
        *VALUE_COLUMNS,
        "SumOfAppliedAbatements",
        "TaxBill",
        "EffectiveTaxRate",
        f"{is_located_sql(config)} AS on_map",
    )
