"""Look up bills by parcel key.

Keys are matched on ``BoroughBlockLot``. If several bills match, the one with the lowest
``CondoNumber`` is used, nulls first. A condominium unit's own key matches no bill; use
``condo_unit_shares`` to map a unit to its building.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.config import DEFAULT_RUN, RunConfig
from millage.functions.keys import normalize_key
from millage.functions.money import exact_decimal_type
from millage.operators.joins import broadcast_if_small, lookup_join
from millage.plans.billing.bills import (
    BILLS_SCHEMA,
    build_bills_table,
    compute_bills,
    read_stored_bills,
)
from millage.plans.billing.parcels import (
    filter_billed_roll,
    normalize_roll,
    compute_roll_entry_taxes,
)
from millage.sources.tables import read_tables

# Default parcel to look up and highlight when the caller does not specify one.
EXAMPLE_PARCEL = "2000010001"


def bills_by_key(bills: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate bills to one row per non-null parcel key, returning the key as ``bbl`` and the given columns."""
    return (
        bills.filter("BoroughBlockLot IS NOT NULL")
        .groupBy(F.expr("BoroughBlockLot AS bbl"))
        .agg(
            F.expr(f"min_by(struct({', '.join(columns)}), struct(CondoNumber)) AS bill")
        )
        .select("bbl", "bill.*")
    )


def with_bill(selections: DataFrame, bills: DataFrame, *columns: str) -> DataFrame:
    """Left join the given bill columns on ``bbl`` and add a ``found`` flag indicating a match."""
    bill_lookup = bills_by_key(bills, *columns).selectExpr(
        "bbl", "0L AS _spread", "true AS found", *columns
    )
    # Null join keys are common and never match, so salt them to avoid skew.
    salted = selections.withColumn(
        "_spread", F.expr("if(bbl IS NULL, xxhash64(*), 0L)")
    )
    return (
        lookup_join(salted, bill_lookup, ["bbl", "_spread"])
        .drop("_spread")
        .fillna({"found": False})
    )


def find_bill(bills: DataFrame, key: str | None) -> DataFrame:
    """Return the published columns of the bill for ``key``, if any. The filter is pushed down for stored tables."""
    return bills_by_key(
        bills.filter(F.col("BoroughBlockLot") == key), *BILLS_SCHEMA.names
    ).drop("bbl")


def compute_bills_for_properties(
    properties: DataFrame,
    assessments: DataFrame,
    lots: DataFrame,
    abatements: DataFrame,
    districts: DataFrame,
    config: RunConfig,
) -> DataFrame:
    """Run ``build_bills_table`` for only the distinct ``property_key`` values in ``properties``.

    Source scans are filtered to the key range. As long as the key set is small enough to broadcast,
    rows for other properties are not shuffled.
    """
    properties = broadcast_if_small(properties.selectExpr("property_key AS key"))
    entries = _filter_by_keys(
        filter_billed_roll(assessments, config), ["condo_number", "parid"], properties
    )
    parcels = broadcast_if_small(
        entries.select(normalize_key("parid").alias("key")).distinct()
    )
    lots = _filter_by_keys(lots, ["bbl"], parcels)
    abatements = _filter_by_keys(abatements, ["parid"], parcels)
    return build_bills_table(entries, lots, abatements, districts, config)


def compute_unit_tax_shares(
    entries: DataFrame, bills: DataFrame, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Compute each condominium unit's tax and its share of the building total from taxed roll entries."""
    decimal_type = exact_decimal_type(config, 24)
    parcels = (
        entries.filter("CondoNumber IS NOT NULL")
        .groupBy("CondoNumber", F.expr("BoroughBlockLot AS unit_bbl"), "IsCondoUnit")
        .agg(F.expr(f"CAST(sum(net_tax) AS {decimal_type}) AS unit_tax"))
    )
    mapped_bills = bills.selectExpr(
        "CondoNumber", "true AS on_map", "BoroughBlockLot AS building_bbl", "Address"
    )
    buildings = (
        parcels.groupBy("CondoNumber")
        .agg(F.expr(f"CAST(sum(unit_tax) AS {decimal_type}) AS building_tax"))
        .join(mapped_bills, "CondoNumber", "left")
    )
    return lookup_join(
        parcels.filter("IsCondoUnit"), buildings, "CondoNumber"
    ).selectExpr(
        "CondoNumber",
        "unit_bbl",
        "unit_tax",
        "building_tax",
        "try_divide(double(unit_tax), double(building_tax)) AS tax_share",
        "on_map IS TRUE AS on_map",
        "building_bbl",
        "Address",
    )


def property_lookup(
    spark: SparkSession,
    data_dir: str,
    key: str | None = EXAMPLE_PARCEL,
    config: RunConfig = DEFAULT_RUN,
) -> DataFrame:
    """Return the bill for a parcel key, if any. Bills are computed only for properties that include the parcel."""
    if config.stored_bills:
        return find_bill(read_stored_bills(spark, config.stored_bills), key)
    sources = read_tables(
        spark, data_dir, "assessments", "lots", "abatements", "districts"
    )
    entries = normalize_roll(
        filter_billed_roll(sources[0], config).filter(
            F.col("parid").startswith(F.lit(key))
        )
    )
    properties = (
        entries.filter(F.col("BoroughBlockLot") == key)
        .select("property_key")
        .distinct()
    )
    return find_bill(compute_bills_for_properties(properties, *sources, config), key)


def condo_unit_shares(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Map each condominium unit to its building, with the unit's share of the building's tax."""
    assessments, lots, abatements = read_tables(
        spark, data_dir, "assessments", "lots", "abatements"
    )
    entries = compute_roll_entry_taxes(assessments, abatements, config)
    return compute_unit_tax_shares(
        entries, compute_bills(assessments, lots, abatements, config), config
    )


def _filter_by_keys(df: DataFrame, columns: list[str], keys: DataFrame) -> DataFrame:
    """Semi join ``df`` to ``keys``, matching ``key`` against the normalized first non-null value of ``columns``."""
    # Raw keys may have a decimal suffix. "/" sorts right after ".", so the upper bound includes them.
    lower_bound, upper_bound = map(
        F.lit, keys.selectExpr("min(key)", "max(key || '/')").first()
    )
    in_range = reduce(
        operator.or_,
        (F.col(column).between(lower_bound, upper_bound) for column in columns),
    )
    candidates = df.filter(in_range).withColumn(
        "key", normalize_key(F.coalesce(*columns))
    )
    return candidates.join(keys, "key", "semi").drop("key")
