"""Reconciliation of the source tables against the published bills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.config import DEFAULT_RUN, RunConfig
from millage.functions import keys
from millage.functions.geo import CITY_BOUNDS
from millage.operators.joins import lookup_join, union_all
from millage.plans.billing.bills import compute_all_properties, is_located_sql
from millage.plans.billing.parcels import (
    filter_billed_abatements,
    filter_billed_roll,
    deduplicate_lots,
    normalize_roll,
)
from millage.sources.tables import read_tables

# Maps each reconciled measure to its column in the bills.
MEASURES = {
    "market": "CurrentMarketTotalValue",
    "taxable": "CurrentTaxableValue",
    "exempt": "CurrentExemptionValue",
    "abatements": "SumOfAppliedAbatements",
}


def list_unlocated(
    properties: DataFrame, lots: DataFrame, config: RunConfig
) -> DataFrame:
    """Return the properties without a location, with their tax block's centroid as a fallback."""
    block_centroids = (
        deduplicate_lots(lots, "latitude", "longitude")
        .filter(CITY_BOUNDS.contains("latitude", "longitude"))
        .groupBy(keys.tax_block("bbl").alias("tax_block"))
        .agg(
            F.expr("avg(latitude) AS block_latitude"),
            F.expr("avg(longitude) AS block_longitude"),
        )
    )
    unlocated = properties.filter(f"NOT {is_located_sql(config)}").selectExpr(
        "property_key",
        "members",
        "TaxClass",
        "CurrentMarketTotalValue",
        "TaxBill",
        "if(has_lot, 'no_longitude', 'no_lot') AS reason",
        "tax_block",
    )
    return lookup_join(unlocated, block_centroids, "tax_block").drop("tax_block")


def reconcile(
    roll: DataFrame, abatements: DataFrame, properties: DataFrame, config: RunConfig
) -> DataFrame:
    """Reconcile each measure as ``billed_total = source_total - unmatched + multiplied - unlocated``.

    Source totals are computed independently of the bills, so the two can be cross-checked.
    """
    roll_entries = normalize_roll(roll).selectExpr("*", "BoroughBlockLot AS roll_key")
    abatement_entries = abatements.withColumns(
        {
            "BoroughBlockLot": keys.normalize_key("parid"),
            "SumOfAppliedAbatements": F.col("appliedabt"),
        }
    )
    sum_exprs = (F.expr(f"sum({column}) AS {column}") for column in MEASURES.values())
    parcels = (
        union_all([roll_entries, abatement_entries])
        .groupBy("BoroughBlockLot")
        .agg(F.expr("count(roll_key) AS entries"), *sum_exprs)
    )
    subtotals = union_all(
        [
            _sum_by_condition(parcels, "entries > 0", "matched", "unmatched"),
            _sum_by_condition(
                properties, is_located_sql(config), "billed", "unlocated"
            ),
        ]
    )
    amounts = {
        "source_total": "sum(matched) + sum(unmatched)",
        "unmatched": "sum(unmatched)",
        "multiplied": "sum(billed) + sum(unlocated) - sum(matched)",
        "unlocated": "sum(unlocated)",
        "billed_total": "sum(billed)",
    }
    return subtotals.groupBy("measure").agg(
        *(
            F.expr(f"CAST({amount} AS decimal(28,2)) AS {name}")
            for name, amount in amounts.items()
        )
    )


def unlocated_properties(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """List the properties excluded from the map because they have no location, with their tax bills."""
    assessments, lots, abatements = read_tables(
        spark, data_dir, "assessments", "lots", "abatements"
    )
    return list_unlocated(
        compute_all_properties(assessments, lots, abatements, config), lots, config
    )


def bill_reconciliation(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Reconcile value and abatement totals between the source tables and the bills."""
    assessments, lots, abatements = read_tables(
        spark, data_dir, "assessments", "lots", "abatements"
    )
    properties = compute_all_properties(assessments, lots, abatements, config)
    return reconcile(
        filter_billed_roll(assessments, config),
        filter_billed_abatements(abatements, config),
        properties,
        config,
    )


def _sum_by_condition(
    df: DataFrame, predicate: str, true_alias: str, false_alias: str
) -> DataFrame:
    """Return one row per measure, with separate totals for the rows where ``predicate`` is true and where it is false."""

    def build_sum_sql(column: str, condition: str) -> str:
        return f"coalesce(sum(CAST({column} AS decimal(28,2))) FILTER (WHERE {condition}), 0)"

    total_exprs = (
        f"struct({build_sum_sql(column, predicate)} AS {true_alias}, {build_sum_sql(column, f'NOT {predicate}')} AS {false_alias}) AS {measure}"
        for measure, column in MEASURES.items()
    )
    return (
        df.selectExpr(*total_exprs)
        .unpivot([], list(MEASURES), "measure", "totals")
        .select("measure", "totals.*")
    )
