"""Measure tax progressivity by comparing effective rates across market values and housing types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.config import DEFAULT_RUN, RunConfig
from millage.functions.keys import borough_digit
from millage.operators.joins import lookup_join
from millage.operators.ordered import (
    RunningAggregate,
    with_rank,
    with_running_aggregates,
)
from millage.operators.quantiles import exact_medians
from millage.plans.billing.bills import read_bills
from millage.plans.billing.measures import pooled_totals, filter_valued_bills
from millage.sources.scratch import checkpoint


def summarize_value_deciles(bills: DataFrame) -> DataFrame:
    """Compute totals and rates per tax class and market value decile. Ties are broken by ``property_key``."""
    columns = ["TaxClass", "CurrentMarketTotalValue", "TaxBill", "EffectiveTaxRate"]
    bills_with_class = (
        filter_valued_bills(bills)
        .filter("TaxClass IS NOT NULL")
        .selectExpr("property_key", *columns)
    )
    ranked = with_rank(
        bills_with_class, ["TaxClass"], ["CurrentMarketTotalValue", "property_key"]
    )
    deciles = checkpoint(
        ranked.selectExpr(*columns, "int(10 * (rank - 1) DIV group_size) + 1 AS decile")
    )
    group_cols = ["TaxClass", "decile"]
    totals = deciles.groupBy(*group_cols).agg(
        *pooled_totals(),
        F.expr("min(CurrentMarketTotalValue) AS min_value"),
        F.expr("max(CurrentMarketTotalValue) AS max_value"),
    )
    return lookup_join(
        totals,
        exact_medians(deciles, group_cols, "EffectiveTaxRate", "median_rate").drop(
            "group_size"
        ),
        group_cols,
    )


def compare_housing_types(bills: DataFrame) -> DataFrame:
    """Compute rates and tax per residential unit by housing type, per borough and citywide."""
    housing_type_expr = """CASE
        WHEN IsCondoProperty THEN 'condominium'
        WHEN ResidentialUnits = 1 THEN 'one_family'
        WHEN ResidentialUnits <= 3 THEN 'two_to_three'
        WHEN ResidentialUnits <= 10 THEN 'four_to_ten'
        ELSE 'over_ten'
    END AS housing_type"""
    return (
        filter_valued_bills(bills)
        .filter("TaxClass IN (1, 2) AND ResidentialUnits >= 1")
        .withColumn(
            "borough_digit",
            F.explode(F.array(borough_digit("located_key"), F.lit("all"))),
        )
        .groupBy("borough_digit", F.expr(housing_type_expr))
        .agg(*pooled_totals(), F.expr("sum(ResidentialUnits) AS homes"))
        .selectExpr("*", "double(tax_total) / homes AS tax_per_home")
    )


def suits_index(bills: DataFrame) -> DataFrame:
    """Compute the Suits index per class and overall: 0 if tax is proportional to value, negative if regressive.

    The index is derived from the concentration curve of cumulative tax share against cumulative value share,
    ordered by ascending market value (Suits, "Measurement of tax progressivity", 1977).
    """
    totals_by_value = (
        filter_valued_bills(bills)
        .filter("TaxBill >= 0")
        .withColumn("scope", F.expr("explode(array('all', string(TaxClass)))"))
        .filter("scope IS NOT NULL")
        .groupBy("scope", "CurrentMarketTotalValue")
        .agg(*pooled_totals())
        .drop("pooled_rate")
    )
    curve = with_running_aggregates(
        totals_by_value,
        ["scope"],
        ["CurrentMarketTotalValue"],
        {"tax_so_far": RunningAggregate("sum", "tax_total")},
    )
    return (
        curve.groupBy("scope")
        .agg(
            F.expr("sum(properties) AS properties"),
            F.expr(
                "sum(market_value * (double(tax_so_far) - double(tax_total) / 2)) AS trapezoids"
            ),
            F.expr("sum(market_value) * double(sum(tax_total)) AS square"),
        )
        .filter("square > 0")
        .selectExpr(
            "scope",
            "properties",
            "trapezoids / square AS curve_area",
            "round(1 - 2 * curve_area, 6) AS suits_index",
        )
    )


def rate_by_value_decile(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Compute effective rates by market value decile within each tax class."""
    return summarize_value_deciles(read_bills(spark, data_dir, config))


def rate_by_housing_type(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Compare the tax on houses, multi-family buildings and condominiums."""
    return compare_housing_types(read_bills(spark, data_dir, config))


def tax_progressivity_index(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Compute the Suits index of tax progressivity per tax class and citywide."""
    return suits_index(read_bills(spark, data_dir, config))
