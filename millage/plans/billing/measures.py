"""Bill filters and aggregations shared across analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_valued_bills(bills: DataFrame) -> DataFrame:
    """Filter to bills with a non-null tax amount of any sign and a positive market value."""
    return bills.filter("TaxBill IS NOT NULL AND CurrentMarketTotalValue > 0")


def taxable(bills: DataFrame) -> DataFrame:
    """Filter to bills eligible for ranking within a class: those with a tax class and a positive effective rate."""
    return bills.filter("TaxClass IS NOT NULL AND EffectiveTaxRate > 0")


def pooled_totals() -> list[Column]:
    """Return aggregate expressions for valued bills: count, total market value, total tax and pooled rate."""
    return [
        F.expr("count(*) AS properties"),
        F.expr("sum(CurrentMarketTotalValue) AS market_value"),
        F.expr("sum(TaxBill) AS tax_total"),
        F.expr("double(sum(TaxBill)) / sum(CurrentMarketTotalValue) AS pooled_rate"),
    ]


def aggregate_with_subtotals(
    df: DataFrame, col1: str, col2: str, *aggregates: Column
) -> DataFrame:
    """Aggregate over a two-column cube, labelling rolled-up dimensions ``all`` in subtotal and grand total rows."""
    cube = df.cube(col1, col2).agg(*aggregates, F.expr("grouping_id() AS summed_over"))
    labels = {
        name: F.expr(f"if(summed_over & {bit} = 0, {name}, 'all')")
        for name, bit in ((col1, 2), (col2, 1))
    }
    return cube.withColumns(labels).drop("summed_over")
