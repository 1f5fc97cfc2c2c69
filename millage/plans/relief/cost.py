"""Revenue forgone through exemptions and abatements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.config import DEFAULT_RUN, RunConfig
from millage.functions.keys import borough_digit
from millage.functions.money import exact_decimal_type
from millage.plans.billing.measures import aggregate_with_subtotals
from millage.plans.billing.parcels import parcel_net_tax

# SQL expression for each reported amount, evaluated per taxed roll entry.
_AMOUNT_EXPRESSIONS = {
    "gross_tax": "CurrentTaxableValue * tax_rate",
    "exemption_cost": "CurrentExemptionValue * tax_rate",
    "abatement_cost": "coalesce(SumOfAppliedAbatements, 0)",
    "net_tax": "net_tax",
}


def aggregate_relief(entries: DataFrame, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Sum gross tax, relief costs and net tax by borough and class, with subtotals. Skip entries with null net tax."""
    decimal_type = exact_decimal_type(config, 24)
    group_totals = (
        entries.filter("net_tax IS NOT NULL")
        .groupBy(
            borough_digit("BoroughBlockLot").alias("borough_digit"),
            F.expr("string(TaxClass) AS tax_class"),
        )
        .agg(
            F.expr("count(*) AS entries"),
            *(
                F.expr(f"sum({amount_sql}) AS {name}")
                for name, amount_sql in _AMOUNT_EXPRESSIONS.items()
            ),
        )
    )
    return aggregate_with_subtotals(
        group_totals,
        "borough_digit",
        "tax_class",
        F.expr("sum(entries) AS entries"),
        *(
            F.expr(f"CAST(sum({name}) AS {decimal_type}) AS {name}")
            for name in _AMOUNT_EXPRESSIONS
        ),
    )


def relief_cost(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Compute the cost of exemptions and abatements by borough and class."""
    return aggregate_relief(parcel_net_tax(spark, data_dir, config), config)
