"""Decompose the gap between each property's tax and what it would pay at the citywide rate.

Tax is ``market value * (assessment * exemption * class rate - abatement)``. Each factor's effect is its
Shapley value: the change in tax when it switches from the citywide value to the property's own, averaged
over all permutations of the four factors. The effects therefore sum to the gap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.config import DEFAULT_RUN, RunConfig
from millage.functions.money import exact_decimal_type
from millage.plans.billing.parcels import parcel_net_tax
from millage.sources.scratch import checkpoint

FACTORS = {
    "assessment": "double(taxable) / double(market_value)",
    "exemption": "double(taxable - exempt) / double(taxable)",
    "class_rate": "try_divide(double(gross_tax), double(taxable - exempt))",
    "abatement": "double(abated) / double(market_value)",
}

_MULTIPLICATIVE_FACTORS = ("assessment", "exemption", "class_rate")


def decompose_gaps(entries: DataFrame, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Compute each property's ``gap`` and the four factor effects from taxed roll entries.

    Only entries with a non-null tax, positive market and taxable values, and an exemption between zero and the
    taxable value are included. A fully exempt property's class rate is undefined and defaults to the citywide value.
    """
    valid_entries = entries.filter(
        "net_tax IS NOT NULL AND CurrentMarketTotalValue > 0 AND CurrentTaxableValue > 0"
        " AND CurrentExemptionValue BETWEEN 0 AND CurrentTaxableValue"
    )
    properties = checkpoint(
        valid_entries.groupBy("property_key").agg(
            F.expr("sum(CurrentMarketTotalValue) AS market_value"),
            F.expr("sum(CurrentTaxableValue) AS taxable"),
            F.expr("sum(CurrentExemptionValue) AS exempt"),
            F.expr("coalesce(sum(SumOfAppliedAbatements), 0) AS abated"),
            F.expr(
                f"CAST(sum(net_tax) AS {exact_decimal_type(config, 24)}) AS net_tax"
            ),
        )
    ).withColumn("gross_tax", F.expr("net_tax + abated"))
    sum_exprs = (
        f"sum(CAST({name} AS decimal(20,0))) AS {name}"
        for name in ("market_value", "taxable", "exempt")
    )
    totals = properties.selectExpr(
        *sum_exprs, "sum(abated) AS abated", "sum(gross_tax) AS gross_tax"
    )
    city = totals.selectExpr(
        *(f"coalesce({formula}, 0) AS {name}" for name, formula in FACTORS.items())
    ).first()
    actual = {
        name: F.coalesce(F.expr(formula), F.lit(city[name]))
        for name, formula in FACTORS.items()
    }

    effects = {"abatement": city["abatement"] - actual["abatement"]}
    for name in _MULTIPLICATIVE_FACTORS:
        a, b = (other for other in _MULTIPLICATIVE_FACTORS if other != name)
        # Shapley weights: 1/3 if neither other factor has switched yet, 1/3 if both have, and 1/6 for each alone.
        multiplier = (city[a] * city[b] + actual[a] * actual[b]) / 3 + (
            city[a] * actual[b] + actual[a] * city[b]
        ) / 6
        effects[name] = (actual[name] - city[name]) * multiplier
    market_value = F.col("market_value")
    return properties.select(
        "property_key",
        "market_value",
        "net_tax",
        (market_value * sum(effects.values())).alias("gap"),
        *((market_value * effects[name]).alias(f"{name}_effect") for name in FACTORS),
    )


def tax_gap_causes(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Attribute each property's gap from the citywide rate to assessment, exemptions, class rate and abatements."""
    return decompose_gaps(parcel_net_tax(spark, data_dir, config), config)
