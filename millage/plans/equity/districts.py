"""Tax totals and rate uniformity metrics by district."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.config import DEFAULT_RUN, RunConfig
from millage.operators.joins import broadcast_if_small, lookup_join
from millage.operators.quantiles import exact_medians
from millage.plans.billing.bills import read_bills, read_district_bills
from millage.plans.billing.measures import pooled_totals, taxable, filter_valued_bills
from millage.sources.scratch import checkpoint

# Maps each district kind to its column in the bills table.
DISTRICT_KINDS = {
    "assembly": "AssemblyDistrict",
    "council": "CouncilDistrict",
    "community": "CommunityDistrict",
}

# Accuracy for percentile_approx: the rank error is at most the group size divided by this value.
SKETCH_ACCURACY = 2_000


def summarize_districts(bills: DataFrame) -> DataFrame:
    """Compute totals and the exact median rate per district kind, district and class. Nulls form their own group."""
    bill_cols = ["TaxClass", "CurrentMarketTotalValue", "TaxBill", "EffectiveTaxRate"]
    district_exprs = (f"{column} AS {kind}" for kind, column in DISTRICT_KINDS.items())
    unpivoted = checkpoint(
        filter_valued_bills(bills).selectExpr(*bill_cols, *district_exprs)
    ).unpivot(bill_cols, list(DISTRICT_KINDS), "district_kind", "district")
    group_cols = ["district_kind", "district", "TaxClass"]
    medians = exact_medians(
        unpivoted, group_cols, "EffectiveTaxRate", "median_rate"
    ).drop("group_size")
    return lookup_join(
        unpivoted.groupBy(*group_cols).agg(*pooled_totals()), medians, group_cols
    )


def estimate_rate_spread(
    bills: DataFrame, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Compute the approximate 10th, 50th and 90th rate percentiles per assembly district and tax class."""
    return (
        taxable(bills)
        .groupBy("AssemblyDistrict", "TaxClass")
        .agg(
            F.expr("count(AssemblyDistrict) AS properties"),
            F.expr(
                f"percentile_approx(EffectiveTaxRate, array(0.1D, 0.5D, 0.9D), {accuracy:d}) AS p"
            ),
        )
        .filter("properties > 0")
        .selectExpr(
            "AssemblyDistrict",
            "TaxClass",
            "properties",
            "p[0] AS p10",
            "p[1] AS p50",
            "p[2] AS p90",
            "p90 / p10 AS spread",
        )
    )


def measure_uniformity(bills: DataFrame) -> DataFrame:
    """Compute the two standard assessment uniformity metrics per tax class and community district.

    ``dispersion`` is the coefficient of dispersion (COD): the mean absolute deviation from the median rate,
    as a percentage of the median. ``price_differential`` is the price-related differential (PRD); a value
    above 1 means that higher-value properties pay lower rates.
    """
    group_cols = ["TaxClass", "CommunityDistrict"]
    rates = checkpoint(
        taxable(filter_valued_bills(bills))
        .filter("CommunityDistrict IS NOT NULL")
        .selectExpr(
            *group_cols, "EffectiveTaxRate AS rate", "CurrentMarketTotalValue AS value"
        )
    )
    return (
        lookup_join(
            rates,
            broadcast_if_small(exact_medians(rates, group_cols, "rate", "median_rate")),
            group_cols,
        )
        .groupBy(*group_cols)
        .agg(
            F.expr("count(*) AS properties"),
            F.expr("max(median_rate) AS median_rate"),
            F.expr(
                "100 * avg(abs(rate - median_rate)) / max(median_rate) AS dispersion"
            ),
            F.expr(
                "avg(rate) / (sum(rate * value) / sum(value)) AS price_differential"
            ),
        )
    )


def district_tax_summary(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Summarize tax by class in each assembly, council and community district, for briefing legislators."""
    return summarize_districts(read_district_bills(spark, data_dir, config))


def district_rate_quantiles_approx(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Estimate the spread of effective rates within each assembly district and tax class."""
    return estimate_rate_spread(read_district_bills(spark, data_dir, config))


def rate_uniformity(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Measure how uniformly properties of the same class are taxed within each community district."""
    return measure_uniformity(read_bills(spark, data_dir, config))
