"""The detail report shown when a property is selected."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.config import DEFAULT_RUN, RunConfig
from millage.functions import formats
from millage.functions.styles import rate_colour
from millage.plans.billing.bills import read_bills
from millage.plans.ranking.cut_points import normalize_stored_cut_points
from millage.plans.ranking.percentiles import with_comparison
from millage.sources.tables import read_table


def format_property_report(
    bills: DataFrame,
    cut_point_lists: DataFrame,
    finance_url: str = formats.FINANCE_URL,
    zoning_url: str = formats.ZONING_URL,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Format every bill for display. ``bills`` may be the bills table or a published export."""
    return with_comparison(bills, cut_point_lists).select(
        F.expr("coalesce(CondoNumber, BoroughBlockLot) AS property_key"),
        "Address",
        "OwnerName",
        "TaxClass",
        formats.class_label("TaxClass").alias("class_label"),
        formats.dollars_text("CurrentMarketTotalValue").alias("market_text"),
        formats.dollars_text("TaxBill").alias("bill_text"),
        formats.percent_text("EffectiveTaxRate").alias("rate_text"),
        rate_colour("EffectiveTaxRate").alias("rate_colour"),
        "percentile",
        "direction",
        "share",
        "comparison_colour",
        formats.finance_url("BoroughBlockLot", finance_url).alias("finance_url"),
        formats.zoning_url("BoroughBlockLot", zoning_url).alias("zoning_url"),
        *keep,
    )


def property_report(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Return each property's class, formatted amounts, percentile against the stored cut points, and record links."""
    stored_lists = normalize_stored_cut_points(
        read_table(spark, data_dir, "stored_cut_points")
    )
    return format_property_report(read_bills(spark, data_dir, config), stored_lists)
