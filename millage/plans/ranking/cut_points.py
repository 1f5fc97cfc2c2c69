"""Percentile cut points of the effective rate: computed exactly, estimated, or loaded from a release."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.config import DEFAULT_RUN, RunConfig
from millage.functions.text import leading_number
from millage.operators.quantiles import exact_quantiles
from millage.plans.billing.bills import read_bills
from millage.plans.billing.measures import taxable
from millage.sources.tables import read_table
from millage.sources.warehouse import Warehouse

CUT_POINTS_TABLE = "cut_points"
PERCENTS = range(101)

# The sketch's rank error is at most the class's row count divided by this value.
SKETCH_ACCURACY = 10_000


def compute_cut_point_lists(bills: DataFrame) -> DataFrame:
    """Return one row per tax class with a ``cut_points`` array sorted from its minimum to its maximum rate."""
    return (
        exact_quantiles(taxable(bills), ["TaxClass"], "EffectiveTaxRate", PERCENTS)
        .groupBy("TaxClass")
        .agg(F.expr("sort_array(collect_list(quantile)) AS cut_points"))
    )


def get_class_cut_point(bills: DataFrame, tax_class: int, percent: int) -> Column:
    """Return one cut point for a tax class as a scalar subquery, which is null if the class has none."""
    class_bills = taxable(bills).filter(f"TaxClass = {tax_class:d}")
    return (
        exact_quantiles(class_bills, ["TaxClass"], "EffectiveTaxRate", [percent])
        .select("quantile")
        .scalar()
    )


def estimate_cut_points(bills: DataFrame, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Estimate cut points with one mergeable sketch per class. The minimum, maximum and row count are exact."""
    fractions = ", ".join(f"{percent / 100}D" for percent in PERCENTS)
    return (
        taxable(bills)
        .groupBy("TaxClass")
        .agg(
            F.expr(
                f"percentile_approx(EffectiveTaxRate, array({fractions}), {accuracy:d}) AS estimates"
            ),
            F.expr("count(*) AS properties"),
            F.expr("min(EffectiveTaxRate) AS least_rate"),
            F.expr("max(EffectiveTaxRate) AS greatest_rate"),
        )
        .selectExpr("*", "posexplode(estimates) AS (position, estimate)")
        .selectExpr(
            "TaxClass",
            "position",
            "properties",
            "CASE position WHEN 0 THEN least_rate WHEN 100 THEN greatest_rate ELSE estimate END AS cut_point",
        )
    )


def parse_stored_lists(stored_lists: DataFrame) -> DataFrame:
    """Parse the stored cut point strings as numbers. Strings without a leading number become null."""
    return stored_lists.withColumn(
        "cut_points", F.transform("cut_points", leading_number)
    )


def normalize_stored_cut_points(stored_lists: DataFrame) -> DataFrame:
    """Convert the stored lists to the ``compute_cut_point_lists`` schema, dropping invalid tax classes."""
    parsed_lists = parse_stored_lists(
        stored_lists.filter(F.col("tax_class").rlike(r"\A[0-9]\z"))
    )
    return parsed_lists.selectExpr(
        "try_cast(tax_class AS bigint) AS TaxClass", "cut_points"
    )


def class_cut_points(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Overwrite the cut point table with each class's 101 exact percentiles and return one row per cut point."""
    cut_point_lists = compute_cut_point_lists(read_bills(spark, data_dir, config))
    stored_lists = (warehouse or Warehouse(spark)).replace(
        CUT_POINTS_TABLE, cut_point_lists, config.expires_at
    )
    return stored_lists.selectExpr(
        "TaxClass", "posexplode(cut_points) AS (position, cut_point)"
    )


def class_cut_points_approx(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Estimate each class's 101 cut points in a single pass, with a relative rank error well below 0.1%."""
    return estimate_cut_points(read_bills(spark, data_dir, config))


def stored_cut_points_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored cut points as numbers, flagging any that are unparseable or below an earlier value."""
    running_max_sql = "max(cut_point) OVER (PARTITION BY tax_class ORDER BY position)"
    return (
        parse_stored_lists(read_table(spark, data_dir, "stored_cut_points"))
        .selectExpr("tax_class", "posexplode(cut_points) AS (position, cut_point)")
        .selectExpr("*", f"(cut_point >= {running_max_sql}) IS TRUE AS in_order")
    )
