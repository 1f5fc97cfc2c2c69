"""Tax bills under a single revenue-neutral rate on market value."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.config import DEFAULT_RUN, RunConfig
from millage.functions.money import effective_rate, tax_at_rate
from millage.operators.ordered import RunningAggregate, with_running_aggregates
from millage.plans.billing.bills import read_bills, read_district_bills
from millage.plans.billing.measures import filter_valued_bills
from millage.sources.scratch import checkpoint

MAX_BILL_CHANGE = Decimal("0.2")


def compare_flat_rate(bills: DataFrame) -> DataFrame:
    """Compare current and flat-rate tax per assembly district and class, counting winners and losers."""
    valued_bills = checkpoint(
        filter_valued_bills(bills).selectExpr(
            "AssemblyDistrict", "TaxClass", "CurrentMarketTotalValue", "TaxBill"
        )
    )
    flat_rate = valued_bills.select(
        effective_rate(F.sum("TaxBill"), F.sum("CurrentMarketTotalValue"))
    ).scalar()
    return (
        valued_bills.withColumn("flat_rate", flat_rate)
        .withColumn(
            "flat_bill",
            F.round(tax_at_rate("CurrentMarketTotalValue", "flat_rate"), 2).cast(
                "decimal(18,2)"
            ),
        )
        .groupBy("AssemblyDistrict", "TaxClass", "flat_rate")
        .agg(
            F.expr("count(*) AS properties"),
            F.expr("sum(TaxBill) AS current_tax"),
            F.expr("sum(flat_bill) AS flat_tax"),
            F.expr("count_if(flat_bill < TaxBill) AS winners"),
            F.expr("count_if(flat_bill > TaxBill) AS losers"),
        )
    )


def solve_capped_rate(
    bills: DataFrame, max_change: Decimal = MAX_BILL_CHANGE
) -> DataFrame:
    """Solve for the lowest revenue-neutral rate with each bill's relative change capped at ``max_change``.

    Revenue is piecewise linear in the rate, with breakpoints where a bill leaves its floor or hits its cap.
    Running totals over them give each segment's slope and intercept, so no iterative search is needed.
    """
    if not 0 < max_change <= 1:
        raise ValueError("max_change must be above 0 and at most 1")
    bills_with_bounds = checkpoint(
        bills.filter("TaxBill > 0 AND CurrentMarketTotalValue > 0").selectExpr(
            "property_key", "TaxBill", "CurrentMarketTotalValue AS value"
        )
    ).selectExpr(
        "*",
        f"TaxBill * {1 - max_change:f} AS lowest",
        f"TaxBill * {1 + max_change:f} AS highest",
    )

    # Each breakpoint changes the slope and intercept (``level``); ``deficit`` is the revenue shortfall at rate 0.
    breakpoints = (
        bills_with_bounds.selectExpr("""inline(array(
                (double(lowest) / value AS rate, value AS slope, -lowest AS level, TaxBill - lowest AS deficit),
                (double(highest) / value AS rate, -value AS slope, highest AS level, 0 AS deficit)
            ))""")
        .groupBy("rate")
        .agg(
            *(
                F.expr(f"sum({name}) AS {name}")
                for name in ("slope", "level", "deficit")
            )
        )
    )
    running_aggregates = {
        "slope_after": RunningAggregate("sum", "slope"),
        "level_after": RunningAggregate("sum", "level"),
        "needed": RunningAggregate("sum", "deficit", "all"),
    }
    previous_segment_root_sql = (
        "try_divide(double(needed - level_after + level), slope_after - slope)"
    )
    solved_rate = (
        with_running_aggregates(breakpoints, [], ["rate"], running_aggregates)
        .filter("slope_after * rate >= double(needed - level_after)")
        .selectExpr(f"min_by(coalesce({previous_segment_root_sql}, rate), rate)")
    )
    return bills_with_bounds.withColumn("solved_rate", solved_rate.scalar()).selectExpr(
        "property_key",
        "TaxBill",
        "solved_rate",
        "least(greatest(solved_rate * value, double(lowest)), double(highest)) AS new_bill",
    )


def flat_rate_reform(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Count winners and losers by assembly district under a revenue-neutral flat rate on market value."""
    return compare_flat_rate(read_district_bills(spark, data_dir, config))


def capped_reform_rate(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    max_change: Decimal = MAX_BILL_CHANGE,
) -> DataFrame:
    """Compute every property's bill under a single revenue-neutral rate, capping each bill's change."""
    return solve_capped_rate(read_bills(spark, data_dir, config), max_change)
