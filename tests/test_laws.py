"""Tests for invariants that must hold across job outputs for any input data."""

from collections import Counter
from decimal import Decimal
from itertools import pairwise

import pytest

from millage.plans.audit.reconciliation import bill_reconciliation, unlocated_properties
from millage.plans.billing.bills import read_bills
from millage.plans.billing.parcels import assessments_normalize
from millage.plans.equity.outliers import rank_shortfalls
from millage.plans.maps.tiles import summarize_tiles
from millage.plans.ranking.percentiles import rate_percentiles
from millage.plans.reform.single_rate import capped_reform_rate, solve_capped_rate
from millage.plans.relief.cost import relief_cost
from tests.support import frame, rows


def test_billed_total_reconciles_with_source_total(spark, awkward_dir):
    for row in bill_reconciliation(spark, awkward_dir).collect():
        assert row.multiplied != 0 and row.unlocated != 0
        assert (
            row.billed_total
            == row.source_total - row.unmatched + row.multiplied - row.unlocated
        )


def test_every_property_is_billed_or_unlocated_but_not_both(spark, awkward_dir):
    jobs = (read_bills, unlocated_properties, assessments_normalize)
    billed_df, unlocated_df, assessed_df = (
        job(spark, awkward_dir).select("property_key") for job in jobs
    )
    assert rows(billed_df.union(unlocated_df)) == rows(assessed_df.distinct())


def test_net_tax_equals_gross_tax_minus_relief(spark, awkward_dir):
    for row in relief_cost(spark, awkward_dir).collect():
        assert row.net_tax == row.gross_tax - row.exemption_cost - row.abatement_cost


def test_percentile_is_monotonic_in_rate(spark, awkward_dir):
    ranked = rows(
        rate_percentiles(spark, awkward_dir)
        .select("TaxClass", "EffectiveTaxRate", "percentile")
        .dropna()
    )
    assert all(
        lower[2] <= higher[2]
        for lower, higher in pairwise(ranked)
        if lower[0] == higher[0]
    )


def test_tile_total_equals_sum_of_child_tiles(spark, awkward_dir):
    tiles = summarize_tiles(read_bills(spark, awkward_dir)).collect()
    child_totals = Counter()
    for tile in tiles:
        child_totals[
            tile.zoom - 1, tile.tile_x // 2, tile.tile_y // 2
        ] += tile.tax_total
    assert all(
        tile.tax_total == child_totals[tile[:3]] for tile in tiles if tile.zoom < 19
    )


@pytest.mark.parametrize("max_change", ["0.01", "1"])
def test_capped_reform_is_revenue_neutral(spark, awkward_dir, max_change):
    reform_df = capped_reform_rate(spark, awkward_dir, max_change=Decimal(max_change))
    ((revenue_before, revenue_after),) = rows(
        reform_df.selectExpr("double(sum(TaxBill))", "sum(new_bill)")
    )
    assert revenue_after == pytest.approx(revenue_before, rel=1e-12)


def test_solver_selects_lowest_revenue_neutral_rate(spark):
    # For rates from 0.012 to 0.08, one bill is clamped to its upper bound and the other to its lower bound.
    bills = [("a", Decimal(100), 10_000), ("b", Decimal(100), 1_000)]
    schema = (
        "property_key string, TaxBill decimal(18,2), CurrentMarketTotalValue bigint"
    )
    result_df = solve_capped_rate(frame(spark, schema, bills)).select(
        "solved_rate", "new_bill"
    )
    assert rows(result_df) == [pytest.approx((0.012, 80)), pytest.approx((0.012, 120))]


def test_shortfall_is_rounded_only_once(spark):
    property_df = spark.range(1).selectExpr(
        "'a' AS property_key",
        "'' AS Address",
        "1 AS AssemblyDistrict",
        "1 AS TaxClass",
        "1L AS CurrentMarketTotalValue",
        "0.02499996D AS EffectiveTaxRate",
        "CAST(0.01 AS decimal(18,2)) AS TaxBill",
    )
    assert rows(rank_shortfalls(property_df).select("shortfall")) == [
        (Decimal("0.01"),)
    ]
