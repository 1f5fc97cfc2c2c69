"""Incremental refresh and year-over-year comparison of tax bills."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from dataclasses import replace
from decimal import Decimal
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.config import DEFAULT_RUN, RunConfig
from millage.functions.times import parse_year
from millage.operators.joins import broadcast_if_small, union_all
from millage.operators.merging import apply_changes, compare_versions
from millage.plans.billing.bills import (
    BILLS_TABLE,
    LOT_ATTRIBUTES,
    build_bills_table,
    filter_located,
    build_parcel_ledger,
    roll_up_properties,
)
from millage.plans.billing.lookups import compute_bills_for_properties
from millage.plans.billing.parcels import (
    filter_abatements_by_period,
    filter_billed_abatements,
    filter_billed_roll,
    normalize_roll,
    filter_roll_snapshot,
)
from millage.plans.history.roll import TENTATIVE_PERIOD
from millage.sources.scratch import checkpoint
from millage.sources.tables import read_tables
from millage.sources.warehouse import Warehouse

_PROPERTY_KEY = "coalesce(CondoNumber, BoroughBlockLot)"
_STAMP_PATTERN = re.compile("roll (.*)/(.*) [0-9a-f]+")


def find_changed_properties(old_roll: DataFrame, new_roll: DataFrame) -> DataFrame:
    """Return the distinct ``property_key`` values of rows whose occurrence counts differ between the two rolls.

    A row that moves to another condominium marks both its old and new keys as changed.
    """
    old = normalize_roll(old_roll)
    new = normalize_roll(new_roll)
    signed_rows = union_all(
        [old.withColumn("copies", F.lit(-1)), new.withColumn("copies", F.lit(1))]
    )
    changed_rows = (
        signed_rows.groupBy(*new.columns)
        .agg(F.expr("sum(copies) AS surplus"))
        .filter("surplus <> 0")
    )
    return changed_rows.select("property_key").distinct()


def merge_bills(
    bills: DataFrame,
    warehouse: Warehouse,
    config: RunConfig = DEFAULT_RUN,
    properties: DataFrame | None = None,
    run: str | None = None,
) -> DataFrame:
    """Atomically merge new bills into the stored table, renew its expiry and return the changes.

    If ``properties`` limits the refresh to a subset, all other stored bills are retained without comparison.
    """
    target = old_bills = warehouse.table(BILLS_TABLE).read()
    if properties is not None:
        old_bills = target.join(
            broadcast_if_small(properties),
            F.expr(f"property_key = {_PROPERTY_KEY}"),
            "semi",
        )
    changes = checkpoint(
        compare_versions(old_bills, bills, _PROPERTY_KEY, target.columns).filter(
            "action <> 'keep'"
        )
    )
    warehouse.replace(
        BILLS_TABLE,
        apply_changes(target, changes, _PROPERTY_KEY),
        config.expires_at,
        run,
    )
    return changes.selectExpr(
        "key AS property_key",
        "action",
        "old.TaxBill AS old_bill",
        "new.TaxBill AS new_bill",
        "old.EffectiveTaxRate AS old_rate",
        "new.EffectiveTaxRate AS new_rate",
    )


def compute_bills_for_all_years(
    assessments: DataFrame,
    lots: DataFrame,
    abatements: DataFrame,
    config: RunConfig = DEFAULT_RUN,
) -> DataFrame:
    """Compute bills for every ``tax_year`` on the roll in one pass, applying the prior year's abatements to each."""
    roll = assessments.filter(F.col("period") == config.roll_period).withColumn(
        "tax_year", parse_year("year")
    )
    yearly_abatements = filter_abatements_by_period(abatements, config).withColumn(
        "tax_year", parse_year("taxyr") + 1
    )
    ledger = build_parcel_ledger(
        roll.filter("tax_year IS NOT NULL"),
        lots,
        yearly_abatements,
        config,
        by=["tax_year"],
    )
    return filter_located(roll_up_properties(ledger, config, by=["tax_year"]), config)


def with_yearly_change(bills: DataFrame) -> DataFrame:
    """Add each property's prior-year bill and year-over-year change, which are null if that year is missing."""
    year_window = "OVER (PARTITION BY property_key ORDER BY tax_year)"
    return bills.selectExpr(
        "property_key",
        "tax_year",
        "CurrentMarketTotalValue",
        "TaxBill",
        "EffectiveTaxRate",
        f"if(lag(tax_year) {year_window} = tax_year - 1, lag(TaxBill) {year_window}, NULL) AS previous_bill",
    ).selectExpr(
        "*",
        "CAST(TaxBill - previous_bill AS decimal(18,2)) AS bill_change",
        "if(previous_bill > 0, double(bill_change) / double(previous_bill), NULL) AS change_share",
    )


def bills_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Refresh the bills table to the configured roll, initializing it from the tentative roll if it is missing.

    The table records a fingerprint of its inputs. If the fingerprint still matches, the two roll snapshots
    are diffed and only the changed properties are recomputed. If any other source or parameter has
    changed, or another job wrote the table, the job falls back to a full refresh.
    """
    warehouse = warehouse or Warehouse(spark)
    sources = read_tables(
        spark, data_dir, "assessments", "lots", "abatements", "districts"
    )
    fingerprint_inputs = _make_input_fingerprinter(*sources, config)
    if not warehouse.table(BILLS_TABLE).exists():
        tentative = build_bills_table(
            *sources, replace(config, roll_period=TENTATIVE_PERIOD)
        )
        warehouse.replace(
            BILLS_TABLE,
            tentative,
            config.expires_at,
            fingerprint_inputs(config.roll_year, TENTATIVE_PERIOD),
        )

    fingerprint = fingerprint_inputs(config.roll_year, config.roll_period)
    stored_match = _STAMP_PATTERN.fullmatch(warehouse.written_by(BILLS_TABLE) or "")
    if not stored_match or stored_match[0] != fingerprint_inputs(
        *stored_match.groups()
    ):
        return merge_bills(
            build_bills_table(*sources, config), warehouse, config, run=fingerprint
        )
    old_roll = filter_roll_snapshot(sources[0], *stored_match.groups())
    changed_keys = checkpoint(
        find_changed_properties(old_roll, filter_billed_roll(sources[0], config))
    )
    return merge_bills(
        compute_bills_for_properties(changed_keys, *sources, config),
        warehouse,
        config,
        changed_keys,
        fingerprint,
    )


def bill_year_over_year(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Compute bills for all years, with each property's year-over-year change."""
    sources = read_tables(spark, data_dir, "assessments", "lots", "abatements")
    return with_yearly_change(compute_bills_for_all_years(*sources, config))


def _make_input_fingerprinter(
    assessments: DataFrame,
    lots: DataFrame,
    abatements: DataFrame,
    districts: DataFrame,
    config: RunConfig,
) -> Callable[[str, str], str]:
    """Return a function that identifies a roll snapshot by year, period and a hash of all its billing inputs.

    Only the rows and columns used for billing are read, and no source rows are shuffled.
    """
    billed_abatements = filter_billed_abatements(abatements, config).select(
        "parid", "appliedabt"
    )
    sources_hash = _fingerprint(
        lots.select("bbl", *LOT_ATTRIBUTES.values()), billed_abatements, districts
    )
    shared_inputs = (
        sources_hash,
        sorted(config.class_rates.items()),
        config.require_latitude,
    )

    @cache
    def fingerprint_inputs(year: str, period: str) -> str:
        roll_hash = _fingerprint(
            normalize_roll(filter_roll_snapshot(assessments, year, period))
        )
        return f"roll {year}/{period} {hashlib.sha256(repr((roll_hash, shared_inputs)).encode()).hexdigest()}"

    return fingerprint_inputs


def _fingerprint(*sources: DataFrame) -> Decimal | None:
    digest_expr = "CAST(xxhash64(to_json(struct(*))) AS decimal(20,0)) AS digest"
    return (
        union_all(source.selectExpr(digest_expr) for source in sources)
        .selectExpr("sum(digest)")
        .first()[0]
    )
