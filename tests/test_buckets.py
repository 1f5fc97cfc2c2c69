"""Check that bucketed tables produce the same bills as the unbucketed sources and join without a shuffle."""

from dataclasses import replace
from datetime import timedelta
from decimal import Decimal

import pytest

from millage import DEFAULT_RUN
from millage.plans.billing.bills import read_bills_table
from millage.plans.billing.buckets import (
    PARCEL_TABLES,
    bucketed_tax_bills,
    find_changed_sources,
    find_outdated_sources,
    parcel_buckets,
    read_bucketed_ledger,
)
from millage.sources.warehouse import Warehouse
from tests.small_town import H1, TOWN_TABLES, make_abatement
from tests.support import physical_plan, rows, write_tables


def test_bucketed_joins_avoid_shuffle_even_in_fresh_catalog(
    spark, awkward_dir, warehouse
):
    parcel_buckets(spark, awkward_dir, warehouse=warehouse, buckets=5)
    ledger_df = read_bucketed_ledger(
        Warehouse(spark.newSession(), warehouse.folder, "found_again")
    )
    plan = physical_plan(ledger_df)
    assert (
        plan.count("SortMergeJoin"),
        plan.count("Bucketed: true"),
        plan.count("Exchange"),
    ) == (2, 3, 0)
    assert rows(ledger_df.selectExpr("spark_partition_id()").distinct()) == [
        (bucket,) for bucket in range(5)
    ]


def test_tables_are_reused_on_rate_change_but_outdated_on_period_change_or_expiry(
    spark, awkward_dir, warehouse
):
    def get_locations():
        return [warehouse.table(name).location() for name in PARCEL_TABLES.values()]

    parcel_buckets(spark, awkward_dir, warehouse=warehouse)
    initial_locations = get_locations()
    reform_config = replace(
        DEFAULT_RUN, class_rates={1: Decimal("0.123456"), 5: Decimal("0.5")}
    )
    bills_df = bucketed_tax_bills(spark, awkward_dir, reform_config, warehouse)
    assert (
        rows(bills_df) == rows(read_bills_table(spark, awkward_dir, reform_config))
        and get_locations() == initial_locations
    )

    tentative_roll_config = replace(DEFAULT_RUN, roll_period="1")
    with pytest.raises(RuntimeError, match="assessments must first be stored"):
        read_bucketed_ledger(warehouse, tentative_roll_config)
    assert find_outdated_sources(
        warehouse, replace(DEFAULT_RUN, abatement_period="3Q")
    ) == ["abatements"]
    expiry_config = replace(
        DEFAULT_RUN, run_time=DEFAULT_RUN.run_time + timedelta(days=56)
    )
    assert find_outdated_sources(warehouse, expiry_config) == list(PARCEL_TABLES)


def test_single_source_refresh_aggregates_hot_key_into_one_row(
    spark, tmp_path, warehouse
):
    data_dir = write_tables(tmp_path, **TOWN_TABLES | {"abatements": []})
    assert rows(parcel_buckets(spark, data_dir, warehouse=warehouse, buckets=3))[0] == (
        "abatements",
        0,
        0,
        0,
    )
    write_tables(
        tmp_path,
        abatements=[make_abatement(H1, "0.01"), make_abatement(f"{H1}.0", "0.01")]
        * 5000,
    )
    summary_df = parcel_buckets(
        spark, data_dir, warehouse=warehouse, datasets=["abatements"]
    )
    assert rows(summary_df) == [
        ("abatements", 1, 1, 1)
    ] and "Exchange" not in physical_plan(read_bucketed_ledger(warehouse))
    bills_df = bucketed_tax_bills(spark, data_dir, warehouse=warehouse)
    assert dict(rows(bills_df.select("BoroughBlockLot", "TaxBill")))[H1] == Decimal(
        "103.10"
    )


def test_changed_source_refreshes_only_its_own_table(spark, tmp_path, warehouse):
    def compute_bill_and_versions(data_dir):
        bills_df = bucketed_tax_bills(spark, data_dir, warehouse=warehouse).select(
            "BoroughBlockLot", "TaxBill"
        )
        return dict(rows(bills_df))[H1], [
            warehouse.table(name).location()[-2:] for name in PARCEL_TABLES.values()
        ]

    source_dir = write_tables(tmp_path / "town", **TOWN_TABLES | {"abatements": []})
    assert (
        compute_bill_and_versions(source_dir) == (Decimal("203.10"), ["v1", "v1", "v1"])
        and find_changed_sources(source_dir, warehouse) == []
    )
    write_tables(tmp_path / "town", abatements=[make_abatement(H1, "3.10")])
    assert compute_bill_and_versions(source_dir) == (
        Decimal("200.00"),
        ["v1", "v1", "v2"],
    )
    abatements_dir = write_tables(
        tmp_path / "later",
        abatements=[make_abatement(H1, "0.10")],
        districts=TOWN_TABLES["districts"],
    )
    assert compute_bill_and_versions(abatements_dir) == (
        Decimal("203.00"),
        ["v1", "v1", "v3"],
    )
