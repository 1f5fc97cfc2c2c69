"""Tests that incremental jobs limit recomputation after small input changes."""

import re
from datetime import UTC, datetime, timedelta

from millage.plans.history import bills
from millage.streaming.bills import BILLS_TABLE, stream_bill_updates
from millage.streaming.searches import (
    SESSIONS_TABLE,
    SLOTS_TABLE,
    read_live_sessions,
    stream_search_sessions,
)
from tests.small_town import H1, TOWN_TABLES, UNIT_1, make_abatement
from tests.support import (
    assert_matches_sql,
    physical_plan,
    rows,
    spark_settings,
    write_tables,
)


def test_refresh_recomputes_only_properties_affected_by_reassigned_unit(
    spark, tmp_path, warehouse, monkeypatch
):
    final_roll = [row for row in TOWN_TABLES["assessments"] if row["year"] == "2026"]
    overrides = {UNIT_1: {"condo_number": "400003"}}
    tentative_roll = [
        row | {"period": "1"} | overrides.get(row["parid"], {}) for row in final_roll
    ]
    data_dir = write_tables(
        tmp_path, **TOWN_TABLES | {"assessments": tentative_roll + final_roll}
    )
    recomputed_counts = []
    original_merge = bills.merge_bills

    def record_and_merge(updates_df, *args, **kwargs):
        recomputed_counts.append(updates_df.count())
        return original_merge(updates_df, *args, **kwargs)

    def refresh():
        changes = rows(
            bills.bills_incremental_refresh(spark, data_dir, warehouse=warehouse)
        )
        assert_matches_sql(
            warehouse.table("bills").read(), data_dir, "estimated_tax_bills"
        )
        return [key for key, *_ in changes], recomputed_counts.pop()

    monkeypatch.setattr(bills, "merge_bills", record_and_merge)
    assert refresh() == (["200001", "400003"], 2)
    assert refresh() == ([], 0)
    # Diffing assessment rolls cannot detect a new abatement, so it triggers a full refresh.
    write_tables(tmp_path, abatements=[make_abatement(H1, "5")])
    assert refresh() == ([H1], 9)


def test_refresh_prunes_columns_and_pushes_down_snapshot_filters(
    spark, awkward_dir, warehouse, monkeypatch
):
    plans = []
    original_fingerprint = bills._fingerprint

    def record_and_fingerprint(*sources):
        plans.extend(map(physical_plan, sources))
        return original_fingerprint(*sources)

    monkeypatch.setattr(bills, "_fingerprint", record_and_fingerprint)
    with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        bills.bills_incremental_refresh(spark, awkward_dir, warehouse=warehouse)
    scans = [plan for plan in plans if "assessments.parquet" in plan]
    assert [
        re.findall(r"EqualTo\(year,(\d+)\), EqualTo\(period,(\d)\)", scan)
        for scan in scans
    ] == [
        [("2026", "1")],
        [("2026", "3")],
    ]
    assert not re.search("gross_sqft|extracted_at|lotarea|posted_at", "".join(plans))


def test_new_abatement_rewrites_only_affected_bill(spark, tmp_path, warehouse):
    stream_bill_updates(
        spark, write_tables(tmp_path, **TOWN_TABLES), warehouse=warehouse
    )
    stream_bill_updates(
        spark,
        write_tables(tmp_path, abatements=[make_abatement(UNIT_1, "4")]),
        warehouse=warehouse,
    )
    batch_df = spark.read.parquet(warehouse.path(f"{BILLS_TABLE}/batch_1_*"))
    assert rows(batch_df.select("property_key", "TaxBill")) == [("200001", 3650)]


def test_new_search_event_rewrites_only_its_half_hour_slot(spark, tmp_path, warehouse):
    start = datetime(2026, 3, 1, tzinfo=UTC)

    def ingest_queries(*minute_offsets):
        queries = [
            {"query_id": n, "visitor_id": 1, "typed_at": start + timedelta(minutes=n)}
            for n in minute_offsets
        ]
        return stream_search_sessions(
            spark, write_tables(tmp_path, address_queries=queries), warehouse
        )

    ingest_queries(0, 69, 100, 160, 191, 900)
    assert sorted(row.queries for row in ingest_queries(130).collect()) == [
        1,
        1,
        1,
        1,
        3,
    ]
    assert rows(
        spark.read.parquet(warehouse.path(f"{SLOTS_TABLE}/batch_1_*")).select("queries")
    ) == [(1,)]
    assert rows(read_live_sessions(warehouse)) == rows(
        warehouse.table(SESSIONS_TABLE).read()
    )
