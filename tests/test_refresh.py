"""Jobs that write tables and exports: their outputs and their behaviour on rerun or restart."""

import csv
import json
import re
from collections import defaultdict
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pytest

from millage import DEFAULT_RUN
from millage.functions.geo import Bounds
from millage.plans.billing.bills import read_bills_table
from millage.plans.billing.publishing import (
    bills_csv_export,
    extract_load_publish,
    full_refresh,
    publish_bills,
    read_published_bills,
    refresh_from_files,
)
from millage.plans.history.bills import bills_incremental_refresh
from millage.plans.history.roll import roll_upsert, get_snapshot_values
from millage.plans.ingest.extracts import (
    assessments_snapshot,
    source_extracts,
    read_stored_snapshots,
)
from millage.plans.ingest.loading import csv_rejected_lines, ingest_all
from millage.plans.maps.layer import MapView
from millage.plans.maps.tiles import map_geojson_export, map_tile_summary
from millage.plans.ranking.cut_points import normalize_stored_cut_points
from millage.plans.ranking.report import format_property_report
from millage.sources.landed import read_landed_files, profile_landed_batch
from millage.sources.tables import read_table
from millage.sources.warehouse import VersionedTable, Warehouse
from tests.small_town import TOWN_TABLES
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    physical_plan,
    rows,
    run_sql,
    spark_settings,
    write_tables,
)

NEXT_DAY_RUN = replace(DEFAULT_RUN, run_time=datetime(2026, 4, 2, tzinfo=UTC))


def export_path(warehouse, name):
    return Path(warehouse.export_folder(name).removeprefix("file:"))


def test_batch_profile_returns_files_headers_and_fingerprint_in_one_scan(
    spark, tmp_path
):
    def profile_lines(folder, *lines):
        records = [
            dict(
                zip(("file_name", "line_no", "line"), line, strict=True), dataset="lots"
            )
            for line in lines
        ]
        return profile_landed_batch(
            read_table(
                spark,
                write_tables(tmp_path / folder, extract_lines=records),
                "extract_lines",
            )
        )

    lines = [
        ("whole", 1, "bbl"),
        ("whole", 2, "1"),
        ("only a header", 1, ""),
        ("no header", 2, "2"),
    ]
    profile = profile_lines("first", *lines)
    assert rows(profile.files) == [
        ("lots", "no header"),
        ("lots", "only a header"),
        ("lots", "whole"),
    ]
    assert rows(profile.headers.select("file_name", "line")) == [
        ("only a header", ""),
        ("whole", "bbl"),
    ]
    assert "FileScan" not in physical_plan(profile.files) + physical_plan(
        profile.headers
    )
    assert (
        profile_lines("reversed", *reversed(lines)).fingerprint == profile.fingerprint
    )
    assert (
        profile_lines("changed", *lines[:-1], ("no header", 2, "3")).fingerprint
        != profile.fingerprint
    )
    assert profile_lines("empty").fingerprint == (0, None)


def test_rejected_lines_report_first_failure_reason(spark, tmp_path, warehouse):
    # Synthetic lines, deliberately malformed.
    reasons = {
        '1,"a ""b"", c",2.50': None,
        ",,": None,
        '"1",back\\,""': None,
        "": "blank",
        "case_id,parid,appliedabt": "header",
        '1,"open,x': "quoting",
        '1,in"side,2': "quoting",
        '1,"early" ,2': "quoting",
        "x,y": "field_count",
        "N/A,a,1": "number",
        "1,a,1.005": "number",
        f"{2**63},a,1": "number",
    }
    raw_lines = ["case_id,parid,appliedabt", *reasons]
    lines = [
        {"file_name": "f", "dataset": "abatements", "line_no": n, "line": text}
        for n, text in enumerate(raw_lines, 1)
    ]
    csv_rejected_lines(spark, write_tables(tmp_path, extract_lines=lines), warehouse)
    quarantined = dict(
        rows(warehouse.table("rejected_lines").read().select("line", "reason"))
    )
    assert quarantined == {line: reason for line, reason in reasons.items() if reason}


def test_empty_batch_creates_four_tables_with_configured_names(
    spark, tmp_path, warehouse
):
    audit = ingest_all(
        spark,
        write_tables(tmp_path, extract_lines=[]),
        warehouse=warehouse,
        tables={"lots": "plots"},
    )
    assert [row[1:6] for row in rows(audit)] == [(0, 0, 0, 0, 0)] * 4
    assert spark.table("millage.plots").isEmpty()


def test_refresh_resumed_after_failure_at_each_stage_matches_uninterrupted_run(
    spark, awkward_dir, warehouse, monkeypatch
):
    written_tables = []
    pending_failures = ["abatements", "bills", "published_summary"]
    original_replace = VersionedTable.replace

    def replace_or_fail(table, *args):
        name = Path(table.folder).name
        if pending_failures[:1] == [name]:
            raise InterruptedError(pending_failures.pop(0))
        written_tables.append(name)
        return original_replace(table, *args)

    monkeypatch.setattr(VersionedTable, "replace", replace_or_fail)
    for stage in list(pending_failures):
        with pytest.raises(InterruptedError, match=stage):
            full_refresh(spark, awkward_dir, warehouse=warehouse)
    for _ in range(2):
        assert_matches_sql(
            full_refresh(spark, awkward_dir, warehouse=warehouse),
            awkward_dir,
            "full_refresh",
        )

    ingest_tables = [
        "rejected_lines",
        "lots",
        "abatements",
        "assessments",
        "districts",
        "load_audit",
    ]
    assert written_tables == [
        *ingest_tables,
        "bills",
        "cut_points",
        "published_summary",
    ]
    assert not Path(warehouse.path("archive").removeprefix("file:")).exists()


def test_refresh_restores_export_and_quarantine_overwritten_by_other_jobs(
    spark, awkward_dir, warehouse
):
    full_refresh(spark, awkward_dir, warehouse=warehouse)
    quarantined = rows(warehouse.table("rejected_lines").read())
    other_export_count = bills_csv_export(
        spark, awkward_dir, warehouse=warehouse
    ).count()
    warehouse.replace("rejected_lines", spark.range(0))

    published_count = sum(
        row.properties
        for row in full_refresh(spark, awkward_dir, warehouse=warehouse).collect()
    )
    assert (
        read_published_bills(warehouse).count() == published_count != other_export_count
    )
    assert rows(warehouse.table("rejected_lines").read()) == quarantined


def test_each_load_reads_only_its_own_staging_partition(
    spark, awkward_dir, warehouse, monkeypatch
):
    plans, original_replace = {}, Warehouse.replace

    def spy_replace(self, name, df, *args):
        plans[name] = physical_plan(df)
        return original_replace(self, name, df, *args)

    monkeypatch.setattr(Warehouse, "replace", spy_replace)
    with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        ingest_all(spark, awkward_dir, warehouse=warehouse)
    assert re.search(r"PartitionFilters: \[[^]]*= loaded[^]]*= lots", plans["lots"])


def test_reloaded_extracts_produce_same_bills(spark, tmp_path, warehouse):
    data_dir = write_tables(tmp_path, **TOWN_TABLES)
    source_extracts(spark, data_dir, warehouse=warehouse)
    refresh_from_files(spark, warehouse.path("exports"), warehouse=warehouse)
    # Empty fields in landed lines are parsed as null, whether quoted or not.
    assert rows(read_published_bills(warehouse)) == rows(
        read_bills_table(spark, data_dir).replace("", None)
    )


def test_refresh_publishes_nothing_without_rows_for_roll_year(
    spark, tmp_path, warehouse
):
    (tmp_path / "assessments 2025+.csv").write_text(
        "parid,year,period\n1000010001,2025,3\n1000010002,,3\n"
    )
    with pytest.raises(RuntimeError, match="no row for year 2026"):
        refresh_from_files(spark, str(tmp_path), warehouse=warehouse)
    assert not warehouse.table("bills").exists()


def test_export_path_contains_only_latest_successful_run(spark, tmp_path, warehouse):
    def run_pipeline(year):
        extract_load_publish(
            spark, data_dir, replace(DEFAULT_RUN, roll_year=year), warehouse
        )

    def read_exported_bills():
        paths = tmp_path.glob("warehouse/exports/bills_20260401/**/*.csv")
        return [
            row["TaxBill"]
            for path in paths
            for row in csv.DictReader(path.read_text().splitlines())
        ]

    data_dir = write_tables(tmp_path, **TOWN_TABLES)
    run_pipeline("2026")
    assert len(read_exported_bills()) == 9
    assert rows(warehouse.table("extract_audit").read())[1] == (
        "assessments",
        13,
        DEFAULT_RUN.expires_at,
    )
    run_pipeline("2025")
    with pytest.raises(RuntimeError, match="nothing was published"):
        run_pipeline("1999")
    assert (
        read_exported_bills() == ["101.55"]
        and warehouse.table("bills").read().count() == 1
    )


def test_new_batch_replaces_every_table(spark, awkward_dir, sample_dirs, warehouse):
    data_dir = str(sample_dirs / "sf0.001")
    full_refresh(spark, awkward_dir, warehouse=warehouse)
    assert_matches_sql(
        full_refresh(spark, data_dir, warehouse=warehouse), data_dir, "full_refresh"
    )


def test_refresh_fails_when_concurrent_run_replaces_input_table(
    spark, awkward_dir, warehouse, monkeypatch
):
    original_replace = Warehouse.replace

    def replace_with_concurrent_write(self, name, df, *args):
        if name == "load_audit":
            original_replace(
                self, "lots", self.table("lots").read(), None, "another run"
            )
        return original_replace(self, name, df, *args)

    monkeypatch.setattr(Warehouse, "replace", replace_with_concurrent_write)
    with pytest.raises(RuntimeError, match="another run has replaced lots"):
        full_refresh(spark, awkward_dir, warehouse=warehouse)
    assert not warehouse.table("bills").exists()


def test_refresh_from_real_files(spark, sample_dirs, tmp_path, warehouse):
    data_dir = sample_dirs / "sf0.001"
    landing_dir = tmp_path / "landing"
    lines = rows(
        run_sql(data_dir, "SELECT file_name, line_no, dataset, line FROM extract_lines")
    )
    file_contents = defaultdict(str, {"notes.txt": "not an extract"})
    for name, _, _, line in lines:
        file_contents[name] += f"{line}\r\n"
    landing_dir.mkdir()
    for name, text in file_contents.items():
        (landing_dir / name).write_text(text, encoding="utf-8", newline="")

    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        assert (
            rows(read_landed_files(spark, str(landing_dir)).drop("landed_at")) == lines
        )
    assert_matches_sql(
        refresh_from_files(spark, str(landing_dir), warehouse=warehouse),
        data_dir,
        "full_refresh",
    )


def test_export_overwrites_only_its_run_date_and_feeds_property_report(
    spark, awkward_dir, warehouse
):
    bills = read_bills_table(spark, awkward_dir)
    publish_bills(bills, warehouse)
    publish_bills(bills, warehouse, NEXT_DAY_RUN)
    assert publish_bills(bills.limit(2), warehouse, NEXT_DAY_RUN).count() == 2

    cut_points = normalize_stored_cut_points(
        read_table(spark, awkward_dir, "stored_cut_points")
    )
    assert_matches_sql(
        format_property_report(read_published_bills(warehouse), cut_points),
        awkward_dir,
        "property_report",
    )


def test_rerun_with_row_cap_replaces_extracts(spark, awkward_dir, warehouse):
    source_extracts(spark, awkward_dir, warehouse=warehouse)
    capped = source_extracts(spark, awkward_dir, warehouse=warehouse, row_cap=3)
    assert {row.row_count for row in capped.collect()} == {3}


def test_row_cap_of_ten_billion_preserves_all_rows_and_parallelism(
    spark, awkward_dir, warehouse
):
    with spark_settings(spark, LARGE_DATA_SETTINGS):
        result = source_extracts(
            spark, awkward_dir, warehouse=warehouse, row_cap=10**10
        )
    assert_matches_sql(result, awkward_dir, "source_extracts")
    assert len(list(export_path(warehouse, "abatements_extract").glob("*.csv"))) > 3


def test_snapshot_write_preserves_other_snapshots(spark, awkward_dir, warehouse):
    for year, period in (("2025", "1"), ("2025", "3"), ("2025", "3")):
        assessments_snapshot(spark, awkward_dir, year, period, warehouse)
    expected = read_table(spark, awkward_dir, "assessments").filter("year = '2025'")
    assert rows(read_stored_snapshots(warehouse)) == rows(expected)


def test_roll_upsert_is_idempotent(spark, awkward_dir, warehouse):
    roll_upsert(spark, awkward_dir, warehouse=warehouse)
    assert rows(
        roll_upsert(spark, awkward_dir, warehouse=warehouse).select("action").distinct()
    ) == [("keep",)]
    final_roll = get_snapshot_values(
        read_table(spark, awkward_dir, "assessments"), "2026", "3"
    )
    assert rows(warehouse.table("roll").read()) == rows(final_roll)


def test_incremental_refresh_matches_full_recompute_and_updates_expiry(
    spark, awkward_dir, warehouse
):
    bills_incremental_refresh(spark, awkward_dir, warehouse=warehouse)
    assert bills_incremental_refresh(
        spark, awkward_dir, NEXT_DAY_RUN, warehouse
    ).isEmpty()
    assert_matches_sql(
        warehouse.table("bills").read(), awkward_dir, "estimated_tax_bills"
    )
    assert warehouse.expires_at("bills") == datetime(2026, 5, 28, tzinfo=UTC)


def test_geojson_rerun_removes_stale_features(spark, awkward_dir, warehouse):
    map_geojson_export(spark, awkward_dir, warehouse=warehouse)
    small_view = MapView(
        bounds=Bounds(40.75, 40.77, -73.96, -73.94), zoom=16, selected=None
    )
    exported = map_geojson_export(
        spark, awkward_dir, view=small_view, warehouse=warehouse
    )

    files = export_path(warehouse, "geojson").glob("tile_x=*/tile_y=*/part-*")
    features = [
        json.loads(line) for path in files for line in path.read_bytes().splitlines()
    ]
    assert len(features) == exported.count() > 0
    for feature in features:
        assert (feature["type"], feature["geometry"]["type"]) == ("Feature", "Point")
        assert feature["properties"]["radius"] == 1
        assert feature["geometry"]["coordinates"][1] > 40.75


def test_tile_summaries_are_partitioned_by_zoom(spark, awkward_dir, warehouse):
    map_tile_summary(spark, awkward_dir, warehouse=warehouse)
    folders = export_path(warehouse, "tile_summary").glob("zoom=*")
    assert sorted(folder.name for folder in folders) == [
        f"zoom={zoom}" for zoom in range(13, 20)
    ]
