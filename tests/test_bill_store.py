"""Tests that selective bill store reads match a full scan, using scan metrics to verify data skipping."""

import logging
import math
from collections import Counter
from itertools import pairwise, product
from random import Random

import pytest

from millage import cli
from millage.functions.geo import hilbert_index
from millage.functions.permalinks import DEFAULT_VIEW
from millage.plain_sql import plain_sql
from millage.plans.maps.bill_store import (
    REPORT_TABLE,
    STORE_TABLE,
    fetch_bills_for_keys,
    fetch_bills_for_selections,
    fetch_bills_in_box,
    bills_selective_reads,
)
from millage.plans.maps.views import view_bounds
from millage.sources.warehouse import Warehouse
from tests.support import assert_matches_sql, frame, rows, run_sql


@pytest.fixture(scope="module")
def city(spark, sample_dirs, tmp_path_factory):
    """Return the sample city's store table, a pandas listing of its bills, and 1% of the row count (rounded up)."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("store")))
    bills = bills_selective_reads(
        spark, str(sample_dirs / "sf0.1"), warehouse=warehouse
    ).toPandas()
    return warehouse.table(STORE_TABLE), bills, math.ceil(len(bills) / 100)


def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark):
    cells = [
        (x, y, 22.5 * y - 170, 22.5 * x - 170) for x, y in product(range(16), repeat=2)
    ]
    points_df = frame(
        spark,
        "x int, y int, latitude double, longitude double",
        [*cells, (0, 0, None, 5.0)],
    )
    null_row, *indexed_cells = rows(
        points_df.select(hilbert_index("latitude", "longitude", bits=4), "x", "y")
    )
    assert null_row[0] is None and [index for index, *_ in indexed_cells] == list(
        range(256)
    )
    assert {
        abs(a[1] - b[1]) + abs(a[2] - b[2]) for a, b in pairwise(indexed_cells)
    } == {1}


def test_rerun_overwrites_store_and_both_fetches_return_expected_bills(
    spark, awkward_dir, warehouse
):
    warehouse.replace(STORE_TABLE, spark.range(3))
    bills_df = bills_selective_reads(spark, awkward_dir, warehouse=warehouse)
    assert_matches_sql(
        warehouse.table(STORE_TABLE).read(), awkward_dir, "estimated_tax_bills"
    )
    view = view_bounds(**DEFAULT_VIEW)
    expected = f"""SELECT property_key, Latitude, Longitude, TaxBill,
        (Latitude BETWEEN {view.south} AND {view.north} AND Longitude BETWEEN {view.west} AND {view.east}) IS TRUE AS a,
        property_key IN (
            SELECT property_key FROM ({plain_sql("bills_by_key")}) JOIN ({plain_sql("permalinks_decode")}) USING (bbl)
        ) AS b FROM ({plain_sql("located_bills")})"""
    expected = rows(run_sql(awkward_dir, expected))
    assert rows(bills_df.drop("piece")) == expected
    expected_counts = [
        (name, sum(row[index] for row in expected))
        for index, name in ((4, "in_view"), (5, "linked"))
    ]
    assert (
        rows(warehouse.table(REPORT_TABLE).read().drop("bills_read")) == expected_counts
    )


def test_partitions_are_small_and_permalink_viewports_intersect_few_partitions(
    city, sample_dirs
):
    _, bills, max_partition_rows = city
    partition_sizes = Counter(bills.piece)
    assert max(partition_sizes.values()) <= max_partition_rows and len(
        bills
    ) >= 25 * len(partition_sizes)

    bounds = (
        bills.dropna(subset="Latitude")
        .groupby("piece")[["Latitude", "Longitude"]]
        .agg(["min", "max"])
    )
    bounds.columns, excess_rows = ["south", "north", "west", "east"], []
    for _, lat, lng, zoom, _ in rows(
        run_sql(sample_dirs / "sf0.1", plain_sql("permalinks_decode"))
    )[::40]:
        view = view_bounds(lat, lng, zoom)
        intersects = (bounds.south <= view.north) & (bounds.north >= view.south)
        intersects &= (bounds.west <= view.east) & (bounds.east >= view.west)
        in_view = bills.Latitude.between(
            view.south, view.north
        ) & bills.Longitude.between(view.west, view.east)
        excess_rows.append(
            sum(map(partition_sizes.get, bounds.index[intersects])) - 2 * in_view.sum()
        )
    assert sum(excess_rows) / len(excess_rows) < 2 * max_partition_rows


def test_small_bounding_box_scans_few_rows(city):
    table, bills, max_partition_rows = city
    stored_df = table.read()
    for point in bills.dropna().sample(5, random_state=0).itertuples():
        bbox = view_bounds(point.Latitude, point.Longitude, 17)
        result, rows_read = fetch_bills_in_box(stored_df, bbox)
        in_bbox = bills.Latitude.between(
            bbox.south, bbox.north
        ) & bills.Longitude.between(bbox.west, bbox.east)
        assert (
            0
            < result.count()
            == in_bbox.sum()
            <= rows_read
            <= 2 * in_bbox.sum() + 4 * max_partition_rows
        )


@pytest.mark.parametrize("count", [0, 1, 10, 30])
def test_key_lookups_scan_only_matching_partitions(spark, city, count):
    table, bills, _ = city
    stored_df = table.read()
    non_condo_rows = rows(
        stored_df.where("NOT IsCondoProperty").select("BoroughBlockLot")
    )
    parcel_keys = [key for (key,) in Random(count).sample(non_condo_rows, count)]
    expected_rows_read = bills.piece.isin(
        bills.piece[bills.property_key.isin(parcel_keys)]
    ).sum()
    keys = [*parcel_keys, *parcel_keys[:2], None, "3000000000"]

    selections_df = frame(spark, "bbl string", zip(keys))
    for result, rows_read in (
        fetch_bills_for_keys(stored_df, keys),
        fetch_bills_for_selections(stored_df, selections_df),
    ):
        assert [row[0] for row in rows(result)] == sorted(
            parcel_keys
        ) and result.columns == stored_df.columns
        assert rows_read == expected_rows_read


def test_cli_fetch_commands_log_scan_metrics(spark, city, caplog):
    def run_cli(*command):
        return cli.run_job(
            spark,
            cli.build_parser().parse_args([command[0], city[0].folder, *command[1:]]),
        )

    caplog.set_level(logging.INFO, "millage")
    assert (
        run_cli("fetch_keys", "--keys", "2000010001").count() == 1
        and "stored bills to return 1" in caplog.text
    )
    assert run_cli("fetch_keys", "--keys").isEmpty()
    assert run_cli(
        "fetch_box", "--south", "80", "--north", "81", "--west", "-74", "--east", "-73"
    ).isEmpty()
    assert caplog.text.count("read 0 stored bills to return 0") == 2
