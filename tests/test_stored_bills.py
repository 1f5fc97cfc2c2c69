"""Bills are computed once; reports and requests are then served from the stored table."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from millage import DEFAULT_RUN
from millage.jobs import find_jobs
from millage.plans.billing.bills import DETAILS_TABLE, bill_details, read_bills
from millage.plans.billing.lookups import property_lookup, with_bill
from millage.plans.search.serving import serve_stored_bills
from millage.sources.warehouse import Warehouse
from tests.awkward_city import generate_edge_case_tables
from tests.small_town import H1, TOWN_TABLES
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    physical_plan,
    rows,
    spark_settings,
    write_tables,
)

SERVING_JOBS = (
    "property_report",
    "map_layer",
    "property_lookup",
    "address_to_bill",
    "permalink_to_bill",
    "district_tax_summary",
    "rate_by_housing_type",
    "rate_schedule_impact",
)


@pytest.fixture(scope="module")
def stored(spark, awkward_dir, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("stored")))
    bill_details(spark, awkward_dir, warehouse=warehouse)
    return replace(DEFAULT_RUN, stored_bills=warehouse.path(DETAILS_TABLE))


@pytest.fixture(scope="module")
def requests_dir(tmp_path_factory):
    """Write the edge-case dataset without the source tables needed to compute bills."""
    tables = generate_edge_case_tables()
    table_names = tables.keys() - {"assessments", "abatements", "districts"}
    return write_tables(
        tmp_path_factory.mktemp("requests"),
        **{name: tables[name] for name in table_names}
    )


@pytest.mark.parametrize("name", SERVING_JOBS)
def test_job_returns_same_rows_from_stored_bills(
    spark, awkward_dir, requests_dir, stored, name
):
    assert_matches_sql(
        find_jobs()[name](spark, requests_dir, config=stored), awkward_dir, name
    )


def test_serving_writes_report_map_and_lookup_tables(
    spark, awkward_dir, requests_dir, stored, warehouse
):
    result = serve_stored_bills(spark, requests_dir, stored.stored_bills, warehouse)
    assert_matches_sql(result, awkward_dir, "published_bills_serve")
    for name in ("property_report", "map_layer", "property_lookup"):
        assert_matches_sql(warehouse.table(name).read(), awkward_dir, name)


def test_lookup_key_filter_is_pushed_down_to_every_scan(spark, tmp_path, stored):
    data_dir = write_tables(tmp_path, **TOWN_TABLES)
    with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        for config, expected_scans in ((stored, 1), (DEFAULT_RUN, 3)):
            plan = physical_plan(property_lookup(spark, data_dir, H1, config))
            pushed_filters = re.findall(r"PushedFilters: \[.*?\]", plan)
            assert len(pushed_filters) == expected_scans and all(
                H1 in filters for filters in pushed_filters
            )


def test_null_join_keys_do_not_skew_partitions(spark, awkward_dir, stored):
    selections = spark.range(8000).selectExpr("id", "string(nullif(id, id)) AS bbl")
    with spark_settings(spark, LARGE_DATA_SETTINGS):
        joined_df = with_bill(
            selections, read_bills(spark, awkward_dir, stored), "TaxBill"
        )
        partition_sizes = rows(
            joined_df.groupBy(F.spark_partition_id(), "found").count()
        )
    assert len(partition_sizes) == 8 and all(
        not found and size < 1200 for _, found, size in partition_sizes
    )
