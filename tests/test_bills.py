"""Check bills against hand-calculated values to catch logic errors shared by the code and its reference SQL."""

from datetime import UTC, datetime
from decimal import Decimal

import pytest

from millage import RunConfig
from millage.plans.billing.bills import (
    BILLS_SCHEMA,
    compute_bills,
    estimated_tax_bills,
    read_bills,
    read_bills_table,
)
from millage.plans.billing.districts import parse_boundaries
from millage.plans.billing.lookups import property_lookup
from millage.plans.billing.parcels import parcel_net_tax
from tests.awkward_city import DISTRICTS
from tests.support import (
    LARGE_DATA_SETTINGS,
    in_order,
    physical_plan,
    rows,
    make_source_df,
    spark_settings,
    write_tables,
)

ROLL_COLUMNS = (
    "parid",
    "condo_number",
    "curtaxclass",
    "bldg_class",
    "curmkttot",
    "curtxbtot",
    "curtxbextot",
)
ROLL = [
    ("1000010001", None, "1", "A1", 1_000_000, 40_000, 0),
    ("1000010002", None, "2A", "C3", 500_000, 100_000, 20_000),
    ("1000027501", "100007", "2", "R0", 0, 0, 0),
    ("1000021001", "100007.0", "2", "R4", 400_000, 180_000, 0),
    ("1000021002", "100007", "4", "RK", 200_000, 90_000, 0),
    ("2000030001", None, "4", "O1", 2_000_000, 900_000, 900_000),
    ("2000030002", None, "4", "V1", 0, 0, 0),
    ("3000040001", None, "1", "A1", 100_000, 1_000, 0),
    ("3000040002", None, "3", "U1", 1_000_000, 450_000, 0),
    ("4000050001", None, "1", "A1", 300_000, 18_000, None),
    ("4000050002", None, "5", "Z9", 100_000, 10_000, 0),
    ("5000061001", "500003", "1A", "R3", 250_000, 10_000, 0),
    ("5000061002", "500003", "1A", None, 250_000, 10_000, None),
    ("5000070001", None, "1", "A1", 200_000, 10_000, 0),
    ("5000070002", None, "4", "K1", 1_000, 20_000, 0),
    ("5000070003", None, "1", "A1", 200_000, 10_000, 0),
]
LOTS = [
    ("1000010001.00000000", -74.015, 40.705),
    ("1000010002", -74.010, 40.710),
    ("1000027501", -73.990, 40.710),
    ("2000030001", -73.955, 40.705),
    ("2000030002", -74.000, 40.710),
    ("3000040001", -73.900, 40.650),
    ("4000050001", -74.005, 40.715),
    ("4000050002", -74.005, 40.716),
    ("5000061001", -73.985, 40.705),
    ("5000070001", -74.005, None),
    ("5000070002", -74.015, 40.708),
    ("5000070003", None, 40.705),
    ("5000079999", -74.015, 40.715),
]
ABATEMENTS = [
    ("1000010002", "2Q", "300.00"),
    ("1000010002.0", "2Q", "200.50"),
    ("1000010002", "1Q", "999.00"),
    ("1000021001", "2Q", "1000.00"),
    ("3000040001", "2Q", "500.00"),
    ("5000061002", "2Q", "100.00"),
    ("5000079999", "2Q", "50.00"),
]


def on_roll(*values):
    return {
        **dict(zip(ROLL_COLUMNS, values, strict=True)),
        "year": "2026",
        "period": "3",
    }


@pytest.fixture(scope="module")
def city(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("city"),
        assessments=[on_roll(*row) for row in ROLL],
        lots=[
            {"bbl": bbl, "longitude": lon, "latitude": lat} for bbl, lon, lat in LOTS
        ],
        abatements=[
            {"parid": k, "taxyr": "2025", "period": p, "appliedabt": Decimal(a)}
            for k, p, a in ABATEMENTS
        ],
        districts=[
            {"assembly_district": district, "the_geom": DISTRICTS[district]}
            for district in (65, 66)
        ],
    )


def test_bills_match_hand_calculated_values(spark, city, warehouse):
    bills_df = estimated_tax_bills(spark, city, warehouse=warehouse)

    assert bills_df.schema == BILLS_SCHEMA
    actual_df = bills_df.selectExpr(
        "BoroughBlockLot",
        "ComponentPropertyBoroughBlockLots",
        "AssemblyDistrict",
        "TaxClass",
        "CurrentMarketTotalValue",
        "string(SumOfAppliedAbatements)",
        "string(TaxBill)",
        "EffectiveTaxRate",
    )
    assert rows(actual_df) == [
        (None, "5000061001|5000061002", 66, 1, 500_000, "100.00", "2031.00", 0.004062),
        ("1000010001", "1000010001", 65, 1, 1_000_000, None, "8124.00", 0.008124),
        ("1000010002", "1000010002", None, 2, 500_000, "500.50", "9315.50", 0.018631),
        (
            "1000027501",
            "1000021001|1000021002|1000027501",
            66,
            2,
            600_000,
            "1000.00",
            "30671.00",
            0.05111833,
        ),
        ("2000030001", "2000030001", 66, 4, 2_000_000, None, "0.00", 0.0),
        ("2000030002", "2000030002", None, 4, 0, None, "0.00", None),
        ("3000040001", "3000040001", None, 1, 100_000, "500.00", "-296.90", -0.002969),
        ("4000050001", "4000050001", 65, 1, 300_000, None, None, None),
        ("4000050002", "4000050002", 65, 5, 100_000, None, None, None),
        ("5000070001", "5000070001", None, 1, 200_000, None, "2031.00", 0.010155),
        ("5000070002", "5000070002", 65, 4, 1_000, None, "2130.00", 2.13),
    ]
    assert warehouse.expires_at("bills") == datetime(2026, 5, 27, tzinfo=UTC)
    assert rows(spark.table("millage.bills")) == rows(bills_df)


def test_periods_and_high_precision_rates_are_configurable(spark, city):
    config = RunConfig(abatement_period="1Q", class_rates={2: Decimal("0.125021")})
    taxed_df = (
        parcel_net_tax(spark, city, config)
        .filter("net_tax <> 0")
        .select("BoroughBlockLot", "net_tax")
    )
    assert rows(taxed_df) == [
        ("1000010002", Decimal("9002.68")),
        ("1000021001", Decimal("22503.78")),
    ]
    assert read_bills(spark, city, RunConfig(roll_year="2025")).isEmpty()


def test_require_latitude_filters_out_null_latitudes(spark, city):
    bills_df = read_bills(spark, city, RunConfig(require_latitude=True))
    assert rows(bills_df.selectExpr("count(*)", "count(Latitude)")) == [(10, 10)]


@pytest.mark.parametrize(
    "wrong",
    [
        {"run_time": datetime(2026, 1, 1)},
        {"class_rates": {1: 0.2}},
        {"class_rates": {1: Decimal("1e-7")}},
    ],
)
def test_config_rejects_naive_run_time_and_inexact_rates(wrong):
    with pytest.raises(ValueError):
        RunConfig(**wrong)


def test_tax_year_defaults_to_the_year_before_the_run():
    assert RunConfig(run_time=datetime(2031, 1, 1, tzinfo=UTC)).abatement_year == "2030"
    assert RunConfig(tax_year="2022").abatement_year == "2022"


@pytest.mark.parametrize(
    ("key", "found"), [("1000027501", ["30671.00"]), ("1000021001", []), (None, [])]
)
def test_lookup_finds_a_building_but_not_its_units(spark, city, key, found):
    assert [
        str(bill.TaxBill) for bill in property_lookup(spark, city, key).collect()
    ] == found


def test_rounds_half_away_from_zero_and_preserves_large_value_precision(spark):
    assessments = [
        on_roll("1", None, "1", "A1", 8_000, 50, 0),
        on_roll("2", None, "1", "A1", 8_000, 0, 50),
        on_roll("3", None, "1", "A1", 20_000, 1, 0),
        on_roll("4", None, "4", "A1", 9 * 10**18, 9 * 10**16 + 1, 0),
    ]
    lots_df = make_source_df(
        spark, "lots", [{"bbl": row["parid"], "longitude": 0.0} for row in assessments]
    )
    bills_df = compute_bills(
        make_source_df(spark, "assessments", assessments),
        lots_df,
        make_source_df(spark, "abatements", []),
    )
    assert rows(
        bills_df.selectExpr("property_key", "string(TaxBill)", "EffectiveTaxRate")
    ) == [
        ("1", "10.16", 0.00126938),
        ("2", "-10.16", -0.00126938),
        ("3", "0.20", 0.00001016),
        ("4", "9585000000000000.11", 0.001065),
    ]


def test_duplicate_keys_scale_the_bill_without_join_fan_out(spark):
    def make_duplicates_df(dataset, row):
        return (
            make_source_df(spark, dataset, [row])
            .selectExpr("*", "explode(sequence(1, 200000))")
            .drop("col")
        )

    bills_df = compute_bills(
        make_duplicates_df("assessments", on_roll("1", None, "1", "A1", 1000, 100, 0)),
        make_duplicates_df("lots", {"bbl": "1", "longitude": 0.0}),
        make_duplicates_df(
            "abatements",
            {
                "parid": "1",
                "taxyr": "2025",
                "period": "2Q",
                "appliedabt": Decimal("0.01"),
            },
        ),
    )
    member_count = 200_000**2
    assert rows(bills_df.select("members", "TaxBill")) == [
        (member_count, (Decimal("20.31") - 2000) * member_count)
    ]


def test_bills_do_not_depend_on_partitioning_or_ansi_mode(spark, awkward_dir):
    expected = rows(read_bills_table(spark, awkward_dir))
    with spark_settings(
        spark,
        {
            **LARGE_DATA_SETTINGS,
            "spark.sql.shuffle.partitions": "13",
            "spark.sql.ansi.enabled": "false",
        },
    ):
        assert rows(read_bills_table(spark, awkward_dir)) == in_order(expected)


def test_plan_pushes_down_filters_and_has_no_python_udfs(spark, city):
    with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(read_bills_table(spark, city))
    assert "EqualTo(year,2026), EqualTo(period,3)" in plan
    assert "EqualTo(taxyr,2025), EqualTo(period,2Q)" in plan
    assert "Python" not in plan and "Arrow" not in plan


def test_plan_prunes_unused_columns(spark, city):
    plan = physical_plan(read_bills(spark, city).select("TaxClass", "EffectiveTaxRate"))
    assert not any(
        unused in plan
        for unused in ("collect_list", "ownername", "address", "bldg_class")
    )


@pytest.mark.parametrize(
    "text",
    [
        "",
        "POINT (1 2)",
        "POLYGON ((0 0, 1 0, 1 1, 0 0)",
        "POLYGON ((0 0, 1 0, 1 1, 0 1))",
        "POLYGON ((0 0, 1 x, 1 1, 0 0))",
        "POLYGON ((0 0 0, 1 0 0, 1 1 0, 0 0 0))",
        "MULTIPOLYGON ((0 0, 1 0, 1 1, 0 0))",
    ],
)
def test_parse_boundaries_raises_on_malformed_wkt(spark, text):
    districts_df = make_source_df(
        spark, "districts", [{"assembly_district": 9, "the_geom": text}]
    )
    with pytest.raises(Exception, match="district 9 has a malformed boundary"):
        parse_boundaries(districts_df).collect()


def test_parse_boundaries_accepts_valid_edge_cases(spark):
    geometries = [None, "multipolygon EMPTY", "Polygon((0 0,+1e0 0.,1 .5,0 0))"]
    districts_df = make_source_df(
        spark,
        "districts",
        [{"assembly_district": 9, "the_geom": wkt} for wkt in geometries],
    )
    assert rows(parse_boundaries(districts_df)) == [
        (9, 1, [[[0, 0], [1, 0], [1, 0.5], [0, 0]]])
    ]
