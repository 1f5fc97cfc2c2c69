"""Check job output on small tables against hand-calculated results. All parcels and owners are synthetic."""

from datetime import timedelta
from decimal import Decimal

import pytest

from millage.jobs import find_jobs
from tests.small_town import (
    BUILDING,
    EMPTY_BUILDING,
    H1,
    H2,
    H3,
    H4,
    H5,
    RENTAL_1,
    RENTAL_2,
    RUN_TIME,
    SHOP,
    TOWN_TABLES,
    UNIT_1,
    UNIT_2,
    make_abatement,
    entry,
    landed,
    lot,
)
from tests.support import in_order, rows, write_tables

JOBS = find_jobs()

EXPECTED_HOUSE_SUMMARY = (5, 1_000_000, 17466.60, 0.0174666, 0.010155)
FLATS = (3, 3_000_000, 40194, 0.013398, 0.01333333)
EMPTY = (1, 50_000, 0, 0, 0)
EXPECTED_PERCENTILE_SHIFTS = (
    0,
    100 / 3 - 2100 / 101,
    100 / 3 - 2100 / 101,
    200 / 3 - 6100 / 101,
    8100 / 101 - 200 / 3,
)

# Job name -> (filter applied to the output, expected rows).
TOWN_CASES = {
    "lots_extract": (
        "zipcode IS NOT NULL OR condono = 1",
        [
            (
                f"{H1}.00",
                40.705,
                -74.015,
                None,
                1,
                101,
                "01001",
                "0001 ELM ST",
                "Ash LLC",
                None,
                1,
                *[None] * 3,
            ),
            (
                f"{BUILDING}.00",
                40.8,
                -73.9,
                None,
                2,
                201,
                None,
                "7501 ELM ST",
                'Dune, "D"',
                None,
                2,
                None,
                None,
                1,
            ),
        ],
    ),
    "abatements_extract": (
        f"parid = '{RENTAL_1}'",
        [
            (RENTAL_1, "2025", "2Q", 300, "A", 1, None),
            (RENTAL_1, "2025", "2q", 50, "A", 1, None),
        ],
    ),
    "assessments_extract": (
        f"parid IN ('{H1}', '{UNIT_2}')",
        [
            (H1, None, "1", 100_000, 1_000, 0, "A1", "ash  llc"),
            *[(UNIT_2, "200001", "2C", 300_000, 10_000, 0, "A1", None)] * 2,
        ],
    ),
    "abatement_totals": (
        "true",
        [(None, 1, 1), (RENTAL_1, 2, 270), (UNIT_1, 1, 27), ("5000010001", 1, None)],
    ),
    "bill_components": (
        "property_key = '200001'",
        [
            ("200001", UNIT_1, 1, 400_000, 10_000, 0, 27, 1200),
            ("200001", UNIT_2, 2, 600_000, 20_000, 0, None, 2454),
            ("200001", BUILDING, 1, 0, 0, 0, None, 0),
        ],
    ),
    "condo_rollup": (
        "true",
        [
            ("200001", BUILDING, 4, 2, 1_000_000, 30_000, 0, 27, 3654, 0.003654, True),
            ("300002", None, 1, 4, 10_000, 1_000, 0, None, 106.5, 0.01065, False),
            ("400003", EMPTY_BUILDING, 1, 2, 50_000, 0, 0, None, 0, 0, True),
        ],
    ),
    "condo_unit_shares": (
        "true",
        [
            ("200001", UNIT_1, 1200, 3654, 1200 / 3654, True, BUILDING, "7501 ELM ST"),
            ("200001", UNIT_2, 2454, 3654, 2454 / 3654, True, BUILDING, "7501 ELM ST"),
            ("300002", SHOP, 106.5, 106.5, 1, False, None, None),
        ],
    ),
    "bill_year_over_year": (
        f"property_key <= '{H2}'",
        [
            (H1, 2025, 100_000, 101.55, 0.0010155, None, None, None),
            (H1, 2026, 100_000, 203.10, 0.002031, 101.55, 101.55, 1),
            (H2, 2024, 100_000, 203.10, 0.002031, None, None, None),
            (H2, 2026, 100_000, 1015.50, 0.010155, None, None, None),
        ],
    ),
    "cut_point_drift": (
        "true",
        [
            (
                1,
                5,
                sum(EXPECTED_PERCENTILE_SHIFTS) / 5,
                max(EXPECTED_PERCENTILE_SHIFTS),
                1,
                3,
                0,
            )
        ],
    ),
    "rate_band_counts": (
        "TaxClass = 1 AND band <= 4 OR band = 0",
        [
            (1, 0, "#000000", 0, 0, 0, 0),
            (1, 1, "#137900", 1, 100_000, 203.10, 0.2),
            (1, 2, "#449500", 0, 0, 0, 0),
            (1, 3, "#83B000", 0, 0, 0, 0),
            (1, 4, "#CAC600", 2, 300_000, 3046.50, 0.4),
            (2, 0, "#000000", 1, 50_000, 0, 0.25),
        ],
    ),
    "permalink_to_bill": (
        "true",
        [
            (1, H1, 18, True, "0001 ELM ST", 203.10, 0.002031, "#137900", 6),
            (2, UNIT_1, 14.5, False, *[None] * 5),
            (3, None, 14.5, False, *[None] * 5),
        ],
    ),
    "geocoder_responses_flatten": (
        "true",
        [
            (1, 1, 7, "1 Elm, , Dunmoor", H1, -74.015, 40.705),
            (1, 2, 7, ", , ", None, None, None),
        ],
    ),
    "geocoder_hit_to_bill": (
        "true",
        [
            (
                1,
                1,
                "1 Elm, , Dunmoor",
                H1,
                True,
                203.1,
                0.002031,
                f"#!lat=40.70500&lng=-74.01500&zoom=17.00&bbl={H1}",
            ),
            (1, 2, ", , ", None, False, None, None, None),
        ],
    ),
    "duplicate_key_audit": ("true", [(UNIT_2, 2, 1, 0, 2)]),
    "join_coverage": (
        "true",
        [
            ("1", True, True, False, 5, H1),
            ("2", True, False, False, 1, UNIT_2),
            ("2", True, False, True, 1, UNIT_1),
            ("2", True, True, False, 2, RENTAL_2),
            ("2", True, True, True, 1, RENTAL_1),
            ("3", True, False, False, 1, SHOP),
            ("4", True, True, False, 1, EMPTY_BUILDING),
            ("5", False, False, True, 1, "5000010001"),
        ],
    ),
    "condo_integrity_audit": (
        "true",
        [
            ("200001", 3, 1, 1, 1, 0, True),
            ("300002", 1, 0, 0, 1, 0, False),
            ("400003", 1, 1, 1, 1, 1, False),
        ],
    ),
    "owner_portfolios": (
        "true",
        [
            ("ASH LLC", 2, 200_000, 1218.60, 0.006093, 1, 3),
            ("BIRCH", 1, 200_000, 4062, 0.02031, 1, 3),
            ("CEDAR", 2, 1_300_000, 22155, 22155 / 1_300_000, 2, 1),
            ('DUNE, "D"', 1, 1_000_000, 3654, 0.003654, 1, 2),
        ],
    ),
    "owner_mismatches": ("true", [(H4, "BÍRCH", "BIRCH")]),
    "rental_condo_pairs": (
        "true",
        [
            (
                "200001",
                201,
                1_000_000,
                0.003654,
                RENTAL_1,
                900_000,
                0.01333333,
                0.00967933,
            ),
            ("400003", 401, 50_000, 0, None, None, None, None),
        ],
    ),
    "district_tax_summary": (
        "true",
        [
            ("assembly", None, 2, 4, 3_050_000, 40194, 40194 / 3_050_000, 0.003654),
            ("assembly", 65, 1, *EXPECTED_HOUSE_SUMMARY),
            ("community", 101, 1, *EXPECTED_HOUSE_SUMMARY),
            ("community", 201, 2, *FLATS),
            ("community", 401, 2, *EMPTY),
            ("council", None, 2, *EMPTY),
            ("council", 1, 1, *EXPECTED_HOUSE_SUMMARY),
            ("council", 2, 2, *FLATS),
        ],
    ),
    # The houses' effective tax rates are 1, 5, 5, 10 and 12.5 times the first house's rate.
    "rate_uniformity": (
        "CommunityDistrict <> 201",
        [(1, 101, 5, 0.010155, 66, 6.7 / 8.6)],
    ),
    "peer_rate_outliers": (
        "true",
        [
            (H1, "100001", 1, 0.002031, 5, 0.010155, 0.2, "low"),
            (H5, "100001", 1, 0.0253875, 5, 0.010155, 2.5, "high"),
        ],
    ),
    "rate_by_value_decile": (
        "decile <= 3",
        [
            (1, 1, 1, 100_000, 203.10, 0.002031, 100_000, 100_000, 0.002031),
            (1, 3, 1, 100_000, 1015.50, 0.010155, 100_000, 100_000, 0.010155),
            (2, 1, 1, 50_000, 0, 0, 50_000, 50_000, 0),
            (2, 3, 1, 900_000, 12000, 12 / 900, 900_000, 900_000, 0.01333333),
        ],
    ),
    "rate_by_housing_type": (
        "borough_digit <> 'all' OR housing_type = 'condominium'",
        [
            ("1", "one_family", 2, 200_000, 1218.60, 0.006093, 2, 609.3),
            ("1", "two_to_three", 2, 400_000, 6093, 0.0152325, 5, 1218.6),
            ("2", "condominium", 1, 1_000_000, 3654, 0.003654, 2, 1827),
            ("2", "four_to_ten", 1, 900_000, 12000, 12 / 900, 10, 1200),
            ("2", "over_ten", 1, 1_100_000, 24540, 24540 / 1_100_000, 11, 24540 / 11),
            ("all", "condominium", 1, 1_000_000, 3654, 0.003654, 2, 1827),
        ],
    ),
    # The concentration curve passes through (0.2, 6/86) and (0.6, 36/86).
    "tax_progressivity_index": (
        "scope = '1'",
        [("1", 5, (0.6 + 8.4 + 24.4) / 86, 0.223256)],
    ),
    "rate_schedule_impact": (
        "true",
        [
            ("flats", 1, 5, 17466.60, 17466.60, 0, 0),
            ("flats", 2, 4, 40194, 12730 + 26000 + 3873, 3, 0),
            ("homes", 1, 5, 17466.60, 8600, 0, 5),
            ("homes", 2, 4, 40194, 40194, 0, 0),
        ],
    ),
    "flat_rate_reform": (
        "true",
        [
            (None, 2, 0.01423719, 4, 40194, 43423.43, 1, 3),
            (65, 1, 0.01423719, 5, 17466.60, 14237.20, 2, 3),
        ],
    ),
}

# Jobs that need custom input: job name -> (input tables, full expected output).
CUSTOM_INPUT_CASES = {
    "csv_schema_inference": (
        {
            "extract_lines": landed(
                "f", "lots", 0, 'a,"b",c,d', '1,2,"3",', "-4,5.5,x,", "too,few", ""
            )
        },
        [
            ("f", 1, "a", 2, 2, 2, "bigint"),
            ("f", 2, "b", 2, 1, 2, "double"),
            ("f", 3, "c", 2, 1, 1, "string"),
            ("f", 4, "d", 0, 0, 0, "string"),
        ],
    ),
    "csv_autodetect_load": (
        {
            "extract_lines": landed(
                "f",
                "lots",
                0,
                "bbl,zip,n,n\r",
                "1.00,01,1,x\r",
                "2,20,-3,x\r",
                '"open\r',
            )
            + landed(
                "g",
                "lots",
                0,
                '"N","n","","a.b`"',
                '"0.50","1","é🏠",""',
                '"0.5","","",""',
            )
            + landed("h", "districts", 0, "only")
        },
        [
            ("districts", "only", "string", 0, 0, 0, *[None] * 5),
            ("lots", "", "string", 4, 1, 1, None, None, "é🏠", "é🏠", 2),
            ("lots", "N", "double", 4, 2, 1, 0.5, 0.5, None, None, None),
            ("lots", "a.b`", "string", 4, 0, 0, *[None] * 5),
            ("lots", "bbl", "string", 4, 2, 2, None, None, "1.00", "2", 5),
            ("lots", "n", "bigint", 4, 3, 2, -3, 1, None, None, None),
            ("lots", "zip", "string", 4, 2, 2, None, None, "01", "20", 4),
        ],
    ),
    "extract_expiry": (
        {
            "extract_lines": landed("new", "lots", 55, "bbl")
            + landed("old", "lots", 56, "bbl", "é", "")
        },
        [
            (
                "new",
                "lots",
                RUN_TIME - timedelta(days=55),
                0,
                4,
                RUN_TIME + timedelta(days=1),
                False,
            ),
            ("old", "lots", RUN_TIME - timedelta(days=56), 2, 8, RUN_TIME, True),
        ],
    ),
    "abatements_csv_ingest": (
        {
            "extract_lines": landed(
                "f",
                "abatements",
                0,
                "appliedabt,taxyr,parid",
                "1.5,2025,7.0",
                ",2024,",
                "x,2025,",
            )
            + landed(
                "g", "abatements", 0, "parid,period,taxyr,case_id", '"",2q,"2025",4'
            )
        },
        [
            ("f", 2, "7", "2025", None, 1.5, None, None),
            ("g", 2, None, "2025", "2q", None, None, 4),
        ],
    ),
    "lots_normalize": (
        {
            "lots": [
                {"bbl": "3000070042.0", "condono": 42, "latitude": 40.7},
                {"bbl": "77"},
            ]
        },
        [
            ("3000070042", "3", "00007", "0042", *[None] * 6, 40.7, *[None] * 4, "342"),
            ("77", "7", "7", "", *[None] * 12),
        ],
    ),
    "roll_deduplicate": (
        {
            "assessments": [
                entry("1", "1", 9, 9),
                entry("1.0", "1", None, 1, extracted_at=RUN_TIME),
                *(
                    entry("2", tax_class, 5, taxable)
                    for tax_class, taxable in (("4", None), ("2", 1), ("2A", 1))
                ),
            ]
        },
        [
            ("1", "2026", "3", "1", None, 1, 0, RUN_TIME, 2),
            ("2", "2026", "3", "2A", 5, 1, 0, None, 3),
        ],
    ),
    "assessment_history": (
        {
            "assessments": [
                *(
                    entry("gap", "1", 5, 1, snapshot=snapshot)
                    for snapshot in ("2025-1", "2026-1")
                ),
                *(
                    entry("nulls", None, None, 1, snapshot=snapshot)
                    for snapshot in ("2025-1", "2025-3")
                ),
                entry("nulls", None, 0, 1, snapshot="2026-1"),
            ]
        },
        [
            ("gap", 1, "1", 5, 1, 0, "2025-1", "2025-3"),
            ("gap", 2, "1", 5, 1, 0, "2026-1", None),
            ("nulls", 1, None, None, 1, 0, "2025-1", "2026-1"),
            ("nulls", 2, None, 0, 1, 0, "2026-1", None),
        ],
    ),
    "stored_cut_points_load": (
        {
            "stored_cut_points": [
                {"tax_class": "1", "cut_points": ["5e-08", " 2x", "2", "x", "1", "1.5"]}
            ]
        },
        [
            ("1", 0, 5e-08, True),
            ("1", 1, 2, True),
            ("1", 2, 2, True),
            ("1", 3, None, False),
            ("1", 4, 1, False),
            ("1", 5, 1.5, False),
        ],
    ),
    "source_validation": (
        {
            "assessments": [
                entry(f"{H1}.0", "1", 1, 1, 1),
                entry("6000010001", "5", None, -1),
                entry(H1, None, 1, 1),
            ],
            "lots": [
                lot(H1, 1, None),
                lot(H2, 1, None, latitude=None),
                lot(H3, 1, None, latitude=0.0),
            ],
            "abatements": [
                make_abatement(None, None),
                make_abatement(f"{H1} ", "1", "2025-2q"),
            ],
        },
        [
            ("abatements", "bad_key", 2, 2),
            ("abatements", "bad_period", 2, 1),
            ("abatements", "missing_value", 2, 1),
            ("assessments", "bad_key", 3, 1),
            ("assessments", "exempt_above_taxable", 3, 1),
            ("assessments", "missing_value", 3, 1),
            ("assessments", "negative_value", 3, 1),
            ("assessments", "unknown_class", 3, 2),
            ("lots", "bad_key", 3, 0),
            ("lots", "no_point", 3, 1),
            ("lots", "outside_city", 3, 1),
        ],
    ),
    "abatement_period_pivot": (
        {
            "abatements": [
                *(make_abatement("1", amount) for amount in ("5", "-5")),
                make_abatement("1.0", "2", "2025-4Q"),
                make_abatement("2", "-2", "2025-1Q"),
                make_abatement("2", "9", "2025-3Q "),
            ]
        },
        [
            ("1", "2025", None, 0, None, 2, True),
            ("2", "2025", -2, None, None, None, False),
        ],
    ),
    "abatement_spells": (
        {
            "abatements": [
                *(
                    make_abatement("1", "1", quarter)
                    for quarter in (
                        "2024-4Q",
                        "2025-1Q",
                        "2025-1Q",
                        "2025-2Q",
                        "2025-3Q",
                    )
                ),
                make_abatement("1", "-1", "2025-2Q"),
                make_abatement("1", None, "2025-4Q"),
                make_abatement("1", "4", "2025-4Q", case=2),
                make_abatement("1", "8", case=None),
            ]
        },
        [
            ("1", 1, "2024-4Q", "2025-1Q", 2, 3),
            ("1", 1, "2025-3Q", "2025-3Q", 1, 1),
            ("1", 2, *["2025-4Q"] * 2, 1, 4),
        ],
    ),
    "top_abatement_recipients": (
        {
            "abatements": [
                *(make_abatement(f"p{i:02}", "1") for i in range(23)),
                *(make_abatement("p22", "1", case=case_id) for case_id in (2, None)),
                *(make_abatement("q", amount, code="B") for amount in ("3", "-3")),
            ]
        },
        [
            ("2025", "A", 1, "p22", 3, 2, 0.12),
            *(("2025", "A", i + 2, f"p{i:02}", 1, 1, 0.04) for i in range(19)),
            ("2025", "B", 1, "q", 0, 1, None),
        ],
    ),
    # Citywide, 25% of market value is taxable, half of that is exempt, and abatements are 0.5% of market value.
    "tax_gap_causes": (
        {
            "assessments": [
                entry("1", "4", 1_000, 500),
                entry("2", "1", 3_000, 500, 500),
                entry("3", "1", 9, 1, 2),
            ],
            "abatements": [make_abatement("1", "20")],
        },
        [
            (
                "1",
                1_000,
                33.25,
                33.25 - 8.3125,
                250 * 0.75 * 0.1065,
                500 * 0.375 * 0.1065,
                0,
                -15,
            ),
            (
                "2",
                3_000,
                0,
                -24.9375,
                -250 * 0.25 * 0.1065,
                -1500 * 5 / 24 * 0.1065,
                0,
                15,
            ),
        ],
    ),
}


def assert_rows(actual_df, expected):
    def to_approx(value):
        return (
            pytest.approx(float(value), rel=1e-9)
            if isinstance(value, float | Decimal)
            else value
        )

    assert [tuple(map(to_approx, row)) for row in rows(actual_df)] == in_order(expected)


@pytest.fixture(scope="module")
def town_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("town"), **TOWN_TABLES)


@pytest.mark.parametrize("name", TOWN_CASES)
def test_job_output_on_town_dataset(spark, town_dir, name):
    row_filter, expected = TOWN_CASES[name]
    assert_rows(JOBS[name](spark, town_dir).filter(row_filter), expected)


@pytest.mark.parametrize("name", CUSTOM_INPUT_CASES)
def test_job_output_on_custom_input(spark, tmp_path, name):
    tables, expected = CUSTOM_INPUT_CASES[name]
    assert_rows(JOBS[name](spark, write_tables(tmp_path, **tables)), expected)
