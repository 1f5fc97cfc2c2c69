"""A small test dataset whose tax bills can be computed by hand. All parcels, owners and responses are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal

RUN_TIME = datetime(2026, 4, 1, tzinfo=UTC)
H1, H2, H3, H4, H5 = (f"100001000{lot_number}" for lot_number in range(1, 6))
RENTAL_1 = "2000010001"
RENTAL_2 = "2000010002"
BUILDING = "2000017501"
UNIT_1 = "2000011001"
UNIT_2 = "2000011002"
SHOP, EMPTY_BUILDING = "3000011001", "4000017501"


def entry(
    parid,
    tax_class,
    market_value,
    taxable_value,
    exempt_value=0,
    snapshot="2026-3",
    **overrides,
):
    year, period = snapshot.split("-")
    values = {
        "curtaxclass": tax_class,
        "curmkttot": market_value,
        "curtxbtot": taxable_value,
        "curtxbextot": exempt_value,
    }
    return {
        "parid": parid,
        "year": year,
        "period": period,
        "bldg_class": "A1",
        **values,
        **overrides,
    }


def lot(bbl, residential_units, owner, **overrides):
    borough_locations = {
        "1": (40.705, -74.015, 1, 101),
        "2": (40.8, -73.9, 2, 201),
        "4": (40.8, -73.8, None, 401),
    }
    location = dict(
        zip(
            ("latitude", "longitude", "council", "cd"),
            borough_locations[bbl[0]],
            strict=True,
        )
    )
    return {
        "bbl": f"{bbl}.00",
        "address": f"{bbl[-4:]} ELM ST",
        "unitsres": residential_units,
        "ownername": owner,
        **location,
        **overrides,
    }


def make_abatement(parid, amount, quarter="2025-2Q", case=1, code="A"):
    year, period = quarter.split("-")
    fields = {
        "appliedabt": None if amount is None else Decimal(amount),
        "case_id": case,
        "abatement_code": code,
    }
    return {"parid": parid, "taxyr": year, "period": period, **fields}


def reply(response_id, features, text="elm", status=200, suffix=""):
    body = (
        json.dumps({"geocoding": {"query": {"text": " elm\t"}}, "features": features})
        + suffix
    )
    return {
        "response_id": response_id,
        "query_id": 7,
        "text": text,
        "body": body,
        "http_status": status,
    }


def landed(file_name, dataset, days_ago, *lines):
    file_metadata = {
        "file_name": file_name,
        "dataset": dataset,
        "landed_at": RUN_TIME - timedelta(days=days_ago),
    }
    return [
        {**file_metadata, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, 1)
    ]


GEOCODER_HIT = {
    "geometry": {"coordinates": [-74.015, 40.705]},
    "properties": {
        "name": "1 Elm",
        "borough": "Dunmoor",
        "addendum": {"pad": {"bbl": H1}},
    },
}

# Expected tax bills: houses 203.10, 1015.50, 2031, 4062 and 10155; rentals 12000 and 24540; condominiums 3654 and 0.
TOWN_TABLES = {
    "assessments": [
        entry(H1, "1", 100_000, 1_000, owner="ash  llc"),
        entry(H2, "1A", 100_000, 5_000),
        entry(H3, "1", 200_000, 10_000, owner="Elm"),
        entry(H4, "1", 200_000, 20_000, owner="Bírch"),
        entry(H5, "1", 400_000, 50_000),
        entry(f"{RENTAL_1}.0", "2", 900_000, 100_000),
        entry(RENTAL_2, "2", 1_100_000, 220_000, 20_000),
        entry(BUILDING, "2", 0, 0, condo_number="200001", bldg_class="R0"),
        entry(UNIT_1, "2", 400_000, 10_000, condo_number="200001.0"),
        *[entry(UNIT_2, "2C", 300_000, 10_000, condo_number="200001")] * 2,
        entry(SHOP, "4", 10_000, 1_000, condo_number="300002"),
        entry(EMPTY_BUILDING, "2", 50_000, 0, condo_number="400003", bldg_class="R0"),
        entry(H1, "1", 100_000, 500, snapshot="2025-3"),
        entry(H2, "1", 100_000, 1_000, snapshot="2024-3"),
    ],
    "lots": [
        lot(H1, 1, "Ash LLC", zipcode="01001"),
        lot(H2, 1, " ash\tllc"),
        lot(H3, 2, "Owner Unlisted"),
        lot(H4, 3, "Birch"),
        lot(H5, None, "Cedar"),
        lot(RENTAL_1, 10, "CEDAR"),
        lot(RENTAL_2, 11, None),
        lot(BUILDING, 2, 'Dune, "D"', condono=1),
        lot(EMPTY_BUILDING, 0, "", condono=9),
    ],
    "abatements": [
        make_abatement(RENTAL_1, "300"),
        make_abatement(f"{RENTAL_1}.0", "-30"),
        make_abatement(RENTAL_1, "50", "2025-2q"),
        make_abatement(RENTAL_1, "60", "2026-2Q"),
        make_abatement(UNIT_1, "27"),
        make_abatement("5000010001", None),
        make_abatement(None, "1"),
    ],
    "districts": [
        {
            "assembly_district": 65,
            "the_geom": "POLYGON ((-75 40, -74 40, -74 41, -75 41, -75 40))",
        }
    ],
    "stored_cut_points": [{"tax_class": "1", "cut_points": ["0.005", "0.015", "0.03"]}],
    "rate_schedules": [
        {"schedule_name": "homes", "tax_class": 1, "tax_rate": Decimal("0.1")},
        {"schedule_name": "flats", "tax_class": 2, "tax_rate": Decimal("0.13")},
    ],
    "permalinks": [
        {"link_id": link_id, "fragment": fragment}
        for link_id, fragment in [
            *[(1, f"#!zoom=18&bbl={H1}")] * 2,
            (2, f"#!bbl={UNIT_1}"),
            (3, None),
        ]
    ],
    "geocoder_responses": [
        reply(1, [GEOCODER_HIT, 7]),
        reply(2, [GEOCODER_HIT], text="Elm"),
        reply(3, [GEOCODER_HIT], status=500),
        reply(4, [GEOCODER_HIT], suffix=", 0]"),
        reply(5, [GEOCODER_HIT], suffix="}"),
        reply(6, []),
    ],
}
