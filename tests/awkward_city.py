"""Test data for a small synthetic city in which nearly every row is an edge case.

All names, addresses and malformed strings are synthetic. Values are sampled from short lists,
so ties, duplicates and nulls occur together far more often than in real tables.
"""

from __future__ import annotations

import csv
import io
import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from random import Random

from millage.sources.schemas import SCHEMAS

# Shortly before both UTC midnight and a daylight saving time transition.
START_TIME = datetime(2026, 3, 7, 22, tzinfo=UTC)

DISTRICTS = {
    65: "POLYGON ((-74.02 40.70, -74.00 40.70, -74.00 40.72, -74.02 40.72, -74.02 40.70),"
    " (-74.012 40.708, -74.008 40.708, -74.008 40.712, -74.012 40.712, -74.012 40.708))",
    66: "multipolygon( ((-74.00 40.70,-74.00 40.72 , -73.98 40.72,-73.98\t40.70, -74.00 40.70) ) ,\n"
    "((-73.96 40.70, -73.95 40.70, -73.95 40.71, -73.96 40.71, -73.96 40.70)) ) ",
    67: "POLYGON ((-74.011 40.709, -74.009 40.709, -74.010 40.7115, -74.011 40.709))",
    12: "POLYGON ((-73.9903 40.7011, -73.9707 40.7097, -73.9899 40.7193, -73.9961 40.7103, -73.9903 40.7011))",
}

BOROUGHS = [
    {"borough": "DM", "borough_name": "Dunmoor"},
    {"borough": "YB", "borough_name": "Yarrow Bay"},
]

_STREETS = (
    "ALDER STREET",
    "ALDERMAN STREET",
    "West Birch Avenue",
    "CAFÉ PLACE",
    "100% LANE",
    "O'HARE_ROAD",
)
_OWNERS = (
    None,
    "",
    " \t",
    "OWNER UNLISTED",
    "owner\xa0unlisted",
    'Quill "Q" Holdings, Inc.',
    "back\\slash",
    "ÉTÉ\nLLC",
)
_LOCATIONS = (
    (40.705, -74.015),
    (40.71, -74.01),
    (40.71, -73.99),
    (40.705, -73.955),
    (40.76114, -73.95083),
)
_EDGE_CASE_LOCATIONS = (
    (None, None),
    (None, -74.005),
    (40.705, None),
    (0.0, 0.0),
    (-74.01, 40.71),
    (40.71, -74.0),
    (40.7, -74.02),
    (40.708, -74.015),
    (40.708, -74.01),
    (41.2, -73.56091),
)
_EDGE_CASE_FRAGMENTS = (
    None,
    "",
    "#!",
    "#lat=40.7",
    "#!lat=0&lng=abc&zoom=16x",
    "#!zoom=15&zoom=18&zoom=",
    "#!zoom=15&zoom=high&bbl=1e15",
    "#!lat=1e999&lng=-.5e2&zoom=+.5&bbl=-3",
    "#!lat=\xa040.705|lng=-74.015&!zoom=1e300&bbl=2000010001.5",
    "#!!lat=41&&lng=-74&=3&bbl=2.000010001e9",
    "#!=5&LAT=1&x=lat=2&zoom=-1e300",
)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every source table, keyed by table name."""
    rng = Random(seed)
    parcels = [
        f"{borough}{block:05}{lot:04}"
        for borough in (1, 2, 5)
        for block in (1, 2, 5)
        for lot in range(1, 25)
    ]
    parcels += ["1000010001E", "1000010002 ", "1000010003.5", "77", "9000010001"]
    tables = {
        "assessments": _generate_assessments(rng, parcels),
        "lots": _generate_lots(rng, parcels),
        "abatements": _generate_abatements(rng, parcels),
        "districts": [
            {"assembly_district": district, "the_geom": wkt}
            for district, wkt in DISTRICTS.items()
        ],
    }
    queries = _generate_address_queries(rng, tables["lots"])
    return {
        **tables,
        "boroughs": BOROUGHS,
        "extract_lines": _generate_extract_lines(rng, tables),
        "stored_cut_points": [
            {
                "tax_class": "1",
                "cut_points": [
                    "5e-08",
                    " 0.004x",
                    None,
                    "0.002",
                    "0.02031",
                    "0.02031",
                    "n/a",
                ],
            },
            {"tax_class": "2", "cut_points": ["0.055215"] * 101},
            {"tax_class": "3", "cut_points": []},
            {"tax_class": "04", "cut_points": ["+.01", "-1"]},
        ],
        "rate_schedules": [
            {"schedule_name": name, "tax_class": tax_class, "tax_rate": Decimal(rate)}
            for name, tax_class, rate in (
                ("a", 1, "0.2031"),
                ("b", 1, "0.15"),
                ("b", 4, "0.2"),
                ("c", 5, "0.3"),
            )
        ],
        "address_queries": queries,
        "geocoder_responses": _generate_responses(rng, queries, parcels),
        "permalinks": _generate_permalinks(rng, parcels),
    }


def _spelling(rng: Random, key: str | None) -> str | None:
    return key and key + rng.choice(("", "", "", ".0", ".00000000"))


def _random_nearby_point(rng: Random, max_steps: int) -> tuple[float, float]:
    latitude, longitude = rng.choice(_LOCATIONS)
    lat_offset, lon_offset = (
        rng.randint(-max_steps, max_steps) / 7e3 for _ in range(2)
    )
    return round(latitude + lat_offset, 7), round(longitude + lon_offset, 7)


def _generate_assessments(rng: Random, parcels: list[str]) -> list[dict]:
    def generate_values(parcel: str) -> dict:
        market_value = rng.choice(
            (None, 0, -5000, 7, 200_000, 200_000, 400_000, *rng.sample(range(10**7), 9))
        )
        taxable_value = rng.choice(
            (
                None,
                -100,
                50,
                *[
                    (market_value or 1000) * percent // 100
                    for percent in (2, 5, 10, 45, 45, 45, 45)
                ],
            )
        )
        condo_number = (
            f"{parcel[0]}{rng.randint(1, 14):05}" if rng.random() < 0.3 else None
        )
        return {
            "condo_number": _spelling(rng, condo_number),
            "curtaxclass": rng.choice(
                (
                    None,
                    "",
                    "X",
                    "5",
                    "0",
                    "3",
                    "4",
                    "4",
                    *["1", "1", "1A", "2", "2C"] * 4,
                )
            ),
            "curmkttot": market_value,
            "curtxbtot": taxable_value,
            "curtxbextot": rng.choice((None, taxable_value, 60, 1000, *[0] * 9)),
            "bldg_class": rng.choice((None, "R0", "R0", "r0", "R4", "R4", "A1")),
            "owner": (
                rng.choice(_OWNERS)
                if rng.random() < 0.2
                else f"firm  {rng.randint(1, 400)}"
            ),
            "gross_sqft": rng.choice((None, 0, 900, 2000)),
        }

    records = []
    for parcel in parcels:
        values = generate_values(parcel)
        for year, period in (
            ("2023", "3"),
            ("2025", "1"),
            ("2025", "3"),
            ("2026", "1"),
            ("2026", "3"),
            ("26", "3"),
        ):
            for _ in range(
                rng.choice((0, 1, 1, 1, 1, 1, 1, 1, 2, 3)) or parcel == "2000010001"
            ):
                values = generate_values(parcel) if rng.random() < 0.15 else values
                extracted_at = rng.choice(
                    (
                        None,
                        START_TIME,
                        START_TIME,
                        START_TIME + timedelta(microseconds=1),
                    )
                )
                records.append(
                    {
                        "parid": _spelling(rng, parcel),
                        "year": year,
                        "period": period,
                        "extracted_at": extracted_at,
                        **values,
                    }
                )
    return records


def _generate_lots(rng: Random, parcels: list[str]) -> list[dict]:
    records = []
    for parcel in sorted({*rng.sample(parcels, 190), "2000010001", "4000090009"}):
        latitude, longitude = (
            rng.choice(_EDGE_CASE_LOCATIONS)
            if rng.random() < 0.15
            else _random_nearby_point(rng, 4)
        )
        house_number = rng.choice(("", 1, 10, 10, 100, 101, "10-4"))
        separator = rng.choice("  \t\xa0")
        address = f"{house_number}{separator}{rng.choice(_STREETS)}"
        record = {
            "bbl": _spelling(rng, parcel),
            "latitude": latitude,
            "longitude": longitude,
            "borough": rng.choice((None, "AB", "CD")),
            "council": rng.choice((None, 1, 2)),
            "cd": rng.choice((None, 101, 101, 101, 102, rng.randint(103, 140))),
            "zipcode": rng.choice((None, "", "00123")),
            "address": rng.choice((None, "", f' "{address}"\r\n', *[address] * 12)),
            "ownername": (
                rng.choice(_OWNERS)
                if rng.random() < 0.3
                else f"Firm {rng.randint(1, 400)} "
            ),
            "yearbuilt": rng.choice(
                (None, 0, 1799, 1800, 2026, 2999, *range(1900, 2000, 10))
            ),
            "unitsres": rng.choice((None, 0, 1, 2, 3, 4, 10, 11)),
            "condono": rng.choice((None, None, None, 123456, rng.randint(1, 14))),
            "lotarea": rng.choice((None, 0, -1, 2500)),
            "bldgarea": rng.choice((None, 0, 1800, 90_000)),
            "numfloors": rng.choice((None, 0.0, 2.5)),
        }
        records += [record] * rng.choice((1, 1, 1, 1, 2, 3))
    return records


def _generate_abatements(rng: Random, parcels: list[str]) -> list[dict]:
    abated_parcels = [
        None,
        "3000000000",
        *rng.sample(parcels, 60),
        *["2000010001"] * 20,
    ]
    return [
        {
            "parid": _spelling(rng, rng.choice(abated_parcels)),
            "taxyr": rng.choice(
                (None, "25", "2022", "2024", "2024", "2025", "2025", "2025")
            ),
            "period": rng.choice((None, "2q", "2Q ", "1Q", "2Q", "2Q", "3Q", "4Q")),
            "appliedabt": rng.choice(
                (
                    None,
                    *map(
                        Decimal, ("0", "100", "100", "100", "-100", "0.01", "9999.99")
                    ),
                )
            ),
            "abatement_code": rng.choice((None, "SOLAR", "SOLAR", "solar")),
            "case_id": rng.choice((None, 1, 1, 2)),
            "posted_at": rng.choice(
                (None, START_TIME + timedelta(microseconds=rng.randrange(10**13)))
            ),
        }
        for _ in range(1200)
    ]


def _generate_extract_lines(rng: Random, tables: dict[str, list[dict]]) -> list[dict]:
    def to_csv_line(values: list, quoting: int) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
        return buffer.getvalue().replace("\n", " ").replace("\r", " ")

    files = {
        "lots_only_header.csv": ["bbl,address"],
        "lots_bad_header.csv": [
            'bbl,"address',
            "1000010001,1 ALDER STREET",
            "",
            'bbl,"address',
            'a"b,c',
        ],
        "abatements_no_header.csv": [None, "1000010001,2025", ""],
        "abatements_numbers.csv": [
            "taxyr,appliedabt,case_id,note",
            *(
                f"2025,{amount},1,x"
                for amount in (
                    "1.234",
                    "1.",
                    ".5",
                    "+1",
                    "1e3",
                    " 1",
                    "9" * 16,
                    "9" * 17,
                    "-0.5",
                    "٣",
                )
            ),
            *(
                f'2025,1,{case_id},""""'
                for case_id in (2**63 - 1, 2**63, -(2**63), "007", "1.0", '""')
            ),
        ],
        "districts_again.csv": [
            "assembly_district,the_geom",
            f'65,"{DISTRICTS[65]}"',
            f',"{DISTRICTS[12]}"',
            "3,",
        ],
        "lots_numbers.csv": [
            "latitude,bbl,numfloors",
            f"{'9' * 400},6000010001,1",
            "1,6000010002,two",
            "-1,,3",
        ],
    }
    for dataset, records in tables.items():
        for part, quoting in enumerate((csv.QUOTE_MINIMAL, csv.QUOTE_ALL)):
            columns = [
                name for name in SCHEMAS[dataset].names if not name.endswith("_at")
            ]
            rng.shuffle(columns)
            lines = files[f"{dataset}_{part}.csv"] = [to_csv_line(columns, quoting)]
            for record in records[part::2]:
                null_key_override = {"parid": None} if rng.random() < 0.03 else {}
                line = to_csv_line(
                    [{**record, **null_key_override}.get(name) for name in columns],
                    quoting,
                )
                malformed_lines = (
                    "",
                    lines[0],
                    f"{line},",
                    f'"{line}',
                    f'{line}"',
                    line.partition(",")[2],
                    " ",
                )
                lines += (
                    [line, rng.choice(malformed_lines)]
                    if rng.random() < 0.05
                    else [line]
                )
    return [
        {
            "file_name": name,
            "line_no": line_no,
            "dataset": name.split("_")[0],
            "landed_at": landed_at,
            "line": line,
        }
        for name, lines in files.items()
        for landed_at in [
            datetime(2026, 2, 4, tzinfo=UTC)
            + timedelta(microseconds=rng.randint(-1, 1))
        ]
        for line_no, line in enumerate(lines, start=1)
        if line is not None
    ]


def _generate_address_queries(rng: Random, lots: list[dict]) -> list[dict]:
    def generate_query_text() -> str | None:
        text = rng.choice(lots)["address"] or "10 "
        pos = rng.randrange(len(text))
        typo = (
            text[:pos]
            + rng.choice(("", "x", "xy", "🏠", "xyz"))
            + text[pos + rng.randint(0, 2) :]
        )
        return rng.choice(
            (
                None,
                " 1\n",
                "🏠🏠",
                "10 %",
                "10_",
                text.lower(),
                text[:pos],
                text[:pos],
                typo,
                typo,
                text * 40,
            )
        )

    records = []
    for query_id in range(300):
        latitude, longitude = (
            rng.choice(_EDGE_CASE_LOCATIONS)
            if rng.random() < 0.4
            else _random_nearby_point(rng, 2)
        )
        typed_at = START_TIME + timedelta(
            minutes=15 * rng.randint(0, 90), microseconds=rng.choice((0, 0, 1))
        )
        visitor_id = rng.choice((None, 1, 2, 3, 4, 5))
        records.append(
            {
                "query_id": query_id,
                "text": generate_query_text(),
                "focus_lat": latitude,
                "focus_lon": longitude,
                "visitor_id": visitor_id,
                "typed_at": typed_at,
            }
        )
    return records


def _generate_responses(
    rng: Random, queries: list[dict], parcels: list[str]
) -> list[dict]:
    def generate_feature() -> dict | None:
        coordinates = rng.choice(
            (
                [],
                [-74],
                [None, 40.7],
                [-74.000005, 40.123455, 3],
                list(_random_nearby_point(rng, 4))[::-1],
            )
        )
        properties = {
            "name": 'A "b"',
            "borough": None,
            "addendum": {"pad": {"bbl": _spelling(rng, rng.choice(parcels))}},
        }
        full_feature = {
            "geometry": {"coordinates": coordinates},
            "properties": properties,
        }
        return rng.choice(
            (
                None,
                {},
                {"geometry": None, "properties": {"neighbourhood": "Hill"}},
                *[full_feature] * 6,
            )
        )

    records = []
    for response_id in range(400):
        query = rng.choice(queries)
        echoed_text = rng.choice(
            (
                None,
                f"\xa0{query['text']}\t",
                f"{query['text']}".swapcase(),
                *[query["text"]] * 5,
            )
        )
        features = rng.choice(
            (
                {},
                {"features": None},
                *[
                    {"features": [generate_feature() for _ in range(n)]}
                    for n in range(4)
                ],
            )
        )
        body = json.dumps({"geocoding": {"query": {"text": echoed_text}}, **features})
        latency_us = rng.choice((-1, 0, 999, 250_500, 10_000_000, 10_000_001))
        records.append(
            {
                "response_id": response_id,
                "query_id": rng.choice((None, -1, *[query["query_id"]] * 8)),
                "text": query["text"],
                "body": rng.choice(
                    (
                        None,
                        "",
                        "<html>",
                        body[:-1],
                        f"{body} x",
                        f"{body}]",
                        f"[{body}]",
                        *[body] * 20,
                    )
                ),
                "http_status": rng.choice((None, 199, 299, 300, *[200] * 10)),
                "received_at": query["typed_at"] + timedelta(microseconds=latency_us),
            }
        )
    return records


def _generate_permalinks(rng: Random, parcels: list[str]) -> list[dict]:
    def generate_fragment() -> str:
        latitude, longitude = _random_nearby_point(rng, 12)
        zoom = rng.choice((3, 13, 15.5, 16, 17, 18.5, 19, 19.01, 21.9, 30))
        return f"#!lat={latitude}&lng={longitude}&zoom={zoom}" + rng.choice(
            ("", f"&bbl={rng.choice(parcels)}")
        )

    records = []
    for link_id, fragment in enumerate(
        [*_EDGE_CASE_FRAGMENTS, *(generate_fragment() for _ in range(300))]
    ):
        opened_at = START_TIME + timedelta(hours=rng.randint(0, 30))
        record = {
            "link_id": link_id,
            "fragment": fragment,
            "visitor_id": rng.choice((None, 1, 2, 3)),
            "opened_at": opened_at,
        }
        records += [record] * rng.choice((1, 1, 1, 2))
    return records
