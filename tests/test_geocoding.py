"""Tests for free-text address geocoding. All streets and boroughs are fictional."""

from collections import defaultdict
from random import Random

import pytest

from millage.plain_sql import plain_sql
from millage.plans.search import geocoding
from millage.plans.search.geocoding import address_free_text_geocode, geocode
from millage.sources.tables import read_tables
from tests.awkward_city import BOROUGHS
from tests.support import (
    LARGE_DATA_SETTINGS,
    great_circle_metres,
    rows,
    run_sql,
    make_source_df,
    spark_settings,
    write_tables,
)

LOTS = [
    ("1", "12 WEST ALDER STREET", "DM", 40.70),
    ("2", "12 West\tAlder St", "YB", 40.80),
    ("3", "90 WEST ALDER STREET", "DM", 40.71),
    ("4", "12 CAFÉ BOULEVARD", None, None),
    ("5", None, "DM", 40.70),
]

# Each case holds the query text, map centre latitude and expected top match as (bbl, match_type).
CASES = [
    ("12 w. alder st", 40.79, ("2", "exact")),
    ("12 West Alder Street, Dunmoor", 40.79, ("1", "exact")),
    ("12 west alder st apt 3c yb", 40.70, ("2", "exact")),
    ("12 West Alder Street, Dormer Hill, Yarrow Bay", 40.70, ("2", "exact")),
    ("12 West Alder Street, Yewbank, Dunmoor, ZZ 01001", 40.79, ("1", "exact")),
    ("12 West Alder Street, Dormer Hill", 40.79, ("2", "exact")),
    ("12 west alder st yarr", 40.70, ("2", "exact")),
    ("12 cafe blvd", 40.70, ("4", "exact")),
    ("90 w ald", None, ("3", "partial")),
    ("90 west adler street", None, ("3", "corrected")),
    ("90 west aldr stre", None, ("3", "corrected")),
    ("12cafe boul", None, ("4", "partial")),
    ("west alder street", 40.712, ("3", "street")),
    ("7777 west alder street", 40.69, ("1", "street")),
    ("12 west alder street", 40.79, ("1", "exact")),
    ("12 west alder st", 40.70, ("2", "exact")),
    ("80 west alder street", 40.712, ("3", "neighbour")),
    ("80 w alder st, Dunmoor", 40.69, ("3", "neighbour")),
    ("14 west alder street, Dunmoor", 40.79, ("1", "neighbour")),
    ("80 west alder street, Yarrow Bay", 40.71, ("2", "neighbour")),
    ("2 cafe blvd", None, ("4", "neighbour")),
    ("12 nowhere lane", 40.70, None),
    (" 12 ", 40.70, None),
    ("#🏠, ,", 40.70, None),
    (None, None, None),
]


def test_best_match_for_each_address_format(spark):
    lots = [
        {"bbl": k, "address": a, "borough": b, "latitude": y, "longitude": -74.0}
        for k, a, b, y in LOTS * 2
    ]
    queries = [
        {"query_id": n, "text": text, "focus_lat": y, "focus_lon": -74.0}
        for n, (text, y, _) in enumerate(CASES)
    ]
    tables = {"address_queries": queries, "lots": lots, "boroughs": BOROUGHS}
    matches_df = geocode(*(make_source_df(spark, *table) for table in tables.items()))
    best_matches = {
        row.query_id: (row.bbl, row.match_type)
        for row in matches_df.where("match_rank = 1").collect()
    }
    assert [best_matches.get(query_id) for query_id in range(len(CASES))] == [
        expected for _, _, expected in CASES
    ]


def test_address_variants_and_typos_resolve_to_original_lot(spark, sample_dirs):
    data_dir, rng = sample_dirs / "sf0.01", Random(1)
    lots = rows(
        run_sql(
            data_dir,
            f"FROM ({plain_sql('tidy_lots')}) WHERE address IS NOT NULL AND latitude + longitude < 0",
        )
    )

    def perturb_address(address):
        typo_index = rng.randrange(address.index(" ") + 1, len(address))
        abbreviations = {
            "STREET": "St.",
            "AVENUE": "Ave",
            "BOULEVARD": "blvd",
            "EAST": "E",
        }
        abbreviated = " ".join(
            abbreviations.get(word, word) for word in address.split()
        )
        return rng.choice(
            (
                abbreviated,
                f"{abbreviated} apt 4b",
                f"{abbreviated}, New City",
                f"{address[:typo_index]}q{address[typo_index + 1 :]}",
            )
        )

    queries = [
        {
            "query_id": query_id,
            "text": perturb_address(address),
            "focus_lat": latitude,
            "focus_lon": longitude,
        }
        for query_id, (_, address, latitude, longitude) in enumerate(lots)
    ]
    reference_dfs = read_tables(spark, str(data_dir), "lots", "boroughs")
    matches_df = geocode(
        make_source_df(spark, "address_queries", queries), *reference_dfs, k=1
    )
    assert sum(
        lots[query_id][0] == bbl
        for query_id, bbl in rows(matches_df.select("query_id", "bbl"))
    ) >= 0.98 * len(lots)


def test_matches_are_ranked_without_gaps_or_duplicates(spark, awkward_dir):
    tables = read_tables(spark, awkward_dir, "address_queries", "lots", "boroughs")
    matches_pdf = geocode(*tables).toPandas().sort_values("match_rank")
    assert len(matches_pdf) > 100
    for _, group in matches_pdf.groupby("query_id"):
        assert (
            list(group.match_rank) == list(range(1, len(group) + 1)) and len(group) <= 5
        )
        assert group.bbl.is_unique and group.confidence.is_monotonic_decreasing
        assert group.confidence.between(0, 1).all()


def normalize_text(text):
    return text and " ".join(text.upper().split())


def generate_address_variants(address, borough_name):
    """Return all variants that abbreviate the street type, omit the house number, or add an apartment or borough."""
    *leading_words, last_word = address.split(" ")
    abbreviation = {
        "STREET": "ST",
        "AVENUE": "AVE",
        "ROAD": "RD",
        "PLACE": "PL",
        "BOULEVARD": "BLVD",
    }.get(last_word)
    variants = {address} | {
        " ".join([*leading_words, abbreviation + suffix])
        for suffix in ("", ".")
        if abbreviation
    }
    variants |= {
        text.partition(" ")[2]
        for text in variants
        if leading_words and text[0] in "0123456789"
    }
    variants |= {f"{text} APT 4B" for text in variants}
    return variants | {f"{text}, {borough_name}" for text in variants if borough_name}


def assert_queries_resolve_correctly(spark, data_dir):
    def read_records(source):
        return run_sql(data_dir, f"FROM {source}").to_pylist()

    borough_names = {
        row["borough"]: normalize_text(row["borough_name"])
        for row in read_records("boroughs")
    }
    lot_records = read_records(
        r"lots SELECT * REPLACE (regexp_replace(bbl, '\.0+$', '') AS bbl)"
    )
    lots = {
        lot["bbl"]: lot | {"address": normalize_text(lot["address"])}
        for lot in lot_records
        if normalize_text(lot["address"])
    }
    keys_by_variant = defaultdict(set)
    keys_by_address = defaultdict(set)
    for key, lot in lots.items():
        keys_by_address[lot["address"]].add(key)
        for text in generate_address_variants(
            lot["address"], borough_names.get(lot["borough"])
        ):
            keys_by_variant[text].add(key)

    def distance(query, key):
        coords = (
            query["focus_lat"],
            query["focus_lon"],
            lots[key]["latitude"],
            lots[key]["longitude"],
        )
        return None if None in coords else great_circle_metres(*coords)

    result_df = address_free_text_geocode(spark, str(data_dir))
    assert result_df.columns == [
        "query_id",
        "query_text",
        "candidates",
        "bbl",
        "address",
        "distance_m",
    ]
    queries = sorted(
        read_records("address_queries"), key=lambda query: query["query_id"]
    )
    for query, (query_id, text, candidates, *best_match) in zip(
        queries, rows(result_df), strict=True
    ):
        assert (query_id, text) == (query["query_id"], normalize_text(query["text"]))
        assert (
            len(set(candidates))
            == len(candidates)
            <= (5 if len(text or "") >= 3 else 0)
        )
        top_key = candidates[0] if candidates else None
        assert best_match == (
            [top_key, lots[top_key]["address"], distance(query, top_key)]
            if top_key
            else [None] * 3
        )
        if text in keys_by_variant and len(text) >= 3:
            assert top_key in keys_by_address.get(text, keys_by_variant[text]), text
        for lot in map(lots.get, candidates):
            same_address_keys = [
                key
                for key in keys_by_address[lot["address"]]
                if lots[key]["borough"] == lot["borough"]
            ]
            expected_order = sorted(
                (distance(query, key) is None, distance(query, key), key)
                for key in same_address_keys
            )
            actual_keys = [key for key in candidates if key in same_address_keys]
            assert actual_keys == [
                key for *_, key in expected_order[: len(actual_keys)]
            ]


def test_all_variants_resolve_correctly_among_similar_addresses(spark, tmp_path):
    rng = Random(2)
    streets = [
        "ELM STREET",
        "Elm  St",
        "ELM STREET EAST",
        "ÉLM STREET",
        "UNIT ROAD",
        "O'ELM, A PLACE",
        "ST ELM AVENUE",
    ]
    lots = [
        {
            "bbl": f"{key}.00",
            "address": rng.choice(("", "1 ", "1 ", "3RD ", "1/2 ", "12-04 "))
            + rng.choice(streets),
            "borough": rng.choice(("DM", "YB", None)),
            "latitude": rng.choice((None, 40.7, 40.7 + rng.random() / 10)),
            "longitude": -74.0,
        }
        for key in range(600)
    ]
    variants = sorted(
        {
            text
            for lot in lots
            for text in generate_address_variants(
                normalize_text(lot["address"]), "YARROW BAY"
            )
        }
    )
    queries = [
        {
            "query_id": query_id,
            "text": text,
            "focus_lat": rng.choice((None, 40.7, 40.75)),
            "focus_lon": -74.0,
        }
        for query_id, text in enumerate(
            [None, "", " 1 ", "5 elm street", "x " * 5000, *map(str.lower, variants)]
        )
    ]
    data_dir = write_tables(
        tmp_path, lots=lots * 2, address_queries=queries, boroughs=BOROUGHS
    )
    with spark_settings(spark, LARGE_DATA_SETTINGS):
        assert_queries_resolve_correctly(spark, data_dir)


def test_sample_queries_resolve_correctly(spark, sample_dirs):
    assert_queries_resolve_correctly(spark, sample_dirs / "sf0.01")


@pytest.mark.parametrize("queries", [[], [{"query_id": 1, "text": "1 elm street"}]])
def test_handles_empty_lots_table(spark, tmp_path, queries):
    assert_queries_resolve_correctly(
        spark, write_tables(tmp_path, lots=[], address_queries=queries, boroughs=[])
    )


def test_street_prefixes_share_candidates_and_unknown_number_skips_fuzzy_matching(
    spark, monkeypatch
):
    calls = {}

    def make_spy(name, func):
        def record_and_call(*args):
            calls[name] = args
            return func(*args)

        return record_and_call

    for name in ("leading_matches", "close_spellings"):
        monkeypatch.setattr(geocoding, name, make_spy(name, getattr(geocoding, name)))
    lots = [
        {
            "bbl": str(number),
            "address": f"{number} QUILLWORT ROAD",
            "latitude": 40 + number / 1000,
            "longitude": -74.0,
        }
        for number in range(10, 50)
    ]
    texts = [*("quillwort"[:length] for length in range(3, 9)), "52 quillwort road"]
    queries = [
        {"query_id": n, "text": text, "focus_lat": 40.03, "focus_lon": -74.0}
        for n, text in enumerate(texts)
    ]
    tables = {"address_queries": queries, "lots": lots, "boroughs": []}
    result_df = geocode(
        *(make_source_df(spark, name, records) for name, records in tables.items()), 1
    )
    expected = [
        *((query_id, "30", "street") for query_id in range(6)),
        (6, "48", "neighbour"),
    ]
    assert rows(result_df.select("query_id", "bbl", "match_type")) == expected

    # Expect one candidate list shared by the six prefixes, one for the full street name, and one neighbour match.
    matches_df = calls["leading_matches"][1]
    assert (
        matches_df.count() == 2 * len(lots) + 1
        and dict(matches_df.dtypes)["site"] == "bigint"
    )
    assert calls["close_spellings"][0].isEmpty()
