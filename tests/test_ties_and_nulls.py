"""Test ties, limits and nulls in search and neighbourhood jobs against hand-computed results for a synthetic street."""

import math
from decimal import Decimal

import pytest

from millage.jobs import find_jobs
from tests.small_town import entry
from tests.support import rows, write_tables

DEGREES_PER_METRE = 180 / math.pi / 6371008.8
LATITUDE, LONGITUDE = 40.75, -74.0

# (lot key, metres north of the origin, address, tax class, taxable value, lot file owner, assessment roll owner)
STREET = [
    ("a", 0, "1 Elm Street", "1", 1000, "Ash", "birch "),
    ("b", 0, "1 ELM  STREET", "1", 1000, "BIRCH", "Cedar"),
    ("c", 30.4, "1 ELM STREAM", "1", 1000, "Owner Unlisted", "Dune"),
    ("d", 61, None, "1", 1000, "Owner Unlisted", None),
    ("e", 561.4, "2 ELM STREET", "1", 3000, "", "Élan"),
    ("f", None, "1 ELM STREET", "1", 1000, "Dune", "DUNE"),
    ("g", -2000, "9 OAK ROAD", "X", 1000, None, None),
]


def north(metres):
    return None if metres is None else LATITUDE + metres * DEGREES_PER_METRE


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    lots = [
        {
            "bbl": key,
            "latitude": north(metres),
            "longitude": LONGITUDE,
            "address": address,
            "ownername": owner,
        }
        for key, metres, address, _, _, owner, _ in STREET
    ]
    queries = [
        ("1 elm", north(30), LONGITUDE),
        ("1 ELM STREE", north(30), None),
        (None, None, None),
        (" 9 ", None, None),
    ]
    queries += [
        (text, None, None)
        for text in ("9 o", "3 ELM STREET", "9 OKA ROAD", "8 OKA ROAD", "9 OAX R")
    ]
    viewports = [(0, 22), (-100.4, 30), (-100.6, 18.9), (-2000, 21), (0, 2)]
    fragments = [
        f"#!lat={north(metres)}&lng={LONGITUDE}&zoom={zoom}"
        for metres, zoom in viewports
    ]
    fragments += [
        f"#!lat={LATITUDE + 400 / 2**22}&lng={LONGITUDE - 720 / 2**22}&zoom=22&bbl=7",
        "#!lat=10",
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("street"),
        lots=lots,
        assessments=[
            entry(key, tax_class, 100_000, taxable, owner=owner)
            for key, _, _, tax_class, taxable, _, owner in STREET
        ],
        abatements=[],
        address_queries=[
            {"query_id": i, "text": text, "focus_lat": lat, "focus_lon": lon}
            for i, (text, lat, lon) in enumerate(queries)
        ],
        permalinks=[
            {"link_id": link_id, "fragment": fragment}
            for link_id, fragment in enumerate(fragments)
        ]
        * 2,
    )
    return lambda job_name: rows(find_jobs()[job_name](spark, data_dir))


def test_matches_rank_by_distance_then_key_and_ignore_incomplete_focus(run):
    assert [
        (query_id, rank, key, metres)
        for query_id, rank, key, _, metres in run("address_match")
    ] == [
        *(
            (0, rank, *match)
            for rank, match in enumerate(
                [("c", 0), ("a", 30), ("b", 30), ("f", None)], 1
            )
        ),
        *((1, rank, key, None) for rank, key in enumerate("abf", 1)),
        (4, 1, "g", None),
    ]


def test_match_counts(run):
    assert run("address_match_counts")[:6] == [
        (0, "1 ELM", 4, "ambiguous"),
        (1, "1 ELM STREE", 3, "ambiguous"),
        (2, None, None, "too_short"),
        (3, "9", None, "too_short"),
        (4, "9 O", 1, "unique"),
        (5, "3 ELM STREET", 0, "none"),
    ]


def test_fuzzy_match_picks_lowest_key_within_two_edits_and_transposition_costs_two(run):
    assert run("address_fuzzy_match") == [
        (5, "a", "1 ELM STREET", 1),
        (6, "g", "9 OAK ROAD", 2),
        (7, None, None, None),
    ]


def test_viewport_bounds_are_inclusive_and_empty_totals_are_zero(run):
    assert run("viewport_summary") == [
        (0, 22, 2, 200_000, Decimal("406.20")),
        (1, 22, 0, 0, 0),
        (2, 18, 4, 400_000, Decimal("812.40")),
        (3, 21, 1, 100_000, 0),
        (4, 13, 6, 600_000, Decimal("1421.70")),
        (5, 22, 2, 200_000, Decimal("406.20")),
        (6, 14, 0, 0, 0),
    ]


def test_nearest_property_is_within_100_metres_after_rounding(run):
    assert run("nearest_property") == [
        (0, "a", 0, 0.002031),
        (1, "a", 100, 0.002031),
        (2, None, None, None),
        (3, "g", 0, None),
        (4, "a", 0, 0.002031),
    ]


def test_comparables_include_colocated_lots_and_extend_to_500_metres_after_rounding(
    run,
):
    neighbours = {
        "a": [("b", 0, 0), ("c", 30, 0), ("d", 61, 0)],
        "b": [("a", 0, 0), ("c", 30, 0), ("d", 61, 0)],
        "c": [("a", 30, 0), ("b", 30, 0), ("d", 31, 0)],
        "d": [("c", 31, 0), ("a", 61, 0), ("b", 61, 0), ("e", 500, 0.004062)],
        "e": [("d", 500, -0.004062)],
    }
    expected = [
        (key, rank, *match)
        for key, matches in neighbours.items()
        for rank, match in enumerate(matches, 1)
    ]
    assert run("nearest_comparables") == expected


def test_homes_at_rate_threshold_cluster_within_30_metres_after_rounding(run):
    assert run("low_rate_clusters") == [
        *((key, "a", 3, 300_000) for key in "abc"),
        ("d", "d", 1, 100_000),
    ]


def test_owner_networks_ignore_unlisted_and_empty_owners(run):
    linked_owners = [(name, "ASH", 3, 2) for name in ("ASH", "BIRCH", "CEDAR")]
    assert run("owner_networks") == [
        *linked_owners,
        ("DUNE", "DUNE", 1, 2),
        ("ÉLAN", "ÉLAN", 1, 1),
    ]
