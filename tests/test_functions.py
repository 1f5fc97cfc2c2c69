"""Unit tests for column functions, using hand-computed expected values."""

import re
from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millage.functions import (
    addresses,
    csv_fields,
    formats,
    geo,
    keys,
    styles,
    text,
    times,
)
from millage.functions.permalinks import encode_fragment
from millage.plans.ranking.percentiles import with_comparison
from millage.plans.search.links import decode_fragments
from tests.support import frame, rows


def check(spark, value_type, column_func, cases):
    input_df = frame(spark, f"value {value_type}", zip(cases))
    assert dict(rows(input_df.select("value", column_func("value")))) == cases


def test_normalize_key_strips_only_all_zero_fraction(spark):
    unchanged = {
        key: key for key in (None, "100", "10.50", "10.", "10.0 ", "10.0\n", "10E")
    }
    check(
        spark,
        "string",
        keys.normalize_key,
        {"1000010010.00000000": "1000010010", "100.0": "100", **unchanged},
    )


def test_major_tax_class(spark):
    check(
        spark,
        "string",
        keys.major_tax_class,
        {"2A": 2, "0": 0, "15": 1, "X": None, "": None, " 1": None, "٣": None},
    )


def test_owner_names_are_normalized_or_null(spark):
    cases = {
        " café\t\xa0 llc\u2003": "CAFÉ LLC",
        "Owner  unlisted ": None,
        "OWNER UNLISTED 2": "OWNER UNLISTED 2",
    }
    check(spark, "string", text.known_owner, {**cases, "\n": None, None: None})


def test_leading_number(spark):
    cases = {
        "16x": 16.0,
        "+.5": 0.5,
        "\xa0-5e-08": -5e-08,
        "1.e": 1.0,
        "1e999": float("inf"),
        ".": None,
        "x1": None,
    }
    check(spark, "string", text.leading_number, cases)


def test_dollars_text(spark):
    cases = {
        "-296.90": "-$297",
        "0": "$0",
        "2.50": "$3",
        "-0.40": "-$0",
        "9315.50": "$9,316",
        "1e6": "$1,000,000",
    }
    check(
        spark,
        "decimal(18,2)",
        formats.dollars_text,
        {None: None, **{Decimal(k): v for k, v in cases.items()}},
    )


def test_percent_text(spark):
    cases = {
        -0.002969: "-0.3%",
        0.0: "0%",
        0.05111833: "5.11%",
        0.01005: "1.01%",
        0.1: "10%",
        12.5: "1,250%",
    }
    check(spark, "double", formats.percent_text, {**cases, -1e-8: "-0%", None: "0.0%"})


def test_zoning_url(spark):
    cases = {
        "1000010010": "https://zoning.example/lot/1/00001/0010",
        "77": "https://zoning.example/lot/7/7/",
        None: None,
    }
    check(spark, "string", formats.zoning_url, cases)


def test_rate_colour_bands_include_upper_bound(spark):
    black_cases = dict.fromkeys((None, -0.1, 0.0, 2.13), "#000000")
    check(
        spark,
        "double",
        styles.rate_colour,
        {**black_cases, 0.003: "#137900", 0.00300001: "#449500", 1.0: "#F12F4D"},
    )


def test_marker_radius_increases_with_zoom_selection_and_touchscreen(spark):
    default_cases = {
        15.5: 0.5,
        15.51: 1.0,
        17.0: 1.5,
        18.0: 3.0,
        18.5: 5.0,
        19.0: 10.0,
        22.0: 15.0,
    }
    check(
        spark,
        "double",
        lambda zoom: styles.marker_radius(zoom, F.lit(False)),
        default_cases,
    )
    check(
        spark,
        "double",
        lambda zoom: styles.marker_radius(zoom, F.lit(True), touchscreen=True),
        {17.0: 3.0, 18.0: 10.0},
    )


def test_tile_coordinates(spark):
    check(
        spark,
        "double",
        lambda longitude: geo.tile_x(longitude, 13),
        {-180.0: 0, 0.0: 4096, -74.0: 2412},
    )
    check(
        spark,
        "double",
        lambda latitude: geo.tile_y(latitude, 13),
        {0.0: 4096, 40.7: 3080},
    )


def test_utc_date_and_expiry_ignore_session_time_zone(spark):
    after_midnight = datetime(2026, 2, 4, 0, 30, tzinfo=UTC)
    before_1970 = datetime(1969, 12, 31, 23, tzinfo=UTC)
    check(
        spark,
        "timestamp",
        times.utc_date,
        {after_midnight: date(2026, 2, 4), before_1970: date(1969, 12, 31)},
    )
    check(
        spark,
        "timestamp",
        times.expiry,
        {after_midnight: datetime(2026, 4, 1, 0, 30, tzinfo=UTC)},
    )


def test_address_parsing(spark):
    def parse_address(raw_address):
        cleaned = addresses.clean_address(raw_address)
        street_line = addresses.expand_abbreviations(
            addresses.extract_street_line(cleaned)
        )
        return F.array(
            street_line,
            addresses.extract_street_name(street_line),
            addresses.locality(cleaned),
        )

    cases = {
        "12-3 w. Élm Ave., apt 4B, Dunmoor": [
            "12-3 WEST ELM AVENUE",
            "WEST ELM AVENUE",
            "DUNMOOR",
        ],
        "7a court st #2 dunmoor": ["7A COURT STREET", "COURT STREET", "DUNMOOR"],
        "5th avenue": ["5TH AVENUE", "5TH AVENUE", ""],
        "40 flat": ["40 FLAT", "FLAT", ""],
        "402": ["402", "", ""],
    }
    check(spark, "string", parse_address, cases)


@pytest.mark.parametrize(
    ("fragment", "decoded"),
    [
        (
            "#!lat=40.70500&lng=-74.01500&zoom=17.00&bbl=1000010001",
            (40.705, -74.015, 17, "1000010001"),
        ),
        ("#lat=40.7", (40.76114, -73.95083, 14.5, None)),
        ("#!lat=0&lng=abc&zoom=16x&bbl=007.0", (40.76114, -73.95083, 16, "7")),
        ("#!zoom=15&!zoom=18&lat=1&lat=x&bbl=1.5", (40.76114, -73.95083, 18, None)),
    ],
)
def test_decode_fragments(spark, fragment, decoded):
    assert rows(decode_fragments(frame(spark, "fragment string", [(fragment,)]))) == [
        decoded
    ]


def test_decode_fragments_matches_reference_regex_on_token_combinations(spark):
    tokens = ("&", "|", "=", "!", "zoom", "7", "zoom=3")
    fragments = [
        "#!" + "".join(combination) for combination in product(tokens, repeat=5)
    ]

    def parse_zoom(fragment):
        params = {
            name.removeprefix("!"): value
            for name, value in re.findall(r"[#|&]([^=]+)=([^&]+)", fragment)
        }
        return float(re.match(r"\d*", params.get("zoom", ""))[0] or 14.5)

    links_df = frame(spark, "fragment string", zip(fragments)).selectExpr(
        "fragment AS link", "fragment"
    )
    assert dict(rows(decode_fragments(links_df).select("link", "zoom"))) == {
        link: parse_zoom(link) for link in fragments
    }


def test_million_character_strings_are_parsed_without_truncation(spark):
    def build_long_string(prefix, token, suffix):
        return F.concat(F.lit(prefix), F.repeat(F.lit(token), 10**6), F.lit(suffix))

    links_df = spark.range(1).select(
        build_long_string("#!", "&", "=&zoom=3").alias("fragment")
    )
    assert rows(decode_fragments(links_df).select("zoom")) == [(3.0,)]
    lengths_df = spark.range(1).select(
        F.length(text.strip_whitespace(build_long_string("a", " ", "b "))).alias(
            "stripped"
        ),
        F.length(
            csv_fields.split_fields(build_long_string('"', 'a""', '",b'))[0]
        ).alias("field"),
        F.length(
            addresses.locality(
                addresses.clean_address(build_long_string("1 ", "a ", "st dunmoor"))
            )
        ).alias("locality"),
    )
    assert rows(lengths_df) == [(10**6 + 2, 2 * 10**6, 7)]


COORDINATE_STRATEGY = (
    st.integers(-18_000_000, 18_000_000)
    .filter(bool)
    .map(lambda scaled: scaled / 100_000)
)


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            COORDINATE_STRATEGY,
            COORDINATE_STRATEGY,
            st.none() | st.integers(1, 10**15 - 1).map(str),
        ),
        min_size=40,
    )
)
def test_fragment_encoding_round_trips(spark, locations):
    links_df = frame(spark, "y double, x double, key string", locations).withColumn(
        "fragment", encode_fragment("y", "x", 17.25, "key")
    )
    assert all(
        (y, x, 17.25, key) == tuple(decoded)
        for y, x, key, *decoded in rows(decode_fragments(links_df))
    )


def test_rate_comparison_within_tax_class(spark):
    cut_points_df = frame(
        spark,
        "TaxClass int, cut_points array<double>",
        [(1, [(n + 1) / 10_000 for n in range(101)]), (3, [0.5] * 101)],
    )
    cases = [
        (1, None, None, None, None),
        (1, -0.001, 0, "lower", 100),
        (1, 0.0001, 0, "lower", 100),
        (1, 0.0051, 50, "lower", 50),
        (1, 0.00515, 51, "higher", 50),
        (1, 0.0101, 100, "higher", 99),
        (1, 0.02, 101, "higher", 100),
        (2, 0.01, None, None, None),
        (3, 0.5, 0, "lower", 100),
    ]
    result_df = with_comparison(
        frame(
            spark, "TaxClass int, EffectiveTaxRate double", [case[:2] for case in cases]
        ),
        cut_points_df,
    )
    assert rows(result_df.drop("percentile", "comparison_colour")) == cases
