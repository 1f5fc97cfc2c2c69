"""Tests for house number interpolation and the underlying as-of join. All streets are fictional."""

from random import Random

import pytest

from millage.operators.asof import find_asof_neighbours
from millage.plans.search.house_numbers import (
    ERRORS_TABLE,
    house_number_interpolation,
    interpolate_house_numbers,
)
from tests.support import (
    LARGE_DATA_SETTINGS,
    frame,
    in_order,
    great_circle_metres,
    rows,
    make_source_df,
    spark_settings,
)


def test_asof_neighbours_match_brute_force_and_skewed_key_spans_partitions(spark):
    rng = Random(0)
    streets = [None, "short", *["long"] * 30]
    positions = [
        (rng.choice(streets), rng.choice((None, *range(3000)))) for _ in range(2500)
    ]
    anchors = [
        (rng.choice(streets), rng.choice((*range(100, 130), 2900)), rng.random())
        for _ in range(90)
    ]
    with spark_settings(spark, LARGE_DATA_SETTINGS):
        input_dfs = frame(spark, "street string, n int", positions), frame(
            spark, "street string, n int, x double", anchors
        )
        actual = rows(
            find_asof_neighbours(*input_dfs, ["street"], "n").selectExpr(
                "*", "spark_partition_id()"
            )
        )

    def brute_force_neighbours(street, number):
        min_anchors = {
            n: {"n": n, "x": x}
            for _, n, x in sorted((a for a in anchors if a[0] == street), reverse=True)
        }
        below = (n for n in min_anchors if n < number)
        above = (n for n in min_anchors if n > number)
        return (
            street,
            number,
            *map(
                min_anchors.get,
                (number, max(below, default=None), min(above, default=None)),
            ),
        )

    distinct_positions = {row[:2] for row in positions + anchors if row[1] is not None}
    assert [row[:-1] for row in actual] == in_order(
        brute_force_neighbours(*position) for position in distinct_positions
    )
    assert len({row[-1] for row in actual if row[0] == "long"}) > 3


def test_interpolation_matches_hand_computed_values(spark):
    lots = [
        ("1", "A", "10 Elm St", 40.70),
        ("2", "A", "10 ELM ST", 40.99),
        ("3", "A", "12 ELM ST", 0.0),
        *[("4", "A", "1-4 ELM ST", 40.72)] * 2,
        ("5", "A", "20\tELM ST", 40.80),
        ("6", "B", "15 ELM ST", 40.60),
        ("7", None, "16 ELM ST", 40.50),
        ("8", "A", "18A ELM ST", 40.50),
    ]
    records = [
        {"bbl": k, "borough": b, "address": a, "latitude": y, "longitude": -74.0}
        for k, b, a, y in lots
    ]
    texts = [
        "13 elm st",
        "13 ELM ST ",
        "13 OAK ST",
        "1234567890 ELM ST",
        "1-2-3 ELM ST",
        "13",
        None,
    ]
    queries = [
        {"query_id": query_id, "text": text} for query_id, text in enumerate(texts)
    ]
    interpolated_df = interpolate_house_numbers(
        make_source_df(spark, "address_queries", queries),
        make_source_df(spark, "lots", records),
    )
    near_error_m, far_error_m = (
        great_circle_metres(40.72, -74, latitude, -74) for latitude in (40.70, 40.80)
    )
    assert rows(
        interpolated_df.filter("street = 'ELM ST'").drop("street", "longitude")
    ) == [
        ("A", 10, None, 14, 40.72, near_error_m),
        ("A", 12, 10, 14, pytest.approx(40.71), None),
        ("A", 13, None, None, None, None),
        ("A", 14, 10, 20, pytest.approx(40.74), near_error_m),
        ("A", 20, 14, None, 40.72, far_error_m),
        ("B", 13, None, 15, 40.60, None),
        ("B", 15, None, None, None, None),
    ]
    assert interpolated_df.count() == 7


def test_median_interpolation_error_is_low_on_sample_data(
    spark, sample_dirs, warehouse
):
    house_number_interpolation(spark, str(sample_dirs / "sf0.1"), warehouse)
    error_metrics = warehouse.table(ERRORS_TABLE).read().first()
    assert error_metrics.tested > 15_000 and error_metrics.median_error_m < 100
