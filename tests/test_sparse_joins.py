"""Sparse joins that avoid shuffling unmatched rows."""

import pytest

from millage.operators import joins
from millage.operators.joins import (
    lookup_join,
    split_by_bitmap_filter,
    sparse_lookup_join,
)
from tests.support import frame, rows


@pytest.mark.parametrize("how", ["left", "left_anti", "left_semi"])
@pytest.mark.parametrize("broadcast_bytes", [-1, joins.MAX_BROADCAST_BYTES])
def test_sparse_lookup_join_matches_regular_lookup_join(
    spark, monkeypatch, how, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    left_df = frame(
        spark,
        "key long, `odd.name` string",
        [(key, str(key)) for key in [None, None, 7, *range(3000)]],
    )
    lookup_df = frame(
        spark,
        "key long, note string",
        [(key, "found") for key in [None, -1, 7, *range(0, 3000, 7)]],
    )
    for right_df in (lookup_df, lookup_df.limit(0)):
        result = sparse_lookup_join(left_df, right_df, "key", how)
        expected = lookup_join(left_df, right_df, "key", how)
        assert result.dtypes == expected.dtypes and rows(result) == rows(expected)


def test_bitmap_filter_keeps_all_matches_with_few_false_positives(spark):
    candidates, unmatched = split_by_bitmap_filter(
        spark.range(100_000), spark.range(0, 100_000, 50), ["id"]
    )
    assert candidates.filter("id % 50 = 0").count() == 2000
    assert candidates.count() == 100_000 - unmatched.count() < 2000 + 980


def test_saturated_bitmap_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_SIEVE_BYTES", 1)
    candidates, unmatched = split_by_bitmap_filter(
        spark.range(1000), spark.range(500), ["id"]
    )
    assert (candidates.count(), unmatched.count()) == (1000, 0)


def test_bitmap_filter_rejects_mismatched_key_types(spark):
    with pytest.raises(ValueError, match="different types"):
        split_by_bitmap_filter(
            spark.range(3), spark.range(3).selectExpr("int(id) AS id"), ["id"]
        )
