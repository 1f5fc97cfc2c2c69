"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force pairwise baseline."""

from itertools import combinations
from random import Random

import pytest
import xxhash

from millage.llm.simhash import (
    build_covering_masks,
    find_near_duplicate_groups,
    find_spanning_edges,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    split_lowercase_words,
    generate_text,
)
from tests.support import (
    LARGE_DATA_SETTINGS,
    frame,
    in_order,
    rows,
    spark_settings,
    find_connected_components,
)


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def find_pairs_within_hamming_radius(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def fingerprint(text):
    words = split_lowercase_words(text)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_every_bit_difference_within_radius_is_ignored_by_some_mask(radius):
    masks = build_covering_masks(radius)
    assert (
        len(masks) == 2 ** (radius + 1) - 1
        and min((mask % 2**64).bit_count() for mask in masks) >= 32
    )
    for bits in combinations(range(64), radius):
        assert any(mask & sum(1 << bit for bit in bits) == 0 for mask in masks)


@pytest.mark.parametrize(("radius", "bucket_limit"), [(2, 1000), (2, 8), (3, 40)])
def test_connected_components_match_brute_force_with_skewed_buckets(
    spark, radius, bucket_limit
):
    rng = Random(radius)
    fingerprints = {to_signed_int64(rng.getrandbits(64)) for _ in range(200)}
    # Each cluster varies only in bits that one mask ignores, so all its members share a bucket.
    for mask in build_covering_masks(radius)[:3]:
        centre, ignored_bits = rng.getrandbits(64), [
            bit for bit in range(64) if not mask >> bit & 1
        ]
        bit_flips = (rng.sample(ignored_bits, rng.randrange(7)) for _ in range(250))
        fingerprints |= {
            to_signed_int64(centre ^ sum(1 << bit for bit in flipped_bits))
            for flipped_bits in bit_flips
        }

    edges = rows(
        find_spanning_edges(
            frame(spark, "fingerprint long", zip(fingerprints)), radius, bucket_limit
        )
    )
    assert len(find_connected_components(edges)) > 3 and find_connected_components(
        edges
    ) == find_connected_components(
        find_pairs_within_hamming_radius(fingerprints, radius)
    )


def test_groups_match_brute_force_for_edge_cases_and_near_duplicates(spark):
    records = [*EDGE_CASE_ROWS, (50, generate_text(1, 70_000))]
    records += [
        (100 + i, f"{generate_text(i % 5, 600)} {generate_text(i, i // 5)}")
        for i in range(100)
    ]
    fingerprints = [fingerprint(text) for _, text in records]
    groups = find_connected_components(
        [
            *find_pairs_within_hamming_radius(fingerprints, 2),
            *zip(fingerprints, fingerprints, strict=True),
        ]
    )

    def build_expected_row(doc_id, doc_fingerprint):
        (group,) = (group for group in groups if doc_fingerprint in group)
        member_ids = [
            other_id
            for (other_id, _), value in zip(records, fingerprints, strict=True)
            if value in group and other_id is not None
        ]
        return doc_id, doc_fingerprint, min(member_ids, default=None)

    with spark_settings(spark, LARGE_DATA_SETTINGS):
        result = rows(find_near_duplicate_groups(documents(spark, records)))
    assert result == in_order(
        build_expected_row(doc_id, value)
        for (doc_id, _), value in zip(records, fingerprints, strict=True)
    )
    assert max(map(len, groups)) > 5


def test_empty_input_returns_no_rows(spark):
    assert rows(find_near_duplicate_groups(documents(spark, []))) == []
