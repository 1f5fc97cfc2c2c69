"""Near-duplicate detection with SimHash, using a candidate search with no false negatives.

The search is covering locality-sensitive hashing (Pagh, "Locality-sensitive hashing without false
negatives", 2016). Each bit is assigned a non-zero binary vector of length ``radius + 1``, and each such
vector ``v`` defines a mask of the bits whose vector has an odd dot product with ``v``. For any ``radius`` bits
some ``v`` is orthogonal to all their vectors, so two fingerprints within the radius collide under some mask.

Fingerprints are deduplicated before the search. Oversized buckets are split recursively
on the bits outside their mask until every bucket is within the size limit.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millage.llm.blocks import as_bytes, iter_blocks
from millage.llm.corpus import select_ids_and_texts, build_schema_with_id
from millage.operators.components import label_components, with_component
from millage.operators.joins import lookup_join, union_all
from millage.operators.tasks import register_module_by_value
from millage.sources.scratch import checkpoint

register_module_by_value(__name__)

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
BUCKET_LIMIT = 256

_BITS = 64
_SHINGLE_BATCH_SIZE = 2**15
_MEMBER_BATCH_SIZE = 2**17


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return each row's ``doc_id``, signed 64-bit ``fingerprint`` and ``component_id``.

    ``component_id`` is the minimum id in the connected component formed by linking fingerprints within Hamming
    distance ``max_distance``. ``bucket_limit`` only controls when a bucket is split and never affects the result.

    Null or blank text has fingerprint zero and is linked like any other. Texts are never truncated.
    Duplicate rows are preserved and share a group. ``component_id`` is null only if all ids in the group
    are null. Empty input returns an empty DataFrame.
    """
    fingerprints = checkpoint(compute_fingerprints(docs, shingle_words))
    distinct = checkpoint(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = find_spanning_edges(
        distinct.select("fingerprint"), max_distance, bucket_limit
    )
    labelled = checkpoint(with_component(distinct, "fingerprint", edges))
    component_ids = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    groups = lookup_join(labelled, component_ids, "component").select(
        "fingerprint", "component_id"
    )
    return lookup_join(fingerprints, groups, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``doc_id`` and the SimHash ``fingerprint`` of its ``text``."""

    def fingerprint_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            fingerprints = [
                simhash(text, shingle_words) for text in as_bytes(block["text"])
            ]
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "fingerprint": pa.array(fingerprints, pa.int64()),
                }
            )

    return select_ids_and_texts(docs).mapInArrow(
        fingerprint_blocks, build_schema_with_id(docs, "fingerprint long")
    )


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash: the bits set in over half of its shingles' XXH64 hashes, counting duplicates.

    Lowercases A-Z and splits on ASCII whitespace. Text shorter than ``shingle_words`` forms a single shingle.
    """
    words = text.lower().split()
    shifted_words = [
        itertools.islice(words, offset, None)
        for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_intdigest,
        map(b" ".join, zip(*shifted_words, strict=False)),
        itertools.repeat(HASH_SEED),
    )
    bit_counts = np.zeros(_BITS, np.int64)
    n_shingles = 0
    while len(
        batch := np.fromiter(itertools.islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")
    ):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8), bitorder="little")
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little").tobytes(),
        "little",
        signed=True,
    )


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Build masks extending ``base_mask`` such that any ``radius`` other bits are excluded by at least one mask."""
    # Unit vectors come first, so that every mask gains a bit as long as more than ``radius`` bits are free.
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(_BITS) if not base_mask >> bit & 1]
    bit_vectors = list(zip(free_bits, itertools.cycle(vectors)))
    masks = [
        base_mask
        | sum(
            ((bit_vector & vector).bit_count() % 2) << bit
            for bit, bit_vector in bit_vectors
        )
        for vector in vectors
    ]
    return [(mask + 2**63) % 2**64 - 2**63 for mask in masks]


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return edges over distinct ``fingerprint`` values with the same connectivity as all pairs within ``radius``.

    Each bucket emits fewer edges than it has members.
    """
    if bucket_limit < 2**radius:
        raise ValueError(
            "a bucket must have room for all values of as many bits as the radius"
        )
    members = fingerprints.withColumn("mask", F.lit(0).cast("long"))
    masks = [0]
    finalized = []
    while masks:
        entries = _explode_by_mask(members, masks, radius)
        sizes = checkpoint(
            entries.groupBy("mask", "bucket").count().filter("count > 1")
        )
        small = sizes.filter(F.col("count") <= bucket_limit)
        oversized = sizes.filter(F.col("count") > bucket_limit)
        finalized.append(lookup_join(entries, small, ["mask", "bucket"], "left_semi"))
        members = lookup_join(entries, oversized, ["mask", "bucket"], "left_semi")
        # The masks come from a fixed family, so the number collected is bounded regardless of data size.
        if masks := oversized.agg(F.collect_set("mask")).first()[0]:
            members = checkpoint(members)

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, "members", _MEMBER_BATCH_SIZE):
            yield _spanning_forest(block["members"], radius)

    buckets = (
        union_all(finalized)
        .groupBy("mask", "bucket")
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    return buckets.select("members").mapInArrow(build_edges, "a long, b long")


def _explode_by_mask(
    members: DataFrame, masks: Iterable[int], radius: int
) -> DataFrame:
    """Explode each fingerprint into one row per refinement of its current mask, with the resulting bucket key."""
    child_masks = F.create_map(
        *(
            F.lit(item)
            for mask in masks
            for item in (mask, build_covering_masks(radius, mask))
        )
    )
    child_masks = child_masks.cast("map<long, array<long>>")[F.col("mask")]
    entries = members.select("fingerprint", F.explode(child_masks).alias("mask"))
    return entries.withColumn("bucket", F.expr("fingerprint & mask"))


def _spanning_forest(buckets: pa.ListArray, radius: int) -> pa.RecordBatch:
    fingerprints = buckets.flatten().to_numpy().view(np.uint64)
    bucket_ids = buckets.value_parent_indices().to_numpy()
    bucket_ids = np.append(bucket_ids, -1)
    left = np.arange(len(fingerprints))
    edge_src = []
    edge_dst = []
    for offset in itertools.count(1):
        left = left[bucket_ids[left] == bucket_ids[left + offset]]
        edge_src.append(
            left[
                np.bitwise_count(fingerprints[left] ^ fingerprints[left + offset])
                <= radius
            ]
        )
        edge_dst.append(edge_src[-1] + offset)
        if not len(left):
            break
    roots = label_components(
        np.concatenate(edge_src), np.concatenate(edge_dst), len(fingerprints)
    )
    non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
    return pa.record_batch(
        {
            "a": fingerprints[non_roots].view(np.int64),
            "b": fingerprints[roots[non_roots]].view(np.int64),
        }
    )
