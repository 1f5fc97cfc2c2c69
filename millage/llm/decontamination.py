"""Detect benchmark contamination in training texts, including passages with word substitutions.

A spaced seed hashes the words at the 1 positions of a fixed mask and ignores those at the 0 positions. The
default masks are lossless (Kucherov, Noé and Roytberg, "Multiseed lossless filtration", 2005): for any
two substitutions in thirteen words, at least one mask placement avoids both. Shorter items use
separate masks. Benchmark and document seeds are joined to generate candidates, which are then verified by
comparing the surrounding words.

Words are split on ASCII whitespace and compared by a 64-bit hash, ignoring case and leading or trailing
punctuation. In scripts written without spaces, each character is treated as a word.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millage.llm.blocks import normalize_words, hash_texts, iter_blocks, split_words
from millage.llm.corpus import select_ids_and_texts, build_schema_with_id
from millage.llm.expressions import let
from millage.operators.joins import lookup_join
from millage.operators.tasks import register_module_by_value
from millage.sources.scratch import checkpoint

register_module_by_value(__name__)

# Maximum address bits (32 MB) for the bitmap that filters out most seeds before the shuffle.
MAX_BITMAP_BITS = 28
# Maximum distinct benchmark passages to compare a hit against; an equi-join lookup costs about the same.
MAX_COMPARISONS = 1000

_EXTRA_BITMAP_BITS = 12
_PADDING_HASH = 0
# Scripts written without spaces between words, and their punctuation.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Khmer}\p{Lao}\p{Myanmar}\p{Thai}\p{Tibetan}]"
)
_WIDE_PUNCTUATION = (
    r"[\x{3000}-\x{3003}\x{3008}-\x{3011}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF1F}]"
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class OverlapRule:
    """Overlap criteria: ``window`` consecutive words must match with at most ``substitutions`` mismatches.

    Items shorter than the window must match over their full length. Those with at least ``min_reworded_words``
    words allow up to one substitution and use ``short_masks``; the rest must match exactly.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111101", "1011000111")
    min_reworded_words: int = 8
    short_masks: tuple[str, ...] = ("1111101", "1110111", "1011111")

    def __post_init__(self) -> None:
        if not 1 <= self.window <= 32:
            raise ValueError("a window has from 1 to 32 words")
        if max(map(len, self.masks)) > self.window:
            raise ValueError("every mask must fit in the window")
        for width in range(1, self.window + 1):
            seeds = [
                int(mask, 2) << shift
                for mask in self.masks_for(width)
                for shift in range(width - len(mask) + 1)
            ]
            for mismatches in itertools.combinations(range(width), self.allowed(width)):
                if all(
                    seed & sum(1 << position for position in mismatches)
                    for seed in seeds
                ):
                    raise ValueError("these masks would miss some overlaps")

    def allowed(self, width: int) -> int:
        """Return the maximum number of substitutions allowed in an overlap of ``width`` words."""
        if width == self.window:
            return self.substitutions
        return min(1, self.substitutions) if width >= self.min_reworded_words else 0

    def masks_for(self, width: int) -> tuple[str, ...]:
        """Return the masks needed to detect every overlap of ``width`` words."""
        if width == self.window:
            return self.masks
        return self.short_masks if self.allowed(width) else ("1" * width,)

    @property
    def reach(self) -> int:
        """Maximum offset, in words, of a seed from the start of a window containing it."""
        return self.window - min(map(len, (*self.masks, *self.short_masks)))


DEFAULT_RULE = OverlapRule()


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = DEFAULT_RULE,
    min_words: int = 1,
) -> DataFrame:
    """Flag each row's ``doc_id`` as ``contaminated`` if it has a benchmark match of at least ``min_words`` words.

    The result also includes ``overlap_words`` (words covered by overlaps), ``first_word`` (start of the first
    overlap), the minimum ``item_id`` and ``substitutions`` across overlaps, and ``match_words`` (length of the
    longest matched item or window). These statistics cover items of every length, regardless of ``min_words``.

    Null or empty texts and items never match. Texts are searched in full, without truncation.
    Rows with the same id, including null, get the same result. An empty benchmark flags no rows.
    """
    words = find_overlaps(docs, benchmark, rule).withColumn(
        "word", F.expr("explode(sequence(start, stop - 1))")
    )
    overlap_stats = words.groupBy("doc_id").agg(
        F.count_distinct("word").alias("overlap_words"),
        F.min("start").alias("first_word"),
        F.min("item_id").alias("item_id"),
        F.min("substitutions").alias("substitutions"),
        F.expr("max(stop - start) AS match_words"),
    )
    return lookup_join(docs.select("doc_id"), overlap_stats, "doc_id").selectExpr(
        "doc_id",
        f"(match_words >= {min_words:d}) IS TRUE AS contaminated",
        "coalesce(overlap_words, 0) AS overlap_words",
        "first_word",
        "item_id",
        "substitutions",
        "coalesce(match_words, 0) AS match_words",
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Return every window of ``text`` that overlaps a benchmark item.

    Each row has ``doc_id``, the word range from ``start`` to ``stop`` (exclusive), and the minimum ``item_id``
    and ``substitutions`` across the window's matches. Passages shared by multiple texts or items are
    deduplicated before verification. Hot seeds with many distinct item contexts, as in templated benchmarks,
    use an equi-join instead of pairwise comparison; the result is the same.
    """
    widths = sorted(filter(None, count_items_by_length(benchmark, rule))) or [
        rule.window
    ]
    item_seeds = checkpoint(
        _extract_seeds(
            benchmark.select(F.col("item_id").alias("doc_id"), "text"), rule, widths
        )
        .groupBy(
            "seed",
            F.col("context").alias("item_context"),
            F.least("n_words", F.lit(rule.window)).alias("width"),
        )
        .agg(F.min("doc_id").alias("item_id"))
    )
    hits = checkpoint(
        _extract_seeds(docs, rule, widths, _broadcast_seed_bitmap(item_seeds)).drop(
            "n_words"
        )
    )
    hits = hits.withColumn("passage", F.xxhash64("seed", "context"))
    passages = hits.select("passage", "seed", "context").distinct()

    hot_seeds = checkpoint(
        item_seeds.groupBy("seed").count().filter(F.col("count") > MAX_COMPARISONS)
    )
    candidates = lookup_join(
        passages, item_seeds.join(hot_seeds, "seed", "left_anti"), "seed", "inner"
    )
    matches = candidates.select(
        "passage", "item_id", "width", F.inline(_matching_windows(rule))
    )
    if not hot_seeds.isEmpty():
        hot_seed_dfs = (
            lookup_join(df, hot_seeds, "seed", "left_semi")
            for df in (passages, item_seeds)
        )
        matches = matches.unionByName(
            _find_windows_by_join(*hot_seed_dfs, rule, widths)
        )

    min_aggs = (
        F.min("item_id").alias("item_id"),
        F.min("substitutions").alias("substitutions"),
    )
    verified = matches.groupBy("passage", "shift", "width").agg(*min_aggs)
    start = F.col("position") - rule.reach + F.col("shift")
    overlaps = lookup_join(hits, verified, "passage", "inner")
    return overlaps.groupBy(
        "doc_id", start.alias("start"), (start + F.col("width")).alias("stop")
    ).agg(*min_aggs)


def count_items_by_length(
    benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> dict[int, int]:
    """Count benchmark items by length in words, capping each length at the window size."""
    window = rule.window

    def compute_widths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            *_, word_counts = _build_word_hash_stream(block["text"], gap=0)
            yield pa.record_batch({"width": np.minimum(word_counts, window)})

    items = select_ids_and_texts(
        benchmark.select(F.col("item_id").alias("doc_id"), "text")
    )
    return dict(
        items.mapInArrow(compute_widths, "width long")
        .groupBy("width")
        .count()
        .collect()
    )


def _find_windows_by_join(
    passages: DataFrame, items: DataFrame, rule: OverlapRule, widths: list[int]
) -> DataFrame:
    """Find overlapping windows with an equi-join, using one join key per window and combination of omitted words."""
    variants = [
        {"shift": shift, "width": width, "left_out": omitted}
        for width in widths
        for shift in range(rule.reach + rule.window - width + 1)
        for n_omitted in range(rule.allowed(width) + 1)
        for omitted in itertools.combinations(range(width), n_omitted)
    ]
    variants_col = F.from_json(
        F.lit(json.dumps(variants)),
        "array<struct<shift: int, width: int, left_out: array<int>>>",
    )
    remaining_words_sql = (
        "filter(words, (word, place) -> NOT array_contains(left_out, place))"
    )

    def with_join_keys(contexts: DataFrame) -> DataFrame:
        return (
            contexts.select("*", F.inline(variants_col))
            .withColumn("words", F.expr("slice(context, shift + 1, width)"))
            .filter(~F.array_contains("words", _PADDING_HASH))
            .withColumn(
                "key", F.expr(f"xxhash64(seed, shift, left_out, {remaining_words_sql})")
            )
        )

    item_keys = with_join_keys(
        items.selectExpr(
            "seed", "item_context AS context", "width AS item_width", "item_id"
        )
    )
    item_keys = (
        item_keys.filter("width = item_width")
        .groupBy("key")
        .agg(F.min("item_id").alias("item_id"))
    )
    matches = lookup_join(with_join_keys(passages), item_keys, "key", "inner")
    return matches.select(
        "passage",
        "item_id",
        "width",
        "shift",
        F.size("left_out").alias("substitutions"),
    )


def _matching_windows(rule: OverlapRule) -> Column:
    """Return the matching windows of two aligned contexts as an array of (``shift``, ``substitutions``) structs."""
    context_size = rule.reach + rule.window
    width = F.col("width").cast("int")

    def to_bitmask(condition: str) -> Column:
        return F.expr(
            " + ".join(
                f"if({condition.format(i)}, {1 << i}L, 0L)" for i in range(context_size)
            )
        )

    def find_windows(bitmasks: Column) -> Column:
        def popcount(field: str, shift: Column) -> Column:
            window_mask = F.call_function(
                "shiftleft", F.expr("shiftleft(1L, int(width)) - 1"), shift
            )
            return F.bit_count(bitmasks[field].bitwiseAND(window_mask))

        max_subs = F.lit([rule.allowed(n_words) for n_words in range(rule.window + 1)])[
            width
        ]
        shifts = F.filter(
            F.sequence(F.lit(0), context_size - width),
            lambda s: (popcount("absent", s) == 0)
            & (popcount("changed", s) <= max_subs),
        )
        return F.transform(
            shifts,
            lambda s: F.struct(
                s.alias("shift"), popcount("changed", s).alias("substitutions")
            ),
        )

    mismatch_mask = to_bitmask("context[{0}] <> item_context[{0}]").alias("changed")
    padding_mask = to_bitmask(
        f"{_PADDING_HASH} IN (context[{{0}}], item_context[{{0}}])"
    ).alias("absent")
    return let(F.struct(mismatch_mask, padding_mask), find_windows)


def _broadcast_seed_bitmap(item_seeds: DataFrame) -> Broadcast:
    """Broadcast a bitmap of benchmark seed prefixes. A denser bitmap passes more false positives to the exact join."""
    address_bits = min(
        MAX_BITMAP_BITS, item_seeds.count().bit_length() + _EXTRA_BITMAP_BITS
    )
    slots = item_seeds.selectExpr(
        f"shiftrightunsigned(seed, {64 - address_bits}) AS slot"
    )
    bitmap_words = (
        slots.groupBy(F.expr("slot div 64"))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))"))
        .toArrow()
    )
    bitmap = np.zeros(2**address_bits // 64, "<i8")
    bitmap[bitmap_words[0].to_numpy()] = bitmap_words[1].to_numpy()
    return item_seeds.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))


def _extract_seeds(
    docs: DataFrame,
    rule: OverlapRule,
    widths: Sequence[int],
    bitmap: Broadcast | None = None,
) -> DataFrame:
    """Extract seeds for the given overlap ``widths``, each with its ``position`` and ``context`` word hashes.

    If ``bitmap`` is given, it prefilters the seeds. Otherwise the texts are treated as benchmark items, and each
    uses only the masks for its own width.
    """
    window, reach = rule.window, rule.reach
    widths_by_mask: dict[str, list[int]] = {}
    for width in sorted(widths):
        for mask in rule.masks_for(width):
            widths_by_mask.setdefault(mask, []).append(width)

    def generate_seed_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            stream, starts, word_counts = _build_word_hash_stream(
                block["text"], gap=window
            )
            for mask, mask_widths in widths_by_mask.items():
                offsets, seeds = _compute_masked_seeds(
                    stream, mask, bitmap and bitmap.value
                )
                row_indices = np.searchsorted(starts, offsets, side="right") - 1
                if bitmap is None:
                    width_matches = np.isin(
                        np.minimum(word_counts, window), mask_widths
                    )[row_indices]
                    offsets = offsets[width_matches]
                    seeds = seeds[width_matches]
                    row_indices = row_indices[width_matches]
                context = stream[offsets[:, None] + np.arange(-reach, window)].view(
                    np.int64
                )
                if mask_widths == [len(mask)]:
                    # The seed spans a whole item. Clear the surrounding context so its hits deduplicate to one passage.
                    context[:, :reach] = context[:, reach + len(mask) :] = _PADDING_HASH
                yield pa.record_batch(
                    {
                        "doc_id": block["doc_id"].take(row_indices),
                        "n_words": word_counts[row_indices],
                        "position": offsets - starts[row_indices],
                        "seed": seeds.view(np.int64),
                        "context": pa.ListArray.from_arrays(
                            np.arange(len(offsets) + 1) * (reach + window),
                            context.ravel(),
                        ),
                    }
                )

    schema = build_schema_with_id(
        docs, "n_words long, position long, seed long, context array<long>"
    )
    return select_ids_and_texts(docs).mapInArrow(generate_seed_batches, schema)


def _build_word_hash_stream(
    texts: pa.StringArray, gap: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return flat word hashes with ``gap`` padding entries around each text, plus per-text offsets and word counts."""
    spaced_texts = pc.replace_substring_regex(
        texts, f"({_UNSPACED_SCRIPT_PATTERN})|{_WIDE_PUNCTUATION}", r" \1 "
    )
    words = split_words(spaced_texts)
    normalized = normalize_words(words.distinct)
    is_nonempty = (pc.binary_length(normalized).to_numpy() > 0)[words.codes]
    row_indices = words.rows[is_nonempty]
    word_counts = np.bincount(row_indices, minlength=len(texts))
    stream = np.full(
        len(row_indices) + gap * (len(texts) + 1), _PADDING_HASH, np.uint64
    )
    stream[np.arange(len(row_indices)) + gap * (row_indices + 1)] = (
        hash_texts(normalized) | 1
    )[words.codes[is_nonempty]]
    return stream, np.cumsum(word_counts + gap) - word_counts, word_counts


def _compute_masked_seeds(
    stream: np.ndarray, mask: str, bitmap: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    n_seeds = len(stream) - len(mask) + 1
    seeds = np.full(n_seeds, int(mask, 2), np.uint64)
    for offset in (offset for offset, bit in enumerate(mask) if bit == "1"):
        seeds ^= stream[offset : offset + n_seeds]
        seeds *= _HASH_MULTIPLIER
    is_candidate = (stream[:n_seeds] != _PADDING_HASH) & (
        stream[len(mask) - 1 :] != _PADDING_HASH
    )
    if bitmap is not None:
        slots = (seeds >> (64 - (8 * len(bitmap) - 1).bit_length())).astype(np.intp)
        is_candidate &= (bitmap.take(slots >> 3) >> (slots & 7)) & 1 == 1
    seed_offsets = np.flatnonzero(is_candidate)
    return seed_offsets, seeds[seed_offsets]
