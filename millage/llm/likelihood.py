"""Score documents by their marginal probability under a unigram subword model.

Pieces never span whitespace, so a text's lattice is the concatenation of its word lattices and its log
probability is the sum of theirs. Each distinct word in the corpus is therefore scored once. Frequent words
are looked up in a size-bounded broadcast table and only the rest are joined, which avoids hot join keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millage.llm.blocks import TokenizedBlock, iter_blocks, split_words
from millage.llm.corpus import select_ids_and_texts, build_schema_with_id
from millage.llm.lattice import END_WORD, Lattices, Vocabulary
from millage.operators.tasks import register_module_by_value
from millage.sources.scratch import checkpoint

register_module_by_value(__name__)

PRIOR_TOKENS = 10_000.0
MAX_FREQUENT_BYTES = 64 * 2**20

_BYTES_PER_ENTRY = 20
_TEXT_BYTES_PER_BATCH = 8 * 2**20
_WORD_BYTES_PER_BATCH = 2**17


def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column | None = None,
    adaptation_passes: int = 1,
    prior_tokens: float = PRIOR_TOKENS,
    max_frequent_bytes: int = MAX_FREQUENT_BYTES,
) -> DataFrame:
    """Score each ``text``, training on the rows that are not ``held_out``.

    Each text is tokenized into ASCII-lowercased words plus an end-of-text token. The result has ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and two log10 probabilities:
    ``score`` under the subword model, and a baseline ``base_score`` under add-one smoothed word frequencies.

    The vocabulary's pieces are fixed. Each adaptation pass re-estimates their scores from their expected counts in
    the training texts, smoothed by ``prior_tokens`` pseudo-counts distributed according to the initial scores. With
    zero passes, the initial scores are used unchanged. ``max_frequent_bytes`` limits the size of the broadcast table
    and does not affect the result.

    Null or empty text has only the end-of-text token, and a null ``held_out`` is treated as false. Texts and words
    are never truncated. Every row is counted and scored, including rows with a null or duplicate ID. Empty input
    produces empty output.
    """
    is_held_out = (
        F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    )
    texts = select_ids_and_texts(
        docs.select("doc_id", "text", is_held_out.alias("held_out")), "held_out"
    )
    word_counts = (
        texts.drop("doc_id")
        .mapInArrow(_count_words, "word string, uses long, count long")
        .groupBy("word")
    )
    word_counts = checkpoint(
        word_counts.agg(F.sum("uses").alias("uses"), F.sum("count").alias("count"))
    )
    totals = word_counts.selectExpr(
        "coalesce(sum(uses), 0)", "coalesce(sum(count), 0)", "count_if(count > 0)"
    )
    total_tokens, train_tokens, train_vocab_size = totals.first()

    prior_counts = prior_tokens * np.exp(vocabulary.log_probs)
    for _ in range(adaptation_passes):
        piece_counts = prior_counts + compute_expected_piece_counts(
            word_counts, vocabulary
        )
        vocabulary = vocabulary._replace(
            log_probs=np.log(piece_counts / piece_counts.sum())
        )
    word_scores = checkpoint(_score_words(word_counts, vocabulary))

    # A word is frequent if its share of tokens is at least its share of the byte budget, so the table always fits.
    budget_fraction = (F.octet_length("word") + _BYTES_PER_ENTRY) / max_frequent_bytes
    frequent_words = word_scores.filter(
        F.col("uses") >= budget_fraction * total_tokens
    ).select("word", "count", "score")
    doc_scores = _aggregate_word_scores(texts, frequent_words.toArrow(), word_scores)
    return doc_scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (
            F.col("log_counts")
            - F.col("n_tokens") * math.log10(train_tokens + train_vocab_size + 1)
        ).alias("base_score"),
        "score",
    )


def compute_expected_piece_counts(
    word_counts: DataFrame, vocabulary: Vocabulary
) -> np.ndarray:
    """Return the expected count of each piece, weighting each ``word`` by its ``count``."""
    broadcast_vocab = word_counts.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_vocab = Vocabulary(*broadcast_vocab.value)
        piece_counts = np.zeros(len(local_vocab.pieces))
        for block in iter_blocks(batches, "word", _WORD_BYTES_PER_BATCH):
            piece_counts += Lattices(block["word"], local_vocab).expected_uses(
                block["count"].to_numpy()
            )
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts > 0],
            }
        )

    partial_counts = (
        word_counts.filter("count > 0")
        .select("word", "count")
        .mapInArrow(count_pieces, "piece long, uses double")
    )
    total_counts = partial_counts.groupBy("piece").sum("uses").toArrow()
    return np.bincount(
        total_counts[0].to_numpy(), total_counts[1].to_numpy(), len(vocabulary.pieces)
    )


def _score_words(word_counts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    broadcast_vocab = word_counts.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, "word", _WORD_BYTES_PER_BATCH):
            log_probs = Lattices(
                block["word"], Vocabulary(*broadcast_vocab.value)
            ).log_probs()
            yield block.append_column("score", pa.array(log_probs / math.log(10)))

    return word_counts.mapInArrow(
        score_partition, "word string, uses long, count long, score double"
    )


def _aggregate_word_scores(
    texts: DataFrame, frequent_words: pa.Table, word_scores: DataFrame
) -> DataFrame:
    """Compute ``n_tokens``, ``n_known`` and the summed ``log_counts`` and ``score`` for each row."""
    broadcast_words = texts.sparkSession.sparkContext.broadcast(
        frequent_words.combine_chunks()
    )

    def aggregate_frequent_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Rare words get lookup index -1, which selects the trailing zero sentinel.
        counts, scores = (
            np.append(broadcast_words.value[name].to_numpy(), 0)
            for name in ("count", "score")
        )
        for block in iter_blocks(batches, block_size=_TEXT_BYTES_PER_BATCH):
            rows, codes, distinct_words = _tokenize(block["text"])
            indices = (
                pc.index_in(
                    distinct_words, broadcast_words.value["word"].combine_chunks()
                )
                .fill_null(-1)
                .to_numpy()
            )
            train_counts = counts[indices]
            metrics = {
                "n_known": train_counts > 0,
                "log_counts": np.log10(train_counts + 1),
                "score": scores[indices],
            }
            sums = {
                name: np.bincount(rows, values[codes])
                for name, values in metrics.items()
            }
            rare_positions = np.flatnonzero(indices[codes] < 0)
            rare_positions = rare_positions[
                np.argsort(rows[rare_positions], kind="stable")
            ]
            offsets = np.searchsorted(rows[rare_positions], np.arange(len(block) + 1))
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "held_out": block["held_out"],
                    "n_tokens": np.bincount(rows),
                    **sums,
                }
                | {
                    "rare": pa.ListArray.from_arrays(
                        offsets, distinct_words.take(codes[rare_positions])
                    )
                }
            )

    fields = "held_out boolean, n_tokens long, n_known double, log_counts double, score double, rare array<string>"
    partial_sums = texts.mapInArrow(
        aggregate_frequent_words, build_schema_with_id(texts, fields)
    )
    # Assign a surrogate row ID as the join key, and checkpoint it so a retry cannot change it.
    partial_sums = checkpoint(
        partial_sums.withColumn("row", F.monotonically_increasing_id())
    )
    rare_sums = (
        partial_sums.select("row", F.explode("rare").alias("word"))
        .join(word_scores, "word")
        .groupBy("row")
        .agg(
            F.expr(
                "struct(count_if(count > 0) AS n_known, sum(log10(count + 1)) AS log_counts, sum(score) AS score)"
            )
        )
        .toDF("row", "rest")
    )
    total_exprs = [
        f"{name} + coalesce(rest.{name}, 0) AS {name}"
        for name in ("n_known", "log_counts", "score")
    ]
    doc_scores = (
        partial_sums.drop("rare")
        .join(rare_sums, "row", "left")
        .selectExpr("doc_id", "held_out", "n_tokens", *total_exprs)
    )
    return doc_scores.withColumn("n_known", F.col("n_known").cast("long"))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, block_size=_TEXT_BYTES_PER_BATCH):
        rows, codes, distinct_words = _tokenize(block["text"])
        train_mask = ~block["held_out"].to_numpy(zero_copy_only=False)[rows]
        train_counts = np.bincount(codes[train_mask], minlength=len(distinct_words))
        yield pa.record_batch(
            {
                "word": distinct_words,
                "uses": np.bincount(codes, minlength=len(distinct_words)),
                "count": train_counts,
            }
        )


def _tokenize(texts: pa.StringArray) -> TokenizedBlock:
    """Split all texts into ASCII-lowercased words, then append one end-of-text token per text."""
    rows, codes, distinct_words = split_words(pc.ascii_lower(texts))
    return TokenizedBlock(
        np.concatenate([rows, np.arange(len(texts))]),
        np.concatenate([codes, np.full(len(texts), len(distinct_words))]),
        pa.concat_arrays([distinct_words, pa.array([END_WORD], distinct_words.type)]),
    )
