"""An ordinal regression quality classifier (McCullagh, "Regression models for ordinal data", 1980).

A single weight vector over hashed text features scores each text, and ordered thresholds map the scores
to grades: ``P(grade >= g) = sigmoid(score - threshold of g)``. All ratings therefore train the same
weights, and ``P(grade >= g)`` never increases with ``g``.

Each word contributes its normalized form, without case or surrounding punctuation; its stems, so that
inflected forms share weights; and its shape (case, trailing punctuation and whether it repeats the previous
word). Feature values are square roots of relative term frequencies, which normalizes for text length.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.llm.blocks import (
    normalize_words,
    lengths_to_offsets,
    hash_texts,
    iter_blocks,
    split_words,
)
from millage.llm.corpus import select_ids_and_texts
from millage.operators.tasks import register_module_by_value
from millage.sources.scratch import checkpoint

register_module_by_value(__name__)

FEATURE_BITS = 22
STEM_LENGTHS = (4, 6)
MAX_EXAMPLES = 20_000
MAX_FEATURE_VALUES = 6_000_000
RIDGE = 1e-3

_MIN_EXAMPLES_PER_FEATURE = 3
_MIN_RELEVANCE = 0.05
_VALUES_PER_BATCH = 2**18
_MAX_ITERATIONS = 150
_LBFGS_HISTORY_SIZE = 8


class OrdinalModel(NamedTuple):
    """A fitted model: ascending ``grades``, a threshold for each but the first, and ``weights`` for ``features``."""

    grades: tuple[int, ...]
    thresholds: tuple[float, ...]
    features: np.ndarray
    weights: np.ndarray

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Score a text on the same scale as the thresholds. The broadcast weights take at most 32 MB."""
        broadcast_weights = spark.sparkContext.broadcast((self.features, self.weights))

        @F.arrow_udf("double")
        def score_texts(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            weights = np.zeros(2**FEATURE_BITS, np.float32)
            weights[broadcast_weights.value[0]] = broadcast_weights.value[1]
            for block in iter_blocks(
                pa.record_batch({"text": texts}) for texts in arrays
            ):
                rows, features, values = extract_hashed_features(block["text"])
                yield pa.array(
                    np.bincount(rows, weights[features] * values, len(block)),
                    pa.float64(),
                )

        return score_texts(F.make_valid_utf8(F.coalesce(text, F.lit(""))))

    def tail_probability(self, score: Column, grade: int) -> Column:
        """Return the probability of ``grade`` or higher, or 1 if the model was fitted on no ratings."""
        rank = sum(model_grade < grade for model_grade in self.grades)
        if not 0 < rank < len(self.grades):
            return F.lit(0.0 if rank else 1.0)
        return 1 / (1 + F.exp(self.thresholds[rank - 1] - score))

    def expected_grade(self, score: Column) -> Column:
        """Return the probability-weighted mean grade, or null if the model was fitted on no ratings."""
        grade_pairs = zip(self.grades, self.grades[1:], strict=False)
        lowest_grade = F.lit(min(self.grades, default=None)).cast("double")
        return sum(
            (
                (high - low) * self.tail_probability(score, high)
                for low, high in grade_pairs
            ),
            lowest_grade,
        )


def fit_ordinal_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_feature_values: int = MAX_FEATURE_VALUES,
    ridge: float = RIDGE,
) -> OrdinalModel:
    """Fit a model on the texts in ``docs``, joined on ``doc_id`` to the integer ``grade`` in ``ratings``.

    Training uses a sample, selected by id hash, of at most ``max_examples`` untruncated texts with at most
    ``max_feature_values`` feature values in total. Ratings with a null id or grade, or no matching document,
    are ignored. Rows are deduplicated, and a text with two grades yields one example per grade. If there is
    only one grade, the model always predicts it.
    """
    sample_key = F.xxhash64("doc_id", "grade").alias("draw")
    labels = ratings.select("doc_id", F.col("grade").cast("int")).dropna().distinct()
    labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi").select(
        "*", sample_key
    )
    texts = select_ids_and_texts(docs).join(
        F.broadcast(labels.orderBy("draw").limit(max_examples)), "doc_id"
    )
    texts = texts.select(F.xxhash64("draw", "text").alias("example"), "grade", "text")
    examples = texts.mapInArrow(
        _featurize_batches,
        "example long, grade int, features array<int>, values array<float>",
    )
    examples = checkpoint(examples.dropDuplicates(["example"]))

    sizes = (
        examples.select("example", F.size("features"))
        .orderBy("example")
        .limit(max_examples)
        .toArrow()
    )
    sampled_ids = (
        sizes[0]
        .to_numpy()[np.cumsum(sizes[1].to_numpy()) <= max_feature_values]
        .tolist()
    )
    sample = examples.filter(F.col("example") <= F.lit(max(sampled_ids, default=None)))
    return _fit(sample.orderBy("example").toArrow(), ridge)


def grade_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``expected_grade``, ``tail_probability`` and a ``kept`` flag for each row.

    A row is kept if its probability of ``min_grade`` or higher is at least ``min_probability``. A text that is null
    or has no words scores zero and is never kept. Texts are never truncated. Rows are scored independently,
    so null and duplicate ids are preserved, and empty input gives empty output.
    """
    has_words = F.coalesce(F.col("text").rlike(r"\S"), F.lit(False)).alias("has_words")
    scored = docs.select(
        "doc_id",
        has_words,
        model.score(docs.sparkSession, F.col("text")).alias("score"),
    )
    tail_prob = model.tail_probability(F.col("score"), min_grade)
    return scored.select(
        "doc_id",
        "score",
        model.expected_grade(F.col("score")).alias("expected_grade"),
        tail_prob.alias("tail_probability"),
        (F.col("has_words") & (tail_prob >= min_probability)).alias("kept"),
    )


def extract_hashed_features(
    texts: pa.StringArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse feature matrix in COO format (row indices, feature indices, values), sorted by row."""
    rows, word_ids, vocab = split_words(texts)
    last_char = pc.utf8_slice_codeunits(vocab, -1)
    case = pc.if_else(
        pc.utf8_is_upper(vocab), "A", pc.if_else(pc.utf8_is_lower(vocab), "a", "Aa")
    )
    # Shapes contain a space, so they cannot be mistaken for words.
    shapes = pc.binary_join_element_wise(
        case, pc.if_else(pc.utf8_is_alnum(last_char), "", last_char), " "
    ).dictionary_encode()
    shape_hashes = hash_texts(shapes.dictionary)[shapes.indices.to_numpy()][word_ids]
    shape_hashes[1:] += (word_ids[1:] == word_ids[:-1]) & (rows[1:] == rows[:-1])

    normalized = normalize_words(vocab)
    feature_groups = [(rows, shape_hashes), (rows, hash_texts(normalized)[word_ids])]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(normalized, 0, length).dictionary_encode()
        has_suffix = (pc.utf8_length(normalized).to_numpy() > length)[word_ids]
        feature_groups.append(
            (
                rows[has_suffix],
                ~hash_texts(stems.dictionary)[stems.indices.to_numpy()][
                    word_ids[has_suffix]
                ],
            )
        )

    keys = [
        group_rows << FEATURE_BITS | hashes.view(np.int64) & 2**FEATURE_BITS - 1
        for group_rows, hashes in feature_groups
    ]
    entries, counts = np.unique(np.concatenate(keys), return_counts=True)
    entry_rows = entries >> FEATURE_BITS
    values = np.sqrt(counts / np.bincount(rows)[entry_rows])
    return (
        entry_rows,
        (entries % 2**FEATURE_BITS).astype(np.int32),
        values.astype(np.float32),
    )


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        rows, features, values = extract_hashed_features(block["text"])
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(block)))
        list_arrays = [
            pa.ListArray.from_arrays(offsets, entries) for entries in (features, values)
        ]
        yield pa.record_batch(
            [block["example"], block["grade"], *list_arrays],
            ["example", "grade", "features", "values"],
        )


class _SparseBatch(NamedTuple):
    """A batch of sparse matrix rows, with each row's grade rank and number of non-zero entries."""

    ranks: np.ndarray
    sizes: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def _fit(sample: pa.Table, ridge: float) -> OrdinalModel:
    grades, ranks = np.unique(sample["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return OrdinalModel(
            tuple(grades.tolist()), (), np.empty(0, np.int32), np.empty(0, np.float32)
        )
    features, batches = _select_frequent_features(sample, grades)
    relevance = _relevance(batches, len(features), len(grades))
    n_thresholds = len(grades) - 1
    batch_ends = np.cumsum([len(batch.ranks) for batch in batches])

    def unpack_thresholds(point: np.ndarray) -> np.ndarray:
        # Parameterize each threshold after the first as a positive increment to keep them ordered.
        return np.cumsum([point[0], *np.exp(point[1:n_thresholds])])

    def loss_and_gradient(point: np.ndarray) -> tuple[float, np.ndarray]:
        weights = point[n_thresholds:] * relevance
        bounds = np.concatenate([[-np.inf], unpack_thresholds(point), [np.inf]])
        scores = np.concatenate(
            [
                _row_sums(weights.take(batch.columns) * batch.values, batch.sizes)
                for batch in batches
            ]
        )
        low = bounds[ranks] - scores
        high = bounds[ranks + 1] - scores
        # Compute log(sigmoid(high) - sigmoid(low)) in a form that is numerically stable in the tails.
        log_probs = (
            -np.logaddexp(0, low)
            - np.logaddexp(0, -high)
            + np.log(-np.expm1(low - high))
        )

        grad_width = 1 / np.expm1(high - low)
        grad_low = _sigmoid(low) + grad_width
        grad_high = -_sigmoid(-high) - grad_width
        grad_thresholds = (
            np.bincount(ranks, grad_low)[1:] + np.bincount(ranks, grad_high)[:-1]
        )
        grad_increments = np.cumsum(grad_thresholds[::-1])[::-1] * [
            1,
            *np.exp(point[1:n_thresholds]),
        ]
        grad_weights = np.zeros(len(features))
        for batch, grad_scores in zip(
            batches, np.split(-grad_low - grad_high, batch_ends), strict=False
        ):
            np.add.at(
                grad_weights,
                batch.columns,
                np.repeat(grad_scores, batch.sizes) * batch.values,
            )
        gradient = np.concatenate(
            [grad_increments, grad_weights * relevance + ridge * point[n_thresholds:]]
        )
        return (
            ridge / 2 * point[n_thresholds:] @ point[n_thresholds:] - log_probs.sum(),
            gradient,
        )

    solution = _minimize(loss_and_gradient, np.zeros(n_thresholds + len(features)))
    thresholds = tuple(unpack_thresholds(solution).tolist())
    return OrdinalModel(
        tuple(grades.tolist()),
        thresholds,
        features,
        (solution[n_thresholds:] * relevance).astype(np.float32),
    )


def _select_frequent_features(
    sample: pa.Table, grades: np.ndarray
) -> tuple[np.ndarray, list[_SparseBatch]]:
    """Return the frequent features and the sample restricted to them, batched to keep temporary arrays small."""
    doc_freq = np.zeros(2**FEATURE_BITS, np.int32)
    for chunk in sample["features"].chunks:
        np.add.at(doc_freq, chunk.flatten().to_numpy(), np.int32(1))
    is_frequent = doc_freq >= _MIN_EXAMPLES_PER_FEATURE
    hash_to_column = np.cumsum(is_frequent, dtype=np.int32) - 1
    batches = []
    for block in iter_blocks(sample.to_batches(), "features", _VALUES_PER_BATCH):
        hashes, values = (
            block[name].flatten().to_numpy() for name in ("features", "values")
        )
        mask = is_frequent[hashes]
        sizes = np.bincount(
            block["features"].value_parent_indices().to_numpy()[mask],
            minlength=len(block),
        )
        batches.append(
            _SparseBatch(
                np.searchsorted(grades, block["grade"]),
                sizes,
                hash_to_column[hashes[mask]],
                values[mask],
            )
        )
    return np.flatnonzero(is_frequent).astype(np.int32), batches


def _relevance(parts: list[_SparseBatch], n_features: int, n_grades: int) -> np.ndarray:
    """Return the lower confidence bound of each feature's one-vs-rest log-count ratio, maximized over grades.

    Scaling features by this reduces the ridge penalty on discriminative ones, so that a few toxic words are not
    outweighed by thousands of neutral ones (based on Wang and Manning, "Baselines and bigrams", 2012).
    """
    grade_counts = np.zeros((n_features, n_grades), np.int32)
    for batch in parts:
        np.add.at(
            grade_counts,
            (batch.columns, np.repeat(batch.ranks, batch.sizes)),
            np.int32(1),
        )
    rest_counts = grade_counts.sum(axis=1, keepdims=True) - grade_counts
    log_ratios = np.log((grade_counts + 1) / (grade_counts.sum(axis=0) + 1)) - np.log(
        (rest_counts + 1) / (rest_counts.sum(axis=0) + 1)
    )
    standard_error = np.sqrt(1 / (grade_counts + 1) + 1 / (rest_counts + 1))
    return np.maximum((log_ratios - 2 * standard_error).max(axis=1), _MIN_RELEVANCE)


def _row_sums(entries: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.add.reduceat(np.append(entries, 0), lengths_to_offsets(sizes)[:-1]) * (
        sizes > 0
    )


def _minimize(
    function: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimize ``function`` using L-BFGS with a backtracking line search."""
    loss, gradient = function(point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step = step - alphas[-1] * delta_grad
        if history:
            step *= history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
        else:
            step /= max(1, np.linalg.norm(step))
        for delta_x, delta_grad in history:
            step += (
                alphas.pop() - delta_grad @ step / (delta_x @ delta_grad)
            ) * delta_x

        with np.errstate(all="ignore"):
            while (
                not (trial := function(point + step))[0]
                <= loss + 1e-4 * gradient @ step
            ):
                step /= 2
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        point, improvement, (loss, gradient) = point + step, loss - trial[0], trial
        if improvement <= 1e-5 * loss:
            break
    return point


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))
