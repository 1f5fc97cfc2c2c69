"""Compute word probabilities under a unigram subword model, marginalized over all segmentations.

A word's lattice has a node after each UTF-8 byte and an edge for each matching vocabulary piece
(Kudo, "Subword regularization", 2018). If no piece spans a node, every path passes through it, so the
lattice splits into independent segments whose probabilities multiply. Segments from many words are
processed together, one byte offset at a time, so even text without spaces needs few iterations.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from millage.llm.blocks import flatten_bytes
from millage.operators.tasks import register_module_by_value

register_module_by_value(__name__)

# Words are encoded with a leading space. The end-of-text token is the empty word, encoded as a newline.
END_WORD = ""

_MIN_BYTE_PENALTY = 10.0


class Vocabulary(NamedTuple):
    """Subword pieces and their natural-log probabilities, with a trie of the reversed pieces.

    Edge ``i`` has the key ``parent * 256 + byte`` and leads to node ``i + 1``, whose piece is ``edge_pieces[i]`` or -1.
    """

    pieces: list[bytes]
    log_probs: np.ndarray
    edge_keys: np.ndarray
    edge_pieces: np.ndarray


def make_vocabulary(scores: Mapping[bytes, float]) -> Vocabulary:
    """Normalize log scores into a vocabulary. Missing single bytes get a low score so any word can be segmented."""
    fallback_score = min(scores.values()) - _MIN_BYTE_PENALTY
    scores = {bytes([byte]): fallback_score for byte in range(256)} | dict(scores)
    nodes: dict[int, int] = {}
    piece_id_by_node = {}
    for piece_id, piece in enumerate(scores):
        node = 0
        for byte in reversed(piece):
            node = nodes.setdefault(node * 256 + byte, len(nodes) + 1)
        piece_id_by_node[node] = piece_id
    log_probs = np.array(list(scores.values()))
    edge_pieces = np.array(
        [piece_id_by_node.get(node, -1) for node in nodes.values()], np.int32
    )
    return Vocabulary(
        list(scores),
        log_probs - np.logaddexp.reduce(log_probs),
        np.array(list(nodes)),
        edge_pieces,
    )


def read_vocabulary(path: str) -> Vocabulary:
    """Load the pieces and scores of a SentencePiece model.

    Unigram scores are log probabilities. BPE scores are integers that only rank the pieces, so they are
    converted to probabilities using Zipf's law. Fallback bytes get the lowest probability.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        piece_id
        for piece_id in range(model.vocab_size())
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = np.array([model.get_score(piece_id) for piece_id in ids])
    if np.array_equal(scores, scores.round()):
        scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
    pieces = [
        model.id_to_piece(piece_id).replace("▁", " ").encode() for piece_id in ids
    ]
    return make_vocabulary(dict(zip(pieces, scores.tolist(), strict=True)))


class Lattices:
    """Segmentation lattices for a batch of words. The forward pass runs on construction."""

    def __init__(self, words: pa.StringArray, vocabulary: Vocabulary) -> None:
        encoded_words = pc.if_else(
            pc.equal(words, END_WORD), "\n", pc.utf8_replace_slice(words, 0, 0, " ")
        )
        data, word_offsets = flatten_bytes(encoded_words)
        matches = list(_iter_piece_matches(data, word_offsets, vocabulary))
        segment_starts = _find_split_points(matches, len(data))
        self._word_of = np.searchsorted(word_offsets, segment_starts, side="right") - 1
        self._lengths = np.diff(segment_starts, append=len(data))
        # Each segment has its own start node, followed by one node per byte.
        self._starts = segment_starts + np.arange(len(segment_starts))
        byte_to_node = np.delete(
            np.arange(len(data) + len(segment_starts)), self._starts
        )
        self._ending = np.full(
            (len(data) + len(segment_starts), len(matches)), -1, np.int32
        )
        for column, (ends, pieces) in enumerate(matches):
            self._ending[byte_to_node[ends], column] = pieces
        # Piece ID -1 (no match) indexes the trailing -inf sentinel.
        self._scores = np.append(vocabulary.log_probs, -np.inf)
        self._forward = np.zeros(len(self._ending))
        for nodes, sources, pieces in self._steps(range(1, self._lengths.max() + 1)):
            path_scores = self._forward[sources] + self._scores[pieces]
            max_scores = path_scores.max(axis=0)
            self._forward[nodes] = max_scores + np.log(
                np.exp(path_scores - max_scores).sum(axis=0)
            )

    def log_probs(self) -> np.ndarray:
        """Return the natural-log probability of each word."""
        return np.bincount(self._word_of, self._forward[self._starts + self._lengths])

    def expected_uses(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, weighting the words by ``word_counts``."""
        node_counts = np.zeros(len(self._forward))
        edge_counts = np.zeros(self._ending.shape)
        node_counts[self._starts + self._lengths] = word_counts[self._word_of]
        for nodes, sources, pieces in self._steps(range(self._lengths.max(), 0, -1)):
            counts = node_counts[nodes] * np.exp(
                self._forward[sources] + self._scores[pieces] - self._forward[nodes]
            )
            node_counts[sources] += counts
            edge_counts[nodes, : len(counts)] = counts.T
        has_edge = self._ending >= 0
        return np.bincount(
            self._ending[has_edge], edge_counts[has_edge], len(self._scores) - 1
        )

    def _steps(
        self, offsets: range
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the nodes at each segment offset, with their incoming edges' sources and piece IDs by piece length."""
        length_order = np.argsort(self._lengths, kind="stable")
        lengths = self._lengths[length_order]
        starts = self._starts[length_order]
        piece_lengths = np.arange(1, self._ending.shape[1] + 1)[:, None]
        for offset in offsets:
            nodes = starts[np.searchsorted(lengths, offset) :] + offset
            yield nodes, nodes - piece_lengths[:offset], np.ascontiguousarray(
                self._ending[nodes, :offset].T
            )


def _iter_piece_matches(
    data: np.ndarray, word_offsets: np.ndarray, vocabulary: Vocabulary
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the end positions and piece IDs of matches within words, for each piece length starting at 1."""
    edge_keys = pa.array(vocabulary.edge_keys)
    ends = np.arange(len(data))
    nodes = np.zeros(len(data), np.int64)
    within_word = np.ones(len(data), bool)
    within_word[word_offsets[:-1]] = False
    starts = ends
    while len(ends):
        edges = (
            pc.index_in(nodes * 256 + data[starts], edge_keys).fill_null(-1).to_numpy()
        )
        pieces = np.where(edges >= 0, vocabulary.edge_pieces[edges], -1)
        matched = np.flatnonzero(pieces >= 0)
        yield ends[matched], pieces[matched]
        active = np.flatnonzero((edges >= 0) & within_word[starts])
        ends = ends[active]
        starts = starts[active] - 1
        nodes = edges[active].astype(np.int64) + 1


def _find_split_points(
    matches: list[tuple[np.ndarray, ...]], num_bytes: int
) -> np.ndarray:
    """Return the segment start positions, i.e. the byte boundaries that no piece spans."""
    min_starts = np.arange(num_bytes)
    for lookback, (ends, _) in enumerate(matches):
        min_starts[ends] = ends - lookback
    return np.flatnonzero(
        np.minimum.accumulate(min_starts[::-1])[::-1] == np.arange(num_bytes)
    )
