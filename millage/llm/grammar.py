"""Re-Pair compression of one shard of token ids (Larsson and Moffat, "Off-line dictionary-based compression", 2000).

Frequent pairs of adjacent symbols are repeatedly replaced with new symbols. Each pass processes all pairs
that meet a decreasing frequency threshold. When two occurrences overlap, the more frequent pair takes
priority, as it would in sequential replacement. Each rule stores its expanded length, so any range
can be decoded without expanding the rest.
"""

from __future__ import annotations

import struct
from typing import NamedTuple

import numpy as np

from millage.llm.blocks import lengths_to_offsets
from millage.operators.tasks import register_module_by_value

register_module_by_value(__name__)

# A rule is the size of four 16-bit symbols, so it must replace more than four pairs to save space.
MIN_PAIR_COUNT = 5

_COUNT_STEP = 8
_MIN_PASS_GAIN = 0.02
_SLOTS_PER_PAIR = 64
_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_MAGIC = b"RPR1"
_HEADER = "<4sIIII"


class Grammar(NamedTuple):
    """A Re-Pair grammar. Symbol ``s`` is either the token id ``alphabet[s]`` or the rule ``s - len(alphabet)``."""

    alphabet: np.ndarray
    rules: np.ndarray
    rule_lengths: np.ndarray
    sequence: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize as ``RPR1``, bytes per symbol, the alphabet, rule and sequence sizes, and the four arrays.

        All values are little-endian, and non-symbol values are unsigned 32-bit integers.
        """
        sizes = (
            self.sequence.itemsize,
            len(self.alphabet),
            len(self.rules),
            len(self.sequence),
        )
        return struct.pack(_HEADER, _MAGIC, *sizes) + b"".join(
            array.tobytes() for array in self
        )

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode token ids from ``start`` to ``stop`` (exclusive), expanding only rules that overlap that range."""
        n_terminals = len(self.alphabet)
        lengths = np.concatenate([np.ones(n_terminals, np.int64), self.rule_lengths])
        offsets = lengths_to_offsets(lengths.take(self.sequence))
        n_tokens = int(offsets[-1])
        start = max(start, 0)
        stop = n_tokens if stop is None else min(stop, n_tokens)
        token_ids = np.empty(max(stop - start, 0), self.alphabet.dtype)

        left_children, right_children = np.ascontiguousarray(self.rules.T)
        symbols = self.sequence
        positions = offsets[:-1] - start
        while len(token_ids) and len(symbols):
            if len(token_ids) < n_tokens:
                in_range = (positions < len(token_ids)) & (
                    positions + lengths.take(symbols) > 0
                )
                symbols = symbols[in_range]
                positions = positions[in_range]
            # Nonterminals write a placeholder that is later overwritten by their first token id.
            token_ids[np.maximum(positions, 0)] = self.alphabet.take(
                symbols, mode="clip"
            )
            nonterminal_indices = np.flatnonzero(symbols >= n_terminals)
            rule_ids = symbols.take(nonterminal_indices) - n_terminals
            positions = positions.take(nonterminal_indices)
            left_symbols = left_children.take(rule_ids)
            symbols = np.concatenate([left_symbols, right_children.take(rule_ids)])
            positions = np.concatenate(
                [positions, positions + lengths.take(left_symbols)]
            )
        return token_ids


def read_grammar(data: bytes) -> Grammar:
    """Deserialize a grammar written by ``Grammar.to_bytes``."""
    magic, width, n_terminals, n_rules, n_symbols = struct.unpack_from(_HEADER, data)
    if magic != _MAGIC:
        raise ValueError("not a Re-Pair shard")
    arrays, offset = [], struct.calcsize(_HEADER)
    for dtype, count in (
        ("<u4", n_terminals),
        (f"<u{width}", 2 * n_rules),
        ("<u4", n_rules),
        (f"<u{width}", n_symbols),
    ):
        arrays.append(np.frombuffer(data, dtype, count, offset))
        offset += arrays[-1].nbytes
    return Grammar(arrays[0], arrays[1].reshape(-1, 2), arrays[2], arrays[3])


def compress(token_ids: np.ndarray, min_count: int = MIN_PAIR_COUNT) -> Grammar:
    """Build rules until pair counts fall below ``min_count``, gains are negligible or symbol ids are exhausted."""
    is_present = np.bincount(token_ids) > 0
    alphabet = np.flatnonzero(is_present).astype("<u4")
    symbol_dtype = np.dtype("<u2" if len(alphabet) <= 2**15 else "<u4")
    pair_dtype = np.dtype(f"<u{2 * symbol_dtype.itemsize}")
    sequence = (np.cumsum(is_present) - 1).astype(symbol_dtype).take(token_ids)
    rules = np.empty(0, pair_dtype)
    lengths = np.ones(len(alphabet), "<u4")

    threshold = len(sequence)
    while len(sequence) > 1 and (
        n_free_symbols := np.iinfo(symbol_dtype).max + 1 - len(lengths)
    ):
        # Encode each pair by reading two adjacent symbols as one double-width integer.
        pairs = np.ndarray(
            len(sequence) - 1, pair_dtype, sequence, strides=symbol_dtype.itemsize
        ).copy()
        unique_pairs, counts = np.unique(pairs, return_counts=True)
        threshold = max(min_count, min(threshold, counts.max()) // _COUNT_STEP)
        frequent = np.flatnonzero(counts >= threshold)
        candidates = unique_pairs[
            frequent[np.argsort(-counts[frequent], kind="stable")[:n_free_symbols]]
        ]
        positions, candidate_ids = _find_disjoint_occurrences(pairs, candidates)

        rule_ids = _lookup_indices(candidates, rules)
        is_new = (rule_ids == len(rules)) & (
            np.bincount(candidate_ids, minlength=len(candidates)) >= min_count
        )
        to_replace = np.flatnonzero(
            (is_new | (rule_ids < len(rules))).take(candidate_ids)
        )
        rule_ids = np.where(is_new, len(rules) + np.cumsum(is_new) - 1, rule_ids)
        rules = np.concatenate([rules, candidates[is_new]])
        lengths = np.concatenate(
            [
                lengths,
                lengths[candidates[is_new].view(symbol_dtype).reshape(-1, 2)].sum(
                    1, dtype="<u4"
                ),
            ]
        )

        positions = positions.take(to_replace)
        sequence[positions] = (
            (len(alphabet) + rule_ids)
            .astype(symbol_dtype)
            .take(candidate_ids.take(to_replace))
        )
        sequence = _drop_positions(sequence, positions + 1)
        if threshold == min_count and len(positions) <= _MIN_PASS_GAIN * len(sequence):
            break
    return Grammar(
        alphabet,
        rules.view(symbol_dtype).reshape(-1, 2),
        lengths[len(alphabet) :],
        sequence,
    )


def _find_disjoint_occurrences(
    pairs: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and candidate indices of occurrences that no higher-priority pair overlaps.

    ``candidates`` must be sorted by descending priority.
    """
    ranks = np.pad(
        _lookup_indices(pairs, candidates), 1, constant_values=len(candidates)
    )
    # In a run of one repeated symbol, identical pairs overlap, so skip every second pair.
    repeats = np.flatnonzero(pairs[1:] == pairs[:-1]) + 1
    run_starts = np.maximum.accumulate(
        np.where(np.diff(repeats, prepend=-1) > 1, repeats - 1, 0)
    )
    ranks[repeats[(repeats - run_starts) % 2 == 1] + 1] = len(candidates)
    positions = np.flatnonzero((ranks[1:-1] < ranks[:-2]) & (ranks[1:-1] < ranks[2:]))
    return positions, ranks.take(positions + 1)


def _lookup_indices(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Return each pair's index in ``table``, or ``len(table)`` if it is not found.

    On a hash collision only the first entry is found; the others are deferred to a later pass.
    """
    key_bits = 8 * table.itemsize
    slot_bits = (_SLOTS_PER_PAIR * len(table) + 1).bit_length()
    multiplier = table.dtype.type(_GOLDEN_RATIO >> (64 - key_bits))
    index = np.full(2**slot_bits, len(table), np.min_scalar_type(len(table)))
    index[(table * multiplier >> (key_bits - slot_bits))[::-1]] = np.arange(len(table))[
        ::-1
    ]
    positions = index.take(
        (values * multiplier >> (key_bits - slot_bits)).astype(np.intp)
    )
    return np.maximum(
        positions,
        (np.pad(table, (0, 1)).take(positions) != values)
        * index.dtype.type(len(table)),
    )


def _drop_positions(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
    keep_mask = np.ones(len(values), bool)
    keep_mask[positions] = False
    return values.take(np.flatnonzero(keep_mask))
