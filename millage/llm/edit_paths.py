"""Find minimum-cost paths through a conversation's edit graph, vectorized over segments of turns.

A node pairs a position between two turns with a state of the pattern ``(system? (user assistant)+)?``.
Dynamic programming computes each node's remaining cost, and an arc is optimal if it lies on a minimum-cost
path from its node. To break ties, optimal arcs are ranked by the first 1, 2, 4, ... letters of the
lexicographically smallest audit string starting with them, using prefix doubling (Manber and Myers,
"Suffix arrays", 1993). Each arc also stores a jump pointer to the node where that prefix ends, and these
pointers are used to reconstruct the selected path.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from millage.operators.tasks import register_module_by_value

register_module_by_value(__name__)

START, INSTRUCTED, ASKED, ANSWERED = range(STATES := 4)

# Edit codes in alphabetical order. The empty code ends an audit string and sorts before any letter.
EDITS = ("", "D", "I", "K", "R")
STOP, DELETE, INSERT, KEEP, REROLE = range(len(EDITS))
DELETE_COST = 3
INSERT_COST = 2
REROLE_COST = 2
TRUNCATION_COST = 1

# A turn's kind is its role, plus TRUNCATED if truncated. ENDING terminates a conversation and _BORDER a segment.
OTHER, SYSTEM, USER, ASSISTANT, TRUNCATED = range(5)
UNUSABLE, ENDING, _BORDER = range(2 * TRUNCATED, 2 * TRUNCATED + 3)

_ROLE_TRANSITIONS = {
    (START, SYSTEM): INSTRUCTED,
    (START, USER): ASKED,
    (INSTRUCTED, USER): ASKED,
    (ASKED, ASSISTANT): ANSWERED,
    (ANSWERED, USER): ASKED,
}


class EditPaths(NamedTuple):
    """Ordered edits for all segments, stored as parallel arrays.

    Each ``edit`` has a segment index (``stretch``), the ``turn`` in that segment at or before which it applies,
    the resulting ``state``, and its ``cost``.
    """

    stretch: np.ndarray
    turn: np.ndarray
    edit: np.ndarray
    state: np.ndarray
    cost: np.ndarray


def compute_transition_costs(segments: pa.ListArray) -> np.ndarray:
    """Return the minimum cost from every entry state to every exit state for each segment of turn kinds."""
    layers, starts, boundaries = _build_layers(segments)
    exit_costs = np.where(np.eye(STATES, dtype=bool), 0, np.inf)
    return np.stack(
        [
            _compute_remaining_costs(layers, boundaries, costs)[starts]
            for costs in exit_costs
        ],
        axis=2,
    )


def find_min_cost_paths(
    segments: pa.ListArray, entry_states: np.ndarray, exit_costs: np.ndarray
) -> EditPaths:
    """Find each segment's minimum-cost path from its entry state, breaking ties by the smallest audit string.

    For each segment, ``exit_costs`` holds the cost of the rest of the conversation from each exit state.
    """
    layers, starts, boundaries = _build_layers(segments)
    remaining_costs = _compute_remaining_costs(layers, boundaries, exit_costs).ravel()
    arc_costs = _PRICES[layers].reshape(-1, len(EDITS))
    heads = (_HEADS[layers] + STATES * np.arange(len(layers))[:, None, None]).reshape(
        -1, len(EDITS)
    )
    tails, edits = np.nonzero(
        arc_costs + remaining_costs[heads] == remaining_costs[:, None]
    )
    is_boundary = np.repeat(layers == _BORDER, STATES)
    best_arcs, jumps = rank_by_doubling(tails, edits, heads[tails, edits], is_boundary)

    nodes = starts * STATES + entry_states
    segment_ids = np.arange(len(starts))
    steps = np.zeros(len(starts), np.int64)
    for level, jump in enumerate(jumps):
        in_bounds = ~is_boundary[jump[nodes]]
        segment_ids = np.append(segment_ids, segment_ids[in_bounds])
        steps = np.append(steps, steps[in_bounds] + 2**level)
        nodes = np.append(nodes, jump[nodes[in_bounds]])
    sort_order = np.lexsort((steps, segment_ids))
    sort_order = sort_order[edits[best_arcs[nodes[sort_order]]] != STOP]
    nodes = nodes[sort_order]
    segment_ids = segment_ids[sort_order]
    edit = edits[best_arcs[nodes]]
    cost = arc_costs[nodes, edit].astype(np.int64)
    return EditPaths(
        segment_ids,
        nodes // STATES - starts[segment_ids],
        edit,
        heads[nodes, edit] % STATES,
        cost,
    )


def rank_by_doubling(
    tails: np.ndarray, labels: np.ndarray, heads: np.ndarray, is_final: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the first arc of each node's lexicographically smallest path, and jump tables for 1, 2, 4, ... steps.

    Arcs must be sorted by tail. Every node needs at least one outgoing arc and no two with the same label, so equal
    ranks at a node imply equal pointers. A final node has only a self-loop with the smallest label.
    """
    first_arcs = np.searchsorted(tails, np.arange(len(is_final)))
    ranks, pointers, jumps = labels, heads, []
    while True:
        best_arcs = np.minimum.reduceat(
            ranks * len(ranks) + np.arange(len(ranks)), first_arcs
        ) % len(ranks)
        jumps.append(pointers[best_arcs])
        if is_final[pointers].all():
            return best_arcs, jumps
        next_arcs = best_arcs[pointers]
        _, ranks = np.unique(
            ranks * (ranks.max() + 1) + ranks[next_arcs], return_inverse=True
        )
        pointers = pointers[next_arcs]


def _build_layers(segments: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return flattened turn kinds with ``_BORDER`` after each segment, plus segment start and boundary indices."""
    lengths = segments.value_lengths().to_numpy()
    layers = np.insert(segments.flatten().to_numpy(), np.cumsum(lengths), _BORDER)
    boundaries = np.flatnonzero(layers == _BORDER)
    return layers, boundaries - lengths, boundaries


def _compute_remaining_costs(
    layers: np.ndarray, boundaries: np.ndarray, exit_costs: np.ndarray
) -> np.ndarray:
    costs = np.full((len(layers), STATES), np.inf)
    costs[boundaries] = exit_costs
    current = boundaries - 1
    while len(current := current[layers[current] != _BORDER]):
        arc_costs = _PRICES[layers[current]]
        heads = _HEADS[layers[current]] + STATES * current[:, None, None]
        # Three relaxation passes suffice: insertions stay within a layer, and a third in a row would form a cycle.
        for _ in range(3):
            costs[current] = (arc_costs + costs.take(heads)).min(axis=2)
        current = current - 1
    return costs


def _get_outgoing_arcs(kind: int, state: int) -> dict[int, tuple[int, int]]:
    """Map each edit allowed at a node to its cost and head. Heads are offsets from the start of the node's layer."""
    if kind == _BORDER:
        return {STOP: (0, state)}
    next_state = ANSWERED if state == ASKED else ASKED
    arcs = {INSERT: (INSERT_COST, next_state)}
    if kind == ENDING:
        return arcs | (
            {STOP: (0, STATES + state)} if state in (START, ANSWERED) else {}
        )
    arcs[DELETE] = (DELETE_COST, STATES + state)
    if kind != UNUSABLE:
        truncated, role = divmod(kind, TRUNCATED)
        arcs[REROLE] = (REROLE_COST + truncated * TRUNCATION_COST, STATES + next_state)
        if (state, role) in _ROLE_TRANSITIONS:
            arcs[KEEP] = (
                truncated * TRUNCATION_COST,
                STATES + _ROLE_TRANSITIONS[state, role],
            )
    return arcs


def _build_arc_tables() -> tuple[np.ndarray, np.ndarray]:
    arc_costs = np.full((_BORDER + 1, STATES, len(EDITS)), np.inf)
    heads = np.zeros(arc_costs.shape, np.int64)
    for kind, state in np.ndindex(arc_costs.shape[:2]):
        for edit, arc in _get_outgoing_arcs(kind, state).items():
            arc_costs[kind, state, edit], heads[kind, state, edit] = arc
    return arc_costs, heads


_PRICES, _HEADS = _build_arc_tables()
