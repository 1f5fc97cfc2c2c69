"""Find word pairs at edit distance 1 by composing an acceptor, a single-edit transducer and the same acceptor.

The transducer copies a prefix, deletes one character or substitutes a greater one, then copies the suffix. In a run
of repeated characters it deletes only the last. Each pair is therefore matched in one direction and by one path.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from operator import itemgetter
from os.path import commonprefix

from millage.operators.tasks import register_module_by_value

register_module_by_value(__name__)

# Every word ends with an empty-label arc to the single accepting state.
END, ACCEPT = "", 0

# Transducer states. Immediately after a deletion, the state is the deleted character.
MAY_EDIT, MUST_EDIT, EDITED = range(3)

# Each state's outgoing arcs, keyed by label. Arcs lead to lower state IDs, and the last state is the initial one.
Acceptor = list[dict[str, int]]
# A composed state is (input state, transducer state, output state); an arc is (input label, output label, target).
State = tuple[int, int | str, int]
Arc = tuple[str, str, State]


def build_minimal_acceptor(words: Iterable[str]) -> Acceptor:
    """Build the minimal deterministic acceptor for the words.

    With sorted input, a state is complete once the next word diverges before it, and is then merged with any
    equivalent state (Daciuk, Mihov, Watson and Watson, "Incremental construction of minimal acyclic finite-state
    automata", 2000).
    """
    state_ids: dict[tuple, int] = {(): ACCEPT}
    path: Acceptor = [{}]
    for word, next_word in itertools.pairwise([*sorted(words), ""]):
        path.extend({} for _ in range(len(word) + 1 - len(path)))
        path[-1][END] = ACCEPT
        for label in reversed(word[len(commonprefix((word, next_word))) :]):
            signature = tuple(path.pop().items())
            path[-1][label] = state_ids.setdefault(signature, len(state_ids))
    return [*map(dict, state_ids), *path]


def compose(acceptor: Acceptor, initial: State) -> dict[State, list[Arc]]:
    """Build the composition, trimmed to the states and arcs on a path from ``initial`` to the accepting state."""
    reachable, stack = {}, [initial]
    while stack:
        if (state := stack.pop()) not in reachable:
            reachable[state] = _get_outgoing_arcs(acceptor, *state)
            stack.extend(map(itemgetter(2), reachable[state]))
    trimmed: dict[State, list[Arc]] = {(ACCEPT, EDITED, ACCEPT): []}
    for state in sorted(reachable, key=itemgetter(0)):
        if arcs := [arc for arc in reachable[state] if arc[2] in trimmed]:
            trimmed[state] = arcs
    return trimmed


def iter_accepted_pairs(
    acceptor: Acceptor, transducer_state: int = MAY_EDIT
) -> Iterator[tuple[str, str]]:
    """Yield each word pair at edit distance 1 once. ``MUST_EDIT`` yields only pairs whose first characters differ."""
    initial = (len(acceptor) - 1, transducer_state, len(acceptor) - 1)
    composition = compose(acceptor, initial)
    input_labels, output_labels = [], []
    stack = [(0, *arc) for arc in composition.get(initial, ())]
    while stack:
        depth, input_label, output_label, state = stack.pop()
        input_labels[depth:], output_labels[depth:] = [input_label], [output_label]
        if state[0] == ACCEPT:
            yield "".join(input_labels), "".join(output_labels)
        stack.extend([(depth + 1, *arc) for arc in composition[state]])


def _get_outgoing_arcs(
    acceptor: Acceptor, input_state: int, transducer_state: int | str, output_state: int
) -> list[Arc]:
    input_arcs = acceptor[input_state]
    output_arcs = acceptor[output_state]
    if transducer_state not in (MAY_EDIT, MUST_EDIT):
        return [
            (a, a, (input_arcs[a], EDITED, output_arcs[a]))
            for a in input_arcs.keys() & output_arcs.keys()
            if a != transducer_state
        ]
    # Before the edit, both acceptors have consumed the same prefix and are in the same state.
    labels = [label for label in input_arcs if label != END]
    arcs: list[Arc] = [(a, "", (input_arcs[a], a, output_state)) for a in labels]
    arcs += [
        (a, b, (input_arcs[a], EDITED, output_arcs[b]))
        for a, b in itertools.combinations(labels, 2)
    ]
    if transducer_state == MAY_EDIT:
        arcs += [(a, a, (input_arcs[a], MAY_EDIT, output_arcs[a])) for a in labels]
    return arcs
