"""Probabilistic automata inferred from example strings by ALERGIA (Carrasco and Oncina, 1994)."""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

from tillcast.llm.arrays import PackedSequences, strings_to_buffers

# Characters that tend to co-occur in string formats. Smoothing spreads a state's counts within each class.
CHAR_CLASSES = [
    "0123456789",
    "abcdef",
    "ghijklmnopqrstuvwxyz",
    "ABCDEF",
    "GHIJKLMNOPQRSTUVWXYZ",
    "+/",
    "_-",
    ".",
    "=",
]
ALPHABET = "".join(CHAR_CLASSES)
OTHER, END = len(ALPHABET), len(ALPHABET) + 1
BYTE_TO_SYMBOL = np.array(
    [
        ALPHABET.index(chr(byte)) if chr(byte) in ALPHABET else OTHER
        for byte in range(256)
    ],
    np.uint8,
)
UNSEEN_PSEUDOCOUNT = 0.05


@dataclass(eq=False, slots=True)
class _State:
    """An automaton state with its outgoing symbol counts (including ``END``) and transitions."""

    counts: Counter = field(default_factory=Counter)
    children: dict[int, "_State"] = field(default_factory=dict)
    visits: int = 0


@dataclass(frozen=True)
class Automaton:
    """Transition tables giving the next state and cost in bits per state and symbol. The initial state is 0."""

    targets: np.ndarray
    bits: np.ndarray


def infer_automaton(examples: Iterable[str], significance: float = 1e-3) -> Automaton:
    """Build a prefix tree from the examples and merge states with compatible suffix distributions.

    Uses red-blue state merging: the most visited blue (frontier) state is merged into the best-fitting
    red (retained) state that passes the Hoeffding test at ``significance``, or is promoted to red.
    """
    bound_scale = math.sqrt(math.log(2 / significance) / 2)
    red_states = {_build_prefix_tree(examples): 0}
    while frontier := [
        (child, parent, symbol)
        for parent in red_states
        for symbol, child in parent.children.items()
        if child not in red_states
    ]:
        candidate, parent, symbol = max(frontier, key=lambda entry: entry[0].visits)
        compatible_states = [
            state
            for state in red_states
            if _are_compatible(state, candidate, bound_scale)
        ]
        if compatible_states:
            parent.children[symbol] = max(
                compatible_states,
                key=lambda state: _merge_log_likelihood(state, candidate),
            )
            _fold_subtree(parent.children[symbol], candidate)
        else:
            red_states[candidate] = len(red_states)
    return _build_smoothed_automaton(red_states)


def code_lengths(automata: Sequence[Automaton], strings: pa.Array) -> np.ndarray:
    """Return the negative log2 probability of each string (rows) under each automaton (columns)."""
    state_offsets = np.cumsum(
        [0, *(len(automaton.targets) for automaton in automata[:-1])]
    )
    targets = np.concatenate(
        [a.targets + offset for a, offset in zip(automata, state_offsets)]
    ).ravel() * (END + 1)
    bits = np.concatenate([automaton.bits for automaton in automata]).ravel()
    data, offsets = strings_to_buffers(strings)
    sequences = PackedSequences(offsets)
    symbols = sequences.pack(BYTE_TO_SYMBOL[data])
    states = np.repeat(state_offsets[:, None] * (END + 1), len(strings), axis=1)
    lengths = np.zeros(states.shape)
    for start, end in sequences.steps():
        transitions = states[:, : end - start] + symbols[start:end]
        lengths[:, : end - start] += bits[transitions]
        states[:, : end - start] = targets[transitions]
    return (lengths + bits[states + END]).T[sequences.lane_of]


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for symbol in [*BYTE_TO_SYMBOL[list(example.encode())].tolist(), END]:
            state.counts[symbol] += 1
            state.visits += 1
            if symbol != END:
                state = state.children.get(symbol) or state.children.setdefault(
                    symbol, _State()
                )
    return root


def _are_compatible(target: _State, candidate: _State, bound_scale: float) -> bool:
    """Check that two states and their matching descendants have symbol frequencies within the Hoeffding bound."""
    stack = [(target, candidate)]
    while stack:
        left, right = stack.pop()
        bound = bound_scale * (left.visits**-0.5 + right.visits**-0.5)
        if bound < 1:
            symbols = left.counts.keys() | right.counts.keys()
            if any(
                abs(left.counts[s] / left.visits - right.counts[s] / right.visits)
                > bound
                for s in symbols
            ):
                return False
            stack += [
                (left.children[s], child)
                for s, child in right.children.items()
                if s in left.children
            ]
    return True


def _merge_log_likelihood(target: _State, candidate: _State) -> float:
    """Return the log-likelihood of the candidate's outgoing symbols under the target state's distribution."""
    return sum(
        n * math.log((target.counts[s] + 1 / END) / (target.visits + 1))
        for s, n in candidate.counts.items()
    )


def _fold_subtree(target: _State, source: _State) -> None:
    """Add the ``source`` subtree's counts along matching paths from ``target``, keeping the automaton deterministic."""
    stack = [(target, source)]
    while stack:
        dst, src = stack.pop()
        dst.counts.update(src.counts)
        dst.visits += src.visits
        for symbol, child in src.children.items():
            if dst.children.setdefault(symbol, child) is not child:
                stack.append((dst.children[symbol], child))


def _build_smoothed_automaton(state_ids: dict[_State, int]) -> Automaton:
    """Apply Witten-Bell smoothing within character classes. Unseen transitions back off to a state pooling all counts."""
    counts = np.zeros((len(state_ids) + 1, END + 1))
    targets = np.full(counts.shape, len(state_ids))
    for state, state_id in state_ids.items():
        counts[state_id, list(state.counts)] = list(state.counts.values())
        targets[state_id, list(state.children)] = [
            state_ids[child] for child in state.children.values()
        ]
    counts[-1] = counts.sum(axis=0)

    class_ids = np.repeat(
        np.arange(len(CHAR_CLASSES) + 2), [*map(len, CHAR_CLASSES), 1, 1]
    )
    same_class = class_ids[:, None] == class_ids
    backoff_probs = (
        counts
        @ (same_class / same_class.sum(axis=0))
        / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    )
    counts += (counts > 0).sum(
        axis=1, keepdims=True
    ) * backoff_probs + UNSEEN_PSEUDOCOUNT / (END + 1)
    return Automaton(targets, -np.log2(counts / counts.sum(axis=1, keepdims=True)))
