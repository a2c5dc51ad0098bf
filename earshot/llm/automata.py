"""Character-level probabilistic automata for credentials, inferred from examples by state merging.

The examples are loaded into a prefix tree with counts. States whose suffix distributions do not differ significantly
are merged, keeping fixed prefixes as chains and turning random parts into loops (ALERGIA; Carrasco and Oncina, 1994).
"""

import math
import string
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np

ALPHABET = string.digits + string.ascii_lowercase + string.ascii_uppercase + "+/_=-"
OTHER = len(ALPHABET)
END = OTHER + 1
SYMBOLS = END + 1

_SYMBOL_OF_BYTE = bytes(
    ALPHABET.find(chr(byte)) if chr(byte) in ALPHABET else OTHER for byte in range(256)
)
_PSEUDO_COUNT = 0.05
# Maximum prefix tree depth. A state at this depth counts all remaining symbols of an example.
_TREE_DEPTH = 128


def encode_symbols(data: bytes) -> np.ndarray:
    """Encode bytes as symbol ids."""
    return np.frombuffer(data.translate(_SYMBOL_OF_BYTE), np.uint8)


@dataclass(frozen=True)
class Automaton:
    """Transition and surprisal (in bits) tables, indexed by state and symbol. State 0 is the initial state."""

    moves: np.ndarray
    bits: np.ndarray

    @classmethod
    def from_counts(
        cls, transitions: list[list[int]], counts: np.ndarray
    ) -> "Automaton":
        """Build an automaton with additive smoothing, so every string has a nonzero probability."""
        smoothed = counts.astype(float) + _PSEUDO_COUNT
        return cls(
            np.array(transitions),
            np.log2(smoothed.sum(axis=1, keepdims=True) / smoothed),
        )

    def surprises(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Compute the surprisal (negative log2 probability) of each span of symbols, vectorized over all spans."""
        longest_first = np.argsort(starts - ends)
        offsets = starts[longest_first]
        states = np.zeros(len(starts), np.intp)
        totals = np.zeros(len(starts))
        for step, n_active in enumerate(
            len(starts) - np.cumsum(np.bincount(ends - starts))[:-1]
        ):
            flat_indices = (
                states[:n_active] * SYMBOLS + symbols[offsets[:n_active] + step]
            )
            totals[:n_active] += self.bits.take(flat_indices)
            states[:n_active] = self.moves.take(flat_indices)
        totals[longest_first] = totals + self.bits[states, END]
        return totals


@dataclass(eq=False)
class _State:
    counts: Counter = field(default_factory=Counter)
    children: dict[int, "_State"] = field(default_factory=dict)


def infer_automaton(examples: Iterable[str], significance: float = 0.05) -> Automaton:
    """Infer an automaton from examples of a format. A higher ``significance`` merges fewer states."""
    states = {_build_prefix_tree(sorted(examples)): 0}
    while fringe := [
        (state, sym)
        for state in states
        for sym, child in state.children.items()
        if child not in states
    ]:
        parent, sym = max(fringe, key=lambda edge: edge[0].counts[edge[1]])
        state = parent.children[sym]
        # A low-count state is compatible with any state; try the parent first to avoid merging into a fixed prefix.
        target = next(
            (
                s
                for s in [parent, *reversed(states)]
                if _are_compatible(s, state, significance)
            ),
            None,
        )
        if target is None:
            states[state] = len(states)
        else:
            parent.children[sym] = target
            _fold(target, state)
    transitions = [
        [states[state.children.get(sym, state)] for sym in range(SYMBOLS)]
        for state in states
    ]
    return Automaton.from_counts(
        transitions,
        np.array([[state.counts[i] for i in range(SYMBOLS)] for state in states]),
    )


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        symbols = [*encode_symbols(example.encode()).tolist(), END]
        for sym in symbols[:-1][:_TREE_DEPTH]:
            state.counts[sym] += 1
            state = state.children.setdefault(sym, _State())
        state.counts.update(symbols[min(len(symbols) - 1, _TREE_DEPTH) :])
    return root


def _are_compatible(target: _State, subtree: _State, significance: float) -> bool:
    """Check whether two states and their corresponding successors agree within the Hoeffding bound."""
    stack = [(target, subtree)]
    while stack:
        left, right = stack.pop()
        left_total = left.counts.total()
        right_total = right.counts.total()
        bound = math.sqrt(math.log(2 / significance) / 2) * (
            left_total**-0.5 + right_total**-0.5
        )
        if bound >= 1:
            continue
        for sym in left.counts.keys() | right.counts.keys():
            if (
                abs(left.counts[sym] / left_total - right.counts[sym] / right_total)
                > bound
            ):
                return False
        stack += [
            (left.children[sym], child)
            for sym, child in right.children.items()
            if sym in left.children
        ]
    return True


def _fold(target: _State, subtree: _State) -> None:
    """Merge a subtree's counts and transitions into the corresponding states reachable from ``target``."""
    stack = [(target, subtree)]
    while stack:
        dst, src = stack.pop()
        dst.counts.update(src.counts)
        for sym, child in src.children.items():
            if dst.children.setdefault(sym, child) is not child:
                stack.append((dst.children[sym], child))
