"""Probabilistic automata that model ASCII string formats, inferred by state merging.

The examples are inserted into a prefix tree. Starting from the root, each candidate state is merged
into a confirmed (red) state if their suffix distributions are statistically indistinguishable, and
is promoted to a red state otherwise (ALERGIA: Carrasco and Oncina, "Learning stochastic regular
grammars by means of a state merging method", 1994). As a result, fixed prefixes remain chains of
states, while random segments become loops.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

_SYMBOLS = 128
_END = 0
# Pseudocount per state, spread evenly over all symbols to avoid zero probabilities.
_SMOOTHING = 0.1


@dataclass(frozen=True)
class Automaton:
    """Transition and log-probability tables, indexed by state and symbol. The start state is 0."""

    following: np.ndarray
    log_chances: np.ndarray

    def log_likelihoods(self, strings: Sequence[str]) -> np.ndarray:
        """Return each string's log-likelihood, including the end symbol, in one vectorized pass."""
        lengths = np.array([len(string) + 1 for string in strings], int)
        symbols = np.frombuffer(b"".join(map(_encode_symbols, strings)), np.uint8)
        starts = np.cumsum(lengths) - lengths
        log_probs = np.zeros(len(strings))
        states = np.zeros(len(strings), int)
        active = np.arange(len(strings))
        for pos in range(lengths.max(initial=0)):
            active = active[lengths[active] > pos]
            transition = states[active], symbols[starts[active] + pos]
            log_probs[active] += self.log_chances[transition]
            states[active] = self.following[transition]
        return log_probs


@dataclass(eq=False, slots=True)
class _State:
    visits: int = 0
    counts: Counter = field(default_factory=Counter)
    children: dict[int, "_State"] = field(default_factory=dict)

    def chance(self, symbol: int) -> float:
        return (self.counts[symbol] + _SMOOTHING / _SYMBOLS) / (
            self.visits + _SMOOTHING
        )


def infer_automaton(examples: Sequence[str], significance: float = 0.05) -> Automaton:
    """Infer an automaton from example strings. A lower `significance` merges more aggressively."""
    tolerance = math.sqrt(math.log(2 / significance) / 2)
    red_states = {_build_prefix_tree(sorted(examples)): 0}
    while frontier := [
        (parent, symbol, child)
        for parent in red_states
        for symbol, child in parent.children.items()
        if child not in red_states
    ]:
        parent, symbol, state = max(frontier, key=lambda edge: edge[2].visits)
        if compatible := [
            red for red in red_states if _are_compatible(red, state, tolerance)
        ]:
            # A low-count state passes every test, so choose the merge target by likelihood.
            parent.children[symbol] = max(
                compatible, key=lambda red: _log_likelihood(red, state)
            )
            _merge_states(parent.children[symbol], state)
        else:
            red_states[state] = len(red_states)

    # Transitions not seen in the examples fall back to the most visited state.
    fallback_id = red_states[max(red_states, key=lambda state: state.visits)]
    transitions = np.full((len(red_states), _SYMBOLS), fallback_id)
    for state, state_id in red_states.items():
        for symbol, child in state.children.items():
            transitions[state_id, symbol] = red_states[child]
    probs = [
        [state.chance(symbol) for symbol in range(_SYMBOLS)] for state in red_states
    ]
    return Automaton(transitions, np.log(probs))


def _encode_symbols(string: str) -> bytes:
    return string.encode("ascii", "replace") + bytes([_END])


def _build_prefix_tree(examples: Sequence[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for symbol in _encode_symbols(example):
            state.visits += 1
            state.counts[symbol] += 1
            if symbol == _END:
                break
            if symbol not in state.children:
                state.children[symbol] = _State()
            state = state.children[symbol]
    return root


def _are_compatible(red_state: _State, state: _State, tolerance: float) -> bool:
    """Check that frequencies agree within the Hoeffding bound, here and along all shared paths."""
    stack = [(red_state, state)]
    while stack:
        left, right = stack.pop()
        bound = tolerance * (left.visits**-0.5 + right.visits**-0.5)
        for symbol in left.counts.keys() | right.counts.keys() if bound < 1 else ():
            if (
                abs(
                    left.counts[symbol] / left.visits
                    - right.counts[symbol] / right.visits
                )
                > bound
            ):
                return False
        common = left.children.keys() & right.children.keys()
        stack += [(left.children[symbol], right.children[symbol]) for symbol in common]
    return True


def _log_likelihood(model: _State, state: _State) -> float:
    return sum(
        count * math.log(model.chance(symbol)) for symbol, count in state.counts.items()
    )


def _merge_states(red_state: _State, state: _State) -> None:
    """Merge the subtree rooted at `state` into the automaton, starting at `red_state`."""
    stack = [(red_state, state)]
    while stack:
        target, source = stack.pop()
        target.visits += source.visits
        target.counts.update(source.counts)
        for symbol, child in source.children.items():
            if target.children.setdefault(symbol, child) is not child:
                stack.append((target.children[symbol], child))
