"""Composable deterministic weighted finite-state transducers that rewrite one symbol at a time."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

Arc = tuple[Hashable, int, float]


@dataclass(frozen=True)
class Transducer:
    """Next-state, output and weight tables, indexed by state and input symbol. State 0 is the start state."""

    following: np.ndarray
    output: np.ndarray
    weight: np.ndarray

    @classmethod
    def build(
        cls,
        alphabet: Sequence[int],
        start: Hashable,
        transition: Callable[[Hashable, int], Arc],
    ) -> Transducer:
        """Build the tables by evaluating ``transition`` on every state reachable from ``start``."""
        states, state_ids, table = [start], {start: 0}, []
        for state in states:
            for symbol in alphabet:
                next_state, output, weight = transition(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                table.append((state_ids[next_state], int(output), float(weight)))
        return cls(
            *(
                np.reshape(column, (len(states), len(alphabet)))
                for column in zip(*table)
            )
        )

    def compose(self, other: Transducer) -> Transducer:
        """Return a transducer that applies ``other`` to this one's output, multiplying their weights."""

        def transition(states: tuple[int, int], symbol: int) -> Arc:
            self_key = states[0], symbol
            other_key = states[1], self.output[self_key]
            weight = self.weight[self_key] * other.weight[other_key]
            return (
                (self.following[self_key], other.following[other_key]),
                other.output[other_key],
                weight,
            )

        return self.build(range(self.output.shape[1]), (0, 0), transition)

    def run(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the output symbol and arc weight for each input symbol."""
        next_states = self.following.tolist()
        visited = accumulate(
            symbols.tolist(),
            lambda state, symbol: next_states[state][symbol],
            initial=0,
        )
        states = np.fromiter(visited, np.int64, len(symbols))
        return self.output[states, symbols], self.weight[states, symbols]
