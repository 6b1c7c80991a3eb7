"""Finite automata that run over arrays instead of one character at a time.

What a string does to an automaton is a function from states to states, and
running one string after another composes their functions. Composition is
associative, so equal blocks of a long string can be reduced side by side and
their functions combined by a prefix scan. All functions that strings can have
are numbered once; composing two of them is then one table look-up.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256


class Automaton:
    """A complete automaton: ``table[state][symbol]`` is the next state; state 0 starts."""

    def __init__(self, table: list[list[int]]):
        self.next_state = np.array(table, dtype=np.uint8)
        states, symbols = self.next_state.shape
        unit = tuple(range(states))
        single = [tuple(int(s) for s in self.next_state[:, x]) for x in range(symbols)]
        number = {unit: 0}
        for function in single:
            number.setdefault(function, len(number))
        known = list(number)
        for function in known:  # grows while it is read, until composition adds nothing new
            for other in single:
                both = tuple(other[s] for s in function)
                if both not in number:
                    number[both] = len(number)
                    known.append(both)
        self.functions = np.array(known, dtype=np.uint8)
        self.of_symbol = np.array([number[f] for f in single], dtype=np.uint16)
        self.compose = np.array(
            [[number[tuple(g[s] for s in f)] for g in known] for f in known], dtype=np.uint16
        )

    def _before(self, functions: np.ndarray) -> np.ndarray:
        """For each function, the composition of all functions before it."""
        out = np.zeros(len(functions) + 1, dtype=np.uint16)
        out[1:] = functions
        step = 1
        while step < len(out):
            out[step:] = self.compose[out[:-step], out[step:]]
            step *= 2
        return out[:-1]

    def run(self, symbols: np.ndarray) -> np.ndarray:
        """The state before each symbol."""
        blocks = max(1, -(-len(symbols) // BLOCK))
        padded = np.zeros(blocks * BLOCK, dtype=np.uint8)
        padded[: len(symbols)] = symbols
        columns = np.ascontiguousarray(padded.reshape(blocks, BLOCK).T)
        whole = np.zeros(blocks, dtype=np.uint16)
        for column in columns:
            whole = self.compose[whole, self.of_symbol[column]]
        state = self.functions[self._before(whole), 0]
        states = np.empty_like(columns)
        for i, column in enumerate(columns):
            states[i] = state
            state = self.next_state[state, column]
        return states.T.reshape(-1)[: len(symbols)]
