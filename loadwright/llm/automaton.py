"""An Aho-Corasick automaton over integer symbols, such as word ids, using 16 bytes per state.

States are numbered breadth-first, ordered by parent and symbol. Their incoming edges are therefore
sorted, so a transition is a binary search. A state depends on no more symbols than the longest
pattern has, so the input is split into lanes that advance together in vectorized steps.
"""

import numpy as np

ROOT_STATE = 0
UNKNOWN = -1
# Lane length as a multiple of the longest pattern. Warm-up adds about one more pattern length.
_LANE_PATTERNS = 16


class Automaton:
    """Matches the patterns `symbols[start : start + length]`. `finals` holds their final states."""

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self._radix = np.int64(symbols.max(initial=0)) + 1
        self._depth = int(lengths.max(initial=1))
        self._edges = np.array([-1], np.int64)
        self._failures = np.array([ROOT_STATE], np.int32)
        # For each state, the final state of the longest pattern that ends there.
        self._outputs = np.array([ROOT_STATE], np.int32)
        self.finals = np.full(len(starts), ROOT_STATE, np.int32)
        for level in range(self._depth):
            active = np.flatnonzero(lengths > level)
            edge_keys = (
                self.finals[active] * self._radix + symbols[starts[active] + level]
            )
            edges, edge_indices = np.unique(edge_keys, return_inverse=True)
            parents, last_symbols = np.divmod(edges, self._radix)
            failures = self._step(self._failures[parents], last_symbols)
            self.finals[active] = len(self._edges) + edge_indices
            self._edges = np.append(self._edges, edges)
            self._failures = np.append(self._failures, failures)
            self._outputs = np.append(self._outputs, self._outputs[failures])
            final_states = self.finals[lengths == level + 1]
            self._outputs[final_states] = final_states

    def matches(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the inclusive end position and the final state of every pattern match."""
        outputs = self._outputs[self._states(symbols)]
        positions = [np.flatnonzero(outputs != ROOT_STATE)]
        final_states = [outputs[positions[0]]]
        while len(positions[-1]):
            suffix_outputs = self._outputs[self._failures[final_states[-1]]]
            positions.append(positions[-1][suffix_outputs != ROOT_STATE])
            final_states.append(suffix_outputs[suffix_outputs != ROOT_STATE])
        return np.concatenate(positions), np.concatenate(final_states)

    def _states(self, symbols: np.ndarray) -> np.ndarray:
        """Return the state after each symbol."""
        lane_len = _LANE_PATTERNS * self._depth
        warmup_len = self._depth - 1
        n_lanes = -(-len(symbols) // lane_len)
        padded = np.pad(symbols, (warmup_len, lane_len), constant_values=UNKNOWN)
        states = np.full((1 + warmup_len + lane_len, n_lanes), ROOT_STATE, np.int32)
        for offset in range(warmup_len + lane_len):
            states[offset + 1] = self._step(
                states[offset], padded[offset::lane_len][:n_lanes]
            )
        return states[-lane_len:].T.ravel()[: len(symbols)]

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance each state by its symbol, following failure links until an edge matches."""
        next_states = np.full(len(states), ROOT_STATE, np.int32)
        active = np.flatnonzero(symbols != UNKNOWN)
        states = states[active]
        while len(active):
            edge_keys = states * self._radix + symbols[active]
            edge_indices = np.searchsorted(self._edges, edge_keys, "right") - 1
            has_edge = self._edges[edge_indices] == edge_keys
            next_states[active[has_edge]] = edge_indices[has_edge]
            needs_fallback = ~has_edge & (states != ROOT_STATE)
            active = active[needs_fallback]
            states = self._failures[states[needs_fallback]]
        return next_states
