"""Data-parallel execution of a deterministic counting transducer over bytes.

The input is split into short chunks that are processed in parallel. Each chunk produces a state map from its
possible entry states to the resulting exit state and emitted count. State maps compose associatively, so a
parallel prefix scan combines them in a logarithmic number of steps. See Mytkowicz, Musuvathi and Schulte,
"Data-Parallel Finite-State Machines" (2014).
"""

from __future__ import annotations

from collections.abc import Callable, Hashable

import numpy as np

CHUNK_BYTES = 64
WINDOW_CHUNKS = 8192
START_STATE = 0

_EMPTY_SLOT = np.uint32(0xFFFFFFFF)

StepFunction = Callable[[Hashable, int], tuple[Hashable, int]]


class Transducer:
    """A transition table (state, byte) -> (state, count), compiled from a step function.

    A tokenizer's full state space would not fit in memory, so transitions are compiled lazily on first use.
    Once the table is half full, it is cleared before the next input window.
    """

    def __init__(
        self, start: Hashable, step: StepFunction, table_bits: int = 22
    ) -> None:
        self._start = start
        self._step = step
        self._table_bits = table_bits
        self._clear()

    def totals_before(self, data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Return the cumulative count before each chunk index in sorted `boundaries`, followed by the overall total.

        `data` must contain a whole number of chunks, and the machine must be in its start state at every boundary.
        """
        chunks = data.reshape(-1, CHUNK_BYTES)
        totals = np.zeros(len(boundaries) + 1, np.int64)
        total = 0
        state = self._start
        for offset in range(0, len(chunks), WINDOW_CHUNKS):
            if max(2 * self._compiled, 8 * len(self._states)) > len(self._keys):
                self._clear()
            window = np.ascontiguousarray(chunks[offset : offset + WINDOW_CHUNKS].T)
            entries, exits, counts = self._state_maps(window, self._number(state))
            exits, counts = compose_state_maps(entries, exits, counts)
            entry_index = np.searchsorted(entries, self._number(state))
            total = total + counts[entry_index]
            state = self._states[exits[entry_index]]
            in_window = slice(
                *np.searchsorted(boundaries, [offset, offset + WINDOW_CHUNKS])
            )
            totals[in_window] = (
                total
                - counts[
                    np.searchsorted(
                        entries, entry_keys(boundaries[in_window] - offset, START_STATE)
                    )
                ]
            )
        totals[-1] = total
        return totals

    def _state_maps(
        self, window: np.ndarray, entry_state: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build a state map for each chunk (column) of `window`. Return sorted entry keys, exit states and counts.

        Each map covers the start state and every exit state of the previous map. Each pass propagates new exit
        states twice as far ahead, because all chunks in a long repeating pattern share the same entry state.
        """
        num_chunks = window.shape[1]
        trace = np.full((CHUNK_BYTES + 1, num_chunks), START_STATE, np.uint32)
        emitted = np.zeros((CHUNK_BYTES + 1, num_chunks), np.int32)
        for offset, symbols in enumerate(window):
            trace[offset + 1], counts = self._advance(trace[offset], symbols)
            emitted[offset + 1] = emitted[offset] + counts
        entries = entry_keys(np.arange(num_chunks), START_STATE)
        exits = trace[-1]
        counts = emitted[-1].astype(np.int64)

        lookahead = 1
        while True:
            missing = np.setdiff1d(
                np.append(entry_keys((entries >> 32) + 1, exits), entry_state), entries
            )
            pending = np.setdiff1d(_add_lookahead_entries(missing, lookahead), entries)
            pending = pending[pending >> 32 < num_chunks]
            if not len(pending):
                order = np.argsort(entries)
                return entries[order], exits[order], counts[order]
            resolved = (pending, *self._follow(window, trace, emitted, pending))
            entries, exits, counts = map(
                np.concatenate, zip((entries, exits, counts), resolved)
            )
            lookahead = min(2 * lookahead, num_chunks)

    def _follow(
        self,
        window: np.ndarray,
        trace: np.ndarray,
        emitted: np.ndarray,
        entries: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run chunks from additional entry states, stopping each once it converges with the start-state `trace`."""
        chunks = entries >> 32
        states = entries.astype(np.uint32)
        lanes = np.arange(len(entries))
        exits = trace[-1, chunks]
        counts = np.zeros(len(entries), np.int64)
        for offset in range(CHUNK_BYTES):
            states, step_counts = self._advance(states, window[offset, chunks])
            divergent = states != trace[offset + 1, chunks]
            counts[lanes] += step_counts + np.where(
                divergent, 0, emitted[-1, chunks] - emitted[offset + 1, chunks]
            )
            chunks = chunks[divergent]
            states = states[divergent]
            lanes = lanes[divergent]
            if not len(lanes):
                break
        exits[lanes] = states
        return exits, counts

    def _advance(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply one transition per lane. Transitions are sparse, so they are kept in an open-addressing hash table."""
        keys = states << 8 | symbols
        slots = (keys * np.uint32(0x9E3779B1) >> (32 - self._table_bits)).astype(
            np.intp
        )
        probing = np.flatnonzero(self._keys[slots] != keys)
        while len(probing):
            misses = probing[self._keys[slots[probing]] == _EMPTY_SLOT]
            if len(misses):
                self._keys[slots[misses]] = keys[misses]
                self._compile(np.unique(slots[misses]))
            probing = probing[self._keys[slots[probing]] != keys[probing]]
            slots[probing] = (slots[probing] + 1) % len(self._keys)
        return self._targets[slots], self._counts[slots]

    def _compile(self, slots: np.ndarray) -> None:
        transitions = [
            self._step(self._states[key >> 8], key & 0xFF)
            for key in self._keys[slots].tolist()
        ]
        self._targets[slots] = [self._number(state) for state, _ in transitions]
        self._counts[slots] = [count for _, count in transitions]
        self._compiled += len(slots)
        if self._compiled == len(self._keys):
            raise MemoryError(
                "One window of input filled the transition table; raise table_bits"
            )

    def _number(self, state: Hashable) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id

    def _clear(self) -> None:
        size = 1 << self._table_bits
        self._keys = np.full(size, _EMPTY_SLOT)
        self._targets, self._counts = np.zeros(size, np.uint32), np.zeros(
            size, np.uint16
        )
        self._states, self._numbers, self._compiled = (
            [self._start],
            {self._start: START_STATE},
            0,
        )


def entry_keys(chunks: np.ndarray | int, states: np.ndarray | int) -> np.ndarray:
    """Pack (chunk index, entry state) pairs into integer keys that sort by chunk."""
    return chunks << 32 | states


def compose_state_maps(
    entries: np.ndarray, exits: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compose each state map with all later ones, using a parallel scan that doubles the span at each step."""
    chunks = entries >> 32
    exits = exits.copy()
    counts = counts.copy()
    span = 1
    while span <= chunks[-1]:
        active = slice(np.searchsorted(chunks, chunks[-1] - span, "right"))
        successors = np.searchsorted(
            entries, entry_keys(chunks[active] + span, exits[active])
        )
        exits[active], counts[active] = (
            exits[successors],
            counts[active] + counts[successors],
        )
        span *= 2
    return exits, counts


def _add_lookahead_entries(entries: np.ndarray, lookahead: int) -> np.ndarray:
    """Extend `entries` with keys for the same states in at least the next `lookahead` - 1 chunks."""
    for power in range((lookahead - 1).bit_length()):
        entries = np.union1d(entries, entries + entry_keys(1 << power, 0))
    return entries
