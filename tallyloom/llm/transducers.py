"""Data-parallel execution of a deterministic finite-state transducer over chunked input.

A chunk's *state map* gives its exit state for each possible entry state. Map composition is
associative, so a prefix scan resolves every chunk's actual entry state in a logarithmic number of
steps (Ladner and Fischer, 1980), without processing the chunks sequentially.
"""

from typing import Protocol

import numpy as np

START = 0

_CHUNK_SYMBOLS = 128


class Transducer(Protocol):
    """A transducer whose ``outputs`` and ``targets`` are indexed by transition id."""

    outputs: np.ndarray
    targets: np.ndarray

    def follow(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the transition id for each (state, symbol) pair."""


def transduce(
    transducer: Transducer, symbols: np.ndarray, restarts: np.ndarray
) -> np.ndarray:
    """Return the output for each symbol, resetting to ``START`` wherever ``restarts`` is set."""
    if not len(symbols):
        return transducer.outputs[:0]
    steps = _to_step_major(symbols)
    keep_state = _to_step_major(~restarts)
    entries, successors = _compute_state_maps(transducer, steps, keep_state)
    states = entries[_prefix_scan(successors), np.arange(entries.shape[1])]
    outputs = np.empty(steps.shape, transducer.outputs.dtype)
    for step in range(_CHUNK_SYMBOLS):
        transitions = transducer.follow(states * keep_state[step], steps[step])
        outputs[step], states = (
            transducer.outputs[transitions],
            transducer.targets[transitions],
        )
    return outputs.T.ravel()[: len(symbols)]


def _to_step_major(values: np.ndarray) -> np.ndarray:
    """Pad and reshape to one column per chunk, so row ``i`` holds every chunk's i-th value."""
    padded = np.pad(values, (0, -len(values) % _CHUNK_SYMBOLS))
    return np.ascontiguousarray(padded.reshape(-1, _CHUNK_SYMBOLS).T)


def _compute_state_maps(
    transducer: Transducer, steps: np.ndarray, keep_state: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each chunk's state map, restricted to the previous chunk's possible exit states.

    ``entries[k, j]`` is the k-th possible entry state of chunk ``j``, or -1. It leads to the next
    chunk's entry at index ``successors[k, j]``. Tokenizer states converge quickly, so a chunk
    typically has two entries regardless of the total number of states.
    """
    entries, exits = [], []
    pending = np.full(steps.shape[1], START)
    has_restart = ~keep_state.all(axis=0)
    while len(chunks := np.flatnonzero(pending >= 0)):
        states = pending[chunks]
        for symbols, keep_mask in zip(
            steps.take(chunks, 1), keep_state.take(chunks, 1)
        ):
            transitions = transducer.follow(states * keep_mask, symbols)
            states = transducer.targets[transitions]
        boundary_states = np.full(len(pending) + 1, -1)
        boundary_states[chunks + 1] = states
        entries.append(pending)
        exits.append(boundary_states[1:])
        pending = _mask_known_states(
            _propagate_states(
                _mask_known_states(boundary_states[:-1], entries), has_restart
            ),
            entries,
        )
    next_entries = np.roll(entries, -1, axis=1)
    return np.array(entries), np.array(
        [(next_entries == row).argmax(axis=0) for row in exits]
    )


def _mask_known_states(states: np.ndarray, entries: list[np.ndarray]) -> np.ndarray:
    return np.where((states == entries).any(axis=0), -1, states)


def _propagate_states(states: np.ndarray, has_restart: np.ndarray) -> np.ndarray:
    """Forward-fill each state into later chunks with no pending state, up to the next restart.

    In a long run such as "aaaa", the state tracks the parity of the position. Without the forward
    fill, that state would be discovered only one chunk per iteration.
    """
    source_idx = np.where(
        (states >= 0) | np.roll(has_restart, 1), np.arange(len(states)), 0
    )
    return states[np.maximum.accumulate(source_idx)]


def _prefix_scan(successors: np.ndarray) -> np.ndarray:
    """Return the index of each chunk's actual entry state, given index 0 for the first chunk."""
    composed, stride = successors.copy(), 1
    while stride < composed.shape[1]:
        composed[:, stride:] = np.take_along_axis(
            composed[:, stride:], composed[:, :-stride], axis=0
        )
        stride *= 2
    return np.append(0, composed[0, :-1])
