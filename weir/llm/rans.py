"""Static range asymmetric numeral system over token ids, many interleaved lanes at a time.

Lane ``k`` of a block codes ids k, k + lanes, k + 2 * lanes, ... Each lane is a 32-bit state
that takes or gives 16 bits at a time from one common stream of words. Frequencies add up to
2**16 and are shared by all blocks of a file. A checkpoint holds the states and the place in
the stream at some step, so decoding can begin there.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BITS = 16
TOTAL = 1 << BITS
MAX_SYMBOLS = TOTAL


@dataclass
class Table:
    """Symbols that occur, ascending, with frequencies that add up to 2**16."""

    symbols: np.ndarray
    freqs: np.ndarray

    def __post_init__(self):
        self.starts = np.cumsum(self.freqs) - self.freqs
        self.places = np.zeros(int(self.symbols[-1]) + 1, dtype=np.int64)  # vocabularies are small
        self.places[self.symbols] = np.arange(len(self.symbols))

    def of_slots(self):
        """For each of the 2**16 slots: symbol, its frequency, and the slot's place in the symbol's range."""
        at = np.repeat(np.arange(len(self.symbols)), self.freqs)
        return self.symbols[at], self.freqs[at].astype(np.uint64), (np.arange(TOTAL) - self.starts[at]).astype(np.uint64)


def table_of(ids: np.ndarray) -> Table:
    """Frequencies in proportion to the counts in ``ids``, at least 1 for each id that occurs."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    counts = counts[symbols]
    if len(symbols) > MAX_SYMBOLS:
        raise ValueError(f"{len(symbols)} different ids; a table holds {MAX_SYMBOLS}")
    spare = TOTAL - len(symbols)
    freqs = 1 + (counts * (spare / counts.sum())).astype(np.int64)
    freqs[np.argmax(counts)] += TOTAL - freqs.sum()
    return Table(symbols.astype(np.uint32), freqs)


@dataclass
class Block:
    n: int
    lanes: int
    every: int  # steps between checkpoints
    states: np.ndarray  # (checkpoints, lanes), the first is where decoding begins
    places: np.ndarray  # place in words at each checkpoint
    words: np.ndarray


def encode(ids: np.ndarray, table: Table, lanes: int = 2048, every: int = 256) -> Block:
    n = len(ids)
    lanes = max(1, min(lanes, n))
    steps = -(-n // lanes)
    padded = np.full(steps * lanes, np.argmax(table.freqs), dtype=np.int64)
    padded[:n] = table.places[ids]
    freqs = table.freqs.astype(np.uint64)[padded].reshape(steps, lanes)
    starts = table.starts.astype(np.uint64)[padded].reshape(steps, lanes)
    state = np.full(lanes, TOTAL, dtype=np.uint64)
    out, states, written, count = [], [], [], 0
    for step in range(steps - 1, -1, -1):
        f = freqs[step]
        full = state >= f << np.uint64(BITS)
        words = state[full].astype(np.uint16)
        out.append(words)
        count += len(words)
        state = np.where(full, state >> np.uint64(BITS), state)
        q = state // f
        state = (q << np.uint64(BITS)) + (state - q * f) + starts[step]
        if step % every == 0:
            states.append(state.astype(np.uint32))
            written.append(count)
    words = np.concatenate(out[::-1]) if out else np.empty(0, np.uint16)
    places = count - np.array(written[::-1], dtype=np.int64)
    return Block(n, lanes, every, np.array(states[::-1], dtype=np.uint32).reshape(-1, lanes), places, words)


def decode(block: Block, slots, checkpoint: int = 0) -> np.ndarray:
    """Ids from the given checkpoint on; ``slots`` is ``Table.of_slots()``."""
    symbols, freqs, within = slots
    steps = -(-block.n // block.lanes)
    first = checkpoint * block.every
    out = np.empty((steps - first, block.lanes), dtype=np.uint32)
    if steps > first:
        state, place = block.states[checkpoint].astype(np.uint64), int(block.places[checkpoint])
        for step in range(steps - first):
            slot = (state & np.uint64(TOTAL - 1)).astype(np.int64)
            out[step] = symbols[slot]
            state = freqs[slot] * (state >> np.uint64(BITS)) + within[slot]
            low = np.flatnonzero(state < TOTAL)
            state[low] = (state[low] << np.uint64(BITS)) | block.words[place : place + len(low)]
            place += len(low)
    return out.reshape(-1)[: block.n - first * block.lanes]
