"""A static range asymmetric numeral system for token ids, over many lanes at once.

Token i of a block belongs to lane ``i % lanes``.  Every lane has a 64-bit state that
all steps of the block run through; 32-bit words are moved between the states and one
shared stream.  At checkpoints the states and the place in the stream are noted, so that
decoding can start at any of them.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

#: Slots that a frequency table shares out among its symbols, as a power of two.
SCALE = 20
LOWEST = 1 << 31  # states stay in [2**31, 2**63)
LANES = 1024
STEPS_BETWEEN = 256  # steps from one checkpoint to the next


@dataclass
class Table:
    """Slots of each symbol: ``sizes`` and, before it, ``starts``."""

    sizes: np.ndarray

    def __post_init__(self):
        self.starts = np.concatenate(([0], np.cumsum(self.sizes)[:-1])).astype(np.uint64)
        self.slots: np.ndarray | None = None

    @classmethod
    def of(cls, counts: np.ndarray) -> Table:
        """Shares in proportion to ``counts``, at least one slot for each symbol that occurs."""
        seen = counts > 0
        if not (symbols := int(seen.sum())):
            return cls(np.zeros(len(counts), np.uint64))
        if symbols > 1 << SCALE:
            raise ValueError(f"more than {1 << SCALE} different symbols")
        spare = (1 << SCALE) - symbols
        sizes = seen + (counts.astype(np.float64) * (spare / counts.sum())).astype(np.int64)
        sizes[np.argmax(counts)] += (1 << SCALE) - sizes.sum()
        return cls(sizes.astype(np.uint64))

    def to_bytes(self) -> bytes:
        return zlib.compress(self.sizes.astype("<u4").tobytes())

    @classmethod
    def from_bytes(cls, data: bytes) -> Table:
        return cls(np.frombuffer(zlib.decompress(data), "<u4").astype(np.uint64))

    def symbols(self) -> np.ndarray:
        """The symbol of every slot."""
        if self.slots is None:
            self.slots = np.repeat(np.arange(len(self.sizes), dtype=np.uint32), self.sizes.astype(np.int64))
        return self.slots


def encode_block(ids: np.ndarray, table: Table, lanes: int = LANES, between: int = STEPS_BETWEEN) -> dict:
    """One independent block: its stream, its checkpoints and a checksum of the ids."""
    steps = -(-len(ids) // lanes)
    states, words, marks, written = np.full(lanes, LOWEST, np.uint64), [], [], 0
    sizes, starts = table.sizes[ids], table.starts[ids]
    for step in reversed(range(steps)):
        size, start = (x[step * lanes : (step + 1) * lanes] for x in (sizes, starts))
        state = states[: len(size)]
        full = state >= size << np.uint64(63 - SCALE)
        out = state[full]
        words.append(out.astype("<u4"))
        written += len(out)
        state[full] = out >> np.uint64(32)
        turns = state // size
        state[:] = (turns << np.uint64(SCALE)) + (state - turns * size) + start
        if step % between == 0:
            marks.append((step, written, states.copy()))
    marks.reverse()
    return {
        "tokens": len(ids),
        "lanes": lanes,
        "steps": [m[0] for m in marks],
        "places": [written - m[1] for m in marks],
        "states": b"".join(m[2].astype("<u8").tobytes() for m in marks),
        "words": b"".join(w.tobytes() for w in reversed(words)),
        "checksum": zlib.crc32(ids.astype("<u4").tobytes()),
    }


def decode_block(block: dict, table: Table, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids from checkpoint ``first`` up to checkpoint ``last`` (all by default).

    A whole block is held against its checksum.
    """
    lanes, tokens, marks = block["lanes"], block["tokens"], list(block["steps"])
    if not marks:
        return np.zeros(0, np.uint32)
    whole = first == 0 and last is None
    end = -(-tokens // lanes) if last is None or last >= len(marks) else marks[last]
    states = np.frombuffer(block["states"], "<u8").reshape(-1, lanes)[first].astype(np.uint64)
    words = np.frombuffer(block["words"], "<u4").astype(np.uint64)
    place, symbols = block["places"][first], table.symbols()
    out = np.empty(min(end * lanes, tokens) - marks[first] * lanes, np.uint32)
    mask, lowest = np.uint64((1 << SCALE) - 1), np.uint64(LOWEST)
    for step in range(marks[first], end):
        at = (step - marks[first]) * lanes
        state = states[: min(lanes, tokens - step * lanes)]
        slot = state & mask
        ids = out[at : at + len(state)] = symbols[slot]
        state[:] = table.sizes[ids] * (state >> np.uint64(SCALE)) + slot - table.starts[ids]
        low = np.flatnonzero(state < lowest)
        state[low] = (state[low] << np.uint64(32)) | words[place : place + len(low)]
        place += len(low)
    if whole and zlib.crc32(out.astype("<u4").tobytes()) != block["checksum"]:
        raise ValueError("a block of token ids does not match its checksum")
    return out
