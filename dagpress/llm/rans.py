"""Static range asymmetric numeral coding of token ids, in interleaved lanes.

A frequency table, shared by many blocks, gives each symbol a share of 2**PRECISION
slots.  A block deals its ids to LANES coder states in turn, which numpy advances
together; all lanes share one stream of 32-bit words.  Coding runs from the last id
to the first, so decoding runs forward.  Every block stands alone.  Within one,
checkpoints hold the states and the place in the stream at regular ids, from which
decoding can start as well.
"""

from __future__ import annotations

import zlib

import numpy as np

PRECISION = 20
LANES = 1024
BLOCK = 1 << 19  # ids in a block
CHECKPOINT = 1 << 18  # ids between checkpoints, a multiple of LANES
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_MASK = np.uint64((1 << 32) - 1)
_SHIFT = np.uint64(PRECISION)
_SLOTS = np.uint64((1 << PRECISION) - 1)


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(symbols, slots): every symbol present has one slot at least, and slots add up to
    2**PRECISION.  Raises if more symbols are present than there are slots."""
    symbols, counts = np.unique(ids, return_counts=True)
    total = 1 << PRECISION
    if len(symbols) > total:
        raise ValueError(f"{len(symbols)} distinct ids do not fit {total} slots")
    if not len(symbols):
        return symbols.astype("<u4"), np.zeros(0, "<u4")
    spare = total - len(symbols)
    slots = 1 + (counts * (spare / counts.sum())).astype(np.int64)
    slots[np.argmax(counts)] += total - slots.sum()
    return symbols.astype("<u4"), slots.astype("<u4")


class Coder:
    """Codes blocks of ids with one frequency table."""

    def __init__(self, symbols: np.ndarray, slots: np.ndarray):
        self.symbols = symbols
        self._slots = slots.astype(np.uint64)
        self._starts = np.cumsum(self._slots) - self._slots
        self._code_of = np.zeros(int(symbols[-1]) + 1 if len(symbols) else 0, np.uint32)
        self._code_of[symbols] = np.arange(len(symbols))
        self._of_slot = np.repeat(np.arange(len(symbols), dtype=np.uint32), slots)

    def encode(self, ids: np.ndarray) -> dict:
        """A block: its stream, final states, checkpoints and the checksum of its ids."""
        codes = self._code_of[ids]
        share, start = self._slots[codes], self._starts[codes]
        limit = share << np.uint64(63 - PRECISION)
        state = np.full(LANES, _LOW)
        words, saved, written = [], [], 0
        for at in range((len(ids) - 1) // LANES * LANES, -1, -LANES):
            row = slice(at, min(at + LANES, len(ids)))
            x = state[: row.stop - at]
            full = x >= limit[row]
            if full.any():
                out = x[full]
                words.append((out & _MASK).astype("<u4")[::-1])
                written += len(out)
                x = np.where(full, x >> _WORD, x)
            whole = x // share[row]
            state[: row.stop - at] = (whole << _SHIFT) + (x - whole * share[row]) + start[row]
            if at and at % CHECKPOINT == 0:
                saved.append((at, written, state.tobytes()))
        stream = np.concatenate(words)[::-1] if words else np.zeros(0, "<u4")
        return {
            "n_tokens": len(ids),
            "crc32": zlib.crc32(np.ascontiguousarray(ids, "<u4")),
            "states": state.tobytes(),
            "stream": stream.tobytes(),
            "checkpoints": [
                {"token": at, "word": len(stream) - done, "states": states}
                for at, done, states in reversed(saved)
            ],
        }

    def decode(self, block: dict, checkpoint: int | None = None) -> np.ndarray:
        """The ids of a block, or those from one of its checkpoints on.

        A whole block is held against its checksum; ValueError if it differs."""
        at, word, states = 0, 0, block["states"]
        if checkpoint is not None:
            point = block["checkpoints"][checkpoint]
            at, word, states = point["token"], point["word"], point["states"]
        first, n = at, block["n_tokens"]
        state = np.frombuffer(states, np.uint64).copy()
        stream = np.frombuffer(block["stream"], "<u4").astype(np.uint64)
        codes = np.empty(n - at, np.uint32)
        for at in range(at, n, LANES):
            x = state[: min(LANES, n - at)]
            slot = x & _SLOTS
            code = self._of_slot[slot]
            codes[at - first : at - first + len(x)] = code
            x = self._slots[code] * (x >> _SHIFT) + slot - self._starts[code]
            low = np.flatnonzero(x < _LOW)
            if len(low):
                x[low] = (x[low] << _WORD) | stream[word : word + len(low)]
                word += len(low)
            state[: len(x)] = x
        ids = self.symbols[codes]
        if checkpoint is None and zlib.crc32(ids) != block["crc32"]:
            raise ValueError("a block's ids do not match their checksum")
        return ids
