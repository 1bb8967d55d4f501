"""Static range asymmetric numeral system (rANS) for blocks of token ids.

All blocks share one frequency table.  A block is cut into segments, and each
segment's ids are dealt over interleaved lanes with a 64-bit state of their
own.  The states at the start of each segment are its checkpoint: with the
segment's offset in the word stream they let it be decoded alone, or, as here,
side by side with the others.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

PRECISION = 20
LANES = 128
SEGMENT = 1 << 14
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_P = np.uint64(PRECISION)
_HEAD = struct.Struct("<4sIIIII")
_MAGIC = b"RANS"


class Table:
    """Symbol frequencies scaled to a total of 2^``PRECISION``."""

    def __init__(self, counts: np.ndarray):
        total, size = int(counts.sum()), 1 << PRECISION
        if np.count_nonzero(counts) > size // 2:
            raise ValueError(f"more than {size // 2} different symbols")
        scaled = np.where(counts > 0, np.maximum(1, (counts.astype(np.float64) * (size / max(total, 1))).astype(np.int64)), 0)
        excess = int(scaled.sum()) - size
        while excess > 0:  # rare symbols were raised to 1; the frequent ones give it back
            spare = np.maximum(scaled - 1, 0)
            take = np.minimum(spare, np.ceil(spare * (excess / spare.sum())).astype(np.int64))
            take = np.where(np.cumsum(take) <= excess, take, np.maximum(0, excess - (np.cumsum(take) - take)))
            scaled -= take
            excess -= int(take.sum())
        if total:
            scaled[int(np.argmax(scaled))] -= excess
        self.frequency = scaled.astype(np.uint64)
        self.start = np.concatenate(([0], np.cumsum(scaled)[:-1])).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(scaled), dtype=np.uint32), scaled)
        self.checksum = zlib.crc32(scaled.astype("<u4").tobytes())


def encode(ids: np.ndarray, table: Table) -> bytes:
    """One self-contained block: header, checkpoints and word stream, with a
    checksum over them."""
    n = len(ids)
    segments = max(1, -(-n // SEGMENT))
    rows = -(-n // (segments * LANES))
    padded = np.full(segments * rows * LANES, int(np.argmax(table.frequency)), dtype=np.uint32)
    padded[:n] = ids
    symbols = padded.reshape(segments, rows, LANES)
    state = np.full((segments, LANES), _LOW, dtype=np.uint64)
    words = np.zeros((segments, rows, LANES), dtype="<u4")
    moved = np.zeros((segments, rows, LANES), dtype=bool)
    for r in range(rows - 1, -1, -1):
        f, c = table.frequency[symbols[:, r]], table.start[symbols[:, r]]
        full = state >= f << np.uint64(63 - PRECISION)
        words[:, r], moved[:, r] = state & np.uint64(0xFFFFFFFF), full
        state = np.where(full, state >> _WORD, state)
        q = state // f
        state = (q << _P) + (state - q * f) + c
    offsets = np.concatenate(([0], np.cumsum(moved.sum((1, 2))))).astype("<u4")
    body = offsets.tobytes() + state.astype("<u8").tobytes() + words[moved].tobytes()
    return _HEAD.pack(_MAGIC, n, segments, rows, table.checksum, zlib.crc32(body)) + body


def decode(block: bytes, table: Table) -> np.ndarray:
    """The ids of a block; an altered block or another table raises an error."""
    magic, n, segments, rows, used, checksum = _HEAD.unpack_from(block)
    body = memoryview(block)[_HEAD.size :]
    if magic != _MAGIC or zlib.crc32(body) != checksum or used != table.checksum:
        raise ValueError("damaged block of token ids, or another frequency table")
    offsets = np.frombuffer(body, "<u4", segments + 1)
    at = 4 * (segments + 1)
    state = np.frombuffer(body, "<u8", segments * LANES, at).reshape(segments, LANES).copy()
    words = np.frombuffer(body, "<u4", offset=at + 8 * segments * LANES)
    words = np.append(words, np.uint32(0)).astype(np.uint64)
    read = offsets[:-1].astype(np.int64)
    out = np.empty((segments, rows, LANES), dtype=np.uint32)
    slots = np.uint64((1 << PRECISION) - 1)
    for r in range(rows):
        slot = state & slots
        s = table.symbol[slot]
        out[:, r] = s
        state = table.frequency[s] * (state >> _P) + slot - table.start[s]
        short = state < _LOW
        rank = np.cumsum(short, axis=1)
        position = np.minimum(read[:, None] + rank - 1, len(words) - 1)
        state = np.where(short, state << _WORD | words[position], state)
        read += rank[:, -1]
    return out.reshape(-1)[:n]
