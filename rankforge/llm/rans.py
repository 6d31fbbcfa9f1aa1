"""Static range asymmetric numeral coding of token ids, in interleaved lanes with checkpoints.

Symbol i of a block goes to lane i modulo the number of lanes, and each lane is a coder
of its own, so numpy codes a whole row of symbols at a time. All blocks share one
frequency table. A block can be decoded from any checkpoint without the rows before it.
"""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass, field

import numpy as np

#: Frequencies add up to 2 ** PRECISION.
PRECISION = 22
#: Lane states stay from 2 ** 31 up to 2 ** 63; full words of 32 bits go to the stream.
_LOW = np.uint64(1 << 31)
_HEADER = struct.Struct("<4sIIIIII")
_MAGIC = b"RANS"


@dataclass
class FrequencyTable:
    """Scaled frequencies of all ids from counts over the corpus; every id keeps at least one part."""

    counts: np.ndarray
    frequency: np.ndarray = field(init=False)
    start: np.ndarray = field(init=False)
    symbol: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        counts = np.asarray(self.counts, np.float64)
        spare = (1 << PRECISION) - len(counts)
        share = np.floor(counts / max(counts.sum(), 1) * spare).astype(np.int64)
        share[int(counts.argmax())] += spare - share.sum()
        self.frequency = (share + 1).astype(np.uint64)
        ends = np.cumsum(self.frequency)
        self.start = ends - self.frequency
        self.symbol = np.repeat(np.arange(len(counts), dtype=np.uint32), self.frequency.astype(np.int64))


def encode_block(ids: np.ndarray, table: FrequencyTable, lanes: int = 1024, every: int = 256) -> bytes:
    """Code ids as one block: header, checkpoints (lane states and place in the stream), stream, checksum.

    A checkpoint is kept for every ``every`` rows, the first of them at the start.
    """
    lanes = max(1, min(lanes, len(ids)))
    rows = -(-len(ids) // lanes)
    filled = np.zeros(rows * lanes, np.int64)
    filled[: len(ids)] = ids
    state = np.full(lanes, _LOW, np.uint64)
    words: list[np.ndarray] = []
    written, checkpoints = 0, []
    for row in range(rows - 1, -1, -1):
        symbols = filled[row * lanes : (row + 1) * lanes]
        frequency, start = table.frequency[symbols], table.start[symbols]
        full = state >= frequency << np.uint64(63 - PRECISION)
        if full.any():
            out = (state[full] & np.uint64(0xFFFFFFFF)).astype("<u4")[::-1]
            words.append(out)
            written += len(out)
            state[full] >>= np.uint64(32)
        quotient = state // frequency
        state = (quotient << np.uint64(PRECISION)) + (state - quotient * frequency) + start
        if row % every == 0:
            checkpoints.append((written, state.copy()))
    checkpoints.reverse()
    stream = np.concatenate(words)[::-1].tobytes() if words else b""
    body = b"".join(struct.pack("<I", written - at) + lane_states.astype("<u8").tobytes() for at, lane_states in checkpoints)
    head = _HEADER.pack(_MAGIC, len(ids), lanes, every, len(checkpoints), written, PRECISION)
    block = head + body + stream
    return block + struct.pack("<I", zlib.crc32(block))


def decode_block(block: bytes, table: FrequencyTable, checkpoint: int = 0, until: int | None = None) -> np.ndarray:
    """The block's ids from a checkpoint on, up to another one if given. Raises ValueError if the block is damaged."""
    if len(block) < _HEADER.size + 4 or zlib.crc32(block[:-4]) != struct.unpack("<I", block[-4:])[0]:
        raise ValueError("checksum of a token block does not match")
    magic, count, lanes, every, kept, written, precision = _HEADER.unpack_from(block)
    if magic != _MAGIC or precision != PRECISION:
        raise ValueError("not a token block of this format")
    if not count:
        return np.empty(0, np.uint32)
    rows, size = -(-count // lanes), 4 + 8 * lanes
    first, last = checkpoint * every, rows if until is None else min(rows, until * every)
    at = _HEADER.size + checkpoint * size
    place = struct.unpack_from("<I", block, at)[0]
    state = np.frombuffer(block, "<u8", lanes, at + 4).copy()
    stream = np.frombuffer(block, "<u4", written, _HEADER.size + kept * size)
    out = np.empty((max(0, last - first), lanes), np.uint32)
    mask = np.uint64((1 << PRECISION) - 1)
    for row in range(last - first):
        slot = state & mask
        symbols = table.symbol[slot]
        out[row] = symbols
        state = table.frequency[symbols] * (state >> np.uint64(PRECISION)) + slot - table.start[symbols]
        empty = np.flatnonzero(state < _LOW)
        if len(empty):
            state[empty] = (state[empty] << np.uint64(32)) | stream[place : place + len(empty)]
            place += len(empty)
    return out.ravel()[: count - first * lanes]
