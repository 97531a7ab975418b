"""Static range asymmetric numeral system (rANS) for blocks of token ids.

One frequency table, shared by all blocks, gives every token its part of the
``2**SCALE_BITS`` slots. A block deals its ids in turn to interleaved lanes, each
with a coder state of its own, so that numpy codes one id of every lane at a
time. At each checkpoint the block keeps the states, the place in the code words
and a checksum of the ids up to the next one: any segment can be decoded, and
checked, without those before it.

Layout of a block, little-endian: ``HEADER``; for each checkpoint its word
offset (u8) and the CRC-32 of its segment's ids (u4); the states (u8) of all
lanes for each checkpoint; the code words (u4).
"""

from __future__ import annotations

import zlib

import numpy as np

SCALE_BITS = 18
LANES = 2048
CHECKPOINT_STEPS = 256

MAGIC = b"RANS"
HEADER = np.dtype([("magic", "S4"), ("lanes", "<u4"), ("ids", "<u8"), ("steps", "<u4"), ("checkpoints", "<u4")])
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


class FrequencyTable:
    """Slots per token, from counts over all data. ``tokens`` are the ids that occur."""

    def __init__(self, tokens: np.ndarray, counts: np.ndarray):
        order = np.argsort(tokens)
        tokens, counts = np.asarray(tokens, np.int64)[order], np.asarray(counts, np.float64)[order]
        self.bits = max(SCALE_BITS, int(len(tokens)).bit_length() + 2)
        slots = np.ones(len(tokens), np.int64)
        if len(tokens):
            slots += np.floor(counts * ((1 << self.bits) - len(tokens)) / counts.sum()).astype(np.int64)
            slots[np.argmax(counts)] += (1 << self.bits) - slots.sum()
        size = int(tokens[-1]) + 1 if len(tokens) else 0
        self.frequency, self.first = np.zeros(size, np.uint64), np.zeros(size, np.uint64)
        self.frequency[tokens] = slots
        self.first[tokens] = np.cumsum(slots) - slots
        self.token_of_slot = np.repeat(tokens.astype(np.uint32), slots)


def encode_block(ids: np.ndarray, table: FrequencyTable, lanes: int = LANES, checkpoint_steps: int = CHECKPOINT_STEPS) -> bytes:
    """The block of ``ids``; every id must occur in ``table``."""
    lanes = max(1, min(lanes, len(ids) // 64))
    steps = -(-len(ids) // lanes)
    bits, limit = np.uint64(table.bits), np.uint64(63 - table.bits)
    frequency, first = table.frequency[ids], table.first[ids]
    if len(ids) and not frequency.all():
        raise ValueError("an id is not in the frequency table")
    state = np.full(lanes, _LOW, np.uint64)
    words, states = [], []
    for step in range(steps - 1, -1, -1):
        here = slice(step * lanes, min(len(ids), (step + 1) * lanes))
        f, x = frequency[here], state[: here.stop - here.start]
        full = x >= f << limit
        out = x[full]
        words.append(out.astype(np.uint32))
        x[full] = out >> _WORD
        quotient = x // f
        x[:] = (quotient << bits) + (x - quotient * f) + first[here]
        if step % checkpoint_steps == 0:
            states.append(state.copy())
    words.reverse()
    states.reverse()
    sizes = np.cumsum([0, *map(len, words)])
    segment = checkpoint_steps * lanes
    header = np.array([(MAGIC, lanes, len(ids), checkpoint_steps, len(states))], HEADER)
    offsets = np.asarray(sizes[:-1:checkpoint_steps], "<u8")
    sums = np.array([zlib.crc32(ids[k * segment : (k + 1) * segment].astype("<u4")) for k in range(len(states))], "<u4")
    return b"".join([header.tobytes(), offsets.tobytes(), sums.tobytes(), *[s.astype("<u8").tobytes() for s in states], *[w.astype("<u4").tobytes() for w in words]])


def decode_segments(block: bytes, table: FrequencyTable, segments: range | None = None) -> np.ndarray:
    """The ids of the block, or of the given run of its segments; raises ``ValueError`` if a checksum fails."""
    header = np.frombuffer(block, HEADER, 1)[0]
    if header["magic"] != MAGIC:
        raise ValueError("not a block of token ids")
    n, lanes, steps, count = (int(header[k]) for k in ("ids", "lanes", "steps", "checkpoints"))
    at = HEADER.itemsize
    offsets = np.frombuffer(block, "<u8", count, at)
    sums = np.frombuffer(block, "<u4", count, at + 8 * count)
    states = np.frombuffer(block, "<u8", count * lanes, at + 12 * count).reshape(count, lanes)
    words = np.frombuffer(block, "<u4", -1, at + 12 * count + 8 * count * lanes)
    decoded = [np.empty(0, np.uint32)]
    for k in range(count) if segments is None else segments:
        ids = _decode_segment(states[k].astype(np.uint64), words[int(offsets[k]) :], min(n - k * steps * lanes, steps * lanes), table)
        if zlib.crc32(ids.astype("<u4")) != sums[k]:
            raise ValueError(f"segment {k} is damaged")
        decoded.append(ids)
    return np.concatenate(decoded)


def _decode_segment(state: np.ndarray, words: np.ndarray, n: int, table: FrequencyTable) -> np.ndarray:
    bits, mask, lanes, read = np.uint64(table.bits), np.uint64((1 << table.bits) - 1), len(state), 0
    ids = np.empty(n, np.uint32)
    for start in range(0, n, lanes):
        x = state[: min(lanes, n - start)]
        slot = x & mask
        token = table.token_of_slot[slot]
        ids[start : start + len(x)] = token
        x[:] = table.frequency[token] * (x >> bits) + slot - table.first[token]
        empty = x < _LOW
        wanted = int(np.count_nonzero(empty))
        x[empty] = (x[empty] << _WORD) | words[read : read + wanted]
        read += wanted
    return ids
