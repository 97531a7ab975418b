"""Bit-sliced Bloom signatures of documents' terms.

A document's signature has some bits set for every term it holds, and for each level
that the term's frequency reaches. Signatures are stored across documents: a slice
is one bit of all signatures of a block. The slices of a term, combined, mark every
document that may hold it; none that does is missed.
"""

from __future__ import annotations

import math

import numpy as np

#: Frequencies at which a term gets further bits. One that reaches the last has no known upper bound.
LEVELS = np.array([1, 2, 3, 4, 6, 8, 12, 16, 32])

_CHUNK = 1 << 18


def hash_functions(documents: int) -> int:
    """How many bits each term sets, so that for any term about one document in four such corpora is marked wrongly."""
    return math.ceil(math.log2(max(2, documents))) + 2


def signature_bits(elements: int | float, hashes: int) -> int:
    """Bits of the signature of a document with this many elements: half of them are set."""
    return math.ceil(elements * hashes / math.log(2))


def elements(hashes: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """One number for each term and each level that it reaches, from the terms' 64-bit hashes."""
    reached = np.searchsorted(LEVELS, frequencies, "right")
    level = np.arange(reached.sum()) - np.repeat(np.cumsum(reached) - reached, reached)
    return at_level(np.repeat(hashes, reached), level)


def at_level(hashes: np.ndarray, level: np.ndarray | int) -> np.ndarray:
    """Spreads the hashes anew for each level."""
    x = hashes + np.asarray(level).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ x >> np.uint64(shift)) * np.uint64(factor)
    return x ^ x >> np.uint64(31)


def slices_of(found: np.ndarray, bits: int, hashes: int) -> np.ndarray:
    """The slices that each element sets: one row for each hash function."""
    start, step = found & np.uint64(0xFFFFFFFF), found >> np.uint64(32) | np.uint64(1)
    return np.stack([(start + np.uint64(k) * step) % np.uint64(bits) for k in range(hashes)]).astype(np.int64)


def build_slices(documents: list[np.ndarray], bits: int, hashes: int) -> np.ndarray:
    """The ``bits`` slices of a block of documents, each given by its elements, with eight documents to a byte."""
    marks = np.zeros((bits, len(documents)), bool)
    found, of = np.concatenate(documents), np.repeat(np.arange(len(documents)), list(map(len, documents)))
    for at in range(0, len(found), _CHUNK):
        marks[slices_of(found[at : at + _CHUNK], bits, hashes), of[at : at + _CHUNK]] = True
    return np.packbits(marks, axis=1)


def may_hold(slices: np.ndarray, terms: np.ndarray, level: int, hashes: int) -> np.ndarray:
    """For each term the documents, eight to a byte, in which its frequency may reach the level."""
    held = np.full((len(terms), slices.shape[1]), 255, np.uint8)
    for places in slices_of(at_level(terms, level), len(slices), hashes):
        held &= slices[places]
    return held
