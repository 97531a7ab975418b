"""Word bigram models: how texts are cut into words and word pairs, and what chance the models give them."""

from __future__ import annotations

import numpy as np

#: How many imagined tokens the less specific estimate counts for.
SMOOTHING = 2.0


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A to Z in lower case."""
    return (text or "").encode(errors="replace").lower().split()


def word_keys(ids: np.ndarray) -> np.ndarray:
    """Keys of single words, apart from those of all pairs."""
    return -1 - ids.astype(np.int64)


def pair_keys(ids: np.ndarray) -> np.ndarray:
    """The key of each word with the one before it, for all words but the first. No two pairs share a key."""
    ids = ids.astype(np.int64)
    return ids[:-1] << 32 | ids[1:]


def losses(words: np.ndarray, before: np.ndarray, pairs: np.ndarray, first: np.ndarray, total: float, known: int) -> np.ndarray:
    """The negative log chance of every word after the one before it.

    Bigram chances lean to those of single words where pairs are rare, and these
    to equal chances among ``known`` words. The arrays hold, for each word, how
    often it, the one before it and the pair occur; a ``first`` word has no pair.
    """
    single = (words + SMOOTHING / known) / (total + SMOOTHING)
    return -np.log(np.where(first, single, (pairs + SMOOTHING * single) / (before + SMOOTHING)))
