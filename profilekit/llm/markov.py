"""Tells random strings from ordinary identifiers by two character Markov models."""

from __future__ import annotations

import random
import string
from collections.abc import Iterable

import numpy as np

#: Characters that have a state of their own; all others share one.
ALPHABET = string.ascii_letters + string.digits + "+/_=-."
_STATES = len(ALPHABET) + 1
_STATE = np.full(256, _STATES - 1, np.int64)
_STATE[list(ALPHABET.encode())] = np.arange(len(ALPHABET))


_SPACE = np.zeros(256, bool)
_SPACE[list(b" \t\n\x0b\x0c\r")] = True


def _bytes(text: str) -> np.ndarray:
    """One byte for each character."""
    return np.frombuffer(text.encode("latin-1", "replace"), np.uint8)


def _states(text: str) -> np.ndarray:
    return _STATE[_bytes(text)]


def count_pairs(samples: Iterable[str]) -> np.ndarray:
    """How often each character follows each other one within the white-space-separated words of ``samples``."""
    pairs = np.zeros(_STATES * _STATES, np.int64)
    for sample in samples:
        states, spaces = _states(sample), _SPACE[_bytes(sample)]
        places = (states[:-1] * _STATES + states[1:])[~(spaces[:-1] | spaces[1:])]
        pairs += np.bincount(places, minlength=len(pairs))
    return pairs.reshape(_STATES, _STATES)


def _log_chances(pairs: np.ndarray, smoothing: float) -> np.ndarray:
    """The log chance of each character after each other one; after rarely seen ones it leans to how common the character is."""
    single = pairs.sum(0) + smoothing
    return np.log((pairs + _STATES * smoothing * single / single.sum()) / (pairs.sum(1, keepdims=True) + _STATES * smoothing))


class RandomnessModel:
    """``ratio(text)`` is the log-likelihood ratio, per character, of a random string against an ordinary one."""

    def __init__(self, random_strings: Iterable[str], ordinary: Iterable[str] | np.ndarray, smoothing: float = 0.5):
        """``ordinary`` are strings, or what ``count_pairs`` has counted in them."""
        counted = ordinary if isinstance(ordinary, np.ndarray) else count_pairs(ordinary)
        self.ratios = _log_chances(count_pairs(random_strings), smoothing) - _log_chances(counted, smoothing)

    def ratio(self, text: str) -> float:
        states = _states(text)
        return float(self.ratios[states[:-1], states[1:]].mean()) if len(states) > 1 else 0.0


def random_strings(n: int, seed: int = 0) -> list[str]:
    """Random strings over the alphabets that keys and tokens are written in: random by construction, so labelled as such."""
    rng = random.Random(seed)
    alphabets = [string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/", string.ascii_letters + string.digits + "-_", string.ascii_uppercase + string.digits, string.ascii_lowercase + string.digits, "0123456789abcdef"]
    return ["".join(rng.choices(alphabets[k % len(alphabets)], k=rng.randint(20, 64))) for k in range(n)]
