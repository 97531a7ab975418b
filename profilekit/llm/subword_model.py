"""A text classifier of two classes over learned subword embeddings.

A document is the average of the vectors of its features: each word, the
character n-grams inside it, and each pair of neighbouring words, all hashed to
one table. A softmax over the average gives the class. Vectors and output
weights are learned together by stochastic gradient descent.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np

BUCKET_BITS = 18
DIMENSIONS = 16
#: An n-gram may begin or end with the space at an end of its word.
NGRAM_CHARS = (3, 4)
#: Learning goes over the rows until it has taken this many steps, one for each row.
STEPS = 9000
RATE = 0.5

#: Texts are cut at white space into parts of about this many characters, to bound memory.
PART_CHARS = 1 << 20

_SPACE = re.compile(r"[\x20\x09-\x0D]")
_FACTORS = np.random.default_rng(1).integers(1 << 62, size=64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Stands for the second word of a pair that repeats the first.
_AGAIN = np.uint64(1)


def _parts(text: str) -> Iterator[str]:
    start = 0
    while start < len(text):
        cut = _SPACE.search(text, start + PART_CHARS)
        end = cut.end() if cut else len(text)
        yield text[start:end]
        start = end


def features(text: str | None) -> Iterator[np.ndarray]:
    """The buckets of all features of a text, repeats included, part by part."""
    last = np.zeros(0, np.uint64)
    for part in _parts(text or ""):
        codes = np.frombuffer(f" {part} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        space = (codes == 32) | ((codes >= 9) & (codes <= 13))
        codes[space] = 32
        starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
        if not len(starts):
            continue
        kinds = []
        for n in NGRAM_CHARS:
            size = max(0, len(codes) - n + 1)
            inside = np.all([~space[k : k + size] for k in range(1, n - 1)], axis=0)
            kinds.append(sum(codes[k : k + size] * _FACTORS[8 * n + k] for k in range(n))[inside])
        word = np.cumsum(np.bincount(starts, minlength=len(codes))) - 1
        place = np.arange(len(codes)) - starts[np.maximum(word, 0)]
        letters = np.where(space, np.uint64(0), codes * _FACTORS[place % 64])
        words = np.add.reduceat(letters, starts) * _FACTORS[0]
        row = np.concatenate([last, words])
        pairs = row[:-1] * _FACTORS[1] + row[1:] * _FACTORS[2]
        pairs[row[:-1] == row[1:]] = _AGAIN
        last = words[-1:]
        yield np.concatenate([*kinds, words, pairs]) * _FACTORS[3] >> np.uint64(64 - BUCKET_BITS)


class SubwordClassifier:
    """``weights[bucket]`` is what a feature adds to the log-odds of class 1, before averaging."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def score(self, text: str | None) -> float:
        """The probability of class 1; a text without words has that of the training rows as a whole."""
        total, n = 0.0, 0
        for buckets in features(text):
            total += float(self.weights[buckets].sum(dtype=np.float64))
            n += len(buckets)
        odds = self.bias + total / max(n, 1)
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def train(texts: Sequence[str | None], labels: Sequence[int], steps: int = STEPS, seed: int = 0) -> SubwordClassifier:
    """Learns from labelled texts (1 or 0). Without any, every score is 0.5; with one class, scores lean to it."""
    rng = np.random.default_rng(seed)
    labels = np.asarray(labels, np.int64)
    share = (labels.sum() + 1) / (len(labels) + 2)
    prior = float(np.log(share / (1 - share)))
    rows = []
    for text, label in zip(texts, labels, strict=True):
        found = np.concatenate([np.zeros(0, np.uint64), *features(text)])
        if len(found):
            buckets, times = np.unique(found, return_counts=True)
            rows.append((buckets.astype(np.int32), (times / len(found)).astype(np.float32), int(label)))
    vectors = ((rng.random((1 << BUCKET_BITS, DIMENSIONS)) - 0.5) / DIMENSIONS).astype(np.float32)
    output = np.zeros((2, DIMENSIONS), np.float32)
    done = 0
    while rows and done < steps:
        for k in rng.permutation(len(rows)):
            buckets, part, label = rows[k]
            rate = RATE * max(0.0, 1 - done / steps)
            average = part @ vectors[buckets]
            scores = output @ average + (0.0, prior)
            chance = np.exp(scores - scores.max())
            error = -chance / chance.sum()
            error[label] += 1
            # Frequent features move with their share of the text, scaled so that all together move one step.
            move = (error @ output) * (rate / float(part @ part) ** 0.5)
            output += rate * np.outer(error, average)
            vectors[buckets] += part[:, None] * move
            done += 1
    return SubwordClassifier((vectors @ (output[1] - output[0])).astype(np.float32), prior)
