"""64-bit SimHash fingerprints of word shingles."""

from __future__ import annotations

import itertools

import numpy as np
import xxhash

SHINGLE_WORDS = 3
SEED = 42

#: Hashes whose bits are counted at a time.
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bit by bit, what more than half of the shingles' hashes have; no words give 0.

    Only A to Z are put in lower case. Repeated shingles count each time. A text
    with fewer words than a shingle is one shingle.
    """
    # On bytes, lower() changes only A to Z and split() cuts only at ASCII white space.
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    words_each = min(shingle_words, len(words))
    shingles = zip(*[itertools.islice(words, k, None) for k in range(words_each)], strict=False)
    digest, ones = xxhash.xxh64_digest, np.zeros(64, np.int64)
    while hashes := b"".join([digest(b" ".join(shingle), SEED) for shingle in itertools.islice(shingles, _CHUNK)]):
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(words) - words_each + 1).tobytes())
