"""Token ids of whole texts, from a public tokenizer's vocabulary file.

Texts repeat their words, so a text is cut where the tokenizer never joins two
tokens, and each distinct piece is encoded once per worker. Plain Western
words need none of the tokenizer's normalising: they go straight to its merge
model, which takes a fraction of the time. The ids equal those of encoding the
text in one go.
"""

from __future__ import annotations

import functools
import json
import os
import re
import struct
from collections.abc import Callable

#: White space as Unicode defines it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A run of white space stays with the word after it.
_PIECE = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_TOUCHING_SPACES = re.compile(r" \s|\s ")

#: Letters of Western languages beyond ASCII.
_ACCENTED = "\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
#: Normalising leaves words of these characters as they are, letter case aside.
_PLAIN = re.compile(f" ?[!-~{_ACCENTED}]+")
#: Where the two families of vocabularies cut plain words. The first knows lower case only.
_LOWER_PARTS = re.compile(f"'(?:s|t|re|ve|m|ll|d)|[a-z{_ACCENTED}]+|[0-9]|[^a-z0-9{_ACCENTED}]+")
_SPACED_PARTS = re.compile(f"'(?:s|t|re|ve|m|ll|d)| ?[A-Za-z{_ACCENTED}]+| ?[0-9]+| ?[^ A-Za-z0-9{_ACCENTED}]+")

#: Pieces that each table of an encoder remembers; longer ones are encoded each time.
MEMO_PIECES = 1_000_000
MEMO_PIECE_CHARS = 48


class _Memo(dict):
    """Piece -> its ids as bytes."""

    def __init__(self, encode: Callable[[str], bytes], most: int):
        self.encode, self.most = encode, most

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode(piece)
        if len(piece) <= MEMO_PIECE_CHARS and len(self) < self.most:
            self[piece] = ids
        return ids


def vocabulary(name: str, folder: str | None = None) -> str:
    """The text of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@functools.lru_cache(maxsize=4)
def encoder(vocabulary_text: str, specials: bool = True, memo_pieces: int = MEMO_PIECES) -> Callable[[str | None], bytes]:
    """Encodes a text to its ids as little-endian unsigned 32-bit integers; null and empty texts have none.

    Without ``specials``, the names of special tokens are text like any other.
    """
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    tokenizer = Tokenizer.from_str(vocabulary_text)
    tokenizer.encode_special_tokens = not specials
    merge = tokenizer.model.tokenize
    pre = json.dumps(json.loads(vocabulary_text)["pre_tokenizer"])
    only_words = '"behavior": "Removed"' in pre
    # The vocabulary spells spaces and accented letters by their bytes.
    bytewise = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    spelling = {code: bytewise(chr(code))[0][0] for code in (0x20, *range(0xC0, 0x100))}
    parts = _Memo(lambda part: _packed([t.id for t in merge(part if part.isascii() and part[0] != " " else part.translate(spelling))]), memo_pieces)

    def encode(piece: str) -> bytes:
        # Special tokens such as <|endoftext|> are for the tokenizer to find.
        if not _PLAIN.fullmatch(piece) or "<|" in piece:
            return _packed(tokenizer.encode(piece, add_special_tokens=False).ids)
        found = _LOWER_PARTS.findall(piece.lower()) if only_words else _SPACED_PARTS.findall(piece)
        return b"".join(map(parts.__getitem__, found))

    pieces = _Memo(encode, memo_pieces)
    if only_words:
        # White space only separates words.
        return lambda text: b"".join(map(pieces.__getitem__, text.replace("\n", " ").split(" "))) if text else b""

    after_space = _Memo(lambda word: encode(" " + word), memo_pieces)

    def ids(text: str | None) -> bytes:
        if not text:
            return b""
        if _TOUCHING_SPACES.search(text):
            return b"".join(map(pieces.__getitem__, _PIECE.findall(text)))
        first, *words = text.split(" ")
        return pieces[first] + b"".join(map(after_space.__getitem__, words))

    return ids
