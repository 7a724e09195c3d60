"""Exact token ids from a tokenizer file, fast on corpora with repeated words.

Tokenizers of the word kind (lower case, white space dropped, merges only within a word)
give each word the same ids wherever it stands. The ids of a word are looked up once and
kept; texts for which that might not hold go to the tokenizer whole.
"""

from __future__ import annotations

import os
import unicodedata
from array import array
from collections.abc import Callable

import regex

#: The pre-tokenizer's pattern of these files: contractions, letters, single digits, the rest.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

#: White space to Python alone, and letters whose lower case depends on neighbours or isn't one letter.
ODD_CHARACTERS = "\x1c\x1d\x1e\x1fİΣ"

#: Words in each of the two halves that a worker keeps (about 30 MB each).
KEPT_WORDS = 200_000

_LOADED: dict[str, WordTokenizer] = {}


def _byte_letters() -> dict[int, int]:
    """The printable stand-in of each byte: itself if printable, else the next letter from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: 256 + i for i, b in enumerate(others)}


class KeptWords(dict):
    """Ids of words, looked up when first asked for.

    When it is full, it starts anew, but what was kept before is still at hand until it is full
    again. So frequent words stay, however many rare ones pass.
    """

    def __init__(self, look_up: Callable[[str], bytes], limit: int = KEPT_WORDS) -> None:
        self.look_up, self.limit = look_up, limit
        self.before: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if (ids := self.before.get(word)) is None:
            ids = self.look_up(word)
        if len(self) >= self.limit:
            self.before = dict(self)
            self.clear()
        self[word] = ids
        return ids


class WordTokenizer:
    """Texts to ids, as little-endian unsigned 32-bit numbers."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.whole = Tokenizer.from_file(path)
        self.special = [t.content for t in self.whole.get_added_tokens_decoder().values()]
        self.letters = _byte_letters()
        self.tokenize = self.whole.model.tokenize
        self.words = KeptWords(self._word)

    @classmethod
    def load(cls, path: str) -> WordTokenizer:
        """One tokenizer for each file and worker."""
        if path not in _LOADED:
            _LOADED[path] = cls(path)
        return _LOADED[path]

    def encode(self, text: str) -> bytes:
        if any(x in text for x in self.special) or any(x in text for x in ODD_CHARACTERS) or not unicodedata.is_normalized("NFC", text):
            return self.encode_whole(text)
        return b"".join(map(self.words.__getitem__, text.lower().split()))

    def encode_whole(self, text: str) -> bytes:
        return array("I", self.whole.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, word: str) -> bytes:
        if word.isalpha() or len(pieces := PIECES.findall(word)) == 1:
            return self._piece(word)
        return b"".join(map(self.words.__getitem__, pieces))

    def _piece(self, piece: str) -> bytes:
        plain = piece.isascii() and piece.isprintable()
        letters = piece if plain else piece.encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.tokenize(letters)]).tobytes()
