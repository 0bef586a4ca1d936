"""Token ids of whole texts, through a cache of encoded words.

A token never runs from a character into white space after it, so a text can
be cut before each white-space run and its pieces encoded by themselves.
Most pieces repeat, and each worker keeps the ids of those it has met.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer, pre_tokenizers

#: Closes every document.
END_ID = 0
#: Pieces a worker keeps before it starts over; bounds its memory.
CACHED_PIECES = 600_000
_PIECE = re.compile(r"\s*\S+|\s+\Z")
_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ſ"
_PLAIN_WORD = re.compile(rf"( ?)([{_LETTERS}]+)([.,!]*)")


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class _CloseSpaces(Exception):
    """A text has white space beside a space, so it can't be cut at every space."""


class WordIds(dict):
    """Piece of text -> its ids as little-endian 32-bit numbers."""

    def __init__(self, path: str) -> None:
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self._whole = Tokenizer.from_file(path)
        self._lower, self._spaced = self._ids("A") == self._ids("a"), self._ids(" a") != self._ids("a")
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        letters = [chr(c) for c in range(0x180) if re.match(rf"[ {_LETTERS}]", chr(c))]
        self._spelling = {ord(c): spell(c)[0][0] for c in letters}

    def _ids(self, text: str) -> bytes:
        return array("I", self._whole.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, piece: str | bytes) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        text = piece if self._spaced else piece.decode()
        plain = _PLAIN_WORD.fullmatch(text)
        if plain:  # one word of the vocabulary's own splitting: no need to split it again
            space, word, marks = plain.groups()
            spelled = (space + (word.lower() if self._lower else word)).translate(self._spelling)
            found = array("I", [token.id for token in self._whole.model.tokenize(spelled)]).tobytes()
            if marks:
                found += self[marks if self._spaced else marks.encode()]
        elif self._spaced and text[-1:].isspace():
            raise _CloseSpaces
        else:
            found = self._ids(text)
        self[piece] = found
        return found

    def document(self, text: str | None) -> bytes:
        """All ids of a text and ``END_ID``; a null text counts as empty."""
        text, end = text or "", END_ID.to_bytes(4, "little")
        if not self._spaced:  # white space leaves no trace in the ids
            data = text.encode()
            return b"".join(map(self.__getitem__, (data.lower() if self._lower else data).split())) + end
        try:
            if "\0" not in text:
                pieces = text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
                return b"".join(map(self.__getitem__, pieces)) + end
        except _CloseSpaces:
            pass
        pieces = _PIECE.findall(text)
        last = self._ids(pieces.pop()) if pieces else b""
        return b"".join(map(self.__getitem__, pieces)) + last + end


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """The cache of this worker for one tokenizer file."""
    return WordIds(path)
