"""Token ids of whole texts put together from those of their words, which repeat."""

from __future__ import annotations

from array import array
from collections.abc import Callable

import numpy as np
import regex

# How byte-level vocabularies split text before merging: contractions, words, numbers, other signs, spaces.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Words whose ids one Python worker remembers: those met since the last turn, and as many from before it.
REMEMBERED_WORDS = 300_000

split_pieces = regex.compile(SPLIT_PATTERN).findall


def byte_letters() -> dict[int, str]:
    """The stand-in of each byte in vocabulary files: itself if printable, or the next free code point from 256."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class _Known(dict):
    """Ids of words by word, worked out when first asked for."""

    def __init__(self, find: Callable[[str], bytes | None]):
        super().__init__()
        self.find = find

    def __missing__(self, word: str) -> bytes | None:
        self[word] = found = self.find(word)
        return found


class WordIds:
    """Encodes texts for byte-level vocabularies that split text by ``SPLIT_PATTERN``.

    Such an encoder never joins what stands before " word" with it, so a text's ids are those of
    its words in turn, each word with the space before it. A space that is followed by more
    white space or by the end belongs to a longer run; texts with such a run are encoded whole.
    ``encode_text`` gives the ids of any text and ``encode_piece`` those of one piece of the
    split; names of ``special`` tokens inside a word leave it to ``encode_text``.
    """

    def __init__(self, encode_text: Callable[[str], list[int]], encode_piece: Callable[[str], list[int]], special: list[str], remembered: int = REMEMBERED_WORDS):
        self.encode_text, self.encode_piece, self.special = encode_text, encode_piece, special
        self.remembered, self.known, self.before = remembered, _Known(self._word), {}

    def of_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end (int32) and the number of ids of each text."""
        if len(self.known) > self.remembered:
            self.before, self.known = self.known, _Known(self._word)
        found, ids_of = [], self.known.__getitem__
        for text in texts:
            words = text.split(" ")
            rest = list(map(ids_of, words[1:]))
            if None in rest:
                found.append(array("i", self.encode_text(text)).tobytes())
            else:
                found.append(array("i", self.encode_text(words[0])).tobytes() + b"".join(rest))
        return np.frombuffer(b"".join(found), np.int32), np.array([len(ids) // 4 for ids in found], np.int64)

    def _word(self, word: str) -> bytes | None:
        """The ids of a word with a space before it; None if the space belongs to a run of white space."""
        if word in self.before:
            return self.before[word]
        if not word or word[0].isspace():
            return None
        text = f" {word}"
        if word.isascii() and word.isalpha():
            return array("i", self.encode_piece(text)).tobytes()
        if any(name in word for name in self.special):
            return array("i", self.encode_text(text)).tobytes()
        stem = word.rstrip(".,;:!?")
        if stem != word and stem[-1:].isalnum():
            # Closing marks are a piece of their own, and the word before them is often known.
            return self.known[stem] + array("i", self.encode_piece(word[len(stem) :])).tobytes()
        head, *rest = split_pieces(text)
        if not rest:
            return array("i", self.encode_piece(head)).tobytes()
        ids = array("i")
        for piece in rest:
            ids.extend(self.encode_piece(piece))
        return self.known[head[1:]] + ids.tobytes()
