"""A bounded memory of encoded words, kept by a worker across its tasks."""

from __future__ import annotations

from collections.abc import Callable

#: Words kept at once, about 220 bytes each; the memory starts afresh when it is full.
WORDS = 600_000
LONGEST = 48


class WordCache(dict):
    """Encodes a word when it is first asked for. Very long words are not kept."""

    def __init__(self, encode: Callable[[str], bytes], words: int = WORDS):
        super().__init__()
        self.encode, self.words = encode, words

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        if len(word) <= LONGEST:
            if len(self) >= self.words:
                self.clear()
            self[word] = ids
        return ids
