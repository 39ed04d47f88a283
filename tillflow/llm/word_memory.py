"""Results remembered by word, in a bounded amount of memory."""

from __future__ import annotations

from typing import Any, Callable

# What an entry takes besides its characters, counted in characters.
ENTRY_CHARACTERS = 40


class WordMemory(dict):
    """Looks results up by word and computes those that it doesn't hold.

    It holds words of up to ``characters`` in all, so texts of any kind can pass
    through it. Once half of that is reached, the words held become the older
    half and replace the one before; words that return move to the newer half.
    Words longer than ``longest``, such as whole paragraphs of scripts without
    spaces, hardly return and are never held.
    """

    def __init__(self, compute: Callable[[str], Any], characters: int = 40_000_000, longest: int = 64):
        super().__init__()
        self.compute, self.characters, self.longest = compute, characters, longest
        self.held = 0
        self.older: dict[str, Any] = {}

    def known(self, word: str) -> Any:
        """What is held for a word, or None."""
        return self.get(word) or self.older.get(word)

    def __missing__(self, word: str) -> Any:
        found = self.older.get(word)
        if found is None:
            found = self.compute(word)
        if len(word) <= self.longest:
            self.held += len(word) + ENTRY_CHARACTERS
            if self.held > self.characters // 2:
                self.older = dict(self)
                self.clear()
                self.held = len(word) + ENTRY_CHARACTERS
            self[word] = found
        return found
