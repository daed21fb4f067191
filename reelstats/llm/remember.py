"""A bounded memory of what was worked out for short texts."""

from __future__ import annotations

from collections.abc import Callable

#: New words worked out together; bounds what a tokenizer holds for them meanwhile.
AT_ONCE = 4096


class Remembered:
    """Values of ``compute`` for words, which takes a list of distinct new words.

    The newest ``most`` words and what was used since the last ``most`` before
    them are kept; words over ``longest`` characters are worked out each time.
    """

    def __init__(self, compute: Callable[[list[str]], list], most: int = 300_000, longest: int = 64):
        self.compute, self.most, self.longest = compute, most, longest
        self.young: dict = {}
        self.old: dict = {}

    def forget(self) -> None:
        """Give the memory back."""
        self.young, self.old = {}, {}

    def __call__(self, words: list[str]) -> list:
        found = list(map(self.young.get, words))
        if None not in found:
            return found
        missing = {w for w, value in zip(words, found) if value is None}
        values = {w: self.old[w] for w in missing if w in self.old}
        new = [w for w in missing if w not in values]
        for k in range(0, len(new), AT_ONCE):
            some = new[k : k + AT_ONCE]
            values.update(zip(some, self.compute(some)))
        if len(self.young) > self.most:
            self.young, self.old = {}, self.young
        self.young.update((w, value) for w, value in values.items() if len(w) <= self.longest)
        return [values[w] if value is None else value for w, value in zip(words, found)]
