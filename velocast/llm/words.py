"""Words of lower-cased texts, looked up in a bounded per-task memory."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import numpy as np

#: Runs of letters of any alphabet, among which may be signs such as ``½`` and ``²``.
_RUNS = re.compile(r"[^\W\d_]+")


def letter_words(text: str) -> list[str]:
    """The runs of letters of the lower-cased text."""
    runs = _RUNS.findall(text.lower())
    if all(map(str.isalpha, runs)):
        return runs
    return "".join(c if c.isalpha() else " " for c in " ".join(runs)).split()


class WordValues(dict):
    """A number for each word, computed at its first use; forgotten together beyond ``max_words`` (None: never)."""

    def __init__(self, value_of: Callable[[str], float], max_words: int | None = 500_000) -> None:
        super().__init__()
        self._value_of = value_of
        self._max_words = max_words

    def __missing__(self, word: str) -> float:
        value = self[word] = self._value_of(word)
        return value

    def of(self, words: Iterable[str], dtype: type = np.float64) -> np.ndarray:
        if self._max_words is not None and len(self) > self._max_words:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), dtype)
