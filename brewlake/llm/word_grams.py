"""Find the word n-grams of a small text collection in large texts.

Words are runs of letters and digits (all characters beyond ASCII count as
letters), A-Z in lower case.  Each word of the collection has a number from 1;
the number of an n-gram is that of its words in the base of the vocabulary, so
equal numbers mean equal words.  Words outside the collection are 0 and no part
of any n-gram.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

_KEPT = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() and b < 0x80 else 0x20
    for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_KEPT).split()


class Vocabulary(dict):
    """Word -> its number; 0 for other words."""

    def __init__(self, texts: Iterable[str]):
        super().__init__()
        for text in texts:
            for word in words_of(text):
                self.setdefault(word, len(self) + 1)

    def __missing__(self, word: bytes) -> int:
        return 0

    def numbers(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def longest(self) -> int:
        """The most words an n-gram can have for its number to fit 63 bits."""
        return int(63 / np.log2(len(self) + 2))

    def grams(self, numbers: np.ndarray, n: int) -> np.ndarray:
        """Number of the n-gram at each place, 0 where it holds another word."""
        if len(numbers) < n:
            return np.zeros(0, np.int64)
        size = len(numbers) - n + 1
        out, known = np.zeros(size, np.int64), np.ones(size, bool)
        for i in range(n):
            part = numbers[i : i + size]
            out = out * (len(self) + 1) + part
            known &= part > 0
        return np.where(known, out, 0)
