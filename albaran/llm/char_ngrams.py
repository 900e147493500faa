"""Character n-grams of many texts at once, as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

BLANK = 32


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Whether each Unicode code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def groups(texts: list[str | None], chars: int = 500_000) -> Iterator[tuple[int, list[str]]]:
    """Runs of whole texts with about so many characters: (first index, texts)."""
    first, run, size = 0, [], 0
    for i, text in enumerate(texts):
        run.append(text or "")
        size += len(run[-1])
        if size >= chars:
            yield first, run
            first, run, size = i + 1, [], 0
    if run:
        yield first, run


def codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case code points with one blank for each run of other characters
    and around each text, and the text that each belongs to."""
    joined = np.frombuffer((" " + " ".join(texts) + " ").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    lengths = np.fromiter((len(t.lower()) for t in texts), np.int64, len(texts))
    owner = np.repeat(np.arange(len(texts)), lengths + 1)
    owner = np.append(owner[:1] if len(owner) else [0], owner)[: len(joined)]
    code = np.where(letters()[joined], joined, BLANK).astype(np.uint64)
    again = np.zeros(len(code), bool)
    again[1:] = (code[1:] == BLANK) & (code[:-1] == BLANK) & (owner[1:] == owner[:-1])
    return code[~again], owner[~again]


def ngrams(code: np.ndarray, owner: np.ndarray, n: int, inside: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hash and owner of each n-gram; blanks alone make none. ``inside``:
    only those within one word, which may take in the blanks beside it."""
    if len(code) < n:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    count = len(code) - n + 1
    h = np.full(count, n, np.uint64)
    for i in range(n):
        h = (h ^ code[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    good = owner[:count] == owner[n - 1 :]
    if n == 1:
        good = good & (code != BLANK)
    elif inside:
        for i in range(1, n - 1):
            good &= code[i : i + count] != BLANK
    return (h >> np.uint64(32))[good], owner[:count][good]
