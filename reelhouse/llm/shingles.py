"""Sets of word shingles, hashed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BYTES = np.arange(256, dtype=np.uint8)
SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)
_VALUES[65:91] = _VALUES[97:123]  # A-Z count as a-z
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit integers evenly; different ones stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, hash) of each word, a longest run of bytes without white space."""
    at = np.flatnonzero(~SPACE[data])
    if not len(at):
        return at, np.empty(0, np.uint64)
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1] + 1])
    place = np.arange(len(at)) - np.repeat(first, np.diff(np.r_[first, len(at)]))
    powers = np.cumprod(np.full(place.max() + 1, _STEP))
    return at[first], mix(np.add.reduceat(_VALUES[data[at]] * powers[place], first))


def shingle_sets(texts: list[str | None], words: int, chunk: int = 1 << 20) -> Iterator[np.ndarray]:
    """For each text its distinct shingles of ``words`` words, as sorted 64-bit hashes.

    A text with fewer words has one shingle, all of them; one without words has none.
    Texts are hashed together up to ``chunk`` bytes.
    """
    held: list[bytes] = []
    size = 0
    for text in texts:
        held.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(held[-1]) + 1
        if size >= chunk:
            yield from _sets(held, words)
            held, size = [], 0
    if held:
        yield from _sets(held, words)


def _sets(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    starts, hashes = word_hashes(np.frombuffer(b" ".join(texts), np.uint8))
    ends = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))
    rolled = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        rolled = rolled * _STEP + hashes[k : k + len(rolled)]
    rolled = mix(rolled)
    begin = 0
    for end in ends:
        if end - begin >= words:
            yield np.unique(rolled[begin : end - words + 1])
        elif end > begin:
            whole = np.full(1, end - begin, np.uint64)
            for k in range(begin, end):
                whole = whole * _STEP + hashes[k : k + 1]
            yield mix(whole)
        else:
            yield np.empty(0, np.uint64)
        begin = end
