"""Find passages of a benchmark in documents, allowing for a few edits.

A passage of n characters that stands in a text with at most e edits shares at least
n - q + 1 - q * e character q-grams with it, and these lie on diagonals (place in the text
less place in the passage) at most e apart.  So q-grams are counted in overlapping bands of
diagonals; only bands that reach the bound are aligned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Q = 7
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 22
#: A q-gram that a passage has more often isn't searched for.
REPEATS = 4


@cache
def _folded() -> np.ndarray:
    """Lower case of each character of the basic plane, white space as one kind of space."""
    chars = [chr(c) for c in range(0x10000)]
    return np.array([32 if c.isspace() else ord(c.lower()) if len(c.lower()) == 1 else ord(c) for c in chars], np.uint32)


def fold(text: str) -> np.ndarray:
    """Code points, one for each character, without differences in case or kind of space."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(codes < 0x10000, _folded()[codes & 0xFFFF], codes)


def qgrams(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the q-gram at each place."""
    n = max(0, len(codes) - Q + 1)
    wide, out = codes.astype(np.uint64), np.zeros(n, np.uint64)
    for k in range(Q):
        out = out * _STEP + wide[k : k + n]
    return out * _STEP


def edits_within(passage: np.ndarray, text: np.ndarray, most: int) -> tuple[int, int] | None:
    """(edits, start): the fewest edits that turn the passage into a part of ``text``, and where that begins.

    None if it takes over ``most``.  ``text`` starts up to 2 * ``most`` places before the passage
    may begin, so an alignment that costs little enough stays in a band of that width.
    """
    for start in (most, 0):  # a passage taken over as it is needs no alignment
        if np.array_equal(text[start : start + len(passage)], passage):
            return 0, start
    width = 4 * most + 1
    edit = 1 << 32  # a cell holds its edits and, below them, where its alignment began
    padded = np.concatenate([text, np.full(len(passage) + width, 2**32 - 1, np.uint32)])
    steps = np.arange(width) * edit
    row = np.arange(width)  # place i of the band in row r stands for r + i characters of text
    for r, char in enumerate(passage):
        row = np.minimum(row + (padded[r : r + width] != char) * edit, np.r_[row[1:], 2**30 * edit] + edit)
        row = np.minimum.accumulate(row - steps) + steps
        if row.min() >= (most + 1) * edit:
            return None
    return divmod(int(row.min()), edit)


def _times(grams: np.ndarray) -> np.ndarray:
    """How often each of ``grams`` occurs among them."""
    _, which, counts = np.unique(grams, return_inverse=True, return_counts=True)
    return counts[which]


class Passages:
    """An index of all q-grams of the benchmark's passages."""

    def __init__(self, items: list[tuple[int, str]], edits: float):
        self.items = [(i, fold(text)) for i, text in items if len(text) >= Q]
        lengths = np.array([len(c) for _, c in self.items], np.int64)
        # an edit changes at most Q q-grams, and at least one must be left
        self.edits = np.minimum((lengths * edits).astype(np.int64), (lengths - Q) // Q)
        self.bound = lengths - Q + 1 - Q * self.edits
        grams = [qgrams(c) for _, c in self.items]
        self.places = [np.arange(len(g)) for g in grams]
        for i, gram in enumerate(grams):
            # a line of dashes would meet every place of another one; the rest is enough, if edits leave some of it
            single = _times(gram) <= REPEATS
            if self.bound[i] > (~single).sum():
                self.bound[i] -= (~single).sum()
                grams[i], self.places[i] = gram[single], self.places[i][single]
        every = np.concatenate([np.empty(0, np.uint64), *grams])
        order = np.argsort(every, kind="stable")
        self.grams, self.first = np.unique(every[order], return_index=True)
        self.count = np.diff(np.r_[self.first, len(order)])
        self.owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.empty(0, np.int64), *self.places])[order]
        self.reach = 2 * int(lengths.max(initial=0))
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.grams >> np.uint64(64 - _FILTER_BITS)] = True

    def find(self, text: str | None) -> list[dict]:
        """Each passage in the text at its best place: item_id, start and edits."""
        codes = fold(text or "")
        grams = qgrams(codes)
        at = np.flatnonzero(self.filter[grams >> np.uint64(64 - _FILTER_BITS)])
        if not len(at):
            return []
        known = np.searchsorted(self.grams, grams[at])
        known[known == len(self.grams)] = 0
        same = self.grams[known] == grams[at]
        at, known = at[same], known[same]
        if len(at):  # a passage found within a long run of one character is also found near its ends
            opens = np.r_[True, (at[1:] != at[:-1] + 1) | (known[1:] != known[:-1])]
            first = np.flatnonzero(opens)
            length = np.diff(np.r_[first, len(at)])
            place = np.arange(len(at)) - np.repeat(first, length)
            near = (place < self.reach) | (np.repeat(length, length) - place <= self.reach)
            at, known = at[near], known[near]
        n = self.count[known]
        each = np.repeat(self.first[known] - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum()) if len(n) else np.empty(0, np.int64)
        owner, diagonal = self.owner[each], np.repeat(at, n) - self.place[each]
        enough = np.bincount(owner, minlength=len(self.items)) >= self.bound
        found = []
        for item in np.flatnonzero(enough):
            most, own = int(self.edits[item]), np.sort(diagonal[owner == item])
            # a band of e + 1 diagonals begins at each diagonal that has a q-gram
            within = np.searchsorted(own, own + most, "right") - np.arange(len(own))
            starts, best = own[within >= self.bound[item]], None
            until = None
            for start in np.unique(starts):
                if until is not None and start <= until:
                    continue
                until = start + most
                begin = max(0, int(start) - most)
                passage = self.items[item][1]
                met = edits_within(passage, codes[begin : int(start) + len(passage) + 4 * most + 1], most)
                if met and (best is None or met[0] < best["edits"]):
                    best = {"item_id": self.items[item][0], "start": begin + met[1], "edits": met[0]}
                    if not met[0]:
                        break
            if best:
                found.append(best)
        return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, edits: float = 0.1, block_items: int = 20_000) -> DataFrame:
    """``docs`` with ``leaks``: the benchmark passages in ``text``, an array of (item_id, start, edits).

    ``edits`` is the share of a passage's characters that may differ; case and kinds of
    white space never count.  Short passages may have fewer, so that 7 characters in a row
    stay as they are; those of fewer than 7, or without an id, are not searched for.
    Null and empty texts have no leaks; rows are neither dropped nor merged.  The benchmark
    is read in blocks of about ``block_items`` passages, all in one pass over ``docs``.
    """
    items = benchmark.where("text is not null and item_id is not null").select(F.col("item_id").cast("long"), "text")
    blocks = items.count() // block_items + 1
    docs = docs.drop("leaks")
    at = docs.columns.index("text")
    schema = StructType([*docs.schema.fields, *StructType.fromDDL("leaks array<struct<item_id: long, start: long, edits: long>>").fields])
    kind = to_arrow_schema(schema).field("leaks").type

    def search(passages: Passages, first: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                before = [[]] * len(batch) if first else batch.column(len(schema) - 1).to_pylist()
                leaks = [old + passages.find(text.as_py()) for old, text in zip(before, batch.column(at), strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(schema) - 1], pa.array(leaks, kind)], schema.names)

        return run

    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).distinct().collect()
        docs = docs.mapInArrow(search(Passages(sorted(map(tuple, block)), edits), k == 0), schema)
    return docs
