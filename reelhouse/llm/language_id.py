"""Tell a text's language by the rank order of its letter n-grams.

Each language has a profile: its most frequent 1- to 3-grams, most frequent first.  A
text's own list is compared with each profile by how far its n-grams are out of place;
the language with the smallest distance wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
_BITS = 21  # a code point's width in a packed n-gram


@cache
def letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngrams(text: str) -> np.ndarray:
    """All 1- to 3-grams of the text's words in lower case, packed into integers.

    A word's first and last n-grams include the space beside it, packed as 0.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    codes = np.where(letters()[codes], codes, 0)
    codes = codes[np.r_[True, (codes[1:] != 0) | (codes[:-1] != 0)]]
    two = codes[:-1] << _BITS | codes[1:]
    three = codes[:-2] << 2 * _BITS | two[1:]
    return np.concatenate([codes[codes != 0], two[two != 0], three[(codes[1:-1] != 0)]])


def learn_profiles(docs: DataFrame, length: int = 400) -> dict[str, np.ndarray]:
    """The ``length`` most frequent n-grams of each language, from all rows with text and lang."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, langs = batch.column(0), np.array(batch.column(1).to_pylist(), object)
            for lang in dict.fromkeys(langs):
                rows = np.flatnonzero(langs == lang)
                for part in np.array_split(rows, len(rows) // 200 + 1):
                    grams, n = np.unique(np.concatenate([ngrams(texts[i].as_py()) for i in part]), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(n)], ["lang", "gram", "n"])

    sums = (
        docs.where("text is not null and lang is not null")
        .select("text", "lang")
        .mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = sums.withColumn("rank", rank).where(F.col("rank") <= length).orderBy("lang", "rank").collect()
    profiles: dict[str, list[int]] = {}
    for row in top:
        profiles.setdefault(row.lang, []).append(row.gram)
    return {lang: np.array(grams) for lang, grams in profiles.items()}


class Ranker:
    """Compares texts with profiles of one length."""

    def __init__(self, profiles: dict[str, np.ndarray]):
        self.langs = sorted(profiles)
        self.length = max(map(len, profiles.values()), default=0)
        self.grams = np.unique(np.concatenate([np.empty(0, np.int64), *profiles.values()]))
        # rank of each known n-gram in each language; out of the profile: its length
        self.ranks = np.full((len(self.grams) + 1, len(self.langs)), self.length)
        for k, lang in enumerate(self.langs):
            self.ranks[np.searchsorted(self.grams, profiles[lang]), k] = np.arange(len(profiles[lang]))

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, score): the score is the winner's share of all languages' nearness."""
        grams, n = np.unique(ngrams(text or ""), return_counts=True)
        if not len(grams) or not self.langs:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.grams, grams)
        at[at == len(self.grams)] = 0
        known = np.where(self.grams[at] == grams, at, len(self.grams))
        ranks = self.ranks[known]
        # equally frequent n-grams take the order they have over all languages
        top = np.lexsort((grams, ranks.sum(1), -n))[: self.length]
        apart = np.abs(ranks[top] - np.arange(len(top))[:, None])
        apart[ranks[top] == self.length] = self.length
        near = 1.0 - apart.sum(0) / (self.length * len(top))
        best = int(near.argmax())
        return self.langs[best], float(near[best] / near.sum()) if near.sum() > 0 else 0.0


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """Each row's ``doc_id``, ``lang_pred`` and ``score`` (0 to 1) from its whole ``text``.

    A text that is null or has no letter gives ``und`` and 0.  With equal distances the
    language first in alphabetical order wins.  Repeated rows are all kept.
    """
    ranker = Ranker(profiles)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [ranker.predict(text.as_py()) for text in batch.column(1)]
            langs, scores = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {dict(docs.dtypes)['doc_id']}, lang_pred string, score double")
