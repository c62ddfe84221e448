"""Find phrases whose words occur together far more often than apart.

Texts repeat themselves, so phrases are counted in a parsed form.  Certain words, picked by
their hash, start a new chunk wherever they stand.  The same passage is thus cut the same way
in every text, and a dictionary of distinct chunks with their frequencies is shorter than the
texts.  A chunk also holds the next few words, so that phrases across its end are seen whole;
each phrase counts in the chunk where it starts.

Most phrases are rare.  Short ones are counted first, and longer ones only where all of their
parts are frequent.  Counts go by 64-bit hashes; only frequent phrases are looked up in a chunk
that holds them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.bits import filter_of, may_hold
from reelhouse.llm.near_duplicates import stored
from reelhouse.llm.shingles import mix, word_hashes

#: One word in so many starts a chunk, and so does the word after so many that don't.
EVERY, LONGEST = 32, 256
#: Breaks between pieces become line feeds, white space within them becomes a space.
BREAKS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n\n\n\n\n\n\n\n\n ")
STEP = np.uint64(0x9E3779B97F4A7C15)


def plain(texts: list[str | None]) -> bytes:
    """All texts in lower case, a NUL and a line feed after each, with one separator between words."""
    data = b"".join((text or "").encode("utf-8", "surrogatepass").replace(b"\0", b"\xff") + b"\n\0\n" for text in texts).lower().translate(BREAKS)
    for run, one in ((b"  ", b" "), (b" \n", b"\n"), (b"\n ", b"\n"), (b"\n\n", b"\n")):
        while run in data:
            data = data.replace(run, one)
    return data


def chunks_of(texts: list[str | None], overlap: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """All chunks of ``texts``, how many words each has of its own, and which text it is from.

    Up to ``overlap`` words of the same text follow a chunk's own.
    """
    joined = plain(texts)
    data = np.frombuffer(joined, np.uint8)
    starts, hashes = word_hashes(data)
    ends = data[starts] == 0  # the words between texts
    text = np.cumsum(ends) - ends
    opens = np.r_[True, ends[:-1]] & ~ends
    first = np.flatnonzero(opens | ends | (hashes % np.uint64(EVERY) == 0))
    run = np.arange(len(starts)) - np.repeat(first, np.diff(np.r_[first, len(starts)]))
    begin = np.flatnonzero(run % LONGEST == 0)
    own = np.diff(np.r_[begin, len(starts)])
    begin, own = (x[~ends[begin]] for x in (begin, own))
    last = np.minimum(begin + own + overlap, np.flatnonzero(ends)[text[begin]])
    spans = zip(starts[begin].tolist(), (starts[last] - 1).tolist(), strict=True)
    return [joined[a:b] for a, b in spans], own, text[begin]


def parse(docs: DataFrame, overlap: int) -> DataFrame:
    """(lang, chunk, own, times, id): the dictionary of distinct chunks in each language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                chunks, own, text = chunks_of(part.column(1).to_pylist(), overlap)
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(text, pa.int64())), pa.array(chunks, pa.binary()), pa.array(own, pa.int32())], ["lang", "chunk", "own"])

    cut = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(run, "lang string, chunk binary, own int")
    return cut.groupBy("lang", "chunk", "own").agg(F.count("*").alias("times")).withColumn("id", F.monotonically_increasing_id())


class Phrases:
    """The phrases that start among the own words of some chunks."""

    def __init__(self, langs: pa.Array, chunks: pa.Array, own: np.ndarray) -> None:
        texts = chunks.to_pylist()
        self.data = b"\n".join([b"", *texts])
        data = np.frombuffer(self.data, np.uint8)
        self.starts, self.hashes = word_hashes(data)
        sizes = np.array([len(text) + 1 for text in texts], np.int64)
        opens = np.searchsorted(self.starts, np.cumsum(sizes) - sizes)
        self.row = np.repeat(np.arange(len(texts)), np.diff(np.r_[opens, len(self.starts)]))
        self.own = np.arange(len(self.row)) - opens[self.row] < own[self.row]
        self.piece = np.cumsum(data[self.starts - 1] == 10)
        salts = {lang: xxhash.xxh3_64_intdigest(lang) for lang in langs.unique().to_pylist()}
        self.salt = np.array([salts[lang] for lang in langs.to_pylist()], np.uint64)[self.row]

    def keys(self, size: int) -> np.ndarray:
        """A hash of the ``size`` words from each word on."""
        count = max(0, len(self.row) - size + 1)
        rolled = self.salt[:count] + np.uint64(size)
        for k in range(size):
            rolled = rolled * STEP + self.hashes[k : k + count]
        return mix(rolled).view(np.int64)

    def places(self, size: int) -> np.ndarray:
        """Where phrases of ``size`` words start: among a chunk's own, with all words in one piece."""
        count = max(0, len(self.row) - size + 1)
        return np.flatnonzero(self.own[:count] & (self.piece[:count] == self.piece[size - 1 :]))

    def text(self, start: int, size: int) -> str:
        end = self.starts[start + size] - 1 if start + size < len(self.starts) else len(self.data)
        return self.data[self.starts[start] : end].replace(b"\xff", b"\0").decode("utf-8", "surrogatepass")


def count_phrases(chunks: DataFrame, size: int, shorter: np.ndarray | None) -> DataFrame:
    """(key, a, id): how often each phrase of ``size`` words occurs, and a chunk that holds it.

    ``shorter`` is a filter of frequent phrases with one word less; those that can't be made of
    two such aren't counted.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Phrases(batch.column(0), batch.column(1), batch.column(2).to_numpy())
            at = found.places(size)
            if shorter is not None:
                known = may_hold(shorter, found.keys(size - 1))
                at = at[known[at] & known[at + 1]]
            if not len(at):
                continue
            key = found.keys(size)[at]
            order = np.argsort(key)
            key, row = key[order], found.row[at[order]]
            first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
            times = np.add.reduceat(batch.column(3).to_numpy()[row], first)
            yield pa.RecordBatch.from_arrays([pa.array(key[first]), pa.array(times), pa.array(batch.column(4).to_numpy()[row[first]])], ["key", "a", "id"])

    counted = chunks.select("lang", "chunk", "own", "times", "id").mapInArrow(run, "key long, a long, id long")
    return counted.groupBy("key").agg(F.sum("a").alias("a"), F.min("id").alias("id"))


def spell_out(counted: DataFrame, chunks: DataFrame, size: int) -> DataFrame:
    """(lang, phrase, words, a) of counted phrases, read from the chunks that hold them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Phrases(batch.column(0), batch.column(1), batch.column(2).to_numpy())
            at = found.places(size)
            at = at[found.keys(size)[at] == batch.column(3).to_numpy()[found.row[at]]]
            row, first = np.unique(found.row[at], return_index=True)
            phrases = [found.text(k, size) for k in at[first]]
            columns = [batch.column(0).take(pa.array(row)), pa.array(phrases, pa.string()), pa.array([size] * len(row), pa.int32()), batch.column(4).take(pa.array(row))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "words", "a"])

    held = counted.join(chunks, "id").select("lang", "chunk", "own", "key", "a")
    return held.mapInArrow(run, "lang string, phrase string, words int, a long")


def exact(column: str) -> Column:
    """A count as a decimal, whose products stay exact."""
    return F.col(column).cast("decimal(18,0)")


def find_collocations(docs: DataFrame, longest: int = 3, least: int = 10, most: int = 2000, covered: int = 50) -> DataFrame:
    """The ``most`` best-scored phrases of 2 to ``longest`` words in each ``lang`` of ``docs`` (lang, text).

    Texts are cut into pieces at ``.,;:!?`` and line breaks, and pieces into words at spaces
    and tabs; A-Z count as a-z.  A phrase lies within one piece and occurs at least ``least``
    times, overlaps included.  ``a`` is how often it occurs.  Cut in two, its parts occur ``l``
    and ``r`` times, and a * a / (l * r) is the cut's score in millionths, rounded down.  The
    lowest-scored cut counts, the first of equal ones.  A phrase goes if a longer one holds it
    and occurs at least ``covered`` per cent as often.  ``rank`` goes by score, then ``a``,
    then phrase; ``n`` is the number of all words in the language.

    Counts go by 64-bit hashes: among a million million phrases, one frequent phrase in ten
    million takes over the count of another.  Null texts are empty and a null language is ``und``.  Repeated rows count each time.
    """
    chunks = stored(parse(docs, longest - 1), "chunks")
    totals = chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("times")).alias("n"))
    # parts of a frequent phrase are at least as frequent
    levels, shorter = [], None
    for size in range(1, longest + 1):
        counted = stored(count_phrases(chunks, size, shorter).where(F.col("a") >= least), "counted")
        levels.append(spell_out(counted, chunks, size))
        shorter = filter_of(counted, "key") if size < longest else None
    frequent = stored(reduce(DataFrame.union, levels), "frequent")
    phrases = frequent.where("words > 1")

    part = lambda first, size: F.array_join(F.slice(F.split("phrase", " "), first, size), " ")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumn("left", part(F.lit(1), F.col("k"))).withColumn("right", part(F.col("k") + 1, F.col("words") - F.col("k")))
    for name, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(frequent.select("lang", F.col("phrase").alias(name), F.col("a").alias(count)), ["lang", name])
    # div gives a whole number without rounding anything before
    cuts = cuts.withColumn("a2", exact("a") * exact("a") * 1_000_000).withColumn("lr", exact("l") * exact("r"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("a2 div lr").alias("score"), "k", "l", "r")).alias("cut"))

    inner = phrases.where("words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    inner = inner.withColumn("at", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
    holders = inner.groupBy("lang", part(F.col("at"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer"))
    alone = scored.join(holders, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))

    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    best = alone.withColumn("rank", rank.cast("long")).where(F.col("rank") <= most)
    return best.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
