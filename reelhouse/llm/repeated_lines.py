"""Remove lines that many documents share.

How many documents hold a line is kept in arrays, not in a table of lines.  All distinct
line hashes are dealt into shards; each shard gets a minimal perfect hash function, which
gives every line its own place in an array of fingerprints and one of counts.  Documents
send only hashes to these arrays, and one for a whole block of documents, so a line that
stands in every document is as cheap as any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from reelhouse.sources.storage import fresh_dir

SPACE = b" \t\n\x0b\x0c\r"
ARRAYS = "shard long, sizes array<long>, bits binary, marks binary, counts binary"


class PerfectHash:
    """Gives each of n distinct 128-bit keys its own number from 0 to n - 1.

    Keys are thrown into twice as many slots; those alone in a slot stay, the others go on
    to the next level.  A key's number is its slot's rank among all slots taken.
    """

    def __init__(self, sizes: list[int], bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.rank = np.cumsum(bits, dtype=np.int64) - 1

    @staticmethod
    def slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys[:, 0] ^ np.uint64((level * 0x9E3779B97F4A7C15 + 1) & (2**64 - 1))) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ (mixed >> np.uint64(31)) ^ keys[:, 1]) * np.uint64(0x94D049BB133111EB)
        return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys``: n rows of two unsigned 64-bit integers, no row twice."""
        sizes, bits = [], []
        while len(keys):
            size = 2 * len(keys) + 1
            slots = cls.slots(keys, len(sizes), size)
            taken = np.bincount(slots, minlength=size) == 1
            sizes.append(size)
            bits.append(taken)
            keys = keys[~taken[slots]]
        return cls(sizes, np.concatenate(bits) if bits else np.zeros(0, bool))

    def index(self, keys: np.ndarray) -> np.ndarray:
        """The keys' numbers; -1 for one that reaches no level, so surely is none of the n."""
        found, left, base = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = base + self.slots(keys[left], level, size)
            hit = self.bits[at]
            found[left[hit]] = self.rank[at[hit]]
            left, base = left[~hit], base + size
        return found


def line_keys(text: str | None, min_chars: int = 1) -> list[bytes | None]:
    """A 128-bit hash for each line; None for one with fewer than ``min_chars`` characters.

    Lines that differ only in white space at their ends or in the case of A-Z are the same.
    """
    keys = (line.strip(SPACE).lower() for line in (text or "").encode("utf-8", "surrogatepass").split(b"\n"))
    if min_chars <= 1:
        return [xxhash.xxh3_128_digest(key) if key else None for key in keys]
    return [xxhash.xxh3_128_digest(key) if len(key.decode("utf-8", "surrogatepass")) >= min_chars else None for key in keys]


def _pairs(table: pa.Table) -> np.ndarray:
    return np.stack([table.column(c).to_numpy().view(np.uint64) for c in ("h1", "h2")], 1)


def block_lines(blocked: DataFrame, min_chars: int) -> DataFrame:
    """(block, h1, h2, docs): how many documents of a block hold a line.

    If ``blocked`` has a third column ``holder``, also ``first``, the smallest of a line's holders.
    """
    named = "holder" in blocked.columns

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [set(line_keys(text.as_py(), min_chars)) - {None} for text in batch.column(1)]
            pairs = np.frombuffer(b"".join(k for keys in held for k in keys), np.int64).reshape(-1, 2)
            blocks = np.repeat(batch.column(0).to_numpy(), [len(keys) for keys in held])
            columns = [pa.array(blocks), pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())]
            if named:
                columns.append(batch.column(2).take(pa.array(np.repeat(np.arange(len(batch)), [len(keys) for keys in held]))))
            yield pa.RecordBatch.from_arrays(columns, ["block", "h1", "h2", "holder"][: len(columns)])

    schema = StructType.fromDDL("block long, h1 long, h2 long")
    lines = blocked.mapInArrow(read, StructType([*schema, blocked.schema["holder"]]) if named else schema)
    first = [F.min("holder").alias("first")] if named else []
    return lines.groupBy("block", "h1", "h2").agg(F.count("*").alias("docs"), *first)


def index_lines(lines: DataFrame) -> DataFrame:
    """One row of arrays for each shard: (shard, sizes, bits, marks, counts), and ``firsts`` if ``lines`` has ``first``.

    ``lines``: shard, h1, h2, docs, a line in any number of rows.  Marks are the low 32 bits
    of h2; counts stop at 2^32 - 1.
    """
    named = "first" in lines.columns
    kinds = StructType.fromDDL(ARRAYS)
    if named:
        kinds = StructType([*kinds, StructField("firsts", ArrayType(lines.schema["first"].dataType))])
    schema = to_arrow_schema(kinds)

    def build(table: pa.Table) -> pa.Table:
        keys = _pairs(table)
        places = PerfectHash.build(keys)
        order = np.argsort(places.index(keys))
        marks = keys[order, 1].astype(np.uint32)
        counts = np.minimum(table.column("docs").to_numpy()[order], 2**32 - 1).astype(np.uint32)
        row = {"shard": table.column("shard")[0].as_py(), "sizes": places.sizes, "bits": np.packbits(places.bits).tobytes(), "marks": marks.tobytes(), "counts": counts.tobytes()}
        if named:
            row["firsts"] = table.column("first").take(pa.array(order)).to_pylist()
        return pa.Table.from_pylist([row], schema)

    first = [F.min("first").alias("first")] if named else []
    return lines.groupBy("shard", "h1", "h2").agg(F.sum("docs").alias("docs"), *first).groupBy("shard").applyInArrow(build, kinds)


def look_up(lines: DataFrame, arrays: DataFrame, min_docs: int) -> DataFrame:
    """The (block, h1, h2) of ``lines`` whose count in the arrays is ``min_docs`` or more, with ``first`` if the arrays have it.

    A shard's arrays come first in its partition, then its lines stream past them.
    """
    named = "firsts" in arrays.columns
    schema = StructType.fromDDL("block long, h1 long, h2 long")
    if named:
        schema = StructType([*schema, StructField("first", arrays.schema["firsts"].dataType.elementType)])
    names = to_arrow_schema(schema)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = places = marks = counts = firsts = None
        for batch in batches:
            shards, isnt = batch.column("shard").to_numpy(), batch.column("bits").is_null().to_numpy(zero_copy_only=False)
            keys = np.stack([batch.column(c).fill_null(0).to_numpy().view(np.uint64) for c in ("h1", "h2")], 1)
            often, held = np.zeros(len(batch), bool), []
            starts = np.flatnonzero(~isnt)
            for first, last in zip([0, *starts], [*starts, len(batch)], strict=True):
                if first < len(batch) and not isnt[first]:
                    shard, sizes = shards[first], batch.column("sizes")[first].as_py()
                    bits = np.unpackbits(np.frombuffer(batch.column("bits")[first].as_py(), np.uint8), count=sum(sizes)).astype(bool)
                    places = PerfectHash(sizes, bits)
                    marks, counts = (np.frombuffer(batch.column(c)[first].as_py(), np.uint32) for c in ("marks", "counts"))
                    firsts = batch.column("firsts")[first].values if named else None
                    first += 1
                if first < last:
                    assert (shards[first:last] == shard).all()
                    at = places.index(keys[first:last])
                    often[first:last] = (at >= 0) & (marks[at] == keys[first:last, 1].astype(np.uint32)) & (counts[at] >= min_docs)
                    if named:
                        held.append(firsts.take(pa.array(at[often[first:last]])))
            found = batch.select(["block", "h1", "h2"]).filter(pa.array(often))
            if named:
                found = pa.RecordBatch.from_arrays([*found.columns, pa.concat_arrays(held) if held else pa.array([], names.field("first").type)], schema=names)
            yield found

    both = lines.select("shard", "block", "h1", "h2").unionByName(arrays, allowMissingColumns=True)
    return both.repartition("shard").sortWithinPartitions("shard", F.col("bits").isNull()).mapInArrow(probe, schema)


def drop_repeated_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, block_docs: int = 256, shard_lines: int = 8192, keep_first: bool = False) -> DataFrame:
    """``docs`` without the lines that stand in ``min_docs`` documents or more, plus ``n_lines`` and ``n_dropped``.

    Lines with fewer than ``min_chars`` characters always stay.  ``n_lines`` counts a
    document's lines before dropping; null and empty texts have one empty line, and stay as
    they are.  Each row counts as a document, repeated rows too.  Columns of ``docs`` named
    n_lines or n_dropped are replaced.

    With ``keep_first``, a repeated line stays in the document with the smallest ``doc_id``
    of those that hold it, so that every line is still found somewhere.  A null id comes last.

    About ``block_docs`` documents ask for their lines together, and about ``shard_lines``
    lines share a perfect hash; both only set how the work is cut up.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_lines", "n_dropped")
    blocks = docs.count() // block_docs + 1
    hashed = [F.col(f"`{f.name}`") for f in docs.schema if not isinstance(f.dataType, MapType)]
    block = F.pmod(F.xxhash64(*hashed), F.lit(blocks))

    stored = fresh_dir(spark, "block-lines")
    holder = [F.col("doc_id").alias("holder")] if keep_first else []
    block_lines(docs.select(block.alias("block"), "text", *holder), min_chars).write.parquet(stored)
    lines = spark.read.parquet(stored)
    lines = lines.withColumn("shard", F.pmod("h1", F.lit(ceil(lines.count() / shard_lines) or 1)))
    often = look_up(lines, index_lines(lines), min_docs)

    schema = StructType([*docs.schema.fields, *StructType.fromDDL("n_lines long, n_dropped long").fields])
    at = docs.columns.index("text")
    id_at = docs.columns.index("doc_id") if keep_first else None

    def cut(rows: pa.Table, found: pa.Table) -> pa.Table:
        stays = found.column("first").to_pylist() if keep_first else [None] * len(found)
        gone = dict(zip((pair.tobytes() for pair in _pairs(found)), stays, strict=True))
        texts, n_lines, n_dropped = [], [], []
        inner = rows.column("row").combine_chunks()
        parts = inner.flatten() if isinstance(inner, pa.StructArray) else pa.concat_arrays(inner.chunks).flatten()
        ids = parts[id_at].to_pylist() if keep_first else [None] * len(rows)
        for doc_id, text in zip(ids, parts[at].to_pylist(), strict=True):
            keys = line_keys(text, min_chars)
            kept = [i for i, key in enumerate(keys) if key not in gone or (keep_first and gone[key] == doc_id)]
            n_lines.append(len(keys))
            n_dropped.append(len(keys) - len(kept))
            if len(kept) < len(keys):
                split = text.split("\n")
                text = "\n".join(split[i] for i in kept)
            texts.append(text)
        parts[at] = pa.array(texts, parts[at].type)
        return pa.Table.from_arrays([*parts, pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())], schema.names)

    rows = docs.select(block.alias("block"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    return rows.groupBy("block").cogroup(often.groupBy("block")).applyInArrow(cut, schema)
