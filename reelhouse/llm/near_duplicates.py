"""Group documents whose sets of word shingles overlap almost fully.

Sets are sketched by rounds of bin placement: in every round each shingle falls into one
random bin, and a bin keeps its smallest value of the first round that reached it; the
last rounds fill bin after bin, so each sketch is complete.  Two sets agree in a bin about
as often as they overlap.  Documents that agree in a band of bins are candidates, and
links are confirmed on full sets.

A group of n copies doesn't make n^2 pairs: equal sets count once, and each document is
compared with one hub of its band.  Where a passage that many documents share fills a band,
that hub may be unlike most of them, so later rounds split each band by a second band:
near copies agree in both far more often than others do, and the parts have their own hubs.

Hubs only save work.  What they leave apart is joined exactly: two sets that overlap enough
have one of their rarest shingles in common, so sets of different groups that share such a
shingle are compared too.  Whole sets are moved only for pairs whose sketches are near enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.bits import filter_of, may_hold
from reelhouse.llm.components import connected_components
from reelhouse.llm.shingles import mix, shingle_sets
from reelhouse.sources.storage import fresh_dir

BANDS, ROWS = 32, 4
BINS = BANDS * ROWS
#: About how many documents are compared with one copy of a hub's set.
SHARE_ROWS = 200
#: Shingles are counted by the low bits of their hashes, in so many slots.
SLOTS = 1 << 18


def stored(rows: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BINS`` values for each non-empty set."""
    filled = np.full(len(sets) * BINS, 2**64 - 1, np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    items = np.concatenate([np.empty(0, np.uint64), *sets])
    for step in range(2 * BINS):
        if not len(items):
            break
        value = mix(items + np.uint64((step + 1) * 0xD1342543DE82EF95 & (2**64 - 1)))
        bins = (value % np.uint64(BINS)).astype(np.int64) if step < BINS else step - BINS
        # the step leads, so an earlier round's value always wins
        np.minimum.at(filled, owner * BINS + bins, (value >> np.uint64(8)) | np.uint64(step << 56))
        if step < BINS:
            open_sets = (filled.reshape(-1, BINS) == 2**64 - 1).any(1)
            left = open_sets[owner]
            owner, items = owner[left], items[left]
        # in the last rounds only a bin that is still open can take a value
    return filled.reshape(-1, BINS)


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One integer for each band of each sketch, different between bands."""
    keys = np.arange(BANDS, dtype=np.uint64)[None, :] + np.uint64(1)
    for k in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + sketch[:, k::ROWS])
    return keys.view(np.int64)


def sketch_bits(sketch: np.ndarray) -> np.ndarray:
    """Two bits of each value of each sketch, as four integers."""
    low = np.concatenate([sketch & np.uint64(1), sketch >> np.uint64(1) & np.uint64(1)], 1)
    return np.packbits(low.astype(bool), axis=1).view(np.int64)


def may_be_alike(one: str, two: str, percent: int) -> str:
    """A condition on two columns with ``bits`` that keeps all pairs that share ``percent`` of their union.

    A bin where sketches differ changes half of its bits.  The limit is 6.5 standard deviations
    above what pairs just alike enough have, which one in a thousand million of them exceeds.
    """
    apart = 1 - percent / 100
    most = BINS * apart + 6.5 * (BINS * (1.5 * apart - apart**2)) ** 0.5
    return " + ".join(f"bit_count({one}.bits[{k}] ^ {two}.bits[{k}])" for k in range(2 * BINS // 64)) + f" <= {int(most)}"


def node_of(shingles: np.ndarray) -> int | None:
    """A 64-bit hash of a set, null for an empty one."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63 if len(shingles) else None


def sign(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, node, bands, bits): ``node`` stands for the set of shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                sets = list(shingle_sets(part.column(1).to_pylist(), words))
                full = [i for i, s in enumerate(sets) if len(s)]
                bands: list = [None] * len(sets)
                bits: list = [None] * len(sets)
                made = sketches([sets[i] for i in full])
                for i, keys, some in zip(full, band_keys(made), sketch_bits(made), strict=True):
                    bands[i], bits[i] = keys, some
                columns = [part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(map(node_of, sets), pa.int64()), *(pa.array(x, pa.list_(pa.int64())) for x in (bands, bits))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "node", "bands", "bits"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, n_shingles long, node long, bands array<long>, bits array<long>")


def distinct_sets(docs: DataFrame, words: int) -> DataFrame:
    """(node, shingles): each set once, as sorted 32-bit hashes, which half as much disk holds.

    Two sets of a thousand shingles have one such hash in common by chance in 4,000 pairs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {node_of(s): np.unique(s.astype(np.uint32)).tobytes() for s in shingle_sets(batch.column(0).to_pylist(), words) if len(s)}
            yield pa.RecordBatch.from_arrays([pa.array(sets, pa.int64()), pa.array(sets.values(), pa.binary())], ["node", "shingles"])

    return docs.select("text").mapInArrow(run, "node long, shingles binary").groupBy("node").agg(F.first("shingles").alias("shingles"))


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (a, b) of ``pairs`` whose full sets share at least ``percent`` of their union.

    Many a can have the same b.  ``pairs`` also has ``share``, a part of b's pairs that one
    task can take; b's set is copied to each of its shares.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for left, right in zip(batch.column(2), batch.column(3), strict=True):
                one, two = (np.frombuffer(x.as_buffer(), np.uint32) for x in (left, right))
                at = np.searchsorted(two, one)
                shared = int((two[np.minimum(at, len(two) - 1)] == one).sum())
                alike.append(100 * shared >= percent * (len(one) + len(two) - shared))
            yield batch.select([0, 1]).filter(pa.array(alike, pa.bool_()))

    one = pairs.join(sets, pairs.a == sets.node).select("a", "b", "share", F.col("shingles").alias("left"))
    two = pairs.select(F.col("b").alias("node"), "share").distinct().join(sets, "node").select(F.col("node").alias("b"), "share", F.col("shingles").alias("right"))
    return one.join(two, ["b", "share"]).select("a", "b", "left", "right").mapInArrow(run, "a long, b long")


def count_shingles(sets: DataFrame) -> np.ndarray:
    """How many shingles of all sets fall into each slot; one that many sets share makes its slot stand out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.uint32)
        for batch in batches:
            for at in range(0, len(batch), 500):
                items = np.frombuffer(b"".join(batch.column(0).slice(at, 500).to_pylist()), np.uint32)
                total += np.bincount(items % SLOTS, minlength=SLOTS).astype(np.uint32)
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(range(16)), pa.array([x.tobytes() for x in np.split(total, 16)], pa.binary())], ["part", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_buffer(), np.uint32).astype(np.uint64) for x in table.column("counts"))
        return pa.table({"part": table.column("part")[:1], "counts": pa.array([np.minimum(total, 2**32 - 1).astype(np.uint32).tobytes()], pa.binary())})

    kinds = "part long, counts binary"
    rows = sets.select("shingles").mapInArrow(count, kinds).groupBy("part").applyInArrow(add, kinds).collect()
    return np.frombuffer(b"".join(bytes(row.counts) for row in sorted(rows)), np.uint32)


def rarest_shingles(sets: DataFrame, counts: np.ndarray, percent: int, wanted: np.ndarray | None = None) -> DataFrame:
    """(node, component, n, place, shingle): so many of each set's rarest shingles that two sets alike share one.

    All sets order their shingles by the same counts; ``place`` is where one stands in that order.
    With a filter of ``wanted`` shingles, most others are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part, sizes, rare = batch.slice(at, 500), [], []
                for x in part.column(2):
                    items = np.frombuffer(x.as_buffer(), np.uint32)
                    ranks = np.sort(counts[items % SLOTS].astype(np.uint64) << np.uint64(32) | items)
                    sizes.append(len(items))
                    rare.append(ranks[: len(items) * (100 - percent) // 100 + 1].astype(np.uint32).view(np.int32))
                lengths = [len(x) for x in rare]
                row = pa.array(np.repeat(np.arange(len(part)), lengths))
                place = np.concatenate([np.arange(k, dtype=np.int32) for k in lengths])
                columns = [part.column(0).take(row), part.column(1).take(row), pa.array(sizes, pa.int32()).take(row), pa.array(place), pa.array(np.concatenate(rare))]
                made = pa.RecordBatch.from_arrays(columns, ["node", "component", "n", "place", "shingle"])
                yield made if wanted is None else made.filter(pa.array(may_hold(wanted, np.concatenate(rare))))

    return sets.select("node", "component", "shingles").mapInArrow(run, "node long, component long, n int, place int, shingle int")


def pairs_apart(sets: DataFrame, bits: DataFrame, percent: int) -> DataFrame:
    """(a, b, size): all pairs of different components that may be alike, by ``rarest_shingles``.

    Most sets that share a rare shingle are of one component.  Only the others, b, look for
    partners, dealt to many tasks where a shingle is frequent; ``size`` is how many sets hold it.
    """
    # most shingles are in one component only, and go before anything else is moved
    counts = count_shingles(sets)
    found = rarest_shingles(sets, counts, percent).select("shingle", "component").groupBy("shingle")
    mixed = found.agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    mixed = stored(mixed.select("shingle"), "mixed-shingles")
    rare = rarest_shingles(sets, counts, percent, filter_of(mixed, "shingle"))
    rare = stored(rare.join(mixed, "shingle", "left_semi").join(bits, "node"), "mixed-sets")
    held = rare.groupBy("shingle", "component").count().groupBy("shingle")
    held = held.agg(F.max(F.struct("count", "component")).alias("most"), F.sum("count").alias("size"))
    held = held.select("shingle", "size", F.col("most.component").alias("main"), F.ceil(F.col("size") / SHARE_ROWS).alias("shares"))
    rows = rare.join(held, "shingle")
    one = rows.select("shingle", F.pmod(F.xxhash64("node"), "shares").alias("share"), F.struct("node", "component", "n", "place", "bits").alias("one"))
    two = rows.where("component <> main").select("shingle", "size", "main", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("share"), F.struct("node", "component", "n", "place", "bits").alias("two"))
    apart = "one.component <> two.component and (one.component = main or one.component < two.component)"
    # what follows the shared shingle in both orders must be enough
    enough = f"{100 + percent} * least(one.n - one.place, two.n - two.place) >= {percent} * (one.n + two.n)"
    met = one.join(two, ["shingle", "share"]).where(f"{apart} and {enough} and {may_be_alike('one', 'two', percent)}")
    return met.groupBy(F.col("one.node").alias("a"), F.col("two.node").alias("b")).agg(F.max("size").alias("size"))


def link_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, rounds: int = 4) -> DataFrame:
    """Each row's ``doc_id``, ``n_shingles`` and ``component_id``, and whether it is ``kept``.

    A document's set holds its distinct shingles of ``words`` words, A-Z in lower case; a
    text with fewer words is one shingle.  Documents are linked when they share at least
    ``percent`` of the union of their sets.  ``component_id`` is the smallest ``doc_id``
    that links lead to; a document is kept if that is its own.  Null and empty texts link
    with nothing.  Rows with a null id take part, but give no group its id.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    signed = stored(sign(docs, words), "signatures")
    texts = signed.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"), F.first("bits").alias("bits"))
    texts = stored(texts, "texts")
    second = lambda at, turn: F.hash(F.get("bands", (at + turn) % BANDS)).alias(f"second{turn}")
    keys = F.transform("bands", lambda band, at: F.struct(band.alias("band"), *(second(at, turn) for turn in range(1, rounds))))
    keyed = texts.select("node", F.inline(keys)).repartition("band")
    shared = keyed.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(keyed.join(shared, "band"), "band-members")
    # a text that others were copied from shares more bands with more documents than its copies do
    known = members.groupBy("node").agg(F.sum("size").alias("weight")).join(texts.select("node", "n", "bits"), "node")
    known = stored(known, "members").withColumn("component", F.col("node"))
    # computed again rather than stored with the signatures, and dealt by node once, so that no round moves all sets
    sets = distinct_sets(docs, words).repartition(parts, "node").persist(StorageLevel.DISK_ONLY)

    def alike(met: DataFrame) -> DataFrame:
        share = F.pmod(F.xxhash64("a"), F.ceil(F.col("size") / SHARE_ROWS)).alias("share")
        return stored(confirm(stored(met.select("a", "b", share), "pairs"), sets, percent), "links")

    edges = labels = None
    for turn in range(rounds):
        order = -F.col("weight") if turn == 0 else F.xxhash64("node", F.lit(turn))
        within = ["band"] if turn == 0 else ["band", f"second{turn}"]
        placed = members.select("node", *within).join(known, "node")
        hubs = placed.groupBy(within).agg(F.min(F.struct(order.alias("order"), "node", "n", "component", "bits")).alias("hub"), F.count("*").alias("size"))
        apart = f"component <> hub.component and 100 * least(n, hub.n) >= {percent} * greatest(n, hub.n)"
        met = placed.withColumn("own", F.struct("bits")).join(hubs, within).where(f"{apart} and {may_be_alike('own', 'hub', percent)}").groupBy(F.col("node").alias("a"), F.col("hub.node").alias("b")).agg(F.max("size").alias("size"))
        found = alike(met)
        if found.isEmpty():
            continue
        edges = found if edges is None else edges.union(found)
        labels = connected_components(edges)
        known = known.drop("component").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))

    placed = sets.withColumn("component", F.col("node")) if labels is None else sets.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    found = alike(pairs_apart(placed, texts.select("node", "bits"), percent))
    if not found.isEmpty():
        labels = connected_components(found if edges is None else edges.union(found))
    sets.unpersist()
    if labels is None:
        labels = texts.select("node", F.col("node").alias("component"))

    nodes = texts
    groups = nodes.join(labels, "node", "left").select("node", "doc_id", F.coalesce("component", "node").alias("component"))
    least = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    placed = groups.join(least, "component").select("node", "component_id")
    result = signed.select("doc_id", "n_shingles", "node").join(placed, "node", "left")
    own = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return result.select("doc_id", "n_shingles", own.alias("component_id"), F.col("doc_id").eqNullSafe(own).alias("kept"))
