"""Group vectors that point almost the same way, within each label.

The search is NN-descent: every vector has a short list of near ones, and those that share a
neighbour are compared with each other, round by round.  Lists start from a few random sorts
in which near vectors tend to stand close together.

Where many vectors are alike, a short list is full of links and would hide all others.  Lists
are therefore enlarged: a vector's own group has places apart from the rest, so that groups
keep finding each other.  In the end all of a group are compared, in blocks, for exact links.

An audit compares a sample with all vectors.  If it meets a lost link, the search goes on.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import acos, cos

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.components import connected_components
from reelhouse.llm.near_duplicates import stored
from reelhouse.llm.neighbours import EDGE, encode

#: How many vectors of one sort are compared with each other, and of one group at once.
WINDOW, BLOCK = 256, 512
#: Rounding to 8 bits changes a cosine by less than this.
ROUNDING = 0.02


def units(column: pa.Array) -> np.ndarray:
    """Rounded vectors (binary) or original ones (lists) as rows of length 1."""
    if pa.types.is_binary(column.type):
        rows = np.frombuffer(b"".join(column.to_pylist()), np.int8).reshape(len(column), -1).astype(np.float32)
    else:
        rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
        rows = rows / np.abs(rows).max(1, keepdims=True)  # so that squares of huge or tiny values stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def best_pairs(nodes: np.ndarray, scores: np.ndarray, floor: float, most: int) -> pa.RecordBatch:
    """Edges from each node to the best ``most`` others that reach ``floor``."""
    top = np.argpartition(-scores, min(most, len(nodes)) - 1, 1)[:, :most]
    found = np.take_along_axis(scores, top, 1)
    i, j = np.nonzero(found >= floor)
    columns = [pa.array(nodes[i]), pa.array(nodes[top[i, j]]), pa.array(found[i, j].astype(np.float32))]
    return pa.RecordBatch.from_arrays(columns, ["node", "near", "score"])


def sort_and_compare(codes: DataFrame, order: int, floor: float, degree: int) -> DataFrame:
    """Edges between vectors of one label that lie on the same side of most of some random planes."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                rows = units(batch.column(2))
                planes = np.random.default_rng(order).standard_normal((rows.shape[1], 62)).astype(np.float32)
                sides = (rows @ planes > 0) @ (1 << np.arange(62, dtype=np.int64))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sides)], ["label", "node", "code", "sides"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), WINDOW):
                part = batch.slice(at, WINDOW)
                rows, label = units(part.column(2)), part.column(0).to_numpy()
                scores = np.where(label[:, None] == label, rows @ rows.T, -2)
                np.fill_diagonal(scores, -2)
                yield best_pairs(part.column(1).to_numpy(), scores, floor, degree)

    placed = codes.mapInArrow(place, "label long, node long, code binary, sides long")
    return placed.repartitionByRange("label", "sides", "node").sortWithinPartitions("label", "sides", "node").mapInArrow(compare, EDGE)


def with_groups(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """``edges`` with ``own``, whether both ends are in one group."""
    one, two = (groups.select(F.col("node").alias(name), F.col("component").alias(f"{name}_group")) for name in ("node", "near"))
    return edges.join(one, "node", "left").join(two, "near", "left").select("node", "near", "score", F.coalesce(F.col("node_group") == F.col("near_group"), F.lit(False)).alias("own"))


def compare_sharers(edges: DataFrame, groups: DataFrame, codes: DataFrame, floor: float, degree: int) -> DataFrame:
    """Edges between different groups whose ends share a neighbour."""
    marked = with_groups(edges, groups)
    ranked = [marked.withColumn("rank", F.row_number().over(Window.partitionBy(by, "own").orderBy(F.desc("score"), other))) for by, other in (("node", "near"), ("near", "node"))]
    ahead, back = (rows.where(F.col("rank") <= degree) for rows in ranked)
    sharers = ahead.select(F.col("node").alias("hub"), F.col("near").alias("node")).union(back.select(F.col("near").alias("hub"), "node"))
    sharers = sharers.union(edges.select("node", "node")).distinct()
    known = codes.select("node", "code").join(groups, "node", "left").select("node", "code", F.coalesce("component", "node").alias("component"))
    # a hub whose neighbours are all of one group has nothing to tell
    members = sharers.join(known, "node").groupBy("hub").agg(F.collect_list(F.struct("node", "component", "code")).alias("members"), F.min("component").alias("low"), F.max("component").alias("high"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch.column(0):
                node, component, code = members.values.flatten()
                rows, component = units(code), component.to_numpy()
                scores = np.where(component[:, None] == component, -2, rows @ rows.T)
                yield best_pairs(node.to_numpy(), scores, floor, degree)

    return members.where("low < high").select("members").mapInArrow(run, EDGE)


def both_ways(edges: DataFrame) -> DataFrame:
    turned = edges.select(F.col("near").alias("node"), F.col("node").alias("near"), "score")
    return edges.union(turned).groupBy("node", "near").agg(F.max("score").alias("score"))


def grouped(edges: DataFrame, least: float) -> DataFrame:
    return connected_components(edges.where(F.col("score") >= least).select(F.col("node").alias("a"), F.col("near").alias("b")))


def descend(edges: DataFrame, codes: DataFrame, least: float, floor: float, degree: int) -> tuple[DataFrame, DataFrame]:
    """More edges, and the groups that links make, until a round finds no link between groups."""
    groups = grouped(edges, least)
    while True:
        found = stored(both_ways(compare_sharers(edges, groups, codes, floor, degree)), "found")
        edges = stored(both_ways(edges.union(found)), "edges")
        if found.where(F.col("score") >= least).isEmpty():
            return edges, groups
        groups = grouped(edges, least)


def parts_of(linked: np.ndarray) -> np.ndarray:
    """The first row that each row of a symmetric matrix is linked with, directly or not."""
    part = np.arange(len(linked))
    while True:
        low = np.minimum(part, np.where(linked, part, len(part)).min(1))
        low = low[low]
        if (low == part).all():
            return part
        part = low


def compare_groups(groups: DataFrame, nodes: DataFrame, least: float) -> DataFrame:
    """(node, links, via): exact links of each node with others of its group, a row for each pair of blocks.

    ``via`` is a node that it is linked with, or itself; together they connect all that links connect.
    """
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = groups.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks"))).join(nodes.select("node", "copies", "embedding"), "node")
    pair = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    met = dealt.select("component", "block", "node", "copies", "embedding", pair)
    met = met.groupBy("component", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
    met = met.agg(F.collect_list(F.struct("node", "copies", "embedding", (F.col("block") > F.col("other")).alias("second"))).alias("members"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch.column(0):
                node, copies, embedding, second = members.values.flatten()
                rows, second = units(embedding), second.to_numpy(zero_copy_only=False)
                linked = rows @ rows.T >= least
                if second.any():  # links within a block are counted where it meets itself
                    linked &= second[:, None] != second
                np.fill_diagonal(linked, False)
                node = node.to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(linked @ copies.to_numpy()), pa.array(node[parts_of(linked)])], ["node", "links", "via"])

    return met.select("members").mapInArrow(run, "node long, links long, via long")


def audit(nodes: DataFrame, groups: DataFrame, least: float, turn: int, sample: int) -> DataFrame:
    """Links between different groups that at most ``sample`` nodes have with any other, as edges."""
    placed = nodes.join(groups, "node", "left").select("label", "node", F.coalesce("component", "node").alias("component"), "embedding")
    asked = placed.orderBy(F.xxhash64("node", F.lit(turn)), "node").limit(sample).toArrow().combine_chunks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        label, node, component = (asked.column(k).to_numpy() for k in range(3))
        known = units(asked.column(3).combine_chunks())
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                scores = units(part.column(3)) @ known.T
                lost = (scores >= least) & (part.column(0).to_numpy()[:, None] == label) & (part.column(2).to_numpy()[:, None] != component)
                i, j = np.nonzero(lost)
                yield pa.RecordBatch.from_arrays([pa.array(part.column(1).to_numpy()[i]), pa.array(node[j]), pa.array(scores[i, j].astype(np.float32))], ["node", "near", "score"])

    return placed.mapInArrow(run, EDGE)


def link_near_vectors(vectors: DataFrame, least: float = 0.93, degree: int = 8, orders: int = 12, sample: int = 1000) -> DataFrame:
    """Each vector's ``vec_id``, ``n_links`` and ``component_id``, and whether it is ``kept``.

    ``vectors`` has vec_id, label and embedding, all of one length.  Two vectors are linked if
    they have the same label and a cosine of at least ``least`` in double precision.
    ``n_links`` counts the vectors linked with one, copies included.  ``component_id`` is the
    smallest vec_id that links lead to; a vector is kept if that is its own.

    Vectors that are null or zero, hold a null, NaN or infinite component or have no label link
    with nothing.  Rows without a vec_id are left out, and of rows that repeat one the smallest
    label and vector count.

    The search is approximate: it ends when ``sample`` random vectors, compared with all
    others, have no link that it missed.  With fewer vectors than that it is exact.
    """
    # a link's ends are this near to each other's links
    floor = cos(min(2 * acos(least), 3.1)) - ROUNDING
    rough = least - ROUNDING
    rows = vectors.where("vec_id is not null").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    same = [F.xxhash64("label", "embedding").alias("same"), F.hash("embedding", "label").alias("check")]
    usable = stored(rows.where(F.col("label").isNotNull() & sound).select(F.xxhash64("label").alias("label"), "vec_id", "embedding", *same), "usable")
    alike = usable.groupBy("same", "check").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("embedding"))
    nodes = stored(alike, "nodes")
    codes = stored(encode(nodes).join(nodes.select("node", "label"), "node").select("label", "node", "code"), "codes")

    turn, edges = 0, None
    while True:
        sorts = (sort_and_compare(codes, turn * orders + k, floor, degree) for k in range(orders))
        started = reduce(DataFrame.union, sorts)
        edges, groups = descend(stored(both_ways(started if edges is None else started.union(edges)), "edges"), codes, rough, floor, degree)
        counted = stored(compare_groups(groups, nodes, least), "links")
        groups = connected_components(counted.select(F.col("node").alias("a"), F.col("via").alias("b")))
        lost = stored(audit(nodes, groups, least, turn, sample), "lost")
        if lost.isEmpty():
            break
        edges, turn = edges.union(lost), turn + 1

    links = counted.groupBy("node").agg(F.sum("links").alias("links"))
    known = nodes.select("node", "same", "check", "copies").join(links, "node", "left").join(groups, "node", "left")
    known = known.select("same", "check", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    placed = usable.select("vec_id", "same", "check").join(known, ["same", "check"])
    result = rows.select("vec_id").join(placed, "vec_id", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return result.withColumn("kept", F.col("vec_id") == F.col("component_id"))
