"""Find nearest vectors by greedy search in a neighbour graph built with NN-descent.

A neighbour of a neighbour is likely a neighbour.  So every vector starts with the best of
those it meets in a few random orders, and then vectors that share a neighbour are compared
with each other, round by round.  A query follows the graph from the neighbours it has to
theirs, always from the best found so far.

The graph is built on vectors rounded to 8 bits, so that joins move little; results are
scored on the original vectors.  Equal vectors are one node.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.sources.storage import fresh_dir


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    """A column of lists or binaries of one length as a matrix."""
    if pa.types.is_binary(column.type):
        return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) without vectors that are null, zero or hold a null, NaN or infinite component."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & sound & F.exists("embedding", lambda x: x != 0)).select("vec_id", "embedding")


def encode(nodes: DataFrame) -> DataFrame:
    """(node, code, scale): components as 8-bit integers, times a scale for each vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                rows = _matrix(batch.column(1), np.float64)
                scale = np.abs(rows).max(1) / 127
                codes = np.rint(rows / scale[:, None]).astype(np.int8)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(scale.astype(np.float32))], ["node", "code", "scale"])

    return nodes.select("node", "embedding").mapInArrow(run, "node long, code binary, scale float")


def best_in(nodes: np.ndarray, rows: np.ndarray, floors: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(node, near, score): for each node the best ``most`` others of the group that beat its floor."""
    scores = rows @ rows.T
    np.fill_diagonal(scores, -np.inf)
    most = min(most, len(nodes) - 1)
    if most < 1:
        return nodes[:0], nodes[:0], floors[:0]
    top = np.argpartition(-scores, most - 1, 1)[:, :most]
    found = np.take_along_axis(scores, top, 1)
    i, j = np.nonzero(found > floors[:, None])
    return nodes[i], nodes[top[i, j]], found[i, j]


EDGE = "node long, near long, score float"


def _edges(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    node, near, score = (np.concatenate(x) for x in zip(*parts, strict=True))
    return pa.RecordBatch.from_arrays([pa.array(node), pa.array(near), pa.array(score.astype(np.float32))], ["node", "near", "score"])


def meet_at_random(codes: DataFrame, order: int, degree: int, window: int = 256) -> DataFrame:
    """Edges between vectors that are close in a random direction: the best within each run of ``window``."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                rows = _matrix(batch.column(1), np.int8).astype(np.float32) * batch.column(2).to_numpy()[:, None]
                along = rows @ np.random.default_rng(order).standard_normal(rows.shape[1]).astype(np.float32)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(along.astype(np.float32))], [*batch.schema.names, "along"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), window):
                part = batch.slice(at, window)
                rows = _matrix(part.column(1), np.int8).astype(np.float32) * part.column(2).to_numpy()[:, None]
                yield _edges([best_in(part.column(0).to_numpy(), rows, np.full(len(part), -np.inf, np.float32), degree)])

    placed = codes.mapInArrow(place, "node long, code binary, scale float, along float")
    return placed.repartitionByRange("along", "node").sortWithinPartitions("along", "node").mapInArrow(run, EDGE)


def keep_best(edges: DataFrame, degree: int, by: str = "node") -> DataFrame:
    """The ``degree`` best distinct edges of each node."""
    distinct = edges.groupBy("node", "near").agg(F.max("score").alias("score"))
    other = "near" if by == "node" else "node"
    rank = F.row_number().over(Window.partitionBy(by).orderBy(F.desc("score"), other))
    return distinct.withColumn("rank", rank).where(F.col("rank") <= degree).select("node", "near", "score")


def compare_sharers(edges: DataFrame, codes: DataFrame, degree: int, new: int = 24) -> DataFrame:
    """Edges between nodes that share a neighbour, if better than the worst edge a node has.

    A node's group holds its ``degree`` neighbours and the ``degree`` closest of the nodes
    that have it as theirs.
    """
    back = keep_best(edges, degree, by="near").select(F.col("near").alias("hub"), F.col("node").alias("node"))
    groups = edges.select(F.col("node").alias("hub"), F.col("near").alias("node")).union(back).distinct()
    floors = edges.groupBy("node").agg(F.min("score").alias("floor"))
    members = groups.join(codes.join(floors, "node"), "node").groupBy("hub").agg(F.collect_list(F.struct("node", "code", "scale", "floor")).alias("members"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            ends = np.cumsum([len(x) for x in batch.column(0)])
            node, code, scale, floor = batch.column(0).flatten().flatten()
            rows = _matrix(code, np.int8).astype(np.float32) * scale.to_numpy()[:, None]
            node, floor, parts, start = node.to_numpy(), floor.to_numpy(), [], 0
            for end in ends:
                parts.append(best_in(node[start:end], rows[start:end], floor[start:end], new))
                start = end
            yield _edges(parts)

    return members.select("members").mapInArrow(run, EDGE)


def build_graph(codes: DataFrame, degree: int = 48, orders: int = 3, settled: float = 0.001) -> DataFrame:
    """(node, near, score): about the ``degree`` nearest nodes of each node by inner product.

    Rounds end when one changes no more than a part of ``settled`` of all edges.
    """
    met = reduce(DataFrame.union, (meet_at_random(codes, k, degree) for k in range(orders)))
    edges = _stored(keep_best(met, degree), "graph")
    while True:
        better = _stored(keep_best(edges.union(compare_sharers(edges, codes, degree)), degree), "graph")
        changed = better.join(edges, ["node", "near"], "left_anti").count()
        edges = better
        if changed <= settled * edges.count():
            return edges


def score_pairs(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """(query, node, score): inner products in double precision.

    ``nodes`` has the original vectors (node, embedding) or the rounded ones of ``encode``.
    """
    rounded = "code" in nodes.columns
    value = F.struct("code", "scale") if rounded else F.struct("embedding")

    def vectors(column: pa.StructArray) -> np.ndarray:
        parts = column.flatten()
        return _matrix(parts[0], np.int8) * parts[1].to_numpy().astype(np.float64)[:, None] if rounded else _matrix(parts[0], np.float64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                score = (vectors(batch.column(2)) * vectors(batch.column(3))).sum(1)
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(score)], ["query", "node", "score"])

    left = nodes.select(F.col("node").alias("query"), value.alias("one"))
    right = nodes.select("node", value.alias("two"))
    return pairs.join(left, "query").join(right, "node").select("query", "node", "one", "two").mapInArrow(run, "query long, node long, score double")


def search_graph(queries: DataFrame, codes: DataFrame, edges: DataFrame, beam: int = 90, follow: int = 30) -> DataFrame:
    """(query, node, score): the ``beam`` nearest nodes found for each query, itself among them.

    ``queries`` has ``node``; its own neighbours in the graph are where it starts.  Each
    round follows the best ``follow`` nodes that it hasn't followed yet to their neighbours,
    in both directions of the graph.  The search ends when all of the best have been followed,
    so that no list can change any more.
    """
    links = edges.select("node", "near").union(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    ahead = Window.partitionBy("query", "followed").orderBy(F.desc("score"), "node")
    found = score_pairs(queries.select(F.col("node").alias("query"), "node"), codes).withColumn("followed", F.lit(False))
    while not found.where("not followed").isEmpty():
        found = found.withColumn("next", ~F.col("followed") & (F.row_number().over(ahead) <= follow))
        reached = found.where("next").select("query", "node").join(links, "node").select("query", F.col("near").alias("node")).distinct()
        fresh = reached.join(found.select("query", "node"), ["query", "node"], "left_anti")
        scored = score_pairs(fresh, codes).withColumn("followed", F.lit(False))
        merged = found.select("query", "node", "score", (F.col("followed") | F.col("next")).alias("followed")).union(scored)
        found = _stored(merged.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= beam).drop("rank"), "found")
    return found.select("query", "node", "score")


def nearest_neighbours(vectors: DataFrame, every: int = 20, most: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``most`` nearest others of each ``every``-th vector.

    ``vectors`` has vec_id and embedding, all of one length.  Nearness is the inner product;
    ties go to the smaller vec_id.  Vectors that are null, zero or hold a null, NaN or
    infinite component take no part.  Of rows that repeat an id and a vector one counts.
    """
    usable = usable_vectors(vectors).distinct()
    nodes = _stored(usable.select("embedding").distinct().select(F.xxhash64("embedding").alias("node"), "embedding"), "nodes")
    members = _stored(usable.select(F.xxhash64("embedding").alias("node"), "vec_id"), "members")
    codes = _stored(encode(nodes), "codes")
    edges = build_graph(codes)

    asking = members.where(F.pmod("vec_id", F.lit(every)) == 0)
    near = search_graph(asking.select("node").distinct(), codes, edges, beam=4 * most)
    found = score_pairs(near.select("query", "node"), nodes)
    # an answer holds at most this many of one node's members, and the query may be one of them
    place = F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    first = members.withColumn("place", place).where(F.col("place") <= most + 1).drop("place")
    answers = found.join(first, "node").select(F.col("query").alias("node"), "vec_id", "score")
    best = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("score"), "vec_id"))
    short = answers.withColumn("best", best).where(F.col("best") <= most + 1).drop("best")
    pairs = asking.select(F.col("vec_id").alias("query_id"), "node").join(short, "node").where("query_id <> vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")
