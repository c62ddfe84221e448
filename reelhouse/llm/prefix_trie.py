"""Find what conversations have in common at their beginnings, as a trie of turns.

A cache of model states can keep each shared beginning once; every node of the trie says how
much that saves.

The trie is a burst trie.  All conversations start in one container under the root.  A
container that holds too many bursts: its head becomes a node of its own, and what follows
moves into containers by the next turn.  The containers that remain are small.  Each is
sorted, and one sweep over its neighbours turns it into nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelhouse.llm.near_duplicates import stored

#: Bytes of a turn's id: 12 of a hash, then the length of its text.
ID = 16
#: Conversations of one run of copies that are written as one row.
RUN = 10_000
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def turn_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, path): the ids of each conversation's turns, one after another."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256))
    size = F.unhex(F.lpad(F.hex(F.char_length(text).cast("long")), 8, "0"))
    said = turns.where("conv_id is not null").select("conv_id", F.struct("turn", F.concat(F.substring(digest, 1, ID - 4), size).alias("id")).alias("said"))
    silent = conversations.where("conv_id is not null").select("conv_id", F.lit(None).cast(said.schema["said"].dataType).alias("said"))
    ordered = F.transform(F.sort_array(F.collect_list("said")), lambda x: F.hex(x["id"]))
    return said.union(silent).groupBy("conv_id").agg(F.unhex(F.array_join(ordered, "")).alias("path"))


def merge_copies(paths: DataFrame) -> DataFrame:
    """(path, n, first, ends): runs of conversations with the same turns; ``ends`` lists their ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs: list[tuple[bytes, list[int]]] = []
            for conv, path in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if not runs or runs[-1][0] != path or len(runs[-1][1]) == RUN:
                    runs.append((path, []))
                runs[-1][1].append(conv)
            ends = [",".join(map(str, ids)) for _, ids in runs]
            columns = [pa.array([p for p, _ in runs], pa.binary()), pa.array([len(i) for _, i in runs], pa.int64()), pa.array([i[0] for _, i in runs], pa.int64()), pa.array(ends, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["path", "n", "first", "ends"])

    dealt = paths.select("conv_id", "path").repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    return dealt.mapInArrow(run, "path binary, n long, first long, ends string")


def burst(runs: DataFrame, most: int) -> DataFrame:
    """``runs`` with ``head``, the beginning that all of a container share.

    ``above`` is the smallest conversation under the node above the head.  ``ended`` marks
    runs that end at the head of a container that burst, and stay there.
    """
    waiting, done, depth = runs.withColumn("above", F.lit(None).cast("long")), [], 0
    while True:
        waiting = waiting.withColumn("head", F.substring("path", 1, ID * depth))
        # at most one in `most` of all rows, which the caller bounds
        crowded = waiting.groupBy("head").agg(F.count("*").alias("size"), F.min("first").alias("least")).where(F.col("size") > most)
        crowded = stored(crowded.select("head", "least"), "crowded")
        if crowded.isEmpty():
            done.append(waiting.withColumn("ended", F.lit(False)))
            break
        placed = waiting.join(F.broadcast(crowded), "head", "left")
        ended = F.col("least").isNotNull() & (F.length("path") == ID * depth)
        done.append(placed.withColumn("ended", ended).where("ended or least is null").drop("least"))
        waiting = stored(placed.where(~ended & F.col("least").isNotNull()).select("path", "n", "first", "ends", F.col("least").alias("above")), "burst")
        depth += 1
    rows = done[0]
    for more in done[1:]:
        rows = rows.unionByName(more)
    return rows


class Node:
    """A node whose conversations are still being read."""

    __slots__ = ("below", "children", "ends", "first", "leaves", "n", "saved", "size")

    def __init__(self, size: int) -> None:
        self.size, self.n, self.first, self.children, self.leaves, self.saved = size, 0, None, 0, 0, 0
        self.ends = None
        self.below: list[tuple] = []

    def take(self, n: int, first: int) -> None:
        self.n += n
        self.first = first if self.first is None else min(self.first, first)

    def end_here(self, ids: str) -> None:
        if self.ends is None:
            self.ends = sha256(ids.encode())
        else:
            self.ends.update(f",{ids}".encode())

    def values(self, depth: int) -> tuple:
        """(conv_id, depth, n_convs, n_children, n_leaves, saved_tokens, ends_sha256) of a node that is complete."""
        ends = self.ends or sha256()
        return self.first, depth, self.n, self.children, self.leaves or 1, self.saved + (self.n - 1) * self.size, ends.hexdigest()


def sweep(containers: DataFrame) -> DataFrame:
    """The nodes of all containers; those at a container's head have ``head`` and ``ended`` too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made: list[tuple] = []
        open_nodes: list[Node] = []
        head = path = above = ended = None
        top = 0

        def close(kept: int) -> None:
            """Completes all open nodes but the first ``kept``; a node's children can name it only then."""
            while len(open_nodes) > kept:
                node = open_nodes.pop()
                values = node.values(top + len(open_nodes))
                made.extend((None, None, node.first, *below) for below in node.below)
                if open_nodes:
                    over = open_nodes[-1]
                    over.take(node.n, node.first)
                    over.children += 1
                    over.leaves += values[4]
                    over.saved += values[5]
                    over.below.append(values)
                else:
                    made.append((head, ended, above, *values))

        def size_at(depth: int) -> int:
            return int.from_bytes(path[ID * depth - 4 : ID * depth]) if depth else 0

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if row[0] != head or row[1] != ended:
                    close(0)
                    head, ended, above = row[:3]
                    top, before, path = len(head) // ID, head, row[3]
                    open_nodes.append(Node(size_at(top)))
                else:
                    before, path = path, row[3]
                depth, last = top, min(len(before), len(path)) // ID
                while depth < last and before[ID * depth : ID * (depth + 1)] == path[ID * depth : ID * (depth + 1)]:
                    depth += 1
                close(depth - top + 1)
                open_nodes.extend(Node(size_at(k)) for k in range(depth + 1, len(path) // ID + 1))
                open_nodes[-1].take(row[4], row[5])
                open_nodes[-1].end_here(row[6])
            if len(made) > 10_000:
                yield rows_of(made)
                made.clear()
        close(0)
        yield rows_of(made)

    names = ["head", "ended", "parent_conv_id", "conv_id", "depth", *COLUMNS[3:]]
    kinds = [pa.binary(), pa.bool_(), *[pa.int64()] * 7, pa.string()]

    def rows_of(made: list[tuple]) -> pa.RecordBatch:
        columns = zip(*made, strict=True) if made else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    dealt = containers.select("head", "ended", "above", "path", "n", "first", "ends").repartition("head", "ended")
    return dealt.sortWithinPartitions("head", "ended", "path", "first").mapInArrow(run, from_arrow_schema(pa.schema(zip(names, kinds, strict=True))))


def heads_that_burst(tops: DataFrame) -> DataFrame:
    """The nodes above all containers, summed up from the ``tops`` of the containers."""
    begins = lambda at: F.expr(f"substring(head, 1, {ID} * {at})")
    # every head above a container burst, and so did one where conversations ended
    over = tops.where("ended or depth > 0").withColumn("at", F.explode(F.sequence(F.lit(0).cast("long"), F.col("depth") - F.when(F.col("ended"), 0).otherwise(1))))
    moved, own = ~F.col("ended"), F.col("ended") & (F.col("at") == F.col("depth"))
    sums = over.groupBy(begins("at").alias("head"), F.col("at").alias("depth")).agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
        F.sum((moved & (F.col("depth") == F.col("at") + 1)).cast("long")).alias("small"),
        F.sum(F.when(moved, F.col("n_leaves"))).alias("n_leaves"), F.sum(F.when(moved, F.col("saved_tokens"))).alias("below"),
        F.max(F.when(own, F.col("ends_sha256"))).alias("ends_sha256"),
    )
    sums = stored(sums, "heads")
    size = F.when(F.col("depth") == 0, 0).otherwise(F.conv(F.hex(F.substring("head", -4, 4)), 16, 10).cast("long"))
    spread = sums.select("head", "depth", ((F.col("n_convs") - 1) * size).alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), "depth")).alias("at"))
    more = spread.groupBy(begins("at").alias("head")).agg(F.sum("own").alias("own"), F.sum((F.col("depth") == F.col("at") + 1).cast("long")).alias("large"))
    above = sums.select(F.col("head").alias("over"), F.col("conv_id").alias("parent_conv_id"))
    joined = sums.join(more, "head").join(above, (F.col("depth") > 0) & (F.col("over") == begins("(depth - 1)")), "left")
    return joined.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", (F.col("small") + F.col("large")).alias("n_children"), F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
        (F.coalesce("below", F.lit(0)) + F.col("own")).alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def build_prefix_trie(turns: DataFrame, conversations: DataFrame, least_container: int = 1000, containers: int = 10_000) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    ``conversations`` has the ``conv_id`` of all that count, even without turns.  Turns go by
    ``turn``, null first, and are the same if role and text are; null is empty.  Turns with
    equal numbers go in a fixed order.  Rows without a conv_id are left out.

    ``conv_id`` is the smallest conversation with that beginning, ``depth`` its turns, and
    ``parent_conv_id`` the ``conv_id`` of the beginning one turn shorter.  ``n_convs``,
    ``n_children`` and ``n_leaves`` count conversations, next turns and complete ends below.
    ``saved_tokens`` is the text, in code points, that need not be read again if each turn
    below is read once; ``ends_sha256`` is a digest of the conversations that end here, their
    ids ascending, with commas.  No conversations give no rows.

    A container holds ``least_container`` runs of copies, or one in ``containers`` of all
    where that is more.  One conversation takes 16 bytes a turn in one task.
    """
    runs = stored(merge_copies(stored(turn_paths(turns, conversations), "paths")), "runs")
    most = max(least_container, -(-runs.count() // containers))
    swept = stored(sweep(burst(runs, most)), "trie")
    tops = swept.where("head is not null")
    return swept.where("head is null or not ended").select(COLUMNS).unionByName(heads_that_burst(tops).select(COLUMNS))
