"""Merge conversations that begin alike into a tree of prefixes.

Every prefix of a conversation has a digest. A count-min sketch of all digests is never too low, so
an estimate of one proves that no other conversation begins this way, nor with anything longer. The
tree's nodes from there on are written where they are; only prefixes that may be shared are grouped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.storage import cut_lineage
from panelkit.llm.text_groups import pairwise, runs

# Counters for each prefix, and the most that a row of the sketch has. With more prefixes than that
# fewer are proved unique, which costs time but changes no result.
COUNTERS = 8
MOST_COUNTERS = 1 << 26
SLICE = 1 << 16
NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]


def _places(digests: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The counter of each digest in both rows of a sketch."""
    digests = digests.astype(np.int64).view(np.uint64)
    return (digests & np.uint64(width - 1)).astype(np.int64), ((digests >> np.uint64(32)) & np.uint64(width - 1)).astype(np.int64) + width


def _counted(width: int):
    """The sketch of a task's digests, in slices. Counters stop at two."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(2 * width, np.uint8)
        for batch in batches:
            for places in _places(batch.column(0).to_numpy(), width):
                places, times = np.unique(places, return_counts=True)
                counters[places] = np.minimum(2, counters[places] + np.minimum(2, times))
        slices = counters.reshape(-1, min(SLICE, width))
        some = np.flatnonzero(slices.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array([slices[n].tobytes() for n in some], pa.binary())], ["n", "counters"])

    return sketched


def _added(slices: pa.Table) -> pa.Table:
    total = np.zeros(len(slices.column("counters")[0].as_py()), np.uint8)
    for counters in slices.column("counters"):
        total = np.minimum(2, total + np.frombuffer(counters.as_py(), np.uint8))
    return pa.table({"n": slices.column("n")[:1], "counters": pa.array([total.tobytes()], pa.binary())})


def proved_unique(digests: DataFrame) -> Column:
    """A column function's result for column ``a``: whether surely no other row has the same value.

    ``digests`` has the one column ``a``. The sketch that reaches all tasks has at most twice
    ``MOST_COUNTERS`` bytes.
    """
    width = 1 << min(MOST_COUNTERS, max(SLICE, COUNTERS * digests.count())).bit_length() - 1
    slices = digests.mapInArrow(_counted(width), "n bigint, counters binary")
    counters = np.zeros(2 * width, np.uint8).reshape(-1, min(SLICE, width))
    for n, part in slices.groupBy("n").applyInArrow(_added, "n bigint, counters binary").toLocalIterator():
        counters[n] = np.frombuffer(part, np.uint8)
    sketch = digests.sparkSession.sparkContext.broadcast(counters.ravel())

    @F.pandas_udf("boolean")
    def unique(a: pd.Series) -> pd.Series:
        one, other = _places(a.to_numpy(), width)
        return pd.Series(np.minimum(sketch.value[one], sketch.value[other]) < 2)

    return unique("a")


def _id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring rows with the same digest as one row with their ids as text."""
    for batch in batches:
        a, b, ids = (batch.column(c).to_numpy() for c in ("a", "b", "conv"))
        begin = np.union1d(runs(a), runs(b)).astype(np.int64)
        texts = [",".join(map(str, ids[i:j].tolist())) for i, j in pairwise(np.append(begin, len(ids)))]
        yield pa.RecordBatch.from_arrays([*(pa.array(x[begin]) for x in (a, b, ids)), pa.array(texts, pa.string())], ["a", "b", "conv", "ids"])


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each digest's ids, read as a stream."""
    key, total = None, hashlib.sha256()
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
            if key == (a, b):
                total.update(b",")
            else:
                done.append((key, total.hexdigest()))
                key, total = (a, b), hashlib.sha256()
            total.update(ids.encode())
        yield _ended(done)
    yield _ended([(key, total.hexdigest())])


def _ended(done: list[tuple]) -> pa.RecordBatch:
    rows = [(*key, digest) for key, digest in done if key]
    columns = list(zip(*rows)) or [[]] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], ["a", "b", "ends"])


def _prefixes(turns: DataFrame, conversations: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """``conv, depth, n_turns, a, b, bytes``: each prefix of each conversation, from the empty one.

    Digest ``a, b`` combines a hash of each turn and its place, so it doesn't depend on what follows.
    """
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    known = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv"),
        F.lit(1).alias("is_turn"),
        F.col(turn_col).alias("turn"),
        *[F.xxhash64(F.lit(seed), role, text).alias(name) for name, seed in (("x", 1), ("y", 2))],
        F.octet_length(text).cast("long").alias("bytes"),
    )
    ids = conversations.select(F.col(conv_col).cast("long").alias("conv")).union(known.select("conv"))
    roots = ids.where("conv IS NOT NULL").distinct().withColumn("is_turn", F.lit(0))
    history = Window.partitionBy("conv")
    in_order = history.orderBy("is_turn", F.asc_nulls_first("turn"), "x", "y").rowsBetween(Window.unboundedPreceding, 0)
    placed = known.unionByName(roots, allowMissingColumns=True).select(
        "conv", "is_turn", "turn", "x", "y", "bytes", (F.row_number().over(in_order) - 1).cast("long").alias("depth"), (F.count("*").over(history) - 1).alias("n_turns")
    )
    digests = [F.coalesce(F.bit_xor(F.when(F.col("is_turn") == 1, F.xxhash64("depth", h))).over(in_order), F.lit(0).cast("long")) for h in ("x", "y")]
    return placed.select("conv", "depth", "n_turns", digests[0].alias("a"), digests[1].alias("b"), F.coalesce("bytes", F.lit(0)).alias("bytes"))


def prefix_tree(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one: a node of the tree.

    ``conv_id`` is the smallest conversation that begins this way, ``depth`` the number of turns and
    ``parent_conv_id`` the ``conv_id`` of the sequence without the last one. ``n_convs`` counts the
    conversations, ``n_children`` the sequences with one more turn, ``n_leaves`` the longest ones that
    begin this way. ``saved_bytes`` is what storing each node's last text once instead of for every
    conversation saves, in this node and below. ``ends_sha256`` is the SHA-256 of the ids of those
    that end here, ascending and joined by commas.

    Turns are ordered by ``turn_col``, null first; ties have a fixed order by content. Null roles
    and texts are empty. Rows without a conversation id are left out. ``conversations`` may
    list ids that have no turns. Without any conversation there is no row, not even the empty sequence.
    """
    rows = cut_lineage(_prefixes(turns, turns if conversations is None else conversations, conv_col, turn_col, role_col, text_col))
    history = Window.partitionBy("conv")
    alone = F.when(F.col("depth") > 0, F.when(proved_unique(rows.where("depth > 0").select("a")), F.col("depth")))
    # The first depth at which a conversation is proved to go on alone.
    rows = cut_lineage(rows.withColumn("alone", alone).withColumn("alone", F.coalesce(F.min("alone").over(history), F.col("n_turns") + 1)))
    nothing = hashlib.sha256(b"").hexdigest()
    own_end = lambda last: F.when(last, F.sha2(F.col("conv").cast("string"), 256)).otherwise(nothing)
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    more = (F.col("depth") < F.col("n_turns")).cast("long")
    tails = rows.where("depth > alone").select("conv", "depth", "conv", one, more, one, zero, own_end(F.col("depth") == F.col("n_turns")))

    shared = rows.where("depth < alone")
    groups = shared.where("depth > 0").groupBy("a", "b").agg(F.min("conv").alias("first"), F.count("*").alias("n"), F.max("n_turns").alias("longest"))
    first, n, longest = shared.where("depth = 0").agg(F.min("conv"), F.count("*"), F.max("n_turns")).first()
    roots = shared.where("depth = 0").withColumns({"first": F.lit(first).cast("long"), "n": F.lit(n), "longest": F.lit(longest).cast("long")})
    members = shared.where("depth > 0").join(groups, ["a", "b"]).unionByName(roots)
    # What a node adds is counted once, with its first conversation, and by that in all nodes above it.
    leads, parts = F.col("conv") == F.col("first"), ((F.col("alone") == F.col("depth") + 1) & (F.col("alone") <= F.col("n_turns"))).cast("long")
    in_order = history.orderBy("depth")
    below = in_order.rowsBetween(0, Window.unboundedFollowing)
    members = members.select(
        "*",
        F.lag("first").over(in_order).alias("parent"),
        (F.coalesce(F.lead(leads).over(in_order), F.lit(False)).cast("long") + parts).alias("children"),
        F.sum((leads & (F.col("longest") == F.col("depth"))).cast("long") + parts).over(below).alias("leaves"),
        F.sum(F.when(leads, (F.col("n") - 1) * F.col("bytes")).otherwise(zero)).over(below).alias("saved"),
        parts.alias("parts"),
    )
    nodes = members.groupBy("a", "b").agg(
        F.min("first"), F.min("depth"), F.min("parent"), F.min("n"), F.sum("children"), F.sum("leaves"), F.sum("saved")
    )
    ended = shared.where("depth = n_turns").select("a", "b", "conv")
    # A range sort spreads the ids of one node over many tasks; the last step reads few long texts.
    ids = ended.repartitionByRange("a", "b", "conv").sortWithinPartitions("a", "b", "conv").mapInArrow(_id_lists, "a bigint, b bigint, conv bigint, ids string")
    ends = ids.repartition("a", "b").sortWithinPartitions("a", "b", "conv").mapInArrow(_id_digests, "a bigint, b bigint, ends string")
    nodes = nodes.join(ends, ["a", "b"], "left").drop("a", "b").withColumn("ends", F.coalesce("ends", F.lit(nothing)))

    next_depth = F.col("depth") + 1
    tops = members.where("parts = 1").select(
        "conv", next_depth, "first", one, (next_depth < F.col("n_turns")).cast("long"), one, zero, own_end(next_depth == F.col("n_turns"))
    )
    return nodes.union(tops).union(tails).toDF(*NODE)
