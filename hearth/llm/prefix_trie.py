"""The trie of a set of conversations: which beginnings they share, and how many tokens sharing them would save.

The trie is peeled from its deepest turn upwards.  At each depth, conversations that end there join the nodes that
are left from the depth below; what agrees up to that turn becomes one node, gives up its last turn, and is grouped again.
A node's totals are complete the moment it is found, because everything below it has been merged into it.

Conversations enter as sequences of turn codes in sorted order, dealt to tasks by range, copies counted together.  A task peels
all nodes that lie wholly in its range.  Only the few beginnings that a range shares with its neighbours are left over, at most
twice the shared depth a task; they are peeled in the same way by ever fewer tasks.  So a beginning that a third of all conversations share is spread like any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.session import checkpoint_root

#: How many ranges' leftovers one task of the next turn takes.
FAN_IN = 64

#: Numbers that stand for a turn: two hashes of role and text, and the text's length.
_CODES = 3
_TOTALS = ("n", "children", "leaves", "saved")
_FOUND = ("conv long, depth int, parent long, n long, children long, leaves long, saved long, sequence string, "
          "key string, parent_key string, path array<long>")
_NO_CONV = (1 << 63) - 1


class PrefixTrie(NamedTuple):
    """``nodes``: one row per distinct beginning; ``ends``: ``(conv, sequence)``, where each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def _shared(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many turns each sequence shares with the one before it."""
    size = np.diff(offsets)
    both = np.minimum(size, np.concatenate([[0], size[:-1]]))
    row = np.repeat(np.arange(len(size)), both)
    at = np.arange(len(row)) - np.repeat(np.cumsum(both) - both, both)
    other = np.flatnonzero(values[offsets[row] + at] != values[offsets[np.maximum(row - 1, 0)] + at])
    np.minimum.at(both, row[other], at[other])
    return both // _CODES


def peel(rows: pa.Table, before: int, after: int, keyed: bool) -> Iterator[pa.RecordBatch]:
    """Nodes and leftovers of one range of sorted sequences.

    The range shares ``before`` turns with the sequences ahead of it and ``after`` with those behind it (-1: there are none).
    Nodes down to that depth are left over, with their ``path``.  ``keyed`` names every node, so that children of leftovers find it.
    """
    paths = rows["path"].combine_chunks()
    values, offsets = paths.flatten().to_numpy(), np.concatenate([[0], np.cumsum(paths.value_lengths().to_numpy())])
    size, shared = np.diff(offsets) // _CODES, _shared(values, offsets)
    conv, totals = rows["conv"].to_numpy(), {c: rows[c].to_numpy() for c in _TOTALS}
    sequence, whole = np.array(rows["sequence"].to_pylist(), object), rows["sequence"].is_valid().to_numpy()
    by_size = np.argsort(size, kind="stable")
    ends = np.searchsorted(size[by_size], np.arange(size.max() + 2))
    schema = pa.schema([("conv", pa.int64()), ("depth", pa.int32()), ("parent", pa.int64()), *((c, pa.int64()) for c in _TOTALS),
                        *((c, pa.string()) for c in ("sequence", "key", "parent_key")), ("path", pa.list_(pa.int64()))])

    def batch(depth: int, nodes: dict, parent: np.ndarray | None = None, parent_key: np.ndarray | None = None, path: list | None = None) -> pa.RecordBatch:
        none = [None] * len(nodes["first"])
        return pa.RecordBatch.from_pydict({
            "conv": nodes["conv"], "depth": np.full(len(none), depth), "parent": none if parent is None else parent, **{c: nodes[c] for c in _TOTALS},
            "sequence": nodes["sequence"], "key": nodes["key"], "parent_key": none if parent_key is None else parent_key, "path": path or none}, schema)

    def prefix(row: int, depth: int) -> np.ndarray:
        return values[offsets[row]:offsets[row] + _CODES * depth]

    below, tail = None, None
    for depth in range(int(size.max()), -1, -1):
        ended = by_size[ends[depth]:ends[depth + 1]]
        held = len(below["first"]) if below else 0
        first = np.concatenate([below["first"], ended]) if held else ended
        if not len(first):
            below = None
            continue
        order = np.argsort(first, kind="stable")
        new = shared[first[order]] < depth
        new[0] = True
        start, run = np.flatnonzero(new), np.empty(len(first), np.int64)
        run[order] = np.cumsum(new) - 1

        def merged(name: str, child: np.ndarray | int | None = None, of: np.ufunc = np.add) -> np.ndarray:
            own = totals[name] if name in totals else conv
            mine = below[name] if child is None and held else np.full(held, child or 0)
            return of.reduceat(np.concatenate([mine, own[ended]])[order], start)

        nodes = {"first": first[order][start], "conv": merged("conv", of=np.minimum), "n": merged("n"), "children": merged("children", 1),
                 "leaves": merged("leaves"), "saved": merged("saved"), "sequence": np.full(len(start), None, object), "key": np.full(len(start), None, object)}
        nodes["sequence"][run[held:][whole[ended]]] = sequence[ended[whole[ended]]]
        open_ = np.zeros(len(start), bool)
        if before >= depth:
            open_[0] = nodes["first"][0] == 0 or shared[nodes["first"][0]] >= depth
        if after >= depth:
            open_[-1] |= tail is None or shared[tail] >= depth
            tail = nodes["first"][-1] if open_[-1] else tail
        for i in range(len(start)) if keyed else np.flatnonzero(open_):
            nodes["key"][i] = hashlib.md5(prefix(nodes["first"][i], depth).tobytes()).hexdigest()
        if held:
            up = run[:held]
            yield batch(depth + 1, below, np.ma.array(nodes["conv"][up], mask=open_[up]), np.where(open_[up], nodes["key"][up], None))
        left = {c: x[open_] for c, x in nodes.items()}
        if len(left["first"]):
            yield batch(depth, left, path=[prefix(row, depth) for row in left["first"]])
        below = {c: x[~open_] for c, x in nodes.items()}
        if depth:
            last = values[offsets[below["first"]] + _CODES * depth - 1]
            below["saved"] = below["saved"] + (below["n"] - 1) * last
        below["leaves"] = np.where(below["children"] == 0, 1, below["leaves"])
    if below and len(below["first"]):
        yield batch(0, below)


def _leftovers(spark_rows: DataFrame, keyed: bool) -> tuple[DataFrame, int]:
    """Peels every range of sorted rows; also gives the number of ranges that hold any."""
    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            if len(batch):
                first, last = first or batch.column(0)[:1], batch.column(0)[-1:]
        if first is not None:
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()]), first, last], ["task", "first", "last"])

    def turns(a: str, b: str) -> F.Column:
        """How many turns two sequences share; -1 if there is only one."""
        same = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))
        differ = F.array_position(same, F.lit(False))
        return F.coalesce(F.floor(F.when(differ > 0, differ - 1).otherwise(F.size(same)) / _CODES), F.lit(-1)).cast("int")

    order = Window.orderBy("task")  # one row a task
    ranges = spark_rows.select("path").mapInArrow(edges, "task long, first array<long>, last array<long>").select(
        "task", "first", "last", F.lag("last").over(order).alias("ahead"), F.lead("first").over(order).alias("behind"))
    shared = {r[0]: (r[1], r[2]) for r in ranges.select("task", turns("first", "ahead"), turns("last", "behind")).collect()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [batch for batch in batches if len(batch)]
        if rows:
            yield from peel(pa.Table.from_batches(rows), *shared[TaskContext.get().partitionId()], keyed)

    return spark_rows.mapInArrow(run, _FOUND).checkpoint(), len(shared)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text", ranges: int | None = None, fan_in: int = FAN_IN) -> PrefixTrie:
    """The trie of all conversations, each a sequence of (role, text) in the order of ``turn_col``, null first.

    ``nodes`` has ``conv_id`` (the smallest conversation that begins so), ``depth`` (turns), ``parent_conv_id`` (null at the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes at or below it), ``saved_tokens`` (characters of last turns at or below it that are not the first of their kind) and ``sequence``,
    null unless conversations end there.  ``conversations`` may name more conversations, which then count as ones without turns.
    Sequences are first dealt to ``ranges`` tasks, as many as Spark sees fit by default; each next turn takes ``fan_in`` times fewer.

    Null roles and texts count as empty.  Turns of equal number, repeated rows included, follow each other in an order that depends on role and text alone.
    Turns without an id form one conversation, which is named only where no other is.  An empty table has no nodes.  Other columns are not read, so their names cannot clash.
    """
    checkpoint_root(turns.sparkSession)
    role, text = (F.coalesce(c, F.lit("")) for c in (role_col, text_col))
    rows = turns.select(F.col(conv_col).cast("long").alias("conv"), F.struct(
        F.col(turn_col).alias("turn"), F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"), F.length(text).cast("long").alias("size")).alias("code"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(conv_col).cast("long").alias("conv")), allowMissingColumns=True)
    path = F.flatten(F.transform(F.sort_array(F.collect_list("code")), lambda c: F.array(c["a"], c["b"], c["size"])))
    ends = rows.groupBy("conv").agg(path.alias("path")).withColumn("sequence", F.concat(*(F.hex(F.xxhash64(F.lit(k), "path")) for k in (0, 1)))).checkpoint()

    none = F.lit(0).cast("long")
    parts = ends.groupBy("path", "sequence").agg(F.min(F.coalesce("conv", F.lit(_NO_CONV))).alias("conv"), F.count("*").alias("n")).select(
        "path", "conv", "n", none.alias("children"), none.alias("leaves"), none.alias("saved"), "sequence")
    parts = parts.repartitionByRange(ranges, "path") if ranges else parts.repartitionByRange("path")
    nodes, keyed = None, False
    while True:
        found, held = _leftovers(parts.sortWithinPartitions("path").checkpoint(), keyed)
        nodes = found.where("path is null") if nodes is None else nodes.union(found.where("path is null"))
        if held <= 1:
            break
        parts = found.where("path is not null").select("path", "conv", *_TOTALS, "sequence").repartitionByRange(-(-held // fan_in), "path")
        keyed = True

    parents = nodes.where("key is not null").select(F.col("key").alias("parent_key"), F.col("conv").alias("found"))
    late = nodes.where("parent_key is not null").join(parents, "parent_key").withColumn("parent", F.col("found")).select(nodes.columns)
    named = nodes.where("parent_key is null").union(late)
    known = [F.when(F.col(c) != _NO_CONV, F.col(c)).alias(f"{c}_id") for c in ("conv", "parent")]
    return PrefixTrie(named.select(known[0], "depth", known[1].alias("parent_conv_id"), F.col("n").alias("n_convs"), F.col("children").alias("n_children"),
                                   F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"), "sequence"), ends.select(F.col("conv").alias("conv_id"), "sequence"))
