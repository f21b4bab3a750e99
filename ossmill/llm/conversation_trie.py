"""Merge conversations that begin alike into a prefix trie, and sum figures over its subtrees.

A node is a distinct sequence of first turns; its key is a 128-bit hash of the
sequence. The hash is a sum over turns, so a conversation of any length can be
spread over tasks: each adds up its own rows, and one small row per task
carries the sum on to the next.

Subtree sums come from centroid decomposition. In a component of the forest
of parent edges, the nodes that hold more than half of its weight are the path
from the centroid, the deepest of them, to the top. The total of the
centroid's subtree is added along this path; then the centroid goes, and its
children's subtrees and the rest are components of their own. Each round at
least halves every component's weight, so that rounds grow with the logarithm
of the number of turns and not with the depth of conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ossmill.config import new_run_dir

#: The key of the node without turns.
ROOT = bytes(16)

_BASES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)

_STEPS = "conv long, part int, depth long, node binary, parent binary, chars long"


def _powers(exponent: int) -> np.ndarray:
    return np.array([pow(int(base), exponent, 1 << 64) for base in _BASES], np.uint64)


def _keys(sums: np.ndarray) -> pa.Array:
    """Pairs of 64-bit sums as a column of 16 bytes each."""
    offsets = np.arange(len(sums) + 1, dtype=np.int32) * 16
    return pa.Array.from_buffers(pa.binary(), len(sums), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(sums))])


def _sums(keys: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(keys.to_pylist()), np.uint64).reshape(-1, 2)


def _number_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Depths and keys of sorted turns, as if every conversation began in this task."""
    part, open_conv, open_depth, open_sum = TaskContext.get().partitionId(), None, 0, np.zeros(2, np.uint64)
    for batch in batches:
        if not len(batch):
            continue
        conv = np.asarray(batch.column("conv"))
        starts = np.flatnonzero(np.concatenate([[True], conv[1:] != conv[:-1]]))
        of = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(conv))))
        place = np.arange(len(conv)) - starts[of]
        steps = np.multiply.accumulate(np.tile(_BASES, (int(place.max()) + 1, 1)), axis=0)
        terms, depth = _sums(batch.column("code")) * steps[place], place + 1
        carried = np.zeros((len(starts), 2), np.uint64)
        if conv[0] == open_conv:
            terms[of == 0] *= _powers(open_depth)
            depth[of == 0] += open_depth
            carried[0] = open_sum
        total = np.cumsum(terms, axis=0)
        after = total - (total - terms)[starts][of] + carried[of]
        open_conv, open_depth, open_sum = conv[-1], int(depth[-1]), after[-1]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv"), pa.array(np.full(len(conv), part, np.int32)), pa.array(depth), _keys(after), _keys(after - terms), batch.column("chars")],
            names=["conv", "part", "depth", "node", "parent", "chars"])


def _join_parts(steps: DataFrame) -> DataFrame:
    """Continue the depths and keys of conversations that several tasks have numbered. One row per task reaches the driver."""
    last = F.max_by(F.struct("depth", "node"), F.struct("conv", "depth")).alias("last")
    edges = steps.groupBy("part").agg(F.min("conv").alias("first"), F.max("conv").alias("conv"), last).orderBy("part").collect()
    before, open_conv, open_depth, open_sum = {}, None, 0, np.zeros(2, np.uint64)
    for edge in edges:
        depth, total = edge["last"]["depth"], np.frombuffer(bytes(edge["last"]["node"]), np.uint64)
        if edge["first"] == open_conv:
            before[edge["part"]] = (open_conv, open_depth, open_sum)
            if edge["conv"] == open_conv:
                total, depth = open_sum + _powers(open_depth) * total, open_depth + depth
        open_conv, open_depth, open_sum = edge["conv"], depth, total

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            conv, part, depth = (np.array(batch.column(c)) for c in ("conv", "part", "depth"))
            node, parent = (_sums(batch.column(c)).copy() for c in ("node", "parent"))
            for number in before.keys() & set(np.unique(part).tolist()):
                open_conv, open_depth, open_sum = before[number]
                rows = (part == number) & (conv == open_conv)
                depth[rows] += open_depth
                for keys in (node, parent):
                    keys[rows] = open_sum + _powers(open_depth) * keys[rows]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(depth), _keys(node), _keys(parent), batch.column("chars")], names=batch.schema.names)

    return steps.mapInArrow(add, _STEPS) if before else steps


class _Tables:
    """Written tables of one run; they cut the lineage between steps."""

    def __init__(self, spark):
        self._spark, self._folder, self._count = spark, new_run_dir(spark, "conversation-trie"), 0

    def keep(self, rows: DataFrame) -> DataFrame:
        self._count += 1
        rows.write.parquet(f"{self._folder}/{self._count}")
        return self._spark.read.schema(rows.schema).parquet(f"{self._folder}/{self._count}")


def subtree_sums(nodes: DataFrame, paths: DataFrame, tables: _Tables) -> DataFrame:
    """Per node its own and all lower nodes' `leaves` and `saved`, by centroid decomposition.

    `nodes` has node, conv (a conversation through the node), depth, weight (a sum over the subtree to which every
    node adds at least 1), leaves and saved. `paths` has conv, depth, node and parent for all nodes on the way to them.
    """
    rest = tables.keep(nodes.select("node", "conv", "depth", "weight", "leaves", "saved", F.lit(ROOT).alias("component"),
                                    F.lit(0).cast("long").alias("all_leaves"), F.lit(0).cast("long").alias("all_saved")))
    steps = paths.select(F.col("conv").alias("path"), F.col("depth").alias("step"), F.col("node").alias("below"), F.col("parent").alias("above"))
    done = []
    while not rest.isEmpty():
        totals = rest.groupBy("component").agg(F.max("weight").alias("total"))
        heavy = rest.join(totals, "component").where("2 * weight > total")
        centres = heavy.groupBy("component").agg(
            F.max("total").alias("total"), F.max_by(F.struct("node", "depth", "weight"), "depth").alias("centre"))
        lower = (F.col("conv") == F.col("path")) & (F.col("depth") > F.col("centre.depth")) & (F.col("step") == F.col("centre.depth") + 1)
        placed = tables.keep(
            rest.join(centres, "component").join(steps, lower, "left")
            .withColumn("part", F.when(F.col("above") == F.col("centre.node"), F.col("below"))).drop("path", "step", "below", "above"))
        at_centre = F.col("node") == F.col("centre.node")
        gained = placed.where(F.col("part").isNotNull() | at_centre).groupBy("component").agg(
            F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        on_path = F.col("part").isNull() & (F.col("weight") * 2 > F.col("total"))
        added = tables.keep(placed.join(gained, "component").select(
            "node", "conv", "depth", F.when(on_path, F.col("weight") - F.col("centre.weight")).otherwise(F.col("weight")).alias("weight"),
            "leaves", "saved", F.coalesce("part", "component").alias("component"),
            *((F.col(f"all_{c}") + F.when(on_path, F.col(f"more_{c}")).otherwise(0)).alias(f"all_{c}") for c in ("leaves", "saved")),
            at_centre.alias("is_centre")))
        done.append(added.where("is_centre").select("node", "all_leaves", "all_saved"))
        rest = added.where("not is_centre").drop("is_centre")
    return reduce(DataFrame.unionByName, done) if done else nodes.select("node", F.col("leaves").alias("all_leaves"), F.col("saved").alias("all_saved"))


def _list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the ids of sorted members, per node and batch."""
    for batch in batches:
        nodes, ids = batch.column("node").to_pylist(), batch.column("conv").to_pylist()
        cuts = [k for k in range(len(nodes)) if not k or nodes[k] != nodes[k - 1]] + [len(nodes)]
        listed = [",".join(map(str, ids[a:b])) for a, b in zip(cuts, cuts[1:])]
        yield pa.RecordBatch.from_arrays([pa.array([nodes[k] for k in cuts[:-1]], pa.binary()), pa.array([ids[k] for k in cuts[:-1]], pa.int64()), pa.array(listed, pa.string())],
                                         names=["node", "first", "ids"])


def _hash_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the joined ids of each node piece by piece; a node's list is never held whole."""
    node, state = None, None
    for batch in batches:
        done = []
        for key, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if key == node:
                state.update(b"," + ids.encode())
                continue
            if node is not None:
                done.append({"node": node, "ends_sha256": state.hexdigest()})
            node, state = key, hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_pylist(done, _HASHES)
    if node is not None:
        yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": state.hexdigest()}], _HASHES)


_HASHES = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])


def end_hashes(ends: DataFrame) -> DataFrame:
    """Per node where conversations end: the SHA-256 of their ids, ascending and joined by commas."""
    pieces = ends.select("node", "conv").repartitionByRange("node", "conv").sortWithinPartitions("node", "conv").mapInArrow(_list_members, "node binary, first long, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_hash_members, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    `turns` has conv_id (an integer), turn, role and text. Turns are taken by `turn`, null first; equal numbers by role,
    then by a hash of the text, so that repeated rows are turns of their own. A null role or text is empty. Rows without a conv_id are left out.
    `conversations` can name (conv_id) conversations without turns, which consist of the empty sequence. Without any conversation there is no row.

    Returns node, parent (keys), conv_id (the least that begins so), depth, parent_conv_id, n_convs, n_children, n_leaves (childless nodes in
    the subtree), saved (characters that need no second pass if equal beginnings are shared, summed over the subtree) and
    ends_sha256 (of the ids of the conversations that end here).
    """
    tables = _Tables(turns.sparkSession)
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    code = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv"), "turn", role.alias("role"), code.alias("code"), F.length(text).cast("long").alias("chars"))
    order = ("conv", "turn", "role", "code")
    numbered = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("conv", "code", "chars").mapInArrow(_number_turns, _STEPS)
    steps = tables.keep(_join_parts(tables.keep(numbered)).drop("part"))

    ends = steps.groupBy("conv").agg(F.max("depth").alias("length"), F.max_by("node", "depth").alias("node"))
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long").alias("conv")).where("conv is not null").distinct()
        silent = named.join(ends, "conv", "left_anti").select("conv", F.lit(0).cast("long").alias("length"), F.lit(ROOT).alias("node"))
        ends = ends.unionByName(silent)
    ends = tables.keep(ends)

    through = steps.join(ends.select("conv", "length"), "conv").groupBy("node").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs"),
        F.min("chars").alias("chars"), F.sum(F.expr("length - depth + 1")).alias("weight"))
    top = ends.agg(F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs"), F.sum(F.expr("length + 1")).alias("weight")).where("n_convs > 0").select(
        F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"), "conv", "n_convs", F.lit(0).cast("long").alias("chars"), "weight")
    nodes = tables.keep(through.unionByName(top))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("lone"))
    nodes = tables.keep(nodes.join(children, "node", "left").fillna(0, ["n_children", "lone"]))

    # Below a node with one conversation nothing branches or is shared, so only shared nodes need sums.
    shared = nodes.where("n_convs > 1").withColumns({
        "leaves": F.col("lone") + (F.col("n_children") == 0).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("chars")})
    deepest = shared.groupBy("conv").agg(F.max("depth").alias("deepest"))
    paths = tables.keep(steps.join(deepest, "conv").where("depth <= deepest").select("conv", "depth", "node", "parent"))
    sums = subtree_sums(shared, paths, tables)

    above = nodes.select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv_id"))
    found = nodes.join(sums, "node", "left").join(end_hashes(ends), "node", "left").join(above, "parent", "left")
    return found.select(
        "node", "parent", F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children",
        F.coalesce("all_leaves", F.lit(1)).alias("n_leaves"), F.coalesce("all_saved", F.lit(0)).alias("saved"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
