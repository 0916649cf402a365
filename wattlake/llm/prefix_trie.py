"""The prefix trie of conversations: which openings they share, and how much text that saves.

Conversations are sorted by their turns.  A prefix then belongs to an interval
of neighbours, and the longest common prefix (LCP) of any two conversations is
the smallest LCP between neighbours on the way from one to the other.  A sparse table
answers such minima in constant time, so every candidate prefix finds the left
and right end of its interval by two binary searches of its own.

The sorted order is cut into slices of bounded size, whatever conversations have
in common.  Nodes inside a slice are complete there.  Only the prefixes of a
slice's first and last conversation can go on in its neighbours; these few are
merged by key afterwards, less what both slices counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake.llm.words import scratch, stored

_NODE = """slice long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long,
    saved_tokens long, ends_sha256 string, key binary, parent_key binary, first boolean, last boolean, size long, path_size long,
    ends array<struct<start: long, ids: string>>"""
_IDS = 100  # ids in one piece of a list that goes on in the next slice


class Minima:
    """Smallest value of any range of an array, from a table of the minima of all power-of-two ranges."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while len(self.levels[-1]) > 1 << len(self.levels) - 1:
            last, step = self.levels[-1], 1 << len(self.levels) - 1
            self.levels.append(np.minimum(last[:-step], last[step:]))

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Minimum over each start..end, both included."""
        level = np.frexp(end - start + 1)[1] - 1
        out = np.empty(len(start), self.levels[0].dtype)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self.levels[k][start[at]], self.levels[k][end[at] - (1 << int(k)) + 1])
        return out

    def left_end(self, at: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The lowest position from which all values up to ``at`` are ``least`` or more; position 0 never is."""
        at = at.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            step = 1 << k
            fits = at >= step
            fits[fits] = self.levels[k][at[fits] - step + 1] >= least[fits]
            at[fits] -= step
        return at

    def right_end(self, at: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The highest position up to which all values after ``at`` are ``least`` or more."""
        at = at.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            step = 1 << k
            fits = at + step < len(self.levels[0])
            fits[fits] = self.levels[k][at[fits] + 1] >= least[fits]
            at[fits] += step
        return at


def shared_turns(turns: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each conversation how many first turns it has in common with the one before; 0 for the first."""
    lengths = np.diff(starts)
    both = np.minimum(lengths[1:], lengths[:-1])
    out = np.concatenate([[0], both])
    pair = np.repeat(np.arange(len(both)), both)
    place = np.arange(len(pair)) - np.repeat(np.cumsum(both) - both, both)
    differs = np.flatnonzero((turns[starts[pair] + place] != turns[starts[pair + 1] + place]).any(1))
    np.minimum.at(out, pair[differs] + 1, place[differs])
    return out


def _path_keys(turns: np.ndarray) -> list[bytes]:
    """A 128-bit key for every prefix of one conversation, the empty one first."""
    running = xxhash.xxh3_128()
    keys = [running.digest()]
    for turn in turns:
        running.update(turn.tobytes())
        keys.append(running.digest())
    return keys


def _sha256(ids: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest()


def slice_nodes(number: int, convs: np.ndarray, lengths: np.ndarray, turns: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
    """All nodes of one slice of the sorted conversations.

    ``turns`` holds two 64-bit numbers for each turn and ``sizes`` its code points.
    """
    starts = np.concatenate([[0], np.cumsum(lengths)])
    common = Minima(shared_turns(turns, starts))
    # Candidates: every prefix of every conversation, from the empty one to the whole.
    conv = np.repeat(np.arange(len(convs)), lengths + 1)
    depth = np.arange(len(conv)) - np.repeat(starts[:-1] + np.arange(len(convs)), lengths + 1)
    left, right = common.left_end(conv, depth), common.right_end(conv, depth)
    # Sorted by left end and depth, a node comes right before its subtree.
    _, candidate, node = np.unique(left * (lengths.max() + 1) + depth, return_index=True, return_inverse=True)
    left, right, depth = left[candidate], right[candidate], depth[candidate]
    members, inner = right - left + 1, depth > 0
    parent = np.where(inner, node[candidate - inner], 0)
    size = np.where(inner, np.concatenate([sizes, [0]])[starts[left] + depth - 1], 0)
    lowest = Minima(convs).between(left, right)
    after = np.searchsorted(left, right, "right")

    def below(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[after] - sums[:-1]

    ending = np.bincount(node[np.cumsum(lengths + 1) - 1], minlength=len(left))
    first, last = left == 0, right == len(convs) - 1
    edge = first | last
    paths = [(_path_keys(turns[starts[c]:starts[c + 1]]), np.concatenate([[0], np.cumsum(sizes[starts[c]:starts[c + 1]])]))
             for c in (0, len(convs) - 1)]
    key, path_size, ends, digest = ([None] * len(left) for _ in range(4))
    for v in np.flatnonzero(edge).tolist():
        keys, totals = paths[0 if first[v] else 1]
        key[v], path_size[v] = keys[depth[v]], int(totals[depth[v]])
        own = convs[left[v]:left[v] + ending[v]]
        ends[v] = [{"start": int(own[k]), "ids": ",".join(map(str, own[k:k + _IDS].tolist()))} for k in range(0, len(own), _IDS)]
    nothing = _sha256(convs[:0])
    for v in np.flatnonzero(~edge).tolist():
        digest[v] = _sha256(convs[left[v]:left[v] + ending[v]]) if ending[v] else nothing
    columns = {
        "slice": np.full(len(left), number), "conv_id": lowest, "depth": depth,
        "parent_conv_id": pa.array(lowest[parent], mask=~inner), "n_convs": members,
        "n_children": np.bincount(parent[inner], minlength=len(left)),
        "n_leaves": below(lengths[right] == depth), "saved_tokens": below((members - 1) * size),
        "ends_sha256": pa.array(digest, pa.string()), "key": pa.array(key, pa.binary()),
        "parent_key": pa.array([key[p] if i else None for p, i in zip(parent.tolist(), inner.tolist())], pa.binary()),
        "first": first, "last": last, "size": size, "path_size": pa.array(path_size, pa.int64()),
        "ends": pa.array(ends, pa.list_(pa.struct([("start", pa.int64()), ("ids", pa.string())])))}
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))


def _slices(slice_turns: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, parts = TaskContext.get().partitionId() << 32, 0, []

        def nodes() -> pa.RecordBatch:
            convs, lengths, turns, sizes = (np.concatenate(c) for c in zip(*parts))
            return slice_nodes(number, convs, lengths, turns, sizes)

        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                turns = part.column("turns").flatten()
                high, low, size = (turns.field(name).to_numpy() for name in ("high", "low", "size"))
                parts.append((part.column("conv_id").to_numpy(), part.column("turns").value_lengths().to_numpy().astype(np.int64),
                              np.stack([high, low], 1), size))
                held += len(turns) + part.num_rows
                if held >= slice_turns:
                    yield nodes()
                    number, held, parts = number + 1, 0, []
        if parts:
            yield nodes()
    return run


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's pieces, which come in order; a list of any length passes through piece by piece."""
    current, running = None, hashlib.sha256()
    for batch in batches:
        done = []
        for key, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
            if key != current:
                done.append((current, running.hexdigest()))
                current, running = key, hashlib.sha256(ids.encode())
            else:
                running.update(b"," + ids.encode())
        done = [d for d in done if d[0] is not None]
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())],
                                         ["key", "ends_sha256"])
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([running.hexdigest()])], ["key", "ends_sha256"])


def _merged_edges(edges: DataFrame) -> DataFrame:
    """One row for each node that touches the end of a slice, over all slices that it lies in."""
    before = edges.where("depth = 0").select("slice", F.lag("slice").over(Window.orderBy("slice")).alias("previous"))
    last = edges.where("last").select(F.col("slice").alias("previous"), "depth", "key")
    whole = last.groupBy("previous").agg(F.max("depth").alias("whole"))
    shared = (edges.where("first").select("slice", "depth", "key", "path_size").join(before, "slice")
              .join(last, ["previous", "depth", "key"]).groupBy("slice", "previous")
              .agg(F.max("depth").alias("shared"), F.max("path_size").alias("shared_size")).join(whole, "previous").drop("previous"))
    again = F.col("first") & (F.col("depth") <= F.col("shared"))
    less = lambda name, both, value: (F.col(name) + F.when(both, value).otherwise(0)).alias(name)
    merged = edges.join(shared, "slice", "left").select(
        "key", "parent_key", "conv_id", "depth", "n_convs",
        less("n_children", again & (F.col("depth") < F.col("shared")), -1),
        # The last conversation of the slice before is no leaf of its own if it goes on here.
        less("n_leaves", again & (F.col("shared") == F.col("whole")), -1),
        less("saved_tokens", again, F.col("shared_size") - F.col("path_size") + F.col("size")))
    merged = merged.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_key").alias("parent_key"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    pieces = (edges.select("key", F.explode("ends").alias("piece")).select("key", "piece.start", "piece.ids")
              .repartition("key").sortWithinPartitions("key", "start"))
    digests = pieces.mapInArrow(_digests, "key binary, ends_sha256 string")
    return merged.join(digests, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, slice_turns: int = 200_000) -> DataFrame:
    """Every distinct opening of the conversations, one row for each node of their prefix trie.

    ``turns`` has conv_id, turn, role and text.  A node of depth d is a sequence of d
    turns that some conversation starts with; depth 0 is the root.  Columns: conv_id
    (the smallest of its members), depth, parent_conv_id, n_convs (members),
    n_children, n_leaves (childless nodes in its subtree), saved_tokens (code points
    that its subtree need not store again) and ends_sha256 (of the ids of members without further turns).

    Turns are ordered by ``turn``, null first, and equal ones by a hash of their content.
    A null role or text counts as empty.  Repeated rows are turns of their own.  Rows without
    conv_id are ignored, as are other columns.  ``conversations`` may name further
    conv_ids, which have no turns; those are members of the root.  Without any
    conversation there are no rows.

    A task holds the hashes of about ``slice_turns`` turns, or of one conversation if that is longer.
    """
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "role"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(
        F.col("turn"), F.xxhash64(role, text).alias("high"), F.xxhash64(text, F.lit(1), role).alias("low"), F.length(text).cast("long").alias("size")).alias("item"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    whole = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("item")).alias("items"))
    whole = whole.select("conv_id", F.expr("transform(items, x -> struct(x.high, x.low, x.size))").alias("turns"))
    nodes, delete_nodes = scratch(whole.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")
                                  .mapInArrow(_slices(slice_turns), _NODE))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    edges = nodes.where("key IS NOT NULL")
    merged, delete_merged = scratch(_merged_edges(edges))
    heads = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("head"))
    # By slice as well, so that the children of a very common opening stay spread.
    local = edges.select("slice", F.col("key").alias("parent_key")).distinct().join(heads, "parent_key")
    inside = (nodes.where("key IS NULL").join(local, ["slice", "parent_key"], "left")
              .withColumn("parent_conv_id", F.coalesce("head", "parent_conv_id")))
    across = merged.join(heads, "parent_key", "left").withColumn("parent_conv_id", F.col("head"))
    result = stored(inside.select(columns).union(across.select(columns)))
    delete_nodes()
    delete_merged()
    return result
