"""Groups of documents whose word shingles have a high Jaccard similarity.

An exact set-similarity self-join.  Shingles are ordered rarest first, and
two similar sets must then share one of their first few shingles, so only
documents that meet at such a shingle are compared.

How the work stays in proportion to the input:

* Documents with equal shingle sets become one class before anything else.
* One shingle in ``universe`` (chosen by its hash) is counted over all
  classes.  A class with more shingles found nowhere else than its
  similarity budget allows cannot link to anything and is finished.
* The others are sent, once each, to the first shingle that they share with
  another class, where most groups are found whole.  Only shingles where
  several groups still meet are looked at again.
* A shingle with many documents is dealt out in blocks.  Each task compares
  two blocks and returns at most one link for each document, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.components import connected_components
from wattlake.llm.words import int64_lists, mix, scratch, shingle_sets, stored

_RANGES = 32


def allowed_misses(sizes, percent: int):
    """How many shingles of a set of this size a linked set may lack."""
    return sizes - -(-percent * sizes // 100)


def _fingerprints(size: int, universe: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                sets = shingle_sets(part.column(1), size)
                keys = [(int(s.sum(dtype=np.uint64)), int(mix(s + np.uint64(7)).sum(dtype=np.uint64))) for s in sets]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array([k[0] for k in keys], np.uint64).view(np.int64)),
                    pa.array(np.array([k[1] for k in keys], np.uint64).view(np.int64)),
                    int64_lists([s[s % np.uint64(universe) == 0] for s in sets]),
                ], ["doc_id", "n", "key1", "key2", "sampled"])
    return run


def _prefixes(size: int, universe: int, percent: int):
    """Full sets of the given texts, and their first shingles in the global order.

    The order is: counted shingles by their count, then all others by hash.
    Shingles counted once come first and take their places, but meet nothing.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                sets = shingle_sets(part.column(1), size)
                shared = part.column(2).to_pylist()
                prefixes, places = [], []
                for own, met in zip(sets, shared):
                    counted = own % np.uint64(universe) == 0
                    met = np.array(met or [], np.int64).view(np.uint64)
                    alone = int(counted.sum()) - len(met)
                    length = int(allowed_misses(len(own), percent)) + 1
                    order = np.concatenate([met, own[~counted]])[:length - alone]
                    prefixes.append(order)
                    places.append(np.arange(alone, alone + len(order)).astype(np.uint64))
                spread = [np.bincount((s >> np.uint64(59)).astype(np.int64), minlength=_RANGES) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(s) for s in sets], pa.int64()), int64_lists(sets),
                     int64_lists(spread), int64_lists(prefixes), int64_lists(places)],
                    ["doc_id", "n", "shingles", "spread", "prefix", "places"])
    return run


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections of the sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    flat = np.concatenate(sets)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    new = np.ones(len(flat), bool)
    new[1:] = flat[1:] != flat[:-1]
    column = np.cumsum(new) - 1
    counts = np.bincount(column)
    useful = counts > 1
    kept = useful[column]
    column, owner = (np.cumsum(useful) - 1)[column[kept]], owner[kept]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(useful.sum()), 2048):
        first, last = np.searchsorted(column, (low, low + 2048))
        table = np.zeros((len(sets), 2048), np.float32)
        table[owner[first:last], column[first:last] - low] = 1
        total += table @ table.T
    return total


class _Rows:
    """The columns of a sorted table of meetings, as arrays."""

    def __init__(self, table: pa.Table):
        self.column = {}
        for name in table.column_names:
            data = table.column(name).combine_chunks()
            if pa.types.is_list(data.type):
                self.column[name] = (data.offsets.to_numpy(), data.values.to_numpy(zero_copy_only=False))
            else:
                self.column[name] = data.to_numpy(zero_copy_only=False)

    def lists(self, name: str, rows: np.ndarray, lengths: np.ndarray | None = None) -> list[np.ndarray]:
        ends, values = self.column[name]
        return [values[ends[r]:ends[r + 1] if lengths is None else ends[r] + lengths[k]] for k, r in enumerate(rows)]


def _candidates(rows: _Rows, at: np.ndarray, percent: int, again: bool) -> np.ndarray:
    """Which pairs of the documents that meet at one shingle can still be similar."""
    get = {c: rows.column[c][at] for c in ("n", "place", "part", "component", "home", "low", "high", "first_place")}
    n, place = get["n"], get["place"]
    near = np.triu(100 * np.minimum.outer(n, n) >= percent * np.maximum.outer(n, n), 1)  # length filter
    if get["low"][0] != get["high"][0]:  # pairs inside one block meet elsewhere
        near &= get["part"][:, None] != get["part"][None, :]
    if again:  # pairs in one group, or that met at their first shared shingle, are done
        near &= get["component"][:, None] != get["component"][None, :]
        near &= ~(get["home"][:, None] & get["home"][None, :])
    x, y = np.nonzero(near)
    if not len(x):
        return near
    needed = -(-percent * (n[x] + n[y]) // (100 + percent))
    # Positional filter: what can be shared before, and at and after, this shingle.
    ok = np.minimum(place[x], place[y]) + np.minimum(n[x] - place[x], n[y] - place[y]) >= needed
    x, y, needed = x[ok], y[ok], needed[ok]
    # Suffix filter: in each range of hashes the smaller count bounds what is shared.
    spread = np.array(rows.lists("spread", at), np.int32)
    ok = np.concatenate([np.zeros(0, bool)] + [
        np.minimum(spread[x[k:k + 50_000]], spread[y[k:k + 50_000]]).sum(1) >= needed[k:k + 50_000]
        for k in range(0, len(x), 50_000)])
    near[:] = False
    near[x[ok], y[ok]] = True
    if again and ok.any():  # a pair counts only at the first prefix shingle that it shares
        used = np.flatnonzero(near.any(0) | near.any(1))
        earlier = rows.lists("prefix", at[used], (place - get["first_place"])[used])
        near[np.ix_(used, used)] &= _overlaps(earlier) == 0
    return near


def _similar(rows: _Rows, at: np.ndarray, near: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Compare the candidate pairs; one link for each document similar to another."""
    n, docs = rows.column["n"][at], rows.column["doc_id"][at]
    shared = _overlaps([s.view(np.uint64) for s in rows.lists("shingles", at)])
    linked = near & (100 * shared >= percent * (n[:, None] + n[None, :] - shared))
    linked |= linked.T
    np.fill_diagonal(linked, True)
    least = docs.copy()
    while True:
        lower = np.where(linked, least[None, :], np.iinfo(np.int64).max).min(1)
        if (lower == least).all():
            return [(a, b) for a, b in zip(docs.tolist(), least.tolist()) if a != b]
        least = lower


def _meetings(percent: int, again: bool, compare: bool):
    """Go through rows sorted by (token, low, high), one run of equal keys at a time.

    Returns the similar pairs, or with ``compare`` off the rows that have a candidate.
    """
    def groups(table: pa.Table, last: bool) -> tuple[list, int]:
        rows = _Rows(table)
        keys = [rows.column[c] for c in ("token", "low", "high")]
        new = np.ones(table.num_rows, bool)
        new[1:] = np.any([k[1:] != k[:-1] for k in keys], 0)
        starts = np.append(np.flatnonzero(new), table.num_rows)
        done = len(starts) - 1 if last else len(starts) - 2
        out = []
        for start, end in zip(starts[:done].tolist(), starts[1:done + 1].tolist()):
            if end - start > 1:
                at = np.arange(start, end)
                near = _candidates(rows, at, percent, again)
                used = np.flatnonzero(near.any(0) | near.any(1))
                if len(used) and compare:
                    out += _similar(rows, at[used], near[np.ix_(used, used)], percent)
                elif len(used):
                    out += [(int(keys[0][r]), int(keys[1][r]), int(keys[2][r]), int(rows.column["doc_id"][r]))
                            for r in at[used]]
        return out, int(starts[done])

    names = ["a", "b"] if compare else ["token", "low", "high", "doc_id"]

    def batch_of(found: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if batch.num_rows:
                table = pa.Table.from_batches([batch])
                table = pa.concat_tables([held, table]) if held is not None else table
                found, done = groups(table, last=False)
                held = table.slice(done).combine_chunks()
                if found:
                    yield batch_of(found)
        if held is not None and (found := groups(held, last=True)[0]):
            yield batch_of(found)
    return run


def _compared(met: DataFrame, sets: DataFrame, percent: int, block_rows: int, again: bool) -> DataFrame:
    """Links among the documents that ``met`` lists at each shingle.

    ``met``: token, members, doc_id, place, home, component.  A shingle with
    more than ``block_rows`` documents is split into blocks, and every two
    blocks meet in one task.  Small summaries of the sets go first; only
    documents with a candidate left are sent again with their whole sets.
    """
    keys = ["token", "low", "high"]
    blocks = F.ceil(F.col("members") / block_rows).cast("int")
    dealt = (met.withColumn("part", F.pmod(F.xxhash64("doc_id"), blocks).cast("long"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - F.lit(1).cast("long"))))
             .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
             .drop("members", "other")
             .join(sets.select("doc_id", "n", "spread", "prefix",
                               F.coalesce(F.get("places", F.lit(0)), F.lit(0)).alias("first_place")), "doc_id"))
    chosen = (dealt.repartition(*keys).sortWithinPartitions(*keys)
              .mapInArrow(_meetings(percent, again, False), "token long, low long, high long, doc_id long"))
    chosen = stored(chosen)
    return (dealt.join(chosen, [*keys, "doc_id"]).join(sets.select("doc_id", "shingles"), "doc_id")
            .repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(_meetings(percent, again, True), "a long, b long"))


def linked_documents(docs: DataFrame, size: int = 5, percent: int = 80, universe: int | None = None,
                     block_rows: int = 1000) -> DataFrame:
    """Shingle count and group of every document: doc_id, n_shingles, component_id.

    Two documents link when 100 * (shingles in both) >= ``percent`` * (shingles
    in either), over distinct runs of ``size`` words with A-Z in lower case.  A
    text with fewer words is one run.  ``component_id`` is the smallest doc_id
    reachable by links.

    A null, empty or blank text has no shingles and links with nothing.
    Repeated texts share a group.  Columns other than ``doc_id`` and ``text``
    are ignored.  An empty table gives no rows.  ``universe`` (one shingle in
    how many is counted in the first pass) affects only the speed.
    """
    universe = universe or max(1, min(5, 60 // max(1, 100 - percent)))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    marks, delete_marks = scratch(texts.mapInArrow(
        _fingerprints(size, universe), "doc_id long, n long, key1 long, key2 long, sampled array<long>"))
    keys = ["n", "key1", "key2"]
    classes = marks.where("n > 0").groupBy(*keys).agg(F.min("doc_id").alias("doc_id"), F.first("sampled").alias("sampled"))
    classes, delete_classes = scratch(classes)
    marks, nodes = stored(marks.drop("sampled")), stored(classes.select(*keys, F.col("doc_id").alias("node")))
    delete_marks()

    tokens = classes.select("doc_id", F.explode("sampled").alias("token"))
    common = tokens.groupBy("token").count().where("count > 1")
    shared = (tokens.join(common, "token").groupBy("doc_id")
              .agg(F.sort_array(F.collect_list(F.struct("count", "token"))).alias("shared")))
    misses = F.col("n") - F.ceil(F.col("n") * percent / 100)
    candidates = (classes.select("doc_id", "n", F.size("sampled").alias("counted")).join(shared, "doc_id", "left")
                  .where(F.col("counted") - F.coalesce(F.size("shared"), F.lit(0)) <= misses)
                  .select("doc_id", F.col("shared.token").alias("shared")))
    sets, delete_sets = scratch(texts.join(candidates, "doc_id").select("doc_id", "text", "shared").mapInArrow(
        _prefixes(size, universe, percent),
        "doc_id long, n long, shingles array<long>, spread array<long>, prefix array<long>, places array<long>"))
    delete_classes()

    entries = sets.select("doc_id", F.explode(F.arrays_zip("prefix", "places")).alias("e")).select(
        "doc_id", F.col("e.prefix").alias("token"), F.col("e.places").alias("place"))
    met = entries.join(entries.groupBy("token").agg(F.count("*").alias("members")).where("members > 1"), "token")
    first = met.groupBy("doc_id").agg(F.min("place").alias("home_place"))
    met = stored(met.join(first, "doc_id").withColumn("home", F.col("place") == F.col("home_place")).drop("home_place"))

    at_home = met.where("home")
    at_home = at_home.drop("members").join(at_home.groupBy("token").agg(F.count("*").alias("members")), "token")
    links = stored(_compared(at_home.withColumn("component", F.col("doc_id")), sets, percent, block_rows, False))
    groups = stored(connected_components(links))

    labelled = (met.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                .withColumn("component", F.coalesce("component", "doc_id")))
    open_tokens = labelled.groupBy("token").agg(
        F.min("component").alias("x"), F.max("component").alias("y"), F.min("home").alias("all_home")
    ).where("x < y and not all_home").select("token")
    more = stored(_compared(labelled.join(open_tokens, "token"), sets, percent, block_rows, True))
    delete_sets()
    groups = connected_components(links.union(more))

    members = marks.join(nodes, keys, "left")
    return (members.join(groups, "node", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.coalesce("component", "node", "doc_id").alias("component_id")))
