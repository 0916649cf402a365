"""Score texts with a word bigram model learnt from the corpus by deleted interpolation.

The probability of a word mixes its share after the word before it, its share
overall, and an even chance.  How much each counts depends on how often the
word before it was seen; these weights are learnt by expectation-maximisation
on documents whose own counts are left out.

Counts of all words and pairs travel between blocks of documents packed in
arrays: each block sends its distinct keys with their counts, dealt by key, and
gets back what the rest of the corpus counts for them, in the same order.  So the model has every word
and pair of the corpus, and no task or broadcast ever holds it whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.toxicity import fold
from wattlake.llm.words import free_shuffles, int64_lists, mix, scratch, stored, word_hashes

_END = np.uint64(0x5D588B656C078964)  # stands for the end of a text, and comes before its first word
_STEPS = 4  # cells of the held-out table for each doubling of a ratio
_NEVER = -1000
_CLASSES = 45
_KEY_BYTES = 6
_OTHER = -1  # documents that are counted only


class Grams:
    """Words and pairs of the texts of one block, each as an index into the sorted distinct keys."""

    def __init__(self, texts: pa.Array):
        words, bounds = word_hashes(texts)
        number = len(bounds) - 1
        self.starts = bounds[:-1] + np.arange(number)
        sequence = np.full(len(words) + number, _END, np.uint64)
        sequence[np.arange(len(words)) + np.repeat(np.arange(number), np.diff(bounds))] = words & ~np.uint64(1)
        before = np.concatenate([[_END], sequence[:-1]]).astype(np.uint64)
        pairs = mix(before * np.uint64(3) + sequence) | np.uint64(1)
        self.keys, index = np.unique(np.concatenate([sequence, pairs]), return_inverse=True)
        self.word, self.pair = index[:len(sequence)], index[len(sequence):]
        self.before = np.concatenate([[np.searchsorted(self.keys, _END)], self.word[:-1]])

    def counts(self) -> np.ndarray:
        return np.bincount(np.concatenate([self.word, self.pair]), minlength=len(self.keys))


def frequency_class(counts: np.ndarray) -> np.ndarray:
    """0 for contexts never seen, then one class for each doubling of the count."""
    return np.minimum(_CLASSES - 1, np.ceil(np.log2(counts + 1))).astype(np.int64)


def _packed(held_out: int, weighting: int, block_bytes: int):
    """Texts in blocks of about ``block_bytes``, compressed; those to weigh and to hold out have blocks of their own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held = TaskContext.get().partitionId() << 32, {}

        def block(fold: int) -> pa.RecordBatch:
            nonlocal number
            docs, texts, _ = held.pop(fold)
            whole = b"".join(texts)
            number += 1
            return pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([fold]), pa.array([docs], pa.list_(pa.int64())),
                 pa.array([[len(t) for t in texts]], pa.list_(pa.int64())), pa.array([pa.compress(whole, "zstd", asbytes=True)], pa.binary())],
                ["block", "fold", "docs", "lengths", "texts"])

        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                for doc, text, fold in zip(*(c.to_pylist() for c in batch.slice(start, 1000).columns)):
                    fold = fold if fold in (held_out, weighting) else _OTHER
                    docs, texts, size = held.get(fold, ([], [], 0))
                    docs.append(doc)
                    texts.append(text or b"")
                    held[fold] = docs, texts, size + len(texts[-1])
                    if held[fold][2] >= block_bytes:
                        yield block(fold)
        for fold in list(held):
            yield block(fold)
    return run


def _texts(lengths: list[int], packed: bytes) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    whole = pa.decompress(packed, int(ends[-1]), "zstd") if ends[-1] else pa.py_buffer(b"")
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(ends), whole])


def _block_grams(table: pa.Table) -> Grams:
    return Grams(_texts(table.column("lengths")[0].as_py(), table.column("texts")[0].as_py()))


def _keys_of_blocks(parts: int):
    """The distinct keys of each block, dealt by their upper bits; the part stands for those, so 48 lower bits travel."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                grams = _block_grams(one)
                counts = grams.counts()
                part = ((grams.keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
                cuts = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [len(part)]])
                spans = list(zip(cuts[:-1].tolist(), cuts[1:].tolist()))
                low = np.ascontiguousarray(grams.keys.view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part[cuts[:-1]].astype(np.int64)), *(pa.array(one.column(c).to_pylist() * len(spans), pa.int64())
                                                                   for c in ("block", "fold")),
                     pa.array([low[a:b].tobytes() for a, b in spans], pa.binary()),
                     int64_lists([counts[a:b] for a, b in spans]).cast(pa.list_(pa.int32()))],
                    ["part", "block", "fold", "keys", "counts"])
    return run


def _totals_of_part(held_out: int, weighting: int):
    """What all other blocks count for the keys that each block sent, in its order; also without the weighting documents."""
    def run(table: pa.Table) -> pa.Table:
        low = np.frombuffer(b"".join(table.column("keys").to_pylist()), np.uint8).reshape(-1, _KEY_BYTES)
        keys = np.zeros((len(low), 8), np.uint8)
        keys[:, :_KEY_BYTES] = low
        sizes = table.column("counts").combine_chunks().value_lengths().to_numpy()
        folds = table.column("fold").to_numpy()
        owner = np.repeat(folds, sizes)
        counts = table.column("counts").combine_chunks().flatten().to_numpy()
        distinct, index = np.unique(keys.view(np.uint64).ravel(), return_inverse=True)
        counted = counts * (owner != held_out)
        totals = np.bincount(index, counted, len(distinct)).astype(np.int64)
        others = np.bincount(index, counts * ((owner != held_out) & (owner != weighting)), len(distinct)).astype(np.int64)
        words = distinct & np.uint64(1) == 0
        cuts = np.concatenate([[0], np.cumsum(sizes)])
        spans = list(zip(cuts[:-1].tolist(), cuts[1:].tolist()))
        first = np.zeros(len(spans), np.int64)
        first[0] = 1
        summary = {name: pa.array(first * int(value)) for name, value in (
            ("tokens", totals[words].sum()), ("types", (totals[words] > 0).sum()),
            ("other_tokens", others[words].sum()), ("other_types", (others[words] > 0).sum()))}
        # Most keys occur in one block only, so what others count is mostly zero and takes little room.
        return pa.table({
            "block": table.column("block"), "fold": table.column("fold"), "part": table.column("part"),
            "totals": int64_lists([totals[index[a:b]] - counted[a:b] for a, b in spans]),
            "others": int64_lists([others[index[a:b]] if f == weighting else index[:0] for (a, b), f in zip(spans, folds)]), **summary})
    return run


def _in_order(table: pa.Table, name: str) -> np.ndarray:
    return table.sort_by("part").column(name).combine_chunks().flatten().to_numpy()


def _held_out_cells(tokens: int, types: int):
    """How often held-out words have which pair and word shares, in units of an even chance."""
    def run(texts: pa.Table, totals: pa.Table) -> pa.Table:
        grams, seen = _block_grams(texts), _in_order(totals, "others")
        before = seen[grams.before]
        with np.errstate(divide="ignore"):
            pair = np.log2(seen[grams.pair] / np.maximum(1, before) * (types + 1))
            word = np.log2(seen[grams.word] / max(1, tokens) * (types + 1))
        level = lambda x: np.where(np.isfinite(x), np.round(np.where(np.isfinite(x), x, 0) * _STEPS), _NEVER)
        cells, n = np.unique(np.stack([frequency_class(before), level(pair), level(word)]).astype(np.int64), axis=1,
                             return_counts=True)
        return pa.table({"class": cells[0], "pair": cells[1], "word": cells[2], "n": n.astype(np.int64)})
    return run


def mixture_weights(cells: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Weights of pair, word and even chance for each frequency class, by expectation-maximisation.

    ``cells``: rows of (class, pair level, word level, n).  A class that no
    held-out word has gets the weights of all words together.
    """
    def learnt(rows: np.ndarray) -> np.ndarray:
        shares = np.stack([np.where(rows[:, k] == _NEVER, 0.0, 2.0 ** (rows[:, k] / _STEPS)) for k in (1, 2)]
                          + [np.ones(len(rows))], 1)
        weights = np.full(3, 1 / 3)
        for _ in range(rounds):
            mixed = shares * weights
            weights = (rows[:, 3, None] * mixed / mixed.sum(1, keepdims=True)).sum(0) + 0.01
            weights /= weights.sum()
        return weights

    together = learnt(cells)
    return np.array([learnt(own) if len(own := cells[cells[:, 0] == k]) else together for k in range(_CLASSES)])


def _scores(tokens: int, types: int, weights: np.ndarray, held_out: int):
    def run(texts: pa.Table, totals: pa.Table) -> pa.Table:
        grams, seen = _block_grams(texts), _in_order(totals, "totals")
        if texts.column("fold")[0].as_py() != held_out:
            seen = seen + grams.counts()
        word, before = seen[grams.word], seen[grams.before]
        own = weights[frequency_class(before)]
        mixed = (own[:, 0] * seen[grams.pair] / np.maximum(1, before) + own[:, 1] * word / max(1, tokens)
                 + own[:, 2] / (types + 1))
        base = np.log10((word + 0.5) / (tokens + 0.5 * (types + 1)))
        sums = lambda x: np.add.reduceat(x, grams.starts)
        return pa.table({
            "doc_id": pa.array(texts.column("docs")[0].as_py(), pa.int64()), "n_tokens": np.diff(np.append(grams.starts, len(word))),
            "n_known": sums((word > 0).astype(np.int64)), "base_score": sums(base), "score": sums(np.log10(mixed))})
    return run


def text_scores(docs: DataFrame, held_out: int = 1, weighting: int = 0, block_bytes: int = 4_000_000) -> DataFrame:
    """Log10 probability of every text.

    Columns: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.
    A text is its words, A-Z in lower case, and one end.  Documents of fold
    ``held_out`` of 5 are only scored, all others are counted; those of fold
    ``weighting`` also teach the mixture weights, against the counts of the rest.
    ``base_score`` is that of single words with 0.5 added to each count.

    Null, empty and blank texts consist of an end.  Repeated rows count and are
    scored each.  A null doc_id is never counted.  Other columns are ignored.  An
    empty table gives no rows.  ``block_bytes`` is about what a task works on.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"),
                        F.coalesce(fold("doc_id"), F.lit(held_out)).cast("long").alias("fold"))
    blocks, delete_blocks = scratch(texts.mapInArrow(
        _packed(held_out, weighting, block_bytes), "block long, fold long, docs array<long>, lengths array<long>, texts binary"))
    parts = 1 + (blocks.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x))).first()[0] or 0) // block_bytes
    sent = blocks.mapInArrow(_keys_of_blocks(parts), "part long, block long, fold long, keys binary, counts array<int>")
    totals, delete_totals = scratch(sent.groupBy("part").applyInArrow(
        _totals_of_part(held_out, weighting),
        "block long, fold long, part long, totals array<long>, others array<long>, tokens long, types long, "
        "other_tokens long, other_types long"))
    size = totals.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c)
                        for c in ("tokens", "types", "other_tokens", "other_types")]).first()

    def with_totals(blocks: DataFrame, totals: DataFrame, column: str, job, schema: str) -> DataFrame:
        return blocks.groupBy("block").cogroup(totals.select("block", "part", column).groupBy("block")).applyInArrow(job, schema)

    cells = with_totals(blocks.where(F.col("fold") == weighting), totals.where(F.col("fold") == weighting), "others",
                        _held_out_cells(size.other_tokens, size.other_types), "class long, pair long, word long, n long")
    # The table of cells is as large as its ranges of levels allow, whatever the number of documents.
    rows = cells.groupBy("class", "pair", "word").agg(F.sum("n").alias("n")).orderBy("class", "pair", "word").collect()
    weights = mixture_weights(np.array(rows, np.int64).reshape(-1, 4))
    free_shuffles(docs.sparkSession)
    scores = stored(with_totals(blocks, totals, "totals", _scores(size.tokens, size.types, weights, held_out),
                                "doc_id long, n_tokens long, n_known long, base_score double, score double"))
    delete_blocks()
    delete_totals()
    return scores.select("doc_id", F.coalesce(fold("doc_id") == held_out, F.lit(True)).alias("held_out"), "n_tokens", "n_known",
                         F.lit(size.tokens).cast("long").alias("train_tokens"), "base_score", "score")
