"""Rank documents for search items by the weight of the terms that they share.

There is no index.  An Aho-Corasick automaton of all terms of the items is
broadcast and reads every text once, counting how often each term occurs.  Every
term is guarded by a space on both sides, so it only matches whole terms of a
text.  A second pass over these counts, once the corpus figures are known,
turns terms into items and keeps the best documents of each item in every task.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake.llm.words import int64_lists, scratch, stored

# Terms are runs of 0-9, A-Z, a-z and characters beyond ASCII; A-Z become a-z, all else a space.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_CELLS = 4_000_000  # scores of documents for items that a task holds at once


def guarded(text: bytes | None) -> str:
    """A text as its terms with spaces around them; each byte is one character."""
    return (b" " + (text or b"").translate(_FOLDED) + b" ").decode("latin-1")


def term_automaton(terms: list[str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        automaton.add_word(f" {term} ", number)
    automaton.make_automaton()
    return automaton


def _term_counts(automaton: Broadcast):
    """For each text with terms: how many, which terms of the automaton, and how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                docs, sizes, terms, times = [], [], [], []
                for doc, text in zip(*(c.to_pylist() for c in batch.slice(start, 1000).columns)):
                    plain = guarded(text)
                    filled = np.frombuffer(plain.encode("latin-1"), np.uint8) != 32
                    size = int(np.count_nonzero(filled[1:] & ~filled[:-1]))
                    if not size:
                        continue
                    found = np.fromiter((number for _, number in automaton.value.iter(plain)), np.int64) \
                        if len(automaton.value) else np.zeros(0, np.int64)
                    distinct, often = np.unique(found, return_counts=True)
                    docs.append(doc)
                    sizes.append(size)
                    terms.append(distinct)
                    times.append(often)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs, pa.int64()), pa.array(sizes, pa.int64()), int64_lists(terms), int64_lists(times)],
                    ["doc_id", "size", "terms", "times"])
    return run


def _best_documents(model: Broadcast, count: int, total: int, top: int):
    """The ``top`` documents of this task for each item, as (item, item_id, doc_id, score)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, uses = model.value
        number = len(ids)
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * number
        least = np.ones(number, np.int64)
        rows = max(1, _CELLS // max(1, number))
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                docs, sizes = part.column(0).to_numpy(), part.column(1).to_numpy()
                lengths = part.column(2).value_lengths().to_numpy()
                term, times = (part.column(c).flatten().to_numpy() for c in (2, 3))
                row = np.repeat(np.arange(len(docs)), lengths)
                penalty = 75 + 25 * sizes * count // total
                value = 1_000_000_000 * times // (1000 * times + 12 * penalty[row])
                order = np.argsort(term, kind="stable")
                scores = np.zeros((len(docs), number), np.int64)
                for group in np.split(order, np.flatnonzero(np.diff(term[order])) + 1):
                    if len(group):
                        items, weights = uses[term[group[0]]]
                        scores[row[group][:, None], items] += value[group][:, None] * weights
                for item in np.flatnonzero(scores.max(0, initial=0) >= least):
                    use = np.flatnonzero(scores[:, item] >= least[item])
                    score, doc = (np.concatenate(pair) for pair in zip(best[item], (scores[use, item], docs[use])))
                    first = np.lexsort((doc, -score))[:top]
                    best[item] = score[first], doc[first]
                    if len(first) == top:
                        least[item] = score[first[-1]]
        rows = [(item, ids[item], doc, score) for item, found in enumerate(best) for score, doc in zip(*(x.tolist() for x in found))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in list(zip(*rows)) or [[]] * 4],
                                         ["item", "item_id", "doc_id", "score"])
    return run


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 20, block_bytes: int = 4_000_000) -> DataFrame:
    """The ``top`` documents with the highest score above 0 for each item: item_id, rank, doc_id, score.

    A term's weight falls with the number of documents that hold it, and its repeats in one
    document count ever less, the less the longer the document.  All but the
    logarithm of the weight is integer arithmetic.  Equal scores rank by doc_id.

    Items are taken in blocks of about ``block_bytes`` of text, each with an
    automaton of its own, so neither the driver nor a task holds more than a block.

    Null and empty texts have no terms: such documents count for nothing, and such
    items get no rows.  Every other row of ``docs`` is a document, repeats
    too; one with a null doc_id counts in the corpus figures but has no
    rank.  Items with the same item_id and text are one; an item_id with several
    texts gets a ranking for each.  Other columns are ignored.  Without
    documents or items there are no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("binary").alias("text"))
    items = items.where("text IS NOT NULL").distinct()
    context = docs.sparkSession.sparkContext
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_bytes
    rankings = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(blocks)) == block).collect()
        wanted = [Counter(guarded(r.text).split(" ")) for r in rows]
        terms = sorted({term for terms in wanted for term in terms if term})
        counts, delete_counts = scratch(texts.mapInArrow(
            _term_counts(context.broadcast(term_automaton(terms))), "doc_id long, size long, terms array<long>, times array<long>"))
        count, total = counts.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
        holders = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        uses = {number: ([], []) for number in holders}
        numbers = {term: number for number, term in enumerate(terms)}
        for item, own in enumerate(wanted):
            for term, times in own.items():
                if (number := numbers.get(term)) in holders:
                    weight = math.floor(1000 * math.log((2 * count + 2) / (2 * holders[number] + 1)))
                    uses[number][0].append(item)
                    uses[number][1].append(weight * times)
        model = context.broadcast(([r.item_id for r in rows], {n: tuple(np.array(x, np.int64) for x in use) for n, use in uses.items()}))
        found = counts.where("doc_id IS NOT NULL").mapInArrow(
            _best_documents(model, count, max(1, total), top), "item long, item_id long, doc_id long, score long")
        order = [F.desc("score"), F.asc("doc_id")]
        # Each task sends its best of every item; they are thinned in 64 groups first, however many tasks there are.
        found = (found.withColumn("place", F.row_number().over(
            Window.partitionBy("item", F.pmod(F.hash("doc_id"), F.lit(64))).orderBy(*order))).where(F.col("place") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("rank") <= top))
        rankings.append(stored(found.select("item_id", "rank", "doc_id", "score")))
        delete_counts()
    result = rankings[0]
    for ranking in rankings[1:]:
        result = result.union(ranking)
    return result
