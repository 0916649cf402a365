"""Removal of passages of several lines that occur more than once in a corpus.

Each text is cut into chunks of lines where a rolling hash of two neighbouring
lines says so.  A cut depends only on the lines beside it, so an inserted line
shifts no other cut and a copied passage is cut alike everywhere.  The first
and last lines of a passage often fall into a chunk with their surroundings,
and a short passage may lie in no chunk of its own.  So several independent
layouts are cut, and every two neighbouring lines with words are a chunk too;
a line goes if any of these chunks is repeated.

Chunks are compared by the hashes of their lines.  Before that, the lines of
the whole corpus are compared byte by byte: should two different lines have
the same hash, all lines are hashed anew with another seed.  So equal chunks
are equal bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.words import mix, scratch, stored


def _lines(text: bytes | None) -> list[bytes]:
    return (text or b"").split(b"\n")


def _hashes(lines: list[bytes], seed: int) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(line, seed) for line in lines], np.uint64)


def _hashed_lines(seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                lines = {line for text in batch.column(0).slice(start, 1000).to_pylist() for line in _lines(text)}
                lines = list(lines)
                yield pa.RecordBatch.from_arrays([pa.array(_hashes(lines, seed).view(np.int64)),
                                                  pa.array(lines, pa.binary())], ["hash", "line"])
    return run


def cuts(hashes: np.ndarray, long_line: np.ndarray, layout: int, every: int) -> np.ndarray:
    """Where chunks start: first line of each, then the line count.

    A long line stands alone.
    """
    pairs = mix(hashes[:-1] * np.uint64(31) + hashes[1:] + np.uint64(layout))
    cut = (pairs % np.uint64(every) == 0) | long_line[:-1] | long_line[1:]
    return np.concatenate([[0], np.flatnonzero(cut) + 1, [len(hashes)]])


def neighbours(hashes: np.ndarray, has_words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Every two neighbouring lines with words, and the blank lines between them: start, end, end of what is compared.

    Where one line follows itself on end, its pairs overlap; they are one entry
    that ends with the last of them and is compared by the first.
    """
    filled = np.flatnonzero(has_words).tolist()
    start = end = compared = 0
    last = b""
    for a, b in zip(filled, filled[1:]):
        pair = hashes[a:b + 1].tobytes()
        if pair != last:
            if last:
                yield start, end, compared
            start, compared, last = a, b + 1, pair
        end = b + 1
    if last:
        yield start, end, compared


def _chunks(seed: int, layouts: int, every: int, min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 1000):
                rows = []
                part = batch.slice(begin, 1000)
                for doc, version, text in zip(*(c.to_pylist() for c in part.columns)):
                    lines = _lines(text)
                    hashes = _hashes(lines, seed)
                    words = np.array([len(line.split()) for line in lines])
                    filled = np.concatenate([[0], np.cumsum(words > 0)])
                    is_long = words >= min_words
                    found = set(neighbours(hashes, words > 0))
                    for layout in range(layouts):
                        starts = cuts(hashes, is_long, layout, every)
                        use = (filled[starts[1:]] - filled[starts[:-1]] > 1) | is_long[starts[:-1]]
                        ends = starts[1:][use].tolist()
                        found.update(zip(starts[:-1][use].tolist(), ends, ends))
                    rows += [(doc, version, start, end, hashes[start:compared].tobytes()) for start, end, compared in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 5, (*[pa.int64()] * 4, pa.binary()))],
                    ["doc_id", "version", "start", "end", "chunk"])
    return run


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts, removed = [], [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            lines = _lines(text)
            gone = {k for span in spans or [] for k in range(span["start"], span["end"])}
            texts.append(b"\n".join(x for k, x in enumerate(lines) if k not in gone) if gone else text)
            counts.append(len(lines) if text else 0)
            removed.append(len(gone))
        kept = [batch.column(c) for c in batch.schema.names if c not in ("text", "spans")]
        names = [c for c in batch.schema.names if c not in ("text", "spans")]
        yield pa.RecordBatch.from_arrays(
            [*kept, pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
            [*names, "text", "n_lines", "n_removed"])


def remove_repeated_passages(docs: DataFrame, layouts: int = 4, every: int = 2, min_words: int = 50) -> DataFrame:
    """Texts without passages that an earlier document, or the same one, has already: doc_id, version, text, n_lines, n_removed.

    ``version`` is Spark's ``xxhash64`` of the text as it was.

    A passage is two or more neighbouring lines with words, or one line of at
    least ``min_words`` words.  Of each passage the first occurrence by doc_id
    and line stays.  ``every`` is the mean number of lines between cuts and
    ``layouts`` the number of independent ways to cut.

    A null text stays null and an empty one empty; a text that consists of
    repeated passages only becomes empty.  A single short line that a text repeats
    on end is no passage by itself.  Rows with the same doc_id and text
    count as one document; an id with several texts is as many documents, and so is a null one.  Columns other than ``doc_id`` and ``text`` are
    ignored.  An empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"),
                        F.col("text").cast("binary").alias("text"))
    for seed in count():
        lines = texts.select("text").mapInArrow(_hashed_lines(seed), "hash long, line binary")
        clashes = lines.groupBy("hash").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a <> b")
        if clashes.isEmpty():
            break
    chunks, delete_chunks = scratch(texts.mapInArrow(_chunks(seed, layouts, every, min_words),
                                                     "doc_id long, version long, start long, end long, chunk binary"))
    place = F.struct("doc_id", "version", "start")
    repeated = chunks.groupBy("chunk").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1").select("chunk", "first")
    spans = (chunks.join(repeated, "chunk").where(~place.eqNullSafe(F.col("first")))
             .groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "end")).alias("spans")))
    spans = stored(spans)
    delete_chunks()
    # The spans grow with the corpus, so they are never broadcast.
    spans = spans.withColumnsRenamed({"doc_id": "id", "version": "of"}).hint("merge")
    found = texts.join(spans, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("of")), "left")
    return found.select("doc_id", "version", "text", "spans").mapInArrow(
        _without, "doc_id long, version long, text string, n_lines long, n_removed long")
