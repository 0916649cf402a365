"""Word hashing and table helpers shared by the text operators.

A word is a run of characters other than space and U+0009 to U+000D.  All
helpers work on UTF-8 bytes, where those separators and A-Z are single bytes.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.session import checkpoint_root

WORD_SEPARATORS = "[ \\t-\\r]+"
_BLOCK_BYTES = 1 << 17
_BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_FOLDED = np.arange(256)
_FOLDED[65:91] += 32
_PLAIN_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED_VALUES = _PLAIN_VALUES[_FOLDED]
_POWERS: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    if not _POWERS or len(_POWERS[0]) < n:
        _POWERS[:] = [_powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)]
    return _POWERS


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each text starts; null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of every text, in order.

    Returns the hashes and, for each text, the index of its first word (one
    more entry closes the last text).  Each word's hash is a difference of
    running polynomial sums.  The bytes are taken in small blocks
    that end between words, so long texts need no more memory.
    """
    data, offsets = text_buffer(texts)
    total = len(data)
    values = _FOLDED_VALUES if fold_case else _PLAIN_VALUES
    cuts = np.zeros(total + 1, bool)
    cuts[offsets] = True
    hashes, starts, begin = [], [], 0
    while begin < total:
        end = min(begin + _BLOCK_BYTES, total)
        while end < total:
            between = np.flatnonzero(_SPACE[data[begin:end]] | cuts[begin + 1:end + 1])
            if len(between):
                end = begin + int(between[-1]) + 1
                break
            end = min(end + _BLOCK_BYTES, total)
        block = data[begin:end]
        inside = ~_SPACE[block]
        cut = cuts[begin:end]
        first = inside.copy()
        first[1:] &= ~inside[:-1] | cut[1:]
        last = inside.copy()
        last[:-1] &= ~inside[1:] | cut[1:]
        at, to = np.flatnonzero(first), np.flatnonzero(last)
        powers, inverses = _power_tables(max(_BLOCK_BYTES, len(block)))
        terms = values[block] * powers[:len(block)]
        sums = np.cumsum(terms)
        hashes.append(mix((sums[to] - sums[at] + terms[at]) * inverses[at]))
        starts.append(at + begin)
        begin = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; several times quicker than numpy's own on short arrays."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


def shingle_sets(texts: pa.Array, size: int, fold_case: bool = True) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has one run, all its words; one without words has none.
    """
    words, bounds = word_hashes(texts, fold_case)
    runs = words.copy()
    for k in range(1, size):
        runs[:len(words) - k] = mix(runs[:len(words) - k] * np.uint64(3) + words[k:])
    out = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= size:
            out.append(distinct(runs[start:end - size + 1]))
        elif end > start:
            whole = words[start:start + 1]
            for k in range(start + 1, end):
                whole = mix(whole * np.uint64(3) + words[k:k + 1])
            out.append(whole)
        else:
            out.append(words[:0])
    return out


def int64_lists(parts: list[np.ndarray]) -> pa.Array:
    """An Arrow list column of the given 64-bit arrays."""
    ends = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(p) for p in parts], out=ends[1:])
    flat = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))


def spark_words(text: Column) -> Column:
    """The words of a text as a Spark array; null and blank texts have none."""
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), "^[ \\t-\\r]+|[ \\t-\\r]+$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, WORD_SEPARATORS))


def read_documents(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """One of the text tables under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def free_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of finished queries, which may be as large as the texts.

    It does so once the driver's memory is cleared of the queries that own them.
    """
    spark.sparkContext._jvm.System.gc()


def scratch(df: DataFrame) -> tuple[DataFrame, Callable[[], None]]:
    """Write ``df`` as a table in the shared checkpoint folder; returns the table and a call that deletes it.

    Cuts the lineage, so a lost executor costs only the tasks it ran, and
    later steps read just the columns that they need.
    """
    context = df.sparkSession.sparkContext
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    free_shuffles(df.sparkSession)

    def delete() -> None:
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)

    return df.sparkSession.read.schema(df.schema).parquet(path), delete


def stored(df: DataFrame) -> DataFrame:
    """A table like that of ``scratch`` that stays, for results that are read later."""
    return scratch(df)[0]
