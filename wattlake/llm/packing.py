"""Pack documents into training sequences of several permitted lengths.

Pieces are placed from the longest to the shortest, each into the open sequence that it
leaves fullest.  Where none has room, a new one is opened, of the permitted length with the least cost
for each token that it can carry.  At the end a sequence shrinks to the smallest
permitted length that holds its pieces.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def word_ends(text: bytes) -> np.ndarray:
    """Where each word of a text ends, in bytes."""
    space = np.append(_SPACE[np.frombuffer(text, np.uint8)], True)
    return np.flatnonzero(~space[:-1] & space[1:]) + 1


def pack(lengths: np.ndarray, capacities: Sequence[int], cost: Callable[[int], float]) -> list[tuple[int, list[int]]]:
    """Sequences as (capacity, indexes of their pieces); no piece is longer than the largest capacity."""
    capacities = sorted(capacities)
    waiting = int(lengths.sum())
    bins: list[list[int]] = []
    room: list[list[int]] = [[] for _ in range(capacities[-1] + 1)]  # open sequences by the room that they have left
    rooms = 0  # bit n is set if some open sequence has room for exactly n more tokens
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        if fitting := rooms >> length:
            space = length + (fitting & -fitting).bit_length() - 1
            chosen = room[space].pop()
            if not room[space]:
                rooms ^= 1 << space
        else:
            # What the least costs for each token that it can carry, given all pieces still to come.
            space = min((c for c in capacities if c >= length), key=lambda c: (cost(c) / min(c, waiting), -c))
            chosen = len(bins)
            bins.append([])
        bins[chosen].append(piece)
        waiting -= length
        room[space - length].append(chosen)
        rooms |= 1 << (space - length)
    tokens = [int(lengths[pieces].sum()) for pieces in bins]
    return [(next(c for c in capacities if c >= n), pieces) for n, pieces in zip(tokens, bins)]


def _packed(capacities: Sequence[int], cost: Callable[[int], float], token_ends: Callable[[bytes], np.ndarray],
            block_bytes: int):
    def block(docs: list[tuple[int, bytes]], name: str) -> Iterator[pa.RecordBatch]:
        largest = max(capacities)
        pieces = []
        for doc, text in docs:
            ends = token_ends(text)
            for first in range(0, len(ends), largest):
                last = min(first + largest, len(ends))
                start = int(ends[first - 1]) if first else 0
                pieces.append((doc, first, last - first, text[start:int(ends[last - 1]) if last < len(ends) else None]))
        lengths = np.array([p[2] for p in pieces], np.int64)
        rows = []
        for number, (capacity, members) in enumerate(pack(lengths, capacities, cost)):
            rows += [(f"{name}-{number}", capacity, place, *pieces[i]) for place, i in enumerate(members)]
        for start in range(0, len(rows), 2000):
            columns = list(zip(*rows[start:start + 2000]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0]), *[pa.array(c, pa.int64()) for c in columns[1:6]],
                 pa.array(columns[6], pa.binary()).cast(pa.string())],
                ["sequence_id", "capacity", "place", "doc_id", "first_token", "n_tokens", "text"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, blocks = [], 0, 0
        task = TaskContext.get().partitionId()
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held.append((doc, text.as_py() or b""))
                size += len(held[-1][1])
                if size >= block_bytes:
                    yield from block(held, f"{task}-{blocks}")
                    held, size, blocks = [], 0, blocks + 1
        yield from block(held, f"{task}-{blocks}")
    return run


def packed_sequences(docs: DataFrame, capacities: Sequence[int] = (512, 1024, 2048, 4096),
                     cost: Callable[[int], float] = float, token_ends: Callable[[bytes], np.ndarray] = word_ends,
                     block_bytes: int = 32_000_000) -> DataFrame:
    """Every piece of text with its place in a training sequence.

    Columns: sequence_id, capacity, place, doc_id, first_token, n_tokens, text.
    Every sequence has an id of its own.  ``token_ends`` gives the byte at which each token of a text ends; by
    default a token is a word.  A document longer than the largest capacity is
    cut into pieces of that size and a rest.  The pieces of a document, in the
    order of ``first_token``, give its whole text again.  ``cost`` is what a
    sequence of a capacity costs; by default each token slot costs the same.

    Null texts and texts without a token take no room and give no row.  Repeated
    documents are packed each on their own.  Other columns are ignored.  An
    empty table gives no rows.  Documents are packed where they are read, in
    blocks of about ``block_bytes``, so no text is shuffled and memory is bounded.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(
        _packed(tuple(capacities), cost, token_ends, block_bytes),
        "sequence_id string, capacity long, place long, doc_id long, first_token long, n_tokens long, text string")
