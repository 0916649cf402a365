"""Find benchmark items inside documents, typing errors and small edits included.

If an item occurs with at most ``k`` edits and is cut into ``k + 1`` pieces,
one piece occurs without any edit.  One pass over each text looks for the
pieces of all items at once; where a piece is found, Myers' bit-parallel
algorithm measures the edit distance of the whole item around it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def normalized(text: bytes | str | None) -> str:
    """A-Z in lower case, one space between words."""
    raw = text.encode() if isinstance(text, str) else text or b""
    return b" ".join(raw.lower().split()).decode(errors="replace")


def letter_masks(pattern: str) -> dict[str, int]:
    masks: dict[str, int] = defaultdict(int)
    for i, letter in enumerate(pattern):
        masks[letter] |= 1 << i
    return dict(masks)


def closest(masks: dict[str, int], length: int, text: str, anchored: bool = False) -> tuple[int, int]:
    """Least edit distance of a pattern to a part of ``text``, and where the first such part ends.

    ``anchored``: the part must begin where ``text`` begins.
    """
    full, high = (1 << length) - 1, 1 << (length - 1)
    up, down, score = full, 0, length
    best, end = length, 0
    for place, letter in enumerate(text, 1):
        equal = masks.get(letter, 0)
        straight = equal | down
        across = (((equal & up) + up) ^ up) | equal
        more, less = down | (full & ~(across | up)), up & across
        if more & high:
            score += 1
        elif less & high:
            score -= 1
        more, less = (more << 1) | anchored, less << 1
        up = (less | ~(straight | more)) & full
        down = more & straight & full
        if score < best:
            best, end = score, place
    return best, end


class Item:
    """One benchmark text with its pieces."""

    def __init__(self, item_id: int, text: str, error_rate: float, min_chars: int):
        self.item_id, self.length = item_id, len(text)
        self.whole = len(text) < min_chars
        self.budget = 0 if self.whole else int(len(text) * error_rate)
        self.forward, self.backward = letter_masks(text), letter_masks(text[::-1])
        bounds = [i * len(text) // (self.budget + 1) for i in range(self.budget + 2)]
        self.pieces = [(text[a:b], a) for a, b in zip(bounds, bounds[1:])]

    def matches(self, text: str, starts: list[int]) -> list[tuple[int, int, int]]:
        """Occurrences (start, end, edits) that do not overlap, near the given starts."""
        if self.whole:
            exact = []
            for start in sorted(starts):
                end = start + self.length
                if text[start - 1:start] in ("", " ") and text[end:end + 1] in ("", " ") and (not exact or start >= exact[-1][1]):
                    exact.append((start, end, 0))
            return exact
        windows: list[list[int]] = []
        for start in sorted(starts):
            low, high = max(0, start - self.budget), start + self.length + self.budget
            if windows and low <= windows[-1][1]:
                windows[-1][1] = max(windows[-1][1], high)
            else:
                windows.append([low, high])
        found = []
        while windows:
            low, high = windows.pop()
            if high - low < self.length - self.budget:
                continue
            edits, end = closest(self.forward, self.length, text[low:high])
            if edits <= self.budget:
                end += low
                before = text[max(low, end - self.length - edits):end][::-1]
                start = end - closest(self.backward, self.length, before, anchored=True)[1]
                found.append((start, end, edits))
                windows += [[low, start], [end, high]]
        return sorted(found)


def _search(items: list[tuple[int, str]], error_rate: float, min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [Item(i, text, error_rate, min_chars) for i, text in items]
        pieces = defaultdict(list)
        for item in known:
            for piece, offset in item.pieces:
                pieces[piece].append((item, offset))
        if not pieces:
            return
        automaton = ahocorasick.Automaton()
        for piece, where in pieces.items():
            automaton.add_word(piece, (len(piece), where))
        automaton.make_automaton()
        for batch in batches:
            rows = []
            for doc, raw in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = normalized(raw.as_py())
                starts = defaultdict(list)
                for last, (size, where) in automaton.iter(text):
                    for item, offset in where:
                        starts[item].append(last + 1 - size - offset)
                for item, near in starts.items():
                    for start, end, edits in item.matches(text, near):
                        first = text.count(" ", 0, start + 1)
                        rows.append((doc, item.item_id, edits, first, first + text.count(" ", start + 1, end) + 1))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in list(zip(*rows)) or [[]] * 5],
                                             ["doc_id", "item_id", "edits", "first_word", "end_word"])
    return run


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05, min_chars: int = 25,
                      block_chars: int = 4_000_000) -> DataFrame:
    """Where documents contain benchmark items: doc_id, item_id, edits, first_word, end_word.

    An item matches with up to ``error_rate`` edits per character, after both
    sides have A-Z in lower case and single spaces.  Occurrences of one item in
    one text do not overlap.  ``first_word`` counts from 0 and ``end_word`` is
    exclusive.  Items of fewer than ``min_chars`` characters match only as they are
    and as whole words; their edits are 0.

    Null and empty texts, on either side, match nothing.  A repeated item or
    document gives rows of its own.  Other columns are ignored.  An empty table
    gives no rows.  Items go to the tasks in blocks of about ``block_chars``
    characters, each of which passes over the documents once.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text IS NOT NULL")
    schema = "doc_id long, item_id long, edits long, first_word long, end_word long"
    found, block, held = None, [], 0

    def searched(found: DataFrame | None) -> DataFrame:
        more = texts.mapInArrow(_search(block, error_rate, min_chars), schema)
        return more if found is None else found.union(more)

    for row in items.toLocalIterator():
        text = normalized(row.text)
        if text:
            block.append((row.item_id, text))
            held += len(text)
        if held >= block_chars:
            found, block, held = searched(found), [], 0
    return searched(found) if block or found is None else found
