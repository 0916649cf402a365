"""Main text of web pages, found by a linear-chain conditional random field.

A page is read as a row of text blocks, and the model labels each as main text
or not, by the elements around it, their names, the text itself and the label
of the block before.  It learns from labelled pages; Viterbi's algorithm then finds
the likeliest labels of every page as a whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.page_blocks import Block, page_blocks
from wattlake.llm.page_layouts import layouts

_MARKED = {"<article>", "<main>"}  # authors put the main text into these elements
_NOT_MARKED = {"<nav>", "<aside>", "<header>", "<footer>", "<form>"}


class Chain(NamedTuple):
    """Weights of the features of a block for being main text, and of each pair of neighbouring labels."""

    features: dict[str, float]
    steps: list[list[float]]
    start: list[float]


def structure_features(block: Block) -> list[str]:
    return [f"in {name}" for name in block.around] + [f"is {block.tag}"]


def text_features(block: Block) -> list[str]:
    share = block.linked / len(block.text)
    return ["any", f"links {math.ceil(3 * min(1, share))}", f"length {min(5, len(block.text).bit_length() // 2)}",
            f"sentence {block.text[-1] in '.!?:;…。'}"]


def labels_of(blocks: list[Block], text: str) -> list[int]:
    """1 for every block that is the next one of the main text."""
    wanted, labels = iter(text.split("\n\n")), []
    current = next(wanted, None)
    for block in blocks:
        labels.append(int(block.text == current))
        if labels[-1]:
            current = next(wanted, None)
    return labels


def fit_chain(pages: Iterable[tuple[str, str]], steps: int = 150) -> Chain:
    """Learn from pages given as (html, main text) by gradient ascent on the likelihood of their labels."""
    pages = [(blocks, labels_of(blocks, text)) for html, text in pages if (blocks := page_blocks(html))]
    names: dict[str, int] = {}
    row, used, width = [], [], max([len(b) for b, _ in pages], default=1)
    for page, (blocks, _) in enumerate(pages):
        for place, block in enumerate(blocks):
            for name in structure_features(block) + text_features(block):
                used.append(names.setdefault(name, len(names)))
                row.append(place * len(pages) + page)
    row, used, cells = np.array(row, np.int64), np.array(used, np.int64), width * len(pages)
    truth, there = np.zeros((width, len(pages))), np.zeros((width, len(pages)), bool)
    for page, (_, labels) in enumerate(pages):
        truth[:len(labels), page], there[:len(labels), page] = labels, True
    # Weights: one of each feature for the label 1, then the four pairs of labels, then the two first labels.
    weights = np.zeros(len(names) + 6)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    wanted = np.zeros_like(weights)
    wanted[:len(names)] = np.bincount(used, truth.ravel()[row], len(names))
    both = there[1:] & there[:-1]
    pairs = (2 * truth[:-1] + truth[1:]).astype(int)[both]
    wanted[len(names):] = np.concatenate([np.bincount(pairs, minlength=4), np.bincount(truth[0].astype(int), minlength=2)[:2]]) \
        if pages else 0
    for step in range(1, steps + 1 if pages else 0):
        links, first = weights[-6:-2].reshape(2, 2), weights[-2:]
        score = np.zeros((width, len(pages), 2))
        score[..., 1] = np.bincount(row, weights[used], cells).reshape(width, -1)
        forward, backward = np.empty_like(score), np.zeros_like(score)
        forward[0] = first + score[0]
        for t in range(1, width):
            moved = np.logaddexp(forward[t - 1, :, :1] + links[0], forward[t - 1, :, 1:] + links[1]) + score[t]
            forward[t] = np.where(there[t][:, None], moved, forward[t - 1])
        total = np.logaddexp(forward[-1, :, 0], forward[-1, :, 1])
        expected = np.zeros_like(weights)
        for t in range(width - 1, 0, -1):
            ahead = score[t] + backward[t]
            joint = np.exp(forward[t - 1, :, :, None] + links + ahead[:, None, :] - total[:, None, None])
            expected[-6:-2] += joint[there[t]].sum(0).ravel()
            moved = np.logaddexp(links[:, 0] + ahead[:, :1], links[:, 1] + ahead[:, 1:])
            backward[t - 1] = np.where(there[t][:, None], moved, 0)
        chance = np.where(there, np.exp(forward[..., 1] + backward[..., 1] - total), 0)
        expected[:len(names)] = np.bincount(used, chance.ravel()[row], len(names))
        expected[-2:] = 1 - chance[0].sum() / len(pages), chance[0].sum() / len(pages)
        expected[-2:] *= len(pages)
        gradient = (wanted - expected - 0.1 * weights) / len(pages)
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        weights += 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
    return Chain({name: float(weights[k]) for name, k in names.items()}, weights[-6:-2].reshape(2, 2).tolist(), weights[-2:].tolist())


class Reader:
    """Applies a model to pages; the score of each set of surrounding elements is worked out once."""

    def __init__(self, model: Chain):
        self.model = model
        self.known: dict[tuple, float] = {}

    def score(self, block: Block) -> float:
        weight = self.model.features.get
        place = (block.tag, block.around)
        if place not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            self.known[place] = sum(weight(name, 0.0) for name in structure_features(block))
        return self.known[place] + sum(weight(name, 0.0) for name in text_features(block))

    def labels(self, blocks: list[Block]) -> list[int]:
        """The likeliest labels of all blocks together."""
        (stay, enter), (leave, remain) = self.model.steps
        other, main, back = *self.model.start, []
        for k, block in enumerate(blocks):
            if k:
                back.append((main + leave > other + stay, main + remain > other + enter))
                other, main = max(other + stay, main + leave), max(other + enter, main + remain)
            main += self.score(block)
        labels = [int(main > other)]
        for origin in reversed(back):
            labels.append(int(origin[labels[-1]]))
        return labels[::-1]

    def text(self, html: str | None) -> str:
        blocks = page_blocks(html)
        return "\n\n".join(b.text for b, main in zip(blocks, self.labels(blocks)) if main) if blocks else ""


def marked_text(html: str) -> str:
    """The text that a page marks as its article; empty where it marks none."""
    return "\n\n".join(b.text for b in page_blocks(html) if _MARKED & set(b.around) and not _NOT_MARKED & set(b.around))


def labelled_pages(pages: DataFrame, sample: int = 200, longest: int = 50_000, made: int = 800) -> list[tuple[str, str]]:
    """Pages with their main text to learn from, as (html, main text).

    These are ``sample`` different pages of at most ``longest`` characters, chosen by a hash: those that
    mark their article, as they are, and ``made`` further pages that set their text in other layouts.
    Where no page marks an article, only the latter.
    """
    rows = pages.select(F.col("html").cast("string").alias("html")).where(F.length("html").between(1, longest))
    hashes = rows.select(F.xxhash64("html").alias("hash")).distinct().orderBy("hash").limit(sample)
    last = hashes.agg(F.max("hash")).first()[0]
    rows = rows.where(F.xxhash64("html") <= F.lit(last)).distinct().orderBy("html").collect()
    marked = [(r.html, text) for r in rows if (text := marked_text(r.html))]
    texts = [text for _, main in marked for text in main.split("\n\n")]
    texts = texts or [b.text for r in rows for b in page_blocks(r.html) if not b.linked]
    return marked + list(layouts(texts, made))


def main_text(pages: DataFrame, labelled: list[tuple[str, str]] | None = None) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars.

    That is the article with its headings, without menus, headers, footers, sidebars, notices, adverts, forms and
    comments.  White space inside a block becomes one space; blocks are joined by an empty line.

    ``labelled`` gives pages to learn from as (html, main text); without it they come from
    ``labelled_pages``.  A page without text gives an empty text, as does a null one.  Repeated rows give
    a row each.  Other columns are ignored.  An empty table gives no rows.
    """
    model = pages.sparkSession.sparkContext.broadcast(fit_chain(labelled_pages(pages) if labelled is None else labelled))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(model.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                texts = [reader.text(html) for html in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    ["page_id", "url", "text", "n_chars"])

    columns = [F.col("page_id").cast("long").alias("page_id"), *[F.col(c).cast("string").alias(c) for c in ("url", "html")]]
    return pages.select(*columns).mapInArrow(run, "page_id long, url string, text string, n_chars long")
