"""Find paragraphs that state a licence, and the licence's family.

A logistic regression over hashed words and word pairs is trained on known
notices, whole and in parts, against ordinary paragraphs of the corpus.  Its
limit for "unknown" is set on all paragraphs of the corpus that share nothing
with a notice.  What it finds is confirmed by comparing the paragraph with the
family's notices.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from wattlake.llm.license_texts import NOTICES
from wattlake.llm.words import mix, shingle_sets, stored, word_hashes

_BUCKETS = 1 << 14
_RANGES = 500
_SCAN_COLUMNS = ["doc_id", "paragraph", "family", "probability", "likeness", "ordinary"]
_SCAN_TYPES = [pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.float64(), pa.list_(pa.int64())]


def hashed_terms(paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs, and where each paragraph starts.

    The pair of a paragraph's last word is the word itself once more.
    """
    words, bounds = word_hashes(paragraphs)
    pairs = mix(words * np.uint64(5) + np.uint64(1))
    if len(words) > 1:
        inside = np.ones(len(words), bool)
        ends = bounds[1:][bounds[1:] > bounds[:-1]] - 1
        inside[ends] = False
        at = np.flatnonzero(inside)
        pairs[at] = mix(words[at] * np.uint64(3) + words[at + 1])
    terms = np.stack([words, pairs], 1).reshape(-1)
    return (terms % np.uint64(_BUCKETS)).astype(np.int64), 2 * bounds


def _vector(terms: np.ndarray) -> SparseVector:
    buckets, counts = np.unique(terms, return_counts=True)
    return SparseVector(_BUCKETS, buckets, counts / np.sqrt(max(1, len(terms))))


def _parts(notices: Sequence[str], number: int, rng: random.Random) -> list[str]:
    """Each notice, and runs of its words in the company of others."""
    out = []
    for notice in notices:
        words = notice.split()
        out += [notice] * 5
        for _ in range(number):
            size = rng.randint(max(2, len(words) * 2 // 3), len(words))
            start = rng.randint(0, len(words) - size)
            out.append(" ".join(words[start:start + size]))
    return out


def _paragraphs(text: bytes | None) -> list[bytes]:
    return (text or b"").split(b"\n")


class Templates:
    """The notices' runs of three words (fewer for short ones), by family."""

    def __init__(self, notices: Mapping[str, Sequence[str]]):
        self.sets = {family: shingle_sets(pa.array(list(texts)), 3) for family, texts in notices.items()}

        self.all = np.unique(np.concatenate([s for sets in self.sets.values() for s in sets]))

    def likeness(self, family: str, paragraph: bytes) -> float:
        """The largest share of a notice that the paragraph has, or of the paragraph that a notice has."""
        own = shingle_sets(pa.array([paragraph]), 3)[0]
        return max((len(np.intersect1d(own, s)) / max(1, min(len(own), len(s))) for s in self.sets[family]), default=0.0)


def _training_rows(ordinary: list[str], notices: Mapping[str, Sequence[str]]) -> list[tuple[float, SparseVector]]:
    rng = random.Random(1)
    rows = []
    for label, texts in enumerate([ordinary, *[_parts(n, 40, rng) for n in notices.values()]]):
        terms, bounds = hashed_terms(pa.array(texts, pa.string()))
        rows += [(float(label), _vector(terms[a:b])) for a, b in zip(bounds, bounds[1:])]
    return rows


def _margins(paragraphs: pa.Array, weights: np.ndarray, biases: np.ndarray) -> np.ndarray:
    """Probability of each class for each paragraph."""
    terms, bounds = hashed_terms(paragraphs)
    sums = np.zeros((len(paragraphs), weights.shape[1]))
    sizes = np.diff(bounds)
    filled = np.flatnonzero(sizes)
    if len(filled):
        for k in range(weights.shape[1]):
            sums[filled, k] = np.add.reduceat(weights[terms, k], bounds[:-1][filled])
    sums = sums / np.sqrt(np.maximum(1, sizes))[:, None] + biases
    sums = np.exp(sums - sums.max(1, keepdims=True))
    return sums / sums.sum(1, keepdims=True)


def _scan(families: Sequence[str], notices: Mapping[str, Sequence[str]], weights: np.ndarray, biases: np.ndarray,
          min_likeness: float):
    """Paragraphs that look like a notice, and rows with only ``ordinary``: how many others are unknown with which probability."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates(notices)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                where, paragraphs = [], []
                for doc, text in zip(part.column(0).to_pylist(), part.column(1)):
                    own = _paragraphs(text.as_py())
                    where += [(doc, k) for k in range(len(own))]
                    paragraphs += own
                found = _margins(pa.array(paragraphs, pa.binary()), weights, biases)
                filled = np.array([bool(p.split()) for p in paragraphs], bool)
                ordinary = np.zeros(_RANGES + 1, np.int64)
                ordinary[_RANGES] = (filled & (found[:, 0] > 0.5)).sum()
                rows = []
                for i in np.flatnonzero(filled & (found[:, 0] <= 0.5)).tolist():
                    best = int(found[i, 1:].argmax())
                    likeness = templates.likeness(families[best], paragraphs[i])
                    if likeness >= min_likeness:
                        rows.append((*where[i], families[best], float(1 - found[i, 0]), likeness, None))
                    elif not np.isin(shingle_sets(pa.array([paragraphs[i]]), 3)[0], templates.all).any():
                        ordinary[min(_RANGES - 1, int(2 * _RANGES * found[i, 0]))] += 1
                rows.append((None, None, None, None, None, ordinary.tolist()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _SCAN_TYPES)], _SCAN_COLUMNS)
    return run


def unknown_limit(ordinary: Sequence[int], false_rate: float) -> float:
    """The highest probability of "unknown" that at most ``false_rate`` of the ordinary paragraphs stay below.

    ``ordinary``: their number in equal ranges of probability up to 0.5, and above it.
    """
    below = np.cumsum(ordinary[:-1]) <= false_rate * sum(ordinary)
    return float(below.sum()) / 2 / len(below)  # the sums rise, so the ranges that qualify come first


def license_paragraphs(docs: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES, max_ordinary: int = 10_000,
                       false_rate: float = 0.001, min_likeness: float = 0.5) -> DataFrame:
    """Paragraphs that state a licence: doc_id, paragraph, family, probability, likeness.

    A paragraph is a line, counted from 0.  About ``max_ordinary`` documents at
    most, chosen by a hash of their id, each give the start of their first line to
    train the classifier as an ordinary paragraph.  Its limit is one that at most
    ``false_rate`` of all ordinary paragraphs would pass.  A finding needs ``likeness`` to a notice of
    its family: the share of runs of three words in common.

    Null, empty and blank texts state nothing.  Repeated documents each give
    their own rows.  Other columns are ignored.  An empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    # A paragraph with a notice in it is no example of an ordinary one.
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(max(1, docs.count()))) < max_ordinary
    sample = (docs.where(chosen).select(F.element_at(F.split("text", "\n"), 1).alias("p"))
              .where("p rlike '[^ \\\\t-\\\\r]'").select(F.substring("p", 1, 2000).alias("p")))
    templates = Templates(notices)
    ordinary = sorted(r.p for r in sample.collect())
    random.Random(2).shuffle(ordinary)
    runs = shingle_sets(pa.array(ordinary, pa.string()), 3)
    ordinary = [p for p, own in zip(ordinary, runs) if not np.isin(own, templates.all).any()]
    ordinary = ordinary or ["", "one two"]
    schema = StructType([StructField("label", DoubleType()), StructField("features", VectorUDT())])
    rows = docs.sparkSession.createDataFrame(_training_rows(ordinary, notices), schema)
    model = LogisticRegression(maxIter=30, regParam=1e-4, family="multinomial").fit(rows)
    weights, biases = model.coefficientMatrix.toArray().T.astype(np.float32), model.interceptVector.toArray()
    found = stored(texts.mapInArrow(_scan(list(notices), dict(notices), weights, biases, min_likeness),
                                    "doc_id long, paragraph long, family string, probability double, likeness double, ordinary array<long>"))
    counts = [0] * (_RANGES + 1)
    for row in found.select(F.posexplode("ordinary")).groupBy("pos").agg(F.sum("col").alias("n")).collect():  # one row a range
        counts[row.pos] = row.n
    limit = unknown_limit(counts, false_rate)
    return found.where(F.col("ordinary").isNull() & (1 - F.col("probability") <= limit)).drop("ordinary")
