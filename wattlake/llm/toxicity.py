"""Toxicity scores from boosted trees over a few dense features of each text.

The lexicons are a short list of English insults and curses, and words and word
beginnings of any language that toxic labelled texts have much more often than
others.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.llm.words import stored

# Words that insult a person.
INSULTS = """
bastard bitch brainless buffoon clown coward creep cretin degenerate dimwit disgusting dumb dumbass fool freak
garbage hypocrite idiot idiotic imbecile jerk liar loser lowlife maggot moron moronic parasite pathetic pig psycho
retard scum scumbag shameful slob stupid subhuman thug trash ugly useless vermin vile wimp worthless
""".split()
# Words that curse or threaten.
CURSES = """
ass asshole bullshit crap cunt damn destroy die fuck fucked fucking hang hate hell kill murder piss rape shit slut
stab strangle whore
""".split()
SECOND_PERSON = "you your yours yourself u ur du dein deine dich tu tes toi ton vous votre tú usted vosotros".split()

FEATURES = ("learnt", "learnt_share", "learnt_weight", "strongest", "insults", "insult_share", "curses", "curse_share", "addressed", "capitals", "shouting", "punctuation",
            "obfuscated", "disguised", "length")

_INSULTS, _CURSES, _SECOND = ({w.encode() for w in words} for words in (INSULTS, CURSES, SECOND_PERSON))
_HOSTILE = _INSULTS | _CURSES
_EDGES = b".,;:!?\"'()[]{}<>-"
_CAPITALS = bytes(range(65, 91))
_MARKED = re.compile(rb"[a-z]+[0-9*@$#!]+[a-z]+")
_PLAIN = bytes.maketrans(b"013457@$!", b"oieastasi")


_STEM_BYTES = range(4, 11)


def stems(word: bytes) -> list[bytes]:
    """The word itself, and the beginnings that it goes on from."""
    return [word + b"$", *[word[:k] for k in _STEM_BYTES if k < len(word)]]


def text_features(text: bytes | None, lexicon: Mapping[bytes, float], heads: frozenset[bytes],
                  near: int = 5) -> tuple[float, ...]:
    """The features of one text, in the order of ``FEATURES``; all are 0 for an empty one.

    ``lexicon``: learnt stems and their weights; ``heads``: the first four bytes of each.
    """
    text = text or b""
    folded = text.lower()
    words = [w.strip(_EDGES) for w in folded.split()]
    n, letters = max(1, len(words)), max(1, len(text))
    weights = [max((lexicon.get(x, 0.0) for x in stems(w)), default=0.0) for w in words if w[:4] in heads]
    weights = [x for x in weights if x]
    insults = curses = addressed = 0
    if not _HOSTILE.isdisjoint(words):
        at = [i for i, w in enumerate(words) if w in _HOSTILE]
        insults = sum(words[i] in _INSULTS for i in at)
        curses = len(at) - insults
        addressed = sum(not _SECOND.isdisjoint(words[max(0, i - near):i + near + 1]) for i in at)
    marked = _MARKED.findall(folded)
    disguised = sum(w.translate(_PLAIN) in _HOSTILE for w in marked)
    return (float(len(weights)), len(weights) / n, float(sum(weights)), max(weights, default=0.0), float(insults), insults / n, float(curses), curses / n, float(addressed),
            (len(text) - len(text.translate(None, _CAPITALS))) / letters, text.count(b"!") / n,
            (text.count(b"!!") + text.count(b"??") + text.count(b"?!")) / n, len(marked) / n, float(disguised),
            float(np.log1p(len(words))))


def _features(lexicon: Mapping[bytes, float]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heads = frozenset(stem.rstrip(b"$")[:4] for stem in lexicon)
        for batch in batches:
            rows = [text_features(text.as_py(), lexicon, heads) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))],
                                             ["doc_id", "features"])
    return run


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = {0.0: Counter(), 1.0: Counter()}
        for label, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = {w.strip(_EDGES) for w in (text.as_py() or b"").lower().split()}
            counts[label].update({stem for w in words for stem in stems(w)})
        for label, own in counts.items():
            if own:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(own), pa.binary()), pa.array([label] * len(own)), pa.array(list(own.values()), pa.int64())],
                    ["stem", "label", "n"])


def learnt_lexicon(labelled: DataFrame, min_share: float = 0.01, min_ratio: float = 8.0, size: int = 2000) -> dict[bytes, float]:
    """Stems much more frequent in toxic texts, with the log of how much (label, text).

    A stem must be in ``min_share`` of the toxic texts, and in ``min_ratio`` times
    the share of others; the ``size`` best are kept.
    """
    totals = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    counts = labelled.mapInArrow(_stem_counts, "stem binary, label double, n long").groupBy("stem").agg(
        F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("toxic"),
        F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("other"))
    toxic, other = totals.get(1.0, 0), totals.get(0.0, 0)
    ratio = (F.col("toxic") / max(1, toxic)) / ((F.col("other") + 1) / (other + 1))
    best = (counts.where((F.col("toxic") >= max(3.0, min_share * toxic)) & (ratio >= min_ratio))
            .select("stem", F.log(ratio).alias("weight"), "toxic")
            .orderBy(F.desc(F.col("weight") * F.col("toxic")), "stem").limit(size))
    return {bytes(r.stem): r.weight for r in best.collect()}


def fold(doc_id: str | Column, folds: int = 5) -> Column:
    """Which of ``folds`` parts a document belongs to, by the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds


def toxicity_scores(docs: DataFrame, labels: DataFrame, held_out: int = 0, max_training_rows: int = 50_000,
                    trees: int = 20, depth: int = 4) -> DataFrame:
    """How likely each document is labelled toxic: doc_id, held_out, score, predicted.

    Trees are boosted on three quarters of the labelled documents outside fold
    ``held_out`` and their output is calibrated by isotonic regression on the
    last quarter, so scores are probabilities.  At most ``max_training_rows``
    labelled documents are used, chosen by a hash of their id.  ``predicted`` is 1
    from a score of 0.5.

    Null and empty texts have features of 0 and are scored like any other.  Null
    labels are ignored; of several labels for a document each counts.  Without
    labels of both kinds every score is the mean label, or 0.  Repeated rows get
    equal scores.  Other columns are ignored.  An empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    known = (labels.where("toxic in (0, 1)").select(F.col("doc_id").cast("long").alias("doc_id"),
                                                    F.col("toxic").cast("double").alias("label"))
             .where(fold("doc_id") != held_out)
             .orderBy(F.xxhash64("doc_id"), "label").limit(max_training_rows)
             .withColumn("calibrates", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0))
    known = stored(known)
    few = F.broadcast(known)  # no more than ``max_training_rows``
    lexicon = learnt_lexicon(texts.join(few.where("not calibrates"), "doc_id").select("label", "text"))
    features = stored(texts.mapInArrow(_features(lexicon), "doc_id long, features array<double>"))
    known = stored(features.join(few, "doc_id").withColumn("vector", array_to_vector("features")))
    counts = {(r.calibrates, r.label) for r in known.select("calibrates", "label").distinct().collect()}
    if len(counts) < 4:
        rate = known.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
        scored = features.withColumn("score", F.lit(rate))
    else:
        boosted = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=trees, maxDepth=depth, seed=1).fit(
            known.where("not calibrates"))

        def with_output(rows: DataFrame) -> DataFrame:
            return boosted.transform(rows).withColumn("output", vector_to_array("probability")[1])

        calibration = IsotonicRegression(featuresCol="output", labelCol="label", predictionCol="calibrated").fit(
            with_output(known.where("calibrates")).select("output", "label"))
        scored = calibration.transform(with_output(features.withColumn("vector", array_to_vector("features"))))
        scored = scored.withColumn("score", F.least(F.greatest("calibrated", F.lit(0.0)), F.lit(1.0)))
    return scored.select("doc_id", (fold("doc_id") == held_out).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
