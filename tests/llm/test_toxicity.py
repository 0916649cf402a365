"""Toxicity scores on held-out documents; the insults are made up for the test."""

import random
import zlib

from wattlake.llm.toxicity import toxicity_scores


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("etaoinshr", k=rng.randint(2, 8)))
    rows, labels = [], []
    for doc in range(1200):
        toxic = doc % 4 == 0
        words = [word() for _ in range(rng.randint(10, 60))]
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["idiot", "Moron!", "blarg" + word(), "zonk" + word()]))
        rows.append((doc, " ".join(words), 0))
        labels.append((doc, int(toxic)))
    rows += [(2000, None, 0), (2001, "", 0), (2002, "word " * 100_000, 0), (0, rows[0][1], 0)]
    labels += [(5, None), (None, 1), (9999, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    got = toxicity_scores(docs, known).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got)
    held_out = [(r.predicted, dict(labels)[r.doc_id]) for r in got if r.held_out and r.doc_id < 1200]
    assert sum(p == t for p, t in held_out) > 0.95 * len(held_out) > 100


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [(r.score, r.predicted) for r in toxicity_scores(docs, none).collect()] == [(0.0, 0)] * 2
    assert toxicity_scores(docs.where("false"), none).collect() == []
