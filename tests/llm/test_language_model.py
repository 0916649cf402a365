"""Language-model scores: plain counts for single words, lower surprise with pairs."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from wattlake.llm.language_model import mixture_weights, text_scores


def test_scores_of_every_text(spark):
    rng = random.Random(10)
    follows = {i: [rng.randrange(50) for _ in range(3)] for i in range(50)}
    texts = []
    for _ in range(300):
        word, words = rng.randrange(50), []
        for _ in range(rng.randint(1, 80)):
            words.append(f"W{word}é")
            word = rng.choice(follows[word])
        texts.append(" ".join(words))
    texts += [None, "", " \n", "new " * 20_000, texts[0]]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, block int")
    got = {r.doc_id: r for r in text_scores(docs, block_bytes=2000).collect()}
    tokens = {i: [w for w in re.split("[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if w] + [None]
              for i, t in enumerate(texts)}
    held_out = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in tokens}
    counts = Counter(w for i, words in tokens.items() if not held_out[i] for w in words)
    total, types = sum(counts.values()), len(counts)
    assert len(got) == len(texts)
    for i, words in tokens.items():
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            held_out[i], len(words), sum(w in counts for w in words), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (types + 1))) for w in words))
    unseen = [got[i] for i in range(300) if held_out[i]]
    assert sum(r.score for r in unseen) > 0.75 * sum(r.base_score for r in unseen)


def test_weights_follow_what_predicts_best():
    # Class 3: pairs fit held-out words a thousand times better; class 4: they never do.
    weights = mixture_weights(np.array([[3, 40, 8, 1000], [4, -1000, 8, 1000]]))
    assert weights[3][0] > 0.9 and weights[4][1] > 0.9 and np.allclose(weights.sum(1), 1)


def test_empty_table(spark):
    assert text_scores(spark.createDataFrame([], "doc_id long, text string")).collect() == []
