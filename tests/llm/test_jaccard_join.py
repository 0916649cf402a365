"""The similarity join against a comparison of all pairs."""

import random
import re

import pytest

from wattlake.llm.jaccard_join import linked_documents


def brute_force(rows, size, percent):
    sets = {}
    for doc, text in rows:
        words = [w for w in re.split("[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        runs = [tuple(words[i:i + size]) for i in range(len(words) - size + 1)] or ([tuple(words)] if words else [])
        sets[doc] = set(runs)
    group = {d: d for d in sets}
    docs = sorted(sets)
    changed = True
    while changed:
        changed = False
        for a in docs:
            for b in docs:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                    low = min(group[a], group[b])
                    changed |= group[a] != low or group[b] != low
                    group[a] = group[b] = low
    return {d: (len(sets[d]), group[d]) for d in sets}


def made_up_rows(seed):
    """Random words with copies, near copies at every distance, shared passages and odd texts."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(words, k=40))
    texts = [None, "", " \n\t", "One", "one", "one two", "ONE  two", "É é", "é É", "a b c d", "x " * 5000]
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([4, 9, 20, 60, 150]))
        texts.append(" ".join(base))
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy) + (" " + passage if rng.random() < 0.2 else ""))
    return list(enumerate(texts, 5))


@pytest.mark.parametrize(("size", "percent", "block_rows"), [(3, 90, 1000), (5, 80, 3), (2, 60, 2)])
def test_same_groups_as_all_pairs(spark, size, percent, block_rows):
    rows = made_up_rows(size)
    docs = spark.createDataFrame([(d, t, 1, 2) for d, t in rows], "doc_id long, text string, n int, token int")
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in linked_documents(docs, size, percent, block_rows=block_rows).collect()}
    assert got == brute_force(rows, size, percent)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert linked_documents(docs).collect() == []
