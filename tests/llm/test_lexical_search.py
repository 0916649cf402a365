"""Rankings equal those of a plain reading of every document."""

import math
import random
import re

from wattlake.llm.lexical_search import rank_documents

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, top):
    found = [(d, terms(t)) for d, t in docs if terms(t)]
    count, total = len(found), sum(len(t) for _, t in found)
    out = []
    for item, text in items:
        scores = []
        for doc, words in found:
            score, m = 0, 75 + 25 * len(words) * count // total
            for term in terms(text):
                tf, df = words.count(term), sum(term in w for _, w in found)
                weight = math.floor(1000 * math.log((2 * count + 2) / (2 * df + 1)))
                score += weight * (1_000_000_000 * tf // (1000 * tf + 12 * m))
            if score and doc is not None:
                scores.append((-score, doc))
        out += [(item, k + 1, doc, -score) for k, (score, doc) in enumerate(sorted(scores)[:top])]
    return sorted(out)


def test_equals_a_plain_reading(spark):
    rng = random.Random(5)
    words = ["the", "The", "a", "b-c", "naïve", "ÉTÉ", "été", "x1", "1x", "日本", "don't", "zed", " ", "_", "the_end", "tha", "he"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", "  ", "\n", ", ", "."]) for _ in range(n))
    docs = [(d, text(rng.randint(0, 40))) for d in range(150)]
    docs += [(200, None), (201, ""), (202, " .,\n"), (203, "the " * 30_000), (204, docs[3][1]), (204, docs[3][1]), (None, text(20))]
    items = [(i, text(rng.randint(1, 12))) for i in range(12)] + [(20, None), (21, ""), (22, "unseen"), (23, "the the the"), (23, "the the the")]
    table = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, item_id int")
    wanted = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, score int")
    expected = plain_ranking(docs, dict(items).items(), 7)
    for block_bytes in (4_000_000, 100):
        got = rank_documents(table.repartition(5), wanted, top=7, block_bytes=block_bytes)
        assert sorted(map(tuple, got.collect())) == expected
    assert got.columns == ["item_id", "rank", "doc_id", "score"]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert rank_documents(none, items).collect() == []
    assert rank_documents(items.toDF("doc_id", "text"), items.limit(0)).collect() == []
