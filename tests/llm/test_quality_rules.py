"""Quality verdicts: plain counts of the statistics, and planted junk among ordinary texts."""

import random
import re
from collections import Counter

from wattlake.llm.quality_rules import judge_documents


def plain_counts(text):
    words = [w for w in re.split("[ \t-\r]+", text or "") if w]
    runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {k for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for k in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if re.search("[^ \t-\r]", x)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated), len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_counts_and_outliers(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("etaoinshré", k=rng.randint(1, 9)))
    texts = [" ".join(word() for _ in range(rng.randint(20, 200))) for _ in range(400)]
    junk = [" ".join(word() + "$$$" for _ in range(60)) for _ in range(60)]
    odd = [None, "", "\n \t", "a " * 3000, "same line of words\n" * 4, "one two three four five six " * 2,
           "x\x0by\x0cz\r\n w", "w1 w2 w3 w4 w5 w6 w7 w8 w9 w10 " * 1000, texts[0]]
    rows = [(i, t, "en", f"s{i % 2}", 0) for i, t in enumerate(texts + junk)]
    rows += [(1000 + i, t, None, None, 0) for i, t in enumerate(odd)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, distance int")
    got = {r.doc_id: r for r in judge_documents(docs, min_group=100).collect()}
    assert len(got) == len(rows)
    for doc, text, *_ in rows:
        r = got[doc]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain_counts(text)
    assert all(got[i].kept for i in range(400))
    assert not any(got[i].kept for i in range(400, 460))
    assert got[1008].kept and got[1008].distance is None  # too few of its kind to judge


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert judge_documents(docs).collect() == []
