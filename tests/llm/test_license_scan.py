"""Licence notices are found in their paragraphs, ordinary ones are left alone."""

import random

from wattlake.llm.license_scan import license_paragraphs, unknown_limit


def test_families_and_odd_rows(spark):
    rng = random.Random(11)
    line = lambda: " ".join("".join(rng.choices("etaoinshr", k=rng.randint(2, 8))) for _ in range(rng.randint(3, 60)))
    notices = {
        "apache": "Licensed under the Apache License, Version 2.0 (the License);", "mit": "released under the MIT license",
        "gpl": "This work is licensed under the GNU General Public License, version 3, by its authors.",
        "creative commons": "Licensed under CC BY-NC 4.0."}
    rows, expected = [], set()
    for doc in range(200):
        lines = [line() for _ in range(4)]
        if doc % 5 == 0:
            family = list(notices)[doc // 5 % 4]
            lines.insert(2, notices[family])
            expected.add((doc, 2, family))
        rows.append((doc, "\n".join(lines), 0))
    rows += [(500, None, 0), (501, "", 0), (502, "\n\n", 0), (503, "word " * 100_000, 0), (504, "the license of the dog", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, family int")
    assert {(r.doc_id, r.paragraph, r.family) for r in license_paragraphs(docs).collect()} == expected


def test_limit_counts_all_ordinary_paragraphs():
    assert unknown_limit([0] * 10 + [1000], 0.001) == 0.5
    assert unknown_limit([0, 0, 1, 0, 5, 0, 0, 0, 0, 0, 994], 0.001) == 0.2
    assert unknown_limit([3] + [0] * 9 + [997], 0.001) == 0


def test_empty_table(spark):
    assert license_paragraphs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
