"""Passages that repeat across documents go; everything else stays as it was."""

import random

from wattlake.llm.line_dedup import remove_repeated_passages


def line(rng, words=9):
    return " ".join("".join(rng.choices("etaoinshr", k=5)) for _ in range(words))


def test_repeated_passages_go_and_the_rest_stays(spark):
    rng = random.Random(3)
    passage = [line(rng) for _ in range(12)]
    long_line = line(rng, 60)
    footer = line(rng)
    own = {d: [line(rng) for _ in range(6)] for d in range(40)}
    texts = {d: own[d] + [footer] for d in range(40)}
    for d in range(10, 20):
        texts[d] = own[d][:3] + passage + own[d][3:]
    for d in range(20, 30):
        texts[d] = own[d][:2] + [long_line] + own[d][2:]
    rows = [(d, "\n".join(t), 0) for d, t in texts.items()]
    rows += [(100, None, 0), (101, "", 0), (102, "\n\n\n", 0), (103, "\n\n\n", 0), (104, rows[5][1], 0),
             (105, "\n".join(["x y"] * 50_000), 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    got = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert len(got) == len(rows)
    for d in [*range(11), *range(30, 40), 20, 100, 101, 102, 103]:
        assert got[d].text == dict((r[0], r[1]) for r in rows)[d] and got[d].n_removed == 0
    for d in range(11, 20):
        assert got[d].text.split("\n") == own[d]
    for d in range(21, 30):
        assert got[d].text.split("\n") == own[d]
    assert got[104].text == "" and got[104].n_lines == 7
    assert got[105].n_lines == 50_000 and got[105].n_removed == 0


def test_short_passages_go_up_to_their_edges(spark):
    rng = random.Random(4)
    rows, expected = [], {}
    for k in range(60):
        passage = [line(rng) for _ in range(2 + k % 4)]
        if k % 3 == 0:
            passage.insert(1, "")
        for d in (k, 100 + k):
            own = [line(rng) for _ in range(6)]
            rows.append((d, "\n".join(own[:3] + passage + own[3:])))
            expected[d] = rows[-1][1] if d == k else "\n".join(own)
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == expected


def test_a_line_repeated_on_end(spark):
    rows = [(1, "a b\na b\na b\nc"), (2, "d\na b\na b\na b\na b\ne"), (3, "f\n\nf\n\nf\n\nf")]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {1: rows[0][1], 2: "d\ne", 3: rows[2][1]}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(docs).collect() == []


def test_one_id_with_several_texts(spark):
    rng = random.Random(6)
    passage, own = [line(rng) for _ in range(4)], [[line(rng) for _ in range(5)] for _ in range(4)]
    rows = [(1, "\n".join(passage)), (7, "\n".join(own[0] + passage)), (7, "\n".join(own[1])), (None, "\n".join(own[2])),
            (None, "\n".join(own[3] + passage))]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = sorted((r.doc_id or 0, r.text) for r in got)
    # The first occurrence stays; a null id comes first.
    assert kept == sorted([(1, ""), (7, "\n".join(own[0])), (7, rows[2][1]), (0, rows[3][1]), (0, rows[4][1])])
