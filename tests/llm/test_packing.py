"""Packing keeps every text whole, within the permitted lengths, with little padding."""

import random

import numpy as np

from wattlake.llm.packing import pack, packed_sequences


def test_pack_uses_every_piece_once_and_wastes_little():
    rng = np.random.default_rng(4)
    lengths = np.minimum(rng.geometric(0.01, 5000), 700)
    sequences = pack(lengths, [256, 512, 700], float)
    assert sorted(i for _, pieces in sequences for i in pieces) == list(range(len(lengths)))
    for capacity, pieces in sequences:
        tokens = lengths[pieces].sum()
        assert tokens <= capacity == min(c for c in (256, 512, 700) if c >= tokens)
    assert sum(c for c, _ in sequences) <= 1.02 * lengths.sum()


def test_each_piece_goes_where_it_leaves_the_least_room():
    rng = random.Random(7)
    for _ in range(200):
        lengths = [rng.randint(1, 50) for _ in range(rng.randint(1, 40))]
        bins = []
        for length in sorted(lengths, reverse=True):
            fitting = [b for b in bins if sum(b) + length <= 60]
            max(fitting, key=sum).append(length) if fitting else bins.append([length])
        found = pack(np.array(lengths), [60], float)
        assert sorted(sum(b) for b in bins) == sorted(sum(lengths[i] for i in pieces) for _, pieces in found)


def test_costly_long_sequences_are_avoided():
    sequences = pack(np.full(64, 100), [100, 400], lambda c: c * c)
    assert {c for c, _ in sequences} == {100}
    assert {c for c, _ in pack(np.full(64, 100), [100, 400], float)} == {400}


def test_texts_come_back_whole(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices("ab é\n\t", k=rng.randint(1, 300))) for _ in range(200)]
    texts += [None, "", "  \n", "long " * 30_000 + " ", texts[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS capacity", "2 AS place")
    rows = packed_sequences(docs, (16, 64, 100)).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.first_token)):
        assert r.n_tokens == len(r.text.encode().split())
        found[r.doc_id] = found.get(r.doc_id, "") + r.text
    assert found == {i: t for i, t in enumerate(texts) if t and t.encode().split()}
    size, capacity, places = {}, {}, {}
    for r in rows:
        size[r.sequence_id] = size.get(r.sequence_id, 0) + r.n_tokens
        capacity[r.sequence_id] = r.capacity
        places.setdefault(r.sequence_id, []).append(r.place)
    assert all(size[s] <= capacity[s] for s in size)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert packed_sequences(docs.limit(0)).collect() == []
    twice = packed_sequences(spark.createDataFrame([(1, "w " * 90)] * 2, "doc_id long, text string").coalesce(1), (100,)).collect()
    assert len({r.sequence_id for r in twice}) == 2 and len(twice) == 2
