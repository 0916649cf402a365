"""Nodes equal those of a trie built conversation by conversation, wherever the sorted order is cut."""

import hashlib
import random
from collections import defaultdict

import pytest

from wattlake.llm.prefix_trie import prefix_nodes


def plain_trie(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(conversations):
        turns = tuple(conversations[conv])
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
        ends[turns].append(conv)
    rows = []
    for node, convs in members.items():
        subtree = [n for n in members if n[:len(node)] == node]
        children = lambda n: [c for c in members if len(c) == len(n) + 1 and c[:-1] == n]
        rows.append((convs[0], len(node), members[node[:-1]][0] if node else -1, len(convs), len(children(node)),
                     sum(not children(n) for n in subtree), sum((len(members[n]) - 1) * len(n[-1][1]) for n in subtree if n),
                     hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()))
    return sorted(rows)


@pytest.mark.parametrize("slice_turns, seed", [(200_000, 1), (1, 2), (7, 3), (30, 4)])
def test_equals_a_plain_trie(spark, slice_turns, seed):
    # Made-up chat turns; few different ones, so that conversations share openings and many are copies.
    rng = random.Random(seed)
    turns = [(role, "é" * k) for role in ("user", "assistant") for k in range(2)]
    conversations = {c: rng.choices(turns, [8, 3, 1, 1], k=rng.choice([0, 1, 2, 3, 3, 9])) for c in rng.sample(range(10**6), 120)}
    conversations |= {c: [turns[0]] * 4 for c in range(-40, 0)}
    rows = [(c, k, role, text or None, 1) for c, own in conversations.items()
            for k, (role, text) in enumerate(own)] + [(None, 1, "user", "x", 1)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int").repartition(6)
    names = spark.createDataFrame([(c,) for c in conversations] + [(None,)], "conv_id long")
    got = prefix_nodes(table, names, slice_turns).collect()
    assert sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, *r[3:]) for r in got) == \
        plain_trie(conversations)


def test_empty_table(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_nodes(table).collect() == []
