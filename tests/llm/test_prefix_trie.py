"""The trie of conversations against one built turn by turn."""

import hashlib
import random
from collections import defaultdict

from scorekeep.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, name string, at int"


def plain_trie(conversations):
    """Nodes of the trie of {conv_id: [(role, text), ...]}."""
    members, children, leaves, saved = defaultdict(list), defaultdict(set), {}, {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[child] for child in children[node])

    def ends(node):
        ids = sorted(i for i in members[node] if len(conversations[i]) == len(node))
        return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()

    return sorted(
        (min(own), len(node), min(members[node[:-1]]) if node else -1, len(own), len(children[node]), leaves[node], saved[node], ends(node))
        for node, own in members.items()
    )


def nodes(trie):
    return sorted(tuple(-1 if value is None else value for value in row) for row in trie.collect())


def table(spark, rows):
    """Turns with further columns, whose names the operator uses itself."""
    return spark.createDataFrame([(*row, 0, "x", 1) for row in rows], SCHEMA)


def test_tries_of_all_heights_equal_plain_ones(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "CHUNK_IDS", 7)
    draw = random.Random(2)
    # Made-up conversations: many equal ones, many common beginnings, and a long one.
    for longest in (1, 2, 3, 8, 21):
        made = {i: [("user", "hello")] * (i % 2) + [("user", draw.choice("ab")) for _ in range(draw.randrange(longest))] for i in range(60)}
        made |= {i: [("user", "hello"), ("assistant", "hello to you")] for i in range(100, 150)}
        made = {i: turns for i, turns in made.items() if turns}
        rows = [(i, turn, *said) for i, turns in made.items() for turn, said in enumerate(turns)]
        draw.shuffle(rows)
        assert nodes(prefix_trie.build_trie(table(spark, rows))) == plain_trie(made)


def test_odd_turns(spark):
    # Made-up turns: nulls, repeated rows, gaps, and rows that belong to no conversation.
    rows = [(1, None, None, None), (1, 5, "user", "b"), (1, 5, "user", "b"), (2, -3, "", ""), (2, 7, "user", "b"), (None, 1, "user", "b")]
    expected = {1: [("", ""), ("user", "b"), ("user", "b")], 2: [("", ""), ("user", "b")], 3: []}
    ids = spark.createDataFrame([(1,), (2,), (3,), (3,), (None,)], "conv_id long")
    assert nodes(prefix_trie.build_trie(table(spark, rows), ids)) == plain_trie(expected)


def test_turns_without_any_rows(spark):
    none = table(spark, [])
    assert prefix_trie.build_trie(none).count() == 0
    ids = spark.createDataFrame([(4,), (9,)], "conv_id long")
    assert nodes(prefix_trie.build_trie(none, ids)) == plain_trie({4: [], 9: []})
