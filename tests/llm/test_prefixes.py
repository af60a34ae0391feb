"""The prefix tree against plain dictionaries. All turns are made up."""

import random
from hashlib import sha256

import pytest

from liftwise.llm import prefixes

LOT = random.Random(11)


def by_hand(conversations):
    """``conversations`` maps ids to lists of (role, text)."""
    members, out = {}, []
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    for node, found in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = sorted(c for c in found if len(conversations[c]) == len(node))
        out.append((min(found), len(node), min(members[node[:-1]]) if node else None, len(found),
                    sum(len(n) == len(node) + 1 for n in below),
                    sum(not any(m[:-1] == n for m in below if m) for n in below),
                    sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n),
                    sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=str)


def rows(conversations):
    return [(c, turn, role, text, 1, "x") for c, turns in conversations.items() for turn, (role, text) in enumerate(turns)]


SCHEMA = "conv_id long, turn int, role string, text string, depth int, node string"


def some_conversations():
    """Conversations with hot openings, whole copies, long ones and many answers to one question."""
    turns = [("user", "hi"), ("bot", "hi"), ("user", ""), ("", "two words"), ("bot", "andé three  words\n")]
    found = {c: [LOT.choice(turns) for _ in range(LOT.randint(0, 5))] for c in range(150)}
    found |= {c: [("user", "question"), ("bot", f"answer {c}")] for c in range(2000, 2070)}
    found |= {c: [("user", "question"), ("bot", "answer 2001"), ("user", "thanks")] for c in range(-5, 40, 5)}
    return found | {9999: [turns[i % 4] for i in range(300)], 9998: [turns[i % 4] for i in range(299)]}


@pytest.mark.parametrize("stretch", [0, 200, 1 << 20])
def test_tree_equals_dictionaries(spark, monkeypatch, stretch):
    monkeypatch.setattr(prefixes, "STRETCH", stretch)
    conversations = some_conversations()
    turns = spark.createDataFrame(rows(conversations), SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert sorted(map(tuple, prefixes.prefix_tree(turns, ids).collect()), key=str) == by_hand(conversations)


def test_odd_turns(spark):
    given = [(1, None, "user", "first"), (1, 0, None, None), (1, 1, "a", "b"), (2, 5, "user", "first"), (2, 6, "", ""),
             (2, 7, "a", "b"), (2, 7, "a", "b"), (None, 1, "user", "nobody's")]
    turns = spark.createDataFrame(given, "conv_id long, turn long, role string, text string")
    both = [("user", "first"), ("", ""), ("a", "b")]
    assert sorted(map(tuple, prefixes.prefix_tree(turns).collect()), key=str) == by_hand({1: both, 2: both + both[-1:]})
    assert prefixes.prefix_tree(turns.limit(0)).count() == 0
    assert [r.n_leaves for r in prefixes.prefix_tree(turns.limit(0), turns).collect()] == [1]


@pytest.mark.parametrize("n", [3, 16, 17, 48, 49, 256])
def test_radix_tree_keeps_all_children_in_order(n):
    tree = prefixes.Node(b"")
    keys = [b"path" + bytes([b]) + b"tail" for b in LOT.sample(range(256), n)] + [b"path", b"pat"]
    for key in keys:
        tree.insert(key, key)
    found, todo = [], [tree]
    while todo:
        node = todo.pop()
        found += [node.value] if node.value else []
        todo += [child for _, child in reversed(node.sorted())]
    assert found == sorted(keys)
