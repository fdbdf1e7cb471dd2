"""The prefix tree of conversations against one built from every prefix of every conversation. All turns are made up."""

import random
from collections import defaultdict
from hashlib import sha256

from perilscope.llm import conversation_trie
from perilscope.llm.scratch import Scratch


def plain_trie(convs):
    """(smallest conversation, depth) -> the row of that node; ``convs`` maps ids to lists of (role, text)."""
    members = defaultdict(list)
    for c in sorted(convs):
        for d in range(len(convs[c]) + 1):
            members[tuple(convs[c][:d])].append(c)
    children = defaultdict(set)
    for path in members:
        if path:
            children[path[:-1]].add(path)
    rows = {}
    for path in sorted(members, key=len, reverse=True):
        own, below = members[path], [rows[p] for p in children[path]]
        ends = ",".join(str(c) for c in own if len(convs[c]) == len(path))
        rows[path] = (own[0], len(path), members[path[:-1]][0] if path else None, len(own), len(below), sum(r[5] for r in below) or 1,
                      sum(r[6] for r in below) + (len(own) - 1) * (len(path[-1][1]) if path else 0), sha256(ends.encode()).hexdigest())
    return sorted(rows.values(), key=str)


def test_trie_equals_one_of_all_prefixes(spark):
    r = random.Random(8)
    convs = {}
    for c in r.sample(range(9000), 700):
        start = convs[r.choice(list(convs))][:r.randint(0, 9)] if convs and r.random() < 0.8 else []
        convs[c] = start + [(r.choice(["user", "assistant", ""]), r.choice(["", "yes", "no", "é" * r.randint(1, 9)])) for _ in range(r.randint(1, 4))]
    convs |= {c: [("user", "the same opening"), ("assistant", "and answer")] for c in range(9000, 12000)}
    convs[12001] = [("user", str(i)) for i in range(3000)]
    rows = [(c, None if not i else i, role or None, text or None, "x") for c, own in convs.items() for i, (role, text) in enumerate(own)]
    r.shuffle(rows)
    turns = conversation_trie.digest_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key string").repartition(5))
    convs |= {c: [] for c in (5, 12002) if c not in convs}
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    trie = conversation_trie.prefix_trie(turns.unionByName(ids, allowMissingColumns=True), Scratch(spark, "test-trie")).collect()
    assert sorted(map(tuple, trie), key=str) == plain_trie(convs)


def test_repeated_turns_and_missing_ids(spark):
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (None, 0, "user", "b"), (2, 0, None, "a")]
    turns = conversation_trie.digest_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    trie = conversation_trie.prefix_trie(turns, Scratch(spark, "test-trie")).collect()
    assert sorted(map(tuple, trie), key=str) == plain_trie({1: [("user", "a"), ("user", "a")], 2: [("", "a")]})


def test_an_empty_table_has_no_openings(spark):
    turns = conversation_trie.digest_turns(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert conversation_trie.prefix_trie(turns, Scratch(spark, "test-trie")).count() == 0
