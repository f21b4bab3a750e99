"""The prefix trie against plain Python. All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from ossmill.llm.conversation_trie import prefix_trie

TURNS = "conv_id long, turn int, role string, text string"
COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends_sha256")


def _expected(conversations):
    """{conv_id: [(role, text), ...]} to the rows of the trie."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * len(node[-1][1] if node else "") + sum(saved[c] for c in children[node])
    return sorted((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]), leaves[node], saved[node],
                   hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()) for node, convs in members.items())


def _rows(conversations):
    return [(conv, k, *turn) for conv, turns in conversations.items() for k, turn in enumerate(turns)]


def _found(trie):
    return sorted(map(tuple, trie.select(*COLUMNS).collect()))


def test_trie_equals_plain_python(spark):
    rng = random.Random(3)
    conversations = {conv: [("user", rng.choice("ab")) for _ in range(rng.choice([0, 1, 2, 4, 9]))] for conv in range(-20, 300)}
    conversations |= {conv: [("user", "é" * (k % 5)) for k in range(40)] + [("user", str(conv))] for conv in range(1000, 1006)}
    turns = spark.createDataFrame(_rows(conversations), TURNS).withColumn("node", F.lit("own column"))
    named = spark.createDataFrame([(conv,) for conv in conversations], "conv_id long")
    assert _found(prefix_trie(turns, named)) == _expected(conversations)


def test_one_conversation_over_many_tasks(spark):
    long = [("user", str(k)) for k in range(1500)]
    conversations = {1: long[:2], 2: long, 3: long[:900], 4: long[:3] + [("user", "x")]}
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        assert _found(prefix_trie(spark.createDataFrame(_rows(conversations), TURNS))) == _expected(conversations)
    finally:
        spark.conf.unset(setting)


def test_nulls_ties_and_repeated_rows(spark):
    rows = [(1, None, "b", None), (1, 0, None, "x"), (1, 0, "a", "x"), (1, 0, "a", "x"), (None, 1, "a", "x"), (2, 5, "b", "")]
    expected = _expected({1: [("b", ""), ("", "x"), ("a", "x"), ("a", "x")], 2: [("b", "")]})
    assert _found(prefix_trie(spark.createDataFrame(rows, TURNS))) == expected


def test_no_conversations(spark):
    nothing = spark.createDataFrame([], TURNS)
    assert prefix_trie(nothing).count() == 0
    assert _found(prefix_trie(nothing, spark.createDataFrame([(7,)], "conv_id long"))) == _expected({7: []})
