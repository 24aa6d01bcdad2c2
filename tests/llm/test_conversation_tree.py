"""The tree of shared beginnings against a plain one built in memory."""

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from tidewater.llm import subtree_totals as subtrees
from tidewater.llm.conversation_tree import branched, shared_beginnings
from tidewater.llm.subtree_totals import subtree_totals

DDL = "conv_id long, turn int, role string, text string, place string"


def conversations():
    """Made-up chats: copies, one of 900 turns, null and repeated turn numbers."""
    rng = random.Random(5)
    rows = []
    for number in range(160):
        for turn in range(rng.choice([1, 2, 5, 12])):
            rows.append((number * (1 + number % 2), turn, "user" if turn % 2 == 0 else "bot", rng.choice(["hi", "yes é", "no"])))
    rows += [(400, turn, "user", f"word {turn}") for turn in range(900)]
    rows += [(number, turn, "user", "same") for number in range(500, 600) for turn in range(10)]
    rows += [(7, None, None, "first"), (7, 3, "bot", None), (7, 3, "bot", "again"), (7, 3, "bot", "again"), (-3, 1, "a", "b")]
    return [(*row, None) for row in rows] + [(None, 1, "user", "lost", None)]


def plain(rows):
    turns = {}
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    turns = {conv: [turn[2:] for turn in sorted(found)] for conv, found in turns.items()}
    nodes = {}
    for conv, own in turns.items():
        taken = zlib.crc32(str(conv).encode()) % 9
        whole = tuple(turns.get(conv - conv % 5, [])[:taken] + own[taken:])
        for depth in range(len(whole) + 1):
            nodes.setdefault(whole[:depth], []).append((conv, depth == len(whole)))
    totals = {path: [0, 0, 0] for path in nodes}
    for path in sorted(nodes, key=len, reverse=True):
        children, leaves, saved = totals[path]
        totals[path] = children, leaves or 1, saved + (len(nodes[path]) - 1) * (len(path[-1][1].encode()) if path else 0)
        if path:
            above = totals[path[:-1]]
            above[0] += 1
            above[1] += totals[path][1]
            above[2] += totals[path][2]
    for path, members in nodes.items():
        ends = ",".join(str(conv) for conv, last in sorted(members) if last)
        parent = min(nodes[path[:-1]])[0] if path else None
        yield (min(members)[0], len(path), parent, len(members), *totals[path], hashlib.sha256(ends.encode()).hexdigest())


def test_tree_equals_a_plain_one(spark):
    df = spark.createDataFrame(conversations(), DDL).repartition(5)
    found = shared_beginnings(branched(df)).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(plain(conversations()), key=repr)


def test_no_conversations_give_no_nodes(spark):
    assert shared_beginnings(branched(spark.createDataFrame([], DDL))).count() == 0


@pytest.mark.parametrize("few", [0, 500])
def test_totals_of_a_deep_and_a_wide_tree(spark, monkeypatch, few):
    monkeypatch.setattr(subtrees, "FEW", few)
    rng = random.Random(6)
    parents = [None] + [k - 1 if k < 60 else rng.choice([0, k - 1, rng.randrange(k)]) for k in range(1, 900)]
    depth, below, child = [0] * 900, [1] * 900, [0] * 900
    for k in range(1, 900):
        depth[k] = depth[parents[k]] + 1
        child[parents[k]] ^= k
    for k in range(899, 0, -1):
        below[parents[k]] += below[k]
    rows = [(k, parents[k], depth[k], parents.count(k), child[k], 1) for k in range(900)]
    tree = spark.createDataFrame(rows, "node long, parent long, depth int, kids long, child long, size long")
    found = subtree_totals(tree, ["size"]).orderBy(F.col("node")).collect()
    assert [row["size"] for row in found] == below
