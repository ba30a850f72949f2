"""The trie of rebuilt conversations against one built from whole texts. All turns are made up."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from retailflow.llm import queries

DDL = "conv_id bigint, turn bigint, role string, text string, depth string, node string, first string"


def _turns():
    """Conversations that share openings, one very long, some very short, with gaps, ties, NULLs and repeated rows."""
    rng = random.Random(4)
    say = lambda: rng.choice(["", "hi", "hi", "wo ist der Bahnhof?", "é" * 9, None, "x" * 3000])
    rows = []
    for conv in [*range(0, 60), *range(100, 140), *range(205, 230)]:
        for turn in range(rng.choice([1, 2, 2, 3, 6, 9])):
            rows.append((conv, turn * 2 if turn else None, rng.choice(["user", None]) if turn > 1 else "user", say(), "d", "n", "f"))
    rows += [(7, 100 + i, "user", f"{i % 5}", None, None, None) for i in range(900)]
    copies = [(conv, *row[1:]) for conv in range(300, 340) for row in rows if row[0] == 7 and row[1] and row[1] > 990]
    return [*rows, *copies, *rows[:3], (5, 2, "user", "tie b", "d", "n", "f"), (5, 2, "user", "tie a", "d", "n", "f")]


def _expected(rows):
    own = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    whole = {}
    for conv, turns in own.items():
        turns.sort()
        head = zlib.crc32(str(conv).encode()) % 6
        whole[conv] = [turn[2:] for turn in sorted(own.get(conv - conv % 100, []))[:head] + turns[head:]]
    members = defaultdict(list)
    for conv, turns in whole.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    leaves, saved = defaultdict(int), defaultdict(int)
    parents = {node[:-1] for node in members if node}
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in parents
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if len(whole[c]) == len(node))
    return sorted((min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs), children[node], leaves[node],
                   saved[node], hashlib.sha256(ends(node).encode()).hexdigest()) for node, convs in members.items())


@pytest.mark.parametrize("partitions", [1, 16])
def test_prefix_trie(spark, tmp_path, partitions):
    rows = _turns()
    spark.createDataFrame(rows, DDL).repartition(5).write.parquet(f"{tmp_path}/conversations.parquet")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = queries.conversation_prefixes(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(tuple(-1 if x is None else x for x in row) for row in found) == _expected(rows)


def test_no_conversations(spark, tmp_path):
    spark.createDataFrame([(None, 1, "user", "a turn of no conversation", "d", "n", "f")], DDL).write.parquet(f"{tmp_path}/conversations.parquet")
    assert queries.conversation_prefixes(spark, str(tmp_path)).count() == 0
