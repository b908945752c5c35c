"""The conversation trie against one built from rebuilt texts. All chat turns are made up for the test."""

import hashlib
import os
import random
import zlib

import pytest

from tablefit.llm import queries
from tablefit.llm.common import corpus_session, running_sums


def brute_force(rows):
    """The trie of all rebuilt conversations, by plain dictionaries."""
    own = {}
    for conv, turn, role, text in rows:
        own.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members, ends = {}, {}
    for conv, turns in own.items():
        h = zlib.crc32(str(conv).encode()) % 6
        rebuilt = (*own.get(conv - conv % 100, [])[:h], *turns[h:])
        for depth in range(len(rebuilt) + 1):
            members.setdefault(rebuilt[:depth], []).append(conv)
        ends.setdefault(rebuilt, []).append(conv)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children.get(node, [])]
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        totals[node] = (sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below))
    return sorted(
        (
            min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), len(children.get(node, [])), *totals[node],
            hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest(),
        )
        for node, m in members.items()
    )


def trie_of(spark, folder, rows):
    schema = "conv_id bigint, turn int, role string, text string, depth string"
    spark.createDataFrame([(*r, "x") for r in rows], schema).write.parquet(f"{folder}/conversations.parquet")
    return sorted(tuple(r) for r in queries.conversation_prefixes(spark, str(folder)).fillna(-1, ["parent_conv_id"]).collect())


def test_trie_equals_brute_force(spark, tmp_path):
    corpus_session(spark)
    rng = random.Random(3)
    rows = []
    for conv in [*range(0, 60), *range(100, 130), *range(201, 230), 9000, 12345]:
        for turn in range(rng.choice([1, 2, 3, 5, 8])):
            rows.append((conv, turn, rng.choice(["user", "assistant"]), rng.choice(["hi", "hello there", "", "é ü"])))
    rows += [(700 + k, t, "user", f"turn {t % 7}") for k in range(30) for t in range(40)]  # long shared ones
    rows += [(5, None, None, None), (5, None, "user", None), (5, None, "user", "b"), (5, 1, None, "again"), rows[0], rows[0]]
    assert trie_of(spark, tmp_path, rows) == brute_force(rows)


def test_odd_rows_and_empty_tables(spark, tmp_path, data_root):
    assert trie_of(spark, tmp_path, []) == []
    table = spark.read.parquet(os.path.join(data_root, "odd", "conversations.parquet")).select("conv_id", "turn", "role", "text")
    rows = [tuple(r) for r in table.collect()]
    assert trie_of(spark, tmp_path / "odd", rows) == brute_force([r for r in rows if r[0] is not None])


@pytest.mark.parametrize("keys", [1, 3, 500])
def test_running_sums_over_split_keys(spark, keys):
    rows = [(k % keys, k, k * k) for k in range(2000)]
    found = running_sums(spark.createDataFrame(rows, "key bigint, place bigint, n bigint"), "key", "place", ["n"]).collect()
    expected, total = {}, dict.fromkeys(range(keys), 0)
    for key, place, n in rows:
        total[key] += n
        expected[place] = total[key]
    assert {r["place"]: r["n"] for r in found} == expected
