import random

import pytest

from premia.llm import conversation_trie as ct

from .conftest import sha

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def brute_trie(rows, more=()):
    """Every prefix of every conversation in a dictionary."""
    turns = {c: [] for c in {*(r[0] for r in rows), *more} - {None}}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        if conv is not None:
            turns[conv].append((role or "", text or ""))
    members = {}
    for conv, said in turns.items():
        for depth in range(len(said) + 1):
            members.setdefault(tuple(said[:depth]), []).append(conv)
    below = {node: [n for n in members if n[:len(node)] == node] for node in members}
    children = {node: sum(len(n) == len(node) + 1 for n in below[node]) for node in members}
    out = []
    for node, convs in members.items():
        ends = sorted(c for c in convs if len(turns[c]) == len(node))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node],
                    sum(children[n] == 0 for n in below[node]),
                    sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below[node] if n),
                    sha(",".join(map(str, ends)))))
    return sorted(out, key=repr)


def made_up_chats(seed, n=60):
    """Made-up conversations of few different turns, so that many share their beginnings."""
    rng, rows = random.Random(seed), []
    for conv in rng.sample(range(10 * n), n):
        for turn in range(rng.choice([0, 1, 2, 5, 8, 9, 13, 21])):
            odd = rng.random() < 0.1
            rows.append((conv, turn, "user" if turn % 2 == 0 else "assistant", rng.choice(["é", "no", None]) if odd else f"t{turn}"))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_trie_equals_all_prefixes(spark, monkeypatch, seed):
    monkeypatch.setattr(ct, "IDS_IN_ROW", 3)
    rows = made_up_chats(seed)
    ids = spark.createDataFrame([(k,) for k in range(7)], "conv_id bigint")
    got = ct.prefix_trie(spark.createDataFrame(rows, SCHEMA), ids)
    assert sorted(map(tuple, got.collect()), key=repr) == brute_trie(rows, range(7))


def test_odd_turns_and_empty_table(spark):
    rows = [(1, None, None, None), (1, 0, "user", ""), (1, 0, "user", ""), (2, None, "", ""), (2, 3, "user", None),
            (None, 0, "user", "lost"), (3, 5, "user", "b"), (3, 5, "user", "a"), (4, 1, "user", "a"), (4, 2, "user", "b"),
            (5, 1, "usera", ""), *((6, k, "user", "x" * 1000) for k in range(50))]
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as node", "2 as depth", "3 as before")
    assert sorted(map(tuple, ct.prefix_trie(frame).collect()), key=repr) == brute_trie(rows)
    assert ct.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
