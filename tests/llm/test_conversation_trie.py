"""The conversation trie against one built turn by turn in Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from basketlens.llm import conversation_trie as trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string"


def _expected(rows, extra=()):
    turns = defaultdict(list)
    for c, t, role, text, _ in rows:
        if c is not None:
            role, text = role or "", text or ""
            digest = hashlib.md5(f"{len(role)}:{role}{text}".encode()).digest()
            turns[c].append((t is not None, t or 0, digest, role, text))
    paths = {c: [] for c in extra} | {c: [x[3:] for x in sorted(v)] for c, v in turns.items()}
    members = defaultdict(list)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[tuple(path[:d])].append(c)
    out = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        parents = {n[:-1] for n in members if n}
        words = lambda n: len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) if n else 0
        ends = ",".join(map(str, sorted(c for c in convs if len(paths[c]) == len(node))))
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                 sum(n[:-1] == node for n in members if n), sum(n not in parents for n in below),
                 sum((len(members[n]) - 1) * words(n) for n in below),
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def _got(spark, rows, extra=(), block=trie.BLOCK):
    df = spark.createDataFrame(rows, SCHEMA)
    more = spark.createDataFrame([(c,) for c in extra], "conv_id bigint") if extra else None
    made = trie.conversation_trie(df, more, block)
    digests = {bytes(r.node): r.ends_sha256 for r in trie.end_digests(made.ends).collect()}
    nodes = made.nodes.collect()
    none = hashlib.sha256(b"").hexdigest()
    got = {tuple(r)[1:] + (digests.get(bytes(r.node), none),) for r in nodes}
    assert len(got) == len(nodes)
    return got


@pytest.mark.parametrize("block", [1, 3, 4])
def test_equals_a_trie_built_turn_by_turn(spark, monkeypatch, block):
    monkeypatch.setattr(trie, "IDS_PER_ROW", 7)
    rng = random.Random(block)
    # Made-up turns: few different ones, so that conversations share beginnings.
    texts = ["a", "a b", "", None, "  c d\te "]
    rows = []
    for c in rng.sample(range(1000), 70):
        for t in range(rng.randrange(1, 11)):
            rows.append((c, t, rng.choice(["user", None]), rng.choice(texts if t > 5 else texts[:2]), "x"))
    rows += [(c, t, "user", f"same {t}", "x") for c in range(2000, 2040) for t in range(9)]
    rows += [(3000, t, "user", f"same {t}", "x") for t in range(60)]
    # Missing and repeated places, a repeated row and a row without a conversation.
    rows += [(5, None, "user", "late", "x"), (5, 1, "user", "b", "x"), (5, 1, "user", "b", "x"),
             (5, 1, None, None, "x"), (None, 1, "user", "b", "x")]
    assert _got(spark, rows, (1, 4000, 4001), block) == _expected(rows, (1, 4000, 4001))


def test_few_conversations_and_none(spark):
    one = [(7, 0, "user", "hi there", "x")]
    assert _got(spark, one) == _expected(one)
    assert _got(spark, [], (3, 4)) == _expected([], (3, 4))
    assert _got(spark, []) == set()
