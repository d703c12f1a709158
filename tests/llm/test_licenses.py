"""License scans against plain counting and against every block of words."""

import random
import re

from made_texts import by_id, corpus, documents, prose

from basketlens.llm import licenses

NOTICES = [text for _, text in licenses.NOTICES]


def words(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text):
    w, places, base = words(text), [], set()
    for phrase, label in licenses.PHRASES.items():
        p = phrase.split()
        found = [i for i in range(len(w)) if w[i:i + len(p)] == p]
        places += found
        base |= {label} if found else set()
    labels, best = set(base), 1.0 if base else 0.0
    for label, notice in licenses.NOTICES:
        n, tokens = len(words(notice)), set(words(notice))
        share = max((len(tokens & set(w[i:i + n])) / len(tokens) for i in range(len(w))), default=0)
        if share >= licenses.CONTAINMENT:
            labels.add(label)
            best = max(best, share)
    return (len(w), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), best)


def test_equals_every_block(spark):
    pick = random.Random(4)
    texts = corpus(9, 20) + ["CC-BY", "cc by by cc by cc by", "All Rights\nReserved, all rights reserved"]
    for i, notice in enumerate(NOTICES):
        changed = notice.upper().split()
        for _ in range(i % 4):
            changed[pick.randrange(len(changed))] = "other"
        texts.append(f"{prose(i, 30)} {' '.join(changed)}. {prose(i + 50, 30)}")
    got = by_id(licenses.license_scan(documents(spark, texts, "labels score n")))
    assert {i: tuple(r)[1:8] for i, r in got.items()} == {i: expected(t) for i, t in enumerate(texts)}
    assert sum(r["labels"] != "" for r in got.values()) >= 8


def expected_blocks(text):
    w, out = words(text), []
    for label, notice in licenses.NOTICES:
        n, tokens = len(words(notice)), set(words(notice))
        shares = [len(tokens & set(w[i:i + n])) / len(tokens) for i in range(len(w))]
        match = [s >= licenses.CONTAINMENT for s in shares]
        for i in (i for i in range(len(w)) if match[i] and not (i and match[i - 1])):
            end = next((j for j in range(i, len(w)) if not match[j]), len(w))
            held = [at for at in range(i, min(end - 1 + n, len(w))) if w[at] in tokens]
            out.append((label, held[0], held[-1], max(shares[i:end])))
    return out


def test_every_matching_block(spark):
    texts = ["".join(f"{prose(i + k, 40)} {notice}. " for k in range(3)) for i, notice in enumerate(NOTICES)]
    texts += [" ".join([notice] * 2 + [prose(5, 60), notice]) for notice in NOTICES] + [" ".join(NOTICES * 2), None]
    got = by_id(licenses.license_scan(documents(spark, texts)))
    assert {i: [tuple(b) for b in r["blocks"]] for i, r in got.items()} == {
        i: expected_blocks(t) for i, t in enumerate(texts)}
    assert all(len(got[i]["blocks"]) >= 3 for i in range(len(NOTICES)))


def test_empty_table(spark):
    assert licenses.license_scan(documents(spark, [])).collect() == []
