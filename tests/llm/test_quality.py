"""Quality rules against plain counting, and compression bands."""

import random
import re
from collections import Counter

from made_texts import by_id, corpus, documents, prose

from basketlens.llm import quality


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered), failed)


def test_counts(spark):
    texts = corpus(2) + ["a b c a b c", "a a a", "a a a a", "line\nline\nline \n", "w " * 49, prose(1, 50)]
    got = by_id(quality.quality_rules(documents(spark, texts, "kept ratio n_words")))
    assert {i: tuple(r)[1:7] for i, r in got.items()} == {i: counts(t) for i, t in enumerate(texts)}
    assert not any(r["kept"] for r in got.values() if r["base_failed"])


def test_bands_keep_prose_and_reject_noise(spark):
    pick = random.Random(1)
    noise = " ".join("".join(pick.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/", k=76))
                     for _ in range(60))
    line = prose(3, 12).replace("\n", " ")
    template = "\n".join(f"{line} {i} {i * 7}" for i in range(200))
    clean = [prose(i, n) for i, n in enumerate((60, 200, 1000, 5000))]
    got = by_id(quality.quality_rules(documents(spark, [noise, template, *clean])))
    assert [got[i]["kept"] for i in range(6)] == [False, False, True, True, True, True]


def test_empty_table(spark):
    assert quality.quality_rules(documents(spark, [])).collect() == []
