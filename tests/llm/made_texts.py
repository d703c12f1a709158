"""Texts made up for the tests of the corpus operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()
ODD_TEXTS = [None, "", " \n\t ", "one", "two words", "two words", "naïve café 東京 ﬁ 😀", "a b c\u0085d",
             "x" * 3000, "same " * 400, "\n\n# *|<>\n# *|<>\n", "A b C d E", "a B c D e"]


def prose(seed: int, n_words: int) -> str:
    """Invented words, a new sentence or line now and then."""
    pick = random.Random(seed)
    words = ["".join(pick.choices(SYLLABLES, k=pick.randint(1, 4))) for _ in range(n_words)]
    return "".join(w + pick.choice([" "] * 8 + [". ", "\n"]) for w in words)


def corpus(seed: int = 1, n: int = 60) -> list[str | None]:
    """Odd texts, prose, near copies, exact copies and shared passages."""
    pick = random.Random(seed)
    texts = ODD_TEXTS + [prose(seed * 1000 + i, pick.randint(5, 300)) for i in range(n)]
    passage = prose(seed + 99, 60)
    for i in range(n // 2):
        words = pick.choice(texts[-n:]).split(" ")
        for _ in range(pick.randint(0, 6)):
            words[pick.randrange(len(words))] = pick.choice(SYLLABLES)
        texts.append(" ".join(words) + (passage if i % 4 == 0 else ""))
    return texts


def documents(spark: SparkSession, texts, extra: str = "") -> DataFrame:
    """Numbered ``texts``; ``extra`` names further columns, all filled with 7."""
    more = extra.split()
    rows = [(i, t, *[7] * len(more)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *(f"{c} long" for c in more)]))


def by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Rows by their id; fails if an id repeats."""
    rows = df.collect()
    out = {r[key]: r for r in rows}
    assert len(out) == len(rows)
    return out


def smallest_reachable(n: int, links) -> list[int]:
    """For each of ``n`` nodes the smallest that links lead to."""
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(label[a], label[b])
            changed |= label[a] != least or label[b] != least
            label[a] = label[b] = least
    return label
