"""License scans: phrases, and an exact set-similarity join with license notices.

A text block is a run of as many words as a notice has. It matches when it holds at least
``CONTAINMENT`` of the notice's distinct words. Notice words are ordered by how many
documents hold them, rarest first, so a match must hold one of the first few (prefix
filter); it must hold enough of them in the whole text (length filter), and enough within
reach of each other (positional filter). The filters only skip texts that cannot match.
"""

from __future__ import annotations

from collections import Counter
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.common import map_rows, read_table

# Phrases that name a license by themselves.
PHRASES: dict[str, str] = {
    "cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Wording of common license notices, by label.
NOTICES: tuple[tuple[str, str], ...] = (
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, "
            "are permitted provided that the following conditions are met"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public "
            "License as published by the Free Software Foundation"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose "
            "with or without fee is hereby granted"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files, to deal in the Software without restriction"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("unlicense", "This is free and unencumbered software released into the public domain"))
CONTAINMENT = 0.9

SCHEMA = ("doc_id long, n_words long, n_base long, first_word long, last_word long, "
          "base_labels string, labels string, score double, "
          "blocks array<struct<label:string,first_word:long,last_word:long,containment:double>>")

# ASCII letters become lower case; all other ASCII characters but digits part words.
_FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def words_of(text: str | None) -> list[bytes]:
    """Words in lower case: runs of ASCII letters, digits and non-ASCII characters."""
    return (text or "").encode().translate(_FOLD).split()


def document_counts(docs: DataFrame, tokens: frozenset[bytes]) -> dict[bytes, int]:
    """In how many documents each of the given words stands, over all of ``docs``."""
    def start():
        def rows(texts):
            found = Counter(t for text in texts for t in tokens.intersection(words_of(text)))
            return [(t.decode(), n) for t, n in found.items()]
        return rows

    counted = (map_rows(docs.select("text"), start, "token string, n long")
               .groupBy("token").agg(F.sum("n").alias("n")))
    return {r["token"].encode(): r["n"] for r in counted.collect()}  # one row per notice word


class Notice:
    """A notice prepared for the join: its distinct words, rarest first."""

    def __init__(self, label: str, text: str, counts: dict[bytes, int], threshold: float):
        words = words_of(text)
        self.label, self.span = label, len(words)
        self.tokens = frozenset(words)
        self.need = max(1, ceil(threshold * len(self.tokens) - 1e-9))
        ordered = sorted(self.tokens, key=lambda t: (counts.get(t, 0), t))
        self.prefix = frozenset(ordered[:len(ordered) - self.need + 1])

    def matches(self, words: list[bytes], present: frozenset[bytes]) -> list[tuple[int, int, float]]:
        """Every maximal run of neighbouring blocks that match: its first and last notice
        word and the highest containment in it."""
        if self.prefix.isdisjoint(present) or len(self.tokens & present) < self.need:
            return []
        places = [(i, w) for i, w in enumerate(words) if w in self.tokens]
        # Only at these starts does a block gain or lose a notice word.
        starts = sorted({max(0, at - self.span + 1) for at, _ in places} | {at + 1 for at, _ in places})
        inside: Counter = Counter()
        runs: list[tuple[int, int, float]] = []
        left, right, running = 0, 0, False
        for start in starts:
            while right < len(places) and places[right][0] < start + self.span:
                inside[places[right][1]] += 1
                right += 1
            while left < right and places[left][0] < start:
                gone = places[left][1]
                inside[gone] -= 1
                if not inside[gone]:
                    del inside[gone]
                left += 1
            if len(inside) >= self.need:
                first, _, best = runs.pop() if running else (places[left][0], 0, 0.0)
                runs.append((first, places[right - 1][0], max(best, len(inside) / len(self.tokens))))
            running = len(inside) >= self.need
        return runs


def phrase_places(joined: bytes, phrase: bytes) -> list[int]:
    """Word numbers at which ``phrase`` stands in words joined and enclosed by spaces."""
    out, target = [], b" " + phrase + b" "
    at, word, seen = joined.find(target), 0, 0
    while at >= 0:
        word += joined.count(b" ", seen, at)
        seen = at
        out.append(word)
        at = joined.find(target, at + 1)
    return out


def license_scan(docs: DataFrame, notices=NOTICES, phrases=None,
                 threshold: float = CONTAINMENT) -> DataFrame:
    """One row per document: phrase places, license labels and all matching text blocks;
    neighbouring ones are joined.

    ``score`` is 1 where a phrase stands, else the best containment of a matching block,
    else 0. A null text counts as empty; repeated rows are scanned one by one; other
    columns of ``docs`` are ignored.
    """
    phrases = PHRASES if phrases is None else phrases
    tokens = frozenset(w for _, text in notices for w in words_of(text))
    counts = document_counts(docs, tokens)

    def scan(prepared, doc_id, text):
        words = words_of(text)
        present = tokens.intersection(words)
        places, base, blocks = [], set(), []
        joined = b" " + b" ".join(words) + b" "
        for phrase, label in phrases.items():
            if found := phrase_places(joined, phrase.encode()):
                places += found
                base.add(label)
        for notice in prepared:
            blocks += [{"label": notice.label, "first_word": first, "last_word": last, "containment": best}
                       for first, last, best in notice.matches(words, present)]
        labels = base | {b["label"] for b in blocks}
        score = 1.0 if base else max((b["containment"] for b in blocks), default=0.0)
        return (doc_id, len(words), len(places), min(places, default=None), max(places, default=None),
                ",".join(sorted(base)), ",".join(sorted(labels)), score, blocks)

    def start():
        prepared = [Notice(label, text, counts, threshold) for label, text in notices]
        return lambda ids, texts: (scan(prepared, *row) for row in zip(ids, texts))

    return map_rows(docs.select("doc_id", "text"), start, SCHEMA)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in every document of the ``documents`` table."""
    return license_scan(read_table(spark, root, "documents"))
