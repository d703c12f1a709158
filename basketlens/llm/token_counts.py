"""Counts the tokens of texts under a byte-pair vocabulary without producing the tokens.

The tokenizer file's own rules normalise a text and split it into words. Within a word,
neighbouring symbols merge in the order of the vocabulary's merge list: a heap holds the
pairs that stand next to each other now, the lowest rank first, and a linked list knows
each symbol's neighbours, so a merge only touches the pairs beside it. Every merge makes
one symbol of two, so a word has as many tokens as symbols at first less its merges.
Words repeat, so a Python worker works each one out once and keeps its count, and does the
same for what stands between two spaces.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cache
from heapq import heapify, heappop, heappush

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.common import map_rows, read_table

# Distinct words whose counts a Python worker keeps from task to task, and their longest
# length; beyond that number it starts afresh, and longer ones are worked out each time.
KEPT_WORDS = 1_000_000
KEPT_LENGTH = 100

# Characters of a text that are split into words at a time, to the next single space.
SPAN = 1 << 20
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")

# What stands between white space, with the one space before it, and longer white space up
# to there. No word of a byte-level tokenizer reaches over these borders, unless a text
# has white space outside ASCII, which joins the white space beside it.
_PIECE = re.compile(r"[ \t-\r]?[^ \t-\r]+|[ \t-\r]+?(?=[ \t-\r][^ \t-\r])|[ \t-\r]+")
_WIDE_SPACE = re.compile(r"[^\S\x00-\x7F]")


class Kept(dict):
    """Counts that ``work_out`` gives for short texts, kept from their first use on."""

    def __init__(self, work_out: Callable[[str], int]):
        super().__init__()
        self.work_out = work_out

    def __missing__(self, text: str) -> int:
        count = self.work_out(text)
        if len(text) <= KEPT_LENGTH:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[text] = count
        return count


class Merger:
    """The merge list of a vocabulary, applied to words."""

    def __init__(self, merges: list, word_end: str):
        self.pairs = [tuple(m.split(" ") if isinstance(m, str) else m) for m in merges]
        self.ranks = {pair: rank for rank, pair in enumerate(self.pairs)}
        self.word_end = word_end

    def tokens(self, word: str) -> int:
        symbols = list(word)
        symbols[-1] += self.word_end
        return len(word) - self.merges(symbols)

    def merges(self, symbols: list[str | None]) -> int:
        """How many merges ``symbols`` undergo; equal ranks merge from the left."""
        rank_of, end = self.ranks.get, len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        # One number holds rank and place, so that the lowest rank comes first, then the leftmost.
        heap = [rank * end + i for i, pair in enumerate(zip(symbols, symbols[1:]))
                if (rank := rank_of(pair)) is not None]
        heapify(heap)
        done = 0
        while heap:
            rank, i = divmod(heappop(heap), end)
            left, right = self.pairs[rank]
            j = after[i]
            if symbols[i] != left or j == end or symbols[j] != right:
                continue  # one of the two has merged with another neighbour since
            symbols[i], symbols[j] = merged, _ = left + right, None
            after[i] = j = after[j]
            done += 1
            if j < end:
                before[j] = i
                if (rank := rank_of((merged, symbols[j]))) is not None:
                    heappush(heap, rank * end + i)
            if (h := before[i]) >= 0 and (rank := rank_of((symbols[h], merged))) is not None:
                heappush(heap, rank * end + h)
        return done


def spans(text: str) -> Iterator[str]:
    """``text`` in spans of about :data:`SPAN` characters, cut before single spaces, where
    neither a word nor a composed character goes on."""
    start = 0
    while len(text) - start > SPAN and (cut := _SINGLE_SPACE.search(text, start + SPAN)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


class TokenCounter:
    """Counts tokens as the ``tokenizers`` library finds them with a byte-level BPE file,
    without adding begin or end tokens. Added tokens within a text count as one each."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, added = spec["model"], spec["added_tokens"]
        plain = not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "ignore_merges"))
        bare = not any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip", "normalized"))
        if model.get("type", "BPE") != "BPE" or not plain or not bare:
            raise ValueError(f"{path}: only plain byte-level BPE files can be counted")
        library = Tokenizer.from_file(path)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        self.words = Kept(Merger(model["merges"], model.get("end_of_word_suffix") or "").tokens)
        self.pieces = Kept(self.count_words)
        texts = sorted((t["content"] for t in added), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, texts))) if texts else None

    def count_words(self, text: str) -> int:
        """Tokens of a text without added tokens, word by word."""
        if self.normalizer:
            text = self.normalizer.normalize_str(text)
        return sum(self.words[w] for w, _ in self.splitter.pre_tokenize_str(text))

    def count(self, text: str) -> int:
        parts = self.added.split(text) if self.added else [text]
        total = len(parts) - 1
        for part in parts:
            for span in spans(part):
                if _WIDE_SPACE.search(span):
                    total += self.count_words(span)
                else:
                    total += sum(map(self.pieces.__getitem__, _PIECE.findall(span)))
        return total


@cache
def counter(path: str) -> TokenCounter:
    """The counter of a file, one per Python worker."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Per row of ``docs``: its ``key``, ``n_bytes`` of UTF-8, ``n_tokens`` and whether these
    are more than ``limit``.

    ``tokenizer`` is a tokenizers file that every executor can read at this path. A
    missing text counts as an empty one, and repeated rows are counted each. A long text
    is worked through in spans; only a single word without an end needs memory in
    proportion to its length, about 300 bytes a character.
    """
    kind = docs.schema[key].dataType.simpleString()

    def start():
        count = counter(tokenizer).count
        return lambda keys, sizes, texts: zip(keys, sizes, map(count, texts))

    whole = F.coalesce(F.col(text), F.lit(""))
    counted = map_rows(docs.select(F.col(key), F.octet_length(whole).cast("bigint"), whole), start,
                       f"`{key}` {kind}, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document under the vocabulary with word ends, and whether it is
    longer than a training sequence."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(read_table(spark, root, "documents"), path, limit=2048)
