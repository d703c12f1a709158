"""Packing documents into training sequences of a fixed number of tokens.

Documents are tokenized once and cut into full sequences and one rest each. The rests
are packed by shortest-pack-first over the histogram of their lengths: lengths go from
the longest down, each into the least filled packs that still have room, and whole
groups of equal packs are handled as one pattern with a count. Only the histogram and
the patterns reach the driver; their size depends on the sequence length, not on the
number of documents. Patterns return to the documents by rank within each length.
"""

from __future__ import annotations

import base64
import json
import os
import re
import struct
import zlib
from collections import defaultdict
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlens.llm.common import cut, map_rows, read_table

SEQUENCE_TOKENS = 2048
END_ID = 1
# Encoded words each task remembers before it starts afresh.
CACHE_WORDS = 400_000

# How the vocabulary splits text before it joins bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

# White space in a row that the fast encoder is spared, as it needs a stack as deep.
_LONG_SPACE = re.compile(r"\s{10000}")

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class _Joined(Exception):
    """A word starts with white space, so it can't be encoded alone."""


class WordEncoder(dict):
    """Encodes texts to little-endian 32-bit ids, one word after a space at a time.

    The vocabulary's split pattern never joins text across the start of a word that a
    space sets off, so each distinct word is encoded once and then looked up. A word
    that starts with white space may join with what stands before it; texts that hold
    one are encoded whole, and by the tokenizers library if they hold very much of it.

    Tokens that the tokenizer's JSON file, beside the vocabulary, adds to it part a text
    and have an id of their own.
    """

    def __init__(self, path: str):
        import tiktoken
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
        self.encode = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                        special_tokens={}).encode_ordinary
        self.described = os.path.splitext(path)[0] + ".json"
        with open(self.described, encoding="utf-8") as described:
            added = {t["content"]: t["id"] for t in json.load(described)["added_tokens"]}
        self.added = {token: struct.pack("<I", id_) for token, id_ in added.items()}
        longest_first = sorted(map(re.escape, added), key=len, reverse=True)
        self.parts = re.compile(f"({'|'.join(longest_first) or '(?!)'})").split

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise _Joined
        if len(self) > CACHE_WORDS:
            self.clear()
        ids = self[word] = self._bytes(" " + word)
        return ids

    @cached_property
    def library(self):
        from tokenizers import Tokenizer
        return Tokenizer.from_file(self.described)

    def _bytes(self, text: str) -> bytes:
        if len(text) >= 10_000 and _LONG_SPACE.search(text):
            ids = self.library.encode(text, add_special_tokens=False).ids
        else:
            ids = self.encode(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def ids(self, text: str) -> bytes:
        parts = self.parts(text)
        if len(parts) == 1:
            return self._part_ids(text)
        return b"".join(self.added[p] if i % 2 else self._part_ids(p) for i, p in enumerate(parts))

    def _part_ids(self, text: str) -> bytes:
        first, *words = text.split(" ")
        try:
            return self._bytes(first) + b"".join(map(self.__getitem__, words))
        except _Joined:
            return self._bytes(text)


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS,
                     end_id: int = END_ID) -> DataFrame:
    """Each document's ids, closed by ``end_id``, cut into runs of ``size`` and a rest:
    one row per piece with its place, length and CRC-32. A null text has only ``end_id``."""
    end = np.array([end_id], "<u4").tobytes()

    def cut_text(encoder, doc_id, text):
        blob = encoder.ids(text or "") + end
        total = len(blob) // 4
        for at in range(0, total, size):
            length = min(size, total - at)
            yield doc_id, at, length, zlib.crc32(blob[4 * at:4 * (at + length)]), total

    def start():
        encoder = WordEncoder(tokenizer_path)
        return lambda ids, texts: (
            piece for row in zip(ids, texts) for piece in cut_text(encoder, *row))

    return map_rows(docs.select("doc_id", "text"), start, PIECES)


def pack_histogram(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """Packing patterns and how often each is used, for ``counts`` pieces per length.

    Lengths go from longest to shortest into the shortest packs with room for them;
    a pattern only partly used up is split in two.
    """
    open_packs: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in sorted(counts, reverse=True):
        left, grown = counts[length], []
        for filled in sorted(k for k in open_packs if k + length <= size):
            while left and open_packs[filled]:
                pattern, n = open_packs[filled].pop()
                used = min(n, left)
                if n > used:
                    open_packs[filled].append((pattern, n - used))
                grown.append((filled + length, (*pattern, length), used))
                left -= used
            if not left:
                break
        per_pack = size // length
        if left >= per_pack:  # what fits nowhere starts packs of its own, as full as may be
            grown.append((per_pack * length, (length,) * per_pack, left // per_pack))
        if left % per_pack:
            grown.append((left % per_pack * length, (length,) * (left % per_pack), 1))
        for filled, pattern, n in grown:
            open_packs[filled].append((pattern, n))
    return [p for packs in open_packs.values() for p in packs]


def slots(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, end rank, first sequence, offset) for each place in a pattern:
    pieces of that length with those ranks go to consecutive sequences at that offset."""
    out, next_rank, sequence = [], defaultdict(int), 0
    for pattern, n in patterns:
        offset = 0
        for length in pattern:
            rank = next_rank[length]
            out.append((length, rank, rank + n, sequence, offset))
            next_rank[length] = rank + n
            offset += length
        sequence += n
    return out


def ranked(pieces: DataFrame, total: int) -> DataFrame:
    """Number the pieces of each length from 0. Each length is split into many shares
    that are numbered apart and shifted, so a frequent length needs no single task."""
    shares = max(64, total // 50_000)
    spread = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "start"), F.lit(shares)))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (spread.groupBy("length", "share").agg(F.count("*").alias("n"))
              .select("length", "share", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift")))
    own = Window.partitionBy("length", "share").orderBy("doc_id", "start", "ids_crc32")
    return (spread.withColumn("own", F.row_number().over(own) - 1)
            .join(shifts, ["length", "share"])
            .withColumn("rank", F.col("own") + F.col("shift")).drop("own", "shift", "share"))


def pack(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS,
         end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document with the sequence it goes to and its offset there.

    Every id of every document lies in exactly one piece. Repeated rows are packed as
    separate documents; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    pieces = cut(tokenized_pieces(docs, tokenizer_path, size, end_id))
    counts = {r["length"]: r["n"] for r in
              pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}  # at most ``size`` rows
    places = spark.createDataFrame(
        slots(pack_histogram(counts, size)),
        "slot_length long, rank_from long, rank_to long, sequence_from long, offset long")
    fits = ((F.col("length") == F.col("slot_length")) & (F.col("rank") >= F.col("rank_from"))
            & (F.col("rank") < F.col("rank_to")))
    # The places number a few per length and pattern, whatever the number of documents.
    return (ranked(pieces, sum(counts.values())).join(F.broadcast(places), fits)
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                    (F.col("sequence_from") + F.col("rank") - F.col("rank_from")).alias("sequence_id"),
                    "offset"))


def packed_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All ``documents`` packed into sequences of 2048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(read_table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"))
