"""Packing: ids as the tokenizer gives them, whole documents, no overlap, little padding."""

import os
import random
import struct
import zlib
from collections import Counter, defaultdict

from made_texts import corpus, documents, prose
from tokenizers import Tokenizer

from basketlens.llm import packing

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


def check(rows, texts, size=2048):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    documents_, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents_[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert documents_.keys() == set(range(len(texts)))
    for i, text in enumerate(texts):
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], 0
        for r in sorted(documents_[i], key=lambda r: r["start"]):
            piece = ids[at:at + r["length"]]
            assert (r["start"], r["doc_tokens"]) == (at, len(ids))
            assert r["ids_crc32"] == zlib.crc32(struct.pack(f"<{len(piece)}I", *piece))
            at += r["length"]
        assert at == len(ids)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= size
    return len(sequences)


def test_every_id_is_packed_once(spark):
    texts = corpus(5) + ["  two  spaces \n\n x", "don't  I'll x 　 y", " ", prose(4, 6000), "\n a", "a \n b  "]
    n = check(packing.pack(documents(spark, texts, "length rank share start offset"), RANKS).collect(), texts)
    tokens = sum(r["length"] for r in packing.tokenized_pieces(documents(spark, texts), RANKS).collect())
    assert n <= tokens / 2048 * 1.1 + 1


def test_added_tokens_have_their_own_id(spark):
    end = "<|endoftext|>"
    texts = [end, f"one{end}two", f"one {end} two", f"a\n {end}\n b", f"{end}{end}  x", f"<|endoftext{end}", "<|endoftext |>"]
    check(packing.pack(documents(spark, texts), RANKS).collect(), texts)


def test_a_million_spaces_or_line_breaks(spark):
    texts = [" " * 1_000_000, "a" + "\n" * 1_000_000 + "b", "x" + " \n" * 500_000]
    check(packing.pack(documents(spark, texts), RANKS).collect(), texts)


def test_patterns_use_every_length_as_often_as_it_occurs():
    pick = random.Random(2)
    for size in (1, 8, 100):
        counts = {n: pick.randint(1, 1000) for n in range(1, size + 1) if pick.random() < 0.7 or n == 1}
        used = Counter()
        for pattern, n in packing.pack_histogram(counts, size):
            assert n > 0 and sum(pattern) <= size
            for length in pattern:
                used[length] += n
        assert used == counts


def test_empty_table(spark):
    assert packing.pack(documents(spark, []), RANKS).collect() == []
