"""Token counts against the tokenizers library itself."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from basketlens.llm import token_counts
from basketlens.llm.common import read_table

FOLDER = os.environ["TOKENIZER_DIR"]

# Made-up texts: added tokens, apostrophes, composed and decomposed letters, odd spaces.
TEXTS = ["", " ", "\n\n\t ", "It's we'll I'M don't", "Café Café naïve", "<|endoftext|>",
         "a<|startoftext|><|endoftext|> b <|endoftext|", "12345 6.7e-8 x2y", "日本語のテキスト 한국어",
         "🙂🙃 👩‍👩‍👧", "İstanbul ẞ ǅ", "a b c​d", "!!!??? ... ---", "\x00\x01 \x7f",
         "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "ab" * 3000, "x  y \n\n z \n", "a　　 b  c \n", "!\x1c! \x85 q",
         " " * 1_000_000, "́ ́x"]


@pytest.fixture(params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return os.path.join(FOLDER, request.param)


def test_counts_equal_the_library(spark, sf001, path):
    rng = random.Random(3)
    letters = "etaoin shrdluETAOIN  '\n.,é0123456789<|>"
    texts = TEXTS + ["".join(rng.choices(letters, k=rng.randrange(400))) for _ in range(300)]
    texts += [r.text or "" for r in read_table(spark, sf001, "documents").collect()]
    df = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    got = {r.doc_id: r for r in token_counts.count_tokens(df, path, limit=50).collect()}
    library = Tokenizer.from_file(path)
    for i, t in enumerate(texts):
        want = len(library.encode(t, add_special_tokens=False).ids)
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (
            want, len(t.encode()), want > 50), t[:60]


def test_long_texts_are_worked_through_in_spans(path, monkeypatch):
    monkeypatch.setattr(token_counts, "SPAN", 10)
    monkeypatch.setattr(token_counts, "KEPT_WORDS", 5)
    library, counter = Tokenizer.from_file(path), token_counts.TokenCounter(path)
    for t in TEXTS[:-2] + ["one two  three\nfour five " * 20, "x ́ y e ́e" * 9]:
        assert "".join(token_counts.spans(t)) == t
        assert counter.count(t) == len(library.encode(t, add_special_tokens=False).ids), t[:60]


def test_missing_and_repeated_rows_and_an_empty_table(spark, path):
    df = spark.createDataFrame([(1, None), (None, "two words"), (2, "b"), (2, "b")], "doc_id long, text string")
    rows = sorted(token_counts.count_tokens(df, path, 9).collect(), key=str)
    assert len(rows) == 4 and [r.n_tokens for r in rows if r.doc_id == 1] == [0]
    assert token_counts.count_tokens(df.limit(0), path, 9).count() == 0
