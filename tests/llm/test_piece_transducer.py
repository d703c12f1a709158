"""The transducer against the model's own encoder, and round trips."""

import os
import random

import pytest
from made_texts import SYLLABLES, by_id, corpus, documents
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from basketlens.llm import piece_transducer

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = ["  a  b ", "The quick brown fox's 12345 jumps!", "▁marker", "é \u0000 \x07", "a\r\nb", "aaaaaaaaaaa aaaa",
         "ﬁne ½ ﾊﾟ é Å", "x" + " " * 100_000, "no" * 50_000]


def unigram_model(path, rules=None, **flags):
    """A small unigram model with made-up pieces and scores."""
    model, pick = ModelProto(), random.Random(4)
    model.trainer_spec.model_type = piece_transducer.UNIGRAM
    model.trainer_spec.byte_fallback = True
    if rules:
        model.normalizer_spec.ParseFromString(SentencePieceNormalizer(rule_name=rules).serialized_normalizer_spec())
    for name, value in flags.items():
        setattr(model.normalizer_spec, name, value)
    pieces = {*SYLLABLES, *map("▁".__add__, SYLLABLES), *"abcdefghijklmnoprstuvwxyz▁.", "▁▁", "▁the", "ck"}
    pieces |= {a + b for a in SYLLABLES for b in SYLLABLES[:8]}
    rows = [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3), *((f"<0x{b:02X}>", 0, 6) for b in range(256)),
            *((p, -pick.uniform(2, 12), 1) for p in sorted(pieces))]
    for piece, score, kind in rows:
        model.pieces.add(piece=piece, score=score, type=kind)
    path.write_bytes(model.SerializeToString())
    return str(path)


def check(spark, texts, path):
    model = SentencePieceProcessor(model_file=path)
    got = by_id(piece_transducer.encode(documents(spark, texts, "ids n_ids"), path))
    for i, text in enumerate(texts):
        assert list(got[i]["ids"]) == model.encode(text or ""), (text or "")[:200]
    return got


def test_ids_equal_a_merging_models(spark):
    texts = corpus(8) + TEXTS
    got = check(spark, texts, MODEL)
    assert [got[i]["restored"] for i in range(len(texts))] == ["▁" not in (t or "") for t in texts]


def test_ids_equal_a_unigram_models(spark, tmp_path):
    check(spark, corpus(9) + TEXTS, unigram_model(tmp_path / "plain.model", remove_extra_whitespaces=False))


def test_normaliser_rules_are_compiled(spark, tmp_path):
    check(spark, corpus(10) + TEXTS, unigram_model(tmp_path / "rules.model", rules="nmt_nfkc"))


def test_scores_that_rise_while_merging(tmp_path):
    """Where a longer piece scores higher than its parts, scores don't tell the order."""
    model = ModelProto.FromString(open(unigram_model(tmp_path / "a.model"), "rb").read())
    model.trainer_spec.model_type = piece_transducer.MERGING
    path = tmp_path / "merging.model"
    path.write_bytes(model.SerializeToString())
    own, library = piece_transducer.Transducer(str(path)), SentencePieceProcessor(model_file=str(path))
    pick = random.Random(5)
    for _ in range(3000):
        word = "".join(pick.choices(SYLLABLES + ["ck", "the", "e"], k=pick.randint(1, 6)))
        assert [own.ids.get(p) for p in own.path("▁" + word)] == library.encode(word)


def test_other_kinds_of_model_are_refused(tmp_path):
    model = ModelProto.FromString(open(MODEL, "rb").read())
    model.pieces.add(piece="own", score=0, type=4)
    (tmp_path / "own.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError):
        piece_transducer.Transducer(str(tmp_path / "own.model"))


def test_empty_table(spark):
    assert piece_transducer.encode(documents(spark, []), MODEL).collect() == []
