"""Prefix token counts against encoding every prefix with the vocabulary's own library."""

import random

import pytest
import sentencepiece

from textmill.llm.token_counts import PrefixCounter, count_tokens, default_vocabulary, longest_within, prefix_counts, truncate

PARTS = [" ", "  ", "\n", "\t", "a", "th", "the", "ing", "1", "é", "中", "国", "▁", "<s>", "</s>", "<0x0A>", "😀", "​", "\x00", "\r", ".", "aaaa", "ह", "ि"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=default_vocabulary())


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    return ["", " ", *("".join(draw.choices(PARTS, k=draw.randint(1, 25))) for _ in range(400)), "long " * 3000, "中国ab" * 2000]


def test_every_prefix(library, texts):
    with open(default_vocabulary(), "rb") as f:
        counter = PrefixCounter(f.read())
    for text, counts in zip(texts[:-2], counter.prefixes(texts[:-2]), strict=True):
        assert counts.tolist() == [len(library.encode(text[: k + 1])) for k in range(len(text))]
    assert counter.totals(texts) == [len(ids) for ids in library.encode(texts)]


def test_columns(spark, library, texts):
    rows = [(k, text, "x") for k, text in enumerate([*texts, None, "twice", "twice"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs).collect()}
    assert got == {k: len(library.encode(text or "")) for k, text, _ in rows}
    assert count_tokens(docs.limit(0)).count() == 0


def test_budgets(spark, library, texts):
    docs = spark.createDataFrame([(k, t) for k, t in enumerate([*texts[:200], None])], "doc_id long, text string")
    cut = {r.doc_id: r.text for r in truncate(docs, 7).collect()}
    for k, text in enumerate(texts[:200]):
        fitting = [n for n in range(len(text) + 1) if len(library.encode(text[:n])) <= 7]
        assert cut[k] == text[: max(fitting)]
    assert cut[200] is None
    places = prefix_counts(docs).select("doc_id", longest_within("prefix_tokens", 0).alias("none")).collect()
    assert {r.none for r in places} == {0}


def test_other_vocabularies_are_refused():
    from sentencepiece import sentencepiece_model_pb2

    with open(default_vocabulary(), "rb") as f:
        model = sentencepiece_model_pb2.ModelProto.FromString(f.read())
    model.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError):
        PrefixCounter(model.SerializeToString())
