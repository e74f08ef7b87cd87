"""Encoding against the sentencepiece library, on made-up texts."""

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from eventlens.llm import subword_pieces as sp

SYLLABLES = ["the", "ing", "tion", "é", "ß", "un", "der", " ", "  ", "\n", ".", ",", "'", "(", ");\r", "7", "²", "½", "▁", "字", "🙂", "a", "s", "\t", "ñ", "\x00", "_", "<s>", "<0x41>"]


@pytest.fixture(scope="module")
def both():
    with open(sp.model_path(), "rb") as f:
        model = f.read()
    return sp.pieces(model), sentencepiece.SentencePieceProcessor(model_proto=model)


def same(both, text):
    own, library = both
    ids = np.frombuffer(own.encode(text), np.int32).tolist()
    assert ids == library.encode(text, add_eos=True)
    assert own.decode(ids) == library.decode(ids)


@settings(max_examples=1500, deadline=None)
@given(text=st.lists(st.sampled_from(SYLLABLES), max_size=30).map("".join))
def test_syllables(both, text):
    same(both, text)


@settings(max_examples=500, deadline=None)
@given(text=st.text(max_size=40))
def test_any_text(both, text):
    same(both, text)


@settings(max_examples=300, deadline=None)
@given(ids=st.lists(st.integers(0, 600), max_size=20))
def test_decoding_of_any_ids(both, ids):
    assert both[0].decode(ids) == both[1].decode(ids)


@pytest.mark.parametrize("unit", ["a", " ", "th", "ab ", "\n", "é", "....", "字"])
def test_long_texts(both, unit):
    same(both, unit * 20_000)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (None, "", "y"), (2, "a b", "z"), (2, "a b", "z")], "doc_id long, text string, ids string")
    found = sorted((r.doc_id or 0, len(r.ids), r.decoded) for r in sp.encoded(docs, sp.model_path()).collect())
    assert found == [(0, 1, ""), (1, 1, ""), (2, 3, "a b"), (2, 3, "a b")]
    assert sp.digests(sp.encoded(docs.limit(0), sp.model_path())).count() == 0


def test_real_words(both, spark, sf001):
    for row in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect():
        same(both, row.text or "")
