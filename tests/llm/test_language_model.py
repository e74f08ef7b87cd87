import math
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.llm import language_model as lm


def test_probabilities_add_up_to_one():
    draw = np.random.default_rng(3)
    model = lm.Model.new(draw.dirichlet(np.ones(50)))
    model.scale *= 3
    end = 7
    for before in ([], [4], [4, 9], [1, 2, 3]):
        total = sum(np.exp(model.log_probabilities(np.array([*before, w, end]))[len(before)]) for w in range(50))
        assert total == pytest.approx(1, abs=1e-4)


def test_base_score_and_held_out_gain(spark, sf001, monkeypatch):
    monkeypatch.setattr(lm, "COMMON", 2_500)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    held = {k: crc32(str(k).encode()) % 7 == 2 for k in texts}
    counts = Counter(w for k, t in texts.items() if not held[k] for w in lm.tokens(t))
    n, v = sum(counts.values()), len(counts)
    found = lm.document_scores(spark, sf001).collect()
    assert len(found) == len(texts)
    for r in found:
        words = lm.tokens(texts[r.doc_id])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(words), sum(w in counts for w in words), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words), rel=1e-9)
    new = [r for r in found if r.held_out]
    assert sum(r.score for r in new) > 0.97 * sum(r.base_score for r in new)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0.5), (None, "", 0.5), (2, "a B a", 0.5), (2, "a b a", 0.5)], "doc_id long, text string, score double")
    found = sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens) for r in lm.scored(docs, F.col("doc_id") == 2).collect())
    assert found == [(0, 1, 1, 8), (1, 1, 1, 8), (2, 4, 4, 8), (2, 4, 4, 8)]
    assert [r.n_known for r in lm.scored(docs, F.lit(False)).collect()] == [0] * 4
    assert lm.scored(docs.limit(0), F.lit(True)).count() == 0


def test_the_end_of_texts_is_counted_among_many_words_as_frequent(spark, monkeypatch):
    monkeypatch.setattr(lm, "COMMON", 3)
    docs = spark.createDataFrame([("a b c d e f",)], "text string")
    words = lm.vocabulary(lm.count_tokens(docs))
    assert words.count.tolist() == [1]
