import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from eventlens.llm import quality_rules as q


def plain(text):
    """The same counts, written out plainly."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [words[i : i + 5] for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)),
        "n_repeat_words": len(covered),
    }


@given(st.lists(st.sampled_from(["a", "b", "é#", " ", " ", "\n", "\n", " ", "\r", "|"]), max_size=60).map("".join))
def test_signals(text):
    data = text.encode()
    assert q.signals(data, data.split()) == plain(text)


def test_held_out_labels(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    learned = labels.where("doc_id % 2 = 0")
    found = q.judged(docs, q.train(docs, learned)).join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    right = [r.kept == bool(r.quality) for r in found if r.n_words >= 10]
    assert np.mean(right) > 0.95


def test_odd_rows(spark):
    good = " ".join(f"word{i}" for i in range(12))
    docs = spark.createDataFrame([(1, None, True), (None, "", True), (2, good, True), (2, good, False)], "doc_id long, text string, kept boolean")
    labels = spark.createDataFrame([(2, 1), (None, 0), (3, None)], "doc_id long, quality int")
    model = q.train(docs, labels)
    assert sorted((r.doc_id or 0, r.n_words, r.base_failed) for r in q.judged(docs, model).collect()) == [(0, 0, True), (1, 0, True), (2, 12, False), (2, 12, False)]
    assert sorted(r.kept for r in q.good_documents(docs, model).collect()) == [False, True]
    assert q.judged(docs.limit(0), q.train(docs, labels.limit(0))).count() == 0
