"""Toxicity scores on invented texts; the insults are made-up words."""

import random

import numpy as np

from eventlens.llm import toxicity as t

INSULTS = ["glorp", "snarfle", "blutz"]


def texts(n, seed=0):
    """Every fifth text insults, the long ones in one sentence only."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    for i in range(n):
        text = draw.choices(words, [1 / (k + 5) for k in range(400)], k=draw.choice([20, 100, 1_000]))
        if i % 5 == 0:
            at = draw.randrange(len(text))
            text[at:at] = [draw.choice(INSULTS), *draw.choices(words, k=2), draw.choice(INSULTS)]
        yield i, " ".join(text), int(i % 5 == 0)


def test_new_texts(spark):
    rows = list(texts(1_500))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 1_000], "doc_id long, toxic int")
    found = {r.doc_id: r.score for r in t.scored(docs, t.train(docs, labels)).collect()}
    new = [((found[i] >= t.TOXIC_FROM), bool(toxic)) for i, _, toxic in rows if i >= 1_000]
    assert np.mean([a for a, b in new if b]) > 0.95 and np.mean([a for a, b in new if not b]) < 0.02


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0.5), (None, "", 0.5), (2, "a b", 0.5), (2, "a b", 0.5)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(2, 1), (2, 0), (None, 1), (1, None)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        found = t.scored(docs, t.train(docs, known)).collect()
        assert len(found) == 4 and all(0 <= r.score <= 1 for r in found)
    assert t.scored(docs.limit(0), t.train(docs.limit(0), labels)).count() == 0


def test_places_against_plain_counts(spark):
    """Texts and words before, counted one by one, with every part left out in turn."""
    draw = random.Random(3)
    rows = [(" ".join(draw.choices("ab cd ef gh, ij's kl".split(), k=draw.randrange(9))), draw.randrange(2), draw.randrange(t.PARTS)) for _ in range(60)]
    rows += [("copy of one text", 1, 2)] * 5 + [("ab ab cd ab ef ab", 0, 1), ("", 1, 0)]
    found = {bytes(r.word): r for r in t._places(spark.createDataFrame(rows, "text string, label int, part int").repartition(3)).collect()}
    split = lambda text: text.replace(",", "").encode().split()
    assert set(found) == {w for text, _, _ in rows for w in split(text)}
    for word, counts in found.items():
        for label, name in enumerate(("ordinary", "toxic")):
            for left_out in range(t.PARTS + 1):
                used = [split(text) for text, of, part in rows if of == label and part != left_out]
                befores = {b for words in used for b, w in zip([b"", *words], words, strict=False) if w == word}
                assert counts[f"{name}_{left_out}"] == min(len(befores), sum(word in words for words in used))
