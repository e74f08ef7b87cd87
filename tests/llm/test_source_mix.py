import re

import pytest
from pyspark.sql import functions as F

from eventlens.llm import source_mix as m


def plain_targets(sizes, weights=(5, 2, 1)):
    """Share out by weight, and the excess again, until no source is above its limit."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    targets, left, open_ = dict.fromkeys(names, 0.0), 1.5 * sum(sizes.values()), set(names)
    while left > 1e-6 and open_:
        total = sum(weight[s] for s in open_)
        for s in open_:
            targets[s] += left * weight[s] / total
        left = sum(max(0.0, targets[s] - 2 * sizes[s]) for s in open_)
        for s in list(open_):
            if targets[s] >= 2 * sizes[s]:
                targets[s] = 2.0 * sizes[s]
                open_.discard(s)
    return targets


def test_word_count(spark):
    texts = ["", "a", " a b ", "\n\n", "a\x0bb\x0cc\r\nd", "é w x  y\t", None]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(m.word_count(F.col("t"))).collect()
    assert [r[0] for r in found] == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]


@pytest.mark.parametrize("parts", [1, 5])
def test_targets_and_totals(spark, parts):
    sizes = {"src1": 4000, "src10": 900, "src2": 30, "b": 50_000, "é": 1, None: 2500, "": 700, "none": 0}
    rows = [(i, "w " * min(10, n - at), s) for i, (s, n) in enumerate(sizes.items()) for at in range(0, max(n, 1), 10)]
    rows = [(k, t, s) for k, (_, t, s) in enumerate(rows)]
    found = m.mix(spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(parts)).collect()
    assert len(found) == len(rows)
    source = {k: s for k, _, s in rows}
    wanted = plain_targets(sizes)
    taken = dict.fromkeys(sizes, 0)
    for r in found:
        assert r.source_size == sizes[source[r.doc_id]] and r.copies <= 2
        assert r.target == pytest.approx(wanted[source[r.doc_id]])
        taken[source[r.doc_id]] += r.size * r.copies
    for s, n in taken.items():
        assert abs(n - wanted[s]) <= max(10, 0.02 * wanted[s])


def test_repeats_rows(spark):
    docs = spark.createDataFrame([(i % 7 or None, f"{i} b c", "s" if i % 3 else None, i) for i in range(60)], "doc_id long, text string, source string, rate int")
    assert m.mixed_documents(docs).columns == docs.columns
    times = {r.rate: r["count"] for r in m.mixed_documents(docs).groupBy("rate").count().collect()}
    again = m.mixed_documents(docs.repartition(3)).groupBy("rate").count().collect()
    assert times == {r.rate: r["count"] for r in again} and abs(sum(times.values()) - 90) <= 3


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, None), (None, "", "a"), (1, "", "a")], "doc_id long, text string, source string")
    assert [(r.size, r.target, r.copies) for r in m.mix(docs).collect()] == [(0, 0.0, 0)] * 3
    assert m.mixed_documents(docs).count() == 0
    assert m.mix(docs.limit(0)).count() == 0


def test_columns(spark, tmp_path):
    spark.createDataFrame([(1, "a b", "x")], "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    assert m.document_mix(spark, str(tmp_path)).columns == ["doc_id", "size", "source_size", "target", "taken", "copies"]
