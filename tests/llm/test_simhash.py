"""Fingerprints and groups against a brute-force version."""

import random
import re

import numpy as np
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlens.llm import simhash as s


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@given(st.lists(st.sampled_from(["a", "B", "É", " ", " ", "\n", "\r", "c"]), max_size=40).map("".join))
def test_fingerprint(text):
    assert s.fingerprint(text) == plain_fingerprint(text)


def test_first_shingle_hash_is_that_of_spark(spark):
    assert spark.range(1).select(F.xxhash64(F.lit("a b c"))).first()[0] % 2**64 == s.fingerprint("a b c")


def plain_groups(keyed):
    roots = {k: k for k, _ in keyed}

    def root(k):
        while roots[k] != k:
            k = roots[k]
        return k

    for i, (a, x) in enumerate(keyed):
        for b, y in keyed[:i]:
            if (x ^ y).bit_count() <= 2:
                low, high = sorted((root(a), root(b)))
                roots[high] = low
    return {k: root(k) for k, _ in keyed}


def groups_of(spark, values, tile_rows, monkeypatch):
    """Groups of given fingerprints, without texts."""
    monkeypatch.setattr(s, "TILE_ROWS", tile_rows)
    keyed = list(enumerate(values))
    marked = spark.createDataFrame([(k, int(np.uint64(v).view(np.int64))) for k, v in keyed], "doc_id long, fingerprint long")
    monkeypatch.setattr(s, "fingerprints", lambda *_: marked)
    found = {r.doc_id: r.component_id for r in s.near_duplicates(marked).collect()}
    assert found == plain_groups(keyed)


def test_groups(spark, monkeypatch):
    draw = random.Random(7)
    values = [0, 0, 2**64 - 1, 1 << 63, 3 << 62]
    for _ in range(40):
        value = draw.getrandbits(64)
        for _ in range(draw.randrange(1, 9)):
            values.append(value)
            value ^= 1 << draw.randrange(64) ^ 1 << draw.randrange(64) ^ (1 << draw.randrange(64) if draw.random() < 0.3 else 0)
    draw.shuffle(values)
    groups_of(spark, values, 2_048, monkeypatch)


def test_long_chain_over_small_tiles(spark, monkeypatch):
    groups_of(spark, [(1 << n) - 1 for n in range(0, 64, 2)] * 2, 1, monkeypatch)


def test_odd_rows(spark):
    text = "one two three four five"
    rows = [(5, text, "x"), (3, text.upper(), "y"), (3, text.upper(), "y"), (None, text, "z"), (None, None, "z"), (7, "", "z"), (8, "other words here", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = sorted((r.doc_id or 0, r.component_id) for r in s.near_duplicates(docs).collect())
    assert found == [(0, 3), (0, 7), (3, 3), (3, 3), (5, 3), (7, 7), (8, 8)]
    left = s.without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.text or "").lower() for r in left.collect()) == ["", "one two three four five", "other words here"]
    assert s.near_duplicates(docs.limit(0)).count() == 0
    assert s.without_near_duplicates(docs.limit(0)).count() == 0
