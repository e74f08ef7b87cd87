"""Quality of texts: counted signals, fixed limits on them, and a classifier trained on labels.

The classifier is a logistic regression on hashed word and character n-grams.  A text's
evidence is the mean weight of its n-grams, so long and short texts are judged alike; a
second, one-dimensional regression on rows held back from the first turns the evidence into
a probability.  A document is kept if it passes the limits and is good with a probability of
at least ``KEPT_FROM``.  A null or empty text has no words and fails the limits.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.logistic import fit_logistic, sigmoid
from eventlens.llm.text import labelled_sample, map_texts, read, unused_name

# Labelled documents that the classifier learns from, at most.
TRAINING_ROWS = 4_000
KEPT_FROM = 0.5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
REPEATED_WINDOW = 5
SYMBOLS = b"#*$%&|<>"
BUCKET_BITS = 16
# Bounds the memory of a training step.
TEXTS_AT_A_TIME = 200
# Odd factors of multiplicative hashing.
FACTOR, SECOND_FACTOR = np.uint32(2654435761), np.uint32(2246822519)


def repeated_words(words: list[bytes], window: int = REPEATED_WINDOW) -> int:
    """Words in windows that are found twice or more, the first included."""
    windows = list(zip(*(words[i:] for i in range(window)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    edges = np.zeros(len(words) + 1, np.int64)
    repeated = np.flatnonzero(np.fromiter((times[w] > 1 for w in windows), bool, len(windows)))
    edges[repeated] += 1
    edges[repeated + window] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def signals(text: bytes, words: list[bytes]) -> dict[str, int]:
    """Counts over one text and its words, split at ASCII white space."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    spelled = b"".join(words)
    return {
        "n_words": len(words),
        "word_chars": len(spelled.decode()),
        "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated_words(words),
    }


def within_limits(found: dict[str, int]) -> bool:
    return found["n_words"] >= LEAST_WORDS and 100 * found["n_repeat_words"] <= MOST_REPEATED_PERCENT * found["n_words"]


def buckets(text: bytes, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the word n-grams (one and two words) and of the character n-grams
    (three bytes) of a text, one for each occurrence."""
    shift = np.uint32(32 - BUCKET_BITS)
    word = np.fromiter(map(crc32, words), np.uint32, len(words))
    pair = (word[:-1] * FACTOR ^ word[1:]) * SECOND_FACTOR
    byte = np.frombuffer(text, np.uint8).astype(np.uint32)
    triple = (byte[:-2] << np.uint32(16) | byte[1:-1] << np.uint32(8) | byte[2:]) * FACTOR
    return np.concatenate([word * FACTOR >> shift, pair >> shift]), triple >> shift


@dataclass
class Classifier:
    """Weights by bucket, for words and for characters, and the line from evidence to log-odds."""

    words: np.ndarray
    characters: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def probability(self, text: bytes, words: list[bytes]) -> float:
        evidence = sum(float(w[b].mean()) for w, b in zip((self.words, self.characters), buckets(text, words), strict=True) if len(b))
        return float(sigmoid(self.slope * evidence + self.offset))


def rates(text: bytes) -> tuple[bytes, bytes]:
    """Distinct buckets of a text, those of characters behind those of words, and the share
    of each among its kind: what training needs of a text."""
    kinds = [np.unique(b, return_counts=True) for b in buckets(text, text.split())]
    ids = np.concatenate([b + np.uint32(k << BUCKET_BITS) for k, (b, _) in enumerate(kinds)])
    shares = np.concatenate([n / max(1, n.sum()) for _, n in kinds])
    return ids.astype(np.uint32).tobytes(), shares.astype(np.float32).tobytes()


def fit(examples: list[tuple[bytes, bytes, int]], steps: int = 60) -> Classifier:
    """Learn from (buckets, shares, label) of texts; every fourth one only sets the
    probabilities.  Without examples, all texts are as likely good as not."""
    weights = np.zeros(2 << BUCKET_BITS, np.float32)
    if not examples:
        return Classifier(*np.split(weights, 2))
    ids = [np.frombuffer(x[0], np.uint32) for x in examples]
    shares = [np.frombuffer(x[1], np.float32) for x in examples]
    labels = np.array([x[2] for x in examples], np.float32)
    held = np.arange(len(examples)) % 4 == 3
    rows = np.flatnonzero(~held)
    parts = [rows[at : at + TEXTS_AT_A_TIME] for at in range(0, len(rows), TEXTS_AT_A_TIME)]
    squares, offset = np.full_like(weights, 1e-12), 0.0
    for _ in range(steps):
        gradient, total = np.zeros(len(weights)), 0.0
        for part in parts:
            evidence = np.array([weights[ids[r]] @ shares[r] for r in part])
            error = (sigmoid(evidence + offset) - labels[part]) / len(rows)
            bucket = np.concatenate([ids[r] for r in part])
            gradient += np.bincount(bucket, np.concatenate([e * shares[r] for e, r in zip(error, part, strict=True)]), len(weights))
            total += error.sum()
        gradient = gradient.astype(np.float32)
        squares += gradient**2
        weights -= 0.5 * gradient / np.sqrt(squares)
        offset -= 2.0 * total
    evidence = np.array([weights[i] @ s for i, s in zip(ids, shares, strict=True)])
    test = held if held.any() else ~held
    return Classifier(*np.split(weights, 2), *map(float, fit_logistic(evidence[test], labels[test])))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, key: str = "doc_id", text: str = "text") -> Classifier:
    """Fit on at most ``rows`` documents with a ``quality`` of 0 or 1.  Executors count
    their n-grams; the driver gets these counts, whose number the bound on rows limits."""
    sample = labelled_sample(docs, labels, "quality", rows, key, text)

    def work(batches):
        for batch in batches:
            found = [rates(t.encode()) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "key": batch.column("key").cast(pa.string()),
                "ids": pa.array([x[0] for x in found], pa.binary()),
                "shares": pa.array([x[1] for x in found], pa.binary()),
                "label": batch.column("label").cast(pa.int32()),
            })

    found = sample.mapInArrow(work, "key string, ids binary, shares binary, label int").collect()
    return fit([(bytes(r.ids), bytes(r.shares), r.label) for r in sorted(found, key=lambda r: (crc32(r.key.encode()), r.key))])


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _judged(texts: list[str], model: Classifier) -> dict:
    found = []
    for t in texts:
        data = t.encode()
        words = data.split()
        row = signals(data, words)
        row["base_failed"] = not within_limits(row)
        row["probability"] = model.probability(data, words)
        row["kept"] = not row["base_failed"] and row["probability"] >= KEPT_FROM
        found.append(row)
    return {name: [row[name] for row in found] for name in (*COUNTS, "base_failed", "kept", "probability")}


def judged(docs: DataFrame, model: Classifier, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, the signals, whether the limits failed, whether the document is ``kept`` and
    the probability that it is good; one row for each row of ``docs``."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    columns = ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, kept boolean, probability double"
    return map_texts(docs, lambda texts: _judged(texts, sent.value), columns, key, text)


def good_documents(docs: DataFrame, model: Classifier, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that are kept, unchanged and with all their columns."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    kept = unused_name(docs, "kept")

    @F.pandas_udf("boolean")
    def is_kept(texts):
        import pandas as pd

        return pd.Series(_judged(["" if t is None else t for t in texts], sent.value)["kept"], dtype=bool)

    return docs.withColumn(kept, is_kept(F.col(text))).where(F.col(kept)).drop(kept)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read(spark, data_dir, "documents")
    return judged(docs, train(docs, read(spark, data_dir, "labels")))
