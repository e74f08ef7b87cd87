"""Toxicity by two language models: one of toxic texts, one of ordinary texts.

Both are Kneser-Ney models: a word is as likely as the number of different places it has in
texts of the class, less a discount, and what the discount takes off goes to the same number
in texts of either class.  An expression that is rare in both classes therefore says nothing
about either.  The places of a word are the different words before it or the texts that have it,
whichever are fewer: neither a text that was copied a thousand times nor a name that one text
repeats counts for much.

A text's evidence is the logarithm of the ratio of its two likelihoods per word: over the
whole text, and of its most toxic word and window, since a long text may insult in one sentence
only.  A logistic regression makes a score from 0 to 1 of it, as if both classes were equally
common.  It learns from each labelled text with models that were counted without this text.

Only the words of a text are used.  A null or empty text gets the score of no evidence.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.logistic import fit_logistic, sigmoid
from eventlens.llm.text import labelled_sample, map_texts, read

# Labelled documents that the models learn from, at most.
TRAINING_ROWS = 20_000
TOXIC_FROM = 0.7
# Taken off every count: what is seen no more often says nothing about a class.
DISCOUNT = 3
WINDOWS = (1, 8)
# Parts of the labelled documents; each is weighed by a model of the others.
PARTS = 4
# Letters, digits and all bytes outside ASCII, with single hyphens or apostrophes inside.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+(?:['-][0-9a-z\x80-\xff]+)*")
# Stands before the first word.
EDGE = b""


@dataclass
class Ratios:
    """Natural logarithm of toxic over ordinary likelihood of each word that is not rare, and
    the coefficients of the score."""

    of: dict[bytes, float]
    line: tuple[float, ...] = ()

    def evidence(self, text: str) -> list[float]:
        """Mean over the text, then over the most toxic window of each size."""
        words = WORD.findall(text.encode().lower())
        if not words:
            return [0.0] * (1 + len(WINDOWS))
        sums = np.zeros(len(words) + 1)
        np.cumsum(np.fromiter(map(self.of.get, words, repeat(0.0)), np.float64, len(words)), out=sums[1:])
        found = [sums[-1] / len(words)]
        for window in WINDOWS:
            size = min(window, len(words))
            found.append((sums[size:] - sums[:-size]).max() / window)
        return found

    def score(self, text: str) -> float:
        *weights, offset = self.line
        return float(sigmoid(np.dot(weights, self.evidence(text)) + offset))


def _places(sample: DataFrame) -> DataFrame:
    """For each ``word``, its places in texts of each class: ``toxic_0`` and ``ordinary_0``
    without the texts of part 0, and so on; the last two, numbered ``PARTS``, count all texts."""

    def pairs_of(batches):
        for batch in batches:
            # How many texts begin their use of the word with this pair: added up, the texts.
            texts: Counter = Counter()
            for text, label, part in zip(*(batch.column(c).to_pylist() for c in ("text", "label", "part")), strict=True):
                words = WORD.findall(text.encode().lower())
                known = set()
                for pair in dict.fromkeys(zip([EDGE, *words], words, strict=False)):
                    texts[*pair, label == 1, part] += pair[1] not in known
                    known.add(pair[1])
            columns = list(zip(*texts, strict=True)) or [()] * 4
            kinds = (pa.binary(), pa.binary(), pa.bool_(), pa.int32())
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns, kinds), pa.array(texts.values(), pa.int64())], ["before", "word", "toxic", "part", "texts"])

    rows = sample.mapInArrow(pairs_of, "before binary, word binary, toxic boolean, part int, texts long")
    pairs = rows.groupBy("word", "before", "toxic").agg(*(F.sum(F.when(F.col("part") == p, F.col("texts"))).alias(f"texts_{p}") for p in range(PARTS)))
    counts = []
    for name, of_class in (("toxic", F.col("toxic")), ("ordinary", ~F.col("toxic"))):
        for left_out in range(PARTS + 1):
            parts = [F.col(f"texts_{p}") for p in range(PARTS) if p != left_out]
            befores = F.count_if(of_class & F.coalesce(*parts).isNotNull())
            texts = F.sum(F.when(of_class, sum(F.coalesce(p, F.lit(0)) for p in parts)))
            counts.append(F.least(befores, F.coalesce(texts, F.lit(0))).alias(f"{name}_{left_out}"))
    return pairs.groupBy("word").agg(*counts)


def _ratios(places: DataFrame) -> list[Ratios]:
    """Ratios without each part, then those of all texts; the bound on the sample bounds the
    number of words."""
    places = places.checkpoint()
    counts = places.columns[1:]
    totals = places.agg(
        F.count("*").alias("words"), *(F.sum(c).alias(c) for c in counts), *(F.sum(F.least(F.col(c), F.lit(DISCOUNT))).alias(f"off_{c}") for c in counts)
    ).first()
    table = places.where(F.greatest(*counts) > DISCOUNT).toPandas()
    words = list(map(bytes, table["word"]))
    found = []
    for part in range(PARTS + 1):
        classes = (f"toxic_{part}", f"ordinary_{part}")
        either = sum(table[c].to_numpy(float) for c in classes)
        shared = (either + 1) / (sum(totals[c] or 0 for c in classes) + totals["words"] + 1)
        # Relative to the likelihood of a rare word, which is the shared part alone.
        toxic, ordinary = (np.maximum(table[c].to_numpy(float) - DISCOUNT, 0) / (((totals[f"off_{c}"] or 0) + 1) * shared) + 1 for c in classes)
        found.append(Ratios({w: r for w, r in zip(words, np.log(toxic / ordinary).tolist(), strict=True) if r}))
    return found


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, key: str = "doc_id", text: str = "text") -> Ratios:
    """Learn from at most ``rows`` documents with a ``toxic`` label of 0 or 1."""
    sample = labelled_sample(docs, labels, "toxic", rows, key, text).select("text", "label", F.pmod(F.xxhash64("key", F.lit(1)), F.lit(PARTS)).cast("int").alias("part"))
    *without, ratios = _ratios(_places(sample))
    sent = docs.sparkSession.sparkContext.broadcast(without)

    def weigh(batches):
        for batch in batches:
            found = [sent.value[part].evidence(text) for text, part in zip(batch.column("text").to_pylist(), batch.column("part").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float64())), batch.column("label").cast(pa.int32())], ["evidence", "label"])

    weighed = sample.mapInArrow(weigh, "evidence array<double>, label int").toPandas()
    evidence = np.array(weighed["evidence"].tolist(), float).reshape(-1, 1 + len(WINDOWS))
    toxic = int(weighed["label"].sum())
    *weights, offset = map(float, fit_logistic(evidence, weighed["label"].to_numpy()))
    ratios.line = (*weights, offset + float(np.log((len(weighed) - toxic + 1) / (toxic + 1))))
    return ratios


def scored(docs: DataFrame, ratios: Ratios, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score``, one row for each row of ``docs``."""
    sent = docs.sparkSession.sparkContext.broadcast(ratios)
    return map_texts(docs, lambda texts: {"score": [sent.value.score(t) for t in texts]}, "score double", key, text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document, learned from two thirds of the labels; the others are held
    out, so that the scores can be tested on them."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    return scored(docs, train(docs, labels.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )
