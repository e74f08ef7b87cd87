"""Score texts with a log-bilinear neural language model trained by noise-contrastive estimation.

Tokens are words (ASCII letters in lower case, split at ASCII white space) and an end after each
text.  The most frequent words are symbols of the model; other words share a symbol with those
that end alike.  The model predicts a symbol from the two before it: their vectors, scaled by
position, add up to a vector whose product with a symbol's vector, plus a bias, is its score.
Within a shared symbol, a word is as likely as its smoothed count.

Because the two positions add up in the exponent, the normalisers of all pairs of symbols are
one matrix product, after which every token's exact log-probability is three look-ups.

All training texts are counted and all train the model: each task passes over its own texts,
the tasks' parameters are averaged by Spark, and the next round goes on from there.  Counts of
the commonest words are broadcast, a fixed number of them; the others are joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.text import keyed_texts, read, written

FREQUENT = 1_791
ENDINGS = 256
ENDING_BYTES = 2
COMMON = 100_000
DIMENSIONS = 24
NOISE = 32
BATCH = 2_048
ROUNDS = 2
RATE = 0.1
# The end of a text is the one token without letters.
END = b""


def tokens(text: str) -> list[bytes]:
    return [*text.encode().lower().split(), END]


@dataclass
class Vocabulary:
    """Common words by number, with the symbol and the count of each, and of each symbol the
    count and the number of words that share it."""

    number: dict[bytes, int]
    symbol: np.ndarray
    count: np.ndarray
    symbol_tokens: np.ndarray
    symbol_words: np.ndarray
    tokens: int
    words: int

    def look_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Numbers (-1 for words that aren't common), symbols, and the words without number."""
        numbers = np.fromiter(map(self.number.get, words, repeat(-1)), np.int64, len(words))
        symbols = self.symbol[numbers]
        other = np.flatnonzero(numbers < 0)
        rare = [words[i] for i in other.tolist()]
        symbols[other] = [crc32(w[-ENDING_BYTES:]) % ENDINGS for w in rare]
        return numbers, symbols, rare


@dataclass
class Model:
    """Vectors of symbols as context and as prediction, biases, and scales of the positions."""

    context: np.ndarray
    predicted: np.ndarray
    bias: np.ndarray
    scale: np.ndarray

    @classmethod
    def new(cls, frequency: np.ndarray) -> Model:
        """Small random vectors; the biases alone give the symbols' frequencies."""
        draw = np.random.default_rng(1)
        shape = len(frequency), DIMENSIONS
        start = lambda: draw.normal(0, 0.1, shape).astype(np.float32)
        return cls(start(), start(), np.log(frequency).astype(np.float32), np.ones((2, DIMENSIONS), np.float32))

    def flat(self) -> np.ndarray:
        return np.concatenate([a.ravel() for a in (self.context, self.predicted, self.bias, self.scale)])

    def filled(self, flat: np.ndarray) -> Model:
        parts, at = [], 0
        for a in (self.context, self.predicted, self.bias, self.scale):
            parts.append(flat[at : at + a.size].reshape(a.shape).astype(np.float32))
            at += a.size
        return Model(*parts)

    @cached_property
    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores by position, context and symbol, and the logarithm of every normaliser."""
        one = (self.context * self.scale[0]) @ self.predicted.T + self.bias
        two = (self.context * self.scale[1]) @ self.predicted.T
        return one, two, np.log(np.exp(one) @ np.exp(two).T)

    def log_probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Of each symbol of one text; before the text stand two ends."""
        end = symbols[-1]
        before, earlier = np.concatenate([[end], symbols[:-1]]), np.concatenate([[end, end], symbols[:-2]])[: len(symbols)]
        one, two, normaliser = self.tables
        return one[before, symbols] + two[earlier, symbols] - normaliser[before, earlier]


class Trainer:
    """Noise-contrastive estimation in batches, with step sizes that shrink for each parameter."""

    def __init__(self, model: Model, frequency: np.ndarray, seed: int):
        self.model, self.draw = model.filled(model.flat()), np.random.default_rng(seed)
        self.cumulated = np.cumsum(frequency)
        # A symbol is real rather than noise if its score is above this.
        self.threshold = np.log(NOISE * frequency).astype(np.float32)
        self.squares = [np.full_like(a, 1e-2) for a in (self.model.context, self.model.predicted, self.model.bias, self.model.scale)]

    def _summed(self, symbols: np.ndarray, values: np.ndarray) -> np.ndarray:
        size, width = self.model.context.shape
        return np.bincount((symbols[:, None] * width + np.arange(width)).ravel(), values.ravel(), size * width).reshape(size, width)

    def learn(self, earlier: np.ndarray, before: np.ndarray, symbols: np.ndarray) -> None:
        m = self.model
        noise = np.minimum(np.searchsorted(self.cumulated, self.draw.random(NOISE) * self.cumulated[-1]), len(m.bias) - 1)
        one, two, real, false = m.context[before], m.context[earlier], m.predicted[symbols], m.predicted[noise]
        hidden = one * m.scale[0] + two * m.scale[1]
        level = m.bias - self.threshold
        missed = 1 / (1 + np.exp(np.einsum("ij,ij->i", hidden, real) + level[symbols]))
        taken = -1 / (1 + np.exp(-(hidden @ false.T + level[noise])))
        back = missed[:, None] * real + taken @ false
        predicted = self._summed(symbols, missed[:, None] * hidden)
        np.add.at(predicted, noise, taken.T @ hidden)
        bias = np.bincount(symbols, missed, len(m.bias)) + np.bincount(noise, taken.sum(0), len(m.bias))
        context = self._summed(before, back * m.scale[0]) + self._summed(earlier, back * m.scale[1])
        scale = np.stack([(back * one).sum(0), (back * two).sum(0)])
        for value, gradient, square in zip((m.context, m.predicted, m.bias, m.scale), (context, predicted, bias, scale), self.squares, strict=True):
            gradient = (gradient / np.float32(np.sqrt(len(symbols)))).astype(np.float32)
            square += gradient * gradient
            value += np.float32(RATE) * gradient / np.sqrt(square)

    def read(self, texts: Iterable[np.ndarray]) -> int:
        """Learn from the symbols of texts; return their number."""
        end = None
        parts = []
        for symbols in texts:
            end = symbols[-1:]
            parts += [end, end, symbols]
        if end is None:
            return 0
        flat = np.concatenate(parts)
        starts = np.cumsum([0, *(len(p) for p in parts)])[2:-1:3]
        places = np.delete(np.arange(len(flat)), np.concatenate([starts - 1, starts - 2]))
        self.draw.shuffle(places)
        for at in range(0, len(places), BATCH):
            some = places[at : at + BATCH]
            self.learn(flat[some - 2], flat[some - 1], flat[some])
        return len(places)


def count_tokens(docs: DataFrame) -> DataFrame:
    """``word`` (binary) and ``n`` over all texts."""

    def count(batches):
        for batch in batches:
            found: Counter = Counter()
            for text in batch.column("text").to_pylist():
                found.update(tokens(text))
            yield pa.RecordBatch.from_pydict({"word": pa.array(found.keys(), pa.binary()), "n": pa.array(found.values(), pa.int64())})

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Gather a fixed number of common words, and sums for each ending over all words."""
    ending = F.crc32(F.substring("word", -ENDING_BYTES, ENDING_BYTES)) % ENDINGS
    sums = counts.groupBy(ending.cast("int").alias("ending")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    # The lowest count from which there are at most COMMON words, to a sixteenth of a doubling:
    # a few hundred sums decide it, and no task sends candidates of its own.
    level = F.floor(16 * F.log2("n"))
    levels = counts.groupBy(level.alias("level")).count().toPandas().sort_values("level", ascending=False)
    enough = levels["level"][levels["count"].cumsum() <= COMMON]
    # The end of a text is always needed, also where too many words are as frequent.
    wanted = F.col("word") == F.lit(END)
    if len(enough):
        wanted |= level >= int(enough.min())
    common = counts.where(wanted).toPandas()
    common = common.sort_values(["n", "word"], ascending=[False, True])
    words = [END] + [w for w in map(bytes, common["word"]) if w != END]
    known = dict(zip(map(bytes, common["word"]), common["n"].tolist(), strict=True))
    count = np.array([known.get(w, 0) for w in words], np.int64)
    own = min(FREQUENT + 1, len(words))
    symbol = np.array([ENDINGS + i if i < own else crc32(w[-ENDING_BYTES:]) % ENDINGS for i, w in enumerate(words)], np.int64)
    symbol_tokens, symbol_words = np.zeros((2, ENDINGS + own), np.int64)
    symbol_tokens[sums["ending"]], symbol_words[sums["ending"]] = sums["n"], sums["words"]
    for i, w in enumerate(words[:own]):
        ending_ = crc32(w[-ENDING_BYTES:]) % ENDINGS
        symbol_tokens[ENDINGS + i], symbol_words[ENDINGS + i] = count[i], 1
        if w in known:
            symbol_tokens[ending_] -= count[i]
            symbol_words[ending_] -= 1
    return Vocabulary({w: i for i, w in enumerate(words)}, symbol, count, symbol_tokens, symbol_words, int(sums["n"].sum()), int(sums["words"].sum()))


def train(docs: DataFrame, words: Vocabulary) -> Model:
    """Train on all texts of ``docs`` (``key``, ``text``), a part of them in each round."""
    context = docs.sparkSession.sparkContext
    frequency = (words.symbol_tokens + 1) / (words.symbol_tokens + 1).sum()
    model, sent_words = Model.new(frequency), context.broadcast(words)
    for turn in range(ROUNDS):
        sent = context.broadcast(model)

        def learn(batches, sent=sent):
            trainer, n = Trainer(sent.value, frequency, 1), 0
            for batch in batches:
                n += trainer.read(sent_words.value.look_up(tokens(t))[1] for t in batch.column("text").to_pylist())
            if n:
                flat = trainer.model.flat()
                yield pa.RecordBatch.from_pydict({"place": np.arange(len(flat)), "value": flat.astype(np.float64) * n, "n": np.full(len(flat), n)})

        part = docs.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn).select("text")
        mean = part.mapInArrow(learn, "place long, value double, n long").groupBy("place").agg((F.sum("value") / F.sum("n")).alias("value")).toPandas()
        if len(mean):
            model = model.filled(mean.sort_values("place")["value"].to_numpy())
    return model


def scored(docs: DataFrame, learned: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Learn from the rows where ``learned`` is true, and score all rows of ``docs``.

    Returns ``key``, ``n_tokens``, ``n_known`` (tokens that training texts have),
    ``train_tokens``, ``base_score`` (by word counts alone, smoothed by one) and ``score``;
    both are base-10 logarithms of the probability of the whole text.  A null or empty text is
    one end.  Without training texts, all tokens are unknown.
    """
    rows = keyed_texts(docs.where(learned), key, text)
    counts = written(count_tokens(rows), "language_model")
    words = vocabulary(counts)
    model = train(rows, words)
    sent_words, sent = (docs.sparkSession.sparkContext.broadcast(x) for x in (words, model))

    def score(batches):
        words, model = sent_words.value, sent.value
        size = np.log10(words.symbol_tokens + words.symbol_words + 1)
        # A symbol of one word is that word; the others share their probability by count.
        size[ENDINGS:] = np.log10(words.symbol_tokens[ENDINGS:] + 1)
        more = np.log10(words.count + 1)
        for batch in batches:
            found = {name: [] for name in ("n_tokens", "n_known", "base", "score", "rare")}
            for t in batch.column("text").to_pylist():
                numbers, symbols, rare = words.look_up(tokens(t))
                numbers = numbers[numbers >= 0]
                base = more[numbers].sum()
                found["n_tokens"].append(len(symbols))
                found["n_known"].append(int(np.count_nonzero(words.count[numbers])))
                found["base"].append(base)
                found["score"].append(model.log_probabilities(symbols).sum(dtype=np.float64) / np.log(10) + base - size[symbols].sum())
                found["rare"].append(rare)
            yield pa.RecordBatch.from_pydict({"key": batch.column("key"), **{k: pa.array(v, pa.list_(pa.binary())) if k == "rare" else v for k, v in found.items()}})

    every = keyed_texts(docs, key, text)
    kind = every.schema["key"].dataType.simpleString()
    columns = f"key {kind}, n_tokens long, n_known long, base double, score double, rare array<binary>"
    # Numbers of rows hold once the table is written.
    partly = written(every.mapInArrow(score, columns).withColumn("row", F.monotonically_increasing_id()), "language_model")
    rest = (
        partly.select("row", F.explode("rare").alias("word"))
        .join(counts, "word")
        .groupBy("row")
        .agg(F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count("*").alias("known"))
    )
    more = F.coalesce("more", F.lit(0.0))
    return partly.drop("rare").join(rest, "row", "left").select(
        F.col("key").alias(key),
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(words.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * float(np.log10(words.tokens + words.words + 1))).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document, learned from six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    found = scored(read(spark, data_dir, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), *found.columns[1:])
